"""Left-to-right byte-pair encoding using a table of each prefix's last token.

A token sequence is a text's encoding if and only if every adjacent pair is *compatible*: encoding
the pair's text in isolation yields the same two tokens. Of the tokens ending at a given position,
only one is therefore compatible with the last token of the preceding prefix, so the encoder never
backtracks.
"""

from __future__ import annotations

import math
import re
from functools import lru_cache
from itertools import pairwise

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from wordgrove.llm.kernels.batches import to_list_array, lengths_to_offsets

MAX_CACHED_PAIRS = 200_000
_NO_MERGE = -math.inf
_SPACE = ord(" ")


class PrefixTable:
    """BPE encoder for one vocabulary. Merges with higher ``scores`` are applied first."""

    def __init__(
        self, ids: dict[str, int], scores: dict[str, float], byte_ids: list[int]
    ) -> None:
        self._ids = ids
        self._scores = scores
        self._byte_ids = byte_ids
        self._automaton = ahocorasick.Automaton()
        for piece in ids:
            self._automaton.add_word(piece, piece)
        self._automaton.make_automaton()
        self._history = lru_cache(None)(self._replay_merges)
        self._compatible = lru_cache(MAX_CACHED_PAIRS)(self._test_pair)

    def encode(self, word: str) -> list[int]:
        """Encode text as token ids, using byte fallback for out-of-vocabulary characters."""
        is_compatible = self._compatible
        last_piece = [""] * (len(word) + 1)
        for end, piece in self._automaton.iter(word):
            end += 1
            if not last_piece[end] and is_compatible(
                last_piece[end - len(piece)], piece
            ):
                last_piece[end] = piece
        reversed_ids, end = [], len(word)
        while end:
            if piece := last_piece[end]:
                reversed_ids.append(self._ids[piece])
            else:
                reversed_ids += [
                    self._byte_ids[byte] for byte in word[end - 1].encode()[::-1]
                ]
            end -= len(piece) or 1
        return reversed_ids[::-1]

    def _replay_merges(self, piece: str) -> list[tuple[float, str, str]]:
        """Return a piece's merge history: each score, with the pre-merge first and last symbols."""
        symbols, steps = list(piece), []
        while True:
            scores = [self._scores.get(a + b, _NO_MERGE) for a, b in pairwise(symbols)]
            best_score = max(scores, default=_NO_MERGE)
            steps.append((best_score, symbols[0], symbols[-1]))
            if best_score == _NO_MERGE:
                return steps
            pos = scores.index(best_score)
            symbols[pos : pos + 2] = [symbols[pos] + symbols[pos + 1]]

    def _test_pair(self, left: str, right: str) -> bool:
        """Return whether both pieces are fully built before any merge crosses their boundary.

        Ties are broken in favour of the leftmost merge.
        """
        right_steps = self._history(right)
        is_reachable = right_steps[-1][1] == right
        if not left or not is_reachable:
            return is_reachable
        left_steps, i, j = self._history(left), 0, 0
        while True:
            (left_score, _, tail), (right_score, head, _) = (
                left_steps[i],
                right_steps[j],
            )
            boundary_score = self._scores.get(tail + head, _NO_MERGE)
            if boundary_score > left_score and boundary_score >= right_score:
                return False
            if left_score == right_score == _NO_MERGE:
                return True
            i, j = (i + 1, j) if left_score >= right_score else (i, j + 1)


def split_before_spaces(texts: pa.StringArray) -> pa.ListArray:
    """Split each text before every run of spaces. No token spans these boundaries."""
    data = pa.concat_arrays([texts]).buffers()[2]
    offsets = lengths_to_offsets(pc.binary_length(texts).to_numpy())
    is_space = np.frombuffer(data, np.uint8, offsets[-1]) == _SPACE
    is_boundary = np.zeros(len(is_space) + 1, bool)
    is_boundary[1:-1] = is_space[1:] & ~is_space[:-1]
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary).astype(np.int32)
    words = pa.StringArray.from_buffers(
        len(boundaries) - 1, pa.py_buffer(boundaries), data
    )
    return to_list_array(np.searchsorted(boundaries, offsets), words)


def join_pieces(
    ids: pa.ListArray, piece_bytes: pa.BinaryArray, initial_bytes: pa.BinaryArray
) -> pa.Array:
    """Decode lists of token ids to text.

    Each text's first non-control id is looked up in ``initial_bytes``, the rest in ``piece_bytes``.
    """
    flat_ids = ids.flatten().fill_null(-1).to_numpy().copy()
    if len(flat_ids) and not 0 <= flat_ids.min() <= flat_ids.max() < len(piece_bytes):
        raise ValueError(f"ids must be from 0 to {len(piece_bytes) - 1}")
    offsets = lengths_to_offsets(ids.value_lengths().to_numpy())
    is_control = (pc.binary_length(piece_bytes).to_numpy() == 0)[flat_ids]
    non_control_indices = np.append(np.flatnonzero(~is_control), len(flat_ids))
    first_indices = non_control_indices[
        np.searchsorted(non_control_indices, offsets[:-1])
    ]
    flat_ids[first_indices[first_indices < offsets[1:]]] += len(piece_bytes)
    pieces = pa.concat_arrays([piece_bytes, initial_bytes]).take(flat_ids)
    # Bytes on either side of a control id must not combine into one character.
    boundaries = np.union1d(offsets, np.flatnonzero(is_control))
    segments = _decode_utf8(
        pc.binary_join(to_list_array(boundaries, pieces), pa.scalar(b""))
    )
    return pc.binary_join(
        to_list_array(np.searchsorted(boundaries, offsets), segments), ""
    )


def _decode_utf8(segments: pa.BinaryArray) -> pa.StringArray:
    try:
        return segments.cast(pa.string())
    except pa.ArrowInvalid:
        escaped = (
            text.decode(errors="surrogateescape") for text in segments.to_pylist()
        )
        return pa.array([re.sub("[\udc80-\udcff]", "\ufffd", text) for text in escaped])
