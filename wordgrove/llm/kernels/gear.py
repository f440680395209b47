"""Content-defined chunking with a gear rolling hash."""

from __future__ import annotations

from dataclasses import dataclass
from hashlib import sha256

import numpy as np

HASH_BITS = 16
# Lookup table with a fixed pseudorandom number for each byte value.
GEAR = np.array(
    [int.from_bytes(sha256(bytes([b])).digest()[:2], "big") for b in range(256)], "u2"
)
# A word starts after whitespace, or at any character of a script written without spaces.
_IS_SPACE = np.isin(np.arange(256), list(b" \t\n\v\f\r"))
_FIRST_WIDE_LEAD = 0xE0


@dataclass(frozen=True)
class Chunker:
    """Splits text at about one in ``words_per_cut`` word starts, by hashing the preceding bytes.

    Chunks are ``min_size`` to ``max_size`` bytes long, though the last one may be shorter. If there
    is no candidate cut point in that range, the text is split at the character with the smallest
    hash, so the boundary is still content-defined.
    """

    min_size: int = 24
    max_size: int = 192
    words_per_cut: int = 4

    def cut_points(self, text: bytes) -> list[int]:
        """Return the end offset of each chunk."""
        data = np.frombuffer(text, np.uint8)
        hashes = gear_hashes(data)[:-1]
        starts_word = _IS_SPACE[data[:-1]] | (data[1:] >= _FIRST_WIDE_LEAD)
        candidates = np.flatnonzero(
            starts_word & (hashes <= (2**HASH_BITS - 1) // self.words_per_cut)
        )
        cuts, last_cut = [], 0
        for offset in [*(candidates + 1).tolist(), len(text)]:
            while offset - last_cut > self.max_size:
                low = last_cut + self.min_size
                high = last_cut + self.max_size + 1
                is_continuation = data[low:high] >> 6 == 0b10
                last_cut = low + int(
                    np.argmin(hashes[low - 1 : high - 1] + is_continuation * 2**32)
                )
                cuts.append(last_cut)
            if offset - last_cut >= self.min_size or last_cut < offset == len(text):
                cuts.append(last_cut := offset)
        return cuts


def is_word_start(text: bytes, offset: int) -> bool:
    """Return whether a word starts at ``offset``, an interior position of the text."""
    return bool(_IS_SPACE[text[offset - 1]]) or text[offset] >= _FIRST_WIDE_LEAD


def gear_hashes(data: np.ndarray) -> np.ndarray:
    """Return the rolling hash ``hash = (hash << 1) + GEAR[byte]`` after each byte.

    A byte is shifted out after ``HASH_BITS`` steps, so this is vectorized by doubling the window.
    """
    hashes, window_size = GEAR[data], 1
    while window_size < HASH_BITS:
        hashes[window_size:] += hashes[:-window_size] << window_size
        window_size *= 2
    return hashes
