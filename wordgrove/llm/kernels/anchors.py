"""Use minimizers to sample the suffixes that represent all sliding windows of a text.

A window's *anchor* is the offset of its seed (minimizer): the ``seed_length``-byte substring with
the smallest hash. This depends only on the window's content, so identical windows have the same
seed at the same offset. Consecutive windows that share an anchor form a *segment*.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
from xxhash import xxh3_64_intdigest

from wordgrove.llm.kernels.batches import run_offsets

WINDOWS_AT_ONCE = 2**20
_MULTIPLIER = 0x9E3779B1


def seed_length(window_size: int) -> int:
    """Return a power of two near a third of the window size.

    This is long enough to make chance matches rare, and short enough to produce few anchors.
    """
    return 1 << max(window_size // 3, 1).bit_length() - 1


def anchor_text(text: bytes, window_size: int) -> tuple[list[tuple], list[int]]:
    """Return a text's distinct segments and the bounds of the windows repeated within it.

    Each segment is a tuple of seed hash, start window, stop window (exclusive), anchor, and a
    *settled* flag that marks known duplicates. Periodic text therefore reduces to a few segments.
    """
    view = memoryview(text)
    distinct = {}
    repeated = set()
    dup_bounds = []
    for segment in _segments(text, window_size):
        start, stop, _ = segment
        original = distinct.setdefault(view[start : stop + window_size - 1], segment)
        if original is not segment:
            repeated.add(original)
            dup_bounds[-1:] = (
                [stop]
                if dup_bounds[-1:] == [start]
                else [*dup_bounds[-1:], start, stop]
            )
    seed_size = seed_length(window_size)
    segments = [
        (
            xxh3_64_intdigest(view[seg[-1] : seg[-1] + seed_size]) - 2**63,
            *seg,
            seg in repeated,
        )
        for seg in distinct.values()
    ]
    return segments, dup_bounds + [
        bound for seg in sorted(repeated) for bound in seg[:2]
    ]


def _segments(text: bytes, window_size: int) -> Iterator[tuple[int, int, int]]:
    data = np.frombuffer(text, np.uint8)
    for start in range(0, len(text) - window_size + 1, WINDOWS_AT_ONCE):
        anchors = start + _anchors(
            data[start : start + WINDOWS_AT_ONCE + window_size - 1], window_size
        )
        offsets = run_offsets(anchors)
        bounds = (start + offsets).tolist()
        yield from zip(bounds, bounds[1:], anchors[offsets[:-1]].tolist())


def _anchors(data: np.ndarray, window_size: int) -> np.ndarray:
    """Return each window's anchor (leftmost on ties), computing hashes and minima by doubling."""
    hashes, width = data.astype(np.uint32), 1
    while width < seed_length(window_size):
        hashes = (
            hashes[:-width] * np.uint32(pow(_MULTIPLIER, width, 2**32)) + hashes[width:]
        )
        width *= 2
    minima = (hashes * np.uint32(_MULTIPLIER)).astype(np.int64) << 31 | np.arange(
        len(hashes)
    )
    seeds_per_window = window_size - width + 1
    n_covered = 1
    while n_covered < seeds_per_window:
        step = min(n_covered, seeds_per_window - n_covered)
        minima = np.minimum(minima[:-step], minima[step:])
        n_covered = n_covered + step
    return minima & (2**31 - 1)
