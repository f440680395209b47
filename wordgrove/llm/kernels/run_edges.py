"""Extend runs of duplicate chunks to the full repeated passages that contain them."""

from __future__ import annotations

from collections.abc import Iterable
from itertools import pairwise

from wordgrove.llm.kernels.gear import is_word_start

Span = tuple[int, int]


def edge_chunks(cuts: list[int], novel: list[Span]) -> list[Span]:
    """Return the first and last chunk of each duplicate run (a range outside ``novel``)."""
    runs = _duplicate_runs(novel, max(cuts, default=0))
    starts = {start for start, _ in runs}
    ends = {end for _, end in runs}
    return [
        (start, end)
        for start, end in pairwise([0, *cuts])
        if start in starts or end in ends
    ]


def repeated_passages(
    text: bytes,
    novel: list[Span],
    edges: Iterable[tuple[int, int, bytes, bytes]],
    min_run: int,
) -> list[Span]:
    """Return the extended runs that span at least ``min_run`` bytes or the whole text.

    Partial words are trimmed from the results. Each item in ``edges`` holds a chunk's start and
    end, and the bytes before and after its first occurrence.
    """
    runs = _duplicate_runs(novel, len(text))
    spans = list(runs)
    for start, end, before, after in edges:
        n_before = _common_prefix_length(
            text[max(start - len(before), 0) : start][::-1], before[::-1]
        )
        spans.append(
            (
                start - n_before,
                end + _common_prefix_length(text[end : end + len(after)], after),
            )
        )
    merged: list[Span] = []
    for start, end in sorted(spans):
        if merged and start <= merged[-1][1]:
            merged[-1] = merged[-1][0], max(merged[-1][1], end)
        else:
            merged.append((start, end))
    boundaries = {0, len(text), *(bound for run in runs for bound in run)}

    def find_boundary(pos: int, direction: int) -> int:
        while pos not in boundaries and not is_word_start(text, pos):
            pos += direction
        return pos

    min_length = min(min_run, len(text))
    return [
        (find_boundary(start, 1), find_boundary(end, -1))
        for start, end in merged
        if end - start >= min_length
    ]


def _duplicate_runs(novel: list[Span], size: int) -> list[Span]:
    bounds = [0, *(bound for span in novel for bound in span), size]
    return [
        (start, end) for start, end in zip(bounds[::2], bounds[1::2]) if start < end
    ]


def _common_prefix_length(first: bytes, second: bytes) -> int:
    mismatches = (i for i, (a, b) in enumerate(zip(first, second)) if a != b)
    return next(mismatches, min(len(first), len(second)))
