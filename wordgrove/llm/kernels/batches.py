"""Split, regroup and build Arrow batches."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def lengths_to_offsets(lengths) -> np.ndarray:
    """Convert lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def run_offsets(values: np.ndarray) -> np.ndarray:
    """Return the offsets that delimit runs of equal values."""
    if not len(values):
        return np.zeros(1, np.int64)
    return np.flatnonzero(np.concatenate([[True], values[1:] != values[:-1], [True]]))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each start and length into one array."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def to_list_array(offsets, values) -> pa.ListArray:
    """Build an Arrow list array from offsets and flat values."""
    return pa.ListArray.from_arrays(pa.array(np.asarray(offsets, np.int32)), values)


def slices_by_weight(weights, limit: int) -> Iterator[slice]:
    """Yield consecutive slices whose total weight, excluding the last item, is within ``limit``."""
    offsets = run_offsets(lengths_to_offsets(weights)[:-1] // limit)
    return (slice(start, stop) for start, stop in pairwise(offsets.tolist()))


def split_batches(
    batches: Iterable[pa.RecordBatch],
    text_col: str,
    max_bytes: int,
    min_row_bytes: int = 1,
) -> Iterator[pa.RecordBatch]:
    """Split batches to about ``max_bytes`` of text, counting at least ``min_row_bytes`` per row."""
    _release_unused_memory()
    for batch in batches:
        sizes = np.maximum(pc.binary_length(batch[text_col]).to_numpy(), min_row_bytes)
        yield from (
            batch[row_slice] for row_slice in slices_by_weight(sizes, max_bytes)
        )
    _release_unused_memory()


def rebatch_by_key(
    batches: Iterable[pa.RecordBatch], key_col: str
) -> Iterator[pa.RecordBatch]:
    """Regroup batches sorted by an integer key so that no key spans two batches."""
    pending: list[pa.RecordBatch] = []
    for batch in filter(len, batches):
        keys = batch[key_col].to_numpy()
        head_end = (
            np.searchsorted(keys, pending[0][key_col][0].as_py(), "right")
            if pending
            else 0
        )
        pending += [batch[:head_end]] if head_end else []
        if head_end < len(keys):
            tail_start = np.searchsorted(keys, keys[-1])
            if pending:
                yield pa.concat_batches(pending)
            if head_end < tail_start:
                yield batch[head_end:tail_start]
            pending = [batch[tail_start:]]
    if pending:
        yield pa.concat_batches(pending)


def _release_unused_memory() -> None:
    """Release pooled memory that a reused worker would otherwise retain between tasks."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()
