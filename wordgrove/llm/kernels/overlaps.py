"""Multiply two row blocks of a sparse binary matrix and threshold the product into graph edges."""

from __future__ import annotations

from fractions import Fraction

import numpy as np

from wordgrove.llm.kernels.batches import (
    lengths_to_offsets,
    concat_ranges,
    slices_by_weight,
)

LEFT, RIGHT, BOTH = 1, 2, 3
# Dense multiplication is cheaper for columns shared by at least this fraction of row pairs.
DENSE_SHARE = 1 / 64
CELLS_AT_ONCE = 2**21


def overlap_counts(
    grams: np.ndarray, lengths: np.ndarray, sides: np.ndarray
) -> np.ndarray:
    """Count the n-grams shared by each (left, right) row pair. All other entries are 0."""
    n = len(lengths)
    order = np.argsort(grams)
    rows = np.repeat(np.arange(n), lengths)[order]
    grams = grams[order]
    columns = np.cumsum(np.append(False, grams[1:] != grams[:-1]))
    is_left = sides & LEFT > 0
    is_right = sides & RIGHT > 0
    n_left, n_right = (
        np.bincount(columns, side[rows]).astype(int) for side in (is_left, is_right)
    )
    is_dense = n_left * n_right >= DENSE_SHARE * n * n
    product = np.zeros((n, n), np.int64)

    dense_mask = is_dense[columns]
    dense_rows = rows[dense_mask]
    dense_columns = np.cumsum(is_dense)[columns[dense_mask]] - 1
    tile_width = CELLS_AT_ONCE // n + 1
    for start in range(0, is_dense.sum(), tile_width):
        batch = slice(*np.searchsorted(dense_columns, [start, start + tile_width]))
        tile = np.zeros((n, dense_columns[batch][-1] - start + 1), np.float32)
        tile[dense_rows[batch], dense_columns[batch] - start] = 1
        product[np.ix_(is_left, is_right)] += (tile[is_left] @ tile[is_right].T).astype(
            np.int64
        )

    sparse_indices = np.flatnonzero(is_left[rows] & ~dense_mask)
    right_rows = rows[is_right[rows]]
    right_starts = lengths_to_offsets(n_right)
    for batch in slices_by_weight(n_right[columns[sparse_indices]], CELLS_AT_ONCE):
        left_rows = rows[sparse_indices[batch]]
        column = columns[sparse_indices[batch]]
        matched_rows = right_rows[concat_ranges(right_starts[column], n_right[column])]
        pairs = np.repeat(left_rows, n_right[column]) * n + matched_rows
        product += np.bincount(pairs, minlength=n * n).reshape(n, n)
    return product


def linked_pairs(
    overlaps: np.ndarray, sizes: np.ndarray, threshold: Fraction
) -> np.ndarray:
    """Return the symmetric adjacency matrix of pairs with Jaccard similarity >= ``threshold``."""
    numerator, denominator = threshold.as_integer_ratio()
    adjacency = overlaps * (numerator + denominator) >= numerator * (
        sizes[:, None] + sizes
    )
    np.fill_diagonal(adjacency, False)
    return adjacency | adjacency.T


def min_reachable_labels(adjacency: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Return the minimum label in each row's connected component."""
    while (
        (updated := np.where(adjacency, labels, labels[:, None]).min(axis=1)) != labels
    ).any():
        labels = updated
    return labels
