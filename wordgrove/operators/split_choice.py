"""Select the best split for each node in a tree level from the level's histogram.

A histogram has one row per node (``slot``) and split candidate (``mark``), with statistics summed
over the node's samples that match the candidate. Its size scales with the model, not the data.
This module also runs on executors and is pickled by value, so they do not need the library.
"""

from __future__ import annotations

import sys
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])

SUMS = ("weight", "total", "squares")
# Sentinel added to every sample, so its histogram row holds the node totals.
ALL_SAMPLES_MARK = -1
LEVEL_SCHEMA = ", ".join(
    [
        "slot bigint",
        "mark bigint",
        "gain double",
        "left_mean double",
        "right_mean double",
    ]
    + [f"{prefix}{name} double" for prefix in ("", "right_") for name in SUMS]
)


def _entropy(share: np.ndarray) -> np.ndarray:
    return -sum(p * np.log2(np.where(p > 0, p, 1)) for p in (share, 1 - share))


# Impurity to minimize, as a function of the mean target. Variance omits a constant term.
_IMPURITIES: dict[str, Callable[[np.ndarray], np.ndarray]] = {
    "gini": lambda share: 2 * share * (1 - share),
    "entropy": _entropy,
    "variance": lambda mean: -mean * mean,
}


@dataclass(frozen=True)
class SplitRule:
    """Criteria for selecting a node's split.

    Splits within the combined absolute and relative tolerance of the best are treated as tied.
    Ties go to the smallest ``mark``, so the tree does not depend on floating-point summation
    order. A node is split only if the gain exceeds ``min_gain``.
    """

    impurity: str
    tolerance: float = 0.0
    relative_tolerance: float = 0.0
    min_gain: float = 1e-12

    def choose(self, histogram: pa.Table) -> pa.Table:
        """Return one ``LEVEL_SCHEMA`` row per node with its best split.

        Leaves have a null ``mark`` and store their mean in ``left_mean``.
        """
        slots, candidates, right = _sorted_arrays(histogram)
        offsets = np.flatnonzero(candidates == ALL_SAMPLES_MARK)
        node_idx = np.cumsum(candidates == ALL_SAMPLES_MARK) - 1
        totals = right[:, offsets]
        impurity = _IMPURITIES[self.impurity]
        left = totals[:, node_idx] - right
        weighted = left[0] * impurity(_mean(left)) + right[0] * impurity(_mean(right))
        split_impurity = np.where(
            left[0] > 0, weighted / totals[0, node_idx], np.finfo(float).max / 2
        )
        min_impurity = np.minimum.reduceat(split_impurity, offsets)
        node_impurity = impurity(_mean(totals))
        tie_cutoff = (
            min_impurity
            + self.tolerance
            + self.relative_tolerance * np.abs(min_impurity)
        )
        tied_idx = np.flatnonzero(split_impurity <= tie_cutoff[node_idx])
        best_idx = tied_idx[np.searchsorted(tied_idx, offsets)]
        is_leaf = (left[0, best_idx] <= 0) | (
            node_impurity - min_impurity <= self.min_gain
        )
        columns = {
            "slot": slots[offsets],
            "mark": pa.array(candidates[best_idx], mask=is_leaf),
            "gain": pa.array(node_impurity - split_impurity[best_idx], mask=is_leaf),
            "left_mean": np.where(is_leaf, _mean(totals), _mean(left[:, best_idx])),
            "right_mean": _mean(right[:, best_idx]),
        }
        right_sums = {
            f"right_{name}": sums for name, sums in zip(SUMS, right[:, best_idx])
        }
        return pa.table(columns | dict(zip(SUMS, totals)) | right_sums)


def with_left_children(right_children: pa.Table, parents: pa.Table) -> pa.Table:
    """Build a level's full histogram by subtraction: left child = parent - right child."""
    slots, candidates, sums = _sorted_arrays(right_children)
    parent_slots, parent_candidates, parent_sums = _sorted_arrays(parents)
    is_split = np.isin(2 * parent_slots + 1, slots)
    parts = [
        _build_histogram_table(slots, candidates, sums),
        _build_histogram_table(slots - 1, candidates, -sums),
        _build_histogram_table(
            2 * parent_slots[is_split],
            parent_candidates[is_split],
            parent_sums[:, is_split],
        ),
    ]
    groups = pa.concat_tables(parts).group_by(["slot", "mark"], use_threads=False)
    merged = groups.aggregate([(name, "sum") for name in SUMS]).rename_columns(
        parts[0].column_names
    )
    return merged.filter(merged["weight"].to_numpy() > 0)


def _sorted_arrays(histogram: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    ordered = histogram.sort_by([("slot", "ascending"), ("mark", "ascending")])
    slots, candidates, *sums = (
        ordered[name].to_numpy() for name in ("slot", "mark", *SUMS)
    )
    return slots, candidates, np.array(sums)


def _build_histogram_table(
    slots: np.ndarray, candidates: np.ndarray, sums: np.ndarray
) -> pa.Table:
    return pa.table({"slot": slots, "mark": candidates, **dict(zip(SUMS, sums))})


def _mean(sums: np.ndarray) -> np.ndarray:
    return sums[1] / np.maximum(sums[0], 1)
