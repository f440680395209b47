"""Hyperparameters for vocabularies, random forests and gradient-boosted trees."""

from __future__ import annotations

from dataclasses import dataclass
from typing import ClassVar

from wordgrove.errors import InvalidSettingError
from wordgrove.functions.impurity import IMPURITIES
from wordgrove.functions.text import NON_WORD

FOREST = "rf"
BOOSTED = "gbt"
KINDS = (FOREST, BOOSTED)

SEED = 100
TEST_FRACTION = 0.3

MAX_DEPTH = 30
MAX_TREES = 2**31 - 1
# Cap the vocabulary size because every vectorization task holds it in memory.
MAX_TERMS = 1_000_000


@dataclass(frozen=True)
class VocabularySettings:
    """Settings for selecting the ``max_terms`` most frequent terms in at least ``min_df`` rows.

    A ``min_df`` below 1 is a fraction of all rows. ``separator`` is the token delimiter regex.
    """

    min_df: float = 100
    max_terms: int = 10_000
    separator: str = NON_WORD

    def __post_init__(self) -> None:
        _require_int_in_range("max_terms", self.max_terms, 1, MAX_TERMS)
        if not self.min_df >= 0:
            raise InvalidSettingError(
                f"min_df must not be negative, got {self.min_df!r}"
            )


@dataclass(frozen=True)
class ForestSettings:
    """Settings for a random forest with a bootstrap sample per tree and sqrt(n) features per node.

    As in MLlib, a single-tree forest considers all features.
    """

    kind: ClassVar[str] = FOREST

    num_trees: int = 20
    max_depth: int = 5
    impurity: str = "gini"
    seed: int = SEED

    def __post_init__(self) -> None:
        _require_int_in_range("num_trees", self.num_trees, 1, MAX_TREES)
        _require_int_in_range("max_depth", self.max_depth, 0, MAX_DEPTH)
        if self.impurity not in IMPURITIES:
            raise InvalidSettingError(
                f"impurity must be gini or entropy, got {self.impurity!r}"
            )

    @property
    def n_trees(self) -> int:
        """The number of trees, under a name common to both model kinds."""
        return self.num_trees

    @property
    def tree_weights(self) -> list[float]:
        """Uniform weights of 1.0 per tree."""
        return [1.0] * self.num_trees


@dataclass(frozen=True)
class BoostingSettings:
    """Settings for gradient-boosted least-squares trees with logistic loss and no subsampling."""

    kind: ClassVar[str] = BOOSTED

    max_iter: int = 20
    max_depth: int = 5
    step_size: float = 0.1
    seed: int = SEED

    def __post_init__(self) -> None:
        _require_int_in_range("max_iter", self.max_iter, 1, MAX_TREES)
        _require_int_in_range("max_depth", self.max_depth, 0, MAX_DEPTH)
        if not 0 < self.step_size <= 1:
            raise InvalidSettingError(
                f"step_size must be in (0, 1], got {self.step_size!r}"
            )

    @property
    def n_trees(self) -> int:
        """The number of trees, under a name common to both model kinds."""
        return self.max_iter

    @property
    def tree_weights(self) -> list[float]:
        """Weights of 1.0 for the first tree and ``step_size`` for each subsequent tree."""
        return [1.0] + [float(self.step_size)] * (self.max_iter - 1)


ModelSettings = ForestSettings | BoostingSettings


def _require_int_in_range(
    name: str, value: object, min_value: int, max_value: int
) -> None:
    if not isinstance(value, int) or not min_value <= value <= max_value:
        raise InvalidSettingError(
            f"{name} must be a whole number from {min_value} to {max_value}, got {value!r}"
        )
