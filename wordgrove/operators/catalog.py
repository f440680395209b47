"""Model catalog that stores trained ensembles in three tables: models, nodes and terms."""

from __future__ import annotations

import time
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property, reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    desc,
    get,
    lit,
    posexplode,
    size,
    try_divide,
    unix_micros,
    when,
)

from wordgrove.errors import MissingModelError
from wordgrove.functions.literals import literal_array
from wordgrove.functions.text import NON_WORD
from wordgrove.operators.features import FeatureModel
from wordgrove.settings import FOREST
from wordgrove.sources.small_tables import collect_small_table

# Jobs that use all models at once collect one small metadata row per model to the driver.
MAX_MODELS = 100_000

TREE_KEY = ["model_id", "tree_no"]
NODE_KEY = [*TREE_KEY, "node_no"]


class ModelInfo(NamedTuple):
    """Model metadata. ``saved_at`` is in microseconds since the epoch."""

    model_id: int
    kind: str
    n_trees: int
    saved_at: int
    separator: str


@dataclass(frozen=True, eq=False)
class ModelCatalog:
    """A collection of classifiers, each linked to its training vocabulary.

    The schemas match ``saved_models``, ``saved_nodes`` and ``saved_terms`` in
    :mod:`wordgrove.sources.tables`. A tree's nodes are numbered in pre-order, left child first.
    """

    models: DataFrame
    nodes: DataFrame
    terms: DataFrame

    @classmethod
    def combine(cls, catalogs: Sequence[ModelCatalog]) -> ModelCatalog:
        """Union the catalogs. Their model and vocabulary ids must not overlap."""
        tables = zip(
            *[(catalog.models, catalog.nodes, catalog.terms) for catalog in catalogs]
        )
        return cls(*[reduce(DataFrame.unionByName, dfs) for dfs in tables])

    def renumbered(self, factor: int, offset: int) -> ModelCatalog:
        """Return the catalog with model and vocabulary ids remapped to ``id * factor + offset``."""

        def remap_ids(df: DataFrame) -> DataFrame:
            id_cols = [name for name in ("model_id", "vocab_id") if name in df.columns]
            return df.withColumns(
                {name: col(name) * factor + offset for name in id_cols}
            )

        if (factor, offset) == (1, 0):
            return self
        return ModelCatalog(
            remap_ids(self.models), remap_ids(self.nodes), remap_ids(self.terms)
        )

    @cached_property
    def history(self) -> list[ModelInfo]:
        """Metadata for all models, oldest first; each supersedes the previous one of its kind."""
        summaries = collect_small_table(self._summaries(), MAX_MODELS, "models")
        models = [ModelInfo(**row) for row in summaries.to_pylist()]
        return sorted(models, key=lambda model: (model.saved_at, model.model_id))

    def current(self, kind: str) -> ModelInfo:
        """Return the latest model of the given kind without collecting the full history."""
        candidates = self._summaries().filter(col("kind") == kind)
        latest = candidates.orderBy(desc("saved_at"), desc("model_id")).first()
        if latest is None:
            raise MissingModelError(f"there is no saved model of kind {kind!r}")
        return ModelInfo(*latest)

    def only(self, model_ids: Sequence[int]) -> ModelCatalog:
        """Filter the catalog to the given models and their vocabularies."""
        is_selected = col("model_id").isin(list(model_ids))
        models = self.models.filter(is_selected)
        terms = self.terms.join(models, "vocab_id", "left_semi")
        return ModelCatalog(models, self.nodes.filter(is_selected), terms)

    def next_id_and_time(self) -> tuple[int, int]:
        """Return an unused model/vocabulary id and a ``saved_at`` later than any existing one."""
        existing = self.models.select(
            "model_id", unix_micros("saved_at").alias("saved_at")
        )
        existing = existing.union(self.terms.select("vocab_id", lit(0)))
        max_id, max_saved_at = existing.agg(
            F.max("model_id"), F.max("saved_at")
        ).first()
        return (max_id or 0) + 1, max((max_saved_at or 0) + 1, time.time_ns() // 1000)

    def newest_features(self) -> FeatureModel:
        """Build a feature model from the latest vocabulary and its models' token separator."""
        row = (
            self.models.filter(_has_latest_vocabulary(self.terms))
            .select("separator")
            .first()
        )
        separator = row.separator if row and row.separator else NON_WORD
        return FeatureModel.from_tables(
            get_latest_vocabulary(self.terms), separator=separator
        )

    def described_nodes(self) -> DataFrame:
        """Enrich the output of :func:`normalize_nodes` with tree metadata, ``term`` and ``vote``.

        The vote is the node's contribution to the raw score when traversal ends there: the
        class 1 fraction for a forest, or the weighted prediction for boosted trees.
        """
        terms = self.terms.withColumnRenamed("term_index", "feature_index")
        negative = get("impurity_stats", 0)
        positive = get("impurity_stats", 1)
        positive_rate = coalesce(try_divide(positive, negative + positive), lit(0.5))
        vote = when(col("model_kind") == FOREST, positive_rate)
        return (
            normalize_nodes(self.nodes)
            .join(explode_trees(self.models), TREE_KEY)
            .join(terms, ["vocab_id", "feature_index"], "left")
            .withColumn("vote", vote.otherwise(col("tree_weight") * col("prediction")))
        )

    def _summaries(self) -> DataFrame:
        return self.models.select(
            "model_id",
            col("model_kind").alias("kind"),
            size("tree_weights").alias("n_trees"),
            unix_micros("saved_at").alias("saved_at"),
            coalesce("separator", lit(NON_WORD)).alias("separator"),
        )


def explode_trees(models: DataFrame) -> DataFrame:
    """Return one row per tree, with its ``model_kind``, ``vocab_id`` and ``tree_weight``."""
    weights = posexplode("tree_weights").alias("tree_no", "tree_weight")
    return models.select("model_id", "model_kind", "vocab_id", weights)


def normalize_nodes(nodes: DataFrame) -> DataFrame:
    """Add ``is_leaf`` and ``threshold``, and set split-only columns to null for leaves."""
    is_split = col("left_child") >= 0
    return nodes.withColumns(
        {
            "is_leaf": ~is_split,
            "feature_index": when(is_split, col("feature_index")),
            "threshold": when(is_split, get("thresholds", 0)),
            "gain": when(is_split, col("gain")),
        }
    ).drop("thresholds")


def get_latest_vocabulary(terms: DataFrame) -> DataFrame:
    """Return ``term_index`` and ``term`` for the saved vocabulary with the highest id."""
    return terms.filter(_has_latest_vocabulary(terms)).select("term_index", "term")


def model_id_as_of(
    history: Sequence[ModelInfo], kind: Column, timestamp: Column
) -> Column:
    """Return the id of the latest ``kind`` model saved at or before ``timestamp``, or null if none.

    This is an as-of join implemented as a per-row binary search. Joining on the model kind
    instead would shuffle all rows into just two partitions.
    """
    model_id = lit(None).cast("bigint")
    for kind_name in sorted({model.kind for model in history}):
        models = [model for model in history if model.kind == kind_name]
        n_saved = _bisect_right(
            [model.saved_at for model in models], unix_micros(timestamp)
        )
        ids = literal_array([model.model_id for model in models], "bigint")
        model_id = when(kind == kind_name, get(ids, n_saved - 1)).otherwise(model_id)
    return model_id


def _has_latest_vocabulary(terms: DataFrame) -> Column:
    return col("vocab_id") == terms.agg(F.max("vocab_id")).scalar()


def _bisect_right(ascending: Sequence[int], value: Column) -> Column:
    values = literal_array(ascending, "bigint")
    steps = [1 << bit for bit in reversed(range(len(ascending).bit_length()))]
    return aggregate(
        literal_array(steps, "int"),
        lit(0),
        lambda acc, step: when(
            get(values, acc + step - 1) <= value, acc + step
        ).otherwise(acc),
    )
