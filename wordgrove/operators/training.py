"""Fit a random forest or gradient-boosted trees on a training set.

By default, :mod:`wordgrove.operators.sparse_ensembles` trains the trees. It uses the same algorithm
at every data size, and its cost scales with the number of tokens. MLlib is opt-in because it stores
one bin per row and feature, so a 40-byte title takes 40 kB with a vocabulary of 10,000 terms.
"""

from __future__ import annotations

import math
import time
from dataclasses import dataclass
from typing import Literal

from pyspark.ml.classification import (
    GBTClassificationModel,
    GBTClassifier,
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    explode,
    least,
    lit,
    posexplode,
    sequence,
    xxhash64,
)

from wordgrove.errors import InvalidSettingError
from wordgrove.operators import sparse_ensembles
from wordgrove.operators.catalog import ModelCatalog
from wordgrove.operators.examples import TrainingSet
from wordgrove.operators.features import FeatureModel
from wordgrove.settings import BOOSTED, FOREST, ModelSettings
from wordgrove.sources.scratch import scratch_path
from wordgrove.sources.small_tables import create_literal_table
from wordgrove.sources.tables import SCHEMAS

Engine = Literal["sparse", "mllib"]
ENGINES = ("sparse", "mllib")

# MLlib's per-row memory overhead in addition to the feature bins, measured in cells.
_ROW_OVERHEAD = 50
# Use small partitions up to this partition count, then let them grow up to the large size.
_FEW_PARTITIONS = 8
_SMALL_PARTITION_CELLS = 4_000_000
_LARGE_PARTITION_CELLS = 32_000_000
_COPIES_PER_CHUNK = 10_000
# A bootstrap sample of n rows is empty with probability exp(-n), negligible at this size or above.
_ROWS_FOR_SURE_DRAW = 60
_TWO_CLASSES = {"ml_attr": {"type": "nominal", "num_vals": 2}}


@dataclass(frozen=True, eq=False)
class Classifier:
    """A fitted ensemble together with the feature model that it was trained on."""

    kind: str
    tree_weights: list[float]
    nodes: DataFrame
    features: FeatureModel

    @classmethod
    def from_mllib(
        cls,
        spark: SparkSession,
        model: RandomForestClassificationModel | GBTClassificationModel,
        features: FeatureModel,
    ) -> Classifier:
        """Convert a fitted MLlib ensemble by saving it, the only public way to read its nodes."""
        if model.numClasses != 2 or model.numFeatures != len(features.terms):
            raise InvalidSettingError(
                f"expected 2 classes and {len(features.terms)} features, but the model has "
                f"{model.numClasses} and {model.numFeatures}"
            )
        is_forest = isinstance(model, RandomForestClassificationModel)
        path = scratch_path(spark, "mllib-model")
        model.save(path)
        impurity_stats = col("impurityStats")
        n_rows = (
            impurity_stats[0] + impurity_stats[1] if is_forest else impurity_stats[0]
        )
        nodes = (
            spark.read.parquet(f"{path}/data")
            .select("treeID", "nodeData.*")
            .select(
                col("treeID").alias("tree_no"),
                col("id").alias("node_no"),
                "prediction",
                "impurity",
                impurity_stats.alias("impurity_stats"),
                n_rows.cast("bigint").alias("raw_count"),
                "gain",
                col("leftChild").alias("left_child"),
                col("rightChild").alias("right_child"),
                col("split.featureIndex").alias("feature_index"),
                col("split.leftCategoriesOrThreshold").alias("thresholds"),
            )
        )
        return cls(
            FOREST if is_forest else BOOSTED, list(model.treeWeights), nodes, features
        )

    def first_trees(self, n_trees: int) -> Classifier:
        """Return the ensemble truncated to its first ``n_trees`` trees."""
        nodes = self.nodes.filter(col("tree_no") < n_trees)
        return Classifier(self.kind, self.tree_weights[:n_trees], nodes, self.features)

    def as_catalog(
        self, model_id: int = 1, saved_at: int | None = None
    ) -> ModelCatalog:
        """Return a catalog containing this model, using ``model_id`` as its vocabulary ID too.

        ``saved_at`` is in microseconds since the epoch, and defaults to now.
        """
        spark = self.nodes.sparkSession
        saved_at = time.time_ns() // 1000 if saved_at is None else saved_at
        vocab_id = model_id
        separator = self.features.separator
        model_row = (
            model_id,
            self.kind,
            vocab_id,
            saved_at,
            self.tree_weights,
            separator,
        )
        term_rows = [
            (vocab_id, index, term) for index, term in enumerate(self.features.terms)
        ]
        return ModelCatalog(
            models=create_literal_table(spark, SCHEMAS["saved_models"], [model_row]),
            nodes=self.nodes.select(
                lit(model_id).cast("bigint").alias("model_id"), "*"
            ),
            terms=create_literal_table(
                spark, SCHEMAS["saved_terms"], term_rows
            ).coalesce(1),
        )


def fit_classifier(
    training: TrainingSet, settings: ModelSettings, engine: Engine = "sparse"
) -> Classifier:
    """Fit the configured ensemble on the full training set."""
    if engine not in ENGINES:
        raise InvalidSettingError(f"engine must be one of {ENGINES}, got {engine!r}")
    if engine == "mllib":
        nodes = _fit_with_mllib(training, settings).nodes
    elif settings.kind == FOREST:
        nodes = sparse_ensembles.grow_forest(training, settings)
    else:
        nodes = sparse_ensembles.grow_boosted(training, settings)
    if settings.kind == FOREST and training.n_rows < _ROWS_FOR_SURE_DRAW:
        nodes = _fill_empty_trees(nodes, training, settings.num_trees)
    return Classifier(settings.kind, settings.tree_weights, nodes, training.features)


def _fill_empty_trees(
    nodes: DataFrame, training: TrainingSet, n_trees: int
) -> DataFrame:
    """Replace each tree whose bootstrap sample was empty with a single majority-class leaf."""
    counts = [float(training.n_rows - training.n_positive), float(training.n_positive)]
    leaf = (
        0,
        float(counts[1] > counts[0]),
        0.0,
        counts,
        training.n_rows,
        -1.0,
        -1,
        -1,
        -1,
        [],
    )
    leaves = [(0, tree_no, *leaf) for tree_no in range(n_trees)]
    fallback_nodes = create_literal_table(
        nodes.sparkSession, SCHEMAS["saved_nodes"], leaves
    ).drop("model_id")
    nonempty_nodes = nodes.filter("raw_count > 0")
    return nonempty_nodes.unionByName(
        fallback_nodes.join(nonempty_nodes, "tree_no", "left_anti")
    )


def _estimate_mllib_cells(training: TrainingSet, settings: ModelSettings) -> int:
    n_inputs = training.n_rows
    if settings.kind == BOOSTED:
        n_inputs = min(n_inputs, 2 * training.n_examples)
    return n_inputs * (len(training.features.terms) + _ROW_OVERHEAD)


def _partition_count(n_cells: int) -> int:
    n_small_partitions = min(
        math.ceil(n_cells / _SMALL_PARTITION_CELLS), _FEW_PARTITIONS
    )
    return max(2, n_small_partitions, math.ceil(n_cells / _LARGE_PARTITION_CELLS))


def _fit_with_mllib(training: TrainingSet, settings: ModelSettings) -> Classifier:
    n_partitions = _partition_count(_estimate_mllib_cells(training, settings))
    rows_per_class = array(col("n_rows") - col("n_positive"), "n_positive")
    df = training.examples.select(
        "features", posexplode(rows_per_class).alias("label", "n")
    )
    df = df.filter("n > 0").withMetadata("label", _TWO_CLASSES)
    if settings.kind == FOREST:
        # Bootstrapping must sample rows independently; a weighted row would be sampled as a unit.
        df = _replicate_rows(df)
        estimator = RandomForestClassifier(
            numTrees=settings.num_trees, impurity=settings.impurity
        )
    else:
        estimator = GBTClassifier(
            maxIter=settings.max_iter, stepSize=settings.step_size, weightCol="n"
        )
    estimator.setMaxDepth(settings.max_depth).setSeed(settings.seed)

    # MLlib samples by position within a partition. Partitioning and sorting by a row hash keeps
    # sampling deterministic across clusters and when a lost partition is recomputed.
    row_hash = xxhash64("features", "label", "n")
    partitioned_df = (
        df.repartition(n_partitions, row_hash).sortWithinPartitions(row_hash).persist()
    )
    try:
        model = estimator.fit(partitioned_df)
    finally:
        partitioned_df.unpersist()
    return Classifier.from_mllib(df.sparkSession, model, training.features)


def _replicate_rows(df: DataFrame) -> DataFrame:
    """Replicate each row ``n`` times, overwriting ``n`` with the 1-based copy number.

    Frequent rows are spread across tasks to avoid skew. The rows are still sparse, so one task per
    core is enough. One task per dense partition would make the number of blocks in the next
    shuffle quadratic in the partition count.
    """
    start, n = col("first"), col("n")
    return (
        df.withColumn("first", explode(sequence(lit(1), n, lit(_COPIES_PER_CHUNK))))
        .repartition(
            df.sparkSession.sparkContext.defaultParallelism, "features", "first"
        )
        .withColumn(
            "n", explode(sequence(start, least(start + _COPIES_PER_CHUNK - 1, n)))
        )
        .drop("first")
    )
