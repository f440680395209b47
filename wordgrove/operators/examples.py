"""Training sets: the distinct count vectors of a corpus, each with its class counts."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, explode, size

from wordgrove.errors import InsufficientTrainingDataError
from wordgrove.functions.vectors import marks
from wordgrove.operators.features import FeatureModel, fit_features
from wordgrove.settings import VocabularySettings
from wordgrove.sources.scratch import materialize


@dataclass(frozen=True, eq=False)
class TrainingSet:
    """Materialized training examples with ``features``, ``marks``, ``n_rows`` and ``n_positive``.

    Texts that differ only in out-of-vocabulary words share a vector, so there are far fewer
    examples than input rows. The aggregation is lossless for tree training. ``n_tokens`` is the
    total number of ``marks`` elements across all examples, and ``n_marks`` is the distinct count.
    """

    features: FeatureModel
    examples: DataFrame
    n_examples: int
    n_rows: int
    n_positive: int
    n_tokens: int
    n_marks: int

    @classmethod
    def with_features(
        cls, text_counts: DataFrame, feature_model: FeatureModel
    ) -> TrainingSet:
        """Vectorize a tally of texts with an existing feature model."""
        vectors = (
            feature_model.transform(text_counts, "text")
            .groupBy("features")
            .agg(
                F.sum("n_rows").alias("n_rows"), F.sum("n_positive").alias("n_positive")
            )
        )
        examples = materialize(
            vectors.withColumn("marks", marks(col("features"))), "examples"
        )
        totals = map(F.sum, ("n_rows", "n_positive", size("marks")))
        n_marks = examples.select(explode("marks").alias("mark")).agg(
            count_distinct("mark")
        )
        stats = examples.agg(count("*"), *totals).select("*", n_marks.scalar()).first()
        if not stats[0]:
            raise InsufficientTrainingDataError("there are no clean rows to train on")
        return cls(feature_model, examples, *stats)

    @classmethod
    def with_own_vocabulary(
        cls,
        text_counts: DataFrame,
        settings: VocabularySettings = VocabularySettings(),
        excluded_words: DataFrame | None = None,
    ) -> TrainingSet:
        """Fit a vocabulary on the texts and vectorize them, scanning the source only once."""
        text_counts = materialize(text_counts, "tally")
        return cls.with_features(
            text_counts, fit_features(text_counts, settings, excluded_words)
        )
