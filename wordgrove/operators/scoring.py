"""Score texts with saved ensembles."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, inline, lit, when

from wordgrove.functions.literals import literal_array, look_up
from wordgrove.functions.names import named
from wordgrove.functions.scores import (
    READING_ADVICE,
    ClassNames,
    boosted_probability,
    class_name,
    predicted_class,
)
from wordgrove.functions.text import NON_WORD, lower_case, tokens
from wordgrove.operators import routing
from wordgrove.operators.catalog import ModelCatalog, ModelInfo
from wordgrove.settings import FOREST, KINDS


class Scorer:
    """Loads a set of models once and scores any number of DataFrames or micro-batches.

    Each row selects its model with a ``model_id`` column, so rows for different models are scored
    in a single pass. Rows with a null text or an unknown model id get null scores. A text with no
    in-vocabulary terms is scored with all term counts set to 0.
    """

    def __init__(self, models: Sequence[ModelInfo], described_nodes: DataFrame) -> None:
        self.models = list(models)
        tree_counts = {model.model_id: model.n_trees for model in models}
        self._router = routing.choose_router(described_nodes, tree_counts)

    @classmethod
    def current(cls, catalog: ModelCatalog, kinds: Sequence[str] = KINDS) -> Scorer:
        """Load the current model of each kind; raise if a model or its vocabulary is missing."""
        return cls([catalog.current(kind) for kind in kinds], catalog.described_nodes())

    @classmethod
    def every_model(cls, catalog: ModelCatalog) -> Scorer:
        """Load all models in the catalog."""
        return cls(catalog.history, catalog.described_nodes())

    @property
    def is_in_memory(self) -> bool:
        """Whether the models are broadcast, so the scorer stays valid after scratch cleanup."""
        return isinstance(self._router, routing.BroadcastRouter)

    def for_each_model(self, df: DataFrame) -> DataFrame:
        """Replicate each row once per model, adding ``model_id`` and ``model_kind``."""
        models = [
            {"model_id": model.model_id, "model_kind": model.kind}
            for model in self.models
        ]
        return df.select(
            "*",
            inline(
                literal_array(models, "struct<model_id: bigint, model_kind: string>")
            ),
        )

    def for_asked_kind(self, df: DataFrame) -> DataFrame:
        """Add the ``model_id`` of the latest loaded model matching each row's ``model_kind``."""
        resolved_id = lit(None).cast("bigint")
        for kind, model_id in {
            model.kind: model.model_id for model in self.models
        }.items():
            resolved_id = when(F.col("model_kind") == kind, model_id).otherwise(
                resolved_id
            )
        return df.withColumn("model_id", resolved_id)

    def score(self, df: DataFrame, text_col: str) -> DataFrame:
        """Add the ``raw`` score, the ``probability`` of class 1 and the ``prediction``."""
        return self._score(df, {"": self._question(text_col, F.col("model_id"))})

    def score_each(self, df: DataFrame, text_col: str) -> DataFrame:
        """:meth:`score` every row with every model."""
        return self.score(self.for_each_model(df), text_col)

    def score_side_by_side(
        self, df: DataFrame, text_col: str, prefixes: Mapping[str, str]
    ) -> DataFrame:
        """Add the :meth:`score` columns once per model kind, using that kind's prefix."""
        inputs = {
            prefixes[model.kind]: self._question(text_col, lit(model.model_id))
            for model in self.models
        }
        return self._score(df, inputs)

    def answer(
        self, df: DataFrame, text_col: str, class_names: ClassNames = READING_ADVICE
    ) -> DataFrame:
        """Add the :meth:`score` columns and ``answer``, the name of the predicted class."""
        scored = self.score(df, text_col)
        return scored.withColumn("answer", class_name(F.col("prediction"), class_names))

    def with_leaves(self, df: DataFrame, text_col: str) -> DataFrame:
        """Add ``leaves``, the ``node_no`` of the leaf the text reaches in each tree."""
        inputs = {"leaves": self._question(text_col, F.col("model_id"))}
        return self._router.route(df, routing.LEAVES, inputs)

    def with_running_scores(self, df: DataFrame, text_col: str) -> DataFrame:
        """Add ``running_scores``, the cumulative raw score after each tree."""
        inputs = {"running_scores": self._question(text_col, F.col("model_id"))}
        return self._router.route(df, routing.RUNNING_SCORES, inputs)

    def words(self, text_col: str) -> Column:
        """Tokenize the text using the separator that the row's model was trained with."""
        return self._question(text_col, F.col("model_id")).words

    def _score(
        self, df: DataFrame, inputs: Mapping[str, routing.RoutingInput]
    ) -> DataFrame:
        """Score each entry in ``inputs``, using its key as the output column prefix."""
        raw_score_inputs = {
            f"{prefix}raw": input_cols for prefix, input_cols in inputs.items()
        }
        df = self._router.route(df, routing.RAW_SCORE, raw_score_inputs)
        forest_sizes = {m.model_id: m.n_trees for m in self.models if m.kind == FOREST}
        score_cols = {}
        for prefix, input_cols in inputs.items():
            raw = F.col(f"{prefix}raw")
            mean_vote = raw / look_up(input_cols.model_id, forest_sizes, "int")
            probability = coalesce(mean_vote, boosted_probability(raw))
            score_cols[f"{prefix}raw"] = raw
            score_cols[f"{prefix}probability"] = probability
            score_cols[f"{prefix}prediction"] = predicted_class(probability)
        passthrough_cols = [
            named(name) for name in df.columns if name not in score_cols
        ]
        return df.select(
            *passthrough_cols, *[col.alias(name) for name, col in score_cols.items()]
        )

    def _question(self, text_col: str, model_id: Column) -> routing.RoutingInput:
        text = named(text_col)
        words = tokens(text)
        custom_separators = {m.separator for m in self.models} - {NON_WORD}
        for separator in sorted(custom_separators):
            ids = [
                model.model_id for model in self.models if model.separator == separator
            ]
            words = when(model_id.isin(ids), tokens(text, separator)).otherwise(words)
        return routing.RoutingInput(
            model_id, words, None if custom_separators else lower_case(text)
        )
