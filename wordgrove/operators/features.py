"""The feature model: a frozen way to turn text into word-count vectors."""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.ml import PipelineModel
from pyspark.ml.feature import CountVectorizerModel, RegexTokenizer, StopWordsRemover
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, coalesce, col

from wordgrove.errors import (
    EmptyVocabularyError,
    InvalidSettingError,
    MissingModelError,
)
from wordgrove.functions.text import NON_WORD, remove_words
from wordgrove.operators.vocabulary import select_vocabulary
from wordgrove.operators.words import tokenize
from wordgrove.settings import MAX_TERMS, VocabularySettings
from wordgrove.sources.small_tables import collect_small_table


@dataclass(frozen=True)
class FeatureModel:
    """A token separator, stop words and a vocabulary; feature ``i`` counts ``terms[i]``.

    Stop words only affect the ``filtered`` column. They are still counted as features unless they
    were excluded when the vocabulary was fitted.
    """

    terms: tuple[str, ...]
    stop_words: tuple[str, ...] = ()
    separator: str = NON_WORD

    @classmethod
    def from_tables(
        cls,
        vocabulary: DataFrame,
        stop_words: DataFrame | None = None,
        separator: str = NON_WORD,
    ) -> FeatureModel:
        """Build a model from a vocabulary (``term_index``, ``term``) and stop words (``word``)."""
        terms = _collect_ordered_terms(vocabulary)
        if not terms:
            raise MissingModelError("there is no saved vocabulary")
        if stop_words is None:
            return cls(terms, (), separator)
        stop_word_table = collect_small_table(
            stop_words.select("word").dropna(), MAX_TERMS, "stop words"
        )
        words = {word.lower() for word in stop_word_table["word"].to_pylist()}
        return cls(terms, tuple(sorted(words)), separator)

    @classmethod
    def from_stages(cls, pipeline: PipelineModel) -> FeatureModel:
        """Build a model from MLlib's tokenizer, optional stop-word remover and count vectorizer."""
        stages = {type(stage): stage for stage in pipeline.stages}
        tokenizer = stages.get(RegexTokenizer)
        vectorizer = stages.get(CountVectorizerModel)
        if tokenizer is None or vectorizer is None:
            raise MissingModelError(
                "the model lacks a RegexTokenizer or a CountVectorizerModel"
            )
        is_supported = (
            tokenizer.getGaps()
            and tokenizer.getToLowercase()
            and tokenizer.getMinTokenLength() == 1
            and vectorizer.getMinTF() == 1
            and not vectorizer.getBinary()
        )
        if not is_supported:
            raise InvalidSettingError(
                "only raw counts of lower-cased, split words are supported"
            )
        remover = stages.get(StopWordsRemover)
        words = {word.lower() for word in remover.getStopWords()} if remover else ()
        return cls(
            tuple(vectorizer.vocabulary), tuple(sorted(words)), tokenizer.getPattern()
        )

    def to_stages(self, text_col: str) -> PipelineModel:
        """Export the model as a standard MLlib pipeline that loads without this library."""
        tokenizer = RegexTokenizer(
            inputCol=text_col, outputCol="words", pattern=self.separator
        )
        remover = StopWordsRemover(
            inputCol="words",
            outputCol="filtered",
            stopWords=list(self.stop_words),
            locale="en_US",
        )
        return PipelineModel([tokenizer, remover, self._vectorizer])

    def transform(self, df: DataFrame, text_col: str) -> DataFrame:
        """Add ``words``, ``filtered`` and sparse ``features``. Null text is treated as empty."""
        empty_array = array().cast("array<string>")
        tokenized_df = (
            tokenize(df, text_col, self.separator)
            .withColumn("words", coalesce("words", empty_array))
            .withColumn("filtered", remove_words(col("words"), self.stop_words))
        )
        return self._vectorizer.transform(tokenized_df.drop("features")).withMetadata(
            "features", {}
        )

    @cached_property
    def _vectorizer(self) -> CountVectorizerModel:
        return CountVectorizerModel.from_vocabulary(
            list(self.terms), "words", "features"
        )


def fit_features(
    text_counts: DataFrame,
    settings: VocabularySettings = VocabularySettings(),
    excluded_words: DataFrame | None = None,
) -> FeatureModel:
    """Fit a feature model on a tally of texts, leaving out the words in ``excluded``."""
    terms = _collect_ordered_terms(
        select_vocabulary(text_counts, settings, excluded_words)
    )
    if not terms:
        raise EmptyVocabularyError(settings.min_df)
    return FeatureModel(terms, separator=settings.separator)


def _collect_ordered_terms(vocabulary: DataFrame) -> tuple[str, ...]:
    entries = collect_small_table(
        vocabulary.select("term_index", "term"), MAX_TERMS, "vocabulary terms"
    )
    return tuple(entries.sort_by("term_index")["term"].to_pylist())
