"""Jobs that prepare labelled data: cleaning, importing, exporting and fitting features."""

from __future__ import annotations

from contextlib import ExitStack
from dataclasses import dataclass, replace
from functools import cached_property, partial

from pyspark.ml.feature import StopWordsRemover
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, struct, when
from pyspark.sql.types import StructType

from wordgrove.functions.names import named
from wordgrove.operators import cleaning, sampling, uploads
from wordgrove.operators.cleaning import RATINGS_LAYOUT, Layout
from wordgrove.operators.features import FeatureModel
from wordgrove.operators.vocabulary import fit_vocabulary
from wordgrove.parallel import run_concurrently
from wordgrove.settings import SEED, TEST_FRACTION, VocabularySettings
from wordgrove.sources.csv_files import read_csv, write_csv
from wordgrove.sources.model_store import write_features
from wordgrove.sources.releases import new_release, publish_tables, write_tables
from wordgrove.sources.scratch import temporary
from wordgrove.sources.small_tables import create_literal_table
from wordgrove.sources.tables import describe_schema
from wordgrove.sources.upload_folders import read_upload_records


@dataclass(frozen=True)
class CorpusSettings:
    """Settings for corpus preparation.

    By default the vocabulary is fitted on all rows, including the test sample, and stop words are
    kept as features. Set ``hold_out`` and ``exclude_stop_words`` to exclude them.
    """

    vocabulary: VocabularySettings = VocabularySettings()
    test_fraction: float = TEST_FRACTION
    seed: int = SEED
    hold_out: bool = False
    exclude_stop_words: bool = False


@dataclass(frozen=True, eq=False)
class PreparedCorpus:
    """The outputs of :func:`prepare_corpus`, read back from storage."""

    folder: str
    vocabulary: DataFrame
    schema: DataFrame
    sample_schema: StructType

    @cached_property
    def test_sample(self) -> DataFrame:
        """The exported test sample, including rows with empty text."""
        spark = self.vocabulary.sparkSession
        return read_csv(spark, f"{self.folder}/test_sample", self.sample_schema)


def prepare_corpus(
    ratings: DataFrame,
    output: str,
    stop_words: DataFrame | None = None,
    layout: Layout = RATINGS_LAYOUT,
    settings: CorpusSettings = CorpusSettings(),
) -> PreparedCorpus:
    """Clean the ratings, export a test sample as CSV, and fit and save the feature model.

    No column but the label has to be a number here, since nothing is trained yet. Without a stop
    list, Spark's English one is saved. A rerun replaces all outputs together.
    """
    with new_release(ratings.sparkSession, output) as folder:
        return write_corpus(
            ratings, folder, stop_words, replace(layout, numeric=()), settings
        )


def write_corpus(
    ratings: DataFrame,
    folder: str,
    stop_words: DataFrame | None,
    layout: Layout,
    settings: CorpusSettings,
    text_counts: DataFrame | None = None,
) -> PreparedCorpus:
    """Write ``test_sample``, ``features``, ``vocabulary`` and ``schema`` into a new folder.

    Pass precomputed ``text_counts`` for all clean rows to avoid an extra scan. They are ignored
    when ``settings.hold_out`` is set.
    """
    spark = ratings.sparkSession
    stop_words = english_stop_words(spark) if stop_words is None else stop_words
    clean_df = cleaning.clean(ratings, layout, keep_index=True)
    index_col = layout.index_of(clean_df)
    if settings.hold_out:
        train_df, test_df = sampling.split(
            clean_df, layout.split_key(clean_df), settings.test_fraction, settings.seed
        )
    else:
        train_df = clean_df
        test_df = sampling.sample(
            clean_df, index_col, settings.test_fraction, settings.seed
        )
    if text_counts is None or settings.hold_out:
        text_counts = cleaning.aggregate_text_counts(train_df, layout)

    def write_feature_model() -> dict[str, DataFrame]:
        excluded_words = stop_words if settings.exclude_stop_words else None
        vocabulary = fit_vocabulary(text_counts, settings.vocabulary, excluded_words)
        features = FeatureModel.from_tables(
            vocabulary, stop_words, settings.vocabulary.separator
        )
        schema = describe_schema(cleaning.clean(ratings, layout))
        write_jobs = [
            partial(write_tables, folder, {"vocabulary": vocabulary, "schema": schema}),
            partial(write_features, features, folder, layout.text),
        ]
        return run_concurrently(spark, write_jobs)[0]

    write_sample = partial(
        write_csv, test_df, f"{folder}/test_sample", index_col, keep_empty=True
    )
    tables, _ = run_concurrently(spark, [write_feature_model, write_sample])
    return PreparedCorpus(
        folder, **tables, sample_schema=_get_export_schema(test_df, index_col)
    )


def english_stop_words(spark: SparkSession) -> DataFrame:
    """Return Spark's default English stop words as a DataFrame."""
    words = StopWordsRemover.loadDefaultStopWords("english")
    return create_literal_table(spark, "word string", [(word,) for word in words])


def audit_cleaning(
    ratings: DataFrame, output: str, layout: Layout = RATINGS_LAYOUT
) -> DataFrame:
    """Save the rows that cleaning drops, each with its reason, and count all outcomes."""
    outcomes_df = cleaning.with_outcome(ratings, layout)
    dropped_df = cleaning.with_outcome(
        ratings.filter(~cleaning.is_clean(ratings, layout)), layout
    )
    tables = {"dropped": dropped_df, "report": cleaning.count_outcomes(outcomes_df)}
    return publish_tables(output, tables)["report"]


def export_csv(df: DataFrame, output: str, index_col: str | None = None) -> DataFrame:
    """Overwrite the CSV files at ``output`` with ``df`` and return the data read back from them."""
    with new_release(df.sparkSession, output) as folder:
        write_csv(df, folder, index_col)
    return read_csv(df.sparkSession, folder, _get_export_schema(df, index_col))


def import_uploads(
    records: DataFrame, output: str, file_col: str = "file_id"
) -> dict[str, DataFrame]:
    """Save uploaded CSV records as typed ``ratings`` and quarantine the ``malformed`` ones.

    ``files`` reports both counts per file. If the input has an ``n_in_file`` column, the
    well-formed count is derived from it to avoid rescanning those records.
    """
    rating = when(
        uploads.is_well_formed(), struct(*uploads.parse_rating_columns())
    ).alias("rating")
    malformed = when(~uploads.is_well_formed(), col("record")).alias("record")
    total_cols = [name for name in records.columns if name == "n_in_file"]
    validated_df = records.select(file_col, rating, malformed, *total_cols)
    with temporary(validated_df, "records") as parsed_df, ExitStack() as stack:
        report_input_df, n_records = parsed_df, count("rating")
        if total_cols:
            malformed_and_totals_df = parsed_df.filter(
                "record IS NOT NULL OR n_in_file IS NOT NULL"
            ).drop("rating")
            report_input_df = stack.enter_context(
                temporary(malformed_and_totals_df, "report")
            )
            n_records = F.sum("n_in_file") - count("record")
        count_exprs = n_records.alias("n_records"), count("record").alias("n_malformed")
        tables = {
            "ratings": parsed_df.filter("rating IS NOT NULL").select(
                file_col, "rating.*"
            ),
            "malformed": report_input_df.filter("record IS NOT NULL").select(
                file_col, "record"
            ),
            "files": report_input_df.groupBy(file_col).agg(*count_exprs),
        }
        return publish_tables(output, tables)


def import_upload_folder(
    spark: SparkSession, folder: str, output: str
) -> dict[str, DataFrame]:
    """Run :func:`import_uploads` on all files in a folder, keyed by ``file_name``."""
    records = read_upload_records(spark, folder, with_counts=True)
    return import_uploads(
        records.withColumnRenamed("file_id", "file_name"), output, "file_name"
    )


def _get_export_schema(df: DataFrame, index_col: str | None) -> StructType:
    ordered_cols = sorted(df.columns, key=lambda name: name != index_col)
    return df.select(*map(named, ordered_cols)).schema
