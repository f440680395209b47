"""Pipeline stages that turn raw documents into packed training sequences.

Each stage takes a Spark session, the previous stage's output and the input table directory. All
stages except the last preserve their input columns. Empty input returns an empty DataFrame.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, get, length, lit, octet_length, struct

from wordgrove.llm import jaccard, packing, pii, queries, suffix_dedup, toxicity
from wordgrove.llm.expressions import nest_columns, unnest_columns
from wordgrove.llm.workspace import keep
from wordgrove.sources.scratch import RollingTable

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]

# Prose of over 50 words exceeds this size. Smaller duplicates are kept regardless of word count.
MIN_PASSAGE_BYTES = 200


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that score as toxic. Documents with null or empty text are kept."""
    model = queries.toxicity_model(docs, queries.read(spark, sf_dir, "labels"))
    return toxicity.drop_toxic(docs, model, queries.TOXICITY_THRESHOLD)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest id in each near-duplicate cluster and deduplicate identical rows."""
    return jaccard.drop_near_duplicates(docs, width=5, threshold=0.8)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages that occur more than once, dropping documents whose entire text is removed."""
    texts = docs.select("doc_id", "text", nest_columns(docs))
    deduped = suffix_dedup.remove_duplicate_substrings(texts, MIN_PASSAGE_BYTES)
    is_fully_removed = get("removed", 0) == struct(lit(0), octet_length("row.text"))
    return _refresh_char_counts(
        unnest_columns(
            deduped.filter(~is_fully_removed.eqNullSafe(True)), {"text": col("text")}
        )
    )


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with placeholders such as ``[EMAIL]``. No documents are dropped."""
    return _refresh_char_counts(pii.redact(docs, queries.span_model(spark)))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document chunk's token ids, sequence and offset. Null text is treated as empty."""
    return packing.pack(queries.token_pieces(docs), queries.SEQUENCE_TOKENS)


def run_stages(
    spark: SparkSession, stages: Sequence[tuple[str, Stage]], sf_dir: str
) -> DataFrame:
    """Run the stages in order on the documents table, materializing each output as Parquet."""
    docs = queries.read(spark, sf_dir, "documents")
    *filter_stages, (final_name, final_stage) = stages
    with RollingTable(spark, "stage") as checkpoint:
        for _, stage in filter_stages:
            docs = checkpoint.replace(stage(spark, docs, sf_dir))
        return keep(final_stage(spark, docs, sf_dir), final_name)


def _refresh_char_counts(docs: DataFrame) -> DataFrame:
    """Recompute ``n_chars`` if the column exists."""
    if "n_chars" not in docs.columns:
        return docs
    return docs.withColumn(
        "n_chars", length("text").cast(docs.schema["n_chars"].dataType)
    )
