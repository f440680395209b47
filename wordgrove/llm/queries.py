"""Predefined corpus queries, each taking a SparkSession and a directory of tables.

Each applies one operator to a whole table and reports digests instead of large outputs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat_ws,
    crc32,
    length,
    lit,
    sha2,
    size,
    transform,
)

from wordgrove.llm import (
    chunk_dedup,
    jaccard,
    neighbours,
    packing,
    pii,
    quality,
    sentence_pieces,
    sharding,
    suffix_dedup,
    toxicity,
)
from wordgrove.llm.expressions import text_bytes, total_span_length
from wordgrove.llm.pii_candidates import VALIDATED_KINDS
from wordgrove.llm.pii_examples import generate_annotated_examples
from wordgrove.llm.vocabulary_files import tokenizer_path
from wordgrove.sources.tables import repartition_if_single_file, get_table_path

PIECE_MODEL = "piece_bpe_32k.model"
WORD_TOKENIZER = "word_bpe_49k.json"
END_ID = 0
SEQUENCE_TOKENS = 2048
N_SHARDS = 24
TOXICITY_THRESHOLD = 0.7


def read(spark: SparkSession, sf_dir: str, table_name: str) -> DataFrame:
    """Read a Parquet table from ``sf_dir`` with all its columns."""
    path = get_table_path(sf_dir, table_name)
    return repartition_if_single_file(spark.read.parquet(path), path)


def quality_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's word and repeat counts, profile distances and pass/fail flags."""
    docs = read(spark, sf_dir, "documents").select("doc_id", "text", "lang")
    return quality.evaluate_quality(docs, quality.fit_language_profiles(docs)).drop(
        "text", "lang"
    )


def nearest_neighbours(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the 20 nearest neighbours of each embedding whose id is divisible by 20."""
    embeddings = read(spark, sf_dir, "embeddings")
    index = neighbours.build_index(embeddings)
    return neighbours.search(index, embeddings.filter("vec_id % 20 = 0"), k=20)


def chunk_deduplicated_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's text with previously seen chunks removed, plus removal counts."""
    docs = read(spark, sf_dir, "documents").select("doc_id", "text", _n_bytes())
    return chunk_dedup.drop_repeated_chunks(docs).select(
        "doc_id", *_removal_counts(), "text"
    )


def personal_data_spans(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's PII spans, with counts and a digest of the rule-validated ones."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span.kind.isin(*kinds))

    def serialize_spans(spans: Column) -> Column:
        parts = transform(
            spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
        )
        return array_join(parts, ",")

    docs = read(spark, sf_dir, "documents").select("doc_id", "text")
    return pii.detect_pii(docs, span_model(spark)).select(
        "doc_id",
        *(
            size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in VALIDATED_KINDS
        ),
        sha2(serialize_spans(filter_spans(*VALIDATED_KINDS)), 256).alias("base_sha256"),
        serialize_spans(col("spans")).alias("spans"),
    )


def repeated_bytes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count each document's bytes in duplicate substrings of 400+ bytes and hash the remainder."""
    docs = read(spark, sf_dir, "documents").select("doc_id", "text", _n_bytes())
    kept_sha256 = sha2(coalesce("text", lit(b"")), 256).alias("kept_sha256")
    deduplicated = suffix_dedup.remove_duplicate_substrings(
        docs, min_length=400, whole_characters=False
    )
    return deduplicated.select("doc_id", *_removal_counts(), kept_sha256)


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score each document's toxicity using a model trained with a third of the labels held out."""
    docs = read(spark, sf_dir, "documents").select("doc_id", "text")
    model = toxicity_model(docs, read(spark, sf_dir, "labels"))
    predicted = (col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted")
    scored = toxicity.score_toxicity(docs, model)
    return scored.select(
        "doc_id", _is_held_out().alias("held_out"), "score", predicted, "n_matches"
    )


def near_duplicate_classes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Cluster near-duplicate documents using 4-word shingles and a Jaccard threshold of 0.85."""
    return jaccard.similarity_classes(
        read(spark, sf_dir, "documents"), width=4, threshold=0.85
    )


def balanced_shards(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Assign each document a position in one of 24 shards of nearly equal byte size."""
    docs = read(spark, sf_dir, "documents").select(
        "doc_id",
        sharding.stored_size().alias("size"),
        crc32(text_bytes("text")).alias("text_crc32"),
        lit("bytes").alias("law"),
        sharding.shuffled_key(text_bytes("text"), col("doc_id")).alias("key"),
    )
    sharded = sharding.shard_rows(docs, N_SHARDS, col("key"), col("size"))
    return sharded.drop("key").withColumn("grown_shard", lit(None).cast("int"))


def sentence_piece_round_trip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's SentencePiece token count and digests of its ids and decoded text."""
    model = sentence_pieces.PieceModel.load(spark, tokenizer_path(PIECE_MODEL))
    encoded = sentence_pieces.encode(read(spark, sf_dir, "documents"), model)
    return sentence_pieces.decode(encoded, model).select(
        "doc_id",
        size("ids").cast("long").alias("n_tokens"),
        sha2(array_join(col("ids").cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        sha2("text", 256).alias("decoded_sha256"),
    )


def packed_pieces(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the packed sequence, offset and token id checksum of each document piece."""
    pieces = token_pieces(read(spark, sf_dir, "documents"))
    return packing.pack(
        pieces.withColumn("ids_crc32", crc32("ids")).drop("ids"), SEQUENCE_TOKENS
    )


def token_pieces(docs: DataFrame) -> DataFrame:
    """Tokenize with word-level BPE and split the ids into pieces that fit a training sequence."""
    tokenized = packing.tokenize(
        docs, tokenizer_path(WORD_TOKENIZER), END_ID, by_word=True
    )
    return packing.split_into_pieces(tokenized, SEQUENCE_TOKENS)


def toxicity_model(docs: DataFrame, labels: DataFrame) -> toxicity.ToxicityModel:
    """Train a toxicity model on the labels, excluding the held-out third."""
    return toxicity.fit_toxicity(docs, labels.filter(~_is_held_out()))


def span_model(spark: SparkSession) -> pii.SpanModel:
    """Train a span model on the built-in synthetic examples, since no table has PII annotations."""
    return pii.fit_span_model(generate_annotated_examples(spark))


def _is_held_out() -> Column:
    return (crc32(col("doc_id").cast("string").cast("binary")) % 3).eqNullSafe(1)


def _n_bytes() -> Column:
    return length(text_bytes("text")).cast("long").alias("n_bytes")


def _removal_counts() -> list[Column]:
    n_removed = total_span_length(col("removed")).alias("n_removed")
    return [col("n_bytes"), n_removed, size("removed").cast("long").alias("n_spans")]
