"""Corpus pipeline: filter, deduplicate, redact and pack raw documents into training sequences."""

from pyspark.sql import DataFrame, SparkSession

from wordgrove.llm import stages

STAGES = [
    ("toxicity", stages.drop_toxic),
    ("near_duplicates", stages.drop_near_duplicates),
    ("repeated_passages", stages.cut_repeated_passages),
    ("personal_data", stages.redact_personal_data),
    ("packing", stages.pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir`` and return the packed pieces."""
    return stages.run_stages(spark, STAGES, sf_dir)
