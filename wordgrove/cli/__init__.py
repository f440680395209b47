"""Command-line interface with one subcommand per job, taking paths and column names."""

from __future__ import annotations

import argparse
import sys
from collections.abc import Sequence

from pyspark.sql import SparkSession

from wordgrove.cli import batch, streams
from wordgrove.errors import WordgroveError
from wordgrove.session import session_builder


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser with all subcommands."""
    parser = argparse.ArgumentParser(
        "wordgrove", description="Learn yes/no labels from text."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for command in (*batch.COMMANDS, *streams.COMMANDS):
        command.add_to(subparsers)
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run a subcommand and return its exit code. The Spark master is set by ``spark-submit``."""
    args = build_parser().parse_args(argv)
    spark = SparkSession.getActiveSession() or session_builder().getOrCreate()
    try:
        args.run(spark, args)
    except WordgroveError as error:
        print(f"wordgrove: {error}", file=sys.stderr)
        return 1
    return 0
