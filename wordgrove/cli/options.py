"""Helpers for declaring CLI sub-commands, and their shared options."""

from __future__ import annotations

from argparse import ArgumentDefaultsHelpFormatter, Namespace
from collections.abc import Callable
from dataclasses import dataclass, replace
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from wordgrove.functions.scores import READING_ADVICE
from wordgrove.operators.catalog import ModelCatalog
from wordgrove.operators.cleaning import RATINGS_LAYOUT, RATINGS_CSV_LAYOUT, Layout
from wordgrove.settings import VocabularySettings
from wordgrove.sources.csv_files import read_csv
from wordgrove.sources.model_store import load_catalogs
from wordgrove.sources.releases import current_release

Options = list[tuple[str, dict[str, Any]]]


@dataclass(frozen=True)
class Command:
    """A CLI sub-command whose name and help text come from its ``run`` handler."""

    run: Callable[[SparkSession, Namespace], None]
    options: Options

    def add_to(self, subparsers) -> None:
        """Register this command with the result of ``ArgumentParser.add_subparsers``."""
        parser = subparsers.add_parser(
            self.run.__name__.replace("_", "-"),
            help=self.run.__doc__,
            description=self.run.__doc__,
            formatter_class=ArgumentDefaultsHelpFormatter,
        )
        for name, kwargs in self.options:
            parser.add_argument(name, **kwargs)
        parser.set_defaults(run=self.run)


def command(*option_groups: Options) -> Callable[[Callable], Command]:
    """Return a decorator that turns a function into a sub-command with the given options."""
    return lambda handler: Command(
        handler, [opt for group in option_groups for opt in group]
    )


def option(name: str, help_text: str, **kwargs: Any) -> Options:
    """Declare a CLI argument; ``kwargs`` are passed to ``ArgumentParser.add_argument``."""
    return [(name, {"help": help_text, **kwargs})]


OUTPUT = option("output", "where the results are saved")
MODELS = option(
    "--models", "one or more locations of saved models", nargs="+", required=True
)
CLASS_NAMES = option(
    "--class-names", "names of classes 0 and 1", nargs=2, default=READING_ADVICE
)
FORMAT = [
    *option(
        "--format",
        "csv, table for a catalog table, or a Spark source",
        default="parquet",
    ),
    *option("--schema", "the CSV columns as DDL; without it they are read as text"),
    *option("--infer-types", "infer the CSV column types", action="store_true"),
    *option(
        "--single-line",
        "no CSV field has a line feed, which is faster",
        action="store_true",
    ),
]
LABELLED = [
    *option("input", "the labelled rows"),
    *FORMAT,
    *option("--text-col", "the text column, if not book_title or, in CSV, Book-Title"),
    *option(
        "--label-col", "the label column, if not should_read or, in CSV, Should-Read"
    ),
    *option(
        "--index-col",
        "the row index, if not row_id or, in CSV, the unnamed first column",
    ),
    *option(
        "--numeric-cols", "columns that must be numbers, if not the rating", nargs="*"
    ),
]
VOCABULARY = [
    *option(
        "--min-df",
        "rows that a term needs; below 1, their share",
        type=float,
        default=VocabularySettings.min_df,
    ),
    *option(
        "--max-terms",
        "the size limit of the vocabulary",
        type=int,
        default=VocabularySettings.max_terms,
    ),
    *option(
        "--separator",
        "the pattern between tokens",
        default=VocabularySettings.separator,
    ),
]


def read_input(spark: SparkSession, options: Namespace) -> DataFrame:
    """Read the table specified by ``input`` and the ``FORMAT`` options."""
    if options.format == "table":
        return spark.read.table(options.input)
    path = current_release(spark, options.input)
    if options.format == "csv":
        text_cols = [
            getattr(options, "text_col", None),
            RATINGS_LAYOUT.text,
            RATINGS_CSV_LAYOUT.text,
        ]
        multi_line = not options.single_line
        return read_csv(
            spark, path, options.schema, options.infer_types, multi_line, text_cols
        )
    return spark.read.format(options.format).load(path)


def read_labelled(
    spark: SparkSession, options: Namespace, defaults: Layout = RATINGS_LAYOUT
) -> tuple[DataFrame, Layout]:
    """Read the labelled input and resolve its column layout from the ``LABELLED`` options."""
    df = read_input(spark, options)
    if RATINGS_CSV_LAYOUT.text in df.columns:
        defaults = (
            RATINGS_CSV_LAYOUT
            if defaults.numeric
            else replace(RATINGS_CSV_LAYOUT, numeric=())
        )
    if RATINGS_CSV_LAYOUT.index in df.columns:
        defaults = replace(defaults, index=RATINGS_CSV_LAYOUT.index)
    return df, Layout(
        text=options.text_col or defaults.text,
        label=options.label_col or defaults.label,
        index=options.index_col or defaults.index,
        numeric=(
            defaults.numeric
            if options.numeric_cols is None
            else tuple(options.numeric_cols)
        ),
    )


def read_models(spark: SparkSession, options: Namespace) -> ModelCatalog:
    """Load the model catalog from the paths in the ``MODELS`` option."""
    return load_catalogs(spark, options.models)


def vocabulary_settings(options: Namespace) -> VocabularySettings:
    """Build vocabulary settings from the ``VOCABULARY`` options."""
    return VocabularySettings(options.min_df, options.max_terms, options.separator)
