"""Read CSV files of any size into records, using each file's own header.

Spark's CSV reader assigns a whole file to one task in multiline mode. This module instead reads
each file in parallel as chunks of lines. Per-chunk quote state flags determine whether a chunk
starts mid-record; if so, its leading lines move to the chunk where the record starts. Each chunk is
then parsed independently, so the result does not depend on file size or block boundaries.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count_if,
    desc,
    exists,
    explode,
    first,
    flatten,
    get,
    isnotnull,
    last,
    lit,
    min_by,
    regexp_replace,
    size,
    sort_array,
    struct,
    substring_index,
    transform,
    when,
)

from wordgrove.functions.csv_text import (
    first_record,
    quote_transitions,
    records_of,
    split_fields,
)
from wordgrove.sources.scratch import materialize, temporary
from wordgrove.sources.small_tables import broadcast_if_small, create_literal_table
from wordgrove.sources.text_files import read_lines

LINES_PER_CHUNK = 5_000
_MAX_BROADCAST_HEADERS = 100_000
_CHUNK = ["file", "chunk"]


def read_upload_records(
    spark: SparkSession, path: str, with_counts: bool = False
) -> DataFrame:
    """Read a folder or file into rows matching :func:`wordgrove.operators.uploads.split_records`.

    ``file_id`` is the file name. Each file also gets one placeholder row with a null record, so
    empty files are included. ``with_counts`` adds ``n_in_file``, which holds the file's record
    count in the placeholder row and is null in all other rows.
    """
    lines, files = read_lines(spark, path, with_hidden=True)
    file_id = substring_index("file", "/", -1).alias("file_id")
    records, headers = parse_lines(lines)
    file_ids = create_literal_table(spark, "file string", list(zip(files))).select(
        file_id
    )
    headers = headers.select(file_id, "header", "n_in_file")
    file_rows = (
        file_ids.distinct().join(headers, "file_id", "left").fillna({"n_in_file": 0})
    )
    file_rows = file_rows.withColumn("header", coalesce("header", array()))
    rows = records.select(file_id, "header", "record").unionByName(
        file_rows, allowMissingColumns=True
    )
    rows = rows.withColumn("fields", split_fields(col("record")))
    return rows if with_counts else rows.drop("n_in_file")


def parse_lines(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Parse CSV lines into ``(records, headers)`` DataFrames.

    The first has each ``record`` with its ``file`` and ``header``. The second has one row per file
    that has a header, with the file's record count in ``n_in_file``.
    """

    def is_non_empty(line: Column) -> Column:
        return ~line.isin("", "\r")

    quotes = transform(
        "lines", lambda line, i: quote_transitions(line, (i + 1).alias("n_lines"))
    )
    first_line = when(col("chunk.block") == 0, get(F.filter("lines", is_non_empty), 0))
    chunks = (
        _chunk_lines(lines)
        .withColumn("quotes", array_compact(quotes))
        .withColumn("has_text", exists("lines", is_non_empty))
        .withColumn("first_line", first_line)
    )
    with (
        temporary(chunks, "csv-lines") as stored_chunks,
        temporary(
            _find_record_boundaries(stored_chunks), "csv-boundaries"
        ) as boundaries,
    ):
        records = col("found")
        data_records = when(
            col("is_first"), F.slice(records, 2, size(records))
        ).otherwise(records)
        aligned = _align_chunks_to_records(stored_chunks, boundaries).withColumn(
            "found", records_of(col("text"))
        )
        parsed = aligned.select("file", "header", data_records.alias("records"))
        parsed = materialize(
            parsed.withColumn("n_records", size("records")), "csv-records"
        )
    parsed = parsed.filter("header IS NOT NULL")
    return (
        parsed.select("file", "header", explode("records").alias("record")),
        parsed.groupBy("file", "header").agg(F.sum("n_records").alias("n_in_file")),
    )


def parse_single_line_records(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Parse files that have no multiline fields.

    A fast path for :func:`parse_lines` that uses a single join and does not materialize the lines.
    """
    records = lines.withColumn("record", regexp_replace("line", r"\r\z", ""))
    records = records.filter(col("record") != "")
    header_line = first(min_by("record", "line_no")).over(
        Window.partitionBy("file").orderBy("block")
    )
    blocks = materialize(
        records.groupBy("file", "block").agg(header_line.alias("first")), "csv-headers"
    )
    blocks = blocks.withColumn("header", split_fields(col("first")))
    with_headers = records.join(
        broadcast_if_small(blocks, _MAX_BROADCAST_HEADERS), ["file", "block"]
    )
    return (
        with_headers.filter("record != first").select("file", "header", "record"),
        blocks.select("file", "header").distinct(),
    )


def _chunk_lines(lines: DataFrame) -> DataFrame:
    """Group each block's consecutive ``lines`` into chunks.

    The scan returns a block's lines in order, so no shuffle or sort is needed.
    """
    chunk_size = LINES_PER_CHUNK

    def chunk_batches(batches):
        for batch in filter(len, batches):
            is_start = np.arange(len(batch)) % chunk_size == 0
            for key in (batch["file"], batch["block"]):
                is_start[1:] |= pc.not_equal(key[1:], key[:-1]).to_numpy(
                    zero_copy_only=False
                )
            offsets = np.flatnonzero(is_start)
            line_chunks = pa.ListArray.from_arrays(
                [*offsets.tolist(), len(batch)], batch["line"]
            )
            yield batch.drop_columns("line").take(offsets).append_column(
                "lines", line_chunks
            )

    schema = "file string, block bigint, line_no bigint, lines array<string>"
    chunks = lines.select("file", "block", "line_no", "line").mapInArrow(
        chunk_batches, schema
    )
    return chunks.select("file", struct("block", "line_no").alias("chunk"), "lines")


def _align_chunks_to_records(chunks: DataFrame, boundaries: DataFrame) -> DataFrame:
    """Return each chunk's ``text`` aligned to record boundaries, with its file's ``header``."""
    lines = col("lines")
    n_moved = coalesce("n_moved", size(lines))
    chunks = chunks.select(*_CHUNK, lines)
    fragment = struct("chunk", F.slice(lines, 1, n_moved).alias("lines"))
    continuations = (
        chunks.join(boundaries.drop("header"), _CHUNK)
        .filter(n_moved > 0)
        .select("file", col("owner").alias("chunk"), fragment.alias("part"))
        .groupBy(*_CHUNK)
        .agg(flatten(sort_array(collect_list("part"))["lines"]).alias("arrivals"))
    )
    text = concat_ws(
        "\n", F.slice(lines, n_moved + 1, size(lines)), "arrivals", lit("")
    )
    # A sort-merge join spreads a large file across tasks and avoids broadcasting per-chunk headers.
    aligned = chunks.join(boundaries.hint("merge"), _CHUNK).join(
        continuations, _CHUNK, "left"
    )
    aligned = aligned.select(*_CHUNK, "is_first", "header", text.alias("text"))
    if boundaries.filter("is_first AND header IS NULL").isEmpty():
        return aligned
    header = split_fields(first_record(col("text"))).alias("header")
    # Join headers through the narrow boundaries table to avoid shuffling a whole file to one task.
    headers = boundaries.select(*_CHUNK).join(
        aligned.filter("is_first").select("file", header), "file"
    )
    return aligned.drop("header").join(headers, _CHUNK)


def _find_record_boundaries(chunks: DataFrame) -> DataFrame:
    """Find the leading lines of each chunk that continue a record from an earlier chunk.

    The first ``n_moved`` lines (all lines if null) belong to a record starting in chunk ``owner``.
    ``header`` is set from the file's first non-empty chunk onward, provided the header is a single
    line in the file's first block.
    """
    quotes = col("quotes")

    def ends_in_quotes(starts_in_quotes: bool) -> Column:
        def next_state(in_quotes: Column, line: Column) -> Column:
            return when(in_quotes & line.closes, line.reopens).otherwise(line.opens)

        return aggregate(quotes, lit(starts_in_quotes), next_state)

    def find_record_end(closed_later: bool) -> Column:
        def is_record_end(line: Column, i: Column) -> Column:
            return ~(
                line.reopens & coalesce(get(quotes, i + 1).closes, lit(closed_later))
            )

        return get(F.filter(quotes, is_record_end), 0).n_lines

    flags = chunks.select(
        *_CHUNK,
        "has_text",
        "first_line",
        ends_in_quotes(False).alias("opens"),
        ends_in_quotes(True).alias("stays_open"),
        get(quotes, 0).closes.alias("closes"),
        find_record_end(False).alias("end_if_unclosed"),
        find_record_end(True).alias("end_if_closed"),
    )
    file_window = Window.partitionBy("file").orderBy("chunk")
    preceding = file_window.rowsBetween(Window.unboundedPreceding, -1)
    following = preceding.orderBy(desc("chunk"))
    # A chunk preserves, toggles or resets the quote state, so count toggles since the last reset.
    opens, toggled = col("opens"), col("flipped")
    base_state = last(when(opens == col("stays_open"), opens != toggled), True).over(
        preceding
    )
    closed_later = coalesce(last("closes", True).over(following), lit(False))
    starts_mid_record = (coalesce(base_state, lit(False)) != toggled) & coalesce(
        "closes", closed_later
    )
    record_end = when(closed_later, col("end_if_closed")).otherwise(
        col("end_if_unclosed")
    )
    n_toggles = count_if(opens & ~col("stays_open")).over(preceding)
    boundaries = flags.withColumn("flipped", n_toggles % 2 == 1).select(
        *_CHUNK,
        coalesce(first("first_line", True).over(preceding), "first_line").alias("top"),
        when(starts_mid_record, record_end).otherwise(0).alias("n_moved"),
        (col("has_text") & (count_if("has_text").over(preceding) == 0)).alias(
            "is_first"
        ),
    )
    owner = last(when(isnotnull("n_moved"), col("chunk")), True).over(preceding)
    is_single_line_header = ~quote_transitions(col("top")).opens.eqNullSafe(True)
    header = when(
        is_single_line_header, split_fields(first_record(concat("top", lit("\n"))))
    )
    return boundaries.withColumns({"owner": owner, "header": header}).drop("top")
