"""Exact substring deduplication using a sparse suffix array sorted on prefix hashes.

A *window* is a ``min_length``-byte substring of one text. Identical windows have the same anchor
(``kernels.anchors``), so only suffixes starting at anchors are sorted, bucketed by their prefix:

1. Split each text into segments and count them per bucket. Singleton buckets have no duplicates.
2. Extract the bytes of the remaining candidate segments from their texts.
3. Split skewed buckets on additional window bytes, which keeps identical windows together.
4. Sort each bucket (``kernels.suffix_sort``) to find the unique windows. All other windows in
   these segments are duplicates.

Sets of windows are encoded as *bounds*, the start and stop positions of each run. Unique windows
lie within their segments, so sorting the bounds of both together delimits the duplicates.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    arrow_udf,
    bool_or,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    explode,
    expr,
    floor,
    get,
    greatest,
    inline,
    least,
    length,
    lit,
    octet_length,
    sequence,
    sha2,
    size,
    sort_array,
    struct,
    substring,
    transform,
    unhex,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import IntegerType, StructType

from wordgrove.errors import InvalidSettingError
from wordgrove.functions.names import named
from wordgrove.llm import expressions as E
from wordgrove.llm.kernels.anchors import anchor_text
from wordgrove.llm.kernels.batches import (
    lengths_to_offsets,
    run_offsets,
    slices_by_weight,
    rebatch_by_key,
)
from wordgrove.llm.kernels.suffix_sort import SuffixSorter, unique_windows
from wordgrove.llm.spreading import salted_join
from wordgrove.llm.workspace import Workspace, keep

MAX_BUCKET = 256
# Skewed buckets are split into bands of this many windows, ending with single windows.
BAND_WIDTHS = (16, 1)
BYTES_AT_ONCE = 2 * 2**20

_ANCHORED = (
    "segments array<struct<bucket: long, first: int, stop: int, anchor: int, settled: boolean>>,"
    " echoes array<int>"
)


def remove_duplicate_substrings(
    docs: DataFrame,
    min_length: int = 400,
    whole_characters: bool = True,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Remove every substring of at least ``min_length`` bytes that occurs more than once.

    All occurrences are removed, including the first. Matches may overlap or occur within one text,
    but never cross documents. The text column is replaced, and ``removed`` is added or replaced
    with the maximal removed spans as byte offsets. If ``whole_characters`` is true, partially
    covered characters are kept; otherwise the text column holds the remaining bytes as binary.

    Null and short texts are unchanged. Each input row counts as an occurrence and produces one
    output row, so duplicate rows match each other. Ids may be null or non-unique. Empty input
    returns an empty DataFrame.
    """
    key = E.document_key(id_col, text_col).alias("doc")
    duplicate_spans = find_duplicate_spans(docs, min_length, id_col, text_col)
    with_spans = docs.select(key, E.nest_columns(docs)).join(
        duplicate_spans, "doc", "left"
    )
    data = col("row")[text_col].cast("string").cast("binary")
    removed = coalesce("removed", E.empty_spans())
    if whole_characters:
        removed = E.bind(
            data,
            lambda text_bytes, spans=removed: _align_to_utf8_boundaries(
                spans, text_bytes
            ),
        )
    with_spans = with_spans.withColumn("removed", removed)
    remaining = when(
        data.isNotNull(), array_join(E.extract_gaps(data, col("removed")), "")
    )
    text = remaining if whole_characters else remaining.cast("binary")
    return E.unnest_columns(with_spans, {text_col: text, "removed": col("removed")})


def find_duplicate_spans(
    docs: DataFrame, min_length: int, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Return the key (``doc``) and duplicate byte spans (``removed``) of each affected document."""
    if min_length < 1:
        raise InvalidSettingError("min_length must be 1 or more")
    texts = docs.where(
        octet_length(named(text_col).cast("string")) >= min_length
    ).select(
        E.document_key(id_col, text_col).alias("doc"),
        E.text_bytes(text_col).alias("data"),
    )
    with Workspace() as workspace:
        anchored = _build_anchored_segments(texts, min_length, workspace)
        candidates = _find_candidate_segments(anchored, texts, workspace)
        segments = candidates.select("doc", inline(_extract_segment_bytes(min_length)))
        buckets = [segments.where("NOT crowded").drop("crowded")]
        buckets += _split_skewed_buckets(
            segments.where("crowded"), min_length, workspace
        )
        unique_bounds = _sort_buckets(
            reduce(DataFrame.unionByName, buckets), min_length
        )

        unresolved = F.filter("segments", lambda segment: ~segment.settled)
        segment_bounds = candidates.select(
            "doc", explode(concat(unresolved["first"], unresolved.stop))
        )
        duplicate_bounds = anchored.select("doc", explode("echoes"))
        bounds_by_doc = (
            unique_bounds.union(segment_bounds).union(duplicate_bounds).groupBy("doc")
        )
        spans = _window_bounds_to_byte_spans(
            sort_array(collect_list("bound")), min_length
        )
        return keep(bounds_by_doc.agg(spans.alias("removed")), "repeats").where(
            size("removed") > 0
        )


def _build_anchored_segments(
    texts: DataFrame, window: int, workspace: Workspace
) -> DataFrame:
    """Return each text's ``segments`` and the bounds of its known duplicate windows (``echoes``).

    Identical texts are marked as duplicates in full, and only one representative contributes its
    segments to the sort. Those segments are flagged as ``settled`` (known duplicates).
    """
    anchored_type = to_arrow_type(StructType.fromDDL(_ANCHORED))

    @arrow_udf(_ANCHORED)
    def find_anchors(data: pa.Array) -> pa.Array:
        chunks = slices_by_weight(pc.binary_length(data).to_numpy(), BYTES_AT_ONCE)
        results = (
            [anchor_text(text, window) for text in data[chunk].to_pylist()]
            for chunk in chunks
        )
        return pa.concat_arrays([pa.array(result, anchored_type) for result in results])

    anchored = texts.select(
        "doc",
        unhex(sha2("data", 256)).alias("digest"),
        (length("data") - window + 1).alias("n_windows"),
        find_anchors("data").alias("found"),
    )
    anchored = workspace.table(anchored, "anchors")
    digest_counts = anchored.groupBy("digest").agg(
        F.min("doc").alias("witness"), count("*").alias("n")
    )
    is_duplicate = col("witness").isNotNull()
    resolved = transform(
        "found.segments", lambda segment: segment.withField("settled", lit(True))
    )
    segments = when(~is_duplicate, col("found.segments")).when(
        expr("doc = witness"), resolved
    )
    duplicate_bounds = when(is_duplicate, array(lit(0), "n_windows")).otherwise(
        col("found.echoes")
    )
    flagged = salted_join(anchored, digest_counts.where("n > 1"), ["digest"], ["doc"])
    flagged = flagged.select(
        "doc", segments.alias("segments"), duplicate_bounds.alias("echoes")
    )
    return workspace.table(flagged.dropDuplicates(["doc"]), "segments")


def _find_candidate_segments(
    anchored: DataFrame, texts: DataFrame, workspace: Workspace
) -> DataFrame:
    """Return segments in non-singleton buckets, grouped by document and joined to its text."""
    segments = anchored.select("doc", inline("segments"))
    bucket_sizes = segments.groupBy("bucket").count().where("count > 1")
    skew_flags = bucket_sizes.select(
        "bucket", (col("count") > MAX_BUCKET).alias("crowded")
    )
    candidates = salted_join(
        segments, skew_flags, ["bucket"], ["doc", "first"], "inner"
    )
    segment = struct("bucket", "first", "stop", "anchor", "settled", "crowded")
    by_doc = candidates.groupBy("doc").agg(collect_list(segment).alias("segments"))
    with_texts = workspace.table(by_doc, "shared").join(
        texts.dropDuplicates(["doc"]), "doc"
    )
    return workspace.table(with_texts, "shared-texts")


def _extract_segment_bytes(window: int) -> Column:
    """Add each segment's bytes as ``data`` and make its anchor relative to those bytes."""

    def extract(data: Column, segment: Column) -> Column:
        first = segment["first"]
        content = substring(data, first + 1, segment.stop - first + window - 1)
        rebased = segment.withField("anchor", segment.anchor - first)
        return rebased.withField("data", content).dropFields("stop")

    return E.bind(
        col("data"), lambda data: transform("segments", lambda s: extract(data, s))
    )


def _split_skewed_buckets(
    skewed_segments: DataFrame, window: int, workspace: Workspace
) -> list[DataFrame]:
    """Split skewed buckets into small ones while preserving the set of unique windows.

    Identical segments are deduplicated into one ``settled`` segment before the shuffle. Once a
    segment is a single window, that window is its bucket key, so deduplication removes all skew.
    """
    small_buckets = []
    for width in (*BAND_WIDTHS, None):
        deduped = skewed_segments.groupBy("bucket", "anchor", "data").agg(
            struct(*(F.first(f"doc.{f}").alias(f) for f in ("id", "text_hash"))).alias(
                "doc"
            ),
            F.first("first").alias("first"),
            (bool_or("settled") | (count("*") > 1)).alias("settled"),
        )
        if width is None:
            return [*small_buckets, deduped]
        deduped = workspace.table(deduped, "folded")
        bucket_sizes = (
            deduped.groupBy("bucket").count().where(col("count") > MAX_BUCKET)
        )
        skewed_buckets = workspace.table(bucket_sizes.select("bucket"), "crowded")
        if skewed_buckets.isEmpty():
            return [*small_buckets, deduped]
        flagged = salted_join(
            deduped, skewed_buckets.withColumn("hot", lit(True)), ["bucket"], ["doc"]
        )
        small_buckets.append(flagged.where("hot IS NULL").drop("hot"))
        skewed_segments = _split_into_bands(flagged.where("hot"), window, width)


def _split_into_bands(segments: DataFrame, window: int, width: int) -> DataFrame:
    """Split segments into bands by the distance from each window's start to the anchor.

    A band's new bucket key is derived from the bytes common to all of its possible windows.
    """
    anchor = col("anchor")
    data = col("data")
    band = col("band")
    last_window = length(data) - window
    bands = sequence(floor((anchor - last_window) / width), floor(anchor / width))
    max_start = (anchor - band * width).cast("int")
    start = greatest(max_start - width + 1, lit(0))
    last_start = least(max_start, last_window)
    return segments.select("*", explode(bands).alias("band")).select(
        xxhash64(band, substring(data, max_start + 1, lit(window - width + 1))).alias(
            "bucket"
        ),
        (anchor - start).alias("anchor"),
        substring(data, start + 1, last_start - start + window).alias("data"),
        "doc",
        (col("first") + start).alias("first"),
        "settled",
    )


def _sort_buckets(segments: DataFrame, window: int) -> DataFrame:
    """Return ``doc`` and ``bound`` for runs of unique windows, excluding ``settled`` segments."""

    def find_unique_bounds(batches):
        sorter = SuffixSorter()
        for groups in rebatch_by_key(batches, "bucket"):
            bucket_offsets = run_offsets(groups["bucket"].to_numpy())
            bucket_bytes = np.add.reduceat(
                pc.binary_length(groups["data"]).to_numpy(), bucket_offsets[:-1]
            )
            for chunk in slices_by_weight(bucket_bytes, BYTES_AT_ONCE):
                batch = groups[bucket_offsets[chunk.start] : bucket_offsets[chunk.stop]]
                offsets = lengths_to_offsets(pc.binary_length(batch["data"]).to_numpy())
                data = np.frombuffer(b"".join(batch["data"].to_pylist()), np.uint8)
                anchors = batch["anchor"].to_numpy()
                buckets = batch["bucket"].to_numpy()
                row_indices, bounds = unique_windows(
                    sorter, data, offsets, anchors, buckets, window
                )
                bounds = (bounds + batch["first"].to_numpy()[row_indices]).astype(
                    np.int32
                )
                result = pa.record_batch(
                    {"doc": batch["doc"].take(row_indices), "bound": bounds}
                )
                yield result.filter(pc.invert(batch["settled"].take(row_indices)))

    schema = StructType([segments.schema["doc"]]).add("bound", IntegerType())
    return (
        segments.repartition("bucket")
        .sortWithinPartitions("bucket")
        .mapInArrow(find_unique_bounds, schema)
    )


def _window_bounds_to_byte_spans(bounds: Column, window: int) -> Column:
    """Convert alternating start and stop window bounds into the merged byte spans they cover."""

    def to_spans(sorted_bounds: Column) -> Column:
        runs = transform(
            sorted_bounds, lambda start, i: E.span(start, get(sorted_bounds, i + 1))
        )
        duplicate_runs = F.filter(
            runs, lambda run, i: (i % 2 == 0) & (run.start < run.end)
        )
        return transform(
            duplicate_runs, lambda run: E.span(run.start, run.end + window - 1)
        )

    return E.merge_spans(E.bind(bounds, to_spans))


def _align_to_utf8_boundaries(spans: Column, data: Column) -> Column:
    """Shrink byte spans so they start and end on UTF-8 character boundaries."""

    def find_boundary(offset: Column, direction: int) -> Column:
        def skip_continuation_byte(position: Column, _: Column) -> Column:
            byte = substring(data, position + 1, lit(1))
            return position + when(byte.between(b"\x80", b"\xbf"), direction).otherwise(
                0
            )

        return aggregate(sequence(lit(1), lit(3)), offset, skip_continuation_byte)

    aligned = transform(
        spans, lambda s: E.span(find_boundary(s.start, 1), find_boundary(s.end, -1))
    )
    return F.filter(aligned, lambda s: s.start < s.end)
