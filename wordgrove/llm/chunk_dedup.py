"""Keep the first occurrence of each passage, by content-defined chunking.

Cut points depend on the few bytes before them (``kernels.gear``), so a passage is cut alike
wherever it stands, and an insertion changes only the chunks around it. Chunks are grouped by a
128-bit digest. Each group reports just its first occurrence, so a chunk that a third of all
documents hold is folded before the shuffle.

A passage seldom starts or ends at a cut point. So the two outer chunks of each run of repeated ones
fetch the bytes around their first occurrence, and the run grows as far as those agree with its own.

Three steps need the texts by document. They are shuffled once, into buckets that all three read.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    count,
    get,
    inline,
    least,
    length,
    lit,
    sort_array,
    struct,
    substring,
    transform,
    when,
    xxhash64,
)

from wordgrove.errors import InvalidSettingError
from wordgrove.llm import expressions as E
from wordgrove.llm.buckets import keep_bucketed
from wordgrove.llm.kernels.gear import Chunker
from wordgrove.llm.kernels.run_edges import edge_chunks, repeated_passages
from wordgrove.llm.spreading import salted_join
from wordgrove.llm.workspace import Workspace, keep

MAX_CHARACTER_BYTES = 4

_DIGEST = ["digest_high", "digest_low"]
_SPANS = "array<struct<start: int, end: int>>"
_SPANS_IN_ARROW = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))


def content_chunks(
    docs: DataFrame,
    chunker: Chunker = Chunker(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """One row per chunk: the key ``doc``, ``start`` and ``end`` in bytes, and the digest."""
    if not 1 <= chunker.min_size <= chunker.max_size - MAX_CHARACTER_BYTES:
        raise InvalidSettingError(
            "min_size must be 1 or more, and a character below max_size"
        )

    @arrow_udf("array<int>")
    def cut_points(texts: pa.Array) -> pa.Array:
        return pa.array(
            (chunker.cut_points(text.as_py()) for text in texts), pa.list_(pa.int32())
        )

    def chunks(text: Column) -> Column:
        def chunk(end: Column, i: Column) -> Column:
            return _chunk(text.data, coalesce(get(text.ends, i - 1), lit(0)), end)

        return transform(text.ends, chunk)

    data = E.bytes_of(text_col)
    cut = docs.select(
        E.document_key(id_col, text_col).alias("doc"),
        data.alias("data"),
        cut_points(data).alias("ends"),
    )
    return cut.select("doc", inline(E.bind(struct("data", "ends"), chunks)))


def drop_repeated_chunks(
    docs: DataFrame,
    chunker: Chunker = Chunker(),
    min_run: int = 100,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Cut each run of chunks that occur earlier, if it has ``min_run`` bytes or is the whole text.

    Earlier means under a smaller id (null first, ties by a hash of the text), or before it in the
    same text. A run is measured and cut together with the bytes on either side that equal those at
    the first occurrence, though a word that agrees only in part stays. Shorter runs within a text
    are ordinary phrases, and stay. The text column is replaced, and ``removed`` is added or
    replaced: the runs as byte offsets. No character is split.

    A null text stays null and an empty one empty. Rows equal in id and text come back once. No rows
    give no rows.
    """
    chunks = content_chunks(docs, chunker, id_col, text_col)
    firsts = keep(_first_occurrences(chunks), "first-chunks")
    keyed = docs.select(E.document_key(id_col, text_col).alias("doc"), E.carried(docs))
    keyed = keyed.dropDuplicates(["doc"]).join(
        firsts.select("doc", "novel"), "doc", "left"
    )
    stored = keep_bucketed(keyed, "doc", "documents")
    data = col("row")[text_col].cast("string").cast("binary")
    texts = stored.select("doc", data.alias("data"), "novel")
    # Cut points can take more than one chunk to fall into step. A match that fills the reach has
    # ``min_run`` bytes, so the reach never decides whether a run is cut.
    reach = max(min_run, 2 * chunker.max_size)
    with Workspace() as space:
        edges = space.table(_edges_of_runs(texts, chunker), "run-edges")
        around = space.table(_surroundings(texts, firsts, edges, reach), "surroundings")
        compared = salted_join(
            edges, around, _DIGEST, ["doc", "start"], "inner"
        ).groupBy("doc")
        edge = struct("start", "end", "before", "after")
        by_text = keep_bucketed(
            compared.agg(collect_list(edge).alias("edges")), "doc", "runs"
        )

    @arrow_udf(_SPANS)
    def passages(data: pa.Array, novel: pa.Array, edges: pa.Array) -> pa.Array:
        spans = (
            repeated_passages(
                text.as_py() or b"", _tuples(own), _tuples(outer), min_run
            )
            for text, own, outer in zip(data, novel, edges)
        )
        return pa.array(spans, _SPANS_IN_ARROW)

    marked = stored.join(by_text, "doc", "left")
    marked = marked.withColumn("removed", passages(data, "novel", "edges"))
    rest = when(data.isNotNull(), array_join(E.outside_spans(data, col("removed")), ""))
    return E.restored(marked, {text_col: rest, "removed": col("removed")})


def _chunk(data: Column, start: Column, end: Column) -> Column:
    content = substring(data, start + 1, end - start)
    return struct(
        start.alias("start"),
        end.alias("end"),
        xxhash64(content).alias("digest_high"),
        xxhash64(end - start, content).alias("digest_low"),
    )


def _first_occurrences(chunks: DataFrame) -> DataFrame:
    """Per text, the ``novel`` spans of the chunks it has first, and those ``shared`` later on."""
    first = F.min(struct("doc", E.span(col("start"), col("end")).alias("span")))
    firsts = chunks.groupBy(*_DIGEST).agg(first.alias("first"), count("*").alias("n"))
    shared = when(col("n") > 1, struct("first.span.start", "first.span.end", *_DIGEST))
    by_text = firsts.select("first.*", shared.alias("shared")).groupBy("doc")
    novel = E.merge_spans(sort_array(collect_list("span")))
    return by_text.agg(novel.alias("novel"), collect_list("shared").alias("shared"))


def _edges_of_runs(texts: DataFrame, chunker: Chunker) -> DataFrame:
    """The rows of :func:`content_chunks` that start or end a run, unless it is a whole text."""

    @arrow_udf(_SPANS)
    def edges(data: pa.Array, novel: pa.Array) -> pa.Array:
        cuts = (chunker.cut_points(text.as_py()) for text in data)
        return pa.array(map(edge_chunks, cuts, map(_tuples, novel)), _SPANS_IN_ARROW)

    def chunks(text: Column) -> Column:
        return transform(
            text.edges, lambda edge: _chunk(text.data, edge.start, edge.end)
        )

    has_runs = E.covered_size(col("novel")) < length("data")
    mixed = texts.filter(has_runs).withColumn("edges", edges("data", "novel"))
    return mixed.select("doc", inline(E.bind(struct("data", "edges"), chunks)))


def _surroundings(
    texts: DataFrame, firsts: DataFrame, edges: DataFrame, reach: int
) -> DataFrame:
    """Per digest of an edge, ``reach`` bytes ``before`` and ``after`` its first occurrence."""

    def around(data: Column, chunk: Column) -> Column:
        n_before = least(chunk.start, lit(reach))
        return struct(
            *(chunk[half].alias(half) for half in _DIGEST),
            substring(data, chunk.start - n_before + 1, n_before).alias("before"),
            substring(data, chunk.end + 1, lit(reach)).alias("after"),
        )

    shared = firsts.select("doc", inline("shared"))
    wanted = shared.join(edges.select(*_DIGEST).distinct(), _DIGEST).groupBy("doc")
    by_text = wanted.agg(collect_list(struct("start", "end", *_DIGEST)).alias("chunks"))
    excerpts = E.bind(
        col("data"), lambda data: transform("chunks", lambda c: around(data, c))
    )
    return texts.join(by_text, "doc").select(inline(excerpts))


def _tuples(structs: pa.ListScalar) -> list[tuple]:
    return [tuple(fields.values()) for fields in structs.as_py() or ()]
