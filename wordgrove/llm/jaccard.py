"""Find near-duplicates by Jaccard similarity of word shingles, using a sparse matrix product.

The overlap of two documents is an entry of ``A @ A.T``, where ``A`` is the document-by-n-gram
matrix. Rows are partitioned into blocks, and each pair of blocks is a *tile* of the product. A task
multiplies a tile and links the pairs that meet the minimum overlap for their sizes:

1. Build ``A`` without its singleton columns (``kernels.incidence``). Drop rows with too few
   remaining entries to meet the threshold, and deduplicate identical rows.
2. Assign likely matches to the same block, and multiply the diagonal tiles.
3. Apply prefix filtering: linked rows must share one of their rarest n-grams, the *prefix*. Send a
   row to another tile only if its prefix overlaps that block's, the sizes are compatible, and the
   rows there are not already connected to it.
4. Merge the tile results into connected components.

There are no false negatives. A tile emits one row per document rather than per pair, and step 2
connects a large cluster of near-duplicates in linear time, so step 3 skips all pairs within it.
"""

from __future__ import annotations

from fractions import Fraction
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    ceil,
    coalesce,
    col,
    count,
    explode,
    expr,
    greatest,
    isnull,
    least,
    lit,
    monotonically_increasing_id,
    octet_length,
    pmod,
    row_number,
    sequence,
    struct,
    transform,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from wordgrove.errors import InvalidSettingError
from wordgrove.llm import expressions as E
from wordgrove.llm.components import connected_components, relabel
from wordgrove.llm.kernels import incidence, overlaps
from wordgrove.llm.kernels.batches import (
    lengths_to_offsets,
    run_offsets,
    split_batches,
    rebatch_by_key,
)
from wordgrove.llm.spreading import salted_join, get_shuffle_partitions
from wordgrove.llm.workspace import Workspace, keep

# Bytes of input text per row block, and per column range, when building the matrix.
BLOCK_BYTES = 3 * 2**20
# Average block size in the matrix product.
BLOCK_ROWS = 192
BLOCK_ENTRIES = 400_000
# Number of rows per label that are replicated to all of its blocks to connect them.
N_PIVOTS = 8


def similarity_classes(
    docs: DataFrame,
    width: int = 5,
    threshold: float = 0.8,
    count_links: bool = False,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return each row's id, ``n_shingles`` and ``component_id`` (its component's minimum id).

    Texts are tokenized on ASCII whitespace, with A-Z lowercased. A text's shingle set holds its
    distinct sequences of ``width`` words, identified by a 64-bit hash; a shorter text has one
    shingle. Two texts are linked if their Jaccard similarity is at least ``threshold``.

    ``count_links`` adds ``n_links``, the number of other rows linked to each row. This compares all
    pairs of distinct near-duplicates, tile by tile, so the runtime is quadratic in their number.

    Null or blank texts have no shingles and no links. Duplicate rows count as copies, and each gets
    an output row. A null id becomes the component id only if the component has no other id. Empty
    input returns an empty DataFrame.
    """
    classes = _classify(docs, width, threshold, count_links, id_col, text_col)
    return classes.select(
        col("doc.id").alias(id_col),
        col("size").alias("n_shingles"),
        col("keeper.id").alias("component_id"),
        *(["n_links"] if count_links else []),
    )


def drop_near_duplicates(
    docs: DataFrame,
    width: int = 5,
    threshold: float = 0.8,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Keep the row with the smallest id in each :func:`similarity_classes` component.

    All columns are preserved, and ties are broken by text hash. Texts without words are kept, and
    duplicate rows are returned once.
    """
    classes = _classify(docs, width, threshold, False, id_col, text_col)
    duplicates = classes.where("doc != keeper").select("doc").distinct()
    keyed = docs.select(
        E.document_key(id_col, text_col).alias("doc"), E.nest_columns(docs)
    )
    return E.unnest_columns(
        keyed.dropDuplicates(["doc"]).join(duplicates, "doc", "left_anti")
    )


def _classify(
    docs: DataFrame,
    width: int,
    threshold: float,
    count_links: bool,
    id_col: str,
    text_col: str,
) -> DataFrame:
    """Return each row's ``doc`` key, ``size``, ``keeper`` and, if requested, ``n_links``.

    ``keeper`` is the component's representative: its minimum document key.
    """
    if width < 1 or not 0 < threshold <= 1:
        raise InvalidSettingError(
            "width must be 1 or more, and threshold above 0 and at most 1"
        )
    bound = Fraction(threshold).limit_denominator(10**6)
    texts = docs.select(
        E.document_key(id_col, text_col).alias("doc"),
        E.text_or_empty(text_col).alias("text"),
    )
    with Workspace() as workspace:
        matrix = _incidence_matrix(texts, width, bound, workspace)
        rows = matrix.where("grams IS NOT NULL")
        sets = _assign_blocks(rows, workspace)
        if count_links:
            sets = sets.withColumn("root", col("node"))
        else:
            sets = workspace.table(
                sets.join(_diagonal_roots(sets, rows, bound), "node"), "rooted"
            )
        tiles = _remaining_tiles(sets, rows, bound, not count_links, workspace)
        links = workspace.table(_multiply(tiles, rows, bound), "links")
        components = connected_components(links.select("root", "reached"), workspace)
        sets = workspace.table(relabel(sets, "root", components), "components")

        representatives = sets.groupBy("root").agg(F.min("first").doc.alias("keeper"))
        degrees = links.groupBy("node").agg(F.sum("degree").alias("degree"))
        n_links = coalesce("degree", lit(0)) + col("copies") - 1
        by_set = salted_join(sets, representatives, ["root"], ["node"]).join(
            degrees, "node", "left"
        )
        by_set = by_set.select("label", "digest", "keeper", n_links.alias("n_links"))
        by_row = salted_join(
            matrix.drop("grams"), by_set, ["label", "digest"], ["node"]
        )
        result = by_row.select(
            "doc",
            "size",
            coalesce("keeper", "doc").alias("keeper"),
            *([coalesce("n_links", lit(0)).alias("n_links")] if count_links else []),
        )
        return keep(result, "similarity-classes")


def _incidence_matrix(
    texts: DataFrame, width: int, bound: Fraction, workspace: Workspace
) -> DataFrame:
    """Build the incidence matrix, with one row per text.

    ``grams`` is null if the text cannot match any other. Identical sets have the same ``digest``.
    """
    total_bytes = texts.agg(F.sum(octet_length("text"))).first()[0] or 0
    n_ranges = max(total_bytes // BLOCK_BYTES, get_shuffle_partitions(texts))
    key_type = texts.schema["doc"].dataType.simpleString()
    message_schema = (
        "target long, block long, grams array<long>, holders array<short>, counts array<int>,"
        f" docs array<{key_type}>"
    )
    arrow_schema = to_arrow_schema(StructType.fromDDL(message_schema))
    block_bytes = BLOCK_BYTES
    min_row_bytes = BLOCK_BYTES // 2**incidence.ROW_BITS + 1

    def build_requests(batches):
        for block in split_batches(batches, "text", block_bytes, min_row_bytes):
            yield from incidence.ask(block, width, n_ranges, arrow_schema).to_batches()

    # Sort so that row ids and block boundaries are deterministic across task retries.
    numbered = texts.sortWithinPartitions("doc").withColumn(
        "node", monotonically_increasing_id()
    )
    messages = numbered.mapInArrow(build_requests, message_schema).groupBy("target")
    with Workspace() as temp_workspace:
        messages = temp_workspace.table(
            messages.applyInArrow(incidence.answer, message_schema), "shared-grams"
        )
        row_schema = (
            f"node long, doc {key_type}, size long, grams array<long>, label long"
        )
        rows = messages.groupBy("block").applyInArrow(incidence.assemble, row_schema)
        n_shared, size = F.size("grams"), col("size")
        columns = {
            "grams": when(
                (size > 0) & (n_shared >= _min_overlap(size, bound)), col("grams")
            ),
            "digest": when(
                (size > 0) & (n_shared == size), xxhash64("grams")
            ).otherwise(col("node")),
        }
        return workspace.table(rows.withColumns(columns), "incidence")


def _assign_blocks(rows: DataFrame, workspace: Workspace) -> DataFrame:
    """Deduplicate shingle sets and assign each a ``block`` out of its label's ``n_blocks``."""
    sets = rows.groupBy("label", "digest").agg(
        F.min("node").alias("node"),
        F.max("size").alias("size"),
        count("*").alias("copies"),
        F.min(struct(isnull("doc.id").alias("no_id"), "doc")).alias("first"),
    )
    sets = workspace.table(sets, "sets")
    with_block_counts = salted_join(
        sets, sets.groupBy("label").agg(_n_blocks()), ["label"], ["node"]
    )
    return workspace.table(
        with_block_counts.withColumn("block", _block_key("label")), "blocked-sets"
    )


def _diagonal_roots(sets: DataFrame, rows: DataFrame, bound: Fraction) -> DataFrame:
    """Map each ``node`` to its ``root``, the smallest node connected to it within its block."""
    rank = row_number().over(Window.partitionBy("label").orderBy("node"))
    pivots = (
        sets.where("n_blocks > 1")
        .withColumn("rank", rank)
        .where(col("rank") <= N_PIVOTS)
    )
    replicated_pivots = pivots.withColumn(
        "tile", explode(_all_block_keys("label", "n_blocks"))
    )
    assignments = sets.withColumn("tile", col("block")).unionByName(
        replicated_pivots.where("tile != block").drop("rank")
    )
    tiles = assignments.select(
        "tile",
        "node",
        "copies",
        col("node").alias("root"),
        lit(overlaps.BOTH).alias("side"),
        expr("tile = block").alias("at_home"),
    )
    links = _multiply(tiles, rows, bound).where("at_home")
    return links.select("node", col("reached").alias("root"))


def _remaining_tiles(
    sets: DataFrame,
    rows: DataFrame,
    bound: Fraction,
    diagonal_done: bool,
    workspace: Workspace,
) -> DataFrame:
    """Assign each row to the remaining tiles in which it has candidate matches.

    Prefixes are matched per block group (``family``). A component that spans several blocks forms
    one group, so it is matched against itself once instead of once per block. Every other block is
    its own group.
    """
    large_components = sets.groupBy("root").agg(_n_blocks()).where("n_blocks > 1")
    assignments = salted_join(
        sets.drop("n_blocks"), large_components, ["root"], ["node"]
    ).select(
        "node",
        "root",
        "copies",
        when(isnull("n_blocks"), col("block"))
        .otherwise(xxhash64("root"))
        .alias("family"),
        coalesce("n_blocks", lit(1)).alias("n_blocks"),
    )
    prefix_length = (F.size("grams") - _min_overlap(col("size"), bound) + 1).cast("int")
    prefixes = rows.select(
        "node", "size", F.slice("grams", 1, prefix_length).alias("prefix")
    )
    assignments = workspace.table(assignments.join(prefixes, "node"), "prefixes")
    entries = assignments.withColumn("gram", explode("prefix")).drop("prefix")

    inverted_index = entries.groupBy("gram", col("family").alias("other")).agg(
        F.max("n_blocks").alias("n_other_blocks"),
        when(F.min("root") == F.max("root"), F.min("root")).alias("only_root"),
        F.min("size").alias("least_size"),
        F.max("size").alias("most_size"),
    )
    candidates = salted_join(
        entries, inverted_index, ["gram"], ["node"], "inner"
    ).where(
        ~col("root").eqNullSafe(col("only_root"))
        & (expr("family != other") | lit(not diagonal_done))
        & (col("most_size") >= _min_overlap(col("size"), bound))
        & (col("size") >= _min_overlap(col("least_size"), bound))
    )
    candidates = candidates.select(
        "node",
        "root",
        "copies",
        _block_key("family").alias("own"),
        "other",
        "n_other_blocks",
    ).distinct()
    block, other_block = col("own"), col("met")
    side = (
        when(block < other_block, overlaps.LEFT)
        .when(block > other_block, overlaps.RIGHT)
        .otherwise(overlaps.BOTH)
    )
    return candidates.withColumn(
        "met", explode(_all_block_keys("other", "n_other_blocks"))
    ).select(
        xxhash64(least(block, other_block), greatest(block, other_block)).alias("tile"),
        "node",
        "copies",
        "root",
        side.alias("side"),
    )


def _multiply(tiles: DataFrame, rows: DataFrame, bound: Fraction) -> DataFrame:
    """Add each row's minimum reachable root (``reached``) and ``degree`` within its tile."""
    column_names = tiles.columns

    def multiply_tiles(batches):
        for batch in rebatch_by_key(batches, "tile"):
            sides, sizes, roots, copies = (
                batch[name].to_numpy() for name in ("side", "size", "root", "copies")
            )
            grams = batch["grams"].flatten().to_numpy()
            lengths = batch["grams"].value_lengths().to_numpy()
            offsets = lengths_to_offsets(lengths)
            min_roots = roots.copy()
            degrees = np.zeros_like(copies)
            for start, stop in pairwise(run_offsets(batch["tile"].to_numpy())):
                tile = slice(start, stop)
                entries = slice(offsets[start], offsets[stop])
                product = overlaps.overlap_counts(
                    grams[entries], lengths[tile], sides[tile]
                )
                adjacency = overlaps.linked_pairs(product, sizes[tile], bound)
                min_roots[tile] = overlaps.min_reachable_labels(adjacency, roots[tile])
                degrees[tile] = adjacency @ copies[tile]
            new_columns = {"reached": min_roots, "degree": degrees}
            yield pa.record_batch(
                {name: batch[name] for name in column_names} | new_columns
            )

    tile_rows = tiles.join(rows.select("node", "size", "grams"), "node")
    schema = ", ".join([*map(" ".join, tiles.dtypes), "reached long", "degree long"])
    return (
        tile_rows.repartition("tile")
        .sortWithinPartitions("tile")
        .mapInArrow(multiply_tiles, schema)
    )


def _min_overlap(size: Column, bound: Fraction) -> Column:
    """Return the minimum overlap, and hence minimum size, needed to match a set of this size."""
    numerator, denominator = bound.as_integer_ratio()
    return call_function("div", size * numerator + (denominator - 1), lit(denominator))


def _n_blocks() -> Column:
    blocks = greatest(count("*") / BLOCK_ROWS, F.sum("size") / BLOCK_ENTRIES)
    return ceil(blocks).alias("n_blocks")


def _block_key(group_col: str) -> Column:
    return xxhash64(group_col, pmod(xxhash64("node"), "n_blocks"))


def _all_block_keys(group_col: str, n_blocks_col: str) -> Column:
    block_indices = sequence(lit(0).cast("long"), col(n_blocks_col) - 1)
    return transform(block_indices, lambda index: xxhash64(group_col, index))
