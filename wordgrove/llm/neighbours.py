"""Approximate nearest neighbour search by inner product, using an inverted multi-index.

Each half of a vector is quantised separately, and the pair of centroids is its *cell*. A query
probes cells in order of summed distance until it has enough candidates, which are then reranked on
the original vectors. Cells are partitioned into bounded-size shards (*slabs*), with oversized cells
split across several. Each task reranks one slab for one block of the queries that probe its cells.
"""

from __future__ import annotations

import math
from collections import defaultdict
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    desc,
    exists,
    explode,
    forall,
    inline_outer,
    lit,
    pmod,
    row_number,
    sequence,
    size,
)

from wordgrove.errors import InvalidSettingError
from wordgrove.functions.literals import literal_array
from wordgrove.functions.names import named
from wordgrove.llm.kernels.multi_index import (
    Codebooks,
    as_matrix,
    top_k_matches,
    scores_in_cells,
)
from wordgrove.llm.spreading import bounded_sample
from wordgrove.llm.workspace import Workspace, keep

ENTRIES_PER_CELL = 16
MAX_CENTROIDS = 1024
SLAB_ENTRIES = 8192
BLOCK_QUERIES = 2048
QUERIES_AT_ONCE = 256


@dataclass(frozen=True)
class MultiIndex:
    """Indexed ``entries`` (``id``, ``vector``, ``cell``) with their codebooks and cell sizes."""

    entries: DataFrame
    codebooks: Codebooks
    cell_sizes: np.ndarray
    dimensions: int


def build_index(
    df: DataFrame,
    max_sample: int = 20_000,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
) -> MultiIndex:
    """Index all valid rows, training centroids on a hash sample of at most ``max_sample`` rows.

    A row is dropped if its id is null, or its vector is null, zero, has a null or non-finite
    component, or differs from the most common length. Rows are deduplicated by id, keeping the
    lexicographically smallest vector.
    """
    with Workspace() as workspace:
        return _index(
            workspace.table(_usable(df, id_col, vector_col), "vectors"), max_sample
        )


def search(
    index: MultiIndex,
    queries: DataFrame,
    k: int,
    recall: float = 0.96,
    max_trials: int = 200,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
) -> DataFrame:
    """Find the approximate ``k`` nearest neighbours of each query.

    Returns ``query_id``, ``rank`` (1-based), the neighbour's id and ``score``. The score is the
    double-precision inner product, with ties broken by ascending id. The entry with the query's own
    id is excluded; if fewer than ``k`` others exist, all are returned. Queries that
    :func:`build_index` would reject produce no rows, and an empty index gives an empty result.

    The number of entries to scan is calibrated to reach the target ``recall`` on a hash sample of
    at most ``max_trials`` queries.
    """
    if k < 1 or not 0 < recall <= 1:
        raise InvalidSettingError(
            "k must be 1 or more, and recall above 0 and at most 1"
        )
    queries = _usable(queries, id_col, vector_col).filter(
        size("vector") == index.dimensions
    )
    queries = keep(queries, "queries")
    query_sample = bounded_sample(queries, "id", max_trials).toArrow()
    scan_size = max(_estimate_scan_size(index, query_sample, k, recall), k + 1)
    n_blocks = queries.count() // BLOCK_QUERIES + 1
    first_slab, n_slabs = _assign_slabs(index.cell_sizes)

    probes = _visits(queries, index, scan_size, first_slab, n_slabs)
    probes = probes.withColumn("block", pmod(F.hash("id"), lit(n_blocks)))
    # Among duplicate vectors, only the k + 1 smallest ids can ever be returned.
    entries = _top_k_per_group(index.entries, "vector", k + 1, "id").drop("rank")
    cell = col("cell")
    slab = literal_array(first_slab, "int")[cell] + pmod(
        F.hash("id"), literal_array(n_slabs, "int")[cell]
    )
    entries = entries.withColumn("slab", slab).withColumn(
        "block", explode(sequence(lit(0), lit(n_blocks - 1)))
    )

    def rerank(query_block: pa.Table, candidates: pa.Table) -> pa.Table:
        if not len(query_block) or not len(candidates):
            return pa.table({})
        candidates = candidates.sort_by("cell")
        vectors = as_matrix(candidates["vector"])
        cells = candidates["cell"].to_numpy()
        matches = []
        for start in range(0, len(query_block), QUERIES_AT_ONCE):
            batch = query_block[start : start + QUERIES_AT_ONCE]
            scores = scores_in_cells(
                as_matrix(batch["vector"]), batch["cells"], vectors, cells
            )
            matches.append(top_k_matches(scores, batch, candidates, k))
        return pa.concat_tables(matches)

    cogrouped = probes.groupBy("slab", "block").cogroup(
        entries.groupBy("slab", "block")
    )
    neighbours = _top_k_neighbours(
        cogrouped.applyInArrow(rerank, _match_schema(index)), k
    )
    return neighbours.select("query_id", "rank", col("id").alias(id_col), "score")


def _usable(df: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    vector = named(vector_col).cast("array<double>")
    is_valid = forall(vector, lambda x: F.abs(x) < math.inf) & exists(
        vector, lambda x: x != 0
    )
    valid_df = df.filter(named(id_col).isNotNull() & is_valid)
    return valid_df.groupBy(named(id_col).alias("id")).agg(
        F.min(vector).alias("vector")
    )


def _index(vectors: DataFrame, max_sample: int) -> MultiIndex:
    length_counts = vectors.groupBy(size("vector").alias("length")).count()
    dimensions, n = length_counts.orderBy(desc("count"), "length").first() or (1, 0)
    vectors = vectors.filter(size("vector") == dimensions)
    sample = bounded_sample(vectors, "id", max_sample).toArrow()["vector"]
    n_centroids = min(math.isqrt(n // ENTRIES_PER_CELL) + 1, MAX_CENTROIDS)
    codebooks = Codebooks.fit(as_matrix(sample) if n else np.zeros((1, 1)), n_centroids)

    @arrow_udf("int")
    def assign_cells(batch: pa.Array) -> pa.Array:
        return pa.array(codebooks.cells_of(as_matrix(batch)))

    entries = keep(vectors.withColumn("cell", assign_cells("vector")), "multi-index")
    counts = entries.groupBy("cell").count().toArrow()
    cell_sizes = np.zeros(len(codebooks.first) ** 2, np.int64)
    cell_sizes[counts["cell"].to_numpy()] = counts["count"].to_numpy()
    return MultiIndex(entries, codebooks, cell_sizes, dimensions)


def _estimate_scan_size(
    index: MultiIndex, query_sample: pa.Table, k: int, recall: float
) -> int:
    """Estimate how many entries the sampled queries must scan to reach the target recall."""
    if not len(query_sample):
        return 0

    def search_exact(batches):
        for batch in filter(len, batches):
            scores = as_matrix(query_sample["vector"]) @ as_matrix(batch["vector"]).T
            yield from top_k_matches(
                scores, query_sample, pa.table(batch), k
            ).to_batches()

    true_cells = defaultdict(list)
    for row in _top_k_neighbours(
        index.entries.mapInArrow(search_exact, _match_schema(index)), k
    ).collect():
        true_cells[row.query_id].append(row.cell)
    scan_sizes = [0]
    for query_id, query in zip(
        query_sample["id"].to_pylist(), as_matrix(query_sample["vector"])
    ):
        distances = np.add.outer(*index.codebooks.distances(query)).ravel()
        scan_sizes += [
            index.cell_sizes @ (distances < distances[c]) + 1
            for c in true_cells[query_id]
        ]
    return int(np.quantile(scan_sizes, recall, method="higher"))


def _assign_slabs(cell_sizes: np.ndarray) -> tuple[list[int], list[int]]:
    """Return each cell's first slab and slab count. Small cells share a slab."""
    first_slab = []
    n_slabs = []
    slab = 0
    slab_size = 0
    for cell_size in cell_sizes.tolist():
        if slab_size + cell_size > SLAB_ENTRIES:
            slab = slab + math.ceil(slab_size / SLAB_ENTRIES)
            slab_size = 0
        first_slab.append(slab)
        n_slabs.append(math.ceil(cell_size / SLAB_ENTRIES))
        slab_size += cell_size
    return first_slab, n_slabs


def _visits(
    queries: DataFrame,
    index: MultiIndex,
    scan_size: int,
    first_slab: list[int],
    n_slabs: list[int],
) -> DataFrame:
    """Explode each query into one row per probed ``slab``, with the ``cells`` to scan in it."""
    codebooks = index.codebooks
    cell_sizes = index.cell_sizes.tolist()
    probe_type = pa.struct([("slab", pa.int32()), ("cells", pa.list_(pa.int32()))])

    def route_query(query: np.ndarray) -> list[tuple[int, list[int]]]:
        cells_by_slab, n_candidates = defaultdict(list), 0
        for cell in codebooks.traverse(query):
            for slab in range(first_slab[cell], first_slab[cell] + n_slabs[cell]):
                cells_by_slab[slab].append(cell)
            if (n_candidates := n_candidates + cell_sizes[cell]) >= scan_size:
                break
        return list(cells_by_slab.items())

    @arrow_udf("array<struct<slab: int, cells: array<int>>>")
    def route_batch(batch: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [pa.array([route_query(q)], pa.list_(probe_type)) for q in as_matrix(batch)]
        )

    routed_df = queries.withColumn("route", route_batch("vector"))
    return routed_df.select("id", "vector", inline_outer("route"))


def _top_k_neighbours(matches: DataFrame, k: int) -> DataFrame:
    return _top_k_per_group(matches, "query_id", k, desc("score"), "id")


def _top_k_per_group(df: DataFrame, group_col: str, k: int, *order_cols) -> DataFrame:
    """Return the top ``k`` rows per group with their ``rank``, pruned before the shuffle."""
    rank = row_number().over(Window.partitionBy(group_col).orderBy(*order_cols))
    return df.withColumn("rank", rank).filter(col("rank") <= k)


def _match_schema(index: MultiIndex) -> str:
    id_type = dict(index.entries.dtypes)["id"]
    return f"query_id {id_type}, id {id_type}, cell int, score double"
