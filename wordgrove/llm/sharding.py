"""Range-partition rows into shards of roughly equal byte size using histogram sort.

Each probing round computes exact byte counts between candidate key boundaries, using a narrow
table of keys and sizes. Only ranges where a splitter still misses its target are probed again.
The full rows are then shuffled once.
"""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Callable
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    call_function,
    coalesce,
    col,
    count,
    get,
    greatest,
    length,
    lit,
    row_number,
    shiftleft,
    shiftrightunsigned,
    when,
    xxhash64,
)

from wordgrove.errors import InvalidSettingError
from wordgrove.functions.literals import literal_array
from wordgrove.functions.names import named
from wordgrove.llm.expressions import text_bytes, nest_columns, unnest_columns
from wordgrove.llm.spreading import get_shuffle_partitions
from wordgrove.llm.workspace import Workspace

ID_BYTES = 8
PROBES_PER_ROUND = 4096
# Each shard is sorted as multiple ranges, so it does not need to fit in a single task.
RANGE_BYTES = 128 * 2**20
MAX_RANGES = 2**16
# The low bits of a key distinguish members of the same group.
_MEMBER_BITS = 24


class KeyRange(NamedTuple):
    """Row count and total size for keys in ``[low, high]``. Both bounds occur in the data."""

    low: int
    high: int
    rows: int
    size: int

    @property
    def is_one_group(self) -> bool:
        """Whether the keys in this range differ only in their member bits."""
        return self.low >> _MEMBER_BITS == self.high >> _MEMBER_BITS


def stored_size(text_col: str = "text") -> Column:
    """Return a document's size in a shard: its text bytes (0 if null) plus its id bytes."""
    return length(text_bytes(text_col)).cast("long") + ID_BYTES


def shuffled_key(group: Column, member: Column) -> Column:
    """Build a sort key that orders groups pseudo-randomly and keeps each group contiguous."""
    high_bits = shiftleft(xxhash64(group), _MEMBER_BITS)
    return high_bits.bitwiseOR(shiftrightunsigned(xxhash64(member), 64 - _MEMBER_BITS))


def shard_documents(
    docs: DataFrame,
    n_shards: int,
    tolerance: float = 0.001,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Add ``shard`` and ``slot`` using :func:`shard_rows`, grouping identical texts together.

    Null text is treated as empty, and a null id is treated like any other id.
    """
    key = shuffled_key(text_bytes(text_col), named(id_col))
    return shard_rows(docs, n_shards, key, stored_size(text_col), tolerance)


def shard_rows(
    df: DataFrame, n_shards: int, key: Column, size: Column, tolerance: float = 0.001
) -> DataFrame:
    """Assign each row a ``shard`` by integer ``key`` range and a zero-based ``slot`` within it.

    A shard's size deviates from the mean by at most the fraction ``tolerance`` or the size of the
    largest row, whichever is greater. A :func:`shuffled_key` group is split only if needed to meet
    that bound. Rows with the same key, such as duplicates, count as one large row but get distinct
    slots. Null keys and sizes are treated as 0. Small inputs may leave shards empty, and empty
    input returns an empty DataFrame. Existing ``shard`` and ``slot`` columns are replaced.
    """
    if n_shards < 1 or tolerance < 0:
        raise InvalidSettingError("n_shards must be 1 or more, and tolerance 0 or more")
    keyed = df.select(
        coalesce(key.cast("long"), lit(0)).alias("key"),
        greatest(size.cast("long"), lit(0)).alias("size"),
        nest_columns(df),
    )
    with Workspace() as workspace:
        keys = workspace.table(keyed.select("key", "size"), "sort-keys")
        lower_bounds, shards, first_slots = zip(
            *_plan_ranges(keys, n_shards, tolerance)
        )
    with_range = keyed.withColumn("range", _floor_index(col("key"), lower_bounds))
    row_index = row_number().over(Window.partitionBy("range").orderBy("key")) - 1
    shard = literal_array(shards, "int")[col("range")]
    slot = literal_array(first_slots, "long")[col("range")] + row_index
    return unnest_columns(with_range, {"shard": shard, "slot": slot})


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write Parquet partitioned by ``shard`` to a new path, with each file sorted by ``slot``."""
    sharded.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        path
    )


def _plan_ranges(
    keys: DataFrame, n_shards: int, tolerance: float
) -> list[tuple[int, int, int]]:
    """Return a (lower bound, shard, first slot) tuple for each key range to sort."""
    *totals, max_row_size = keys.agg(*_range_aggregates(), F.max("size")).first()
    if not max_row_size:
        return [(-(2**63), 0, 0)]
    full_range = KeyRange(*totals)
    targets = [full_range.size * shard / n_shards for shard in range(1, n_shards)]
    max_error = tolerance * full_range.size / n_shards / 2

    def find_off_target_ranges(ranges: list[KeyRange]) -> set[int]:
        return {
            range_index
            for range_index, _, error in _nearest_boundaries(ranges, targets)
            if error
            > max(
                max_error, max_row_size / 2 if ranges[range_index].is_one_group else 0
            )
        }

    ranges = _refine_ranges(keys, [full_range], find_off_target_ranges)
    starts = [key_range.low for key_range in ranges] + [full_range.high + 1]
    splitters = [
        starts[boundary] for _, boundary, _ in _nearest_boundaries(ranges, targets)
    ]

    bytes_per_task = min(
        RANGE_BYTES, full_range.size / (4 * get_shuffle_partitions(keys))
    )
    max_range_size = max(bytes_per_task, full_range.size / MAX_RANGES, 2 * max_row_size)
    ranges = _refine_ranges(
        keys,
        ranges,
        lambda current: {i for i, r in enumerate(current) if r.size > max_range_size},
    )

    plan = []
    next_slots = [0] * n_shards
    current_size = 0
    for key_range in ranges:
        shard = bisect_right(splitters, key_range.low)
        if (
            not plan
            or plan[-1][1] != shard
            or current_size + key_range.size > max_range_size
        ):
            plan.append((key_range.low, shard, next_slots[shard]))
            current_size = 0
        next_slots[shard] += key_range.rows
        current_size += key_range.size
    return plan


def _nearest_boundaries(ranges: list[KeyRange], targets: list[float]):
    """Yield (range index, nearest boundary index, distance to it) for each target byte offset."""
    offsets = [0, *accumulate(key_range.size for key_range in ranges)]
    for target in targets:
        i = bisect_right(offsets, target) - 1
        error, boundary = min(
            (target - offsets[i], i), (offsets[i + 1] - target, i + 1)
        )
        yield i, boundary, error


def _refine_ranges(
    keys: DataFrame,
    ranges: list[KeyRange],
    find_coarse: Callable[[list[KeyRange]], set[int]],
) -> list[KeyRange]:
    """Split ranges selected by ``find_coarse`` until none can be split, one aggregation per round."""
    while coarse := sorted(
        ranges[i] for i in find_coarse(ranges) if ranges[i].low < ranges[i].high
    ):
        n_probes = max(4, PROBES_PER_ROUND // len(coarse))
        range_index = col("at")
        upper_bounds = literal_array([key_range.high for key_range in coarse], "long")
        shifts = literal_array(
            [_probe_spacing(key_range, n_probes) for key_range in coarse], "int"
        )
        histogram = (
            keys.filter(col("key") >= coarse[0].low)
            .withColumn(
                "at", _floor_index(col("key"), [key_range.low for key_range in coarse])
            )
            .filter(col("key") <= upper_bounds[range_index])
            .groupBy(
                range_index,
                call_function("shiftright", col("key"), shifts[range_index]),
            )
            .agg(*_range_aggregates())
        )
        ranges = sorted(
            {*ranges} - {*coarse} | {KeyRange(*row[2:]) for row in histogram.collect()}
        )
    return ranges


def _probe_spacing(key_range: KeyRange, n_probes: int) -> int:
    """Return log2 of the probe spacing. A group is split only if its range has no other groups."""
    bits = ((key_range.high - key_range.low) // n_probes).bit_length()
    return bits if key_range.is_one_group else max(bits, _MEMBER_BITS)


def _range_aggregates() -> list[Column]:
    return [F.min("key"), F.max("key"), count("*"), F.sum("size")]


def _floor_index(key: Column, ascending) -> Column:
    """Binary search ``ascending`` for the index of the last value less than or equal to ``key``."""
    bounds = literal_array(ascending, "long")
    steps = [2**bit for bit in reversed(range((len(ascending) - 1).bit_length()))]
    return aggregate(
        literal_array(steps, "int"),
        lit(0),
        lambda i, step: when(get(bounds, i + step) <= key, i + step).otherwise(i),
    )
