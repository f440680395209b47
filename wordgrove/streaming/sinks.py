"""Start streaming queries and merge their micro-batches into stored tables exactly once."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from wordgrove.sources.merged_tables import MergedTables, Tables
from wordgrove.sources.scratch import scratch_scope

_SOURCE = "stream"


def start_merge_stream(
    stream: DataFrame,
    transform_batch: Callable[[DataFrame], Tables],
    sink: MergedTables,
    every: str | None,
) -> StreamingQuery:
    """Transform each micro-batch, merge the result into ``sink`` and clean up its scratch tables.

    Spark may replay the last batch after a restart. Each batch ID is committed atomically with the
    batch's rows, so replays are detected and skipped. The checkpoint is stored alongside the tables
    so that they share the same lifecycle.
    """

    def merge_batch(batch: DataFrame, batch_id: int) -> None:
        if not sink.has_applied(_SOURCE, batch_id):
            with scratch_scope(batch.sparkSession):
                sink.merge(transform_batch(batch), _SOURCE, batch_id)

    trigger = {"processingTime": every} if every else {"availableNow": True}
    writer = stream.writeStream.foreachBatch(merge_batch).trigger(**trigger)
    return writer.option("checkpointLocation", f"{sink.location}/checkpoint").start()
