"""Deduplicate requests so each is counted exactly once, however late it is redelivered.

Processed request ids are stored in a ledger table rather than in streaming state, so they use no
executor memory, and there is no need to expire state or drop late data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

LEDGER_SCHEMA = "request_id bigint, requested_at timestamp"


def filter_new_requests(requests: DataFrame, ledger: DataFrame) -> DataFrame:
    """Deduplicate requests by id and drop those already in the ledger.

    Duplicates share the original's ``requested_at``, so the ledger scan is limited to the batch's
    time range.
    """
    min_ts, max_ts = (
        requests.agg(agg_fn("requested_at")).scalar() for agg_fn in (F.min, F.max)
    )
    ledger_in_range = ledger.filter(col("requested_at").between(min_ts, max_ts))
    return requests.dropDuplicates(["request_id"]).join(
        ledger_in_range, "request_id", "left_anti"
    )


def build_ledger_entries(requests: DataFrame) -> DataFrame:
    """Build ledger rows for the requests, sorted by time within partitions for data skipping."""
    return requests.select("request_id", "requested_at").sortWithinPartitions(
        "requested_at"
    )
