"""Tests that streaming matches batch regardless of arrival order, batch boundaries and restarts."""

import random
from itertools import count
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import spark_partition_id

from tests.awkward_tables import HEADER, at, write_table
from tests.comparing import assert_matches_sql, assert_rows
from wordgrove.operators import catalog as catalogs
from wordgrove.operators import routing, uploads
from wordgrove.operators.scoring import Scorer
from wordgrove.queries import streams_sql
from wordgrove.sources import merged_tables
from wordgrove.sources.scratch import scratch_path
from wordgrove.sources.tables import SCHEMAS, stream_files
from wordgrove.streaming import (
    answers,
    hourly,
    ingest,
    running_metrics,
    service,
    term_counts,
)


class StreamInputFolder:
    """The input directory for one table's file stream."""

    def __init__(self, spark, parent_dir, table):
        self.spark = spark
        self.folder = parent_dir / table
        self.table = table
        self.numbers = count()
        self.folder.mkdir()

    def deliver(self, *rows):
        name = f"{next(self.numbers)}.parquet"
        write_table(self.folder / f".{name}", self.table, rows)
        (self.folder / f".{name}").rename(self.folder / name)

    def stream(self):
        return stream_files(
            self.spark, str(self.folder), SCHEMAS[self.table], files_per_batch=1
        )


@pytest.fixture
def stop_at_commit(monkeypatch):
    """Return a function that injects a job failure just before or after the next table commit."""

    def inject_failure(after_commit):
        original_add_commit = merged_tables.add_commit

        def fail_on_commit(*args, **kwargs):
            monkeypatch.setattr(merged_tables, "add_commit", original_add_commit)
            if after_commit:
                original_add_commit(*args, **kwargs)
            raise RuntimeError("stopped for the test")

        monkeypatch.setattr(merged_tables, "add_commit", fail_on_commit)

    return inject_failure


MERGING_JOBS = {
    "hourly": (
        "title_requests",
        hourly.start_counting_answers,
        hourly.read_hours,
        streams_sql.STREAM_HOURLY_PREDICTIONS,
    ),
    "metrics": (
        "test_rows",
        running_metrics.start_evaluating,
        running_metrics.read_metrics,
        streams_sql.STREAM_EVALUATE,
    ),
    "terms": (
        "book_ratings",
        lambda stream, _, location: term_counts.start_term_count_stream(
            stream, location
        ),
        term_counts.read_vocabulary,
        streams_sql.STREAM_VOCABULARY,
    ),
    "uploads": (
        "rating_files",
        lambda stream, _, location: ingest.start_ingestion_stream(stream, location),
        lambda spark, location: ingest.read_ingested(spark, location)["files"].drop(
            "uploaded_at"
        ),
        streams_sql.STREAM_INGEST_RATING_FILES,
    ),
}


def list_scratch_tables(spark):
    return set(Path(scratch_path(spark, "unused")).parent.glob("*"))


def split_randomly(rows, n_batches):
    rows = random.Random(1).sample(rows, len(rows))
    return [rows[i::n_batches] for i in range(n_batches)]


@pytest.mark.parametrize("job", MERGING_JOBS)
def test_merges_exactly_once_despite_failures_before_and_after_commit(
    spark, awkward, awkward_rows, catalog, tmp_path, monkeypatch, stop_at_commit, job
):
    table, start_stream, read_output, sql = MERGING_JOBS[job]
    monkeypatch.setattr(merged_tables, "FOLD_AFTER", 2)
    source = StreamInputFolder(spark, tmp_path, table)
    location = str(tmp_path / "out")
    batches = split_randomly(awkward_rows[table], 5)
    for after_commit in (False, True):
        source.deliver(*batches.pop())
        stop_at_commit(after_commit)
        with pytest.raises(StreamingQueryException, match="stopped for the test"):
            start_stream(source.stream(), catalog, location).awaitTermination()
    for batch in batches:
        source.deliver(*batch)
    for _ in range(2):
        start_stream(source.stream(), catalog, location).awaitTermination()
    assert_matches_sql(read_output(spark, location), awkward, sql)


def test_replayed_batch_does_not_duplicate_answers(
    spark, awkward, awkward_rows, catalog, tmp_path
):
    source = StreamInputFolder(spark, tmp_path, "title_requests")
    location = tmp_path / "out"
    for batch_id, batch in enumerate(split_randomly(awkward_rows["title_requests"], 3)):
        source.deliver(*batch)
        answers.start_scoring_stream(
            source.stream(), catalog, str(location)
        ).awaitTermination()
        if batch_id == 1:
            # Simulate a crash after the batch is written but before the checkpoint commit.
            for name in ("1", ".1.crc"):
                (location / "checkpoint" / "commits" / name).unlink()
    assert_matches_sql(
        answers.read_answers(spark, str(location)), awkward, streams_sql.STREAM_PREDICT
    )


def test_newer_upload_replaces_previous_records(spark, tmp_path):
    source = StreamInputFolder(spark, tmp_path, "rating_files")
    location = str(tmp_path / "out")
    source.deliver(
        (1, "a.csv", at(1), HEADER + "\n0,Old,1,1\nbroken"),
        (2, "b.csv", at(1), HEADER + "\n0,Other,1,0"),
    )
    source.deliver((3, "a.csv", at(2), HEADER + "\n0,New,1,1\n1,Unsure,1,2"))
    source.deliver((4, "a.csv", at(0), HEADER + "\n0,Late,1,1"))
    ingest.start_ingestion_stream(source.stream(), location).awaitTermination()
    tables = ingest.read_ingested(spark, location)
    assert_rows(tables["labelled"], [(2, "Other", 0), (3, "New", 1)])
    assert_rows(tables["rejected"], [(3, "1,Unsure,1,2", "bad_label")])


def test_service_swaps_models_while_running_and_across_restarts(
    spark, catalog, ratings, tmp_path, stop_at_commit, monkeypatch
):
    monkeypatch.setattr(catalogs, "MAX_MODELS", 1)
    scratch_before = list_scratch_tables(spark)
    train_requests = StreamInputFolder(spark, tmp_path, "train_requests")
    title_requests = StreamInputFolder(spark, tmp_path, "title_requests")
    location = str(tmp_path / "service")

    def retrain():
        service.seed_registry(catalog, location)
        service.start_retraining_stream(
            train_requests.stream(), lambda: ratings, location
        ).awaitTermination()

    retrain()
    serving_query = service.start_serving_stream(
        title_requests.stream(), location, every="200 milliseconds"
    )
    try:
        title_requests.deliver(
            (1, at(100), "rf", "Garden"),
            (2, at(0), "gbt", "Tax"),
            (3, at(100), "gbt", None),
        )
        serving_query.processAllAvailable()

        train_requests.deliver(
            (10, at(101), "rf", "3", None, "2", "gini", None), (11, at(102), "rf", "0")
        )
        stop_at_commit(after_commit=False)
        with pytest.raises(StreamingQueryException):
            retrain()
        title_requests.deliver((4, at(103), "rf", "Garden"))
        serving_query.processAllAvailable()

        retrain()
        title_requests.deliver(
            (5, at(104), "rf", "Garden"), (4, at(103), "rf", "Garden")
        )
        serving_query.processAllAvailable()
    finally:
        serving_query.stop()

    train_requests.deliver(
        (9, at(99), "rf", "1", None, "1", "gini", None), (11, at(102), "rf", "0")
    )
    retrain()
    title_requests.deliver((6, at(105), "rf", "Tax Manual"))
    service.start_serving_stream(title_requests.stream(), location).awaitTermination()

    served_df = service.read_served_answers(spark, location)
    registry = service.read_registry(spark, location)
    assert_rows(
        served_df.select("request_id", "model_id", "form_id"),
        [
            (1, 4, None),
            (2, 2, None),
            (3, 2, None),
            (4, 4, None),
            (5, 6, 10),
            (6, 6, 10),
        ],
    )
    assert_rows(
        served_df.filter("request_id IN (3, 5, 6)").select("request_id", "answer"),
        [(3, None), (5, "Should Read"), (6, "Shouldn't Read")],
    )
    assert_rows(registry["fulfilled_forms"].select("form_id", "model_id"), [(10, 6)])
    assert_rows(
        registry["rejected_forms"].select("form_id", "problem"), [(11, "n_trees")]
    )
    assert list_scratch_tables(spark) == scratch_before


def test_models_too_large_to_broadcast_match_batch_scoring(
    spark, awkward_rows, catalog, tmp_path, monkeypatch
):
    shallow_catalog = catalog.only([1, 3])
    scorer = Scorer.current(shallow_catalog)
    monkeypatch.setattr(routing, "MAX_BROADCAST_NODES", 0)
    source = StreamInputFolder(spark, tmp_path, "title_requests")
    location = str(tmp_path / "out")
    scratch_before = list_scratch_tables(spark)
    for batch in split_randomly(awkward_rows["title_requests"], 2):
        source.deliver(*batch)
        answers.start_scoring_stream(
            source.stream(), shallow_catalog, location
        ).awaitTermination()
    streamed_df = answers.read_answers(spark, location)
    requests_df = scorer.for_asked_kind(spark.read.parquet(str(source.folder)))
    assert_rows(
        streamed_df,
        scorer.answer(requests_df, "book_title").select(streamed_df.columns),
    )
    assert all(
        path.name.startswith("nodes")
        for path in list_scratch_tables(spark) - scratch_before
    )

    service.seed_registry(shallow_catalog, location)
    service.start_serving_stream(source.stream(), location).awaitTermination()
    assert_rows(
        service.read_served_answers(spark, location).select(streamed_df.columns),
        streamed_df.distinct(),
    )


def test_hourly_counts_use_no_stateful_operators(
    spark, awkward_rows, catalog, tmp_path
):
    source = StreamInputFolder(spark, tmp_path, "title_requests")
    source.deliver(*awkward_rows["title_requests"])
    query = hourly.start_counting_answers(
        source.stream(), catalog, str(tmp_path / "out")
    )
    query.awaitTermination()
    assert not query.lastProgress["stateOperators"]


def test_single_large_upload_does_not_skew_join(spark, tmp_path, monkeypatch, set_conf):
    monkeypatch.setattr(uploads, "RECORDS_PER_CHUNK", 10)
    set_conf("spark.sql.autoBroadcastJoinThreshold", "-1")
    set_conf("spark.sql.adaptive.enabled", "false")
    source = StreamInputFolder(spark, tmp_path, "rating_files")
    location = str(tmp_path / "out")
    source.deliver((1, "a.csv", at(1), HEADER + "\n0,Owl,1,1" * 1000))
    ingest.start_ingestion_stream(source.stream(), location).awaitTermination()
    by_partition = ingest.read_ingested(spark, location)["labelled"].groupBy(
        spark_partition_id()
    )
    partition_sizes = [n for _, n in by_partition.count().collect()]
    assert sum(partition_sizes) == 1000 and max(partition_sizes) < 300
