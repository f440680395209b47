"""Tests for CSV I/O, releases, merged tables and scratch storage."""

import csv
import io
import os
import random
import re
import tempfile
from types import SimpleNamespace
from unittest.mock import patch

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import DataFrameWriter

from tests.awkward_tables import CSV_FILES
from tests.comparing import assert_rows
from wordgrove.errors import InvalidSettingError, SizeLimitExceededError
from wordgrove.operators.uploads import split_records
from wordgrove.plans import corpus
from wordgrove.plans.corpus import export_csv, import_upload_folder
from wordgrove.sources import merged_tables, releases, scratch, tables, upload_folders
from wordgrove.sources.small_tables import (
    collect_if_small,
    collect_small_table,
    create_literal_table,
)

CSV_TEXT = st.text(alphabet='ab ,"\\\t\n\r#é日\0', max_size=8)


def parse_with_csv_reader(text):
    return [row for row in csv.reader(io.StringIO(text, newline="")) if row]


@settings(max_examples=10, deadline=None, database=None)
@given(st.lists(st.tuples(CSV_TEXT, CSV_TEXT), min_size=50, max_size=100))
def test_csv_export_round_trips_arbitrary_text(spark, tmp_path_factory, texts):
    rows = [(i, *pair) for i, pair in enumerate(texts)]
    output_dir = tmp_path_factory.mktemp("export")
    exported_df = export_csv(
        create_literal_table(spark, "id int, a string, b string", rows),
        str(output_dir),
        "id",
    )
    assert_rows(exported_df, [(i, a or None, b or None) for i, a, b in rows])

    files = [
        parse_with_csv_reader(path.read_bytes().decode())
        for path in output_dir.rglob("*.csv")
    ]
    assert {tuple(records[0]) for records in files} == {("", "a", "b")}
    assert_rows(
        [r for records in files for r in records[1:]],
        [(str(i), a, b) for i, a, b in rows],
    )


@settings(max_examples=10, deadline=None, database=None)
@given(st.lists(st.lists(CSV_TEXT, min_size=1, max_size=4), min_size=50, max_size=100))
def test_split_records_parses_csv_writer_output(spark, records):
    buffer = io.StringIO()
    csv.writer(buffer).writerows([["a", "b"], *records])
    parsed = split_records(
        create_literal_table(spark, "csv_text string", [(buffer.getvalue(),)])
    )
    assert_rows(
        parsed.select("header", "fields"), [(["a", "b"], fields) for fields in records]
    )


@pytest.fixture(params=[(1, "61"), (3, "300"), (5_000, "128m")], ids=str)
def any_size(request, monkeypatch, set_conf):
    """Vary partition and chunk sizes so small files are split like large ones or read whole."""
    monkeypatch.setattr(upload_folders, "LINES_PER_CHUNK", request.param[0])
    set_conf("spark.sql.files.maxPartitionBytes", request.param[1])
    set_conf("spark.sql.files.openCostInBytes", "0")


def test_folder_reader_matches_split_records(spark, tmp_path, any_size):
    # Most of these files are deliberately malformed with misplaced quotes.
    rng = random.Random(0)
    malformed = ["".join(rng.choices([*'a,,"""\n\n', "\r\n"], k=50)) for _ in range(60)]
    texts = [
        *CSV_FILES[:-1],
        '\n\r\n"a\nb",c\n' + '"x\n\n""y""\n",1\n' * 40,
        "\n\n",
        *malformed,
    ]
    files = [(f"{'_.a'[i % 3]} +%{i}.csv", text) for i, text in enumerate(texts)]
    for name, text in files:
        (tmp_path / name).write_bytes(text.encode())
    expected = split_records(
        create_literal_table(spark, "file_id string, csv_text string", files)
    )
    records = upload_folders.read_upload_records(spark, str(tmp_path))
    assert_rows(records.dropna(), expected.dropna())
    headers_df = records.filter("record IS NULL").select("file_id", "header")
    assert_rows(headers_df, expected.select("file_id", "header").distinct())


def test_files_with_single_line_headers_are_read_and_counted(spark, tmp_path, any_size):
    # Synthetic data with stray quotes, blank lines, and duplicate and incomplete records.
    body = '1,"x\n\n""y""\n",1\n' * 9 + '2,,\r\n2,,\r\n\n3\n4,"never closed,0'
    headers = [
        ",Book-Title,Should-Read\n",
        '\n\r\n"","Book-Title","a,""b"\r\n',
        'a"b,""c,"d"e\n',
    ]
    texts = [
        "",
        "\n\r\n",
        "only,header",
        "\r\r\n1",
        *(header + body for header in headers * 2),
    ]
    files = [(f"{i}.csv", text) for i, text in enumerate(texts)]
    for name, text in files:
        (tmp_path / name).write_bytes(text.encode())
    records = split_records(
        create_literal_table(spark, "file_name string, csv_text string", files)
    )
    expected = corpus.import_uploads(records, f"{tmp_path}-cells", "file_name")
    for name, table in import_upload_folder(
        spark, str(tmp_path), f"{tmp_path}-out"
    ).items():
        assert_rows(table, expected[name])


def test_headers_and_counts_require_no_extra_scan(spark, tmp_path, monkeypatch):
    original_write = DataFrameWriter.parquet
    plans = []

    def record_plan(writer, path):
        plans.append(writer._df._jdf.queryExecution().simpleString())
        original_write(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", record_plan)
    for day in ("day=1", "day=2"):
        (tmp_path / day).mkdir()
        (tmp_path / day / "a.csv").write_bytes(b'n,title\n1,"a\nb"\n2,c\n3\n')
    files = import_upload_folder(spark, str(tmp_path), f"{tmp_path}-out")["files"]
    assert_rows(files, [("a.csv", 4, 2)])
    file_scans = "".join(re.findall(r"FileScan parquet \[.*?]", "".join(plans)))
    assert (file_scans.count("lines#"), file_scans.count("rating#")) == (2, 1)


def test_csv_read_across_partitions_preserves_rows(ratings, tmp_path, set_conf):
    set_conf("spark.sql.files.maxPartitionBytes", "20000")
    assert_rows(export_csv(ratings, str(tmp_path), "row_id"), ratings.replace("", None))


def test_release_is_published_atomically(spark, tmp_path):
    location = str(tmp_path)
    releases.publish_tables(location, {"numbers": spark.range(1)})
    with pytest.raises(RuntimeError), releases.new_release(
        spark, location
    ) as release_dir:
        releases.write_tables(release_dir, {"numbers": spark.range(2)})
        raise RuntimeError
    assert releases.read_published(spark, location, "numbers").count() == 1
    releases.publish_tables(location, {"numbers": spark.range(3)})
    assert releases.read_published(spark, location, "numbers").count() == 3


def test_release_fails_on_concurrent_commit(spark, tmp_path):
    with pytest.raises(FileExistsError), releases.new_release(spark, str(tmp_path)):
        releases.publish_tables(str(tmp_path), {"numbers": spark.range(1)})


def test_latest_commit_is_found_from_any_starting_commit(spark, tmp_path):
    commits = [None]
    for _ in range(18):
        commits.append(releases.add_commit(spark, str(tmp_path), commits[-1]))
        assert all(
            releases.latest_commit(spark, str(tmp_path), c) == commits[-1]
            for c in commits
        )


def test_merges_are_idempotent_and_compacted(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(merged_tables, "FOLD_AFTER", 3)

    def open_table():
        return merged_tables.create_counter_table(
            spark, str(tmp_path), "counts", "key int", ["n"]
        )

    assert open_table().read()["counts"].isEmpty()
    for batch_id in [*range(10), 9, 4]:
        batch_df = create_literal_table(
            spark, "key int, n bigint", [(batch_id % 2, batch_id)]
        )
        open_table().merge({"counts": batch_df}, "numbers", batch_id)
    counts = open_table().read()["counts"]
    assert_rows(counts, [(0, 20), (1, 25)])
    assert len({os.path.dirname(path) for path in counts.inputFiles()}) == 2


def test_rolling_table_uses_checkpoint_dir_and_deletes_previous_version(spark):
    with scratch.RollingTable(spark, "test") as table:
        initial_df = table.replace(spark.range(3))
        old_file = initial_df.inputFiles()[0].removeprefix("file://")
        assert old_file.startswith(spark.conf.get("spark.checkpoint.dir"))
        assert_rows(table.replace(initial_df.filter("id > 1")), [(2,)])
        assert not os.path.exists(old_file)


def test_cluster_session_requires_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(InvalidSettingError, match="spark.checkpoint.dir"):
        scratch.scratch_path(SimpleNamespace(sparkContext=context, conf={}), "test")


def test_local_session_falls_back_to_temp_dir():
    context = SimpleNamespace(master="local[2]", getCheckpointDir=lambda: None)
    with patch("atexit.register"):
        path = scratch.scratch_path(
            SimpleNamespace(sparkContext=context, conf={}), "test"
        )
    assert path.startswith(f"file:{tempfile.gettempdir()}/")


def test_single_file_is_repartitioned_only_within_size_limits(
    spark, awkward, monkeypatch
):
    def count_partitions():
        return tables.read_repartitioned_table(
            spark, awkward, "book_ratings"
        ).rdd.getNumPartitions()

    assert count_partitions() == 1
    monkeypatch.setattr(tables, "MIN_SPREAD_BYTES", 1)
    assert count_partitions() == spark.sparkContext.defaultParallelism
    monkeypatch.setattr(tables, "MAX_SPREAD_BYTES", 2)
    assert count_partitions() == 1


def test_collect_enforces_row_limit(spark):
    assert collect_if_small(spark.range(3), 3).num_rows == 3
    assert collect_if_small(spark.range(4), 3) is None
    with pytest.raises(SizeLimitExceededError, match="more than 3 numbers"):
        collect_small_table(spark.range(4), 3, "numbers")
