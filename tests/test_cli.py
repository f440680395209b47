"""End-to-end tests for the CLI subcommands."""

import csv
from pathlib import Path

import pytest

from wordgrove.cli import main
from wordgrove.operators.cleaning import clean
from wordgrove.operators.sampling import split
from wordgrove.sources.model_store import load_catalog
from wordgrove.sources.releases import current_release, read_published


@pytest.fixture(scope="module")
def workspace(spark, awkward_rows, tmp_path_factory):
    """Return a directory with a ratings CSV file and its ``prepare`` and ``train`` outputs."""
    folder = tmp_path_factory.mktemp("cli")
    (folder / "uploads").mkdir()
    with open(
        folder / "uploads" / "ratings.csv", "w", newline="", encoding="utf-8"
    ) as file:
        header = ["", "Reader", "Book-Title", "Author", "Book-Rating", "Should-Read"]
        csv.writer(file).writerows([header, *awkward_rows["book_ratings"]])
    ratings_path = f"{folder}/uploads/ratings.csv"
    run(
        f"prepare {ratings_path} {folder}/corpus --format csv --infer-types --min-df 0.05"
    )
    common_args = f"--format csv --features {folder}/corpus --max-depth 3"
    run(
        f"train {ratings_path} {folder}/rf {common_args} --kind rf --num-trees 7 --impurity entropy"
    )
    run(
        f"train {ratings_path} {folder}/gbt {common_args} --kind gbt --max-iter 3 --step-size 0.5"
    )
    return folder


def run(command_line: str, *extra_args: str) -> None:
    assert main([*command_line.split(), *extra_args]) == 0


def test_train_applies_hyperparameters(spark, workspace):
    assert load_catalog(spark, f"{workspace}/rf").current("rf").n_trees == 7
    assert load_catalog(spark, f"{workspace}/gbt").models.first().tree_weights == [
        1.0,
        0.5,
        0.5,
    ]


@pytest.mark.parametrize("kind", ["rf", "gbt"])
def test_evaluate_on_exported_sample(spark, workspace, tmp_path, kind):
    sample_path = current_release(spark, f"{workspace}/corpus") + "/test_sample"
    run(
        f"evaluate {sample_path} {tmp_path} --format csv --kind {kind} --models {workspace}/{kind}"
    )
    assert read_published(spark, str(tmp_path), "metrics").first().accuracy > 0.6


def test_hold_out_excludes_test_rows_from_training(spark, awkward, ratings, tmp_path):
    ratings_path = f"{awkward}/book_ratings.parquet"
    run(
        f"train {ratings_path} {tmp_path} --features {awkward} --kind gbt --max-iter 1 --hold-out"
    )
    root = load_catalog(spark, str(tmp_path)).nodes.filter("node_no = 0").first()
    assert root.raw_count == split(clean(ratings, keep_index=True), "row_id")[0].count()


def test_ask_prints_predictions(workspace, capsys):
    run(f"ask --models {workspace}/gbt --kind gbt", "A Garden", "Tax Manual")
    garden_line, tax_line = capsys.readouterr().out.splitlines()[3:5]
    assert "Should Read" in garden_line and "Shouldn't Read" in tax_line


@pytest.mark.parametrize(
    "command", ["evaluate-uploads", "evaluate-folder --file ratings.csv"]
)
def test_evaluates_folder_with_multiple_model_paths(
    spark, workspace, tmp_path, command
):
    run(
        f"{command} {workspace}/uploads {tmp_path} --models {workspace}/rf {workspace}/gbt"
    )
    results = read_published(spark, str(tmp_path), "metrics").collect()
    assert sorted(result.model_kind for result in results) == ["gbt", "rf"]
    assert all(result.status == "ok" and result.accuracy > 0.6 for result in results)


def test_tune_reads_catalog_table_with_custom_columns(spark, ratings, tmp_path):
    ratings.toDF("id", "a", "review", "b", "stars", "liked").createOrReplaceTempView(
        "reviews"
    )
    column_args = (
        "--text-col review --label-col liked --index-col id --numeric-cols stars"
    )
    grid_args = "--kind rf --num-trees 2 3 --max-depth 1 2"
    run(f"tune reviews {tmp_path} --format table {column_args} {grid_args}")
    assert read_published(spark, str(tmp_path), "grid").count() == 4


@pytest.mark.parametrize(
    "line",
    [
        "predict {tables}/documents.parquet {out} --text-col text --kind rf --models {tables}",
        "train-requests {tables}/book_ratings.parquet {out} --features {tables}"
        " --forms {tables}/train_requests.parquet",
        "merge-answers {tables}/title_requests.parquet {out} --models {tables}",
        "audit {tables}/book_ratings.parquet {out}",
        "import-uploads {tables}/rating_files.parquet {out} --table",
        "export-csv {tables}/book_ratings.parquet {out} --index-col row_id",
        "inspect {out} --models {tables}",
        "publish-dumps {tables}/model_dumps.parquet {out}",
        "stream-answers {tables}/title_requests.parquet {out} --models {tables}",
        "stream-hourly {tables}/title_requests.parquet {out} --models {tables}",
        "stream-metrics {tables}/test_rows.parquet {out} --models {tables}",
        "stream-terms {tables}/book_ratings.parquet {out} --min-df 5 --features {out}/refit",
        "query threshold_sweep {tables} {out}",
        "stream-uploads {tables}/rating_files.parquet {out}",
        "serve {tables}/title_requests.parquet {out} --models {tables}"
        " --forms {tables}/train_requests.parquet --ratings {tables}/book_ratings.parquet",
    ],
    ids=lambda line: line.split()[0],
)
def test_command_writes_and_prints_rows(awkward, tmp_path, capsys, line):
    run(line.format(tables=awkward, out=tmp_path))
    assert list(Path(tmp_path).rglob("part-*"))
    assert (
        len(
            [
                line
                for line in capsys.readouterr().out.splitlines()
                if line.startswith("|")
            ]
        )
        > 1
    )


def test_invalid_settings_fail_before_reading_input(spark, tmp_path, capsys):
    command_line = (
        f"train nowhere {tmp_path} --features nowhere --kind rf --max-depth 31"
    )
    assert main(command_line.split()) == 1
    assert "max_depth" in capsys.readouterr().err
