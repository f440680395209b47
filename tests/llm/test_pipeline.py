"""Test the pipeline stages on injected documents. All texts and addresses are synthetic."""

import pytest

import corpus_pipeline
from tests.comparing import assert_rows
from tests.llm.corpora import (
    CONFLICTING_COLUMNS,
    assert_conflicting_columns_preserved,
    edge_case_rows,
    prose,
)
from tests.llm.test_packing import count_sequences, expected_pieces
from wordgrove.sources.scratch import materialize
from wordgrove.sources.small_tables import create_literal_table

PASSAGE = prose(51, "passage")
INJECTED_DOCS = {
    "toxic": (200, f"{prose(40, 1)}. You are an idiot and I will hurt you."),
    "original": (201, prose(200, 2)),
    "near copy": (202, prose(200, 2) + " indeed"),
    "first quote": (203, f"{prose(100, 3)}<{PASSAGE}>{prose(100, 4)}"),
    "second quote": (204, f"{prose(100, 5)}({PASSAGE}){prose(100, 6)}"),
    "only the passage": (205, PASSAGE),
    "private": (206, f"{prose(40, 7)} ana@example.org"),
}


def write_tables(spark, folder, rows):
    columns = [
        "doc_id long",
        "text string",
        "lang string",
        "source string",
        "n_chars long",
    ]
    schema = ", ".join(
        [*columns, *(f"`{name}` string" for name in (*CONFLICTING_COLUMNS, "removed"))]
    )
    records = [
        (i, text, None, "s", text and len(text) or None, *CONFLICTING_COLUMNS, "no")
        for i, text in rows
    ]
    create_literal_table(spark, schema, records).write.parquet(
        f"{folder}/documents.parquet"
    )
    create_literal_table(spark, "doc_id long, toxic int").write.parquet(
        f"{folder}/labels.parquet"
    )
    return spark.read.parquet(f"{folder}/documents.parquet")


def test_each_stage_changes_only_its_target_documents(spark, tmp_path):
    rows = [*edge_case_rows(), *INJECTED_DOCS.values()]
    docs = input_df = write_tables(spark, tmp_path, rows)
    non_toxic = [row for row in rows if row != INJECTED_DOCS["toxic"]]
    deduplicated = set(non_toxic) - {INJECTED_DOCS["near copy"]}
    passage_removed = {
        (i, text and text.replace(PASSAGE, ""))
        for i, text in deduplicated
        if text != PASSAGE
    }
    redacted = {
        (i, text and text.replace("ana@example.org", "[EMAIL]"))
        for i, text in passage_removed
    }
    *filters, (_, pack) = corpus_pipeline.STAGES
    for (name, stage), expected in zip(
        filters, (non_toxic, deduplicated, passage_removed, redacted), strict=True
    ):
        docs = materialize(stage(spark, docs, str(tmp_path)), name)
        assert docs.dtypes == input_df.dtypes
        assert_rows(docs.select("doc_id", "text"), expected)
    assert_conflicting_columns_preserved(docs.collect())
    assert docs.filter("n_chars != length(text) OR removed != 'no'").isEmpty()
    pieces = pack(spark, docs, str(tmp_path)).collect()
    assert_rows([piece[:5] for piece in pieces], expected_pieces(redacted, 2048))
    assert count_sequences(pieces, 2048)


@pytest.mark.parametrize(
    "rows", [[], [(1, None), (2, "same words"), (3, "Same words")]], ids=len
)
def test_pipeline_end_to_end(spark, tmp_path, rows):
    write_tables(spark, tmp_path, rows)
    pieces = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert_rows([piece[:5] for piece in pieces], expected_pieces(rows[:2], 2048))
