"""Test content-defined chunking, and check chunk deduplication against a brute-force reference."""

import re
from itertools import pairwise, product

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.comparing import assert_rows
from tests.llm import brute_force
from tests.llm.corpora import (
    assert_conflicting_columns_preserved,
    documents,
    edge_case_rows,
    prose,
)
from wordgrove.llm import queries
from wordgrove.llm.chunk_dedup import drop_repeated_chunks
from wordgrove.llm.kernels.gear import GEAR, Chunker, gear_hashes
from wordgrove.sources import scratch


def split_into_chunks(data, chunker=Chunker()):
    return [data[start:end] for start, end in pairwise([0, *chunker.cut_points(data)])]


def expected_duplicate_spans(texts):
    """Yield (doc_id, bytes, spans to remove), extending matches byte by byte with no limit."""
    first_seen = {}
    for doc_id, text in sorted(texts.items()):
        data, runs, offset = text.encode(), [], 0
        for chunk in split_into_chunks(data):
            if chunk in first_seen:
                previous_run = runs.pop() if runs and runs[-1][-1][1] == offset else []
                runs.append(
                    [*previous_run, (offset, offset + len(chunk), *first_seen[chunk])]
                )
            first_seen.setdefault(chunk, (data, offset))
            offset += len(chunk)
        duplicate_mask = bytearray(len(data))
        cut_points = {
            0,
            len(data),
            *(m.start() for m in re.finditer(rb"(?<=\s)|(?=[\xe0-\xff])", data)),
        }
        for run in runs:
            start, end = run[0][0], run[-1][1]
            duplicate_mask[start:end] = b"x" * (end - start)
            cut_points |= {start, end}
            for (i, _, source, j), step in product((run[0], run[-1]), (-1, 1)):
                while (
                    0 <= i < len(data) and 0 <= j < len(source) and data[i] == source[j]
                ):
                    duplicate_mask[i] = ord("x")
                    i, j = i + step, j + step
        extended_spans = [
            m.span() for m in re.finditer(rb"x{100,}|\Ax+\Z", duplicate_mask)
        ]
        span_cut_points = [
            cut_points.intersection(range(start, end + 1))
            for start, end in extended_spans
        ]
        yield doc_id, data, [(min(points), max(points)) for points in span_cut_points]


@given(st.binary(max_size=100))
def test_gear_hashes_match_rolling_hash_recurrence(data):
    value, expected = 0, []
    for byte in data:
        expected.append(value := ((value << 1) + int(GEAR[byte])) % 2**16)
    assert gear_hashes(np.frombuffer(data, np.uint8)).tolist() == expected


@given(st.text(alphabet="ab é日😀\n", max_size=300))
def test_chunks_cover_text_and_respect_size_limits(text):
    chunks = split_into_chunks(text.encode(), Chunker(5, 12))
    assert "".join(chunk.decode() for chunk in chunks) == text
    assert all(5 <= len(chunk) <= 12 for chunk in chunks[:-1])


@pytest.mark.parametrize("space", [" ", ""], ids=["words", "no spaces"])
def test_insertion_changes_only_nearby_chunks(space):
    data = prose(3000, 1).replace(" ", space).encode()
    before = split_into_chunks(data)
    after = split_into_chunks(b"xyz" + data)
    assert len(before) > 100 and len(set(after) - set(before)) <= 4


def test_keeps_first_occurrence_of_passage(spark):
    passage = prose(70, "passage")
    phrase = prose(9, "phrase")
    rows = [(i, f"{prose(20 + i, i)} {passage} {prose(30, -i)}") for i in range(1, 200)]
    rows += [(200 + i, f"{prose(50, 500 + i)} {phrase}") for i in range(3)]
    result = {
        row.doc_id: row
        for row in drop_repeated_chunks(documents(spark, rows)).collect()
    }
    for doc_id, text in rows:
        if doc_id == 1:
            # Seeds 1 and -1 generate the same words, so this text's suffix repeats its prefix.
            prefix = f"{prose(21, 1)} "
            assert (
                result[1].text
                == f"{prefix}{passage} {prose(30, -1).removeprefix(prefix)}"
            )
            assert [end - start for start, end in result[1].removed] == [
                len(prefix.encode())
            ]
        elif doc_id >= 200:
            assert (result[doc_id].text, result[doc_id].removed) == (text, [])
        else:
            assert passage[150:250] not in result[doc_id].text
            assert result[doc_id].text.startswith(prose(20 + doc_id, doc_id))


def test_empties_later_duplicates_of_short_texts(spark):
    short_texts = ["ok", "é日😀", prose(12, "short")]
    rows = list(enumerate(short_texts * 40))
    result = (
        drop_repeated_chunks(documents(spark, rows)).select("doc_id", "text").collect()
    )
    assert dict(result) == {i: text if i < len(short_texts) else "" for i, text in rows}


def test_fully_removes_duplicate_51_word_passages(spark):
    texts, expected = {}, {}
    for i in range(300):
        passage = prose(51, f"passage {i}")
        prefix = prose(20, f"h{i}")
        suffix = prose(20, f"t{i}")
        texts[i] = expected[i] = (
            f"{prose(20, f'a{i}')}. {passage} A{prose(20, f'b{i}')}"
        )
        texts[1000 + i], expected[1000 + i] = (
            f"{prefix} {passage} {suffix}",
            f"{prefix} {suffix}",
        )
    result_df = drop_repeated_chunks(documents(spark, texts.items())).select(
        "doc_id", "text"
    )
    assert dict(result_df.collect()) == expected


def test_min_run_applies_to_extended_match_length(spark):
    passage = prose(30, "measured")
    docs_df = documents(
        spark, [(1, f"first {passage} one"), (2, f"second {passage} two")]
    )
    n_bytes = len(f" {passage} ".encode())
    for min_run, expected in (
        (n_bytes, "second two"),
        (n_bytes + 1, f"second {passage} two"),
    ):
        assert (
            drop_repeated_chunks(docs_df, min_run=min_run)
            .filter("doc_id = 2")
            .first()
            .text
            == expected
        )


def test_preserves_edge_case_rows_and_drops_duplicate_rows(spark):
    result = drop_repeated_chunks(
        documents(spark, edge_case_rows(), clashing=True)
    ).collect()
    assert len(result) == len(set(edge_case_rows())) and {
        row[:2] for row in result
    } == set(edge_case_rows())
    assert_conflicting_columns_preserved(result)
    assert drop_repeated_chunks(documents(spark, [])).collect() == []


def test_removes_passages_with_null_ids_shared_ids_and_duplicate_rows(spark, set_conf):
    set_conf("spark.sql.autoBroadcastJoinThreshold", "-1")
    passage = prose(70, "passage")
    first, second, third = (
        f"{word} {passage} {word}" for word in ("first", "second", "many")
    )
    rows = [
        (None, first),
        (1, second),
        (1, third),
        (1, None),
        (None, None),
        (2, ""),
        (3, first),
    ]
    result_df = drop_repeated_chunks(documents(spark, rows * 3)).select(
        "doc_id", "text"
    )
    deduplicated_rows = [(1, "second second"), (1, "many many"), (3, "")]
    assert_rows(
        result_df, [(None, first), (1, None), (None, None), (2, ""), *deduplicated_rows]
    )


def test_joins_do_not_reshuffle_texts(spark, set_conf, monkeypatch):
    set_conf("spark.sql.autoBroadcastJoinThreshold", "-1")
    original_replace = scratch.RollingTable.replace
    step_dfs = []

    def record_step(table, df):
        step_dfs.append(df)
        return original_replace(table, df)

    monkeypatch.setattr(scratch.RollingTable, "replace", record_step)
    step_dfs.append(
        drop_repeated_chunks(documents(spark, [(1, prose(70, 1)), (2, prose(90, 1))]))
    )
    *_, edges_plan, context_plan, result_plan = (
        df._jdf.queryExecution().simpleString() for df in step_dfs
    )
    assert "Exchange" not in edges_plan + result_plan
    assert re.search(r"FileScan .*row#.* Bucketed: true", context_plan)


def test_leaves_session_tables_and_config_unchanged(spark):
    conf_keys = [
        "spark.sql.maxConcurrentOutputFileWriters",
        "spark.sql.classic.shuffleDependency.fileCleanup.enabled",
    ]
    tables = spark.catalog.listTables()
    settings = [spark.conf.get(key) for key in conf_keys]
    result_df = drop_repeated_chunks(documents(spark, [(1, "one")]))
    assert spark.catalog.listTables() == tables
    assert [spark.conf.get(key) for key in conf_keys] == settings
    assert_rows(result_df, [(1, "one", [])])


def test_query_matches_sequential_deduplication_in_id_order(
    spark, sample, sample_texts
):
    expected = []
    for doc_id, data, spans in expected_duplicate_spans(sample_texts):
        deduped = brute_force.remove_spans(data, spans)
        expected.append(
            (doc_id, len(data), len(data) - len(deduped), len(spans), deduped.decode())
        )
    assert (
        sorted(map(tuple, queries.chunk_deduplicated_texts(spark, sample).collect()))
        == expected
    )
