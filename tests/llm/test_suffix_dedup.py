"""Test suffix sorting, and check substring deduplication against brute-force window counts."""

import random
from hashlib import sha256
from os.path import commonprefix

import numpy as np
import pytest

from tests.comparing import assert_rows
from tests.llm import brute_force
from tests.llm.corpora import (
    assert_conflicting_columns_preserved,
    documents,
    edge_case_rows,
    prose,
)
from wordgrove.llm import queries, suffix_dedup
from wordgrove.llm.kernels import anchors
from wordgrove.llm.kernels.suffix_sort import MODULUS, SuffixSorter


def assert_equals_brute_force(spark, rows, window, with_conflicting_columns=False):
    docs = documents(spark, rows, with_conflicting_columns)
    result = suffix_dedup.remove_duplicate_substrings(
        docs, window, whole_characters=False
    ).collect()
    spans_per_doc = brute_force.repeated_spans([text for _, text in rows], window)
    assert any(spans_per_doc)
    assert_rows(
        [(row.doc_id, row.text, list(map(tuple, row.removed))) for row in result],
        [
            (
                doc_id,
                (
                    None
                    if text is None
                    else brute_force.remove_spans(text.encode(), spans)
                ),
                spans,
            )
            for (doc_id, text), spans in zip(rows, spans_per_doc)
        ],
    )
    return result


@pytest.mark.parametrize("modulus", [MODULUS, 1009])
def test_suffix_order_is_correct_despite_hash_collisions(modulus):
    sorter = SuffixSorter(modulus)
    rng = np.random.default_rng(0)
    for _ in range(20):
        data, buckets = rng.integers(0, 2, 140, np.uint8), np.sort(
            rng.integers(0, 3, 40)
        )
        starts = rng.integers(0, 40, 40)
        ends = starts + rng.integers(0, 101, 40)
        suffixes = [(b, data[i:j].tobytes()) for b, i, j in zip(buckets, starts, ends)]
        order, lcp_lengths = sorter.sort(data, starts, ends, buckets)
        assert [suffixes[i] for i in order] == (expected := sorted(suffixes))
        for (a, first), (b, second), lcp_length in zip(
            expected, expected[1:], lcp_lengths[1:]
        ):
            assert lcp_length == (len(commonprefix([first, second])) if a == b else -1)
    assert (sorter.collisions > 0) == (modulus != MODULUS)


@pytest.mark.parametrize("window, max_bucket", [(1, 256), (14, 256), (21, 2)])
def test_matches_brute_force_on_two_letter_alphabet(
    spark, monkeypatch, window, max_bucket
):
    monkeypatch.setattr(suffix_dedup, "MAX_BUCKET", max_bucket)
    monkeypatch.setattr(suffix_dedup, "BAND_WIDTHS", (5, 1))
    monkeypatch.setattr(anchors, "WINDOWS_AT_ONCE", 50)
    rng = random.Random(window)
    texts = [
        "".join(rng.choices("ab", [3, 1], k=rng.randrange(150))) for _ in range(60)
    ]
    assert_equals_brute_force(spark, list(enumerate([*texts, "xyz"])), window)


def test_splits_buckets_skewed_by_a_frequent_passage(spark, monkeypatch):
    monkeypatch.setattr(suffix_dedup, "MAX_BUCKET", 8)
    passage = prose(90, "passage")
    rows = [
        (i, prose(60, i) + passage[i % 7 : 380 + i] + prose(60, -i))
        for i in range(1, 120)
    ]
    assert_equals_brute_force(spark, rows, 400)


def test_handles_edge_cases_and_window_boundaries(spark):
    exact, short, split = (
        prose(200, seed).replace("é", "e")[:400] for seed in (1, 2, 3)
    )
    cases = [
        f"<{exact}>",
        f"({exact})",
        f"<{short[1:]}>",
        f"({short[1:]})",
        "a" * 400,
        "b" * 401,
    ]
    cases += [split, split[:200], split[200:], "start " + "ha " * 40_000 + "end"]
    result = assert_equals_brute_force(
        spark, [*edge_case_rows(), *enumerate(cases, 200)], 400, True
    )
    assert_conflicting_columns_preserved(result)
    assert (
        suffix_dedup.remove_duplicate_substrings(documents(spark, [])).collect() == []
    )


def test_duplicate_rows_are_sorted_only_once(spark, monkeypatch):
    text = prose(200, 1)
    original_sort = suffix_dedup._sort_buckets
    segment_counts = []

    def count_and_sort(segments, window):
        segment_counts.append(segments.count())
        return original_sort(segments, window)

    monkeypatch.setattr(suffix_dedup, "_sort_buckets", count_and_sort)
    assert_equals_brute_force(
        spark, [(None, text)] * 300 + [(1, f"<{text[:700]}>")], 400
    )
    assert sum(segment_counts) < 30


def test_preserves_partially_matched_multibyte_characters(spark):
    # The two-byte characters before the passage share their last byte; those after it share their first.
    rows = [(1, "äsame wordsé"), (2, "Ĥsame wordsè")]
    deduplicated_df = suffix_dedup.remove_duplicate_substrings(
        documents(spark, rows), 8
    )
    assert_rows(deduplicated_df.select("doc_id", "text"), [(1, "äé"), (2, "Ĥè")])


def test_query_matches_brute_force(spark, sample, sample_texts):
    spans_per_doc = brute_force.repeated_spans(sample_texts.values(), 400)
    expected = []
    for (doc_id, text), spans in zip(sample_texts.items(), spans_per_doc):
        remaining = brute_force.remove_spans(text.encode(), spans)
        size = len(text.encode())
        expected.append(
            (
                doc_id,
                size,
                size - len(remaining),
                len(spans),
                sha256(remaining).hexdigest(),
            )
        )
    assert_rows(queries.repeated_bytes(spark, sample), expected)
