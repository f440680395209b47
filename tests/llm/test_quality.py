"""Test quality rules against brute force, hand-computed distances and held-out labels."""

import math
import random
import re

import pytest
from pyspark.sql.functions import lit

from tests.comparing import assert_matches_sql, assert_rows
from tests.llm import brute_force
from tests.llm.corpora import (
    assert_conflicting_columns_preserved,
    documents,
    edge_case_rows,
    prose,
    read_rows,
)
from wordgrove.llm import quality, queries, queries_sql
from wordgrove.sources.small_tables import create_literal_table

COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
COMMON_WORDS = {"en": ["the", "of", "and"], "de": ["der", "die", "und"]}


def generate_text(lang, n_words, seed):
    rng = random.Random(seed)
    words = prose(n_words, seed).split()
    return " ".join(
        rng.choice(COMMON_WORDS[lang]) if rng.random() < 0.4 else w for w in words
    )


@pytest.fixture(scope="module")
def references(spark):
    rows = [
        (lang, generate_text(lang, 300, seed))
        for lang in COMMON_WORDS
        for seed in range(8)
    ]
    rows += [("xx", "too few"), (None, "no language"), ("en", None), ("en", " ")]
    return quality.fit_language_profiles(
        create_literal_table(spark, "lang string, text string", rows), 3
    )


def test_profiles_contain_common_words_per_language(references):
    words_by_lang = {profile.lang: set(profile.words) for profile in references}
    assert words_by_lang == {lang: set(words) for lang, words in COMMON_WORDS.items()}
    for profile in references:
        assert sum(profile.char_shares) == pytest.approx(1) == sum(profile.word_shares)
        assert profile.word_shares[-1] == pytest.approx(0.6, abs=0.05)


def test_common_words_have_no_length_limit(spark):
    text = "kuitenkin " * 5 + "esimerkiksi " * 3 + "1234567 " * 6 + "ja on"
    docs = create_literal_table(spark, "lang string, text string", [("fi", text)])
    (profile,) = quality.fit_language_profiles(docs, n_common_words=2, min_documents=1)
    assert profile.words == ["kuitenkin", "esimerkiksi"]
    assert profile.word_shares == pytest.approx([n / 17.5 for n in (5.5, 3.5, 8.5)])


@pytest.mark.parametrize("lang", ["en", None])
def test_word_frequencies_include_duplicate_rows_and_non_alphabetic_words(spark, lang):
    texts = ["b a 12", "b a 12", "c c x,y", "# 7", None, "", " \n"]
    docs = create_literal_table(
        spark, "lang string, text string", [(lang, text) for text in texts]
    )
    (profile,) = quality.fit_language_profiles(docs, n_common_words=2, min_documents=1)
    assert (profile.lang, profile.words) == (lang, ["a", "b"])
    assert profile.word_shares == pytest.approx([n / 12.5 for n in (2.5, 2.5, 7.5)])


def test_words_are_filtered_before_a_single_shuffle(spark, monkeypatch):
    docs = create_literal_table(
        spark, "lang string, text string", [("en", "a b 12")]
    ).repartition(2)
    original_collect, plans = type(docs).collect, []

    def record_plan(df):
        plans.append(df._jdf.queryExecution().simpleString())
        return original_collect(df)

    monkeypatch.setattr(type(docs), "collect", record_plan)
    quality.fit_language_profiles(docs, min_documents=1)
    _, *subplans = re.split(r"Exchange hashpartitioning\(lang#\d+, word#", plans[-1])
    assert len(subplans) == 1 and "RLIKE(word#" in subplans[0]
    assert subplans[0].count("regexp_extract_all") == 1


def test_counts_match_brute_force_on_edge_cases(spark, references):
    rng = random.Random(0)
    parts = ["a ", "b ", "\n", "#|\t"]
    repetitive_texts = [
        "".join(rng.choices(parts, [9, 2, 2, 1], k=n)) for n in range(80)
    ]
    rows = [
        *edge_case_rows(),
        *enumerate(repetitive_texts),
        (0, "x " * 8),
        (0, "x " * 9),
        (0, "x " * 20_000),
    ]
    docs = documents(spark, rows, clashing=True)
    docs = docs.withColumns({"lang": lit(None), "kept": lit(7)})
    result = quality.evaluate_quality(docs, references).collect()
    assert len(result) == len(rows)
    assert_conflicting_columns_preserved(result)
    for row in result:
        assert tuple(row[name] for name in COUNTS) == brute_force.quality_counts(
            row.text
        )
        assert row.base_failed == (
            row.n_words < 20 or 100 * row.n_repeat_words > 30 * row.n_words
        )
        assert row.kept is False if row.base_failed else row.kept in (True, False)


def test_divergent_texts_are_rejected_unless_too_short_to_assess(spark, references):
    english = generate_text("en", 200, "new")
    cases = [
        ("prose", "en", english, True),
        ("no language", None, english, True),
        ("unknown language", "xx", generate_text("de", 200, "new"), True),
        ("wrong language", "de", english, False),
        ("shouting", "en", english.upper(), False),
        ("symbols", "en", english.replace(" ", " ### "), False),
        ("no common words", "en", prose(200, "list"), False),
        ("short without common words", "en", prose(25, "list"), True),
    ]
    docs = create_literal_table(
        spark, "name string, lang string, text string", [c[:3] for c in cases]
    )
    result_df = quality.evaluate_quality(docs, references)
    assert_rows(
        result_df.select("name", "kept"),
        [(name, is_kept) for name, *_, is_kept in cases],
    )
    assert result_df.filter("name = 'unknown language'").first().reference_lang == "de"


def test_each_character_belongs_to_exactly_one_class(spark):
    text = "aé \n\tÉ日本語7,.«»#😀"
    docs = create_literal_table(spark, "lang string, text string", [("xx", text)])
    (profile,) = quality.fit_language_profiles(docs, min_documents=1)
    expected = [n / len(text) for n in (2, 3, 1, 3, 1, 4, 2)]
    assert profile.char_shares == pytest.approx(expected, abs=0.002)


def test_jensen_shannon_distance_matches_known_values(spark):
    pairs = [
        ([1.0, 0.0], [0.0, 1.0]),
        ([0.3, 0.7], [0.3, 0.7]),
        ([1.0, 0.0], [0.5, 0.5]),
    ]
    distances = [quality.jensen_shannon_distance(lit(p), lit(q)) for p, q in pairs]
    expected = (1, 0, math.sqrt(1.5 - 0.75 * math.log2(3)))
    assert tuple(spark.range(1).select(distances).first()) == pytest.approx(expected)


def test_only_base_rules_apply_without_profiles(spark):
    docs = documents(spark, [(1, prose(30, 1)), (2, "short")]).withColumn(
        "lang", lit("en")
    )
    assert (
        quality.fit_language_profiles(docs.limit(0))
        == quality.fit_language_profiles(docs)
        == []
    )
    result_df = quality.evaluate_quality(docs, []).select(
        "doc_id", "kept", "char_distance"
    )
    assert_rows(result_df, [(1, True, None), (2, False, None)])
    assert quality.evaluate_quality(docs.limit(0), []).isEmpty()


def test_query_matches_reference_sql_and_labels(spark, data_dir):
    folder = str(data_dir / "sf0.01")
    result_df = queries.quality_verdicts(spark, folder)
    assert "Python" not in result_df._jdf.queryExecution().executedPlan().toString()
    base_df = result_df.select("doc_id", *COUNTS, "base_failed")
    assert_matches_sql(base_df, folder, queries_sql.WORD_AND_REPEAT_COUNTS)
    predictions = {
        row.doc_id: row.kept for row in result_df.filter("NOT base_failed").collect()
    }
    labels = [
        row
        for row in read_rows(folder, "labels", "doc_id", "quality")
        if row[0] in predictions
    ]
    for label, min_recall in ((1, 0.99), (0, 0.85)):
        matches = [
            predictions[doc_id] == label
            for doc_id, true_label in labels
            if true_label == label
        ]
        assert sum(matches) / len(matches) >= min_recall
