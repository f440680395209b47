"""Tests for cleaning, sampling and vocabulary building, including non-default schemas."""

import math

import pytest
from pyspark.ml import PipelineModel
from pyspark.sql.functions import col, explode, floor, format_string, split, translate

from tests import brute_force
from tests.comparing import assert_matches_sql, assert_rows, sorted_rows
from wordgrove.errors import EmptyVocabularyError, InvalidSettingError
from wordgrove.operators import joins, sampling, sketches, words
from wordgrove.operators.cleaning import Layout, clean, with_outcome
from wordgrove.operators.features import fit_features
from wordgrove.operators.uploads import split_records
from wordgrove.plans import corpus
from wordgrove.queries import vocabulary, vocabulary_sql
from wordgrove.settings import VocabularySettings
from wordgrove.sources.model_store import load_features
from wordgrove.sources.releases import read_published
from wordgrove.sources.small_tables import create_literal_table
from wordgrove.sources.tables import read_table


def test_cleans_typed_columns_with_special_characters_in_names(spark):
    layout = Layout(
        text="a.title", label="is `good`", index="absent", numeric=("score", "absent")
    )
    df = create_literal_table(
        spark,
        "`a.title` int, `is ``good``` double, score double",
        [
            (1984, 1.0, 3.0),
            (7, 0.0, math.inf),
            (1, math.nan, 1.0),
            (2, 1.0, math.nan),
            (3, 2.0, 1.0),
        ],
    )
    cleaned_df = clean(df, layout)
    assert_rows(cleaned_df, [("1984", 1, 3.0), ("7", 0, math.inf)])
    assert_rows(clean(cleaned_df, layout), cleaned_df)
    outcomes = ["kept_1", "kept_0", "null_label", "null_other", "other_label"]
    assert_rows(
        with_outcome(df, layout).select("outcome"), [(name,) for name in outcomes]
    )


def test_missing_column_error_includes_column_name(ratings):
    with pytest.raises(InvalidSettingError, match="should_read"):
        clean(ratings.drop("should_read"))


def test_audit_saves_exactly_the_dropped_rows(spark, ratings, tmp_path):
    report_df = corpus.audit_cleaning(ratings, str(tmp_path))
    dropped_df = read_published(spark, str(tmp_path), "dropped")
    valid_df = clean(ratings, keep_index=True)
    assert_rows(
        dropped_df.select("row_id").union(valid_df.select("row_id")),
        ratings.select("row_id"),
    )
    assert_rows(
        dropped_df.groupBy("outcome").count(),
        report_df.filter("outcome NOT LIKE 'kept%'").drop("share"),
    )


def test_malformed_records_are_quarantined(spark, tmp_path):
    files_df = create_literal_table(
        spark, "file_id bigint, csv_text string", [(4, "a,Book-Title\n1,Owl\n1,2,3\nx")]
    )
    tables = corpus.import_uploads(split_records(files_df), str(tmp_path))
    assert_rows(tables["ratings"], [(4, None, "Owl", None, None)])
    assert_rows(tables["malformed"], [(4, "1,2,3"), (4, "x")])


@pytest.mark.parametrize("key", ["id", None])
def test_sample_approximates_fraction_and_is_deterministic(spark, key):
    df = spark.range(20_000, numPartitions=4)
    sample = sorted_rows(sampling.sample(df, key))
    assert (
        len(sample)
        == len(set(sample))
        == pytest.approx(6_000, abs=5 * math.sqrt(0.21 * 20_000))
    )
    assert (
        sample
        == sorted_rows(sampling.sample(df, key))
        != sorted_rows(sampling.sample(df, key, seed=1))
    )


def test_split_preserves_all_rows_including_null_keys_and_ignores_partitioning(ratings):
    train_df, test_df = sampling.split(ratings, "book_title")
    assert_rows(train_df.union(test_df), ratings)
    assert train_df.join(test_df, "book_title").isEmpty()
    assert_rows(sampling.split(ratings.repartition(5), "book_title")[1], test_df)


@pytest.mark.parametrize("n_partitions", [1, 4])
def test_vocabulary_size_limit_breaks_ties_alphabetically(spark, n_partitions):
    text_counts_df = create_literal_table(
        spark,
        "text string, n_rows bigint, n_positive bigint",
        [("d c b a", 2, 0), ("z z z", 1, 0), ("", 7, 0)],
    ).repartition(n_partitions)
    assert fit_features(text_counts_df, VocabularySettings(1, 3)).terms == (
        "z",
        "a",
        "b",
    )
    assert fit_features(text_counts_df, VocabularySettings(0.2, 3)).terms == (
        "a",
        "b",
        "c",
    )


@pytest.mark.parametrize("name", ["remove_stop_words", "vocabulary_coverage"])
def test_word_lists_over_inline_limit_fall_back_to_join(
    spark, awkward, monkeypatch, name
):
    monkeypatch.setattr(words, "MAX_INLINE_WORDS", 1)
    monkeypatch.setattr(joins, "POPULAR_KEYS", 3)
    result_df = getattr(vocabulary, name)(spark, awkward)
    assert_matches_sql(result_df, awkward, getattr(vocabulary_sql, name.upper()))


def test_prepared_corpus_is_compatible_with_mllib(spark, awkward, ratings, tmp_path):
    prepared = corpus.prepare_corpus(
        ratings, str(tmp_path), read_table(spark, awkward, "stop_words")
    )
    titles_df = (
        ratings.select("book_title")
        .dropna()
        .distinct()
        .filter("book_title NOT LIKE '%İ%'")
    )
    # MLlib's tokenizer lowercases using the JVM locale, which is Turkish in these tests.
    titles_df = titles_df.select(translate("book_title", "I", "i").alias("book_title"))
    mllib_df = PipelineModel.load(f"{prepared.folder}/features").transform(titles_df)
    wordgrove_df = load_features(spark, str(tmp_path)).transform(
        titles_df, "book_title"
    )
    assert sorted(mllib_df.collect()) == sorted(wordgrove_df.collect())
    assert_rows(
        prepared.schema.select("position", "name"), enumerate(ratings.columns[1:])
    )


def test_exported_sample_round_trips(ratings, tmp_path):
    sample_df = corpus.prepare_corpus(ratings, str(tmp_path)).test_sample
    valid_df = clean(ratings, Layout(numeric=()), keep_index=True)
    assert not sample_df.filter("book_title = ''").isEmpty()
    assert_rows(
        sample_df,
        [row for row in valid_df.collect() if brute_force.is_held_out(row.row_id)],
    )


def test_rerun_replaces_corpus_only_on_success(spark, ratings, tmp_path):
    def prepare_and_get_doc_freq(**overrides):
        prepared = corpus.prepare_corpus(
            ratings, str(tmp_path), settings=corpus.CorpusSettings(**overrides)
        )
        return prepared.vocabulary.filter("term = 'garden'").first().df

    full_doc_freq = prepare_and_get_doc_freq()
    with pytest.raises(EmptyVocabularyError):
        prepare_and_get_doc_freq(vocabulary=VocabularySettings(min_df=10**6))
    assert "the" in load_features(spark, str(tmp_path)).terms
    assert prepare_and_get_doc_freq(
        hold_out=True, exclude_stop_words=True
    ) == pytest.approx(0.7 * full_doc_freq, rel=0.1)
    assert "the" not in load_features(spark, str(tmp_path)).terms


def test_frequent_terms_stay_within_error_bound_on_sketch_overflow(spark):
    min_support, row_id = 0.01, col("id")
    common_term_id = floor(1000 / (row_id % 1000 + 1))
    df = spark.range(30_000, numPartitions=3).select(
        format_string("w%d rare%d", common_term_id, row_id).alias("t")
    )
    exact_counts = dict(
        df.select(explode(split("t", " "))).groupBy("col").count().collect()
    )
    estimates = sketches.estimate_frequent_terms(df, "t", min_support).collect()
    assert {row.n_tokens for row in estimates} == {60_000}
    assert {term for term, n in exact_counts.items() if n >= min_support * 60_000} <= {
        row.term for row in estimates
    }
    for row in estimates:
        assert abs(row.tf_estimate - exact_counts[row.term]) <= min_support * 15_000
        assert exact_counts[row.term] >= min_support * 30_000


def test_frequent_terms_are_exact_for_small_corpus(spark, awkward, awkward_rows, empty):
    titles = [
        title for _, title, _ in brute_force.clean_ratings(awkward_rows["book_ratings"])
    ]
    counts = brute_force.word_counts(" ".join(titles))
    expected = [
        (term, n, counts.total())
        for term, n in counts.items()
        if n >= 0.00075 * counts.total()
    ]
    assert_rows(vocabulary.approx_frequent_terms(spark, awkward), expected)
    assert vocabulary.approx_frequent_terms(spark, empty).isEmpty()


def test_approx_corpus_size_is_within_five_percent(spark, data_dir, awkward, empty):
    for folder in (str(data_dir / "sf0.1"), awkward, empty):
        rows = brute_force.clean_ratings(
            sorted_rows(read_table(spark, folder, "book_ratings"))
        )
        sizes = {
            row.scope: row
            for row in vocabulary.approx_corpus_size(spark, folder).collect()
        }
        for scope, labels in {"negative": {0}, "positive": {1}, "all": {0, 1}}.items():
            titles = [title for _, title, label in rows if label in labels]
            counts = brute_force.word_counts(" ".join(titles))
            assert sizes[scope][1:3] == (len(titles), counts.total())
            assert sizes[scope][3:] == pytest.approx(
                (len(set(titles)), len(counts)), rel=0.05
            )
