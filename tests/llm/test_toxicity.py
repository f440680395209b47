"""Test the abuse grammar and toxicity model training. All abusive text here is synthetic."""

import random
from zlib import crc32

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from tests.brute_force import roc_area
from tests.comparing import assert_rows
from tests.llm.corpora import (
    assert_conflicting_columns_preserved,
    documents,
    edge_case_rows,
    prose,
    read_rows,
)
from wordgrove.llm import grammar, queries
from wordgrove.llm.toxicity import (
    ToxicityModel,
    drop_toxic,
    fit_toxicity,
    score_toxicity,
)
from wordgrove.sources.small_tables import create_literal_table

COMPONENT_TRANSDUCERS = [
    grammar.reported_speech(),
    grammar.negation(),
    grammar.threat(),
    grammar.target(),
]
COMPOSED_GRAMMAR = grammar.abuse_grammar()


def transduce(transducer, weighted_symbols):
    state, outputs = 0, []
    for symbol, weight in weighted_symbols:
        state, output, factor = transducer.arcs[state][symbol]
        outputs.append((output, weight * factor))
    return outputs


@given(st.lists(st.sampled_from(grammar.Symbol), max_size=12))
def test_composed_grammar_matches_sequential_transducers(symbols):
    clause = expected = [(symbol, 1.0) for symbol in symbols]
    for transducer in [*COMPONENT_TRANSDUCERS, grammar.insult()]:
        expected = transduce(transducer, expected)
    assert transduce(COMPOSED_GRAMMAR, clause) == [
        (symbol, pytest.approx(w)) for symbol, w in expected
    ]


def test_score_depends_on_clause_context(spark):
    toxic = [
        "You are an IDIOT.",
        "I will hurt you",
        "Not now. You’re a moron!",
        "Te mataré.",
    ]
    non_toxic = [
        "You are not an idiot.",
        "I would never hurt you",
        "The troll wrote that you are an idiot.",
        "Kill the process. You can restart it.",
        "The Idiot is a novel.",
    ]
    scored_df = score_toxicity(
        documents(spark, enumerate(toxic + non_toxic)), ToxicityModel()
    )
    assert_rows(scored_df.filter("score >= 0.7").select("text"), zip(toxic))


def test_learns_toxic_stems_without_overfitting_to_duplicates(spark):
    rng = random.Random(0)

    def generate_toxic_text(seed):
        return f"{prose(30, seed)} zorg{rng.choice('aeiou')} {prose(30, -seed)} zorgish vrax yuzz"

    rows = [
        (i, generate_toxic_text(i) if i <= 40 else prose(60, i)) for i in range(1, 200)
    ]
    rows += [(i, rows[0][1]) for i in range(200, 300)]
    label_rows = [(i, int(i <= 40 or i >= 200)) for i, _ in rows] + [
        (None, 1),
        (50, None),
        (999, 1),
    ]
    labels_df = create_literal_table(spark, "doc_id long, toxic int", label_rows)
    model = fit_toxicity(documents(spark, rows), labels_df, max_per_class=120)
    assert set(model.stems) == {"zorg", "vrax", "yuzz"}
    unseen_rows = [(1, f"{prose(50, 'new')} zorgest vrax zorgy"), (2, prose(30, 1))]
    assert_rows(drop_toxic(documents(spark, unseen_rows), model, 0.7), unseen_rows[1:])


def test_edge_case_rows_score_low_and_preserve_columns(spark):
    docs = documents(spark, edge_case_rows(), clashing=True).withColumn(
        "score", lit("own")
    )
    negative_labels_df = create_literal_table(spark, "doc_id long, toxic int", [(1, 0)])
    assert (model := fit_toxicity(docs, negative_labels_df)) == ToxicityModel()
    assert all(0 <= row.score < 0.1 for row in score_toxicity(docs, model).collect())
    filtered_df = drop_toxic(docs, model, 0.7)
    assert_rows(filtered_df, docs)
    assert_conflicting_columns_preserved(filtered_df.collect())
    assert score_toxicity(documents(spark, []), model).collect() == []


def test_query_predicts_held_out_labels_without_leakage(spark, data_dir):
    folder = str(data_dir / "sf0.01")
    rows_by_id = {
        row.doc_id: row for row in queries.toxicity_scores(spark, folder).collect()
    }
    for doc_id, row in rows_by_id.items():
        assert row.held_out == (crc32(str(doc_id).encode()) % 3 == 1)
        assert row.predicted == (row.score >= 0.7)
    label_rows = read_rows(folder, "labels", "doc_id", "toxic")
    held_out = [
        (rows_by_id[doc_id], toxic)
        for doc_id, toxic in label_rows
        if rows_by_id[doc_id].held_out
    ]
    assert roc_area([(row.score, toxic) for row, toxic in held_out]) >= 0.93
    true_positives = sum(row.predicted and toxic for row, toxic in held_out)
    assert (
        2 * true_positives / sum(row.predicted + toxic for row, toxic in held_out)
        >= 0.8
    )

    flipped_labels = [
        (doc_id, toxic ^ rows_by_id[doc_id].held_out) for doc_id, toxic in label_rows
    ]
    docs = queries.read(spark, folder, "documents")
    model = queries.toxicity_model(
        docs, create_literal_table(spark, "doc_id long, toxic int", flipped_labels)
    )
    rescored_df = score_toxicity(docs, model).select("doc_id", "score")
    assert_rows(
        rescored_df, [(doc_id, row.score) for doc_id, row in rows_by_id.items()]
    )
