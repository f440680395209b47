"""Test the Jaccard similarity join against a brute-force all-pairs comparison."""

import random
from collections import defaultdict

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
from wordgrove.llm import jaccard, queries
from wordgrove.llm.components import connected_components
from wordgrove.llm.kernels import overlaps
from wordgrove.llm.workspace import Workspace
from wordgrove.sources.small_tables import create_literal_table


def apply_random_edits(text, n_edits, rng):
    words = text.split()
    for _ in range(n_edits):
        words[rng.randrange(len(words))] = rng.choice(["x", "y", "x y", ""])
    return " ".join(words)


def build_near_threshold_corpus():
    """Build exact duplicates, star and chain clusters of edits, and short boilerplate texts."""
    rng = random.Random(0)
    texts = [prose(60, "chain")]
    for _ in range(40):
        texts.append(apply_random_edits(texts[-1], rng.randint(1, 2), rng))
    texts += [
        apply_random_edits(prose(50, i % 3), rng.randint(0, 3), rng) for i in range(150)
    ]
    texts += [f"{prose(25, 'line')} {prose(i % 9, 100 + i)}" for i in range(40)]
    rng.shuffle(texts)
    return list(enumerate(texts))


@pytest.mark.parametrize("dense_share", [0, 1 / 64, 2])
def test_tile_overlap_counts_match_matrix_product(monkeypatch, dense_share):
    monkeypatch.setattr(overlaps, "DENSE_SHARE", dense_share)
    monkeypatch.setattr(overlaps, "CELLS_AT_ONCE", 200)
    rng = np.random.default_rng(0)
    matrix = rng.random((30, 90)) < np.linspace(0.02, 0.6, 90)
    sides = rng.integers(1, 4, 30)
    left, right = (matrix * (sides & side > 0)[:, None] * 1 for side in (1, 2))
    product = overlaps.overlap_counts(np.nonzero(matrix)[1], matrix.sum(axis=1), sides)
    assert (product == left @ right.T).all()


@pytest.mark.parametrize("count_links", [False, True])
def test_small_blocks_match_brute_force(spark, monkeypatch, count_links):
    monkeypatch.setattr(jaccard, "BLOCK_ROWS", 6)
    monkeypatch.setattr(jaccard, "BLOCK_BYTES", 5000)
    monkeypatch.setattr(jaccard, "N_PIVOTS", 2)
    rows = build_near_threshold_corpus()
    expected = brute_force.similarity_classes(rows, 3, 0.8)
    assert 10 < len({row[2] for row in expected}) < 150
    classes_df = jaccard.similarity_classes(documents(spark, rows), 3, 0.8, count_links)
    assert_rows(classes_df, [row[: 3 + count_links] for row in expected])


def test_large_near_duplicate_cluster_avoids_all_pairs_comparison(spark, monkeypatch):
    monkeypatch.setattr(jaccard, "BLOCK_ROWS", 20)
    original_multiply = jaccard._multiply
    tile_row_counts = []

    def multiply_spy(tiles_df, *args):
        tile_row_counts.append(tiles_df.count())
        return original_multiply(tiles_df, *args)

    monkeypatch.setattr(jaccard, "_multiply", multiply_spy)
    rows = [(i, f"{prose(100, 0)} {i}") for i in range(2000)]
    classes_df = jaccard.similarity_classes(documents(spark, rows))
    assert_rows(classes_df.select("component_id").distinct(), [(0,)])
    assert sum(tile_row_counts) < 2 * len(rows)


def test_handles_edge_case_rows_and_exact_threshold(spark):
    words = prose(23, "edge").split()
    cases = [" ".join(words), " ".join(words[:20]), "A  b", "a\tB\n", "a b c", "É", "é"]
    cases += [prose(23, "below"), " ".join(prose(23, "below").split()[:19])]
    rows = [
        *edge_case_rows(),
        *enumerate(cases, 200),
        (None, "a b"),
        (300, prose(29_000, "long")),
    ]
    expected = brute_force.similarity_classes(rows, 4, 0.85)
    assert (201, 17, 200, 1) in expected and (208, 16, 208, 0) in expected
    classes_df = jaccard.similarity_classes(
        documents(spark, rows, clashing=True), 4, 0.85, True
    )
    assert_rows(classes_df, expected)
    assert jaccard.similarity_classes(documents(spark, [])).collect() == []


def test_keeps_one_row_per_similarity_class(spark):
    duplicate_text = prose(80, "a")
    rows = [*edge_case_rows(), (7, duplicate_text + " more"), (8, duplicate_text)]
    result = jaccard.drop_near_duplicates(
        documents(spark, rows, clashing=True)
    ).collect()
    assert_rows(
        [row[:2] for row in result],
        set(rows) - {(None, duplicate_text), (8, duplicate_text)},
    )
    assert_conflicting_columns_preserved(result)


def test_connected_components_of_long_chain_and_star_graph(spark):
    chain = random.Random(0).sample(range(100), 100)
    star_edges = [(2000, leaf) for leaf in range(1000, 2000)]
    edges = [*zip(chain, chain[1:]), *star_edges, (7, 7), (5000, 5001)]
    adjacency = defaultdict(set)
    for a, b in edges:
        adjacency[a].add(b)
        adjacency[b].add(a)
    expected = [
        (n, root)
        for root in (0, 1000, 5000)
        for n in brute_force.reachable_nodes(root, adjacency)
    ]
    with Workspace() as workspace:
        components_df = connected_components(
            create_literal_table(spark, "a long, b long", edges), workspace
        )
        assert_rows(
            components_df, [(node, root) for node, root in expected if node != root]
        )


def test_query_matches_brute_force(spark, sample, sample_texts):
    expected = brute_force.similarity_classes(list(sample_texts.items()), 4, 0.85)
    assert_rows(
        queries.near_duplicate_classes(spark, sample), [row[:3] for row in expected]
    )
