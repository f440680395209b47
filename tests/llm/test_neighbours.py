"""Test multi-index nearest-neighbour search against exhaustive search."""

import math

import numpy as np
import pytest

from tests.comparing import assert_rows
from tests.llm.corpora import read_rows
from wordgrove.llm import neighbours, queries
from wordgrove.llm.kernels.multi_index import Codebooks
from wordgrove.sources.small_tables import create_literal_table


def embeddings(spark, rows):
    schema = (
        "vec_id long, embedding array<double>, id string, cell string, score string"
    )
    return create_literal_table(
        spark, schema, [(*row, "id", "cell", "score") for row in rows]
    )


def brute_force_neighbours(vectors, query_ids, k):
    results = []
    for query_id in query_ids:
        scores = [
            (-float(np.dot(vectors[query_id], v)), i)
            for i, v in vectors.items()
            if i != query_id
        ]
        results += [
            (query_id, rank, i, -s) for rank, (s, i) in enumerate(sorted(scores)[:k], 1)
        ]
    return results


def recall(actual, expected):
    pairs = {(query_id, neighbour_id) for query_id, _, neighbour_id, _ in expected}
    return len(pairs & {(row.query_id, row.vec_id) for row in actual}) / len(pairs)


def test_traversal_visits_each_cell_once_in_summed_distance_order():
    rng = np.random.default_rng(0)
    codebooks = Codebooks.fit(rng.normal(size=(300, 7)), 9)
    query = rng.normal(size=7)
    distances = np.add.outer(*codebooks.distances(query)).ravel()
    assert list(codebooks.traverse(query)) == np.argsort(distances).tolist()


def test_excludes_invalid_vectors_and_breaks_ties_by_smallest_id(spark):
    valid_vectors = {
        5: [1.0, 0.0],
        3: [1.0, 0.0],
        4: [1.0, 0.0],
        1: [0.0, 2.0],
        2: [-1.0, 1.0],
    }
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [math.nan, 1.0],
        [1.0, -math.inf],
        [1.0, 2.0, 3.0],
    ]
    bad_id_rows = [(3, valid_vectors[3]), (None, [9.0, 9.0])]
    df = embeddings(
        spark, [*valid_vectors.items(), *bad_id_rows, *enumerate(invalid_vectors, 6)]
    )
    result_df = neighbours.search(neighbours.build_index(df), df, k=20)
    assert_rows(result_df, brute_force_neighbours(valid_vectors, valid_vectors, 20))


@pytest.mark.parametrize("rows", [[], [(1, [2.0])]], ids=["none", "one"])
def test_returns_no_neighbours_for_fewer_than_two_vectors(spark, rows):
    df = embeddings(spark, rows)
    assert neighbours.search(neighbours.build_index(df), df, k=3).collect() == []


def test_recall_generalizes_beyond_trial_queries_with_skewed_cell(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "SLAB_ENTRIES", 100)
    monkeypatch.setattr(neighbours, "BLOCK_QUERIES", 150)
    rng = np.random.default_rng(1)
    matrix = rng.normal(size=(1500, 12)) * rng.uniform(0.2, 2, (1500, 1))
    matrix[::3] = matrix[0] / np.linalg.norm(matrix[0]) * 15
    vectors = dict(enumerate(matrix.tolist()))
    df = embeddings(spark, vectors.items())
    index = neighbours.build_index(df, max_sample=500)
    assert index.cell_sizes.sum() == 1500
    actual = neighbours.search(
        index, df.filter("vec_id % 4 = 0"), k=10, max_trials=80
    ).collect()
    assert recall(actual, brute_force_neighbours(vectors, range(0, 1500, 4), 10)) >= 0.9
    assert [row.vec_id for row in sorted(actual) if row.query_id == 0] == list(
        range(3, 33, 3)
    )


def test_query_meets_recall_target_with_exact_scores(spark, data_dir):
    sf_dir = str(data_dir / "sf0.1")
    vectors = {
        i: np.array(v)
        for i, v in read_rows(sf_dir, "embeddings", "vec_id", "embedding")
    }
    actual = sorted(queries.nearest_neighbours(spark, sf_dir).collect())
    expected = brute_force_neighbours(vectors, range(0, len(vectors), 20), 20)
    assert [row[:2] for row in actual] == [row[:2] for row in expected]
    assert recall(actual, expected) >= 0.9
    assert actual == sorted(
        actual, key=lambda row: (row.query_id, -row.score, row.vec_id)
    )
    for row in actual:
        assert row.score == pytest.approx(
            vectors[row.query_id] @ vectors[row.vec_id], abs=1e-14
        )
