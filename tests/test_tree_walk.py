"""Tests that tree traversal processes batches in bounded chunks without changing the scores."""

import pyarrow as pa
import pytest

from wordgrove.operators import tree_walk

STUMP = {
    "tree_no": [0, 0, 0],
    "node_no": [0, 1, 2],
    "left_child": [1, -1, -1],
    "right_child": [2, -1, -1],
    "term": ["owl", None, None],
    "threshold": [1.5, 0.0, 0.0],
    "vote": [0.0, -1.0, 1.0],
}


def scores(texts, model_ids):
    models = {1: tree_walk.pack_nodes(pa.table(STUMP))}
    ids = pa.array(model_ids, pa.int64())
    return tree_walk.walk_batch(
        models, tree_walk.raw_score, pa.float64(), texts, ids
    ).to_pylist()


@pytest.mark.parametrize("prepare", [str, str.split])
def test_long_texts_are_tokenized_in_bounded_chunks(monkeypatch, prepare):
    original_tokenize = tree_walk._distinct_words
    chunk_sizes = []

    def record_chunk_size(texts):
        chunk_sizes.append(len(texts))
        return original_tokenize(texts)

    monkeypatch.setattr(tree_walk, "_distinct_words", record_chunk_size)
    texts = [prepare(f"{i} " + "a " * 20_000 + "owl " * (i % 3)) for i in range(200)]
    expected = [1.0 if i % 3 == 2 else -1.0 for i in range(200)]
    assert scores(pa.array([None, *texts, texts[0]]), [1] * 201 + [2]) == [
        None,
        *expected,
        None,
    ]
    assert max(chunk_sizes) <= 60


def test_empty_batch_returns_no_scores():
    assert scores(pa.array([], pa.string()), []) == []
