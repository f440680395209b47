"""Traverse the trees of a broadcast ensemble for one Arrow batch of texts.

This module runs on executors. It is pickled by value, so executors need NumPy and Arrow but not
this package.
"""

import re
import sys
from collections.abc import Callable
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Tokens use far more memory than their source text, so limit the bytes or tokens per slice.
_TEXT_PER_SLICE = 1 << 20
# Process rows in chunks so that their term counts and traversal state stay in the CPU cache.
_COUNTS_PER_CHUNK = 1 << 21
_WALKS_PER_CHUNK = 1 << 15

# UTF-8 byte translation table for the default tokenizer. All non-ASCII bytes are separators.
_NON_WORD_TO_SPACE = re.sub(rb"\W", b" ", bytes(range(256)))


def pack_nodes(nodes: pa.Table) -> dict:
    """Pack one model's sorted nodes into flat arrays, with child indices and encoded terms."""
    node_no = nodes["node_no"].to_numpy()
    tree_key = nodes["tree_no"].to_numpy().astype(np.int64) << 32
    children = np.column_stack(
        [nodes["left_child"].to_numpy(), nodes["right_child"].to_numpy()]
    )
    terms = nodes["term"].combine_chunks().dictionary_encode()
    return {
        # Splitting can produce empty strings, which are not tokens and must not match any term.
        "terms": pc.if_else(pc.equal(terms.dictionary, ""), None, terms.dictionary),
        "term_code": terms.indices.fill_null(0).to_numpy().astype(np.intp),
        "threshold": nodes["threshold"].to_numpy(),
        "children": np.searchsorted(
            tree_key + node_no, (tree_key[:, None] + children).ravel()
        ),
        "is_split": children[:, 0] >= 0,
        "roots": np.flatnonzero(node_no == 0),
        "node_no": node_no,
        "vote": nodes["vote"].to_numpy(),
    }


def raw_score(model: dict, reached: np.ndarray) -> pa.Array:
    """Sum each row's leaf votes in tree order."""
    return pa.array(model["vote"][reached].cumsum(axis=1)[:, -1])


def running_scores(model: dict, reached: np.ndarray) -> pa.Array:
    """Return the cumulative raw score after each tree."""
    return _matrix_to_list_array(model["vote"][reached].cumsum(axis=1))


def leaves(model: dict, reached: np.ndarray) -> pa.Array:
    """Return the ``node_no`` of the leaf reached in each tree."""
    return _matrix_to_list_array(model["node_no"][reached])


def walk_batch(
    models: dict,
    read_out: Callable,
    result_type: pa.DataType,
    texts: pa.Array,
    model_ids: pa.Array,
) -> pa.Array:
    """Apply ``read_out`` to the leaves that each row reaches in its model.

    The result is null if the row's text or model is missing. ``texts`` contains token lists, or
    lowercase strings to split with the default tokenizer. Strings are deduplicated within each
    slice of the batch before traversal.
    """
    length_fn = (
        pc.list_value_length if pa.types.is_list(texts.type) else pc.binary_length
    )
    slice_no = length_fn(texts).fill_null(0).to_numpy().cumsum() // _TEXT_PER_SLICE
    boundaries = [0, *(np.flatnonzero(np.diff(slice_no)) + 1).tolist(), len(texts)]
    results = [
        _traverse_batch(
            models, read_out, result_type, texts[start:stop], model_ids[start:stop]
        )
        for start, stop in pairwise(boundaries)
    ]
    return pa.concat_arrays(results)


def _traverse_batch(
    models: dict,
    read_out: Callable,
    result_type: pa.DataType,
    texts: pa.Array,
    model_ids: pa.Array,
) -> pa.Array:
    results = [pa.array([], result_type)]
    result_indices = np.full(len(texts), -1)
    offset = 0
    for model_id in models.keys() & model_ids.unique().to_pylist():
        model = models[model_id]
        row_indices = pc.indices_nonzero(
            pc.and_(pc.equal(model_ids, model_id), texts.is_valid())
        )
        words, inverse_indices = _distinct_words(texts.take(row_indices))
        result_indices[row_indices.to_numpy()] = offset + inverse_indices
        offset += len(words)
        chunk_size = 1 + min(
            _COUNTS_PER_CHUNK // (len(model["terms"]) + 1),
            _WALKS_PER_CHUNK // len(model["roots"]),
        )
        for start in range(0, len(words), chunk_size):
            results.append(
                read_out(model, _reach(model, words[start : start + chunk_size]))
            )
    return pa.concat_arrays(results).take(
        pa.array(result_indices, mask=result_indices < 0)
    )


def _distinct_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return token lists and each row's index into them. Only string input is deduplicated."""
    if pa.types.is_list(texts.type):
        return texts, np.arange(len(texts))
    encoded = texts.dictionary_encode()
    _, offsets, data = encoded.dictionary.buffers()
    cleaned = pa.py_buffer(data.to_pybytes().translate(_NON_WORD_TO_SPACE))
    distinct = pa.Array.from_buffers(
        texts.type, len(encoded.dictionary), [None, offsets, cleaned]
    )
    return pc.ascii_split_whitespace(distinct), encoded.indices.to_numpy()


def _reach(model: dict, words: pa.Array) -> np.ndarray:
    """Traverse the trees level by level and return the leaf index for each row and tree."""
    n_rows = len(words)
    n_trees = len(model["roots"])
    n_terms = len(model["terms"])
    # Count each row's occurrences of the split terms, with one extra bucket for all other terms.
    codes = pc.index_in(words.flatten(), model["terms"]).fill_null(n_terms).to_numpy()
    row_offsets = np.arange(n_rows) * (n_terms + 1)
    counts = np.zeros(n_rows * (n_terms + 1), np.int32)
    np.add.at(
        counts,
        row_offsets[pc.list_parent_indices(words).to_numpy()] + codes,
        np.int32(1),
    )

    node_indices = np.tile(model["roots"], n_rows)
    row_offsets = row_offsets.repeat(n_trees)
    active = np.flatnonzero(model["is_split"][node_indices])
    while len(active):
        node = node_indices[active]
        count = counts[row_offsets[active] + model["term_code"][node]]
        node_indices[active] = node = model["children"][
            2 * node + (count > model["threshold"][node])
        ]
        active = active[model["is_split"][node]]
    return node_indices.reshape(n_rows, n_trees)


def _matrix_to_list_array(matrix: np.ndarray) -> pa.Array:
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, matrix.ravel())
