"""Build the document-by-n-gram incidence matrix in blocks, dropping n-grams unique to one row.

Each block of documents sends its n-grams to the partitions that own their hash ranges. Each
partition responds with the shared n-grams and their document frequencies, and the block then
reassembles its rows. All three stages use one *message* schema. An n-gram is sent once per block,
with a ``holders`` value: the index of the row containing it, or the negated row count if there are
several. Those rows are listed only in the block's message to itself, so a frequent n-gram costs
its partition no more than a rare one.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

from wordgrove.llm.kernels.batches import (
    to_list_array,
    lengths_to_offsets,
    concat_ranges,
    run_offsets,
)

ROW_BITS = 14
_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def shingle_hashes(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the row index and 64-bit hash of each shingle.

    A non-blank text with fewer than ``width`` words produces a single shingle.
    """
    tokens = pc.ascii_split_whitespace(pc.ascii_lower(texts))
    is_word = pc.not_equal(tokens.flatten(), "")
    words = tokens.flatten().filter(is_word).cast(pa.binary()).dictionary_encode()
    rows = pc.list_parent_indices(tokens).filter(is_word).to_numpy()
    unique_words = words.dictionary.to_numpy(zero_copy_only=False)
    word_hashes = np.fromiter(
        map(xxh3_64_intdigest, unique_words), np.uint64, len(unique_words)
    )

    # Zero-pad each text so that shingles do not cross document boundaries.
    padded = np.zeros(len(rows) + (len(texts) + 1) * width, np.uint64)
    padded[np.arange(len(rows)) + rows * width] = word_hashes[words.indices.to_numpy()]
    hashes = np.zeros(len(padded) - width, np.uint64)
    for offset in range(width):
        hashes = (
            (hashes ^ (hashes >> 29)) + padded[offset : offset - width]
        ) * _MULTIPLIER
    n_words = np.bincount(rows, minlength=len(texts))
    n_shingles = np.maximum(n_words - width + 1, n_words > 0)
    starts = concat_ranges(lengths_to_offsets(n_words + width)[:-1], n_shingles)
    return np.repeat(np.arange(len(texts)), n_shingles), hashes[starts].view(np.int64)


def ask(
    block: pa.RecordBatch, width: int, n_partitions: int, schema: pa.Schema
) -> pa.Table:
    """Build a block's requests to the n-gram partitions, plus a metadata message to itself."""
    rows, hashes = shingle_hashes(block["text"], width)
    grams, columns = np.unique(hashes, return_inverse=True)
    entries = np.sort(columns << ROW_BITS | rows)
    entries = entries[run_offsets(entries)[:-1]]
    rows = (entries % 2**ROW_BITS).astype(np.int16)
    column_starts = run_offsets(entries >> ROW_BITS)
    n_rows = np.diff(column_starts)
    holders = np.where(n_rows == 1, rows[column_starts[:-1]], -n_rows).astype(np.int16)
    partition_ids = ((grams >> 32) + 2**31) * n_partitions >> 32
    offsets = run_offsets(partition_ids)
    block_id = block["node"][0].as_py()
    requests = _build_message_table(
        schema,
        target=partition_ids[offsets[:-1]],
        block=np.full(len(offsets) - 1, block_id),
        grams=to_list_array(offsets, grams),
        holders=to_list_array(offsets, holders),
    )
    metadata = _build_message_table(
        schema,
        target=[-1 - block_id],
        block=[block_id],
        holders=[rows[np.repeat(n_rows > 1, n_rows)]],
        counts=[np.bincount(rows, minlength=len(block)).astype(np.int32)],
        docs=to_list_array([0, len(block)], block["doc"]),
    )
    return pa.concat_tables([requests, metadata])


def answer(messages: pa.Table) -> pa.Table:
    """Filter a partition's requests to n-grams in at least two rows and add their ``counts``."""
    if messages["target"][0].as_py() < 0:
        return messages
    grams = _flatten_column(messages, "grams")
    holders = _flatten_column(messages, "holders")
    _, columns = np.unique(grams, return_inverse=True)
    counts = np.bincount(columns, np.maximum(-holders, 1))[columns]
    shared = np.flatnonzero(counts > 1)
    offsets = np.searchsorted(
        shared, lengths_to_offsets(pc.list_value_length(messages["grams"]).to_numpy())
    )
    return _build_message_table(
        messages.schema,
        target=messages["target"],
        block=messages["block"],
        grams=to_list_array(offsets, grams[shared]),
        holders=to_list_array(offsets, holders[shared]),
        counts=to_list_array(
            offsets, np.minimum(counts[shared], 2**31 - 1).astype(np.int32)
        ),
    ).filter(np.diff(offsets) > 0)


def assemble(messages: pa.Table) -> pa.Table:
    """Reassemble a block's rows from its metadata and the partition responses.

    Returns ``node``, ``doc``, ``size``, the shared ``grams`` (rarest first) and ``label``. The
    label is the minimum n-gram hash, excluding n-grams far more frequent than the row's median.
    Near-duplicates usually get the same label, regardless of any boilerplate they contain.
    """
    messages = messages.sort_by("target")
    metadata, responses = messages[:1], messages[1:]
    holders = _flatten_column(responses, "holders")
    sizes = _flatten_column(metadata, "counts")
    n_rows = np.maximum(-holders, 1)
    rows = np.repeat(holders, n_rows)
    rows[rows < 0] = _flatten_column(metadata, "holders")
    grams, counts = (
        np.repeat(_flatten_column(responses, name), n_rows)
        for name in ("grams", "counts")
    )
    order = np.lexsort((counts, rows))
    rows = rows[order]
    grams = grams[order]
    counts = counts[order]
    offsets = lengths_to_offsets(np.bincount(rows, minlength=len(sizes)))
    is_typical = counts // 2 <= counts[(offsets[:-1] + offsets[1:])[rows] // 2]
    labels = np.full(len(sizes), np.iinfo(np.int64).max)
    np.minimum.at(labels, rows[is_typical], grams[is_typical])
    columns = {
        "node": metadata["block"][0].as_py() + np.arange(len(sizes)),
        "doc": pc.list_flatten(metadata["docs"]),
        "size": sizes.astype(np.int64),
        "grams": to_list_array(offsets, grams),
        "label": labels,
    }
    return pa.table(columns)


def _flatten_column(messages: pa.Table, name: str) -> np.ndarray:
    return pc.list_flatten(messages[name]).to_numpy()


def _build_message_table(schema: pa.Schema, **columns) -> pa.Table:
    null_columns = {
        field.name: pa.nulls(len(columns["target"]), field.type) for field in schema
    }
    return pa.table(null_columns | columns, schema)
