"""Test tokenization against the tokenizers library and packing against a brute-force reference."""

import math
import struct
from collections import Counter, defaultdict
from zlib import crc32

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit, when
from tokenizers import Tokenizer

from tests.comparing import assert_rows
from tests.llm import brute_force
from tests.llm.corpora import documents, edge_case_rows
from wordgrove.errors import InvalidSettingError
from wordgrove.llm import packing, queries
from wordgrove.llm.vocabulary_files import tokenizer_path


def expected_pieces(rows, capacity, tokenizer_name=queries.WORD_TOKENIZER):
    tokenizer = Tokenizer.from_file(tokenizer_path(tokenizer_name))
    for doc_id, text in rows:
        token_ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        for piece_no, start in enumerate(range(0, len(token_ids), capacity)):
            piece = token_ids[start : start + capacity]
            yield doc_id, piece_no, start, len(piece), struct.pack(
                f"<{len(piece)}I", *piece
            )


def count_sequences(pieces, capacity):
    """Count sequences, asserting that ids and offsets are contiguous and none exceeds capacity."""
    seq_lengths = defaultdict(int)
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == seq_lengths[piece.sequence_id]
        seq_lengths[piece.sequence_id] += piece.length
    assert max(seq_lengths.values()) <= capacity and sorted(seq_lengths) == list(
        range(len(seq_lengths))
    )
    return len(seq_lengths)


def pack_into_bins(lengths, capacity):
    patterns = packing.best_two_fit(Counter(lengths), capacity)
    return [sorted(pattern.elements()) for pattern, n in patterns for _ in range(n)]


@settings(max_examples=300, deadline=None)
@given(st.lists(st.integers(1, 20), max_size=50), st.integers(20, 45))
def test_packing_patterns_match_brute_force(lengths, capacity):
    assert pack_into_bins(lengths, capacity) == brute_force.best_two_fit(
        lengths, capacity
    )


def test_best_two_fit_saves_a_bin_and_scales_to_large_counts():
    assert pack_into_bins([5, 4, 3, 3, 3, 2], 10) == [[2, 3, 5], [3, 3, 4]]
    assert (
        len(list(packing.best_two_fit(dict.fromkeys(range(1, 200), 10**12), 256))) < 600
    )


@pytest.mark.parametrize(
    "name, by_word", [(queries.WORD_TOKENIZER, True), ("byte_bpe_50k.json", False)]
)
def test_tokenizes_packs_and_assembles_edge_case_rows(spark, name, by_word):
    texts = ["It's ΟΔΟΣ İ 12 é ́x", "a<|endoftext|>b <|startoftext|>", "a\x1cb c"]
    rows = [*edge_case_rows(), *enumerate([*texts, "a " * 63, "a " * 64], 200)]
    tokenized_df = packing.tokenize(
        documents(spark, rows, True), tokenizer_path(name), 0, by_word
    )
    packed_df = packing.pack(
        packing.split_into_pieces(tokenized_df, 64).withColumn("rank", lit(7)), 64
    )
    pieces = packed_df.collect()
    assert_rows(
        [p[:6] for p in pieces], [(*p, 7) for p in expected_pieces(rows, 64, name)]
    )
    sequences = {
        row.sequence_id: row for row in packing.assemble_sequences(packed_df).collect()
    }
    assert len(sequences) == count_sequences(pieces, 64)
    for piece in pieces:
        sequence = sequences[piece.sequence_id]
        assert sequence.ids[4 * piece.offset :].startswith(piece.ids)
        assert sequence.doc_ids[sequence.offsets.index(piece.offset)] == piece.doc_id


def test_packing_is_independent_of_partitioning_with_skewed_lengths(spark):
    length_col = (
        when(col("id") % 2 == 0, 30).otherwise(col("id") % 97 + 1).alias("length")
    )
    pieces_df = spark.range(5000).select(
        col("id").alias("doc_id"), lit(0).alias("piece"), length_col
    )
    packed = packing.pack(pieces_df, 100).collect()
    assert count_sequences(packed, 100) == len(
        pack_into_bins([piece.length for piece in packed], 100)
    )
    assert_rows(packing.pack(pieces_df.repartition(3), 100), packed)
    assert packing.pack(pieces_df.limit(0), 100).collect() == []
    with pytest.raises(InvalidSettingError, match="length from 1 to 50"):
        packing.pack(pieces_df, 50)


def test_query_sequence_count_is_within_one_of_lower_bound(spark, sample, sample_texts):
    pieces = queries.packed_pieces(spark, sample).collect()
    expected = [
        (*piece, crc32(ids))
        for *piece, ids in expected_pieces(sample_texts.items(), 2048)
    ]
    assert_rows([piece[:5] for piece in pieces], expected)
    assert (
        count_sequences(pieces, 2048)
        <= math.ceil(sum(p.length for p in pieces) / 2048) + 1
    )
