"""Test encoding and decoding against the sentencepiece library."""

import random
from hashlib import sha256
from pathlib import Path

import pytest
from pyspark.errors import PythonException
from sentencepiece import SentencePieceProcessor

from tests.comparing import assert_rows
from tests.llm.corpora import documents, edge_case_rows
from wordgrove.errors import InvalidSettingError
from wordgrove.llm import queries
from wordgrove.llm.kernels import word_memo
from wordgrove.llm.sentence_pieces import PieceModel, decode, encode
from wordgrove.llm.vocabulary_files import tokenizer_path
from wordgrove.sources.small_tables import create_literal_table


@pytest.fixture(scope="module")
def path():
    return tokenizer_path(queries.PIECE_MODEL)


@pytest.fixture(scope="module")
def library(path):
    return SentencePieceProcessor(model_file=path)


@pytest.fixture(scope="module")
def model(spark, path):
    return PieceModel.load(spark, f"file://{path}")


def test_encode_and_decode_match_sentencepiece(spark, model, library, monkeypatch):
    monkeypatch.setattr(word_memo, "MAX_WORDS", 100)
    rng, pieces = random.Random(0), list(model.ids)
    texts = ["".join(rng.choices(pieces, k=12)) for _ in range(1500)]
    texts += ["".join(rng.choices("  ▁ab-=.\n\t\0é😀𐍈", k=30)) for _ in range(1500)]
    texts += [
        a + " " * n + b for n in range(70) for a in ("", "a") for b in ("", "the", "7")
    ]
    texts += ["<s><unk><0x41></s>", "﻿x�", "=" * 333, "ab" * 50_000]
    rows = [*edge_case_rows(), *enumerate(texts)]
    result_df = decode(encode(documents(spark, rows, clashing=True), model), model)
    expected_ids = [(doc_id, library.encode(text or "")) for doc_id, text in rows]
    assert_rows(
        result_df, [(doc_id, ids, library.decode(ids)) for doc_id, ids in expected_ids]
    )


def test_decoding_arbitrary_ids_matches_sentencepiece(spark, model, library):
    rng = random.Random(1)
    candidate_ids = [
        0,
        1,
        2,
        35,
        259,
        272,
        28705,
        *range(120, 259, 9),
        229,
        133,
        175,
        1000,
    ]
    id_sequences = [rng.choices(candidate_ids, k=rng.randrange(7)) for _ in range(2000)]
    ids_df = create_literal_table(
        spark, "ids array<int>", [*zip(id_sequences), (None,)]
    )
    decoded = decode(ids_df, model).collect()
    assert [row.text for row in decoded] == [
        library.decode(row.ids or []) for row in decoded
    ]
    with pytest.raises(PythonException, match="ids must be from 0 to 31999"):
        decode(
            create_literal_table(spark, "ids array<int>", [([32_000],)]), model
        ).collect()


@pytest.mark.parametrize("rows", [[], [(1, None)]], ids=["no rows", "no text"])
def test_handles_empty_input_and_null_text(spark, model, rows):
    assert_rows(
        decode(encode(documents(spark, rows), model), model), [(1, [], "")] * len(rows)
    )


def test_rejects_unsupported_model_type(spark, path, tmp_path):
    # Patch the serialized model type from BPE (2) to unigram (1).
    head, _, tail = Path(path).read_bytes().rpartition(b"\x18\x02 ")
    (tmp_path / "unigram.model").write_bytes(head + b"\x18\x01 " + tail)
    with pytest.raises(InvalidSettingError, match="merge type"):
        PieceModel.load(spark, str(tmp_path / "unigram.model"))


def test_query_matches_sentencepiece(spark, sample, sample_texts, library):
    def count_and_hash(ids):
        texts = ",".join(map(str, ids)), library.decode(ids)
        return len(ids), *(sha256(text.encode()).hexdigest() for text in texts)

    expected = [
        (doc_id, *count_and_hash(library.encode(text)))
        for doc_id, text in sample_texts.items()
    ]
    assert_rows(queries.sentence_piece_round_trip(spark, sample), expected)
