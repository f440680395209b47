"""Encode and decode text with a SentencePiece BPE model.

Token ids match those of the ``sentencepiece`` library, without depending on it. Encoding and
decoding are narrow transformations (no shuffle); see ``kernels.prefix_table`` for the algorithm.
"""

from __future__ import annotations

import io
import struct
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat, lit, replace, when
from pyspark.sql.types import ArrayType, IntegerType, StringType, StructType

from wordgrove.errors import InvalidSettingError
from wordgrove.functions.names import named
from wordgrove.llm.expressions import nest_columns, unnest_columns, text_or_empty
from wordgrove.llm.kernels.batches import to_list_array, slices_by_weight, split_batches
from wordgrove.llm.kernels.prefix_table import (
    PrefixTable,
    join_pieces,
    split_before_spaces,
)
from wordgrove.llm.kernels.word_memo import WordCache
from wordgrove.llm.vocabulary_files import read_vocabulary

BATCH_BYTES = 2 * 2**20
BATCH_IDS = 2**19
SPACE_MARK = "▁"

# Field numbers and enum values from the model file's protobuf schema.
_PIECE, _TRAINER, _NORMALIZER = 1, 2, 3
_TEXT, _SCORE, _TYPE = 1, 2, 3
_MODEL_TYPE = 3
_SPACE_AS_SUFFIX = 24
_BYTE_FALLBACK = 35
_UNKNOWN_SURFACE = 44
_CHARACTER_MAP = 2
_DUMMY_PREFIX = 3
_TRIM_SPACES = 4
_ESCAPE_SPACES = 5
_NORMAL, _UNKNOWN, _CONTROL, _BYTE = 1, 2, 3, 6
_BPE_MODEL_TYPE = 2


@dataclass(frozen=True)
class PieceModel:
    """A SentencePiece vocabulary. Pieces use plain spaces, and ``surfaces`` maps ids to bytes."""

    ids: dict[str, int]
    scores: dict[str, float]
    byte_ids: list[int]
    surfaces: list[bytes]
    adds_space: bool

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> PieceModel:
        """Load a ``.model`` file, which must use BPE with byte fallback and no normalization."""
        fields = list(_iter_protobuf_fields(read_vocabulary(spark, path)))
        pieces = [
            dict(_iter_protobuf_fields(value))
            for number, value in fields
            if number == _PIECE
        ]
        trainer, normalizer = (
            dict(_iter_protobuf_fields(dict(fields)[n]))
            for n in (_TRAINER, _NORMALIZER)
        )
        ids = {}
        scores = {}
        byte_ids = [0] * 256
        surfaces = []
        for piece_id, piece in enumerate(pieces):
            text, piece_type = piece[_TEXT].decode().replace(
                SPACE_MARK, " "
            ), piece.get(_TYPE, _NORMAL)
            if piece_type == _NORMAL:
                ids[text] = piece_id
                (scores[text],) = struct.unpack("<f", piece.get(_SCORE, bytes(4)))
                surfaces.append(text.encode())
            elif piece_type == _BYTE:
                byte = int(text.strip("<>"), 16)
                byte_ids[byte] = piece_id
                surfaces.append(bytes([byte]))
            elif piece_type in (_UNKNOWN, _CONTROL):
                unknown_surface = trainer.get(_UNKNOWN_SURFACE, " ⁇ ".encode())
                surfaces.append(unknown_surface if piece_type == _UNKNOWN else b"")
            else:
                raise InvalidSettingError(f"{path} has user-defined or unused pieces")
        requirements = {
            "be of the merge type": trainer.get(_MODEL_TYPE) == _BPE_MODEL_TYPE,
            "fall back to bytes": trainer.get(_BYTE_FALLBACK),
            "leave characters unchanged": not normalizer.get(_CHARACTER_MAP),
            "keep and mark all spaces": normalizer.get(_ESCAPE_SPACES, 1)
            and not normalizer.get(_TRIM_SPACES, 1),
            "have spaces only at the start of pieces": not trainer.get(_SPACE_AS_SUFFIX)
            and not any(" " in text.lstrip(" ") for text in ids),
            "have a piece for each character of a piece": set("".join(ids))
            <= ids.keys(),
        }
        if unmet := [
            requirement for requirement, is_met in requirements.items() if not is_met
        ]:
            raise InvalidSettingError(f"the model {path} must {', and '.join(unmet)}")
        return cls(
            ids, scores, byte_ids, surfaces, bool(normalizer.get(_DUMMY_PREFIX, 1))
        )


def encode(
    docs: DataFrame, model: PieceModel, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Return each row's id and the token ``ids`` of its full text, without BOS or EOS tokens.

    Null or empty text produces an empty array. Rows are encoded independently, so null ids and
    duplicate rows get no special handling. Empty input returns an empty DataFrame. Only ``id_col``
    and ``text_col`` are read.
    """
    text = replace(text_or_empty(text_col), lit(SPACE_MARK), lit(" "))
    if model.adds_space:
        text = concat(
            when(named(text_col).cast("string") != "", " ").otherwise(""), text
        )
    texts = docs.select(named(id_col).alias("id"), text.alias("text"))
    vocabulary = (model.ids, model.scores, model.byte_ids)
    broadcast = docs.sparkSession.sparkContext.broadcast({"vocabulary": vocabulary})

    def encode_batches(batches):
        # Store the word cache in the broadcast value, which workers reuse across tasks.
        if "memo" not in broadcast.value:
            table = PrefixTable(*broadcast.value["vocabulary"])
            broadcast.value["memo"] = WordCache(lambda words: map(table.encode, words))
        for batch in split_batches(batches, "text", BATCH_BYTES):
            offsets, ids = broadcast.value["memo"].ids_of(
                split_before_spaces(batch["text"])
            )
            yield pa.record_batch(
                {"id": batch["id"], "ids": to_list_array(offsets, ids)}
            )

    schema = StructType([texts.schema["id"]]).add("ids", ArrayType(IntegerType()))
    return texts.mapInArrow(encode_batches, schema).withColumnRenamed("id", id_col)


def decode(
    df: DataFrame, model: PieceModel, ids_col: str = "ids", text_col: str = "text"
) -> DataFrame:
    """Decode each row's token ids into ``text_col``, replacing the column if it exists.

    Null arrays decode to an empty string, control tokens are skipped, and each invalid UTF-8 byte
    becomes U+FFFD. Out-of-vocabulary ids raise an error.
    """
    inner_surfaces = model.surfaces
    leading_surfaces = list(model.surfaces)
    if model.adds_space:
        for piece_id in model.ids.values():
            leading_surfaces[piece_id] = inner_surfaces[piece_id].removeprefix(b" ")
    nested = df.select(nest_columns(df))
    ids_field = df.select(named(ids_col)).columns[0]

    def decode_batches(batches):
        surfaces = pa.array(inner_surfaces), pa.array(leading_surfaces)
        for batch in batches:
            ids = batch["row"].field(ids_field).cast(pa.list_(pa.int32()))
            ids = ids.fill_null([]) if ids.null_count else ids
            for chunk in slices_by_weight(ids.value_lengths().to_numpy(), BATCH_IDS):
                yield batch[chunk].append_column(
                    "text", join_pieces(ids[chunk], *surfaces)
                )

    schema = StructType([nested.schema["row"]]).add("text", StringType())
    return unnest_columns(
        nested.mapInArrow(decode_batches, schema), {text_col: col("text")}
    )


def _iter_protobuf_fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Yield the field number and raw value of each field in a protobuf message."""
    stream = io.BytesIO(message)

    def read_varint() -> int:
        (byte,) = stream.read(1)
        return byte if byte < 128 else byte - 128 + (read_varint() << 7)

    while stream.tell() < len(message):
        number, wire_type = divmod(read_varint(), 8)
        fixed_size = {1: 8, 5: 4}.get(wire_type)
        yield number, (
            stream.read(fixed_size or read_varint()) if wire_type else read_varint()
        )
