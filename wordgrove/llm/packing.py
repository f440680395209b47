"""Tokenize documents and pack them into training sequences using best-two-fit bin packing.

Pieces of equal length are interchangeable, so Spark counts them by length and the heuristic runs
on that histogram, whose size depends only on the capacity. It yields *patterns*: the piece lengths
in a sequence, and the number of sequences with that layout. Spark then ranks the pieces of each
length and joins them to their placements. The result is equivalent to a single best-two-fit run
over the whole corpus.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    broadcast,
    col,
    collect_list,
    expr,
    lit,
    posexplode,
    sequence,
    sort_array,
    struct,
    substring,
    transform,
    xxhash64,
)
from pyspark.sql.types import BinaryType, StructType
from tokenizers import Tokenizer

from wordgrove.errors import InvalidSettingError
from wordgrove.functions.names import named
from wordgrove.llm.expressions import bind, nest_columns, unnest_columns, text_or_empty
from wordgrove.llm.kernels.batches import to_list_array, split_batches
from wordgrove.llm.kernels.word_memo import WordCache
from wordgrove.llm.spreading import salted_row_number
from wordgrove.llm.vocabulary_files import read_vocabulary
from wordgrove.llm.workspace import keep
from wordgrove.sources.small_tables import create_literal_table

BATCH_BYTES = 2 * 2**20
MAX_CAPACITY = 2**17
TOKEN_BYTES = 4


def tokenize(
    docs: DataFrame,
    tokenizer_file: str,
    eos_id: int,
    by_word: bool = False,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return ``doc_id`` and ``ids`` per row: token ids plus ``eos_id`` as little-endian int32.

    ``by_word`` encodes each distinct word once, which is several times faster. It is only valid for
    tokenizers that discard whitespace and never look across it. Null text is treated as empty, and
    other columns are not read.
    """
    spark = docs.sparkSession
    texts = docs.select(
        named(id_col).alias("doc_id"), text_or_empty(text_col).alias("text")
    )
    broadcast_state = spark.sparkContext.broadcast(
        {"file": read_vocabulary(spark, tokenizer_file)}
    )

    def create_cache() -> WordCache:
        tokenizer = Tokenizer.from_buffer(broadcast_state.value["file"])
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return WordCache(
            lambda segments: (
                tokenizer.encode(s, add_special_tokens=False).ids for s in segments
            )
        )

    def encode_batches(batches):
        # Workers retain broadcast values between tasks, so a cache stored there is reused too.
        if "memo" not in broadcast_state.value:
            broadcast_state.value["memo"] = create_cache()
        for batch in split_batches(batches, "text", BATCH_BYTES):
            text = batch["text"]
            rows = np.arange(len(batch) + 1)
            segments = (
                pc.ascii_split_whitespace(text)
                if by_word
                else to_list_array(rows, text)
            )
            offsets, ids = broadcast_state.value["memo"].ids_of(segments)
            ids_with_eos = pa.py_buffer(np.insert(ids, offsets[1:], eos_id))
            byte_offsets = pa.py_buffer(
                ((offsets + rows) * TOKEN_BYTES).astype(np.int32)
            )
            packed = pa.Array.from_buffers(
                pa.binary(), len(batch), [None, byte_offsets, ids_with_eos]
            )
            yield pa.record_batch({"doc_id": batch["doc_id"], "ids": packed})

    schema = StructType([texts.schema["doc_id"]]).add("ids", BinaryType())
    return texts.mapInArrow(encode_batches, schema)


def split_into_pieces(tokenized_df: DataFrame, capacity: int) -> DataFrame:
    """Split documents into pieces with ``doc_id``, ``piece``, ``start``, ``length`` and ``ids``.

    Only documents longer than ``capacity`` tokens are split, and only the last piece of a document
    can be shorter than ``capacity``.
    """
    _check_capacity(capacity)
    piece_bytes = capacity * TOKEN_BYTES

    def split_ids(ids):
        starts = sequence(lit(1), F.length(ids), lit(piece_bytes))
        return transform(starts, lambda start: substring(ids, start, lit(piece_bytes)))

    pieces = tokenized_df.select(
        "doc_id", posexplode(bind(col("ids"), split_ids)).alias("piece", "ids")
    )
    start = col("piece").cast("long") * capacity
    length = (F.length("ids") / TOKEN_BYTES).cast("long")
    return pieces.select(
        "doc_id", "piece", start.alias("start"), length.alias("length"), "ids"
    )


def pack(pieces: DataFrame, capacity: int) -> DataFrame:
    """Add or replace ``sequence_id`` and ``offset``, both starting at 0 with no gaps.

    ``pieces`` must have ``doc_id``, ``piece`` and a ``length`` from 1 to ``capacity``; other
    columns pass through. Every row gets its own slot, including duplicates and rows with null ids.
    Pieces of equal length are assigned in hash order of ``doc_id`` and ``piece``, so sequences are
    not biased towards adjacent documents. Empty input gives an empty result.
    """
    _check_capacity(capacity)
    length = col("length").cast("long").alias("length")
    sort_key = xxhash64("doc_id", "piece")
    staged_df = keep(
        pieces.select(length, sort_key.alias("order"), nest_columns(pieces)), "pieces"
    )
    histogram = dict(staged_df.groupBy("length").count().limit(capacity + 1).collect())
    if not histogram.keys() <= set(range(1, capacity + 1)):
        raise InvalidSettingError(
            f"every piece must have a length from 1 to {capacity}"
        )
    placements = create_literal_table(
        pieces.sparkSession,
        "size long, first_rank long, end_rank long, first_sequence long, copies long, at long",
        list(_iter_placements(best_two_fit(histogram, capacity))),
    )
    join_condition = expr("length = size AND rank >= first_rank AND rank < end_rank")
    joined_df = salted_row_number(staged_df, "length", "order").join(
        broadcast(placements), join_condition
    )
    sequence_id = expr("first_sequence + (rank - first_rank) div copies")
    offset = expr("at + (rank - first_rank) % copies * length")
    return unnest_columns(joined_df, {"sequence_id": sequence_id, "offset": offset})


def assemble_sequences(packed_df: DataFrame) -> DataFrame:
    """Return one row per sequence with its ``ids`` and its pieces' ``doc_ids`` and ``offsets``."""
    parts = sort_array(collect_list(struct("offset", "doc_id", "ids")))
    ids = array_join(col("parts.ids").cast("array<string>"), "").cast("binary")
    sequences = packed_df.groupBy("sequence_id").agg(parts.alias("parts"))
    return sequences.select(
        "sequence_id",
        col("parts.doc_id").alias("doc_ids"),
        col("parts.offset").alias("offsets"),
        ids.alias("ids"),
    )


def best_two_fit(
    histogram: Mapping[int, int], capacity: int
) -> Iterator[tuple[Counter, int]]:
    """Yield packing patterns for a length histogram as (piece counts by length, number of bins).

    Each bin is filled greedily with the largest piece that fits. Its smallest piece is then
    replaced by two unpacked pieces if they waste less space (Friesen and Langston, 1991). A pattern
    repeats until too few pieces of one of its lengths remain, so the number of patterns depends on
    the capacity rather than the counts.
    """
    remaining = np.zeros(capacity + 1, np.int64)
    remaining[list(histogram)] = list(histogram.values())
    while (lengths := np.flatnonzero(remaining)).size:
        greedy_pattern, free_space = Counter(), capacity
        while (
            lengths := lengths[: np.searchsorted(lengths, free_space, "right")]
        ).size:
            length, lengths = int(lengths[-1]), lengths[:-1]
            greedy_pattern[length] = int(min(remaining[length], free_space // length))
            free_space -= greedy_pattern[length] * length
        pair, smallest = Counter(), min(greedy_pattern)
        if free_space and greedy_pattern.total() > 1:
            unpacked = remaining.copy()
            unpacked[list(greedy_pattern)] -= list(greedy_pattern.values())
            pair = _best_fitting_pair(
                unpacked, more_than=smallest, at_most=smallest + free_space
            )
        required = greedy_pattern + pair
        pattern = required - Counter([smallest]) if pair else greedy_pattern
        n_bins = 1 + min(
            int(remaining[size] - required[size]) // n for size, n in pattern.items()
        )
        remaining[list(pattern)] -= [n * n_bins for n in pattern.values()]
        yield pattern, n_bins


def _best_fitting_pair(unpacked: np.ndarray, more_than: int, at_most: int) -> Counter:
    """Return the pair of lengths with the largest sum within the bounds, or an empty Counter.

    Ties are broken in favour of the most balanced pair.
    """
    lengths = np.flatnonzero(unpacked[:at_most])
    smaller = lengths[lengths <= at_most // 2]
    larger = lengths[np.searchsorted(lengths, at_most - smaller, "right") - 1]
    sums = np.where((smaller < larger) | (unpacked[smaller] > 1), smaller + larger, 0)
    if sums.max(initial=0) <= more_than:
        return Counter()
    best_index = np.flatnonzero(sums == sums.max())[-1]
    return Counter([int(smaller[best_index]), int(larger[best_index])])


def _iter_placements(
    patterns: Iterator[tuple[Counter, int]],
) -> Iterator[tuple[int, ...]]:
    """Yield the range of piece ranks and their placement for each length in each pattern."""
    next_rank, first_sequence = Counter(), 0
    for pattern, n_bins in patterns:
        offset = 0
        for length, copies in sorted(pattern.items(), reverse=True):
            yield length, next_rank[length], next_rank[
                length
            ] + copies * n_bins, first_sequence, copies, offset
            next_rank[length] += copies * n_bins
            offset += copies * length
        first_sequence += n_bins


def _check_capacity(capacity: int) -> None:
    if not 1 <= capacity <= MAX_CAPACITY:
        raise InvalidSettingError(f"capacity must be from 1 to {MAX_CAPACITY:,}")
