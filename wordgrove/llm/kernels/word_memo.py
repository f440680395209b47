"""Encode texts word by word, caching the token ids of each distinct word."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from struct import pack

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from wordgrove.llm.kernels.batches import lengths_to_offsets

# Together these limits cap the cache at about 100 MB for typical words.
MAX_WORDS = 600_000
MAX_WORD_LENGTH = 40


class WordCache:
    """Bounded cache of the token ids that ``encode`` returns for each word."""

    def __init__(self, encode: Callable[[list[str]], Iterable[list[int]]]) -> None:
        self._encode = encode
        self._known: dict[str, bytes] = {}

    def ids_of(self, texts: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
        """Encode texts given as word lists, returning per-text offsets and flattened token ids."""
        words = texts.flatten().dictionary_encode()
        unique_words = words.dictionary.to_numpy(zero_copy_only=False).tolist()
        packed = pa.array(self._look_up(unique_words), pa.large_binary()).take(
            words.indices
        )
        word_offsets = lengths_to_offsets(pc.binary_length(packed).to_numpy()) // 4
        ids = np.frombuffer(packed.buffers()[2], "<i4", word_offsets[-1])
        return word_offsets[lengths_to_offsets(texts.value_lengths().to_numpy())], ids

    def _look_up(self, words: list[str]) -> list[bytes]:
        encoded = list(map(self._known.get, words))
        cache_misses = [i for i, ids in enumerate(encoded) if ids is None]
        for i, ids in zip(cache_misses, self._encode([words[i] for i in cache_misses])):
            encoded[i] = pack(f"<{len(ids)}i", *ids)
            if len(words[i]) <= MAX_WORD_LENGTH:
                self._known[words[i]] = encoded[i]
        if len(self._known) > MAX_WORDS:
            # Frequent words tend to be cached early, so evict the newest entries.
            for _ in range(len(self._known) - MAX_WORDS * 7 // 8):
                self._known.popitem()
        return encoded
