"""Run a weighted transducer over the clauses of tokenized texts."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from wordgrove.llm.kernels.batches import lengths_to_offsets

# Cap each clause's score to limit the effect of repetition within the clause.
MAX_CLAUSE_SCORE = 12.0


@dataclass(frozen=True)
class ClauseScorer:
    """Scores clauses with a weighted transducer.

    ``arcs[state][symbol]`` holds the next state and a weight; symbol 0 is for unlisted words.
    ``words`` maps exact words to a symbol and weight, and ``stems`` does the same by prefix match.
    The ``stop`` symbol ends a clause, and only clauses containing one of ``triggers`` can match.
    """

    arcs: list[list[tuple[int, float]]]
    words: dict[str, tuple[int, float]]
    stems: dict[str, tuple[int, float]]
    stop: int
    triggers: tuple[int, ...]

    def score(self, texts: pa.ListArray) -> pa.StructArray:
        """Return each text's ``n_words``, ``n_matches`` (clauses) and ``evidence`` (score sum)."""
        offsets = lengths_to_offsets(texts.value_lengths().to_numpy())
        symbols, weights = self._classify(texts.flatten())
        stops = np.flatnonzero(symbols == self.stop)
        starts = np.union1d(offsets, stops + 1)
        trigger_positions = np.flatnonzero(np.isin(symbols, self.triggers))
        clause_indices = np.unique(
            np.searchsorted(starts, trigger_positions, "right") - 1
        )
        spans = map(slice, starts[clause_indices], starts[clause_indices + 1])
        scores = np.array([self._walk(symbols[span], weights[span]) for span in spans])
        row_indices = np.searchsorted(offsets, starts[clause_indices], "right") - 1
        columns = {
            "n_words": np.diff(offsets - np.searchsorted(stops, offsets)),
            "n_matches": np.bincount(row_indices[scores > 0], minlength=len(texts)),
            "evidence": np.bincount(row_indices, scores, len(texts)).astype(float),
        }
        return pa.StructArray.from_arrays(list(columns.values()), list(columns))

    def _walk(self, symbols: np.ndarray, weights: np.ndarray) -> float:
        state, total = 0, 0.0
        for symbol, word_weight in zip(symbols.tolist(), weights.tolist()):
            state, arc_weight = self.arcs[state][symbol]
            total += arc_weight * word_weight
        return min(total, MAX_CLAUSE_SCORE)

    def _classify(self, tokens: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        encoded = tokens.dictionary_encode()
        vocab = encoded.dictionary
        in_lexicon = pc.is_in(vocab, pa.array(self.words, vocab.type))
        if self.stems:
            has_stem = pc.match_substring_regex(vocab, f"^({'|'.join(self.stems)})")
            in_lexicon = pc.or_(in_lexicon, has_stem)
        symbols = np.zeros(len(vocab), np.int8)
        weights = np.ones(len(vocab))
        for index, word in zip(
            np.flatnonzero(in_lexicon), vocab.filter(in_lexicon).to_pylist()
        ):
            stem_matches = (
                self.stems.get(word[: end + 1], (0, 1.0)) for end in range(len(word))
            )
            symbols[index], weights[index] = self.words.get(word) or max(stem_matches)
        return symbols[encoded.indices], weights[encoded.indices]
