"""Score document toxicity by matching clauses against a pattern grammar.

The grammar (``grammar``) is fixed. Labelled documents are used to learn additional insult stems
and to calibrate the score against match evidence and text length. Scoring requires no shuffle.
"""

from __future__ import annotations

from dataclasses import dataclass, field, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_min,
    arrow_udf,
    broadcast,
    col,
    count_if,
    desc,
    exp,
    explode,
    get,
    least,
    left,
    length,
    lit,
    log1p,
    lower,
    regexp_extract_all,
    row_number,
    sequence,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from wordgrove.functions.names import named
from wordgrove.llm.expressions import bind, nest_columns, unnest_columns, text_or_empty
from wordgrove.llm.grammar import SEED_WORDS, Symbol, abuse_grammar
from wordgrove.llm.kernels.batches import slices_by_weight
from wordgrove.llm.kernels.clauses import ClauseScorer
from wordgrove.llm.spreading import bounded_sample
from wordgrove.llm.workspace import Workspace

CLAUSE_DELIMITERS = ".!?;\n"
TOKEN_PATTERN = rf"[a-z\p{{L}}\p{{M}}]++(?:'\p{{L}}++)?+|[{CLAUSE_DELIMITERS}]"
TOKEN_BATCH_SIZE = 2**19

STEM_LENGTHS = (3, 16)
MAX_CANDIDATE_WORDS = 50_000
MAX_STEMS = 2_000
# Pseudocount added to each stem's non-toxic document count to penalize rare stems.
PRECISION_SMOOTHING = 3
MIN_PRECISION = 0.5
VOTES_PER_DOCUMENT = 3
# Strength of the L2 regularization towards the default model's coefficients.
PRIOR_STRENGTH = 0.2


@dataclass(frozen=True)
class ToxicityModel:
    """Learned insult stem weights and the logistic coefficients that map evidence to a score.

    The score's log-odds are linear in 1, ``log(1 + evidence)`` and ``log(1 + words)``. The default
    model uses only the grammar's seed words.
    """

    stems: dict[str, float] = field(default_factory=dict)
    coefficients: tuple[float, ...] = (-3.0, 6.0, -0.7)


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_per_class: int = 6_000,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "toxic",
) -> ToxicityModel:
    """Fit a model on a hash-based sample of at most ``max_per_class`` documents per class.

    Labels are ignored if they are not 0 or 1, have a null id or match no document. An id with both
    labels is treated as toxic. Near-duplicates and texts sharing an id are deduplicated. Returns
    the default model if either class is missing.
    """
    texts = docs.select(
        named(id_col).alias("id"), text_or_empty(text_col).alias("text")
    )
    label = named(label_col).try_cast("double")
    labels = labels.filter(label.isin(0, 1)).groupBy(named(id_col).alias("id"))
    with Workspace() as workspace:
        valid_labels = labels.agg(F.max(label == 1).alias("toxic")).join(
            texts, "id", "left_semi"
        )
        valid_labels = workspace.table(valid_labels, "labels")
        class_counts = dict(valid_labels.groupBy("toxic").count().collect())
        if len(class_counts) < 2:
            return ToxicityModel()
        # Weight examples by their class's inverse sampling rate, relative to the toxic class.
        class_weights = {
            is_toxic: max(n / max_per_class, 1) for is_toxic, n in class_counts.items()
        }
        non_toxic_weight = class_weights[False] / class_weights[True]
        toxic, non_toxic = (
            bounded_sample(valid_labels.filter(class_filter), "id", max_per_class)
            for class_filter in ("toxic", "NOT toxic")
        )
        sample = texts.join(broadcast(toxic.union(non_toxic)), "id")
        sample = sample.groupBy("id", "toxic").agg(F.min("text").alias("text"))
        examples = workspace.table(_drop_near_duplicates(sample), "examples")
        model = ToxicityModel(_learn_stems(examples, non_toxic_weight, workspace))
        matched = examples.select(
            "toxic", _match_stems(col("text"), model).alias("match")
        )
        rows = matched.select(
            col("toxic").cast("double"), *_build_features(col("match"))
        ).collect()
    return replace(
        model, coefficients=_calibrate(np.array(sorted(rows)), non_toxic_weight)
    )


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, text_col: str = "text"
) -> DataFrame:
    """Add or replace ``score`` (0 to 1) and ``n_matches`` (the number of matched clauses).

    The score depends only on the text. Null or empty text has no matches and gets a low score.
    Rows are scored independently, including duplicates. Empty input returns an empty DataFrame.
    """
    matched = docs.select(
        nest_columns(docs), _match_stems(text_or_empty(text_col), model).alias("match")
    )
    match = col("match")
    log_odds = sum(
        weight * x for weight, x in zip(model.coefficients, _build_features(match))
    )
    log_odds = when(match.n_matches > 0, log_odds).otherwise(least(log_odds, lit(-3.0)))
    return unnest_columns(
        matched, {"score": 1 / (1 + exp(-log_odds)), "n_matches": match.n_matches}
    )


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float, text_col: str = "text"
) -> DataFrame:
    """Return the rows that score below ``threshold``, with their columns unchanged."""
    scored = score_toxicity(
        docs.select(nest_columns(docs), named(text_col).alias("text")), model
    )
    return unnest_columns(scored.filter(col("score") < threshold))


def _tokenize(text: Column) -> Column:
    return regexp_extract_all(
        F.replace(lower(text), lit("’"), lit("'")), lit(TOKEN_PATTERN), 0
    )


def _match_stems(text: Column, model: ToxicityModel) -> Column:
    seeds = {Symbol.STOP: CLAUSE_DELIMITERS} | {
        symbol: words.split() for symbol, words in SEED_WORDS.items()
    }
    scorer = ClauseScorer(
        arcs=[
            [(arc.state, arc.weight) for arc in arcs] for arcs in abuse_grammar().arcs
        ],
        words={
            word: (symbol.value, 1.0)
            for symbol, words in seeds.items()
            for word in words
        },
        stems={
            stem: (Symbol.INSULT.value, weight) for stem, weight in model.stems.items()
        },
        stop=Symbol.STOP.value,
        triggers=(Symbol.INSULT.value, Symbol.VIOLENCE.value),
    )

    @arrow_udf("n_words long, n_matches long, evidence double")
    def match_clauses(tokens: pa.Array) -> pa.Array:
        chunks = slices_by_weight(tokens.value_lengths().to_numpy(), TOKEN_BATCH_SIZE)
        return pa.concat_arrays([scorer.score(tokens[chunk]) for chunk in chunks])

    return match_clauses(_tokenize(text))


def _build_features(match: Column) -> list[Column]:
    return [lit(1.0), log1p(match.evidence), log1p(match.n_words)]


def _drop_near_duplicates(sample: DataFrame) -> DataFrame:
    """Keep one text per class and trigram MinHash, so duplicates don't make rare words look toxic."""

    def compute_minhash(words: Column) -> Column:
        def hash_trigram(word: Column, i: Column) -> Column:
            return xxhash64(word, get(words, i + 1), get(words, i + 2))

        return array_min(transform(words, hash_trigram))

    signature = bind(split("text", " "), compute_minhash).alias("doc")
    return sample.groupBy("toxic", signature).agg(F.min("text").alias("text"))


def _learn_stems(
    examples: DataFrame, non_toxic_weight: float, workspace: Workspace
) -> dict[str, float]:
    """Return the stems most predictive of toxicity, each weighted by its precision.

    Each toxic document votes for its highest-precision stems, so insults outrank words that merely
    co-occur with them.
    """
    words = explode(array_distinct(_tokenize(col("text")))).alias("word")
    doc_words = examples.select("doc", "toxic", words).filter(
        length("word") >= STEM_LENGTHS[0]
    )
    counts = doc_words.groupBy("word").agg(
        count_if("toxic").alias("toxic"), count_if(~col("toxic")).alias("harmless")
    )
    word = col("word")
    lengths = sequence(lit(STEM_LENGTHS[0]), least(length(word), lit(STEM_LENGTHS[1])))
    word_stems = workspace.table(counts, "word-counts").withColumn(
        "stem", explode(transform(lengths, lambda n: left(word, n)))
    )
    precision = F.sum("toxic") / (
        F.sum("toxic") + non_toxic_weight * F.sum("harmless") + PRECISION_SMOOTHING
    )
    stems = word_stems.groupBy("stem").agg(precision.alias("precision"))
    stems = stems.filter(col("precision") >= MIN_PRECISION).orderBy(
        desc("precision"), "stem"
    )
    # Break precision ties in favour of a word's longest stem to minimize false positives.
    best_stems = (
        word_stems.filter("toxic > 0")
        .join(broadcast(stems.limit(MAX_CANDIDATE_WORDS)), "stem")
        .groupBy("word")
        .agg(F.max(struct("precision", "stem")).alias("best"))
        .orderBy(desc("best"), "word")
        .limit(MAX_CANDIDATE_WORDS)
    )
    rank = row_number().over(
        Window.partitionBy("doc").orderBy(desc("precision"), "stem")
    )
    selected_stems = (
        doc_words.filter("toxic")
        .join(broadcast(best_stems), "word")
        .select("doc", "best.*")
        .distinct()
        .withColumn("rank", rank)
        .filter(col("rank") <= VOTES_PER_DOCUMENT)
        .groupBy("stem", "precision")
        .count()
        .orderBy(desc("count"), "stem")
        .limit(MAX_STEMS)
    )
    return {row.stem: row.precision for row in selected_stems.collect()}


def _calibrate(examples: np.ndarray, non_toxic_weight: float) -> tuple[float, ...]:
    """Fit a logistic regression to ``(label, *features)`` rows using damped Newton steps."""
    labels, features = examples[:, 0], examples[:, 1:]
    weights = np.where(labels == 1, 1.0, non_toxic_weight)
    prior = np.array(ToxicityModel.coefficients)
    coefficients = prior.copy()
    ridge = PRIOR_STRENGTH * np.eye(len(prior))
    for _ in range(200):
        probs = (1 + np.tanh(features @ coefficients / 2)) / 2
        gradient = features.T @ (weights * (probs - labels)) + ridge @ (
            coefficients - prior
        )
        hessian = (features.T * weights * probs * (1 - probs)) @ features + ridge
        step = np.linalg.solve(hessian, gradient)
        coefficients -= step / max(1.0, np.abs(features @ step).max())
    return tuple(coefficients.tolist())
