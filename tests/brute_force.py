"""Brute-force reference implementations of the library's computations over in-memory rows."""

import hashlib
import math
import re
from collections import Counter

NUMERIC = re.compile(r" *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *")


def word_counts(text: str) -> Counter:
    return Counter(re.findall("[a-z0-9_]+", text.lower()))


def clean_ratings(rows) -> list[tuple[int, str, int]]:
    """Return (id, title, label) for each valid rating."""
    return [
        (row[0], row[2], int(float(row[5])))
        for row in rows
        if None not in row
        and all(map(NUMERIC.fullmatch, row[4:]))
        and float(row[5]) in (0, 1)
    ]


def key_hash(key) -> int:
    return int(hashlib.md5(f"100:{key}".encode()).hexdigest()[:8], 16)


def is_held_out(key) -> bool:
    return key_hash(key) % 10_000 < 3_000


def frequent_terms(texts, min_df: int = 100) -> list[str]:
    doc_freqs = Counter(term for text in texts for term in word_counts(text))
    return sorted(term for term, n in doc_freqs.items() if n >= min_df)


def mean(values) -> float:
    values = list(values)
    return sum(values) / len(values)


def gini_tree(rows: list[tuple[Counter, int]], terms, path: str = "") -> list[tuple]:
    """Fit a Gini tree on term presence (max depth 5), prune redundant splits and return nodes."""

    def weighted_gini(subset):
        return (
            2
            * mean(y for _, y in subset)
            * mean(1 - y for _, y in subset)
            * len(subset)
            / len(rows)
        )

    def split_on(term):
        return [r for r in rows if term not in r[0]], [r for r in rows if term in r[0]]

    n_positive = sum(label for _, label in rows)
    node_stats = (len(rows), n_positive, int(2 * n_positive > len(rows)))
    gains = {
        t: weighted_gini(rows) - sum(map(weighted_gini, split_on(t)))
        for t in terms
        if all(split_on(t))
    }
    best_gain = max(gains.values(), default=0)
    if len(path) < 5 and best_gain > 1e-12:
        term = min(t for t, gain in gains.items() if gain >= best_gain - 1e-12)
        left, right = split_on(term)
        descendants = gini_tree(left, terms, path + "L") + gini_tree(
            right, terms, path + "R"
        )
        if len({node[-1] for node in descendants if node[1] is None}) == 2:
            return [(path, term, *node_stats), *descendants]
    return [(path, None, *node_stats)]


def boosting_targets(labels, margins, tree_no: int) -> list[float]:
    signs = [2 * label - 1 for label in labels]
    if tree_no == 0:
        return signs
    return [4 * y / (1 + math.exp(2 * y * margin)) for y, margin in zip(signs, margins)]


def boosted_stumps(rows: list[tuple[Counter, int]], terms) -> list[tuple]:
    """Fit ten boosted stumps, each as (tree_no, weight, term, absent value, present value)."""
    margins, stumps = [0.0] * len(rows), []
    for tree_no, weight in enumerate([1.0] + [0.1] * 9):
        targets = boosting_targets([label for _, label in rows], margins, tree_no)
        splits = {
            term: [
                [t for t, r in zip(targets, rows) if (term in r[0]) == present]
                for present in (0, 1)
            ]
            for term in terms
        }
        scores = {
            t: sum(sum(s) ** 2 / len(s) for s in split)
            for t, split in splits.items()
            if all(split)
        }
        term = min(
            t
            for t, score in scores.items()
            if score >= max(scores.values()) * (1 - 1e-9)
        )
        leaf_values = [mean(side) for side in splits[term]]
        margins = [
            m + weight * leaf_values[term in r[0]] for m, r in zip(margins, rows)
        ]
        stumps.append((tree_no, weight, term, *leaf_values))
    return stumps


def parse_rules(text: str):
    """Parse a tree dump into nested (feature, threshold, left, right) tuples with float leaves."""
    lines = iter(text.splitlines())

    def parse_node(depth):
        indent, line = " " * (4 + depth), next(lines)
        if line.startswith(f"{indent}Predict: "):
            return float(line.split()[-1])
        feature, threshold = re.fullmatch(
            indent + r"If \(feature (\d+) <= (.+)\)", line
        ).groups()
        left = parse_node(depth + 1)
        assert next(lines) == f"{indent}Else (feature {feature} > {threshold})"
        return int(feature), float(threshold), left, parse_node(depth + 1)

    root = parse_node(0)
    assert not list(lines)
    return root


def depth_of(tree) -> int:
    return 0 if isinstance(tree, float) else 1 + max(map(depth_of, tree[2:]))


def find_leaf(tree, term_counts: Counter, terms) -> tuple[str, float]:
    """Traverse a parsed tree using a text's term counts and return the leaf's path and value."""
    path = ""
    while not isinstance(tree, float):
        goes_right = term_counts[terms[tree[0]]] > tree[1]
        path = path + "LR"[goes_right]
        tree = tree[2 + goes_right]
    return path, tree


def roc_area(scores_and_labels: list[tuple[float, int]]) -> float:
    """Return ROC AUC: the probability that a positive outscores a negative, ties counting half."""
    negative, positive = (
        Counter(s for s, label in scores_and_labels if label == y) for y in (0, 1)
    )
    concordant_pairs, negatives_below = 0.0, 0
    for score in sorted(negative | positive):
        concordant_pairs += positive[score] * (negatives_below + negative[score] / 2)
        negatives_below += negative[score]
    return concordant_pairs / (negative.total() * positive.total())
