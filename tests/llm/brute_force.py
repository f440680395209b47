"""Brute-force reference implementations of the corpus operators."""

import re
from collections import Counter, defaultdict
from fractions import Fraction
from itertools import combinations

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def repeated_spans(texts, window):
    """Return each text's maximal byte spans covered by windows that repeat in the corpus."""
    encoded = [(text or "").encode() for text in texts]
    starts = [range(len(data) - window + 1) for data in encoded]
    views = [memoryview(data) for data in encoded]
    counts = Counter(
        view[i : i + window] for view, offsets in zip(views, starts) for i in offsets
    )
    spans = []
    for view, offsets in zip(views, starts):
        runs = []
        for i in offsets:
            if counts[view[i : i + window]] > 1:
                start = runs.pop()[0] if runs and runs[-1][1] >= i else i
                runs.append((start, i + window))
        spans.append(runs)
    return spans


def remove_spans(data, spans):
    removed = {i for start, end in spans for i in range(start, end)}
    return bytes(byte for i, byte in enumerate(data) if i not in removed)


def shingles(text, width):
    words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    starts = range(max(len(words) - width + 1, 1)) if words else ()
    return {tuple(words[i : i + width]) for i in starts}


def similarity_classes(rows, width, threshold):
    """Find connected components of the Jaccard similarity graph over (id, text) rows.

    Returns (id, shingle count, minimum id in the component, degree) for each row.
    """
    shingle_sets = [shingles(text, width) for _, text in rows]
    min_similarity = Fraction(str(threshold))
    adjacency = defaultdict(set)
    for (i, a), (j, b) in combinations(enumerate(shingle_sets), 2):
        if not a.isdisjoint(b) and len(a & b) >= min_similarity * len(a | b):
            adjacency[i].add(j)
            adjacency[j].add(i)
    result = []
    for i, (doc_id, _) in enumerate(rows):
        ids = [
            rows[j][0] for j in reachable_nodes(i, adjacency) if rows[j][0] is not None
        ]
        result.append(
            (doc_id, len(shingle_sets[i]), min(ids, default=None), len(adjacency[i]))
        )
    return result


def reachable_nodes(start, adjacency):
    visited, stack = {start}, [start]
    while stack:
        unvisited = adjacency[stack.pop()] - visited
        visited |= unvisited
        stack += unvisited
    return visited


def quality_counts(text):
    """Count words, word characters, symbols, duplicate lines and words in repeated 8-grams."""
    text = text or ""
    words = WORD.findall(text)
    lines = [line for line in text.split("\n") if WORD.search(line)]
    ngrams = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    counts = Counter(ngrams)
    repeated = {
        i + k for i, ngram in enumerate(ngrams) if counts[ngram] > 1 for k in range(8)
    }
    n_symbols = sum(character in "#*$%&|<>" for character in text)
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated),
    )


def best_two_fit(lengths, capacity):
    """Run Best-Two-Fit bin packing one piece at a time and return the bins."""
    remaining, bins = sorted(lengths, reverse=True), []
    while remaining:
        current_bin = []
        for length in list(remaining):
            if sum(current_bin) + length <= capacity:
                current_bin.append(length)
                remaining.remove(length)
        available = capacity - sum(current_bin[:-1])
        pairs = [
            (a + b, b, a)
            for a, b in combinations(remaining, 2)
            if current_bin[-1] < a + b <= available
        ]
        if pairs and len(current_bin) > 1:
            _, *pair = max(pairs)
            remaining = sorted(
                (Counter(remaining + current_bin[-1:]) - Counter(pair)).elements(),
                reverse=True,
            )
            current_bin[-1:] = pair
        bins.append(sorted(current_bin))
    return bins


def passes_luhn(digits):
    doubled = (
        sum(divmod(int(d) * (1 + i % 2), 10)) for i, d in enumerate(reversed(digits))
    )
    return sum(doubled) % 10 == 0


def find_validated_pii(text):
    """Return (kind, start, end) for each valid email, IP address, card number and phone number."""

    def extract_digits(value):
        return re.sub("[^0-9]", "", value)

    rules = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        "ip": (
            r"[0-9]+(\.[0-9]+){3}",
            lambda v: all(int(p) <= 255 for p in v.split(".")),
        ),
        "card": (
            r"[0-9]([\x20-]?[0-9])+",
            lambda v: 16 <= len(extract_digits(v)) <= 19
            and passes_luhn(extract_digits(v)),
        ),
        "phone": (
            r"\+[0-9][\x20().0-9-]+[0-9]",
            lambda v: 8 <= len(extract_digits(v)) <= 15,
        ),
    }
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in rules.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]
