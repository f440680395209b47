"""Row-by-row reference implementations of the reporting queries in pure Python."""

import math
import re
from collections import Counter, defaultdict
from itertools import pairwise
from types import SimpleNamespace

import pyarrow.parquet as pq

from tests import brute_force
from tests.brute_force import NUMERIC, mean, word_counts


def parse_label(text):
    return (
        int(float(text))
        if text and NUMERIC.fullmatch(text) and float(text) in (0, 1)
        else None
    )


def metrics(pairs):
    """Return n, tn, fp, fn, tp, accuracy, precision, recall and F1 for (label, prediction) pairs."""
    counts = Counter(pairs)
    tn, fp, fn, tp = (
        counts[label, predicted] for label in (0, 1) for predicted in (0, 1)
    )
    n = tn + fp + fn + tp
    rates = (tp, tp + fp), (tp, tp + fn), (2 * tp, 2 * tp + fp + fn)
    return (
        n,
        tn,
        fp,
        fn,
        tp,
        share(tn + tp, n),
        *(share(*rate) or 0.0 for rate in rates),
    )


def share(numerator, denominator):
    return numerator / denominator if denominator else None


class Model:
    """A saved tree ensemble whose feature indices are resolved against the given vocabulary."""

    def __init__(self, metadata, nodes, terms):
        self.id = metadata.model_id
        self.kind = metadata.model_kind
        self.weights = metadata.tree_weights
        self.nodes = {(n.tree_no, n.node_no): n for n in nodes if n.model_id == self.id}
        self.terms = terms

    def paths(self, title):
        counts = word_counts(title)
        for tree_no in range(len(self.weights)):
            path = [self.nodes[tree_no, 0]]
            while (node := path[-1]).left_child >= 0:
                go_right = (
                    counts[self.terms.get(node.feature_index)] > node.thresholds[0]
                )
                path.append(
                    self.nodes[
                        tree_no, node.right_child if go_right else node.left_child
                    ]
                )
            yield path

    def all_paths(self, tree_no, node_no=0):
        node = self.nodes[tree_no, node_no]
        children = (node.left_child, node.right_child) if node.left_child >= 0 else ()
        child_paths = [
            path for child in children for path in self.all_paths(tree_no, child)
        ]
        return [[node, *path] for path in child_paths] or [[node]]

    def margin(self, title, n_trees=None):
        leaf_values = [path[-1].prediction for path in self.paths(title)][:n_trees]
        return sum(weight * value for weight, value in zip(self.weights, leaf_values))

    def probability(self, title, n_trees=None, depth=30):
        if self.kind == "gbt":
            return 1 / (1 + math.exp(-2 * self.margin(title)))
        stats = [path[: depth + 1][-1].impurity_stats for path in self.paths(title)][
            :n_trees
        ]
        return mean(positive / (negative + positive) for negative, positive in stats)

    def predict(self, title):
        return int(self.probability(title) > 0.5)


class RowByRow:
    """Reference implementations: each public method yields the expected rows of one query."""

    def __init__(self, folder):
        def read_table(name):
            rows = pq.read_table(f"{folder}/{name}.parquet").to_pylist()
            return [SimpleNamespace(**row) for row in rows]

        vocabularies = defaultdict(dict)
        nodes = read_table("saved_nodes")
        for row in read_table("saved_terms"):
            vocabularies[row.vocab_id][row.term_index] = row.term
        latest_vocab = vocabularies[max(vocabularies)]
        saved_models = sorted(
            read_table("saved_models"),
            key=lambda model: (model.saved_at, model.model_id),
        )
        self._index = {term: index for index, term in latest_vocab.items()}
        self._models = [
            Model(model, nodes, vocabularies[model.vocab_id]) for model in saved_models
        ]
        self._misread = [Model(model, nodes, latest_vocab) for model in saved_models]
        self._current = {model.kind: model for model in self._models}
        self._test_rows = read_table("test_rows")
        self._pairs = read_table("label_pairs")
        self._usable = [
            (row.test_id, row.row_no, row.book_title, parse_label(row.should_read))
            for row in self._test_rows
            if None
            not in (row.book_title, row.book_rating, parse_label(row.should_read))
        ]
        self._tests = [row[2:] for row in self._usable]
        self._ratings = [[*vars(row).values()] for row in read_table("book_ratings")]
        self._clean = brute_force.clean_ratings(self._ratings)
        valid_requests = (
            row for row in read_table("title_requests") if row.book_title is not None
        )
        self._requests = {row.request_id: row for row in valid_requests}.values()

    def _outcomes(self, predict):
        return metrics((label, predict(title)) for title, label in self._tests)

    def _refit(self):
        frequent_terms = [
            (-tf, term)
            for term, tf, doc_freq, *_ in self.term_statistics()
            if doc_freq >= 100
        ]
        return [term for _, term in sorted(frequent_terms)]

    def threshold_sweep(self):
        for kind, model in self._current.items():
            scored = [(label, model.probability(title)) for title, label in self._tests]
            for percent in range(5, 100, 5):
                yield kind, percent, *metrics((y, p > percent / 100) for y, p in scored)

    def ranking_quality(self):
        for kind, model in self._current.items():
            scored = [
                (round(model.probability(title), 9), label)
                for title, label in self._tests
            ]
            precisions = [
                mean(y for p, y in scored if p >= threshold)
                for threshold, label in scored
                if label
            ]
            class_counts = len(precisions), len(scored) - len(precisions)
            roc_auc = brute_force.roc_area(scored) if all(class_counts) else None
            yield kind, *class_counts, roc_auc, share(sum(precisions), len(precisions))

    def most_misclassified_titles(self):
        row_counts = Counter(title for title, _ in self._tests)
        for kind, model in self._current.items():
            error_counts = Counter(
                title for title, label in self._tests if model.predict(title) != label
            )
            top_titles = sorted(
                error_counts, key=lambda title: (-error_counts[title], title.encode())
            )[:100]
            for rank, title in enumerate(top_titles, 1):
                yield kind, rank, title, model.predict(title), row_counts[
                    title
                ], error_counts[title]

    def leaf_traffic(self):
        for model in self._current.values():
            labels_by_leaf = {
                key: [] for key, node in model.nodes.items() if node.left_child < 0
            }
            for title, label in self._tests:
                for *_, leaf in model.paths(title):
                    labels_by_leaf[leaf.tree_no, leaf.node_no].append(label)
            for key, labels in labels_by_leaf.items():
                yield model.id, *key, len(labels), sum(labels), share(
                    sum(labels), len(labels)
                )

    def stale_model_check(self):
        for model, latest_vocab_model in zip(self._models, self._misread):
            split_features = [
                node.feature_index
                for node in model.nodes.values()
                if node.left_child >= 0
            ]
            n_stale = sum(
                model.terms[index] != latest_vocab_model.terms.get(index)
                for index in split_features
            )
            n_flipped = sum(
                model.predict(t) != latest_vocab_model.predict(t)
                for t, _ in self._tests
            )
            yield model.id, len(split_features), n_stale, len(self._tests), n_flipped

    def rank_saved_models(self):
        rows = [
            (model.id, model.kind, *self._outcomes(model.predict))
            for model in self._models
        ]
        for rank, row in enumerate(sorted(rows, key=lambda row: (-row[-1], row[0])), 1):
            yield *row, rank

    def compare_forest_and_boosted(self):
        for test_id in {row.test_id for row in self._test_rows}:
            outcomes = Counter(
                tuple(
                    self._current[kind].predict(title) == label
                    for kind in ("rf", "gbt")
                )
                for row_test_id, _, title, label in self._usable
                if row_test_id == test_id
            )
            both = outcomes[1, 1]
            rf_only = outcomes[1, 0]
            gbt_only = outcomes[0, 1]
            neither = outcomes[0, 0]
            winner = (
                "tie" if rf_only == gbt_only else "rf" if rf_only > gbt_only else "gbt"
            )
            n = outcomes.total()
            yield test_id, n, both, rf_only, gbt_only, neither, winner, share(
                both + neither, n
            )

    def sampled_evaluation(self):
        held_out = [row for row in self._clean if brute_force.is_held_out(row[0])]
        for kind, model in self._current.items():
            yield kind, len(self._clean), *metrics(
                (y, model.predict(t)) for _, t, y in held_out
            )[:-1]

    def forest_size_curve(self):
        forest = self._current["rf"]
        for n in range(1, len(forest.weights) + 1):
            yield n, *self._outcomes(
                lambda title: forest.probability(title, n) > 0.5 + 1e-12
            )[:6]

    def forest_depth_curve(self):
        forest = self._current["rf"]
        paths = [
            path
            for tree_no in range(len(forest.weights))
            for path in forest.all_paths(tree_no)
        ]
        for depth in range(max(map(len, paths))):
            yield depth, *self._outcomes(
                lambda t: forest.probability(t, depth=depth) > 0.5
            )[:6]

    def boosted_loss_curve(self):
        model, rows = self._current["gbt"], []
        for n in range(1, len(model.weights) + 1):
            margins = [(model.margin(title, n), label) for title, label in self._tests]
            loss = sum(
                math.log1p(math.exp(-2 * (2 * y - 1) * margin)) for margin, y in margins
            )
            n_correct = sum((margin > 0) == y for margin, y in margins)
            rows.append((n, len(margins), n_correct, share(loss, len(margins))))
        min_loss_rows = [
            r
            for r in rows
            if self._tests and r[-1] <= min(row[-1] for row in rows) + 1e-9
        ]
        return ((*row, row in min_loss_rows[:1]) for row in rows)

    def explain_predictions(self):
        for request in self._requests:
            model, tree_counts = self._current[request.model_kind], Counter()
            for path in model.paths(request.book_title):
                right_splits = (
                    parent
                    for parent, child in pairwise(path)
                    if child.node_no == parent.right_child
                )
                tree_counts.update(
                    {model.terms[node.feature_index] for node in right_splits}
                )
            for term, n_trees in tree_counts.items():
                yield request.request_id, term, word_counts(request.book_title)[
                    term
                ], n_trees

    def tree_rules(self):
        for model in self._models:
            for path in (
                p
                for tree_no in range(len(model.weights))
                for p in model.all_paths(tree_no)
            ):
                conditions = [
                    f"{model.terms[parent.feature_index]} "
                    f"{'>' if child.node_no == parent.right_child else '<='} {parent.thresholds[0]:.1f}"
                    for parent, child in pairwise(path)
                ]
                leaf, rule = path[-1], " AND ".join(conditions)
                key = model.id, leaf.tree_no, leaf.node_no
                yield *key, rule, len(conditions), leaf.prediction, leaf.raw_count

    def tree_summary(self):
        for model in self._models:
            for tree_no, weight in enumerate(model.weights):
                paths = model.all_paths(tree_no)
                split_features = {
                    node.feature_index for path in paths for node in path[:-1]
                }
                tree_stats = (
                    max(map(len, paths)) - 1,
                    2 * len(paths) - 1,
                    len(paths),
                    len(split_features),
                )
                root_term = model.terms.get(paths[0][0].feature_index)
                yield model.id, tree_no, model.kind, weight, *tree_stats, root_term

    def vocabulary_coverage(self):
        masks_by_day = defaultdict(list)
        for request in self._requests:
            tokens = word_counts(request.book_title).elements()
            masks_by_day[request.requested_at.date()].append(
                [token in self._index for token in tokens]
            )
        for day, masks in masks_by_day.items():
            n = sum(map(len, masks))
            n_in_vocab = sum(map(sum, masks))
            yield day, len(masks), n, n - n_in_vocab, sum(
                not any(mask) for mask in masks
            ), share(n_in_vocab, n)

    def vocabulary_refit_changes(self):
        refit_index = {term: index for index, term in enumerate(self._refit())}
        for term in refit_index | self._index:
            old = self._index.get(term)
            new = refit_index.get(term)
            index_status = "same" if old == new else "moved"
            yield term, old, new, (
                "added" if old is None else "removed" if new is None else index_status
            )

    def term_split_impurity(self):
        def gini(labels):
            return 2 * mean(labels) * (1 - mean(labels))

        def entropy(labels):
            return -sum(p * math.log2(p) for p in (mean(labels), 1 - mean(labels)) if p)

        for term in self._refit():
            branches = [], []
            for _, title, label in self._clean:
                branches[term in word_counts(title)].append(label)
            all_labels, values = branches[0] + branches[1], []
            for impurity in (gini, entropy):
                values += impurity(all_labels), sum(
                    len(b) * impurity(b) for b in branches if b
                ) / len(all_labels)
            yield term, len(branches[1]), sum(branches[1]), *values

    def term_statistics(self):
        postings_by_term = defaultdict(list)
        for _, title, label in self._clean:
            for term, n in word_counts(title).items():
                postings_by_term[term].append((n, label))
        for term, postings in postings_by_term.items():
            (tf, n_positive), doc_freq = map(sum, zip(*postings)), len(postings)
            yield term, tf, doc_freq, n_positive, doc_freq >= 100, 1000 * doc_freq >= len(
                self._clean
            )

    def count_vectors(self):
        for row_id, _, title, *_ in self._ratings:
            yield from ((row_id, *entry) for entry in self._vector(title or ""))

    def _vector(self, title):
        counts = word_counts(title)
        return sorted(
            (self._index[term], counts[term]) for term in counts.keys() & self._index
        )

    def preview_test_features(self):
        sorted_rows = sorted(self._usable, key=lambda r: (r[0], r[1] is None, *r[1:]))
        for position, row in enumerate(sorted_rows[:20], 1):
            words = " ".join(re.findall("[a-z0-9_]+", row[2].lower()))
            yield position, *row, words, " ".join(
                f"{index}:{n}" for index, n in self._vector(row[2])
            )

    def union_labelled_sets(self):
        yield from (("book_ratings", title, label) for _, title, label in self._clean)
        yield from (("test_rows", *row) for row in self._tests)

    def metrics_table(self):
        for run_id in {pair.run_id for pair in self._pairs}:
            run_pairs = [
                (p.should_read, p.prediction) for p in self._pairs if p.run_id == run_id
            ]
            for named_metric in zip(
                ("accuracy", "precision", "recall", "f1"), metrics(run_pairs)[5:]
            ):
                yield run_id, *named_metric
