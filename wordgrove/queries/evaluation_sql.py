"""DuckDB SQL equivalents of the queries in :mod:`wordgrove.queries.evaluation`."""

from wordgrove.queries.inputs_sql import (
    CLEAN_RATINGS_CTE,
    CURRENT_MODELS_CTE,
    OUTCOME_COUNT_EXPRS,
    METRIC_EXPRS,
    RECORDS_CTE,
    VALID_TEST_ROWS_CTE,
    is_held_out,
    number,
    scores,
)

# One scored row per valid test row and current model.
SCORED_TEST_ROWS = f"""
WITH RECURSIVE {VALID_TEST_ROWS_CTE}, {CURRENT_MODELS_CTE}, {scores("usable, current_models")},
scored AS (
    SELECT * FROM usable JOIN scores USING (book_title) JOIN current_models USING (model_id))"""

_TEST_FILES = "(SELECT DISTINCT test_id FROM test_rows)"

EVALUATE_FOREST = f"""{SCORED_TEST_ROWS}
SELECT test_id, {OUTCOME_COUNT_EXPRS}, {METRIC_EXPRS}
FROM {_TEST_FILES} LEFT JOIN (SELECT * FROM scored WHERE model_kind = 'rf') USING (test_id)
GROUP BY test_id"""

EVALUATE_BOOSTED = f"""{SCORED_TEST_ROWS}
SELECT test_id, {OUTCOME_COUNT_EXPRS}, {METRIC_EXPRS}
FROM {_TEST_FILES}
LEFT JOIN (
    SELECT * FROM scored WHERE model_kind = 'gbt' AND {number("book_rating")} IS NOT NULL
) USING (test_id)
GROUP BY test_id"""

EVALUATE_RATING_FILES = f"""
WITH RECURSIVE {RECORDS_CTE}, {CURRENT_MODELS_CTE}, {scores("records, current_models")}
SELECT * EXCLUDE (tn, fp, fn, tp) FROM (
    SELECT file_id, model_kind, IF(is_labelled, 'ok', 'missing_column') AS status,
        {OUTCOME_COUNT_EXPRS}, {METRIC_EXPRS}
    FROM (SELECT file_id, model_id, model_kind FROM rating_files, current_models)
    LEFT JOIN headers USING (file_id)
    LEFT JOIN (SELECT * FROM records WHERE kept) USING (file_id)
    LEFT JOIN scores USING (model_id, book_title)
    GROUP BY file_id, model_kind, is_labelled)"""

SAMPLED_EVALUATION = f"""
WITH RECURSIVE {CLEAN_RATINGS_CTE}, {CURRENT_MODELS_CTE},
drawn AS (SELECT * FROM clean WHERE {is_held_out("row_id")}),
{scores("drawn, current_models")}
SELECT model_kind, (SELECT count(*) FROM clean) AS n_rows, n AS n_sampled, tn, fp, fn, tp,
    accuracy, "precision", recall
FROM (
    SELECT model_kind, {OUTCOME_COUNT_EXPRS}, {METRIC_EXPRS}
    FROM current_models LEFT JOIN (drawn JOIN scores USING (book_title)) USING (model_id)
    GROUP BY model_kind)"""

RANK_SAVED_MODELS = f"""
WITH RECURSIVE {VALID_TEST_ROWS_CTE}, {scores("usable, saved_models")}
SELECT *, row_number() OVER (ORDER BY f1 DESC, model_id)::INT AS place
FROM (
    SELECT model_id, model_kind, {OUTCOME_COUNT_EXPRS}, {METRIC_EXPRS}
    FROM saved_models LEFT JOIN (usable JOIN scores USING (book_title)) USING (model_id)
    GROUP BY model_id, model_kind)"""

COMPARE_FOREST_AND_BOOSTED = f"""{SCORED_TEST_ROWS},
by_title AS (
    SELECT book_title, max(prediction) FILTER (model_kind = 'rf') AS forest,
        max(prediction) FILTER (model_kind = 'gbt') AS boosted
    FROM scored GROUP BY book_title)
SELECT test_id, count(should_read) AS n,
    count(*) FILTER (forest = should_read AND boosted = should_read) AS both_right,
    count(*) FILTER (forest = should_read AND boosted <> should_read) AS only_forest,
    count(*) FILTER (forest <> should_read AND boosted = should_read) AS only_boosted,
    count(*) FILTER (forest <> should_read AND boosted <> should_read) AS both_wrong,
    CASE sign(only_forest - only_boosted) WHEN 1 THEN 'rf' WHEN -1 THEN 'gbt' ELSE 'tie' END
        AS winner,
    avg((forest = boosted)::INT) AS agreement
FROM {_TEST_FILES} LEFT JOIN (usable JOIN by_title USING (book_title)) USING (test_id)
GROUP BY test_id"""

THRESHOLD_SWEEP = f"""{SCORED_TEST_ROWS}
SELECT model_kind, threshold_percent, {OUTCOME_COUNT_EXPRS}, {METRIC_EXPRS}
FROM (
    SELECT model_kind, threshold_percent, should_read,
        (probability > threshold_percent / 100)::INT AS prediction
    FROM (SELECT model_kind, unnest(range(5, 100, 5))::INT AS threshold_percent FROM current_models)
    LEFT JOIN scored USING (model_kind))
GROUP BY model_kind, threshold_percent"""

MOST_MISCLASSIFIED_TITLES = f"""{SCORED_TEST_ROWS}
SELECT model_kind,
    row_number() OVER (PARTITION BY model_kind ORDER BY n_wrong DESC, book_title)::INT AS place,
    book_title, prediction, n_rows, n_wrong
FROM (
    SELECT model_kind, book_title, prediction, count(*) AS n_rows,
        count(*) FILTER (prediction <> should_read) AS n_wrong
    FROM scored GROUP BY ALL)
WHERE n_wrong > 0 QUALIFY place <= 100"""

LEAF_TRAFFIC = f"""{SCORED_TEST_ROWS}
SELECT model_id, tree_no, node_no, count(should_read) AS n_rows,
    count(*) FILTER (should_read = 1) AS n_positive, avg(should_read) AS positive_share
FROM saved_nodes
JOIN current_models USING (model_id)
LEFT JOIN (usable JOIN scores_visits USING (book_title)) USING (model_id, tree_no, node_no)
WHERE left_child < 0
GROUP BY model_id, tree_no, node_no"""

STALE_MODEL_CHECK = f"""
WITH RECURSIVE {VALID_TEST_ROWS_CTE}, {scores("usable, saved_models", "own")},
{scores("usable, saved_models", "newest", "(SELECT max(vocab_id) FROM saved_terms)")},
splits AS (
    SELECT model_id, count(*) FILTER (o.left_child >= 0) AS n_splits,
        count(*) FILTER (o.term IS DISTINCT FROM n.term) AS n_stale_splits
    FROM own_nodes o JOIN newest_nodes n USING (model_id, tree_no, node_no) GROUP BY model_id),
flips AS (
    SELECT model_id, count(*) AS n_flipped
    FROM usable JOIN own USING (book_title) JOIN newest USING (model_id, book_title)
    WHERE own.prediction <> newest.prediction GROUP BY model_id)
SELECT splits.*, (SELECT count(*) FROM usable) AS n_rows, coalesce(n_flipped, 0) AS n_flipped
FROM splits LEFT JOIN flips USING (model_id)"""


def _staged_scores_sql(kind: str) -> str:
    return f"""
sizes AS (
    SELECT model_id, generate_subscripts(tree_weights, 1)::INT AS n_trees
    FROM saved_models JOIN current_models USING (model_id, model_kind) WHERE model_kind = '{kind}'),
staged AS (
    SELECT n_trees, should_read, raw
    FROM sizes
    LEFT JOIN (
        SELECT n_trees, book_title, sum(vote ORDER BY tree_no) AS raw
        FROM sizes JOIN scores_visits USING (model_id)
        WHERE is_leaf AND tree_no < n_trees GROUP BY ALL) USING (n_trees)
    LEFT JOIN usable USING (book_title))"""


FOREST_SIZE_CURVE = f"""{SCORED_TEST_ROWS}, {_staged_scores_sql("rf")}
SELECT n_trees, {OUTCOME_COUNT_EXPRS}, (tp + tn) / nullif(n, 0) AS accuracy
FROM (SELECT *, (raw / n_trees - 0.5 > 1e-12)::INT AS prediction FROM staged)
GROUP BY n_trees"""

FOREST_DEPTH_CURVE = f"""{SCORED_TEST_ROWS},
levels AS (
    SELECT model_id, tree_no, node_no, 0 AS max_depth
    FROM saved_nodes JOIN current_models USING (model_id) WHERE model_kind = 'rf' AND node_no = 0
    UNION ALL
    SELECT model_id, tree_no, unnest([left_child, right_child]), max_depth + 1
    FROM levels JOIN saved_nodes USING (model_id, tree_no, node_no) WHERE left_child >= 0),
depths AS (SELECT DISTINCT model_id, max_depth FROM levels),
cut AS (
    SELECT max_depth, book_title, (sum(vote ORDER BY tree_no) / count(*) > 0.5)::INT AS prediction
    FROM depths JOIN scores_visits USING (model_id)
    WHERE depth = max_depth OR (is_leaf AND depth < max_depth) GROUP BY ALL)
SELECT max_depth, {OUTCOME_COUNT_EXPRS}, (tp + tn) / nullif(n, 0) AS accuracy
FROM depths LEFT JOIN (usable JOIN cut USING (book_title)) USING (max_depth)
GROUP BY max_depth"""

BOOSTED_LOSS_CURVE = f"""{SCORED_TEST_ROWS}, {_staged_scores_sql("gbt")},
curve AS (
    SELECT n_trees, count(should_read) AS n,
        count(*) FILTER ((raw > 0)::INT = should_read) AS n_correct,
        avg(ln(1 + exp(-2 * (2 * should_read - 1) * raw))) AS log_loss
    FROM staged GROUP BY n_trees)
SELECT *, n_trees IS NOT DISTINCT FROM (
    SELECT min(n_trees) FROM curve WHERE log_loss <= (SELECT min(log_loss) FROM curve) + 1e-9
) AS is_best
FROM curve"""
