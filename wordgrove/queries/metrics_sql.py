"""DuckDB reference SQL for :mod:`wordgrove.queries.metrics`."""

from wordgrove.queries.inputs_sql import OUTCOME_COUNT_EXPRS, METRIC_EXPRS, answer

CONFUSION_MATRIX = """
SELECT run_id, actual AS should_read, predicted AS prediction,
    count(*) FILTER (p.should_read = actual AND p.prediction = predicted) AS n
FROM label_pairs p, (VALUES (0, 0), (0, 1), (1, 0), (1, 1)) cells(actual, predicted)
GROUP BY run_id, actual, predicted"""

BINARY_METRICS = f"SELECT run_id, {OUTCOME_COUNT_EXPRS}, {METRIC_EXPRS} FROM label_pairs GROUP BY run_id"

CLASSIFICATION_REPORT = f"""
WITH classes AS (
    SELECT run_id, {answer("class")} AS line,
        count(*) FILTER (should_read = class AND prediction = class) AS correct,
        count(*) FILTER (should_read = class AND prediction IN (0, 1)) AS support,
        count(*) FILTER (should_read IN (0, 1) AND prediction = class) AS predicted,
        coalesce(correct / nullif(predicted, 0), 0) AS p,
        coalesce(correct / nullif(support, 0), 0) AS r,
        coalesce(2 * p * r / nullif(p + r, 0), 0) AS f
    FROM label_pairs, (VALUES (0), (1)) both_classes(class)
    GROUP BY run_id, class)
SELECT run_id, line, p AS "precision", r AS recall, f AS f1, support FROM classes
UNION ALL
SELECT run_id, 'accuracy', NULL, NULL, sum(correct) / nullif(sum(support), 0), sum(support)::BIGINT
FROM classes GROUP BY run_id
UNION ALL
SELECT run_id, 'macro avg', avg(p), avg(r), avg(f), sum(support)::BIGINT
FROM classes GROUP BY run_id
UNION ALL
SELECT run_id, 'weighted avg', sum(p * support) / greatest(sum(support), 1),
    sum(r * support) / greatest(sum(support), 1), sum(f * support) / greatest(sum(support), 1),
    sum(support)::BIGINT
FROM classes GROUP BY run_id"""

METRICS_TABLE = f"""
SELECT run_id, unnest(['accuracy', 'precision', 'recall', 'f1']) AS metric,
    unnest([accuracy, "precision", recall, f1]) AS value
FROM ({BINARY_METRICS})"""
