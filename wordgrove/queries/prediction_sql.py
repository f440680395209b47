"""DuckDB reference SQL for :mod:`wordgrove.queries.prediction`."""

from wordgrove.queries.inputs_sql import (
    CURRENT_MODELS_CTE,
    answer,
    model_id_as_of,
    scores,
)

# CTEs for all requests, including duplicate deliveries, and their scores from the current models.
SCORED_REQUESTS = f"""
WITH RECURSIVE {CURRENT_MODELS_CTE},
asked AS (SELECT * FROM title_requests JOIN current_models USING (model_kind)),
{scores("asked")}"""

_PREDICTIONS_SQL = f"""{SCORED_REQUESTS}
SELECT DISTINCT request_id, probability, prediction, {answer("prediction")} AS answer
FROM asked LEFT JOIN scores USING (model_id, book_title)"""

PREDICT_FOREST = f"{_PREDICTIONS_SQL} WHERE model_kind = 'rf'"

PREDICT_BOOSTED = f"{_PREDICTIONS_SQL} WHERE model_kind = 'gbt'"

PREDICT_WITH_MODEL_IN_FORCE = f"""
WITH RECURSIVE asked AS (
    SELECT DISTINCT *, {model_id_as_of("r.model_kind", "r.requested_at")} AS model_id
    FROM title_requests r),
{scores("asked")}
SELECT request_id, model_id, probability, {answer("prediction")} AS answer
FROM asked LEFT JOIN scores USING (model_id, book_title)"""

SCORE_RATINGS = f"""
WITH RECURSIVE {CURRENT_MODELS_CTE}, {scores("book_ratings, current_models")},
by_kind AS (SELECT * FROM scores JOIN current_models USING (model_id))
SELECT row_id, f.raw AS forest_raw, f.probability AS forest_probability,
    f.prediction AS forest_prediction, b.raw AS boosted_raw,
    b.probability AS boosted_probability, b.prediction AS boosted_prediction
FROM book_ratings r
LEFT JOIN by_kind f ON f.book_title = r.book_title AND f.model_kind = 'rf'
LEFT JOIN by_kind b ON b.book_title = r.book_title AND b.model_kind = 'gbt'"""

EXPLAIN_PREDICTIONS = f"""{SCORED_REQUESTS}
SELECT request_id, turned_on AS term,
    any_value(len(list_filter(words, lambda w: w = turned_on)))::INT AS term_count,
    count(DISTINCT tree_no)::INT AS n_trees
FROM asked JOIN scores_visits USING (model_id, book_title)
WHERE turned_on IS NOT NULL
GROUP BY request_id, turned_on"""

UPSERT_TITLE_ANSWERS = f"""
WITH RECURSIVE titles AS (
    SELECT model_kind, book_title, count(DISTINCT request_id) AS n_requests,
        min(requested_at) AS first_at, max(requested_at) AS last_at
    FROM title_requests WHERE book_title IS NOT NULL GROUP BY ALL),
asked AS (SELECT *, {model_id_as_of("t.model_kind", "t.last_at")} AS model_id FROM titles t),
{scores("asked")}
SELECT asked.*, {answer("prediction")} AS answer
FROM asked LEFT JOIN scores USING (model_id, book_title)"""
