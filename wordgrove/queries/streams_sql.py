"""DuckDB reference SQL for :mod:`wordgrove.queries.streams`, treating the input as one batch."""

from wordgrove.queries.evaluation_sql import SCORED_TEST_ROWS
from wordgrove.queries.inputs_sql import (
    OUTCOME_COUNT_EXPRS,
    METRIC_EXPRS,
    RECORDS_CTE,
    answer,
)
from wordgrove.queries.prediction_sql import SCORED_REQUESTS
from wordgrove.queries.vocabulary_sql import RATINGS_VOCABULARY

STREAM_PREDICT = f"""{SCORED_REQUESTS}
SELECT request_id, model_kind, model_id, {answer("prediction")} AS answer
FROM asked LEFT JOIN scores USING (model_id, book_title)"""

STREAM_HOURLY_PREDICTIONS = f"""{SCORED_REQUESTS}
SELECT to_timestamp(floor(epoch(requested_at) / 3600) * 3600) AS hour_start, model_kind,
    count(*) AS n_requests, count(*) FILTER (prediction = 1) AS n_positive,
    count(*) FILTER (prediction = 0) AS n_negative,
    count(*) FILTER (book_title IS NULL) AS n_unanswered
FROM (SELECT DISTINCT * FROM asked) LEFT JOIN scores USING (model_id, book_title)
GROUP BY ALL"""

STREAM_EVALUATE = f"""{SCORED_TEST_ROWS}
SELECT test_id, model_kind, {OUTCOME_COUNT_EXPRS}, {METRIC_EXPRS} FROM scored GROUP BY test_id, model_kind"""

STREAM_VOCABULARY = RATINGS_VOCABULARY

STREAM_INGEST_RATING_FILES = f"""
WITH {RECORDS_CTE},
standing AS (
    SELECT file_name, file_id FROM rating_files
    QUALIFY row_number() OVER (PARTITION BY file_name ORDER BY uploaded_at DESC, file_id DESC) = 1)
SELECT file_name, file_id, count(*) FILTER (kept) AS n_kept,
    count(*) FILTER (kept AND should_read = 1) AS n_positive,
    count(*) FILTER (NOT kept) AS n_rejected
FROM standing LEFT JOIN records USING (file_id)
GROUP BY file_name, file_id"""
