"""DuckDB reference SQL for :mod:`wordgrove.queries.preparation`."""

from wordgrove.queries.inputs_sql import (
    CLEAN_RATINGS_CTE,
    RECORDS_CTE,
    VALID_TEST_ROWS_CTE,
    is_held_out,
    number,
    parse_bigint,
)
from wordgrove.queries.vocabulary_sql import ranked_terms

PREPARE_CORPUS = f"""
WITH kept AS (
    SELECT * FROM book_ratings
    WHERE COLUMNS(*) IS NOT NULL AND {number("should_read")} IN (0, 1))
{ranked_terms("kept", "row_id", "book_title", 100)}"""

CLEAN_RATINGS = f"""
WITH {CLEAN_RATINGS_CTE}
SELECT reader_id, book_title, book_author, book_rating, should_read::DOUBLE AS should_read
FROM clean"""

CLEANING_REPORT = f"""
WITH judged AS (
    SELECT row_id, CASE
        WHEN book_title IS NULL THEN 'null_title'
        WHEN should_read IS NULL THEN 'null_label'
        WHEN reader_id IS NULL OR book_author IS NULL OR book_rating IS NULL THEN 'null_other'
        WHEN {number("book_rating")} IS NULL THEN 'bad_rating'
        WHEN {number("should_read")} IS NULL THEN 'bad_label'
        WHEN {number("should_read")} = 0 THEN 'kept_0'
        WHEN {number("should_read")} = 1 THEN 'kept_1'
        ELSE 'other_label' END AS outcome
    FROM book_ratings)
SELECT outcome, count(row_id) AS n_rows,
    n_rows / nullif((SELECT count(*) FROM book_ratings), 0) AS share
FROM unnest(['null_title', 'null_label', 'null_other', 'bad_rating', 'bad_label', 'other_label',
    'kept_0', 'kept_1']) outcomes(outcome)
LEFT JOIN judged USING (outcome)
GROUP BY outcome"""

UNION_LABELLED_SETS = f"""
WITH {CLEAN_RATINGS_CTE}, {VALID_TEST_ROWS_CTE}
SELECT 'book_ratings' AS source, book_title, should_read FROM clean
UNION ALL
SELECT 'test_rows', book_title, should_read FROM usable"""

SAMPLE_RATINGS = f"""
WITH {CLEAN_RATINGS_CTE}
SELECT row_id, book_title, should_read FROM clean WHERE {is_held_out("row_id")}"""

SPLIT_HOLDOUT = f"""
WITH {CLEAN_RATINGS_CTE}
SELECT row_id, IF({is_held_out("row_id")}, 'test', 'train') AS side_by_row,
    IF({is_held_out("book_title")}, 'test', 'train') AS side_by_title
FROM clean"""

EXPORT_RATINGS_CSV = """
SELECT row_id, reader_id, nullif(book_title, '') AS book_title,
    nullif(book_author, '') AS book_author, nullif(book_rating, '') AS book_rating,
    nullif(should_read, '') AS should_read
FROM book_ratings"""

READ_RATING_FILES = f"""
WITH {RECORDS_CTE}
SELECT file_id, {parse_bigint("index_text")} AS row_index, book_title,
    {number("rating_text")} AS book_rating, should_read
FROM records WHERE well_formed"""

INFER_FILE_SCHEMAS = f"""
WITH {RECORDS_CTE},
header_columns AS (
    SELECT file_id, unnest(header) AS name, generate_subscripts(header, 1) AS place FROM headers),
cells AS (
    SELECT c.file_id, name, place, fields[place] = '' AS is_null, nullif(fields[place], '') AS cell,
        regexp_full_match(cell, '[+-]?[0-9]+') AS is_digits
    FROM header_columns c LEFT JOIN records r ON r.file_id = c.file_id AND well_formed)
SELECT file_id, (place - 1)::INT AS column_no,
    IF(name = '', '_c' || (place - 1), name) AS column_name,
    CASE count(cell)
        WHEN 0 THEN 'string'
        WHEN count(TRY_CAST(cell AS INT)) FILTER (is_digits) THEN 'int'
        WHEN count(TRY_CAST(cell AS BIGINT)) FILTER (is_digits) THEN 'bigint'
        WHEN count(*) FILTER ({number("cell")} IS NOT NULL OR cell = 'NaN') THEN 'double'
        WHEN count(*) FILTER (lower(cell) IN ('true', 'false')) THEN 'boolean'
        ELSE 'string' END AS column_type,
    count(*) FILTER (is_null) AS n_null
FROM cells GROUP BY file_id, place, name"""

VALIDATE_TRAIN_REQUESTS = f"""
WITH typed AS (
    SELECT form_id, model_kind,
        {parse_bigint("IF(model_kind = 'rf', num_trees, max_iter)")} AS trees,
        {parse_bigint("max_depth")} AS depth,
        IF(model_kind = 'rf', lower(impurity), NULL) AS measure,
        IF(model_kind = 'gbt', {number("step_size")}, NULL) AS step
    FROM (SELECT DISTINCT * FROM train_requests))
SELECT form_id, model_kind,
    IF(trees BETWEEN 1 AND 2147483647, trees, NULL)::INT AS n_trees,
    IF(depth BETWEEN 0 AND 30, depth, NULL)::INT AS max_depth,
    IF(measure IN ('gini', 'entropy'), measure, NULL) AS impurity,
    IF(step > 0 AND step <= 1, step, NULL) AS step_size,
    CASE WHEN n_trees IS NULL THEN 'n_trees'
        WHEN max_depth IS NULL THEN 'max_depth'
        WHEN model_kind = 'rf' AND impurity IS NULL THEN 'impurity'
        WHEN model_kind = 'gbt' AND step_size IS NULL THEN 'step_size' END AS problem
FROM typed"""
