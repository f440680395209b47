"""DuckDB SQL equivalents of the queries in :mod:`wordgrove.queries.vocabulary`."""

from wordgrove.queries.inputs_sql import (
    CLEAN_RATINGS_CTE,
    LATEST_TERMS_CTE,
    VALID_TEST_ROWS_CTE,
    words,
)


def ranked_terms(
    table: str, key: str, text: str, min_df: int, condition: str = "true"
) -> str:
    """Build SQL for a table's vocabulary, ranked by term frequency. ``key`` must be unique."""
    return f"""
SELECT (row_number() OVER (ORDER BY tf DESC, term) - 1)::INT AS term_index, term, tf, df
FROM (
    SELECT term, count(*) AS tf, count(DISTINCT {key}) AS df
    FROM (SELECT {key}, unnest({words(text)}) AS term FROM {table})
    WHERE {condition} GROUP BY term)
WHERE df >= {min_df} ORDER BY term_index LIMIT 10000"""


def _formatted_counts_sql(table: str, vocabulary: str) -> str:
    return f"""
printed AS (
    SELECT book_title, string_agg(term_index || ':' || n, ' ' ORDER BY term_index) AS features
    FROM (
        SELECT book_title, term_index, count(*) AS n
        FROM (
            SELECT book_title, unnest({words("book_title")}) AS term
            FROM (SELECT DISTINCT book_title FROM {table}))
        JOIN {vocabulary} USING (term) GROUP BY ALL)
    GROUP BY book_title)"""


def _join_with_spaces(array_expr: str) -> str:
    return f"IF(len({array_expr}) = 0, '', array_to_string({array_expr}, ' '))"


def _impurities(positive: str, total: str) -> tuple[str, str]:
    p = f"coalesce(({positive}) / nullif({total}, 0), 0)"
    entropy = f"-{p} * log2({p}) - (1 - {p}) * log2(1 - {p})"
    return (
        f"(2 * {p} * (1 - {p}))",
        f"(CASE WHEN {p} IN (0, 1) THEN 0 ELSE {entropy} END)",
    )


_STOP_LIST = "(SELECT coalesce(list(lower(word)), []) AS stop_list FROM stop_words)"
_REFIT = ranked_terms("clean", "row_id", "book_title", 100)

RATINGS_VOCABULARY = f"WITH {CLEAN_RATINGS_CTE} {_REFIT}"

TOKENIZE_TITLES = f"""
SELECT row_id, {_join_with_spaces("tokens")} AS words, len(tokens)::INT AS n_tokens
FROM (SELECT row_id, {words("book_title")} AS tokens FROM book_ratings)"""

REMOVE_STOP_WORDS = f"""
SELECT row_id, {_join_with_spaces("kept")} AS filtered, (len(tokens) - len(kept))::INT AS n_removed
FROM (
    SELECT row_id, {words("book_title")} AS tokens,
        list_filter(tokens, lambda w: NOT list_contains(stop_list, w)) AS kept
    FROM book_ratings, {_STOP_LIST})"""

TERM_STATISTICS = f"""
WITH {CLEAN_RATINGS_CTE}
SELECT term, count(*) AS tf, count(DISTINCT row_id) AS df,
    count(DISTINCT row_id) FILTER (should_read = 1) AS df_positive,
    df >= 100 AS meets_count, df * 1000 >= (SELECT count(*) FROM clean) AS meets_share
FROM (SELECT row_id, should_read, unnest({words("book_title")}) AS term FROM clean)
GROUP BY term"""

VOCABULARY_WITHOUT_STOP_WORDS = f"WITH {CLEAN_RATINGS_CTE}" + ranked_terms(
    "clean",
    "row_id",
    "book_title",
    100,
    "term NOT IN (SELECT lower(word) FROM stop_words)",
)

DOCUMENT_VOCABULARY = ranked_terms("documents", "doc_id", "text", 5)

VOCABULARY_REFIT_CHANGES = f"""
WITH {CLEAN_RATINGS_CTE}, {LATEST_TERMS_CTE}, refit AS ({_REFIT})
SELECT term, o.term_index AS old_index, n.term_index AS new_index,
    CASE WHEN old_index IS NULL THEN 'added' WHEN new_index IS NULL THEN 'removed'
        WHEN old_index = new_index THEN 'same' ELSE 'moved' END AS change
FROM newest_terms o FULL JOIN refit n USING (term)"""

VOCABULARY_COVERAGE = f"""
WITH {LATEST_TERMS_CTE}
SELECT request_day, count(*) AS n_requests, sum(len(tokens))::BIGINT AS n_tokens,
    sum(len(tokens) - n_known)::BIGINT AS n_unknown,
    count(*) FILTER (n_known = 0) AS n_zero_vectors,
    sum(n_known) / nullif(n_tokens, 0) AS known_share
FROM (
    SELECT make_timestamp(epoch_us(requested_at))::DATE AS request_day,
        {words("book_title")} AS tokens,
        len(list_filter(tokens, lambda w: list_contains(known, w))) AS n_known
    FROM (SELECT DISTINCT * FROM title_requests WHERE book_title IS NOT NULL),
        (SELECT list(term) AS known FROM newest_terms))
GROUP BY request_day"""

COUNT_VECTORS = f"""
WITH {LATEST_TERMS_CTE}
SELECT row_id, term_index, count(*)::INT AS term_count
FROM (SELECT row_id, unnest({words("book_title")}) AS term FROM book_ratings)
JOIN newest_terms USING (term)
GROUP BY ALL"""

FEATURE_MODEL_ROUND_TRIP = f"""
WITH {CLEAN_RATINGS_CTE}, refit AS ({_REFIT}), {_formatted_counts_sql("test_rows", "refit")}
SELECT book_title, {_join_with_spaces("tokens")} AS words, {_join_with_spaces("kept")} AS filtered,
    coalesce(features, '') AS features, (SELECT count(*) FROM refit)::INT AS n_features
FROM (
    SELECT DISTINCT book_title, {words("book_title")} AS tokens,
        list_filter(tokens, lambda w: NOT list_contains(stop_list, w)) AS kept
    FROM test_rows, {_STOP_LIST} WHERE book_title IS NOT NULL)
LEFT JOIN printed USING (book_title)"""

PREVIEW_TEST_FEATURES = f"""
WITH {VALID_TEST_ROWS_CTE}, {LATEST_TERMS_CTE},
first_rows AS (
    SELECT *, {words("book_title")} AS tokens,
        row_number() OVER (ORDER BY test_id, row_no NULLS LAST, book_title, should_read) AS place
    FROM usable QUALIFY place <= 20),
{_formatted_counts_sql("first_rows", "newest_terms")}
SELECT place::INT AS place, test_id, row_no, book_title, should_read,
    {_join_with_spaces("tokens")} AS words, coalesce(features, '') AS features
FROM first_rows LEFT JOIN printed USING (book_title)"""

_ALL = _impurities("positive", "n")
_WITH = _impurities("n_positive", "n_rows")
_WITHOUT = _impurities("positive - n_positive", "n - n_rows")

TERM_SPLIT_IMPURITY = f"""
WITH {CLEAN_RATINGS_CTE}, refit AS ({_REFIT})
SELECT term, n_rows, n_positive,
    {_ALL[0]} AS gini_before,
    (n_rows * {_WITH[0]} + (n - n_rows) * {_WITHOUT[0]}) / n AS gini_after,
    {_ALL[1]} AS entropy_before,
    (n_rows * {_WITH[1]} + (n - n_rows) * {_WITHOUT[1]}) / n AS entropy_after
FROM (
    SELECT term, count(*) AS n_rows, count(*) FILTER (should_read = 1) AS n_positive
    FROM (SELECT should_read, unnest(list_distinct({words("book_title")})) AS term FROM clean)
    JOIN refit USING (term) GROUP BY term),
    (SELECT count(*) AS n, count(*) FILTER (should_read = 1) AS positive FROM clean)"""
