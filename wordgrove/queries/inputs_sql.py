"""DuckDB SQL fragments shared by the reference queries.

Each fragment expresses its logic as directly as possible, using a different approach from the
Spark implementation.
"""

_NUMERIC_PATTERN = r" *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *"


def number(text: str) -> str:
    """Return SQL that parses text as a DOUBLE, or null if it is not numeric."""
    return f"(CASE WHEN regexp_full_match({text}, '{_NUMERIC_PATTERN}') THEN trim({text})::DOUBLE END)"


def parse_bigint(text: str) -> str:
    """Return SQL that parses text as a BIGINT, or null if it is not a 64-bit integer."""
    is_integer = f"regexp_full_match({text}, ' *[+-]?[0-9]+ *')"
    return f"(CASE WHEN {is_integer} THEN TRY_CAST(trim({text}) AS BIGINT) END)"


def words(text: str) -> str:
    """Return SQL that splits text into lowercase tokens.

    The capital dotted I (U+0130) is replaced first because DuckDB's ``lower`` drops its dot,
    whereas Unicode lowercasing keeps it.
    """
    return f"regexp_extract_all(lower(replace({text}, chr(304), 'i ')), '[a-z0-9_]+')"


def is_held_out(key: str) -> str:
    """Return a SQL predicate that checks whether a key is in the seeded 30% holdout sample."""
    return f"(('0x' || substr(md5('100:' || {key}), 1, 8))::BIGINT % 10000 < 3000)"


def answer(prediction: str) -> str:
    """Return SQL that maps a prediction to its class name."""
    return f"(CASE {prediction} WHEN 1 THEN 'Should Read' WHEN 0 THEN 'Shouldn''t Read' END)"


def model_id_as_of(model_kind: str, timestamp: str) -> str:
    """Return a subquery for the ID of the latest model of the given kind as of a timestamp."""
    return f"""(
    SELECT m.model_id FROM saved_models m
    WHERE m.model_kind = {model_kind} AND m.saved_at <= {timestamp}
    ORDER BY m.saved_at DESC, m.model_id DESC LIMIT 1)"""


def scores(source: str, name: str = "scores", vocab_id: str = "m.vocab_id") -> str:
    """Return CTEs that score the ``(model_id, book_title)`` pairs in ``source`` by tree traversal.

    Defines ``<name>_visits``, one row per visited node, and ``<name>``, one row per pair.
    """
    return f"""
{name}_nodes AS (
    SELECT n.*, m.model_kind, t.term,
        CASE m.model_kind
            WHEN 'rf' THEN impurity_stats[2] / (impurity_stats[1] + impurity_stats[2])
            ELSE m.tree_weights[n.tree_no + 1] * n.prediction
        END AS vote
    FROM saved_nodes n
    JOIN saved_models m USING (model_id)
    LEFT JOIN saved_terms t ON t.vocab_id = {vocab_id} AND t.term_index = n.feature_index),
{name}_walk AS (
    SELECT model_id, book_title, {words("book_title")} AS words, tree_no, node_no, 0 AS depth,
        NULL::VARCHAR AS turned_on
    FROM (SELECT DISTINCT model_id, book_title FROM {source} WHERE book_title IS NOT NULL)
    JOIN saved_nodes USING (model_id)
    WHERE node_no = 0
    UNION ALL
    SELECT model_id, book_title, words, tree_no, IF(goes_right, right_child, left_child),
        depth + 1, IF(goes_right, term, NULL)
    FROM (
        SELECT *, len(list_filter(words, lambda w: w = term)) > thresholds[1] AS goes_right
        FROM {name}_walk JOIN {name}_nodes USING (model_id, tree_no, node_no)
        WHERE left_child >= 0)),
{name}_visits AS (
    SELECT w.*, n.model_kind, n.vote, n.left_child < 0 AS is_leaf
    FROM {name}_walk w JOIN {name}_nodes n USING (model_id, tree_no, node_no)),
{name} AS (
    SELECT model_id, book_title, sum(vote ORDER BY tree_no) AS raw,
        IF(model_kind = 'rf', raw / count(*), 1 / (1 + exp(-2 * raw))) AS probability,
        (probability > 0.5)::INT AS prediction
    FROM {name}_visits WHERE is_leaf GROUP BY model_id, model_kind, book_title)"""


CLEAN_RATINGS_CTE = f"""
clean AS (
    SELECT row_id, reader_id, book_title, book_author, {number("book_rating")} AS book_rating,
        {number("should_read")}::INT AS should_read
    FROM book_ratings r
    WHERE reader_id IS NOT NULL AND book_title IS NOT NULL AND book_author IS NOT NULL
        AND {number("r.book_rating")} IS NOT NULL AND {number("r.should_read")} IN (0, 1))"""

VALID_TEST_ROWS_CTE = f"""
usable AS (
    SELECT test_id, row_no, book_title, book_rating, {number("should_read")}::INT AS should_read
    FROM test_rows r
    WHERE book_title IS NOT NULL AND book_rating IS NOT NULL
        AND {number("r.should_read")} IN (0, 1))"""

CURRENT_MODELS_CTE = """
current_models AS (
    SELECT model_id, model_kind FROM saved_models
    QUALIFY row_number() OVER (
        PARTITION BY model_kind ORDER BY saved_at DESC, model_id DESC) = 1)"""

LATEST_TERMS_CTE = """
newest_terms AS (
    SELECT term_index, term FROM saved_terms
    WHERE vocab_id = (SELECT max(vocab_id) FROM saved_terms))"""

# Confusion matrix counts over ``should_read`` and ``prediction``, and the derived metrics.
OUTCOME_COUNT_EXPRS = """
    count(*) FILTER (should_read IN (0, 1) AND prediction IN (0, 1)) AS n,
    count(*) FILTER (should_read = 0 AND prediction = 0) AS tn,
    count(*) FILTER (should_read = 0 AND prediction = 1) AS fp,
    count(*) FILTER (should_read = 1 AND prediction = 0) AS fn,
    count(*) FILTER (should_read = 1 AND prediction = 1) AS tp"""

METRIC_EXPRS = """
    (tp + tn) / nullif(n, 0) AS accuracy,
    coalesce(tp / nullif(tp + fp, 0), 0) AS "precision",
    coalesce(tp / nullif(tp + fn, 0), 0) AS recall,
    coalesce(2 * tp / nullif(2 * tp + fp + fn, 0), 0) AS f1"""

# Parse the uploaded CSV files by splitting at the comma or line ending that terminates each field.
RECORDS_CTE = rf"""
pieces AS (
    SELECT file_id, unnest(found) AS piece, generate_subscripts(found, 1) AS piece_no
    FROM (
        SELECT file_id, regexp_extract_all(
            csv_text || chr(13) || chr(10), '("([^"]|"")*"|[^,\n]*?)(,|\r?\n)') AS found
        FROM rating_files)),
lines AS (
    SELECT file_id, line_no, list(raw ORDER BY piece_no) AS raws
    FROM (
        SELECT file_id, piece_no, regexp_replace(piece, '(,|\r?\n)$', '') AS raw,
            count(*) FILTER (ends_with(piece, chr(10))) OVER (
                PARTITION BY file_id ORDER BY piece_no
                ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS line_no
        FROM pieces)
    GROUP BY ALL HAVING raws <> ['']),
parsed AS (
    SELECT file_id, row_number() OVER (PARTITION BY file_id ORDER BY line_no) = 1 AS is_header,
        list_transform(raws, lambda f: IF(f LIKE '"%', replace(f[2:-2], '""', '"'), f)) AS fields
    FROM lines),
headers AS (
    SELECT file_id, fields AS header,
        list_has_all(fields, ['Book-Title', 'Should-Read']) AS is_labelled
    FROM parsed WHERE is_header),
records AS (
    SELECT file_id, fields, len(fields) = len(header) AS well_formed,
        fields[list_position(header, '')] AS index_text,
        nullif(fields[list_position(header, 'Book-Title')], '') AS book_title,
        fields[list_position(header, 'Book-Rating')] AS rating_text,
        fields[list_position(header, 'Should-Read')] AS label_text,
        {number("label_text")} AS should_read,
        coalesce(is_labelled AND well_formed AND should_read IN (0, 1)
            AND list_filter(fields, lambda f, i: f = '' AND header[i] <> '') = [], false) AS kept
    FROM parsed JOIN headers USING (file_id) WHERE NOT is_header)"""
