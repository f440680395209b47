"""DuckDB reference SQL for :mod:`wordgrove.queries.trees`.

Each node has a ``path`` sort key that encodes its branches from the root as ``1`` (left) and
``3`` (right). Text emitted between a split's children uses the key ``path || '2'``, and text
emitted after them uses ``path || '4'``.
"""

_SAVED_NODES_CTE = """
WITH RECURSIVE described AS (
    SELECT n.*, m.model_kind, m.tree_weights[n.tree_no + 1] AS tree_weight, t.term,
        n.left_child < 0 AS is_leaf, n.thresholds[1] AS threshold
    FROM saved_nodes n
    JOIN saved_models m USING (model_id)
    LEFT JOIN saved_terms t ON t.vocab_id = m.vocab_id AND t.term_index = n.feature_index),
descent AS (
    SELECT model_id, tree_no, node_no, NULL::INT AS parent_no, 'root' AS side, '' AS path,
        []::VARCHAR[] AS conditions
    FROM saved_nodes WHERE node_no = 0
    UNION ALL
    SELECT model_id, tree_no, IF(step = '1', left_child, right_child), node_no, new_side,
        path || step, list_append(conditions, printf('%s %s %.1f', term, comparison, threshold))
    FROM descent JOIN described USING (model_id, tree_no, node_no),
        (VALUES ('1', 'left', '<='), ('3', 'right', '>')) steps(step, new_side, comparison)
    WHERE NOT is_leaf),
nodes AS (
    SELECT *, length(path)::INT AS depth,
        IF(is_leaf, prediction::VARCHAR::DECIMAL(30, 6)::VARCHAR, printf('%.1f', threshold))
            AS number
    FROM described JOIN descent USING (model_id, tree_no, node_no))"""

_DUMP_NODES_CTE = r"""
WITH RECURSIVE dumps AS (
    SELECT DISTINCT dump_id, dump_text,
        TRY_CAST(regexp_extract(dump_text, 'numTrees=(\d+),', 1) AS INT) AS n_trees
    FROM model_dumps WHERE ends_with(dump_text, chr(10))),
lines AS (
    SELECT *, max(TRY_CAST(regexp_extract(line, '^  Tree (\d+)', 1) AS INT))
        OVER (PARTITION BY dump_id ORDER BY line_no) AS tree_no
    FROM (
        SELECT dump_id, unnest(found) AS line, generate_subscripts(found, 1) AS line_no
        FROM (SELECT dump_id, regexp_split_to_array(dump_text, '\r?\n') AS found FROM dumps))),
weights AS (
    SELECT dump_id, tree_no, regexp_extract(line, 'weight (.*)\)', 1)::DOUBLE AS tree_weight
    FROM lines WHERE line LIKE '  Tree %'),
listed AS (
    SELECT dump_id, tree_no, line LIKE '%Predict%' AS is_leaf,
        (row_number() OVER (PARTITION BY dump_id, tree_no ORDER BY line_no) - 1)::INT AS node_no,
        (length(line) - length(ltrim(line)) - 4)::INT AS depth,
        TRY_CAST(regexp_extract(line, 'feature (\d+)', 1) AS INT) AS feature_index,
        regexp_extract(line, '([^ )]+)\)?$', 1) AS number
    FROM lines WHERE regexp_matches(line, '^ +(If|Predict)')),
linked AS (
    SELECT c.*, p.node_no AS parent_no,
        CASE WHEN c.depth = 0 THEN 'root' WHEN c.node_no = p.node_no + 1 THEN 'left'
            ELSE 'right' END AS side
    FROM listed c ASOF LEFT JOIN listed p
        ON p.dump_id = c.dump_id AND p.tree_no = c.tree_no AND p.depth = c.depth - 1
        AND c.node_no > p.node_no),
finished AS (
    SELECT dump_id, tree_no FROM listed GROUP BY ALL
    HAVING count(*) FILTER (is_leaf) = count(*) FILTER (NOT is_leaf) + 1),
whole AS (
    SELECT dump_id FROM finished JOIN dumps USING (dump_id)
    GROUP BY dump_id, n_trees HAVING count(*) = n_trees),
nodes AS (
    SELECT *, '' AS path FROM linked SEMI JOIN whole USING (dump_id) WHERE depth = 0
    UNION ALL
    SELECT c.*, p.path || IF(c.side = 'left', '1', '3')
    FROM nodes p JOIN linked c
        ON c.dump_id = p.dump_id AND c.tree_no = p.tree_no AND c.parent_no = p.node_no)"""

_JSON_FRAGMENTS_CTE = """
pieces AS (
    SELECT *, path AS place, '{"name":' || number || ',"type":"' || side
        || '","is_prediction":true,"children":[]}' AS piece
    FROM nodes WHERE is_leaf
    UNION ALL
    SELECT *, unnest([path, path || '2', path || '4']), unnest([
        '{"name":"feature_' || feature_index || ' <= ' || number || '","type":"' || side || '",'
            || IF(side = 'root', '', '"is_prediction":false,') || '"children":[',
        ',',
        ']}'])
    FROM nodes WHERE NOT is_leaf)"""

_DOCUMENT_EXPR = "'[' || string_agg(piece, '' ORDER BY place) || ']' AS document"

TREE_NODES = f"""{_SAVED_NODES_CTE}
SELECT model_id, tree_no, node_no, parent_no, side, depth, is_leaf,
    IF(is_leaf, NULL, feature_index) AS feature_index, term, threshold, prediction,
    IF(is_leaf, NULL, gain) AS gain, tree_weight
FROM nodes"""

TREE_RULES = f"""{_SAVED_NODES_CTE}
SELECT model_id, tree_no, node_no, coalesce(array_to_string(conditions, ' AND '), '') AS rule,
    depth AS n_conditions, prediction, raw_count
FROM nodes WHERE is_leaf"""

TREE_JSON = f"""{_SAVED_NODES_CTE}, {_JSON_FRAGMENTS_CTE}
SELECT model_id, tree_no, {_DOCUMENT_EXPR} FROM pieces GROUP BY model_id, tree_no"""

TREE_SUMMARY = f"""{_SAVED_NODES_CTE}
SELECT model_id, tree_no, model_kind, tree_weight, max(depth) AS depth, count(*) AS n_nodes,
    count(*) FILTER (is_leaf) AS n_leaves, count(DISTINCT term) AS n_terms,
    max(term) FILTER (side = 'root') AS root_term
FROM nodes GROUP BY model_id, tree_no, model_kind, tree_weight"""

PRINT_MODEL_RULES = f"""{_SAVED_NODES_CTE},
lines AS (
    SELECT *, path AS place, 'Predict: ' || number AS line FROM nodes WHERE is_leaf
    UNION ALL
    SELECT *, unnest([path, path || '2']), unnest([
        printf('If (feature %d <= %s)', feature_index, number),
        printf('Else (feature %d > %s)', feature_index, number)])
    FROM nodes WHERE NOT is_leaf)
SELECT model_id, tree_no,
    '  Tree ' || tree_no || ' (weight ' || tree_weight::VARCHAR::DECIMAL(30, 6) || '):' || chr(10)
        || string_agg(repeat(' ', 4 + depth) || line || chr(10), '' ORDER BY place) AS tree_text
FROM lines GROUP BY model_id, tree_no, tree_weight"""

TERM_IMPORTANCE = f"""{_SAVED_NODES_CTE},
splits AS (
    SELECT *, gain * raw_count / IF(
        model_kind = 'rf', sum(gain * raw_count) OVER (PARTITION BY model_id, tree_no), 1) AS worth
    FROM described WHERE NOT is_leaf)
SELECT model_id, term, count(*) AS n_splits, count(DISTINCT tree_no) AS n_trees,
    sum(worth) / sum(sum(worth)) OVER (PARTITION BY model_id) AS importance
FROM splits GROUP BY model_id, term"""

PUBLISH_TREE_DOCUMENTS = f"""{_DUMP_NODES_CTE}, {_JSON_FRAGMENTS_CTE}
SELECT dump_id, tree_no, count(DISTINCT node_no) AS n_nodes, {_DOCUMENT_EXPR}
FROM pieces GROUP BY dump_id, tree_no"""

PARSE_DUMP_NODES = f"""{_DUMP_NODES_CTE}
SELECT dump_id, tree_no, node_no, parent_no, side, depth, feature_index,
    IF(is_leaf, NULL, number::DOUBLE) AS threshold, IF(is_leaf, number::DOUBLE, NULL) AS prediction,
    tree_weight
FROM nodes JOIN weights USING (dump_id, tree_no)"""
