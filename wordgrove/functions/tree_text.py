"""Serialize a decision tree as nested JSON or as indented If/Else rules.

Both functions take the tree as an array of nodes in pre-order. In that order each node maps to one
text fragment that depends only on its neighbours, so no recursion is needed.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    coalesce,
    concat,
    concat_ws,
    format_string,
    get,
    lit,
    repeat,
    transform,
    when,
)

ROOT_INDENT = 4


def tree_to_json(nodes: Column) -> Column:
    """Serialize a tree as a JSON array containing its root node.

    The JSON objects use the keys ``name``, ``type``, ``is_prediction`` and ``children``.
    Each input node must have ``depth``, ``feature_index`` (null for a leaf) and ``number``, the
    formatted split threshold or leaf prediction.
    """

    def format_node(node: Column, index: Column) -> Column:
        depth = node["depth"]
        is_left_child = get(nodes, index - 1)["depth"] < depth
        node_type = (
            when(depth == 0, "root").when(is_left_child, "left").otherwise("right")
        )
        split_json = concat(
            lit('{"name":"feature_'),
            node["feature_index"].cast("string"),
            lit(" <= "),
            node["number"],
            lit('","type":"'),
            node_type,
            when(depth == 0, '",').otherwise('","is_prediction":false,'),
            lit('"children":['),
        )
        # After a leaf, close the JSON of every split deeper than the next node's parent.
        next_depth = get(nodes, index + 1)["depth"]
        leaf_json = concat(
            lit('{"name":'),
            node["number"],
            lit(',"type":"'),
            node_type,
            lit('","is_prediction":true,"children":[]}'),
            repeat(lit("]}"), depth - coalesce(next_depth, lit(0))),
            when(next_depth.isNull(), "").otherwise(","),
        )
        return when(node["feature_index"].isNull(), leaf_json).otherwise(split_json)

    return concat(lit("["), array_join(transform(nodes, format_node), ""), lit("]"))


def format_tree_rules(nodes: Column) -> Column:
    """Format a tree as newline-terminated ``If``, ``Else`` and ``Predict`` lines.

    Each node needs the input fields of :func:`tree_to_json` plus ``parent_no``, its parent's index.
    """

    def format_line(node: Column, *parts: Column) -> Column:
        return concat(repeat(lit(" "), node["depth"] + ROOT_INDENT), *parts, lit("\n"))

    def format_split(node: Column, keyword: str, comparison: str) -> Column:
        template = f"{keyword} (feature %s {comparison} %s)"
        return format_line(
            node, format_string(template, node["feature_index"], node["number"])
        )

    def format_node(node: Column, index: Column) -> Column:
        is_right_child = node["parent_no"] != index - 1
        return concat_ws(
            "",
            when(
                is_right_child, format_split(get(nodes, node["parent_no"]), "Else", ">")
            ),
            when(
                node["feature_index"].isNotNull(), format_split(node, "If", "<=")
            ).otherwise(format_line(node, lit("Predict: "), node["number"])),
        )

    return array_join(transform(nodes, format_node), "")
