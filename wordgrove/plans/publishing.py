"""Jobs that publish saved models and model text dumps as documents and tables."""

from __future__ import annotations

from pyspark.sql import DataFrame

from wordgrove.operators import trees
from wordgrove.operators.catalog import ModelCatalog
from wordgrove.operators.dumps import (
    find_malformed_dumps,
    dumps_to_documents,
    dump_nodes,
)
from wordgrove.sources.releases import new_release, publish_tables, write_tables


def publish_catalog(catalog: ModelCatalog, output: str) -> dict[str, DataFrame]:
    """Save the catalog's tree nodes, rules, documents and index, and term importance per model."""
    tables = {
        "nodes": trees.node_table(catalog),
        "rules": trees.leaf_rules(catalog),
        "documents": trees.tree_documents(catalog.nodes),
        "index": trees.tree_index(catalog),
        "importance": trees.term_importance(catalog),
    }
    return publish_tables(output, tables)


def publish_documents(dumps: DataFrame, output: str) -> dict[str, DataFrame]:
    """Save a JSON document per tree, a tree ``index``, and malformed dump ids as ``damaged``.

    A rerun replaces all three atomically, so the index never lists a tree without a document.
    """
    with new_release(dumps.sparkSession, output) as folder:
        tables = write_tables(
            folder,
            {
                "documents": dumps_to_documents(dumps),
                "damaged": find_malformed_dumps(dumps),
            },
        )
        return tables | write_tables(
            folder, {"index": tables["documents"].drop("document")}
        )


def publish_nodes(dumps: DataFrame, output: str) -> dict[str, DataFrame]:
    """Save the ``nodes`` of all well-formed dumps, and malformed dump ids as ``damaged``."""
    return publish_tables(
        output, {"nodes": dump_nodes(dumps), "damaged": find_malformed_dumps(dumps)}
    )
