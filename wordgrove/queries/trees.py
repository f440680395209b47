"""Queries that inspect saved tree ensembles and model text dumps."""

from pyspark.sql import DataFrame, SparkSession

from wordgrove.operators import trees
from wordgrove.plans import publishing
from wordgrove.sources.model_store import load_catalog
from wordgrove.sources.scratch import scratch_path
from wordgrove.sources.tables import read_table


def tree_nodes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each saved node with its parent, side, depth and split term."""
    return trees.node_table(load_catalog(spark, sf_dir))


def tree_rules(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return a human-readable decision rule over terms for each saved leaf."""
    return trees.leaf_rules(load_catalog(spark, sf_dir))


def tree_json(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Serialize each saved tree as a nested JSON document."""
    return trees.tree_documents(read_table(spark, sf_dir, "saved_nodes"))


def tree_summary(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Summarize the weight, depth and size of each saved tree."""
    return trees.tree_index(load_catalog(spark, sf_dir))


def print_model_rules(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Format each saved tree as indented If/Else text, rounding numbers to six decimal places."""
    models = read_table(spark, sf_dir, "saved_models")
    nodes = read_table(spark, sf_dir, "saved_nodes")
    formatted_trees = trees.printed_trees(models, nodes, trees.PRINTED_DECIMALS)
    return formatted_trees.select("model_id", "tree_no", "tree_text")


def term_importance(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the feature importance of the terms used by each saved model."""
    return trees.term_importance(load_catalog(spark, sf_dir))


def publish_tree_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Publish and return a JSON document for each tree in the model dumps."""
    dumps = read_table(spark, sf_dir, "model_dumps")
    published = publishing.publish_documents(
        dumps, scratch_path(spark, "tree-documents")
    )
    return published["documents"].select("dump_id", "tree_no", "n_nodes", "document")


def parse_dump_nodes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Parse the model dumps into split and leaf nodes with their parent, side and depth."""
    dumps = read_table(spark, sf_dir, "model_dumps")
    return publishing.publish_nodes(dumps, scratch_path(spark, "dump-nodes"))["nodes"]
