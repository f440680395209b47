"""Import and export classifiers as standard MLlib models."""

from __future__ import annotations

import json

from pyspark.ml import PipelineModel
from pyspark.ml.classification import (
    GBTClassificationModel,
    RandomForestClassificationModel,
)
from pyspark.sql import SparkSession
from pyspark.sql.functions import col, lit

from wordgrove.errors import MissingModelError
from wordgrove.operators.catalog import ModelCatalog, explode_trees
from wordgrove.operators.features import FeatureModel
from wordgrove.operators.training import Classifier
from wordgrove.settings import BOOSTED, FOREST
from wordgrove.sources import filesystem
from wordgrove.sources.releases import write_tables
from wordgrove.sources.scratch import scratch_path
from wordgrove.sources.small_tables import create_literal_table

_ENSEMBLES = {FOREST: RandomForestClassificationModel, BOOSTED: GBTClassificationModel}
# Per model kind: MLlib's persisted tree class name and the impurity used to interpret node stats.
_TREES = {
    FOREST: ("classification.DecisionTreeClassificationModel", "gini"),
    BOOSTED: ("regression.DecisionTreeRegressionModel", "variance"),
}


def load_mllib_classifier(
    spark: SparkSession, path: str, features: FeatureModel | None = None
) -> Classifier:
    """Load a random forest or gradient-boosted ensemble saved by MLlib.

    The model must be either the last stage of a ``PipelineModel`` that also vectorizes the text,
    or a standalone model with ``features`` set to the feature model it was trained with.
    """
    if not filesystem.exists(spark, f"{path}/metadata"):
        raise MissingModelError(f"there is no MLlib model at {path}")
    class_name = spark.read.json(f"{path}/metadata").first()["class"].rpartition(".")[2]
    model_classes = {cls.__name__: cls for cls in (PipelineModel, *_ENSEMBLES.values())}
    model = (
        model_classes[class_name].load(path) if class_name in model_classes else None
    )
    if isinstance(model, PipelineModel):
        features = features or FeatureModel.from_stages(model)
        model = model.stages[-1]
    if type(model) not in _ENSEMBLES.values():
        raise MissingModelError(
            f"{path} holds neither a random forest nor boosted trees"
        )
    if features is None:
        raise MissingModelError(
            f"the model at {path} was saved without its feature model"
        )
    return Classifier.from_mllib(spark, model, features)


def to_mllib(catalog: ModelCatalog, kind: str, text_col: str) -> PipelineModel:
    """Export the current model of a kind and its vocabulary as a standalone MLlib pipeline.

    MLlib ensembles can only be fitted or loaded, so the nodes are saved in its format and reloaded.
    """
    spark = catalog.models.sparkSession
    info = catalog.current(kind)
    model_df = catalog.models.filter(col("model_id") == info.model_id)
    terms_df = catalog.terms.join(model_df, "vocab_id", "left_semi")
    features = FeatureModel.from_tables(terms_df, separator=info.separator)
    tree_class, impurity = _TREES[kind]

    def build_metadata(class_name: str, params: dict, **sizes: int) -> str:
        fields = {
            "class": f"org.apache.spark.ml.{class_name}",
            "uid": f"{kind}_{info.model_id}",
            "timestamp": info.saved_at // 1000,
            "sparkVersion": spark.version,
            "paramMap": {"impurity": impurity, **params},
            "defaultParamMap": {},
        }
        return json.dumps(fields | sizes)

    nodes_df = catalog.nodes.filter(col("model_id") == info.model_id).selectExpr(
        "tree_no AS treeID",
        """struct(
            node_no AS id, prediction, impurity, impurity_stats AS impurityStats,
            raw_count AS rawCount, gain, left_child AS leftChild, right_child AS rightChild,
            struct(
                feature_index AS featureIndex, thresholds AS leftCategoriesOrThreshold,
                -1 AS numCategories) AS split) AS nodeData""",
    )
    trees_df = explode_trees(model_df).select(
        "tree_no", lit(build_metadata(tree_class, {})), "tree_weight"
    )
    path = scratch_path(spark, "mllib-model")
    write_tables(
        path, {"data": nodes_df, "treesMetadata": trees_df.toDF("_1", "_2", "_3")}
    )
    metadata_json = build_metadata(
        f"classification.{_ENSEMBLES[kind].__name__}",
        {"numTrees" if kind == FOREST else "maxIter": info.n_trees},
        numFeatures=len(features.terms),
        numClasses=2,
        numTrees=info.n_trees,
    )
    create_literal_table(spark, "value string", [(metadata_json,)]).write.text(
        f"{path}/metadata"
    )
    return PipelineModel(
        [*features.to_stages(text_col).stages, _ENSEMBLES[kind].load(path)]
    )
