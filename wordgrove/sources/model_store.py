"""Save and load feature models and classifiers.

A classifier is saved together with its vocabulary, so refitting a vocabulary can never change
what a saved model's feature positions mean.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession

from wordgrove.errors import MissingModelError
from wordgrove.operators.catalog import ModelCatalog, get_latest_vocabulary
from wordgrove.operators.features import FeatureModel
from wordgrove.sources import filesystem
from wordgrove.sources.releases import current_release, new_release, write_tables
from wordgrove.sources.tables import read_table, get_table_path

CATALOG_TABLES = ("saved_models", "saved_nodes", "saved_terms")


def catalog_tables(catalog: ModelCatalog) -> dict[str, DataFrame]:
    """Return a catalog's tables keyed by name."""
    return dict(zip(CATALOG_TABLES, (catalog.models, catalog.nodes, catalog.terms)))


def write_catalog(catalog: ModelCatalog, folder: str) -> ModelCatalog:
    """Write a catalog to a new folder and return a catalog backed by the written files."""
    tables = {f"{name}.parquet": df for name, df in catalog_tables(catalog).items()}
    return ModelCatalog(*write_tables(folder, tables).values())


def save_catalog(catalog: ModelCatalog, location: str) -> None:
    """Replace the models saved at a location."""
    with new_release(catalog.models.sparkSession, location) as folder:
        write_catalog(catalog, folder)


def load_catalog(spark: SparkSession, location: str) -> ModelCatalog:
    """Load a catalog from the current release, or from a plain folder with the three tables."""
    folder = current_release(spark, location)
    missing_tables = _find_missing_tables(spark, folder)
    if missing_tables:
        raise MissingModelError(
            f"there is no table {' or '.join(missing_tables)} at {location}"
        )
    return ModelCatalog(*[read_table(spark, folder, name) for name in CATALOG_TABLES])


def load_catalogs(spark: SparkSession, locations: Sequence[str]) -> ModelCatalog:
    """Load and combine ``n`` catalogs, remapping the IDs of catalog ``k`` to ``id * n + k``."""
    catalogs = [load_catalog(spark, location) for location in locations]
    return ModelCatalog.combine(
        [
            catalog.renumbered(len(catalogs), offset)
            for offset, catalog in enumerate(catalogs)
        ]
    )


def write_features(features: FeatureModel, folder: str, text_col: str) -> None:
    """Write a feature model into a new folder, as stock MLlib stages under ``features``."""
    features.to_stages(text_col).save(f"{folder}/features")


def save_features(
    spark: SparkSession, features: FeatureModel, location: str, text_col: str
) -> None:
    """Replace the feature model saved at a location."""
    with new_release(spark, location) as folder:
        write_features(features, folder, text_col)


def load_features(spark: SparkSession, location: str) -> FeatureModel:
    """The feature model at a location.

    That is one saved by a job here, a ``PipelineModel`` saved by MLlib, or the newest vocabulary
    in a ``saved_terms`` table.
    """
    folder = current_release(spark, location)
    for pipeline_path in (f"{folder}/features", folder):
        if filesystem.exists(spark, f"{pipeline_path}/stages"):
            return FeatureModel.from_stages(PipelineModel.load(pipeline_path))
    missing_tables = _find_missing_tables(spark, folder)
    if not missing_tables:
        return load_catalog(spark, folder).newest_features()
    if "saved_terms" in missing_tables:
        raise MissingModelError(
            f"there is no feature model or vocabulary at {location}"
        )
    return FeatureModel.from_tables(
        get_latest_vocabulary(read_table(spark, folder, "saved_terms"))
    )


def _find_missing_tables(spark: SparkSession, folder: str) -> list[str]:
    paths = {name: get_table_path(folder, name) for name in CATALOG_TABLES}
    return [name for name, path in paths.items() if not filesystem.exists(spark, path)]
