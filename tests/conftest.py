import os
from pathlib import Path

import pytest

from tests.awkward_tables import build_tables, write_table
from wordgrove.session import session_builder
from wordgrove.sources.model_store import load_catalog
from wordgrove.sources.tables import read_table


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Local SparkSession with a time zone and locale chosen to expose any dependence on either."""
    session = (
        session_builder()
        .master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "4g")
        .config("spark.driver.extraJavaOptions", "-Duser.language=tr -Duser.country=TR")
        .config("spark.sql.session.timeZone", "Asia/Kathmandu")
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("warehouse")))
        .config("spark.checkpoint.dir", str(tmp_path_factory.mktemp("checkpoints")))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_dir():
    """Directory containing the sf0.001, sf0.01 and sf0.1 datasets."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def awkward_rows():
    """Edge-case row tuples, keyed by table name."""
    return build_tables()


@pytest.fixture(scope="session")
def awkward(spark, awkward_rows, tmp_path_factory):
    """Directory containing the edge-case tables as Parquet files."""
    tables_dir = tmp_path_factory.mktemp("awkward")
    for name, rows in awkward_rows.items():
        write_table(tables_dir / f"{name}.parquet", name, rows)
    return str(tables_dir)


@pytest.fixture(scope="session")
def empty(spark, awkward_rows, tmp_path_factory):
    """Directory in which all tables except the saved-model tables are empty."""
    tables_dir = tmp_path_factory.mktemp("empty")
    for name, rows in awkward_rows.items():
        write_table(
            tables_dir / f"{name}.parquet",
            name,
            rows if name.startswith("saved_") else [],
        )
    return str(tables_dir)


@pytest.fixture(scope="session")
def catalog(spark, awkward):
    return load_catalog(spark, awkward)


@pytest.fixture(scope="session")
def ratings(spark, awkward):
    return read_table(spark, awkward, "book_ratings")


@pytest.fixture
def set_conf(spark):
    """Override Spark config values for one test and restore them on teardown."""
    original_conf = {}

    def override_conf(key, value):
        original_conf.setdefault(key, spark.conf.get(key))
        spark.conf.set(key, value)

    yield override_conf
    for key, value in original_conf.items():
        spark.conf.set(key, value)
