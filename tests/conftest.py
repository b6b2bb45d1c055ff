"""Shared fixtures: a local Spark session and DuckDB over the same tables.

Test tables live under the folder named by TEST_DATA_DIR (holding sf0.001,
sf0.01 and sf0.1); there is no default location.
"""

import os
import tempfile

import pytest
from pyspark.sql import SparkSession

from tests.compare import TABLES


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def tables_dir(scale: str = "sf0.01") -> str:
    return os.path.join(data_root(), scale)


@pytest.fixture(scope="session")
def spark():
    checkpoints = tempfile.mkdtemp(prefix="run-ckpt-", dir="/tmp")
    session = (
        SparkSession.builder.master("local[4]")
        .appName("playlytics-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.checkpoint.dir", checkpoints)
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    session.sparkContext.setCheckpointDir(checkpoints)
    yield session
    session.stop()


def duck_over(scale: str):
    """A DuckDB connection with one view per table of ``scale``."""
    import duckdb

    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    root = tables_dir(scale)
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{root}/{name}.parquet')")
    return con


@pytest.fixture(scope="session")
def ducks():
    cons = {}

    def get(scale: str):
        if scale not in cons:
            cons[scale] = duck_over(scale)
        return cons[scale]

    yield get
    for con in cons.values():
        con.close()


@pytest.fixture(scope="session")
def duck(ducks):
    return ducks("sf0.01")


@pytest.fixture
def scratch():
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")
