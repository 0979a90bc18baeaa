"""Shared fixtures: one local Spark session and DuckDB views over the test tables.

The folder holding the sf0.001, sf0.01 and sf0.1 table sets comes from the
environment variable TEST_DATA_DIR.
"""

from __future__ import annotations

import os
import tempfile

import duckdb
import pytest
from pyspark.sql import SparkSession

from vantage.session import build_session

TABLES = ("covid_deaths", "covid_vaccinations", "housing_sales", "movies")


def data_dir() -> str:
    return os.environ["TEST_DATA_DIR"]


def scale_dir(scale: str) -> str:
    return os.path.join(data_dir(), scale)


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    session = build_session(
        app_name="vantage-tests",
        master="local[8]",
        shuffle_partitions=8,
        extra_conf={"spark.driver.memory": "8g"},
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    yield session


@pytest.fixture(scope="session")
def small_root() -> str:
    """The sf0.01 table set, the scale the queries are checked at."""
    return scale_dir("sf0.01")


@pytest.fixture(scope="session")
def tiny_root() -> str:
    return scale_dir("sf0.001")


@pytest.fixture(scope="session")
def odd_root() -> str:
    """A small copy of the tables with NULLs, repeated rows and repeated keys."""
    return os.path.join(data_dir(), "odd")


def duck_for(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{root}/{name}.parquet')")
    return con


@pytest.fixture(scope="session")
def duck_small(small_root):
    return duck_for(small_root)


@pytest.fixture(scope="session")
def duck_odd(odd_root):
    return duck_for(odd_root)
