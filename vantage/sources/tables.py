"""Reading stored tables and naming intermediate results."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Reads the Parquet table ``<root>/<name>.parquet``.

    Spark prunes its columns and pushes filters into the scan from the plan
    that uses it, so reading every column here costs nothing by itself.
    """
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def scan_table(spark: SparkSession, name: str) -> DataFrame:
    """Reads every column of a table or view known to the session catalog."""
    return spark.table(name)


def create_view(df: DataFrame, name: str) -> DataFrame:
    """Names a query as a session view for other queries and dashboards to read."""
    df.createOrReplaceTempView(name)
    return df.sparkSession.table(name)


def drop_view_if_exists(spark: SparkSession, name: str) -> bool:
    """Forgets a session view; no error when it does not exist."""
    return spark.catalog.dropTempView(name)


def named_subquery(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """A named intermediate result, optionally renaming its columns by position."""
    return df.toDF(*columns) if columns else df
