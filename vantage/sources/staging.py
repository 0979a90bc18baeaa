"""A typed, session-scoped staging table backed by Parquet in a shared folder."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


class StagingTable:
    """A temporary table with declared column types.

    ``create`` declares it empty; ``insert_select`` appends a query result by
    column position, casting each column to the declared type, and writes
    the new rows as Parquet under ``location``; ``read`` returns every row
    inserted since the last ``create``.  The session view ``name`` always
    shows the current rows.  Written files are not removed: every insert goes
    to a fresh sub-folder, so a rerun never reads another run's rows.
    """

    def __init__(self, spark: SparkSession, name: str, schema: T.StructType, location: str):
        self.spark = spark
        self.name = name
        self.schema = schema
        self.location = location.rstrip("/")
        self._parts: list[str] = []
        self._run = uuid.uuid4().hex

    def drop_if_exists(self) -> bool:
        """Forgets the table; no error when it does not exist."""
        self._parts = []
        return self.spark.catalog.dropTempView(self.name)

    def create(self) -> None:
        """Declares the table empty with its column types."""
        self._parts = []
        self._run = uuid.uuid4().hex
        self.spark.createDataFrame([], self.schema).createOrReplaceTempView(self.name)

    def insert_select(self, df: DataFrame) -> None:
        """Appends the rows of ``df``, matching columns by position."""
        if len(df.columns) != len(self.schema.fields):
            raise ValueError(
                f"{self.name} has {len(self.schema.fields)} columns, the query gives {len(df.columns)}"
            )
        typed = df.select(
            *[df[c].cast(f.dataType).alias(f.name) for c, f in zip(df.columns, self.schema.fields)]
        )
        part = f"{self.location}/{self.name}-{self._run}-p{len(self._parts)}"
        typed.write.mode("errorifexists").parquet(part)
        self._parts.append(part)
        self.read().createOrReplaceTempView(self.name)

    def read(self) -> DataFrame:
        """All rows inserted since the last ``create``."""
        if not self._parts:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(*self._parts)
