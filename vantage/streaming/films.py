"""The film list's missing-value profile kept current while records arrive as a stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vantage.functions.numeric import is_missing
from vantage.operators.profiling import FLOATING
from vantage.schemas import MOVIES
from vantage.streaming import changelog


def run_missing_profile(spark: SparkSession, source: str, table: str, checkpoint: str, files_per_batch: int = 1):
    """Keeps running counts of rows and of missing values per column in Spark's state store.

    The state is one row whatever the input size; each batch logs the new counts.
    """
    floats = {f.name for f in MOVIES.fields if isinstance(f.dataType, FLOATING)}
    stream = spark.readStream.schema(MOVIES).option("maxFilesPerTrigger", files_per_batch).parquet(source)
    counts = stream.agg(
        F.count(F.lit(1)).alias("__rows"),
        *[F.sum(is_missing(c, c in floats).cast("bigint")).alias(c) for c in MOVIES.fieldNames()],
    )
    builder = counts.writeStream.outputMode("update").foreachBatch(
        lambda batch, batch_id: changelog.write_batch(batch, batch_id, table)
    )
    return changelog.run_available(builder, checkpoint)


def read_missing_profile(spark: SparkSession, table: str) -> DataFrame:
    """The current profile → ``(column_name, missing_fraction)``."""
    log = changelog.read_log(spark, table)
    latest = log.filter(F.col(changelog.BATCH) == log.select(F.max(changelog.BATCH)).scalar())
    names = MOVIES.fieldNames()
    fractions = latest.select(
        *[(F.col(c).cast("double") / F.col("__rows").cast("double")).alias(c) for c in names]
    )
    return fractions.unpivot([], names, "column_name", "missing_fraction")
