"""Integer category codes for text columns, computed without a dictionary on the driver.

A value's code is its 0-based position among the distinct non-NULL values of
its column in code-point order (case-sensitive, untrimmed); NULL gets -1.  The
distinct values are range-partitioned and sorted across tasks, each task
numbers its slice, and a small table of per-slice offsets turns local numbers
into global codes.  No task ever holds a whole column's dictionary.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vantage.operators.profiling import text_columns


def category_dictionary(df: DataFrame, cols: Sequence[str], partitions: int | None = None) -> DataFrame:
    """``(column_name, value, code)`` for every distinct non-NULL value of each of ``cols``.

    The numbered values are checkpointed to the session's checkpoint folder,
    which cuts their lineage and pins the numbering (a recomputed task sees the
    same rows); the finished codes are checkpointed too.
    """
    spark = df.sparkSession
    values = (
        df.select(
            F.inline(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value")) for c in cols]))
        )
        .filter(F.col("value").isNotNull())
        .distinct()
    )
    n_parts = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    numbered = (
        values.repartitionByRange(n_parts, "column_name", "value")
        .sortWithinPartitions("column_name", "value")
        .withColumn("slice", F.spark_partition_id())
        .withColumn("position", F.monotonically_increasing_id())
        .checkpoint(eager=True)
    )
    # One row per (slice, column): bounded by partitions x columns, so broadcasting it is safe.
    slices = numbered.groupBy("column_name", "slice").agg(
        F.count(F.lit(1)).alias("size"), F.min("position").alias("first_position")
    )
    before = Window.partitionBy("column_name").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    offsets = slices.withColumn("offset", F.coalesce(F.sum("size").over(before), F.lit(0)))
    # Stored once more with the codes, so that each column's join reads a small
    # finished table instead of recomputing the offsets for its own filter.
    return (
        numbered.join(F.broadcast(offsets), on=["column_name", "slice"])
        .select(
            "column_name",
            "value",
            (F.col("offset") + F.col("position") - F.col("first_position")).alias("code"),
        )
        .checkpoint(eager=True)
    )


def encode_categories(df: DataFrame, cols: Sequence[str] | None = None, partitions: int | None = None) -> DataFrame:
    """Replaces each text column (or each of ``cols``) by its 64-bit category code, NULL by -1.

    Column order and all other columns stay as they are.  The codes do not
    depend on row order or partitioning.  Each column joins its own part of the
    stored dictionary; Spark broadcasts it or not by its size.
    """
    cols = list(cols) if cols is not None else text_columns(df)
    if not cols:
        return df
    dictionary = category_dictionary(df, cols, partitions)
    out = df
    for c in cols:
        codes = dictionary.filter(F.col("column_name") == c).select(
            F.col("value").alias(f"__value_{c}"), F.col("code").alias(f"__code_{c}")
        )
        out = out.join(codes, out[c].cast("string") == F.col(f"__value_{c}"), "left")
    return out.select(
        *[
            F.coalesce(F.col(f"__code_{c}"), F.lit(-1)).cast("bigint").alias(c) if c in cols else F.col(c)
            for c in df.columns
        ]
    )
