"""Profiling a table: missing values, types and distinct counts per column."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vantage.functions.numeric import is_missing

FLOATING = (T.DoubleType, T.FloatType)


def floating_columns(df: DataFrame) -> set[str]:
    return {f.name for f in df.schema.fields if isinstance(f.dataType, FLOATING)}


def text_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)]


def numeric_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, T.NumericType)]


def missing_profile(df: DataFrame) -> DataFrame:
    """Share of missing values per column → ``(column_name, missing_fraction)``.

    Missing means NULL, or NaN in a floating column; an empty string is a
    value.  All columns are measured in one aggregate, one pass over the data.
    """
    floats = floating_columns(df)
    wide = df.agg(
        *[F.avg(is_missing(c, c in floats).cast("double")).alias(c) for c in df.columns]
    )
    return wide.unpivot([], df.columns, "column_name", "missing_fraction")


def schema_profile(df: DataFrame) -> DataFrame:
    """Type of each column → ``(column_name, position, data_type)``, types in Spark SQL's short form."""
    rows = [(f.name, i + 1, f.dataType.simpleString()) for i, f in enumerate(df.schema.fields)]
    return df.sparkSession.createDataFrame(rows, "column_name string, position int, data_type string")


def approx_cardinality(df: DataFrame, cols: Sequence[str] | None = None, lg_config_k: int = 14) -> DataFrame:
    """Estimated number of distinct non-NULL values per column → ``(column_name, approx_distinct)``.

    One HyperLogLog sketch per column (``2**lg_config_k`` buckets, about
    ``1.04 / sqrt(2**lg_config_k)`` relative standard error, 0.8% at the
    default), built in each task and merged, so memory does not grow with the
    data.  Small columns are counted exactly by the sketch's list mode.
    """
    cols = list(cols) if cols is not None else text_columns(df)
    wide = df.agg(*[F.hll_sketch_estimate(F.hll_sketch_agg(c, lg_config_k)).alias(c) for c in cols])
    return wide.unpivot([], cols, "column_name", "approx_distinct")
