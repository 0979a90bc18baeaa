"""Grouped aggregates used by the analyses.

All are declarative Spark aggregates, so they run as a partial aggregate in
each task, a shuffle of the partial rows, and a final aggregate.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vantage.functions.numeric import percentage


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def first_event_date(df: DataFrame, key: str, date: str, cond: Column, name: str = "first_date") -> DataFrame:
    """Earliest ``date`` per ``key`` among rows where ``cond`` holds; keys without one are absent."""
    return df.filter(cond).groupBy(key).agg(F.min(date).alias(name))


def sum_and_ratio(
    df: DataFrame,
    num: str,
    den: str,
    keys: Sequence[str] = (),
    names: tuple[str, str, str] = ("total_cases", "total_deaths", "DeathPercentage"),
) -> DataFrame:
    """Sums of ``den`` and ``num`` and ``100 * sum(num) / sum(den)``; one row when ungrouped.

    ``names`` are the output names of the denominator sum, the numerator sum
    and the percentage.  NULLs are skipped; a sum with no value is NULL.
    """
    den_name, num_name, pct_name = names
    grouped = df.groupBy(*keys) if keys else df
    out = grouped.agg(F.sum(den).alias(den_name), F.sum(num).alias(num_name))
    return out.withColumn(pct_name, percentage(num_name, den_name))


def conditional_sum(col: Column | str, cond: Column) -> Column:
    """Sum of ``col`` over rows where ``cond`` holds; other rows count as 0."""
    return F.sum(F.when(cond, _col(col)).otherwise(F.lit(0)))


def count_rows(df: DataFrame, cond: Column | None = None, name: str = "count") -> DataFrame:
    """Exactly one row: the number of rows where ``cond`` holds (0 when none)."""
    if cond is not None:
        df = df.filter(cond)
    return df.agg(F.count(F.lit(1)).alias(name))
