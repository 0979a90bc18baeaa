"""Ordered work within keys of any size: the table is cut into slices, and keys may span several.

A window over a key puts all its rows into one task. Here all rows are first
range-partitioned by key and order, which spreads a key with very many rows over
several slices. Windows then run within a key and slice, and what a key had in its
earlier (or later) slices enters them as one more row.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SLICE = "__slice"
#: -1 for a row carried over from earlier slices, 0 for the table's own rows, 1 for one from later slices.
PLACE = "__place"


def in_slices(df: DataFrame, keys: Sequence[str], order: Sequence[str], slices: int | None = None) -> DataFrame:
    """All rows with ``__slice``, numbered in ascending order of ``keys`` and ``order`` (NULLs first).

    There are as many slices as shuffle partitions unless ``slices`` is given. The
    result is checkpointed, so that all later steps see the same slices.
    """
    count = [slices] if slices else []
    spread = df.repartitionByRange(*count, *keys, *order)
    return spread.select("*", F.spark_partition_id().alias(SLICE), F.lit(0).alias(PLACE)).checkpoint()


def carried_over(
    sliced: DataFrame, keys: Sequence[str], total: Column, combine: Callable[[str], Column], later: bool = False
) -> DataFrame:
    """``keys, __slice, __place, carried``: for keys that span slices, what precedes (or follows) each slice.

    ``total`` sums up a key's rows in one slice, and ``combine`` the totals of its
    earlier slices in order (or of its later ones, from the last one on).
    """
    # A key that spans slices is the first key of one of them. These are at most as many rows as slices.
    firsts = sliced.groupBy(SLICE).agg(F.min(F.struct(*keys)).alias("first")).select("first.*").distinct()
    firsts = firsts.toDF(*[f"__first_{k}" for k in keys])
    same_key = F.lit(True)
    for k in keys:
        same_key &= F.col(k).eqNullSafe(F.col(f"__first_{k}"))
    totals = sliced.join(F.broadcast(firsts), same_key, "left_semi").groupBy(*keys, SLICE).agg(total.alias("__total"))
    order = F.col(SLICE).desc() if later else F.col(SLICE)
    before = Window.partitionBy(*keys).orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    place = F.lit(1 if later else -1).alias(PLACE)
    carried = totals.select(*keys, SLICE, place, combine("__total").over(before).alias("carried"))
    return carried.filter(F.col("carried").isNotNull())


def number_rows_in_slices(
    df: DataFrame, keys: Sequence[str], row_id: str, name: str = "row_num", slices: int | None = None
) -> DataFrame:
    """Adds the 1-based position of each row within its key, by ``row_id``; NULL key values are equal.

    ``row_id`` must be unique within a key.
    """
    sliced = in_slices(df, keys, [row_id], slices)
    offsets = carried_over(sliced, keys, F.count("*"), F.sum)
    rows = sliced.withColumn("carried", F.lit(1).cast("long")).unionByName(offsets, allowMissingColumns=True)
    so_far = Window.partitionBy(*keys, SLICE).orderBy(PLACE, row_id).rowsBetween(Window.unboundedPreceding, 0)
    numbered = rows.withColumn(name, F.sum("carried").over(so_far).cast("int"))
    return numbered.filter(F.col(PLACE) == 0).select(*df.columns, name)


def previous_in_slices(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], value: Column, name: str = "previous", slices: int | None = None
) -> DataFrame:
    """Adds ``value`` of the row before, within the same key by ``order``; NULL for a key's first row.

    ``value`` is a struct of columns, and ``order`` must be unique within a key.
    """
    sliced = in_slices(df, keys, order, slices)
    last = F.max_by(value, F.struct(*order))
    earlier = carried_over(sliced, keys, last, lambda c: F.last(c, ignorenulls=True)).select(*keys, SLICE, PLACE, "carried.*")
    in_order = Window.partitionBy(*keys, SLICE).orderBy(PLACE, *order)
    linked = sliced.unionByName(earlier, allowMissingColumns=True).withColumn(name, F.lag(value).over(in_order))
    return linked.filter(F.col(PLACE) == 0).select(*df.columns, name)


def null_safe_join(left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner") -> DataFrame:
    """A join in which NULL keys are equal; the result has the columns of ``left`` and the other ones of ``right``."""
    renamed = right.withColumnsRenamed({k: f"__right_{k}" for k in keys})
    same = F.lit(True)
    for k in keys:
        same &= F.col(k).eqNullSafe(F.col(f"__right_{k}"))
    return left.join(renamed, same, how).drop(*[f"__right_{k}" for k in keys])


def median_in_slices(df: DataFrame, keys: Sequence[str], value: str, slices: int | None = None) -> DataFrame:
    """``keys, rows, median``: the number of rows of each key and the exact median of ``value``, NULLs left out.

    Equal values are counted first. The counts are then ranked in slices of the sorted table, so
    that a key with very many different values spans several tasks, and sorting can spill. The
    median of an even number of values is the mean of the middle two.
    """
    counted = df.groupBy(*keys, value).agg(F.count("*").alias("__rows"))
    counted = counted.withColumn("__n", F.when(F.col(value).isNull(), 0).otherwise(F.col("__rows")))
    sliced = in_slices(counted, keys, [value], slices)
    totals = sliced.groupBy(*keys).agg(F.sum("__rows").alias("rows"), F.sum("__n").alias("__total"))
    before = carried_over(sliced, keys, F.sum("__n"), F.sum).withColumnRenamed("carried", "__n")
    so_far = Window.partitionBy(*keys, SLICE).orderBy(PLACE, value).rowsBetween(Window.unboundedPreceding, 0)
    ranked = sliced.unionByName(before, allowMissingColumns=True).withColumn("__until", F.sum("__n").over(so_far))
    ranked = null_safe_join(ranked.filter((F.col(PLACE) == 0) & (F.col("__n") > 0)), totals.drop("rows"), keys)
    covers = lambda rank: (F.col("__until") - F.col("__n") < rank) & (F.col("__until") >= rank)
    double, total = F.col(value).cast("double"), F.col("__total")
    low, high = covers(F.floor((total + 1) / 2)), covers(F.floor(total / 2) + 1)
    middle = ranked.filter(low | high).groupBy(*keys).agg(
        ((F.sum(F.when(low, double)) + F.sum(F.when(high, double))) / 2).alias("median")
    )
    return null_safe_join(totals.drop("__total"), middle, keys, "left")
