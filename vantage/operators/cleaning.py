"""Cleaning operators: filling gaps from related rows, numbering and removing repeats.

Each returns a new DataFrame; nothing is edited in place.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _names(cols: Sequence[str] | str) -> list[str]:
    return [cols] if isinstance(cols, str) else list(cols)


def sibling_donors(df: DataFrame, col: str, key: str, row_id: str) -> DataFrame:
    """One row per non-NULL ``key``: the non-NULL ``col`` of its lowest ``row_id``.

    Columns: ``key``, ``donor_<row_id>``, ``filled_<col>``.  The aggregate is
    combined map-side, so a key holding a large share of all rows costs one
    partial row per task before the shuffle.
    """
    best = F.min(F.struct(F.col(row_id).alias("id"), F.col(col).alias("value")))
    return (
        df.filter(F.col(key).isNotNull() & F.col(col).isNotNull() & F.col(row_id).isNotNull())
        .groupBy(key)
        .agg(best.alias("_best"))
        .select(
            key,
            F.col("_best.id").alias(f"donor_{row_id}"),
            F.col("_best.value").alias(f"filled_{col}"),
        )
    )


def fill_from_siblings(df: DataFrame, col: str, key: str, row_id: str) -> DataFrame:
    """Fills a NULL ``col`` from another row with the same ``key``.

    The donor is the row with the lowest ``row_id`` among the rows of the same
    key whose ``col`` is not NULL.  Rows with a NULL key neither give nor
    receive; non-NULL values never change; the row count is kept.

    Only the rows that need a value are joined to the per-key donors; the rest
    pass through without a shuffle.
    """
    needs = F.col(col).isNull() & F.col(key).isNotNull()
    donors = sibling_donors(df, col, key, row_id).select(key, f"filled_{col}")
    filled = (
        df.filter(needs)
        .join(donors, on=key, how="left")
        .withColumn(col, F.coalesce(F.col(col), F.col(f"filled_{col}")))
        .select(*df.columns)
    )
    kept = df.filter(~needs)
    return kept.unionByName(filled)


def fill_audit(df: DataFrame, col: str, key: str, row_id: str) -> DataFrame:
    """The rows :func:`fill_from_siblings` would repair, with the value and its donor.

    Columns: ``row_id``, ``key``, ``filled_<col>``, ``donor_<row_id>``; the last
    two are NULL when no row of the key has a value.
    """
    donors = sibling_donors(df, col, key, row_id)
    return (
        df.filter(F.col(col).isNull() & F.col(key).isNotNull())
        .select(row_id, key)
        .join(donors, on=key, how="left")
        .select(row_id, key, f"filled_{col}", f"donor_{row_id}")
    )


def number_rows(df: DataFrame, keys: Sequence[str], order: Sequence[Column | str], name: str = "row_num") -> DataFrame:
    """Adds the 1-based position of each row within its key, by ``order``.

    NULL key values group together, as two NULLs are equal here.
    """
    w = Window.partitionBy(*_names(keys)).orderBy(*order)
    return df.withColumn(name, F.row_number().over(w))


def remove_duplicates(df: DataFrame, keys: Sequence[str], order: Sequence[Column | str]) -> DataFrame:
    """Keeps the first row of each key by ``order``.

    Spark plans ``row_number() = 1`` with a partial group limit before the
    shuffle, so a key repeated many times is cut down map-side.
    """
    marker = "__first_of_key"
    return number_rows(df, keys, order, marker).filter(F.col(marker) == 1).drop(marker)


def keep_lowest_id(df: DataFrame, keys: Sequence[str], row_id: str) -> DataFrame:
    """Keeps the row with the lowest ``row_id`` of each key (NULL key values equal).

    ``row_id`` must be unique and non-NULL.  A key repeated very many times is
    cut down in each task before the shuffle, and the sort can spill.
    """
    return remove_duplicates(df, keys, [F.col(row_id)])


def latest_per_key(df: DataFrame, keys: Sequence[str], version: str) -> DataFrame:
    """Keeps, for each key, the row with the greatest ``version`` (an upsert's result).

    Rows equal in the key and version must be identical, so which of them is
    kept does not matter.
    """
    return remove_duplicates(df, keys, [F.col(version).desc()])


def drop_exact_duplicates(df: DataFrame) -> DataFrame:
    """Keeps one of each set of rows equal in every column (NULLs equal)."""
    return df.dropDuplicates()
