"""Window operators."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def running_sum(df: DataFrame, col: str, keys: Sequence[str], order: Sequence[Column | str], name: str) -> DataFrame:
    """Adds the cumulative sum of ``col`` per key, in ``order``.

    The frame is the SQL default for an ordered window: every row up to the
    current one *and its ties*, so rows sharing an order value share one
    total.  NULLs are skipped; the total is NULL until a value is seen.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn(name, F.sum(col).over(w))
