"""Helpers for intermediate tables and Arrow batches."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from vantage.session import new_work_dir


def stored(df: DataFrame, label: str) -> DataFrame:
    """The rows written as Parquet to the shared work folder and read back.

    This cuts the lineage, and later plans know the table's size. The files stay until
    the work folder is cleared.
    """
    path = new_work_dir(df.sparkSession, label)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def by_size(batches: Iterator[pa.RecordBatch], column: str, limit: int) -> Iterator[pa.RecordBatch]:
    """Non-empty slices of the batches with about ``limit`` bytes in a column, or one longer row."""
    for batch in batches:
        sizes = pc.binary_length(batch.column(column)).fill_null(0).to_numpy(zero_copy_only=False).astype(np.int64)
        cuts = np.flatnonzero(np.diff(np.cumsum(sizes) // limit)) + 1
        for begin, end in zip([0, *cuts], [*cuts, batch.num_rows], strict=True):
            if begin < end:
                yield batch.slice(begin, end - begin)
