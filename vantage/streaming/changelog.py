"""An idempotent, batch-numbered Parquet sink for ``foreachBatch`` streams.

Each micro-batch writes its rows to ``<path>/batch=<id>``, replacing whatever
an earlier attempt at the same batch left.  Structured Streaming replays a
batch with the same id and the same input after a failure, so a restart from
the checkpoint neither loses nor doubles rows.  Readers reduce the log to the
current state with the rule of the table (newest version per key, a sum per
key, ...).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

BATCH = "batch"


def write_batch(df: DataFrame, batch_id: int, path: str, partition_by: Sequence[str] = ()) -> None:
    """Writes one micro-batch's rows under ``<path>/batch=<batch_id>``, replacing an earlier attempt."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(f"{path.rstrip('/')}/{BATCH}={batch_id}")


def read_log(spark: SparkSession, path: str) -> DataFrame:
    """Every logged row, with the ``batch`` number that wrote it."""
    return spark.read.parquet(path)


def newest_batch_rows(log: DataFrame, keys: Sequence[str]) -> DataFrame:
    """For each key, the rows written by the newest batch that wrote that key (``batch`` kept)."""
    newest = F.max(BATCH).over(Window.partitionBy(*keys))
    return log.withColumn("__newest", newest).filter(F.col(BATCH) == F.col("__newest")).drop("__newest")


def run_available(query_builder, checkpoint: str):
    """Starts a stream on everything available now, waits for it to finish and returns it.

    ``query_builder`` is a ``DataStreamWriter`` without trigger or checkpoint;
    a rerun with the same ``checkpoint`` resumes after the last committed batch.
    """
    query = query_builder.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    return query


SNAPSHOTS = "_snapshots"
UPTO = "upto"


def _snapshot_root(path: str) -> str:
    return f"{path.rstrip('/')}{SNAPSHOTS}"


def read_current(spark: SparkSession, path: str, reduce) -> DataFrame:
    """The current state: ``reduce`` over the latest snapshot and the batches logged after it.

    ``reduce`` takes rows that carry their ``batch`` number and returns the
    state in the same shape; it must give the same result when applied again
    to its own output plus newer rows (newest version per key, lowest id per
    key, newest batch per key).  Without a snapshot the whole log is reduced.
    """
    log = read_log(spark, path)
    try:
        snaps = spark.read.parquet(_snapshot_root(path))
    except AnalysisException:
        return reduce(log)
    upto = snaps.select(F.max(UPTO)).first()[0]
    base = snaps.filter(F.col(UPTO) == upto).drop(UPTO)
    recent = log.filter(F.col(BATCH) > upto)
    return reduce(base.unionByName(recent.select(*base.columns)))


def snapshot(spark: SparkSession, path: str, reduce) -> int | None:
    """Stores the reduced state of everything logged so far; later reads start from it.

    Returns the newest batch the snapshot covers (None when nothing is logged).
    Writing the same snapshot again replaces it, and older snapshots and
    batches stay where they are.
    """
    try:
        log = read_log(spark, path)
    except AnalysisException:
        return None
    upto = log.select(F.max(BATCH)).first()[0]
    if upto is None:
        return None
    try:
        covered = spark.read.parquet(_snapshot_root(path)).select(F.max(UPTO)).first()[0]
    except AnalysisException:
        covered = None
    if covered is not None and covered >= upto:
        return covered
    state = read_current(spark, path, reduce).filter(F.col(BATCH) <= upto)
    state.write.mode("overwrite").parquet(f"{_snapshot_root(path)}/{UPTO}={upto}")
    return upto
