"""The sale register kept clean while new sales arrive: as a stream, or in batches.

Cleaning works within a parcel (the fill) and within a sale key that
includes the parcel (the deduplication), so a new batch can only change the
result for the parcels it touches.  Both jobs rework those parcels alone.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vantage.plans import housing as plan
from vantage.schemas import HOUSING_SALES
from vantage.session import new_work_dir
from vantage.sources.bucketed_store import BucketedStore
from vantage.streaming import changelog

#: Lists of up to so many numbers are sent to every task (about 100 MB).
BROADCAST_ROWS = 3_000_000


def _listed(rows: DataFrame) -> tuple[DataFrame, bool]:
    """The rows, stored in the work folder, and whether they are few enough to be sent to every task."""
    path = new_work_dir(rows.sparkSession, "register-list")
    rows.write.parquet(path)
    listed = rows.sparkSession.read.schema(rows.schema).parquet(path)
    return listed, listed.count() <= BROADCAST_ROWS


def _by_repeats(sales: DataFrame) -> tuple[Callable[[DataFrame, str], DataFrame], bool]:
    """Finds the sale keys that ``sales`` holds more than once, shuffling only a hash of each key.

    Returns a function that joins rows to them (``left_semi``: sales that may have a repeat,
    ``left_anti``: those that have none), and whether they are few enough for that.
    """
    sale = F.xxhash64(*plan.SALE_KEY).alias("sale")
    repeated, few = _listed(sales.select(sale).groupBy("sale").count().filter("count > 1").select("sale"))

    def joined(rows: DataFrame, how: str) -> DataFrame:
        return rows.select("*", sale).join(F.broadcast(repeated), "sale", how).drop("sale")

    return joined, few


def _deduplicate(sales: DataFrame) -> DataFrame:
    """The same rows as :func:`plan.deduplicate`; sales without a repeat are neither sorted nor shuffled."""
    joined, few = _by_repeats(sales)
    if not few:
        return plan.deduplicate(sales)
    return joined(sales, "left_anti").unionByName(plan.deduplicate(joined(sales, "left_semi")))


# ------------------------------------------------------------ streaming deduplication


def run_dedup_stream(spark: SparkSession, source: str, table: str, checkpoint: str, files_per_batch: int = 1):
    """Logs, per batch, the earliest-recorded row of each sale key the batch contains."""

    def keep_first(batch: DataFrame, batch_id: int) -> None:
        changelog.write_batch(_deduplicate(batch), batch_id, table)

    stream = spark.readStream.schema(HOUSING_SALES).option("maxFilesPerTrigger", files_per_batch).parquet(source)
    return changelog.run_available(stream.writeStream.foreachBatch(keep_first), checkpoint)


def read_dedup_stream(spark: SparkSession, table: str) -> DataFrame:
    """The kept rows: the lowest UniqueID of each sale key over everything received."""
    return changelog.read_current(spark, table, _deduplicate).select(*HOUSING_SALES.fieldNames())


def snapshot_dedup_stream(spark: SparkSession, table: str) -> int | None:
    """Stores the current kept rows so that later reads start from them."""
    return changelog.snapshot(spark, table, _deduplicate)


# ------------------------------------------------------------ incremental clean


class IncrementalClean:
    """A cleaned sale register stored under ``location`` and kept equal to a full clean of all sales received.

    The received rows (``raw``) and their clean (``clean``) are stored in buckets of whole parcels.
    As cleaning never looks beyond a parcel, a change only rewrites the buckets of the parcels
    it touches, and both tables change together. A change that stops midway leaves the register
    as it was; making it again, or twice, gives the same result.
    """

    def __init__(self, spark: SparkSession, location: str, buckets: int = 64):
        self.spark = spark
        self.store = BucketedStore(spark, location, F.col("ParcelID"), buckets)
        self._clean_schema = plan.clean(spark.createDataFrame([], HOUSING_SALES)).schema

    def read(self) -> DataFrame:
        """The cleaned register."""
        return self.store.read("clean", self._clean_schema)

    def merge(self, sales: DataFrame, withdrawn: DataFrame | None = None) -> DataFrame:
        """Adds new sales, replaces those with a known UniqueID, removes withdrawn ones; returns the cleaned register.

        ``withdrawn`` needs only the column UniqueID, and unknown ones have no effect. A sale that is
        both withdrawn and in ``sales`` stays.
        """
        incoming = sales.select(*HOUSING_SALES.fieldNames())
        if not incoming.groupBy("UniqueID").count().filter("count > 1").isEmpty():
            incoming = incoming.dropDuplicates(["UniqueID"])
        ids = incoming.select("UniqueID")
        if withdrawn is not None:
            ids = ids.union(withdrawn.select("UniqueID")).distinct()
        bucket = self.store.bucket().alias("bucket")
        replaced = self.store.read("raw", HOUSING_SALES).select("UniqueID", bucket).join(ids, "UniqueID", "left_semi")
        replaced, few = _listed(replaced)
        touched = [r[0] for r in replaced.select("bucket").union(incoming.select(bucket)).distinct().collect()]
        if touched:
            kept = self.store.read("raw", HOUSING_SALES, touched)
            if few:
                kept = kept.join(F.broadcast(replaced.select("UniqueID")), "UniqueID", "left_anti")
                raw, raw_paths = self.store.write(incoming, in_place=kept)
            else:
                raw, raw_paths = self.store.write(incoming.unionByName(kept.join(replaced, "UniqueID", "left_anti")))
            self.store.commit({"raw": raw_paths, "clean": self._write_clean(raw)}, touched)
        return self.read()

    def _write_clean(self, raw: DataFrame) -> dict[int, str]:
        """Stores the clean of whole buckets.

        Most sales have an address and no repeat. These are told by a hash of the sale key, and
        stay in the tasks that read them; only the others are shuffled.
        """
        gap = F.col("PropertyAddress").isNull() & F.col("ParcelID").isNotNull()
        hashed = lambda sales: sales.withColumn("sale", F.xxhash64(*plan.SALE_KEY))
        filled = hashed(plan.fill_address(raw.withColumn("gap", gap)))
        repeated, few = _listed(filled.groupBy("sale").count().filter("count > 1").select("sale"))
        if not few:
            return self.store.write(plan.clean(raw))[1]
        repeated = F.broadcast(repeated)
        single = hashed(raw.filter(~gap)).join(repeated, "sale", "left_anti").drop("sale")
        others = filled.join(repeated.withColumn("repeated", F.lit(True)), "sale", "left").filter("gap or repeated")
        others = plan.deduplicate(others.select(*HOUSING_SALES.fieldNames()))
        return self.store.write(plan.split_and_label(others), in_place=plan.split_and_label(single))[1]
