"""Stored tables cut into hash buckets, of which a change rewrites only those it touches."""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

BUCKET = "__bucket"


class BucketedStore:
    """Named tables under one folder, each in the same number of buckets.

    ``bucket_of`` computes a row's bucket key; equal keys share a bucket. Buckets are written to
    fresh folders. A change becomes visible when its version is added to the manifest, which
    lists the folder of every table's buckets; a change that stops before that leaves no trace
    in what readers see, and can simply be made again. Folders of earlier versions stay. One
    writer at a time is allowed.
    """

    def __init__(self, spark: SparkSession, location: str, bucket_of: Column, buckets: int = 64):
        self.spark = spark
        self.location = location.rstrip("/")
        self.manifest = f"{self.location}/manifest"
        self.bucket_of, self.buckets = F.xxhash64(bucket_of), buckets

    def bucket(self) -> Column:
        """The bucket number of a row."""
        return F.pmod(self.bucket_of, F.lit(self.buckets)).cast("int")

    def _newest(self) -> tuple[int, dict[tuple[str, int], str]]:
        """The last version's number and its folders; -1 before the first one."""
        try:
            log = self.spark.read.parquet(self.manifest)
        except AnalysisException:
            return -1, {}
        newest = log.select(F.max("version")).first()[0]
        rows = log.filter(F.col("version") == newest).collect()
        if rows[0].buckets != self.buckets:
            raise ValueError(f"{self.location} has {rows[0].buckets} buckets, not {self.buckets}")
        return newest, {(r.table, r.bucket): r.path for r in rows if r.path}

    def paths(self, table: str) -> dict[int, str]:
        """The folder of each bucket that has rows."""
        return {bucket: path for (name, bucket), path in self._newest()[1].items() if name == table}

    def read(self, table: str, schema: StructType, buckets: Sequence[int] | None = None) -> DataFrame:
        """The rows of a table, or of some of its buckets."""
        paths = [path for b, path in sorted(self.paths(table).items()) if buckets is None or b in buckets]
        return self.spark.read.schema(schema).parquet(*paths) if paths else self.spark.createDataFrame([], schema)

    def write(self, rows: DataFrame, in_place: DataFrame | None = None) -> tuple[DataFrame, dict[int, str]]:
        """Stores rows in fresh buckets that no reader sees yet; returns them and their folders.

        ``in_place`` are further rows, still in the tasks that read them from this store. Each of
        these tasks holds few buckets, so they are written without a shuffle.
        """
        folder = f"{self.location}/buckets-{uuid.uuid4().hex}"
        # Rebalancing gathers a bucket's rows in few files and splits buckets that are very large.
        dealt = rows.withColumn(BUCKET, self.bucket()).hint("rebalance", BUCKET)
        if in_place is not None:
            dealt = dealt.unionByName(in_place.withColumn(BUCKET, self.bucket()))
        dealt.write.partitionBy(BUCKET).parquet(folder)
        stored = self.spark.read.schema(StructType([*rows.schema.fields]).add(BUCKET, "integer")).parquet(folder)
        filled = [r[0] for r in stored.select(BUCKET).distinct().collect()]
        return stored.drop(BUCKET), {b: f"{folder}/{BUCKET}={b}" for b in filled}

    def commit(self, changes: dict[str, dict[int, str]], touched: Sequence[int]) -> None:
        """Makes written buckets current: of each table in ``changes``, the touched buckets are replaced."""
        version, current = self._newest()
        kept = {k: path for k, path in current.items() if k[0] not in changes or k[1] not in touched}
        kept |= {(table, b): path for table, paths in changes.items() for b, path in paths.items()}
        rows = [(version + 1, self.buckets, table, b, path) for (table, b), path in kept.items()]
        rows = rows or [(version + 1, self.buckets, None, None, None)]
        log = self.spark.createDataFrame(rows, "version long, buckets int, table string, bucket int, path string")
        log.coalesce(1).write.mode("append").parquet(self.manifest)
