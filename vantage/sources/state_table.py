"""A current-state table: upsert by key, newest version wins."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vantage.operators.cleaning import latest_per_key
from vantage.sources.bucketed_store import BucketedStore

_TABLE = "state"


class CurrentStateTable:
    """A table holding one row per key: the row with the greatest ``version`` column.

    ``bucket_by`` is computed from the key and decides which rows are stored together; an upsert
    rewrites only the buckets that its rows fall into. By default these are dealt by the whole
    key. An upsert that stops midway leaves the previous state current, and upserting the same
    rows again gives the same state.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        keys: Sequence[str],
        version: str,
        bucket_by: Column | None = None,
        buckets: int = 64,
    ):
        self.keys = list(keys)
        self.version = version
        self.store = BucketedStore(spark, location, F.struct(*keys) if bucket_by is None else bucket_by, buckets)

    def upsert(self, updates: DataFrame) -> DataFrame:
        """Merges ``updates`` into the state and returns the new state."""
        touched = [r[0] for r in updates.select(self.store.bucket()).distinct().collect()]
        previous = self.store.read(_TABLE, updates.schema, touched)
        _, paths = self.store.write(latest_per_key(previous.unionByName(updates), self.keys, self.version))
        self.store.commit({_TABLE: paths}, touched)
        return self.store.read(_TABLE, updates.schema)
