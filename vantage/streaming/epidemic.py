"""Epidemic results maintained while the daily feeds arrive as streams.

Each ``run_*`` function processes everything available in its source folder
and returns when done; calling it again with the same checkpoint picks up
only what arrived since.  Each ``read_*`` function returns the current result
from what the runs wrote.  Late rows are never dropped: no watermark bounds
how late a row may come.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vantage.functions import percentage
from vantage.operators.cleaning import latest_per_key
from vantage.plans import epidemic as plan
from vantage.schemas import COVID_DEATHS, COVID_VACCINATIONS
from vantage.streaming import changelog


def _stream(spark: SparkSession, source: str, schema, files_per_batch: int) -> DataFrame:
    return spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch).parquet(source)


# ------------------------------------------------------------ current state


def run_daily_latest(spark: SparkSession, source: str, table: str, checkpoint: str, files_per_batch: int = 1):
    """Upserts the daily case feed into a current-state log keyed by (location, date).

    Each batch keeps only its newest version of each key; reissues and late
    rows in later batches supersede earlier ones when the table is read.
    """

    def upsert(batch: DataFrame, batch_id: int) -> None:
        changelog.write_batch(latest_per_key(batch, plan.DAILY_KEY, "reported_at"), batch_id, table)

    builder = _stream(spark, source, COVID_DEATHS, files_per_batch).writeStream.foreachBatch(upsert)
    return changelog.run_available(builder, checkpoint)


def _newest_version(rows: DataFrame) -> DataFrame:
    return latest_per_key(rows, plan.DAILY_KEY, "reported_at")


def read_daily_latest(spark: SparkSession, table: str) -> DataFrame:
    """The current daily table: each (location, date) at its newest ``reported_at``."""
    return changelog.read_current(spark, table, _newest_version).select(*COVID_DEATHS.fieldNames())


def snapshot_daily_latest(spark: SparkSession, table: str) -> int | None:
    """Stores the current daily table so that later reads start from it."""
    return changelog.snapshot(spark, table, _newest_version)


# ------------------------------------------------------------ global daily totals


def run_global_daily_totals(spark: SparkSession, source: str, table: str, checkpoint: str, files_per_batch: int = 1):
    """Keeps per-day sums of new cases and deaths over country rows in Spark's state store.

    The state holds one row per date, however late a row arrives; each batch
    logs the dates whose sums changed.
    """
    sums = (
        _stream(spark, source, COVID_DEATHS, files_per_batch)
        .filter(F.col("continent").isNotNull())
        .groupBy("date")
        .agg(F.sum("new_cases").alias("total_cases"), F.sum("new_deaths").alias("total_deaths"))
    )
    builder = sums.writeStream.outputMode("update").foreachBatch(
        lambda batch, batch_id: changelog.write_batch(batch, batch_id, table)
    )
    return changelog.run_available(builder, checkpoint)


def _newest_per_date(rows: DataFrame) -> DataFrame:
    return changelog.newest_batch_rows(rows, ["date"])


def read_global_daily_totals(spark: SparkSession, table: str) -> DataFrame:
    """The current per-day totals with their death percentage, by date."""
    current = changelog.read_current(spark, table, _newest_per_date)
    return current.select(
        "date", "total_cases", "total_deaths", percentage("total_deaths", "total_cases").alias("DeathPercentage")
    ).orderBy("date")


def snapshot_global_daily_totals(spark: SparkSession, table: str) -> int | None:
    """Stores the current per-day totals so that later reads start from them."""
    return changelog.snapshot(spark, table, _newest_per_date)


# ------------------------------------------------------------ running vaccinations


def run_vaccination_progress(
    spark: SparkSession,
    deaths_source: str,
    vaccinations_source: str,
    table: str,
    checkpoint: str,
    files_per_batch: int = 1,
):
    """Keeps what running vaccinations need while both feeds arrive.

    Both feeds form one stream.  Each batch writes, under its batch number,
    its rows (``raw``) and its per location-day counts: rows of country
    deaths, rows of vaccinations and summed doses (``days``).  A batch costs
    work in proportion to its own size; a late row lands in its day's counts,
    so every later running total of its location is revised when read.
    """
    base = table.rstrip("/")
    d = (
        _stream(spark, deaths_source, COVID_DEATHS, files_per_batch)
        .filter(F.col("continent").isNotNull())
        .select(
            F.lit("d").alias("side"), "continent", "location", "date", "population",
            F.lit(None).cast("bigint").alias("new_vaccinations"),
        )
    )
    v = _stream(spark, vaccinations_source, COVID_VACCINATIONS, files_per_batch).select(
        F.lit("v").alias("side"), F.lit(None).cast("string").alias("continent"), "location", "date",
        F.lit(None).cast("bigint").alias("population"), "new_vaccinations",
    )

    def apply(batch: DataFrame, batch_id: int) -> None:
        changelog.write_batch(batch, batch_id, f"{base}/raw")
        counts = batch.groupBy(*plan.DAILY_KEY).agg(
            F.count(F.when(F.col("side") == "d", F.lit(1))).alias("death_rows"),
            F.count(F.when(F.col("side") == "v", F.lit(1))).alias("vaccination_rows"),
            F.sum("new_vaccinations").alias("doses"),
        )
        changelog.write_batch(counts, batch_id, f"{base}/days")

    builder = d.unionByName(v).writeStream.foreachBatch(apply)
    return changelog.run_available(builder, checkpoint)


def read_vaccination_progress(spark: SparkSession, table: str) -> DataFrame:
    """The current running vaccinations over everything received.

    The day counts of all batches are summed (one row per location and day),
    the running totals are taken over them, and the received rows are paired
    and joined to their day's total.
    """
    base = table.rstrip("/")
    raw = changelog.read_log(spark, f"{base}/raw").drop(changelog.BATCH)
    days = (
        changelog.read_log(spark, f"{base}/days")
        .groupBy(*plan.DAILY_KEY)
        .agg(
            F.sum("death_rows").alias("death_rows"),
            F.sum("vaccination_rows").alias("vaccination_rows"),
            F.sum("doses").alias("doses"),
        )
        .filter((F.col("death_rows") > 0) & (F.col("vaccination_rows") > 0))
    )
    pairs = plan.paired_vaccinations(raw.filter(F.col("side") == "d"), raw.filter(F.col("side") == "v"))
    return plan.progress_rows(pairs, plan.running_vaccinations(days))
