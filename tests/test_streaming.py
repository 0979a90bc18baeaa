"""Streams and incremental merges: the final result equals the batch result, across a restart.

Each test delivers a table in two parts split by publication time, so rows
published late (with an early date) arrive in the second part.  The job runs
after the first part, stops, and resumes from its saved progress after the
second; a third run with nothing new must change nothing.
"""

from __future__ import annotations

import pathlib
import tempfile

import pytest
from pyspark.sql import functions as F

from compare import assert_rows_equal, rows_of
from vantage.plans import epidemic as epidemic_plan
from vantage.plans import films as films_plan
from vantage.plans import housing as housing_plan
from vantage.sources.tables import read_table
from vantage.streaming import changelog
from vantage.streaming import epidemic as epidemic_streams
from vantage.streaming import films as film_streams
from vantage.streaming import housing as housing_streams


def _work() -> str:
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def _halves(df, order: str):
    middle = df.approxQuantile(order, [0.5], 0.0)[0]
    return df.filter(F.col(order) <= middle), df.filter(F.col(order) > middle)


def _run_in_two_deliveries(first, second, source, run, between=None):
    first.coalesce(1).write.mode("append").parquet(source)
    run()
    if between is not None:
        between()
    second.coalesce(1).write.mode("append").parquet(source)
    run()
    run()


def test_daily_latest_and_global_totals_survive_a_restart(spark, odd_root):
    deaths = read_table(spark, odd_root, "covid_deaths")
    by_time = deaths.withColumn("__t", F.unix_micros(F.col("reported_at").cast("timestamp")))
    first, second = (h.drop("__t") for h in _halves(by_time, "__t"))
    work = _work()

    def run():
        epidemic_streams.run_daily_latest(spark, f"{work}/source", f"{work}/latest", f"{work}/ck-latest")
        epidemic_streams.run_global_daily_totals(spark, f"{work}/source", f"{work}/totals", f"{work}/ck-totals")

    def compact():
        epidemic_streams.snapshot_daily_latest(spark, f"{work}/latest")
        epidemic_streams.snapshot_global_daily_totals(spark, f"{work}/totals")
        # A second snapshot with nothing new changes nothing.
        epidemic_streams.snapshot_daily_latest(spark, f"{work}/latest")

    _run_in_two_deliveries(first, second, f"{work}/source", run, between=compact)
    assert_rows_equal(
        rows_of(epidemic_streams.read_daily_latest(spark, f"{work}/latest")), rows_of(epidemic_plan.daily_latest(deaths))
    )
    assert_rows_equal(
        rows_of(epidemic_streams.read_global_daily_totals(spark, f"{work}/totals")),
        rows_of(epidemic_plan.global_daily_totals(deaths)),
        ordered=True,
    )


def test_vaccination_progress_revises_later_totals(spark, small_root):
    deaths = read_table(spark, small_root, "covid_deaths")
    vaccinations = read_table(spark, small_root, "covid_vaccinations")
    work = _work()
    d1, d2 = _halves(deaths.withColumn("__t", F.unix_micros(F.col("reported_at").cast("timestamp"))), "__t")
    v1, v2 = _halves(vaccinations.withColumn("__t", F.unix_micros(F.col("reported_at").cast("timestamp"))), "__t")
    d1.drop("__t").coalesce(1).write.parquet(f"{work}/d")
    v1.drop("__t").coalesce(1).write.parquet(f"{work}/v")

    def run():
        epidemic_streams.run_vaccination_progress(spark, f"{work}/d", f"{work}/v", f"{work}/out", f"{work}/ck")

    run()
    d2.drop("__t").coalesce(1).write.mode("append").parquet(f"{work}/d")
    v2.drop("__t").coalesce(1).write.mode("append").parquet(f"{work}/v")
    run()
    run()
    assert_rows_equal(
        rows_of(epidemic_streams.read_vaccination_progress(spark, f"{work}/out")),
        rows_of(epidemic_plan.vaccination_progress(deaths, vaccinations)),
    )


def test_dedup_stream_keeps_the_earliest_recorded_sale(spark, odd_root):
    sales = read_table(spark, odd_root, "housing_sales")
    first, second = _halves(sales, "UniqueID")
    work = _work()
    _run_in_two_deliveries(
        second,
        first,
        f"{work}/source",
        lambda: housing_streams.run_dedup_stream(spark, f"{work}/source", f"{work}/kept", f"{work}/ck"),
        between=lambda: housing_streams.snapshot_dedup_stream(spark, f"{work}/kept"),
    )
    assert_rows_equal(
        rows_of(housing_streams.read_dedup_stream(spark, f"{work}/kept")), rows_of(housing_plan.deduplicate(sales))
    )


def test_dedup_stream_compares_only_sales_that_may_have_a_repeat(spark, odd_root, monkeypatch):
    sales = read_table(spark, odd_root, "housing_sales").dropDuplicates(["UniqueID"])
    repeats = sales.limit(20).withColumn("UniqueID", -1 - F.col("UniqueID"))
    sales = sales.unionByName(repeats)
    work, expected, compared = _work(), rows_of(housing_plan.deduplicate(sales)), []
    sales.coalesce(1).write.parquet(f"{work}/source")
    deduplicate = housing_plan.deduplicate

    def watched(rows):
        compared.append(rows.count())
        return deduplicate(rows)

    monkeypatch.setattr(housing_plan, "deduplicate", watched)
    housing_streams.run_dedup_stream(spark, f"{work}/source", f"{work}/table", f"{work}/checkpoint")
    assert_rows_equal(rows_of(housing_streams.read_dedup_stream(spark, f"{work}/table")), expected)
    assert len(compared) == 2 and max(compared) < sales.count() / 2


def test_missing_profile_stream(spark, odd_root):
    films = read_table(spark, odd_root, "movies")
    first, second = _halves(films.withColumn("__k", F.xxhash64(*films.columns)), "__k")
    work = _work()
    _run_in_two_deliveries(
        first.drop("__k"),
        second.drop("__k"),
        f"{work}/source",
        lambda: film_streams.run_missing_profile(spark, f"{work}/source", f"{work}/profile", f"{work}/ck"),
    )
    assert_rows_equal(
        rows_of(film_streams.read_missing_profile(spark, f"{work}/profile")),
        rows_of(films_plan.missing_profile(films)),
    )


def test_incremental_clean_equals_a_full_clean_and_ignores_repeats(spark, odd_root):
    sales = read_table(spark, odd_root, "housing_sales")
    early, late = _halves(sales, "UniqueID")
    store = housing_streams.IncrementalClean(spark, f"{_work()}/register")
    store.merge(early)
    # A merge that stopped half-way leaves an uncommitted folder behind; it must not count.
    store.store.write(late.limit(10))
    store.merge(late)
    again = store.merge(late)
    assert_rows_equal(rows_of(again), rows_of(housing_plan.clean(sales)))


def _files(folder):
    return {path: path.stat().st_mtime_ns for path in pathlib.Path(folder).rglob("*.parquet") if "manifest" not in str(path)}


def test_corrections_equal_a_clean_of_the_corrected_register(spark, odd_root):
    sales = read_table(spark, odd_root, "housing_sales")
    folder = f"{_work()}/register"
    store = housing_streams.IncrementalClean(spark, folder, buckets=16)
    store.merge(sales)
    ends_in = lambda digit: F.col("UniqueID") % 10 == digit
    corrected = sales.filter(ends_in(1)).withColumns({"SalePrice": F.lit(1000).cast("long"), "PropertyAddress": F.lit(None).cast("string")})
    withdrawn = sales.filter(ends_in(0)).select("UniqueID")
    expected = rows_of(housing_plan.clean(sales.filter(~ends_in(0) & ~ends_in(1)).unionByName(corrected)))
    assert_rows_equal(rows_of(store.merge(corrected, withdrawn)), expected)
    assert_rows_equal(rows_of(store.merge(corrected, withdrawn)), expected)

    before = _files(folder)
    nothing = store.merge(sales.limit(0), spark.range(-5, 0).toDF("UniqueID"))
    assert_rows_equal(rows_of(nothing), expected)
    assert _files(folder) == before


def test_a_small_correction_rewrites_only_its_own_bucket(spark, odd_root, monkeypatch):
    sales = read_table(spark, odd_root, "housing_sales")
    folder = f"{_work()}/register"
    store = housing_streams.IncrementalClean(spark, folder, buckets=16)
    store.merge(sales)
    files, buckets = _files(folder), store.store.paths("clean")
    one = sales.filter("ParcelID is not null").orderBy("UniqueID").limit(1).withColumn("SalePrice", F.lit(7).cast("long"))

    def stop(*_):
        raise RuntimeError("stopped before the change became visible")

    with monkeypatch.context() as patched, pytest.raises(RuntimeError):
        patched.setattr(store.store, "commit", stop)
        store.merge(one)
    assert store.store.paths("clean") == buckets

    store.merge(one)
    now = store.store.paths("clean")
    assert len(buckets) > 5 and sum(now[b] != buckets[b] for b in buckets) == 1
    assert files.items() <= _files(folder).items()
    changed = sales.join(one, "UniqueID", "left_anti").unionByName(one)
    assert_rows_equal(rows_of(store.read()), rows_of(housing_plan.clean(changed)))


def test_sales_that_stay_as_they_are_are_rewritten_without_a_shuffle(spark, odd_root, monkeypatch):
    sales = read_table(spark, odd_root, "housing_sales").dropDuplicates(["UniqueID"])
    store = housing_streams.IncrementalClean(spark, f"{_work()}/register", buckets=4)
    store.merge(sales)
    write, in_place = store.store.write, []

    def watched(rows, in_place_rows=None, **kwargs):
        in_place.append(kwargs.get("in_place", in_place_rows))
        return write(rows, in_place[-1])

    monkeypatch.setattr(store.store, "write", watched)
    corrected = sales.filter("UniqueID % 10 = 1").withColumn("SalePrice", F.lit(1000).cast("long"))
    store.merge(corrected)
    assert len(in_place) == 2  # the raw sales and the clean ones
    for rows in in_place:
        assert rows.count() > sales.count() / 2
        assert "Exchange hashpartitioning" not in rows._jdf.queryExecution().executedPlan().toString()


def test_changes_too_many_to_send_to_every_task_give_the_same_register(spark, odd_root, monkeypatch):
    monkeypatch.setattr(housing_streams, "BROADCAST_ROWS", -1)
    sales = read_table(spark, odd_root, "housing_sales")
    store = housing_streams.IncrementalClean(spark, f"{_work()}/register", buckets=4)
    store.merge(sales)
    ends_in = lambda digit: F.col("UniqueID") % 10 == digit
    found = store.merge(sales.filter(ends_in(1)).withColumn("SalePrice", F.lit(7).cast("long")), sales.filter(ends_in(0)))
    price = F.when(ends_in(1), 7).otherwise(F.col("SalePrice")).cast("long")
    assert_rows_equal(rows_of(found), rows_of(housing_plan.clean(sales.filter(~ends_in(0)).withColumn("SalePrice", price))))


def test_a_stream_stopped_in_mid_batch_resumes_without_loss(spark, odd_root, monkeypatch):
    sales = read_table(spark, odd_root, "housing_sales")
    work = _work()
    for part in _halves(sales, "UniqueID"):
        part.coalesce(1).write.mode("append").parquet(f"{work}/source")
    write, calls = changelog.write_batch, []

    def stop_after_writing(batch, batch_id, table):
        write(batch, batch_id, table)
        calls.append(batch_id)
        if len(calls) == 2:
            raise RuntimeError("stopped before the batch was committed")

    with monkeypatch.context() as patched, pytest.raises(Exception, match="stopped before"):
        patched.setattr(changelog, "write_batch", stop_after_writing)
        housing_streams.run_dedup_stream(spark, f"{work}/source", f"{work}/table", f"{work}/checkpoint")
    housing_streams.run_dedup_stream(spark, f"{work}/source", f"{work}/table", f"{work}/checkpoint")
    assert_rows_equal(rows_of(housing_streams.read_dedup_stream(spark, f"{work}/table")), rows_of(housing_plan.deduplicate(sales)))
