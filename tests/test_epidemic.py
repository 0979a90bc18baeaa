"""Epidemic queries against their reference SQL, on the regular and the odd tables."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from compare import assert_matches_sql, assert_rows_equal, rows_of
from vantage.jobs import epidemic as jobs
from vantage.plans import epidemic as plan
from vantage.plans import epidemic_sql as sql
from vantage.sources.tables import read_table

# (query, reference SQL, columns whose order the query promises)
CASES = [
    (jobs.covid_country_days, sql.COVID_COUNTRY_DAYS_SQL, []),
    (jobs.covid_vaccination_series, sql.COVID_VACCINATION_SERIES_SQL, []),
    (jobs.covid_reporting_delay, sql.COVID_REPORTING_DELAY_SQL, ["delay_days"]),
    (jobs.daily_listing, sql.DAILY_LISTING_SQL, ["location", "date"]),
    (jobs.aggregate_row_audit, sql.AGGREGATE_ROW_AUDIT_SQL, []),
    (jobs.death_percentage, sql.DEATH_PERCENTAGE_SQL, ["location", "date"]),
    (jobs.infection_percentage, sql.INFECTION_PERCENTAGE_SQL, ["location", "date"]),
    (jobs.infection_ranking, sql.INFECTION_RANKING_SQL, ["population_covid_Percentage"]),
    (jobs.feed_infection_map, sql.FEED_INFECTION_MAP_SQL, ["population_covid_Percentage"]),
    (jobs.death_count_ranking, sql.DEATH_COUNT_RANKING_SQL, ["TotalDeathCount"]),
    (jobs.country_death_count_ranking, sql.COUNTRY_DEATH_COUNT_RANKING_SQL, ["TotalDeathCount"]),
    (jobs.continent_peak_deaths, sql.CONTINENT_PEAK_DEATHS_SQL, ["TotalDeathCount"]),
    (jobs.feed_continent_deaths, sql.FEED_CONTINENT_DEATHS_SQL, ["TotalDeathCount"]),
    (jobs.global_totals, sql.GLOBAL_TOTALS_SQL, []),
    (jobs.global_daily_totals, sql.GLOBAL_DAILY_TOTALS_SQL, ["date"]),
    (jobs.latest_infected_share, sql.LATEST_INFECTED_SHARE_SQL, []),
    (jobs.feed_infected_series, sql.FEED_INFECTED_SERIES_SQL, []),
    (jobs.first_vaccination_dates, sql.FIRST_VACCINATION_DATES_SQL, []),
    (jobs.vaccination_report_count, sql.VACCINATION_REPORT_COUNT_SQL, []),
    (jobs.vaccination_reporting_gaps, sql.VACCINATION_REPORTING_GAPS_SQL, []),
    (jobs.covid_daily_latest, sql.COVID_DAILY_LATEST_SQL, []),
    (jobs.cumulative_count_audit, sql.CUMULATIVE_COUNT_AUDIT_SQL, []),
    (jobs.continent_death_totals, sql.CONTINENT_DEATH_TOTALS_SQL, ["CountryDeathSum"]),
    (jobs.continent_daily_deaths_check, sql.CONTINENT_DAILY_DEATHS_CHECK_SQL, ["continent", "date"]),
    (jobs.first_case_to_vaccination, sql.FIRST_CASE_TO_VACCINATION_SQL, ["location"]),
    (jobs.covid_seven_day_incidence, sql.COVID_SEVEN_DAY_INCIDENCE_SQL, []),
    (jobs.death_rate_by_vaccination_week, sql.DEATH_RATE_BY_VACCINATION_WEEK_SQL, ["week"]),
    (jobs.covid_feed_mismatches, sql.COVID_FEED_MISMATCHES_SQL, []),
]


@pytest.mark.parametrize("query,reference,ordered", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, small_root, duck_small, query, reference, ordered):
    assert_matches_sql(query(spark, small_root), duck_small, reference, ordered)


@pytest.mark.parametrize("query,reference,ordered", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql_on_odd_rows(spark, odd_root, duck_odd, query, reference, ordered):
    assert_matches_sql(query(spark, odd_root), duck_odd, reference, ordered)


def test_place_ignores_case_and_trailing_spaces(spark, small_root):
    d = read_table(spark, small_root, "covid_deaths")
    v = read_table(spark, small_root, "covid_vaccinations")
    base = rows_of(plan.death_percentage(d, "Jorramigal"))
    assert base
    assert_rows_equal(rows_of(plan.death_percentage(d, "JORRAMIGAL   ")), base, ordered=True)
    count = rows_of(plan.vaccination_report_count(v, "Jorramigal"))
    assert rows_of(plan.vaccination_report_count(v, "jORRAMIGAL ")) == count
    assert rows_of(plan.vaccination_report_count(v, "nowhere")) == [(0,)]


def test_running_total_shares_ties_and_skips_nulls(spark):
    deaths = spark.createDataFrame(
        [("C", "A", "2021-01-01", 100), ("C", "A", "2021-01-02", 100), ("C", "A", "2021-01-03", 0)],
        "continent string, location string, date string, population bigint",
    ).withColumn("date", F.to_date("date"))
    vacc = spark.createDataFrame(
        [("A", "2021-01-01", None), ("A", "2021-01-02", 5), ("A", "2021-01-02", 7), ("A", "2021-01-03", 1)],
        "location string, date string, new_vaccinations bigint",
    ).withColumn("date", F.to_date("date"))
    out = plan.vaccination_progress(deaths, vacc).orderBy("Date", "New_Vaccinations").collect()
    assert [r.RollingPeopleVaccinated for r in out] == [None, 12, 12, 13]
    assert out[1].PercentVaccinated == pytest.approx(12.0)
    assert out[3].PercentVaccinated is None


def test_before_after_keeps_else_zero_and_drops_locations_without_cutoff(spark):
    deaths = spark.createDataFrame(
        [
            ("C", "A", "2021-01-01", 10, None),
            ("C", "A", "2021-01-02", 10, 2),
            ("C", "B", "2021-01-01", 10, 1),
            ("C", "N", "2021-01-01", 10, 1),
        ],
        "continent string, location string, date string, new_cases bigint, new_deaths bigint",
    ).withColumn("date", F.to_date("date"))
    vacc = spark.createDataFrame(
        [("A", "2021-01-02", 3), ("B", "2021-01-01", 1), ("N", "2021-01-01", 0)],
        "location string, date string, new_vaccinations bigint",
    ).withColumn("date", F.to_date("date"))
    out = {r.location: r for r in plan.death_rate_before_after(deaths, vacc).collect()}
    assert set(out) == {"A", "B"}
    # A: before = only the NULL-death day, which counts as 0 through ELSE 0 of the after row.
    assert out["A"].DeathRate_BeforeVax == pytest.approx(0.0)
    assert out["A"].DeathRate_AfterVax == pytest.approx(20.0)
    # B starts vaccinating on its first day: nothing before, so C = 0 and the rate is NULL.
    assert out["B"].DeathRate_BeforeVax is None
    assert out["B"].DeathRate_AfterVax == pytest.approx(10.0)


def test_dashboard_refresh_writes_the_five_feeds(spark, small_root):
    import tempfile

    out = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/dashboard"
    summary = {
        r.dataset: r
        for r in jobs.run_dashboard_refresh(
            spark, f"{small_root}/covid_deaths.parquet", f"{small_root}/covid_vaccinations.parquet", out
        ).collect()
    }
    expected = {
        "continent_deaths": jobs.feed_continent_deaths(spark, small_root),
        "infection_map": jobs.feed_infection_map(spark, small_root),
        "vaccinated_series": jobs.feed_vaccinated_series(spark, small_root),
        "infected_series": jobs.feed_infected_series(spark, small_root),
        "before_after": jobs.feed_before_after(spark, small_root),
    }
    assert set(summary) == set(expected)
    for name, df in expected.items():
        written = spark.read.parquet(summary[name].path)
        assert summary[name].rows == written.count()
        assert_rows_equal(rows_of(written), rows_of(df))


def test_pattern_wildcards_and_backslash(spark):
    rows = [(name, 1, 10) for name in ("a\\b", "AxB", "a_b", "ab", None)]
    deaths = spark.createDataFrame(rows, "location string, total_cases bigint, population bigint").withColumn(
        "date", F.to_date(F.lit("2021-01-01"))
    )
    found = lambda pattern: {r.location for r in plan.infection_percentage(deaths, pattern).collect()}
    assert found("a\\b") == {"a\\b"}
    assert found("a_b") == {"a\\b", "AxB", "a_b"}
    assert found("a%b") == {"a\\b", "AxB", "a_b", "ab"}


def test_viewed_progress_agrees_with_the_query(spark, small_root):
    columns = ["location", "date", "new_vaccinations", "RollingPeopleVaccinated"]
    rows = lambda df: rows_of(df.select(*[F.col(c).cast("string") for c in columns]))
    progress = rows(jobs.vaccination_progress(spark, small_root))
    assert progress
    assert_rows_equal(rows(jobs.vaccination_progress_view(spark, small_root)), progress)


def _made_up_feeds(spark):
    """Two small feeds invented for the tests: spelling variants, a reissued row and a day that only one feed has."""
    deaths = spark.sql(
        """select 'Asia' as continent, location, date(day) as date, 200L as population, 1L as total_cases,
                  cases as new_cases, 0L as total_deaths, 0L as new_deaths, to_timestamp_ntz(reported) as reported_at
           from values ('Abc', '2021-01-01', 5L, '2021-01-02'), ('ABC ', '2021-01-01', 7L, '2021-01-03'),
                       ('Abc', '2021-01-03', 1L, '2021-01-04') as t(location, day, cases, reported)"""
    )
    vaccinations = spark.sql(
        """select 'Asia' as continent, location, date(day) as date, total as total_vaccinations,
                  null as people_vaccinated, doses as new_vaccinations, to_timestamp_ntz('2021-02-01') as reported_at
           from values ('abc', '2021-01-01', 10L, null), ('Abc ', '2021-01-02', null, 30L),
                       ('Abc', '2021-01-05', 50L, 20L) as t(location, day, total, doses)"""
    )
    return deaths, vaccinations


def test_country_days_count_days_that_only_the_vaccination_feed_has(spark):
    deaths, vaccinations = _made_up_feeds(spark)
    once = plan.country_days(deaths, vaccinations).orderBy("date")
    assert [(r.location, r.new_cases, r.new_vaccinations, r.RollingPeopleVaccinated, r.PercentVaccinated) for r in once.collect()] == [
        ("ABC ", 7, None, None, None),
        ("Abc", 1, None, 30, 15.0),
    ]
    twice = plan.country_days(deaths.union(deaths), vaccinations.union(vaccinations)).orderBy("date")
    assert twice.collect() == once.collect()


def test_vaccination_series_fills_the_days_between_published_totals(spark):
    series = plan.vaccination_series(*_made_up_feeds(spark)).orderBy("date").collect()
    assert [r.total_vaccinations for r in series] == [10.0, 20.0, 30.0, 40.0, 50.0]
    assert [r.published for r in series] == [True, False, False, False, True]
    assert {r.location for r in series} == {"Abc"} and series[-1].PercentVaccinated == 25.0


def test_reporting_delay_replaces_a_version_by_the_next(spark):
    rows = plan.reporting_delay(_made_up_feeds(spark)[0].withColumn("location", F.lit("Abc"))).collect()
    assert [(r.delay_days, r.records, r.new_cases, r.cases_percent) for r in rows] == [(1, 2, 6, 75.0), (2, 2, 8, 100.0)]
