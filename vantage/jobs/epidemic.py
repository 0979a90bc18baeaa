"""Epidemic queries over tables stored under one folder, one function per query.

Each takes ``(spark, root)``, where ``root`` holds ``covid_deaths.parquet``
and ``covid_vaccinations.parquet``, and returns a lazy DataFrame.  Parameters
have defaults so the functions can be scheduled as they are; pass others to
the functions of :mod:`vantage.plans.epidemic` directly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vantage.plans import epidemic as plan
from vantage.session import new_work_dir
from vantage.sources.sinks import write_table
from vantage.sources.state_table import CurrentStateTable
from vantage.sources.tables import read_table

# Default parameters: a location to report on, a wildcard over location
# names, and the countries shown on the dashboard charts.
DEFAULT_PLACE = "jorramigal"
DEFAULT_PATTERN = "%RAMI%"
DASHBOARD_LOCATIONS = ("Jorramigal", "Galisdegal", "Harsaquagal", "Isbobelgal")


def _deaths(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "covid_deaths")


def _vaccinations(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "covid_vaccinations")


def daily_listing(spark: SparkSession, root: str) -> DataFrame:
    """Every daily row's cases, deaths and population, ordered by location and date."""
    return plan.daily_listing(_deaths(spark, root))


def aggregate_row_audit(spark: SparkSession, root: str) -> DataFrame:
    """Which locations are pre-aggregated rows, with the distinct death totals they report."""
    return plan.aggregate_row_audit(_deaths(spark, root))


def death_percentage(spark: SparkSession, root: str, place: str = DEFAULT_PLACE) -> DataFrame:
    """One location's daily cumulative cases, deaths and share of cases that ended in death."""
    return plan.death_percentage(_deaths(spark, root), place)


def infection_percentage(spark: SparkSession, root: str, pattern: str = DEFAULT_PATTERN) -> DataFrame:
    """Daily cumulative cases as a share of population for locations matching a pattern."""
    return plan.infection_percentage(_deaths(spark, root), pattern)


def infection_ranking(spark: SparkSession, root: str) -> DataFrame:
    """Every location ranked by its peak share of population infected."""
    return plan.infection_ranking(_deaths(spark, root))


def death_count_ranking(spark: SparkSession, root: str) -> DataFrame:
    """Pre-aggregated locations ranked by their highest cumulative death count."""
    return plan.death_count_ranking(_deaths(spark, root), level="aggregate")


def country_death_count_ranking(spark: SparkSession, root: str) -> DataFrame:
    """Countries ranked by their highest cumulative death count."""
    return plan.death_count_ranking(_deaths(spark, root), level="country")


def continent_peak_deaths(spark: SparkSession, root: str) -> DataFrame:
    """Per continent, the worst single country's cumulative death count."""
    return plan.continent_peak_deaths(_deaths(spark, root))


def global_totals(spark: SparkSession, root: str) -> DataFrame:
    """Global new cases and deaths over country rows and their death percentage."""
    return plan.global_totals(_deaths(spark, root))


def global_daily_totals(spark: SparkSession, root: str) -> DataFrame:
    """Global new cases, deaths and death percentage per day over country rows."""
    return plan.global_daily_totals(_deaths(spark, root))


def vaccination_progress(spark: SparkSession, root: str) -> DataFrame:
    """Per country and day, running vaccinations and the share of the population."""
    return plan.vaccination_progress(_deaths(spark, root), _vaccinations(spark, root))


def vaccination_progress_staged(spark: SparkSession, root: str) -> DataFrame:
    """Running vaccinations through a typed staging table, read back with the share."""
    location = new_work_dir(spark, "staging")
    return plan.vaccination_progress_staged(spark, _deaths(spark, root), _vaccinations(spark, root), location)


def vaccination_progress_view(spark: SparkSession, root: str) -> DataFrame:
    """Publishes the country running-vaccination rows as a view for dashboards."""
    return plan.vaccination_progress_view(_deaths(spark, root), _vaccinations(spark, root))


def death_rate_before_after(spark: SparkSession, root: str) -> DataFrame:
    """Per country, deaths per case before and after its first vaccination day."""
    return plan.death_rate_before_after(_deaths(spark, root), _vaccinations(spark, root))


def first_vaccination_dates(spark: SparkSession, root: str) -> DataFrame:
    """Per location, the first day with a positive number of vaccinations."""
    return plan.first_vaccination_dates(_vaccinations(spark, root))


def vaccination_report_count(spark: SparkSession, root: str, place: str = DEFAULT_PLACE) -> DataFrame:
    """How many of one location's rows report a positive number of doses."""
    return plan.vaccination_report_count(_vaccinations(spark, root), place)


def vaccination_reporting_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Per location, how sparsely daily doses and cumulative snapshots are reported."""
    return plan.vaccination_reporting_gaps(_vaccinations(spark, root))


def covid_daily_latest(spark: SparkSession, root: str) -> DataFrame:
    """The current daily table: each location and day at its newest published version.

    The feed is upserted into a current-state table keyed by (location, date)
    in a fresh folder of the shared work folder, which is returned. A month's rows are
    stored together, so a delivery of recent days leaves older months as they are.
    """
    folder = new_work_dir(spark, "covid_daily_latest")
    table = CurrentStateTable(spark, folder, plan.DAILY_KEY, "reported_at", bucket_by=F.trunc("date", "month"))
    return table.upsert(_deaths(spark, root))


def cumulative_count_audit(spark: SparkSession, root: str) -> DataFrame:
    """Per location, summed daily increments against the largest published totals."""
    return plan.cumulative_count_audit(_deaths(spark, root))


def latest_vaccinated_share(spark: SparkSession, root: str) -> DataFrame:
    """Each country's running vaccinations and share on its last paired date."""
    return plan.latest_vaccinated_share(_deaths(spark, root), _vaccinations(spark, root))


def latest_infected_share(spark: SparkSession, root: str) -> DataFrame:
    """Each country's share of population infected on its latest reported date."""
    return plan.latest_infected_share(_deaths(spark, root))


def feed_continent_deaths(spark: SparkSession, root: str) -> DataFrame:
    """Bar-chart data: the highest death count of each continent's own aggregate row."""
    return plan.continent_deaths(_deaths(spark, root))


def feed_infection_map(spark: SparkSession, root: str) -> DataFrame:
    """Map data: each country's peak share infected and peak case count."""
    return plan.infection_map(_deaths(spark, root))


def feed_vaccinated_series(spark: SparkSession, root: str, locations=DASHBOARD_LOCATIONS) -> DataFrame:
    """Line-chart data: running vaccinated share per day for the dashboard countries."""
    return plan.vaccinated_series(_deaths(spark, root), _vaccinations(spark, root), locations)


def feed_infected_series(spark: SparkSession, root: str, locations=DASHBOARD_LOCATIONS) -> DataFrame:
    """Line-chart data: share of population infected per day for the dashboard countries."""
    return plan.infected_series(_deaths(spark, root), locations)


def feed_before_after(spark: SparkSession, root: str, locations=DASHBOARD_LOCATIONS) -> DataFrame:
    """Dashboard data: before/after vaccination death rates, to two decimals."""
    return plan.before_after_feed(_deaths(spark, root), _vaccinations(spark, root), locations)


def run_dashboard_refresh(
    spark: SparkSession,
    deaths_path: str,
    vaccinations_path: str,
    out_dir: str,
    locations=DASHBOARD_LOCATIONS,
) -> DataFrame:
    """The whole dashboard job: from the two daily feeds, write the five dashboard data sets.

    Writes ``continent_deaths``, ``infection_map``, ``vaccinated_series``,
    ``infected_series`` and ``before_after`` as Parquet under ``out_dir`` and
    returns ``(dataset, rows, path)`` read back from what was written.
    """
    deaths = spark.read.parquet(deaths_path)
    vaccinations = spark.read.parquet(vaccinations_path)
    out = out_dir.rstrip("/")
    datasets = {
        "continent_deaths": plan.continent_deaths(deaths),
        "infection_map": plan.infection_map(deaths),
        "vaccinated_series": plan.vaccinated_series(deaths, vaccinations, locations),
        "infected_series": plan.infected_series(deaths, locations),
        "before_after": plan.before_after_feed(deaths, vaccinations, locations),
    }
    summary = None
    for name, df in datasets.items():
        path = write_table(df, f"{out}/{name}")
        counted = spark.read.parquet(path).agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(name).alias("dataset"), "rows", F.lit(path).alias("path")
        )
        summary = counted if summary is None else summary.unionByName(counted)
    return summary


def covid_dashboard_refresh(spark: SparkSession, root: str) -> DataFrame:
    """Writes the five dashboard data sets and returns what was written."""
    base = root.rstrip("/")
    return run_dashboard_refresh(
        spark,
        f"{base}/covid_deaths.parquet",
        f"{base}/covid_vaccinations.parquet",
        new_work_dir(spark, "dashboard"),
    )


def continent_death_totals(spark: SparkSession, root: str) -> DataFrame:
    """Per continent, its countries' summed peak deaths beside its own aggregate row."""
    return plan.continent_death_totals(_deaths(spark, root))


def continent_daily_deaths_check(spark: SparkSession, root: str) -> DataFrame:
    """Per continent and day, its countries' summed new deaths beside its own aggregate row's."""
    return plan.continent_daily_deaths_check(_deaths(spark, root))


def first_case_to_vaccination(spark: SparkSession, root: str) -> DataFrame:
    """Per country, the days from its first new case to its first vaccination day."""
    return plan.first_case_to_vaccination(_deaths(spark, root), _vaccinations(spark, root))


def covid_seven_day_incidence(spark: SparkSession, root: str) -> DataFrame:
    """New cases and deaths of the last seven days per 100,000 inhabitants, per country and day."""
    return plan.seven_day_incidence(_deaths(spark, root))


def death_rate_by_vaccination_week(spark: SparkSession, root: str) -> DataFrame:
    """Deaths per confirmed case week by week around each country's first vaccination."""
    return plan.death_rate_by_vaccination_week(_deaths(spark, root), _vaccinations(spark, root))


def covid_feed_mismatches(spark: SparkSession, root: str) -> DataFrame:
    """The rows of each daily feed that find no partner in the other, per location and with the cause."""
    return plan.feed_mismatches(_deaths(spark, root), _vaccinations(spark, root))


def covid_country_days(spark: SparkSession, root: str) -> DataFrame:
    """Both daily feeds as one clean table, written to a fresh folder: a row per country and day."""
    days = plan.country_days(_deaths(spark, root), _vaccinations(spark, root))
    return spark.read.parquet(write_table(days, new_work_dir(spark, "covid_country_days")))


def covid_vaccination_series(spark: SparkSession, root: str) -> DataFrame:
    """The daily series of cumulative doses without gaps, written to a fresh folder."""
    series = plan.vaccination_series(_deaths(spark, root), _vaccinations(spark, root))
    return spark.read.parquet(write_table(series, new_work_dir(spark, "covid_vaccination_series")))


def covid_reporting_delay(spark: SparkSession, root: str) -> DataFrame:
    """The share of daily cases and deaths that is known a number of days after the day itself."""
    return plan.reporting_delay(_deaths(spark, root))
