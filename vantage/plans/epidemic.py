"""Epidemic reporting over the daily case table and the daily vaccination table.

``deaths`` is the daily case-and-death table (``covid_deaths``) and
``vaccinations`` the daily vaccination table (``covid_vaccinations``).  Rows
whose ``continent`` is NULL are pre-aggregated locations (continents, World,
income groups) that repeat country figures at another grain; "countries" means
``continent IS NOT NULL``.  Locations and join keys compare exactly.

Every function returns a lazy DataFrame; sorting is the last step where a
result has an order.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vantage.functions import equals_ignoring_case, like_ignoring_case, percentage
from vantage.operators.aggregates import conditional_sum, count_rows, first_event_date, sum_and_ratio
from vantage.operators.cleaning import latest_per_key, remove_duplicates
from vantage.operators.windows import running_sum
from vantage.schemas import PERCENT_POPULATION_VACCINATED
from vantage.sources.staging import StagingTable

DAILY_KEY = ["location", "date"]


def countries(deaths: DataFrame) -> DataFrame:
    """Country rows only: pre-aggregated rows would double-count."""
    return deaths.filter(F.col("continent").isNotNull())


def aggregates_only(deaths: DataFrame) -> DataFrame:
    """Pre-aggregated rows only (continent is NULL)."""
    return deaths.filter(F.col("continent").isNull())


# ---------------------------------------------------------------- listings


def daily_listing(deaths: DataFrame) -> DataFrame:
    """Every daily row's case, death and population figures, by location and date."""
    return deaths.select(
        "location", "date", "total_cases", "new_cases", "total_deaths", "population"
    ).orderBy("location", "date")


def aggregate_row_audit(deaths: DataFrame) -> DataFrame:
    """Distinct (location, continent, total_deaths) of the pre-aggregated rows."""
    return aggregates_only(deaths).select("location", "continent", "total_deaths").distinct()


def death_percentage(deaths: DataFrame, place: str) -> DataFrame:
    """One location's daily cumulative counts and the share of cases that ended in death.

    ``place`` matches ignoring case and trailing spaces.
    """
    return (
        deaths.filter(equals_ignoring_case("location", place))
        .select(
            "location",
            "date",
            "total_cases",
            "total_deaths",
            percentage("total_deaths", "total_cases").alias("DeathPercentage"),
        )
        .orderBy("location", "date")
    )


def infection_percentage(deaths: DataFrame, pattern: str) -> DataFrame:
    """Daily cumulative cases as a share of population, for locations matching a wildcard pattern."""
    return (
        deaths.filter(like_ignoring_case("location", pattern))
        .select(
            "location",
            "date",
            "total_cases",
            "population",
            percentage("total_cases", "population").alias("population_covid_Percentage"),
        )
        .orderBy("location", "date")
    )


def infected_series(deaths: DataFrame, locations: Sequence[str]) -> DataFrame:
    """Line-chart data: daily cumulative cases as a share of population for chosen locations."""
    return deaths.filter(F.col("location").isin(list(locations))).select(
        "location",
        "date",
        percentage("total_cases", "population").alias("population_covid_Percentage"),
    )


# ---------------------------------------------------------------- rankings


def infection_ranking(deaths: DataFrame) -> DataFrame:
    """Each (location, population): peak cases and peak share infected, highest share first.

    Takes every row it is given; :func:`infection_map` limits it to countries.
    """
    return (
        deaths.groupBy("location", "population")
        .agg(
            F.max("total_cases").alias("Highest_infection_count"),
            F.max(percentage("total_cases", "population")).alias("population_covid_Percentage"),
        )
        .orderBy(F.col("population_covid_Percentage").desc_nulls_last())
    )


def infection_map(deaths: DataFrame) -> DataFrame:
    """Map data: :func:`infection_ranking` over countries."""
    return infection_ranking(countries(deaths))


def death_count_ranking(deaths: DataFrame, level: str = "aggregate") -> DataFrame:
    """Locations by their highest cumulative death count, highest first.

    ``level='aggregate'`` ranks the pre-aggregated locations, ``'country'`` the
    countries.  Nothing is divided by population.
    """
    if level == "aggregate":
        rows = aggregates_only(deaths)
    elif level == "country":
        rows = countries(deaths)
    else:
        raise ValueError(f"unknown level {level!r}")
    return (
        rows.groupBy("location")
        .agg(F.max("total_deaths").alias("TotalDeathCount"))
        .orderBy(F.col("TotalDeathCount").desc_nulls_last())
    )


def continent_peak_deaths(deaths: DataFrame) -> DataFrame:
    """Per continent, the worst single country's cumulative death count (not a sum)."""
    return (
        countries(deaths)
        .groupBy("continent")
        .agg(F.max("total_deaths").alias("TotalDeathCount"))
        .orderBy(F.col("TotalDeathCount").desc_nulls_last())
    )


def continent_deaths(deaths: DataFrame) -> DataFrame:
    """Bar-chart data: the highest death count of each continent's own pre-aggregated row.

    A pre-aggregated location counts when its name equals a continent value of
    the table; World, income groups and others drop out.  The continent names
    are few, so the semi join is broadcast once their size is known.
    """
    continent_names = countries(deaths).select(F.col("continent").alias("location")).distinct()
    return (
        aggregates_only(deaths)
        .groupBy("location")
        .agg(F.max("total_deaths").alias("TotalDeathCount"))
        .join(continent_names, on="location", how="left_semi")
        .orderBy(F.col("TotalDeathCount").desc_nulls_last())
    )


# ---------------------------------------------------------------- global sums


def global_totals(deaths: DataFrame) -> DataFrame:
    """One row over all country rows: summed new cases and deaths and their percentage."""
    return sum_and_ratio(countries(deaths), "new_deaths", "new_cases")


def global_daily_totals(deaths: DataFrame) -> DataFrame:
    """Per date over country rows: summed new cases and deaths and their percentage."""
    return sum_and_ratio(countries(deaths), "new_deaths", "new_cases", keys=["date"]).orderBy("date")


# ---------------------------------------------------------------- vaccination


def paired_vaccinations(deaths: DataFrame, vaccinations: DataFrame) -> DataFrame:
    """Daily rows paired with vaccination rows of exactly the same location and date.

    Repeats on either side multiply.  Columns: continent, location, date,
    population (from ``deaths``) and new_vaccinations.
    """
    d = deaths.select("continent", "location", "date", "population")
    v = vaccinations.select("location", "date", "new_vaccinations")
    return d.join(v, on=DAILY_KEY, how="inner").select(
        "continent", "location", "date", "population", "new_vaccinations"
    )


def vaccination_days(deaths: DataFrame, vaccinations: DataFrame) -> DataFrame:
    """Per location and day present on both sides: ``death_rows`` and summed ``doses``.

    Both are grouped counts of the inputs, combined map-side; ``doses`` is
    NULL when the day's vaccination rows carry no value.
    """
    day_rows = deaths.groupBy(*DAILY_KEY).agg(F.count(F.lit(1)).alias("death_rows"))
    day_doses = vaccinations.groupBy(*DAILY_KEY).agg(F.sum("new_vaccinations").alias("doses"))
    return day_rows.join(day_doses, on=DAILY_KEY, how="inner")


def running_vaccinations(days: DataFrame) -> DataFrame:
    """``(location, date, RollingPeopleVaccinated)`` from :func:`vaccination_days`.

    The pairs of one location and day add ``death_rows x doses`` to the
    total, so the window runs over one row per location and day, however
    many rows a location has.
    """
    steps = days.select(*DAILY_KEY, (F.col("death_rows") * F.col("doses")).alias("__step"))
    return running_sum(steps, "__step", ["location"], ["date"], "RollingPeopleVaccinated").drop("__step")


def progress_rows(pairs: DataFrame, totals: DataFrame) -> DataFrame:
    """The published columns of running vaccinations: pairs joined to their day's running total."""
    rolling = pairs.join(totals, on=DAILY_KEY, how="inner")
    return rolling.select(
        F.col("continent").alias("Continent"),
        F.col("location").alias("Location"),
        F.col("date").alias("Date"),
        F.col("population").alias("Population"),
        F.col("new_vaccinations").alias("New_Vaccinations"),
        "RollingPeopleVaccinated",
        percentage("RollingPeopleVaccinated", "population").alias("PercentVaccinated"),
    )


def _with_running_vaccinations(deaths: DataFrame, vaccinations: DataFrame) -> DataFrame:
    """The pairs of :func:`paired_vaccinations` with their running vaccination total.

    The large pair table is shuffled once, for its own join; the running
    totals come from per-day counts and join it on the same (location, date) key.
    """
    totals = running_vaccinations(vaccination_days(deaths, vaccinations))
    return paired_vaccinations(deaths, vaccinations).join(totals, on=DAILY_KEY, how="inner")


def vaccination_progress(deaths: DataFrame, vaccinations: DataFrame) -> DataFrame:
    """Per country pair row: running vaccinations and the share of the population they represent.

    The running total covers the location's pairs dated on or before the row,
    so rows sharing a date share one total.
    """
    c = countries(deaths)
    return progress_rows(paired_vaccinations(c, vaccinations), running_vaccinations(vaccination_days(c, vaccinations)))


def vaccinated_series(deaths: DataFrame, vaccinations: DataFrame, locations: Sequence[str]) -> DataFrame:
    """Line-chart data: running vaccinated share per day for chosen countries.

    The location filter sits on the window's partition column, so Spark pushes
    it below the window and the join into both scans.
    """
    return vaccination_progress(deaths, vaccinations).filter(
        F.col("Location").isin(list(locations))
    ).select("Location", "Date", "Population", "RollingPeopleVaccinated", "PercentVaccinated")


def latest_vaccinated_share(deaths: DataFrame, vaccinations: DataFrame) -> DataFrame:
    """Each country's running vaccinations and share on its last paired date.

    The running total on the last date covers every pair of the location, so
    it is a plain grouped sum: no window and no sort are needed.
    """
    pairs = paired_vaccinations(countries(deaths), vaccinations)
    per_location = pairs.groupBy("location").agg(
        F.max("date").alias("Date"),
        F.sum("new_vaccinations").alias("RollingPeopleVaccinated"),
        F.max_by("population", "date").alias("_population"),
    )
    return per_location.select(
        F.col("location").alias("Location"),
        "Date",
        "RollingPeopleVaccinated",
        percentage("RollingPeopleVaccinated", "_population").alias("PercentVaccinated"),
    )


def latest_infected_share(deaths: DataFrame) -> DataFrame:
    """Each country's cases as a share of population on its latest reported date.

    Among rows of that date the largest share wins; NULL only when all are NULL.
    """
    last = F.max(F.struct(F.col("date"), percentage("total_cases", "population").alias("pct")))
    return (
        countries(deaths)
        .groupBy("location")
        .agg(last.alias("_last"))
        .select("location", F.col("_last.date").alias("date"), F.col("_last.pct").alias("population_covid_Percentage"))
    )


def vaccination_progress_view(
    deaths: DataFrame, vaccinations: DataFrame, name: str = "PercentPopulationVaccinated2"
) -> DataFrame:
    """Publishes the country running-vaccination rows as a temporary view and reads it back."""
    rolling = _with_running_vaccinations(countries(deaths), vaccinations)
    rolling.select(
        "continent", "location", "date", "population", "new_vaccinations", "RollingPeopleVaccinated"
    ).createOrReplaceTempView(name)
    return deaths.sparkSession.table(name)


def vaccination_progress_staged(
    spark: SparkSession,
    deaths: DataFrame,
    vaccinations: DataFrame,
    location: str,
    name: str = "PercentPopulationVaccinated",
) -> DataFrame:
    """Running vaccinations through a typed staging table, then read back with the share.

    Unlike :func:`vaccination_progress`, all daily rows take part, the
    pre-aggregated ones included.  The staging table is dropped and recreated
    on each run, so a rerun gives the same rows.  ``location`` is the folder
    that holds the staged data.
    """
    table = StagingTable(spark, name, PERCENT_POPULATION_VACCINATED, location)
    table.drop_if_exists()
    table.create()
    rolling = _with_running_vaccinations(deaths, vaccinations)
    table.insert_select(
        rolling.select("continent", "location", "date", "population", "new_vaccinations", "RollingPeopleVaccinated")
    )
    staged = table.read()
    return staged.withColumn("PercentVaccinated", percentage("RollingPeopleVaccinated", "Population"))


def first_vaccination_dates(vaccinations: DataFrame) -> DataFrame:
    """First date on which each location reported a positive number of doses."""
    return first_event_date(
        vaccinations, "location", "date", F.col("new_vaccinations") > 0, name="first_vax_date"
    )


def death_rate_before_after(deaths: DataFrame, vaccinations: DataFrame) -> DataFrame:
    """Per country: deaths per confirmed case before and after its first vaccination day.

    The cutoff day counts as "after".  Each rate is ``100 * D / C`` where D and
    C sum the period's daily increments and count other rows as 0; locations
    without a cutoff are absent.  Rows are summed per location and day before
    the cutoffs join them, so what is shuffled grows with the days reported.
    """
    cutoffs = first_vaccination_dates(vaccinations)
    days = countries(deaths).groupBy("location", "date")
    rows = days.agg(F.sum("new_cases").alias("new_cases"), F.sum("new_deaths").alias("new_deaths")).join(
        cutoffs, on="location", how="inner"
    )
    before = F.col("date") < F.col("first_vax_date")
    after = F.col("date") >= F.col("first_vax_date")
    sums = rows.groupBy("location").agg(
        conditional_sum("new_deaths", before).alias("d_before"),
        conditional_sum("new_cases", before).alias("c_before"),
        conditional_sum("new_deaths", after).alias("d_after"),
        conditional_sum("new_cases", after).alias("c_after"),
    )
    return sums.select(
        "location",
        percentage("d_before", "c_before").alias("DeathRate_BeforeVax"),
        percentage("d_after", "c_after").alias("DeathRate_AfterVax"),
    ).orderBy(F.col("DeathRate_BeforeVax").desc_nulls_last())


def before_after_feed(deaths: DataFrame, vaccinations: DataFrame, locations: Sequence[str]) -> DataFrame:
    """Dashboard data: :func:`death_rate_before_after` for chosen countries, to two decimals."""
    rates = death_rate_before_after(deaths, vaccinations).filter(F.col("location").isin(list(locations)))
    return rates.select(
        "location",
        F.round("DeathRate_BeforeVax", 2).alias("DeathRate_BeforeVax"),
        F.round("DeathRate_AfterVax", 2).alias("DeathRate_AfterVax"),
    )


def vaccination_report_count(vaccinations: DataFrame, place: str) -> DataFrame:
    """Exactly one row: how many of one location's rows report a positive number of doses."""
    cond = equals_ignoring_case("location", place) & (F.col("new_vaccinations") > 0)
    return count_rows(vaccinations, cond, name="good_rows")


def vaccination_reporting_gaps(vaccinations: DataFrame) -> DataFrame:
    """Per location: rows, rows with daily doses, rows with a cumulative snapshot, missing share."""
    counts = vaccinations.groupBy("location").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count("new_vaccinations").alias("new_reported"),
        F.count("total_vaccinations").alias("total_reported"),
    )
    return counts.withColumn(
        "new_missing_fraction", F.lit(1.0) - F.col("new_reported").cast("double") / F.col("rows").cast("double")
    )


# ---------------------------------------------------------------- reissued rows


def upsert_latest(state: DataFrame | None, updates: DataFrame) -> DataFrame:
    """Upserts daily rows into a current-state table keyed by (location, date).

    The newest ``reported_at`` of each key wins; identical repeats count once.
    Applying the same updates twice gives the same state.
    """
    rows = updates if state is None else state.unionByName(updates)
    return latest_per_key(rows, DAILY_KEY, "reported_at")


def daily_latest(deaths: DataFrame) -> DataFrame:
    """The current state of the daily table: each (location, date) at its newest version."""
    return upsert_latest(None, deaths)


def cumulative_count_audit(deaths: DataFrame) -> DataFrame:
    """Per location: summed daily increments against the largest published totals.

    Runs on the current state, so reissued rows count once.  It only reports.
    """
    return (
        daily_latest(deaths)
        .groupBy("location")
        .agg(
            F.sum("new_cases").alias("sum_new_cases"),
            F.max("total_cases").alias("max_total_cases"),
            F.sum("new_deaths").alias("sum_new_deaths"),
            F.max("total_deaths").alias("max_total_deaths"),
        )
    )


def continent_death_totals(deaths: DataFrame) -> DataFrame:
    """Per continent: the sum of its countries' peak death counts beside its own aggregate row's peak.

    The bar chart of deaths by continent reads the pre-aggregated continent
    rows; this cross-check rebuilds the figure from the countries, so a gap
    between the two columns shows countries missing from, or reported
    differently in, the aggregate rows.
    """
    country_peaks = countries(deaths).groupBy("continent", "location").agg(F.max("total_deaths").alias("peak"))
    summed = country_peaks.groupBy("continent").agg(
        F.count(F.lit(1)).alias("countries"), F.sum("peak").alias("CountryDeathSum")
    )
    own_rows = (
        aggregates_only(deaths)
        .groupBy(F.col("location").alias("continent"))
        .agg(F.max("total_deaths").alias("AggregateRowDeaths"))
    )
    return summed.join(own_rows, on="continent", how="left").orderBy(F.col("CountryDeathSum").desc_nulls_last())


def continent_daily_deaths_check(deaths: DataFrame) -> DataFrame:
    """Per continent and day: its countries' summed new deaths beside its own aggregate row's.

    Shows when the two grains drift apart.  Days present on one side only
    appear with NULL on the other; ``difference`` is aggregate minus countries.
    Both sides are grouped sums, combined map-side before the join.
    """
    from_countries = (
        countries(deaths).groupBy("continent", "date").agg(F.sum("new_deaths").alias("country_new_deaths"))
    )
    continent_names = countries(deaths).select(F.col("continent").alias("location")).distinct()
    from_aggregates = (
        aggregates_only(deaths)
        .groupBy("location", "date")
        .agg(F.sum("new_deaths").alias("aggregate_new_deaths"))
        .join(continent_names, on="location", how="left_semi")
        .withColumnRenamed("location", "continent")
    )
    return (
        from_countries.join(from_aggregates, on=["continent", "date"], how="full_outer")
        .withColumn("difference", F.col("aggregate_new_deaths") - F.col("country_new_deaths"))
        .orderBy("continent", "date")
    )


def first_case_to_vaccination(deaths: DataFrame, vaccinations: DataFrame) -> DataFrame:
    """Per country: its first day with a new case, its first vaccination day, and the days between.

    This is the length of the "before" period of :func:`death_rate_before_after`.
    A country with no positive case count or no positive vaccination count
    keeps a NULL for that date and for the gap; both sides are grouped
    minimums combined map-side, joined on the location.
    """
    first_case = (
        countries(deaths)
        .groupBy("location")
        .agg(F.min(F.when(F.col("new_cases") > 0, F.col("date"))).alias("first_case_date"))
    )
    return (
        first_case.join(first_vaccination_dates(vaccinations), on="location", how="left")
        .withColumn("days_to_first_vaccination", F.datediff("first_vax_date", "first_case_date"))
        .orderBy("location")
    )


def seven_day_incidence(deaths: DataFrame) -> DataFrame:
    """Per country and day: cases and deaths of the last seven calendar days, also per 100,000 inhabitants.

    Runs on the current state, so reissued rows count once. A window holds one
    country's days, whose number does not grow with the countries.
    """
    last_week = Window.partitionBy("location").orderBy(F.unix_date("date")).rangeBetween(-6, 0)
    summed = countries(daily_latest(deaths)).select(
        "location",
        "date",
        "population",
        F.sum("new_cases").over(last_week).alias("cases_7d"),
        F.sum("new_deaths").over(last_week).alias("deaths_7d"),
    )
    per_100k = lambda c: F.try_divide(F.col(c).cast("double") * 100000.0, F.col("population").cast("double"))
    return summed.select(
        "*", per_100k("cases_7d").alias("cases_per_100k"), per_100k("deaths_7d").alias("deaths_per_100k")
    )


def death_rate_by_vaccination_week(deaths: DataFrame, vaccinations: DataFrame) -> DataFrame:
    """Deaths per confirmed case by week since each country's first vaccination day, over all countries.

    That day opens week 0. Countries without one are absent.
    """
    days = countries(deaths).groupBy("location", "date")
    days = days.agg(F.sum("new_cases").alias("new_cases"), F.sum("new_deaths").alias("new_deaths"))
    week = F.floor(F.datediff("date", "first_vax_date") / 7).cast("int").alias("week")
    return (
        days.join(first_vaccination_dates(vaccinations), on="location")
        .groupBy(week)
        .agg(
            F.count_distinct("location").alias("countries"),
            F.sum("new_cases").alias("new_cases"),
            F.sum("new_deaths").alias("new_deaths"),
        )
        .withColumn("DeathPercentage", percentage("new_deaths", "new_cases"))
        .orderBy("week")
    )


def feed_mismatches(deaths: DataFrame, vaccinations: DataFrame) -> DataFrame:
    """Rows of each feed without a partner of the same location and date in the other, per location.

    The cause is a missing day, another spelling (case and surrounding spaces) or an unknown
    location. The feeds are counted per location and day first; only locations are joined.
    """
    feeds = {"covid_deaths": "covid_vaccinations", "covid_vaccinations": "covid_deaths"}
    rows = deaths.select("location", "date", F.lit("covid_deaths").alias("feed")).unionByName(
        vaccinations.select("location", "date", F.lit("covid_vaccinations").alias("feed"))
    )
    days = rows.groupBy("location", "date").agg(*[F.count_if(F.col("feed") == f).alias(f) for f in feeds])

    def summary(feed: str, other: str) -> Column:
        alone = (F.col(feed) > 0) & (F.col(other) == 0)
        return F.struct(
            F.lit(feed).alias("feed"),
            F.sum(feed).alias("total_rows"),
            F.sum(F.when(alone, F.col(feed)).otherwise(0)).alias("unmatched_rows"),
            F.min(F.when(alone, F.col("date"))).alias("first_date"),
            F.max(F.when(alone, F.col("date"))).alias("last_date"),
        ).alias(feed)

    places = days.groupBy("location").agg(*[summary(feed, other) for feed, other in feeds.items()])
    name = F.trim(F.lower("location")).alias("name")
    spelling = lambda feed: F.min(F.when(F.col(feed)["total_rows"] > 0, F.col("location"))).alias(f"{feed}_spelling")
    places = places.select("*", name).join(places.groupBy(name).agg(*map(spelling, feeds)), "name")
    sides = [
        F.struct(
            F.col(feed).alias("own"),
            (F.col(other)["total_rows"] > 0).alias("known"),
            F.col(f"{other}_spelling").alias("other"),
        )
        for feed, other in feeds.items()
    ]
    found = places.select("location", F.array(*sides).alias("sides")).select("location", F.inline("sides"))
    cause = F.when(F.col("known"), "missing day").when(F.col("other").isNotNull(), "spelling").otherwise("unknown location")
    return found.filter("own.unmatched_rows > 0").select(
        "own.feed",
        "location",
        "own.total_rows",
        "own.unmatched_rows",
        "own.first_date",
        "own.last_date",
        cause.alias("cause"),
        F.when(~F.col("known"), F.col("other")).alias("other_spelling"),
    )


# ------------------------------------------------- both feeds as one clean table


def latest_records(feed: DataFrame) -> DataFrame:
    """One row per place and date: the version published last, with ``place`` added.

    ``place`` is the location in lower case without trailing spaces, so spellings that differ
    only in these are one place. Of versions published at the same time, the one whose location
    comes first by code point stays.
    """
    placed = feed.withColumn("place", F.lower(F.rtrim("location")))
    return remove_duplicates(placed, ["place", "date"], [F.col("reported_at").desc(), F.col("location")])


def country_days(deaths: DataFrame, vaccinations: DataFrame) -> DataFrame:
    """One row per country and day: cases, deaths, and vaccinations up to that day.

    Reissued rows are merged by :func:`latest_records`, so repeating input rows changes nothing.
    The running total also counts vaccination days that the case feed lacks.
    """
    days = latest_records(deaths).select("place", "date", F.struct(*[c for c in deaths.columns if c != "reported_at"]).alias("day"))
    doses = latest_records(vaccinations).select("place", "date", "new_vaccinations")
    both = days.join(doses, ["place", "date"], "full")
    so_far = Window.partitionBy("place").orderBy("date").rowsBetween(Window.unboundedPreceding, 0)
    total = F.sum("new_vaccinations").over(so_far).alias("RollingPeopleVaccinated")
    rows = both.select("day", "new_vaccinations", total).filter(F.col("day.continent").isNotNull())
    columns = ["continent", "location", "date", "population", "total_cases", "new_cases", "total_deaths", "new_deaths"]
    return rows.select(
        *[f"day.{c}" for c in columns],
        "new_vaccinations",
        "RollingPeopleVaccinated",
        percentage("RollingPeopleVaccinated", "day.population").alias("PercentVaccinated"),
    )


def vaccination_series(deaths: DataFrame, vaccinations: DataFrame) -> DataFrame:
    """Cumulative doses for each country and calendar day from its first to its last published total.

    Between two published totals the doses lie on a straight line. Name and population come from
    the country's latest records.
    """
    latest = lambda value, when: F.max_by(value, F.when(when, F.col("date")))
    named = countries(latest_records(deaths)).groupBy("place").agg(
        F.max_by("location", "date").alias("location"),
        latest("population", F.col("population").isNotNull()).alias("population"),
    )
    published = latest_records(vaccinations).filter(F.col("total_vaccinations").isNotNull())
    in_order = Window.partitionBy("place").orderBy("date")
    following = F.lead(F.struct("date", "total_vaccinations")).over(in_order).alias("next")
    spans = published.select("place", "date", "total_vaccinations", following)
    last_day = F.coalesce(F.date_sub("next.date", 1), "date")
    days = spans.select("*", F.explode(F.sequence("date", last_day)).alias("day"))
    steps = F.datediff("day", "date") / F.datediff("next.date", "date")
    rise = (F.col("next.total_vaccinations") - F.col("total_vaccinations")) * steps
    is_published = F.col("day") == F.col("date")
    return (
        days.withColumn("doses", F.col("total_vaccinations") + F.when(is_published, 0.0).otherwise(rise))
        .join(named, "place")
        .select(
            "location",
            F.col("day").alias("date"),
            "population",
            F.col("doses").alias("total_vaccinations"),
            is_published.alias("published"),
            percentage("doses", "population").alias("PercentVaccinated"),
        )
    )


def reporting_delay(deaths: DataFrame) -> DataFrame:
    """How complete the countries' daily cases and deaths are a number of days after the day itself.

    At each delay a location-day counts with the version that was the newest by then. What a
    version changes against the one before it is summed up by delay; the running totals of these
    changes are the counts known by then. There is one row per delay, so the last window is small.
    """
    counts = ["new_cases", "new_deaths"]
    delay = F.datediff("reported_at", "date").alias("delay_days")
    versions = countries(deaths).groupBy("location", "date", delay).agg(
        F.max_by(F.struct(*counts), "reported_at").alias("known")
    )
    before = F.lag("known").over(Window.partitionBy("location", "date").orderBy("delay_days"))
    changes = versions.withColumn("before", before)
    is_value = lambda side, c: F.when(F.col(f"{side}.{c}").isNotNull(), 1).otherwise(0)
    change = lambda c: F.coalesce(f"known.{c}", F.lit(0)) - F.coalesce(f"before.{c}", F.lit(0))
    by_delay = changes.groupBy("delay_days").agg(
        F.count_if(F.col("before").isNull()).alias("records"),
        *[F.sum(change(c)).alias(c) for c in counts],
        *[F.sum(is_value("known", c) - is_value("before", c)).alias(f"{c}_values") for c in counts],
    )
    until = Window.orderBy("delay_days").rowsBetween(Window.unboundedPreceding, 0)
    known = lambda c: F.when(F.sum(f"{c}_values").over(until) > 0, F.sum(c).over(until))
    totals = by_delay.select("delay_days", F.sum("records").over(until).alias("records"), *[known(c).alias(c) for c in counts])
    last = totals.agg(*[F.max_by(c, "delay_days").alias(f"last_{c}") for c in counts])
    share = lambda c, name: percentage(c, F.nullif(last.select(f"last_{c}").scalar(), F.lit(0))).alias(name)
    return totals.select(
        "*", share("new_cases", "cases_percent"), share("new_deaths", "deaths_percent")
    ).orderBy("delay_days")
