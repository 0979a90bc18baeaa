"""Reference SQL for the epidemic queries, as a check of the DataFrame plans.

Each constant states in plain SQL what one query of :mod:`vantage.jobs.epidemic`
returns with its default parameters, over views named ``covid_deaths`` and
``covid_vaccinations``.  The text is portable SQL (it runs in DuckDB as well as
Spark SQL); ratios are spelled out in double precision with an explicit NULL
for a zero denominator.
"""

DAILY_LISTING_SQL = """
SELECT location, date, total_cases, new_cases, total_deaths, population
FROM covid_deaths
ORDER BY location, date
"""

AGGREGATE_ROW_AUDIT_SQL = """
SELECT DISTINCT location, continent, total_deaths
FROM covid_deaths
WHERE continent IS NULL
"""

DEATH_PERCENTAGE_SQL = """
SELECT location, date, total_cases, total_deaths,
       CAST(total_deaths AS DOUBLE) * 100 / NULLIF(CAST(total_cases AS DOUBLE), 0) AS DeathPercentage
FROM covid_deaths
WHERE lower(rtrim(location)) = lower(rtrim('jorramigal'))
ORDER BY location, date
"""

INFECTION_PERCENTAGE_SQL = """
SELECT location, date, total_cases, population,
       CAST(total_cases AS DOUBLE) * 100 / NULLIF(CAST(population AS DOUBLE), 0) AS population_covid_Percentage
FROM covid_deaths
WHERE lower(location) LIKE lower('%RAMI%')
ORDER BY location, date
"""

INFECTION_RANKING_SQL = """
SELECT location, population, max(total_cases) AS Highest_infection_count,
       max(CAST(total_cases AS DOUBLE) * 100 / NULLIF(CAST(population AS DOUBLE), 0)) AS population_covid_Percentage
FROM covid_deaths
GROUP BY location, population
ORDER BY population_covid_Percentage DESC NULLS LAST
"""

FEED_INFECTION_MAP_SQL = """
SELECT location, population, max(total_cases) AS Highest_infection_count,
       max(CAST(total_cases AS DOUBLE) * 100 / NULLIF(CAST(population AS DOUBLE), 0)) AS population_covid_Percentage
FROM covid_deaths
WHERE continent IS NOT NULL
GROUP BY location, population
ORDER BY population_covid_Percentage DESC NULLS LAST
"""

DEATH_COUNT_RANKING_SQL = """
SELECT location, max(total_deaths) AS TotalDeathCount
FROM covid_deaths
WHERE continent IS NULL
GROUP BY location
ORDER BY TotalDeathCount DESC NULLS LAST
"""

COUNTRY_DEATH_COUNT_RANKING_SQL = """
SELECT location, max(total_deaths) AS TotalDeathCount
FROM covid_deaths
WHERE continent IS NOT NULL
GROUP BY location
ORDER BY TotalDeathCount DESC NULLS LAST
"""

CONTINENT_PEAK_DEATHS_SQL = """
SELECT continent, max(total_deaths) AS TotalDeathCount
FROM covid_deaths
WHERE continent IS NOT NULL
GROUP BY continent
ORDER BY TotalDeathCount DESC NULLS LAST
"""

FEED_CONTINENT_DEATHS_SQL = """
SELECT location, max(total_deaths) AS TotalDeathCount
FROM covid_deaths
WHERE continent IS NULL
  AND location IN (SELECT continent FROM covid_deaths WHERE continent IS NOT NULL)
GROUP BY location
ORDER BY TotalDeathCount DESC NULLS LAST
"""

GLOBAL_TOTALS_SQL = """
SELECT CAST(sum(new_cases) AS BIGINT) AS total_cases,
       CAST(sum(new_deaths) AS BIGINT) AS total_deaths,
       CAST(sum(new_deaths) AS DOUBLE) * 100 / NULLIF(CAST(sum(new_cases) AS DOUBLE), 0) AS DeathPercentage
FROM covid_deaths
WHERE continent IS NOT NULL
"""

GLOBAL_DAILY_TOTALS_SQL = """
SELECT date,
       CAST(sum(new_cases) AS BIGINT) AS total_cases,
       CAST(sum(new_deaths) AS BIGINT) AS total_deaths,
       CAST(sum(new_deaths) AS DOUBLE) * 100 / NULLIF(CAST(sum(new_cases) AS DOUBLE), 0) AS DeathPercentage
FROM covid_deaths
WHERE continent IS NOT NULL
GROUP BY date
ORDER BY date
"""

LATEST_INFECTED_SHARE_SQL = """
WITH c AS (SELECT * FROM covid_deaths WHERE continent IS NOT NULL),
     last AS (SELECT location, max(date) AS date FROM c GROUP BY location)
SELECT c.location, c.date,
       max(CAST(c.total_cases AS DOUBLE) * 100 / NULLIF(CAST(c.population AS DOUBLE), 0))
         AS population_covid_Percentage
FROM c JOIN last ON c.location = last.location AND c.date = last.date
GROUP BY c.location, c.date
"""

FEED_INFECTED_SERIES_SQL = """
SELECT location, date,
       CAST(total_cases AS DOUBLE) * 100 / NULLIF(CAST(population AS DOUBLE), 0) AS population_covid_Percentage
FROM covid_deaths
WHERE location IN ('Jorramigal', 'Galisdegal', 'Harsaquagal', 'Isbobelgal')
"""

FIRST_VACCINATION_DATES_SQL = """
SELECT location, min(date) AS first_vax_date
FROM covid_vaccinations
WHERE new_vaccinations > 0
GROUP BY location
"""

VACCINATION_REPORT_COUNT_SQL = """
SELECT count(*) AS good_rows
FROM covid_vaccinations
WHERE lower(rtrim(location)) = lower(rtrim('jorramigal')) AND new_vaccinations > 0
"""

VACCINATION_REPORTING_GAPS_SQL = """
SELECT location, count(*) AS "rows", count(new_vaccinations) AS new_reported,
       count(total_vaccinations) AS total_reported,
       1 - CAST(count(new_vaccinations) AS DOUBLE) / count(*) AS new_missing_fraction
FROM covid_vaccinations
GROUP BY location
"""

COVID_DAILY_LATEST_SQL = """
SELECT continent, location, date, population, total_cases, new_cases, total_deaths, new_deaths, reported_at
FROM (
  SELECT *, row_number() OVER (PARTITION BY location, date ORDER BY reported_at DESC) AS rn
  FROM covid_deaths
) t
WHERE rn = 1
"""

CUMULATIVE_COUNT_AUDIT_SQL = f"""
SELECT location,
       CAST(sum(new_cases) AS BIGINT) AS sum_new_cases, max(total_cases) AS max_total_cases,
       CAST(sum(new_deaths) AS BIGINT) AS sum_new_deaths, max(total_deaths) AS max_total_deaths
FROM ({COVID_DAILY_LATEST_SQL}) t
GROUP BY location
"""

COVID_DEATHS_ROWS_SQL = "SELECT * FROM covid_deaths"

COVID_VACCINATIONS_ROWS_SQL = "SELECT * FROM covid_vaccinations"

CONTINENT_DEATH_TOTALS_SQL = """
WITH peaks AS (
  SELECT continent, location, max(total_deaths) AS peak
  FROM covid_deaths WHERE continent IS NOT NULL GROUP BY continent, location
),
summed AS (
  SELECT continent, count(*) AS countries, CAST(sum(peak) AS BIGINT) AS CountryDeathSum
  FROM peaks GROUP BY continent
),
own_rows AS (
  SELECT location AS continent, max(total_deaths) AS AggregateRowDeaths
  FROM covid_deaths WHERE continent IS NULL GROUP BY location
)
SELECT s.continent, s.countries, s.CountryDeathSum, o.AggregateRowDeaths
FROM summed s LEFT JOIN own_rows o ON s.continent = o.continent
ORDER BY CountryDeathSum DESC NULLS LAST
"""

CONTINENT_DAILY_DEATHS_CHECK_SQL = """
WITH c AS (
  SELECT continent, date, CAST(sum(new_deaths) AS BIGINT) AS country_new_deaths
  FROM covid_deaths WHERE continent IS NOT NULL GROUP BY continent, date
),
a AS (
  SELECT location AS continent, date, CAST(sum(new_deaths) AS BIGINT) AS aggregate_new_deaths
  FROM covid_deaths
  WHERE continent IS NULL
    AND location IN (SELECT continent FROM covid_deaths WHERE continent IS NOT NULL)
  GROUP BY location, date
)
SELECT coalesce(c.continent, a.continent) AS continent, coalesce(c.date, a.date) AS date,
       c.country_new_deaths, a.aggregate_new_deaths,
       a.aggregate_new_deaths - c.country_new_deaths AS difference
FROM c FULL OUTER JOIN a ON c.continent = a.continent AND c.date = a.date
ORDER BY continent, date
"""

FIRST_CASE_TO_VACCINATION_SQL = f"""
WITH c AS (
  SELECT location, min(CASE WHEN new_cases > 0 THEN date END) AS first_case_date
  FROM covid_deaths WHERE continent IS NOT NULL GROUP BY location
),
fv AS ({FIRST_VACCINATION_DATES_SQL})
SELECT c.location, c.first_case_date, fv.first_vax_date,
       CAST(fv.first_vax_date - c.first_case_date AS INTEGER) AS days_to_first_vaccination
FROM c LEFT JOIN fv ON c.location = fv.location
ORDER BY c.location
"""

COVID_SEVEN_DAY_INCIDENCE_SQL = f"""
WITH latest AS (SELECT * FROM ({COVID_DAILY_LATEST_SQL}) t WHERE continent IS NOT NULL),
summed AS (
  SELECT a.location, a.date, a.population,
         sum(b.new_cases)::BIGINT AS cases_7d, sum(b.new_deaths)::BIGINT AS deaths_7d
  FROM latest a JOIN latest b ON b.location = a.location AND b.date BETWEEN a.date - 6 AND a.date
  GROUP BY ALL
)
SELECT *, 100000.0::DOUBLE * cases_7d / nullif(population, 0) AS cases_per_100k,
       100000.0::DOUBLE * deaths_7d / nullif(population, 0) AS deaths_per_100k
FROM summed
"""

DEATH_RATE_BY_VACCINATION_WEEK_SQL = f"""
SELECT floor((d.date - f.first_vax_date) / 7.0)::INT AS week,
       count(DISTINCT d.location) AS countries,
       sum(d.new_cases)::BIGINT AS new_cases,
       sum(d.new_deaths)::BIGINT AS new_deaths,
       100.0::DOUBLE * sum(d.new_deaths) / nullif(sum(d.new_cases), 0) AS DeathPercentage
FROM covid_deaths d JOIN ({FIRST_VACCINATION_DATES_SQL}) f ON d.location = f.location
WHERE d.continent IS NOT NULL
GROUP BY week
ORDER BY week
"""

COVID_FEED_MISMATCHES_SQL = """
WITH feeds AS (
  SELECT 'covid_deaths' AS feed, location, date FROM covid_deaths
  UNION ALL SELECT 'covid_vaccinations', location, date FROM covid_vaccinations
),
days AS (SELECT DISTINCT * FROM feeds),
places AS (SELECT DISTINCT feed, location FROM feeds),
counted AS (
  SELECT f.feed, f.location, count(*) AS total_rows, count(*) FILTER (o.date IS NULL) AS unmatched_rows,
         min(f.date) FILTER (o.date IS NULL) AS first_date, max(f.date) FILTER (o.date IS NULL) AS last_date
  FROM feeds f LEFT JOIN days o ON o.feed <> f.feed AND o.location = f.location AND o.date = f.date
  GROUP BY f.feed, f.location
),
spelled AS (
  SELECT c.feed, c.location, min(p.location) AS spelling, coalesce(bool_or(p.location = c.location), false) AS known
  FROM counted c LEFT JOIN places p ON p.feed <> c.feed AND lower(trim(p.location)) = lower(trim(c.location))
  GROUP BY c.feed, c.location
)
SELECT feed, location, total_rows, unmatched_rows, first_date, last_date,
       CASE WHEN known THEN 'missing day' WHEN spelling IS NULL THEN 'unknown location' ELSE 'spelling' END AS cause,
       CASE WHEN NOT known THEN spelling END AS other_spelling
FROM counted JOIN spelled USING (feed, location) WHERE unmatched_rows > 0
"""

_LATEST_RECORDS = """
SELECT *, lower(rtrim(location, ' ')) AS place FROM {feed}
QUALIFY row_number() OVER (PARTITION BY lower(rtrim(location, ' ')), date ORDER BY reported_at DESC, location) = 1
"""
_DEATH_RECORDS = _LATEST_RECORDS.format(feed="covid_deaths")
_VACCINATION_RECORDS = _LATEST_RECORDS.format(feed="covid_vaccinations")

COVID_COUNTRY_DAYS_SQL = f"""
WITH d AS ({_DEATH_RECORDS}), v AS ({_VACCINATION_RECORDS}),
t AS (
  SELECT d.continent, d.location, d.date, d.population, d.total_cases, d.new_cases, d.total_deaths, d.new_deaths,
         (SELECT new_vaccinations FROM v WHERE v.place = d.place AND v.date = d.date) AS new_vaccinations,
         (SELECT sum(new_vaccinations) FROM v WHERE v.place = d.place AND v.date <= d.date)::BIGINT AS RollingPeopleVaccinated
  FROM d WHERE continent IS NOT NULL
)
SELECT *, 100.0::DOUBLE * RollingPeopleVaccinated / nullif(population, 0) AS PercentVaccinated FROM t
"""

COVID_VACCINATION_SERIES_SQL = f"""
WITH c AS (
  SELECT place, arg_max(location, date) AS location, arg_max(population, date) FILTER (population IS NOT NULL) AS population
  FROM ({_DEATH_RECORDS}) r WHERE continent IS NOT NULL GROUP BY place
),
p AS (SELECT place, date, total_vaccinations AS total FROM ({_VACCINATION_RECORDS}) r WHERE total_vaccinations IS NOT NULL),
days AS (SELECT place, unnest(generate_series(min(date), max(date), INTERVAL 1 DAY))::DATE AS date FROM p GROUP BY place),
around AS (
  SELECT d.place, d.date, b.date AS before_date, b.total AS before_total, a.date AS after_date, a.total AS after_total
  FROM days d ASOF JOIN p b ON d.place = b.place AND d.date >= b.date
  ASOF JOIN p a ON d.place = a.place AND d.date <= a.date
),
filled AS (
  SELECT place, date, before_date = date AS published,
         CASE WHEN before_date = date THEN before_total
              ELSE before_total + (after_total - before_total) * (date - before_date)::DOUBLE / (after_date - before_date)
         END::DOUBLE AS total
  FROM around
)
SELECT location, date, population, total AS total_vaccinations, published,
       100.0::DOUBLE * total / nullif(population, 0) AS PercentVaccinated
FROM filled JOIN c USING (place)
"""

COVID_REPORTING_DELAY_SQL = """
WITH versions AS (
  SELECT location, date, reported_at, datediff('day', date, reported_at::DATE)::INT AS delay, new_cases, new_deaths
  FROM covid_deaths WHERE continent IS NOT NULL
),
known AS (
  SELECT d.delay, arg_max(ROW(new_cases, new_deaths), reported_at) AS newest
  FROM (SELECT DISTINCT delay FROM versions) d JOIN versions v ON v.delay <= d.delay
  GROUP BY d.delay, location, date
),
totals AS (
  SELECT delay AS delay_days, count(*) AS records, sum(newest[1])::BIGINT AS new_cases, sum(newest[2])::BIGINT AS new_deaths
  FROM known GROUP BY delay
)
SELECT *, 100.0::DOUBLE * new_cases / nullif(last_value(new_cases) OVER w, 0) AS cases_percent,
       100.0::DOUBLE * new_deaths / nullif(last_value(new_deaths) OVER w, 0) AS deaths_percent
FROM totals
WINDOW w AS (ORDER BY delay_days ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)
ORDER BY delay_days
"""
