"""Reference SQL for the film analysis, as a check of the DataFrame plans.

Written in DuckDB's dialect over a view named ``movies``.  Each constant
states what one query of :mod:`vantage.jobs.films` returns with its default
parameters.  Statistics that DuckDB reports as NaN (a constant column) are
mapped to NULL, and double-to-integer casts truncate explicitly.
"""

_NUMERIC = ["year", "score", "votes", "budget", "gross", "runtime"]
_TEXT = ["name", "rating", "genre", "released", "director", "writer", "star", "country", "company", "year_correct"]
_ALL_CLEAN = [
    "name", "rating", "genre", "year", "released", "score", "votes", "director", "writer", "star",
    "country", "budget", "gross", "company", "runtime", "year_correct",
]
_RAW_DOUBLES = ["score", "votes", "budget", "gross", "runtime"]
_RAW = _ALL_CLEAN[:-1]


def _money(c: str) -> str:
    return f"CAST(trunc(CASE WHEN {c} IS NULL OR isnan({c}) THEN 0 ELSE {c} END) AS BIGINT) AS {c}"


def _clean_rows(year_expr: str) -> str:
    return f"""
SELECT DISTINCT name, rating, genre, year, released, score, votes, director, writer, star, country,
       {_money('budget')}, {_money('gross')}, company, runtime, {year_expr} AS year_correct
FROM movies
"""


_PREFIX_YEAR = "substr(coalesce(released, 'nan'), 1, 4)"
_REGEX_YEAR = "nullif(regexp_extract(released, '(^|[^0-9])([0-9]{4})($|[^0-9])', 2), '')"

CLEAN_FILMS_SQL = _clean_rows(_PREFIX_YEAR)

FILMS_CLEAN_SQL = f"SELECT * FROM ({CLEAN_FILMS_SQL}) c ORDER BY gross DESC"

FILMS_CLEAN_RELEASE_YEAR_SQL = f"SELECT * FROM ({_clean_rows(_REGEX_YEAR)}) c ORDER BY gross DESC"

FILMS_COMPANIES_SQL = "SELECT DISTINCT company FROM movies ORDER BY company DESC NULLS LAST"

FILMS_YEAR_MISMATCH_SQL = f"""
SELECT name, year, released, year_correct
FROM ({CLEAN_FILMS_SQL}) c
WHERE year IS NULL OR CAST(year AS VARCHAR) <> year_correct
"""


def _missing(c: str) -> str:
    test = f"{c} IS NULL OR isnan({c})" if c in _RAW_DOUBLES else f"{c} IS NULL"
    return f"SELECT '{c}' AS column_name, avg(CASE WHEN {test} THEN 1.0 ELSE 0.0 END)::DOUBLE AS missing_fraction FROM movies"


MOVIES_MISSING_PROFILE_SQL = "\nUNION ALL\n".join(_missing(c) for c in _RAW)


def _dictionary(c: str) -> str:
    return (
        f"d_{c} AS (SELECT v, dense_rank() OVER (ORDER BY v) - 1 AS code "
        f"FROM (SELECT DISTINCT {c} AS v FROM c WHERE {c} IS NOT NULL) t)"
    )


def _encoded_column(c: str) -> str:
    if c in _TEXT:
        return f"CAST(coalesce(d_{c}.code, -1) AS BIGINT) AS {c}"
    return f"c.{c}"


FILMS_ENCODE_CATEGORIES_SQL = (
    f"WITH c AS ({CLEAN_FILMS_SQL}),\n"
    + ",\n".join(_dictionary(c) for c in _TEXT)
    + "\nSELECT "
    + ", ".join(_encoded_column(c) for c in _ALL_CLEAN)
    + "\nFROM c\n"
    + "\n".join(f"LEFT JOIN d_{c} ON c.{c} = d_{c}.v" for c in _TEXT)
)


def _pair(table: str, a: str, b: str) -> str:
    r = f"corr({b}, {a})"
    return (
        f"SELECT '{a}' AS feature_x, '{b}' AS feature_y, "
        f"CASE WHEN isnan({r}) THEN NULL ELSE {r} END AS r, regr_count({b}, {a}) AS n FROM {table}"
    )


def _matrix(source: str, cols: list[str]) -> str:
    pairs = "\nUNION ALL\n".join(_pair("c", a, b) for a in cols for b in cols)
    return f"WITH c AS ({source})\n{pairs}"


FILMS_NUMERIC_CORRELATION_SQL = _matrix(CLEAN_FILMS_SQL, _NUMERIC)

FILMS_ENCODED_CORRELATION_SQL = _matrix(FILMS_ENCODE_CATEGORIES_SQL, _ALL_CLEAN)

FILMS_CORRELATION_GRID_SQL = (
    "SELECT feature_x AS feature, "
    + ", ".join(f"max(CASE WHEN feature_y = '{c}' THEN r END) AS {c}" for c in _NUMERIC)
    + f"\nFROM ({FILMS_NUMERIC_CORRELATION_SQL}) m GROUP BY feature_x"
)

FILMS_STRONGEST_PAIRS_SQL = f"""
SELECT * FROM (
  SELECT CAST(row_number() OVER (ORDER BY abs(r) DESC, feature_x, feature_y) AS INTEGER) AS rank,
         feature_x, feature_y, r
  FROM ({FILMS_NUMERIC_CORRELATION_SQL}) m
  WHERE feature_x < feature_y AND r IS NOT NULL
) t WHERE rank <= 3
"""


def _bin(c: str, lo: str, hi: str, bins: int) -> str:
    return (
        f"CAST(CASE WHEN {hi} = {lo} THEN 0 ELSE least({bins - 1}, "
        f"floor({float(bins)} * (CAST({c} AS DOUBLE) - {lo}) / ({hi} - {lo}))) END AS INTEGER)"
    )


FILMS_SCATTER_DENSITY_SQL = f"""
WITH c AS ({CLEAN_FILMS_SQL}),
b AS (SELECT CAST(min(budget) AS DOUBLE) AS xlo, CAST(max(budget) AS DOUBLE) AS xhi,
             CAST(min(gross) AS DOUBLE) AS ylo, CAST(max(gross) AS DOUBLE) AS yhi FROM c)
SELECT {_bin('budget', 'xlo', 'xhi', 10)} AS x_bin, {_bin('gross', 'ylo', 'yhi', 10)} AS y_bin, count(*) AS points
FROM c, b
GROUP BY ALL
"""

_MOMENTS = f"""
SELECT count(*) AS n, regr_avgx(gross, budget) AS mx, regr_avgy(gross, budget) AS my,
       regr_sxx(gross, budget) AS sxx, regr_syy(gross, budget) AS syy, regr_sxy(gross, budget) AS sxy,
       CAST(min(budget) AS DOUBLE) AS xmin, CAST(max(budget) AS DOUBLE) AS xmax
FROM ({CLEAN_FILMS_SQL}) c
"""

FILMS_LINEAR_FIT_SQL = f"""
SELECT sxy / NULLIF(sxx, 0) AS slope, my - sxy / NULLIF(sxx, 0) * mx AS intercept,
       sxy * sxy / NULLIF(sxx * syy, 0) AS r2, n
FROM ({_MOMENTS}) m
"""

FILMS_FIT_BAND_SQL = f"""
WITH m AS ({_MOMENTS}),
g AS (SELECT CAST(range AS INTEGER) AS point FROM range(100)),
x AS (SELECT g.point, m.xmin + g.point * (m.xmax - m.xmin) / 99.0 AS x, m.* FROM g, m),
f AS (
  SELECT point, x, n, sxx,
         CASE WHEN sxx <> 0 THEN (my - sxy / sxx * mx) + sxy / sxx * x END AS fit,
         sqrt(greatest(syy - sxy / NULLIF(sxx, 0) * sxy, 0) / NULLIF(n - 2, 0))
           * sqrt(1.0 / n + (x - mx) * (x - mx) / NULLIF(sxx, 0)) AS se
  FROM x
)
SELECT point, x, fit,
       CASE WHEN n > 2 AND sxx <> 0 THEN fit - 1.959964 * se END AS lower,
       CASE WHEN n > 2 AND sxx <> 0 THEN fit + 1.959964 * se END AS upper
FROM f
"""

MOVIES_ROWS_SQL = "SELECT * FROM movies"

FILMS_GROSS_DRIVERS_SQL = f"""
SELECT feature_x AS feature, r, n
FROM ({FILMS_ENCODED_CORRELATION_SQL}) m
WHERE feature_y = 'gross' AND feature_x <> 'gross'
ORDER BY abs(r) DESC NULLS LAST, feature
"""

FILMS_COMPANY_TOTALS_SQL = f"""
WITH spelled AS (
  SELECT company, count(*) AS n, sum(budget) AS budget, sum(gross) AS gross,
         regexp_replace(trim(lower(company)), ', inc\\.$', '') AS name
  FROM ({CLEAN_FILMS_SQL}) c GROUP BY company
)
SELECT first(company ORDER BY n DESC, company) AS company, count(company) AS spellings,
       sum(n)::BIGINT AS films, sum(budget)::BIGINT AS total_budget, sum(gross)::BIGINT AS total_gross
FROM spelled GROUP BY name ORDER BY total_gross DESC
"""


def _explained(c: str, measure: str) -> str:
    return f"""
SELECT '{c}' AS feature, '{measure}' AS measure, k AS categories, 1 - w / t AS explained,
       1 - (w / nullif(n - k, 0)) / (t / (n - 1)) AS explained_adjusted
FROM (
  SELECT count(*) AS n, count(DISTINCT {c}) + max(({c} IS NULL)::BIGINT) AS k,
         sum(({measure} - own) ** 2) AS w, nullif(sum(({measure} - overall) ** 2), 0) AS t
  FROM (SELECT *, avg({measure}) OVER (PARTITION BY {c}) AS own, avg({measure}) OVER () AS overall FROM cleaned)
)"""


_CATEGORY_COLUMNS = ("name", "rating", "genre", "released", "director", "writer", "star", "country", "company", "year_correct")

FILMS_CATEGORY_ASSOCIATION_SQL = f"WITH cleaned AS ({CLEAN_FILMS_SQL})" + "\nUNION ALL\n".join(
    _explained(c, measure) for c in _CATEGORY_COLUMNS for measure in ("gross", "budget")
)

FILMS_TEXT_DEPENDENCE_SQL = f"""
WITH f AS MATERIALIZED (SELECT *, row_number() OVER () AS film FROM ({FILMS_CLEAN_SQL}) c),
v AS MATERIALIZED (
  SELECT film, feature, category FROM f UNPIVOT INCLUDE NULLS (category FOR feature IN
    (name, rating, genre, released, director, writer, star, country, company, year_correct))
),
m AS (SELECT feature, category, count(*) AS n FROM v GROUP BY ALL),
s AS (SELECT feature, count(*) AS categories, sum(n) AS n FROM m GROUP BY feature),
cells AS (
  SELECT a.feature AS x, b.feature AS y, a.category AS of_x, b.category AS of_y, count(*) AS n
  FROM v a JOIN v b ON a.film = b.film AND a.feature < b.feature GROUP BY ALL
),
p AS (
  SELECT x, y, sum(c.n::DOUBLE * c.n / (mx.n * my.n)) - 1 AS p
  FROM cells c JOIN m mx ON x = mx.feature AND of_x IS NOT DISTINCT FROM mx.category
  JOIN m my ON y = my.feature AND of_y IS NOT DISTINCT FROM my.category GROUP BY x, y
)
SELECT x AS feature_x, y AS feature_y, sx.categories AS categories_x, sy.categories AS categories_y,
       sqrt(greatest(0, p * (sx.n - 1) - (sx.categories - 1.0) * (sy.categories - 1))
            / nullif(least((sx.categories - 1.0) * (sx.n - sx.categories), (sy.categories - 1.0) * (sy.n - sy.categories)), 0)
       )::DOUBLE AS dependence
FROM p JOIN s sx ON x = sx.feature JOIN s sy ON y = sy.feature
"""

FILMS_NEAR_NAMES_SQL = f"""
WITH f AS MATERIALIZED (SELECT *, row_number() OVER () AS film FROM ({FILMS_CLEAN_SQL}) c),
names AS (
  SELECT 'person' AS kind, film, trim(lower(unnest([director, writer, star]))) AS name FROM f
  UNION ALL SELECT 'company', film, regexp_replace(trim(lower(company)), ', inc\\.$', '') FROM f
),
n AS MATERIALIZED (SELECT kind, name, count(DISTINCT film) AS films FROM names WHERE name <> '' GROUP BY ALL)
SELECT a.kind, a.name, b.name AS variant, a.films, b.films AS variant_films
FROM n a JOIN n b ON a.kind = b.kind AND a.name <> b.name AND abs(length(a.name) - length(b.name)) < 2
WHERE (a.films > b.films OR a.films = b.films AND a.name < b.name) AND damerau_levenshtein(a.name, b.name) = 1
"""
