"""Revenue analysis of a film list: profile, clean, correlate and fit trends.

``films`` is the raw list (``movies``): 15 columns, money as doubles with gaps.
The cleaned list zero-fills and truncates budget and gross to 64-bit
integers, adds a release-year text and removes identical rows; every
statistic runs on it, zero-filled money included.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vantage.functions import extract_year, zero_fill_truncate
from vantage.operators import encoding, profiling, stats
from vantage.operators.cleaning import drop_exact_duplicates
from vantage.operators.near_text import near_pairs
from vantage.operators.prediction import predict_amounts

NUMERIC_FEATURES = ["year", "score", "votes", "budget", "gross", "runtime"]
TEXT_FEATURES = ["name", "rating", "genre", "released", "director", "writer", "star", "country", "company", "year_correct"]
REGRESSION_FEATURES = ["budget", "votes", "score", "runtime", "year"]


def clean_rows(films: DataFrame, year_mode: str = "prefix") -> DataFrame:
    """The cleaned films, unordered.

    budget and gross become 0 where missing and are truncated toward zero to
    64-bit integers; ``year_correct`` is the first four characters of
    ``released`` (``'nan'`` when missing), or with ``year_mode='regex'`` its
    first standalone four-digit number; rows identical in all 16 columns are
    kept once.
    """
    shaped = films.withColumns(
        {
            "budget": zero_fill_truncate("budget"),
            "gross": zero_fill_truncate("gross"),
            "year_correct": extract_year("released", mode=year_mode),
        }
    )
    return drop_exact_duplicates(shaped)


def clean(films: DataFrame, year_mode: str = "prefix") -> DataFrame:
    """The cleaned films, highest gross first."""
    return clean_rows(films, year_mode).orderBy(F.col("gross").desc())


def companies(films: DataFrame) -> DataFrame:
    """Distinct production companies in descending code-point order, NULL last."""
    return films.select("company").distinct().orderBy(F.col("company").desc_nulls_last())


def year_mismatch(films: DataFrame) -> DataFrame:
    """Cleaned films whose listed year is missing or differs from the year taken from the release text."""
    cleaned = clean_rows(films)
    differs = F.col("year").isNull() | (F.col("year").cast("string") != F.col("year_correct"))
    return cleaned.filter(differs).select("name", "year", "released", "year_correct")


def encode_categories(films: DataFrame) -> DataFrame:
    """The cleaned films with every text column replaced by its category code."""
    return encoding.encode_categories(clean_rows(films), TEXT_FEATURES)


def numeric_correlation(films: DataFrame) -> DataFrame:
    """Pearson r between every pair of the six numeric columns of the cleaned films."""
    return stats.correlation_matrix(clean_rows(films), NUMERIC_FEATURES)


def encoded_correlation(films: DataFrame) -> DataFrame:
    """Pearson r between every pair of all sixteen cleaned columns, text entered as codes."""
    encoded = encode_categories(films)
    return stats.correlation_matrix(encoded, encoded.columns)


def correlation_grid(films: DataFrame) -> DataFrame:
    """The square numeric correlation table behind the heatmap."""
    return stats.correlation_grid(numeric_correlation(films), NUMERIC_FEATURES)


def strongest_pairs(films: DataFrame, k: int = 3) -> DataFrame:
    """The ``k`` most strongly correlated pairs of numeric columns."""
    return stats.strongest_pairs(numeric_correlation(films), k)


def scatter_density(films: DataFrame, bins: int = 10) -> DataFrame:
    """Cleaned films per cell of an equal-width grid over budget and gross."""
    return stats.scatter_density(clean_rows(films), "budget", "gross", bins)


def linear_fit(films: DataFrame) -> DataFrame:
    """Least-squares trend of gross on budget over the cleaned films."""
    return stats.linear_fit(clean_rows(films), "budget", "gross")


def fit_band(films: DataFrame, points: int = 100) -> DataFrame:
    """Trend of gross on budget with a 95% confidence band on an even grid of budgets."""
    return stats.fit_confidence_band(clean_rows(films), "budget", "gross", points)


def bootstrap_band(films: DataFrame, replicates: int = 200, points: int = 100, seed: int = 7) -> DataFrame:
    """Percentile band of the gross-on-budget trend over Poisson bootstrap resamples."""
    return stats.bootstrap_band(clean_rows(films), "budget", "gross", replicates, points, seed=seed)


def gross_regression(films: DataFrame) -> DataFrame:
    """Ordinary least squares of gross on budget, votes, score, runtime and year."""
    return stats.least_squares(clean_rows(films), "gross", REGRESSION_FEATURES)


def missing_profile(films: DataFrame) -> DataFrame:
    """Share of missing values per column of the raw list."""
    return profiling.missing_profile(films)


def schema_profile(films: DataFrame) -> DataFrame:
    """Type of each column of the list."""
    return profiling.schema_profile(films)


def cardinality_approx(films: DataFrame) -> DataFrame:
    """Estimated distinct values of each text column of the raw list."""
    return profiling.approx_cardinality(films, profiling.text_columns(films))


def gross_drivers(films: DataFrame) -> DataFrame:
    """Every other cleaned column's Pearson r with gross, strongest first → ``(feature, r, n)``.

    Text columns enter as category codes, whose order carries no meaning, so
    their r only flags a dependence worth a closer look.  Columns whose r is
    NULL come last.
    """
    matrix = encoded_correlation(films)
    return (
        matrix.filter((F.col("feature_y") == "gross") & (F.col("feature_x") != "gross"))
        .select(F.col("feature_x").alias("feature"), "r", "n")
        .orderBy(F.abs(F.col("r")).desc_nulls_last(), F.col("feature"))
    )


def company_totals(films: DataFrame) -> DataFrame:
    """Cleaned films, budget and gross per production company, highest gross first.

    Names that differ only in case, surrounding spaces or an ending ``, Inc.`` are one
    company, shown in the spelling with the most films. Films without one form one row.
    """
    spellings = clean_rows(films).groupBy("company").agg(
        F.count("*").alias("films"), F.sum("budget").alias("budget"), F.sum("gross").alias("gross")
    )
    name = F.regexp_replace(F.trim(F.lower("company")), r", inc\.\z", "")
    return (
        spellings.groupBy(name.alias("name"))
        .agg(
            F.min(F.struct(-F.col("films"), F.col("company")))["company"].alias("company"),
            F.count("company").alias("spellings"),
            F.sum("films").alias("films"),
            F.sum("budget").alias("total_budget"),
            F.sum("gross").alias("total_gross"),
        )
        .drop("name")
        .orderBy(F.col("total_gross").desc())
    )


def category_association(films: DataFrame) -> DataFrame:
    """How much of the variation in gross and budget each text column of the cleaned films explains.

    ``explained`` is one minus the squared deviations from the category means over those from
    the overall mean; ``explained_adjusted`` corrects it for the number of categories. NULL is
    a category. The whole table enters as one more column with a single category.
    """
    whole = F.struct(F.lit("").alias("feature"), F.lit("").alias("category"))
    values = F.array(whole, *[F.struct(F.lit(c).alias("feature"), F.col(c).alias("category")) for c in TEXT_FEATURES])
    measures = ("gross", "budget")
    by_category = (
        clean_rows(films)
        .select(F.explode(values).alias("of"), *measures)
        .groupBy("of.feature", "of.category")
        .agg(F.count("*").alias("n"), *[(F.var_pop(m) * F.count("*")).alias(m) for m in measures])
    )
    by_feature = by_category.groupBy("feature").agg(
        F.count("*").alias("categories"), F.sum("n").alias("n"), *[F.sum(m).alias(m) for m in measures]
    )
    within = by_feature.unpivot(["feature", "categories", "n"], list(measures), "measure", "within")
    total = within.filter("feature = ''").select("measure", F.nullif("within", F.lit(0.0)).alias("total"))
    freedom = F.nullif(F.col("n") - F.col("categories"), F.lit(0))
    return (
        within.filter("feature != ''")
        .join(total, "measure")
        .select(
            "feature",
            "measure",
            "categories",
            (1 - F.col("within") / F.col("total")).alias("explained"),
            (1 - F.col("within") / freedom / (F.col("total") / (F.col("n") - 1))).alias("explained_adjusted"),
        )
    )


#: What is known of a film before its release, besides its numbers.
PEOPLE_AND_KIND = ["rating", "genre", "director", "writer", "star", "country", "company"]


def gross_prediction(films: DataFrame, first_test_year: int = 2016) -> DataFrame:
    """``name, year, gross, predicted_gross`` of the films from ``first_test_year`` on, learned from all earlier ones.

    Only what is known before release enters: budget, runtime, year, people, company and kind.
    """
    dated = clean_rows(films).filter((F.col("gross") > 0) & F.col("year").isNotNull()).checkpoint()
    earlier, later = (dated.filter(c) for c in (F.col("year") < first_test_year, F.col("year") >= first_test_year))
    found = predict_amounts(earlier, later, "gross", ["budget", "runtime", "year"], PEOPLE_AND_KIND, "predicted_gross")
    return found.select("name", "year", "gross", "predicted_gross")


def budget_estimates(films: DataFrame, hidden: Column | None = None) -> DataFrame:
    """The cleaned films with a budget for each: the given one, or else an estimate from the film's other facts.

    ``hidden`` marks films whose given budget is kept out of all estimates and estimated as
    well, which shows how far estimates are off.
    """
    hidden = F.lit(False) if hidden is None else F.coalesce(hidden, F.lit(False))
    given = F.when(F.col("budget") > 0, F.col("budget"))
    cleaned = clean_rows(films).withColumns({"given_budget": given, "estimated": hidden | given.isNull()}).checkpoint()
    known, unknown = cleaned.filter("not estimated"), cleaned.filter("estimated")
    numbers = ["gross", "votes", "score", "runtime", "year"]
    found = predict_amounts(known, unknown, "budget", numbers, PEOPLE_AND_KIND, "estimate")
    columns = ["name", "year", "gross", "given_budget"]
    return known.select(*columns, F.col("budget").cast("double").alias("budget"), "estimated").unionByName(
        found.select(*columns, F.col("estimate").alias("budget"), "estimated")
    )


def near_names(films: DataFrame) -> DataFrame:
    """``kind, name, variant, films, variant_films``: names of people or companies one typing error apart.

    Names are compared in lower case, without surrounding spaces and, for companies, without an
    ending ``, Inc.``. The one with more films is the name, the other its variant.
    """
    plain = lambda c: F.trim(F.lower(c))
    people = F.array_distinct(F.array(*[plain(c) for c in ("director", "writer", "star")]))
    company = F.array(F.regexp_replace(plain("company"), r", inc\.\z", ""))
    of = lambda kind, names: F.transform(names, lambda n: F.struct(F.lit(kind).alias("kind"), n.alias("name")))
    names = clean_rows(films).select(F.inline(F.concat(of("person", people), of("company", company))))
    counts = names.filter("name != ''").groupBy("kind", "name").agg(F.count("*").alias("films")).checkpoint()
    films_of = lambda side: counts.select("kind", F.col("name").alias(side), F.col("films").alias(f"{side}_films"))
    pairs = near_pairs(counts, ["kind"], "name").join(films_of("a"), ["kind", "a"]).join(films_of("b"), ["kind", "b"])
    first = F.col("a_films") >= F.col("b_films")  # on a tie the first by code point
    either = lambda x, y: F.when(first, F.col(x)).otherwise(F.col(y))
    return pairs.select(
        "kind",
        either("a", "b").alias("name"),
        either("b", "a").alias("variant"),
        either("a_films", "b_films").alias("films"),
        either("b_films", "a_films").alias("variant_films"),
    )


def text_dependence(films: DataFrame) -> DataFrame:
    """How strongly each pair of text columns of the cleaned films depends on each other: Cramér's V without its bias."""
    return stats.category_dependence(clean_rows(films), TEXT_FEATURES)
