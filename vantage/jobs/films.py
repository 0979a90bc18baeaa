"""Film analysis queries over tables stored under one folder, one function per query.

Each takes ``(spark, root)``, where ``root`` holds ``movies.parquet``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession

from vantage.operators import encoding, stats
from vantage.plans import films as plan
from vantage.schemas import MOVIES
from vantage.sources.csv_files import read_csv_typed
from vantage.sources.sinks import write_table
from vantage.sources.tables import read_table


def _films(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "movies")


def movies_missing_profile(spark: SparkSession, root: str) -> DataFrame:
    """Share of missing values in every column of the raw film list."""
    return plan.missing_profile(_films(spark, root))


def movies_schema_profile(spark: SparkSession, root: str) -> DataFrame:
    """Type and position of every column of the film list."""
    return plan.schema_profile(_films(spark, root))


def films_clean(spark: SparkSession, root: str) -> DataFrame:
    """The cleaned film list, highest gross first."""
    return plan.clean(_films(spark, root))


def films_clean_release_year(spark: SparkSession, root: str) -> DataFrame:
    """The cleaned film list with the year taken as the first four-digit number."""
    return plan.clean(_films(spark, root), year_mode="regex")


def films_companies(spark: SparkSession, root: str) -> DataFrame:
    """Distinct production companies in descending order."""
    return plan.companies(_films(spark, root))


def films_year_mismatch(spark: SparkSession, root: str) -> DataFrame:
    """Cleaned films whose listed year differs from the release-text year."""
    return plan.year_mismatch(_films(spark, root))


def films_encode_categories(spark: SparkSession, root: str) -> DataFrame:
    """The cleaned films with every text column replaced by category codes."""
    return plan.encode_categories(_films(spark, root))


def films_numeric_correlation(spark: SparkSession, root: str) -> DataFrame:
    """Pearson correlation between every pair of the six numeric columns."""
    return plan.numeric_correlation(_films(spark, root))


def films_encoded_correlation(spark: SparkSession, root: str) -> DataFrame:
    """Pearson correlation between every pair of all sixteen cleaned columns."""
    return plan.encoded_correlation(_films(spark, root))


def films_correlation_grid(spark: SparkSession, root: str) -> DataFrame:
    """The square numeric correlation table behind the heatmap."""
    return plan.correlation_grid(_films(spark, root))


def films_strongest_pairs(spark: SparkSession, root: str) -> DataFrame:
    """The three most strongly correlated pairs of numeric columns."""
    return plan.strongest_pairs(_films(spark, root))


def films_scatter_density(spark: SparkSession, root: str, bins: int = 10) -> DataFrame:
    """Cleaned films per cell of an equal-width budget/gross grid."""
    return plan.scatter_density(_films(spark, root), bins)


def films_linear_fit(spark: SparkSession, root: str) -> DataFrame:
    """Least-squares trend of gross on budget with its fit quality."""
    return plan.linear_fit(_films(spark, root))


def films_fit_band(spark: SparkSession, root: str) -> DataFrame:
    """Trend of gross on budget with a 95% confidence band on a grid of budgets."""
    return plan.fit_band(_films(spark, root))


def films_bootstrap_band(spark: SparkSession, root: str) -> DataFrame:
    """Percentile band of the gross-on-budget trend over bootstrap resamples."""
    return plan.bootstrap_band(_films(spark, root))


def films_gross_regression(spark: SparkSession, root: str) -> DataFrame:
    """Least-squares weights of budget, votes, score, runtime and year on gross."""
    return plan.gross_regression(_films(spark, root))


def films_cardinality_approx(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct values of each text column of the film list."""
    return plan.cardinality_approx(_films(spark, root))


def run_films_analysis(spark: SparkSession, csv_path: str, out_dir: str) -> DataFrame:
    """The whole film analysis as one job: read the CSV list, profile, clean, correlate, fit.

    Writes under ``out_dir``: ``movies_missing_profile`` (of the raw rows),
    ``films_clean``, ``films_numeric_correlation``, ``films_encoded_correlation``,
    ``films_linear_fit``, ``films_fit_band``, and ``quarantine`` for lines that
    could not be read.  The raw rows are written once as Parquet and every
    output reads that copy, so the CSV is parsed once.  Returns the cleaned films.
    """
    out = out_dir.rstrip("/")
    loaded = read_csv_typed(spark, csv_path, MOVIES)
    loaded.rows.write.mode("errorifexists").parquet(f"{out}/raw")
    loaded.quarantine.write.mode("errorifexists").parquet(f"{out}/quarantine")
    raw = spark.read.schema(MOVIES).parquet(f"{out}/raw")
    plan.missing_profile(raw).write.mode("errorifexists").parquet(f"{out}/movies_missing_profile")
    plan.clean(raw).write.mode("errorifexists").parquet(f"{out}/films_clean")
    cleaned = spark.read.parquet(f"{out}/films_clean")
    stats.correlation_matrix(cleaned, plan.NUMERIC_FEATURES).write.mode("errorifexists").parquet(
        f"{out}/films_numeric_correlation"
    )
    encoded = encoding.encode_categories(cleaned, plan.TEXT_FEATURES)
    stats.correlation_matrix(encoded, encoded.columns).write.mode("errorifexists").parquet(
        f"{out}/films_encoded_correlation"
    )
    stats.linear_fit(cleaned, "budget", "gross").write.mode("errorifexists").parquet(f"{out}/films_linear_fit")
    stats.fit_confidence_band(cleaned, "budget", "gross").write.mode("errorifexists").parquet(
        f"{out}/films_fit_band"
    )
    return cleaned


def films_gross_drivers(spark: SparkSession, root: str) -> DataFrame:
    """Every other cleaned column's correlation with gross, strongest first."""
    return plan.gross_drivers(_films(spark, root))


def films_company_totals(spark: SparkSession, root: str) -> DataFrame:
    """Films, budget and gross per production company with its spelling variants merged."""
    return plan.company_totals(read_table(spark, root, "movies"))


def films_category_association(spark: SparkSession, root: str) -> DataFrame:
    """The share of the variation in gross and budget that each text column explains."""
    return plan.category_association(_films(spark, root))


def films_gross_prediction(spark: SparkSession, root: str, first_test_year: int = 2016) -> DataFrame:
    """The gross of later films as predicted from earlier ones."""
    return plan.gross_prediction(_films(spark, root), first_test_year)


def run_budget_estimates(films: DataFrame, out_path: str, hidden: Column | None = None) -> DataFrame:
    """Writes the cleaned films with given or estimated budgets to ``out_path`` and reads them back."""
    return films.sparkSession.read.parquet(write_table(plan.budget_estimates(films, hidden), out_path))


def films_near_names(spark: SparkSession, root: str) -> DataFrame:
    """Names of people and companies that differ by a single typing error."""
    return plan.near_names(_films(spark, root))


def films_text_dependence(spark: SparkSession, root: str) -> DataFrame:
    """How strongly each pair of text columns depends on each other."""
    return plan.text_dependence(_films(spark, root))
