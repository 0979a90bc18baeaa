"""Film analysis against reference SQL, brute-force numpy/pandas checks and laws."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from compare import assert_matches_sql, assert_rows_equal, rows_of
from vantage.jobs import films as jobs
from vantage.operators import encoding, stats
from vantage.operators.near_text import near_pairs
from vantage.operators.prediction import predict_amounts
from vantage.plans import films as plan
from vantage.plans import films_sql as sql
from vantage.sources.tables import read_table

CASES = [
    (jobs.films_near_names, sql.FILMS_NEAR_NAMES_SQL, []),
    (jobs.films_text_dependence, sql.FILMS_TEXT_DEPENDENCE_SQL, []),
    (jobs.films_clean, sql.FILMS_CLEAN_SQL, ["gross"]),
    (jobs.films_clean_release_year, sql.FILMS_CLEAN_RELEASE_YEAR_SQL, ["gross"]),
    (jobs.films_companies, sql.FILMS_COMPANIES_SQL, ["company"]),
    (jobs.films_year_mismatch, sql.FILMS_YEAR_MISMATCH_SQL, []),
    (jobs.movies_missing_profile, sql.MOVIES_MISSING_PROFILE_SQL, []),
    (jobs.films_encode_categories, sql.FILMS_ENCODE_CATEGORIES_SQL, []),
    (jobs.films_numeric_correlation, sql.FILMS_NUMERIC_CORRELATION_SQL, []),
    (jobs.films_encoded_correlation, sql.FILMS_ENCODED_CORRELATION_SQL, []),
    (jobs.films_correlation_grid, sql.FILMS_CORRELATION_GRID_SQL, []),
    (jobs.films_strongest_pairs, sql.FILMS_STRONGEST_PAIRS_SQL, ["rank"]),
    (jobs.films_scatter_density, sql.FILMS_SCATTER_DENSITY_SQL, []),
    (jobs.films_linear_fit, sql.FILMS_LINEAR_FIT_SQL, []),
    (jobs.films_fit_band, sql.FILMS_FIT_BAND_SQL, []),
    (jobs.films_gross_drivers, sql.FILMS_GROSS_DRIVERS_SQL, ["feature"]),
    (jobs.films_company_totals, sql.FILMS_COMPANY_TOTALS_SQL, ["total_gross"]),
    (jobs.films_category_association, sql.FILMS_CATEGORY_ASSOCIATION_SQL, []),
]


@pytest.mark.parametrize("query,reference,ordered", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, small_root, duck_small, query, reference, ordered):
    assert_matches_sql(query(spark, small_root), duck_small, reference, ordered)


@pytest.mark.parametrize("query,reference,ordered", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql_on_odd_rows(spark, odd_root, duck_odd, query, reference, ordered):
    assert_matches_sql(query(spark, odd_root), duck_odd, reference, ordered)


def test_year_text_examples(spark):
    df = spark.createDataFrame(
        [("June 3, 1990 (X)",), ("1990-06-03",), ("May 12345",), (None,), ("19",), ("x 2001 1999",)], "released string"
    )
    out = df.select(
        F.col("released"),
        plan.extract_year("released", mode="prefix").alias("p"),
        plan.extract_year("released", mode="regex").alias("r"),
    ).collect()
    assert [(r.p, r.r) for r in out] == [
        ("June", "1990"),
        ("1990", "1990"),
        ("May ", None),
        ("nan", None),
        ("19", None),
        ("x 20", "2001"),
    ]


def test_codes_follow_code_point_order_and_ignore_partitioning(spark):
    df = spark.createDataFrame([("b",), (None,), ("B",), ("a",), ("é",), ("b",)], "t string")
    codes = [r.t for r in encoding.encode_categories(df, ["t"]).collect()]
    assert sorted(codes) == sorted([2, -1, 0, 1, 3, 2])
    one = rows_of(encoding.encode_categories(df.repartition(1), ["t"], partitions=1))
    many = rows_of(encoding.encode_categories(df.repartition(5), ["t"], partitions=3))
    assert_rows_equal(one, many)


def test_correlation_drops_missing_pairwise(spark):
    df = spark.createDataFrame(
        [(1.0, 2.0, 5.0), (2.0, 4.0, 5.0), (3.0, 7.0, 5.0), (4.0, None, 5.0), (float("nan"), 1.0, 5.0)],
        "x double, y double, k double",
    )
    m = {(r.feature_x, r.feature_y): (r.r, r.n) for r in stats.correlation_matrix(df, ["x", "y", "k"]).collect()}
    assert m[("x", "y")][0] == pytest.approx(0.9933992677987828)
    assert m[("x", "y")][1] == 3
    assert m[("y", "x")] == m[("x", "y")]
    assert m[("x", "x")] == (1.0, 4)
    assert m[("k", "k")][0] is None and m[("x", "k")][0] is None


def test_linear_fit_example(spark):
    df = spark.createDataFrame([(1, 2), (2, 4), (3, 7)], "x long, y long")
    row = stats.linear_fit(df, "x", "y").first()
    assert row.slope == pytest.approx(2.5)
    assert row.intercept == pytest.approx(-0.666667, abs=1e-6)
    assert row.r2 == pytest.approx(0.986842, abs=1e-6)
    assert row.n == 3
    flat = stats.linear_fit(spark.createDataFrame([(1, 2), (1, 4)], "x long, y long"), "x", "y").first()
    assert flat.slope is None and flat.intercept is None and flat.r2 is None


def test_gross_regression_matches_numpy_least_squares(spark, small_root):
    films = read_table(spark, small_root, "movies")
    out = {r.term: (r.coefficient, r.n) for r in plan.gross_regression(films).collect()}
    pdf = plan.clean_rows(films).toPandas()
    pdf = pdf.dropna(subset=plan.REGRESSION_FEATURES)
    X = np.column_stack([np.ones(len(pdf))] + [pdf[c].astype(float).to_numpy() for c in plan.REGRESSION_FEATURES])
    beta = np.linalg.lstsq(X, pdf["gross"].astype(float).to_numpy(), rcond=None)[0]
    for term, b in zip(["intercept"] + plan.REGRESSION_FEATURES, beta):
        assert out[term][0] == pytest.approx(b, rel=1e-6, abs=1e-6 * abs(beta).max())
        assert out[term][1] == len(pdf)


def test_schema_profile(spark, small_root):
    out = rows_of(jobs.movies_schema_profile(spark, small_root))
    assert out[0] == ("name", 1, "string")
    assert ("year", 4, "bigint") in out and ("budget", 12, "double") in out
    assert len(out) == 15


def test_cardinality_within_five_percent(spark, small_root, duck_small):
    approx = dict(rows_of(jobs.films_cardinality_approx(spark, small_root)))
    assert len(approx) == 9
    for col, estimate in approx.items():
        exact = duck_small.sql(f"SELECT count(DISTINCT {col}) FROM movies").fetchall()[0][0]
        assert abs(estimate - exact) <= 0.05 * exact


def test_bootstrap_band_is_repeatable_and_brackets_the_fit(spark, small_root):
    films = read_table(spark, small_root, "movies")
    first = rows_of(plan.bootstrap_band(films, replicates=50, points=20))
    again = rows_of(plan.bootstrap_band(films.repartition(3), replicates=50, points=20))
    assert_rows_equal(first, again)
    assert len(first) == 20
    inside = sum(1 for _, _, fit, lo, hi in first if lo <= fit <= hi)
    assert inside >= 18


def _mean_log_error(guesses, truths):
    return float(np.abs(np.log(np.asarray(guesses, float)) - np.log(np.asarray(truths, float))).mean())


def test_gross_of_later_films_is_predicted_better_than_by_the_median(spark, small_root):
    films = read_table(spark, small_root, "movies")
    found = jobs.films_gross_prediction(spark, small_root).toPandas()
    cleaned = plan.clean_rows(films).filter("gross > 0 and year is not null").select("year", "gross").toPandas()
    assert len(found) == (cleaned.year >= 2016).sum() and found.predicted_gross.gt(0).all()
    median = cleaned[cleaned.year < 2016].gross.median()
    assert _mean_log_error(found.predicted_gross, found.gross) <= 0.9 * _mean_log_error([median] * len(found), found.gross)


def test_budgets_are_estimated_without_the_hidden_ones(spark, small_root):
    films = read_table(spark, small_root, "movies")
    hidden = F.col("year") % 5 == 0
    found = plan.budget_estimates(films, hidden).toPandas()
    assert len(found) == plan.clean_rows(films).count() and found.budget.gt(0).all()
    assert (found.estimated == (found.given_budget.isna() | (found.year % 5 == 0))).all()
    assert (found.budget == found.given_budget)[~found.estimated].all()
    tested = found[found.estimated & found.given_budget.notna()]
    median = found[~found.estimated].given_budget.median()
    assert _mean_log_error(tested.budget, tested.given_budget) <= 0.8 * _mean_log_error([median] * len(tested), tested.given_budget)
    # Other hidden values change nothing.
    changed = films.withColumn("budget", F.when(hidden, F.col("budget") * 3 + 1).otherwise(F.col("budget")))
    again = plan.budget_estimates(changed, hidden).toPandas()
    assert np.allclose(sorted(again.budget), sorted(found.budget), rtol=1e-9)


def test_predictions_for_unseen_and_missing_values(spark):
    known = spark.createDataFrame([(100.0, 5, "a"), (200.0, 10, "a"), (50.0, None, "b")], "y double, x int, c string")
    asked = spark.createDataFrame([(1, "new"), (None, None), (-3, "a"), (10**9, "a")], "x int, c string")
    found = [r.predicted for r in predict_amounts(known, asked, "y", ["x"], ["c"]).collect()]
    assert len(found) == 4 and all(49.999 < p < 200.001 for p in found)
    assert {r.predicted for r in predict_amounts(known.limit(0), asked, "y", ["x"], ["c"]).collect()} == {1.0}


def test_near_pairs_equal_all_pairs(spark):
    rng = random.Random(8)
    texts = sorted({"".join(rng.choice("abé") for _ in range(rng.randint(1, 6))) for _ in range(250)})

    def one_edit(a, b):
        edits = {a[:i] + a[i + 1 :] for i in range(len(a))} | {a[:i] + c + a[i + k :] for i in range(len(a) + 1) for k in (0, 1) for c in "abé"}
        return b in edits | {a[:i] + a[i + 1] + a[i] + a[i + 2 :] for i in range(len(a) - 1)}

    expected = {(a, b) for a in texts for b in texts if a < b and one_edit(a, b)}
    found = near_pairs(spark.createDataFrame([("k", t) for t in texts], "k string, t string"), ["k"], "t").collect()
    assert {(r.a, r.b) for r in found} == expected and len(found) == len(expected)
