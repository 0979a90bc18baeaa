"""Statistics: pairwise correlation, trend lines, their bands, density grids and least squares.

Every statistic is a Spark aggregate of co-moments (``regr_*``, ``covar_pop``),
which merge across tasks with a numerically stable update, so only one small
row per task crosses the shuffle whatever the data size.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vantage.functions.numeric import nan_to_null

# Two-sided 95% quantile of the standard normal distribution.
Z_95 = 1.959964


def _double(c: str) -> Column:
    return nan_to_null(F.col(c))


def correlation_matrix(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Pearson r for every ordered pair of ``cols`` → ``(feature_x, feature_y, r, n)``.

    Missing values (NULL or NaN) are dropped pair by pair: ``n`` counts the
    rows where both values are present.  ``r`` is NULL when ``n < 2`` or a
    column is constant over those rows; the diagonal is exactly 1 otherwise.

    Each row is expanded into one row per unordered pair inside its task and
    aggregated per pair, so the shuffle carries one partial row per pair and
    task; the triangle is then mirrored.  Pairs are keyed by their index.
    """
    cols = list(cols)
    pairs = [(i, j) for i in range(len(cols)) for j in range(i, len(cols))]
    # Each row becomes one row per pair, found by index into the row's values,
    # so the generated code grows with the number of columns, not of pairs.
    values = F.array(*[_double(c) for c in cols])
    first = F.array(*[F.lit(i + 1) for i, _ in pairs])
    second = F.array(*[F.lit(j + 1) for _, j in pairs])
    expanded = df.select(values.alias("v"), F.explode(F.sequence(F.lit(1), F.lit(len(pairs)))).alias("pair")).select(
        "pair",
        F.element_at("v", F.element_at(first, F.col("pair"))).alias("x"),
        F.element_at("v", F.element_at(second, F.col("pair"))).alias("y"),
    )
    names = F.array(*[F.lit(c) for c in cols])
    moments = (
        expanded.groupBy("pair")
        .agg(
            F.regr_count("y", "x").alias("n"),
            F.regr_sxx("y", "x").alias("sxx"),
            F.regr_syy("y", "x").alias("syy"),
            F.regr_sxy("y", "x").alias("sxy"),
        )
        .withColumns(
            {
                "feature_x": F.element_at(names, F.element_at(first, F.col("pair"))),
                "feature_y": F.element_at(names, F.element_at(second, F.col("pair"))),
            }
        )
    )
    raw_r = F.try_divide(F.col("sxy"), F.sqrt(F.col("sxx") * F.col("syy")))
    # least/greatest skip NULLs, so the clamp to [-1, 1] is spelled out.
    clamped = F.when(raw_r > 1.0, F.lit(1.0)).when(raw_r < -1.0, F.lit(-1.0)).otherwise(raw_r)
    r = (
        F.when(F.col("feature_x") == F.col("feature_y"), F.when((F.col("n") >= 2) & (F.col("sxx") > 0), F.lit(1.0)))
        .when(F.col("n") >= 2, clamped)
    )
    triangle = moments.select("feature_x", "feature_y", r.alias("r"), "n")
    both_ways = F.when(
        F.col("feature_x") == F.col("feature_y"),
        F.array(F.struct("feature_x", "feature_y", "r", "n")),
    ).otherwise(
        F.array(
            F.struct("feature_x", "feature_y", "r", "n"),
            F.struct(
                F.col("feature_y").alias("feature_x"), F.col("feature_x").alias("feature_y"), "r", "n"
            ),
        )
    )
    return triangle.select(F.inline(both_ways))


def correlation_grid(matrix: DataFrame, features: Sequence[str]) -> DataFrame:
    """The square table behind a heatmap: one row per feature, one column per feature.

    The column labels are given, so the pivot needs no extra job to find them.
    """
    features = list(features)
    return (
        matrix.filter(F.col("feature_x").isin(features) & F.col("feature_y").isin(features))
        .groupBy(F.col("feature_x").alias("feature"))
        .pivot("feature_y", features)
        .agg(F.first("r"))
    )


def strongest_pairs(matrix: DataFrame, k: int = 3) -> DataFrame:
    """The ``k`` distinct pairs with the largest ``|r|`` → ``(rank, feature_x, feature_y, r)``.

    Each unordered pair counts once (``feature_x < feature_y``); NULL r is
    dropped; ties go to the names in ascending order.  The matrix has one row
    per pair of features, so the ranking runs over a table of bounded size.
    """
    order = [F.abs(F.col("r")).desc(), F.col("feature_x").asc(), F.col("feature_y").asc()]
    top = matrix.filter((F.col("feature_x") < F.col("feature_y")) & F.col("r").isNotNull()).orderBy(*order).limit(k)
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(*order)))
    return ranked.select("rank", "feature_x", "feature_y", "r")


def _fit_moments(df: DataFrame, x: str, y: str) -> dict[str, Column]:
    """Scalar subqueries of the fit's moments over rows where both values are present.

    Spark merges the scalar subqueries over the same plan into one aggregate.
    """
    m = df.select(_double(x).alias("x"), _double(y).alias("y"))
    return {
        "n": m.select(F.regr_count("y", "x")).scalar(),
        "mx": m.select(F.regr_avgx("y", "x")).scalar(),
        "my": m.select(F.regr_avgy("y", "x")).scalar(),
        "sxx": m.select(F.regr_sxx("y", "x")).scalar(),
        "syy": m.select(F.regr_syy("y", "x")).scalar(),
        "sxy": m.select(F.regr_sxy("y", "x")).scalar(),
        "xmin": m.filter(F.col("y").isNotNull()).select(F.min("x")).scalar(),
        "xmax": m.filter(F.col("y").isNotNull()).select(F.max("x")).scalar(),
    }


def linear_fit(df: DataFrame, x: str, y: str) -> DataFrame:
    """Least-squares trend of ``y`` on ``x`` → one row ``(slope, intercept, r2, n)``.

    ``n`` counts all rows; the fit uses rows where both are present.  slope
    and intercept are NULL when x is constant; r2, the squared Pearson r, is
    NULL when x or y is constant.
    """
    m = df.select(_double(x).alias("x"), _double(y).alias("y"))
    agg = m.agg(
        F.count(F.lit(1)).alias("n"),
        F.regr_avgx("y", "x").alias("mx"),
        F.regr_avgy("y", "x").alias("my"),
        F.regr_sxx("y", "x").alias("sxx"),
        F.regr_syy("y", "x").alias("syy"),
        F.regr_sxy("y", "x").alias("sxy"),
    )
    slope = F.try_divide(F.col("sxy"), F.col("sxx"))
    return agg.select(
        slope.alias("slope"),
        (F.col("my") - slope * F.col("mx")).alias("intercept"),
        F.try_divide(F.col("sxy") * F.col("sxy"), F.col("sxx") * F.col("syy")).alias("r2"),
        "n",
    )


def fit_confidence_band(df: DataFrame, x: str, y: str, points: int = 100, z: float = Z_95) -> DataFrame:
    """The trend of ``y`` on ``x`` with a normal-approximation confidence band on an even grid.

    → ``(point, x, fit, lower, upper)`` for ``point`` 0 .. points-1 spanning
    the range of ``x``.  The band is ``fit ± z * se`` with
    ``se = s * sqrt(1/n + (x - mean_x)^2 / Sxx)`` and
    ``s^2 = max(Syy - slope * Sxy, 0) / (n - 2)``; it is NULL for ``n <= 2``, and
    everything is NULL when x is constant.
    """
    mo = _fit_moments(df, x, y)
    spark = df.sparkSession
    step = F.lit(0.0) if points <= 1 else (mo["xmax"] - mo["xmin"]) / F.lit(float(points - 1))
    grid = spark.range(points).select(F.col("id").cast("int").alias("point"))
    gx = (mo["xmin"] + F.col("point") * step).alias("x")
    with_x = grid.select("point", gx)
    slope = F.try_divide(mo["sxy"], mo["sxx"])
    intercept = mo["my"] - slope * mo["mx"]
    fit = F.when(mo["sxx"] != 0, intercept + slope * F.col("x"))
    residual = F.when(mo["syy"] - slope * mo["sxy"] > 0, mo["syy"] - slope * mo["sxy"]).otherwise(F.lit(0.0))
    s = F.sqrt(F.try_divide(residual, (mo["n"] - 2).cast("double")))
    se = s * F.sqrt(
        F.try_divide(F.lit(1.0), mo["n"].cast("double")) + F.try_divide(F.pow(F.col("x") - mo["mx"], 2), mo["sxx"])
    )
    band_ok = (mo["n"] > 2) & (mo["sxx"] != 0)
    return with_x.select(
        "point",
        "x",
        fit.alias("fit"),
        F.when(band_ok, fit - F.lit(z) * se).alias("lower"),
        F.when(band_ok, fit + F.lit(z) * se).alias("upper"),
    )


def _poisson_one_thresholds(max_k: int = 12) -> list[float]:
    """Cumulative probabilities of a Poisson(1) count: P(K <= k) for k = 0 .. max_k - 1."""
    out, term, total = [], math.exp(-1.0), 0.0
    for k in range(max_k):
        total += term
        out.append(total)
        term /= k + 1
    return out


def bootstrap_band(
    df: DataFrame,
    x: str,
    y: str,
    replicates: int = 200,
    points: int = 100,
    level: float = 0.95,
    seed: int = 7,
) -> DataFrame:
    """Percentile band of the trend of ``y`` on ``x`` over bootstrap resamples.

    → ``(point, x, fit, lower, upper)`` on the same grid as
    :func:`fit_confidence_band`.  Resampling is the Poisson bootstrap: in
    replicate ``r`` each row appears ``K`` times with ``K ~ Poisson(1)`` drawn
    from a hash of the row, the replicate and ``seed``, so a rerun (or a task
    retried after losing an executor) draws the same weights.  Each task
    folds its rows into weighted moments per replicate; only
    ``replicates`` partial rows per task are shuffled.  Rows equal in every
    column share their draws.
    """
    mo = _fit_moments(df, x, y)
    thresholds = _poisson_one_thresholds()
    row_hash = F.xxhash64(*[F.col(c) for c in df.columns])
    base = df.select(
        (_double(x) - mo["mx"]).alias("xc"), (_double(y) - mo["my"]).alias("yc"), row_hash.alias("h")
    ).filter(F.col("xc").isNotNull() & F.col("yc").isNotNull())
    draws = base.select(
        "xc", "yc", "h", F.explode(F.sequence(F.lit(0), F.lit(replicates - 1))).alias("replicate")
    )
    u = F.pmod(F.xxhash64(F.col("h"), F.col("replicate"), F.lit(seed)), F.lit(1 << 53)).cast("double") / float(1 << 53)
    weight = F.lit(len(thresholds))
    for k in range(len(thresholds) - 1, -1, -1):
        weight = F.when(u < F.lit(thresholds[k]), F.lit(k)).otherwise(weight)
    weighted = draws.select("replicate", "xc", "yc", weight.cast("double").alias("w")).filter(F.col("w") > 0)
    per_rep = weighted.groupBy("replicate").agg(
        F.sum("w").alias("sw"),
        F.sum(F.col("w") * F.col("xc")).alias("sx"),
        F.sum(F.col("w") * F.col("yc")).alias("sy"),
        F.sum(F.col("w") * F.col("xc") * F.col("xc")).alias("sxx"),
        F.sum(F.col("w") * F.col("xc") * F.col("yc")).alias("sxy"),
    )
    rep_sxx = F.col("sxx") - F.col("sx") * F.col("sx") / F.col("sw")
    rep_sxy = F.col("sxy") - F.col("sx") * F.col("sy") / F.col("sw")
    coef = per_rep.select(
        "replicate",
        F.try_divide(rep_sxy, rep_sxx).alias("b"),
        F.col("sx") / F.col("sw"),
        F.col("sy") / F.col("sw"),
    ).toDF("replicate", "b", "mxc", "myc")
    step = F.lit(0.0) if points <= 1 else (mo["xmax"] - mo["xmin"]) / F.lit(float(points - 1))
    curves = coef.select(
        "b", "mxc", "myc", F.explode(F.sequence(F.lit(0), F.lit(points - 1))).alias("point")
    ).withColumn("gxc", (mo["xmin"] + F.col("point") * step) - mo["mx"])
    rep_fit = F.col("myc") + F.col("b") * (F.col("gxc") - F.col("mxc")) + mo["my"]
    tail = (1.0 - level) / 2.0
    band = (
        curves.filter(F.col("b").isNotNull())
        .groupBy("point")
        .agg(F.percentile(rep_fit, F.array(F.lit(tail), F.lit(1.0 - tail))).alias("q"))
    )
    slope = F.try_divide(mo["sxy"], mo["sxx"])
    grid_x = mo["xmin"] + F.col("point") * step
    return band.select(
        F.col("point").cast("int").alias("point"),
        grid_x.alias("x"),
        F.when(mo["sxx"] != 0, mo["my"] + slope * (grid_x - mo["mx"])).alias("fit"),
        F.col("q")[0].alias("lower"),
        F.col("q")[1].alias("upper"),
    )


def scatter_density(df: DataFrame, x: str, y: str, bins: int) -> DataFrame:
    """Point count per cell of an equal-width ``bins`` × ``bins`` grid → ``(x_bin, y_bin, points)``.

    A value ``v`` on an axis spanning ``[lo, hi]`` falls in bin
    ``min(bins - 1, floor(bins * (v - lo) / (hi - lo)))``, or 0 when ``hi = lo``.
    The axis bounds are scalar subqueries, computed once and inlined.
    """
    if bins < 1:
        raise ValueError("bins must be positive")

    def bin_of(c: str) -> Column:
        v = _double(c)
        lo = df.select(F.min(_double(c))).scalar()
        hi = df.select(F.max(_double(c))).scalar()
        scaled = F.floor(F.lit(float(bins)) * (v - lo) / (hi - lo))
        capped = F.when(scaled > bins - 1, F.lit(bins - 1)).otherwise(scaled)
        return F.when(v.isNull(), F.lit(None)).when(hi == lo, F.lit(0)).otherwise(capped).cast("int")

    return df.select(bin_of(x).alias("x_bin"), bin_of(y).alias("y_bin")).groupBy("x_bin", "y_bin").agg(
        F.count(F.lit(1)).alias("points")
    )


def least_squares(df: DataFrame, label: str, features: Sequence[str]) -> DataFrame:
    """Ordinary least squares of ``label`` on ``features`` with an intercept → ``(term, coefficient, n)``.

    Rows with any missing value are left out.  One Spark aggregate computes the
    means and population co-moments of all columns; the small
    ``len(features)``-square system is then solved on the driver, centred and
    scaled so that features of very different size stay well conditioned.
    """
    features = list(features)
    cols = features + [label]
    used = df.select(*[_double(c).alias(c) for c in cols]).dropna()
    aggs = [F.count(F.lit(1)).alias("n")] + [F.avg(c).alias(f"m_{c}") for c in cols]
    aggs += [
        F.covar_pop(a, b).alias(f"c_{i}_{j}")
        for i, a in enumerate(cols)
        for j, b in enumerate(cols)
        if j >= i
    ]
    row = used.agg(*aggs).first()
    n = int(row["n"])
    k = len(features)
    cov = np.zeros((k + 1, k + 1))
    for i in range(k + 1):
        for j in range(i, k + 1):
            cov[i, j] = cov[j, i] = row[f"c_{i}_{j}"] if row[f"c_{i}_{j}"] is not None else np.nan
    means = np.array([row[f"m_{c}"] if row[f"m_{c}"] is not None else np.nan for c in cols])
    coefficients: list[float | None]
    if n <= k or not np.all(np.isfinite(cov)):
        coefficients = [None] * (k + 1)
    else:
        scale = np.sqrt(np.diag(cov)[:k])
        scale[scale == 0] = 1.0
        cxx = cov[:k, :k] / np.outer(scale, scale)
        cxy = cov[:k, k] / scale
        beta = np.linalg.lstsq(cxx, cxy, rcond=None)[0] / scale
        intercept = means[k] - float(beta @ means[:k])
        coefficients = [float(intercept)] + [float(b) for b in beta]
    terms = ["intercept"] + features
    rows = [(t, c, n) for t, c in zip(terms, coefficients)]
    return df.sparkSession.createDataFrame(rows, "term string, coefficient double, n bigint")


def category_dependence(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """``feature_x, feature_y, categories_x, categories_y, dependence`` for each pair of columns.

    ``dependence`` is the bias-corrected Cramér's V: 0 for independent columns, 1 if each tells the
    other. It doesn't change when values are renamed. NULL is a value; the result is NULL where a
    column has one value or as many as there are rows. Values travel as 64-bit hashes.
    """
    names = sorted(columns)
    value = lambda i: F.xxhash64(F.col(names[i]).isNull(), F.col(names[i]))
    pair = lambda i, j: F.struct(F.lit(i).alias("x"), F.lit(j).alias("y"), value(i).alias("of_x"), value(j).alias("of_y"))
    # A column paired with itself gives the counts of its values.
    pairs = F.array(*[pair(i, j) for i in range(len(names)) for j in range(i, len(names))])
    cells = df.select(F.inline(pairs)).groupBy("x", "y", "of_x", "of_y").agg(F.count("*").alias("n")).checkpoint()
    single = cells.filter("x = y")
    counts = lambda side: single.select(F.col("x").alias(side), F.col("of_x").alias(f"of_{side}"), F.col("n").alias(f"n_{side}"))
    share = F.col("n").cast("double") * F.col("n") / (F.col("n_x").cast("double") * F.col("n_y"))
    crossed = cells.filter("x < y").join(counts("x"), ["x", "of_x"]).join(counts("y"), ["y", "of_y"])
    crossed = crossed.groupBy("x", "y").agg((F.sum(share) - 1).alias("p"))
    sizes = single.groupBy("x").agg(F.count("*").alias("categories"), F.sum("n").alias("rows"))
    of = lambda side: sizes.select(F.col("x").alias(side), F.col("categories").alias(f"categories_{side}"), F.col("rows").alias(f"rows_{side}"))
    r, c, n = (F.col(name).cast("double") for name in ("categories_x", "categories_y", "rows_x"))
    strength = F.greatest(F.lit(0.0), F.col("p") * (n - 1) - (r - 1) * (c - 1))
    named = lambda side: F.get(F.lit(names), F.col(side)).alias(f"feature_{side}")
    return crossed.join(of("x"), "x").join(of("y"), "y").select(
        named("x"),
        named("y"),
        "categories_x",
        "categories_y",
        F.sqrt(F.try_divide(strength, F.least((r - 1) * (n - r), (c - 1) * (n - c)))).alias("dependence"),
    )
