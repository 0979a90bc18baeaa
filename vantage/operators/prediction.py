"""Predicting positive amounts, such as revenues or budgets, from numbers and categories."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: A category's mean counts like so many further rows without any effect, so rare ones say little.
SMOOTHING = 5.0
_RIDGE = 1e-6


def _combined(weights: Sequence[float], terms: Sequence[Column]) -> Column:
    return reduce(lambda a, b: a + b, [F.lit(float(w)) * t for w, t in zip(weights, terms, strict=True)])


def _least_squares(rows: DataFrame, target: Column, terms: Sequence[Column]) -> np.ndarray:
    """The weights of ``terms`` that fit ``target`` best. Tasks sum up products; one row reaches the driver."""
    columns = [*terms, target]
    named = rows.select(*[c.cast("double").alias(f"t{i}") for i, c in enumerate(columns)])
    places = [(i, j) for i in range(len(columns)) for j in range(i, len(columns))]
    sums = named.agg(*[F.sum(F.col(f"t{i}") * F.col(f"t{j}")) for i, j in places]).first()
    products = np.zeros((len(columns),) * 2)
    for (i, j), value in zip(places, sums, strict=True):
        products[i, j] = products[j, i] = value or 0.0
    system, wanted = products[:-1, :-1], products[:-1, -1]
    scale = np.sqrt(np.maximum(np.diag(system), 1e-300))
    scaled = system / np.outer(scale, scale) + _RIDGE * np.eye(len(terms))
    return np.linalg.solve(scaled, wanted / scale) / scale


def predict_amounts(
    known: DataFrame, asked: DataFrame, target: str, numbers: Sequence[str], categories: Sequence[str], name: str = "predicted"
) -> DataFrame:
    """``asked`` with ``name``: the amount ``target`` that rows like it have in ``known``.

    The logarithm of the amount is fitted by the logarithms of ``numbers`` and by the mean effect
    of each category. A number that is missing or not above 0 gets an effect of its own. Each
    known row's category effects come from the other rows, so that a category seen once doesn't
    explain itself; unseen ones have no effect, and NULL is a category. Predictions are always
    present, above 0 and within the range of the known amounts. Without known rows they are 1.
    """
    log = lambda c: F.log(F.when(F.col(c) > 0, F.col(c).cast("double")))
    middles = known.agg(*[F.avg(log(c)) for c in numbers], F.min(log(target)), F.max(log(target))).first()
    *middles, lowest, highest = [m or 0.0 for m in middles]
    terms = [F.lit(1.0)]
    for c, middle in zip(numbers, middles, strict=True):
        terms += [F.coalesce(log(c) - middle, F.lit(0.0)), F.when(F.col(c) > 0, 0.0).otherwise(1.0)]
    first = _least_squares(known, log(target), terms)
    rest = log(target) - _combined(first, terms)

    learned, judged = known.withColumn("__rest", rest), asked
    for i, c in enumerate(categories):
        key = F.coalesce(F.col(c).cast("string"), F.lit(""))
        means = known.groupBy(key.alias(f"__key{i}")).agg(F.sum(rest).alias("__sum"), F.count("*").alias("__n"))
        effect = F.coalesce(F.col("__sum") / (F.col("__n") + SMOOTHING), F.lit(0.0)).alias(f"__effect{i}")
        from_others = (F.col("__sum") - F.col("__rest")) / (F.col("__n") - 1 + SMOOTHING)
        same = key == F.col(f"__key{i}")
        learned = learned.join(means, same).select(*learned.columns, from_others.alias(f"__effect{i}"))
        judged = judged.join(means, same, "left").select(*judged.columns, effect)
    effects = [F.col(f"__effect{i}") for i in range(len(categories))]
    weights = _least_squares(learned, log(target), [*terms, *effects])
    amount = F.exp(F.least(F.greatest(_combined(weights, [*terms, *effects]), F.lit(lowest)), F.lit(highest)))
    return judged.select(*asked.columns, amount.alias(name))
