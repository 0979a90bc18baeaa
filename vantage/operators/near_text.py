"""Pairs of texts that differ by a single typing error."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def near_pairs(texts: DataFrame, keys: list[str], text: str) -> DataFrame:
    """``keys, a, b``: pairs of texts with equal ``keys``, where one edit turns one into the other.

    An edit inserts, deletes or replaces a character or swaps two neighbouring ones; ``a`` comes
    first by code point. Texts must be distinct within their keys. Each text is listed whole and
    without each of its characters. One edit apart, two texts share such a form, and the places
    and characters taken out tell whether they really are; only texts with a common form meet.
    """
    places = F.sequence(F.lit(0), F.length(text))  # 0 takes nothing out
    forms = texts.select(*keys, F.col(text).alias("own"), F.explode(places).alias("at")).select(
        *keys,
        "own",
        "at",
        F.when(F.col("at") > 0, F.substr("own", F.col("at"), F.lit(1))).alias("out"),
        F.when(F.col("at") == 0, F.col("own"))
        .otherwise(F.concat(F.substr("own", F.lit(1), F.col("at") - 1), F.substr("own", F.col("at") + 1)))
        .alias("form"),
    )
    a, b = forms.alias("a"), forms.alias("b")
    same = F.col("a.form") == F.col("b.form")
    for k in keys:
        same &= F.col(f"a.{k}") == F.col(f"b.{k}")
    at_a, at_b = F.col("a.at"), F.col("b.at")
    inserted = (at_a == 0) | (at_b == 0)
    swapped = (F.abs(at_a - at_b) == 1) & (F.col("a.out") == F.col("b.out"))
    close = inserted | (at_a == at_b) | swapped
    pairs = a.join(b, same & (F.col("a.own") < F.col("b.own")) & close)
    return pairs.select(*[f"a.{k}" for k in keys], F.col("a.own").alias("a"), F.col("b.own").alias("b")).distinct()
