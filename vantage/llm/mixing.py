"""Mixing documents to target shares of tokens by source, language and topic.

Token counts per (source, language, topic) are raked by iterative proportional fitting
until all three marginals meet their targets. They stay a table, so every source and language
has a target of its own, however many there are. The ratio of raked to actual tokens weighs
each cell. The weight times the stated size of the sample is how often a document is expected
in it: below 1 the document is drawn with that probability, above 1 it is repeated. A rare cell
with a high weight is thus repeated and doesn't lower the chances of all others.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vantage.llm.tables import stored

#: The first topic of which a lower-cased text contains a term; else "general". English, French, German, Spanish.
TOPIC_TERMS = {
    "legal": (
        "license", "copyright", "warranty", "hereby", "licence", "droits d'auteur", "par la présente",
        "lizenz", "urheberrecht", "gewährleistung", "hiermit", "licencia", "derechos de autor", "por la presente",
    ),
    "technical": (
        "http", "function", "install", "server", "logiciel", "serveur", "fonction", "software", "funktion",
        "datenbank", "servidor", "función", "instalar",
    ),
    "commerce": (
        "price", "discount", "shipping", "order now", "livraison", "remise", "commandez", "rabatt", "versandkosten",
        "jetzt bestellen", "precio", "descuento", "envío gratis",
    ),
}

#: A marginal's targets: shares by value (others get none), or the power to which the actual shares are raised (1: as they are).
Targets = Mapping[str, float | Mapping[str, float]]


def topic_of(text: Column) -> Column:
    """The topic of a text by the terms it contains."""
    lowered = F.lower(text)
    found = [
        F.when(F.greatest(*[F.contains(lowered, F.lit(term)) for term in terms]), F.lit(topic))
        for topic, terms in TOPIC_TERMS.items()
    ]
    return F.coalesce(*found, F.lit("general"))


def _with_wanted(cells: DataFrame, name: str, target: float | Mapping[str, float]) -> DataFrame:
    """``cells`` with the tokens wanted for their value of ``name``, in any unit."""
    if isinstance(target, Mapping):
        rows = [(value, float(share)) for value, share in target.items()]
        wanted = cells.sparkSession.createDataFrame(rows, f"{name} string, wanted_{name} double")
        return cells.join(wanted, name, "left").fillna(0.0, [f"wanted_{name}"])
    sums = cells.groupBy(name).agg(F.pow(F.sum("tokens"), F.lit(float(target))).alias(f"wanted_{name}"))
    return cells.join(sums, name)


def rake(cells: DataFrame, targets: Targets, sweeps: int = 200, tolerance: float = 1e-6) -> DataFrame:
    """``cells`` with ``share``: their ``tokens`` scaled along each marginal in turn until all have the target shares.

    There is one row per cell, with tokens above 0. Targets of values without tokens are left out.
    It ends when a sweep over all marginals moves less than ``tolerance`` of the tokens, which
    it also does if the targets contradict each other; the last marginal then meets its own.
    """
    fitted = cells.withColumn("_fitted", F.col("tokens").cast("double"))
    for name, target in targets.items():
        fitted = _with_wanted(fitted, name, target)
    fitted, total = stored(fitted, "mixture-cells"), 0.0
    for _ in range(sweeps):
        fitted = fitted.withColumn("_before", F.col("_fitted"))
        for name in targets:
            sums = fitted.groupBy(name).agg(F.try_divide(F.max(f"wanted_{name}"), F.sum("_fitted")).alias("_factor"))
            scaled = F.col("_fitted") * F.coalesce("_factor", F.lit(0.0))
            fitted = fitted.join(sums, name).withColumn("_fitted", scaled).drop("_factor")
        fitted = stored(fitted, "mixture-cells")
        moved, total = fitted.agg(F.sum(F.abs(F.col("_fitted") - F.col("_before"))), F.sum("_fitted")).first()
        fitted = fitted.drop("_before")
        if (moved or 0.0) <= tolerance * (total or 0.0):
            break
    share = F.coalesce(F.try_divide("_fitted", F.lit(total or 0.0)), F.lit(0.0))
    return fitted.select(*cells.columns, share.alias("share"))


def mix_documents(
    docs: DataFrame, targets: Targets, seed: int = 0, size: float | None = None, topic: Column | None = None
) -> DataFrame:
    """``docs`` with a struct column ``mix``: source, lang, topic, tokens, weight, probability, sampled, copies.

    ``size`` is the expected size of the sample as a share of the tokens in ``docs``. ``copies`` says
    how often a document is in the sample: where weight times size exceeds 1, the probability is 1
    and the rest are repeats. Without a size, the sample is the largest one that needs no repeats,
    which a single rare cell can make small.

    Tokens are estimated as a quarter of the text's bytes, at least 1. ``source`` and
    ``lang`` are those of the document, NULL counting as empty. How often a document is sampled
    depends on its ``doc_id`` and ``seed`` alone, given its weight; expected tokens of the
    sample have the target shares. ``topic`` is a column of ``docs``, such as a classifier's
    result; without one, topics are told by ``TOPIC_TERMS``. A column named ``mix`` is replaced.
    """
    known = lambda name: F.coalesce(F.col(name).cast("string"), F.lit(""))
    tokens = F.greatest(F.ceil(F.coalesce(F.octet_length("text"), F.lit(0)) / 4), F.lit(1)).cast("long")
    parts = {"source": known("source"), "lang": known("lang"), "topic": topic_of(F.coalesce("text", F.lit("")))}
    if topic is not None:
        parts["topic"] = F.coalesce(topic.cast("string"), F.lit(""))
    cells = docs.select(*[c.alias(n) for n, c in parts.items()], tokens.alias("tokens"))
    cells = stored(cells.groupBy(*parts).agg(F.sum("tokens").alias("tokens")), "mixture-tokens")
    total = cells.agg(F.sum("tokens")).first()[0] or 0
    raked = rake(cells, {name: targets[name] for name in reversed(parts)})
    rates = raked.select(*parts, (F.col("share") * F.lit(float(total)) / F.col("tokens")).alias("weight"))
    own = F.struct(*[c.alias(n) for n, c in parts.items()], tokens.alias("tokens"))
    marked = docs.select(F.struct("*").alias("row"), own.alias("own"))
    keys = [F.col(f"own.{n}") == rates[n] for n in parts]
    draw = F.shiftrightunsigned(F.xxhash64("row.doc_id", F.lit(seed)), 11) * F.lit(2.0**-53)
    if size is None:
        size = 1 / max(rates.agg(F.max("weight")).first()[0] or 0.0, 1e-300)
    expected = rates["weight"] * F.lit(float(size))
    copies = F.floor(expected) + (draw < expected - F.floor(expected)).cast("long")
    probability = F.least(expected, F.lit(1.0)).alias("probability")
    mix = F.struct("own.*", rates["weight"], probability, (copies > 0).alias("sampled"), copies.alias("copies"))
    columns = [F.col("row")[c].alias(c) for c in docs.columns if c.lower() != "mix"]
    return marked.join(rates, keys).select(*columns, mix.alias("mix"))
