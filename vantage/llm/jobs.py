"""One function per query over the tables stored as ``<root>/<name>.parquet``."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vantage.llm.chat_format import digest_chats, format_chats
from vantage.llm.decontamination import find_leaked_items
from vantage.llm.embedding_links import embedding_components
from vantage.llm.html_text import extract_text
from vantage.llm.jaccard_join import similar_components
from vantage.llm.line_dedup import remove_repeated_lines
from vantage.llm.mixing import mix_documents
from vantage.llm.periodic_runs import find_periodic_runs
from vantage.llm.quality_model import fit_quality_model, score_quality
from vantage.llm.quality_rules import quality_report
from vantage.llm.secret_scan import scan_secrets
from vantage.llm.sharding import assign_shards, even_tree, shard_of, with_added_shard
from vantage.llm.tables import stored
from vantage.llm.whitening import fit_moments, fit_whitening, is_usable, whiten
from vantage.sources import read_table

#: Shares of sources and languages are evened out, topics stay as they are.
MIX_TARGETS = {"source": 0.8, "lang": 0.8, "topic": 1.0}
#: The mixed sample has as many tokens as the documents it is drawn from.
MIX_SIZE = 1.0
_WHITENED = (
    "vec_id bigint, component int, n bigint, deviation bigint, whitened double, explained double, identity_error double"
)


def quality_rules(spark: SparkSession, root: str) -> DataFrame:
    """Counts, failed rules and verdict of every document."""
    docs = read_table(spark, root, "documents")
    return docs.select("doc_id", quality_report(F.col("text")).alias("report")).select("doc_id", "report.*")


def shard_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every document's place among 40 shards, and its shard if one more were added."""
    tree = even_tree(regions=4, racks=2, shards=5)
    text = F.coalesce("text", F.lit("")).cast("binary")
    docs = read_table(spark, root, "documents").select(
        "doc_id",
        (F.octet_length(text) + 16).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"),
        F.lit("key").alias("law"),
        shard_of(F.col("doc_id"), with_added_shard(tree)).alias("grown_shard"),
    )
    placed = assign_shards(docs, tree)
    return placed.select("doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard")


def conversation_digests(conversations: DataFrame) -> DataFrame:
    """Formats all conversations for training and reads their turns and loss text back."""
    return digest_chats(format_chats(conversations))


def find_secrets(spark: SparkSession, root: str) -> DataFrame:
    """Secrets in every document: counts, places, and a digest of the places of the three basic kinds."""
    basic = ("assign", "access", "hex")
    places = lambda spans: F.array_join(
        F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ","
    )
    count = lambda kind: F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return scan_secrets(read_table(spark, root, "documents")).select(
        "doc_id",
        *[count(kind) for kind in basic],
        F.sha2(places(F.filter("secrets", lambda s: s["kind"].isin(*basic))), 256).alias("base_sha256"),
        places(F.col("secrets")).alias("spans"),
    )


def page_text(spark: SparkSession, root: str) -> DataFrame:
    """The main text of every web page."""
    texts = extract_text(read_table(spark, root, "pages"))
    return texts.withColumn("n_chars", F.length("text").cast("long"))


def quality_scores(spark: SparkSession, root: str) -> DataFrame:
    """A quality score for every document, learned from labels outside the held-out fifth."""
    held_out = F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(5)) == 0
    docs = read_table(spark, root, "documents")
    model = fit_quality_model(docs, read_table(spark, root, "labels").filter(~held_out))
    return score_quality(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted")
    )


def mix_sources(spark: SparkSession, root: str) -> DataFrame:
    """Every document's weight in the mixture, its sampling probability and how often it is sampled."""
    docs = read_table(spark, root, "documents").select("doc_id", "text", "lang", "source")
    return mix_documents(docs, MIX_TARGETS, size=MIX_SIZE).select("doc_id", "mix.*")


def line_dedup(spark: SparkSession, root: str) -> DataFrame:
    """Every document without the passages that an earlier one has already."""
    return remove_repeated_lines(read_table(spark, root, "documents").select("doc_id", "text"))


def similar_documents(spark: SparkSession, root: str) -> DataFrame:
    """The group of near-copies of every document: four-word shingles, at least 85 % alike."""
    return similar_components(read_table(spark, root, "documents"), words=4, percent=85)


def leaked_benchmark_items(spark: SparkSession, root: str) -> DataFrame:
    """The benchmark items that documents contain."""
    return find_leaked_items(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))


def periodic_run_digests(docs: DataFrame) -> DataFrame:
    """For every document: its passages that repeat back to back, and digests of them and of the text without repeats."""
    line = lambda run: F.concat(F.concat_ws(",", run["start"], run["length"], run["period"]), F.lit("\n"))
    length, period = F.col("periodic.longest.length"), F.col("periodic.longest.period")
    return find_periodic_runs(docs).select(
        "doc_id",
        F.size("periodic.runs").cast("long").alias("n_runs"),
        "periodic.longest.*",
        F.floor(1000 * length / period).cast("long").alias("exponent_milli"),
        F.sha2(F.array_join(F.transform("periodic.runs", line), ""), 256).alias("runs_sha256"),
        F.sha2("periodic.collapsed", 256).alias("collapsed_sha256"),
    )


def whitened_components(vectors: DataFrame, components: int = 8) -> DataFrame:
    """The leading whitened components of every usable vector, one row each, and how well the whitening came out.

    ``vectors`` has ``vec_id`` and ``vector``, whole numbers. Vectors with a missing entry or
    another length than most are left out. ``deviation`` is the squared distance from the mean
    times n squared, exact; it is NULL if it exceeds 64 bits.
    """
    usable = vectors.select("vec_id", F.col("vector").cast("array<double>").alias("vector"))
    usable = stored(usable.filter(is_usable(F.col("vector"))), "usable-vectors")
    lengths = usable.groupBy(F.size("vector").alias("dims")).count().orderBy(F.desc("count"), "dims").first()
    if lengths is None:
        return usable.sparkSession.createDataFrame([], _WHITENED)
    dims = lengths["dims"]
    usable = usable.filter(F.size("vector") == dims)
    model = fit_whitening(usable, dims)
    whitened = stored(whiten(usable, model, components), "whitened-vectors")
    shown = min(components, dims)
    spread = fit_moments(whitened.select(F.col("whitened").alias("vector")), shown).covariance
    n = F.lit(model.moments.n).cast("long")
    sums = F.lit([int(s) for s in model.moments.sums]).cast("array<bigint>")
    distance = lambda x, s: F.try_subtract(F.try_multiply(n, x.cast("long")), s)
    squares = F.transform(F.zip_with("vector", sums, distance), lambda x: F.try_multiply(x, x))
    explained = F.lit((model.values / (model.values.sum() or 1.0)).tolist()[:shown])
    return whitened.select(
        "vec_id",
        F.aggregate(squares, F.lit(0).cast("long"), lambda total, x: F.try_add(total, x)).alias("deviation"),
        F.posexplode("whitened").alias("i", "whitened"),
    ).select(
        "vec_id",
        (F.col("i") + 1).alias("component"),
        n.alias("n"),
        "deviation",
        "whitened",
        F.get(explained, F.col("i")).alias("explained"),
        F.lit(float(np.abs(spread - np.eye(shown)).max())).alias("identity_error"),
    )


def similar_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """Every vector's links and group of near-duplicates (cosine of at least 0.93), of which the first is kept."""
    found = embedding_components(read_table(spark, root, "embeddings"), cosine=0.93)
    return found.withColumn("kept", F.col("vec_id") == F.col("component_id"))
