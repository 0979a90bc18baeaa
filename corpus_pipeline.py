"""From raw documents to sharded training data: filter, deduplicate, decontaminate, mix and shard.

Each stage takes all documents that the one before it kept, and its result is stored. All but
the last return the columns they were given. A row without ``doc_id`` is known by its text, and
rows with one ``doc_id`` are judged as one document. An empty table stays empty.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vantage.llm.decontamination import find_leaked_items
from vantage.llm.jaccard_join import similar_components
from vantage.llm.jobs import MIX_SIZE, MIX_TARGETS
from vantage.llm.mixing import mix_documents
from vantage.llm.quality_rules import quality_report
from vantage.llm.sharding import assign_shards, even_tree
from vantage.llm.tables import stored
from vantage.sources import read_table


def _with_ids(docs: DataFrame) -> DataFrame:
    """``row, doc_id, text``; without a ``doc_id`` of its own, a row gets one above all others, made from its text."""
    from_text = F.shiftrightunsigned(F.xxhash64("text"), 2).bitwiseOR(F.lit(1 << 62))
    return docs.select(F.struct("*").alias("row"), F.coalesce(F.col("doc_id").cast("long"), from_text).alias("doc_id"), "text")


def keep_good_texts(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that pass the quality rules. A NULL or empty text doesn't."""
    return docs.filter(quality_report(F.col("text"))["kept"])


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """The document with the lowest id of each group of similar ones (five words, 80 %).

    Of repeated rows with the same ``doc_id`` and text, one stays. Texts without words are similar to nothing.
    """
    rows = _with_ids(docs)
    found = similar_components(rows.select("doc_id", "text"), words=5, percent=80).groupBy("doc_id")
    found = stored(found.agg(F.min("component_id").alias("first"), F.count("*").alias("n")), "similar-documents")
    kept = rows.join(found.filter("doc_id != first").select("doc_id"), "doc_id", "left_anti")
    repeated = found.filter("doc_id = first and n > 1").select("doc_id")
    if not repeated.isEmpty():
        once = kept.join(repeated, "doc_id", "left_semi").dropDuplicates(["doc_id", "text"])
        kept = kept.join(repeated, "doc_id", "left_anti").unionByName(once)
    return kept.select("row.*")


def drop_leaked_items(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents without benchmark items. A NULL or empty text has none."""
    rows = _with_ids(docs)
    leaks = find_leaked_items(rows.select("doc_id", "text"), read_table(spark, root, "benchmark"))
    leaks = stored(leaks.select("doc_id").distinct(), "leaked-documents")
    return rows.join(leaks, "doc_id", "left_anti").select("row.*")


def sample_mixture(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """The documents sampled for the target mixture of sources, languages and topics.

    ``copies`` says how often training should read a document. NULL as a source or language is one of its own.
    """
    mixed = mix_documents(docs, MIX_TARGETS, size=MIX_SIZE).filter("mix.sampled")
    return mixed.withColumn("copies", F.col("mix.copies")).drop("mix")


def place_in_shards(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """The documents with their shard among 40 and their slot in it. Rows with one ``doc_id`` share a shard."""
    return assign_shards(docs, even_tree(regions=4, racks=2, shards=5))


STAGES = [
    ("quality rules", keep_good_texts),
    ("similar documents", keep_one_of_similar),
    ("benchmark decontamination", drop_leaked_items),
    ("mixing", sample_mixture),
    ("sharding", place_in_shards),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Applies all stages to the table ``documents``."""
    docs = read_table(spark, root, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, root), name.replace(" ", "-"))
    return docs
