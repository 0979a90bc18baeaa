"""Near-duplicate embeddings: links between vectors of one label with nearly the same direction.

The vectors of a label are dealt into shards of bounded size, and a small-world graph is built
for each. Every vector then queries every shard of its label, block by block, so a label of any
size is spread over many tasks. Whatever a graph proposes is decided by the cosine in double
precision. Members of a node that surely lie within the wanted angle are counted without
comparing them one by one, and a task returns a count and one link to a common representative
for each vector instead of all its pairs.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vantage.llm.components import connected_components
from vantage.llm.small_world import ANGLE_MARGIN, SmallWorld
from vantage.llm.tables import stored
from vantage.llm.whitening import is_usable

SHARD_ROWS = 20_000
_GROUP = ["label", "dims"]


def _vectors_of(table: pa.Table) -> np.ndarray:
    """The vectors scaled to unit length."""
    flat = table["vector"].combine_chunks().flatten().to_numpy(zero_copy_only=False)
    vectors = flat.reshape(table.num_rows, -1).astype(np.float64)
    vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _build(table: pa.Table, cosine: float) -> pa.Table:
    table = table.sort_by("vec_id")
    graph = SmallWorld(_vectors_of(table), cosine).to_bytes()
    first = table.slice(0, 1).select([*_GROUP, "shard", "shards"])
    ids = pa.array([table["vec_id"].to_pylist()], pa.list_(pa.int64()))
    return first.append_column("ids", ids).append_column("graph", pa.array([graph], pa.large_binary()).cast(pa.binary()))


def _count_links(graph: SmallWorld, queries: np.ndarray, own: np.ndarray | None, cosine: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each query's number of linked rows; a group number for each query (-1 without links) and for each node.

    ``own`` tells the nodes of the queries if they are the graph's own rows.
    """
    counts = np.zeros(len(queries), np.int64)
    group, group_of = np.arange(len(graph.rows)), np.full(len(queries), -1)

    def unite(query: int, nodes: np.ndarray) -> None:
        groups = group[nodes]
        lowest = groups.min()
        if groups.max() > lowest:
            group[np.isin(group, groups)] = lowest
        group_of[query] = nodes[0]

    found = [(np.zeros(0, np.int64),) * 2, *graph.near_nodes(queries)]
    if own is not None:
        found.append((np.arange(len(queries)), own))
    pairs = np.unique(np.concatenate([q * len(graph.rows) + node for q, node in found]))
    for part in np.array_split(pairs, len(pairs) // 100_000 + 1):
        query, node = np.divmod(part, max(len(graph.rows), 1))
        near = np.einsum("ij,ij->i", queries[query], graph.vectors[graph.rows[node]])
        angle, single = np.arccos(np.clip(near, -1, 1)), graph.sizes[node] == 1
        whole = np.where(single, near >= cosine, angle + graph.reach[node] <= graph.angle - ANGLE_MARGIN)
        linked = np.where(whole, graph.sizes[node], 0)
        unclear = np.flatnonzero(~whole & ~single & (angle - graph.reach[node] <= graph.angle + ANGLE_MARGIN))
        unclear = unclear[np.argsort(node[unclear], kind="stable")]
        for rows in np.split(unclear, np.flatnonzero(np.diff(node[unclear])) + 1):
            if len(rows):
                members = graph.order[graph.starts[node[rows[0]]] : graph.starts[node[rows[0]] + 1]]
                linked[rows] = (queries[query[rows]] @ graph.vectors[members].T >= cosine).sum(axis=1)
        np.add.at(counts, query, linked)
        query, node = query[linked > 0], node[linked > 0]
        begins = np.flatnonzero(np.r_[True, np.diff(query) != 0][: len(query)])
        for begin, end in zip(begins, np.r_[begins[1:], len(query)], strict=True):
            nodes = node[begin:end]
            known = group_of[query[begin]]
            unite(query[begin], nodes if known < 0 else np.r_[known, nodes])
    return counts, np.where(group_of >= 0, group[group_of], -1) if len(group) else group_of, group


def _search(graphs: pa.Table, block: pa.Table, cosine: float) -> pa.Table:
    """``vec_id, links, other``: how many rows of a shard each vector of a block is linked with, and one it is connected with."""
    found = []
    for row in graphs.to_pylist():
        graph, ids = SmallWorld.from_bytes(row["graph"]), np.array(row["ids"])
        is_own = row["shard"] == row["block"]
        queries = graph.vectors if is_own else _vectors_of(block)
        query_ids = ids if is_own else block["vec_id"].to_numpy()
        counts, group_of, group = _count_links(graph, queries, graph.node_of if is_own else None, cosine)
        node_ids = ids[graph.rows]
        linked = counts > is_own  # a vector finds itself among its own shard's
        found.append((query_ids[linked], counts[linked] - is_own, node_ids[group_of[linked]]))
        joined = group != np.arange(len(group))
        found.append((node_ids[joined], np.zeros(joined.sum(), np.int64), node_ids[group[joined]]))
    columns = [np.concatenate([np.zeros(0, np.int64), *c]) for c in zip(*found, strict=True)] or [np.zeros(0, np.int64)] * 3
    return pa.table(columns, names=["vec_id", "links", "other"])


def embedding_components(embeddings: DataFrame, cosine: float = 0.93, shard_rows: int = SHARD_ROWS) -> DataFrame:
    """``vec_id, n_links, component_id`` for every ``vec_id`` of ``embeddings`` (``vec_id, embedding, label``).

    Two vectors are linked if their labels are equal and their cosine is at least ``cosine``, which
    must lie above 0. ``component_id`` is the lowest ``vec_id`` reachable by links. Vectors without a
    label or direction are linked with nothing: NULL, empty and zero ones and those with an entry
    that is NULL or not finite. Vectors of different length are not compared. Of rows with the same
    ``vec_id`` the greatest by label and vector counts; rows without one are linked with nothing.
    """
    label, vector = F.col("label"), F.col("embedding").cast("array<double>")
    one_each = embeddings.groupBy(F.col("vec_id").cast("long").alias("vec_id")).agg(
        F.max(F.struct(label.alias("label"), vector.alias("vector"))).alias("row")
    )
    points = stored(one_each.select("vec_id", "row.*", F.size("row.vector").alias("dims")), "embedding-rows")
    has_direction = is_usable(F.col("vector")) & F.exists("vector", lambda x: x != 0)
    usable = points.filter(has_direction & F.col("label").isNotNull() & F.col("vec_id").isNotNull())
    shards = usable.groupBy(*_GROUP).agg(F.ceil(F.count("*") / shard_rows).cast("int").alias("shards"))
    dealt = usable.join(shards, _GROUP).withColumn("shard", F.pmod(F.xxhash64("vec_id"), "shards").cast("int"))
    dealt = stored(dealt.select(*_GROUP, "shard", "shards", "vec_id", "vector"), "embedding-shards")

    kind = dealt.schema["label"].dataType.simpleString()
    graphs = dealt.groupBy(*_GROUP, "shard").applyInArrow(
        lambda table: _build(table, cosine), f"label {kind}, dims int, shard int, shards int, ids array<bigint>, graph binary"
    )
    everywhere = F.explode(F.sequence(F.lit(0), F.col("shards") - 1))
    graphs = stored(graphs, "embedding-graphs").select("*", everywhere.alias("block"))
    # A block meets its own shard's graph too, which holds its vectors already.
    blocks = dealt.withColumnRenamed("shard", "block").select("*", everywhere.alias("shard")).filter("block != shard")
    key = [*_GROUP, "shard", "block"]
    links = graphs.groupBy(*key).cogroup(blocks.groupBy(*key)).applyInArrow(
        lambda own, others: _search(own, others, cosine), "vec_id bigint, links bigint, other bigint"
    )
    links = stored(links, "embedding-links")

    counts = links.groupBy("vec_id").agg(F.sum("links").alias("n_links"))
    components = connected_components(links.select("vec_id", "other")).withColumnRenamed("node", "vec_id")
    result = points.select("vec_id").join(counts, "vec_id", "left").join(components, "vec_id", "left")
    return result.select(
        "vec_id",
        F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        F.coalesce("component", "vec_id").alias("component_id"),
    )
