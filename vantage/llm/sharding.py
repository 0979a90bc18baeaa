"""Stable sharding by descending a weighted hash tree of regions, racks and shards.

At each level every child draws ``-ln(u) / weight`` from a hash of the row's key and the
child's name, and the smallest draw wins. A child's draw changes only with its own weight,
so after a change rows move only into subtrees that gained weight or out of those that lost
it. A shard that is added as a region of its own takes rows only into itself.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Region name -> rack name -> shard number -> weight.
ShardTree = dict[str, dict[str, dict[int, float]]]


def even_tree(regions: int, racks: int, shards: int) -> ShardTree:
    """Equal weights: ``regions`` x ``racks`` x ``shards``, numbered from 0."""
    return {
        f"region{r}": {
            f"region{r}/rack{k}": {(r * racks + k) * shards + s: 1.0 for s in range(shards)} for k in range(racks)
        }
        for r in range(regions)
    }


def with_added_shard(tree: ShardTree, weight: float = 1.0) -> ShardTree:
    """The tree with one more shard, in a region of its own, numbered after the last."""
    new = 1 + max(shard for racks in tree.values() for shards in racks.values() for shard in shards)
    return tree | {f"region-of-{new}": {f"region-of-{new}/rack0": {new: weight}}}


def _children(weights: dict) -> Column:
    return F.array(*[F.struct(F.lit(str(k)).alias("name"), F.lit(float(w)).alias("weight")) for k, w in weights.items()])


def _draw(key: Column, children: Column) -> Column:
    """The name of the child with the smallest weighted draw."""

    def cost(child: Column) -> Column:
        uniform = (F.shiftrightunsigned(F.xxhash64(key, child["name"]), 11) + F.lit(0.5)) * F.lit(2.0**-53)
        return F.struct((-F.ln(uniform) / child["weight"]).alias("cost"), child["name"].alias("name"))

    return F.array_min(F.transform(children, cost))["name"]


def shard_of(key: Column, tree: ShardTree) -> Column:
    """The shard of a key: the key and the tree alone decide. Rows without a key share one shard."""
    weight = lambda node: sum(map(weight, node.values())) if isinstance(node, dict) else node
    by_parent = lambda nodes: F.create_map(*[x for name, below in nodes.items() for x in (F.lit(name), _children(below))])
    regions = {name: weight(racks) for name, racks in tree.items()}
    racks = by_parent({name: {k: weight(shards) for k, shards in below.items()} for name, below in tree.items()})
    shards = by_parent({k: below for nodes in tree.values() for k, below in nodes.items()})
    region = _draw(key, _children(regions))
    rack = F.transform(F.array(region), lambda r: _draw(key, racks[r]))[0]
    return F.transform(F.array(rack), lambda k: _draw(key, shards[k]))[0].cast("int")


def assign_shards(docs: DataFrame, tree: ShardTree, key: str = "doc_id", blocks: int = 256) -> DataFrame:
    """``docs`` with ``shard`` and ``slot``, a gapless number from 0 within the shard.

    Slots are numbered in ``blocks`` blocks of each shard at once; the number of rows in
    each block, a table of shards x blocks rows, gives each block its first slot. Columns
    named ``shard`` or ``slot`` are replaced.
    """
    place = {"key": F.col(key), "shard": shard_of(F.col(key), tree), "block": F.pmod(F.hash(key), F.lit(blocks))}
    placed = docs.select(F.struct("*").alias("row"), *[value.alias(name) for name, value in place.items()])
    sizes = placed.groupBy("shard", "block").agg(F.count("*").alias("rows"))
    before = F.sum("rows").over(Window.partitionBy("shard").orderBy("block")) - F.col("rows")
    first = sizes.select("shard", "block", before.alias("first"))
    within = F.row_number().over(Window.partitionBy("shard", "block").orderBy("key"))
    numbered = placed.withColumn("within", within).join(F.broadcast(first), ["shard", "block"])
    slot = (F.col("first") + F.col("within") - 1).cast("long").alias("slot")
    kept = [F.col("row")[c].alias(c) for c in docs.columns if c.lower() not in ("shard", "slot")]
    return numbered.select(*kept, "shard", slot)
