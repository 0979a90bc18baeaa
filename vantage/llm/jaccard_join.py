"""Groups of documents whose sets of word shingles are similar, found by PartEnum signatures.

Sets can only be similar if they differ in few shingles. For sets of about one size, the
shingles are dealt into groups by hash, so many that some group holds at most one of the
differences; of the three parts of such a group, two are then equal in both sets. Each two
parts give a signature, and similar sets share one. Every document leaves out its emptiest
groups, whose signatures would say little; there are enough groups that a common one remains.
Long texts would need hundreds of signatures. Their shingles are dealt into twice as many
groups, of which only the first 30 are used: sets at the limit of similarity then share about
40 signatures, and the chance of sharing none is below one in 10**9.

Each signature has a head, one of its documents drawn at random. Every document is first
compared with one of its heads, and linked ones are joined into components. That settles most
groups of near copies. Where documents of a signature are still apart, tasks look through them
for those that may be similar by size and parities, and name one partner for each. What hangs
together by these is a group to search: its texts are dealt into parts, any two parts that hold
different components meet in one task, and only links are returned. A similarity is always
computed from the whole texts. Copies count as one document from the start.

Common phrases make some signatures frequent, and looking through their documents takes time by
the square of their number. Long texts that are similar share many signatures, so each may leave
out a few frequent ones there.
"""

from __future__ import annotations

import functools
import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vantage.llm.components import connected_components
from vantage.llm.set_links import Forest, common_counts
from vantage.llm.shingles import distinct_hashes, mixed, shingle_hashes
from vantage.llm.tables import by_size, stored

#: Texts are hashed together up to about this many bytes.
BATCH_BYTES = 1 << 20

#: Sets that would need more groups than this use only so many of them.
MOST_GROUPS = 30

#: Texts that are compared with the same one are dealt into parts of about this many.
PART_ROWS = 256

#: Documents of one signature that are looked through together.
SIGNATURE_ROWS = 2048
#: A long text leaves out its most frequent signatures, up to so many, if each has more documents than this.
LEFT_OUT_SIGNATURES, FREQUENT = 4, 500
#: Shingles and texts in each of the two parts that are compared in one task, about.
PART_SHINGLES, PART_TEXTS = 400_000, 1000

#: Parities are taken of all shingles, or for larger sets of a half, a quarter and so on, down to this many.
SAMPLED_SHINGLES = 600

_PARITY = [f"parity{i}" for i in range(8)]
_NEXT_PARITY = [f"next_{p}" for p in _PARITY]
_FACTS = ["n_shingles", "halvings", *_PARITY, *_NEXT_PARITY]


@functools.lru_cache(maxsize=8)
def size_bands(percent: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """By band of set sizes: the lowest size, the groups, those used, and how many of these each set leaves out.

    A set's similar sets lie in its own band or the next one. Bands in which only equal sets
    are similar have no groups.
    """
    lows = [1]
    while lows[-1] < 2**40:
        lows.append(int(lows[-1] * (100 / percent) ** 1.5) + 1)
    most_differences = np.array([2 * (high - 1) * (100 - percent) // (100 + percent) for high in lows[1:]])
    left_out = 1 + most_differences // 30
    groups = np.where(most_differences > 0, most_differences // 2 + 1 + 2 * left_out, 0)
    many = groups > MOST_GROUPS
    groups, left_out = np.where(many, most_differences, groups), np.where(many, MOST_GROUPS // 5, left_out)
    return np.array(lows[:-1]), groups, np.minimum(groups, MOST_GROUPS), left_out


def signatures(hashes: np.ndarray, offsets: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """The signatures of sets of hashes, and the number of the set of each."""
    lows, groups_of, used_of, left_out_of = size_bands(percent)
    sizes = np.diff(offsets)
    own_band = np.searchsorted(lows, sizes, side="right") - 1
    found = []
    for step in (0, 1):
        band = np.minimum(own_band + step, len(lows) - 1)
        active = (sizes > 0) & (groups_of[band] > 0) & ((step == 0) | (sizes * 100 // percent >= lows[band]))
        if not active.any():
            continue
        sets, n_groups = np.flatnonzero(active), used_of[band[active]]
        first_group = np.r_[0, np.cumsum(n_groups)]
        own = hashes[np.repeat(active, sizes)]
        per_hash = lambda values: np.repeat(values, sizes[active])
        group = (mixed(own, 101) % per_hash(groups_of[band[active]]).astype(np.uint64)).astype(np.int64)
        used = group < per_hash(n_groups)
        own, group = own[used], (per_hash(first_group[:-1]) + group)[used]
        part = 3 * group + (own % np.uint64(3)).astype(np.int64)
        sums = np.zeros(3 * first_group[-1], np.uint64)
        np.add.at(sums, part, mixed(own, 102))
        sums, counts = sums.reshape(-1, 3), np.bincount(part, minlength=len(sums)).reshape(-1, 3)

        # The groups with the emptiest pair of parts are left out.
        emptiest = counts.sum(axis=1) - counts.max(axis=1)
        set_of_group = np.repeat(np.arange(len(sets)), n_groups)
        rank = np.arange(len(emptiest)) - first_group[set_of_group]
        kept = np.lexsort((emptiest, set_of_group))[rank >= left_out_of[band[active]][set_of_group]]

        set_of_group, number = set_of_group[kept], rank[kept]
        place = (band[active][set_of_group] << 40) + 3 * number
        for k in range(3):  # all parts but the k-th
            content = sums[kept].sum(axis=1) - sums[kept, k]
            found.append((mixed(content + mixed((place + k).astype(np.uint64), 103)), sets[set_of_group]))
    if not found:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    return tuple(map(np.concatenate, zip(*found, strict=True)))


def _describe(batches: Iterator[pa.RecordBatch], words: int, percent: int) -> Iterator[pa.RecordBatch]:
    """Of each text: the size of its shingle set, a 128-bit hash of the set, 512 parities, and its signatures.

    A parity tells whether the number of shingles in one of 512 parts is odd. Sets differ in
    at least as many shingles as they do in parities. Those of a large set come from a sample
    of its shingles, halved ``halvings`` times. The ``next_`` ones come from half as many
    shingles, for comparison with sets just above the next limit.
    """
    for batch in by_size(batches, "text", BATCH_BYTES):
        hashes, offsets = distinct_hashes(*shingle_hashes(batch["text"], words))
        sizes = np.diff(offsets)
        filled, starts = sizes > 0, offsets[:-1][sizes > 0]

        def per_text(reduce: np.ufunc, values: np.ndarray, filled=filled, starts=starts) -> pa.Array:
            found = np.zeros(len(filled), np.uint64)
            if len(starts):
                found[filled] = reduce.reduceat(values, starts)
            return pa.array(found.view(np.int64))

        halvings = np.ceil(np.log2(np.maximum(sizes / SAMPLED_SHINGLES, 1))).astype(np.uint64)
        scattered = mixed(hashes, 104)
        part = scattered >> np.uint64(55)
        bit = np.uint64(1) << (part & np.uint64(63))
        parities = []
        for step in (0, 1):
            left_out = scattered & ((np.uint64(1) << np.repeat(halvings + np.uint64(step), sizes)) - np.uint64(1)) != 0
            own = np.where(left_out, np.uint64(0), bit)
            for k in range(len(_PARITY)):
                parities.append(per_text(np.bitwise_xor, np.where(part >> np.uint64(6) == k, own, np.uint64(0))))
        keys = [per_text(np.add, mixed(hashes, seed)) for seed in (105, 106)]
        found, sets = signatures(hashes, offsets, percent)
        ends = np.r_[0, np.cumsum(np.bincount(sets, minlength=len(sizes)))].astype(np.int32)
        own = pa.ListArray.from_arrays(pa.array(ends), pa.array(found[np.argsort(sets, kind="stable")].view(np.int64)))
        yield pa.RecordBatch.from_arrays(
            [batch["doc_id"], *keys, pa.array(sizes), pa.array(halvings.astype(np.int64)), *parities, own],
            names=["doc_id", "set_key", "set_key2", *_FACTS, "signatures"],
        )


def _is_similar(a: np.ndarray, b: np.ndarray, percent: int) -> bool:
    """Whether two ascending arrays of distinct hashes have the wanted similarity."""
    if not len(a) or not len(b):
        return False
    common = int((b[np.minimum(np.searchsorted(b, a), len(b) - 1)] == a).sum())
    return common > 0 and 100 * common >= percent * (len(a) + len(b) - common)


def _keep_similar(batches: Iterator[pa.RecordBatch], words: int, percent: int) -> Iterator[pa.RecordBatch]:
    """The pairs ``a, b`` of similar texts, from rows in which the text of ``a`` (``b`` is NULL) precedes its partners."""
    place, own = None, []
    for batch in by_size(batches, "text", BATCH_BYTES):
        hashes, offsets = distinct_hashes(*shingle_hashes(batch["text"], words))
        similar = []
        for i, (a, part, b) in enumerate(zip(*(batch[c].to_pylist() for c in ("a", "part", "b")), strict=True)):
            shingles = hashes[offsets[i] : offsets[i + 1]]
            if place != (a, part):
                place, own = (a, part), []
            if b is None and not any(np.array_equal(shingles, known) for known in own):
                own.append(shingles.copy())
            similar.append(b is not None and any(_is_similar(known, shingles, percent) for known in own))
        yield batch.select(["a", "b"]).filter(pa.array(similar))


def _plausible(percent: int) -> Column:
    """Whether sets ``x`` and ``y`` may be similar, by their sizes and parities.

    For sampled parities the limit lies eight standard deviations above what the most
    different of similar sets have on average.
    """
    x, y = ({c: F.col(f"{side}.{c}") for c in _FACTS} for side in "xy")
    most = (x["n_shingles"] + y["n_shingles"]) * (100 - percent) / (100 + percent)
    unlike = lambda a, b, of_a, of_b: sum(F.bit_count(a[p].bitwiseXOR(b[q])) for p, q in zip(of_a, of_b, strict=True))
    parities = (
        F.when(x["halvings"] == y["halvings"], unlike(x, y, _PARITY, _PARITY))
        .when(x["halvings"] < y["halvings"], unlike(x, y, _NEXT_PARITY, _PARITY))
        .otherwise(unlike(x, y, _PARITY, _NEXT_PARITY))
    )
    halvings = F.greatest(x["halvings"], y["halvings"])
    odd = 256 * (1 - F.exp(-most / F.pow(F.lit(2.0), halvings) / 256))
    limit = F.when(halvings == 0, most).otherwise(odd + 8 * F.sqrt(odd * (1 - odd / 512)))
    return (F.abs(x["n_shingles"] - y["n_shingles"]) <= most) & (parities <= limit)


def _verified(docs: DataFrame, pairs: DataFrame, words: int, percent: int) -> DataFrame:
    """The pairs ``a, b`` of documents whose whole texts are similar.

    A text travels once for all its partners, or once for each part of them if there are many.
    """
    parts = pairs.groupBy("a").agg(F.ceil(F.count("*") / PART_ROWS).alias("parts"))
    dealt = pairs.join(parts, "a").select("a", "b", F.pmod(F.xxhash64("b"), "parts").alias("part"))
    dealt = stored(dealt, "dealt-pairs")
    firsts = dealt.select("a", "part").distinct().select(F.col("a").alias("doc_id"), "a", "part", F.lit(None).alias("b"))
    wanted = firsts.unionByName(dealt.select(F.col("b").alias("doc_id"), "a", "part", "b"))
    texts = docs.join(wanted, "doc_id").select("a", "part", "b", "text")
    together = texts.repartition("a", "part").sortWithinPartitions("a", "part", F.col("b").asc_nulls_first())
    return together.mapInArrow(functools.partial(_keep_similar, words=words, percent=percent), "a bigint, b bigint")


def _may_be_similar(x: np.ndarray, y: np.ndarray, percent: int) -> np.ndarray:
    """For rows of facts: the same test as :func:`_plausible`."""
    most = (x[:, 0] + y[:, 0]) * (100 - percent) / (100 + percent)
    halvings = np.maximum(x[:, 1], y[:, 1])
    n = len(_PARITY)
    own = [np.where((f[:, 1] < halvings)[:, None], f[:, 2 + n :], f[:, 2 : 2 + n]) for f in (x, y)]
    parities = np.bitwise_count((own[0] ^ own[1]).view(np.uint64)).sum(axis=1)
    odd = 256 * (1 - np.exp(-most / 2.0**halvings / 256))
    limit = np.where(halvings == 0, most, odd + 8 * np.sqrt(odd * (1 - odd / 512)))
    return (np.abs(x[:, 0] - y[:, 0]) <= most) & (parities <= limit)


def _find_near(batches: Iterator[pa.RecordBatch], percent: int) -> Iterator[pa.RecordBatch]:
    """For rows in order of ``signature, i, j, n_shingles``: pairs that connect all documents with a possible link between components."""
    key, rest = ["signature", "i", "j"], None
    for batch in itertools.chain(batches, [None]):
        rows = [b for b in (rest, batch) if b is not None and b.num_rows]
        if not rows:
            continue
        table = pa.Table.from_batches(rows).combine_chunks()
        keys = np.column_stack([table[c].to_numpy() for c in key])
        starts = np.flatnonzero(np.r_[True, (keys[1:] != keys[:-1]).any(axis=1)])
        end = len(keys) if batch is None else int(starts[-1])  # the last group may go on in the next batch
        rest = table.slice(end).to_batches()[0] if end < len(keys) else None
        if not end:
            continue
        group = np.repeat(np.arange(len(starts)), np.diff(np.r_[starts, len(keys)]))[:end]
        component, ids = table["component"].to_numpy()[:end], table["doc_id"].to_numpy()[:end]
        facts = np.column_stack([table[c].to_numpy()[:end] for c in _FACTS])
        forest, size = Forest(end), facts[:, 0]
        within = np.arange(end)  # rows whose later ones in the group aren't yet too large for them
        for step in range(1, end):
            within = within[: np.searchsorted(within, end - step)]
            within = within[(group[within] == group[within + step]) & (100 * size[within] >= percent * size[within + step])]
            if not len(within):
                break
            a = within[component[within] != component[within + step]]
            a = a[_may_be_similar(facts[a], facts[a + step], percent)]
            forest.join(a, a + step)
        joined = forest.root != np.arange(end)
        yield pa.RecordBatch.from_arrays([pa.array(ids[joined]), pa.array(ids[forest.root[joined]])], names=["a", "b"])


def _without_frequent(members: DataFrame, percent: int) -> DataFrame:
    """The rows ``signature, doc_id, n_shingles`` without the most frequent signatures of long texts.

    A pair loses at most ``LEFT_OUT_SIGNATURES`` of those it shares. Shorter texts may share only one and keep all.
    """
    lows, groups, used, _ = size_bands(percent)
    long_from = int(lows[np.argmax(groups > used)])
    counts = members.groupBy("signature").agg(F.count("*").alias("n"))
    most_frequent = Window.partitionBy("doc_id").orderBy(F.desc("n"), "signature")
    ranked = members.join(counts, "signature").withColumn("rank", F.row_number().over(most_frequent))
    left_out = (F.col("n") > FREQUENT) & (F.col("rank") <= LEFT_OUT_SIGNATURES) & (F.col("n_shingles") >= long_from)
    return ranked.filter(~left_out).select("signature", "doc_id")


def _near_sets(members: DataFrame, placed: DataFrame, percent: int) -> DataFrame:
    """Pairs ``a, b`` that connect all documents which share a signature and may be similar.

    The documents of a signature are dealt into parts, and each two parts meet in one group of rows.
    """
    counts = members.groupBy("signature").count().filter("count > 1")
    parts = counts.select("signature", F.ceil(F.col("count") / SIGNATURE_ROWS).cast("int").alias("parts"))
    part = F.pmod(F.xxhash64("doc_id"), "parts").cast("int")
    others = F.sequence(F.lit(0), F.col("parts") - 1)
    meeting = F.transform(others, lambda q: F.struct(F.least(part, q).alias("i"), F.greatest(part, q).alias("j")))
    dealt = members.join(parts, "signature").select("signature", "doc_id", F.inline(meeting))
    rows = dealt.join(placed.select("doc_id", "component", *_FACTS), "doc_id")
    rows = rows.repartition("signature", "i", "j").sortWithinPartitions("signature", "i", "j", "n_shingles")
    return stored(rows.mapInArrow(functools.partial(_find_near, percent=percent), "a bigint, b bigint").distinct(), "near-sets")


def _compare_parts(table: pa.Table, words: int, percent: int) -> pa.Table:
    """Links ``a, b`` between different components, from the texts of two parts (``side`` 0 and 1) or of one."""
    sides = [table.filter(pc.equal(table["side"], k)) for k in (0, 1)]
    sides = [t for t in sides if t.num_rows]
    sets = [distinct_hashes(*shingle_hashes(t["text"].combine_chunks(), words)) for t in sides]
    ids, component = (np.concatenate([t[c].to_numpy() for t in sides]) for c in ("doc_id", "component"))
    first, last = len(sides[0]), len(ids) - len(sides[-1])
    common = common_counts(sets[0], sets[-1])
    sizes = [np.diff(offsets) for _, offsets in sets]
    union = sizes[0][:, None] + sizes[-1][None, :] - common
    linked = (common > 0) & (100 * common.astype(np.float64) >= percent * union.astype(np.float64))
    a, b = np.nonzero(linked & (component[:first, None] != component[None, last:]))
    forest = Forest(len(ids))
    forest.join(a, b + last)
    joined = forest.root != np.arange(len(ids))
    return pa.table({"a": ids[joined], "b": ids[forest.root[joined]]})


def _links_in_groups(docs: DataFrame, members: DataFrame, words: int, percent: int) -> DataFrame:
    """Links between the components of each group: enough of them to connect all that are linked.

    ``members`` has ``group, doc_id, component, n_shingles``. Of a group's components, the one with
    the most shingles isn't compared with itself. Its texts and all others are dealt into parts;
    a part of the others meets each part in one task.
    """
    size = F.greatest(F.sum("n_shingles") / PART_SHINGLES, F.count("*") / PART_TEXTS)
    shares = members.groupBy("group", "component").agg(F.sum("n_shingles").alias("n"))
    largest = shares.groupBy("group").agg(F.max_by("component", F.struct("n", "component")).alias("main"), F.count("*").alias("components"))
    is_main = (F.col("component") == F.col("main")).alias("is_main")
    members = members.join(largest.filter("components > 1"), "group")
    members = stored(members.select("group", "doc_id", "component", "n_shingles", is_main), "searched-groups")
    parts = members.groupBy("group", "is_main").agg(F.ceil(size).cast("int").alias("parts"))
    of = lambda main, name: F.max(F.when(F.col("is_main") == main, F.col("parts"))).alias(name)
    dealt = members.join(parts.groupBy("group").agg(of(True, "main_parts"), of(False, "other_parts")), "group")
    part = lambda parts: F.pmod(F.xxhash64("doc_id"), parts).cast("int")
    upto = lambda parts: F.sequence(F.lit(0), F.col(parts) - 1)
    meeting = lambda i, j, side: F.struct(i.alias("i"), j.alias("j"), F.lit(side).alias("side") if isinstance(side, int) else side.alias("side"))
    own = part("other_parts")
    with_others = F.transform(upto("other_parts"), lambda q: meeting(F.least(own, q), F.greatest(own, q), (own > q).cast("int")))
    with_main = F.transform(upto("main_parts"), lambda k: meeting(own, -1 - k, 0))
    of_main = F.transform(upto("other_parts"), lambda q: meeting(q, -1 - part("main_parts"), 1))
    tasks = dealt.select("group", "doc_id", "component", F.inline(F.when(F.col("is_main"), of_main).otherwise(F.concat(with_others, with_main))))
    texts = docs.join(tasks, "doc_id").select("group", "i", "j", "side", "doc_id", "component", "text")
    return texts.groupBy("group", "i", "j").applyInArrow(lambda t: _compare_parts(t, words, percent), "a bigint, b bigint")


def similar_components(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """``doc_id, n_shingles, component_id`` for every document.

    Documents are linked if their sets of ``words``-word shingles have a Jaccard similarity
    of at least ``percent`` %. ``component_id`` is the lowest ``doc_id`` reachable by links. A
    text with fewer words is one shingle; one without words (NULL too) is linked with
    nothing. Rows with the same ``doc_id`` count as one document that is linked by any of its
    texts; for a NULL ``doc_id`` the component is NULL.
    """
    docs = docs.select(F.col("doc_id").cast("long"), "text")
    known = docs.filter(F.col("doc_id").isNotNull())
    columns = ", ".join(f"{c} bigint" for c in ["doc_id", "set_key", "set_key2", *_FACTS])
    describe = functools.partial(_describe, words=words, percent=percent)
    described = stored(docs.mapInArrow(describe, f"{columns}, signatures array<bigint>"), "shingle-sets")

    # Documents with equal sets are one: the first of them. Only it has signatures and takes part in the search.
    key = ["n_shingles", "set_key", "set_key2"]
    filled = described.filter("n_shingles > 0 and doc_id is not null")
    firsts = stored(filled.groupBy(*key).agg(F.min("doc_id").alias("first")), "first-documents")
    same_sets = filled.select("doc_id", *key).join(firsts, key).select(F.col("doc_id").alias("a"), F.col("first").alias("b")).filter("a != b")
    own = filled.join(firsts.withColumnRenamed("first", "doc_id"), [*key, "doc_id"], "left_semi")
    facts = stored(own.select("doc_id", *_FACTS), "shingle-facts")
    emitted = own.select(F.explode("signatures").alias("signature"), "doc_id")

    order = F.shiftrightunsigned("signature", 24)  # another order of documents for each signature
    alike = Window.partitionBy("signature")
    lowest = F.min(F.col("doc_id").bitwiseXOR(order)).over(alike)
    shared = emitted.select("signature", "doc_id", lowest.bitwiseXOR(order).alias("head"))
    shared = stored(shared.filter("doc_id != head"), "shared-signatures")

    with_heads = shared.select("doc_id", "head").distinct()
    with_heads = with_heads.join(facts.alias("x"), "doc_id").join(facts.alias("y"), F.col("head") == F.col("y.doc_id"))
    a, b = F.col("x.doc_id"), F.col("y.doc_id")
    one_each = with_heads.filter((a != b) & _plausible(percent)).groupBy(F.greatest(a, b).alias("b")).agg(F.min(F.least(a, b)).alias("a"))
    one_each = stored(one_each.select("a", "b"), "head-pairs")
    links = _verified(known, one_each, words, percent).unionByName(same_sets)
    components = stored(connected_components(links), "first-components")

    # Documents that share a signature with others of another component.
    component = F.coalesce("component", "doc_id").alias("component")
    placed = facts.join(components, F.col("doc_id") == F.col("node"), "left").select(facts["*"], component)
    placed = stored(placed, "placed-sets")
    heads = placed.select(F.col("doc_id").alias("head"), F.col("component").alias("head_component"))
    judged = shared.join(placed.select("doc_id", "component"), "doc_id").join(heads, "head")
    is_open = judged.filter("component != head_component").select("signature").distinct()
    members = shared.select("signature", "doc_id").unionByName(shared.select("signature", F.col("head").alias("doc_id")))
    members = members.join(is_open, "signature", "left_semi").join(placed.select("doc_id", "n_shingles"), "doc_id").distinct()
    members = stored(_without_frequent(stored(members, "open-signatures"), percent), "searched-signatures")
    groups = connected_components(_near_sets(members, placed, percent)).toDF("doc_id", "group")
    groups = groups.unionByName(groups.select(F.col("group").alias("doc_id"), "group").distinct())
    more = _links_in_groups(known, placed.join(groups, "doc_id"), words, percent)
    components = connected_components(components.toDF("a", "b").unionByName(stored(more, "more-links")))
    joined = described.select("doc_id", "n_shingles").join(components, F.col("doc_id") == F.col("node"), "left")
    return joined.select("doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id"))
