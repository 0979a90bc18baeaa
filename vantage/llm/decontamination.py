"""Finding short test items inside long documents by size-partitioned MinHash.

The items are partitioned by the size of their shingle sets. For each partition, documents
are read in overlapping windows not much larger than its items, so that a window around an
item resembles it whatever the document's length. A window and an item that agree in one of
the minimum hashes are a candidate, and the share of the item's shingles that the whole
document contains decides.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vantage.llm.shingles import distinct_hashes, mixed, shingle_hashes
from vantage.llm.tables import by_size

N_HASHES = 40
#: Windows begin every so many shingles.
CELL = 8
#: Items that are searched in one pass over the documents; more items take more passes.
ITEMS_PER_PASS = 20_000
BATCH_BYTES = 1 << 20

FOUND = "doc_id bigint, item_id bigint, n_shingles bigint, n_found bigint"


@dataclass(frozen=True)
class _Partition:
    """Items of about one size: their hashes, sorted, the item of each, and a table of the hashes' first bits."""

    window_cells: int
    keys: np.ndarray
    items: np.ndarray
    bits: int
    seen: np.ndarray

    @classmethod
    def of(cls, window_cells: int, keys: np.ndarray, items: np.ndarray) -> _Partition:
        order, bits = np.argsort(keys, kind="stable"), int(32 * len(keys)).bit_length()
        seen = np.zeros(1 << bits, bool)
        seen[keys >> np.uint64(64 - bits)] = True
        return cls(window_cells, keys[order], items[order], bits, seen)

    def candidates(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Positions in ``hashes`` and items with an equal hash."""
        maybe = np.flatnonzero(self.seen[hashes >> np.uint64(64 - self.bits)])
        first, last = (np.searchsorted(self.keys, hashes[maybe], side=side) for side in ("left", "right"))
        counts = last - first
        at = np.repeat(first - (np.cumsum(counts) - counts), counts) + np.arange(counts.sum())
        return np.repeat(maybe, counts), self.items[at]


def _hash_functions(hashes: np.ndarray) -> Iterator[np.ndarray]:
    """The values under each hash function; they are spread well enough for one multiplication to reorder them."""
    for k in range(N_HASHES):
        seed = mixed(np.array([k], np.uint64), 201)[0]
        yield (hashes ^ seed) * (seed | np.uint64(1))


def _partitions(hashes: np.ndarray, offsets: np.ndarray) -> list[_Partition]:
    """The items' index. Items of up to three shingles are looked up by each of them instead."""
    sizes, made = np.diff(offsets), []
    tiny = np.repeat((sizes > 0) & (sizes <= 3), sizes)
    if tiny.any():
        made.append(_Partition.of(0, hashes[tiny], np.repeat(np.arange(len(sizes)), sizes)[tiny]))
    low, high = 3, CELL
    while low < sizes.max(initial=0):
        items = np.flatnonzero((sizes > low) & (sizes <= high))
        if len(items):
            own, starts = hashes[np.repeat((sizes > low) & (sizes <= high), sizes)], np.cumsum(sizes[items]) - sizes[items]
            keys = np.concatenate([np.minimum.reduceat(values, starts) for values in _hash_functions(own)])
            made.append(_Partition.of(high // CELL + 1, keys, np.tile(items, N_HASHES)))
        low, high = high, 2 * high
    return made


def _window_minima(cells: np.ndarray, width: int) -> np.ndarray:
    """The minimum of each cell and the ``width - 1`` after it."""
    ahead = lambda values, n: np.r_[values[n:], np.full(min(n, len(values)), 2**64 - 1, np.uint64)]
    found, span = cells, 1
    while 2 * span <= width:
        found, span = np.minimum(found, ahead(found, span)), 2 * span
    return np.minimum(found, ahead(found, width - span)) if width > span else found


def _candidates(partitions: list[_Partition], hashes: np.ndarray, offsets: np.ndarray) -> set[tuple[int, int]]:
    """(text, item) pairs with a minimum hash in common."""
    found: set[tuple[int, int]] = set()
    if not len(hashes):
        return found
    n_cells = -(-np.diff(offsets) // CELL)
    text_of_cell = np.repeat(np.arange(len(n_cells)), n_cells)
    first_cell = np.cumsum(n_cells) - n_cells
    starts = offsets[:-1][text_of_cell] + CELL * (np.arange(len(text_of_cell)) - first_cell[text_of_cell])

    def add(partition: _Partition, values: np.ndarray, text_of: np.ndarray) -> None:
        at, items = partition.candidates(values)
        found.update(zip(text_of[at].tolist(), items.tolist(), strict=True))

    for partition in partitions:
        if not partition.window_cells:
            add(partition, hashes, np.repeat(np.arange(len(n_cells)), np.diff(offsets)))
    for values in _hash_functions(hashes):
        cells = np.minimum.reduceat(values, starts)
        for partition in partitions:
            if partition.window_cells:
                add(partition, _window_minima(cells, partition.window_cells), text_of_cell)
    return found


def _search(
    batches: Iterator[pa.RecordBatch], item_ids: list[int], items: pa.Array, words: int, percent: int
) -> Iterator[pa.RecordBatch]:
    item_hashes, item_offsets = distinct_hashes(*shingle_hashes(items, words))
    partitions = _partitions(item_hashes, item_offsets)
    for batch in by_size(batches, "text", BATCH_BYTES):
        hashes, offsets = shingle_hashes(batch["text"], words)
        rows = []
        for text, item in sorted(_candidates(partitions, hashes, offsets)):
            wanted = item_hashes[item_offsets[item] : item_offsets[item + 1]]
            n_found = int(np.isin(wanted, hashes[offsets[text] : offsets[text + 1]]).sum())
            if 100 * n_found >= percent * len(wanted):
                rows.append((batch["doc_id"][text].as_py(), item_ids[item], len(wanted), n_found))
        columns = list(zip(*rows, strict=True)) or [[]] * 4
        names = [field.split()[0] for field in FOUND.split(", ")]
        yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names=names)


def find_leaked_items(docs: DataFrame, benchmark: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """``doc_id, item_id, n_shingles, n_found``: documents with at least ``percent`` % of an item's shingles.

    ``n_shingles`` is the size of the item's set of ``words``-word shingles. An item with fewer
    words is only found in texts that consist of it, and one without words never is. Repeated
    rows give repeated results.
    """
    docs = docs.select(F.col("doc_id").cast("long"), "text")
    n_passes = max(1, -(-benchmark.count() // ITEMS_PER_PASS))
    found = None
    for k in range(n_passes):
        own = benchmark.filter(F.pmod(F.xxhash64("item_id", "text"), F.lit(n_passes)) == k)
        rows = own.select(F.col("item_id").cast("long"), "text").filter("text is not null").collect()
        ids, texts = [row.item_id for row in rows], pa.array([row.text for row in rows], pa.string())
        search = functools.partial(_search, item_ids=ids, items=texts, words=words, percent=percent)
        one = docs.mapInArrow(search, FOUND)
        found = one if found is None else found.unionByName(one)
    return found
