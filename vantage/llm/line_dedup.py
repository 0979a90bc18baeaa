"""Removing passages that repeat in a corpus, by windows of three consecutive lines.

A line ends at a newline, after a sentence, and after every word that its own hash chooses,
one in four on average. The same words thus make the same lines wherever a passage is embedded,
also inside long sentences. Each three consecutive lines are hashed as a window. Of a window
that is found more than once in the whole corpus, the first occurrence stays; the lines under
all later ones are removed if they add up to a run that is long enough.

Texts are cut and hashed in numpy. A window travels as its hash and place only. Of those that
repeat among texts read together, just the first competes with the rest of the corpus; the
others are known to be later ones and are spread over all tasks.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from vantage.llm.shingles import located_words, mixed
from vantage.llm.tables import by_size, stored

WORDS_PER_END = 4
WINDOW_LINES = 3
#: Shorter runs of repeated lines are stock phrases, such as three words that happen to be sentences.
MIN_RUN_CHARS = 60
BATCH_BYTES = 1 << 22
_VERSION_BITS = 16


@dataclass(frozen=True)
class Lines:
    """The lines of some texts: where each begins in ``data``, its text, and its hash.

    ``texts`` tells where each text's lines begin, ``full`` counts for each line the newlines and
    sentence ends before it in all texts; ``bounds`` are those of the texts in ``data``.
    """

    data: np.ndarray
    bounds: np.ndarray
    texts: np.ndarray
    begins: np.ndarray
    hashes: np.ndarray
    full: np.ndarray


def lines_of(texts: pa.Array) -> Lines:
    words = located_words(texts, fold_case=False)
    n = len(words.hashes)
    if not n:
        none = np.zeros(0, np.int64)
        return Lines(words.data, words.bounds, words.texts, none, none.astype(np.uint64), none)
    of_text = np.repeat(np.arange(len(words.bounds) - 1), np.diff(words.texts))
    newline = np.maximum.accumulate(np.where(words.data == 10, np.arange(len(words.data)), -1))
    before = newline[np.maximum(words.begins - 1, 0)]  # the last newline before each word
    first = np.r_[True, of_text[1:] != of_text[:-1]]
    after_newline = np.r_[False, before[1:] >= words.ends[:-1]] & ~first
    # A line that follows a newline begins with its indentation, and a text's first one with the text.
    begins = np.where(first, words.bounds[of_text], np.where(after_newline, before + 1, words.begins))
    after_sentence = np.r_[False, np.isin(words.data[words.ends[:-1] - 1], list(b".!?"))]
    after_chosen = np.r_[False, words.hashes[:-1] % np.uint64(WORDS_PER_END) == 0]
    starts = first | after_newline | after_sentence | after_chosen
    at = np.flatnonzero(starts)
    place = np.arange(n) - np.repeat(at, np.diff(np.r_[at, n]))
    hashes = mixed(np.add.reduceat(mixed(words.hashes + place.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15), 301), at))
    full = np.cumsum(first | after_newline | after_sentence)[at] - 1
    return Lines(words.data, words.bounds, np.searchsorted(at, words.texts), begins[at], hashes, full)


def _emit_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``window, doc_id, spot``: a spot holds the text's version and the number of the window's first line.

    It is negative, and the hash any number, if the window has an earlier occurrence in the same batch.
    """
    for batch in by_size(batches, "text", BATCH_BYTES):
        lines = lines_of(batch["text"])
        counts = np.maximum(np.diff(lines.texts) - WINDOW_LINES + 1, 0)
        text = np.repeat(np.arange(len(counts)), counts)
        number = np.arange(len(text)) - np.repeat(np.cumsum(counts) - counts, counts)
        at = lines.texts[text] + number
        window = mixed(sum(mixed(lines.hashes[at + k], 310 + k) for k in range(WINDOW_LINES)) if len(at) else lines.hashes[:0])
        version = batch["version"].to_numpy().astype(np.int64)
        spot = (version[text] << 32) | number
        known = batch["doc_id"].is_null().to_numpy(zero_copy_only=False)
        rank = np.where(known, np.iinfo(np.int64).min, batch["doc_id"].fill_null(0).to_numpy())[text]
        order = np.lexsort((spot, rank, window))
        same = np.r_[False, window[order[1:]] == window[order[:-1]]][: len(order)]
        head = order[np.maximum.accumulate(np.where(same, 0, np.arange(len(order))))] if len(order) else order
        later = order[(rank[order] != rank[head]) | (spot[order] != spot[head])]
        window[later] = mixed(spot[later].astype(np.uint64) + rank[later].astype(np.uint64), 320)
        spot[later] = -1 - spot[later]
        ids = batch["doc_id"].take(pa.array(text))
        yield pa.RecordBatch.from_arrays([pa.array(window.view(np.int64)), ids, pa.array(spot)], names=["window", "doc_id", "spot"])


def _cut(batches: Iterator[pa.RecordBatch], min_run_chars: int) -> Iterator[pa.RecordBatch]:
    """Texts without the long runs of lines under the windows that begin at ``starts``."""
    for batch in by_size(batches, "text", BATCH_BYTES):
        lines = lines_of(batch["text"])
        texts, n_removed = batch["text"].to_pylist(), np.zeros(batch.num_rows, np.int64)
        ends = np.r_[lines.begins[1:], len(lines.data)]
        last = lines.texts[1:][np.diff(lines.texts) > 0] - 1
        ends[last] = lines.bounds[1:][np.diff(lines.texts) > 0]
        chars = np.r_[0, np.cumsum((lines.data & 0xC0) != 0x80)]
        for i, starts in enumerate(batch["starts"].to_pylist()):
            if not starts:
                continue
            first, end = lines.texts[i], lines.texts[i + 1]
            under = np.zeros(end - first + 2, np.int8)
            for k in range(WINDOW_LINES):
                under[np.array(starts) + k + 1] = 1
            changes = np.flatnonzero(np.diff(under)) + first
            runs = [(a, b) for a, b in changes.reshape(-1, 2) if chars[ends[b - 1]] - chars[lines.begins[a]] >= min_run_chars]
            if runs:
                edges = [lines.bounds[i], *[x for a, b in runs for x in (lines.begins[a], ends[b - 1])], lines.bounds[i + 1]]
                kept = b"".join(lines.data[a:b].tobytes() for a, b in zip(edges[::2], edges[1::2], strict=True))
                texts[i] = kept.decode()
                n_removed[i] = len(np.unique(np.concatenate([lines.full[a:b] for a, b in runs])))
        n_lines = np.ones(batch.num_rows, np.int64)
        n_lines[np.diff(lines.texts) > 0] = lines.full[last] - lines.full[lines.texts[:-1][np.diff(lines.texts) > 0]] + 1
        columns = [batch["own"], pa.array(texts, pa.string()), pa.array(n_lines, pa.int32()), pa.array(n_removed, pa.int32())]
        yield pa.RecordBatch.from_arrays(columns, names=["own", "text", "n_lines", "n_removed"])


def remove_repeated_lines(docs: DataFrame, min_run_chars: int = MIN_RUN_CHARS) -> DataFrame:
    """``docs`` with repeated passages cut from ``text``, and ``n_lines`` and ``n_removed`` lines.

    These two count lines that end at a newline or after a sentence; removed ones lost text. Runs
    of repeated lines with fewer than ``min_run_chars`` characters stay.

    The first occurrence is the one with the lowest ``doc_id`` and, within a document, the
    first. Lines are equal if their words are, whatever the spaces between them. A NULL text stays
    NULL and has no lines removed. Rows that are equal in ``doc_id`` and ``text`` count as one
    document and stay alike. Columns named ``n_lines`` or ``n_removed`` are replaced.
    """
    others = [c for c in docs.columns if c not in ("text", "n_lines", "n_removed")]
    version = F.pmod(F.hash("text"), F.lit(1 << _VERSION_BITS)).alias("version")
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text", version, F.struct(*others).alias("own"))

    windows = texts.select("doc_id", "text", "version").mapInArrow(_emit_windows, "window bigint, doc_id bigint, spot bigint")
    place = F.rank().over(Window.partitionBy("window").orderBy("doc_id", "spot"))
    later = windows.withColumn("place", place).filter("place > 1 or spot < 0")
    spot = F.when(F.col("spot") < 0, -1 - F.col("spot")).otherwise(F.col("spot"))
    later = later.select(F.col("doc_id").alias("id"), spot.alias("spot")).groupBy(
        "id", F.shiftright("spot", 32).cast("int").alias("of_version")
    ).agg(F.collect_set(F.col("spot").bitwiseAND(F.lit(0xFFFFFFFF)).cast("int")).alias("starts"))
    same = F.col("doc_id").eqNullSafe(F.col("id")) & (F.col("version") == F.col("of_version"))
    marked = texts.join(stored(later, "repeated-lines"), same, "left").select("own", "text", "starts")
    schema = StructType([marked.schema["own"], marked.schema["text"]]).add("n_lines", "integer").add("n_removed", "integer")
    cut = marked.mapInArrow(partial(_cut, min_run_chars=min_run_chars), schema)
    return cut.select("own.*", "text", "n_lines", "n_removed")
