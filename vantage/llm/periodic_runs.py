"""Finding passages that repeat themselves back to back, such as a text stuck in a loop.

A run is a stretch of words that repeats with a period: words that lie ``period`` apart are
equal, no neighbouring word continues it, and it is at least ``MIN_WORDS`` long and
``MIN_REPEATS`` periods. Such a run holds, one period apart, two equal stretches of a
guaranteed length. Periods are therefore searched in bands, each with word grams of a length
that every run of the band must repeat and that exceeds its periods. Within a run, the next
occurrence of such a gram then lies exactly one period further.

These pairs of neighbouring occurrences are the seeds. A seed is extended word by word in both
directions along its lag. For each lag the end of the stretch found last is kept, and seeds
before it are skipped, as they would find the same stretch again.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructField, StructType

from vantage.llm.shingles import mixed
from vantage.llm.tables import by_size

MIN_WORDS = 24
MIN_REPEATS = 3
#: The shortest gram. A run with a period below it repeats at least this many words one period
#: later (24 - 8); one with a longer period repeats two whole periods.
SEED_WORDS = 16
BATCH_BYTES = 1 << 20

_WORD = re.compile(r"[^\x20\x09-\x0D]+")
_RUN = "struct<start: bigint, length: bigint, period: bigint>"
_TYPE = f"n_words bigint, runs array<{_RUN}>, longest {_RUN}, collapsed string"


def _matching(a: np.ndarray, b: np.ndarray) -> int:
    """How many first elements two arrays have in common."""
    done, step = 0, 64
    while done < len(a):
        unlike = np.flatnonzero(a[done : done + step] != b[done : done + step])
        if len(unlike):
            return done + int(unlike[0])
        done, step = done + step, 2 * step
    return len(a)


def _seeds(words: np.ndarray, doc: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each band of periods: places of grams and how far their next occurrence in the same text lies."""
    n = len(words)
    grams = mixed(words.astype(np.uint64), 201)
    places, size, low = np.arange(n), 1, 1
    while len(places) > 1 and 2 * size <= n:
        # A gram of twice the length is made of two neighbouring ones.
        grams = mixed(grams[: n - 2 * size + 1] * np.uint64(3) + mixed(grams[size : n - size + 1], 202), 203)
        size *= 2
        if size < SEED_WORDS:
            continue
        places = places[places + size <= n]
        places = places[doc[places] == doc[places + size - 1]]
        if not len(places):
            return
        keys = grams[places] ^ mixed(doc[places].astype(np.uint64), 204)
        by_key = np.argsort(keys, kind="stable")
        order, keys = places[by_key], keys[by_key]
        same = (keys[1:] == keys[:-1]) & (doc[order[1:]] == doc[order[:-1]])
        lags = np.diff(order)
        found = same & (lags >= low) & (lags < size)
        yield order[:-1][found], lags[found]
        # Longer grams repeat only where these do.
        places, low = np.sort(order[np.r_[same, False] | np.r_[False, same]]), size


def periodic_runs(words: np.ndarray, bounds: np.ndarray) -> list[tuple[int, int, int, int]]:
    """``text, start, length, period`` of every run in texts given as numbered words.

    The words of text ``i`` are ``words[bounds[i] : bounds[i + 1]]``.
    """
    doc = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    runs = []
    for places, lags in _seeds(words, doc):
        order = np.lexsort((places, lags))
        places, lags = places[order], lags[order]
        # A seed right behind one of the same lag lies in the same stretch.
        first = np.r_[True, (np.diff(places) != 1) | (np.diff(lags) != 0)][: len(places)]
        furthest: dict[int, int] = {}
        for place, lag in zip(places[first].tolist(), lags[first].tolist(), strict=True):
            if place < furthest.get(lag, 0):
                continue
            begin, end = bounds[doc[place]], bounds[doc[place] + 1]
            forward = _matching(words[place : end - lag], words[place + lag : end])
            back = _matching(words[begin:place][::-1], words[begin + lag : place + lag][::-1])
            furthest[lag] = place + forward
            length = back + forward + lag
            if length >= max(MIN_WORDS, MIN_REPEATS * lag):
                runs.append((int(doc[place]), int(place - back - begin), int(length), int(lag)))
    return sorted(runs, key=lambda r: (r[0], r[1], r[3]))


def _collapsed(words: list[str], runs: list[tuple[int, int, int]]) -> str:
    """The words without those that only repeat the first period of a run."""
    steps = np.zeros(len(words) + 1, np.int64)
    for start, length, period in runs:
        steps[start + period] += 1
        steps[start + length] -= 1
    return " ".join([words[i] for i in np.flatnonzero(np.cumsum(steps[:-1]) == 0).tolist()]) if runs else " ".join(words)


def _analyse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in by_size(batches, "text", BATCH_BYTES):
        texts = [_WORD.findall(text or "") for text in batch["text"].to_pylist()]
        bounds = np.r_[0, np.cumsum([len(words) for words in texts], dtype=np.int64)]
        numbers = pd.factorize(np.array([w for words in texts for w in words], dtype=object))[0]
        own: list[list[tuple[int, int, int]]] = [[] for _ in texts]
        for text, *run in periodic_runs(numbers, bounds):
            own[text].append(tuple(run))
        named = lambda run: dict(zip(("start", "length", "period"), run, strict=True))
        found = [
            {
                "n_words": len(words),
                "runs": [named(run) for run in runs],
                "longest": named(min(runs, key=lambda r: (-Fraction(r[1], r[2]), r[0], r[2]))) if runs else None,
                "collapsed": _collapsed(words, runs),
            }
            for words, runs in zip(texts, own, strict=True)
        ]
        run_type = pa.struct([(name, pa.int64()) for name in ("start", "length", "period")])
        kind = pa.struct(
            [("n_words", pa.int64()), ("runs", pa.list_(run_type)), ("longest", run_type), ("collapsed", pa.string())]
        )
        yield batch.append_column("periodic", pa.array(found, kind))


def find_periodic_runs(docs: DataFrame) -> DataFrame:
    """``docs`` with ``periodic``, a struct of what repeats in ``text``.

    ``n_words`` counts the words. ``runs`` lists each run's first word (from 0), length and
    period in words, by start and period. ``longest`` is the run with the most repeats (on a tie
    the first, then the one with the shorter period), or NULL. ``collapsed`` is the text's words
    joined by spaces, each run cut to its first period.

    Words compare exactly. A NULL text is like an empty one: no words, no runs, an empty
    ``collapsed``. Every row is judged by itself, so repeated rows get equal results. A column
    named ``periodic`` is replaced.
    """
    kept = docs.drop("periodic")
    found = StructField("periodic", StructType.fromDDL(_TYPE))
    return kept.mapInArrow(_analyse, StructType([*kept.schema.fields, found]))
