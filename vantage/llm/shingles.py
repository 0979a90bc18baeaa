"""Hashes of the words and word shingles of many texts at once, in numpy.

Words are runs of bytes other than space, tab, newline, vertical tab, form feed and
carriage return, with A-Z lower-cased. All hashes have 64 bits.
"""

from __future__ import annotations

import functools
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

_BASE = 0x9E3779B97F4A7C15
_EXACT_VALUES = np.arange(1, 257, dtype=np.uint64)
_BYTE_VALUES = _EXACT_VALUES.copy()
_BYTE_VALUES[65:91] += 32
_IS_GAP = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
#: Bytes that are hashed together; a longer word is hashed alone.
_BLOCK = 1 << 18


def mixed(x: np.ndarray, seed: int = 0) -> np.ndarray:
    """Values scattered over all 64 bits; each seed gives another hash function."""
    x = x + np.uint64((seed * _BASE + 0x1B873593) % 2**64)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@functools.lru_cache(maxsize=2)
def _powers(length: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse modulo 2**64."""
    return tuple(
        np.cumprod(np.r_[np.uint64(1), np.full(length - 1, base % 2**64, np.uint64)])
        for base in (_BASE, pow(_BASE, -1, 2**64))
    )


@dataclass(frozen=True)
class Words:
    """The words of some texts: the texts' bytes, and each word's first byte, end and hash.

    ``bounds`` tells where each text begins in the bytes, ``texts`` where its words do (one more each for the end).
    """

    data: np.ndarray
    bounds: np.ndarray
    texts: np.ndarray
    begins: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray


def word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The hashes of all words, and where each text's words begin (one more for the end)."""
    words = located_words(texts)
    return words.hashes, words.texts


def located_words(texts: pa.Array, fold_case: bool = True) -> Words:
    """All words with their places. Without ``fold_case`` A-Z differ from a-z."""
    values = _BYTE_VALUES if fold_case else _EXACT_VALUES
    texts = texts.fill_null("").cast(pa.large_binary())
    bounds = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[bounds[0] : bounds[-1]]
    bounds = bounds - bounds[0]
    if not len(data):
        none = np.zeros(0, np.int64)
        return Words(data, bounds, np.zeros(len(bounds), np.int64), none, none, np.zeros(0, np.uint64))

    gap = _IS_GAP[data]
    after_gap, before_gap = np.r_[True, gap[:-1]], np.r_[gap[1:], True]
    after_gap[bounds[bounds < len(data)]] = True
    before_gap[bounds[bounds > 0] - 1] = True
    begins, ends = np.flatnonzero(~gap & after_gap), np.flatnonzero(~gap & before_gap) + 1

    # A word's hash is the sum of its bytes' values times powers of the base, from its first byte on.
    hashes = np.empty(len(begins), np.uint64)
    cuts = np.flatnonzero(np.diff(begins // _BLOCK)) + 1
    for first, last in zip([0, *cuts], [*cuts, len(begins)], strict=True):
        if first == last:
            continue
        start, end = begins[first], ends[last - 1]
        up, down = _powers(max(2 * _BLOCK, 1 << int(end - start).bit_length()))
        sums = np.r_[np.uint64(0), np.cumsum(values[data[start:end]] * up[: end - start])]
        own = slice(first, last)
        hashes[own] = (sums[ends[own] - start] - sums[begins[own] - start]) * down[begins[own] - start]
    return Words(data, bounds, np.searchsorted(begins, bounds), begins, ends, mixed(hashes))


def shingle_hashes(texts: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """The hashes of each text's shingles of ``size`` words in order, and where each text's begin.

    A text with fewer words has one shingle, the whole sequence; one without words has none.
    """
    words, bounds = word_hashes(texts)
    n_words = np.diff(bounds)
    counts = np.where(n_words >= size, n_words - size + 1, np.minimum(n_words, 1))
    offsets = np.r_[0, np.cumsum(counts)]
    begins = np.arange(offsets[-1]) + np.repeat(bounds[:-1] - offsets[:-1], counts)
    lengths = np.repeat(np.minimum(n_words, size), counts)
    hashes = lengths.astype(np.uint64)
    for k in range(size):
        word = words[np.minimum(begins + k, len(words) - 1)] if len(words) else words
        hashes += np.where(k < lengths, mixed(word, k + 1), np.uint64(0))
    return mixed(hashes), offsets


def distinct_hashes(hashes: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each text's hashes in ascending order without repeats, and where each text's begin."""
    hashes = hashes.copy()
    for begin, end in zip(offsets[:-1].tolist(), offsets[1:].tolist(), strict=True):
        hashes[begin:end].sort()
    new = np.r_[np.ones(min(len(hashes), 1), bool), hashes[1:] != hashes[:-1]]
    new[offsets[:-1][np.diff(offsets) > 0]] = True
    return hashes[new], np.r_[0, np.cumsum(new)][offsets]
