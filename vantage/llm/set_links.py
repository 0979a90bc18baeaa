"""Comparing many sets of word shingles inside tasks, so that links are returned instead of pairs to check.

A group of m texts that are nearly similar enough holds about m * m / 2 pairs to compare. These are
counted here by matrix products over blocks of texts. Of the links found, a task returns one per
text, to a text of the same connected part; more aren't needed to find components.
"""

from __future__ import annotations

import numpy as np

#: Shingles whose presence in the texts of two blocks is held as a matrix at once.
COLUMNS = 1 << 13


class Forest:
    """Connected parts of numbered items; each is named by its lowest item in ``root``."""

    def __init__(self, size: int):
        self.root = np.arange(size)

    def join(self, a: np.ndarray, b: np.ndarray) -> None:
        """Adds links between the items ``a`` and ``b``."""
        while True:
            a, b = self.root[a], self.root[b]
            apart = a != b
            if not apart.any():
                return
            a, b = a[apart], b[apart]
            np.minimum.at(self.root, np.maximum(a, b), np.minimum(a, b))
            while not np.array_equal(self.root, further := self.root[self.root]):
                self.root = further


def common_counts(
    left: tuple[np.ndarray, np.ndarray], right: tuple[np.ndarray, np.ndarray]
) -> np.ndarray:
    """The size of the intersection of each left set with each right one.

    Sets are given as distinct hashes in ascending order and where each set's begin.
    """
    shared = np.intersect1d(*(np.unique(hashes) for hashes, _ in (left, right)), assume_unique=True)
    entries = []
    for hashes, offsets in (left, right):
        column = np.minimum(np.searchsorted(shared, hashes), max(len(shared) - 1, 0))
        row = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
        known = shared[column] == hashes if len(shared) else np.zeros(len(hashes), bool)
        row, column = row[known], column[known]
        order = np.argsort(column, kind="stable")
        entries.append((row[order], column[order], len(offsets) - 1))
    counts = np.zeros((entries[0][2], entries[1][2]), np.float32)
    for start in range(0, len(shared), COLUMNS):
        parts = []
        for row, column, n in entries:
            own = slice(*np.searchsorted(column, [start, start + COLUMNS]))
            part = np.zeros((n, min(COLUMNS, len(shared) - start)), np.float32)
            part[row[own], column[own] - start] = 1
            parts.append(part)
        counts += parts[0] @ parts[1].T
    return counts
