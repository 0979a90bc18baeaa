"""Back-to-back repeats, compared with a search over all periods."""

from __future__ import annotations

import random

from vantage.llm.jobs import periodic_run_digests
from vantage.llm.periodic_runs import find_periodic_runs


def all_runs(words):
    """Every run, by trying each period at each place; only the smallest period of a stretch counts."""
    found = {}
    for period in range(1, len(words) // 3 + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            length = end - start + period
            if length >= max(24, 3 * period):
                found.setdefault((start, length), period)
            start = end + 1
    # A multiple of a period covers the same stretch; the smallest was tried first.
    return sorted((start, length, period) for (start, length), period in found.items())


def made_up_texts(count, seed):
    rng = random.Random(seed)
    for _ in range(count):
        letters = "ab" if rng.random() < 0.5 else "abcdefgh"
        words = []
        while len(words) < rng.randint(1, 400):
            part = [rng.choice(letters) for _ in range(rng.choice((1, 2, 3, 7, 8, 9, 15, 16, 17, 31, 33, 70)))]
            words += part * rng.choice((1, 1, 2, 3, 4, 9)) + part[: rng.randint(0, len(part))]
        yield " ".join(words)


def test_equals_trying_every_period(docs_of):
    texts = list(made_up_texts(400, seed=5))
    for row in find_periodic_runs(docs_of(*texts)).collect():
        words = row.text.split()
        runs = all_runs(words)
        assert [tuple(r) for r in row.periodic.runs] == runs, row.text
        dropped = {i for start, length, period in runs for i in range(start + period, start + length)}
        assert row.periodic.collapsed == " ".join(w for i, w in enumerate(words) if i not in dropped)
        best = min(runs, key=lambda r: (-r[1] / r[2], r[0], r[2]), default=None)
        assert best is None or tuple(row.periodic.longest) == best


def test_odd_texts(docs_of):
    long_loop = "x " * 300_000
    texts = [None, "", " \n\t ", "one", "no gap here " * 30, long_loop, "A a " * 20, "w" * 1_000_000]
    docs = docs_of(*texts, long_loop).selectExpr("*", "'mine' as periodic", "1 as runs")
    rows = {r.doc_id: r for r in find_periodic_runs(docs).collect()}
    runs = {i: [tuple(run) for run in r.periodic.runs] for i, r in rows.items()}
    assert runs == {
        0: [], 1: [], 2: [], 3: [], 4: [(0, 30, 1)], 5: [(0, 300_000, 1)], 6: [(0, 40, 2)], 7: [], 8: [(0, 300_000, 1)]
    }
    assert [rows[i].periodic.collapsed for i in (0, 1, 2, 5, 6)] == ["", "", "", "x", "A a"]
    assert rows[0].periodic.longest is None and rows[0].runs == 1
    assert find_periodic_runs(docs.limit(0)).count() == 0


def test_digests_of_a_text_without_runs(docs_of):
    row = periodic_run_digests(docs_of(None)).first()
    empty = "e3b0c44298fc1c149afbf4c8996fb92427ae41e4649b934ca495991b7852b855"
    assert tuple(row) == (0, 0, None, None, None, None, empty, empty)
