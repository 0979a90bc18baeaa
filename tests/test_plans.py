"""Plan checks over every query: no Python per row, no all-pairs joins, no unpartitioned windows."""

from __future__ import annotations

import contextlib
import inspect
import io
import re

import pytest

from vantage.jobs import epidemic, films, housing

# The ranking of the top correlated pairs orders at most a handful of rows
# (one per pair of features) in a single window partition, and the reporting
# delays hold one row per number of days.
BOUNDED_GLOBAL_WINDOWS = {"films_strongest_pairs", "covid_reporting_delay"}

# Row-at-a-time Python, all-pairs joins, and window frames reaching to the end
# of the partition (Spark re-scans the rest of the partition for every row).
FORBIDDEN = (
    "PythonUDF",
    "BatchEvalPython",
    "ArrowEvalPython",
    "CartesianProduct",
    "BroadcastNestedLoopJoin",
    "unboundedfollowing",
)


def _queries():
    found = []
    for module in (epidemic, films, housing):
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ == module.__name__ and not name.startswith(("_", "run_")):
                found.append((name, fn))
    return sorted(found)


def _plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


@pytest.mark.parametrize("name,query", _queries(), ids=[n for n, _ in _queries()])
def test_plan_shape(spark, tiny_root, name, query):
    text = _plan_text(query(spark, tiny_root))
    for word in FORBIDDEN:
        assert word not in text, f"{name} plans {word}"
    if name not in BOUNDED_GLOBAL_WINDOWS:
        assert not _unpartitioned_windows(text), f"{name} has a window without partition columns"


def _top_level_groups(arguments: str) -> int:
    depth, groups = 0, 0
    for ch in arguments:
        if ch == "[":
            if depth == 0:
                groups += 1
            depth += 1
        elif ch == "]":
            depth -= 1
    return groups


def _unpartitioned_windows(text: str) -> list[str]:
    """Window nodes whose arguments hold functions and ordering but no partition columns."""
    found = []
    for section in re.split(r"\n\(\d+\) ", text):
        if section.startswith("Window\n"):
            args = next((line for line in section.splitlines() if line.startswith("Arguments: ")), "")
            if _top_level_groups(args) < 3:
                found.append(args)
    return found


def test_the_check_sees_a_global_window(spark, tiny_root):
    assert _unpartitioned_windows(_plan_text(films.films_strongest_pairs(spark, tiny_root)))
    assert not _unpartitioned_windows(_plan_text(epidemic.vaccination_progress(spark, tiny_root)))
