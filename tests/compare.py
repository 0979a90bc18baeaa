"""Comparing a Spark result with rows from another engine."""

from __future__ import annotations

import datetime as dt
import decimal
import math
from collections.abc import Sequence

REL_TOL = 1e-9
ABS_TOL = 1e-9


def _norm(value):
    if isinstance(value, decimal.Decimal):
        return float(value)
    if isinstance(value, float) and math.isnan(value):
        return None
    if isinstance(value, dt.datetime) and value.tzinfo is not None:
        return value.replace(tzinfo=None)
    return value


def _sort_key(row):
    key = []
    for v in row:
        if v is None:
            key.append((0, ""))
        elif isinstance(v, float):
            key.append((1, float(f"{v:.8g}")))
        elif isinstance(v, bool):
            key.append((1, int(v)))
        elif isinstance(v, (int, float)):
            key.append((1, v))
        else:
            key.append((2, str(v)))
    return tuple(key)


def _equal(a, b) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        return math.isclose(float(a), float(b), rel_tol=REL_TOL, abs_tol=ABS_TOL)
    return a == b


def rows_of(df) -> list[tuple]:
    return [tuple(_norm(v) for v in row) for row in df.collect()]


def assert_rows_equal(actual: Sequence[tuple], expected: Sequence[tuple], ordered: bool = False) -> None:
    actual = [tuple(_norm(v) for v in r) for r in actual]
    expected = [tuple(_norm(v) for v in r) for r in expected]
    assert len(actual) == len(expected), f"row count {len(actual)} != {len(expected)}"
    if not ordered:
        actual = sorted(actual, key=_sort_key)
        expected = sorted(expected, key=_sort_key)
    for i, (a, e) in enumerate(zip(actual, expected)):
        assert len(a) == len(e), f"row {i}: width {len(a)} != {len(e)}"
        for j, (x, y) in enumerate(zip(a, e)):
            assert _equal(x, y), f"row {i} column {j}: {x!r} != {y!r}\n  actual   {a}\n  expected {e}"


def assert_matches_sql(df, con, sql: str, ordered_by: Sequence[str] = ()) -> None:
    """``df`` has the SQL result's columns and rows; ``ordered_by`` columns keep its order."""
    rel = con.sql(sql)
    assert df.columns == list(rel.columns), f"columns {df.columns} != {rel.columns}"
    actual = rows_of(df)
    expected = rel.fetchall()
    assert_rows_equal(actual, expected)
    if ordered_by:
        idx = [df.columns.index(c) for c in ordered_by]
        got = [tuple(_norm(r[i]) for i in idx) for r in actual]
        want = [tuple(_norm(r[i]) for i in idx) for r in expected]
        assert_rows_equal(got, want, ordered=True)
