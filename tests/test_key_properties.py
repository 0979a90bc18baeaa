"""Deduplication and numbering in slices against plain-Python versions on generated tables.

Keys are drawn from a tiny alphabet with NULLs, so most keys repeat and some
repeat a lot and span several slices.
"""

from __future__ import annotations

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from vantage.operators.cleaning import keep_lowest_id
from vantage.operators.slices import SLICE, in_slices, number_rows_in_slices

SETTINGS = settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
keys = st.lists(st.tuples(st.sampled_from(["a", "b", None]), st.sampled_from([1, 2, None])), min_size=1, max_size=60)


def _frame(spark, pairs):
    # Ids are unique and deliberately not in row order.
    rows = [(k1, k2, (i * 7919) % 1000 + 1000 * i) for i, (k1, k2) in enumerate(pairs)]
    return spark.createDataFrame(rows, "k1 string, k2 int, id long"), rows


@SETTINGS
@given(pairs=keys)
def test_keep_lowest_id(spark, pairs):
    df, rows = _frame(spark, pairs)
    lowest = {}
    for k1, k2, i in rows:
        lowest[(k1, k2)] = min(i, lowest.get((k1, k2), i))
    got = sorted(r.id for r in keep_lowest_id(df, ["k1", "k2"], "id").collect())
    assert got == sorted(lowest.values())


@SETTINGS
@given(pairs=keys, slices=st.integers(min_value=1, max_value=12))
def test_numbering_in_slices(spark, pairs, slices):
    df, rows = _frame(spark, pairs)
    expected = {}
    by_key = {}
    for k1, k2, i in rows:
        by_key.setdefault((k1, k2), []).append(i)
    for ids in by_key.values():
        for n, i in enumerate(sorted(ids), start=1):
            expected[i] = n
    got = {r.id: r.row_num for r in number_rows_in_slices(df, ["k1", "k2"], "id", "row_num", slices).collect()}
    assert got == expected


@SETTINGS
@given(
    rows=st.lists(
        st.tuples(st.sampled_from(["p", "q", None]), st.sampled_from(["x", "y", None])), min_size=1, max_size=40
    )
)
def test_fill_from_siblings(spark, rows):
    from vantage.operators.cleaning import fill_from_siblings

    data = [(i, key, value) for i, (key, value) in enumerate(rows)]
    df = spark.createDataFrame(data, "id long, key string, value string")
    donors = {}
    for i, key, value in data:
        if key is not None and value is not None and key not in donors:
            donors[key] = value
    expected = {i: (value if value is not None or key is None else donors.get(key)) for i, key, value in data}
    got = {r.id: r.value for r in fill_from_siblings(df, "value", "key", "id").collect()}
    assert got == expected


def test_large_key_spans_slices_whatever_its_order_values(spark):
    near = spark.range(400).selectExpr("'a' key", "cast(null as date) day", "id")
    far = spark.range(1).selectExpr("'a' key", "cast(null as date) day", "1000000000000 id")
    sliced = in_slices(near.unionByName(far), ["key"], ["day", "id"], slices=8)
    sizes = [r["count"] for r in sliced.groupBy(SLICE).count().collect()]
    assert len(sizes) == 8 and max(sizes) < 150
