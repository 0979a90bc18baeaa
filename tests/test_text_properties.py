"""Text rules against plain-Python versions on generated strings.

The strings are drawn from the characters the rules react to (commas,
periods, spaces, digits, letters in both cases, a non-ASCII letter), so
edge cases such as empty parts, leading separators and long digit runs come
up often.  All rows of one example go through Spark in a single query.
"""

from __future__ import annotations

import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from vantage.functions import equals_ignoring_case, extract_year, part_from_right, split_first

ALPHABET = ", .  aAbB19é0"
texts = st.lists(st.one_of(st.none(), st.text(alphabet=ALPHABET, max_size=14)), min_size=1, max_size=25)
SETTINGS = settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


def py_split_first(s):
    if s is None:
        return None, None
    if "," not in s:
        return None, s
    head, _, tail = s.partition(",")
    return head, tail


def py_part_from_right(s, n, sep, max_parts):
    if s is None:
        return None
    parts = s.split(sep)
    if max_parts is not None and len(parts) > max_parts:
        return None
    if n > len(parts):
        return None
    value = parts[-n]
    return value if value != "" else None


def py_year(s, mode):
    if mode == "prefix":
        return ("nan" if s is None else s)[:4]
    if s is None:
        return None
    m = re.search(r"(?<![0-9])([0-9]{4})(?![0-9])", s)
    return m.group(1) if m else None


def _frame(spark, values):
    return spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, s string")


@SETTINGS
@given(values=texts)
def test_split_first(spark, values):
    head, tail = split_first("s")
    rows = _frame(spark, values).select("i", head.alias("h"), tail.alias("t")).orderBy("i").collect()
    assert [(r.h, r.t) for r in rows] == [py_split_first(v) for v in values]


@SETTINGS
@given(values=texts)
def test_parts_from_the_right(spark, values):
    df = _frame(spark, values)
    cols = []
    for n in (1, 2, 3):
        cols.append(part_from_right(F.replace(F.col("s"), F.lit(","), F.lit(".")), n, ".", 4).alias(f"p{n}"))
        cols.append(part_from_right("s", n, ",", None).alias(f"c{n}"))
    rows = df.select("i", *cols).orderBy("i").collect()
    for v, r in zip(values, rows):
        periods = None if v is None else v.replace(",", ".")
        for n in (1, 2, 3):
            assert r[f"p{n}"] == py_part_from_right(periods, n, ".", 4)
            assert r[f"c{n}"] == py_part_from_right(v, n, ",", None)


@SETTINGS
@given(values=st.lists(st.one_of(st.none(), st.text(alphabet="0123456789 -,aJ", max_size=16)), min_size=1, max_size=25))
def test_release_year(spark, values):
    rows = (
        _frame(spark, values)
        .select("i", extract_year("s", "prefix").alias("p"), extract_year("s", "regex").alias("r"))
        .orderBy("i")
        .collect()
    )
    assert [(r.p, r.r) for r in rows] == [(py_year(v, "prefix"), py_year(v, "regex")) for v in values]


@SETTINGS
@given(values=texts, place=st.text(alphabet=ALPHABET, min_size=1, max_size=6))
def test_equality_ignoring_case_and_trailing_spaces(spark, values, place):
    rows = _frame(spark, values).select("i", equals_ignoring_case("s", place).alias("m")).orderBy("i").collect()
    expected = [None if v is None else v.rstrip(" ").lower() == place.rstrip(" ").lower() for v in values]
    assert [r.m for r in rows] == expected
