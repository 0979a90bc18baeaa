"""Numeric and conditional column functions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def percentage(num: Column | str, den: Column | str) -> Column:
    """``100 * num / den`` in double precision; NULL on a NULL input or a zero denominator."""
    return F.try_divide(_col(num).cast("double") * F.lit(100.0), _col(den).cast("double"))


def case_when(branches: Sequence[tuple[Column, Column | object]], default=None) -> Column:
    """A searched CASE: the value of the first true condition, else ``default``."""
    if not branches:
        raise ValueError("case_when needs at least one branch")
    expr = None
    for cond, value in branches:
        value = value if isinstance(value, Column) else F.lit(value)
        expr = F.when(cond, value) if expr is None else expr.when(cond, value)
    if default is not None:
        expr = expr.otherwise(default if isinstance(default, Column) else F.lit(default))
    return expr


def flag_label(c: Column | str, yes: str = "Yes", no: str = "No") -> Column:
    """1/true to ``yes``, 0/false to ``no``, anything else (NULL) to NULL."""
    as_int = _col(c).cast("int")
    return case_when([(as_int == 1, yes), (as_int == 0, no)])


def is_missing(c: Column | str, is_float: bool) -> Column:
    """True where the value is NULL or, for a floating column, NaN."""
    c = _col(c)
    return (c.isNull() | F.isnan(c)) if is_float else c.isNull()


def nan_to_null(c: Column | str) -> Column:
    """A double column with NaN turned into NULL."""
    return F.nanvl(_col(c).cast("double"), F.lit(None).cast("double"))


def zero_fill_truncate(c: Column | str) -> Column:
    """Missing (NULL or NaN) becomes 0, then truncation toward zero to a 64-bit integer."""
    c = _col(c).cast("double")
    return F.when(c.isNull() | F.isnan(c), F.lit(0.0)).otherwise(c).cast("bigint")
