"""Text column functions: matching, splitting and extracting.

All are built-in Spark expressions, so they stay inside whole-stage code
generation and never call Python per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The first run of exactly four ASCII digits, with no digit directly before or
# after it: the release year inside free-form release text.
FOUR_DIGIT_YEAR = r"(?<![0-9])([0-9]{4})(?![0-9])"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def equals_ignoring_case(c: Column | str, value: str) -> Column:
    """``c = value`` comparing without case and without trailing spaces.

    Leading spaces still matter.  A NULL ``c`` never matches.
    """
    return F.lower(F.rtrim(_col(c))) == F.lower(F.rtrim(F.lit(value)))


def like_ignoring_case(c: Column | str, pattern: str) -> Column:
    """Wildcard match of the whole text, ignoring case: ``%`` any run, ``_`` one character.

    Every other character, a backslash too, stands for itself.
    """
    return _col(c).ilike(pattern.replace("\\", "\\\\"))


def replace_text(c: Column | str, old: str, new: str) -> Column:
    """Replaces every literal occurrence of ``old`` by ``new``."""
    return F.replace(_col(c), F.lit(old), F.lit(new))


def split_first(c: Column | str, sep: str = ",", trim: bool = False) -> tuple[Column, Column]:
    """Splits at the first ``sep``: (text before it, text after it).

    With no separator the first part is NULL and the second is the whole text.
    Nothing is trimmed unless ``trim`` is set, in which case both parts lose
    leading and trailing spaces.
    """
    c = _col(c)
    pos = F.instr(c, sep)
    head = F.when(pos > 0, c.substr(F.lit(1), pos - 1))
    tail = F.when(pos > 0, c.substr(pos + len(sep), F.length(c))).otherwise(c)
    if trim:
        head, tail = F.trim(head), F.trim(tail)
    return head, tail


def part_from_right(c: Column | str, n: int, sep: str = ".", max_parts: int | None = 4) -> Column:
    """The ``n``-th ``sep``-separated part counted from the right (1 = last).

    Empty parts are kept while counting.  A missing or empty part is NULL, and
    when ``max_parts`` is set, text with more parts than that gives NULL for
    every ``n``, as a four-part object name parser does.
    """
    parts = F.split(_col(c), _regex_literal(sep), -1)
    value = F.nullif(F.try_element_at(parts, F.lit(-n)), F.lit(""))
    if max_parts is None:
        return value
    return F.when(F.size(parts) <= max_parts, value)


def _regex_literal(sep: str) -> str:
    return "".join("\\" + ch if not ch.isalnum() else ch for ch in sep)


def extract_year(c: Column | str, mode: str = "prefix") -> Column:
    """A release-year text from free-form release text.

    ``mode='prefix'`` takes the first four characters, with a missing value
    becoming the text ``'nan'`` first (the behaviour of slicing a stringified
    frame column).  ``mode='regex'`` takes the first standalone run of four
    digits, or NULL.
    """
    c = _col(c)
    if mode == "prefix":
        return F.substring(F.coalesce(c.cast("string"), F.lit("nan")), 1, 4)
    if mode == "regex":
        return F.nullif(F.regexp_extract(c, FOUR_DIGIT_YEAR, 1), F.lit(""))
    raise ValueError(f"unknown mode {mode!r}")
