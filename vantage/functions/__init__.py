"""Column functions: built-in Spark expressions with the semantics the analyses need."""

from vantage.functions.numeric import (
    case_when,
    flag_label,
    is_missing,
    nan_to_null,
    percentage,
    zero_fill_truncate,
)
from vantage.functions.text import (
    equals_ignoring_case,
    extract_year,
    like_ignoring_case,
    part_from_right,
    replace_text,
    split_first,
)

__all__ = [
    "case_when",
    "equals_ignoring_case",
    "extract_year",
    "flag_label",
    "is_missing",
    "like_ignoring_case",
    "nan_to_null",
    "part_from_right",
    "percentage",
    "replace_text",
    "split_first",
    "zero_fill_truncate",
]
