"""Column expressions. All use built-in Spark functions and accept a column or a column name."""

from pointcount.functions.categories import category_position, distinct_where
from pointcount.functions.numeric import (
    bin_left_closed,
    bin_right_closed,
    nan_to_null,
    out_of_range,
    within_range,
)
from pointcount.functions.text import group_label, parse_flag, strip

__all__ = [
    "bin_left_closed",
    "bin_right_closed",
    "category_position",
    "distinct_where",
    "group_label",
    "nan_to_null",
    "out_of_range",
    "parse_flag",
    "strip",
    "within_range",
]
