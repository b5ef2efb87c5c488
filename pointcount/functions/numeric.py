"""Range checks and binning for measurements.

Spark orders NaN above every number. These functions always treat it as a missing value.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from itertools import pairwise

from pyspark.sql import Column
from pyspark.sql import functions as F

from pointcount.functions.columns import ColumnOrName, as_column


def nan_to_null(column: ColumnOrName) -> Column:
    """Replace NaN with null."""
    return F.nanvl(column, F.lit(None))


def within_range(column: ColumnOrName, lo: float, hi: float) -> Column:
    """Return the value if it is in ``[lo, hi]``, otherwise null."""
    value = as_column(column)
    return F.when(value.between(lo, hi), value)


def out_of_range(column: ColumnOrName, lo: float, hi: float) -> Column:
    """Check whether a value is outside ``[lo, hi]``; never true for null or NaN."""
    value = as_column(column)
    return ((value < lo) | (value > hi)) & ~F.isnan(value)


def bin_right_closed(column: ColumnOrName, edges: Sequence[float]) -> Column:
    """Return the value's ``(bin_lo, bin_hi]`` bin, or null if outside the ascending ``edges``."""
    if len(edges) < 2 or any(lo >= hi for lo, hi in pairwise(edges)):
        raise ValueError(f"Bins need two or more ascending edges, got {edges}")
    value = as_column(column)
    bin_expr = F.when(value <= edges[0], None)
    for lo, hi in pairwise(edges):
        bin_expr = bin_expr.when(
            value <= hi, F.struct(F.lit(lo).alias("bin_lo"), F.lit(hi).alias("bin_hi"))
        )
    return bin_expr


def bin_left_closed(column: ColumnOrName, width: float, origin: float = 0) -> Column:
    """Return the lower edge of the value's ``[edge, edge + width)`` bin, or null if not finite."""
    if width <= 0:
        raise ValueError(f"Bins need a positive width, got {width}")
    value = as_column(column)
    scaled = (value - origin) / width
    # Spark's floor returns a bigint, which would clip very large values.
    rounded = F.rint(scaled)
    bin_index = F.when(rounded > scaled, rounded - 1).otherwise(rounded)
    return F.when(F.abs(value) < math.inf, bin_index * width + origin)
