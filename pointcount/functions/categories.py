"""Expressions over categorical columns."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from pointcount.functions.columns import ColumnOrName, as_column


def category_position(
    column: ColumnOrName, order: Sequence[str], unlisted_last: bool = False
) -> Column:
    """Return the 1-based position of a value in ``order``.

    Unlisted values map to null, or to ``len(order) + 1`` if ``unlisted_last`` is set.
    """
    value = as_column(column)
    position = F.when(value == order[0], 1)
    for index, category in enumerate(order[1:], start=2):
        position = position.when(value == category, index)
    return position.otherwise(len(order) + 1) if unlisted_last else position


def distinct_where(column: ColumnOrName, condition: ColumnOrName) -> Column:
    """Return an aggregate that counts distinct non-null values where ``condition`` is true."""
    return F.count_distinct(F.when(as_column(condition), as_column(column)))
