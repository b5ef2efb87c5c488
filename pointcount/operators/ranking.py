"""Ranking operators. Results are deterministic provided the sort order has no ties."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pointcount.functions import category_position
from pointcount.functions.columns import ColumnOrName
from pointcount.operators.aggregates import COUNT, count_by

POSITION = "position"


def top_k(df: DataFrame, order: Sequence[ColumnOrName], k: int) -> DataFrame:
    """Return the first ``k`` rows by ``order``, using a per-partition top-k, not a global sort."""
    return df.orderBy(*order).limit(k)


def top_n_per_group(
    df: DataFrame, keys: Sequence[str], order: Sequence[ColumnOrName], n: int
) -> DataFrame:
    """Return the first ``n`` rows of each group with a 1-based ``position``.

    Spark applies the limit within each task before the shuffle, so skew is not a bottleneck.
    """
    position = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return df.withColumn(POSITION, position).filter(F.col(POSITION) <= n)


def most_frequent(
    df: DataFrame, column: str, k: int, by: Sequence[str] = ()
) -> DataFrame:
    """Return each group's top ``k`` non-null values, numbered by ascending count for bar charts."""
    counts = count_by(df, [*by, column], keep_null_keys=False)
    top_values = top_n_per_group(counts, by, [F.desc(COUNT), column], k)
    position = F.row_number().over(Window.partitionBy(*by).orderBy(COUNT, column))
    return top_values.select(*by, position.alias(POSITION), column, COUNT)


def order_by_category(
    df: DataFrame, column: str, order: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Sort each group by the category sequence in ``order``, with unlisted values last."""
    return df.orderBy(*by, category_position(column, order, unlisted_last=True), column)


def number_rows(
    df: DataFrame, order: Sequence[ColumnOrName], by: Sequence[str] = ()
) -> DataFrame:
    """Add a 1-based row number within each group as ``position``.

    A single task sorts each group, so use this only on aggregates with bounded cardinality, such
    as units or species.
    """
    return df.withColumn(
        POSITION, F.row_number().over(Window.partitionBy(*by).orderBy(*order))
    )
