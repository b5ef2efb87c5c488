"""Grouped counts and summary statistics.

The counting operators return the same result for raw rows and for rows pre-aggregated with
:func:`tally`. A job with many outputs can therefore scan its input once and reuse the aggregate.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pointcount.functions import bin_left_closed, nan_to_null, out_of_range
from pointcount.functions.columns import ColumnOrName
from pointcount.operators.filters import drop_null_keys

COUNT = "observations"
WEIGHT = "_tallied_rows"


def row_count(df: DataFrame, where: Column | None = None) -> Column:
    """Return a non-null aggregate counting the original rows, optionally filtered by ``where``."""
    if WEIGHT not in df.columns:
        return F.count("*") if where is None else F.count_if(where)
    weight = F.col(WEIGHT) if where is None else F.when(where, F.col(WEIGHT))
    return F.coalesce(F.sum(weight), F.lit(0))


def tally(df: DataFrame, columns: Sequence[ColumnOrName]) -> DataFrame:
    """Pre-aggregate by ``columns``, storing each group's original row count as its weight."""
    return df.groupBy(*columns).agg(row_count(df).alias(WEIGHT))


def count_by(
    df: DataFrame, keys: Sequence[str], keep_null_keys: bool = True
) -> DataFrame:
    """Count ``observations`` grouped by ``keys``."""
    filtered = df if keep_null_keys else drop_null_keys(df, keys)
    return filtered.groupBy(*keys).agg(row_count(df).alias(COUNT))


def distinct_by(
    df: DataFrame, keys: Sequence[str], columns: Mapping[str, str]
) -> DataFrame:
    """Compute ``observations`` and exact distinct counts of non-null values per group.

    ``columns`` maps each output column name to the input column whose values are counted.
    """
    distinct_counts = [
        F.count_distinct(column).alias(name) for name, column in columns.items()
    ]
    return df.groupBy(*keys).agg(row_count(df).alias(COUNT), *distinct_counts)


def numeric_summary(
    df: DataFrame, keys: Sequence[str], columns: Mapping[str, str]
) -> DataFrame:
    """Compute ``avg_<name>``, ``min_<name>`` and ``max_<name>`` per group, ignoring null/NaN."""
    aggregations = []
    for name, column in columns.items():
        value = nan_to_null(column)
        if WEIGHT in df.columns:
            mean = F.try_divide(
                F.sum(value * F.col(WEIGHT)), row_count(df, value.isNotNull())
            )
        else:
            mean = F.avg(value)
        aggregations += [
            mean.alias(f"avg_{name}"),
            F.min(value).alias(f"min_{name}"),
            F.max(value).alias(f"max_{name}"),
        ]
    return df.groupBy(*keys).agg(*aggregations)


def flag_counts(
    df: DataFrame, keys: Sequence[str], flags: Mapping[str, str]
) -> DataFrame:
    """Count the rows where each flag is true per group, followed by total ``observations``."""
    true_counts = [
        row_count(df, F.col(flag)).alias(name) for name, flag in flags.items()
    ]
    return df.groupBy(*keys).agg(*true_counts, row_count(df).alias(COUNT))


def flag_rates(
    df: DataFrame, keys: Sequence[str], flags: Mapping[str, str]
) -> DataFrame:
    """Compute each flag's percentage of true values per group, ignoring nulls; null if all null."""

    def pct_true(flag: Column) -> Column:
        return F.try_divide(
            100.0 * row_count(df, flag), row_count(df, flag.isNotNull())
        )

    return df.groupBy(*keys).agg(
        *(pct_true(F.col(f)).alias(name) for name, f in flags.items())
    )


def crosstab(
    df: DataFrame, row_keys: Sequence[str], column: str, values: Sequence[str]
) -> DataFrame:
    """Count by ``row_keys``, with one lower-case column for each of ``values``; empty cells are 0.

    Uses conditional counts, which need one aggregation whereas ``pivot`` needs two.
    """
    counts = [
        row_count(df, F.col(column) == value).alias(value.lower()) for value in values
    ]
    return df.groupBy(*row_keys).agg(*counts)


def histogram(
    df: DataFrame, column: str, by: Sequence[str], width: float, origin: float = 0
) -> DataFrame:
    """Count ``observations`` per group and bin ``[bin_lo, bin_hi)``; all groups share bin edges."""
    binned = df.withColumn("bin_lo", bin_left_closed(column, width, origin))
    counts = count_by(binned, [*by, "bin_lo"], keep_null_keys=False)
    return counts.select(
        *by, "bin_lo", (F.col("bin_lo") + width).alias("bin_hi"), COUNT
    )


def audit_ranges(df: DataFrame, bounds: Mapping[str, tuple[float, float]]) -> DataFrame:
    """Return one row with total ``observations`` and a ``<column>_out_of_range`` count per rule."""
    violations = [
        row_count(df, out_of_range(column, lo, hi)).alias(f"{column}_out_of_range")
        for column, (lo, hi) in bounds.items()
    ]
    return df.agg(row_count(df).alias(COUNT), *violations)


def distinct_values(df: DataFrame, column: str, by: Sequence[str] = ()) -> DataFrame:
    """Return the distinct non-null values of ``column`` per group, in ascending order."""
    return (
        drop_null_keys(df, [column]).select(*by, column).distinct().orderBy(*by, column)
    )
