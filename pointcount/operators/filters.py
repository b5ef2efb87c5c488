"""Row filters that support predicate pushdown."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pointcount.functions.columns import quoted


def drop_null_keys(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Drop rows with a null in any of ``columns``.

    Unlike ``dropna``, this is pushed down to Parquet.
    """
    if not columns:
        return df
    return df.filter(" AND ".join(f"{quoted(name)} IS NOT NULL" for name in columns))


def is_in_allowed_values(column: str, values: Iterable | None) -> Column:
    """Check whether ``column`` is in ``values``. ``None`` allows any value; nulls never match."""
    if isinstance(values, str):
        raise TypeError(f"Expected a list of {column} values, got the text {values!r}")
    return (
        F.col(column).isNotNull()
        if values is None
        else F.col(column).isin(list(values))
    )


def filter_in(df: DataFrame, column: str, values: Iterable | None) -> DataFrame:
    """Keep rows where ``column`` is in ``values``; see :func:`is_in_allowed_values`."""
    return df.filter(is_in_allowed_values(column, values))
