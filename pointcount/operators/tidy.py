"""Operators that clean values in existing columns. Columns missing from the input are skipped."""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pointcount.functions import parse_flag, strip


def _transform_columns(
    df: DataFrame, columns: Iterable[str], func: Callable[[str], Column]
) -> DataFrame:
    existing_columns = set(df.columns)
    transformed = {name: func(name) for name in columns if name in existing_columns}
    return df.withColumns(transformed) if transformed else df


def strip_text(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Trim surrounding whitespace, preserving case. Blank strings become empty, not null."""
    return _transform_columns(df, columns, strip)


def fill_category(df: DataFrame, columns: Iterable[str], label: str) -> DataFrame:
    """Fill nulls with ``label`` so that grouped results include those rows."""
    return _transform_columns(df, columns, lambda name: F.coalesce(name, F.lit(label)))


def cast_flags(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Cast true/false or 1/0 columns to boolean; any other non-null value fails the job."""
    return _transform_columns(df, columns, parse_flag)
