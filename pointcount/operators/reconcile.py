"""Operators for aligning and unioning DataFrames with different schemas."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, StructType

from pointcount.functions import nan_to_null
from pointcount.functions.columns import quoted
from pointcount.operators.tidy import cast_flags


def tag_source(df: DataFrame, column: str, value: str) -> DataFrame:
    """Set ``column`` to a constant source label, overwriting any existing values."""
    return df.withColumn(column, F.lit(value))


def merge_aliases(df: DataFrame, target: str, aliases: Sequence[str]) -> DataFrame:
    """Replace the ``aliases`` present in ``df`` with one ``target`` column, coalesced in order."""
    present = [name for name in aliases if name in df.columns]
    if not present:
        return df
    merged = df.withColumn(target, F.coalesce(*present))
    return merged.drop(*(name for name in present if name != target))


def add_missing_columns(df: DataFrame, schema: StructType) -> DataFrame:
    """Add any ``schema`` columns missing from ``df`` as typed nulls."""
    existing_columns = set(df.columns)
    missing = [field for field in schema if field.name not in existing_columns]
    if not missing:
        return df
    return df.withColumns(
        {field.name: F.lit(None).cast(field.dataType) for field in missing}
    )


def nans_to_nulls(df: DataFrame) -> DataFrame:
    """Replace NaN with null in float and double columns, so missing values are always null."""
    float_cols = [name for name, dtype in df.dtypes if dtype in ("float", "double")]
    return (
        df.withColumns({name: nan_to_null(quoted(name)) for name in float_cols})
        if float_cols
        else df
    )


def conform(df: DataFrame, schema: StructType) -> DataFrame:
    """Conform ``df`` to the columns, types and order of ``schema``, keeping extra columns last."""
    actual_types = {field.name: field.dataType for field in df.schema}
    mismatched_fields = [
        f for f in schema if actual_types.get(f.name, f.dataType) != f.dataType
    ]
    if mismatched_fields:
        df = cast_flags(
            df, [f.name for f in mismatched_fields if f.dataType == BooleanType()]
        )
        df = df.withColumns(
            {f.name: F.col(f.name).cast(f.dataType) for f in mismatched_fields}
        )
    extra_columns = [name for name in actual_types if name not in schema.names]
    return add_missing_columns(df, schema).selectExpr(
        *map(quoted, [*schema.names, *extra_columns])
    )


def union_sheets(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates and filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)
