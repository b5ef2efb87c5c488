"""Format-independent parsing of sheet cells into typed rows.

Each format's reader splits its files into *blocks*: consecutive records from a sheet, plus the
sheet's header. This module maps the header to the known columns once per block, then either casts
each record to the schema or assigns it a rejection reason.

Cells of the same type are cast together as an array. With one expression per column, the
generated code would be too large for the JVM to compile.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pointcount.operators import merge_aliases
from pointcount.runtime.scratch import Workspace, materialize
from pointcount.schema import (
    CELL_SCHEMA,
    HABITAT,
    DATETIME_COLUMNS,
    QUARANTINE_SCHEMA,
    RAW_SCHEMA,
    SHEET,
    TAXON_ALIASES,
)
from pointcount.sources.tables import write_table

RECORDS_PER_BLOCK = 500

# SQL expression for the current cell's text; ``place`` is its index in ``record.fields``.
CELL_SQL = "record.fields[place]"

_IS_NON_EMPTY_SQL = "get(record.fields, place) != ''"
_TYPES_BY_REJECT_REASON = {"flag": ["boolean"], "number": ["int", "bigint", "double"]}


def _group_columns_by_type() -> dict[str, list[str]]:
    columns_by_type = defaultdict(list)
    for field in CELL_SCHEMA:
        dtype = (
            "moment"
            if field.name in DATETIME_COLUMNS
            else field.dataType.simpleString()
        )
        columns_by_type[dtype].append(field.name)
    return columns_by_type


def _places(names: list[str]) -> str:
    """Build SQL for each column's first index in the header, or -1 if it is missing."""
    name_literals = ", ".join(f"'{name}'" for name in names)
    return f"transform(array({name_literals}), name -> int(array_position(names, name) - 1))"


def _first_invalid_cell_sql(dtypes: list[str]) -> str:
    """Build SQL for the index of the first non-empty cell of these types that failed to cast."""
    check_sql = (
        f"(place, value) -> if(value IS NULL AND {_IS_NON_EMPTY_SQL}, place, NULL)"
    )
    index_exprs = (
        f"zip_with({dtype}_places, {dtype}_values, {check_sql})" for dtype in dtypes
    )
    return f"array_min(concat({', '.join(index_exprs)}))"


def parse_records(blocks_df: DataFrame, cast_exprs: Mapping[str, str]) -> DataFrame:
    """Return one row per record, with source metadata, typed columns and any rejection reason.

    ``blocks_df`` has ``file_id, file_name, location_type, admin_unit_sheet, header`` and
    ``records``. Each record is a struct of ``number``, ``fields`` and ``fault`` (a record-level
    error, if any).

    ``cast_exprs`` maps a column type (its SQL type, or ``moment`` for dates and times) to a SQL
    expression that casts a non-empty :data:`CELL_SQL`, returning null for invalid values.
    Types without a cast expression remain strings.
    """
    columns_by_type = _group_columns_by_type()
    index_exprs = [
        f"{_places(names)} AS {dtype}_places"
        for dtype, names in columns_by_type.items()
    ]
    value_exprs = [
        f"transform({dtype}_places, place -> if({_IS_NON_EMPTY_SQL}, {cast_exprs.get(dtype, CELL_SQL)}, NULL))"
        f" AS {dtype}_values"
        for dtype in columns_by_type
    ]
    error_exprs = [
        f"{_first_invalid_cell_sql(dtypes)} AS bad_{reason}"
        for reason, dtypes in _TYPES_BY_REJECT_REASON.items()
    ]
    column_exprs = [
        f"{dtype}_values[{i}] AS {name}"
        for dtype in columns_by_type
        for i, name in enumerate(columns_by_type[dtype])
    ]
    reason = """CASE WHEN record.fault IS NOT NULL THEN record.fault
                     WHEN bad_flag IS NOT NULL THEN 'flag'
                     WHEN bad_number IS NOT NULL THEN 'number' END"""
    invalid_index = "if(record.fault IS NULL, coalesce(bad_flag, bad_number), NULL)"
    typed_df = (
        blocks_df.selectExpr("*", "transform(header, name -> lower(name)) AS names")
        .selectExpr("*", *index_exprs)
        .selectExpr("*", "posexplode_outer(records) AS (record_index, record)")
        .filter("record_index IS NOT NULL")
        .selectExpr("*", *value_exprs)
        .selectExpr("*", *error_exprs)
        .selectExpr(
            *("file_id", "file_name", HABITAT, SHEET),
            "record.number AS record_number",
            *column_exprs,
            f"{reason} AS reason",
            f"get(names, {invalid_index}) AS column_name",
            f"get(record.fields, {invalid_index}) AS value",
            f"if({reason} IS NULL, NULL, header) AS header",
            f"if({reason} IS NULL, NULL, record.fields) AS fields",
        )
    )
    return merge_aliases(typed_df, "taxon_code", TAXON_ALIASES)


def get_accepted_rows(records_df: DataFrame) -> DataFrame:
    """Return ``file_id`` and the raw columns for successfully parsed records."""
    return records_df.filter(F.col("reason").isNull()).selectExpr(
        "file_id", *RAW_SCHEMA.names
    )


def get_rejected_records(records_df: DataFrame) -> DataFrame:
    """Return rejected records with their source metadata, rejection reason and raw fields."""
    return records_df.filter(F.col("reason").isNotNull()).selectExpr(
        *QUARANTINE_SCHEMA.names
    )


def quarantine_rejects(
    records_df: DataFrame, quarantine_path: str, workspace: Workspace | None = None
) -> DataFrame:
    """Overwrite ``quarantine_path`` with the rejected records and return the accepted rows.

    Parsing is expensive, so the records are materialized once for both outputs. The intermediate
    table is stored in ``workspace`` if given, and otherwise kept until the application exits.
    """
    parsed_df = (workspace.store if workspace else materialize)(records_df, "records")
    write_table(get_rejected_records(parsed_df), quarantine_path)
    return get_accepted_rows(parsed_df)
