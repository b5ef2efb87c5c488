"""Schemas and column names for every table that the library reads or writes."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from pointcount.vocabulary import FOREST, GRASSLAND

_STRING = StringType()
_INT = IntegerType()
_LONG = LongType()
_DOUBLE = DoubleType()
_BOOLEAN = BooleanType()
_TIMESTAMP_NTZ = TimestampNTZType()


def build_schema(**columns: DataType) -> StructType:
    """Build a schema of nullable columns in the given order."""
    return StructType([StructField(name, dtype) for name, dtype in columns.items()])


def select_fields(schema: StructType, names: Iterable[str]) -> StructType:
    """Return a schema containing only the named fields."""
    return StructType([schema[name] for name in names])


def _drop_fields(columns: dict[str, DataType], *names: str) -> dict[str, DataType]:
    return {name: dtype for name, dtype in columns.items() if name not in names}


_RAW_FIELDS = {
    "admin_unit_code": _STRING,
    "sub_unit_code": _STRING,
    "site_name": _STRING,
    "plot_name": _STRING,
    "location_type": _STRING,
    "year": _INT,
    "date": _STRING,
    "start_time": _STRING,
    "end_time": _STRING,
    "observer": _STRING,
    "visit": _INT,
    "interval_length": _STRING,
    "id_method": _STRING,
    "distance": _STRING,
    "flyover_observed": _BOOLEAN,
    "sex": _STRING,
    "common_name": _STRING,
    "scientific_name": _STRING,
    "acceptedtsn": _LONG,
    "taxon_code": _LONG,
    "aou_code": _STRING,
    "pif_watchlist_status": _BOOLEAN,
    "regional_stewardship_status": _BOOLEAN,
    "temperature": _DOUBLE,
    "humidity": _DOUBLE,
    "sky": _STRING,
    "wind": _STRING,
    "disturbance": _STRING,
    "previously_obs": _BOOLEAN,
    "initial_three_min_cnt": _BOOLEAN,
    "admin_unit_sheet": _STRING,
}

_DERIVED_FIELDS = {
    "date": _TIMESTAMP_NTZ,
    "admin_unit_name": _STRING,
    "month": _INT,
    "month_name": _STRING,
    "season": _STRING,
    "observation_duration_min": _INT,
}

_DELIVERY_FIELDS = {
    "file_id": _LONG,
    "file_name": _STRING,
    "location_type": _STRING,
    "received_at": _TIMESTAMP_NTZ,
}

# Core columns used by nearly every result.
HABITAT = "location_type"
UNIT = "admin_unit_code"
SHEET = "admin_unit_sheet"
PLOT = "plot_name"
COMMON_NAME = "common_name"
SCIENTIFIC_NAME = "scientific_name"
WATCHLIST = "pif_watchlist_status"
STEWARDSHIP = "regional_stewardship_status"

# Source column aliases for the taxon code, in order of precedence.
TAXON_ALIASES = ("npstaxoncode", "taxoncode")

# Date and time columns, which sheets store as strings or serial numbers.
DATETIME_COLUMNS = ("date", "start_time", "end_time")

# Bird-level columns. All other columns are repeated across the records of a visit.
BIRD_COLUMNS = (
    COMMON_NAME,
    SCIENTIFIC_NAME,
    "aou_code",
    "acceptedtsn",
    "taxon_code",
    WATCHLIST,
    STEWARDSHIP,
    "previously_obs",
    "flyover_observed",
    "initial_three_min_cnt",
    "interval_length",
    "id_method",
    "distance",
    "sex",
)

# Columns required by the cleaning step.
REQUIRED_COLUMNS = (
    "admin_unit_code",
    "date",
    "start_time",
    "end_time",
    "sex",
    "distance",
    "temperature",
    "humidity",
)

# The unified schema for raw sheet rows from all habitats, and the schema after cleaning.
RAW_SCHEMA = build_schema(**_RAW_FIELDS)
CLEAN_SCHEMA = build_schema(**(_RAW_FIELDS | _DERIVED_FIELDS))

# Source sheet schemas used by each habitat's field teams.
SHEET_SCHEMAS = {
    FOREST: build_schema(
        **_drop_fields(_RAW_FIELDS, "taxon_code", "previously_obs"), npstaxoncode=_LONG
    ),
    GRASSLAND: build_schema(
        **_drop_fields(_RAW_FIELDS, "taxon_code", "site_name"), taxoncode=_LONG
    ),
}

# Columns parsed from a delivered file's cells. Habitat and sheet come from delivery metadata.
CELL_SCHEMA = build_schema(
    **_drop_fields(_RAW_FIELDS, "taxon_code", HABITAT, SHEET),
    **dict.fromkeys(TAXON_ALIASES, _LONG),
)

WORKBOOK_DELIVERY_SCHEMA = build_schema(**_DELIVERY_FIELDS, content=BinaryType())
SHEET_DELIVERY_SCHEMA = build_schema(**_DELIVERY_FIELDS, content=_STRING)

# Records that failed to parse: source metadata, rejection reason and raw fields.
QUARANTINE_SCHEMA = build_schema(
    file_id=_LONG,
    file_name=_STRING,
    location_type=_STRING,
    admin_unit_sheet=_STRING,
    record_number=_LONG,
    reason=_STRING,
    column_name=_STRING,
    value=_STRING,
    header=ArrayType(_STRING),
    fields=ArrayType(_STRING),
)

UNIT_SCHEMA = build_schema(admin_unit_code=_STRING, admin_unit_name=_STRING)

SELECTION_SCHEMA = build_schema(
    selection_id=_LONG,
    habitats=ArrayType(_STRING),
    units=ArrayType(_STRING),
    seasons=ArrayType(_STRING),
    species=ArrayType(_STRING),
    watchlist_only=_BOOLEAN,
    download=_BOOLEAN,
)
