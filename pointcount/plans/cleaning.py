"""Combine, deduplicate and normalize each habitat's raw sheet rows into one clean table."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pointcount.functions import (
    duration_minutes,
    month_name,
    parse_date,
    parse_time,
    season,
)
from pointcount.operators import (
    audit_ranges,
    conform,
    drop_exact_duplicates,
    enrich,
    fill_category,
    merge_aliases,
    select_from_distinct,
    strip_text,
    tag_source,
    union_sheets,
)
from pointcount.operators.aggregates import COUNT
from pointcount.operators.reconcile import nans_to_nulls
from pointcount.schema import (
    CLEAN_SCHEMA,
    HABITAT,
    DATETIME_COLUMNS,
    PLOT,
    RAW_SCHEMA,
    REQUIRED_COLUMNS,
    SHEET,
    TAXON_ALIASES,
    UNIT,
)
from pointcount.sources.tables import OBSERVATION_PARTITION, move_visit_columns_first
from pointcount.vocabulary import HABITATS, NOT_RECORDED, PLAUSIBLE_RANGES

# Identifiers are not trimmed so that audits can report their whitespace; dates and times are parsed.
_NON_DESCRIPTIVE_COLUMNS = (UNIT, SHEET, PLOT, HABITAT, *DATETIME_COLUMNS)
DESCRIPTIVE_COLUMNS = tuple(
    field.name
    for field in RAW_SCHEMA
    if field.dataType.typeName() == "string"
    and field.name not in _NON_DESCRIPTIVE_COLUMNS
)


def _conform_to_raw_schema(sheets: DataFrame, habitat: str) -> DataFrame:
    lowercased = sheets.toDF(*(name.lower() for name in sheets.columns))
    merged = merge_aliases(lowercased, "taxon_code", TAXON_ALIASES)
    return conform(tag_source(merged, HABITAT, habitat), RAW_SCHEMA)


def union_sources(sheets_by_habitat: Mapping[str, DataFrame]) -> DataFrame:
    """Union the habitats' sheet rows under a common schema, tagging each row with its habitat.

    Column names are case-insensitive, and unknown columns are preserved. Raises ``ValueError``
    if a required column is missing from every source.
    """
    present = {
        name.lower() for sheets in sheets_by_habitat.values() for name in sheets.columns
    }
    missing = [name for name in REQUIRED_COLUMNS if name not in present]
    if missing:
        raise ValueError(f"No source has the required columns: {', '.join(missing)}")
    conformed = (
        _conform_to_raw_schema(sheets, habitat)
        for habitat, sheets in sheets_by_habitat.items()
    )
    return nans_to_nulls(union_sheets(conformed))


def normalize_observations(
    raw: DataFrame, units: DataFrame, date_formats: Sequence[str] = ()
) -> DataFrame:
    """Apply row-level cleaning: look up unit names, parse dates and times, and normalize text.

    No rows are dropped. Unparseable values become null; out-of-range weather readings are kept.
    """
    parsed = enrich(raw, units, UNIT).withColumns(
        {
            "date": parse_date("date", date_formats),
            "start_time": parse_time("start_time"),
            "end_time": parse_time("end_time"),
        }
    )
    month = F.month("date")
    derived = parsed.withColumns(
        {
            "month": month,
            "month_name": month_name("date"),
            "season": season(month),
            "observation_duration_min": duration_minutes("start_time", "end_time"),
        }
    )
    stripped = strip_text(derived, DESCRIPTIVE_COLUMNS)
    return conform(
        fill_category(stripped, ("sex", "distance"), NOT_RECORDED), CLEAN_SCHEMA
    )


def clean_observations(
    raw: DataFrame,
    units: DataFrame,
    date_formats: Sequence[str] = (),
    gather: bool = False,
) -> DataFrame:
    """Drop exact duplicates from the conformed rows, then normalize them, using a single shuffle.

    Deduplication compares raw values. Rows that differ only in whitespace were entered separately,
    so both are kept even though they end up identical. With ``gather``, the same shuffle also
    co-locates records by year and unit to match the stored table's layout.
    """
    partition_keys = (OBSERVATION_PARTITION, HABITAT, UNIT, PLOT) if gather else ()
    deduplicated = drop_exact_duplicates(move_visit_columns_first(raw), partition_keys)
    return normalize_observations(deduplicated, units, date_formats)


def clean_columns(
    raw: DataFrame, units: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Clean the raw ``columns`` as :func:`clean_observations` does, without shuffling the rest."""
    projected = conform(select_from_distinct(raw, columns), RAW_SCHEMA)
    return normalize_observations(projected, units).select(*columns)


def cleaning_summary(
    raw: DataFrame, deduplicated: DataFrame | None = None
) -> DataFrame:
    """Count raw rows per habitat, duplicates, final rows and out-of-range readings in one row.

    Pass the stored clean table as ``deduplicated`` to avoid a second deduplication.
    """
    raw_counts = {
        f"{h.lower()}_raw_rows": F.count_if(F.col(HABITAT) == h) for h in HABITATS
    }
    raw_counts["combined_raw_rows"] = F.count("*")
    raw_stats = raw.agg(*(count.alias(name) for name, count in raw_counts.items()))
    if deduplicated is None:
        deduplicated = select_from_distinct(raw, list(PLAUSIBLE_RANGES))
    clean_stats = audit_ranges(deduplicated, PLAUSIBLE_RANGES)
    return union_sheets([raw_stats, clean_stats]).agg(
        *(F.max(name).alias(name) for name in raw_counts),
        (F.max("combined_raw_rows") - F.max(COUNT)).alias("duplicates_removed"),
        F.max(COUNT).alias("final_rows"),
        F.max("temperature_out_of_range").alias("temp_out_of_range"),
        F.max("humidity_out_of_range").alias("humidity_out_of_range"),
    )
