"""Data quality reports on the data that cleaning drops, sets to null or retains, and its source.

``raw`` is the output of :func:`pointcount.plans.cleaning.union_sources`.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pointcount.functions import minute_of_day, out_of_range, parse_date, parse_time
from pointcount.functions.columns import any_of, quoted
from pointcount.operators import (
    align_categories,
    count_by,
    count_duplicates,
    drop_exact_duplicates,
    enrich,
    row_count,
    select_from_distinct,
    tally,
)
from pointcount.operators.aggregates import COUNT
from pointcount.schema import (
    COMMON_NAME,
    HABITAT,
    DATETIME_COLUMNS,
    PLOT,
    SCIENTIFIC_NAME,
    SHEET,
    UNIT,
)
from pointcount.vocabulary import HABITATS, PLAUSIBLE_RANGES


def duplicates_by_source(
    raw: DataFrame, habitats: Sequence[str] = HABITATS
) -> DataFrame:
    """Count raw, duplicate and final rows per habitat, with zeros for habitats without data."""
    counts = count_duplicates(raw, by=[HABITAT])
    return (
        align_categories(counts, HABITAT, habitats, keep_absent=True)
        .drop("position")
        .fillna(0)
    )


def lookalike_rows(observations: DataFrame) -> DataFrame:
    """Count cleaned rows that are duplicates apart from their source sheet, per habitat and unit.

    Cleaning keeps rows that differed only in whitespace, date format or sheet, since they may be
    separate birds. ``lookalike_rows`` is the overcount if they are true duplicates.
    """
    counts = count_duplicates(observations.drop(SHEET), by=[HABITAT, UNIT])
    return counts.selectExpr(
        HABITAT, UNIT, f"raw_rows AS {COUNT}", "duplicates_removed AS lookalike_rows"
    )


def missing_profile(raw: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Count nulls per column after deduplication and before missing values are filled."""
    names = list(columns or raw.columns)
    # Shuffle a null mask instead of the column values: one character per column, 1 if null.
    null_flags_sql = ", ".join(
        f"if({quoted(name)} IS NULL, '1', '0')" for name in names
    )
    null_masks = select_from_distinct(
        raw, [F.expr(f"concat({null_flags_sql})").alias("nulls")]
    )
    mask_counts = tally(null_masks, ["nulls"])
    null_counts = [
        row_count(mask_counts, F.expr(f"substring(nulls, {position}, 1) = '1'"))
        for position in range(1, len(names) + 1)
    ]
    totals = mask_counts.agg(
        F.map_from_arrays(F.lit(names), F.array(*null_counts)).alias("missing"),
        row_count(mask_counts).alias("total_rows"),
    )
    return totals.select(
        F.explode("missing").alias("column_name", "missing_rows"), "total_rows"
    )


def out_of_range_readings(
    raw: DataFrame, bounds: Mapping[str, tuple[float, float]] = PLAUSIBLE_RANGES
) -> DataFrame:
    """List out-of-range readings with the sheet, plot and date needed to correct them."""
    range_checks = {
        measure: out_of_range(measure, *limits) for measure, limits in bounds.items()
    }
    violations = [
        F.when(
            is_invalid,
            F.struct(F.lit(measure).alias("measure"), F.col(measure).alias("value")),
        )
        for measure, is_invalid in range_checks.items()
    ]
    keys = [HABITAT, SHEET, PLOT, "date"]
    # Duplicates have identical readings, so filter first and deduplicate only the few invalid rows.
    invalid_rows = drop_exact_duplicates(raw.filter(any_of(range_checks.values())))
    readings = invalid_rows.select(*keys, F.inline(F.array(*violations)))
    return count_by(
        readings.filter(F.col("measure").isNotNull()), [*keys, "measure", "value"]
    )


def unit_code_audit(raw: DataFrame, units: DataFrame) -> DataFrame:
    """Count rows with an invalid unit code.

    ``problem`` is ``missing`` (null), ``unlisted`` (not in the lookup table) or ``other_sheet``
    (does not match the sheet name).
    """
    problem = (
        F.when(F.col(UNIT).isNull(), "missing")
        .when(F.col("admin_unit_name").isNull(), "unlisted")
        .when(F.col(UNIT) != F.col(SHEET), "other_sheet")
    )
    return (
        enrich(count_by(raw, [HABITAT, SHEET, UNIT]), units, UNIT)
        .select(
            HABITAT,
            SHEET,
            UNIT,
            problem.alias("problem"),
            F.col(COUNT).alias("raw_rows"),
        )
        .filter(F.col("problem").isNotNull())
    )


def date_time_audit(raw: DataFrame) -> DataFrame:
    """Count unparseable dates and times, negative durations and year mismatches per sheet.

    Cleaning sets the unparseable values and negative durations to null.
    """
    # All rows of a visit share a date and times, so pre-aggregate to parse each combination once.
    visits = tally(raw, [HABITAT, SHEET, "year", *DATETIME_COLUMNS]).withColumns(
        {
            "day": parse_date("date"),
            "start": parse_time("start_time"),
            "end": parse_time("end_time"),
        }
    )

    def count_parse_failures(raw_column: str, parsed_column: str) -> Column:
        return row_count(
            visits, F.col(raw_column).isNotNull() & F.col(parsed_column).isNull()
        )

    ends_before_start = minute_of_day("end") < minute_of_day("start")
    return visits.groupBy(HABITAT, SHEET).agg(
        row_count(visits).alias("raw_rows"),
        count_parse_failures("date", "day").alias("bad_dates"),
        count_parse_failures("start_time", "start").alias("bad_start_times"),
        count_parse_failures("end_time", "end").alias("bad_end_times"),
        row_count(visits, F.year("day") != F.col("year")).alias("year_mismatches"),
        row_count(visits, ends_before_start).alias("negative_durations"),
    )


def species_name_conflicts(observations: DataFrame) -> DataFrame:
    """Find pairs of common and scientific names that do not map one-to-one.

    Rankings use common names and richness uses scientific names, so these pairs make them disagree.
    """
    pairs = count_by(observations, [COMMON_NAME, SCIENTIFIC_NAME], keep_null_keys=False)
    return pairs.withColumns(
        {
            "scientific_names": F.count("*").over(Window.partitionBy(COMMON_NAME)),
            "common_names": F.count("*").over(Window.partitionBy(SCIENTIFIC_NAME)),
        }
    ).filter((F.col("scientific_names") > 1) | (F.col("common_names") > 1))
