"""Cleaning jobs for raw sheet rows, workbooks and CSV sheets.

A run overwrites the clean table, its gzipped CSV export, the cleaning summary and, for delivered
files, the quarantine of unreadable input, all under the output folder. ``date_formats`` are extra
Spark datetime patterns, such as ``dd-MMM-yyyy``, for dates that match none of the default formats.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from pointcount.plans.cleaning import (
    clean_observations,
    cleaning_summary,
    union_sources,
)
from pointcount.runtime import storage
from pointcount.runtime.scratch import scratch_space
from pointcount.runtime.session import changed_settings, run_concurrently
from pointcount.sources.csv_files import WHOLE_TABLE_COMPRESSION, write_csv
from pointcount.sources.deliveries import filter_current_deliveries
from pointcount.sources.records import quarantine_rejects
from pointcount.sources.sheet_files import parse_sheet_files, read_sheet_deliveries
from pointcount.sources.tables import (
    SORT_SCAN_SETTINGS,
    read_sheets,
    read_units,
    write_observations,
    write_table,
)
from pointcount.sources.workbooks import parse_workbooks, scan_workbook_deliveries

TABLE = "observations"
CSV = "observations_csv"
SUMMARY = "cleaning_summary"
QUARANTINE = "quarantine"


def publish_clean_table(
    raw: DataFrame, units: DataFrame, output: str, date_formats: Sequence[str] = ()
) -> DataFrame:
    """Clean schema-aligned raw rows, write the clean table and read it back.

    The CSV and summary are derived from the stored table, so rows are deduplicated only once.
    """
    cleaned = clean_observations(raw, units, date_formats, gather=True)
    with changed_settings(raw.sparkSession, SORT_SCAN_SETTINGS):
        stored = write_observations(cleaned, storage.join(output, TABLE), gathered=True)
    csv_path = storage.join(output, CSV)
    run_concurrently(
        raw.sparkSession,
        [
            partial(write_csv, stored, csv_path, compression=WHOLE_TABLE_COMPRESSION),
            lambda: write_table(
                cleaning_summary(raw, stored), storage.join(output, SUMMARY)
            ),
        ],
    )
    return stored


def build_clean_table(
    spark: SparkSession,
    sheets: Mapping[str, str],
    output: str,
    units: str | None = None,
    date_formats: Sequence[str] = (),
) -> DataFrame:
    """Build the clean table from ``sheets``, a mapping of habitat to raw Parquet table path."""
    raw = union_sources(read_sheets(spark, sheets))
    return publish_clean_table(raw, read_units(spark, units), output, date_formats)


def _clean_records(
    records: DataFrame, output: str, units: str | None, date_formats: Sequence[str]
) -> DataFrame:
    spark = records.sparkSession
    with scratch_space(spark, "cleaning") as scratch:
        # Drop file_id so that identical rows from different files are deduplicated.
        raw = quarantine_rejects(
            records, storage.join(output, QUARANTINE), scratch
        ).drop("file_id")
        return publish_clean_table(raw, read_units(spark, units), output, date_formats)


def workbooks_to_clean_table(
    spark: SparkSession,
    source: str,
    output: str,
    units: str | None = None,
    habitat: str | None = None,
    date_formats: Sequence[str] = (),
) -> DataFrame:
    """Clean a table or folder of XLSX workbooks, using the latest delivery per file name."""
    files = filter_current_deliveries(scan_workbook_deliveries(spark, source, habitat))
    return _clean_records(parse_workbooks(files), output, units, date_formats)


def sheet_files_to_clean_table(
    spark: SparkSession,
    source: str,
    output: str,
    units: str | None = None,
    habitat: str | None = None,
    date_formats: Sequence[str] = (),
) -> DataFrame:
    """Clean a table or folder of CSV sheets, using the latest delivery per file name."""
    files = filter_current_deliveries(read_sheet_deliveries(spark, source, habitat))
    return _clean_records(parse_sheet_files(files), output, units, date_formats)


def save_cleaning_summary(
    spark: SparkSession, sheets: Mapping[str, str], output: str
) -> DataFrame:
    """Perform a dry run that writes only the cleaning summary for the given sheets."""
    summary = cleaning_summary(union_sources(read_sheets(spark, sheets)))
    return write_table(summary, storage.join(output, SUMMARY))
