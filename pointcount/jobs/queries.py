"""Entry points that run each batch job on a data folder and write to a new scratch directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pointcount.jobs import (
    cleaning,
    consolidation,
    dashboard,
    exports,
    merging,
    report,
    results,
)
from pointcount.plans.cleaning import clean_columns, union_sources
from pointcount.plans.merging import SUMMARY_INPUT_COLUMNS, merge_visits
from pointcount.runtime.scratch import create_scratch_dir
from pointcount.sources import sheet_files, workbooks
from pointcount.sources.data_folder import DataFolder, read_archive
from pointcount.sources.records import get_rejected_records
from pointcount.sources.tables import read_sheets, read_units, write_table


def build_clean_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the raw sheets and return the stored table."""
    data = DataFolder(data_dir)
    output = create_scratch_dir(spark, "clean")
    return cleaning.build_clean_table(spark, data.sheets, output, data.units)


def workbooks_to_clean_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the delivered workbooks and return the stored table."""
    data = DataFolder(data_dir)
    output = create_scratch_dir(spark, "clean")
    return cleaning.workbooks_to_clean_table(spark, data.workbooks, output, data.units)


def sheet_files_to_clean_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the delivered CSV sheets and return the stored table."""
    data = DataFolder(data_dir)
    output = create_scratch_dir(spark, "clean")
    return cleaning.sheet_files_to_clean_table(
        spark, data.sheet_files, output, data.units
    )


def cleaning_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save and return the cleaning summary for the raw sheets."""
    data = DataFolder(data_dir)
    output = create_scratch_dir(spark, "summary")
    return cleaning.save_cleaning_summary(spark, data.sheets, output)


def read_workbooks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all delivered workbooks as typed rows, quarantining invalid records."""
    data = DataFolder(data_dir)
    quarantine_dir = create_scratch_dir(spark, "quarantine")
    return workbooks.read_workbooks(spark, data.workbooks, quarantine_dir)


def read_sheet_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all delivered CSV sheets as typed rows, quarantining invalid records."""
    data = DataFolder(data_dir)
    quarantine_dir = create_scratch_dir(spark, "quarantine")
    return sheet_files.read_sheet_files(spark, data.sheet_files, quarantine_dir)


def rejected_sheet_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine malformed CSV records in full and return their rejection reasons."""
    files_df = sheet_files.read_sheet_deliveries(
        spark, DataFolder(data_dir).sheet_files
    )
    rejected_df = get_rejected_records(sheet_files.parse_sheet_files(files_df))
    quarantined_df = write_table(rejected_df, create_scratch_dir(spark, "quarantine"))
    return quarantined_df.select(
        "file_id", "record_number", "reason", "column_name", "value"
    )


def rejected_workbook_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine corrupt workbooks and malformed rows, and return where and why each failed."""
    files_df = workbooks.scan_workbook_deliveries(spark, DataFolder(data_dir).workbooks)
    rejected_df = get_rejected_records(workbooks.parse_workbooks(files_df))
    return write_table(rejected_df, create_scratch_dir(spark, "quarantine")).drop(
        "header", "fields"
    )


def run_analyses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the sixteen analyses of the archive and return their manifest."""
    return results.run_analyses(
        spark, DataFolder(data_dir).archive, create_scratch_dir(spark, "analyses")
    )


def build_chart_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the ten chart tables for the archive and return their manifest."""
    data = DataFolder(data_dir)
    output = create_scratch_dir(spark, "charts")
    return results.build_chart_tables(spark, data.archive, output)


def approx_diversity_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save diversity sketches of the archive and return estimates for every rollup level."""
    data = DataFolder(data_dir)
    output = create_scratch_dir(spark, "sketches")
    return results.build_diversity_rollup(spark, data.archive, output)


def refresh_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save all panels for every saved selection and return their manifest."""
    data = DataFolder(data_dir)
    output = create_scratch_dir(spark, "dashboard")
    return dashboard.refresh_dashboard(spark, data.archive, data.selections, output)


def explore_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save and return the breeding season panels, with narrower weather bins than the default."""
    table = DataFolder(data_dir).archive
    output = create_scratch_dir(spark, "panels")
    return dashboard.explore_selection(
        spark,
        table,
        output,
        temperature_width=0.5,
        humidity_width=2,
        seasons=["Spring", "Summer"],
    )


def species_checklist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save and return the current names, codes and status of the archive's species."""
    data = DataFolder(data_dir)
    output = create_scratch_dir(spark, "checklist")
    return results.build_species_checklist(spark, data.archive, output)


def export_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the selections marked for download as CSV and return their rows."""
    data = DataFolder(data_dir)
    output = create_scratch_dir(spark, "downloads")
    return exports.export_saved_selections(spark, data.archive, data.selections, output)


def csv_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the archive as CSV and read the exported files back."""
    return exports.export_table(
        spark, DataFolder(data_dir).archive, create_scratch_dir(spark, "export")
    )


def sheets_to_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the cleaning, analysis and chart stages, and return the habitat comparison."""
    data = DataFolder(data_dir)
    output = create_scratch_dir(spark, "report")
    return report.sheets_to_report(spark, data.sheets, output, data.units)


def merge_later_seasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the cleaned sheets into a stored copy of the archive and return that table."""
    data = DataFolder(data_dir)
    table = create_scratch_dir(spark, "archive")
    merging.copy_table(spark, data.archive, table)
    return merging.merge_later_seasons(spark, data.sheets, table, data.units)


def refresh_yearly_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the archive's yearly summary, then recompute the groups affected by the sheets."""
    data = DataFolder(data_dir)
    summary_dir = create_scratch_dir(spark, "summary")
    archive_df = read_archive(spark, data_dir)
    raw_df = union_sources(read_sheets(spark, data.sheets))
    merging.build_yearly_summary(archive_df, summary_dir)
    incoming_df = clean_columns(
        raw_df, read_units(spark, data.units), SUMMARY_INPUT_COLUMNS
    )
    merged_df = merge_visits(archive_df.select(*SUMMARY_INPUT_COLUMNS), incoming_df)
    return merging.refresh_yearly_summary(merged_df, raw_df, summary_dir)


def consolidate_all_seasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all sources into one table, accepting the date formats used in edited workbooks."""
    formats = ("dd-MMM-yyyy", "dd.MM.yyyy", "yyyy/MM/dd")
    return consolidation.consolidate_all_seasons(
        spark, data_dir, create_scratch_dir(spark, "all"), formats
    )


def redelivery_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the records that redeliveries add and remove, and count them per delivery."""
    return consolidation.save_redelivery_changes(
        spark, data_dir, create_scratch_dir(spark, "changes")
    )
