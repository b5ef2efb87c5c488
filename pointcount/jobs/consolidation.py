"""Full load and redelivery audit jobs across all sources in a data folder."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pointcount.jobs.cleaning import QUARANTINE, TABLE
from pointcount.operators import union_sheets
from pointcount.plans import redeliveries
from pointcount.plans.cleaning import clean_observations, union_sources
from pointcount.plans.merging import SOURCE, consolidate_visits
from pointcount.runtime import storage
from pointcount.runtime.scratch import scratch_space
from pointcount.runtime.session import changed_settings, run_concurrently
from pointcount.schema import CLEAN_SCHEMA
from pointcount.sources.data_folder import DataFolder
from pointcount.sources.deliveries import filter_current_deliveries
from pointcount.sources.records import get_accepted_rows, quarantine_rejects
from pointcount.sources.sheet_files import parse_sheet_files, read_sheet_deliveries
from pointcount.sources.tables import (
    SORT_SCAN_SETTINGS,
    read_observations,
    read_sheets,
    read_units,
    write_observations,
    write_results,
)
from pointcount.sources.workbooks import parse_workbooks, scan_workbook_deliveries

CHANGED_RECORDS = "changed_records"
CHANGE_COUNTS = "change_counts"

Parser = Callable[[DataFrame], DataFrame]


def _load_deliveries(
    spark: SparkSession, folder: DataFolder
) -> dict[str, tuple[DataFrame, Parser]]:
    """Return each table of delivered files with its parser, from lowest to highest precedence."""
    return {
        "sheet_files": (
            read_sheet_deliveries(spark, folder.sheet_files),
            parse_sheet_files,
        ),
        "workbook_files": (
            scan_workbook_deliveries(spark, folder.workbooks),
            parse_workbooks,
        ),
        "edited_workbooks": (
            scan_workbook_deliveries(spark, folder.edited_workbooks),
            parse_workbooks,
        ),
    }


def consolidate_all_seasons(
    spark: SparkSession, data: str, output: str, date_formats: Sequence[str] = ()
) -> DataFrame:
    """Consolidate the archive, raw sheets, CSV files and workbooks into one table for all years.

    Each source is cleaned independently. If a visit appears in several sources, later ones in the
    list above take precedence, with edited workbooks highest; ``source`` records which was used.
    Unreadable input is written to ``quarantine/<source>``, alongside the table.
    """
    folder = DataFolder(data)
    units = read_units(spark, folder.units)
    deliveries = _load_deliveries(spark, folder)
    with scratch_space(spark, "consolidation") as scratch:

        def clean_and_stage(raw: DataFrame) -> DataFrame:
            clean_df = clean_observations(raw, units, date_formats, gather=True)
            return scratch.store(clean_df, "clean", CLEAN_SCHEMA)

        def load_files(source: str, files: DataFrame, parse: Parser) -> DataFrame:
            quarantine = storage.join(output, QUARANTINE, source)
            valid_df = quarantine_rejects(
                parse(filter_current_deliveries(files)), quarantine, scratch
            )
            return clean_and_stage(valid_df.drop("file_id"))

        archive = read_observations(spark, folder.archive)
        loaders = {
            "sheets": partial(
                clean_and_stage, union_sources(read_sheets(spark, folder.sheets))
            ),
            **{
                source: partial(load_files, source, *args)
                for source, args in deliveries.items()
            },
        }
        with changed_settings(spark, SORT_SCAN_SETTINGS):
            cleaned = dict(
                zip(loaders, run_concurrently(spark, loaders.values()), strict=True)
            )
        sources = {"observation_archive": archive, **cleaned}
        consolidated = consolidate_visits(sources, scratch, gathered=cleaned.keys())
        with changed_settings(spark, SORT_SCAN_SETTINGS):
            return write_observations(
                consolidated, storage.join(output, TABLE), gathered=True
            )


def save_redelivery_changes(spark: SparkSession, data: str, output: str) -> DataFrame:
    """Write the records added and removed by each redelivered file, along with their counts.

    Records are compared before any cleaning. Files whose name appears in only one delivery are
    not parsed.
    """
    with scratch_space(spark, "redeliveries") as scratch:

        def diff_files(
            source: str, files: DataFrame, parse: Parser
        ) -> dict[str, DataFrame]:
            history = scratch.store(
                redeliveries.build_delivery_history(files), "history"
            )
            records = scratch.store(
                parse(files.join(history, "file_id", "left_semi")), "records"
            )
            comparison = redeliveries.compare_versions(
                get_accepted_rows(records), history
            )
            comparison = scratch.store(comparison, "compared")
            results = {
                CHANGED_RECORDS: redeliveries.changed_records(comparison, history),
                CHANGE_COUNTS: redeliveries.change_counts(comparison, history),
            }
            source_column = F.lit(source).alias(SOURCE)
            return {name: df.select(source_column, "*") for name, df in results.items()}

        tables = _load_deliveries(spark, DataFolder(data)).items()
        diffs = run_concurrently(
            spark, [partial(diff_files, name, *args) for name, args in tables]
        )
        combined = {
            name: union_sheets(diff[name] for diff in diffs) for name in diffs[0]
        }
        return write_results(combined, output)[CHANGE_COUNTS]
