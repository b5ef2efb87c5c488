"""Full and filtered CSV exports of the clean table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pointcount.plans.selections import (
    SELECTION,
    match_selections,
    push_down_selection_filters,
    select_observations,
)
from pointcount.sources.csv_files import (
    WHOLE_TABLE_COMPRESSION,
    add_empty_partitions,
    read_csv,
    write_csv,
)
from pointcount.sources.tables import read_observations, read_selections


def export_table(
    spark: SparkSession,
    table: str,
    output: str,
    compression: str = WHOLE_TABLE_COMPRESSION,
) -> DataFrame:
    """Export an entire clean table as CSV and read the exported files back.

    Files are gzipped by default; set ``compression`` to ``none`` to write plain text.
    """
    observations = read_observations(spark, table)
    write_csv(observations, output, compression=compression)
    return read_csv(spark, output, observations.schema)


def export_selection(observations: DataFrame, output: str, **selection) -> None:
    """Write one selection as CSV. Keyword arguments are passed to ``select_observations``."""
    write_csv(select_observations(observations, **selection), output)


def export_saved_selections(
    spark: SparkSession, table: str, selections: str, output: str
) -> DataFrame:
    """Write ``output/selection_id=<id>`` for each selection marked for download, in one pass.

    A selection with no matching records gets a header-only file. Returns the exported rows with
    their stored values, which, unlike the CSV, distinguish empty strings from nulls.
    """
    observations = read_observations(spark, table)
    requested = read_selections(spark, selections).filter("download")
    matched = match_selections(
        push_down_selection_filters(observations, requested), requested
    )
    write_csv(matched, output, partition_by=[SELECTION])
    add_empty_partitions(requested, SELECTION, output, header=observations.columns)
    return matched
