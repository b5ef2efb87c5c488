"""Incremental updates to the clean table and its yearly summary as new sheets arrive.

Both are partitioned by year, and only the years present in the incoming rows are read or written.
"""

from __future__ import annotations

import hashlib
from collections import defaultdict
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pointcount.functions.columns import any_of
from pointcount.plans.cleaning import clean_observations, union_sources
from pointcount.plans.merging import HABITAT_YEAR_KEY, merge_visits, yearly_summary
from pointcount.runtime.scratch import scratch_space
from pointcount.runtime.session import changed_settings
from pointcount.schema import CLEAN_SCHEMA, HABITAT
from pointcount.sources.partitions import PartitionedTable
from pointcount.sources.tables import (
    OBSERVATION_ORDER,
    OBSERVATION_PARTITION,
    SORT_SCAN_SETTINGS,
    rebalance_by_unit,
    read_observations,
    read_sheets,
    read_units,
    write_observations,
    write_table,
)

Years = set[int | None]


def _years_by_habitat(incoming: DataFrame) -> dict[str, Years]:
    """Collect the affected years per habitat, for use as literals in partition pruning filters."""
    affected_years = defaultdict(set)
    for habitat, year in incoming.select(*HABITAT_YEAR_KEY).distinct().collect():
        affected_years[habitat].add(year)
    return affected_years


def _in_years(*year_sets: Years) -> Column:
    years = set().union(*year_sets)
    year_column = F.col("year")
    in_years = year_column.isin(sorted(years - {None}))
    return (
        in_years | year_column.isNull()
        if None in years
        else in_years & year_column.isNotNull()
    )


def _clean_table(spark: SparkSession, path: str) -> PartitionedTable:
    return PartitionedTable(
        spark, path, CLEAN_SCHEMA, OBSERVATION_PARTITION, OBSERVATION_ORDER
    )


def _fingerprint_rows(df: DataFrame) -> str:
    """Compute an order-independent content hash of the rows, including duplicates."""
    inputs = [
        expr for name in df.columns for expr in (F.col(name).isNull(), F.col(name))
    ]
    sums = (
        F.sum(F.xxhash64(F.lit(seed), *inputs).cast("decimal(38, 0)"))
        for seed in range(2)
    )
    totals = df.agg(F.count("*"), *sums).first()
    return hashlib.sha256(" ".join(map(str, totals)).encode()).hexdigest()


def copy_table(spark: SparkSession, source: str, table: str) -> DataFrame:
    """Copy clean records into the partitioned layout required for merges.

    The source table's history of merged deliveries is copied as well.
    """
    merged_deliveries = _clean_table(spark, source).finished_rewrites()
    copied = write_observations(read_observations(spark, source), table)
    _clean_table(spark, table).mark_finished(merged_deliveries)
    return copied


def merge_seasons(
    incoming: DataFrame, table: str, summary: str | None = None, gathered: bool = False
) -> DataFrame:
    """Upsert a delivery of clean rows into a stored clean table and read the result back.

    Re-entered visits replace their existing rows. The table tracks each delivery by a fingerprint
    of its rows, so the merge is idempotent and safe to retry after a crash.
    Set ``gathered`` to skip the shuffle if the rows are already partitioned by year and unit.
    """
    spark = incoming.sparkSession
    with scratch_space(spark, "merge") as scratch:
        df = incoming.to(CLEAN_SCHEMA)
        with changed_settings(spark, SORT_SCAN_SETTINGS):
            delivery = scratch.store(
                df if gathered else rebalance_by_unit(df), "delivery"
            )
            _clean_table(spark, table).rewrite(
                _in_years(*_years_by_habitat(delivery).values()),
                lambda existing: merge_visits(existing, delivery, scratch),
                name=_fingerprint_rows(delivery),
            )
        merged = read_observations(spark, table)
        if summary:
            refresh_yearly_summary(merged, delivery, summary)
        return merged


def build_yearly_summary(observations: DataFrame, summary: str) -> DataFrame:
    """Compute and write the full habitat-by-year summary of a clean table."""
    summary_df = yearly_summary(observations).withColumn("refreshed", F.lit(False))
    return write_table(summary_df, summary, partition_by=["year"])


def refresh_yearly_summary(
    observations: DataFrame, incoming: DataFrame, summary: str
) -> DataFrame:
    """Recompute the summary groups affected by ``incoming`` and mark them ``refreshed``.

    ``observations`` is the clean table with the incoming rows merged in. Distinct counts cannot
    be updated incrementally, so each affected group is recomputed from its records.
    """
    affected = _years_by_habitat(incoming)
    filters = [
        (F.col(HABITAT) == habitat) & _in_years(years)
        for habitat, years in affected.items()
    ]
    is_stale = any_of([F.lit(False), *filters])
    updates = yearly_summary(observations.filter(is_stale)).withColumn(
        "refreshed", F.lit(True)
    )
    target = PartitionedTable(
        incoming.sparkSession, summary, updates.schema.toNullable(), "year"
    )
    target.rewrite(
        _in_years(*affected.values()),
        lambda df: df.filter(~is_stale).unionByName(updates),
    )
    return target.read()


def merge_later_seasons(
    spark: SparkSession,
    sheets: Mapping[str, str],
    table: str,
    units: str | None = None,
    summary: str | None = None,
    date_formats: Sequence[str] = (),
) -> DataFrame:
    """Clean raw sheets, upsert them into a table and optionally refresh its yearly summary."""
    raw = union_sources(read_sheets(spark, sheets))
    incoming = clean_observations(
        raw, read_units(spark, units), date_formats, gather=True
    )
    return merge_seasons(incoming, table, summary, gathered=True)
