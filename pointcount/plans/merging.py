"""Upsert new survey seasons into an existing observations table."""

from __future__ import annotations

from collections.abc import Collection, Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pointcount.functions.columns import quoted
from pointcount.operators import (
    count_by,
    distinct_by,
    drop_null_keys,
    tag_source,
    union_sheets,
)
from pointcount.operators.aggregates import COUNT
from pointcount.runtime.scratch import Workspace
from pointcount.runtime.sizing import broadcast_if_small, fits_broadcast
from pointcount.schema import HABITAT, PLOT, SCIENTIFIC_NAME, UNIT
from pointcount.sources.tables import rebalance_by_unit

VISIT_KEY = (HABITAT, PLOT, "year", "visit")
HABITAT_YEAR_KEY = (HABITAT, "year")

# The only columns needed to merge and then summarize records.
SUMMARY_INPUT_COLUMNS = (*VISIT_KEY, UNIT, SCIENTIFIC_NAME)

SOURCE = "source"


def _exclude_visits_and_repartition(
    df: DataFrame, visits: DataFrame, gathered: bool = True
) -> DataFrame:
    """Anti-join ``df`` with the materialized ``visits`` and partition the result by year and unit.

    Skips repartitioning if ``df`` is already partitioned this way (``gathered``) and ``visits`` is
    small enough to broadcast.
    """
    retained = df.join(broadcast_if_small(visits), list(VISIT_KEY), "left_anti")
    retained = retained.selectExpr(*map(quoted, df.columns))
    return (
        retained if gathered and fits_broadcast(visits) else rebalance_by_unit(retained)
    )


def merge_visits(
    stored: DataFrame, incoming: DataFrame, workspace: Workspace | None = None
) -> DataFrame:
    """Upsert ``incoming`` into ``stored``; a re-entered visit replaces all of its stored rows.

    Rows with a null in the visit key never replace other rows and are never replaced.

    Pass a ``workspace`` when merging full-width records. Overlapping visits are then computed from
    the keys alone and materialized there, and any partitioning by year and unit is preserved.
    """
    incoming_visits = incoming.select(*VISIT_KEY).distinct()
    if workspace is None:
        retained = stored.join(incoming_visits, list(VISIT_KEY), "left_anti")
    else:
        matched_visits = (
            stored.select(*VISIT_KEY)
            .distinct()
            .join(incoming_visits.hint("merge"), list(VISIT_KEY))
        )
        retained = _exclude_visits_and_repartition(
            stored, workspace.store(matched_visits, "reentered")
        )
    return union_sheets([incoming, retained])


def consolidate_visits(
    sources: Mapping[str, DataFrame],
    workspace: Workspace,
    gathered: Collection[str] = (),
) -> DataFrame:
    """Union the sources with a ``source`` tag, taking each visit from the last source that has it.

    Superseded visits are computed from the keys alone and materialized in ``workspace``. The output
    is partitioned by year and unit; ``gathered`` names the sources already partitioned this way.
    """
    tagged = {name: tag_source(df, SOURCE, name) for name, df in sources.items()}
    sources_by_priority = F.array_intersect(
        F.lit(list(sources)[::-1]), F.collect_set(SOURCE)
    )
    superseded = (
        drop_null_keys(union_sheets(tagged.values()), VISIT_KEY)
        .groupBy(*VISIT_KEY)
        .agg(F.slice(sources_by_priority, 2, len(sources)).alias(SOURCE))
        .withColumn(SOURCE, F.explode(SOURCE))
    )
    superseded = workspace.store(superseded, "outranked")

    def drop_superseded_visits(name: str) -> DataFrame:
        visits_to_drop = (
            superseded.filter(F.col(SOURCE) == name)
            .select(*VISIT_KEY)
            .sortWithinPartitions(*VISIT_KEY)
        )
        return _exclude_visits_and_repartition(
            tagged[name], workspace.store(visits_to_drop, "lost"), name in gathered
        )

    return union_sheets(map(drop_superseded_visits, sources))


def reentered_visits(stored: DataFrame, incoming: DataFrame) -> DataFrame:
    """Return the visits that a merge would replace, with their stored and incoming row counts."""

    def count_rows_per_visit(df: DataFrame, count_name: str) -> DataFrame:
        return count_by(df, VISIT_KEY, keep_null_keys=False).withColumnRenamed(
            COUNT, count_name
        )

    stored_counts = count_rows_per_visit(stored, "stored_rows")
    incoming_counts = count_rows_per_visit(incoming, "incoming_rows")
    return stored_counts.join(incoming_counts, list(VISIT_KEY))


def yearly_summary(observations: DataFrame) -> DataFrame:
    """Count records and distinct species, units and plots by habitat and the ``year`` column."""
    distinct_columns = {
        "unique_species": SCIENTIFIC_NAME,
        "admin_units": UNIT,
        "plots": PLOT,
    }
    return distinct_by(observations, HABITAT_YEAR_KEY, distinct_columns)
