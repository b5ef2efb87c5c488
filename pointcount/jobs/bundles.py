"""Write bundles of small result tables derived from the same records, and build their manifests."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pointcount.operators import tally, union_sheets
from pointcount.operators.aggregates import COUNT
from pointcount.runtime.scratch import scratch_space
from pointcount.runtime.session import run_concurrently
from pointcount.sources.tables import write_results


@dataclass(frozen=True)
class Result:
    """Specification of one result table in a bundle.

    ``plan`` computes the table from the records or, if ``tally_by`` is set, from their counts
    grouped by those columns; results with the same grouping columns share one scan. ``total`` is
    a SQL expression for the number of records each result row represents, or None if the result
    does not count records.
    """

    plan: Callable[[DataFrame], DataFrame]
    tally_by: tuple[str, ...] = ()
    total: str | None = COUNT


def save_bundle(
    records: DataFrame,
    bundle: Mapping[str, Result],
    output: str,
    file_format: str = "parquet",
    sort_by: Sequence[str] = (),
    make_tally: Callable[[Sequence[str]], DataFrame] | None = None,
) -> dict[str, DataFrame]:
    """Write each result to ``output/<name>`` and read it back. All scans run concurrently.

    Pass ``make_tally`` to supply a cheaper pre-aggregation than grouping ``records`` directly.
    """
    make_tally = make_tally or partial(tally, records)

    def save_group(columns: tuple[str, ...]) -> dict[str, DataFrame]:
        source = scratch.store(make_tally(columns), "tally") if columns else records
        results = {
            name: r.plan(source) for name, r in bundle.items() if r.tally_by == columns
        }
        if sort_by:
            results = {
                name: df.sortWithinPartitions(*sort_by) for name, df in results.items()
            }
        return write_results(results, output, file_format)

    groupings = dict.fromkeys(result.tally_by for result in bundle.values())
    with scratch_space(records.sparkSession, "tallies") as scratch:
        saved = run_concurrently(
            scratch.spark, [partial(save_group, keys) for keys in groupings]
        )
    return {name: df for group in saved for name, df in group.items()}


def build_manifest(
    saved: Mapping[str, DataFrame],
    bundle: Mapping[str, Result],
    groups: DataFrame | None = None,
) -> DataFrame:
    """Return ``name``, ``row_count`` and ``observations`` for each saved result, even if empty.

    If ``groups`` is given, return one row per combination of result and ``groups`` row.
    """
    if groups is None:
        groups = (
            next(iter(saved.values())).sparkSession.range(1, numPartitions=1).drop("id")
        )
    keys = groups.columns
    zeros_sql = ", ".join(
        f"('{name}', 0L, {'0L' if result.total else 'bigint(NULL)'})"
        for name, result in bundle.items()
    )
    defaults = groups.selectExpr(
        *keys, f"inline(array({zeros_sql})) AS (name, row_count, {COUNT})"
    )
    count_dfs = [
        saved[name].selectExpr(
            *keys,
            f"'{name}' AS name",
            "1L AS row_count",
            f"{result.total or 'NULL'} AS {COUNT}",
        )
        for name, result in bundle.items()
    ]
    return (
        union_sheets([defaults, *count_dfs])
        .groupBy(*keys, "name")
        .agg(F.sum("row_count").alias("row_count"), F.sum(COUNT).alias(COUNT))
    )
