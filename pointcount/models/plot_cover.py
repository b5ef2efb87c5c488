"""Greedy maximum coverage: select the plots that would protect the most watchlist species."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pointcount.operators import drop_null_keys, top_k
from pointcount.runtime.scratch import materialize
from pointcount.runtime.session import create_literal_df
from pointcount.schema import COMMON_NAME, PLOT, WATCHLIST


def watchlist_plot_cover(observations: DataFrame, max_plots: int = 15) -> DataFrame:
    """Greedily select up to ``max_plots`` plots, each adding the most uncovered watchlist species.

    Stops early when no plot adds a species. Each plot's species set is bounded by the watchlist
    size. Each iteration scans one row per distinct set and collects only the best row to the
    driver; ties are broken by ascending plot name.
    """
    at_risk = drop_null_keys(observations.filter(WATCHLIST), [PLOT, COMMON_NAME])
    plot_species = at_risk.groupBy(PLOT).agg(
        F.sort_array(F.collect_set(COMMON_NAME)).alias("species")
    )
    candidates = materialize(
        plot_species.groupBy("species").agg(F.min(PLOT).alias(PLOT)), "plots"
    )

    covered: list[str] = []
    steps = []
    for step in range(1, max_plots + 1):
        new_species = F.array_except("species", F.lit(covered).cast("array<string>"))
        gains = candidates.select(PLOT, new_species.alias("new"))
        best = top_k(gains, [F.size("new").desc(), PLOT], 1).first()
        if best is None or not best.new:
            break
        covered += best.new
        steps.append((step, best[PLOT], len(best.new), len(covered)))
    schema = "step int, plot_name string, new_species bigint, covered_species bigint"
    return create_literal_df(observations.sparkSession, steps, schema)
