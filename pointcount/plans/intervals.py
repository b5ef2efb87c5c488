"""Compute bootstrap confidence intervals for differences between the habitats.

Surveys of the same plot are correlated, so the bootstrap resamples whole plots. In each resample,
a plot gets a Poisson weight derived from a hash of its name and the resample ID. Tasks need no
information about other plots, and the bounds are deterministic across runs.
"""

from __future__ import annotations

import math
from itertools import accumulate, product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pointcount.operators.aggregates import COUNT
from pointcount.plans.effort import survey_table
from pointcount.schema import HABITAT, PLOT
from pointcount.vocabulary import FOREST, GRASSLAND, HABITATS

MEASURES = (COUNT, "unique_species", "watchlist_obs", "avg_temp", "avg_humidity")
RESAMPLES = 1000

# Summation order is nondeterministic, so round the bounds to remove floating-point noise.
_DECIMALS = 9
_POISSON_CDF = list(accumulate(1 / math.e / math.factorial(k) for k in range(12)))


def _bootstrap_weight(resample_id: Column) -> Column:
    """Return a plot's Poisson weight in a resample. Resample 0 is the original data."""
    uniform = F.xxhash64(PLOT, resample_id) / 2.0**64 + 0.5
    poisson = sum((uniform > threshold).cast("int") for threshold in _POISSON_CDF)
    return F.when(resample_id == 0, 1).otherwise(poisson)


def _aggregate_by_plot(surveys: DataFrame) -> DataFrame:
    """Aggregate each measure per plot: a has-data flag, and a sum and survey count per habitat."""
    agg_exprs = [
        (F.count(name) > 0).cast("bigint").alias(f"{name}_plots") for name in MEASURES
    ]
    for name, habitat in product(MEASURES, HABITATS):
        value = F.when(F.col(HABITAT) == habitat, F.col(name))
        agg_exprs.append(F.sum(value).alias(f"{name}_{habitat}"))
        agg_exprs.append(F.count(value).alias(f"{name}_{habitat}_n"))
    return surveys.groupBy(PLOT).agg(*agg_exprs)


def _summarize_measure(name: str, confidence_level: float) -> Column:
    """Return an aggregate over the resamples that builds one measure's result row as a struct."""

    def get_observed(value: Column) -> Column:
        return F.max(F.when(F.col("resample") == 0, value))

    forest_mean, grassland_mean = (
        F.try_divide(f"{name}_{habitat}", f"{name}_{habitat}_n")
        for habitat in (FOREST, GRASSLAND)
    )
    difference = F.when(F.col("resample") > 0, grassland_mean - forest_mean)
    bounds = F.percentile(
        difference, [(1 - confidence_level) / 2, (1 + confidence_level) / 2]
    )
    return F.struct(
        F.lit(name).alias("measure"),
        F.coalesce(get_observed(F.col(f"{name}_plots")), F.lit(0)).alias("plots"),
        get_observed(forest_mean).alias("forest_mean"),
        get_observed(grassland_mean).alias("grassland_mean"),
        F.round(bounds[0], _DECIMALS).alias("ci_low"),
        F.round(bounds[1], _DECIMALS).alias("ci_high"),
    )


def habitat_difference_intervals(
    observations: DataFrame,
    confidence_level: float = 0.95,
    num_resamples: int = RESAMPLES,
) -> DataFrame:
    """Compute each measure's habitat means and a confidence interval for grassland minus forest.

    Resamples missing either habitat are ignored. If no valid resample remains, the bounds are null.
    """
    plot_totals = _aggregate_by_plot(
        survey_table(observations.filter(F.col(HABITAT).isin(list(HABITATS))))
    )
    resample_totals = (
        plot_totals.withColumn(
            "resample", F.explode(F.sequence(F.lit(0), F.lit(num_resamples)))
        )
        .withColumn("draws", _bootstrap_weight(F.col("resample")))
        .groupBy("resample")
        .agg(
            *(
                F.sum(F.col("draws") * F.col(name)).alias(name)
                for name in plot_totals.columns[1:]
            )
        )
    )
    summaries = F.array(
        *(_summarize_measure(name, confidence_level) for name in MEASURES)
    )
    return resample_totals.agg(summaries.alias("rows")).select(F.inline("rows"))
