"""Approximate distinct counts and quantiles using bounded-size sketches."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pointcount.functions import nan_to_null
from pointcount.operators.aggregates import COUNT
from pointcount.schema import HABITAT, PLOT, SCIENTIFIC_NAME, UNIT

# 2^14 HyperLogLog registers: at most 16 KB per sketch and a standard error of 0.8%.
SKETCH_PRECISION = 14

# Approximate percentiles have a relative rank error of at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1000

_ROLLUP_LEVELS = {
    "unit_year": [HABITAT, UNIT, "year"],
    "unit": [HABITAT, UNIT],
    "habitat": [HABITAT],
}


def diversity_sketches(
    observations: DataFrame, precision: int = SKETCH_PRECISION
) -> DataFrame:
    """Compute row counts and mergeable species and plot HLL sketches per habitat, unit and year."""

    def build_sketch(column: str) -> Column:
        # Hash values first: HLL sketches ignore empty strings, which are valid names here.
        return F.hll_sketch_agg(
            F.when(F.col(column).isNotNull(), F.xxhash64(column)), precision
        )

    return observations.groupBy(*_ROLLUP_LEVELS["unit_year"]).agg(
        F.count("*").alias(COUNT),
        build_sketch(SCIENTIFIC_NAME).alias("species_sketch"),
        build_sketch(PLOT).alias("plots_sketch"),
    )


def diversity_rollup(sketches: DataFrame) -> DataFrame:
    """Estimate distinct species and plot counts at the unit-year, unit and habitat levels."""
    level = (
        F.when(F.grouping(UNIT) == 1, "habitat")
        .when(F.grouping("year") == 1, "unit")
        .otherwise("unit_year")
    )
    estimates = {
        f"{name}_estimate": F.hll_sketch_estimate(F.hll_union_agg(f"{name}_sketch"))
        for name in ("species", "plots")
    }
    keys = _ROLLUP_LEVELS["unit_year"]
    return (
        sketches.groupingSets(list(_ROLLUP_LEVELS.values()), *keys)
        .agg(
            level.alias("level"),
            F.sum(COUNT).alias(COUNT),
            *(estimate.alias(name) for name, estimate in estimates.items()),
        )
        .select("level", *keys, COUNT, *estimates)
    )


def weather_quantiles(
    observations: DataFrame,
    percentiles: Sequence[int] = (5, 25, 50, 75, 95),
    accuracy: int = QUANTILE_ACCURACY,
) -> DataFrame:
    """Estimate temperature and humidity percentiles (``p05`` etc.) per habitat and unit."""
    fractions = [percentile / 100 for percentile in percentiles]
    measures = [
        F.struct(
            F.lit(measure).alias("measure"),
            F.count(nan_to_null(measure)).alias("readings"),
            F.percentile_approx(nan_to_null(measure), fractions, accuracy).alias(
                "found"
            ),
        )
        for measure in ("temperature", "humidity")
    ]
    quantiles = [
        F.col("found")[i].alias(f"p{percentile:02d}")
        for i, percentile in enumerate(percentiles)
    ]
    return (
        observations.groupBy(HABITAT, UNIT)
        .agg(F.array(*measures).alias("measures"))
        .select(HABITAT, UNIT, F.inline("measures"))
        .filter(F.col("readings") > 0)
        .select(HABITAT, UNIT, "measure", "readings", *quantiles)
    )
