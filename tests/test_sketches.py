"""Tests comparing approximate aggregates to exact results."""

import math
from bisect import bisect_left, bisect_right
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from pointcount.jobs.queries import approx_diversity_rollup
from pointcount.plans.queries import approx_weather_quantiles
from pointcount.plans.sketches import diversity_rollup, diversity_sketches
from tests.builders import read_rows
from tests.comparing import collect_rows


@pytest.fixture(params=["sample_data", "awkward_data"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_approx_distinct_counts_at_every_rollup_level(spark, data_dir):
    groups = defaultdict(list)
    for row in read_rows(data_dir, "observation_archive"):
        habitat = row["location_type"]
        unit = row["admin_unit_code"]
        groups["unit_year", habitat, unit, row["year"]].append(row)
        groups["unit", habitat, unit, None].append(row)
        groups["habitat", habitat, None, None].append(row)
    actual = collect_rows(approx_diversity_rollup(spark, data_dir))
    assert len(actual) == len(groups)
    for *key, observations, species, plots in actual:
        rows = groups[tuple(key)]
        assert observations == len(rows)
        for estimate, column in ((species, "scientific_name"), (plots, "plot_name")):
            exact = len({row[column] for row in rows} - {None})
            assert abs(estimate - exact) <= 0.05 * exact


def test_sketches_have_bounded_size_and_merge_without_double_counting(spark):
    records = spark.range(400_000).select(
        F.lit("Forest").alias("location_type"),
        F.lit("OAKS").alias("admin_unit_code"),
        (F.col("id") % 2).cast("int").alias("year"),
        F.expr("string(id DIV 2)").alias("plot_name"),
        F.lit(None).cast("string").alias("scientific_name"),
    )
    sketches = diversity_sketches(records)
    assert sketches.agg(F.max(F.length("plots_sketch"))).first()[0] < 17_000
    habitat_row = diversity_rollup(sketches).filter("level = 'habitat'").first()
    assert habitat_row.species_estimate == 0
    assert habitat_row.plots_estimate == pytest.approx(200_000, rel=0.03)


def test_approx_quantiles_are_observed_values_within_rank_tolerance(spark, data_dir):
    groups = defaultdict(list)
    for row in read_rows(data_dir, "observation_archive"):
        for measure in ("temperature", "humidity"):
            if row[measure] is not None and not math.isnan(row[measure]):
                groups[row["location_type"], row["admin_unit_code"], measure].append(
                    row[measure]
                )
    actual = collect_rows(approx_weather_quantiles(spark, data_dir))
    assert len(actual) == len(groups)
    for habitat, unit, measure, n, *quantiles in actual:
        readings = sorted(groups[habitat, unit, measure])
        assert n == len(readings) and quantiles == sorted(quantiles)
        for q, value in zip((0.05, 0.25, 0.5, 0.75, 0.95), quantiles, strict=True):
            min_rank = bisect_left(readings, value) + 1
            max_rank = bisect_right(readings, value)
            tolerance = 0.01 * n + 1
            assert (
                min_rank <= max_rank
                and min_rank - tolerance <= q * n <= max_rank + tolerance
            )
