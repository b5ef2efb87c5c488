"""Tests comparing rarefaction to exact fractions and bootstrap intervals to a NumPy reference."""

import math
from fractions import Fraction

import numpy as np
import pytest
from pyspark.sql import functions as F

from pointcount.catalog import expected_sql
from pointcount.plans.intervals import habitat_difference_intervals
from pointcount.plans.species import inclusion_probability
from pointcount.runtime.session import create_literal_df
from pointcount.sources.data_folder import read_archive
from tests.builders import create_df, record
from tests.comparing import assert_rows, collect_rows, run_sql


def test_inclusion_probability_is_numerically_stable(spark):
    cases = [
        (abundance, sample_size, total_records)
        for total_records in (1, 60, 150, 5000, 10**13)
        for abundance in (1, 7, 50, 400)
        for sample_size in (1, 100, total_records // 2 + 1, total_records)
        if max(abundance, sample_size) <= total_records
    ]
    cases_df = create_literal_df(spark, cases, "own long, drawn long, records long")
    expected = [
        (m, k, n, float(1 - Fraction(math.comb(n - k, m), math.comb(n, m))))
        for m, k, n in cases
    ]
    actual_df = cases_df.select(
        "*", inclusion_probability(*map(F.col, cases_df.columns))
    )
    assert_rows(actual_df, expected, tolerance=1e-12)


def test_intervals_match_plot_level_bootstrap_and_are_deterministic(spark, sample_data):
    records = read_archive(spark, sample_data)
    rng = np.random.default_rng(0)
    actual = collect_rows(habitat_difference_intervals(records))
    repartitioned = collect_rows(habitat_difference_intervals(records.repartition(5)))
    assert len(actual) == 5 and [row[-2:] for row in actual] == [
        row[-2:] for row in repartitioned
    ]

    surveys = run_sql(sample_data, expected_sql("survey_table")).to_pandas()
    for measure, num_plots, forest_mean, grassland_mean, *bounds in actual:
        grouped = surveys.dropna(subset=measure).groupby(
            ["plot_name", "location_type"]
        )[measure]
        totals = (grouped.sum(), grouped.count())
        sums, counts = (total.unstack(fill_value=0).to_numpy(float) for total in totals)
        assert num_plots == len(sums)
        assert [forest_mean, grassland_mean] == pytest.approx(
            sums.sum(0) / counts.sum(0)
        )
        weights = rng.multinomial(num_plots, [1 / num_plots] * num_plots, 20_000)
        expected = np.percentile(
            np.diff(weights @ sums / (weights @ counts)), [2.5, 97.5]
        )
        assert bounds == pytest.approx(expected, abs=0.1 * (expected[1] - expected[0]))


def test_single_habitat_has_mean_but_no_interval(spark):
    actual_df = habitat_difference_intervals(
        create_df(spark, [record(), record(location_type="Marsh")])
    )
    assert collect_rows(actual_df)[0] == ("observations", 1, 1.0, None, None, None)
