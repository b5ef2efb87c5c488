"""Tests for behavior the SQL comparisons miss: row order, saved datasets and single selections."""

import pytest

from pointcount.catalog import expected_sql
from pointcount.jobs import build_chart_tables, refresh_dashboard, run_analyses
from pointcount.plans import analyses, dashboard
from pointcount.plans import queries as plans
from pointcount.plans.selections import match_selections, select_observations
from pointcount.runtime import sizing
from pointcount.runtime.session import default_settings
from pointcount.sources.data_folder import DataFolder, read_archive
from pointcount.sources.tables import read_selections
from tests.builders import create_df, read_rows, record
from tests.comparing import assert_matches_sql, assert_rows, collect_rows, run_sql

ORDERS = {
    "top_species_by_habitat": "location_type -observations",
    "admin_unit_hotspots": "-observations",
    "seasonal_trends": "year season",
    "monthly_trends": "month",
    "id_method_patterns": "location_type -observations",
    "sex_ratio": "location_type -observations",
    "disturbance_effect": "location_type -observations",
    "distance_distribution": "location_type -observations",
    "observer_activity": "-observations observer",
    "watchlist_species": "-observations",
    "visit_patterns": "location_type visit",
    "plot_level_diversity": "-unique_species plot_name",
    "habitat_overview": "location_type",
    "season_crosstab": "position",
    "id_method_crosstab": "id_method",
    "temperature_crosstab": "bin_lo",
    "disturbance_crosstab": "position",
    "distance_crosstab": "position",
    "observer_crosstab": "observer",
}

PANELS = [
    name.removeprefix("selection_")
    for name in vars(plans)
    if name.startswith("selection_")
]


@pytest.mark.parametrize("name", ORDERS)
def test_row_order(spark, awkward_data, name):
    def sort_key(row):
        values = [-row[c[1:]] if c[0] == "-" else row[c] for c in ORDERS[name].split()]
        return [(value is not None, value) for value in values]

    keys = [
        sort_key(row) for row in getattr(plans, name)(spark, awkward_data).collect()
    ]
    assert keys == sorted(keys)


def test_refresh_dashboard_writes_all_panels_and_facet_options(
    spark, awkward_data, tmp_path
):
    data = DataFolder(awkward_data)
    refresh_dashboard(spark, data.archive, data.selections, str(tmp_path))
    names = {path.name for path in tmp_path.iterdir()}
    assert names == {"facet_options", *(f"selection_{panel}" for panel in PANELS)}
    for name in names:
        saved_df = spark.read.parquet(str(tmp_path / name))
        assert_matches_sql(saved_df, awkward_data, expected_sql(name))


def test_single_selection_matches_same_records_as_saved_selection(spark, awkward_data):
    archive_df = read_archive(spark, awkward_data)
    selections_df = read_selections(spark, DataFolder(awkward_data).selections)
    matches = collect_rows(match_selections(archive_df, selections_df))
    for filters in read_rows(awkward_data, "dashboard_selections"):
        selection_id, _ = filters.pop("selection_id"), filters.pop("download")
        expected = [row[1:] for row in matches if row[0] == selection_id]
        assert_rows(select_observations(archive_df, **filters), expected)


def test_selections_match_sql_without_broadcast_join(spark, awkward_data, monkeypatch):
    monkeypatch.setattr(sizing, "BROADCAST_LIMIT_BYTES", 0)
    with default_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        counts_df = plans.selection_unit_counts(spark, awkward_data)
        assert (
            "Broadcast" not in counts_df._jdf.queryExecution().executedPlan().toString()
        )
        assert_matches_sql(
            counts_df, awkward_data, expected_sql("selection_unit_counts")
        )


@pytest.mark.parametrize("panel", PANELS)
def test_panels_support_single_selection(spark, awkward_data, panel):
    all_rows = collect_rows(run_sql(awkward_data, expected_sql(f"selection_{panel}")))
    default_df = select_observations(read_archive(spark, awkward_data))
    assert_rows(
        getattr(dashboard, panel)(default_df),
        [row[1:] for row in all_rows if row[0] == 1],
    )


def test_empty_selection_returns_zero_kpis(spark):
    empty_df = select_observations(create_df(spark, [record()]), habitats=[])
    assert collect_rows(dashboard.kpis(empty_df)) == [(0, 0, 0, 0)]


def test_sql_queries_bind_parameters_and_isolate_inputs(spark):
    statement = "SELECT count(*) FROM birds WHERE observer = :who"
    first_df, second_df = (
        analyses.query(
            create_df(spark, [record()] * n), statement, "birds", {"who": "Ada"}
        )
        for n in (1, 2)
    )
    assert (collect_rows(first_df), collect_rows(second_df)) == ([(1,)], [(2,)])


@pytest.mark.parametrize("width", [0.5, 0.1, 7])
def test_preaggregated_histogram_matches_raw_and_rejects_other_widths(
    spark, sample_data, width
):
    records = read_archive(spark, sample_data)
    selections = read_selections(spark, DataFolder(sample_data).selections)
    agg_df = dashboard.preaggregate_for_panels(
        records, selections, ["temperature"], temperature_width=width
    )
    expected = dashboard.temperature_histogram(
        match_selections(records, selections), width
    )
    assert_rows(dashboard.temperature_histogram(agg_df, width), collect_rows(expected))
    with pytest.raises(ValueError, match="tallied in bins"):
        dashboard.temperature_histogram(agg_df, width / 2)
