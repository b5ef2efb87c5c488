"""Tests for the physical plan properties that determine scalability on a large cluster."""

import re

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from pointcount.catalog import all_queries
from pointcount.operators import enrich
from pointcount.plans import queries as plans
from pointcount.plans.cleaning import clean_observations, union_sources
from pointcount.plans.selections import select_observations
from pointcount.runtime.session import default_settings
from pointcount.schema import SHEET_SCHEMAS
from pointcount.sources.data_folder import DataFolder, read_archive
from pointcount.sources.tables import read_sheets, read_units, write_observations
from tests.builders import create_df, record, selection, sheet_row, write_data_folder

PLANS = [
    name for name, query in all_queries().items() if query.__module__ == plans.__name__
]


def get_executed_plan(df) -> str:
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


@pytest.fixture(autouse=True)
def unabridged_scans(spark):
    spark.conf.set("spark.sql.maxMetadataStringLength", "5000")
    yield
    spark.conf.unset("spark.sql.maxMetadataStringLength")


@pytest.mark.parametrize("name", PLANS)
def test_plan_has_no_cross_join_global_window_or_python_udf(spark, sample_data, name):
    plan = get_executed_plan(getattr(plans, name)(spark, sample_data))
    assert not re.search(
        "CartesianProduct|BroadcastNestedLoopJoin|EvalPython|InPandas", plan
    )
    assert ("MapInArrow" in plan) == ("workbook" in name)
    # Only partial global aggregates and per-unit or per-species counts may use a single partition.
    for child_node in re.findall(r"Exchange SinglePartition.*\n(.*)", plan):
        assert (
            "HashAggregate(" if name.endswith("_ranking") else "HashAggregate(keys=[]"
        ) in child_node


def test_cleaning_shuffles_once_and_broadcasts_the_small_lookup(spark, sample_data):
    data_folder = DataFolder(sample_data)
    raw_df = union_sources(read_sheets(spark, data_folder.sheets))
    plan = get_executed_plan(
        clean_observations(raw_df, read_units(spark, data_folder.units))
    )
    assert plan.count("Exchange hashpartitioning") == 1
    assert "BroadcastHashJoin" in plan


def test_large_lookup_is_not_broadcast(spark):
    lookup_df = spark.range(10**9).selectExpr("id", "id AS name")
    assert "Broadcast" not in get_executed_plan(
        enrich(spark.range(10**10), lookup_df, "id")
    )


def test_selection_filters_are_pushed_down(spark, sample_data):
    selected_df = select_observations(
        read_archive(spark, sample_data), ["Forest"], ["A", "B"], None, ["Wren"], True
    )
    pushed_filters = re.search(
        r"PushedFilters: (.*), ReadSchema", get_executed_plan(selected_df)
    )[1]
    for column in (
        "location_type",
        "admin_unit_code",
        "season",
        "common_name",
        "pif_watchlist",
    ):
        assert column in pushed_filters


def test_unused_columns_are_pruned(spark, sample_data):
    plan = get_executed_plan(plans.sex_ratio(spark, sample_data))
    assert "ReadSchema: struct<location_type:string,sex:string>" in plan


@pytest.mark.parametrize(
    "name", ["top_species_by_habitat", "selection_top_plots", "group_leaders"]
)
def test_rankings_apply_window_group_limit_before_shuffle(spark, sample_data, name):
    assert re.search(
        "WindowGroupLimit.*Partial",
        get_executed_plan(getattr(plans, name)(spark, sample_data)),
    )


@pytest.mark.parametrize(
    "name",
    [
        "selection_kpis",
        "top_units_share",
        "category_shares",
        "group_leaders",
        "species_habitat_affinity",
        "species_yearly_trends",
    ],
)
def test_multi_branch_plans_scan_the_archive_once(spark, sample_data, name):
    result_df = getattr(plans, name)(spark, sample_data)
    result_df.collect()
    assert (
        len(re.findall("FileScan.*observation_archive", get_executed_plan(result_df)))
        == 1
    )


@pytest.mark.parametrize("name", ["facet_options", "unit_ranking", "watchlist_ranking"])
def test_row_numbering_queries_are_lazy(spark, sample_data, name):
    spark.sparkContext.setJobGroup(name, "building a plan")
    getattr(plans, name)(spark, sample_data)
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert spark.sparkContext.statusTracker().getJobIdsForGroup(name) == []


def test_requested_download_filters_are_pushed_down(spark, tmp_path):
    saved_selections = [
        selection(1, units=["OAKS"], download=True),
        selection(2, species=["Wren", "Rail"], download=True),
        selection(3, units=["FENS"]),
    ]
    data_dir = write_data_folder(
        tmp_path, observation_archive=[record()], dashboard_selections=saved_selections
    )
    plan = get_executed_plan(all_queries()["export_selection"](spark, data_dir))
    pushed_filters = re.search(
        r"observation_archive.*PushedFilters: (.*), ReadSchema", plan
    )[1]
    assert (
        "OAKS" in pushed_filters
        and "Rail" in pushed_filters
        and "FENS" not in pushed_filters
    )


def test_write_clusters_files_by_unit_and_splits_skewed_unit(spark, tmp_path):
    units = [f"U{number % 40}" for number in range(2000)] + ["HUGE"] * 8000
    df = create_df(
        spark, [record(admin_unit_code=unit, visit=i) for i, unit in enumerate(units)]
    )
    with default_settings(
        spark, {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "8k"}
    ):
        stored_df = write_observations(df.repartition(8), str(tmp_path))
    unit_files_df = stored_df.select("admin_unit_code", F.input_file_name()).distinct()
    file_counts = unit_files_df.groupBy("admin_unit_code").count().collect()
    assert all((count > 1) == (unit == "HUGE") for unit, count in file_counts)


@pytest.mark.parametrize(
    "name", ["sheets_to_report", "merge_later_seasons", "consolidate_all_seasons"]
)
def test_sheet_input_split_size_is_capped_before_shuffle(
    spark, tmp_path, monkeypatch, name
):
    data_dir = write_data_folder(tmp_path)
    sheets_df = create_df(
        spark, [sheet_row(visit=visit) for visit in range(24)], SHEET_SCHEMAS["Forest"]
    )
    row_per_file_writer = sheets_df.write.mode("overwrite").option(
        "maxRecordsPerFile", 1
    )
    row_per_file_writer.parquet(DataFolder(data_dir).sheets["Forest"])
    task_counts = []
    original_parquet = DataFrameWriter.parquet

    def spy_parquet(writer, *args, **kwargs):
        plan = writer._df._jdf.queryExecution().sparkPlan()
        if re.search("(?s)rangepartitioning.*forest_sheets", plan.toString()):
            task_counts.append(
                plan.collectLeaves().head().inputRDD().getNumPartitions()
            )
        original_parquet(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", spy_parquet)
    original_split_size = spark.conf.get("spark.sql.files.maxPartitionBytes")
    all_queries()[name](spark, data_dir)
    # Spark adds a 4 MB open cost per file, so each task reads at most two files.
    assert task_counts == [12]
    assert spark.conf.get("spark.sql.files.maxPartitionBytes") == original_split_size
