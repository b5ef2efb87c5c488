"""Tests for merging later seasons: idempotency, crash recovery and unaffected partitions."""

import pytest

from pointcount.jobs import (
    build_yearly_summary,
    copy_table,
    merge_later_seasons,
    merge_seasons,
    refresh_yearly_summary,
)
from pointcount.runtime import sizing, storage
from pointcount.schema import CLEAN_SCHEMA
from pointcount.sources.data_folder import DataFolder
from pointcount.sources.tables import read_observations, write_observations, write_table
from tests.builders import create_df, record, sheet_row, write_data_folder
from tests.comparing import assert_rows, collect_rows

NULL_KEY_RECORD = record(plot_name=None)
RETAINED_RECORDS = [
    record(year=2019),
    record(visit=2),
    record(plot_name="OAKS-1 "),
    record(year=None),
    NULL_KEY_RECORD,
]
REPLACED_RECORDS = [record(observer="old"), record(observer="old")]
INCOMING_RECORDS = [
    *[record(observer="new")] * 2,
    NULL_KEY_RECORD,
    NULL_KEY_RECORD,
    record(year=None),
    record(year=2022),
]


@pytest.fixture
def table(spark, tmp_path):
    write_observations(
        create_df(spark, RETAINED_RECORDS + REPLACED_RECORDS), str(tmp_path / "table")
    )
    return tmp_path / "table"


def get_parquet_mtimes(directory):
    return {path: path.stat().st_mtime_ns for path in directory.rglob("*.parquet")}


def test_merge_is_idempotent_and_skips_unaffected_partitions(spark, table):
    original_mtimes = get_parquet_mtimes(table / "year=2019")
    for _ in range(2):
        merged_df = merge_seasons(create_df(spark, INCOMING_RECORDS), str(table))
        assert_rows(
            merged_df,
            collect_rows(create_df(spark, RETAINED_RECORDS + INCOMING_RECORDS)),
        )
    assert (
        original_mtimes and get_parquet_mtimes(table / "year=2019") == original_mtimes
    )
    stored_df = spark.read.option("mergeSchema", True).parquet(str(table))
    assert sorted(stored_df.columns) == sorted(CLEAN_SCHEMA.names)


def test_new_batch_appends_null_key_rows_even_if_already_present(spark, table):
    next_batch = [record(plot_name=None, observer="later"), NULL_KEY_RECORD]
    merge_seasons(create_df(spark, INCOMING_RECORDS), str(table))
    merged_df = merge_seasons(create_df(spark, next_batch), str(table))
    assert_rows(
        merged_df,
        collect_rows(
            create_df(spark, RETAINED_RECORDS + INCOMING_RECORDS + next_batch)
        ),
    )


def test_copy_table_preserves_merge_history(spark, table, tmp_path):
    merge_seasons(create_df(spark, INCOMING_RECORDS), str(table))
    copy_table(spark, str(table), str(tmp_path / "copy"))
    merged_df = merge_seasons(
        create_df(spark, INCOMING_RECORDS[::-1]), str(tmp_path / "copy")
    )
    assert_rows(
        merged_df, collect_rows(create_df(spark, RETAINED_RECORDS + INCOMING_RECORDS))
    )


def test_copy_table_rejects_same_source_and_target(spark, table):
    with pytest.raises(ValueError, match="read from there"):
        copy_table(spark, str(table), str(table))
    assert read_observations(spark, str(table)).count() == len(
        RETAINED_RECORDS + REPLACED_RECORDS
    )


@pytest.mark.parametrize("moves", [0, 1, 2, 4])
def test_merge_recovers_from_crash_during_partition_swap(
    spark, table, monkeypatch, moves
):
    original_move = storage.move
    remaining_moves = [True] * moves

    def move_or_fail(*args):
        if not remaining_moves:
            raise ConnectionError("lost in the middle of the commit")
        remaining_moves.pop()
        original_move(*args)

    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(storage, "move", move_or_fail)
        merge_seasons(create_df(spark, INCOMING_RECORDS), str(table))
    with pytest.raises(RuntimeError, match="interrupted"):
        copy_table(spark, str(table), f"{table}-copy")
    merged_df = merge_seasons(create_df(spark, INCOMING_RECORDS), str(table))
    assert_rows(
        merged_df, collect_rows(create_df(spark, RETAINED_RECORDS + INCOMING_RECORDS))
    )


def test_summary_refresh_recomputes_only_affected_groups(spark, tmp_path):
    archive = [
        record(year=2019),
        record(),
        record(location_type="Grassland"),
        record(year=None),
    ]
    incoming = [record(plot_name="OAKS-2"), record(year=2022)]
    build_yearly_summary(create_df(spark, archive), str(tmp_path))
    original_mtimes = get_parquet_mtimes(tmp_path / "year=2019")
    # The extra Grassland record is not in the incoming batch, so its group must not be recomputed.
    observations_df = create_df(
        spark, [*archive, *incoming, record(location_type="Grassland")]
    )
    for _ in range(2):
        assert_rows(
            refresh_yearly_summary(
                observations_df, create_df(spark, incoming), str(tmp_path)
            ),
            [
                ("Forest", None, 1, 1, 1, 1, False),
                ("Forest", 2019, 1, 1, 1, 1, False),
                ("Grassland", 2020, 1, 1, 1, 1, False),
                ("Forest", 2020, 2, 1, 1, 2, True),
                ("Forest", 2022, 1, 1, 1, 1, True),
            ],
        )
    assert (
        original_mtimes
        and get_parquet_mtimes(tmp_path / "year=2019") == original_mtimes
    )


def test_merge_later_seasons_merges_sheets_and_refreshes_summary(
    spark, table, tmp_path
):
    summary_path = str(tmp_path / "summary")
    build_yearly_summary(read_observations(spark, str(table)), summary_path)
    data_folder = DataFolder(
        write_data_folder(tmp_path / "data", forest_sheets=[sheet_row()] * 2)
    )
    merged_df = merge_later_seasons(
        spark, data_folder.sheets, str(table), data_folder.units, summary_path
    )
    assert merged_df.count() == len(RETAINED_RECORDS) + 1
    refreshed_df = (
        spark.read.parquet(summary_path)
        .filter("refreshed")
        .select("year", "observations")
    )
    assert collect_rows(refreshed_df) == [(2020, 4)]


def test_merge_shuffles_sheets_once_without_shuffling_existing_rows(
    spark, table, tmp_path, record_shuffles
):
    data_folder = DataFolder(
        write_data_folder(tmp_path / "data", forest_sheets=[sheet_row()] * 2)
    )
    assert (
        merge_later_seasons(
            spark, data_folder.sheets, str(table), data_folder.units
        ).count()
        == len(RETAINED_RECORDS) + 1
    )
    assert len(record_shuffles) == 1


def test_merge_result_is_unchanged_when_keys_exceed_broadcast_limit(
    spark, table, monkeypatch
):
    monkeypatch.setattr(sizing, "BROADCAST_LIMIT_BYTES", 0)
    merged_df = merge_seasons(create_df(spark, INCOMING_RECORDS), str(table))
    assert_rows(
        merged_df, collect_rows(create_df(spark, RETAINED_RECORDS + INCOMING_RECORDS))
    )
