"""Tests that streaming matches batch results regardless of batching, order, restarts or replays."""

import os
import random
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.types import StructType

from pointcount.catalog import expected_sql
from pointcount.schema import CLEAN_SCHEMA, SHEET_DELIVERY_SCHEMA
from pointcount.streaming import figures, queries, runner
from pointcount.streaming.deliveries import SheetStore
from pointcount.streaming.follow import follow_folder
from tests.builders import (
    TABLE_SCHEMAS,
    delivery,
    create_df,
    read_rows,
    record,
    write_rows,
)
from tests.comparing import assert_matches_sql, assert_rows, collect_rows

ARCHIVE = {"": "observation_archive"}
SHEETS = {"forest": "forest_sheets", "grassland": "grassland_sheets"}


def delete_last_commit(output):
    """Simulate a crash after a batch is written but before Spark commits it to the checkpoint."""
    commits_dir = output / "checkpoint" / "commits"
    last_batch_id = max(
        int(path.name) for path in commits_dir.iterdir() if path.name.isdigit()
    )
    (commits_dir / str(last_batch_id)).unlink()
    (commits_dir / f".{last_batch_id}.crc").unlink(missing_ok=True)


def test_ingests_late_file_with_old_modification_time(spark, tmp_path):
    landing = tmp_path / "landing"
    output = str(tmp_path / "out")
    for name, file_times in (("new", None), ("restored", (1e9, 1e9))):
        os.utime(
            write_rows(landing / f"{name}.parquet", [record()], CLEAN_SCHEMA),
            file_times,
        )
        follow_folder(spark, "daily-volume", str(landing), output)
    assert [
        row[2] for row in collect_rows(figures.daily_volume_table(spark, output).read())
    ] == [2]


def test_corrected_withdrawn_and_stale_deliveries(spark, tmp_path):
    header = "Observer,PIF_Watchlist_Status\n"
    batches = [
        [
            delivery(5, header + "Ada,1\nAda,1\nAda,maybe", "kept.csv", day=5),
            delivery(2, header + "typo,0", "corrected.csv"),
            delivery(3, header + "wrong,1", "withdrawn.csv"),
        ],
        [
            delivery(9, header + "outdated,1\nshort", "kept.csv", day=4),
            delivery(6, header + "tied,0", "corrected.csv", day=2),
            delivery(7, header + "Bo,0", "corrected.csv", day=2),
        ],
        [delivery(1, "", "withdrawn.csv", day=3)],
    ]
    landing = tmp_path / "landing"
    output = tmp_path / "out"
    for batch_id, batch in enumerate(batches):
        write_rows(landing / f"{batch_id}.parquet", batch, SHEET_DELIVERY_SCHEMA)
        follow_folder(spark, "deliveries", str(landing), str(output))
        delete_last_commit(output)
    store = SheetStore(spark, str(output))
    assert_rows(store.read().select("observer"), [("Ada",), ("Ada",), ("Bo",)])
    assert_rows(
        store.summary().drop("received_at"),
        [
            ("kept.csv", 5, 2, 2, 2),
            ("corrected.csv", 7, 3, 1, 0),
            ("withdrawn.csv", 1, 2, 0, 0),
        ],
    )
    rejected_df = store.quarantine.read().select("file_id", "reason")
    assert_rows(rejected_df, [(5, "flag"), (9, "field_count")])


@pytest.mark.parametrize("files", [1, 4])
@pytest.mark.parametrize(
    "name", [name for name in vars(queries) if name.startswith("stream_")]
)
def test_backfill_resumes_from_checkpoint_after_first_batch(
    spark, awkward_data, tmp_path, monkeypatch, name, files
):
    for table, schema in TABLE_SCHEMAS.items():
        rows = read_rows(awkward_data, table)
        path = tmp_path / f"{table}.parquet"
        for part in range(files):
            write_rows(
                path if files == 1 else path / f"{part}.parquet",
                rows[part::files],
                schema,
            )
    query = getattr(queries, name)
    original_start = runner.start
    attempted_batch_ids = []

    def start_and_fail_once(changes, store_batch, output):
        def store_or_fail(batch_df, batch_id):
            attempted_batch_ids.append(batch_id)
            if attempted_batch_ids == [0, 1]:
                raise ConnectionError("stopped")
            store_batch(batch_df, batch_id)

        return original_start(changes, store_or_fail, output, state_partitions=2)

    monkeypatch.setattr(runner, "start", start_and_fail_once)
    with pytest.raises(StreamingQueryException, match="stopped"):
        query(spark, str(tmp_path), str(tmp_path / "out"))
    resumed = query(spark, str(tmp_path), str(tmp_path / "out"))
    assert attempted_batch_ids[:3] == [0, 1, 1]
    if statement := expected_sql(name):
        assert_matches_sql(resumed, awkward_data, statement)
    else:
        assert_rows(
            resumed.drop("received_at"),
            [("a/OAKS.csv", 2, 2, 0, 0), ("FENS", 3, 1, 1, 0)],
        )


def test_state_partition_count_is_configurable(spark, tmp_path):
    write_rows(tmp_path / "in" / "0.parquet", [record()], CLEAN_SCHEMA)
    follow_folder(
        spark, "daily-volume", str(tmp_path / "in"), str(tmp_path), state_partitions=3
    )
    assert len(list(tmp_path.glob("checkpoint/state/0/[0-9]*"))) == 3
    assert spark.conf.get("spark.sql.shuffle.partitions") == "8"


def test_compaction_prunes_superseded_deliveries_from_reads_and_storage(
    spark, tmp_path
):
    store = SheetStore(spark, str(tmp_path))
    for batch_id in range(9):
        redelivery = delivery(
            batch_id, f"Visit\n{batch_id}", "same.csv", day=batch_id + 1
        )
        store.upsert(create_df(spark, [redelivery], SHEET_DELIVERY_SCHEMA), batch_id)
    assert collect_rows(store.read().select("visit")) == [(8,)]
    input_files = [
        path
        for path in store.read().inputFiles()
        if Path(path).parents[1].name == "rows"
    ]
    assert_rows(spark.read.parquet(*input_files).select("visit"), [(3,), (7,), (8,)])
    assert not any(
        (tmp_path / "rows" / f"batch={batch_id}").exists() for batch_id in range(3)
    )
