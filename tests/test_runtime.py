"""Tests for scratch storage, session settings and concurrent actions."""

from types import SimpleNamespace

import pytest

from pointcount.runtime import scratch, storage
from pointcount.runtime.session import default_settings, run_concurrently
from pointcount.runtime.sizing import MIB, estimate_task_count
from pointcount.sources.csv_files import write_csv
from pointcount.sources.tables import write_table


def make_fake_session(master, **settings):
    """Return a minimal SparkSession stub for testing `scratch.shared_folder`."""
    context = SimpleNamespace(master=master, folder=None)
    context.getCheckpointDir = lambda: context.folder
    context.setCheckpointDir = lambda folder: setattr(context, "folder", folder)
    return SimpleNamespace(sparkContext=context, conf=settings)


def test_uses_configured_checkpoint_dir():
    cluster_session = make_fake_session(
        "yarn", **{scratch.CHECKPOINT_SETTING: "hdfs:///checkpoints"}
    )
    assert scratch.shared_folder(cluster_session) == "hdfs:///checkpoints"


def test_only_local_session_falls_back_to_temp_dir():
    local_session = make_fake_session("local[2]")
    assert (
        scratch.shared_folder(local_session)
        == scratch.shared_folder(local_session)
        is not None
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.shared_folder(make_fake_session("yarn"))


def test_materialized_table_is_read_from_shared_folder(spark):
    df = scratch.materialize(spark.range(5), "test")
    shared_dir = storage.qualify_path(spark, scratch.shared_folder(spark))
    assert df.count() == 5
    assert all(
        storage.qualify_path(spark, file).startswith(shared_dir)
        for file in df.inputFiles()
    )


@pytest.mark.parametrize("write", [write_table, write_csv])
def test_writers_overwrite_partial_output_but_not_unrelated_files(
    spark, tmp_path, write
):
    write(spark.range(3), str(tmp_path))
    (tmp_path / "_SUCCESS").unlink()
    write(spark.range(3), str(tmp_path))
    unrelated_file = tmp_path / "inbox" / "Counts.xlsx"
    unrelated_file.parent.mkdir()
    unrelated_file.write_text("the only copy")
    for target in (unrelated_file, unrelated_file.parent):
        with pytest.raises(FileExistsError, match="Counts.xlsx"):
            write(spark.range(3), str(target))
    assert unrelated_file.exists()


@pytest.mark.parametrize("write", [write_table, write_csv])
def test_writers_refuse_to_overwrite_input_path(spark, tmp_path, write):
    table_path = tmp_path / "all seasons" / "year=2020"
    df = write_table(spark.range(3), str(table_path))
    for target in (table_path, table_path.parent, f"file://{table_path}/"):
        with pytest.raises(ValueError, match="read from there"):
            write(df, str(target))
    write(spark.range(1), str(table_path)[:-1])
    write(df, str(table_path)[:-1])
    assert df.count() == 3


def test_scratch_space_deletes_only_its_own_tables(spark, tmp_path):
    with scratch.scratch_space(spark, "test") as space:
        first_df, second_df = (space.store(spark.range(5), "numbers") for _ in range(2))
        space.release(first_df, str(tmp_path))
        assert len(storage.list_dir(spark, space.root)) == 1 and second_df.count() == 5
    assert tmp_path.exists() and not storage.exists(spark, space.root)


def test_default_settings_respect_user_config_and_reset_on_exit(spark):
    user_key = "spark.sql.shuffle.partitions"
    unset_key = "spark.sql.pivotMaxValues"
    before = spark.conf.get(user_key), spark.conf.get(unset_key)
    with default_settings(spark, {user_key: "3", unset_key: "3"}):
        assert (spark.conf.get(user_key), spark.conf.get(unset_key)) == (before[0], "3")
    assert (spark.conf.get(user_key), spark.conf.get(unset_key)) == before


def test_concurrent_actions_preserve_result_order_and_propagate_errors(spark):
    assert run_concurrently(spark, [spark.range(n).count for n in range(12)]) == list(
        range(12)
    )
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, [spark.range(1).count, lambda: 1 / 0])


def test_parallelism_scales_with_input_size(spark):
    cores = spark.sparkContext.defaultParallelism
    small_df = spark.range(100, numPartitions=1)
    large_df = spark.range(2**40)
    assert estimate_task_count(small_df, MIB) == cores
    assert estimate_task_count(large_df, 1024 * MIB) == 8192
