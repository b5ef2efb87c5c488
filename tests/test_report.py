"""Tests for interrupting and resuming the end-to-end report job."""

import pytest

from pointcount.jobs import report
from pointcount.sources.data_folder import DataFolder
from tests.builders import sheet_row, write_data_folder
from tests.comparing import collect_rows


class Stopped(Exception):
    pass


def test_reruns_only_incomplete_corrupt_or_stale_stages(spark, tmp_path, monkeypatch):
    data = DataFolder(
        write_data_folder(tmp_path / "data", forest_sheets=[sheet_row()] * 2)
    )
    output = tmp_path / "out"
    started, failing_stages = [], {"charts"}

    def patch_stage(stage, module, name):
        original = getattr(module, name)

        def wrapper(*args, **kwargs):
            started.append(stage)
            if stage in failing_stages:
                raise Stopped
            return original(*args, **kwargs)

        monkeypatch.setattr(module, name, wrapper)

    def run():
        started.clear()
        return collect_rows(
            report.sheets_to_report(spark, data.sheets, str(output), data.units)
        )

    patch_stage("clean", report.cleaning, "build_clean_table")
    patch_stage("analyses", report, "run_analyses")
    patch_stage("charts", report, "build_chart_tables")
    expected_summary = [("Forest", 1, 1, 1, 20.0, 70.0)]

    with pytest.raises(Stopped):
        run()
    failing_stages.clear()
    assert (run(), started) == (expected_summary, ["charts"])
    assert (run(), started) == (expected_summary, [])

    (output / "analyses" / "diversity_by_habitat" / "_SUCCESS").unlink()
    assert (run(), started) == (expected_summary, ["analyses"])

    write_data_folder(
        tmp_path / "data", forest_sheets=[sheet_row(), sheet_row(temperature=21.0)]
    )
    failing_stages.update({"analyses", "charts"})
    with pytest.raises(Stopped):
        run()
    assert started[0] == "clean"
    failing_stages.clear()
    assert (run(), sorted(started)) == (
        [("Forest", 2, 1, 1, 20.5, 70.0)],
        ["analyses", "charts"],
    )


def test_shuffles_records_once_and_writes_only_parquet_or_gzip(
    spark, tmp_path, record_shuffles
):
    data = DataFolder(
        write_data_folder(tmp_path / "data", forest_sheets=[sheet_row()] * 2)
    )
    summary_df = report.sheets_to_report(
        spark, data.sheets, str(tmp_path / "out"), data.units
    )
    assert summary_df.first().total_observations == 1
    assert len(record_shuffles) == 1
    assert {path.suffix for path in (tmp_path / "out").rglob("part-*")} == {
        ".parquet",
        ".gz",
    }
