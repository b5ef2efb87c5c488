"""Test the command-line interface."""

import inspect

import pytest

from pointcount import cli
from pointcount.sources.data_folder import DataFolder
from tests.builders import workbook
from tests.comparing import collect_rows


@pytest.mark.parametrize("command", cli._COMMANDS)
def test_command_has_help_and_arguments_match_job_signature(command, capsys):
    with pytest.raises(SystemExit, match="0"):
        cli.main([command, "--help"])
    assert f"pointcount {command}" in capsys.readouterr().out
    job, arguments = cli._COMMANDS[command]
    param_names = [
        argument.lstrip("-").replace("-", "_") for argument in arguments.split()
    ]
    inspect.signature(job).bind("spark", **dict.fromkeys(param_names))


def test_clean_workbooks_sql_and_export_end_to_end(spark, tmp_path, capsys):
    rows = [
        ["Admin_Unit_Code", "Date"],
        ["ROCR", 43227],
        ["ROCR", 43227],
        ["CATO", 43300],
    ]
    (tmp_path / "Counts_FOREST.XLSX").write_bytes(workbook({"ROCR": rows}))
    table_path, result_path, export_path = (
        str(tmp_path / name) for name in ("out/observations", "a", "d")
    )
    cli.main(
        [
            "clean-workbooks",
            "--source",
            str(tmp_path),
            "--output",
            str(tmp_path / "out"),
        ]
    )
    assert "Rock Creek Park" in capsys.readouterr().out

    statement = (
        "SELECT season, count(*) AS n FROM observation_archive GROUP BY 1 ORDER BY 1"
    )
    cli.main(["sql", statement, "--table", table_path, "--save-to", result_path])
    assert collect_rows(spark.read.parquet(result_path)) == [
        ("Spring", 1),
        ("Summer", 1),
    ]

    cli.main(
        [
            "export",
            "--table",
            table_path,
            "--output",
            export_path,
            "--unit-codes",
            "CATO",
        ]
    )
    assert collect_rows(spark.read.csv(export_path, header=True).select("season")) == [
        ("Summer",)
    ]


def test_clean_parses_habitat_paths_and_query_runs_by_name(
    spark, awkward_data, tmp_path, capsys
):
    sheet_args = [
        f"{habitat}={path}" for habitat, path in DataFolder(awkward_data).sheets.items()
    ]
    cli.main(["clean", "--sheets", *sheet_args, "--output", str(tmp_path)])
    assert (tmp_path / "cleaning_summary" / "_SUCCESS").exists()
    cli.main(["query", "survey_window", "--data", awkward_data])
    assert "undated_rows" in capsys.readouterr().out
    with pytest.raises(SystemExit, match="2"):
        cli.main(["clean", "--sheets", "no-habitat", "--output", str(tmp_path)])


def test_custom_date_formats_and_explore_with_ad_hoc_filters(spark, tmp_path):
    csv_text = (
        "Admin_Unit_Code,Date,Temperature\nROCR,07-May-2018,20.7\nCATO,07-May-2018,9"
    )
    (tmp_path / "forest").mkdir()
    (tmp_path / "forest" / "ROCR.csv").write_text(csv_text)
    source_dir, clean_dir, panels_dir = (
        str(tmp_path / name) for name in ("forest", "clean", "panels")
    )
    format_args = ["--date-formats", "dd.MM.yyyy", "dd-MMM-yyyy"]
    cli.main(
        [
            "clean-sheet-files",
            "--source",
            source_dir,
            "--output",
            clean_dir,
            *format_args,
        ]
    )
    explore_args = [
        "--seasons",
        "Spring",
        "--unit-codes",
        "ROCR",
        "--temperature-width",
        "0.5",
    ]
    cli.main(
        [
            "explore",
            "--table",
            f"{clean_dir}/observations",
            "--output",
            panels_dir,
            *explore_args,
        ]
    )
    histogram_df = spark.read.parquet(f"{panels_dir}/selection_temperature_histogram")
    assert collect_rows(histogram_df) == [("Forest", 20.5, 21.0, 1)]
