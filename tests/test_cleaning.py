"""Test the order of the cleaning steps and the outputs of the cleaning job."""

import datetime as dt
import gzip
import math

import pytest
from pyspark.sql import functions as F

from pointcount.jobs import build_clean_table
from pointcount.jobs.cleaning import CSV, SUMMARY, TABLE
from pointcount.plans.cleaning import clean_observations, union_sources
from pointcount.schema import CLEAN_SCHEMA, SHEET_SCHEMAS
from pointcount.sources.csv_files import read_csv
from pointcount.sources.data_folder import DataFolder
from pointcount.sources.tables import read_observations, read_units
from tests.builders import create_df, sheet_row, write_data_folder
from tests.comparing import assert_rows, collect_rows


def forest(spark, *rows):
    return create_df(spark, rows, SHEET_SCHEMAS["Forest"])


def clean(spark, **sheets):
    return clean_observations(union_sources(sheets), read_units(spark))


def test_deduplicates_before_normalizing_values(spark):
    sheets_df = forest(
        spark,
        sheet_row(temperature=None),
        sheet_row(temperature=math.nan, location_type="wrong"),
        sheet_row(temperature=None, sex=" Male "),
        sheet_row(temperature=None, date="5/7/2020"),
        sheet_row(temperature=None, admin_unit_sheet="FENS"),
    )
    cleaned_df = clean(spark, Forest=sheets_df)
    assert (cleaned_df.count(), cleaned_df.distinct().count()) == (4, 2)


def test_does_not_deduplicate_across_habitats(spark):
    sheets_df = forest(spark, sheet_row())
    cleaned_df = clean(spark, Forest=sheets_df, Grassland=sheets_df)
    assert_rows(cleaned_df.select("location_type"), [("Forest",), ("Grassland",)])


def test_adds_derived_columns_and_built_in_unit_names(spark):
    row = sheet_row(
        admin_unit_code="ROCR", date="12/1/2018", end_time="6:12", distance=None
    )
    cleaned = clean(spark, Forest=forest(spark, row)).first()
    assert (cleaned.admin_unit_name, cleaned.distance) == (
        "Rock Creek Park",
        "Not Recorded",
    )
    assert (cleaned.date, cleaned.year) == (dt.datetime(2018, 12, 1), 2020)
    assert (cleaned.month, cleaned.month_name, cleaned.season) == (
        12,
        "December",
        "Winter",
    )
    assert (cleaned.end_time, cleaned.observation_duration_min) == ("06:12:00", 12)


def test_normalizes_header_case_casts_types_and_preserves_extra_columns(spark):
    sheets_df = forest(spark, sheet_row(npstaxoncode=7)).withColumns(
        {
            "date": F.to_date("date"),
            "flyover_observed": F.lit(1.0),
            "notes": F.lit("windy"),
        }
    )
    cleaned_df = clean(
        spark, Forest=sheets_df.toDF(*map(str.upper, sheets_df.columns)).drop("SKY")
    )
    assert cleaned_df.columns == [*CLEAN_SCHEMA.names, "notes"]
    selected_df = cleaned_df.select(
        "taxon_code", "month", "flyover_observed", "sky", "notes"
    )
    assert collect_rows(selected_df) == [(7, 5, True, None, "windy")]


def test_required_column_must_be_in_at_least_one_source(spark):
    complete_df = forest(spark, sheet_row())
    union_sources({"Forest": complete_df.drop("sex"), "Grassland": complete_df})
    with pytest.raises(ValueError, match="sex, humidity"):
        union_sources({"Forest": complete_df.drop("humidity", "sex")})


def test_job_overwrites_table_csv_and_summary(spark, tmp_path):
    output = str(tmp_path / "out")
    old = DataFolder(
        write_data_folder(tmp_path / "old", forest_sheets=[sheet_row(year=1999)])
    )
    new = DataFolder(
        write_data_folder(
            tmp_path / "new",
            forest_sheets=[
                sheet_row(),
                sheet_row(),
                sheet_row(year=None, temperature=130.0),
            ],
            grassland_sheets=[sheet_row(humidity=-1.0)] * 3,
        )
    )
    build_clean_table(spark, old.sheets, output, old.units)
    rows = collect_rows(build_clean_table(spark, new.sheets, output, new.units))
    assert sorted(map(str, (row[5] for row in rows))) == ["2020", "2020", "None"]
    assert_rows(build_clean_table(spark, new.sheets, output, new.units), rows)
    assert_rows(read_observations(spark, f"{output}/{TABLE}"), rows)
    assert_rows(read_csv(spark, f"{output}/{CSV}", CLEAN_SCHEMA), rows)
    assert collect_rows(spark.read.parquet(f"{output}/{SUMMARY}")) == [
        (3, 3, 6, 3, 3, 1, 1)
    ]


def test_job_shuffles_once_and_compresses_csv(spark, tmp_path, record_shuffles):
    rows = [sheet_row(visit=visit) for visit in range(20)] * 2
    data = DataFolder(write_data_folder(tmp_path / "data", forest_sheets=rows))
    build_clean_table(spark, data.sheets, str(tmp_path / "out"), data.units)
    assert len(record_shuffles) == 1
    paths = (tmp_path / "out" / CSV).glob("part-*")
    files = [gzip.decompress(path.read_bytes()).decode().splitlines() for path in paths]
    assert {lines[0] for lines in files} == {",".join(CLEAN_SCHEMA.names)}
    assert sum(len(lines) - 1 for lines in files) == 20
