"""Tests for CSV exports, read back with Spark and with Python's csv module."""

import csv
import datetime as dt
import gzip
import itertools
import math

import pytest

from pointcount.jobs import export_saved_selections, export_selection, export_table
from pointcount.runtime.session import create_literal_df
from pointcount.schema import CLEAN_SCHEMA
from pointcount.sources.csv_files import read_csv, write_csv
from pointcount.sources.data_folder import DataFolder
from tests.builders import create_df, record, selection, write_data_folder
from tests.comparing import assert_rows, collect_rows


def read_csv_column(dataset_dir, column):
    """Return a CSV column's sorted values, asserting that every file has the full header."""
    paths = sorted(dataset_dir.glob("*.csv"))
    values = []
    assert paths
    for path in paths:
        with path.open(newline="", encoding="utf-8") as csv_file:
            header, *rows = csv.reader(csv_file)
        assert header == CLEAN_SCHEMA.names
        values += [row[header.index(column)] for row in rows]
    return sorted(values)


def test_csv_round_trip_preserves_special_characters(spark, tmp_path):
    alphabet = 'a ",\\\n\r#\0\t\ufeffé'
    strings = [
        "".join(chars)
        for n in (1, 2, 3)
        for chars in itertools.product(alphabet, repeat=n)
    ]
    rows = [(text, text) for text in strings]
    df = create_literal_df(spark, rows, "first string, last string")
    write_csv(df, str(tmp_path))
    assert_rows(read_csv(spark, str(tmp_path), df.schema), rows)


def test_csv_round_trip_preserves_numbers_and_ntz_timestamps(spark, tmp_path):
    lossless_rows = [
        (dt.datetime(2021, 3, 14, 2, 30), 0.1 + 0.2, 2**63 - 1, "x"),
        (dt.datetime(1582, 10, 10, 1, 1, 1, 1), -math.inf, None, None),
        (None, 5e-324, -1, "null"),
    ]
    schema = "date timestamp_ntz, x double, n bigint, s string"
    df = create_literal_df(spark, [*lossless_rows, (None, math.nan, None, "")], schema)
    write_csv(df, str(tmp_path))
    assert_rows(
        read_csv(spark, str(tmp_path), df.schema),
        [*lossless_rows, (None,) * 4],
        tolerance=0,
    )


def test_read_csv_rejects_reordered_columns(spark, tmp_path):
    df = create_literal_df(spark, [("x", "y")], "a string, b string")
    write_csv(df.select("b", "a"), str(tmp_path))
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        read_csv(spark, str(tmp_path), df.schema).collect()


def test_export_selection_writes_only_matching_rows(spark, tmp_path):
    df = create_df(spark, [record(sky="in"), record(sky="out", season="Fall")])
    export_selection(df, str(tmp_path), seasons=["Spring"])
    assert read_csv_column(tmp_path, "sky") == ["in"]
    export_selection(df, str(tmp_path), habitats=[])
    assert read_csv_column(tmp_path, "sky") == []


def test_exports_every_requested_selection_even_if_empty(spark, tmp_path):
    remark = ' said "no",\nthen \\ left '
    data_folder = DataFolder(
        write_data_folder(
            tmp_path / "data",
            observation_archive=[
                record(sky=remark),
                record(sky="", pif_watchlist_status=True),
            ],
            dashboard_selections=[
                selection(1, download=True),
                selection(2, download=True, watchlist_only=True),
                selection(3, download=True, units=[]),
                selection(4),
            ],
        )
    )
    output_dir = tmp_path / "downloads"
    for _ in range(2):
        export_saved_selections(
            spark, data_folder.archive, data_folder.selections, str(output_dir)
        )
    actual = {
        path.name: read_csv_column(path, "sky")
        for path in output_dir.glob("selection_id=*")
    }
    assert actual == {
        "selection_id=1": ["", remark],
        "selection_id=2": [""],
        "selection_id=3": [],
    }


def test_export_table_uses_gzip_unless_compression_is_disabled(spark, tmp_path):
    records = [
        record(visit=visit, sky=' said "no",\r\nthen \\ left é ')
        for visit in range(500)
    ]
    archive_path = DataFolder(
        write_data_folder(tmp_path / "data", observation_archive=records)
    ).archive
    output_dir = tmp_path / "export"
    expected = collect_rows(create_df(spark, records))
    assert_rows(export_table(spark, archive_path, str(output_dir), "none"), expected)
    (uncompressed,) = [path.read_bytes() for path in output_dir.glob("part-*")]
    assert_rows(export_table(spark, archive_path, str(output_dir)), expected)
    (compressed,) = [path.read_bytes() for path in output_dir.glob("part-*")]
    assert (
        gzip.decompress(compressed) == uncompressed
        and len(compressed) < len(uncompressed) / 10
    )
