"""Tests for the full load and the redelivery audit, checked against pure-Python readers."""

import datetime as dt
from collections import Counter
from itertools import pairwise

from pointcount.jobs import consolidate_all_seasons, save_redelivery_changes
from tests.builders import (
    delivery,
    read_rows,
    record,
    sheet_row,
    workbook,
    write_data_folder,
)
from tests.comparing import assert_rows
from tests.plain_readers import (
    get_latest_deliveries,
    read_csv_deliveries,
    read_workbook_deliveries,
)

READERS = {
    "sheet_files": read_csv_deliveries,
    "workbook_files": read_workbook_deliveries,
    "edited_workbooks": read_workbook_deliveries,
}


def test_consolidation_uses_highest_priority_source_per_visit(spark, tmp_path):
    header = ["Plot_Name", "Year", "Visit", "Date"]
    visit_date = dt.datetime(2020, 5, 7)

    def make_workbook_deliveries(*visits):
        return [
            delivery(
                1, workbook({"OAKS": [header, *(["OAKS-1", 2020, *v] for v in visits)]})
            )
        ]

    csv_lines = [
        ",".join(header),
        "OAKS-1,2020,3,07.05.2020",
        "OAKS-1,2020,5,",
        "OAKS-1,2020,x,",
    ]
    invalid_dates = ("31.02.2020", "7-May-2020", "07-Mai-2020", " 2020/05/07")
    invalid_visits = [(None, date) for date in invalid_dates]
    data_dir = write_data_folder(
        tmp_path / "data",
        observation_archive=[record(visit=visit) for visit in (1, 1, 2, 5, None)],
        forest_sheets=[
            sheet_row(visit=visit, date="2020/05/07") for visit in (2, 2, 3, None)
        ],
        sheet_files=[delivery(1, "\n".join(csv_lines))],
        workbook_files=make_workbook_deliveries((4, "07-MAY-2020"), (5, None)),
        edited_workbooks=make_workbook_deliveries((5, "07-May-2020"), *invalid_visits),
    )
    expected = [
        *((visit, visit_date, "observation_archive") for visit in (1, 1, None)),
        *((visit, visit_date, "sheets") for visit in (2, None)),
        *((visit, visit_date, source) for visit, source in enumerate(READERS, start=3)),
        *[(None, None, "edited_workbooks")] * len(invalid_visits),
    ]
    date_formats = ["dd-MMM-yyyy", "dd.MM.yyyy", "yyyy/MM/dd"]
    for _ in range(2):
        result_df = consolidate_all_seasons(
            spark, data_dir, str(tmp_path / "out"), date_formats
        )
        assert_rows(result_df.select("visit", "date", "source"), expected)
    quarantine_df = spark.read.parquet(
        str(tmp_path / "out" / "quarantine" / "sheet_files")
    )
    assert_rows(quarantine_df.select("reason", "value"), [("number", "x")])


def test_each_source_is_shuffled_once(spark, awkward_data, tmp_path, record_shuffles):
    consolidate_all_seasons(spark, awkward_data, str(tmp_path))
    assert Counter(record_shuffles) == {"rangepartitioning": 4, "hashpartitioning": 1}


def test_redelivery_changes_match_reference_readers(spark, sample_data, tmp_path):
    expected_counts, expected_changes = [], []
    for source, reader in READERS.items():
        files = read_rows(sample_data, source)
        files.sort(
            key=lambda file: (file["file_name"], file["received_at"], file["file_id"])
        )
        for old, new in pairwise(files):
            if old["file_name"] == new["file_name"]:
                before, after = (
                    Counter(row[1:] for row in reader([file])[0]) for file in (old, new)
                )
                lineage = (source, new["file_id"], new["file_name"], old["file_id"])
                totals = (
                    rows.total()
                    for rows in (before & after, after - before, before - after)
                )
                expected_counts.append(
                    (*lineage, *totals, new in get_latest_deliveries(files))
                )
                for change_type, rows in (
                    ("added", after - before),
                    ("removed", before - after),
                ):
                    expected_changes += [
                        (*lineage, change_type, count, *row)
                        for row, count in rows.items()
                    ]
    assert expected_changes
    assert_rows(
        save_redelivery_changes(spark, sample_data, str(tmp_path)), expected_counts
    )
    assert_rows(spark.read.parquet(str(tmp_path / "changed_records")), expected_changes)


def test_redelivery_changes_handle_timestamp_ties_duplicates_and_empty_files(
    spark, tmp_path
):
    files = [
        delivery(9, "Sex,Visit\nMale,1\nMale,1\n,2", "a.csv", day=1),
        delivery(3, "Visit,Sex\n1,Male\n2,\n2,\n3,\nx,", "a.csv", day=2),
        delivery(4, "", "a.csv", day=2),
        delivery(5, "Visit\n1", "A.csv"),
    ]
    data_dir = write_data_folder(tmp_path / "data", sheet_files=files)
    assert_rows(
        save_redelivery_changes(spark, data_dir, str(tmp_path / "out")).drop(
            "source", "file_name"
        ),
        [(3, 9, 2, 2, 1, False), (4, 3, 0, 0, 4, True)],
    )
