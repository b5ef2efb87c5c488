"""Tests for Excel workbook ingestion. The corrupt files are synthetic."""

import io
import random
import zipfile
from collections import Counter

import pyarrow as pa
import pytest

from pointcount.jobs import queries as jobs
from pointcount.jobs import workbooks_to_clean_table
from pointcount.plans import queries as plans
from pointcount.plans.cleaning import clean_observations
from pointcount.schema import RAW_SCHEMA, WORKBOOK_DELIVERY_SCHEMA
from pointcount.sources import xlsx
from pointcount.sources.data_folder import DataFolder
from pointcount.sources.records import (
    RECORDS_PER_BLOCK,
    get_accepted_rows,
    get_rejected_records,
)
from pointcount.sources.tables import read_units
from pointcount.sources.workbooks import (
    parse_workbooks,
    read_workbooks,
    workbook_inventory,
)
from tests.builders import RawCell, delivery, create_df, read_rows, workbook, write_rows
from tests.comparing import assert_rows, collect_rows
from tests.plain_readers import (
    get_latest_deliveries,
    read_workbook_deliveries,
    parse_workbook_sheets,
)


def create_deliveries_df(spark, *contents):
    deliveries = [delivery(i, content) for i, content in enumerate(contents)]
    return create_df(spark, deliveries, WORKBOOK_DELIVERY_SCHEMA)


def parse_column_cells(spark, column, cells, **options):
    """Parse a single-column sheet and return each cell's value or rejection reason."""
    content = workbook({"OAKS": [[column], *([cell] for cell in cells)]}, **options)
    records = parse_workbooks(create_deliveries_df(spark, content)).orderBy(
        "record_number"
    )
    return [
        reason or value
        for reason, value in collect_rows(records.select("reason", column))
    ]


def decode_workbook_batches(content: bytes):
    return xlsx.decode(
        iter([pa.record_batch({"file_id": [1], "content": [content]})]), 10
    )


def truncate_workbook_part(content: bytes, part: str) -> bytes:
    source = zipfile.ZipFile(io.BytesIO(content))
    result = io.BytesIO()
    with zipfile.ZipFile(result, "w") as archive:
        for name in source.namelist():
            archive.writestr(name, source.read(name)[: -20 if name == part else None])
    return result.getvalue()


def test_sample_deliveries(spark, sample_data):
    deliveries = read_rows(sample_data, "workbook_files")
    assert_rows(
        jobs.read_workbooks(spark, sample_data), read_workbook_deliveries(deliveries)[0]
    )
    inventory = []
    for file in deliveries:
        sheets = parse_workbook_sheets(file)
        if sheets is None:
            inventory.append((file["file_id"], 0, None, None, None, "unreadable"))
        for position, (name, rows) in enumerate((sheets or {}).items(), start=1):
            header = (rows or [{}])[0]
            data = [row for row in rows[1:] if row]
            status = "loaded" if data else "empty"
            inventory.append(
                (file["file_id"], position, name, len(header), len(data), status)
            )
    assert_rows(plans.workbook_inventory(spark, sample_data), inventory)


def assert_rejected_values(actual_df, expected):
    """Compare rejects, normalizing numbers and flags because they are reported as raw cell text."""

    def normalize_row(row):
        try:
            return (*row[:-1], repr(float(row[-1])))
        except (TypeError, ValueError):
            return row

    actual = collect_rows(actual_df.drop("location_type", "header", "fields"))
    assert Counter(map(normalize_row, actual)) == Counter(map(normalize_row, expected))


def test_sample_rejects_identify_source_cells(spark, sample_data):
    _, expected = read_workbook_deliveries(read_rows(sample_data, "workbook_files"))
    assert_rejected_values(jobs.rejected_workbook_rows(spark, sample_data), expected)


def test_manually_edited_workbooks(spark, sample_data, tmp_path):
    accepted, rejected = read_workbook_deliveries(
        read_rows(sample_data, "edited_workbooks")
    )
    source = DataFolder(sample_data).edited_workbooks
    assert_rows(read_workbooks(spark, source, str(tmp_path)), accepted)
    assert_rejected_values(spark.read.parquet(str(tmp_path)), rejected)


@pytest.mark.parametrize("blank", [None, []], ids=["omitted", "stored"])
def test_omitted_and_stored_blank_rows_preserve_row_numbers(spark, blank):
    sheets = {
        "LATE": [blank, ["Year"], [2024]],
        "GAPS": [["Year"], blank, [2024], blank, ["soon"]],
    }
    files_df = create_deliveries_df(spark, workbook(sheets))
    records = parse_workbooks(files_df)
    accepted = get_accepted_rows(records).select("admin_unit_sheet", "year")
    assert_rows(accepted, [("LATE", None), ("LATE", None), ("GAPS", 2024)])
    row_location = (0, "batch-0/OAKS.csv", "Forest", "GAPS", 5)
    assert_rows(
        get_rejected_records(records),
        [(*row_location, "number", "year", "soon", ["Year"], ["soon"])],
    )
    inventory = [(0, 1, "LATE", 0, 2, "loaded"), (0, 2, "GAPS", 1, 2, "loaded")]
    assert_rows(workbook_inventory(files_df), inventory)


def test_sample_deliveries_to_clean_table(spark, sample_data):
    accepted, _ = read_workbook_deliveries(
        get_latest_deliveries(read_rows(sample_data, "workbook_files"))
    )
    raw_df = create_df(
        spark, (dict(zip(RAW_SCHEMA.names, row[1:])) for row in accepted), RAW_SCHEMA
    )
    expected = clean_observations(
        raw_df, read_units(spark, DataFolder(sample_data).units)
    )
    assert_rows(
        jobs.workbooks_to_clean_table(spark, sample_data), collect_rows(expected)
    )


@pytest.mark.parametrize("shared_strings", [True, False])
def test_headers_are_matched_per_sheet(spark, shared_strings):
    sheets = {
        " R&D ": [
            ["SEX", None, "Notes", "sex", *[None] * 24, "Location_Type", "TaxonCode"],
            [" Male\n", "no header", "x", "second", *[None] * 24, "Marsh", 5],
            [],
            ["", None, ""],
            [None, None, "only a note"],
        ],
        "FENS": [["TaxonCode", "NPSTaxonCode", "Sex"], [1, 2, "<&>"], [1, 2, "<&>"]],
    }
    rows = get_accepted_rows(
        parse_workbooks(create_deliveries_df(spark, workbook(sheets, shared_strings)))
    )
    assert_rows(
        rows.select("admin_unit_sheet", "location_type", "sex", "taxon_code"),
        [(" R&D ", "Forest", " Male\n", 5), (" R&D ", "Forest", None, None)]
        + [("FENS", "Forest", "<&>", 2)] * 2,
    )


def test_converts_excel_serial_numbers_to_dates_and_times(spark):
    cases = {
        45413: "2024-05-01 00:00:00",
        44269.1041666666: "2021-03-14 02:30:00",
        0.26458333333333334: "06:21:00",
        0.9999999: "00:00:00",
        1: "1900-01-01 00:00:00",
        61: "1900-03-01 00:00:00",
        1e20: "1e+20",
        "45413": "45413",
        RawCell('t="d"><v>2024-05-01T06:30:00.000</v>'): "2024-05-01 06:30:00",
        45413.27083218: "2024-05-01 06:30:00",
        RawCell('t="d"><v>2024-05-01T06:29:59.9Z</v>'): "2024-05-01 06:30:00",
        RawCell('t="d"><v>06:29:59.9</v>'): "06:30:00",
        RawCell('t="d"><v>someday</v>'): "someday",
    }
    assert parse_column_cells(spark, "date", cases) == list(cases.values())
    dates_1904 = parse_column_cells(
        spark, "date", [43951, 0.25], options='<workbookPr date1904="1"/>'
    )
    assert dates_1904 == ["2024-05-01 00:00:00", "06:00:00"]


def test_flags_and_numbers_require_valid_cell_types_and_values(spark):
    flags = parse_column_cells(
        spark, "flyover_observed", [True, 0, 1.0, 2, "TRUE", "1"]
    )
    assert flags == [True, False, True, "flag", "flag", "flag"]
    years = [
        2024,
        2024.0,
        RawCell("><v>2.024E3</v>"),
        2024.5,
        2**31,
        1e30,
        "2024",
        True,
    ]
    assert parse_column_cells(spark, "year", years) == [2024] * 3 + ["number"] * 5
    assert parse_column_cells(spark, "temperature", [-1.5, 1e-7, "mild"]) == [
        -1.5,
        1e-7,
        "number",
    ]


def test_error_cells_and_unevaluated_formulas_are_null(spark):
    error, formula = RawCell('t="e"><v>#DIV/0!</v>'), RawCell("><f>A1</f>")
    header = ["Temperature", "Sky", "Visit"]
    rows = [header, [error, error, 1], [formula, None, 2], [error, formula]]
    records = parse_workbooks(create_deliveries_df(spark, workbook({"OAKS": rows})))
    actual_df = records.select("reason", "temperature", "sky", "visit")
    assert_rows(actual_df, [(None, None, None, 1), (None, None, None, 2)])


def test_rich_text_and_formula_results(spark):
    runs = "<r><rPr><b/></rPr><t>Open </t></r><r><t>sky</t></r><rPh><t>hint</t></rPh>"
    cells = [
        RawCell(f't="inlineStr"><is>{runs}</is>'),
        RawCell('t="str"><f>A1</f><v>Sky</v>'),
        7,
    ]
    assert parse_column_cells(spark, "sky", cells) == ["Open sky", "Sky", "7"]


def test_long_sheets_are_read_completely_and_in_order(spark):
    visits = list(range(2 * RECORDS_PER_BLOCK + 3))
    assert parse_column_cells(spark, "visit", visits) == visits


def test_large_workbook_streams_with_bounded_memory_and_no_partial_output(monkeypatch):
    content = workbook(
        {"OAKS": [["Sky", "Visit"], *(["fog " * 1000, n] for n in range(2000))]}
    )
    expected = pa.Table.from_batches(decode_workbook_batches(content))
    monkeypatch.setattr(xlsx, "_HELD_BYTES", 100_000)
    monkeypatch.setattr(xlsx, "_BYTES_PER_BATCH", 100_000)
    blocks = []
    baseline_bytes = pa.total_allocated_bytes()
    for batch in decode_workbook_batches(content):
        assert pa.total_allocated_bytes() - baseline_bytes < expected.nbytes / 10
        blocks += batch.to_pylist()
    assert blocks == expected.to_pylist()
    (error_batch,) = decode_workbook_batches(
        truncate_workbook_part(content, "xl/worksheets/sheet1.xml")
    )
    assert error_batch["records"].flatten().field("fault").to_pylist() == [
        "unreadable_file"
    ]


def test_rejects_shared_strings_over_decompressed_size_limit(monkeypatch):
    monkeypatch.setattr(xlsx, "MAX_LOOKUP_BYTES", 10_000)
    (error_batch,) = decode_workbook_batches(
        workbook({"OAKS": [["Sky"], ["x" * 20_000]]}, shared_strings=True)
    )
    (record,) = error_batch["records"].flatten().to_pylist()
    assert (
        record["fault"] == "unreadable_file"
        and "more than 10000" in record["fields"][0]
    )


def test_corrupt_workbook_yields_no_accepted_rows(spark):
    rows = [["Visit", None, "Sex"], *[[1]] * RECORDS_PER_BLOCK, [2]]
    content = workbook({"OAKS": rows, "HEAD": rows[:1], "NONE": []})
    with_truncated_sheet = truncate_workbook_part(content, "xl/worksheets/sheet1.xml")
    empty_zip = b"PK\x05\x06" + bytes(18)
    files_df = create_deliveries_df(
        spark, content, content[:300], b"", empty_zip, with_truncated_sheet
    )
    assert_rows(
        workbook_inventory(files_df),
        [
            (0, 1, "OAKS", 2, RECORDS_PER_BLOCK + 1, "loaded"),
            (0, 2, "HEAD", 2, 0, "empty"),
            (0, 3, "NONE", 0, 0, "empty"),
            *((i, 0, None, None, None, "unreadable") for i in range(1, 5)),
        ],
    )
    records = parse_workbooks(files_df)
    assert collect_rows(get_accepted_rows(records).select("file_id").distinct()) == [
        (0,)
    ]
    reasons = get_rejected_records(records).select("file_id", "reason")
    assert_rows(reasons, [(i, "unreadable_file") for i in range(1, 5)])


def test_inventory_lists_every_corrupted_file(spark):
    content = workbook({"OAKS": [["Date", "Sex"], [45413, "Male"]]})
    rng = random.Random(0)
    corrupted_files = [workbook({})]
    for offset in range(len(content)):
        corrupt_byte = bytes([rng.choice([0, 12, 14, 255])])
        corrupted_files.append(content[:offset] + corrupt_byte + content[offset + 1 :])
    inventory = workbook_inventory(create_deliveries_df(spark, *corrupted_files))
    assert_rows(
        inventory.select("file_id"), [(i,) for i in range(len(corrupted_files))]
    )


def test_reads_directory_with_case_insensitive_extensions(spark, tmp_path):
    for name in ("Counts_FOREST.XLSX", "counts grassland.xlsx", "FOREST.txt"):
        (tmp_path / name).write_bytes(workbook({"OAKS": [["Observer"], ["Ada"]]}))
    rows = read_workbooks(spark, str(tmp_path), str(tmp_path / "quarantine"))
    assert_rows(
        rows.select("location_type", "observer"),
        [("Forest", "Ada"), ("Grassland", "Ada")],
    )


def test_corrupt_redelivery_supersedes_valid_file_and_is_quarantined(spark, tmp_path):
    deliveries = [
        delivery(1, workbook({"OAKS": [["Observer"], ["Ada"]]}), "a.xlsx", day=1),
        delivery(2, b"upload interrupted", "a.xlsx", day=2),
        delivery(
            3,
            workbook({"OAKS": [["Observer", "Year"], ["Bo"], ["Cy", "soon"]]}),
            "a.XLSX",
        ),
    ]
    source = write_rows(
        tmp_path / "files.parquet", deliveries, WORKBOOK_DELIVERY_SCHEMA
    )
    clean_df = workbooks_to_clean_table(spark, source, str(tmp_path / "out"))
    assert collect_rows(clean_df.select("observer")) == [("Bo",)]
    quarantine_df = spark.read.parquet(str(tmp_path / "out" / "quarantine"))
    assert_rows(
        quarantine_df.select("file_id", "reason"),
        [(2, "unreadable_file"), (3, "number")],
    )
