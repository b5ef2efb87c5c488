"""Tests comparing CSV ingestion to Python's CSV reader. The corrupt files are synthetic."""

import random

import pytest
from pyspark.errors import PySparkException

from pointcount.jobs import queries as jobs
from pointcount.jobs import sheet_files_to_clean_table
from pointcount.plans import queries as plans
from pointcount.plans.cleaning import clean_observations
from pointcount.schema import (
    RAW_SCHEMA,
    REQUIRED_COLUMNS,
    SHEET_DELIVERY_SCHEMA,
    SHEET_SCHEMAS,
)
from pointcount.sources.data_folder import DataFolder
from pointcount.sources.records import (
    RECORDS_PER_BLOCK,
    get_accepted_rows,
    get_rejected_records,
)
from pointcount.sources.sheet_files import (
    parse_sheet_files,
    read_sheet_files,
    validate_sheet_headers,
)
from pointcount.sources.tables import read_units
from tests.builders import delivery, create_df, read_rows, write_rows
from tests.comparing import assert_rows, collect_rows
from tests.plain_readers import (
    parse_csv_records,
    get_latest_deliveries,
    read_csv_deliveries,
)

REJECT_COLUMNS = ("file_id", "record_number", "reason", "column_name", "value")


def make_deliveries(*contents):
    return [delivery(i, content) for i, content in enumerate(contents)]


def expected_headers(deliveries):
    known_columns = {name for schema in SHEET_SCHEMAS.values() for name in schema.names}
    for file in deliveries:
        header, records = parse_csv_records(file)
        missing = ",".join(name for name in REQUIRED_COLUMNS if name not in header)
        unknown = ",".join(name for name in header if name not in known_columns)
        status = "empty" if not records else "incomplete" if missing else "ok"
        yield file["file_id"], len(header), len(records), missing, unknown, status


def assert_matches_reference_reader(spark, deliveries):
    files_df = create_df(spark, deliveries, SHEET_DELIVERY_SCHEMA)
    accepted, rejected = read_csv_deliveries(deliveries)
    assert_rows(get_accepted_rows(parse_sheet_files(files_df)), accepted)
    assert_rows(
        get_rejected_records(parse_sheet_files(files_df)).select(*REJECT_COLUMNS),
        rejected,
    )
    assert_rows(validate_sheet_headers(files_df), expected_headers(deliveries))
    return accepted, rejected


@pytest.fixture
def quarantine(tmp_path):
    return str(tmp_path / "quarantine")


def test_sample_deliveries(spark, sample_data):
    deliveries = read_rows(sample_data, "sheet_files")
    accepted, rejected = read_csv_deliveries(deliveries)
    assert_rows(jobs.read_sheet_files(spark, sample_data), accepted)
    assert_rows(jobs.rejected_sheet_records(spark, sample_data), rejected)
    assert_rows(
        plans.validate_sheet_headers(spark, sample_data), expected_headers(deliveries)
    )


def test_sample_deliveries_to_clean_table(spark, sample_data):
    accepted, _ = read_csv_deliveries(
        get_latest_deliveries(read_rows(sample_data, "sheet_files"))
    )
    raw_df = create_df(
        spark, (dict(zip(RAW_SCHEMA.names, row[1:])) for row in accepted), RAW_SCHEMA
    )
    expected = clean_observations(
        raw_df, read_units(spark, DataFolder(sample_data).units)
    )
    assert_rows(
        jobs.sheet_files_to_clean_table(spark, sample_data), collect_rows(expected)
    )


def test_layout_variants_and_invalid_values(spark):
    _, rejected = assert_matches_reference_reader(
        spark,
        make_deliveries(
            "",
            "\ufeff",
            "\n\r\n",
            "Date,Sex",
            '\ufeff"SKY",Sex\r\n\r\n"a ""b"",\r\n\nc\\", x \r\n"",\r\n',
            "\ufeff\n\nSex,sex,Field_Notes,,Taxon_Code\nfirst,second,x,y,9\n,,,,\n \n",
            "TaxonCode,NPSTaxonCode\n1,2\n1,\n,\nx,2\n9223372036854775808,\n-9223372036854775808,",
            "Location_Type,Admin_Unit_Sheet,Year\nMarsh,X,007\nMarsh,X,2147483648\nM,X,+1\nM,X,1.0",
            "Humidity,Temperature,Previously_Obs,Flyover_Observed\n"
            'wet,mild,yes,2\nwet,mild,1.0,FaLsE\n-0.5,"21,5",0,0\n1e3,1,0,0\n.5,1,0,0\n1,"1\n",0,0',
        ),
    )
    assert (8, 1, "flag", "previously_obs", "yes") in rejected
    assert (8, 2, "number", "humidity", "wet") in rejected


def test_fuzzed_csv_with_unbalanced_quotes(spark):
    rng = random.Random(5)
    tokens = ['"', '"', '""', ",", ",", "\n", "\r\n", "a", " ", "\\", "é"]
    bodies = ("".join(rng.choices(tokens, k=rng.randint(0, 14))) for _ in range(1500))
    assert_matches_reference_reader(
        spark, make_deliveries(*(f"Sky,Wind\n{body}" for body in bodies))
    )


def test_long_files_and_fields_are_not_truncated(spark):
    counts = (RECORDS_PER_BLOCK, RECORDS_PER_BLOCK + 1, 3 * RECORDS_PER_BLOCK + 7)
    long_files = [
        "Visit\n" + "".join(f"{i}\n" for i in range(n - 1)) + "last" for n in counts
    ]
    long_field_csv = 'Sky\n"' + 'a"",\n' * 25_000 + '"\n'
    _, rejected = assert_matches_reference_reader(
        spark, make_deliveries(*long_files, long_field_csv)
    )
    assert tuple(record_number for _, record_number, *_ in rejected) == counts


def test_reads_csv_files_from_directory(spark, tmp_path, quarantine):
    for name in (
        "forest/2024/OAKS.csv",
        "grassland/Forest Edge.v2.CSV",
        "forest/notes.txt",
    ):
        (tmp_path / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / name).write_text("\ufeffObserver\nZoë\n", encoding="utf-8")
    columns = ("location_type", "admin_unit_sheet", "observer")
    assert_rows(
        read_sheet_files(spark, str(tmp_path), quarantine).select(*columns),
        [("Forest", "OAKS", "Zoë"), ("Grassland", "Forest Edge.v2", "Zoë")],
    )
    forest_df = read_sheet_files(spark, str(tmp_path / "forest"), quarantine)
    assert_rows(forest_df.select(*columns), [("Forest", "OAKS", "Zoë")])
    override_df = read_sheet_files(
        spark, str(tmp_path / "forest"), quarantine, habitat="Marsh"
    )
    assert_rows(override_df.select(*columns), [("Marsh", "OAKS", "Zoë")])


def test_raises_when_habitat_cannot_be_inferred(spark, tmp_path, quarantine):
    inbox = tmp_path / "forest" / "shared" / "inbox"
    inbox.mkdir(parents=True)
    (inbox / "OAKS.csv").write_text("Sex\nMale\n")
    with pytest.raises(PySparkException, match="No habitat"):
        read_sheet_files(spark, str(inbox), quarantine).collect()


def test_job_uses_latest_delivery_and_quarantines_full_records(spark, tmp_path):
    deliveries = [
        delivery(9, "Observer\noutdated", "a/OAKS.csv", day=1),
        delivery(1, "Observer\ntied", "a/OAKS.csv", day=2),
        delivery(2, "Observer,Year\nAda,\nBo,soon", "a/OAKS.csv", day=2),
        delivery(3, "Notes,OBSERVER\nsame row in another file,Ada", "b/OAKS.csv"),
        delivery(4, "Observer\nwithdrawn", "c/OAKS.csv", day=1),
        delivery(5, "", "c/OAKS.csv", day=2),
    ]
    source = write_rows(tmp_path / "files.parquet", deliveries, SHEET_DELIVERY_SCHEMA)
    clean_df = sheet_files_to_clean_table(spark, source, str(tmp_path / "out"))
    assert collect_rows(clean_df.select("observer")) == [("Ada",)]
    quarantine_df = spark.read.parquet(str(tmp_path / "out" / "quarantine"))
    assert collect_rows(
        quarantine_df.select("file_id", "reason", "header", "fields")
    ) == [(2, "number", ["Observer", "Year"], ["Bo", "soon"])]
