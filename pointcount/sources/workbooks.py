"""Parse XLSX workbooks with one sheet per administrative unit.

Workbooks are zip archives and are not splittable, so each file is processed by a single task.
The XLSX format limits a sheet to about one million rows.
"""

from __future__ import annotations

from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from pointcount.runtime.sizing import MIB, estimate_task_count
from pointcount.schema import HABITAT, SHEET, WORKBOOK_DELIVERY_SCHEMA
from pointcount.sources import xlsx
from pointcount.sources.deliveries import read_deliveries
from pointcount.sources.records import (
    CELL_SQL,
    RECORDS_PER_BLOCK,
    quarantine_rejects,
    parse_records,
)

# Pickle the decoder by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(xlsx)

BYTES_PER_TASK = 32 * MIB

_CELL_TYPE_SQL = "substring(record.kinds, place + 1, 1)"
_NUMBER_SQL = f"try_cast({CELL_SQL} AS double)"
_DAYS_FROM_1900_TO_1904 = 1462
_SERIAL_OF_YEAR_10000 = 2_958_466


def _serial_to_text_sql() -> str:
    """Build SQL that formats an Excel serial date as a time if below 1, else as a timestamp."""
    # Excel incorrectly treats 1900 as a leap year, so dates before March 1900 are off by one day.
    offset_days = (
        f"if(counts_from_1904, {_DAYS_FROM_1900_TO_1904}, if({_NUMBER_SQL} < 60, 1, 0))"
    )
    seconds = f"floor({_NUMBER_SQL} * 86400 + 0.5D) + {offset_days} * 86400"
    timestamp = (
        f"string(timestampadd(SECOND, {seconds}, TIMESTAMP_NTZ'1899-12-30 00:00:00'))"
    )
    formatted = f"substring({timestamp}, if({_NUMBER_SQL} < 1, -8, 1))"
    return f"if(abs({_NUMBER_SQL}) < {_SERIAL_OF_YEAR_10000}, {formatted}, {CELL_SQL})"


def _iso_to_text_sql() -> str:
    """Build SQL that formats ISO dates and times like serials: wall-clock time, to the second."""
    is_time = rf"{CELL_SQL} RLIKE r'\AT?\d\d:'"
    timestamp = (
        f"if({is_time}, concat('1970-01-01T', replace({CELL_SQL}, 'T')), {CELL_SQL})"
    )
    rounded = f"left(string(try_cast({timestamp} AS timestamp_ntz) + INTERVAL 500 MILLISECONDS), 19)"
    return f"coalesce(substring({rounded}, if({is_time}, -8, 1)), {CELL_SQL})"


def _integer_cast_sql(dtype: str) -> str:
    """Build SQL that casts 2024, 2024.0 or 2.024E3 to an integer without floating-point error."""
    decimal_value = f"try_cast({CELL_SQL} AS decimal(38, 18))"
    return rf"""CASE WHEN {CELL_SQL} RLIKE r'\A-?\d+\z' THEN try_cast({CELL_SQL} AS {dtype})
                     WHEN {decimal_value} % 1 = 0 THEN try_cast({decimal_value} AS {dtype}) END"""


def _build_cast_expressions() -> dict[str, str]:
    is_number = f"{_CELL_TYPE_SQL} = '{xlsx.NUMBER}'"
    boolean_value = f"CASE {_NUMBER_SQL} WHEN 0 THEN false WHEN 1 THEN true END"
    return {
        "boolean": f"if({_CELL_TYPE_SQL} IN ('{xlsx.BOOLEAN}', '{xlsx.NUMBER}'), {boolean_value}, NULL)",
        "int": f"if({is_number}, {_integer_cast_sql('int')}, NULL)",
        "bigint": f"if({is_number}, {_integer_cast_sql('bigint')}, NULL)",
        "double": f"if({is_number}, nanvl({_NUMBER_SQL}, NULL), NULL)",
        "moment": f"""CASE {_CELL_TYPE_SQL} WHEN '{xlsx.NUMBER}' THEN {_serial_to_text_sql()}
                      WHEN '{xlsx.ISO_DATE}' THEN {_iso_to_text_sql()}
                      ELSE {CELL_SQL} END""",
    }


def _decode_into_blocks(deliveries: DataFrame) -> DataFrame:
    files_df = deliveries.select("file_id", "file_name", HABITAT, "content")
    return files_df.repartition(
        estimate_task_count(deliveries, BYTES_PER_TASK), "file_id"
    ).mapInArrow(
        lambda batches: xlsx.decode(batches, RECORDS_PER_BLOCK),
        from_arrow_schema(xlsx.BLOCK_SCHEMA),
    )


def scan_workbook_deliveries(
    spark: SparkSession, path: str, habitat: str | None = None
) -> DataFrame:
    """Read delivered workbooks from a table or directory."""
    return read_deliveries(spark, path, "xlsx", WORKBOOK_DELIVERY_SCHEMA, habitat)


def parse_workbooks(deliveries: DataFrame) -> DataFrame:
    """Parse the non-empty data rows of every sheet into typed or rejected records.

    Row 1 is always the header, even if blank, and ``record_number`` is the sheet row number.
    A corrupt file produces one rejected record whose only field is the error message.
    """
    return parse_records(_decode_into_blocks(deliveries), _build_cast_expressions())


def read_workbooks(
    spark: SparkSession, path: str, quarantine_path: str, habitat: str | None = None
) -> DataFrame:
    """Read valid rows from a table or directory of workbooks and quarantine rejected records."""
    records_df = parse_workbooks(scan_workbook_deliveries(spark, path, habitat))
    return quarantine_rejects(records_df, quarantine_path)


def workbook_inventory(deliveries: DataFrame) -> DataFrame:
    """Return a ``loaded`` or ``empty`` row per sheet and an ``unreadable`` row per corrupt file."""
    is_readable = F.col("sheet_position") > 0
    status = (
        F.when(~is_readable, "unreadable")
        .when(F.col("data_rows") > 0, "loaded")
        .otherwise("empty")
    )
    return (
        _decode_into_blocks(deliveries)
        .groupBy("file_id", "sheet_position", F.col(SHEET).alias("sheet_name"))
        .agg(
            F.max(F.array_size(F.array_remove("header", ""))).alias("header_columns"),
            F.sum(F.when(is_readable, F.size("records"))).alias("data_rows"),
        )
        .withColumn("status", status)
    )
