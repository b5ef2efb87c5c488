"""Parse sheets delivered as CSV files, each with its own header.

Spark's CSV source maps columns by position and does not expose a record's field count, so it
would silently misread files with differing schemas. Files are instead split into records and
fields with regular expressions, which keeps all processing in the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pointcount.functions.text import FALSE_STRINGS, TRUE_STRINGS
from pointcount.runtime.sizing import MIB, estimate_task_count
from pointcount.schema import (
    CELL_SCHEMA,
    HABITAT,
    REQUIRED_COLUMNS,
    SHEET,
    SHEET_DELIVERY_SCHEMA,
)
from pointcount.sources.deliveries import read_deliveries
from pointcount.sources.records import (
    CELL_SQL,
    RECORDS_PER_BLOCK,
    quarantine_rejects,
    parse_records,
)

BYTES_PER_TASK = 32 * MIB

# A quote is special only at the start of a field. Possessive quantifiers prevent backtracking, so
# matching runs in linear time and cannot overflow the stack on long fields.
_QUOTED_TEXT_PATTERN = r'(?:[^"]++|"")*+'
_QUOTED_FIELD_PATTERN = rf'(?s)\A"({_QUOTED_TEXT_PATTERN})"?(.*)'
_FIELD_PATTERN = rf'(?:"{_QUOTED_TEXT_PATTERN}"?)?+(?:[^,\r\n]++|\r(?!\n))*+'
_RECORD_PATTERN = rf"(?!\r?\n|\z|\A\uFEFF){_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+"

_CAST_EXPRESSIONS = {
    "boolean": f"""CASE WHEN lower({CELL_SQL}) IN {FALSE_STRINGS} THEN false
                        WHEN lower({CELL_SQL}) IN {TRUE_STRINGS} THEN true END""",
    "int": rf"if({CELL_SQL} RLIKE r'\A-?\d+\z', try_cast({CELL_SQL} AS int), NULL)",
    "bigint": rf"if({CELL_SQL} RLIKE r'\A-?\d+\z', try_cast({CELL_SQL} AS bigint), NULL)",
    "double": rf"if({CELL_SQL} RLIKE r'\A-?\d+(\.\d+)?\z', try_cast({CELL_SQL} AS double), NULL)",
}


def _split_records(content: Column) -> Column:
    """Split a file into record strings, header first, skipping the BOM and blank lines."""
    return F.regexp_extract_all(content, F.lit(_RECORD_PATTERN), 0)


def _unquote(field: Column) -> Column:
    quoted_text, trailing_text = (
        F.regexp_extract(field, _QUOTED_FIELD_PATTERN, group) for group in (1, 2)
    )
    text = F.concat(F.replace(quoted_text, F.lit('""'), F.lit('"')), trailing_text)
    return F.when(field.startswith('"'), text).otherwise(field)


def _split_fields(line: Column) -> Column:
    raw_fields = F.regexp_extract_all(
        F.concat(F.lit(","), line), F.lit(f",({_FIELD_PATTERN})"), 1
    )
    return F.when(line.contains('"'), F.transform(raw_fields, _unquote)).otherwise(
        F.split(line, ",")
    )


def _split_into_blocks(deliveries: DataFrame) -> DataFrame:
    """Split files into blocks and repartition them so large files are parsed in parallel."""
    block_size = RECORDS_PER_BLOCK
    blocks_sql = f"""transform(sequence(0, int(greatest(size(lines) - 2, 0) DIV {block_size})),
                         i -> slice(lines, 2 + i * {block_size}, {block_size}))"""
    sheet_name = F.regexp_replace(
        F.substring_index("file_name", "/", -1), r"\.[^.]*\z", ""
    )

    def build_record(fields: Column, index: Column) -> Column:
        error = F.when(F.size(fields) != F.size("header"), "field_count")
        record_number = F.col("block").cast("bigint") * block_size + index + 1
        return F.struct(
            record_number.alias("number"), fields.alias("fields"), error.alias("fault")
        )

    return (
        deliveries.withColumn("lines", _split_records(F.col("content")))
        .select(
            "file_id",
            "file_name",
            HABITAT,
            F.get("lines", 0).alias("header_line"),
            F.posexplode(F.expr(blocks_sql)).alias("block", "block_lines"),
        )
        .repartition(
            estimate_task_count(deliveries, BYTES_PER_TASK), "file_id", "block"
        )
        .withColumns({SHEET: sheet_name, "header": _split_fields(F.col("header_line"))})
        .withColumn(
            "records",
            F.transform(F.transform("block_lines", _split_fields), build_record),
        )
    )


def read_sheet_deliveries(
    spark: SparkSession, path: str, habitat: str | None = None
) -> DataFrame:
    """Read delivered CSV sheets from a table or directory."""
    return read_deliveries(spark, path, "csv", SHEET_DELIVERY_SCHEMA, habitat)


def parse_sheet_files(deliveries: DataFrame) -> DataFrame:
    """Parse CSV files into typed or rejected records, using the file stem as the sheet name."""
    return parse_records(_split_into_blocks(deliveries), _CAST_EXPRESSIONS)


def read_sheet_files(
    spark: SparkSession, path: str, quarantine_path: str, habitat: str | None = None
) -> DataFrame:
    """Read valid rows from a table or directory of CSV sheets and quarantine rejected records."""
    return quarantine_rejects(
        parse_sheet_files(read_sheet_deliveries(spark, path, habitat)), quarantine_path
    )


def validate_sheet_headers(deliveries: DataFrame) -> DataFrame:
    """Report each file's column and record counts, missing required columns and unknown columns.

    ``status`` is ``empty`` if there are no records, ``incomplete`` if a required column is
    missing, and ``ok`` otherwise.
    """
    header = F.coalesce(_split_fields(F.lower(F.get("lines", 0))), F.array())
    known_columns = [*CELL_SCHEMA.names, HABITAT, SHEET]
    missing_columns = F.array_except(F.lit(list(REQUIRED_COLUMNS)), "names")
    unknown_columns = F.filter("names", lambda name: ~name.isin(known_columns))
    status = (
        F.when(F.col("records") == 0, "empty")
        .when(F.col("missing_required") != "", "incomplete")
        .otherwise("ok")
    )
    return (
        deliveries.withColumn("lines", _split_records(F.col("content")))
        .withColumn("names", header)
        .select(
            "file_id",
            F.size("names").alias("header_columns"),
            F.greatest(F.size("lines") - 1, F.lit(0)).cast("bigint").alias("records"),
            F.array_join(missing_columns, ",").alias("missing_required"),
            F.array_join(unknown_columns, ",").alias("unknown_columns"),
        )
        .withColumn("status", status)
    )
