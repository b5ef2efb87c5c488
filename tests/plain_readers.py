"""Unoptimized pure-Python reference readers for delivered files, used to verify the Spark readers."""

from __future__ import annotations

import csv
import datetime as dt
import io
import re
import zipfile
from xml.etree import ElementTree

from pointcount.schema import CELL_SCHEMA, RAW_SCHEMA

COLUMN_TYPES = {field.name: field.dataType.simpleString() for field in CELL_SCHEMA}
INTEGER_BITS = {"int": 31, "bigint": 63}
BOOLEAN_VALUES = {
    "true": True,
    "1": True,
    "1.0": True,
    "false": False,
    "0": False,
    "0.0": False,
}


def get_latest_deliveries(deliveries: list[dict]) -> list[dict]:
    """Return the latest delivery for each file name."""
    sorted_deliveries = sorted(
        deliveries, key=lambda file: (file["received_at"], file["file_id"])
    )
    return list({file["file_name"]: file for file in sorted_deliveries}.values())


def _build_row(file: dict, sheet: str, values: dict) -> tuple:
    codes = [values.get("npstaxoncode"), values.get("taxoncode")]
    values["taxon_code"] = next((code for code in codes if code is not None), None)
    values |= {"location_type": file["location_type"], "admin_unit_sheet": sheet}
    return (file["file_id"], *(values.get(name) for name in RAW_SCHEMA.names))


def parse_csv_records(file: dict) -> tuple[list[str], list[list[str]]]:
    """Parse a CSV delivery into its lowercased header and data records."""
    buffer = io.StringIO(file["content"].removeprefix("\ufeff"), newline="")
    header, *records = [record for record in csv.reader(buffer) if record] or [[]]
    return [name.lower() for name in header], records


def _parse_csv_value(dtype: str, text: str):
    if dtype == "boolean":
        return BOOLEAN_VALUES.get(text.lower())
    if dtype == "double":
        return float(text) if re.fullmatch(r"-?[0-9]+(\.[0-9]+)?", text) else None
    if dtype in INTEGER_BITS:
        is_valid = (
            re.fullmatch("-?[0-9]+", text)
            and -(2 ** INTEGER_BITS[dtype]) <= int(text) < 2 ** INTEGER_BITS[dtype]
        )
        return int(text) if is_valid else None
    return text


def read_csv_deliveries(deliveries: list[dict]) -> tuple[list[tuple], list[tuple]]:
    """Read CSV deliveries and return the accepted and rejected rows.

    Rejected rows contain ``file_id, record_number, reason, column_name, value``.
    """
    accepted, rejected = [], []
    for file in deliveries:
        header, records = parse_csv_records(file)
        sheet = file["file_name"].rpartition("/")[2].rsplit(".", 1)[0]
        for record_number, record in enumerate(records, start=1):
            if len(record) != len(header):
                rejected.append(
                    (file["file_id"], record_number, "field_count", None, None)
                )
                continue
            raw_values = {
                name: record[header.index(name)]
                for name in header
                if name in COLUMN_TYPES
            }
            values = {
                name: _parse_csv_value(COLUMN_TYPES[name], text)
                for name, text in raw_values.items()
                if text
            }
            errors = [
                (
                    "flag" if COLUMN_TYPES[name] == "boolean" else "number",
                    name,
                    raw_values[name],
                )
                for name, value in values.items()
                if value is None
            ]
            if errors:
                rejected.append(
                    (
                        file["file_id"],
                        record_number,
                        *min(errors, key=lambda error: error[0]),
                    )
                )
            else:
                accepted.append(_build_row(file, sheet, values))
    return accepted, rejected


def parse_workbook_sheets(file: dict) -> dict[str, list[dict]] | None:
    """Return the rows of each sheet, or None if the file is not a ZIP archive.

    Rows start at row 1 and map column letters to Python values.
    """
    if not zipfile.is_zipfile(io.BytesIO(file["content"])):
        return None
    archive = zipfile.ZipFile(io.BytesIO(file["content"]))
    parts = {
        name: ElementTree.fromstring(archive.read(name)) for name in archive.namelist()
    }
    shared_strings = [
        "".join(item.itertext()) for item in parts.get("xl/sharedStrings.xml", [])
    ]
    targets = {
        rel.get("Id"): rel.get("Target") for rel in parts["xl/_rels/workbook.xml.rels"]
    }
    converters = {
        "s": lambda i: shared_strings[int(i)],
        "b": "1".__eq__,
        "n": float,
        "e": lambda _: "",
    }

    def read_cell(cell):
        text = "".join(
            t
            for child in cell
            if not child.tag.endswith("}f")
            for t in child.itertext()
        )
        return text and converters.get(cell.get("t", "n"), str)(text)

    sheets = {}
    for sheet in parts["xl/workbook.xml"].iterfind(".//{*}sheet"):
        rel_id = next(value for key, value in sheet.items() if key.endswith("}id"))
        rows = sheets[sheet.get("name")] = []
        for cell in parts[f"xl/{targets[rel_id]}"].iterfind(".//{*}c"):
            col_ref, row_number = re.fullmatch(r"(\D+)(\d+)", cell.get("r")).groups()
            rows += [{} for _ in range(len(rows), int(row_number))]
            if read_cell(cell) != "":
                rows[-1][col_ref] = read_cell(cell)
    return sheets


def _get_workbook_epoch(file: dict) -> dt.datetime:
    workbook_xml = zipfile.ZipFile(io.BytesIO(file["content"])).read("xl/workbook.xml")
    uses_1904_epoch = re.search(b'date1904="(1|true)"', workbook_xml)
    return dt.datetime(1904, 1, 1) if uses_1904_epoch else dt.datetime(1899, 12, 30)


def _parse_cell_value(column_name: str, value, epoch: dt.datetime):
    dtype = COLUMN_TYPES[column_name]
    is_number = isinstance(value, float)
    if dtype == "boolean":
        return bool(value) if value in (0, 1) else None
    if dtype in INTEGER_BITS:
        is_valid = (
            is_number
            and value.is_integer()
            and -(2 ** INTEGER_BITS[dtype]) <= value < 2 ** INTEGER_BITS[dtype]
        )
        return int(value) if is_valid else None
    if dtype == "double":
        return value if is_number else None
    if is_number:
        timestamp = epoch + dt.timedelta(seconds=round(value * 86400))
        return str(timestamp.time() if value < 1 else timestamp)
    return value


def read_workbook_deliveries(deliveries: list[dict]) -> tuple[list[tuple], list[tuple]]:
    """Read workbook deliveries and return the accepted and rejected rows.

    Rejected rows contain the file ID, file name, sheet, row number, reason, column and value.
    """
    accepted, rejected = [], []
    for file in deliveries:
        source = (file["file_id"], file["file_name"])
        sheets = parse_workbook_sheets(file)
        if sheets is None:
            rejected.append((*source, None, None, "unreadable_file", None, None))
        for sheet, rows in (sheets or {}).items():
            header, epoch = rows[0] if rows else {}, _get_workbook_epoch(file)
            col_refs = {
                name.lower(): col_ref for col_ref, name in reversed(header.items())
            }
            col_names = {
                col_ref: name
                for name, col_ref in col_refs.items()
                if name in COLUMN_TYPES
            }
            for row_number, row in enumerate(rows[1:], start=2):
                cells = {
                    col_names[col_ref]: value
                    for col_ref, value in row.items()
                    if col_ref in col_names
                }
                values = {
                    name: _parse_cell_value(name, value, epoch)
                    for name, value in cells.items()
                }
                errors = [
                    (
                        "flag" if COLUMN_TYPES[name] == "boolean" else "number",
                        name,
                        cells[name],
                    )
                    for name, value in values.items()
                    if value is None
                ]
                if errors:
                    rejected.append(
                        (
                            *source,
                            sheet,
                            row_number,
                            *min(errors, key=lambda error: error[0]),
                        )
                    )
                elif row:
                    accepted.append(_build_row(file, sheet, values))
    return accepted, rejected
