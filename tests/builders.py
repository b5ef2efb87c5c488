"""Builders for small test datasets. All names, places and data errors are synthetic."""

from __future__ import annotations

import datetime as dt
import io
import math
import random
import zipfile
from collections.abc import Iterable, Mapping, Sequence
from pathlib import Path
from xml.sax.saxutils import escape, quoteattr

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from pointcount import schema
from pointcount.vocabulary import DISTURBANCE_LEVELS

TABLE_SCHEMAS = {
    "observation_archive": schema.CLEAN_SCHEMA,
    "forest_sheets": schema.SHEET_SCHEMAS["Forest"],
    "grassland_sheets": schema.SHEET_SCHEMAS["Grassland"],
    "workbook_files": schema.WORKBOOK_DELIVERY_SCHEMA,
    "edited_workbooks": schema.WORKBOOK_DELIVERY_SCHEMA,
    "sheet_files": schema.SHEET_DELIVERY_SCHEMA,
    "admin_units": schema.UNIT_SCHEMA,
    "dashboard_selections": schema.SELECTION_SCHEMA,
}

_ROW_DEFAULTS = {
    "admin_unit_code": "OAKS",
    "admin_unit_sheet": "OAKS",
    "plot_name": "OAKS-1",
    "location_type": "Forest",
    "year": 2020,
    "visit": 1,
    "observer": "Ada",
    "common_name": "Wren",
    "scientific_name": "Avis una",
    "sex": "Male",
    "distance": "<= 50 Meters",
    "temperature": 20.0,
    "humidity": 70.0,
    "disturbance": DISTURBANCE_LEVELS[0],
    "start_time": "06:00:00",
    "end_time": "06:10:00",
}


def sheet_row(**overrides) -> dict:
    """Build a raw sheet row."""
    return {**_ROW_DEFAULTS, "date": "2020-05-07", **overrides}


def record(**overrides) -> dict:
    """Build a row of the clean table."""
    return {
        **_ROW_DEFAULTS,
        "date": dt.datetime(2020, 5, 7),
        "season": "Spring",
        "month": 5,
        **overrides,
    }


def delivery(
    file_id: int, content: str | bytes, file_name: str | None = None, day: int = 1
) -> dict:
    """Build a row of a delivery table."""
    return {
        "file_id": file_id,
        "file_name": file_name or f"batch-{file_id}/OAKS.csv",
        "location_type": "Forest",
        "received_at": dt.datetime(2025, 1, day),
        "content": content,
    }


def selection(selection_id: int, **filters) -> dict:
    """Build a saved dashboard filter selection."""
    return {
        "selection_id": selection_id,
        "watchlist_only": False,
        "download": False,
        **filters,
    }


def _to_arrow_table(rows: Iterable[dict], table_schema: StructType) -> pa.Table:
    return pa.Table.from_pylist(list(rows), to_arrow_schema(table_schema))


def create_df(
    spark: SparkSession,
    rows: Iterable[dict],
    table_schema: StructType = schema.CLEAN_SCHEMA,
) -> DataFrame:
    """Create a DataFrame from rows, filling missing fields with null."""
    return spark.createDataFrame(_to_arrow_table(rows, table_schema), table_schema)


def write_rows(path: Path, rows: Iterable[dict], table_schema: StructType) -> str:
    """Write rows to a single Parquet file and return its path."""
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(_to_arrow_table(rows, table_schema), path)
    return str(path)


def write_data_folder(root: Path, **tables: Iterable[dict]) -> str:
    """Write a complete data folder, leaving unspecified tables empty."""
    for name, table_schema in TABLE_SCHEMAS.items():
        write_rows(root / f"{name}.parquet", tables.get(name, []), table_schema)
    return str(root)


def read_rows(data_dir: str, table_name: str) -> list[dict]:
    """Read a table from a data folder without using Spark."""
    return pq.read_table(Path(data_dir) / f"{table_name}.parquet").to_pylist()


class RawCell(str):
    """Raw cell XML, starting at the type attribute, for cases plain values cannot express."""


def workbook(
    sheets: Mapping[str, Sequence[Sequence]],
    shared_strings: bool = True,
    options: str = "",
) -> bytes:
    """Build an XLSX file. None skips a cell or row; parts are numbered in reverse tab order."""
    main_xmlns = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
    rel_ns = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
    string_ids: dict[str, int] = {}

    def render_cell(col_idx: int, row_num: int, value) -> str:
        col_letters = ("" if col_idx < 26 else chr(64 + col_idx // 26)) + chr(
            65 + col_idx % 26
        )
        if isinstance(value, RawCell):
            body = value
        elif isinstance(value, bool):
            body = f't="b"><v>{int(value)}</v>'
        elif not isinstance(value, str):
            body = f"><v>{value}</v>"
        elif shared_strings:
            body = f't="s"><v>{string_ids.setdefault(value, len(string_ids))}</v>'
        else:
            body = f't="inlineStr"><is><t>{escape(value)}</t></is>'
        return f'<c r="{col_letters}{row_num}" {body}</c>'

    def render_relationships(targets: Iterable[tuple[str, str]]) -> str:
        items = "".join(
            f'<Relationship Id="r{i}" Type="{rel_ns}/{rel_type}" Target="{target}"/>'
            for i, (rel_type, target) in enumerate(targets)
        )
        package_ns = "http://schemas.openxmlformats.org/package/2006/relationships"
        return f'<Relationships xmlns="{package_ns}">{items}</Relationships>'

    parts = {}
    for i, rows in enumerate(sheets.values()):
        rows_xml = "".join(
            f'<row r="{row_num}">'
            + "".join(
                render_cell(col_idx, row_num, value)
                for col_idx, value in enumerate(row)
                if value is not None
            )
            + "</row>"
            for row_num, row in enumerate(rows, start=1)
            if row is not None
        )
        part = f"xl/worksheets/sheet{len(sheets) - i}.xml"
        parts[part] = (
            f"<worksheet {main_xmlns}><sheetData>{rows_xml}</sheetData></worksheet>"
        )
    targets = [("worksheet", f"/{part}") for part in parts]
    if shared_strings:
        items = "".join(f"<si><t>{escape(text)}</t></si>" for text in string_ids)
        parts["xl/sharedStrings.xml"] = f"<sst {main_xmlns}>{items}</sst>"
        targets.append(("sharedStrings", "sharedStrings.xml"))
    sheets_xml = "".join(
        f'<sheet name={quoteattr(name)} r:id="r{i}"/>' for i, name in enumerate(sheets)
    )
    parts["xl/workbook.xml"] = (
        f'<workbook {main_xmlns} xmlns:r="{rel_ns}">{options}<sheets>{sheets_xml}</sheets></workbook>'
    )
    parts["xl/_rels/workbook.xml.rels"] = render_relationships(targets)
    parts["_rels/.rels"] = render_relationships([("officeDocument", "xl/workbook.xml")])
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for name, xml in parts.items():
            archive.writestr(name, xml)
    return buffer.getvalue()


# U+FF21 sorts before U+1F426 by code point, but after it in UTF-16.
_EDGE_CASE_NAMES = [
    None,
    "",
    " ",
    "Wren",
    "wren",
    "Écaille",
    "\uff21",
    "\U0001f426",
    *"abcdefghijklmno",
]
_FLAGS = [True, False, None]
_EDGE_CASE_VALUES = {
    "admin_unit_code": ["OAKS", "OAKS", "FENS", "oaks", "OAKS ", "ZZZZ", "*", "", None],
    "admin_unit_sheet": ["OAKS", "FENS", ""],
    "plot_name": [None, "", "P1 ", "a:b", *(f"P{i}" for i in range(12))],
    "year": [None, 2019, 2020, 2021],
    "visit": [None, 1, 2, 4, -1],
    "observer": _EDGE_CASE_NAMES[:12],
    "common_name": _EDGE_CASE_NAMES,
    "scientific_name": _EDGE_CASE_NAMES,
    "interval_length": [None, "minutes 0-3"],
    "id_method": [None, "", "Singing", "singing", "Visual"],
    "disturbance": [None, "", "Aircraft, twice", *DISTURBANCE_LEVELS[:3]],
    "temperature": [
        None,
        math.nan,
        -20.0,
        -20.5,
        -0.5,
        10.0,
        13.0,
        13.5,
        37.0,
        37.5,
        120.0,
        121.0,
    ],
    "humidity": [None, math.nan, math.inf, -1.0, 0.0, 55.0, 99.5, 100.0, 1e300],
    "sky": [None, "", ' say "hi", \\ \n twice ', "a\r\nb", "\u3000Open sky\x1f"],
    "flyover_observed": _FLAGS,
    "pif_watchlist_status": _FLAGS,
    "regional_stewardship_status": _FLAGS,
    "initial_three_min_cnt": _FLAGS,
}
_EDGE_CASE_TIMES = [
    None,
    "6:5",
    "06:00:59",
    "23:55",
    "25:10",
    "6:05 AM",
    " 6:05",
    "2021-03-14 02:30:00",
]
_EDGE_CASE_SHEET_VALUES = {
    **_EDGE_CASE_VALUES,
    "location_type": [None, "forest", "Grassland"],
    "date": [
        None,
        "?",
        "2020-02-29",
        "2021-02-29",
        "12/1/2020",
        "2021-03-14 02:30:00",
        "2020-5-7",
    ],
    "start_time": _EDGE_CASE_TIMES,
    "end_time": _EDGE_CASE_TIMES,
    "sex": [None, "", "  ", "\tMale\xa0"],
    "distance": [None, "<= 50 Meters "],
}
_EDGE_CASE_RECORD_VALUES = {
    **_EDGE_CASE_VALUES,
    "location_type": ["Forest", "Forest", "Grassland", "Grassland", "Marsh", ""],
    "admin_unit_name": [None, "The Oaks"],
    "date": [
        None,
        dt.datetime(2019, 6, 1),
        dt.datetime(2020, 6, 1),
        dt.datetime(2020, 12, 31, 23, 59, 59, 999999),
        dt.datetime(2021, 1, 1),
        dt.datetime(2021, 3, 14),
        dt.datetime(2021, 3, 14, 2, 30),
    ],
    "season": [None, "Spring", "Summer", "Winter", "Monsoon"],
    "month": [None, 3, 12],
    "month_name": [None, "March"],
    "sex": ["", "Male", "Not Recorded"],
    "distance": ["", "<= 50 Meters", "> 100 Meters", "Not Recorded"],
    "observation_duration_min": [None, 0, 10],
}


def _generate_random_rows(
    values: Mapping[str, list], count: int, seed: int
) -> list[dict]:
    rng = random.Random(seed)
    rows = [
        {name: rng.choice(pool) for name, pool in values.items()} for _ in range(count)
    ]
    return rows + rng.choices(rows[:20], k=count // 3)


def write_edge_case_folder(root: Path) -> str:
    """Write a data folder sampled from the edge-case values most likely to break a query."""
    header = ["Date", "Year", "PIF_Watchlist_Status"]
    return write_data_folder(
        root,
        observation_archive=_generate_random_rows(
            _EDGE_CASE_RECORD_VALUES, 900, seed=1
        ),
        forest_sheets=_generate_random_rows(_EDGE_CASE_SHEET_VALUES, 150, seed=2),
        grassland_sheets=_generate_random_rows(
            {**_EDGE_CASE_SHEET_VALUES, "year": [2021, 2022]}, 90, seed=3
        ),
        admin_units=[
            {"admin_unit_code": "OAKS", "admin_unit_name": " The Oaks "},
            {"admin_unit_code": "FENS", "admin_unit_name": ""},
        ],
        dashboard_selections=[
            selection(1, download=True),
            selection(2, habitats=[], download=True),
            selection(
                3, units=["OAKS", "OAKS", None, "*", ""], species=[], download=True
            ),
            selection(4, units=[], seasons=["Spring"]),
            selection(5, species=[None]),
            selection(
                6, species=["Wren", None, ""], habitats=["Forest", None, "Forest"]
            ),
            selection(-7, watchlist_only=True, seasons=["Monsoon", "Fall", "Winter"]),
        ],
        sheet_files=[
            delivery(
                1, ",".join(header) + "\n2024-05-01,2024,TRUE\n?,soon,1\n", "a/OAKS.csv"
            ),
            delivery(2, "", "a/OAKS.csv"),
            delivery(3, 'DATE,Sky\r\n5/1/2024,"x,\n""y"""\r\n\r\nshort', "FENS"),
        ],
        workbook_files=[
            delivery(
                1,
                workbook({"OAKS": [header, [45413, 2024, True]], "FENS": []}),
                "a.xlsx",
            ),
            delivery(2, b"", "b.xlsx"),
        ],
    )
