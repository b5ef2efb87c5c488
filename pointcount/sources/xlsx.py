"""Decode XLSX archives into cell text, the only loading step with no built-in Spark function.

This code runs on executors. Header mapping, type casting and validation are left to Spark.
"""

from __future__ import annotations

import io
import lzma
import posixpath
import zipfile
import zlib
from collections.abc import Iterable, Iterator
from itertools import islice
from xml.etree import ElementTree

import pyarrow as pa

# Cell type codes. Each record has one character per cell indicating its stored type.
NUMBER = "n"
BOOLEAN = "b"
ISO_DATE = "d"
TEXT = "s"

_RECORD_TYPE = pa.struct(
    {
        "number": pa.int64(),
        "fields": pa.list_(pa.string()),
        "kinds": pa.string(),
        "fault": pa.string(),
    }
)

BLOCK_SCHEMA = pa.schema(
    {
        "file_id": pa.int64(),
        "file_name": pa.string(),
        "location_type": pa.string(),
        "sheet_position": pa.int32(),
        "admin_unit_sheet": pa.string(),
        "counts_from_1904": pa.bool_(),
        "header": pa.list_(pa.string()),
        "records": pa.list_(_RECORD_TYPE),
    }
)

# Exceptions that zipfile and the parser raise for truncated, encrypted or non-XLSX files.
_CORRUPT_FILE_ERRORS = (
    zipfile.BadZipFile,
    zlib.error,
    lzma.LZMAError,
    ElementTree.ParseError,
    EOFError,
    LookupError,
    OSError,
    OverflowError,
    RuntimeError,
    ValueError,
)

_BYTES_PER_CHUNK = 16 * 1024
_BYTES_PER_BATCH = 8 * 1024 * 1024
_HELD_BYTES = 64 * 1024 * 1024

# Sheets can be any size, but the sheet list and shared strings are loaded fully into memory.
MAX_LOOKUP_BYTES = 512 * 1024 * 1024


def _iter_children(
    archive: zipfile.ZipFile, part: str, path: str
) -> Iterator[ElementTree.Element]:
    """Stream the children of the element at ``path``, keeping only one XML chunk in memory."""
    builder = ElementTree.TreeBuilder()
    document = builder.start("document", {})
    parser = ElementTree.XMLParser(target=builder)
    with archive.open(part) as stream:
        while chunk := stream.read(_BYTES_PER_CHUNK):
            parser.feed(chunk)
            for parent in document.findall(path):
                # The last child may continue in the next chunk.
                yield from parent[:-1]
                del parent[:-1]
    parser.close()
    for parent in document.findall(path):
        yield from parent


def _read_relationships(archive: zipfile.ZipFile, part: str) -> dict[str, str]:
    """Return the relationship targets of ``part``, keyed by both ID and type URI basename."""
    directory, name = posixpath.split(part)
    targets = {}
    for rel in _iter_children(
        archive, posixpath.join(directory, "_rels", f"{name}.rels"), "*"
    ):
        target = posixpath.normpath(
            posixpath.join(directory, rel.attrib["Target"])
        ).lstrip("/")
        targets[rel.attrib["Id"]] = targets[posixpath.basename(rel.attrib["Type"])] = (
            target
        )
    return targets


def _validate_part_size(archive: zipfile.ZipFile, part: str) -> str:
    """Return ``part``, or raise if it is too large to load. Reads stop at its declared size."""
    if (size := archive.getinfo(part).file_size) > MAX_LOOKUP_BYTES:
        raise ValueError(
            f"{part} unpacks to {size} bytes, more than {MAX_LOOKUP_BYTES}"
        )
    return part


def _extract_text(item: ElementTree.Element) -> str:
    """Extract the text of a plain or rich text string, excluding phonetic runs."""
    if len(item) == 1 and item[0].tag.endswith("}t"):
        return item[0].text or ""
    runs = [child for child in item if not child.tag.endswith("}rPh")]
    return "".join(
        node.text or "" for run in runs for node in run.iter() if node.tag[-2:] == "}t"
    )


class _ColumnIndexCache(dict):
    """Memoized mapping from column letters to zero-based indices."""

    def __missing__(self, letters: str) -> int:
        if not (len(letters) <= 3 and letters.isascii() and letters.isalpha()):
            raise ValueError(f"No such column: {letters!r}")
        digits = [int(letter, 36) - 9 for letter in reversed(letters)]
        self[letters] = sum(digit * 26**power for power, digit in enumerate(digits)) - 1
        return self[letters]


def _rows(
    archive: zipfile.ZipFile, part: str, shared_strings: list[str]
) -> Iterator[dict]:
    """Yield sheet rows as ``number``, ``fields`` and ``kinds``, starting at row 1 even if blank.

    Missing cells, empty cells and error values such as ``#N/A`` become empty strings.
    """
    column_indices = _ColumnIndexCache()
    row_number = 0
    for row in _iter_children(archive, part, "*/{*}sheetData"):
        prev_row_number = row_number
        row_number = int(row.get("r", row_number + 1))
        if prev_row_number == 0 and row_number > 1:
            yield {"number": 1, "fields": [], "kinds": ""}
        namespace = row.tag.removesuffix("row")
        value_tag = namespace + "v"
        inline_tag = namespace + "is"
        fields, cell_types = [], ""
        for cell in row:
            address = cell.get("r")
            cell_type = cell.get("t", NUMBER)
            if address and (
                skipped := column_indices[address.rstrip("0123456789")] - len(fields)
            ):
                if skipped < 0:
                    raise ValueError(f"Cell {address} is out of order")
                fields += [""] * skipped
                cell_types += TEXT * skipped
            text = "" if cell_type == "e" else cell.findtext(value_tag, "")
            if cell_type == "s" and text:
                text = shared_strings[int(text)]
            elif cell_type == "inlineStr":
                text = "".join(map(_extract_text, cell.findall(inline_tag)))
            fields.append(text)
            cell_types += (
                cell_type if cell_type in (NUMBER, BOOLEAN, ISO_DATE) else TEXT
            )
        yield {"number": row_number, "fields": fields, "kinds": cell_types}


def _iter_blocks(content: bytes, block_size: int) -> Iterator[dict]:
    """Yield a workbook's non-empty rows in blocks, with at least one (possibly empty) per sheet."""
    archive = zipfile.ZipFile(io.BytesIO(content))
    workbook_part = _read_relationships(archive, "")["officeDocument"]
    parts = _read_relationships(archive, workbook_part)
    strings_part = parts.get("sharedStrings")
    items = (
        _iter_children(archive, _validate_part_size(archive, strings_part), "*")
        if strings_part
        else []
    )
    shared_strings = [_extract_text(item) for item in items]
    workbook_xml = ElementTree.fromstring(
        archive.read(_validate_part_size(archive, workbook_part))
    )
    uses_1904_epoch = any(
        props.get("date1904") in ("1", "true")
        for props in workbook_xml.findall("{*}workbookPr")
    )
    sheets = [
        {key.rpartition("}")[2]: value for key, value in element.items()}
        for element in workbook_xml.findall("{*}sheets/{*}sheet")
    ]
    if not sheets:
        raise ValueError("The document has no sheets")
    for position, sheet in enumerate(sheets, start=1):
        rows = _rows(archive, parts[sheet["id"]], shared_strings)
        sheet_metadata = {
            "sheet_position": position,
            "admin_unit_sheet": sheet["name"],
            "counts_from_1904": uses_1904_epoch,
            "header": next(rows, {"fields": []})["fields"],
        }
        non_empty_rows = (row for row in rows if any(row["fields"]))
        yield {**sheet_metadata, "records": list(islice(non_empty_rows, block_size))}
        while records := list(islice(non_empty_rows, block_size)):
            yield {**sheet_metadata, "records": records}


def _decode_file(delivery: dict, block_size: int) -> Iterable[pa.RecordBatch]:
    """Return all blocks of a file, or a single error record if any part of it is corrupt.

    Blocks are buffered until the entire file has decoded successfully. Files that exceed the
    buffer limit are decoded again in a second pass.
    """
    content = delivery.pop("content")

    def to_record_batch(block: dict) -> pa.RecordBatch:
        return pa.RecordBatch.from_pylist([delivery | block], BLOCK_SCHEMA)

    buffer, total_bytes = [], 0
    try:
        for batch in map(to_record_batch, _iter_blocks(content, block_size)):
            total_bytes += batch.nbytes
            if total_bytes <= _HELD_BYTES:
                buffer.append(batch)
    except _CORRUPT_FILE_ERRORS as error:
        error_record = {
            "fields": [f"{type(error).__name__}: {error}"],
            "fault": "unreadable_file",
        }
        return [to_record_batch({"sheet_position": 0, "records": [error_record]})]
    return (
        buffer
        if total_bytes <= _HELD_BYTES
        else map(to_record_batch, _iter_blocks(content, block_size))
    )


def decode(
    deliveries: Iterator[pa.RecordBatch], block_size: int
) -> Iterator[pa.RecordBatch]:
    """Decode batches of workbook files into batches of blocks, one file at a time."""
    pending, pending_bytes = [], 0
    for batch in deliveries:
        for index in range(batch.num_rows):
            for block in _decode_file(batch.slice(index, 1).to_pylist()[0], block_size):
                pending.append(block)
                pending_bytes += block.nbytes
                if pending_bytes >= _BYTES_PER_BATCH:
                    yield pa.concat_batches(pending)
                    pending, pending_bytes = [], 0
    if pending:
        yield pa.concat_batches(pending)
