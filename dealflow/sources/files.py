"""Decoding of landed export files (CSV or workbook) into report records.

These are small per-file helpers that run inside Spark tasks (see
``dealflow.sources.landing``): Spark distributes the files, each task decodes
the files it holds. A file is either accepted with its records or rejected
with a reason, never half-read.
"""

from __future__ import annotations

import csv
import datetime as _dt
import io
import re
import sys
import zipfile
from decimal import Decimal
from xml.etree import ElementTree as ET

import pyarrow as pa
from pyspark import cloudpickle

from dealflow.schema import (
    ALTERNATIVE_HEADERS,
    MODALITIES,
    NA_TOKENS,
    RAW_FIELDS,
    SHEET_HEADERS,
    modality_column,
)

# Executors run this module's code: ship it with the task by value, so the
# workers need no installed copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Reasons a file is rejected, in the order they are checked.
EMPTY = "empty"
UNREADABLE = "unreadable"
NO_DATE = "no_date_column"
DUPLICATE = "duplicate_column"

# Header -> raw column, for CSV exports and, extended, for workbooks.
CSV_HEADERS = {**SHEET_HEADERS, "Source": "link", **{m: modality_column(m) for m in MODALITIES}}
WORKBOOK_HEADERS = {**CSV_HEADERS, **ALTERNATIVE_HEADERS}
_NA = frozenset(NA_TOKENS)


class Rejected(Exception):
    """A file that cannot be taken; ``args[0]`` is the reason."""


def file_format(path: str) -> str:
    """``csv``, ``xlsx`` or ``other`` from the extension, any case."""
    lower = path.lower()
    if lower.endswith(".csv"):
        return "csv"
    if lower.endswith(".xlsx"):
        return "xlsx"
    return "other"


def map_headers(headers: list, mapping: dict) -> dict[int, str]:
    """Column position -> raw column for the known headers. Rejects a file
    without a Date column, then one with two headers for one column."""
    positions: dict[int, str] = {}
    targets: list[str] = []
    for i, h in enumerate(headers):
        target = mapping.get(h) if isinstance(h, str) else None
        if target is not None:
            positions[i] = target
            targets.append(target)
    if "date_raw" not in targets:
        raise Rejected(NO_DATE)
    if len(set(targets)) != len(targets):
        raise Rejected(DUPLICATE)
    return positions


def read_csv_records(content: bytes) -> list[dict]:
    """Records of a CSV export as {raw column: text or None}.

    A leading byte-order mark is ignored; quoted fields keep commas, doubled
    quotes and newlines; blank lines are skipped; NA tokens become None. A
    quoted field still open at the end of the file, a record longer than the
    header, or bytes that are not UTF-8 make the file unreadable.
    """
    if not content:
        raise Rejected(EMPTY)
    try:
        text = content.decode("utf-8-sig")
    except UnicodeDecodeError as exc:
        raise Rejected(UNREADABLE) from exc
    csv.field_size_limit(max(len(text), csv.field_size_limit()))  # fields may be of any length
    try:
        rows = list(csv.reader(io.StringIO(text, newline=""), strict=True))
    except csv.Error as exc:
        if "unexpected end of data" in str(exc):
            raise Rejected(UNREADABLE) from exc
        try:
            rows = list(csv.reader(io.StringIO(text, newline="")))
        except csv.Error as again:
            raise Rejected(UNREADABLE) from again
    rows = [r for r in rows if r]
    if not rows:
        raise Rejected(UNREADABLE)
    header, data = rows[0], rows[1:]
    positions = map_headers(header, CSV_HEADERS)
    out = []
    for row in data:
        if len(row) > len(header):
            raise Rejected(UNREADABLE)
        rec = {}
        for i, target in positions.items():
            value = row[i] if i < len(row) else None
            rec[target] = None if value is None or value in _NA else value
        out.append(rec)
    return out


_MAIN = "{http://schemas.openxmlformats.org/spreadsheetml/2006/main}"
_REL = "{http://schemas.openxmlformats.org/officeDocument/2006/relationships}"
_PKG_REL = "{http://schemas.openxmlformats.org/package/2006/relationships}"
# Built-in number formats that display dates or times.
_DATE_FORMAT_IDS = set(range(14, 23)) | {45, 46, 47}
_EXCEL_EPOCH = _dt.datetime(1899, 12, 30)


def _is_date_code(code: str) -> bool:
    """True for a custom number format that shows a date or time."""
    plain = re.sub(r'"[^"]*"|\[[^\]]*\]|\\.', "", code)
    return bool(re.search(r"[dmyhs]", plain, re.IGNORECASE))


def _column_index(ref: str) -> int:
    letters = re.match(r"[A-Z]+", ref.upper()).group(0)
    n = 0
    for ch in letters:
        n = n * 26 + (ord(ch) - 64)
    return n - 1


def _number_text(raw: str, as_date: bool) -> str:
    value = float(raw)
    if as_date:
        moment = _EXCEL_EPOCH + _dt.timedelta(seconds=round(value * 86400))
        if value == int(value):
            return moment.strftime("%Y-%m-%d")
        return moment.strftime("%Y-%m-%d %H:%M:%S")
    if value.is_integer():
        return str(int(value))
    return format(Decimal(repr(value)), "f")


def _text_of(node) -> str:
    return "".join(t.text or "" for t in node.iter(f"{_MAIN}t"))


def _first_sheet_path(z: zipfile.ZipFile) -> str:
    book = ET.fromstring(z.read("xl/workbook.xml"))
    sheet = book.find(f"{_MAIN}sheets/{_MAIN}sheet")
    if sheet is None:
        raise Rejected(UNREADABLE)
    rel_id = sheet.get(f"{_REL}id")
    rels = ET.fromstring(z.read("xl/_rels/workbook.xml.rels"))
    for rel in rels.iter(f"{_PKG_REL}Relationship"):
        if rel.get("Id") == rel_id:
            target = rel.get("Target")
            return target.lstrip("/") if target.startswith("/") else "xl/" + target
    raise Rejected(UNREADABLE)


def _date_styles(z: zipfile.ZipFile) -> set[int]:
    """Indexes of cell styles that format numbers as dates."""
    if "xl/styles.xml" not in z.namelist():
        return set()
    styles = ET.fromstring(z.read("xl/styles.xml"))
    custom = {int(f.get("numFmtId")): f.get("formatCode", "")
              for f in styles.iter(f"{_MAIN}numFmt")}
    xfs = styles.find(f"{_MAIN}cellXfs")
    out = set()
    for i, xf in enumerate(xfs if xfs is not None else []):
        fmt = int(xf.get("numFmtId", "0"))
        if fmt in _DATE_FORMAT_IDS or (fmt in custom and _is_date_code(custom[fmt])):
            out.add(i)
    return out


def read_workbook_records(content: bytes) -> list[tuple[int, dict]]:
    """(record_no, record) pairs of the first sheet of a workbook.

    Row 1 holds the headers; every later row with a cell is a record numbered
    by its sheet row minus one. Strings come from the shared table or inline,
    date-formatted numbers become ``YYYY-MM-DD`` (plus the time when not
    whole), whole numbers lose the decimal point, booleans read ``TRUE`` or
    ``FALSE``, missing cells are None. Other sheets are ignored.
    """
    if not content:
        raise Rejected(EMPTY)
    try:
        z = zipfile.ZipFile(io.BytesIO(content))
        sheet_path = _first_sheet_path(z)
        shared = []
        if "xl/sharedStrings.xml" in z.namelist():
            sst = ET.fromstring(z.read("xl/sharedStrings.xml"))
            shared = [_text_of(si) for si in sst.iter(f"{_MAIN}si")]
        date_styles = _date_styles(z)
        sheet = ET.fromstring(z.read(sheet_path))
    except Rejected:
        raise
    except Exception as exc:
        raise Rejected(UNREADABLE) from exc

    rows: dict[int, dict[int, str | None]] = {}
    try:
        number = 0
        for row in sheet.iter(f"{_MAIN}row"):
            number = int(row.get("r", number + 1))  # rows and cells may leave out where they are
            column = -1
            cells: dict[int, str | None] = {}
            for cell in row.iter(f"{_MAIN}c"):
                column = _column_index(cell.get("r")) if cell.get("r") else column + 1
                kind = cell.get("t", "n")
                v = cell.find(f"{_MAIN}v")
                if kind == "inlineStr":
                    node = cell.find(f"{_MAIN}is")
                    value = _text_of(node) if node is not None else None
                elif v is None or v.text is None:
                    value = None
                elif kind == "s":
                    value = shared[int(v.text)]
                elif kind == "b":
                    value = "TRUE" if v.text.strip() in ("1", "true") else "FALSE"
                elif kind in ("str", "e"):
                    value = v.text
                else:
                    value = _number_text(v.text, int(cell.get("s", "0")) in date_styles)
                if value is not None:
                    cells[column] = value
            if cells:
                rows[number] = cells
    except Exception as exc:
        raise Rejected(UNREADABLE) from exc

    header_cells = rows.get(1, {})
    width = max(header_cells) + 1 if header_cells else 0
    header = [header_cells.get(i) for i in range(width)]
    positions = map_headers(header, WORKBOOK_HEADERS)
    out = []
    for number in sorted(rows):
        if number <= 1:
            continue
        cells = rows[number]
        out.append((number - 1, {target: cells.get(i) for i, target in positions.items()}))
    return out


PARSED_SCHEMA = (
    "path string, format string, is_file boolean, status string, reason string, records bigint, "
    "record_no bigint, " + ", ".join(f"{c} string" for c in RAW_FIELDS)
)
_ARROW_SCHEMA = pa.schema(
    [("path", pa.string()), ("format", pa.string()), ("is_file", pa.bool_()), ("status", pa.string()),
     ("reason", pa.string()), ("records", pa.int64()), ("record_no", pa.int64())]
    + [(c, pa.string()) for c in RAW_FIELDS]
)


def decode_file(path: str, content: bytes) -> tuple[str, list[tuple[int, dict]]]:
    """Format and numbered records of one landed file; raises Rejected."""
    fmt = file_format(path)
    if fmt == "csv":
        return fmt, list(enumerate(read_csv_records(content), start=1))
    if fmt == "xlsx":
        return fmt, read_workbook_records(content)
    raise Rejected(UNREADABLE)


def decode_batches(batches):
    """``mapInArrow`` body: for each batch of (path, content) rows, one status
    row per file and one row per record of each accepted file."""
    for batch in batches:
        out = []
        paths = batch.column("path").to_pylist()
        contents = batch.column("content").to_pylist()
        for path, content in zip(paths, contents):
            content = content or b""
            fmt = file_format(path)
            try:
                fmt, records = decode_file(path, content)
            except Rejected as exc:
                out.append({"path": path, "format": fmt, "is_file": True, "status": "rejected",
                            "reason": exc.args[0], "records": 0})
                continue
            out.append({"path": path, "format": fmt, "is_file": True, "status": "ok",
                        "reason": None, "records": len(records)})
            for number, rec in records:
                out.append({"path": path, "format": fmt, "is_file": False, "record_no": number, **rec})
        yield pa.RecordBatch.from_pylist(out, schema=_ARROW_SCHEMA)
