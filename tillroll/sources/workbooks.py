"""Spreadsheet workbooks (Office Open XML) decoded on the executors.

A workbook is a zip of XML parts and cannot be split, so the parallelism is
across files: the table of workbook files is spread over tasks by file name
and each task decodes its files with ``zipfile`` and a streaming XML parser,
yielding Arrow batches of rows. Only what ingest needs is read: the sheet
list, shared strings and the cells of the named sheets. Serial dates are
turned into timestamps by Spark afterwards.
"""

from __future__ import annotations

import io
import posixpath
import zipfile
from collections.abc import Iterator
from xml.etree import ElementTree as ET

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.columns import normalize_name, normalize_name_col
from tillroll.sources.sheets import LINE_NAMES, WORKBOOK_SHEETS

_MAIN = "{http://schemas.openxmlformats.org/spreadsheetml/2006/main}"
_REL = "{http://schemas.openxmlformats.org/officeDocument/2006/relationships}"
_PKG_REL = "{http://schemas.openxmlformats.org/package/2006/relationships}"

# Day zero of spreadsheet serial dates.
SERIAL_EPOCH = "1899-12-30 00:00:00"

DECODED_SCHEMA = (
    "invoice string, stockcode string, description string, quantity long, "
    "invoicedate_serial double, price double, customer_id double, country string"
)
HEADER_SCHEMA = "file_name string, sheet string, position int, source_name string"

BATCH_ROWS = 10_000


def _column_index(ref: str) -> int:
    """0-based column of a cell reference such as 'AB12'."""
    index = 0
    for ch in ref:
        if not ch.isalpha():
            break
        index = index * 26 + (ord(ch.upper()) - 64)
    return index - 1


def _shared_strings(book: zipfile.ZipFile, path: str) -> list[str]:
    if path not in book.namelist():
        return []
    strings: list[str] = []
    with book.open(path) as handle:
        for _, elem in ET.iterparse(handle, events=("end",)):
            if elem.tag == f"{_MAIN}si":
                phonetic = {id(t) for r in elem.iter(f"{_MAIN}rPh") for t in r.iter(f"{_MAIN}t")}
                parts = [t.text or "" for t in elem.iter(f"{_MAIN}t") if id(t) not in phonetic]
                strings.append("".join(parts))
                elem.clear()
    return strings


def _sheet_paths(book: zipfile.ZipFile) -> dict[str, str]:
    """Sheet name -> worksheet part path."""
    rels = ET.fromstring(book.read("xl/_rels/workbook.xml.rels"))
    targets = {}
    for rel in rels.iter(f"{_PKG_REL}Relationship"):
        target = rel.get("Target", "")
        path = target.lstrip("/") if target.startswith("/") else posixpath.normpath(posixpath.join("xl", target))
        targets[rel.get("Id")] = path
    workbook = ET.fromstring(book.read("xl/workbook.xml"))
    out = {}
    for sheet in workbook.iter(f"{_MAIN}sheet"):
        out[sheet.get("name")] = targets.get(sheet.get(f"{_REL}id"))
    return out


def _cell_value(cell, strings: list[str]):
    """(kind, value) of a cell: kind 'text' or 'number'; None when empty."""
    kind = cell.get("t", "n")
    if kind == "inlineStr":
        node = cell.find(f"{_MAIN}is")
        if node is None:
            return None
        return "text", "".join(t.text or "" for t in node.iter(f"{_MAIN}t"))
    v = cell.find(f"{_MAIN}v")
    if v is None or v.text is None:
        return None
    if kind == "s":
        return "text", strings[int(v.text)]
    if kind in ("str", "e"):
        return "text", v.text
    if kind == "b":
        return "number", float(v.text)
    try:
        return "number", float(v.text)
    except ValueError:
        return "text", v.text


def _sheet_rows(book: zipfile.ZipFile, path: str, strings: list[str]) -> Iterator[dict[int, tuple]]:
    """Rows of a worksheet as {column index: (kind, value)}, in sheet order."""
    with book.open(path) as handle:
        for _, elem in ET.iterparse(handle, events=("end",)):
            if elem.tag == f"{_MAIN}row":
                row = {}
                for position, cell in enumerate(elem.iter(f"{_MAIN}c")):
                    ref = cell.get("r")
                    col = _column_index(ref) if ref else position
                    value = _cell_value(cell, strings)
                    if value is not None:
                        row[col] = value
                yield row
                elem.clear()


def _open_sheets(file_name: str, content: bytes, sheets):
    book = zipfile.ZipFile(io.BytesIO(content))
    paths = _sheet_paths(book)
    missing = [s for s in sheets if s not in paths or paths[s] is None]
    if missing:
        raise ValueError(f"workbook {file_name} lacks sheet(s): {', '.join(missing)}")
    strings = _shared_strings(book, "xl/sharedStrings.xml")
    return book, paths, strings


def _as_text(value):
    """Text of a cell; a whole number reads as its integer digits."""
    kind, v = value
    if kind == "number":
        return str(int(v)) if float(v).is_integer() else repr(v)
    return v


def _as_number(value):
    kind, v = value
    if kind == "number":
        return v
    try:
        return float(v)
    except (TypeError, ValueError):
        return None


def _as_integer(value):
    number = _as_number(value)
    if number is None or number != number:
        return None
    return int(number)


_CONVERT = {
    "invoice": _as_text,
    "stockcode": _as_text,
    "description": _as_text,
    "country": _as_text,
    "quantity": _as_integer,
    "invoicedate": _as_number,
    "price": _as_number,
    "customer_id": _as_number,
}


def _frame(rows: list[dict]) -> pd.DataFrame:
    frame = pd.DataFrame(rows, columns=list(LINE_NAMES))
    return pd.DataFrame(
        {
            "invoice": frame["invoice"].astype(object),
            "stockcode": frame["stockcode"].astype(object),
            "description": frame["description"].astype(object),
            "quantity": pd.array(frame["quantity"].tolist(), dtype="Int64"),
            "invoicedate_serial": pd.to_numeric(frame["invoicedate"], errors="coerce").astype("float64"),
            "price": pd.to_numeric(frame["price"], errors="coerce").astype("float64"),
            "customer_id": pd.to_numeric(frame["customer_id"], errors="coerce").astype("float64"),
            "country": frame["country"].astype(object),
        }
    )


def decode_lines(batches: Iterator[pd.DataFrame], sheets=WORKBOOK_SHEETS) -> Iterator[pd.DataFrame]:
    """Invoice lines of the named sheets of every workbook in the batches."""
    for batch in batches:
        for file_name, content in zip(batch["file_name"], batch["content"]):
            book, paths, strings = _open_sheets(file_name, content, sheets)
            for sheet in sheets:
                rows = _sheet_rows(book, paths[sheet], strings)
                header = next(rows, None)
                if header is None:
                    continue
                names = {}
                seen = set()
                for col, value in header.items():
                    name = normalize_name(value[1] if value[0] == "text" else _as_text(value))
                    if name in seen:
                        raise ValueError(f"workbook {file_name} sheet {sheet!r}: two headers normalise to {name!r}")
                    seen.add(name)
                    if name in _CONVERT:
                        names[col] = name
                out = []
                for row in rows:
                    record = {name: _CONVERT[name](row[col]) for col, name in names.items() if col in row}
                    out.append(record)
                    if len(out) >= BATCH_ROWS:
                        yield _frame(out)
                        out = []
                if out:
                    yield _frame(out)


def decode_headers(batches: Iterator[pd.DataFrame], sheets=WORKBOOK_SHEETS) -> Iterator[pd.DataFrame]:
    """Header cells of the named sheets of every workbook in the batches."""
    for batch in batches:
        out = []
        for file_name, content in zip(batch["file_name"], batch["content"]):
            book, paths, strings = _open_sheets(file_name, content, sheets)
            for sheet in sheets:
                header = next(_sheet_rows(book, paths[sheet], strings), None) or {}
                for col in sorted(header):
                    kind, value = header[col]
                    text = value if kind == "text" else _as_text(header[col])
                    out.append((file_name, sheet, col + 1, text))
        yield pd.DataFrame(out, columns=["file_name", "sheet", "position", "source_name"]).astype(
            {"position": "int32"}
        )


def _spread(workbooks: DataFrame, partitions: int | None) -> DataFrame:
    """Spread files over tasks only when the input has too few partitions.

    A large file table is already split by the reader, so it is decoded
    where it lies; shuffling it would move every file's bytes. A table of a
    handful of files, read as one split, is spread by file name.
    """
    files = workbooks.select("file_name", "content")
    target = partitions or workbooks.sparkSession.sparkContext.defaultParallelism
    if partitions is None and files.rdd.getNumPartitions() >= target:
        return files
    return files.repartition(target, "file_name")


def workbook_files(spark, path: str, pattern: str = "*.xlsx") -> DataFrame:
    """A folder of workbook files as a (file_name, content) table, read with
    Spark's binary file source."""
    raw = spark.read.format("binaryFile").option("pathGlobFilter", pattern).option("recursiveFileLookup", "true").load(path)
    return raw.select(F.col("path").alias("file_name"), "content")


def read_workbooks(workbooks: DataFrame, partitions: int | None = None) -> DataFrame:
    """Decode a table of workbook files (file_name, content) into raw lines.

    Dates become zone-less timestamps: the serial day count from 1899-12-30,
    its fraction the time of day, rounded to the nearest second.
    """
    decoded = _spread(workbooks, partitions).mapInPandas(decode_lines, DECODED_SCHEMA)
    seconds = F.round(F.col("invoicedate_serial") * F.lit(86400.0)).cast("bigint")
    invoicedate = F.timestamp_add("SECOND", seconds, F.lit(SERIAL_EPOCH).cast("timestamp_ntz"))
    return decoded.select(
        "invoice",
        "stockcode",
        "description",
        "quantity",
        invoicedate.alias("invoicedate"),
        "price",
        "customer_id",
        "country",
    )


def workbook_headers(workbooks: DataFrame, partitions: int | None = None) -> DataFrame:
    """Every header cell of the named sheets with its normalised name."""
    cells = _spread(workbooks, partitions).mapInPandas(decode_headers, HEADER_SCHEMA)
    return cells.withColumn("column_name", normalize_name_col("source_name"))
