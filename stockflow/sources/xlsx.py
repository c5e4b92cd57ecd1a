"""Excel workbooks (``.xlsx``): the first sheet of many files as sheet rows.

A workbook cannot be split, so files are read in parallel. A file that can't
be opened gives one row with an error message and stops no other.
"""

from __future__ import annotations

import datetime as dt
import io
import re
import xml.etree.ElementTree as ET
import zipfile
from collections.abc import Iterable, Iterator
from decimal import Decimal

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

WORKBOOK_ROWS = ("path string, row_no int, arrived timestamp_ntz, cells array<string>, "
                 "estado string, mensaje string")

_NS = {"m": "http://schemas.openxmlformats.org/spreadsheetml/2006/main",
       "p": "http://schemas.openxmlformats.org/package/2006/relationships"}
_MAIN = "{" + _NS["m"] + "}"
_SHEET_LINK = "{http://schemas.openxmlformats.org/officeDocument/2006/relationships}id"
_BINARY_FILE = "path string, modificationTime timestamp, length long, content binary"
# Built-in number formats that display dates or times.
_DATE_FORMATS = {*range(14, 23), 45, 46, 47}
_EPOCH = dt.datetime(1899, 12, 30)
_MAC_EPOCH = dt.datetime(1904, 1, 1)


def _text(node: ET.Element) -> str:
    # Phonetic hints (rPh) aren't part of the text.
    runs = [node, *node.findall("m:r", _NS)]
    return "".join(t.text or "" for run in runs for t in run.findall("m:t", _NS))


def _date_styles(book: zipfile.ZipFile) -> set[int]:
    if "xl/styles.xml" not in book.namelist():
        return set()
    root = ET.fromstring(book.read("xl/styles.xml"))
    dates = set(_DATE_FORMATS)
    for fmt in root.iter(_MAIN + "numFmt"):
        shown = re.sub(r'"[^"]*"|\\.|\[[^\]]*\]', "", fmt.get("formatCode", ""))
        if re.search("[dmyhs]", shown.lower()):
            dates.add(int(fmt.get("numFmtId", -1)))
    return {i for i, xf in enumerate(root.findall("m:cellXfs/m:xf", _NS))
            if int(xf.get("numFmtId", 0)) in dates}


def _epoch(workbook: ET.Element) -> dt.datetime:
    """The day from which a workbook counts its dates."""
    settings = workbook.find("m:workbookPr", _NS)
    by_1904 = settings is not None and settings.get("date1904", "0") in ("1", "true", "on")
    return _MAC_EPOCH if by_1904 else _EPOCH


def _first_sheet(book: zipfile.ZipFile, workbook: ET.Element) -> str:
    sheet = workbook.find("m:sheets/m:sheet", _NS)
    links = ET.fromstring(book.read("xl/_rels/workbook.xml.rels")).findall("p:Relationship", _NS)
    target = {x.get("Id"): x.get("Target") for x in links}[sheet.get(_SHEET_LINK)]
    return target.lstrip("/") if target.startswith("/") else f"xl/{target}"


def _column(reference: str) -> int:
    number = 0
    for letter in re.match("[A-Z]+", reference)[0]:
        number = number * 26 + ord(letter) - 64
    return number - 1


def sheet_rows(content: bytes) -> Iterator[tuple[int, list[str | None]]]:
    """Number and cells of each row with a non-empty cell in the first sheet.

    Text is kept as it is, numbers become plain decimals and dates
    ``yyyy-MM-dd HH:mm:ss``; formulas give their stored value."""
    with zipfile.ZipFile(io.BytesIO(content)) as book:
        shared = []
        if "xl/sharedStrings.xml" in book.namelist():
            root = ET.fromstring(book.read("xl/sharedStrings.xml"))
            shared = [_text(x) for x in root.findall("m:si", _NS)]
        dates = _date_styles(book)
        workbook = ET.fromstring(book.read("xl/workbook.xml"))
        epoch = _epoch(workbook)
        sheet = ET.fromstring(book.read(_first_sheet(book, workbook)))

    def value(cell: ET.Element) -> str | None:
        kind, stored = cell.get("t", "n"), cell.findtext("m:v", None, _NS)
        if kind == "inlineStr":
            inline = cell.find("m:is", _NS)
            return None if inline is None else _text(inline) or None
        if not stored:
            return None
        if kind == "s":
            return shared[int(stored)] or None
        if kind == "b":
            return "True" if stored == "1" else "False"
        if kind == "d":
            return dt.datetime.fromisoformat(stored).strftime("%Y-%m-%d %H:%M:%S")
        if kind != "n":
            return stored
        if int(cell.get("s", 0)) in dates:
            moment = epoch + dt.timedelta(seconds=round(float(stored) * 86400))
            return moment.strftime("%Y-%m-%d %H:%M:%S")
        return format(Decimal(repr(float(stored))).normalize(), "f")

    number = 0
    for row in sheet.iter(_MAIN + "row"):
        number = int(row.get("r", number + 1))
        cells: list[str | None] = []
        for cell in row.findall("m:c", _NS):
            place = _column(cell.get("r")) if cell.get("r") else len(cells)
            cells += [None] * (place - len(cells)) + [value(cell)]
        while cells and cells[-1] is None:
            cells.pop()
        if cells:
            yield number, cells


def _read(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for i in range(batch.num_rows):
            try:
                rows = [(*r, "procesado", None) for r in sheet_rows(batch.column(2)[i].as_py() or b"")]
            except Exception as error:  # whatever is wrong with the file
                rows = [(0, None, "error", f"{type(error).__name__}: {error}")]
            if rows:
                number, cells, state, message = zip(*rows, strict=True)
                same = pa.array([i] * len(rows))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(same), pa.array(number, pa.int32()),
                     batch.column(1).take(same), pa.array(cells, pa.list_(pa.string())),
                     pa.array(state), pa.array(message, pa.string())],
                    ["path", "row_no", "arrived", "cells", "estado", "mensaje"])


def parse_workbooks(files: DataFrame) -> DataFrame:
    """Sheet rows of ``files (path, arrived, content)``, with ``estado`` and
    ``mensaje``: ``error`` and why, in row 0, for a file that can't be read."""
    return files.select("path", F.col("arrived").cast("timestamp_ntz").alias("arrived"), "content"
                        ).mapInArrow(_read, WORKBOOK_ROWS)


def _files(files: DataFrame, root: str | None) -> DataFrame:
    path = F.regexp_replace("path", "^file:/*", "/")
    if root:
        path = F.replace(path, F.lit(root.rstrip("/") + "/"), F.lit(""))
    return files.select(path.alias("path"), F.col("modificationTime").alias("arrived"), "content")


def read_workbooks(spark: SparkSession, location: str, root: str | None = None) -> DataFrame:
    """Sheet rows of every ``.xlsx`` file under ``location`` (recursively).

    With ``root``, such as the landing folder's parent, ``path`` starts below
    it, so names stay the same wherever the files are mounted."""
    return parse_workbooks(_files(
        spark.read.format("binaryFile").option("pathGlobFilter", "*.xlsx")
        .option("recursiveFileLookup", "true").load(location), root))


def stream_workbooks(spark: SparkSession, location: str, root: str | None = None,
                     files_per_batch: int = 1000) -> DataFrame:
    """A stream of the ``.xlsx`` files that land under ``location``: ``path``
    (below ``root``), ``arrived`` and ``content``."""
    return _files(
        spark.readStream.format("binaryFile").schema(_BINARY_FILE).option("pathGlobFilter", "*.xlsx")
        .option("recursiveFileLookup", "true").option("maxFilesPerTrigger", str(files_per_batch))
        .load(location), root)
