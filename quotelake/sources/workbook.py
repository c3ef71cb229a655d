"""Reader of spreadsheet workbooks (Office Open XML) as numbered rows.

Each workbook is one binary file; the decode of its first sheet runs on an
executor (standard-library ``zipfile`` and ``xml.etree``), one file per
call, and yields one row per sheet row, blank rows included, with the
cell text of the requested columns. Shared strings, inline strings and
omitted cells are handled. The sheet is read row by row, so memory holds its
shared strings but never all of its rows.
"""

from __future__ import annotations

import io
import posixpath
import re
import zipfile
from collections.abc import Iterator
from itertools import batched
from xml.etree import ElementTree

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import IntegerType, StringType, StructField, StructType

_NS = {"m": "http://schemas.openxmlformats.org/spreadsheetml/2006/main",
       "r": "http://schemas.openxmlformats.org/officeDocument/2006/relationships",
       "p": "http://schemas.openxmlformats.org/package/2006/relationships"}
_REL_ID = "{http://schemas.openxmlformats.org/officeDocument/2006/relationships}id"
# Sheet columns of the classification workbook after its unnamed column A.
CLASSIFICATION_COLUMNS = ["sector", "subsector", "segment", "trading_name", "issuer_code",
                          "listing_segment"]
_ROWS_PER_BATCH = 10_000


def _column_index(ref: str) -> int:
    letters = re.match(r"[A-Z]+", ref).group(0)
    index = 0
    for ch in letters:
        index = index * 26 + (ord(ch) - 64)
    return index - 1


def _text(node) -> str:
    """Whole text of a string item, formatted runs joined (phonetic hints are not text)."""
    return "".join(t.text or "" for path in ("m:t", "m:r/m:t") for t in node.findall(path, _NS))


def _first_sheet_path(book: zipfile.ZipFile) -> str:
    workbook = ElementTree.fromstring(book.read("xl/workbook.xml"))
    sheet = workbook.find("m:sheets/m:sheet", _NS)
    rels = ElementTree.fromstring(book.read("xl/_rels/workbook.xml.rels"))
    for rel in rels.findall("p:Relationship", _NS):
        if rel.get("Id") == sheet.get(_REL_ID):
            target = rel.get("Target")
            return target.lstrip("/") if target.startswith("/") else posixpath.normpath(
                posixpath.join("xl", target))
    return "xl/worksheets/sheet1.xml"


def _elements(book: zipfile.ZipFile, path: str, tag: str) -> Iterator[ElementTree.Element]:
    """The elements ``tag`` of one part of the workbook, each dropped after its use."""
    name, parents = f"{{{_NS['m']}}}{tag}", []
    with book.open(path) as part:
        for event, node in ElementTree.iterparse(part, ("start", "end")):
            if event == "start":
                parents.append(node)
                continue
            parents.pop()
            if node.tag == name:
                yield node
                parents[-1].clear()


def _cell_text(cell: ElementTree.Element, shared: list[str]) -> str | None:
    kind, value = cell.get("t"), cell.findtext("m:v", None, _NS)
    if kind == "inlineStr":
        node = cell.find("m:is", _NS)
        return None if node is None else _text(node)
    return shared[int(value)] if kind == "s" and value is not None else value


def sheet_rows(content: bytes) -> Iterator[tuple[int, list[str | None]]]:
    """(row number, cell texts by column index) for every row of the first
    sheet, from row 1 to the last used row. A row ends with its last cell."""
    book = zipfile.ZipFile(io.BytesIO(content))
    strings = "xl/sharedStrings.xml"
    shared = [_text(item) for item in _elements(book, strings, "si")] if strings in book.namelist() else []
    last = 0
    for row in _elements(book, _first_sheet_path(book), "row"):
        number = int(row.get("r") or last + 1)
        yield from ((blank, []) for blank in range(last + 1, number))
        cells = {_column_index(cell.get("r")) if cell.get("r") else place: _cell_text(cell, shared)
                 for place, cell in enumerate(row.findall("m:c", _NS))}
        yield number, [cells.get(i) for i in range(max(cells, default=-1) + 1)]
        last = number


def _decoder(columns: list[str], first_column: int):
    def values(path: str, number: int, cells: list[str | None]) -> list:
        wanted = cells[first_column:first_column + len(columns)]
        return [path, number, *(text or None for text in wanted), *[None] * (len(columns) - len(wanted))]

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for path, content in zip(batch["path"], batch["content"]):
                for rows in batched(sheet_rows(bytes(content)), _ROWS_PER_BATCH):
                    yield pd.DataFrame([values(path, *row) for row in rows], columns=["source_file", "row_no", *columns])
    return run


def workbook_rows(files: DataFrame, columns: list[str] | None = None, first_column: int = 1) -> DataFrame:
    """One row per sheet row of each workbook in ``files`` (path, content):
    source_file, row_no (from 1) and the text of ``columns`` (sheet columns
    from ``first_column``, 0 = A; null when empty). Defaults read the
    classification workbook."""
    columns = columns or CLASSIFICATION_COLUMNS
    schema = StructType([StructField("source_file", StringType()),
                         StructField("row_no", IntegerType())]
                        + [StructField(c, StringType()) for c in columns])
    return files.select("path", "content").mapInPandas(_decoder(columns, first_column), schema)


def read_workbook_rows(spark: SparkSession, root: str, glob: str = "*.xlsx",
                       columns: list[str] | None = None, first_column: int = 1) -> DataFrame:
    """``workbook_rows`` of every workbook below ``root``."""
    files = (spark.read.format("binaryFile").option("recursiveFileLookup", True)
             .option("pathGlobFilter", glob).load(root))
    return workbook_rows(files, columns, first_column)
