"""Raw planning workbooks (.xlsx) as rows of cell texts.

Spark has no spreadsheet source, so workbooks are read as binary files and
decoded on the executors: an .xlsx file is a zip of XML parts (the workbook's
sheet list, shared strings, one part per sheet). A workbook cannot be split,
so the work is parallel across files; each file is decoded sheet by sheet with
a streaming XML parser and its rows are emitted in small batches.

The result has one row per sheet row: ``(src_file, sheet, src_row, cells)``
where ``cells`` holds the cell texts by 0-based column (null for empty cells).
Numbers keep their stored text; dates are stored as serial day numbers, which
``excel_serial_date`` turns into dates.
"""

from __future__ import annotations

import io
import posixpath
import xml.etree.ElementTree as ET
import zipfile
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

ROWS_SCHEMA = "src_file string, sheet string, src_row long, cells array<string>"

_MAIN = "{http://schemas.openxmlformats.org/spreadsheetml/2006/main}"
_REL = "{http://schemas.openxmlformats.org/officeDocument/2006/relationships}"
_PKG_REL = "{http://schemas.openxmlformats.org/package/2006/relationships}"

# Rows per emitted batch of decoded sheet rows.
BATCH_ROWS = 5000

# Day 0 of spreadsheet date serial numbers (1900 date system).
SERIAL_EPOCH = "1899-12-30"


def column_index(ref: str) -> int:
    """0-based column of a cell reference such as 'E3'."""
    n = 0
    for ch in ref:
        if ch.isalpha():
            n = n * 26 + (ord(ch.upper()) - 64)
        else:
            break
    return n - 1


def _text(el: ET.Element) -> str:
    return "".join(t.text or "" for t in el.iter(f"{_MAIN}t"))


def _sheet_parts(zf: zipfile.ZipFile) -> list[tuple[str, str]]:
    wb = ET.fromstring(zf.read("xl/workbook.xml"))
    rels = ET.fromstring(zf.read("xl/_rels/workbook.xml.rels"))
    targets = {r.get("Id"): r.get("Target") for r in rels.iter(f"{_PKG_REL}Relationship")}
    parts = []
    for s in wb.iter(f"{_MAIN}sheet"):
        target = targets[s.get(f"{_REL}id")]
        path = target.lstrip("/") if target.startswith("/") else posixpath.normpath(
            posixpath.join("xl", target))
        parts.append((s.get("name"), path))
    return parts


def _shared_strings(zf: zipfile.ZipFile) -> list[str]:
    if "xl/sharedStrings.xml" not in zf.namelist():
        return []
    root = ET.fromstring(zf.read("xl/sharedStrings.xml"))
    return [_text(si) for si in root.iter(f"{_MAIN}si")]


def _cell_value(c: ET.Element, shared: list[str]) -> str | None:
    kind = c.get("t", "n")
    if kind == "inlineStr":
        is_ = c.find(f"{_MAIN}is")
        return _text(is_) if is_ is not None else None
    v = c.find(f"{_MAIN}v")
    if v is None or v.text is None:
        return None
    if kind == "s":
        return shared[int(v.text)]
    if kind == "b":
        return "TRUE" if v.text.strip() == "1" else "FALSE"
    return v.text


def decode_workbook(content: bytes, sheet: str | None = None) -> Iterator[tuple[str, int, list]]:
    """Yield (sheet, 1-based row, cell texts) for the first or the named sheet."""
    zf = zipfile.ZipFile(io.BytesIO(content))
    parts = _sheet_parts(zf)
    if sheet is None:
        chosen = parts[:1]
    else:
        chosen = [p for p in parts if p[0] == sheet]
        if not chosen:
            raise KeyError(f"workbook has no sheet {sheet!r}")
    shared = _shared_strings(zf)
    for name, path in chosen:
        with zf.open(path) as fh:
            next_row = 1
            for _, el in ET.iterparse(fh):
                if el.tag != f"{_MAIN}row":
                    continue
                r = int(el.get("r", next_row))
                next_row = r + 1
                cells: dict[int, str | None] = {}
                pos = 0
                for c in el.iter(f"{_MAIN}c"):
                    ref = c.get("r")
                    pos = column_index(ref) if ref else pos
                    cells[pos] = _cell_value(c, shared)
                    pos += 1
                width = max(cells) + 1 if cells else 0
                yield name, r, [cells.get(i) for i in range(width)]
                el.clear()


def _decoder(sheet: str | None):
    def decode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            for path, content in zip(pdf["path"], pdf["content"]):
                out = []
                for name, r, cells in decode_workbook(bytes(content), sheet):
                    out.append((path, name, r, cells))
                    if len(out) >= BATCH_ROWS:
                        yield pd.DataFrame(out, columns=["src_file", "sheet", "src_row", "cells"])
                        out = []
                if out:
                    yield pd.DataFrame(out, columns=["src_file", "sheet", "src_row", "cells"])
    return decode


def scan_workbooks(spark: SparkSession, path_glob: str, sheet: str | None = None) -> DataFrame:
    """Rows of the first (or the named) sheet of every workbook matching ``path_glob``."""
    files = (spark.read.format("binaryFile").option("pathGlobFilter", "*.xlsx")
             .load(path_glob).select("path", "content"))
    return files.mapInPandas(_decoder(sheet), ROWS_SCHEMA)


def excel_serial_date(c: Column | str) -> Column:
    """Date of a spreadsheet serial day number held as text (null when not numeric)."""
    col = F.col(c) if isinstance(c, str) else c
    serial = col.try_cast("double")
    return F.when(serial.isNotNull(),
                  F.date_add(F.lit(SERIAL_EPOCH).cast("date"), F.floor(serial).cast("int")))
