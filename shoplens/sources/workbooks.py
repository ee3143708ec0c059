"""Reading many xlsx workbooks as one table.

A workbook cannot be split, so the work is parallel across files: Spark's
binary-file source lists and reads the files, and one Python call per file
decodes the chosen sheet with ``zipfile`` and ``xml.etree`` (cell values
only: shared and inline strings, numbers, booleans, and numbers formatted as
dates).  Rows come back tagged with their file and line: ``path, row_no``,
where ``row_no`` is the 1-based line in the sheet.

Cells are read as text; cast the columns you need.  The header is the first
row after ``skip_rows``; when ``columns`` is not given, the column names are
the distinct header names found in the files, in order of first appearance.
"""

from __future__ import annotations

import datetime as dt
import io
import posixpath
import re
import zipfile
from collections.abc import Iterator, Sequence
from xml.etree import ElementTree as ET

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

NS = {
    "m": "http://schemas.openxmlformats.org/spreadsheetml/2006/main",
    "r": "http://schemas.openxmlformats.org/officeDocument/2006/relationships",
    "rel": "http://schemas.openxmlformats.org/package/2006/relationships",
}
_M = "{%s}" % NS["m"]
_R_ID = "{%s}id" % NS["r"]

# Built-in number formats that show a date or time.
DATE_FORMAT_IDS = set(range(14, 23)) | {45, 46, 47}
_EXCEL_EPOCH = dt.datetime(1899, 12, 30)


def _sheets(zf: zipfile.ZipFile) -> list[tuple[str, str]]:
    """``(name, member path)`` of each sheet, in workbook order."""
    wb = ET.fromstring(zf.read("xl/workbook.xml"))
    rels = ET.fromstring(zf.read("xl/_rels/workbook.xml.rels"))
    targets = {r.get("Id"): r.get("Target") for r in rels.findall("rel:Relationship", NS)}
    out = []
    for s in wb.findall("m:sheets/m:sheet", NS):
        target = targets.get(s.get(_R_ID), "")
        member = target.lstrip("/") if target.startswith("/") else posixpath.normpath(posixpath.join("xl", target))
        out.append((s.get("name"), member))
    return out


def _shared_strings(zf: zipfile.ZipFile) -> list[str]:
    if "xl/sharedStrings.xml" not in zf.namelist():
        return []
    root = ET.fromstring(zf.read("xl/sharedStrings.xml"))
    return ["".join(t.text or "" for t in si.iter(f"{_M}t")) for si in root.findall("m:si", NS)]


def _date_styles(zf: zipfile.ZipFile) -> set[int]:
    """Indexes of cell styles whose number format shows a date."""
    if "xl/styles.xml" not in zf.namelist():
        return set()
    root = ET.fromstring(zf.read("xl/styles.xml"))
    custom = {}
    for f in root.findall("m:numFmts/m:numFmt", NS):
        code = re.sub(r'"[^"]*"|\[[^\]]*\]', "", f.get("formatCode") or "").lower()
        custom[int(f.get("numFmtId"))] = bool(re.search(r"[dmyhs]", code))
    out = set()
    for i, xf in enumerate(root.findall("m:cellXfs/m:xf", NS)):
        fid = int(xf.get("numFmtId") or 0)
        if fid in DATE_FORMAT_IDS or custom.get(fid, False):
            out.add(i)
    return out


def _column_index(ref: str) -> int:
    n = 0
    for ch in ref:
        if ch.isalpha():
            n = n * 26 + (ord(ch.upper()) - 64)
        else:
            break
    return n - 1


def _number_text(v: str, as_date: bool) -> str:
    if as_date:
        try:
            moment = _EXCEL_EPOCH + dt.timedelta(days=float(v))
            return moment.isoformat(sep=" ", timespec="seconds").removesuffix(" 00:00:00")
        except (ValueError, OverflowError):
            return v
    if re.fullmatch(r"-?\d+\.0+", v):
        return v.split(".")[0]
    return v


def iter_rows(content: bytes, sheet: int | str = 0) -> Iterator[tuple[int, list[str | None]]]:
    """``(row number, cell texts)`` of one sheet; ``sheet`` is a 0-based
    index, a name, or ``"active"`` for the first sheet."""
    zf = zipfile.ZipFile(io.BytesIO(content))
    sheets = _sheets(zf)
    if sheet == "active":
        sheet = 0
    if isinstance(sheet, int):
        if sheet >= len(sheets):
            return
        member = sheets[sheet][1]
    else:
        found = [m for n, m in sheets if n == sheet]
        if not found:
            return
        member = found[0]
    strings = _shared_strings(zf)
    dates = _date_styles(zf)
    with zf.open(member) as fh:
        for _, el in ET.iterparse(fh):
            if el.tag != f"{_M}row":
                continue
            cells: list[str | None] = []
            for c in el.findall("m:c", NS):
                idx = _column_index(c.get("r", "")) if c.get("r") else len(cells)
                while len(cells) < idx:
                    cells.append(None)
                kind = c.get("t")
                v = c.find("m:v", NS)
                if kind == "inlineStr":
                    text = "".join(t.text or "" for t in c.iter(f"{_M}t"))
                elif v is None or v.text is None:
                    text = None
                elif kind == "s":
                    text = strings[int(v.text)]
                elif kind == "b":
                    text = "TRUE" if v.text == "1" else "FALSE"
                elif kind in ("str", "e"):
                    text = v.text
                else:
                    text = _number_text(v.text, int(c.get("s") or 0) in dates)
                cells.append(text)
            yield int(el.get("r") or 0), cells
            el.clear()


def _workbook_files(spark: SparkSession, path: str | Sequence[str]) -> DataFrame:
    paths = [path] if isinstance(path, str) else list(path)
    return (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", "*.xlsx")
        .option("recursiveFileLookup", "true")
        .load(paths)
        .select("path", "content")
    )


def list_sheets(spark: SparkSession, path: str | Sequence[str]) -> DataFrame:
    """``path, pos, sheet``: the sheet names of every workbook, in order."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            rows = []
            for p, content in zip(pdf["path"], pdf["content"]):
                names = [n for n, _ in _sheets(zipfile.ZipFile(io.BytesIO(bytes(content))))]
                rows.extend((p, i, n) for i, n in enumerate(names))
            yield pd.DataFrame(rows, columns=["path", "pos", "sheet"])

    return _workbook_files(spark, path).mapInPandas(run, "path string, pos int, sheet string")


def read_sheet_cells(
    spark: SparkSession, path: str | Sequence[str], sheet: int | str = 0, skip_rows: int = 0
) -> DataFrame:
    """``path, row_no, header, cells``: every data row of the chosen sheet
    with the header of its file, both as arrays of text.

    The first ``skip_rows`` lines of the sheet are skipped (blank lines
    count, as in a spreadsheet); the next line present is the header.
    """

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            rows = []
            for p, content in zip(pdf["path"], pdf["content"]):
                header = None
                for row_no, cells in iter_rows(bytes(content), sheet):
                    if row_no <= skip_rows:
                        continue
                    if header is None:
                        header = [c if c is not None else "" for c in cells]
                        continue
                    rows.append((p, row_no, header, cells))
            yield pd.DataFrame(rows, columns=["path", "row_no", "header", "cells"])

    return _workbook_files(spark, path).mapInPandas(
        run, "path string, row_no int, header array<string>, cells array<string>"
    )


def read_workbooks(
    spark: SparkSession,
    path: str | Sequence[str],
    sheet: int | str = 0,
    skip_rows: int = 0,
    columns: Sequence[str] | None = None,
) -> DataFrame:
    """``path, row_no`` and one text column per header name.

    A column missing from a file's header is NULL for its rows.  Without
    ``columns``, one small job finds the distinct header names first.
    """
    cells = read_sheet_cells(spark, path, sheet, skip_rows)
    if columns is None:
        names = (
            cells.select(F.posexplode("header").alias("i", "name")).groupBy("name").agg(F.min("i").alias("i"))
            .orderBy("i", "name").collect()
        )
        columns = [r["name"] for r in names]
    picks = [
        F.try_element_at(F.col("cells"), F.array_position(F.col("header"), F.lit(name)).cast("int")).alias(name)
        for name in columns
    ]
    return cells.select("path", "row_no", *[F.when(F.array_contains("header", n), p).alias(n) for n, p in zip(columns, picks)])
