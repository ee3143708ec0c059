"""Writing tables as xlsx workbooks from the executors.

Like Spark's own file writers, each task writes its rows to its own files:
one workbook per task and split key, so no rows pass through the driver or
one task.  Sheets use inline strings, so a sheet is streamed row by row into
the zip member without a shared-string table in memory.  A sheet holds at
most 1,048,576 rows; a file that reaches ``max_rows`` data rows is closed
and the next part is started.  Files are written under a temporary name and
moved into place.  ``root`` may be any location ``pyarrow.fs`` understands.
"""

from __future__ import annotations

import datetime as dt
import numbers
import posixpath
import re
import uuid
import zipfile
from urllib.parse import quote
from collections.abc import Iterator, Sequence
from xml.sax.saxutils import escape

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MAX_SHEET_ROWS = 1_048_576

_CONTENT_TYPES = (
    '<?xml version="1.0" encoding="UTF-8" standalone="yes"?>'
    '<Types xmlns="http://schemas.openxmlformats.org/package/2006/content-types">'
    '<Default Extension="rels" ContentType="application/vnd.openxmlformats-package.relationships+xml"/>'
    '<Default Extension="xml" ContentType="application/xml"/>'
    '<Override PartName="/xl/workbook.xml" '
    'ContentType="application/vnd.openxmlformats-officedocument.spreadsheetml.sheet.main+xml"/>'
    '<Override PartName="/xl/worksheets/sheet1.xml" '
    'ContentType="application/vnd.openxmlformats-officedocument.spreadsheetml.worksheet+xml"/>'
    "</Types>"
)
_ROOT_RELS = (
    '<?xml version="1.0" encoding="UTF-8" standalone="yes"?>'
    '<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">'
    '<Relationship Id="rId1" '
    'Type="http://schemas.openxmlformats.org/officeDocument/2006/relationships/officeDocument" '
    'Target="xl/workbook.xml"/></Relationships>'
)
_WORKBOOK_RELS = (
    '<?xml version="1.0" encoding="UTF-8" standalone="yes"?>'
    '<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">'
    '<Relationship Id="rId1" '
    'Type="http://schemas.openxmlformats.org/officeDocument/2006/relationships/worksheet" '
    'Target="worksheets/sheet1.xml"/></Relationships>'
)
_ILLEGAL_XML = re.compile("[\x00-\x08\x0b\x0c\x0e-\x1f]")


def _workbook_xml(sheet: str) -> str:
    return (
        '<?xml version="1.0" encoding="UTF-8" standalone="yes"?>'
        '<workbook xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main" '
        'xmlns:r="http://schemas.openxmlformats.org/officeDocument/2006/relationships">'
        f'<sheets><sheet name="{escape(sheet, {chr(34): "&quot;"})}" sheetId="1" r:id="rId1"/></sheets></workbook>'
    )


def _column_letters(i: int) -> str:
    out = ""
    i += 1
    while i:
        i, rem = divmod(i - 1, 26)
        out = chr(65 + rem) + out
    return out


def _cell(ref: str, value) -> str:
    if value is None or (isinstance(value, float) and value != value):
        return ""
    # pandas hands over numpy scalars: numpy.bool_ is no bool, and numpy
    # integers are no int, but both are numbers.
    if isinstance(value, (bool, np.bool_)):
        return f'<c r="{ref}" t="b"><v>{int(value)}</v></c>'
    if isinstance(value, numbers.Number):
        return f'<c r="{ref}"><v>{value}</v></c>'
    if isinstance(value, (dt.datetime, pd.Timestamp)):
        value = value.isoformat(sep=" ")
    elif isinstance(value, dt.date):
        value = value.isoformat()
    text = escape(_ILLEGAL_XML.sub("", str(value)))
    return f'<c r="{ref}" t="inlineStr"><is><t xml:space="preserve">{text}</t></is></c>'


class _SheetFile:
    """One open workbook with one sheet, written row by row."""

    def __init__(self, filesystem, base: str, folder: str, sheet: str, header: Sequence[str]):
        self.filesystem, self.header = filesystem, list(header)
        name = f"part-{uuid.uuid4().hex}.xlsx"
        target_dir = posixpath.join(base, folder) if folder else base
        filesystem.create_dir(target_dir, recursive=True)
        self.target = posixpath.join(target_dir, name)
        self.temp = posixpath.join(target_dir, f".{name}.part")
        self.stream = filesystem.open_output_stream(self.temp)
        self.zip = zipfile.ZipFile(self.stream, "w", zipfile.ZIP_DEFLATED)
        self.zip.writestr("[Content_Types].xml", _CONTENT_TYPES)
        self.zip.writestr("_rels/.rels", _ROOT_RELS)
        self.zip.writestr("xl/workbook.xml", _workbook_xml(sheet))
        self.zip.writestr("xl/_rels/workbook.xml.rels", _WORKBOOK_RELS)
        self.sheet = self.zip.open("xl/worksheets/sheet1.xml", "w", force_zip64=True)
        self.sheet.write(
            b'<?xml version="1.0" encoding="UTF-8" standalone="yes"?>'
            b'<worksheet xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"><sheetData>'
        )
        self.rows = 0
        self._row(self.header)

    def _row(self, values) -> None:
        r = self.rows + 1
        cells = "".join(_cell(f"{_column_letters(i)}{r}", v) for i, v in enumerate(values))
        self.sheet.write(f'<row r="{r}">{cells}</row>'.encode("utf-8"))
        self.rows += 1

    def add(self, values) -> None:
        self._row(values)

    def close(self) -> str:
        self.sheet.write(b"</sheetData></worksheet>")
        self.sheet.close()
        self.zip.close()
        self.stream.close()
        self.filesystem.move(self.temp, self.target)
        return self.target


NULL_KEY = "__HIVE_DEFAULT_PARTITION__"


def _key_folder(column: str, key) -> str:
    """``column=value`` with the value URL-encoded, as Hive names partitions,
    so a key with ``/`` stays one folder and NULL has its own folder."""
    return f"{column}={NULL_KEY if key is None else quote(str(key), safe='')}"


def write_workbooks(
    df: DataFrame,
    root: str,
    sheet: str = "Sheet1",
    split_by: str | None = None,
    max_rows: int = MAX_SHEET_ROWS - 1,
    order_by: Sequence = (),
) -> DataFrame:
    """Write ``df`` as workbooks under ``root`` and return ``key, path, rows``
    for the files written (the result must be used once, e.g. written or
    counted, since each evaluation writes the files).

    With ``split_by``, rows are grouped into one folder per key value
    (``root/<split_by>=<value>/``, readable back with Spark's partition
    discovery); the split column is left out of the sheets.  Columns
    keep the frame's order and names as the header row; rows keep
    ``order_by`` order within each file.
    """
    from pyarrow import fs

    if not 0 < max_rows < MAX_SHEET_ROWS:
        raise ValueError("max_rows must leave room for the header in one sheet")
    header = [c for c in df.columns if c != split_by]
    staged = df
    if split_by is not None:
        staged = df.repartition(split_by).sortWithinPartitions(split_by, *order_by)
        key_col = F.col(split_by).cast("string")
    else:
        staged = df.sortWithinPartitions(*order_by) if order_by else df
        key_col = F.lit(None).cast("string")
    staged = staged.select(key_col.alias("_key"), *[F.col(c) for c in header])

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        filesystem, base = fs.FileSystem.from_uri(root)
        done: list[tuple[str | None, str, int]] = []
        current: _SheetFile | None = None
        current_key: object = object()
        for pdf in batches:
            for row in pdf.itertuples(index=False, name=None):
                key, values = row[0], row[1:]
                if current is None or key != current_key or current.rows > max_rows:
                    if current is not None:
                        done.append((current_key, current.close(), current.rows - 1))
                    folder = "" if split_by is None else _key_folder(split_by, key)
                    current, current_key = _SheetFile(filesystem, base, folder, sheet, header), key
                current.add([None if v is pd.NA else v for v in values])
        if current is not None:
            done.append((current_key, current.close(), current.rows - 1))
        yield pd.DataFrame(done, columns=["key", "path", "rows"])

    return staged.mapInPandas(run, "key string, path string, rows long")
