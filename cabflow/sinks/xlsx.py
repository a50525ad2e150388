"""Spreadsheet (XLSX) export, written in parallel by the executors.

Spark has no spreadsheet data source, so each task streams its own rows
into workbooks with ``zipfile`` and minimal sheet XML: one sheet per
workbook, a header row, at most ``MAX_DATA_ROWS`` data rows (a sheet holds
1,048,576 rows including the header), a new workbook when one fills up.
Rows never leave their task, so no machine ever holds the whole export.

Workbook names are fixed by (group, task partition, sequence), and each
workbook is written under a temporary name and renamed when complete, so a
retried task rewrites the same workbooks instead of adding copies.
"""

from __future__ import annotations

import math
import re
import sys
import zipfile
from collections.abc import Iterator

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cabflow.functions.storage import filesystem

# Data rows per sheet: the sheet row limit (1,048,576) minus the header row.
MAX_DATA_ROWS = 1_048_575

MANIFEST_TYPE = T.StructType([
    T.StructField("service", T.StringType()),
    T.StructField("workbook", T.StringType()),
    T.StructField("rows", T.LongType()),
])

# Fixed parts of a one-sheet workbook (Office Open XML).
_CONTENT_TYPES = (
    '<?xml version="1.0" encoding="UTF-8" standalone="yes"?>'
    '<Types xmlns="http://schemas.openxmlformats.org/package/2006/content-types">'
    '<Default Extension="rels" ContentType="application/vnd.openxmlformats-package.relationships+xml"/>'
    '<Default Extension="xml" ContentType="application/xml"/>'
    '<Override PartName="/xl/workbook.xml" '
    'ContentType="application/vnd.openxmlformats-officedocument.spreadsheetml.sheet.main+xml"/>'
    '<Override PartName="/xl/worksheets/sheet1.xml" '
    'ContentType="application/vnd.openxmlformats-officedocument.spreadsheetml.worksheet+xml"/>'
    '</Types>')
_ROOT_RELS = (
    '<?xml version="1.0" encoding="UTF-8" standalone="yes"?>'
    '<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">'
    '<Relationship Id="rId1" '
    'Type="http://schemas.openxmlformats.org/officeDocument/2006/relationships/officeDocument" '
    'Target="xl/workbook.xml"/></Relationships>')
_WORKBOOK = (
    '<?xml version="1.0" encoding="UTF-8" standalone="yes"?>'
    '<workbook xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main" '
    'xmlns:r="http://schemas.openxmlformats.org/officeDocument/2006/relationships">'
    '<sheets><sheet name="{name}" sheetId="1" r:id="rId1"/></sheets></workbook>')
_WORKBOOK_RELS = (
    '<?xml version="1.0" encoding="UTF-8" standalone="yes"?>'
    '<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">'
    '<Relationship Id="rId1" '
    'Type="http://schemas.openxmlformats.org/officeDocument/2006/relationships/worksheet" '
    'Target="worksheets/sheet1.xml"/></Relationships>')
_SHEET_HEAD = ('<?xml version="1.0" encoding="UTF-8" standalone="yes"?>'
               '<worksheet xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"><sheetData>')
_SHEET_TAIL = "</sheetData></worksheet>"

# Characters XML 1.0 does not allow in text.
_INVALID_XML = re.compile("[\x00-\x08\x0b\x0c\x0e-\x1f\ufffe\uffff]")

# Executors may not have this package installed; ship these functions by value.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def escape_text(s: str) -> str:
    s = _INVALID_XML.sub("", s)
    return s.replace("&", "&amp;").replace("<", "&lt;").replace(">", "&gt;")


def _text_cells(col: pd.Series) -> pd.Series:
    esc = (col.astype("string").str.replace(_INVALID_XML, "", regex=True)
           .str.replace("&", "&amp;", regex=False).str.replace("<", "&lt;", regex=False)
           .str.replace(">", "&gt;", regex=False))
    cells = '<c t="inlineStr"><is><t xml:space="preserve">' + esc + "</t></is></c>"
    return cells.fillna("<c/>").astype(object)


def _number_cells(col: pd.Series, integral: bool) -> pd.Series:
    num = pd.to_numeric(col, errors="coerce").astype("float64")
    finite = num.map(lambda v: not (math.isnan(v) or math.isinf(v)))
    if integral:
        text = num.where(finite, 0).astype("int64").astype("string")
    else:
        text = num.map(repr).astype("string")
    cells = ("<c><v>" + text + "</v></c>").astype(object)
    return cells.where(finite & col.notna(), "<c/>")


def _rows_xml(pdf: pd.DataFrame, kinds: dict[str, str]) -> pd.Series:
    out = pd.Series("<row>", index=pdf.index, dtype=object)
    for c in pdf.columns:
        kind = kinds[c]
        out = out + (_text_cells(pdf[c]) if kind == "text" else _number_cells(pdf[c], kind == "integer"))
    return out + "</row>"


class _Workbook:
    def __init__(self, fs, final: str, tmp: str, sheet: str, header: list[str]):
        self.fs, self.final, self.tmp, self.rows = fs, final, tmp, 0
        self.stream = fs.open_output_stream(tmp)
        self.zf = zipfile.ZipFile(self.stream, "w", zipfile.ZIP_DEFLATED)
        self.zf.writestr("[Content_Types].xml", _CONTENT_TYPES)
        self.zf.writestr("_rels/.rels", _ROOT_RELS)
        self.zf.writestr("xl/workbook.xml", _WORKBOOK.format(name=escape_text(sheet)[:31]))
        self.zf.writestr("xl/_rels/workbook.xml.rels", _WORKBOOK_RELS)
        self.sheet = self.zf.open("xl/worksheets/sheet1.xml", "w", force_zip64=True)
        head = "".join(f'<c t="inlineStr"><is><t>{escape_text(h)}</t></is></c>' for h in header)
        self.sheet.write((_SHEET_HEAD + "<row>" + head + "</row>").encode("utf-8"))

    def write(self, rows_xml: pd.Series) -> None:
        self.sheet.write("".join(rows_xml.tolist()).encode("utf-8"))
        self.rows += len(rows_xml)

    def close(self) -> None:
        self.sheet.write(_SHEET_TAIL.encode("utf-8"))
        self.sheet.close()
        self.zf.close()
        self.stream.close()
        self.fs.move(self.tmp, self.final)


def _writer(out_dir: str, group_col: str, columns: list[str], kinds: dict[str, str], max_rows: int):
    def write_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        from pyspark import TaskContext

        ctx = TaskContext.get()
        part, attempt = ctx.partitionId(), ctx.attemptNumber()
        fs, base = filesystem(out_dir)
        open_books: dict[str, _Workbook] = {}
        seq: dict[str, int] = {}
        done: list[tuple[str, str, int]] = []

        def new_book(group: str) -> _Workbook:
            seq[group] = seq.get(group, 0) + 1
            folder = f"{base}/{group}"
            fs.create_dir(folder, recursive=True)
            name = f"{group}-part{part:05d}-{seq[group]:04d}.xlsx"
            return _Workbook(fs, f"{folder}/{name}", f"{folder}/.{name}.attempt{attempt}.tmp", group, columns)

        for pdf in batches:
            for group, g in pdf.groupby(group_col, sort=False, dropna=False):
                group = str(group)
                rows = _rows_xml(g[columns], kinds)
                start = 0
                while start < len(rows):
                    book = open_books.get(group) or new_book(group)
                    open_books[group] = book
                    take = min(max_rows - book.rows, len(rows) - start)
                    book.write(rows.iloc[start:start + take])
                    start += take
                    if book.rows >= max_rows:
                        book.close()
                        done.append((group, book.final, book.rows))
                        del open_books[group]
        for group, book in open_books.items():
            book.close()
            done.append((group, book.final, book.rows))
        yield pd.DataFrame(done, columns=["service", "workbook", "rows"])

    return write_partition


def export_xlsx(df: DataFrame, out_dir: str, group_col: str = "service", max_rows: int = MAX_DATA_ROWS) -> DataFrame:
    """Write ``df`` as workbooks under ``out_dir/<group>/`` and return one row per
    workbook (``service``, ``workbook``, ``rows``). Lazy: the workbooks are
    written when the returned DataFrame is computed.

    Timestamps are written as 'yyyy-MM-dd HH:mm:ss' text, numbers as numeric
    cells, null as an empty cell; text is escaped for the sheet XML.
    """
    if not 1 <= max_rows <= MAX_DATA_ROWS:
        raise ValueError(f"max_rows must be between 1 and {MAX_DATA_ROWS}")
    cols, kinds = [], {}
    for f in df.schema.fields:
        c = F.col(f.name)
        if isinstance(f.dataType, (T.TimestampNTZType, T.TimestampType)):
            c = F.when(c.isNotNull(), F.format_string("%04d-%02d-%02d %02d:%02d:%02d", F.year(c), F.month(c),
                                                       F.dayofmonth(c), F.hour(c), F.minute(c), F.second(c)))
            kinds[f.name] = "text"
        elif isinstance(f.dataType, T.IntegralType):
            kinds[f.name] = "integer"
        elif isinstance(f.dataType, T.NumericType):
            kinds[f.name] = "number"
        else:
            c = c.cast("string")
            kinds[f.name] = "text"
        cols.append(c.alias(f.name))
    prepared = df.select(*cols, F.col(group_col).cast("string").alias("_group"))
    columns = [f.name for f in df.schema.fields]
    return prepared.mapInPandas(_writer(out_dir, "_group", columns, kinds, max_rows), MANIFEST_TYPE)
