"""Spreadsheet workbooks written by executor tasks, one per group, split at the sheet row limit.

Spark has no spreadsheet format, so rows are hash-partitioned by group and
bucket and sorted inside each partition; ``mapInPandas`` then streams each
partition into values-only ``.xlsx`` files (a zip of a few XML parts) and
yields one manifest row per file.  File names are fixed by group, bucket and
part number and written through a temporary name, so a retried task
rewrites the same files.  The output folder is a path that every executor
shares, or the URI of a store (``hdfs://``, ``s3://``), written through
``pyarrow.fs``.
"""

from __future__ import annotations

import datetime
import decimal
import math
import os
import re
import uuid
import zipfile
import zlib
from collections.abc import Iterator
from itertools import accumulate
from xml.sax.saxutils import escape

import pandas as pd
from pyarrow import fs
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Rows per sheet in the spreadsheet format, header row included.
SHEET_ROW_LIMIT = 1_048_576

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
_SHEET_TAIL = '</sheetData></worksheet>'
_ILLEGAL_XML = re.compile("[\x00-\x08\x0b\x0c\x0e-\x1f]")


def _cell(value) -> str:
    if value is None or (isinstance(value, float) and math.isnan(value)):
        return "<c/>"
    if isinstance(value, bool):
        return f'<c t="b"><v>{int(value)}</v></c>'
    if isinstance(value, (int, float, decimal.Decimal)) and not isinstance(value, bool):
        return f"<c><v>{value}</v></c>"
    if isinstance(value, (datetime.date, datetime.datetime, pd.Timestamp)):
        value = value.isoformat()
    text = escape(_ILLEGAL_XML.sub("", str(value)))
    return f'<c t="inlineStr"><is><t xml:space="preserve">{text}</t></is></c>'


def _row(values) -> str:
    return "<row>" + "".join(_cell(v) for v in values) + "</row>"


class _Book:
    def __init__(self, store: fs.FileSystem, path: str, sheet: str, header: list[str]):
        self.store, self.path, self.tmp = store, path, f"{path}.{uuid.uuid4().hex}.tmp"
        self.file = store.open_output_stream(self.tmp, compression=None)
        self.zip = zipfile.ZipFile(self.file, "w", compression=zipfile.ZIP_DEFLATED)
        self.zip.writestr("[Content_Types].xml", _CONTENT_TYPES)
        self.zip.writestr("_rels/.rels", _ROOT_RELS)
        self.zip.writestr("xl/workbook.xml", _WORKBOOK.format(name=escape(sheet or "Sheet1")))
        self.zip.writestr("xl/_rels/workbook.xml.rels", _WORKBOOK_RELS)
        self.sheet = self.zip.open("xl/worksheets/sheet1.xml", "w", force_zip64=True)
        self.sheet.write(_SHEET_HEAD.encode())
        self.sheet.write(_row(header).encode())
        self.rows = 0

    def add(self, values) -> None:
        self.sheet.write(_row(values).encode())
        self.rows += 1

    def close(self) -> None:
        self.sheet.write(_SHEET_TAIL.encode())
        self.sheet.close()
        self.zip.close()
        self.file.close()
        self.store.move(self.tmp, self.path)


def _safe(text) -> str:
    """A text as part of a file name; a checksum keeps texts apart that only differ in replaced characters."""
    name = re.sub(r"[^0-9A-Za-z._-]+", "_", str(text))
    return name if name == str(text) else f"{name}-{zlib.crc32(str(text).encode()):08x}"


def _writer(folder: str, name: str, group: str, columns: list[str], limit: int, keep_group: bool,
            headings: dict[str, str]):
    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        store, root = fs.FileSystem.from_uri(folder) if "://" in folder else (fs.LocalFileSystem(), folder)
        store.create_dir(root)
        book, key, part, done = None, object(), 0, []
        shown = [i for i, c in enumerate(columns) if keep_group or c != group]
        header = [headings.get(columns[i], columns[i]) for i in shown]
        at_group, at_bucket = columns.index(group), columns.index(_BUCKET)

        def finish():
            if book is not None:
                book.close()
                done.append((book.path, str(key[0]), int(key[1]), part, book.rows))

        for batch in batches:
            for values in zip(*[batch[c] for c in columns]):
                row_key = (values[at_group], values[at_bucket])
                if row_key != key or (book is not None and book.rows >= limit):
                    finish()
                    part = part + 1 if row_key == key else 1
                    key = row_key
                    path = os.path.join(root, f"{_safe(name)}-{_safe(key[0])}-{int(key[1]):03d}-{part:03d}.xlsx")
                    book = _Book(store, path, name, [h for h in header if h != _BUCKET])
                book.add([None if isinstance(values[i], float) and math.isnan(values[i]) else values[i]
                          for i in shown if columns[i] != _BUCKET])
        finish()
        yield pd.DataFrame(done, columns=["path", "group", "bucket", "part", "rows"])
    return write


_BUCKET = "__bucket"
MANIFEST = "path string, `group` string, bucket int, part int, rows long"


def write_workbooks(df: DataFrame, folder: str, name: str, group: str, order: list[str],
                    rows_per_sheet: int = SHEET_ROW_LIMIT - 1, keep_group: bool = False,
                    headings: dict[str, str] | None = None) -> DataFrame:
    """Write each value of ``group`` as workbooks of at most ``rows_per_sheet`` rows.

    A group is spread over ``ceil(rows / rows_per_sheet)`` hash buckets (the
    group sizes come from one small count per group), each bucket written by
    its own task, so no task gets more rows than a sheet holds, give or take
    the hash; inside a bucket rows are sorted by ``order``.  The group column
    is left out of the sheets unless ``keep_group``.  ``headings`` names columns
    otherwise in the sheets' first row.

    Returns the manifest (path, group, bucket, part, rows), computed eagerly.
    """
    if len(name) > 31:
        raise ValueError(f"sheet names have at most 31 characters: {name}")
    spark = df.sparkSession
    sizes = {r[0]: r[1] for r in df.groupBy(group).count().collect()}
    if not sizes:
        return spark.createDataFrame([], MANIFEST)
    buckets = {g: -(-n // rows_per_sheet) for g, n in sizes.items()}
    firsts = dict(zip(buckets, accumulate(buckets.values(), initial=0)))

    def of_group(numbers: dict) -> Column:
        keyed = [F.lit(x) for g, n in numbers.items() if g is not None for x in (g, n)]
        other = F.lit(numbers.get(None, 0))
        return F.coalesce(F.create_map(*keyed)[F.col(group)], other) if keyed else other

    spread = of_group(buckets)
    salted = df.withColumn(_BUCKET, F.pmod(F.xxhash64(*[F.col(f"`{c}`") for c in df.columns]), spread).cast("int"))
    columns = salted.columns
    # hashing groups and buckets to tasks would give some tasks several of them
    laid_out = (salted.repartitionById(sum(buckets.values()), of_group(firsts) + F.col(_BUCKET))
                .sortWithinPartitions(group, _BUCKET, *order))
    manifest = laid_out.mapInPandas(_writer(folder, name, group, columns, rows_per_sheet, keep_group, headings or {}),
                                    MANIFEST)
    return spark.createDataFrame(manifest.collect(), MANIFEST)


def read_workbook(path: str) -> list[list[str]]:
    """Cell texts of the first sheet of a workbook written by ``write_workbooks`` (for checks)."""
    with zipfile.ZipFile(path) as z:
        xml = z.read("xl/worksheets/sheet1.xml").decode()
    out = []
    for row in re.findall(r"<row>(.*?)</row>", xml, flags=re.S):
        cells = re.findall(r"<c(?: t=\"(\w+)\")?(?:/>|>(.*?)</c>)", row, flags=re.S)
        values = []
        for kind, body in cells:
            if not body:
                values.append(None)
            elif kind == "inlineStr":
                from xml.sax.saxutils import unescape
                values.append(unescape(re.search(r"<t[^>]*>(.*?)</t>", body, flags=re.S).group(1)))
            else:
                values.append(re.search(r"<v>(.*?)</v>", body).group(1))
        out.append(values)
    return out
