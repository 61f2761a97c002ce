"""Report files on disk -> report grids (the shape of ``ad_report_grid`` / ``order_report_grid``).

Spark lists and reads the files as binary; each is unpacked inside
``mapInArrow`` by its type, whatever the case of its extension:

* ``.csv``: every cell as exact text, with the separator that splits the
  file's first line into most cells. Row 0 is the file's own header; blank
  lines are skipped. Rows may be of any width. The text is UTF-8, or what its
  byte-order mark says.
* ``.xlsx`` and ``.xlsm``: every sheet in order, with shared and inline
  strings; gaps between cells become null.

A file of another type, or one that is damaged, gives one row with the reason
in ``problem``, so no file is passed over in silence. Header detection and
everything after it stays in Spark.
"""

from __future__ import annotations

import codecs
import csv
import io
import re
import zipfile
from collections.abc import Iterator
from xml.etree import ElementTree

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

SEPARATORS = (",", ";", "\t", "|")
WORKBOOKS = (".xlsx", ".xlsm")
ROWS_PER_BATCH = 5_000

# The marks that begin a text file, longer ones first since UTF-32's begins with UTF-16's.
BYTE_ORDER_MARKS = (
    (codecs.BOM_UTF32_LE, "utf-32"),
    (codecs.BOM_UTF32_BE, "utf-32"),
    (codecs.BOM_UTF8, "utf-8"),
    (codecs.BOM_UTF16_LE, "utf-16"),
    (codecs.BOM_UTF16_BE, "utf-16"),
)

GRID_SCHEMA = T.StructType(
    [
        T.StructField("file_path", T.StringType()),
        T.StructField("sheet_no", T.IntegerType()),
        T.StructField("sheet_name", T.StringType()),
        T.StructField("row_no", T.LongType()),
        T.StructField("cells", T.ArrayType(T.StringType())),
        T.StructField("modified_at", T.TimestampType()),
        T.StructField("problem", T.StringType()),
    ]
)
ARROW_SCHEMA = pa.schema(
    [
        ("file_path", pa.string()),
        ("sheet_no", pa.int32()),
        ("sheet_name", pa.string()),
        ("row_no", pa.int64()),
        ("cells", pa.list_(pa.string())),
        ("modified_at", pa.timestamp("us", tz="UTC")),
        ("problem", pa.string()),
    ]
)


def decoded(content: bytes) -> str:
    """The text of a file; raises ValueError where it can't be read without loss."""
    for mark, encoding in BYTE_ORDER_MARKS:
        if content.startswith(mark):
            return content.decode(encoding).removeprefix("\ufeff")
    text = content.decode("utf-8")
    if "\0" in text:
        raise ValueError("not a text file, or UTF-16 without a byte-order mark")
    return text


def separator(text: str) -> str:
    """The separator that gives the first line with text the most cells; a comma if none does."""
    lines = (line for line in io.StringIO(text, newline="") if line.strip())
    first = next(lines, "")
    return max(SEPARATORS, key=lambda sep: len(next(csv.reader([first], delimiter=sep), [])))


def csv_rows(content: bytes) -> Iterator[tuple]:
    """Yield (sheet_no, sheet_name, row_no, cells) of one CSV file."""
    text = decoded(content)
    csv.field_size_limit(max(len(text), 1 << 17))
    rows = csv.reader(io.StringIO(text, newline=""), delimiter=separator(text))
    for row_no, cells in enumerate(cells for cells in rows if cells):
        yield 0, None, row_no, cells


_NS = {"m": "http://schemas.openxmlformats.org/spreadsheetml/2006/main"}
_REL = "{http://schemas.openxmlformats.org/officeDocument/2006/relationships}id"
_COL = re.compile(r"([A-Z]+)")


def _column_index(ref: str) -> int:
    letters = _COL.match(ref).group(1)
    n = 0
    for ch in letters:
        n = n * 26 + (ord(ch) - 64)
    return n - 1


def _text(el) -> str:
    return "".join(t.text or "" for t in el.iter(f"{{{_NS['m']}}}t"))


def workbook_rows(content: bytes):
    """Yield (sheet_no, sheet_name, row_no, cells) of one workbook; row_no counts from 0."""
    with zipfile.ZipFile(io.BytesIO(content)) as z:
        names = set(z.namelist())
        shared = []
        if "xl/sharedStrings.xml" in names:
            root = ElementTree.fromstring(z.read("xl/sharedStrings.xml"))
            shared = [_text(si) for si in root.findall("m:si", _NS)]
        book = ElementTree.fromstring(z.read("xl/workbook.xml"))
        rels = ElementTree.fromstring(z.read("xl/_rels/workbook.xml.rels"))
        targets = {r.get("Id"): r.get("Target") for r in rels}
        for sheet_no, sheet in enumerate(book.find("m:sheets", _NS)):
            target = targets[sheet.get(_REL)].lstrip("/")
            path = target if target.startswith("xl/") else "xl/" + target
            root = ElementTree.fromstring(z.read(path))
            data = root.find("m:sheetData", _NS)
            for row in data.findall("m:row", _NS):
                row_no = int(row.get("r")) - 1
                cells: dict[int, str | None] = {}
                for i, c in enumerate(row.findall("m:c", _NS)):
                    ref = c.get("r")
                    col = _column_index(ref) if ref else i
                    kind = c.get("t")
                    v = c.find("m:v", _NS)
                    if kind == "inlineStr":
                        value = _text(c)
                    elif v is None:
                        value = None
                    elif kind == "s":
                        value = shared[int(v.text)]
                    elif kind == "b":
                        value = "TRUE" if v.text == "1" else "FALSE"
                    else:
                        value = v.text
                    cells[col] = value
                width = max(cells) + 1 if cells else 0
                yield sheet_no, sheet.get("name"), row_no, [cells.get(i) for i in range(width)]


def _rows(path: str, content: bytes) -> Iterator[tuple]:
    name = path.lower()
    if name.endswith(".csv"):
        return csv_rows(content)
    if name.endswith(WORKBOOKS):
        return workbook_rows(content)
    raise ValueError(f"unsupported file type: {path.rsplit('/', 1)[-1]}")


def _batch(path: str, modified, rows: list[tuple]) -> pa.RecordBatch:
    """Rows of one file: sheet_no, sheet_name, row_no, cells and problem."""
    found = list(zip(*rows)) or [()] * 5
    columns = [[path] * len(rows), *found[:4], [modified] * len(rows), found[4]]
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, ARROW_SCHEMA)], schema=ARROW_SCHEMA)


def _unpack(batches):
    for batch in batches:
        for path, content, modified in zip(*(batch.column(c) for c in ("path", "content", "modificationTime"))):
            path, modified, rows = path.as_py(), modified.as_py(), []
            try:
                for row in _rows(path, content.as_py()):
                    rows.append((*row, None))
                    if len(rows) == ROWS_PER_BATCH:
                        yield _batch(path, modified, rows)
                        rows = []
            except (ValueError, KeyError, csv.Error, zipfile.BadZipFile, ElementTree.ParseError) as error:
                rows.append((None, None, None, None, f"{type(error).__name__}: {error}"))
            yield _batch(path, modified, rows)


def read_report_files(spark: SparkSession, paths) -> DataFrame:
    """All rows of report files, and one row with a ``problem`` for each file that can't be read.

    ``paths`` are folders or files. Write the result down before using it more
    than once, since the files are unpacked anew each time.
    """
    files = spark.read.format("binaryFile").load(paths)
    return files.select("path", "content", "modificationTime").mapInArrow(_unpack, GRID_SCHEMA)


def readable(rows: DataFrame) -> DataFrame:
    """The grid rows of ``read_report_files``, without those of damaged files."""
    return rows.where("problem is null").drop("problem")


def unreadable(rows: DataFrame) -> DataFrame:
    """Files that could not be read (to the end), and why: file_path, problem."""
    return rows.where("problem is not null").select("file_path", "problem")


def as_report_tables(grid: DataFrame, kind: str) -> tuple[DataFrame, DataFrame]:
    """(report_files, grid) tables for report files read from disk.

    file_id is a 64-bit hash of the path, file_format comes from the
    extension, and both modified_at and uploaded_at are the file's
    modification time (callers with an upload log can replace uploaded_at).
    """
    name = F.regexp_extract(F.col("file_path"), r"([^/]+)$", 1)
    files = grid.groupBy("file_path").agg(F.max("modified_at").alias("modified_at")).select(
        F.xxhash64("file_path").alias("file_id"),
        name.alias("file_name"),
        F.lit(kind).alias("report_kind"),
        F.when(F.lower(name).rlike(r"\.xls[xm]$"), F.lit("xlsx")).otherwise(F.lit("csv")).alias("file_format"),
        F.col("modified_at").alias("uploaded_at"),
        "modified_at",
    )
    rows = grid.select(F.xxhash64("file_path").alias("file_id"), "sheet_no", "sheet_name", "row_no", "cells")
    return files, rows
