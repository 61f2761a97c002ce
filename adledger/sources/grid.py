"""Report grids: every row of every uploaded report, as arrays of cell text.

A report's meaning depends on its own header row, and headers differ from
file to file (spelling, order, extra columns). Scanning therefore reads the
grid in passes that never shuffle a file's rows to one place:

1. ``report_layouts`` aggregates row numbers per file and sheet (hash
   aggregates with partial aggregation, so a huge file does not land in one
   task) to choose the sheet and its header row, then fetches the header
   cells by joining the grid to those positions: one small row per file.
2. ``report_rows`` joins the data rows to their file's layout. The layouts
   are broadcast, ``BROADCAST_MAX_FILES`` at a time, so cells are never shuffled
   however many files there are.

Field positions are resolved once per file from its header (see
``header_positions``), so reading a field of a data row is an array lookup.
"""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adledger import config

ADS = "ads"
ORDERS = "orders"

# Layouts of this many report files are broadcast at once (a layout row holds
# one header row, well under 2 KB, so a broadcast stays below ~40 MB). More files
# are read in ranges of file ids; uploads are stored one after another, so row-group
# statistics let each range skip most of the others' rows.
BROADCAST_MAX_FILES = 20000

_FILE_COLUMNS = ("file_id", "file_name", "file_format", "uploaded_at", "modified_at")


def report_files_of(files: DataFrame, kind: str) -> DataFrame:
    """Files of one report kind with the columns that order and label them."""
    return files.where(F.col("report_kind") == kind).select(*_FILE_COLUMNS)


def _is_blank_row(cells: Column) -> Column:
    """Every cell null or empty (joining skips nulls, so only such rows join to '')."""
    return F.array_join(cells, "") == ""


def _has_marker(cells: Column, markers: Iterable[str]) -> Column:
    """Some cell contains one of ``markers`` in any case; the separator keeps matches inside one cell."""
    text = F.lower(F.array_join(cells, "\u0001"))
    return reduce(or_, [text.contains(marker) for marker in markers])


def spread(df: DataFrame) -> DataFrame:
    """Give a scan at least the cluster's default parallelism.

    Large inputs are split into many partitions by the file scan already and
    pass unchanged. A scan that yields fewer partitions than there are cores
    (for example one small file) is spread by hashing the row key, so the
    row-by-row normalization does not run in a single task.

    ``df`` needs ``file_id`` and ``row_no`` columns.
    """
    wanted = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < wanted:
        # Hashing on the row key is deterministic on retries without the
        # per-partition sort that a round-robin repartition needs for that.
        return df.repartition(wanted, "file_id", "row_no")
    return df


def per_file_join(rows: DataFrame, per_file: DataFrame, on: list[str], ranges: list[Column]) -> DataFrame:
    """Inner join of grid rows with a table of at most one row per file (and sheet), range by range."""
    parts = [rows.where(part).join(F.broadcast(per_file.where(part)), on) for part in ranges]
    return reduce(DataFrame.unionByName, parts)


def file_ranges(files: DataFrame, kind: str) -> list[Column]:
    """Conditions on ``file_id`` that part the files of a kind into ranges of about ``BROADCAST_MAX_FILES``."""
    ids = report_files_of(files, kind).select("file_id")
    parts = -(-ids.count() // max(1, BROADCAST_MAX_FILES))
    if parts < 2:
        return [F.lit(True)]
    cuts = ids.agg(F.percentile_approx("file_id", [k / parts for k in range(1, parts)], 100 * parts)).first()[0]
    cuts, file_id = sorted(set(cuts)), F.col("file_id")
    between = [(file_id > low) & (file_id <= high) for low, high in zip(cuts, cuts[1:])]
    return [file_id <= cuts[0], *between, file_id > cuts[-1]]


def _with_sheets(grid: DataFrame) -> DataFrame:
    if "sheet_no" in grid.columns:
        return grid
    return grid.withColumn("sheet_no", F.lit(0)).withColumn("sheet_name", F.lit(None).cast("string"))


def report_layouts(
    grid: DataFrame,
    files: DataFrame,
    kind: str,
    sheet_name: str = config.RAW_SHEET_NAME,
    markers: Iterable[str] | None = None,
    ranges: list[Column] | None = None,
) -> DataFrame:
    """One row per report file of ``kind`` that has grid rows.

    Columns: file metadata, ``sheet_no`` (the sheet to read), ``sheet_name``,
    ``header_row_no`` and ``header_cells``. Workbooks read the sheet named
    ``sheet_name`` when present, else their first sheet, and take as header
    the first row with a cell containing one of ``markers`` (any case; by default
    those of the report kind), else the sheet's first row. Other files read their first sheet (a CSV has only
    sheet 0) with its first row as header.

    The header rows are located with hash aggregates over row numbers only,
    then their cells are fetched by joining the grid to the (small) chosen
    header positions, so no aggregate has to carry or sort cell arrays.
    """
    kind_files = report_files_of(files, kind)
    ranges = ranges or file_ranges(files, kind)
    g = _with_sheets(grid)
    markers = markers or ((config.HEADER_MARKER,) if kind == ADS else config.ORDER_HEADER_MARKERS)
    marked = _has_marker(F.col("cells"), markers) if "sheet_no" in grid.columns else F.lit(False)
    per_sheet = g.groupBy("file_id", "sheet_no").agg(
        F.max(F.coalesce(F.col("sheet_name") == sheet_name, F.lit(False))).alias("is_raw_sheet"),
        F.min("row_no").alias("first_row_no"),
        F.min(F.when(marked, F.col("row_no"))).alias("marker_row_no"),
    )
    chosen = per_sheet.groupBy("file_id").agg(
        F.min_by(
            F.struct("sheet_no", "first_row_no", "marker_row_no"),
            F.struct((~F.col("is_raw_sheet")).alias("not_raw"), F.col("sheet_no")),
        ).alias("raw_first"),
        F.min_by(F.struct("sheet_no", "first_row_no"), F.col("sheet_no")).alias("first_sheet"),
    )
    workbook = F.col("file_format") == "xlsx"
    positions = chosen.join(kind_files, "file_id").select(
        *_FILE_COLUMNS,
        F.when(workbook, F.col("raw_first.sheet_no")).otherwise(F.col("first_sheet.sheet_no")).alias("sheet_no"),
        F.when(workbook, F.coalesce(F.col("raw_first.marker_row_no"), F.col("raw_first.first_row_no")))
        .otherwise(F.col("first_sheet.first_row_no"))
        .alias("header_row_no"),
    )
    # A sheet's name from any of its rows (a distinct over string keys, then
    # one name per sheet over the few distinct rows left).
    names = (
        g.where(F.col("sheet_name").isNotNull())
        .select("file_id", "sheet_no", "sheet_name")
        .distinct()
        .groupBy("file_id", "sheet_no")
        .agg(F.min("sheet_name").alias("sheet_name"))
    )
    header_rows = g.select(
        "file_id", "sheet_no", F.col("row_no").alias("header_row_no"), F.col("cells").alias("header_cells")
    )
    layouts = per_file_join(header_rows, positions, ["file_id", "sheet_no", "header_row_no"], ranges)
    layouts = layouts.join(names, ["file_id", "sheet_no"], "left")
    return layouts.select(*_FILE_COLUMNS, "sheet_no", "sheet_name", "header_row_no", "header_cells")


def _position_field(header: str) -> str:
    # Struct fields resolve case-insensitively, and header spellings can
    # differ only in case, so each position is stored under a hex name.
    return "h_" + header.encode("utf-8").hex()


def header_positions(header_cells: Column, headers: Iterable[str]) -> Column:
    """Struct of 0-based positions of each header text (first occurrence), null if absent."""
    fields = [F.lit(None).cast("int").alias("none")]
    for h in dict.fromkeys(headers):
        p = F.array_position(header_cells, F.lit(h))
        fields.append(F.when(p > 0, (p - 1).cast("int")).alias(_position_field(h)))
    return F.struct(*fields)


def header_entries(header_cells: Column) -> Column:
    """Array of (name, pos) for non-blank headers, first occurrence of each text only."""
    indexed = F.transform(header_cells, lambda h, i: F.struct(h.alias("name"), i.alias("pos")))
    return F.filter(
        indexed,
        lambda e: e["name"].isNotNull()
        & (e["name"] != "")
        & (F.array_position(header_cells, e["name"]) == e["pos"] + 1),
    )


def report_rows(
    grid: DataFrame, layouts: DataFrame, headers: Iterable[str], ranges: list[Column]
) -> DataFrame:
    """Data rows of each file: rows of the chosen sheet below the header, blank rows dropped.

    The result keeps ``cells`` and the layout columns; ``pos`` holds the
    positions of ``headers`` for field lookups with ``cell``. ``ranges`` are those
    of the files (``file_ranges``).
    """
    g = spread(grid if "sheet_no" in grid.columns else grid.withColumn("sheet_no", F.lit(0)))
    layout_cols = [F.col(c) for c in layouts.columns]
    lay = layouts.select(*layout_cols, header_positions(F.col("header_cells"), headers).alias("pos"))
    data = g.select("file_id", "sheet_no", "row_no", "cells").where(~_is_blank_row(F.col("cells")))
    rows = per_file_join(data, lay, ["file_id", "sheet_no"], ranges)
    return rows.where(F.col("row_no") > F.col("header_row_no"))


def cell(header: str) -> Column:
    """Cell under ``header`` in a row of ``report_rows`` (null when absent or beyond the row)."""
    return F.get(F.col("cells"), F.col("pos").getField(_position_field(header)))


def payload(cells: Column = None, header_cells: Column = None) -> Column:
    """Header text -> cell text map of a data row; positions past the row's end give no entry."""
    cells = F.col("cells") if cells is None else cells
    header_cells = F.col("header_cells") if header_cells is None else header_cells
    entries = F.filter(header_entries(header_cells), lambda e: e["pos"] < F.size(cells))
    return F.map_from_entries(F.transform(entries, lambda e: F.struct(e["name"], F.get(cells, e["pos"]))))
