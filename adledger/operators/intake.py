"""From report grids to validated, normalized ads and order records.

``ads_records`` and ``order_records`` chain the steps: scan (per-file header
layouts joined to data rows), resolve header spellings, normalize numbers,
dates and money, then validate each row. The result keeps the columns that
order rows across uploads: a file's (modified_at, file_name) and the row's
row_no. Ties between files that share both are broken by file_id.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adledger import config
from adledger.operators.headers import AD_HEADERS, ORDER_HEADERS, resolve_ad_fields, resolve_order_fields
from adledger.operators.normalize import normalize_ads, normalize_orders
from adledger.operators.validate import validate_ads, validate_orders
from adledger.sources.grid import ADS, ORDERS, file_ranges, report_layouts, report_rows


def file_order() -> list[Column]:
    """Order in which report rows apply: file modification time, file name, then row."""
    return [F.col("modified_at"), F.col("file_name"), F.col("file_id"), F.col("row_no")]


def ad_layouts(files: DataFrame, grid: DataFrame) -> DataFrame:
    return report_layouts(grid, files, ADS)


def order_layouts(files: DataFrame, grid: DataFrame) -> DataFrame:
    return report_layouts(grid, files, ORDERS)


def ad_report_rows(files: DataFrame, grid: DataFrame) -> DataFrame:
    """Data rows of every ads report with their file's layout."""
    ranges = file_ranges(files, ADS)
    return report_rows(grid, report_layouts(grid, files, ADS, ranges=ranges), AD_HEADERS, ranges)


def order_report_rows(files: DataFrame, grid: DataFrame) -> DataFrame:
    """Data rows of every sales export with their file's layout."""
    ranges = file_ranges(files, ORDERS)
    return report_rows(grid, report_layouts(grid, files, ORDERS, ranges=ranges), ORDER_HEADERS, ranges)


def ads_records(files: DataFrame, grid: DataFrame, fx: Decimal = config.FX_SGD_TO_BDT) -> DataFrame:
    """Normalized and validated ads rows (``valid``, ``reasons``) of every ads report."""
    return validate_ads(normalize_ads(resolve_ad_fields(ad_report_rows(files, grid)), fx))


def order_records(
    files: DataFrame, grid: DataFrame, threshold: Decimal = config.ORDER_CLASS_THRESHOLD
) -> DataFrame:
    """Normalized and validated order rows of every sales export."""
    return validate_orders(normalize_orders(resolve_order_fields(order_report_rows(files, grid)), threshold))
