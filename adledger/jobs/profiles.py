"""Data-quality profiles of the uploaded report files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from adledger.operators import intake as I
from adledger.operators import profiles as Q
from adledger.operators.headers import resolve_ad_fields, resolve_order_fields
from adledger.operators.normalize import normalize_ads, normalize_orders
from adledger.plans.store import new_run_dir, write_and_read
from adledger.sources import tables


def duplicate_report_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Report lines that repeat an earlier line of their file; each grid is normalized once."""
    files = tables.report_files(spark, folder)
    ads = Q.line_keys(I.ad_report_rows(files, tables.ad_report_grid(spark, folder)), "ads")
    orders = Q.line_keys(I.order_report_rows(files, tables.order_report_grid(spark, folder)), "orders")
    return Q.duplicate_lines(write_and_read(spark, ads.unionByName(orders), f"{new_run_dir(spark, 'duplicate_lines')}/keys"))


def report_total_check(spark: SparkSession, folder: str) -> DataFrame:
    """Sales exports whose total line differs from their order lines were cut off or misread."""
    files = tables.report_files(spark, folder)
    orders = normalize_orders(resolve_order_fields(I.order_report_rows(files, tables.order_report_grid(spark, folder))))
    return Q.total_line_gaps(orders, files)


def late_report_rows(spark: SparkSession, folder: str, max_lag_days: int = 1) -> DataFrame:
    records = I.order_records(tables.report_files(spark, folder), tables.order_report_grid(spark, folder))
    return Q.late_rows(records, max_lag_days)


def header_spelling_profile(spark: SparkSession, folder: str) -> DataFrame:
    files = tables.report_files(spark, folder)
    ads = Q.header_spellings(I.ad_layouts(files, tables.ad_report_grid(spark, folder)), "ads")
    orders = Q.header_spellings(I.order_layouts(files, tables.order_report_grid(spark, folder)), "orders")
    return ads.unionByName(orders)


def _ads(spark: SparkSession, folder: str):
    files, grid = tables.report_files(spark, folder), tables.ad_report_grid(spark, folder)
    return I.ad_layouts(files, grid), normalize_ads(resolve_ad_fields(I.ad_report_rows(files, grid)))


def levelless_ads_files(spark: SparkSession, folder: str) -> DataFrame:
    return Q.levelless_files(*_ads(spark, folder))


def ads_hierarchy_check(spark: SparkSession, folder: str) -> DataFrame:
    return Q.hierarchy_check(*_ads(spark, folder))


def report_upload_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Per report file: rows parsed, rows rejected (by reason) and the dates it covers."""
    files = tables.report_files(spark, folder)
    ads = I.ads_records(files, tables.ad_report_grid(spark, folder))
    orders = I.order_records(files, tables.order_report_grid(spark, folder))
    return Q.upload_audit(files, ads, orders)
