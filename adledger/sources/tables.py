"""Stored tables of the reporting system, read from a folder of Parquet files.

Each table is ``<folder>/<name>.parquet`` (a file or a folder of part files).
Reads are lazy: filters and column choices made later reach the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

REPORT_FILES = "report_files"
AD_REPORT_GRID = "ad_report_grid"
ORDER_REPORT_GRID = "order_report_grid"
ORDER_BOOK = "order_book"
AD_STATS = "ad_stats"
ALERT_LOG = "alert_log"
ALERT_RULES = "alert_rules"


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, name))


def report_files(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, REPORT_FILES)


def ad_report_grid(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, AD_REPORT_GRID)


def order_report_grid(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, ORDER_REPORT_GRID)


def order_book(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, ORDER_BOOK)


def ad_stats(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, AD_STATS)


def alert_log(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, ALERT_LOG)


def alert_rules(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, ALERT_RULES)
