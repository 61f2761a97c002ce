"""Queries that read the uploaded report files (report_files with their grids).

They expose each step of turning a report into normalized records: which
sheet and header row a file uses, the header-keyed rows, the resolved
fields, parsed numbers and dates, money conversion and row validation.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adledger import config
from adledger.functions.dates import coerce_date
from adledger.operators import intake as I
from adledger.operators.headers import AD_FIELD_COLUMNS, ORDER_FIELD_COLUMNS, resolve_ad_fields, resolve_order_fields
from adledger.operators.normalize import (
    AD_NUMBER_FIELDS,
    NORMALIZED_AD_COLUMNS,
    NORMALIZED_ORDER_COLUMNS,
    ORDER_NUMBER_FIELDS,
    normalize_ads,
    normalize_orders,
    number_fields_long,
)
from adledger.plans import store
from adledger.sources import tables
from adledger.sources.files import as_report_tables, read_report_files, readable, unreadable
from adledger.sources.grid import payload


def _ads_inputs(spark: SparkSession, folder: str):
    return tables.report_files(spark, folder), tables.ad_report_grid(spark, folder)


def _order_inputs(spark: SparkSession, folder: str):
    return tables.report_files(spark, folder), tables.order_report_grid(spark, folder)


def _resolved_ads(spark, folder) -> DataFrame:
    return resolve_ad_fields(I.ad_report_rows(*_ads_inputs(spark, folder)))


def _resolved_orders(spark, folder) -> DataFrame:
    return resolve_order_fields(I.order_report_rows(*_order_inputs(spark, folder)))


def report_folder_totals(spark: SparkSession, ads_paths, order_paths) -> DataFrame:
    """Per report file on disk: its data rows and the taka they add up to (spend, or order amounts).

    Files without data rows count as 0. Those that can't be read, such as
    unsupported types, are left out and listed with a reason in the run's
    ``unreadable_files``.
    """
    run = store.new_run_dir(spark, "report_folder_totals")

    def totals(paths, kind: str, records, amount: str) -> tuple[DataFrame, DataFrame]:
        rows = store.write_and_read(spark, read_report_files(spark, paths), f"{run}/{kind}_files")
        files, grid = as_report_tables(readable(rows), kind)
        # A file may hold a third of all rows, which is summed up before it meets the list of files.
        found = records(files, grid).groupBy("file_id").agg(F.count(F.lit(1)).alias("data_rows"), F.sum(amount).alias("amount_bdt"))
        sums = files.join(found, "file_id", "left").select(
            "file_name",
            F.lit(kind).alias("report_kind"),
            F.coalesce("data_rows", F.lit(0)).cast("bigint").alias("data_rows"),
            F.coalesce("amount_bdt", F.lit(0)).cast("decimal(28,6)").alias("amount_bdt"),
        )
        return sums, unreadable(rows)

    ads, bad_ads = totals(ads_paths, "ads", I.ads_records, "spend_bdt")
    orders, bad_orders = totals(order_paths, "orders", I.order_records, "order_amount_bdt")
    store.write_table(bad_ads.unionByName(bad_orders), f"{run}/unreadable_files")
    return ads.unionByName(orders)


def detect_header_row(spark: SparkSession, folder: str) -> DataFrame:
    """Per ads file: the sheet to read and the header row below any preamble."""
    return I.ad_layouts(*_ads_inputs(spark, folder)).select(
        "file_id", F.col("sheet_no").cast("int").alias("sheet_no"), "header_row_no"
    )


def scan_ads_reports(spark: SparkSession, folder: str) -> DataFrame:
    """Every ads data row as a header -> cell map, using each file's own header."""
    return I.ad_report_rows(*_ads_inputs(spark, folder)).select("file_id", "row_no", payload().alias("payload"))


def scan_ads_workbooks(spark: SparkSession, folder: str) -> DataFrame:
    """Ads data rows of workbook files only, with the chosen sheet's name."""
    rows = I.ad_report_rows(*_ads_inputs(spark, folder)).where(F.col("file_format") == "xlsx")
    return rows.select("file_id", "sheet_name", "row_no", payload().alias("payload"))


def scan_order_reports(spark: SparkSession, folder: str) -> DataFrame:
    """Every sales export data row as a header -> cell map."""
    return I.order_report_rows(*_order_inputs(spark, folder)).select("file_id", "row_no", payload().alias("payload"))


def resolve_ad_headers(spark: SparkSession, folder: str) -> DataFrame:
    return _resolved_ads(spark, folder).select("file_id", "row_no", *AD_FIELD_COLUMNS)


def resolve_order_headers(spark: SparkSession, folder: str) -> DataFrame:
    return _resolved_orders(spark, folder).select("file_id", "row_no", *ORDER_FIELD_COLUMNS)


def parse_report_numbers(spark: SparkSession, folder: str) -> DataFrame:
    """One row per report data row and numeric field: its text and parsed value."""
    ads = number_fields_long(_resolved_ads(spark, folder), AD_NUMBER_FIELDS, "ads")
    orders = number_fields_long(_resolved_orders(spark, folder), ORDER_NUMBER_FIELDS, "orders")
    return ads.unionByName(orders)


def coerce_report_dates(spark: SparkSession, folder: str) -> DataFrame:
    """Report date text of every data row and the calendar date it denotes."""
    ads = _resolved_ads(spark, folder).select(
        F.lit("ads").alias("report_kind"), "file_id", "row_no", F.col("date_text").alias("text")
    )
    orders = _resolved_orders(spark, folder).select(
        F.lit("orders").alias("report_kind"), "file_id", "row_no", F.col("order_date_text").alias("text")
    )
    return ads.unionByName(orders).withColumn("date", coerce_date(F.col("text")))


def _normalized_ads(spark, folder, fx: Decimal = config.FX_SGD_TO_BDT) -> DataFrame:
    return normalize_ads(_resolved_ads(spark, folder), fx)


def convert_spend(spark: SparkSession, folder: str, fx: Decimal = config.FX_SGD_TO_BDT) -> DataFrame:
    """Spend in taka of each ads row before level gating."""
    return _normalized_ads(spark, folder, fx).select("file_id", "row_no", F.col("ungated_spend_bdt").alias("spend_bdt"))


def convert_unit_costs(spark: SparkSession, folder: str, fx: Decimal = config.FX_SGD_TO_BDT) -> DataFrame:
    return _normalized_ads(spark, folder, fx).select("file_id", "row_no", "cpm_bdt", "cost_per_conversation_bdt")


def pick_conversations(spark: SparkSession, folder: str) -> DataFrame:
    return _normalized_ads(spark, folder).select(
        "file_id", "row_no", F.col("ungated_conversations").alias("conversations")
    )


def gate_campaign_metrics(spark: SparkSession, folder: str) -> DataFrame:
    return _normalized_ads(spark, folder).select("file_id", "row_no", "is_campaign", "spend_bdt", "conversations")


def flag_prospecting(spark: SparkSession, folder: str) -> DataFrame:
    return _normalized_ads(spark, folder).select("file_id", "row_no", "is_prospecting")


def normalize_ads_reports(spark: SparkSession, folder: str, fx: Decimal = config.FX_SGD_TO_BDT) -> DataFrame:
    """Every ads data row as the normalized 17-field record."""
    return _normalized_ads(spark, folder, fx).select("file_id", "row_no", *NORMALIZED_AD_COLUMNS)


def normalize_order_reports(spark: SparkSession, folder: str) -> DataFrame:
    """Every sales export data row as a normalized order with derived columns."""
    return normalize_orders(_resolved_orders(spark, folder)).select("file_id", "row_no", *NORMALIZED_ORDER_COLUMNS)


def _quarantine(spark: SparkSession, records: DataFrame, name: str) -> None:
    run = store.new_run_dir(spark, name)
    rejected = records.where(~F.col("valid"))
    store.write_table(rejected, f"{run}/quarantine")


def validate_ad_rows(spark: SparkSession, folder: str, quarantine: bool = True) -> DataFrame:
    """Validation result per ads data row; rejected rows with their reasons go to a quarantine table."""
    records = I.ads_records(*_ads_inputs(spark, folder))
    if quarantine:
        _quarantine(spark, records.select("file_id", "file_name", "row_no", "reasons", "valid", "cells"), "validate_ad_rows")
    return records.select("file_id", "row_no", "valid", "reasons")


def validate_order_rows(spark: SparkSession, folder: str, quarantine: bool = True, strict: bool = False) -> DataFrame:
    """Validation result per order data row; rejected rows are quarantined, and strict runs fail on any."""
    from adledger.operators.validate import fail_if_rejected

    records = I.order_records(*_order_inputs(spark, folder))
    checked = records.select("file_id", "row_no", "valid", "reasons")
    if quarantine:
        _quarantine(spark, records.select("file_id", "file_name", "row_no", "reasons", "valid", "cells"), "validate_order_rows")
    if strict:
        fail_if_rejected(checked, "order reports")
    return checked



DETECT_HEADER_ROW_SQL = """
with files as (
  select file_id, file_format from report_files where report_kind = 'ads'
),
marked as (
  select file_id, sheet_no, min(row_no) as marker_row_no
  from (select file_id, sheet_no, row_no, unnest(cells) as c from ad_report_grid)
  where lower(c) like '%campaign name%'
  group by file_id, sheet_no
),
sheets as (
  select g.file_id, g.sheet_no, f.file_format,
         bool_or(coalesce(g.sheet_name = 'Raw Data Report', false)) as is_raw,
         min(g.row_no) as first_row_no
  from ad_report_grid g join files f on f.file_id = g.file_id
  group by g.file_id, g.sheet_no, f.file_format
),
ranked as (
  select s.*, m.marker_row_no,
         row_number() over (
           partition by s.file_id
           order by case when s.file_format = 'xlsx' and s.is_raw then 0 else 1 end, s.sheet_no) as rn
  from sheets s left join marked m on m.file_id = s.file_id and m.sheet_no = s.sheet_no
)
select file_id, sheet_no::int as sheet_no,
       case when file_format = 'xlsx' then coalesce(marker_row_no, first_row_no) else first_row_no end
         as header_row_no
from ranked where rn = 1
"""
