"""Queries about how uploads changed the stored tables over time, and about undoing them."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adledger.functions.dates import utc_date
from adledger.jobs import uploads
from adledger.operators import history as H
from adledger.operators import kpis as K
from adledger.plans import batch as B
from adledger.plans import ingest as P
from adledger.plans import store
from adledger.sources import tables

RETRACTED_DAY = dt.date(2025, 11, 12)
COMPARED = ("revenue_bdt", "orders", "ad_spend_bdt")


def order_day_revisions(spark: SparkSession, folder: str) -> DataFrame:
    """How each order date's revenue and orders changed with each day of uploads."""
    records = uploads.staged_order_records(spark, folder, store.new_run_dir(spark, "order_day_revisions"))
    return H.order_day_revisions(tables.order_book(spark, folder), records)


def order_status_changes(spark: SparkSession, folder: str) -> DataFrame:
    """How often orders went from one status to another across uploads."""
    records = uploads.staged_order_records(spark, folder, store.new_run_dir(spark, "order_status_changes"))
    return H.order_status_changes(tables.order_book(spark, folder), records)


def changed_days(old: DataFrame, new: DataFrame) -> DataFrame:
    """Dates whose revenue, orders or ad spend differ between two sets of KPI rows."""

    def side(kpis: DataFrame, name: str) -> DataFrame:
        return kpis.select("date", F.struct(*COMPARED).alias(name))

    both = side(old, "old").join(side(new, "new"), "date", "full").where(~F.col("old").eqNullSafe(F.col("new")))
    return both.select("date", *[F.col(side)[c].alias(f"{side}_{c}") for c in COMPARED for side in ("old", "new")])


def retract_uploads(spark: SparkSession, folder: str, upload_date: dt.date = RETRACTED_DAY, table_dir: str | None = None) -> DataFrame:
    """Rebuild the tables without the report files of one upload date; returns the dates that change.

    Each key takes the last valid row that the other files give it, or else its
    stored row. KPI and score rows are rewritten for the changed dates only, and
    go where a date is left without facts. With ``table_dir`` the new tables
    replace those that earlier jobs committed there.
    """
    now = P.as_timestamp(uploads.upload_time(spark, folder))
    held = store.job_tables(spark, "retract_uploads", table_dir)
    run = held.new_version()
    ads_rec, ord_rec = uploads.staged_ads_records(spark, folder, run), uploads.staged_order_records(spark, folder, run)
    stays = ~utc_date(F.col("uploaded_at")).eqNullSafe(F.lit(upload_date))

    def merged(name: str, wanted) -> tuple[DataFrame, DataFrame]:
        ads = store.write_and_read(spark, B.ads_updates(ads_rec.where(wanted)), f"{run}/{name}_ads_updates")
        orders = store.write_and_read(spark, B.order_updates(ord_rec.where(wanted)), f"{run}/{name}_order_updates")
        ads = B.merge_ads(tables.ad_stats(spark, folder), None, now, ads)
        return ads, B.merge_orders(tables.order_book(spark, folder), None, now, updates=orders)

    old_ads, old_orders = merged("old", F.lit(True))
    new_ads, new_orders = merged("new", stays)
    new_ads = store.write_and_read(spark, new_ads, f"{run}/ads", "date")
    new_orders = store.write_and_read(spark, new_orders, f"{run}/orders")
    # Only the dates of the retracted rows, and those that their orders go back to, can change.
    touched = P.collect_dates(B.touched_dates(ads_rec.where(~stays), ord_rec.where(~stays), new_orders))
    old = store.write_and_read(spark, K.daily_kpis(old_ads, old_orders, touched), f"{run}/old_kpis")
    new = store.write_and_read(spark, K.daily_kpis(new_ads, new_orders, touched), f"{run}/new_kpis")
    changes = store.write_and_read(spark, changed_days(old, new), f"{run}/changes")

    kpis, scores = uploads.kpis_and_scores(held, old_ads, old_orders, now)
    P.rewrite_days(kpis, scores, new, P.collect_dates(changes), now, run)
    held.commit(run, "ads", "orders", "daily_kpis", "north_star")
    return changes


def kpi_sources(spark: SparkSession, folder: str) -> DataFrame:
    """The report files behind each date's revenue, orders and ad spend, once all reports are merged."""
    return H.kpi_sources(
        tables.ad_stats(spark, folder), uploads.ads_records(spark, folder),
        tables.order_book(spark, folder), uploads.order_records(spark, folder), tables.report_files(spark, folder),
    )
