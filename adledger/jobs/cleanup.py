"""Queries that find and mend faults of the stored tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adledger.jobs import uploads
from adledger.operators import cleanup as C
from adledger.operators import kpis as K
from adledger.plans import batch as B
from adledger.plans import ingest as P
from adledger.plans import store
from adledger.sources import tables


def merge_double_entries(spark: SparkSession, folder: str, table_dir: str | None = None) -> DataFrame:
    """Load all reports, then drop rows whose keys differ from a later row's only in letter case or outer spaces.

    Returns what each date had counted twice. KPI and score rows are rewritten for
    the dates of dropped rows, and go where a date is left empty. With ``table_dir``
    the job starts from the tables that earlier jobs committed there and commits its own.
    """
    now = P.as_timestamp(uploads.upload_time(spark, folder))
    held = store.job_tables(spark, "merge_double_entries", table_dir)
    run = held.new_version()
    stored_ads, stored_orders = uploads.facts(spark, folder, held)
    records = [r.withColumn("stamp", B.stamp()) for r in (uploads.ads_records(spark, folder), uploads.order_records(spark, folder))]
    ads_new = store.write_and_read(spark, B.ads_updates(records[0], more=("stamp",)), f"{run}/ads_updates")
    orders_new = store.write_and_read(spark, B.order_updates(records[1], more=("stamp",)), f"{run}/order_updates")
    old_ads = B.merge_ads(stored_ads, None, now, ads_new)
    old_orders = B.merge_orders(stored_orders, None, now, updates=orders_new)

    ad_keys = store.write_and_read(spark, C.double_entries(stored_ads, ads_new, B.AD_KEYS), f"{run}/double_ads")
    order_keys = store.write_and_read(spark, C.double_entries(stored_orders, orders_new, B.ORDER_KEYS), f"{run}/double_orders")
    gone_ads = store.write_and_read(spark, old_ads.join(ad_keys, list(B.AD_KEYS), "left_semi"), f"{run}/dropped_ads")
    gone_orders = store.write_and_read(spark, old_orders.join(order_keys, list(B.ORDER_KEYS), "left_semi"), f"{run}/dropped_orders")
    new_ads = store.write_and_read(spark, old_ads.join(ad_keys, list(B.AD_KEYS), "left_anti"), f"{run}/ads", "date")
    new_orders = store.write_and_read(spark, old_orders.join(order_keys, list(B.ORDER_KEYS), "left_anti"), f"{run}/orders")

    days = P.collect_dates(gone_ads.select("date").union(gone_orders.select("order_date")))
    fresh = store.write_and_read(spark, K.daily_kpis(new_ads, new_orders, days), f"{run}/new_kpis")
    kpis, scores = uploads.kpis_and_scores(held, old_ads, old_orders, now)
    P.rewrite_days(kpis, scores, fresh, days, now, run)
    held.commit(run, "ads", "orders", "daily_kpis", "north_star")
    return C.counted_values(gone_ads, gone_orders)


def missing_ad_days(spark: SparkSession, folder: str) -> DataFrame:
    """Days for which an ad account's report was never loaded, as runs of dates."""
    valid = uploads.ads_records(spark, folder).where("valid")
    reported = valid.groupBy("campaign_name", "date", "account_id").agg(F.count(F.lit(1)).alias("n"))
    reported = store.write_and_read(spark, reported, f"{store.new_run_dir(spark, 'missing_ad_days')}/reported")
    return C.missing_ad_days(tables.ad_stats(spark, folder), reported)
