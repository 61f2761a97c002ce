"""Queries about applying uploaded reports to the stored tables.

They read the report files with their grids plus the stored tables
(ad_stats, order_book). Jobs that write tables return what they wrote. Given a
folder as ``table_dir``, they start from the tables that earlier jobs committed
there and commit their own; without one they start from the stored tables and
write below the session's shared store (``plans.store``).
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adledger import config
from adledger.operators import intake as I
from adledger.operators import kpis as K
from adledger.operators import scoring as S
from adledger.operators.normalize import NORMALIZED_AD_COLUMNS, NORMALIZED_ORDER_COLUMNS
from adledger.plans import batch as B
from adledger.plans import ingest as P
from adledger.plans import landing
from adledger.plans import store
from adledger.sources import tables
from adledger.sources.grid import payload

KPI_CUT = dt.date(2025, 7, 1)
BACKFILL_LOOKBACK_DAYS = 30


def upload_time(spark: SparkSession, folder: str):
    """Default clock for upload jobs: the newest upload time among the report files."""
    return tables.report_files(spark, folder).agg(F.max("uploaded_at")).first()[0]


def facts(spark: SparkSession, folder: str, held: store.TableFolder) -> tuple[DataFrame, DataFrame]:
    """Ads and orders as earlier jobs left them in ``held``, else the stored tables."""
    return held.current("ads", tables.ad_stats(spark, folder)), held.current("orders", tables.order_book(spark, folder))


def kpis_and_scores(held: store.TableFolder, ads: DataFrame, orders: DataFrame, now) -> tuple[DataFrame, DataFrame]:
    """The KPI and score tables in ``held``; where none was written, those of all ``ads`` and ``orders``."""
    kpis = held.current("daily_kpis")
    if kpis is None:
        kpis = P.kpi_table_rows(K.daily_kpis(ads, orders), now)
    scores = held.current("north_star")
    return kpis, P.scores(kpis) if scores is None else scores


def ads_records(spark: SparkSession, folder: str) -> DataFrame:
    return I.ads_records(tables.report_files(spark, folder), tables.ad_report_grid(spark, folder))


def order_records(spark: SparkSession, folder: str) -> DataFrame:
    return I.order_records(tables.report_files(spark, folder), tables.order_report_grid(spark, folder))


# What tells where a report row stands among all others, and whether it is valid.
_PLACED = ("file_id", "file_name", "uploaded_at", "modified_at", "row_no", "valid")


def staged_ads_records(spark: SparkSession, folder: str, run: str) -> DataFrame:
    """Validated ads rows written once to the run folder, for jobs that read them several times."""
    return store.write_and_read(spark, ads_records(spark, folder).select(*_PLACED, *NORMALIZED_AD_COLUMNS), f"{run}/staged_ads")


def staged_order_records(spark: SparkSession, folder: str, run: str) -> DataFrame:
    """Validated order rows written once to the run folder, for jobs that read them several times."""
    return store.write_and_read(spark, order_records(spark, folder).select(*_PLACED, *NORMALIZED_ORDER_COLUMNS), f"{run}/staged_orders")


def upsert_ads_table(spark: SparkSession, folder: str, now=None, table_dir: str | None = None) -> DataFrame:
    """Stored ads table after merging every valid ads report row; written partitioned by date."""
    now = now or upload_time(spark, folder)
    held = store.job_tables(spark, "upsert_ads_table", table_dir)
    run = held.new_version()
    updates = store.write_and_read(spark, B.ads_updates(ads_records(spark, folder)), f"{run}/ads_updates")
    stored = held.current("ads", tables.ad_stats(spark, folder))
    by_date = held.current_version("ads") is not None
    merged = B.merge_ads(stored, None, P.as_timestamp(now), updates, to_write=by_date)
    merged = store.write_and_read(spark, merged, f"{run}/ads", **P.folders_by_date(by_date))
    held.commit(run, "ads")
    return merged


def upsert_orders_table(spark: SparkSession, folder: str, now=None, table_dir: str | None = None) -> DataFrame:
    """Stored orders after merging every valid order report row; changed rows are written clustered by date."""
    now = now or upload_time(spark, folder)
    held = store.job_tables(spark, "upsert_orders_table", table_dir)
    run = held.new_version()
    updates = store.write_and_read(spark, B.order_updates(order_records(spark, folder)), f"{run}/order_updates")
    stored = held.current("orders", tables.order_book(spark, folder))
    merged = B.merge_orders(stored, None, P.as_timestamp(now), updates=updates, to_write=True)
    merged = store.write_and_read(spark, merged, f"{run}/orders")
    held.commit(run, "orders")
    return merged


def restate_kpis_at_rate(spark: SparkSession, folder: str, fx: Decimal = config.FX_SGD_TO_BDT, new_fx: Decimal = Decimal(100)) -> DataFrame:
    """Daily KPIs after loading all reports at either of two rates of taka per Singapore dollar.

    Orders don't depend on the rate, so they are merged and summed up once.
    """
    now, run = P.as_timestamp(upload_time(spark, folder)), store.new_run_dir(spark, "restate_kpis")
    updates = store.write_and_read(spark, B.order_updates(order_records(spark, folder)), f"{run}/order_updates")
    orders = K.daily_order_totals(B.merge_orders(tables.order_book(spark, folder), None, now, updates=updates))
    orders = store.write_and_read(spark, orders, f"{run}/order_totals")
    files, grid = tables.report_files(spark, folder), tables.ad_report_grid(spark, folder)

    def at(rate: Decimal, name: str, prefix: str = "") -> DataFrame:
        updates = store.write_and_read(spark, B.ads_updates(I.ads_records(files, grid, rate)), f"{run}/{name}")
        ads = B.merge_ads(tables.ad_stats(spark, folder), None, now, updates)
        kpis = K.kpi_rows(K.blend_orders_ads(orders, K.daily_ad_totals(ads)))
        colors = S.north_star(S.target_flags(kpis)).select("date", "color")
        values = [F.col(c).alias(prefix + c) for c in ("ad_spend_bdt", "blended_cpa", "roas", "color")]
        return kpis.join(colors, "date").select("date", *values)

    both = at(fx, "ads_updates").join(at(new_fx, "new_ads_updates", "new_"), "date")
    measures = ("ad_spend_bdt", "blended_cpa", "roas", "color")
    return both.select("date", *(c for m in measures for c in (m, f"new_{m}")))


def upsert_daily_kpis(spark: SparkSession, folder: str, cut: dt.date = KPI_CUT, then=None, now=None) -> DataFrame:
    """KPI table stored before ``cut`` merged with KPIs recomputed from ``cut`` minus 30 days on."""
    then = then or dt.datetime.combine(cut, dt.time())
    now = now or dt.datetime.combine(cut, dt.time()) + dt.timedelta(days=1)
    ads, orders = tables.ad_stats(spark, folder), tables.order_book(spark, folder)
    stored = P.stored_kpi_table(ads, orders, cut, then)
    since = cut - dt.timedelta(days=BACKFILL_LOOKBACK_DAYS)
    fresh = K.daily_kpis(ads.where(F.col("date") >= F.lit(since)), orders.where(F.col("order_date") >= F.lit(since)))
    return P.upsert_daily_kpis(spark, stored, fresh, now, store.new_run_dir(spark, "upsert_daily_kpis"))


def land_raw_reports(spark: SparkSession, folder: str, table_dir: str | None = None) -> DataFrame:
    """Raw payload rows of every report file, appended to the raw ads and raw orders tables.

    Files landed in ``table_dir`` before add no row again.
    """
    files = tables.report_files(spark, folder)
    held = store.job_tables(spark, "land_raw_reports", table_dir).path
    ads = landing.raw_rows(
        I.ad_report_rows(files, tables.ad_report_grid(spark, folder)).withColumn("payload", payload()), "ads"
    )
    orders = landing.raw_rows(
        I.order_report_rows(files, tables.order_report_grid(spark, folder)).withColumn("payload", payload()), "orders"
    )
    raw_ads = landing.land(spark, ads, f"{held}/raw_ads")
    raw_orders = landing.land(spark, orders, f"{held}/raw_orders")
    return raw_ads.unionByName(raw_orders)


def ingest_upload_batch(spark: SparkSession, folder: str, now=None, table_dir: str | None = None, **options) -> DataFrame:
    """Load all report files, merge both fact tables, refresh KPIs and scores; one summary row.

    ``options`` go to ``plans.ingest.ingest_upload``: ``fx``, ``threshold`` and ``targets``.
    """
    now = now or upload_time(spark, folder)
    held = store.job_tables(spark, "ingest_upload_batch", table_dir)
    run = held.new_version()
    ads, orders = facts(spark, folder, held)
    if table_dir:
        options["stored_kpis"], options["stored_scores"] = kpis_and_scores(held, ads, orders, P.as_timestamp(now))
    result = P.ingest_upload(
        spark,
        tables.report_files(spark, folder),
        tables.ad_report_grid(spark, folder),
        tables.order_report_grid(spark, folder),
        ads,
        orders,
        now,
        run,
        ads_by_date=held.current_version("ads") is not None,
        **options,
    )
    held.commit(run, "ads", "orders", "daily_kpis", "north_star")
    return result.summary


def nightly_recompute(
    spark: SparkSession, folder: str, as_of: dt.datetime | None = None, table_dir: str | None = None
) -> DataFrame:
    """Yesterday's (UTC) KPI row, upserted with its score and alerts into the KPI, score and alert tables."""
    held = store.job_tables(spark, "nightly_recompute", table_dir)
    run = held.new_version()
    ads, orders = facts(spark, folder, held)
    kpis, scores = kpis_and_scores(held, ads, orders, P.as_timestamp(as_of) if as_of else F.current_timestamp())
    kpis = store.write_and_read(spark, kpis, f"{run}/earlier_kpis")
    alerts = held.current("alerts", tables.alert_log(spark, folder))
    fresh = P.nightly_recompute(
        spark, ads, orders, run, as_of=as_of, stored_kpis=kpis, stored_scores=scores, stored_alerts=alerts
    )
    held.commit(run, "daily_kpis", "north_star", "alerts")
    return fresh


def kpi_backfill(
    spark: SparkSession,
    folder: str,
    start: dt.date | None = None,
    end: dt.date | None = None,
    table_dir: str | None = None,
) -> DataFrame:
    """KPI rows of a date range (default: all dates), replacing that range of the KPI table."""
    held = store.job_tables(spark, "kpi_backfill", table_dir)
    run = held.new_version()
    ads, orders = facts(spark, folder, held)
    stored, _ = kpis_and_scores(held, ads, orders, F.current_timestamp())
    fresh = P.kpi_backfill(spark, ads, orders, run, start, end, stored)
    held.commit(run, "daily_kpis")
    return fresh


def touched_dates(spark: SparkSession, folder: str) -> DataFrame:
    """Dates whose KPIs the reports change (the order rows are read twice, so their ids and dates are staged)."""
    run = store.new_run_dir(spark, "touched_dates")
    orders = order_records(spark, folder).select("order_id", "order_date", "valid")
    orders = store.write_and_read(spark, orders, f"{run}/orders")
    return B.touched_dates(ads_records(spark, folder), orders, tables.order_book(spark, folder))


def moved_orders(spark: SparkSession, folder: str) -> DataFrame:
    return B.moved_orders(tables.order_book(spark, folder), order_records(spark, folder))


def latest_order_versions(spark: SparkSession, folder: str) -> DataFrame:
    return B.latest_order_versions(order_records(spark, folder))


def emptied_kpi_dates(spark: SparkSession, folder: str) -> DataFrame:
    """Dates with a KPI row before the upload and none after it.

    Their rows are removed from a copy of the KPI and score tables of the stored
    facts. ``ingest_upload_batch`` removes them where it loads an upload.
    """
    now = P.as_timestamp(upload_time(spark, folder))
    run = store.new_run_dir(spark, "emptied_kpi_dates")
    ads, orders = tables.ad_stats(spark, folder), tables.order_book(spark, folder)
    ads_rec, ord_rec = staged_ads_records(spark, folder, run), staged_order_records(spark, folder, run)
    touched = P.collect_dates(B.touched_dates(ads_rec, ord_rec, orders))
    after_ads = B.merge_ads(ads, None, now, store.write_and_read(spark, B.ads_updates(ads_rec), f"{run}/ads_updates"))
    updates = store.write_and_read(spark, B.order_updates(ord_rec), f"{run}/order_updates")
    after_orders = B.merge_orders(orders, None, now, updates=updates)
    emptied = B.emptied_dates(ads, orders, after_ads, after_orders, touched)
    emptied = store.write_and_read(spark, emptied, f"{run}/emptied")
    kpis = store.write_and_read(spark, P.kpi_table_rows(K.daily_kpis(ads, orders), now).join(emptied, "date", "left_anti"), f"{run}/daily_kpis")
    store.write_table(P.scores(kpis), f"{run}/north_star")
    return emptied


def late_cancellations(spark: SparkSession, folder: str) -> DataFrame:
    return B.late_cancellations(tables.order_book(spark, folder), order_records(spark, folder))


def prospecting_spend_split(spark: SparkSession, folder: str) -> DataFrame:
    now = P.as_timestamp(upload_time(spark, folder))
    run = store.new_run_dir(spark, "prospecting_spend_split")
    updates = store.write_and_read(spark, B.ads_updates(ads_records(spark, folder)), f"{run}/ads_updates")
    return B.prospecting_split(B.merge_ads(tables.ad_stats(spark, folder), None, now, updates))


def account_daily_spend(spark: SparkSession, folder: str) -> DataFrame:
    return B.account_daily_spend(ads_records(spark, folder))


def campaign_spend_by_account(spark: SparkSession, folder: str) -> DataFrame:
    """Per ad account, date and campaign: spend, conversations and impressions from the reports."""
    return B.campaign_spend_by_account(ads_records(spark, folder))


def ingest_summary(spark: SparkSession, folder: str) -> DataFrame:
    return B.ingest_summary(ads_records(spark, folder), order_records(spark, folder))


def infer_run_date(spark: SparkSession, folder: str) -> DataFrame:
    return B.infer_run_date(ads_records(spark, folder), order_records(spark, folder))


def replay_upload_history(spark: SparkSession, folder: str) -> DataFrame:
    """Orders table after applying each order file in upload order, as one file per upload would."""
    records = staged_order_records(spark, folder, store.new_run_dir(spark, "replay_upload_history"))
    return B.replay_orders(tables.order_book(spark, folder), records)
