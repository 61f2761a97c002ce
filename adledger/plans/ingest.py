"""Batch jobs: upload ingest, nightly recompute, KPI backfill and KPI upsert.

Each job writes its tables into a run folder (see ``plans.store``) and
returns DataFrames read back from what it wrote, so downstream work starts
from files, not from a long lineage.

Upload ingest, step by step:

1. Normalize and validate every report row once and stage the result
   (one pass over the grids; rejected rows go to ``quarantine_*``).
2. Merge the valid rows into the stored ads and orders tables and write both.
   A small upload never shuffles the stored rows, only its own (see
   ``operators.merge``); the ads table gets its folders per date the first time.
3. Find the touched dates: dates of incoming rows and the former dates of
   moved orders. This is a set of calendar days, so it is small by nature
   and is used as an IN list that prunes date partitions.
4. Recompute KPI rows and north-star scores of the touched dates, keep the
   stored rows of all other dates, and drop rows of touched dates that have
   become empty.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from adledger import config
from adledger.operators import intake as I
from adledger.operators import kpis as K
from adledger.operators import scoring as S
from adledger.operators.merge import upsert
from adledger.operators.validate import fail_if_rejected
from adledger.plans import batch as B
from adledger.plans.store import write_and_read, write_table

SCORE_COLUMNS = ("date", *S.FLAG_COLUMNS, "points", "color")


def as_timestamp(now) -> Column:
    return F.lit(now).cast("timestamp")


def collect_dates(dates: DataFrame, column: str = "date") -> list[dt.date]:
    """Bring a set of calendar dates to the driver (bounded by the days in the data)."""
    return sorted(r[0] for r in dates.select(column).distinct().collect() if r[0] is not None)


def replace_dates(stored: DataFrame | None, fresh: DataFrame, dates: list, columns) -> DataFrame:
    """Stored rows of other dates plus the fresh rows of ``dates``.

    A touched date without a fresh row disappears, which is how emptied dates
    are removed.
    """
    fresh = fresh.select(*columns)
    if stored is None:
        return fresh
    keep = stored.select(*columns)
    if dates:
        keep = keep.where(~F.col("date").isin(*[F.lit(d) for d in dates]))
    return keep.unionByName(fresh)


def kpi_table_rows(kpis: DataFrame, now: Column) -> DataFrame:
    return kpis.select(*K.KPI_COLUMNS, now.alias("inserted_at"), now.alias("updated_at"))


def upsert_kpis(stored: DataFrame, fresh: DataFrame, now: Column) -> DataFrame:
    """Merge fresh KPI rows into a stored KPI table on (date, scope, scope_keys)."""
    out = upsert(stored, fresh.select(*K.KPI_COLUMNS), K.KPI_KEYS, K.KPI_MEASURES, now)
    return out.select(*K.KPI_COLUMNS, "inserted_at", "updated_at")


def scores(kpis: DataFrame, targets: config.Targets = config.DEFAULT_TARGETS) -> DataFrame:
    return S.north_star(S.target_flags(kpis, targets)).select(*SCORE_COLUMNS)


def rewrite_days(kpis: DataFrame, scores_table: DataFrame, fresh: DataFrame, days: list, now: Column, out_dir: str) -> None:
    """Write the KPI and score tables with the rows of ``days`` taken from ``fresh``; days without one lose theirs."""
    fresh = K.filter_run_dates(fresh, days)
    emptied = sorted(set(days) - set(collect_dates(fresh)))
    kept = kpis.where(~F.col("date").isin(*[F.lit(d) for d in emptied])) if emptied else kpis
    write_table(upsert_kpis(kept, fresh, now), f"{out_dir}/daily_kpis")
    write_table(replace_dates(scores_table, scores(fresh), days, SCORE_COLUMNS), f"{out_dir}/north_star")


def folders_by_date(already: bool) -> dict[str, str]:
    """How to write a table in one folder per date: only rows that don't lie so yet have to be moved."""
    return {"folders": "date"} if already else {"partition_by": "date"}


@dataclass
class IngestResult:
    summary: DataFrame
    ads: DataFrame
    orders: DataFrame
    kpis: DataFrame
    scores: DataFrame
    touched: list
    emptied: list


def ingest_upload(
    spark: SparkSession,
    files: DataFrame,
    ad_grid: DataFrame,
    order_grid: DataFrame,
    ad_stats: DataFrame,
    order_book: DataFrame,
    now,
    out_dir: str,
    stored_kpis: DataFrame | None = None,
    stored_scores: DataFrame | None = None,
    fx: Decimal = config.FX_SGD_TO_BDT,
    threshold: Decimal = config.ORDER_CLASS_THRESHOLD,
    targets: config.Targets = config.DEFAULT_TARGETS,
    strict: bool = False,
    ads_by_date: bool = False,
) -> IngestResult:
    """Load report files into the fact tables and refresh KPIs and scores of touched dates.

    ``ads_by_date`` says that ``ad_stats`` lies in one folder per date, as this job writes it.
    """
    now_c = as_timestamp(now)
    ads_rec = B.to_stage(I.ads_records(files, ad_grid, fx))
    ord_rec = B.to_stage(I.order_records(files, order_grid, threshold))
    seen_ads, seen_orders = Observation("ads"), Observation("orders")
    ads_rec = write_and_read(spark, ads_rec.observe(seen_ads, *B.intake_counts("ads")), f"{out_dir}/staged_ads")
    ord_rec = write_and_read(spark, ord_rec.observe(seen_orders, *B.intake_counts("orders")), f"{out_dir}/staged_orders")
    write_table(ads_rec.where(~F.col("valid")), f"{out_dir}/quarantine_ads")
    write_table(ord_rec.where(~F.col("valid")), f"{out_dir}/quarantine_orders")
    if strict:
        fail_if_rejected(seen_ads.get["rejected"], "ads reports")
        fail_if_rejected(seen_orders.get["rejected"], "order reports")

    touched = collect_dates(B.touched_dates(ads_rec, ord_rec, order_book))

    ads_new = write_and_read(spark, B.ads_updates(ads_rec), f"{out_dir}/ads_updates")
    orders_new = write_and_read(spark, B.order_updates(ord_rec), f"{out_dir}/order_updates")
    ads = B.merge_ads(ad_stats, ads_rec, now_c, ads_new, to_write=ads_by_date)
    orders = B.merge_orders(order_book, ord_rec, now_c, threshold, orders_new, to_write=True)
    write_table(ads, f"{out_dir}/ads", **folders_by_date(ads_by_date))
    orders = write_and_read(spark, orders, f"{out_dir}/orders")

    # KPIs of the touched dates: orders come from the table just written (where
    # rows lie together by date, row-group statistics skip other dates);
    # ads come from the merge, whose date filter reaches the staged rows and
    # the stored table, avoiding a listing of every date folder.
    fresh = write_and_read(spark, K.daily_kpis(ads, orders, touched, threshold), f"{out_dir}/fresh_kpis")
    fresh_dates = set(collect_dates(fresh))
    emptied = [d for d in touched if d not in fresh_dates]
    kpi_rows = kpi_table_rows(fresh, now_c)
    if stored_kpis is not None:
        kpi_rows = upsert_kpis(stored_kpis.where(~F.col("date").isin(*[F.lit(d) for d in emptied]))
                               if emptied else stored_kpis, fresh, now_c)
    write_table(kpi_rows, f"{out_dir}/daily_kpis")
    score_rows = replace_dates(stored_scores, scores(fresh, targets), touched, SCORE_COLUMNS)
    write_table(score_rows, f"{out_dir}/north_star")

    counts = (seen_ads.get["rows"], seen_orders.get["rows"], seen_orders.get["first_date"] or seen_ads.get["first_date"])
    summary = spark.createDataFrame([counts], "ads bigint, orders bigint, date date")
    return IngestResult(summary, ads, orders, kpi_rows, score_rows, touched, emptied)


def run_date_of(as_of: dt.datetime | None) -> dt.date:
    """Yesterday in UTC relative to ``as_of`` (default: now)."""
    as_of = as_of or dt.datetime.now(dt.timezone.utc)
    if as_of.tzinfo is None:
        as_of = as_of.replace(tzinfo=dt.timezone.utc)
    return (as_of.astimezone(dt.timezone.utc) - dt.timedelta(days=1)).date()


def nightly_recompute(
    spark: SparkSession,
    ad_stats: DataFrame,
    order_book: DataFrame,
    out_dir: str,
    as_of: dt.datetime | None = None,
    stored_kpis: DataFrame | None = None,
    stored_scores: DataFrame | None = None,
    stored_alerts: DataFrame | None = None,
    targets: config.Targets = config.DEFAULT_TARGETS,
    min_days: int = config.MIN_HISTORY_DAYS,
) -> DataFrame:
    """Recompute yesterday's KPI row, score and alerts and upsert them; returns the KPI row."""
    run_date = run_date_of(as_of)
    now_c = F.current_timestamp() if as_of is None else as_timestamp(as_of)
    fresh = K.daily_kpis(ad_stats, order_book, [run_date])
    fresh = write_and_read(spark, fresh, f"{out_dir}/fresh_kpis")

    base_kpis = stored_kpis if stored_kpis is not None else kpi_table_rows(fresh.limit(0), now_c)
    write_table(upsert_kpis(base_kpis, fresh, now_c), f"{out_dir}/daily_kpis")
    write_table(replace_dates(stored_scores, scores(fresh, targets), [run_date], SCORE_COLUMNS),
                f"{out_dir}/north_star")

    if stored_kpis is not None:
        # The stored KPI table has one row per date: count its earlier dates
        # and add the run date when it has a row now.
        earlier = stored_kpis.where(F.col("date") < F.lit(run_date)).select("date").distinct().count()
        history_days = earlier + (1 if fresh.limit(1).count() else 0)
    else:
        history = B.kpi_dates(ad_stats.where(F.col("date") <= F.lit(run_date)),
                              order_book.where(F.col("order_date") <= F.lit(run_date)))
        history_days = history.count()
    gated = S.target_flags(fresh, targets).withColumns(
        {
            "history_days": F.lit(history_days).cast("bigint"),
            "eligible": F.lit(history_days >= min_days),
        }
    )
    alerts = S.evaluate_alert_rules(gated)
    if stored_alerts is not None:
        alert_keys = ("date", "entity_level", "entity_id", "rule_id")
        alert_values = ("severity", "finding", "evidence", "recommendation", "confidence")
        merged = upsert(stored_alerts.withColumn("updated_at", F.col("inserted_at")), alerts,
                        alert_keys, alert_values, now_c).drop("updated_at")
    else:
        merged = alerts.withColumn("inserted_at", now_c)
    write_table(merged, f"{out_dir}/alerts", cluster_by="date")
    return fresh


def kpi_backfill(
    spark: SparkSession,
    ad_stats: DataFrame,
    order_book: DataFrame,
    out_dir: str,
    start: dt.date | None = None,
    end: dt.date | None = None,
    stored_kpis: DataFrame | None = None,
    now=None,
) -> DataFrame:
    """Recompute KPI rows of [start, end] over all facts and replace that range of the KPI table."""
    now_c = F.current_timestamp() if now is None else as_timestamp(now)

    def in_range(c):
        cond = F.lit(True)
        if start is not None:
            cond = cond & (c >= F.lit(start))
        if end is not None:
            cond = cond & (c <= F.lit(end))
        return cond

    fresh = K.daily_kpis(ad_stats.where(in_range(F.col("date"))), order_book.where(in_range(F.col("order_date"))))
    fresh = write_and_read(spark, fresh, f"{out_dir}/fresh_kpis")
    table = kpi_table_rows(fresh, now_c)
    if stored_kpis is not None:
        outside = stored_kpis.where(~in_range(F.col("date"))).select(*table.columns)
        kept = stored_kpis.where(in_range(F.col("date"))).select("date", "inserted_at")
        inside = fresh.join(kept, "date", "left").select(
            *K.KPI_COLUMNS, F.coalesce("inserted_at", now_c).alias("inserted_at"), now_c.alias("updated_at")
        )
        table = outside.unionByName(inside)
    write_table(table, f"{out_dir}/daily_kpis")
    return fresh


def stored_kpi_table(ad_stats: DataFrame, order_book: DataFrame, before: dt.date, then) -> DataFrame:
    """A KPI table as an earlier run would have stored it: KPI rows of dates before ``before``."""
    kpis = K.daily_kpis(ad_stats.where(F.col("date") < F.lit(before)),
                        order_book.where(F.col("order_date") < F.lit(before)))
    return kpi_table_rows(kpis, as_timestamp(then))


def upsert_daily_kpis(
    spark: SparkSession,
    stored: DataFrame,
    fresh: DataFrame,
    now,
    out_dir: str,
) -> DataFrame:
    """Upsert fresh KPI rows into the stored KPI table, rewriting only the touched date partitions.

    The stored table is written to ``out_dir`` first (partitioned by date);
    the merged rows of the touched dates then overwrite just those
    partitions (dynamic partition overwrite), leaving every other
    partition's files as they were. The merge reads a flat staged copy of
    the stored rows, which avoids listing every date folder.
    """
    path = f"{out_dir}/daily_kpis"
    current = write_and_read(
        spark, stored.select(*K.KPI_COLUMNS, "inserted_at", "updated_at"), f"{out_dir}/stored_kpis"
    )
    write_table(current, path, "date")
    fresh = write_and_read(spark, fresh.select(*K.KPI_COLUMNS), f"{out_dir}/fresh_kpis")
    touched = fresh.select("date").distinct()
    merged = upsert(
        current.join(touched, "date", "left_semi"), fresh, K.KPI_KEYS, K.KPI_MEASURES, as_timestamp(now)
    ).select(*K.KPI_COLUMNS, "inserted_at", "updated_at")
    staged = write_and_read(spark, merged, f"{out_dir}/touched_kpis")
    (
        staged.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("date")
        .parquet(path)
    )
    return spark.read.schema(current.schema).parquet(path).select(*current.columns)


def ingest_report_folders(
    spark: SparkSession,
    ads_paths,
    order_paths,
    ad_stats: DataFrame,
    order_book: DataFrame,
    now,
    out_dir: str,
    **options,
) -> IngestResult:
    """Ingest report files straight from disk: CSV files and workbooks of either kind.

    File ids are hashes of the paths and the files' modification times stand
    in for upload times (see ``sources.files``). Every file is unpacked once,
    into ``<out_dir>/ads_files`` and ``<out_dir>/order_files``; files that
    can't be read are listed with a reason in ``<out_dir>/unreadable_files``.
    """
    from adledger.sources.files import as_report_tables, read_report_files, readable, unreadable

    ads = write_and_read(spark, read_report_files(spark, ads_paths), f"{out_dir}/ads_files")
    orders = write_and_read(spark, read_report_files(spark, order_paths), f"{out_dir}/order_files")
    write_table(unreadable(ads).unionByName(unreadable(orders)), f"{out_dir}/unreadable_files")
    ad_files, ad_grid = as_report_tables(readable(ads), "ads")
    order_files, order_grid = as_report_tables(readable(orders), "orders")
    return ingest_upload(
        spark, ad_files.unionByName(order_files), ad_grid, order_grid,
        ad_stats, order_book, now, out_dir, **options,
    )
