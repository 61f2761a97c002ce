"""Applying uploaded reports to the stored fact tables, as DataFrame functions.

Every function here is a pure DataFrame -> DataFrame step; ``plans.ingest``
composes them into jobs that write tables.

Order of application: report rows apply in the order of their file's
(modified_at, file_name), then row_no; the last valid row per key wins. The
order travels with each row as a "stamp" struct, so picking a winner is a
single ``max_by`` aggregate that does not depend on how rows are grouped
into batches: merging batches one after another gives the same table as
merging them all at once (see ``merge_stamped_orders``).
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adledger import config
from adledger.functions.ads import is_campaign_level
from adledger.functions.orders import order_amount, successful_order
from adledger.operators import kpis as K
from adledger.operators.merge import latest_per_key, upsert
from adledger.operators.normalize import with_order_derivations

AD_KEYS = ("date", "campaign_name", "adset_name", "ad_name", "delivery_level")
AD_VALUES = ("is_prospecting", "spend_bdt", "impressions", "ctr_all", "frequency", "conversations")
AD_TABLE_COLUMNS = (*AD_KEYS, *AD_VALUES, "inserted_at", "updated_at")

ORDER_KEYS = ("order_id",)
ORDER_VALUES = ("order_date", "order_status", "paid_amount_bdt", "due_amount_bdt", "conversation_id")
ORDER_TABLE_COLUMNS = (
    "order_id",
    "order_date",
    "order_status",
    "paid_amount_bdt",
    "due_amount_bdt",
    "order_amount_bdt",
    "conversation_id",
    "successful_order_flag",
    "classification",
    "inserted_at",
    "updated_at",
)


def stamp() -> Column:
    """Position of a report row in application order."""
    return F.struct(F.col("modified_at"), F.col("file_name"), F.col("file_id"), F.col("row_no"))


def to_stage(records: DataFrame) -> DataFrame:
    """Judged report rows as jobs write them down: only rejected rows keep their raw cells and texts."""
    records = records.drop("pos", "header_cells")
    raw = [c for c in records.columns if c == "cells" or c.endswith("_text")]
    return records.withColumns({c: F.when(~F.col("valid"), F.col(c)) for c in raw})


def ads_updates(records: DataFrame, more: tuple[str, ...] = ()) -> DataFrame:
    """Winning valid ads row per five-column key, impressions as bigint; ``more`` names further columns to keep."""
    valid = records.where(F.col("valid")).withColumn("impressions", F.col("impressions").cast("bigint"))
    return latest_per_key(valid, AD_KEYS, (*AD_VALUES, *more), [stamp()])


def stored_ads(ad_stats: DataFrame) -> DataFrame:
    """The stored ads table with the columns of a merged table (a missing prospecting mark is null)."""
    if "is_prospecting" not in ad_stats.columns:
        ad_stats = ad_stats.withColumn("is_prospecting", F.lit(None).cast("boolean"))
    return ad_stats.select(*AD_TABLE_COLUMNS)


def merge_ads(
    ad_stats: DataFrame, records: DataFrame, now: Column, updates: DataFrame | None = None, to_write: bool = False
) -> DataFrame:
    """Stored ads table after upserting the valid rows of ``records``.

    ``updates`` are their winning rows (``ads_updates``) if these were written down
    before. With ``to_write`` the changed rows are clustered by date.
    """
    updates = ads_updates(records) if updates is None else updates
    return upsert(stored_ads(ad_stats), updates, AD_KEYS, AD_VALUES, now, "date" if to_write else None).select(*AD_TABLE_COLUMNS)


def order_updates(records: DataFrame, order: list[Column] | None = None, more: tuple[str, ...] = ()) -> DataFrame:
    """Winning valid order row per order_id; ``more`` names further columns to keep."""
    valid = records.where(F.col("valid"))
    return latest_per_key(valid, ORDER_KEYS, (*ORDER_VALUES, *more), order or [stamp()])


def merge_orders(
    order_book: DataFrame,
    records: DataFrame,
    now: Column,
    threshold: Decimal = config.ORDER_CLASS_THRESHOLD,
    updates: DataFrame | None = None,
    to_write: bool = False,
) -> DataFrame:
    """Stored orders after upserting the valid rows of ``records``, derived columns recomputed.

    A moved order appears once, under its new date. ``updates`` are the winning
    rows (``order_updates``) if these were written down before. With ``to_write``
    the changed rows are clustered by order date.
    """
    stored = order_book.select(*ORDER_KEYS, *ORDER_VALUES, "inserted_at", "updated_at")
    updates = order_updates(records) if updates is None else updates
    merged = upsert(stored, updates, ORDER_KEYS, ORDER_VALUES, now, "order_date" if to_write else None)
    return with_order_derivations(merged, threshold).select(*ORDER_TABLE_COLUMNS)


def replay_orders(order_book: DataFrame, records: DataFrame, threshold: Decimal = config.ORDER_CLASS_THRESHOLD) -> DataFrame:
    """Orders table after applying each file in upload order, each with now = its upload time.

    Applying files one at a time and keeping the last row per id is the same
    as taking, per id, the last row by (uploaded_at, file_name, row_no); the
    id's first and last carrying files give inserted_at and updated_at. So
    the replay is one aggregate instead of a loop over files.
    """
    valid = records.where(F.col("valid"))
    order = F.struct(F.col("uploaded_at"), F.col("file_name"), F.col("file_id"), F.col("row_no"))
    latest = valid.groupBy("order_id").agg(
        F.max_by(F.struct(*[F.col(v) for v in ORDER_VALUES], F.col("uploaded_at").alias("_last")), order).alias("_w"),
        F.min("uploaded_at").alias("_first"),
    )
    latest = latest.select(
        "order_id", *[F.col("_w").getField(v).alias(v) for v in ORDER_VALUES],
        F.col("_w._last").alias("_last"), "_first",
    )
    stored = order_book.select(*ORDER_KEYS, *ORDER_VALUES, "inserted_at", "updated_at")
    kept = stored.join(latest.select("order_id"), "order_id", "left_anti")
    prior = stored.join(latest.select("order_id"), "order_id", "left_semi").select(
        "order_id", F.col("inserted_at").alias("_stored_inserted_at"), F.lit(True).alias("_stored")
    )
    changed = latest.join(prior, "order_id", "left").select(
        "order_id", *ORDER_VALUES,
        F.when(F.col("_stored"), F.col("_stored_inserted_at")).otherwise(F.col("_first")).alias("inserted_at"),
        F.col("_last").alias("updated_at"),
    )
    return with_order_derivations(kept.unionByName(changed), threshold).select(*ORDER_TABLE_COLUMNS)


def latest_order_versions(records: DataFrame) -> DataFrame:
    """Per order id in the reports: fields of its last valid row, that row's place, and its row count."""
    valid = records.where(F.col("valid"))
    values = ("file_id", "row_no", *ORDER_VALUES)
    agg = valid.groupBy("order_id").agg(
        F.max_by(F.struct(*[F.col(v) for v in values]), stamp()).alias("_w"),
        F.count(F.lit(1)).alias("versions"),
    )
    return agg.select(
        "order_id",
        *[F.col("_w").getField(v).alias(v) for v in ("file_id", "row_no", "order_date", "order_status",
                                                    "paid_amount_bdt", "due_amount_bdt", "conversation_id")],
        "versions",
    )


def moved_orders(order_book: DataFrame, records: DataFrame) -> DataFrame:
    """Stored orders whose merged date differs from the stored one."""
    upd = order_updates(records).select("order_id", F.col("order_date").alias("new_date"))
    stored = order_book.select("order_id", F.col("order_date").alias("old_date"))
    return stored.join(upd, "order_id").where(~F.col("old_date").eqNullSafe(F.col("new_date"))).select(
        "order_id", "old_date", "new_date"
    )


def late_cancellations(order_book: DataFrame, records: DataFrame) -> DataFrame:
    """Per stored order date: stored successful orders that the reports turn into cancellations."""
    upd = order_updates(records).where(~successful_order(F.col("order_status"))).select("order_id")
    stored = order_book.where(successful_order(F.col("order_status")))
    hit = stored.join(upd, "order_id", "left_semi")
    return hit.groupBy(F.col("order_date").alias("date")).agg(
        F.count(F.lit(1)).alias("orders"),
        F.sum(order_amount(F.col("paid_amount_bdt"), F.col("due_amount_bdt"))).cast(K.TOTAL_MONEY).alias("revenue_bdt"),
    )


def touched_dates(ads_records: DataFrame, order_records: DataFrame, order_book: DataFrame) -> DataFrame:
    """Dates whose KPIs an upload changes: dates of valid incoming rows and former dates of their orders."""
    t, f = F.lit(True), F.lit(False)
    ads = ads_records.where(F.col("valid")).select("date", f.alias("by_orders"), t.alias("by_ads"))
    valid_orders = order_records.where(F.col("valid"))
    new = valid_orders.select(F.col("order_date").alias("date"), t.alias("by_orders"), f.alias("by_ads"))
    old = order_book.join(valid_orders.select("order_id"), "order_id", "left_semi").select(
        F.col("order_date").alias("date"), t.alias("by_orders"), f.alias("by_ads")
    )
    return (
        ads.unionByName(new)
        .unionByName(old)
        .where(F.col("date").isNotNull())
        .groupBy("date")
        .agg(F.max("by_orders").alias("by_orders"), F.max("by_ads").alias("by_ads"))
    )


def kpi_dates(ads: DataFrame, orders: DataFrame) -> DataFrame:
    """Dates that have a KPI row: an order, or a campaign-level ads row."""
    o = orders.select(F.col("order_date").alias("date"))
    a = K.filter_campaign_level(ads).select("date")
    return o.unionByName(a).distinct()


def emptied_dates(before_ads, before_orders, after_ads, after_orders, dates=None) -> DataFrame:
    """Dates with a KPI row before and none after.

    Only dates an upload touches can lose their rows, so passing the touched
    dates restricts both sides with an IN list that reaches the scans (and
    the merge inputs), keeping the work proportional to the upload.
    """
    def within(df, column):
        return K.filter_run_dates(df, dates, column)

    before = kpi_dates(within(before_ads, "date"), within(before_orders, "order_date"))
    after = kpi_dates(within(after_ads, "date"), within(after_orders, "order_date"))
    return before.join(after, "date", "left_anti")


def _both_kinds(ads_records: DataFrame, order_records: DataFrame) -> DataFrame:
    """Ads and order rows in one frame with their kind, date, validity, level and stamp."""
    ads = ads_records.select(
        F.lit("ads").alias("kind"), F.col("date"), "valid", F.col("delivery_level"), stamp().alias("stamp")
    )
    orders = order_records.select(
        F.lit("orders").alias("kind"),
        F.col("order_date").alias("date"),
        "valid",
        F.lit(None).cast("string").alias("delivery_level"),
        stamp().alias("stamp"),
    )
    return ads.unionByName(orders)


def _first_dates():
    is_ads, is_orders = F.col("kind") == "ads", F.col("kind") == "orders"
    first_order = F.min_by(F.col("date"), F.when(is_orders, F.col("stamp")))
    first_ad = F.min_by(F.col("date"), F.when(is_ads, F.col("stamp")))
    return first_order, first_ad


def infer_run_date(ads_records: DataFrame, order_records: DataFrame) -> DataFrame:
    """One row: date of the first order row, else of the first ads row (rejected rows included)."""
    first_order, first_ad = _first_dates()
    return _both_kinds(ads_records, order_records).agg(F.coalesce(first_order, first_ad).alias("date"))


def ingest_summary(ads_records: DataFrame, order_records: DataFrame) -> DataFrame:
    """One row of counts for an ingest run plus its inferred run date (one aggregate over both kinds)."""
    is_ads, is_orders = F.col("kind") == "ads", F.col("kind") == "orders"
    first_order, first_ad = _first_dates()
    return _both_kinds(ads_records, order_records).agg(
        F.count_if(is_ads).alias("ads"),
        F.count_if(is_orders).alias("orders"),
        F.count_if(is_ads & ~F.col("valid")).alias("ads_rejected"),
        F.count_if(is_orders & ~F.col("valid")).alias("orders_rejected"),
        F.count_if(is_ads & (F.col("delivery_level") == "")).alias("ads_without_level"),
        F.coalesce(first_order, first_ad).alias("date"),
    )


def intake_counts(kind: str) -> list[Column]:
    """What the ingest summary needs of one report kind, to be observed while its rows are written."""
    date = "date" if kind == "ads" else "order_date"
    return [F.count(F.lit(1)).alias("rows"), F.count_if(~F.col("valid")).alias("rejected"), F.min_by(date, stamp()).alias("first_date")]


def latest_account_rows(ads_records: DataFrame, values=("spend_bdt", "conversations")) -> DataFrame:
    """Last valid ads row per account and ads key, so re-sent reports replace earlier numbers."""
    keys = ("account_id", *AD_KEYS)
    return latest_per_key(ads_records.where(F.col("valid")), keys, values, [stamp()])


def campaign_spend_by_account(ads_records: DataFrame) -> DataFrame:
    """Per ad account, date and campaign: campaign-level spend, conversations and impressions."""
    latest = latest_account_rows(ads_records, ("spend_bdt", "conversations", "impressions"))
    camp = latest.where(is_campaign_level(F.col("delivery_level")))
    return camp.groupBy("account_id", "date", "campaign_name").agg(
        F.sum("spend_bdt").cast(K.TOTAL_MONEY).alias("spend_bdt"),
        F.sum("conversations").cast(K.TOTAL_MONEY).alias("conversations"),
        F.sum("impressions").cast("decimal(38,0)").alias("impressions"),
    )


def account_daily_spend(ads_records: DataFrame) -> DataFrame:
    """Per ad account and date: campaign-level spend, conversations and distinct campaigns.

    Rows are first reduced to the last row per account and ads key, so a
    re-sent report replaces, rather than adds to, the earlier numbers.
    """
    latest = latest_account_rows(ads_records)
    camp = latest.where(is_campaign_level(F.col("delivery_level")))
    per_campaign = camp.groupBy("account_id", "date", "campaign_name").agg(
        F.sum("spend_bdt").alias("spend_bdt"), F.sum("conversations").alias("conversations")
    )
    return per_campaign.groupBy("account_id", "date").agg(
        F.sum("spend_bdt").cast(K.TOTAL_MONEY).alias("spend_bdt"),
        F.sum("conversations").cast(K.TOTAL_MONEY).alias("conversations"),
        F.count(F.lit(1)).alias("campaigns"),
    )


def prospecting_split(merged_ads: DataFrame) -> DataFrame:
    """Per date: campaign-level spend of prospecting campaigns and of the rest."""
    camp = K.filter_campaign_level(merged_ads)
    zero = F.lit(0).cast(K.TOTAL_MONEY)
    p = F.coalesce(F.col("is_prospecting"), F.lit(False))
    return camp.groupBy("date").agg(
        F.coalesce(F.sum(F.when(p, F.col("spend_bdt"))).cast(K.TOTAL_MONEY), zero).alias("prospecting_spend_bdt"),
        F.coalesce(F.sum(F.when(~p, F.col("spend_bdt"))).cast(K.TOTAL_MONEY), zero).alias("other_spend_bdt"),
    )
