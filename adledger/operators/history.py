"""How orders changed from upload to upload.

The versions of an order are its stored row and its valid report rows in upload
order. Each is compared with the one before it, so nothing is replayed: a change of
an order takes its old amount from one day and adds the new one to another.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from adledger.functions.dates import utc_date
from adledger.functions.orders import order_amount, successful_order
from adledger.operators.kpis import TOTAL_MONEY, daily_order_totals, filter_campaign_level
from adledger.operators.merge import latest_per_key
from adledger.plans.batch import AD_KEYS, ORDER_KEYS, stamp

_VALUES = ("order_date", "order_status", "paid_amount_bdt", "due_amount_bdt")


def upload_order() -> Column:
    return F.struct("uploaded_at", "file_name", "file_id", "row_no")


def order_day_revisions(order_book: DataFrame, records: DataFrame) -> DataFrame:
    """Per order date and upload date: revenue and orders at its end, where these changed.

    An order counts with the last version of each upload date, so a window holds at
    most one row per upload date, however often a report repeats the order.
    """
    last = F.max_by(F.struct(*_VALUES), upload_order()).alias("version")
    versions = records.where("valid").groupBy("order_id", utc_date(F.col("uploaded_at")).alias("upload_date")).agg(last)
    versions = versions.select("order_id", "upload_date", "version.*")
    stored = order_book.join(versions.select("order_id").distinct(), "order_id", "left_semi")
    stored = stored.select("order_id", F.lit(None).cast("date").alias("upload_date"), *_VALUES)

    sold = successful_order(F.col("order_status"))
    amount = order_amount(F.col("paid_amount_bdt"), F.col("due_amount_bdt")).cast(TOTAL_MONEY)
    counted = F.struct("order_date", F.when(sold, amount).otherwise(0).cast(TOTAL_MONEY).alias("revenue"), sold.cast("bigint").alias("orders"))
    before = F.lag("now").over(Window.partitionBy("order_id").orderBy(F.col("upload_date").asc_nulls_first()))
    steps = stored.unionByName(versions).select("order_id", "upload_date", counted.alias("now")).withColumn("before", before)
    # The order leaves its old day and enters its new one, which may be the same.
    parts = F.array(F.struct(F.lit(1).alias("sign"), F.col("now").alias("day")), F.struct(F.lit(-1).alias("sign"), F.col("before").alias("day")))
    moves = steps.where("upload_date is not null").select("upload_date", F.inline(parts)).where("day is not null")
    changes = moves.groupBy(F.col("day.order_date").alias("order_date"), "upload_date").agg(
        F.sum(F.col("sign") * F.col("day.revenue")).cast(TOTAL_MONEY).alias("revenue_change_bdt"),
        F.sum(F.col("sign") * F.col("day.orders")).alias("orders_change"),
    ).where("revenue_change_bdt != 0 or orders_change != 0")

    first = daily_order_totals(order_book).select(F.col("date").alias("order_date"), F.col("revenue_bdt").alias("first_revenue"), F.col("orders").alias("first_orders"))
    so_far = Window.partitionBy("order_date").orderBy("upload_date").rowsBetween(Window.unboundedPreceding, 0)
    total = lambda start, change: F.coalesce(F.col(start), F.lit(0)) + F.sum(change).over(so_far)
    return changes.join(first, "order_date", "left").select(
        "order_date",
        "upload_date",
        total("first_revenue", "revenue_change_bdt").cast(TOTAL_MONEY).alias("revenue_bdt"),
        total("first_orders", "orders_change").alias("orders"),
        "revenue_change_bdt",
        "orders_change",
    )


def order_status_changes(order_book: DataFrame, records: DataFrame) -> DataFrame:
    """Per pair of statuses: how often orders went from one to the next, with amounts and days taken.

    Statuses are compared as exact texts, where null is one more value. The days run
    from the order's date to the upload that brought the new status.
    """
    place = ("uploaded_at", "file_name", "file_id", "row_no")
    reported = records.where("valid").select("order_id", *_VALUES, *place)
    ids = reported.select("order_id").distinct()
    stored = order_book.join(ids, "order_id", "left_semi").select("order_id", *_VALUES)
    versions = reported.unionByName(stored, allowMissingColumns=True)
    by_upload = Window.partitionBy("order_id").orderBy(*[F.col(c).asc_nulls_first() for c in place])
    before = F.lag(F.struct("order_status")).over(by_upload)
    moved = versions.withColumn("before", before).where(F.col("before").isNotNull() & ~F.col("before.order_status").eqNullSafe(F.col("order_status")))
    amount = order_amount(F.col("paid_amount_bdt"), F.col("due_amount_bdt"))
    per_order = moved.groupBy(F.col("before.order_status").alias("from_status"), F.col("order_status").alias("to_status"), "order_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(amount).alias("amount"),
        F.sum(F.datediff(utc_date(F.col("uploaded_at")), "order_date")).alias("days"),
    )
    return per_order.groupBy("from_status", "to_status").agg(
        F.sum("n").alias("changes"),
        F.count(F.lit(1)).alias("orders"),
        F.sum("amount").cast(TOTAL_MONEY).alias("amount_bdt"),
        (F.sum("days") / F.sum("n")).alias("avg_days"),
    )


def kpi_sources(ad_stats: DataFrame, ads_records: DataFrame, order_book: DataFrame, order_records: DataFrame, files: DataFrame) -> DataFrame:
    """Per date and report file: the revenue, orders and ad spend that the merged tables have from it.

    A stored row comes from the file with the last valid report row of its key.
    Rows that no report touches have a null file. Both tables are summed up by date
    and file before they meet.
    """

    def sourced(stored: DataFrame, records: DataFrame, keys: tuple, values: tuple) -> DataFrame:
        latest = latest_per_key(records.where("valid"), keys, (*values, "file_id"), [stamp()])
        columns = list(dict.fromkeys((*keys, *values)))
        kept = stored.select(*columns).join(latest.select(*keys), list(keys), "left_anti")
        return latest.unionByName(kept, allowMissingColumns=True)

    orders = sourced(order_book, order_records, ORDER_KEYS, _VALUES)
    sold = successful_order(F.col("order_status"))
    revenue = F.when(sold, order_amount(F.col("paid_amount_bdt"), F.col("due_amount_bdt")))
    orders = orders.groupBy(F.col("order_date").alias("date"), "file_id").agg(F.sum(revenue).alias("revenue"), F.count_if(sold).alias("n"))
    ads = filter_campaign_level(sourced(ad_stats, ads_records, AD_KEYS, ("spend_bdt",)))
    ads = ads.groupBy("date", "file_id").agg(F.sum("spend_bdt").alias("spend"))
    both = orders.unionByName(ads, allowMissingColumns=True).groupBy("date", "file_id").agg(
        *[F.coalesce(F.sum(c), F.lit(0)).cast(kind).alias(name) for c, name, kind in _SOURCED]
    )
    names = files.select("file_id", "file_name")
    return both.join(names, "file_id", "left").select("date", "file_id", "file_name", *[name for _, name, _ in _SOURCED])


_SOURCED = (("revenue", "revenue_bdt", TOTAL_MONEY), ("n", "orders", "bigint"), ("spend", "ad_spend_bdt", TOTAL_MONEY))
