"""Faults of the stored tables: rows that are stored twice, and days that an ad account lacks."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from adledger.functions.orders import order_amount, successful_order
from adledger.operators.kpis import TOTAL_MONEY, filter_campaign_level


def double_entries(stored: DataFrame, updates: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keys of rows that stand for the same thing as a row written later.

    Keys agree if they differ only in letter case or outer spaces. ``updates``
    are the report rows merged into ``stored``, with the place (``stamp``) of each;
    they were written after all others, which follow their ``updated_at``.
    Only keys and times are moved, never whole rows.
    """
    keys = list(keys)
    kept = stored.select(*keys, "updated_at").join(updates.select(*keys), keys, "left_anti")
    rows = updates.select(*keys, "stamp").unionByName(kept, allowMissingColumns=True)
    text = {name for name, kind in rows.dtypes if kind == "string"}
    folded = [(F.lower(F.trim(k)) if k in text else F.col(k)).alias(f"folded_{k}") for k in keys]
    written = F.struct(F.col("stamp").isNotNull().alias("reported"), "stamp", "updated_at", *keys).alias("written")
    rows = rows.select(*folded, written)
    same = [f"folded_{k}" for k in keys]
    last = rows.groupBy(*same).agg(F.max("written").alias("last"), F.count(F.lit(1)).alias("n")).where("n > 1")
    return rows.join(last, same).where(~F.col("written").eqNullSafe(F.col("last"))).select(*[F.col("written")[k].alias(k) for k in keys])


def counted_values(ads: DataFrame, orders: DataFrame) -> DataFrame:
    """Per date, what the rows add to its KPIs: successful orders with their revenue, campaign-level rows with their spend."""
    sold = orders.where(successful_order(F.col("order_status"))).groupBy(F.col("order_date").alias("date")).agg(
        F.count(F.lit(1)).alias("orders"), F.sum(order_amount(F.col("paid_amount_bdt"), F.col("due_amount_bdt"))).alias("revenue_bdt")
    )
    spent = filter_campaign_level(ads).groupBy("date").agg(F.count(F.lit(1)).alias("ads_rows"), F.sum("spend_bdt").alias("ad_spend_bdt"))
    kinds = {"orders": "bigint", "revenue_bdt": TOTAL_MONEY, "ads_rows": "bigint", "ad_spend_bdt": TOTAL_MONEY}
    return sold.join(spent, "date", "full").select("date", *[F.coalesce(F.col(c), F.lit(0)).cast(kind).alias(c) for c, kind in kinds.items()])


def missing_ad_days(ad_stats: DataFrame, reported: DataFrame) -> DataFrame:
    """Runs of dates without data between an account's first and last date with data.

    ``reported`` counts (``n``) the valid report rows per campaign_name, date and
    account_id. Stored rows name no account, so a campaign belongs to the one that
    most of its report rows name.
    """
    named = reported.where("account_id is not null").groupBy("campaign_name", "account_id").agg(F.sum("n").alias("n"))
    owners = named.groupBy("campaign_name").agg(F.min_by("account_id", F.struct(-F.col("n"), "account_id")).alias("account_id"))
    days = ad_stats.select("campaign_name", "date").union(reported.select("campaign_name", "date")).distinct()
    days = days.join(owners, "campaign_name").select("account_id", "date").distinct()
    days = days.withColumn("next", F.lead("date").over(Window.partitionBy("account_id").orderBy("date")))
    missing = F.datediff("next", "date") - 1
    return days.where(missing > 0).select(
        "account_id", F.date_add("date", 1).alias("first_date"), F.date_sub("next", 1).alias("last_date"), missing.cast("bigint").alias("days")
    )
