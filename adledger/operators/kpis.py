"""Daily blended KPIs from the stored ads and orders tables.

Both fact tables are reduced to one row per date before they meet (six
conditional sums over orders in one aggregate, two sums over campaign rows
of ads), so the only join is between two small per-date tables. Partial
aggregation keeps a heavy sale day from gathering in one task.
"""

from __future__ import annotations

from collections.abc import Iterable
from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adledger import config
from adledger.functions import kpi
from adledger.functions.ads import is_campaign_level
from adledger.functions.orders import order_amount, order_class, successful_order

TOTAL_MONEY = "decimal(28,6)"

KPI_COLUMNS = (
    "date",
    "scope",
    "scope_keys",
    "revenue_bdt",
    "orders",
    "ad_spend_bdt",
    "blended_cpa",
    "roas",
    "conv_to_order_pct",
    "aov",
    "mco_orders",
    "pcmo_orders",
    "mco_revenue",
    "pcmo_revenue",
)

KPI_MEASURES = KPI_COLUMNS[3:]
KPI_KEYS = ("date", "scope", "scope_keys")


def filter_run_dates(df: DataFrame, dates: Iterable | None, column: str = "date") -> DataFrame:
    """Rows whose ``column`` is one of ``dates`` (all rows when dates is None).

    The predicate is a plain IN list on the column, so it reaches the
    Parquet scan and prunes date partitions.
    """
    if dates is None:
        return df
    values = [F.lit(d).cast("date") for d in dates]
    if not values:
        return df.where(F.lit(False))
    return df.where(F.col(column).isin(*values))


def filter_campaign_level(ads: DataFrame) -> DataFrame:
    """Campaign-level rows only ('Campaign', 'campaign', ... but not ' Campaign')."""
    return ads.where(is_campaign_level(F.col("delivery_level")))


def daily_order_totals(orders: DataFrame, threshold: Decimal = config.ORDER_CLASS_THRESHOLD) -> DataFrame:
    """Per order date: revenue and count of successful orders, and their class split.

    Every date with an order gets a row, also when all its orders are
    cancelled (the measures are then zero).
    """
    amount = order_amount(F.col("paid_amount_bdt"), F.col("due_amount_bdt"))
    ok = successful_order(F.col("order_status"))
    mco = order_class(amount, threshold) == "MCO"
    zero = F.lit(0)

    def money(c):
        return F.sum(c).cast(TOTAL_MONEY)

    return orders.groupBy(F.col("order_date").alias("date")).agg(
        money(F.when(ok, amount).otherwise(zero)).alias("revenue_bdt"),
        F.count_if(ok).alias("orders"),
        F.count_if(ok & mco).alias("mco_orders"),
        F.count_if(ok & ~mco).alias("pcmo_orders"),
        money(F.when(ok & mco, amount).otherwise(zero)).alias("mco_revenue"),
        money(F.when(ok & ~mco, amount).otherwise(zero)).alias("pcmo_revenue"),
    )


def daily_ad_totals(ads: DataFrame) -> DataFrame:
    """Per date with campaign rows: summed spend and conversations (a sum of only nulls is null)."""
    return (
        filter_campaign_level(ads)
        .groupBy("date")
        .agg(
            F.sum("spend_bdt").cast(TOTAL_MONEY).alias("ad_spend_bdt"),
            F.sum("conversations").cast(TOTAL_MONEY).alias("conversations"),
        )
    )


BLEND_COLUMNS = (
    "date",
    "revenue_bdt",
    "orders",
    "ad_spend_bdt",
    "conversations",
    "mco_orders",
    "pcmo_orders",
    "mco_revenue",
    "pcmo_revenue",
)


def blend_orders_ads(order_totals: DataFrame, ad_totals: DataFrame) -> DataFrame:
    """Full outer join of the two per-date tables; missing measures become 0.

    Conversations stay null when missing and become null when 0, so the
    conversion rate is undefined rather than infinite.
    """
    money0 = F.lit(0).cast(TOTAL_MONEY)
    j = order_totals.join(ad_totals, "date", "full")
    return j.select(
        "date",
        F.coalesce("revenue_bdt", money0).alias("revenue_bdt"),
        F.coalesce("orders", F.lit(0).cast("bigint")).alias("orders"),
        F.coalesce("ad_spend_bdt", money0).alias("ad_spend_bdt"),
        F.nullif(F.col("conversations"), F.lit(0)).alias("conversations"),
        F.coalesce("mco_orders", F.lit(0).cast("bigint")).alias("mco_orders"),
        F.coalesce("pcmo_orders", F.lit(0).cast("bigint")).alias("pcmo_orders"),
        F.coalesce("mco_revenue", money0).alias("mco_revenue"),
        F.coalesce("pcmo_revenue", money0).alias("pcmo_revenue"),
    )


def kpi_rows(blended: DataFrame) -> DataFrame:
    """KPI rows (account scope) from the blended per-date measures."""
    return blended.select(
        "date",
        F.lit(config.ACCOUNT_SCOPE).alias("scope"),
        F.lit(config.EMPTY_SCOPE_KEYS).alias("scope_keys"),
        "revenue_bdt",
        "orders",
        "ad_spend_bdt",
        kpi.blended_cpa(F.col("ad_spend_bdt"), F.col("orders")).alias("blended_cpa"),
        kpi.roas(F.col("revenue_bdt"), F.col("ad_spend_bdt")).alias("roas"),
        kpi.conv_to_order_pct(F.col("orders"), F.col("conversations")).alias("conv_to_order_pct"),
        kpi.aov(F.col("revenue_bdt"), F.col("orders")).alias("aov"),
        "mco_orders",
        "pcmo_orders",
        "mco_revenue",
        "pcmo_revenue",
    )


def daily_kpis(
    ads: DataFrame,
    orders: DataFrame,
    dates: Iterable | None = None,
    threshold: Decimal = config.ORDER_CLASS_THRESHOLD,
) -> DataFrame:
    """One KPI row per date with an order or a campaign-level ads row.

    ``dates`` restricts both fact tables before aggregating (all dates when None).
    """
    dates = None if dates is None else list(dates)
    o = daily_order_totals(filter_run_dates(orders, dates, "order_date"), threshold)
    a = daily_ad_totals(filter_run_dates(ads, dates, "date"))
    return kpi_rows(blend_orders_ads(o, a))
