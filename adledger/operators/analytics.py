"""Reporting analytics over the stored tables and the KPI rows.

Windows here run over KPI rows (one per date and scope), whose number is
bounded by calendar days, or over per-(date, campaign) aggregates; none
gathers raw fact rows into one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from adledger.functions import kpi
from adledger.functions.orders import order_amount, successful_order
from adledger.operators.kpis import TOTAL_MONEY, daily_order_totals, filter_campaign_level

WIDE_MONEY = "decimal(38,6)"


def _day(c: str = "date"):
    return F.unix_date(F.col(c)).cast("bigint")


def campaign_daily_metrics(ads: DataFrame) -> DataFrame:
    """Per date and campaign: summed campaign-level spend, impressions, conversations, cost per conversation."""
    agg = filter_campaign_level(ads).groupBy("date", "campaign_name").agg(
        F.sum("spend_bdt").cast(TOTAL_MONEY).alias("spend_bdt"),
        F.sum("impressions").cast("bigint").alias("impressions"),
        F.sum("conversations").cast(TOTAL_MONEY).alias("conversations"),
    )
    return agg.withColumn(
        "cost_per_conversation_bdt",
        F.when(
            F.col("spend_bdt").isNotNull() & (F.col("conversations") > 0),
            F.col("spend_bdt").cast("double") / F.col("conversations").cast("double"),
        ),
    )


def campaign_revenue_share(ads: DataFrame, orders: DataFrame) -> DataFrame:
    """Each campaign's estimated part of its date's revenue and orders, and the return on its spend.

    Orders name no campaign, so a date's successful orders are shared out by the
    campaigns' conversations. Dates without conversations give no row. Both
    tables are summed up by date or campaign before they meet.
    """
    rows = campaign_daily_metrics(ads).where(F.col("conversations") > 0)
    everything = F.sum("conversations").over(Window.partitionBy("date")).cast("double")
    rows = rows.withColumn("share", F.col("conversations").cast("double") / everything)
    totals = daily_order_totals(orders).select("date", F.col("revenue_bdt").alias("day_revenue"), F.col("orders").alias("day_orders"))

    def part(total: str):
        return F.coalesce(F.col(total).cast("double"), F.lit(0.0)) * F.col("share")

    spend = F.col("spend_bdt")
    return rows.join(totals, "date", "left").select(
        "date",
        "campaign_name",
        "spend_bdt",
        part("day_revenue").alias("revenue_bdt"),
        part("day_orders").alias("orders"),
        F.when(spend > 0, part("day_revenue") / spend.cast("double")).alias("roas"),
    )


def top_campaigns(metrics: DataFrame, k: int = 3) -> DataFrame:
    """Per date, the ``k`` campaigns with the highest spend (ties by name).

    A row_number filter over a window lets Spark keep only the top rows of
    each date per partition before the shuffle.
    """
    w = Window.partitionBy("date").orderBy(F.col("spend_bdt").desc(), F.col("campaign_name"))
    ranked = metrics.where(F.col("spend_bdt").isNotNull()).withColumn("rank", F.row_number().over(w))
    return ranked.where(F.col("rank") <= k).select("date", F.col("rank").cast("int"), "campaign_name", "spend_bdt")


def kpi_rolling(kpis: DataFrame, days: int = 7) -> DataFrame:
    """Per KPI date, the blended KPIs over the trailing ``days`` calendar days."""
    w = Window.partitionBy("scope", "scope_keys").orderBy(_day()).rangeBetween(-(days - 1), 0)
    rolled = kpis.select(
        "date",
        F.count(F.lit(1)).over(w).alias("days"),
        F.sum("revenue_bdt").over(w).cast(WIDE_MONEY).alias("revenue_bdt"),
        F.sum("orders").over(w).cast("bigint").alias("orders"),
        F.sum("ad_spend_bdt").over(w).cast(WIDE_MONEY).alias("ad_spend_bdt"),
    )
    return rolled.select(
        "date", "days", "revenue_bdt", "orders", "ad_spend_bdt",
        kpi.blended_cpa(F.col("ad_spend_bdt"), F.col("orders")).alias("blended_cpa"),
        kpi.roas(F.col("revenue_bdt"), F.col("ad_spend_bdt")).alias("roas"),
        kpi.aov(F.col("revenue_bdt"), F.col("orders")).alias("aov"),
    )


def kpi_monthly(kpis: DataFrame) -> DataFrame:
    """Per calendar month with KPI rows: totals and blended ratios."""
    m = kpis.groupBy(F.trunc("date", "month").alias("month")).agg(
        F.count(F.lit(1)).alias("days"),
        F.sum("revenue_bdt").cast(WIDE_MONEY).alias("revenue_bdt"),
        F.sum("orders").cast("bigint").alias("orders"),
        F.sum("ad_spend_bdt").cast(WIDE_MONEY).alias("ad_spend_bdt"),
        F.sum("mco_orders").cast("bigint").alias("mco_orders"),
        F.sum("pcmo_orders").cast("bigint").alias("pcmo_orders"),
    )
    return m.withColumns(
        {
            "blended_cpa": kpi.blended_cpa(F.col("ad_spend_bdt"), F.col("orders")),
            "roas": kpi.roas(F.col("revenue_bdt"), F.col("ad_spend_bdt")),
            "aov": kpi.aov(F.col("revenue_bdt"), F.col("orders")),
        }
    )


def green_streaks(scores: DataFrame) -> DataFrame:
    """Per scored date: consecutive Green calendar days ending at it (0 when not Green).

    Gaps and islands: for Green dates, day number minus Green rank is
    constant along a run of consecutive days.
    """
    green = scores.where(F.col("color") == "Green").select("date")
    island = _day() - F.row_number().over(Window.orderBy("date"))
    runs = green.withColumn("island", island).withColumn(
        "green_streak", F.row_number().over(Window.partitionBy("island").orderBy("date")).cast("bigint")
    )
    return scores.select("date", "color").join(runs.select("date", "green_streak"), "date", "left").select(
        "date", "color", F.coalesce("green_streak", F.lit(0).cast("bigint")).alias("green_streak")
    )


def daily_status_mix(orders: DataFrame) -> DataFrame:
    """Per order date and exact status text: order count and summed amount."""
    return orders.groupBy(F.col("order_date").alias("date"), "order_status").agg(
        F.count(F.lit(1)).alias("orders"),
        F.sum(order_amount(F.col("paid_amount_bdt"), F.col("due_amount_bdt"))).cast(TOTAL_MONEY).alias("amount_bdt"),
    )


def order_status_values(orders: DataFrame) -> DataFrame:
    """Per exact status text: orders, summed amount and whether the status counts as a sale."""
    return orders.groupBy("order_status").agg(
        F.count(F.lit(1)).alias("orders"),
        F.sum(order_amount(F.col("paid_amount_bdt"), F.col("due_amount_bdt"))).cast(TOTAL_MONEY).alias("amount_bdt"),
    ).withColumn("successful_order_flag", successful_order(F.col("order_status")))


def kpi_anomalies(kpis: DataFrame, lookback: int = 28, min_rows: int = 14, z_min: float = 3.0) -> DataFrame:
    """Dates whose successful order count is at least ``z_min`` standard deviations from the prior weeks."""
    w = Window.partitionBy("scope", "scope_keys").orderBy(_day()).rangeBetween(-lookback, -1)
    stats = kpis.select(
        "date",
        "orders",
        F.count(F.lit(1)).over(w).alias("n"),
        F.avg(F.col("orders").cast("double")).over(w).alias("mean_orders"),
        F.stddev_pop(F.col("orders").cast("double")).over(w).alias("sd_orders"),
    )
    z = (F.col("orders") - F.col("mean_orders")) / F.col("sd_orders")
    return (
        stats.where((F.col("n") >= min_rows) & (F.col("sd_orders") > 0))
        .withColumn("z", z)
        .where(F.abs(F.col("z")) >= z_min)
        .select("date", "orders", "mean_orders", "sd_orders", "z")
    )


def approx_daily_conversations(orders: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per order date, estimated distinct conversation ids (HyperLogLog++, mergeable partial sketches)."""
    return orders.groupBy(F.col("order_date").alias("date")).agg(
        F.approx_count_distinct("conversation_id", rsd).alias("distinct_conversations")
    )


def approx_amount_quantiles(orders: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per order date with sales: approximate median and 90th percentile of successful order amounts."""
    amount = order_amount(F.col("paid_amount_bdt"), F.col("due_amount_bdt")).cast("decimal(19,6)")
    q = orders.where(successful_order(F.col("order_status"))).groupBy(F.col("order_date").alias("date")).agg(
        F.percentile_approx(amount, [0.5, 0.9], accuracy).alias("q")
    )
    return q.select("date", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"))


def next_day_forecast(kpis: DataFrame, trailing_days: int = 7, weeks: int = 4) -> DataFrame:
    """Forecast of the next day's successful orders and revenue after each KPI date.

    The forecast averages two estimates: the mean over the trailing
    ``trailing_days`` calendar days, and the mean of the same weekday over
    the previous ``weeks`` weeks (falling back to the trailing mean when that
    weekday has no history). Where the next day has a KPI row, its actual
    values are attached so the forecast can be scored.
    """
    by_day = Window.partitionBy("scope", "scope_keys").orderBy(_day())
    trailing = by_day.rangeBetween(-(trailing_days - 1), 0)
    # Rows of one weekday are 7 days apart, so this frame holds ``weeks`` of them.
    weekday = Window.partitionBy("scope", "scope_keys", F.dayofweek("date")).orderBy(_day()).rangeBetween(
        -7 * (weeks - 1), 0
    )
    base = kpis.select(
        "date",
        F.date_add("date", 1).alias("forecast_date"),
        F.avg(F.col("orders").cast("double")).over(trailing).alias("trail_orders"),
        F.avg(F.col("revenue_bdt").cast("double")).over(trailing).alias("trail_revenue"),
    )
    # The same-weekday mean ending a week before the forecast day, keyed by that day.
    same_day = kpis.select(
        F.date_add("date", 7).alias("anchor"),
        F.avg(F.col("orders").cast("double")).over(weekday).alias("wk_orders"),
        F.avg(F.col("revenue_bdt").cast("double")).over(weekday).alias("wk_revenue"),
    )
    joined = base.join(same_day, base["forecast_date"] == same_day["anchor"], "left")
    actual = kpis.select(
        F.col("date").alias("actual_date"),
        F.col("orders").alias("actual_orders"),
        F.col("revenue_bdt").cast("double").alias("actual_revenue_bdt"),
    )
    out = joined.select(
        F.col("date").alias("based_on"),
        "forecast_date",
        ((F.col("trail_orders") + F.coalesce("wk_orders", "trail_orders")) / 2).alias("forecast_orders"),
        ((F.col("trail_revenue") + F.coalesce("wk_revenue", "trail_revenue")) / 2).alias("forecast_revenue_bdt"),
    )
    return out.join(actual, out["forecast_date"] == actual["actual_date"], "left").drop("actual_date")


def week_over_week(kpis: DataFrame) -> DataFrame:
    """Each KPI date against the same weekday one week earlier (null when that day has no KPI row).

    A self-join on date minus 7 days over KPI rows (one per date), so the
    comparison never depends on row order.
    """
    prior = kpis.select(
        F.date_add("date", 7).alias("date"),
        "scope",
        "scope_keys",
        F.col("date").alias("prior_date"),
        F.col("revenue_bdt").alias("prior_revenue_bdt"),
        F.col("orders").alias("prior_orders"),
        F.col("ad_spend_bdt").alias("prior_ad_spend_bdt"),
        F.col("roas").alias("prior_roas"),
    )
    j = kpis.join(prior, ["date", "scope", "scope_keys"], "left")

    def change(now: str, before: str):
        return F.when(F.col(before) != 0, F.col(now).cast("double") / F.col(before).cast("double") - 1)

    return j.select(
        "date",
        "prior_date",
        "revenue_bdt",
        "prior_revenue_bdt",
        change("revenue_bdt", "prior_revenue_bdt").alias("revenue_change"),
        "orders",
        "prior_orders",
        change("orders", "prior_orders").alias("orders_change"),
        "ad_spend_bdt",
        "prior_ad_spend_bdt",
        change("ad_spend_bdt", "prior_ad_spend_bdt").alias("spend_change"),
        "roas",
        "prior_roas",
    )
