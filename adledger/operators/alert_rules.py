"""Alert rules as data: each rule judges one entity's metric over its last values.

A rule names an entity (the account, a campaign or an ad set), a metric, a
comparison and how many values in a row must agree. Only the values that some rule
asks for go into the windows, which hold one row per rule and date.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from adledger import config
from adledger.operators.analytics import campaign_daily_metrics
from adledger.operators.kpis import KPI_MEASURES

RULE_KEYS = ("entity_level", "entity_id", "rule_id")
CAMPAIGN_METRICS = ("spend_bdt", "impressions", "conversations", "cost_per_conversation_bdt")
ADSET_METRICS = ("frequency",)
# Comparisons with a threshold, and those with the value before.
BOUNDS, TRENDS = ("above", "below"), ("rising", "falling")


def rules_in_force(rules: DataFrame) -> DataFrame:
    """The latest definition of each entity's rules; those that can never fire are left out."""
    terms = ("metric", "comparison", "threshold", "window_days", "severity", "finding")
    latest = rules.groupBy(*RULE_KEYS).agg(F.max_by(F.struct(*terms), "rule_no").alias("rule")).select(*RULE_KEYS, "rule.*")
    comparable = F.col("comparison").isin(*TRENDS) | (F.col("comparison").isin(*BOUNDS) & F.col("threshold").isNotNull())
    return latest.where(comparable & (F.col("window_days") >= 1))


def _values(rows: DataFrame, level: str, entity: Column, metrics: Iterable[str]) -> DataFrame:
    """One row per entity, date and metric that has a value."""
    each = F.array(*[F.struct(F.lit(m).alias("metric"), F.col(m).cast("double").alias("value")) for m in metrics])
    return rows.select("date", F.lit(level).alias("entity_level"), entity.alias("entity_id"), F.inline(each)).where("value is not null")


def entity_values(kpis: DataFrame, ads: DataFrame) -> DataFrame:
    """Daily values of the account's KPIs, of each campaign, and of each ad set's frequency."""
    adset = F.concat("campaign_name", F.lit(" / "), "adset_name")
    adsets = ads.where(F.lower("delivery_level") == "ad set").groupBy("date", adset.alias("adset")).agg(F.max("frequency").alias("frequency"))
    account = _values(kpis, "account", F.lit(config.ACCOUNT_SCOPE), KPI_MEASURES)
    campaigns = _values(campaign_daily_metrics(ads), "campaign", F.col("campaign_name"), CAMPAIGN_METRICS)
    return account.unionByName(campaigns).unionByName(_values(adsets, "adset", F.col("adset"), ADSET_METRICS))


def judge(values: DataFrame, rules: DataFrame) -> DataFrame:
    """Dates on which each rule's last ``window_days`` values, gaps in dates aside, all agree.

    A value that doesn't agree breaks the run, so what counts is how many values
    have passed since the last break. The first value of a trend has none to be
    compared with and can only begin a run.
    """
    by_date = Window.partitionBy(*RULE_KEYS).orderBy("date")
    value, comparison, before = F.col("value"), F.col("comparison"), F.lag("value").over(by_date)
    agrees = (
        F.when(comparison == "above", value > F.col("threshold"))
        .when(comparison == "below", value < F.col("threshold"))
        .when(comparison == "rising", value > before)
        .when(comparison == "falling", value < before)
    )
    rows = values.join(rules, ["entity_level", "entity_id", "metric"])
    rows = rows.withColumn("agrees", F.coalesce(agrees, F.lit(False))).withColumn("place", F.row_number().over(by_date))
    broken = F.max(F.when(~F.col("agrees"), F.col("place"))).over(by_date.rowsBetween(Window.unboundedPreceding, 0))
    run = F.col("place") - F.coalesce(broken, F.lit(0)) + F.when(comparison.isin(*TRENDS), 1).otherwise(0)
    return rows.withColumn("run", run).where(F.col("run") >= F.col("window_days")).drop("run", "place", "agrees")


def rule_alerts(kpis: DataFrame, eligible_dates: DataFrame, ads: DataFrame, rules: DataFrame) -> DataFrame:
    """Alerts of all rules on the eligible dates, with their evidence as JSON text."""
    fired = judge(entity_values(kpis, ads), rules_in_force(rules)).join(eligible_dates, "date", "left_semi")
    evidence = F.to_json(F.struct("metric", "value", F.col("threshold").alias("target"), F.col("window_days").alias("days")))
    return fired.select(
        "date", *RULE_KEYS, "severity", "finding", "value", evidence.alias("evidence"),
        F.lit(None).cast("string").alias("recommendation"), F.lit("normal").alias("confidence"),
    )
