"""Target flags, north-star score, alert history gate and target alerts.

All of these work on KPI rows, one per date and scope, so their size is
bounded by the number of calendar days, not by the fact tables.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from adledger import config
from adledger.config import Targets

FLAG_COLUMNS = ("revenue_hit", "orders_hit", "spend_hit", "roas_hit", "cpa_green")


def _hit(cond: Column) -> Column:
    return F.coalesce(cond, F.lit(False))


def target_flags(kpis: DataFrame, targets: Targets = config.DEFAULT_TARGETS) -> DataFrame:
    """Add the five target flags; bounds are inclusive and a null KPI is a miss."""
    t = targets
    return kpis.withColumns(
        {
            "revenue_hit": _hit(F.col("revenue_bdt") >= F.lit(t.revenue_min)),
            "orders_hit": _hit(F.col("orders").between(F.lit(t.orders_min), F.lit(t.orders_max))),
            "spend_hit": _hit(F.col("ad_spend_bdt").between(F.lit(t.spend_min), F.lit(t.spend_max))),
            "roas_hit": _hit(F.col("roas") >= F.lit(float(t.roas_min))),
            "cpa_green": _hit(F.col("blended_cpa") <= F.lit(float(t.cpa_max))),
        }
    )


def north_star(
    flags: DataFrame,
    green_min: int = config.GREEN_MIN_POINTS,
    yellow_min: int = config.YELLOW_MIN_POINTS,
) -> DataFrame:
    """Add ``points`` (true flags, 0-5) and ``color`` (Green / Yellow / Red)."""
    points = sum((F.col(c).cast("bigint") for c in FLAG_COLUMNS), F.lit(0).cast("bigint"))
    return flags.withColumn("points", points).withColumn(
        "color",
        F.when(F.col("points") >= green_min, F.lit("Green"))
        .when(F.col("points") >= yellow_min, F.lit("Yellow"))
        .otherwise(F.lit("Red")),
    )


def history_gate(kpis: DataFrame, min_days: int = config.MIN_HISTORY_DAYS) -> DataFrame:
    """Add ``history_days`` (KPI dates up to and including this one) and ``eligible``."""
    w = Window.partitionBy("scope", "scope_keys").orderBy("date").rowsBetween(Window.unboundedPreceding, 0)
    return kpis.withColumn("history_days", F.count(F.lit(1)).over(w)).withColumn(
        "eligible", F.col("history_days") >= F.lit(min_days)
    )


def _fmt(c: Column, decimals: int = 2) -> Column:
    return F.coalesce(F.format_number(c.cast("double"), decimals), F.lit("n/a"))


def _rule(rule_id, flag, severity, kpi, value: Column, target, finding: Column, action: str | None) -> Column:
    evidence = F.to_json(
        F.struct(F.lit(kpi).alias("kpi"), value.cast("double").alias("value"), F.lit(target).alias("target"))
    )
    recommendation = F.to_json(F.struct(F.lit(action).alias("action"))) if action else F.lit(None).cast("string")
    return F.when(
        ~F.col(flag),
        F.struct(
            F.lit(rule_id).alias("rule_id"),
            F.lit(severity).alias("severity"),
            finding.alias("finding"),
            evidence.alias("evidence"),
            recommendation.alias("recommendation"),
        ),
    )


def target_rules(targets: Targets = config.DEFAULT_TARGETS) -> list[Column]:
    """The shipped example rules T1-T5: one per missed daily target."""
    t = targets
    return [
        _rule(
            "T1", "revenue_hit", "high", "revenue_bdt", F.col("revenue_bdt"), t.revenue_min,
            F.concat(F.lit("Revenue below target: "), _fmt(F.col("revenue_bdt"), 0)),
            "Check order flow and cancellations for the day",
        ),
        _rule(
            "T2", "orders_hit", "medium", "orders", F.col("orders"), f"{t.orders_min}-{t.orders_max}",
            F.concat(F.lit("Orders outside the daily band: "), F.col("orders").cast("string")),
            "Compare conversations and conversion with the previous week",
        ),
        _rule(
            "T3", "spend_hit", "low", "ad_spend_bdt", F.col("ad_spend_bdt"), f"{t.spend_min:g}-{t.spend_max:g}",
            F.concat(F.lit("Ad spend outside the daily band: "), _fmt(F.col("ad_spend_bdt"), 0)),
            "Adjust campaign budgets toward the daily band",
        ),
        _rule(
            "T4", "roas_hit", "high", "roas", F.col("roas"), t.roas_min,
            F.concat(F.lit("ROAS below target: "), _fmt(F.col("roas"))),
            "Shift budget to campaigns with the best return",
        ),
        _rule(
            "T5", "cpa_green", "medium", "blended_cpa", F.col("blended_cpa"), t.cpa_max,
            F.concat(F.lit("Blended CPA above target: "), _fmt(F.col("blended_cpa"))),
            "Review cost per conversation of the costliest campaigns",
        ),
    ]


ALERT_COLUMNS = (
    "date",
    "entity_level",
    "entity_id",
    "rule_id",
    "severity",
    "finding",
    "evidence",
    "recommendation",
    "confidence",
)


def evaluate_alert_rules(gated: DataFrame, rules: list[Column] | None = None) -> DataFrame:
    """One account alert per eligible date and rule whose predicate fires.

    ``gated`` holds KPI rows with flags and ``eligible``; each rule is a Column
    that is a struct(rule_id, severity, finding, evidence, recommendation)
    when the rule fires and null otherwise.
    """
    rules = rules if rules is not None else target_rules()
    fired = gated.where(F.col("eligible")).select(
        "date", F.inline(F.array_compact(F.array(*rules)))
    )
    return fired.select(
        "date",
        F.lit(config.ACCOUNT_SCOPE).alias("entity_level"),
        F.lit(config.ACCOUNT_SCOPE).alias("entity_id"),
        "rule_id",
        "severity",
        "finding",
        "evidence",
        "recommendation",
        F.lit("normal").alias("confidence"),
    )
