"""Splitting a day's ad budget among campaigns.

A campaign's conversations are taken to grow with the square root of its spend,
times a strength fitted to its past days. The most conversations come from
budgets in proportion to the squared strengths, where no campaign gets more than it
has ever spent in a day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def campaign_strengths(days: DataFrame) -> DataFrame:
    """Least-squares strength and highest daily spend of each campaign that ever won a conversation."""
    spend = F.col("spend_bdt").cast("double")
    strength = F.sum(F.col("conversations").cast("double") * F.sqrt(spend)) / F.sum(spend)
    days = days.where("spend_bdt > 0 and conversations is not null")
    fits = days.groupBy("campaign_name").agg(strength.alias("strength"), F.max("spend_bdt").alias("max_spend_bdt"))
    return fits.where("strength > 0")


def budget_level(fits: DataFrame, budget: float) -> float:
    """Taka per squared strength for campaigns below their highest spend; infinite if all can have theirs.

    Starts as if there were no highest spend. What campaigns at their highest
    leave over raises the level of the others, until no further one gets there.
    Each step is one small aggregate.
    """
    want, most = F.col("strength") * F.col("strength"), F.col("max_spend_bdt").cast("double")
    level, before = 0.0, None
    while True:
        full = most <= F.lit(level) * want
        n, spent, rest = fits.agg(F.count_if(full), F.sum(F.when(full, most)), F.sum(F.when(~full, want))).first()
        if rest is None:
            return float("inf")
        if n == before:
            return level
        level, before = (budget - (spent or 0.0)) / rest, n


def plan_budgets(fits: DataFrame, budget: float) -> DataFrame:
    """Each campaign's part of ``budget`` and the conversations to expect; reads ``fits`` several times."""
    share = F.lit(budget_level(fits, budget)) * F.col("strength") * F.col("strength")
    planned = fits.withColumn("budget_bdt", F.least(F.col("max_spend_bdt").cast("double"), share))
    return planned.withColumn("expected_conversations", F.col("strength") * F.sqrt("budget_bdt"))
