"""Blended KPI ratios.

Each guard is "> 0", so a zero or negative denominator gives null. Sums are
exact decimals; they are cast to double only for the division.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def blended_cpa(spend: Column, orders: Column) -> Column:
    return F.when(orders > 0, spend.cast("double") / orders.cast("double"))


def roas(revenue: Column, spend: Column) -> Column:
    return F.when(spend > 0, revenue.cast("double") / spend.cast("double"))


def conv_to_order_pct(orders: Column, conversations: Column) -> Column:
    return F.when(conversations > 0, orders.cast("double") / conversations.cast("double") * F.lit(100.0))


def aov(revenue: Column, orders: Column) -> Column:
    return F.when(orders > 0, revenue.cast("double") / orders.cast("double"))
