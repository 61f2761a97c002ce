"""Derived order columns: total amount, success flag and order class."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from adledger import config


def order_amount(paid: Column, due: Column) -> Column:
    """Paid plus due, each null taken as 0 (exact decimal)."""
    return F.coalesce(paid, F.lit(0)) + F.coalesce(due, F.lit(0))


def successful_order(status: Column) -> Column:
    """False only when the status, lowercased, contains 'cancelled'; never null.

    'Canceled' with one l, 'Returned' and a missing status all count as sales.
    """
    return ~F.lower(F.coalesce(status, F.lit(""))).contains("cancelled")


def order_class(amount: Column, threshold: Decimal = config.ORDER_CLASS_THRESHOLD) -> Column:
    """'MCO' below the threshold, otherwise 'PCMO'; cancelled orders included."""
    return F.when(amount < F.lit(Decimal(str(threshold))), F.lit("MCO")).otherwise(F.lit("PCMO"))
