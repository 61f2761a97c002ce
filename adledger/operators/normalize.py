"""Normalized ads and order records built from resolved report fields.

Everything is a Column expression over the resolved text, so the whole
normalization runs inside one code-generated projection per row.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adledger import config
from adledger.functions.ads import is_campaign_level, is_prospecting, spend_in_bdt, unit_cost_in_bdt
from adledger.functions.dates import coerce_date
from adledger.functions.numbers import parse_number, to_money
from adledger.functions.orders import order_amount, order_class, successful_order

AD_NUMBER_FIELDS = (
    "spend_sgd",
    "spend_bdt",
    "conversations",
    "results",
    "clicks",
    "impressions",
    "ctr",
    "cpm",
    "frequency",
    "cost_per_conversation",
)
ORDER_NUMBER_FIELDS = ("paid", "due")

def zero_money():
    return F.lit(0).cast("decimal(18,6)")

NORMALIZED_AD_COLUMNS = (
    "date",
    "account_id",
    "campaign_name",
    "adset_name",
    "ad_name",
    "ids",
    "objective",
    "is_prospecting",
    "delivery_level",
    "spend_bdt",
    "impressions",
    "clicks_all",
    "ctr_all",
    "cpm_bdt",
    "frequency",
    "conversations",
    "cost_per_conversation_bdt",
)

NORMALIZED_ORDER_COLUMNS = (
    "order_id",
    "order_date",
    "order_status",
    "paid_amount_bdt",
    "due_amount_bdt",
    "order_amount_bdt",
    "conversation_id",
    "successful_order_flag",
    "classification",
)


def with_numbers(resolved: DataFrame, fields: tuple[str, ...]) -> DataFrame:
    """Add ``numbers``: the parsed values of the numeric ``fields``, in their order.

    One function over an array keeps the code that Spark generates for a row small;
    written out for each field, it is too long for the JVM to compile.
    """
    return resolved.withColumn("numbers", F.transform(F.array(*[F.col(f + "_text") for f in fields]), parse_number))


def ad_number(field: str):
    return F.get(F.col("numbers"), F.lit(AD_NUMBER_FIELDS.index(field)))


def normalize_ads(resolved: DataFrame, fx: Decimal = config.FX_SGD_TO_BDT) -> DataFrame:
    """Add the 17 normalized ads fields to resolved rows (nothing is rejected here).

    Spend and conversations are kept only on campaign-level rows, because an
    export repeats the same totals at every level of the campaign tree.
    """
    campaign_row = is_campaign_level(F.col("delivery_level"))
    # Conversations fall back to results; zero is kept.
    conversations = to_money(F.coalesce(ad_number("conversations"), ad_number("results")))
    return with_numbers(resolved, AD_NUMBER_FIELDS).withColumns(
        {
            "date": coerce_date(F.col("date_text")),
            "adset_name": F.coalesce(F.col("adset_name"), F.lit("")),
            "ad_name": F.coalesce(F.col("ad_name"), F.lit("")),
            "is_prospecting": is_prospecting(F.col("prospecting_campaign"), F.col("prospecting_adset")),
            "is_campaign": campaign_row,
            "ungated_spend_bdt": spend_in_bdt(ad_number("spend_sgd"), ad_number("spend_bdt"), fx),
            "ungated_conversations": conversations,
        }
    ).withColumns(
        {
            "spend_bdt": F.when(campaign_row, F.col("ungated_spend_bdt")).otherwise(zero_money()),
            "conversations": F.when(campaign_row, F.col("ungated_conversations")).otherwise(zero_money()),
            "impressions": ad_number("impressions"),
            "clicks_all": ad_number("clicks").cast("double"),
            "ctr_all": ad_number("ctr").cast("double"),
            "cpm_bdt": unit_cost_in_bdt(ad_number("cpm"), fx, zero_is_null=True),
            "frequency": ad_number("frequency").cast("double"),
            "cost_per_conversation_bdt": unit_cost_in_bdt(ad_number("cost_per_conversation"), fx),
        }
    ).drop("numbers")


def normalize_orders(resolved: DataFrame, threshold: Decimal = config.ORDER_CLASS_THRESHOLD) -> DataFrame:
    """Add the normalized order fields and their derived columns to resolved rows."""
    paid, due = (F.coalesce(to_money(F.get(F.col("numbers"), F.lit(k))), zero_money()) for k in range(2))
    return with_numbers(resolved, ORDER_NUMBER_FIELDS).withColumns(
        {"order_date": coerce_date(F.col("order_date_text")), "paid_amount_bdt": paid, "due_amount_bdt": due}
    ).drop("numbers").transform(lambda df: with_order_derivations(df, threshold))


def with_order_derivations(df: DataFrame, threshold: Decimal = config.ORDER_CLASS_THRESHOLD) -> DataFrame:
    """Recompute amount, success flag and class from the stored columns."""
    amount = order_amount(F.col("paid_amount_bdt"), F.col("due_amount_bdt")).try_cast("decimal(18,6)")
    return df.withColumn("order_amount_bdt", amount).withColumns(
        {
            "successful_order_flag": successful_order(F.col("order_status")),
            "classification": order_class(F.col("order_amount_bdt"), threshold),
        }
    )


def number_fields_long(resolved: DataFrame, fields: tuple[str, ...], kind: str) -> DataFrame:
    """One row per data row and numeric field with its text and parsed value."""
    stacked = F.inline(
        F.array(*[F.struct(F.lit(f).alias("field"), F.col(f + "_text").alias("text")) for f in fields])
    )
    return resolved.select(F.lit(kind).alias("report_kind"), "file_id", "row_no", stacked).withColumn(
        "value", parse_number(F.col("text"))
    )
