"""Row validation: split normalized rows into valid rows and rejected rows with reasons.

A rejected row is never silently dropped: callers write the rejected rows
and their reasons to a quarantine table, and strict runs fail.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BIGINT_MAX = 9223372036854775807
BIGINT_MIN = -9223372036854775808


def _reasons(*checks: tuple[Column, str]) -> Column:
    """Names of the checks that hold, in order (plain array concatenation, so it stays in generated code)."""
    none = F.array().cast("array<string>")
    return F.concat(*[F.when(F.coalesce(cond, F.lit(False)), F.array(F.lit(name))).otherwise(none) for cond, name in checks])


def _empty(c: Column) -> Column:
    return c.isNull() | (c == "")


def ad_reasons() -> Column:
    imp = F.col("impressions")
    return _reasons(
        (F.col("date").isNull(), "missing_date"),
        (_empty(F.col("campaign_name")), "missing_campaign"),
        (imp != F.floor(imp), "fractional_impressions"),
        ((imp > F.lit(BIGINT_MAX)) | (imp < F.lit(BIGINT_MIN)), "impressions_overflow"),
    )


def order_reasons() -> Column:
    return _reasons(
        (_empty(F.col("order_id")), "missing_order_id"),
        (F.col("order_date").isNull(), "missing_order_date"),
    )


def with_validation(df: DataFrame, reasons: Column) -> DataFrame:
    """Add ``reasons`` (array, in rule order) and ``valid`` (no reason applies)."""
    return df.withColumn("reasons", reasons).withColumn("valid", F.size(F.col("reasons")) == 0)


def validate_ads(normalized: DataFrame) -> DataFrame:
    return with_validation(normalized, ad_reasons())


def validate_orders(normalized: DataFrame) -> DataFrame:
    return with_validation(normalized, order_reasons())


class RejectedRowsError(RuntimeError):
    """Raised in strict mode when a batch has rejected rows."""


def fail_if_rejected(rejected: int, what: str) -> None:
    """Strict mode: raise when rows were rejected."""
    if rejected:
        raise RejectedRowsError(f"{what}: {rejected} rejected rows; see the quarantine table")
