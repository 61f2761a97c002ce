"""Ads row helpers: campaign level, prospecting mark and currency conversion."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from adledger import config
from adledger.functions.numbers import scale_by, to_money


def is_campaign_level(level: Column) -> Column:
    """True when the delivery level, lowercased and untrimmed, is 'campaign'."""
    return F.lower(level) == F.lit("campaign")


def is_prospecting(
    campaign: Column,
    adset: Column,
    cold: tuple[str, ...] = config.COLD_KEYWORDS,
    warm: tuple[str, ...] = config.WARM_KEYWORDS,
) -> Column:
    """Cold-audience mark: a cold keyword and no warm keyword in the names.

    Keywords match as substrings of "<campaign> <ad set>" lowercased, so a
    short warm keyword such as 'rm' also matches inside longer words.
    """
    names = F.lower(F.concat_ws(" ", F.coalesce(campaign, F.lit("")), F.coalesce(adset, F.lit(""))))

    def judged(hay: Column) -> Column:
        any_cold = F.lit(False)
        for word in cold:
            any_cold = any_cold | hay.contains(word)
        any_warm = F.lit(False)
        for word in warm:
            any_warm = any_warm | hay.contains(word)
        return any_cold & ~any_warm

    # As an array's element, the names are lowercased once and not for each keyword.
    return F.get(F.transform(F.array(names), judged), F.lit(0))


def spend_in_bdt(spend_sgd: Column, spend_bdt: Column, fx: Decimal = config.FX_SGD_TO_BDT) -> Column:
    """Spend in taka: SGD times the rate when SGD parses (zero included), else the BDT value."""
    return F.when(spend_sgd.isNotNull(), to_money(scale_by(spend_sgd, fx))).otherwise(to_money(spend_bdt))


def unit_cost_in_bdt(value: Column, fx: Decimal = config.FX_SGD_TO_BDT, zero_is_null: bool = False) -> Column:
    """A per-unit cost converted at the rate, as double."""
    v = value.cast("double")
    if zero_is_null:
        v = F.when(v != 0, v)
    return v * F.lit(float(fx))
