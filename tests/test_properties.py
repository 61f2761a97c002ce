"""Property checks: generated texts against the plain-Python rules, and laws of the KPI job."""

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from adledger.functions.dates import coerce_date
from adledger.functions.numbers import parse_number
from adledger.jobs import kpis as J
from adledger.operators import kpis as K
from adledger.sources import tables
from tests import brute

# Texts shaped like report cells: digits, signs, separators, units and stray letters.
CELL = st.text(alphabet=list("0123456789+-.,eE %$()abx/ \t") + [" ", "৳", "১"], max_size=14)
DATE_TEXT = st.one_of(
    CELL,
    st.dates(min_value=dt.date(1990, 1, 1), max_value=dt.date(2030, 12, 31)).map(lambda d: d.isoformat()),
    st.dates(min_value=dt.date(1990, 1, 1), max_value=dt.date(2030, 12, 31)).map(
        lambda d: f"{d.month}/{d.day}/{d.year}"),
    st.integers(min_value=0, max_value=99999).map(str),
    st.tuples(st.integers(1, 13), st.integers(1, 32), st.integers(2020, 2026)).map(lambda t: f"{t[0]}/{t[1]}/{t[2]}"),
)

SETTINGS = settings(max_examples=5, deadline=None, suppress_health_check=list(HealthCheck))


@SETTINGS
@given(st.lists(CELL, min_size=50, max_size=200))
def test_numbers_match_plain_python(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(parse_number(F.col("t"))).collect()]
    assert got == [brute.parse_number(t) for t in texts]


@SETTINGS
@given(st.lists(DATE_TEXT, min_size=50, max_size=200))
def test_dates_match_plain_python(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(coerce_date(F.col("t"))).collect()]
    assert got == [brute.coerce_date(t) for t in texts]


def test_kpis_do_not_depend_on_partitioning_or_order(spark, sf001):
    base = sorted(tuple(r) for r in J.daily_kpis(spark, sf001).collect())
    ads = tables.ad_stats(spark, sf001).repartition(13).orderBy(F.rand(7))
    orders = tables.order_book(spark, sf001).repartition(5, "order_status").orderBy(F.rand(3))
    shuffled = sorted(tuple(r) for r in K.daily_kpis(ads, orders).collect())
    assert shuffled == base


def test_class_split_adds_up_to_totals(spark, sf001):
    rows = K.daily_order_totals(tables.order_book(spark, sf001)).collect()
    for r in rows:
        assert r.mco_orders + r.pcmo_orders == r.orders
        assert r.mco_revenue + r.pcmo_revenue == r.revenue_bdt


def test_non_campaign_rows_never_change_kpis(spark, sf001):
    ads = tables.ad_stats(spark, sf001)
    orders = tables.order_book(spark, sf001)
    base = sorted(tuple(r) for r in K.daily_kpis(ads, orders).collect())
    noisy = ads.withColumn(
        "spend_bdt",
        F.when(F.lower("delivery_level") == "campaign", F.col("spend_bdt")).otherwise(F.lit(123456).cast("decimal(18,6)")),
    )
    assert sorted(tuple(r) for r in K.daily_kpis(noisy, orders).collect()) == base


NAME = st.one_of(
    st.none(),
    st.text(alphabet=list("abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ _-#0123456789É🔥"), max_size=24),
    st.sampled_from(["COLD_SALES", "BRAND", "RETARGET_SALES", "COLD_PERFORMANCE", "Broad #1", "RMK", "Platform"]),
)


@SETTINGS
@given(st.lists(st.tuples(NAME, NAME), min_size=50, max_size=200))
def test_prospecting_matches_plain_python(spark, pairs):
    from adledger.functions.ads import is_prospecting

    df = spark.createDataFrame(pairs, "c string, a string")
    got = [r[0] for r in df.select(is_prospecting(F.col("c"), F.col("a"))).collect()]
    assert got == [brute.prospecting(c, a) for c, a in pairs]
