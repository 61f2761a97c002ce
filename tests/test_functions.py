"""Edge cases of the scalar rules, on small rows built here."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from adledger.functions.ads import is_prospecting
from adledger.functions.dates import coerce_date
from adledger.functions.numbers import parse_number
from adledger.functions.orders import order_amount, order_class, successful_order
from adledger.operators import kpis as K

NUMBERS = [
    ("1,234.50", Decimal("1234.5")),
    ("1,23,456", Decimal("123456")),
    ("1,5", Decimal("15")),
    ("2.57%", Decimal("2.57")),
    ("12abc", Decimal("12")),
    ("1.2.3", Decimal("1.2")),
    ("0x10", Decimal("0")),
    ("   7   ", Decimal("7")),
    ("-5", Decimal("-5")),
    ("+.5", Decimal("0.5")),
    ("5.", Decimal("5")),
    ("1e3", Decimal("1000")),
    ("1e", Decimal("1")),
    ("$5", None),
    ("(5)", None),
    ("NaN", None),
    ("Infinity", None),
    ("১২৩", None),
    ("-", None),
    ("", None),
    (None, None),
    ("1e40", None),
    ("1১2", Decimal("1")),
    ("\x01 12", None),
    (" 12", Decimal("12")),
    ("1-2", Decimal("1")),
    ("0E100", Decimal("0")),
    ("1e400", None),
]


def test_parse_number(spark):
    df = spark.createDataFrame([(t,) for t, _ in NUMBERS], "t string")
    got = [r[0] for r in df.select(parse_number(F.col("t"))).collect()]
    assert got == [w for _, w in NUMBERS]


DATES = [
    ("2025-9-03 1", None),
    ("2025-12-1 ", None),
    ("2025-12-1T", None),
    ("2025-12- 1", None),
    ("-123-12-01", None),
    ("2024-02-29x", dt.date(2024, 2, 29)),
    ("0001-01-01", dt.date(1, 1, 1)),
    ("2025-09-03", dt.date(2025, 9, 3)),
    ("2025-09-03 14:22:01", dt.date(2025, 9, 3)),
    (" 2025-09-03T10:00 ", dt.date(2025, 9, 3)),
    ("9/3/2025", dt.date(2025, 9, 3)),
    ("09/03/2025", dt.date(2025, 9, 3)),
    ("45903", dt.date(2025, 9, 3)),
    ("2025-02-30", None),
    ("13/45/2025", None),
    ("yesterday", None),
    ("9/3/2025 10:00", None),
    ("", None),
    (None, None),
]


def test_coerce_date(spark):
    df = spark.createDataFrame([(t,) for t, _ in DATES], "t string")
    got = [r[0] for r in df.select(coerce_date(F.col("t"))).collect()]
    assert got == [w for _, w in DATES]


@pytest.mark.parametrize(
    "campaign,adset,expected",
    [
        ("COLD_SALES", None, True),
        ("BRAND", "Broadcast", True),
        ("RETARGET_SALES", "BROAD", False),
        ("COLD_PERFORMANCE", "BROAD", False),
        (None, None, False),
        ("Prospecting - Platform", None, False),
    ],
)
def test_prospecting(spark, campaign, adset, expected):
    df = spark.createDataFrame([(campaign, adset)], "c string, a string")
    assert df.select(is_prospecting(F.col("c"), F.col("a"))).first()[0] is expected


ORDERS = [
    ("Pending", "0", "1999.99", Decimal("1999.99"), True, "MCO"),
    ("Pending", "500", "1500", Decimal("2000"), True, "PCMO"),
    ("Partly CANCELLED", "0", "3000", Decimal("3000"), False, "PCMO"),
    ("Canceled", "0", "700", Decimal("700"), True, "MCO"),
    ("CANCELLED ", "0", "700", Decimal("700"), False, "MCO"),
    (None, None, None, Decimal("0"), True, "MCO"),
    ("Returned", "0", "-50", Decimal("-50"), True, "MCO"),
]


def test_order_derivations(spark):
    df = spark.createDataFrame(
        [(s, p, d) for s, p, d, *_ in ORDERS], "s string, p string, d string"
    ).select("s", F.col("p").cast("decimal(18,6)").alias("p"), F.col("d").cast("decimal(18,6)").alias("d"))
    amt = order_amount(F.col("p"), F.col("d"))
    got = df.select(amt, successful_order(F.col("s")), order_class(amt)).collect()
    assert [tuple(r) for r in got] == [(a, ok, c) for *_, a, ok, c in ORDERS]


ORDER_COLS = "order_id string, order_date date, order_status string, paid_amount_bdt decimal(18,6), due_amount_bdt decimal(18,6)"
AD_COLS = "date date, delivery_level string, spend_bdt decimal(18,6), conversations decimal(18,6)"


def _kpis(spark, orders, ads):
    o = spark.createDataFrame(orders, ORDER_COLS)
    a = spark.createDataFrame(ads, AD_COLS)
    return {r["date"]: r for r in K.daily_kpis(a, o).collect()}


def test_kpi_edge_days(spark):
    d1, d2, d3, d4, d5 = (dt.date(2025, 1, i) for i in range(1, 6))
    orders = [
        ("A", d1, "Pending", Decimal(0), Decimal(700)),
        ("C", d3, "Cancelled", Decimal(0), Decimal(700)),
        ("D", d4, "Pending", Decimal(0), Decimal(700)),
    ]
    ads = [
        (d2, "Campaign", Decimal(95), Decimal(4)),
        (d4, "campaign", Decimal(-95), Decimal(0)),
        (d5, "Ad set", Decimal(50), Decimal(3)),
    ]
    k = _kpis(spark, orders, ads)
    assert set(k) == {d1, d2, d3, d4}
    r = k[d1]
    assert (r.revenue_bdt, r.orders, r.ad_spend_bdt, r.blended_cpa, r.roas, r.conv_to_order_pct, r.aov) == (
        Decimal(700), 1, Decimal(0), 0.0, None, None, 700.0)
    r = k[d2]
    assert (r.revenue_bdt, r.orders, r.ad_spend_bdt, r.blended_cpa, r.roas, r.conv_to_order_pct, r.aov) == (
        Decimal(0), 0, Decimal(95), None, 0.0, 0.0, None)
    r = k[d3]
    assert (r.revenue_bdt, r.orders, r.blended_cpa, r.roas, r.conv_to_order_pct, r.aov) == (
        Decimal(0), 0, None, None, None, None)
    r = k[d4]
    assert (r.orders, r.ad_spend_bdt, r.blended_cpa, r.roas, r.conv_to_order_pct, r.aov) == (
        1, Decimal(-95), -95.0, None, None, 700.0)
    assert r.scope == "account" and r.scope_keys == "{}"


def golden_day(spark):
    """A day of 37 orders and 3 campaigns rebuilt from published sample totals (ids invented here)."""
    day = dt.date(2025, 9, 3)
    ok = [(615, 2), (650, 10), (665, 1), (700, 9), (1230, 1), (1300, 5), (1350, 1), (2650, 2), (7600, 1)]
    cancelled = [(650, 1), (700, 2), (1300, 1), (7600, 1)]
    orders, n = [], 0
    paid_done = False
    for amount, count in ok:
        for _ in range(count):
            n += 1
            if amount == 650 and not paid_done:
                orders.append((f"SO-{n}", day, "Delivered Payment Collected", Decimal(amount), Decimal(0)))
                paid_done = True
            else:
                orders.append((f"SO-{n}", day, "In Transit", Decimal(0), Decimal(amount)))
    for amount, count in cancelled:
        for _ in range(count):
            n += 1
            orders.append((f"SO-{n}", day, "Cancelled", Decimal(0), Decimal(amount)))
    camp = [(Decimal("18.98"), 139), (Decimal("18.36"), 58), (Decimal("17.24"), 202)]
    ads = [(day, "Campaign", sgd * 95, Decimal(conv)) for sgd, conv in camp]
    ads += [(day, "Ad set", sgd * 95, Decimal(conv)) for sgd, conv in camp]
    ads += [(day, "", Decimal("5185.10"), Decimal(399))]
    return _kpis(spark, orders, ads)[day]


def test_golden_day(spark):
    r = golden_day(spark)
    assert r.revenue_bdt == Decimal("36675") and r.orders == 32
    assert r.ad_spend_bdt == Decimal("5185.10")
    assert r.blended_cpa == pytest.approx(162.034375, abs=1e-6)
    assert r.roas == pytest.approx(7.073152, abs=1e-6)
    assert r.conv_to_order_pct == pytest.approx(8.020050, abs=1e-6)
    assert r.aov == pytest.approx(1146.09375, abs=1e-6)
    assert (r.mco_orders, r.mco_revenue, r.pcmo_orders, r.pcmo_revenue) == (29, Decimal(23775), 3, Decimal(12900))


def test_golden_day_score(spark):
    from adledger.operators.scoring import north_star, target_flags

    r = golden_day(spark)
    df = spark.createDataFrame([r])
    s = north_star(target_flags(df)).first()
    assert (s.revenue_hit, s.orders_hit, s.spend_hit, s.roas_hit, s.cpa_green) == (True, True, False, True, True)
    assert (s.points, s.color) == (4, "Green")
