"""Jobs checked against plain-Python results on the small test folders."""

import datetime as dt
import os
from decimal import ROUND_HALF_UP, Decimal

import pytest
from adledger.jobs import kpis as K
from adledger.jobs import uploads as U
from tests import brute


@pytest.fixture(scope="module")
def folder(sf0001):
    return sf0001


def test_upsert_orders_table_values(spark, folder):
    last, _ = brute.latest_orders(folder)
    book = {r["order_id"]: r for r in brute.table(folder, "order_book")}
    got = {r.order_id: r for r in U.upsert_orders_table(spark, folder).collect()}
    assert got.keys() == book.keys() | last.keys()
    for k, g in got.items():
        if k in last:
            r = last[k]
            want = (r["order_date"], r["order_status"], r["paid"], r["due"], r["conversation_id"])
        else:
            b = book[k]
            want = (b["order_date"], b["order_status"], b["paid_amount_bdt"], b["due_amount_bdt"], b["conversation_id"])
        assert (g.order_date, g.order_status, g.paid_amount_bdt, g.due_amount_bdt, g.conversation_id) == want
        assert g.successful_order_flag == brute.successful(g.order_status)
        if k in book:
            assert g.inserted_at == book[k]["inserted_at"].replace(tzinfo=None)


def _half_away(x, digits):
    q = Decimal(1).scaleb(-digits)
    return Decimal(x).quantize(q, rounding=ROUND_HALF_UP)


def test_nightly_recompute_for_a_fixed_clock(spark, folder):
    kpis = {r.date: r for r in K.daily_kpis(spark, folder).collect()}
    day = sorted(kpis)[len(kpis) // 2]
    as_of = dt.datetime.combine(day + dt.timedelta(days=1), dt.time(1, 0))
    rows = U.nightly_recompute(spark, folder, as_of=as_of).collect()
    assert [r.date for r in rows] == [day]
    assert rows[0].asDict() == kpis[day].asDict()
    empty = U.nightly_recompute(spark, folder, as_of=dt.datetime(2030, 1, 1)).collect()
    assert empty == []


def test_backfill_range(spark, folder):
    kpis = {r.date: r for r in K.daily_kpis(spark, folder).collect()}
    start, end = dt.date(2025, 3, 1), dt.date(2025, 3, 31)
    got = {r.date: r for r in U.kpi_backfill(spark, folder, start, end).collect()}
    assert got.keys() == {d for d in kpis if start <= d <= end}
    assert all(got[d].asDict() == kpis[d].asDict() for d in got)


def test_upsert_daily_kpis(spark, folder):
    cut = dt.date(2025, 7, 1)
    kpis = {r.date: r for r in K.daily_kpis(spark, folder).collect()}
    got = {r.date: r for r in U.upsert_daily_kpis(spark, folder).collect()}
    assert got.keys() == set(kpis)
    since = cut - dt.timedelta(days=30)
    for d, r in got.items():
        if d < since:
            assert r.updated_at == r.inserted_at == dt.datetime(2025, 7, 1)
        elif d < cut:
            assert (r.inserted_at, r.updated_at) == (dt.datetime(2025, 7, 1), dt.datetime(2025, 7, 2))
        else:
            assert r.inserted_at == r.updated_at == dt.datetime(2025, 7, 2)
        assert r.revenue_bdt == kpis[d].revenue_bdt and r.orders == kpis[d].orders


def test_prospecting_split_and_emptied_dates(spark, folder):
    ads = {}
    for r in brute.table(folder, "ad_stats"):
        ads[(r["date"], r["campaign_name"], r["adset_name"], r["ad_name"], r["delivery_level"])] = (None, r["spend_bdt"])
    last = {}
    for r in brute.ad_records(folder):
        if r["valid"]:
            k = (r["date"], r["campaign_name"], r["adset_name"], r["ad_name"], r["delivery_level"])
            if k not in last or r["stamp"] > last[k]["stamp"]:
                last[k] = r
    for k, r in last.items():
        ads[k] = (brute.prospecting(r["_campaign_cell"], r["_adset_cell"]), r["gated_spend"])
    want = {}
    for k, (p, spend) in ads.items():
        if k[4].lower() != "campaign":
            continue
        a, b = want.get(k[0], (Decimal(0), Decimal(0)))
        if spend is not None:
            a, b = (a + spend, b) if p else (a, b + spend)
        want[k[0]] = (a, b)
    got = {r.date: (r.prospecting_spend_bdt, r.other_spend_bdt) for r in U.prospecting_spend_split(spark, folder).collect()}
    assert got == want

    book = {r["order_id"]: r["order_date"] for r in brute.table(folder, "order_book")}
    last_orders, _ = brute.latest_orders(folder)
    after_orders = dict(book)
    after_orders.update({k: r["order_date"] for k, r in last_orders.items()})
    camp_dates = {k[0] for k in ads if k[4].lower() == "campaign"}
    stored_camp = {r["date"] for r in brute.table(folder, "ad_stats") if r["delivery_level"].lower() == "campaign"}
    before = set(book.values()) | stored_camp
    after = set(after_orders.values()) | camp_dates
    assert {r.date for r in U.emptied_kpi_dates(spark, folder).collect()} == before - after


def test_nightly_history_from_stored_kpis_matches_facts(spark, folder, scratch):
    from adledger.operators import kpis as KO
    from adledger.plans import ingest as P
    from adledger.sources import tables as T

    ads, orders = T.ad_stats(spark, folder), T.order_book(spark, folder)
    kpis = sorted(r.date for r in K.daily_kpis(spark, folder).collect())
    day = kpis[5]
    as_of = dt.datetime.combine(day + dt.timedelta(days=1), dt.time(2, 0))
    stored = P.kpi_table_rows(KO.daily_kpis(ads, orders), P.as_timestamp(dt.datetime(2025, 1, 1)))
    a = os.path.join(scratch, "nightly-a")
    b = os.path.join(scratch, "nightly-b")
    P.nightly_recompute(spark, ads, orders, a, as_of=as_of)
    P.nightly_recompute(spark, ads, orders, b, as_of=as_of, stored_kpis=stored)
    alerts_a = sorted(tuple(r) for r in spark.read.parquet(os.path.join(a, "alerts")).drop("inserted_at").collect())
    alerts_b = sorted(tuple(r) for r in spark.read.parquet(os.path.join(b, "alerts")).drop("inserted_at").collect())
    assert alerts_a == alerts_b == []
    day = kpis[10]
    as_of = dt.datetime.combine(day + dt.timedelta(days=1), dt.time(2, 0))
    c = os.path.join(scratch, "nightly-c")
    P.nightly_recompute(spark, ads, orders, c, as_of=as_of, stored_kpis=stored)
    assert {r.date for r in spark.read.parquet(os.path.join(c, "alerts")).collect()} <= {day}
    assert spark.read.parquet(os.path.join(c, "alerts")).count() > 0
