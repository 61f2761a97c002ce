"""Double entries, missing days and budgets against plain versions of their rules."""

import datetime as dt
import math
import os
from collections import Counter, defaultdict
from decimal import Decimal

import pytest

from adledger.jobs import analytics, cleanup, kpis, uploads
from adledger.operators import budgets
from adledger.operators.cleanup import double_entries
from adledger.plans.store import TableFolder
from tests import brute

AD_KEYS = ("date", "campaign_name", "adset_name", "ad_name", "delivery_level")
DAY = dt.timedelta(days=1)


def last_written(stored, reported, keys):
    """Groups of keys that agree, each in the order in which its rows were written."""
    stamps = {}
    for r in reported:
        key = tuple(r[k] for k in keys)
        stamps[key] = max(r["stamp"], stamps.get(key, r["stamp"]))
    groups = defaultdict(list)
    early = dt.datetime.min.replace(tzinfo=dt.timezone.utc)
    for r in stored:
        key = tuple(r[k] for k in keys)
        if key not in stamps:
            at = r["updated_at"]
            groups[fold(key)].append(((0, at is not None, at.replace(tzinfo=dt.timezone.utc) if at else early, key), key))
    for key, stamp in stamps.items():
        groups[fold(key)].append(((1, stamp), key))
    return [[key for _, key in sorted(g)] for g in groups.values()]


def fold(key):
    return tuple(k.lower().strip(" ") if isinstance(k, str) else k for k in key)


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_double_entries_are_merged(spark, data_root, scratch, name):
    folder = os.path.join(data_root, name)
    held = TableFolder(spark, os.path.join(scratch, f"double-{name}"))
    got = {r.date: (r.orders, r.revenue_bdt, r.ads_rows, r.ad_spend_bdt) for r in cleanup.merge_double_entries(spark, folder, held.path).collect()}

    orders = {(r.order_id,): r for r in uploads.upsert_orders_table(spark, folder).collect()}
    ads = {tuple(r[k] for k in AD_KEYS): r for r in uploads.upsert_ads_table(spark, folder).collect()}
    want = defaultdict(lambda: [0, Decimal(0), 0, Decimal(0)])
    order_groups = last_written(brute.table(folder, "order_book"), [r for r in brute.order_records(folder) if r["valid"]], ("order_id",))
    ad_groups = last_written(brute.table(folder, "ad_stats"), [r for r in brute.ad_records(folder) if r["valid"]], AD_KEYS)
    for key in (k for g in order_groups for k in g[:-1]):
        r = orders[key]
        if brute.successful(r.order_status):
            of = want[r.order_date]
            of[0], of[1] = of[0] + 1, of[1] + (r.paid_amount_bdt or 0) + (r.due_amount_bdt or 0)
    for key in (k for g in ad_groups for k in g[:-1]):
        if key[4].lower() == "campaign":
            want[key[0]][2] += 1
            want[key[0]][3] += ads[key].spend_bdt or 0
    assert got == {d: tuple(v) for d, v in want.items()}
    assert {r.order_id for r in held.current("orders").collect()} == {g[-1][0] for g in order_groups}
    assert {tuple(r[k] for k in AD_KEYS) for r in held.current("ads").collect()} == {g[-1] for g in ad_groups}

    # The stored KPI rows are those of the merged tables, and dates left empty have none.
    values = lambda df: {r.date: (r.revenue_bdt, r.orders, r.ad_spend_bdt) for r in df.collect()}
    fresh = values(kpis.K.daily_kpis(held.current("ads"), held.current("orders")))
    assert values(held.current("daily_kpis")) == fresh and {r.date for r in held.current("north_star").collect()} == set(fresh)


def test_the_row_written_last_stays(spark):
    # Made-up ids: reported rows come after all others, whatever their times.
    t = lambda day: dt.datetime(2025, 1, day)
    stored = spark.createDataFrame([("a1", t(9)), ("A1 ", None), (" a1", t(3)), ("b", t(1)), ("B", t(1)), ("c\t", t(1)), ("c", t(1)), ("d", t(9))], "order_id string, updated_at timestamp")
    updates = spark.createDataFrame([("D ", (1, 2)), (" d", (1, 3)), ("new", (9, 9))], "order_id string, stamp struct<a:int,b:int>")
    assert sorted(r.order_id for r in double_entries(stored, updates, ["order_id"]).collect()) == sorted(["A1 ", " a1", "B", "d", "D "])


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_missing_days_complete_each_accounts_span(spark, data_root, name):
    folder = os.path.join(data_root, name)
    valid = [r for r in brute.ad_records(folder) if r["valid"]]
    named = defaultdict(Counter)
    for r in valid:
        if r["account_id"] is not None:
            named[r["campaign_name"]][r["account_id"]] += 1
    owner = {c: min(n, key=lambda a: (-n[a], a.encode())) for c, n in named.items()}
    days = defaultdict(set)
    for r in [*valid, *brute.table(folder, "ad_stats")]:
        if r["campaign_name"] in owner:
            days[owner[r["campaign_name"]]].add(r["date"])
    got = defaultdict(set)
    for r in cleanup.missing_ad_days(spark, folder).collect():
        run = {r.first_date + k * DAY for k in range(r.days)}
        assert max(run) == r.last_date and {r.first_date - DAY, r.last_date + DAY} <= days[r.account_id]
        got[r.account_id] |= run
    span = lambda found: {min(found) + k * DAY for k in range((max(found) - min(found)).days + 1)}
    assert got == {a: span(found) - found for a, found in days.items() if span(found) - found}


@pytest.mark.parametrize("budget", [1, 900, 12500, 10**9])
def test_budgets_use_everything_where_it_brings_most(spark, sf0001, budget):
    rows = analytics.plan_campaign_budgets(spark, sf0001, budget).collect()
    most = sum(float(r.max_spend_bdt) for r in rows)
    assert rows and math.isclose(sum(r.budget_bdt for r in rows), min(budget, most), rel_tol=1e-9)
    # No taka would bring more conversations with another campaign that can still take it.
    gain = lambda r: r.expected_conversations / r.budget_bdt
    below = [gain(r) for r in rows if r.budget_bdt < float(r.max_spend_bdt) * (1 - 1e-9)]
    full = [gain(r) for r in rows if r.budget_bdt >= float(r.max_spend_bdt) * (1 - 1e-9)]
    assert not below or (math.isclose(min(below), max(below), rel_tol=1e-6) and min(full, default=math.inf) >= max(below) * (1 - 1e-6))


def test_strengths_of_made_up_days(spark):
    days = spark.createDataFrame([("a", 4, 6), ("a", 16, 8), ("b", 9, 0), ("c", 0, 5), ("d", None, 5), ("e", 5, None)], "campaign_name string, spend_bdt int, conversations int")
    assert [tuple(r) for r in budgets.campaign_strengths(days).collect()] == [("a", (6 * 2 + 8 * 4) / 20, 16)]
    assert budgets.plan_budgets(budgets.campaign_strengths(days.limit(0)), 100.0).count() == 0
