"""Histories of orders against a plain replay, file by file, and uploads that are undone."""

import datetime as dt
import os
from collections import defaultdict
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from adledger.jobs import history, kpis, uploads
from adledger.plans.store import TableFolder
from adledger.sources import tables
from tests import brute
from tests.test_continuing import rows, with_files


def book(folder):
    return {r["order_id"]: (r["order_date"], r["order_status"], r["paid_amount_bdt"] or Decimal(0), r["due_amount_bdt"] or Decimal(0)) for r in brute.table(folder, "order_book")}


def reported(folder):
    """Valid order rows in upload order, with the UTC date of their upload."""
    files = {f["file_id"]: f["file_name"] for f in brute.table(folder, "report_files")}
    found = [r for r in brute.order_records(folder) if r["valid"]]
    found.sort(key=lambda r: (r["uploaded_at"], files[r["file_id"]], r["file_id"], r["row_no"]))
    return [(r["uploaded_at"].date(), r["order_id"], (r["order_date"], r["order_status"], r["paid"], r["due"])) for r in found]


def totals(orders):
    days = defaultdict(lambda: (Decimal(0), 0))
    for date, status, paid, due in orders.values():
        if brute.successful(status):
            revenue, n = days[date]
            days[date] = (revenue + paid + due, n + 1)
    return days


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_day_revisions_equal_a_replay(spark, data_root, name):
    folder = os.path.join(data_root, name)
    orders, want, uploads_by_day = book(folder), [], defaultdict(list)
    for day, order_id, version in reported(folder):
        uploads_by_day[day].append((order_id, version))
    state = totals(orders)
    for day in sorted(uploads_by_day):
        orders.update(uploads_by_day[day])
        new = totals(orders)
        for date in state.keys() | new.keys():
            (r0, n0), (r1, n1) = state[date], new[date]
            if (r0, n0) != (r1, n1):
                want.append((date, day, r1, n1, r1 - r0, n1 - n0))
        state = new
    assert sorted(map(tuple, history.order_day_revisions(spark, folder).collect())) == sorted(want) and want


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_status_changes_equal_a_loop(spark, data_root, name):
    folder = os.path.join(data_root, name)
    orders, found = book(folder), defaultdict(list)
    for day, order_id, version in reported(folder):
        old = orders.get(order_id)
        if old and old[1] != version[1]:
            found[old[1], version[1]].append((order_id, version[2] + version[3], (day - version[0]).days))
        orders[order_id] = version
    want = {k: (len(v), len({i for i, *_ in v}), sum(a for _, a, _ in v), pytest.approx(sum(d for *_, d in v) / len(v))) for k, v in found.items()}
    assert {(r[0], r[1]): tuple(r)[2:] for r in history.order_status_changes(spark, folder).collect()} == want


def test_null_statuses_and_repeated_lines(spark):
    at, day = dt.datetime(2025, 1, 5), dt.date(2025, 1, 3)
    stored = spark.createDataFrame([("a", day, None, Decimal(1), None)], "order_id string, order_date date, order_status string, paid_amount_bdt decimal(18,6), due_amount_bdt decimal(18,6)")
    lines = [("a", None), ("a", "Sent"), ("a", "Sent"), ("a", None), ("a", "Sent"), ("b", "Sent"), ("b", "sent")]
    made = [(i, day, status, Decimal(2), Decimal(3), True, at, "f", 1, k) for k, (i, status) in enumerate(lines)]
    records = spark.createDataFrame(made, stored.schema.simpleString()[7:-1].replace(":", " ") + ", valid boolean, uploaded_at timestamp, file_name string, file_id long, row_no long")
    got = {tuple(r) for r in history.H.order_status_changes(stored, records).collect()}
    assert got == {(None, "Sent", 2, 1, Decimal(10), 2.0), ("Sent", None, 1, 1, Decimal(5), 2.0), ("Sent", "sent", 1, 1, Decimal(5), 2.0)}


def test_retracted_uploads_leave_no_trace(spark, sf0001, scratch):
    files = tables.report_files(spark, sf0001).withColumn("day", history.utc_date(F.col("uploaded_at")))
    kinds = F.count_distinct("report_kind")
    day = files.groupBy("day").agg(kinds.alias("kinds"), F.count("day").alias("n")).orderBy(F.desc("kinds"), F.desc("n"), "day").first().day
    held = TableFolder(spark, os.path.join(scratch, "retracted"))
    changes = history.retract_uploads(spark, sf0001, day, held.path)
    rest = with_files(sf0001, os.path.join(scratch, "rest"), files.where(F.col("day") != F.lit(day)).drop("day"))

    # The tables are those that the other files alone give.
    assert rows(held.current("orders")) == rows(uploads.upsert_orders_table(spark, rest))
    assert rows(held.current("ads").select(*uploads.B.AD_TABLE_COLUMNS)) == rows(uploads.upsert_ads_table(spark, rest))

    def kpi_rows(folder):
        ads, orders = uploads.upsert_ads_table(spark, folder), uploads.upsert_orders_table(spark, folder)
        return {r.date: r for r in kpis.K.daily_kpis(ads, orders).collect()}

    old, new = kpi_rows(sf0001), kpi_rows(rest)
    values = lambda side, date: tuple(side[date][c] if date in side else None for c in history.COMPARED)
    want = [(d, *(v for pair in zip(values(old, d), values(new, d)) for v in pair)) for d in old.keys() | new.keys() if values(old, d) != values(new, d)]
    assert sorted(map(tuple, changes.collect()), key=str) == sorted(want, key=str) and want
    assert sorted(r.date for r in held.current("daily_kpis").collect()) == sorted(r.date for r in held.current("north_star").collect()) == sorted(new)
    stored = {r.date: r for r in held.current("daily_kpis").collect()}
    assert all(values(stored, d) == values(new, d) for d in new)
    assert history.retract_uploads(spark, sf0001, dt.date(1999, 1, 1)).count() == 0


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_sources_of_each_day(spark, data_root, name):
    folder = os.path.join(data_root, name)
    names = {f["file_id"]: f["file_name"] for f in brute.table(folder, "report_files")}
    want = defaultdict(lambda: [Decimal(0), 0, Decimal(0)])
    orders = {i: (v, None) for i, v in book(folder).items()}
    orders |= {i: ((r["order_date"], r["order_status"], r["paid"], r["due"]), r["file_id"]) for i, r in brute.latest_orders(folder)[0].items()}
    for (date, status, paid, due), file_id in orders.values():
        of = want[date, file_id]
        if brute.successful(status):
            of[0], of[1] = of[0] + paid + due, of[1] + 1
    keys = ("date", "campaign_name", "adset_name", "ad_name", "delivery_level")
    ads = {tuple(r[k] for k in keys): (r["spend_bdt"], None) for r in brute.table(folder, "ad_stats")}
    reported = sorted((r for r in brute.ad_records(folder) if r["valid"]), key=lambda r: r["stamp"])
    ads |= {tuple(r[k] for k in keys): (r["gated_spend"], r["file_id"]) for r in reported}
    for key, (spend, file_id) in ads.items():
        if key[4].lower() == "campaign":
            want[key[0], file_id][2] += spend or 0
    got = {(r.date, r.file_id): (r.file_name, r.revenue_bdt, r.orders, r.ad_spend_bdt) for r in history.kpi_sources(spark, folder).collect()}
    assert got == {k: (names.get(k[1]), *v) for k, v in want.items()}
