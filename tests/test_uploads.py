"""Upload-level queries against plain-Python versions built on the same report rows."""

import os
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from adledger import config
from adledger.jobs import profiles as PR
from adledger.jobs import uploads as U
from adledger.operators import kpis as K
from adledger.operators import profiles as Q
from tests import brute


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, data_root):
    return os.path.join(data_root, request.param)


def test_latest_order_versions(spark, folder):
    last, count = brute.latest_orders(folder)
    got = {r.order_id: r for r in U.latest_order_versions(spark, folder).collect()}
    assert got.keys() == last.keys()
    for k, r in last.items():
        g = got[k]
        assert (g.file_id, g.row_no, g.order_date, g.order_status, g.versions) == (
            r["file_id"], r["row_no"], r["order_date"], r["order_status"], count[k])
        assert (g.paid_amount_bdt, g.due_amount_bdt, g.conversation_id) == (r["paid"], r["due"], r["conversation_id"])


def test_moves_cancellations_and_touched_dates(spark, folder):
    last, _ = brute.latest_orders(folder)
    book = {r["order_id"]: r for r in brute.table(folder, "order_book")}
    moved = {(k, book[k]["order_date"], r["order_date"]) for k, r in last.items()
             if k in book and book[k]["order_date"] != r["order_date"]}
    assert {(r.order_id, r.old_date, r.new_date) for r in U.moved_orders(spark, folder).collect()} == moved

    late = {}
    for k, r in last.items():
        b = book.get(k)
        if b and brute.successful(b["order_status"]) and not brute.successful(r["order_status"]):
            n, s = late.get(b["order_date"], (0, Decimal(0)))
            amount = (b["paid_amount_bdt"] or 0) + (b["due_amount_bdt"] or 0)
            late[b["order_date"]] = (n + 1, s + amount)
    got = {r.date: (r.orders, r.revenue_bdt) for r in U.late_cancellations(spark, folder).collect()}
    assert got == late

    by_orders = {r["order_date"] for r in brute.order_records(folder) if r["valid"]}
    by_orders |= {book[k]["order_date"] for k in last if k in book}
    by_ads = {r["date"] for r in brute.ad_records(folder) if r["valid"]}
    want = {d: (d in by_orders, d in by_ads) for d in by_orders | by_ads if d is not None}
    got = {r.date: (r.by_orders, r.by_ads) for r in U.touched_dates(spark, folder).collect()}
    assert got == want


def test_summary_and_run_date(spark, folder):
    orders, ads = brute.order_records(folder), brute.ad_records(folder)
    first_order = min(orders, key=lambda r: r["stamp"])["order_date"] if orders else None
    first_ad = min(ads, key=lambda r: r["stamp"])["date"] if ads else None
    date = first_order if first_order is not None else first_ad
    s = U.ingest_summary(spark, folder).first()
    assert (s.ads, s.orders, s.ads_rejected, s.orders_rejected, s.ads_without_level, s.date) == (
        len(ads), len(orders), sum(not r["valid"] for r in ads), sum(not r["valid"] for r in orders),
        sum(r["delivery_level"] == "" for r in ads), date)
    assert U.infer_run_date(spark, folder).first().date == date


def test_account_daily_spend(spark, folder):
    last = {}
    for r in brute.ad_records(folder):
        if not r["valid"]:
            continue
        k = (r["account_id"], r["date"], r["campaign_name"], r["adset_name"], r["ad_name"], r["delivery_level"])
        if k not in last or r["stamp"] > last[k]["stamp"]:
            last[k] = r
    want = {}
    for k, r in last.items():
        if r["delivery_level"].lower() != "campaign":
            continue
        spend, conv, camps = want.get((k[0], k[1]), (None, None, set()))
        if r["gated_spend"] is not None:
            spend = (spend or Decimal(0)) + r["gated_spend"]
        if r["gated_conv"] is not None:
            conv = (conv or Decimal(0)) + r["gated_conv"]
        want[(k[0], k[1])] = (spend, conv, camps | {r["campaign_name"]})
    got = {(r.account_id, r.date): (r.spend_bdt, r.conversations, r.campaigns)
           for r in U.account_daily_spend(spark, folder).collect()}
    assert got == {k: (s, c, len(n)) for k, (s, c, n) in want.items()}


def test_report_profiles(spark, folder):
    dups = set()
    for kind in ("ads", "orders"):
        for fid, lay in brute.layouts(folder, kind).items():
            seen = {}
            for r in sorted(lay["data"], key=lambda r: r["row_no"]):
                key = tuple(r["cells"])
                if key in seen:
                    dups.add((kind, fid, r["row_no"], seen[key]))
                else:
                    seen[key] = r["row_no"]
    got = {(r.report_kind, r.file_id, r.row_no, r.first_row_no) for r in PR.duplicate_report_lines(spark, folder).collect()}
    assert got == dups

    counts = {}
    for kind in ("ads", "orders"):
        for lay in brute.layouts(folder, kind).values():
            for h in {h for h in lay["header"]["cells"] if h}:
                counts[(kind, h)] = counts.get((kind, h), 0) + 1
    got = {(r.report_kind, r.header): r.files for r in PR.header_spelling_profile(spark, folder).collect()}
    assert got == counts

    ads = brute.ad_records(folder)
    levelless = {}
    for fid, lay in brute.layouts(folder, "ads").items():
        if {"Delivery level", "Delivery Level"} & set(lay["header"]["cells"]):
            continue
        rows = [r for r in ads if r["file_id"] == fid]
        lost = sum((r["spend"] for r in rows if r["campaign_name"] and r["adset_name"] == "All"
                    and r["ad_name"] == "All" and r["spend"] is not None), Decimal(0))
        levelless[fid] = (len(rows), lost)
    got = {r.file_id: (r.data_rows, r.lost_spend_bdt) for r in PR.levelless_ads_files(spark, folder).collect()}
    assert got == levelless

    sums = {}
    for r in ads:
        if r["file_id"] in levelless or not r["campaign_name"]:
            continue
        k = (r["file_id"], r["campaign_name"])
        cur = sums.setdefault(k, {"campaign": None, "ad set": None, "ad": None})
        level = r["delivery_level"].lower()
        if level in cur and r["spend"] is not None:
            cur[level] = (cur[level] or Decimal(0)) + r["spend"]
    got = {(r.file_id, r.campaign_name): (r.campaign_spend, r.adset_spend, r.ad_spend, r.consistent)
           for r in PR.ads_hierarchy_check(spark, folder).collect()}
    want = {k: (v["campaign"], v["ad set"], v["ad"],
                None not in v.values() and v["campaign"] == v["ad set"] == v["ad"]) for k, v in sums.items()}
    assert got == want


def test_late_rows(spark, folder):
    want = set()
    for r in brute.order_records(folder):
        if r["valid"]:
            lag = (r["uploaded_at"].date() - r["order_date"]).days
            if lag > 1:
                want.add((r["file_id"], r["row_no"], lag))
    got = {(r.file_id, r.row_no, r.lag_days) for r in PR.late_report_rows(spark, folder).collect()}
    assert got == want


def test_campaign_spend_by_account(spark, folder):
    last = {}
    for r in brute.ad_records(folder):
        if not r["valid"]:
            continue
        k = (r["account_id"], r["date"], r["campaign_name"], r["adset_name"], r["ad_name"], r["delivery_level"])
        if k not in last or r["stamp"] > last[k]["stamp"]:
            last[k] = r
    want = {}
    for k, r in last.items():
        if r["delivery_level"].lower() != "campaign":
            continue
        key = (k[0], k[1], k[2])
        spend, imp = want.get(key, (None, None))
        if r["gated_spend"] is not None:
            spend = (spend or Decimal(0)) + r["gated_spend"]
        v = brute.parse_number(r["impressions_text"])
        if v is not None:
            imp = (imp or Decimal(0)) + v
        want[key] = (spend, imp)
    got = {(r.account_id, r.date, r.campaign_name): (r.spend_bdt, r.impressions)
           for r in U.campaign_spend_by_account(spark, folder).collect()}
    assert got == want


def test_total_lines_against_order_lines(spark):
    # Made-up exports: a matching total, a total of a cut-off file, and a file without a total line.
    rows = [(1, 1, "a", "2025-01-01", 5), (1, 2, "b", None, None), (1, 3, "", None, 5)]
    rows += [(2, 1, "a", "2025-01-01", 7), (2, 2, None, None, 10), (3, 1, "a", None, 1), (4, 1, None, None, None)]
    orders = spark.createDataFrame(rows, "file_id long, row_no long, order_id string, order_date string, order_amount_bdt int")
    orders = orders.withColumn("order_amount_bdt", F.col("order_amount_bdt").cast("decimal(18,6)"))
    files = spark.createDataFrame([(k, f"f{k}") for k in range(1, 6)], "file_id long, file_name string")
    found = {tuple(r) for r in Q.total_line_gaps(orders, files).collect()}
    assert found == {(1, "f1", 5, 2, 5, 0), (2, "f2", 10, 1, 7, 3), (4, "f4", None, 0, 0, None)}


def test_kpis_restated_at_another_rate(spark, folder):
    rows = {r.date: r for r in U.restate_kpis_at_rate(spark, folder).collect()}
    kpis = K.daily_kpis(U.upsert_ads_table(spark, folder), U.upsert_orders_table(spark, folder)).collect()
    assert {r.date: (r.ad_spend_bdt, r.blended_cpa, r.roas) for r in kpis} == {d: (r.ad_spend_bdt, r.blended_cpa, r.roas) for d, r in rows.items()}
    assert any(r.new_ad_spend_bdt > r.ad_spend_bdt for r in rows.values() if r.ad_spend_bdt is not None)
    same = U.restate_kpis_at_rate(spark, folder, new_fx=config.FX_SGD_TO_BDT).collect()
    assert all(r[k] == r[k + 1] for r in same for k in (1, 3, 5, 7))
