"""The intake jobs agree row by row with plain-Python versions of the same rules."""

from decimal import Decimal

import pytest

from adledger.jobs import intake as J
from tests import brute


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, data_root):
    import os

    return os.path.join(data_root, request.param)


def _rows(df, key=("file_id", "row_no")):
    return {tuple(r[k] for k in key): r.asDict() for r in df.collect()}


def test_detect_header_row(spark, folder):
    got = {r["file_id"]: (r["sheet_no"], r["header_row_no"]) for r in J.detect_header_row(spark, folder).collect()}
    want = {fid: (lay["sheet_no"], lay["header"]["row_no"]) for fid, lay in brute.layouts(folder, "ads").items()}
    assert got == want


@pytest.mark.parametrize("kind", ["ads", "orders"])
def test_scan_payloads(spark, folder, kind):
    job = J.scan_ads_reports if kind == "ads" else J.scan_order_reports
    got = {k: v["payload"] for k, v in _rows(job(spark, folder)).items()}
    want = {}
    for fid, lay in brute.layouts(folder, kind).items():
        for r in lay["data"]:
            want[(fid, r["row_no"])] = brute.payload(lay["header"]["cells"], r["cells"])
    assert got == want


def test_scan_workbooks_keep_null_cells(spark, folder):
    rows = J.scan_ads_workbooks(spark, folder).collect()
    assert rows, "the test folder has workbook reports"
    assert {r["sheet_name"] for r in rows} <= {"Raw Data Report", "Sheet1", "Summary"}
    assert all("" not in r["payload"].values() for r in rows)


def test_resolve_order_headers(spark, folder):
    got = _rows(J.resolve_order_headers(spark, folder))
    want = brute.resolve_orders(folder)
    assert got.keys() == want.keys()
    for k, w in want.items():
        g = got[k]
        assert {c: g[c] for c in w} == w, k


def test_resolve_ad_headers(spark, folder):
    got = _rows(J.resolve_ad_headers(spark, folder))
    want = brute.resolve_ads(folder)
    assert got.keys() == want.keys()
    for k, w in want.items():
        g = got[k]
        assert {c: g[c] for c in w if not c.startswith("_")} == {c: v for c, v in w.items() if not c.startswith("_")}


def test_parse_numbers_and_dates(spark, folder):
    for r in J.parse_report_numbers(spark, folder).collect():
        assert r["value"] == brute.parse_number(r["text"]), r
    for r in J.coerce_report_dates(spark, folder).collect():
        assert r["date"] == brute.coerce_date(r["text"]), r


def test_normalized_ads(spark, folder):
    got = _rows(J.normalize_ads_reports(spark, folder))
    resolved = brute.resolve_ads(folder)
    for k, r in resolved.items():
        g = got[k]
        campaign = (r["delivery_level"] or "").lower() == "campaign"
        spend = brute.ungated_spend(r)
        assert g["spend_bdt"] == (spend if campaign else Decimal(0)), (k, r)
        conv = brute.parse_number(r["conversations_text"])
        conv = brute.parse_number(r["results_text"]) if conv is None else conv
        assert g["conversations"] == (brute.money(conv) if campaign else Decimal(0))
        assert g["is_prospecting"] == brute.prospecting(r["_campaign_cell"], r["_adset_cell"])
        assert g["date"] == brute.coerce_date(r["date_text"])
        assert g["adset_name"] == (r["adset_name"] if r["adset_name"] is not None else "")


def test_validation_reasons(spark, folder):
    ads = _rows(J.validate_ad_rows(spark, folder, quarantine=False))
    norm = _rows(J.normalize_ads_reports(spark, folder))
    for k, n in norm.items():
        reasons = []
        if n["date"] is None:
            reasons.append("missing_date")
        if not n["campaign_name"]:
            reasons.append("missing_campaign")
        imp = n["impressions"]
        if imp is not None and imp != imp.to_integral_value():
            reasons.append("fractional_impressions")
        if imp is not None and not (-(2**63) <= imp <= 2**63 - 1):
            reasons.append("impressions_overflow")
        assert ads[k]["reasons"] == reasons
        assert ads[k]["valid"] == (not reasons)
    orders = _rows(J.validate_order_rows(spark, folder, quarantine=False))
    for k, r in brute.resolve_orders(folder).items():
        reasons = []
        if not r["order_id"]:
            reasons.append("missing_order_id")
        if brute.coerce_date(r["order_date_text"]) is None:
            reasons.append("missing_order_date")
        assert orders[k]["reasons"] == reasons, (k, r)


def test_upload_audit_counts(spark, folder):
    from adledger.jobs.profiles import report_upload_audit

    audit = {r.file_id: r for r in report_upload_audit(spark, folder).collect()}
    checked = J.validate_order_rows(spark, folder, quarantine=False).collect() + \
        J.validate_ad_rows(spark, folder, quarantine=False).collect()
    per_file = {}
    for v in checked:
        n, bad, reasons = per_file.get(v.file_id, (0, 0, {}))
        for reason in v.reasons:
            reasons[reason] = reasons.get(reason, 0) + 1
        per_file[v.file_id] = (n + 1, bad + (not v.valid), reasons)
    for fid, (n, bad, reasons) in per_file.items():
        a = audit[fid]
        assert (a.data_rows, a.rejected_rows) == (n, bad)
        assert (a.rejected_by_reason or {}) == reasons


def test_detect_header_row_matches_sql(spark, folder):
    from tests.oracle import assert_same_rows, duck

    assert_same_rows(J.detect_header_row(spark, folder), duck(folder), J.DETECT_HEADER_ROW_SQL)


def test_many_files_are_read_in_ranges_without_moving_cells(spark, sf0001, monkeypatch):
    import re

    from adledger.operators import intake as I
    from adledger.sources import grid, tables

    files = tables.report_files(spark, sf0001)
    kinds = ((I.ads_records, tables.ad_report_grid(spark, sf0001)), (I.order_records, tables.order_report_grid(spark, sf0001)))
    columns = ("file_id", "row_no", "cells", "valid", "header_row_no")
    # A small file is dealt out to all cores; that is left out here, to see what the layouts need.
    monkeypatch.setattr(grid, "spread", lambda df: df)
    for records, rows in kinds:
        want = sorted(map(str, records(files, rows).select(*columns).collect()))
        for bound in (0, 2):
            monkeypatch.setattr(grid, "BROADCAST_MAX_FILES", bound)
            found = records(files, rows).select(*columns)
            plan = found._jdf.queryExecution().explainString(found._sc._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted"))
            moved = re.findall(r"\) Exchange\nInput \[\d+\]: (.*)", plan)
            assert moved and not any("cells" in columns for columns in moved)
            assert sorted(map(str, found.collect())) == want
        monkeypatch.setattr(grid, "BROADCAST_MAX_FILES", 20000)
