"""Row-by-row Python versions of the report intake rules, used to check the Spark jobs.

Everything here reads the Parquet tables with pyarrow and loops in plain
Python; it is slow and only meant for small test folders.
"""

from __future__ import annotations

import datetime as dt
import os
import re
from decimal import ROUND_HALF_UP, Decimal, InvalidOperation, localcontext

import pyarrow.parquet as pq

NUM = re.compile(r"^[\s ﻿  -     　]*([+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)")


def table(folder, name):
    return pq.read_table(os.path.join(folder, f"{name}.parquet")).to_pylist()


def parse_number(text):
    if text is None or text == "":
        return None
    m = NUM.match(text.replace(",", ""))
    if not m:
        return None
    try:
        v = Decimal(m.group(1))
    except InvalidOperation:
        return None
    if abs(v) >= Decimal(10) ** 28:
        return None
    with localcontext() as ctx:
        ctx.prec = 60
        q = v.quantize(Decimal("1e-10"), rounding=ROUND_HALF_UP)
    if abs(q) >= Decimal(10) ** 28:
        return None
    return q


def coerce_date(text):
    if text is None:
        return None
    t = re.sub(r"^[\s ﻿]+|[\s ﻿]+$", "", text)
    try:
        if re.fullmatch(r"[0-9]{1,5}", t):
            return dt.date(1899, 12, 30) + dt.timedelta(days=int(t))
        m = re.match(r"([0-9]{4})-([0-9]{2})-([0-9]{2})", t)
        if m:
            return dt.date(int(m.group(1)), int(m.group(2)), int(m.group(3)))
        m = re.fullmatch(r"([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})", t)
        if m:
            return dt.date(int(m.group(3)), int(m.group(1)), int(m.group(2)))
    except ValueError:
        return None
    return None


def layouts(folder, kind):
    files = {f["file_id"]: f for f in table(folder, "report_files") if f["report_kind"] == kind}
    grid = table(folder, "ad_report_grid" if kind == "ads" else "order_report_grid")
    by_file = {}
    for r in grid:
        if r["file_id"] in files:
            by_file.setdefault(r["file_id"], []).append(r)
    out = {}
    for fid, rows in by_file.items():
        f = files[fid]
        sheets = sorted({r.get("sheet_no", 0) for r in rows})
        if f["file_format"] == "xlsx":
            raw = [s for s in sheets if any(r.get("sheet_name") == "Raw Data Report" for r in rows if r.get("sheet_no", 0) == s)]
            sheet = raw[0] if raw else sheets[0]
            srows = sorted((r for r in rows if r.get("sheet_no", 0) == sheet), key=lambda r: r["row_no"])
            marked = [r for r in srows if any(c is not None and "campaign name" in c.lower() for c in r["cells"])]
            header = marked[0] if marked else srows[0]
        else:
            sheet = sheets[0]
            srows = sorted((r for r in rows if r.get("sheet_no", 0) == sheet), key=lambda r: r["row_no"])
            header = srows[0]
        data = [r for r in srows if r["row_no"] > header["row_no"] and not all(c is None or c == "" for c in r["cells"])]
        out[fid] = {"file": f, "sheet_no": sheet, "header": header, "data": data}
    return out


def payload(header_cells, cells):
    m = {}
    for i, h in enumerate(header_cells):
        if h is None or h == "" or h in m or i >= len(cells):
            continue
        m[h] = cells[i]
    return m


def first_filled(p, *headers):
    for h in headers:
        v = p.get(h)
        if v is not None and v != "":
            return v
    return p.get(headers[-1])


def resolve_orders(folder):
    out = {}
    for fid, lay in layouts(folder, "orders").items():
        for r in lay["data"]:
            p = payload(lay["header"]["cells"], r["cells"])
            cid = first_filled(p, "Conversation ID")
            out[(fid, r["row_no"])] = {
                "order_id": first_filled(p, "Invoice Number", "Order ID"),
                "order_date_text": first_filled(p, "Creation Date", "Order Date"),
                "order_status": first_filled(p, "Order Status", "Status"),
                "paid_text": first_filled(p, "Paid Amount", "Paid Amount (BDT)"),
                "due_text": first_filled(p, "Due Amount", "Due Amount (BDT)"),
                "conversation_id": None if cid == "" else cid,
            }
    return out


def resolve_ads(folder):
    out = {}
    for fid, lay in layouts(folder, "ads").items():
        for r in lay["data"]:
            p = payload(lay["header"]["cells"], r["cells"])
            level = first_filled(p, "Delivery level", "Delivery Level")
            sgd = p.get("Amount spent (SGD)")
            out[(fid, r["row_no"])] = {
                "date_text": first_filled(p, "Reporting ends", "Date"),
                "account_id": first_filled(p, "Account ID") or None,
                "campaign_name": first_filled(p, "Campaign name", "Campaign"),
                "adset_name": first_filled(p, "Ad Set Name", "Ad set name"),
                "ad_name": p.get("Ad name"),
                "ids": first_filled(p, "Ad ID") or None,
                "objective": first_filled(p, "Objective") or None,
                "delivery_level": level if level else "",
                "spend_sgd_text": sgd if sgd is not None else p.get("Amount Spent (SGD)"),
                "spend_bdt_text": p.get("Amount spent (BDT)"),
                "conversations_text": p.get("Messaging conversations started"),
                "results_text": p.get("Results"),
                "clicks_text": first_filled(p, "Clicks (all)", "Link clicks"),
                "impressions_text": p.get("Impressions"),
                "ctr_text": p.get("CTR (all)"),
                "cpm_text": p.get("CPM (cost per 1,000 impressions)"),
                "frequency_text": p.get("Frequency"),
                "cost_per_conversation_text": p.get("Cost per messaging conversation started"),
                "_campaign_cell": p.get("Campaign name"),
                "_adset_cell": p.get("Ad Set Name"),
            }
    return out


def money(v):
    if v is None:
        return None
    q = v.quantize(Decimal("0.000001"), rounding=ROUND_HALF_UP)
    return None if abs(q) >= Decimal(10) ** 12 else q


def ungated_spend(r, fx=Decimal(95)):
    sgd = parse_number(r["spend_sgd_text"])
    if sgd is not None:
        return money(sgd * fx)
    return money(parse_number(r["spend_bdt_text"]))


def prospecting(campaign, adset):
    hay = f"{campaign or ''} {adset or ''}".lower()
    cold = ("prospecting", "cold", "broad")
    warm = ("remarketing", "retarget", "rmk", "retargeting", "rm")
    return any(k in hay for k in cold) and not any(k in hay for k in warm)


def money0(text):
    v = money(parse_number(text))
    return Decimal(0) if v is None else v


def order_records(folder):
    """Normalized, validated order rows with their application order (modified_at, file_name, file_id, row_no)."""
    files = {f["file_id"]: f for f in table(folder, "report_files")}
    out = []
    for (fid, row_no), r in resolve_orders(folder).items():
        f = files[fid]
        date = coerce_date(r["order_date_text"])
        reasons = []
        if not r["order_id"]:
            reasons.append("missing_order_id")
        if date is None:
            reasons.append("missing_order_date")
        paid, due = money0(r["paid_text"]), money0(r["due_text"])
        out.append({
            **r, "file_id": fid, "row_no": row_no, "order_date": date, "paid": paid, "due": due,
            "valid": not reasons, "reasons": reasons, "uploaded_at": f["uploaded_at"],
            "stamp": (f["modified_at"], f["file_name"], fid, row_no),
        })
    return out


def ad_records(folder, fx=Decimal(95)):
    files = {f["file_id"]: f for f in table(folder, "report_files")}
    out = []
    for (fid, row_no), r in resolve_ads(folder).items():
        f = files[fid]
        date = coerce_date(r["date_text"])
        imp = parse_number(r["impressions_text"])
        reasons = []
        if date is None:
            reasons.append("missing_date")
        if not r["campaign_name"]:
            reasons.append("missing_campaign")
        if imp is not None and imp != imp.to_integral_value():
            reasons.append("fractional_impressions")
        campaign = (r["delivery_level"] or "").lower() == "campaign"
        conv = parse_number(r["conversations_text"])
        conv = parse_number(r["results_text"]) if conv is None else conv
        out.append({
            **r, "file_id": fid, "row_no": row_no, "date": date, "valid": not reasons,
            "adset_name": r["adset_name"] if r["adset_name"] is not None else "",
            "ad_name": r["ad_name"] if r["ad_name"] is not None else "",
            "spend": ungated_spend(r, fx), "gated_spend": ungated_spend(r, fx) if campaign else Decimal(0),
            "gated_conv": money(conv) if campaign else Decimal(0),
            "stamp": (f["modified_at"], f["file_name"], fid, row_no),
        })
    return out


def latest_orders(folder):
    last, count = {}, {}
    for r in order_records(folder):
        if not r["valid"]:
            continue
        k = r["order_id"]
        count[k] = count.get(k, 0) + 1
        if k not in last or r["stamp"] > last[k]["stamp"]:
            last[k] = r
    return last, count


def successful(status):
    return "cancelled" not in (status or "").lower()
