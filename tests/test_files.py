"""Report files on disk read into grids, then scanned like the stored grids."""

import datetime as dt
import os
import tempfile
import zipfile

from pyspark.sql import functions as F

from adledger.operators import intake as I
from adledger.operators.headers import resolve_ad_fields, resolve_order_fields
from adledger.sources.files import as_report_tables, read_report_files, readable, unreadable, workbook_rows

# Made-up report contents for the test.
ORDERS_CSV = (
    "﻿Order ID,Order Date,Order Status,Paid Amount (BDT),Due Amount,Note\n"
    'SO-1,2025-09-03,In Transit,0,"1,350","said ""call later"", then\nleft"\n'
    "\n"
    "SO-2,9/3/2025,Cancelled,,700,\n"
    ",,,650,\"46,975\",\n"
)


def _xlsx(path, sheets, shared):
    """Write a minimal workbook: sheets is a list of (name, rows), cells given as (ref, kind, value)."""
    with zipfile.ZipFile(path, "w") as z:
        ns = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
        rel = 'xmlns:r="http://schemas.openxmlformats.org/officeDocument/2006/relationships"'
        entries = "".join(f'<sheet name="{n}" sheetId="{i+1}" r:id="rId{i+1}"/>' for i, (n, _) in enumerate(sheets))
        z.writestr("xl/workbook.xml", f"<workbook {ns} {rel}><sheets>{entries}</sheets></workbook>")
        rels = "".join(
            f'<Relationship Id="rId{i+1}" Target="worksheets/sheet{i+1}.xml" Type="ws"/>' for i in range(len(sheets))
        )
        z.writestr("xl/_rels/workbook.xml.rels",
                   f'<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">{rels}</Relationships>')
        sst = "".join(f"<si><t>{s}</t></si>" for s in shared)
        z.writestr("xl/sharedStrings.xml", f"<sst {ns}>{sst}</sst>")
        for i, (_, rows) in enumerate(sheets):
            body = ""
            for r, cells in rows:
                cs = "".join(
                    f'<c r="{ref}" t="{k}"><v>{v}</v></c>' if k != "n" else f'<c r="{ref}"><v>{v}</v></c>'
                    for ref, k, v in cells
                )
                body += f'<row r="{r}">{cs}</row>'
            z.writestr(f"xl/worksheets/sheet{i+1}.xml", f"<worksheet {ns}><sheetData>{body}</sheetData></worksheet>")


def test_csv_grid_keeps_cells_exact(spark):
    d = tempfile.mkdtemp()
    with open(os.path.join(d, "sales_export_2025-09-03_1.csv"), "w", encoding="utf-8") as f:
        f.write(ORDERS_CSV)
    grid = readable(read_report_files(spark, d))
    rows = sorted(grid.collect(), key=lambda r: r.row_no)
    assert rows[0].cells[0] == "Order ID"
    assert rows[1].cells[5] == 'said "call later", then\nleft'
    assert rows[2].cells == ["SO-2", "9/3/2025", "Cancelled", "", "700", ""]
    files, g = as_report_tables(grid, "orders")
    resolved = resolve_order_fields(I.order_report_rows(files, g)).orderBy("row_no").collect()
    assert [(r.order_id, r.paid_text, r.due_text) for r in resolved] == [
        ("SO-1", "0", "1,350"), ("SO-2", "", "700"), ("", "650", "46,975")]


def test_workbook_grid_and_header_detection(spark):
    d = tempfile.mkdtemp()
    shared = ["Summary", "Daily report", "Reporting ends", "Campaign name", "Ad Set Name", "Ad name",
              "Amount spent (SGD)", "Delivery level", "C1", "All", "Campaign"]
    summary = [(1, [("A1", "s", 0)])]
    raw = [
        (1, [("A1", "s", 1)]),
        (3, [("A3", "s", 2), ("B3", "s", 3), ("C3", "s", 4), ("D3", "s", 5), ("E3", "s", 6), ("F3", "s", 7)]),
        (4, [("A4", "n", 45903), ("B4", "s", 8), ("C4", "s", 9), ("D4", "s", 9), ("E4", "n", 18.98), ("F4", "s", 10)]),
        (5, [("A5", "n", 45903), ("B5", "s", 8), ("D5", "s", 9)]),
    ]
    _xlsx(os.path.join(d, "Daily-Report-1-Sep-03-2025-1.xlsx"), [("Summary", summary), ("Raw Data Report", raw)], shared)
    with open(os.path.join(d, "Daily-Report-1-Sep-03-2025-1.xlsx"), "rb") as f:
        listed = list(workbook_rows(f.read()))
    assert listed[0] == (0, "Summary", 0, ["Summary"])
    assert listed[4][3] == ["45903", "C1", None, "All"]
    grid = readable(read_report_files(spark, d))
    files, g = as_report_tables(grid, "ads")
    lay = I.ad_layouts(files, g).first()
    assert (lay.sheet_name, lay.header_row_no) == ("Raw Data Report", 2)
    rows = resolve_ad_fields(I.ad_report_rows(files, g)).orderBy("row_no").collect()
    assert [(r.date_text, r.campaign_name, r.adset_name, r.spend_sgd_text, r.delivery_level) for r in rows] == [
        ("45903", "C1", "All", "18.98", "Campaign"), ("45903", "C1", None, None, "")]
    rec = I.ads_records(files, g).where(F.col("row_no") == 3).first()
    assert rec.date == dt.date(2025, 9, 3) and str(rec.spend_bdt) == "1803.100000"


def test_ingest_from_folders(spark, scratch):
    from decimal import Decimal

    from adledger.plans.ingest import ingest_report_folders

    d = tempfile.mkdtemp()
    ads_dir, orders_dir = os.path.join(d, "ads"), os.path.join(d, "orders")
    os.makedirs(ads_dir)
    os.makedirs(orders_dir)
    # Made-up one-day reports for the test.
    with open(os.path.join(ads_dir, "ads_1_20250903_1.csv"), "w", encoding="utf-8") as f:
        f.write("Reporting ends,Campaign name,Ad Set Name,Ad name,Delivery level,Amount spent (SGD),"
                "Impressions,Messaging conversations started\n"
                ",,,,,54.58,\"126,154\",399\n"
                "2025-09-03,COLD_SALES,All,All,Campaign,18.98,\"46,474\",139\n"
                "2025-09-03,COLD_SALES,BROAD,All,Ad set,18.98,\"46,474\",139\n")
    with open(os.path.join(orders_dir, "sales_export_2025-09-03_1.csv"), "w", encoding="utf-8") as f:
        f.write("Invoice Number,Creation Date,Order Status,Paid Amount,Due Amount\n"
                "SO-1,2025-09-03,In Transit,0,\"1,350\"\n"
                "SO-2,2025-09-03,Cancelled,0,700\n"
                ",,,650,\"2,050\"\n")
    empty_ads = spark.createDataFrame([], (
        "date date, campaign_name string, adset_name string, ad_name string, delivery_level string, "
        "spend_bdt decimal(18,6), impressions bigint, ctr_all double, frequency double, "
        "conversations decimal(18,6), inserted_at timestamp, updated_at timestamp"))
    empty_orders = spark.createDataFrame([], (
        "order_id string, order_date date, order_status string, paid_amount_bdt decimal(18,6), "
        "due_amount_bdt decimal(18,6), conversation_id string, inserted_at timestamp, updated_at timestamp"))
    out = os.path.join(scratch, "folders-ingest")
    result = ingest_report_folders(spark, ads_dir, orders_dir, empty_ads, empty_orders,
                                   dt.datetime(2025, 9, 4), out)
    s = result.summary.first()
    assert (s.ads, s.orders, s.date) == (3, 3, dt.date(2025, 9, 3))
    k = spark.read.parquet(os.path.join(out, "daily_kpis")).first()
    assert (k.revenue_bdt, k.orders, k.ad_spend_bdt) == (Decimal(1350), 1, Decimal("1803.100000"))
    q = spark.read.parquet(os.path.join(out, "quarantine_orders")).collect()
    assert [r.reasons for r in q] == [["missing_order_id", "missing_order_date"]]


def test_inbox_stream_equals_folder_ingest(spark, scratch):
    from adledger.operators import kpis as K
    from adledger.plans.ingest import ingest_report_folders
    from adledger.streaming.ingest import ReportStream
    from adledger.streaming.inbox import run_inbox_stream

    d = tempfile.mkdtemp()
    ads_in, orders_in = os.path.join(d, "ads"), os.path.join(d, "orders")
    os.makedirs(ads_in)
    os.makedirs(orders_in)
    # Made-up reports for the test: two days of sales, the second file corrects an order.
    files = {
        os.path.join(orders_in, "sales_export_2025-09-03_1.csv"):
            "Invoice Number,Creation Date,Order Status,Paid Amount,Due Amount\n"
            "SO-1,2025-09-03,In Transit,0,\"1,350\"\nSO-2,2025-09-03,Pending,0,700\n",
        os.path.join(orders_in, "sales_export_2025-09-04_2.csv"):
            "Order ID,Order Date,Status,Paid Amount (BDT),Due Amount (BDT)\n"
            "SO-2,9/4/2025,Cancelled,0,700\nSO-3,9/4/2025,Pending,0,2500\n",
        os.path.join(ads_in, "ads_1_20250903_1.csv"):
            "Reporting ends,Campaign name,Ad Set Name,Ad name,Delivery level,Amount spent (SGD)\n"
            "2025-09-03,COLD_SALES,All,All,Campaign,18.98\n",
    }
    for i, (path, text) in enumerate(sorted(files.items())):
        with open(path, "w", encoding="utf-8") as f:
            f.write(text)
        os.utime(path, (1_700_000_000 + i, 1_700_000_000 + i))
    empty_ads = spark.createDataFrame([], (
        "date date, campaign_name string, adset_name string, ad_name string, delivery_level string, "
        "spend_bdt decimal(18,6), impressions bigint, ctr_all double, frequency double, "
        "conversations decimal(18,6), inserted_at timestamp, updated_at timestamp"))
    empty_orders = spark.createDataFrame([], (
        "order_id string, order_date date, order_status string, paid_amount_bdt decimal(18,6), "
        "due_amount_bdt decimal(18,6), conversation_id string, inserted_at timestamp, updated_at timestamp"))
    s = ReportStream(spark, None, None, empty_ads, empty_orders, os.path.join(d, "state"))
    run_inbox_stream(s, ads_in, orders_in, os.path.join(d, "ckpt"), max_files_per_trigger=1)
    batch = ingest_report_folders(spark, ads_in, orders_in, empty_ads, empty_orders,
                                  dt.datetime(2025, 9, 5), os.path.join(scratch, "inbox-batch"))
    cols = list(K.KPI_COLUMNS)
    got = sorted(tuple(r) for r in s.kpi_table().select(cols).collect())
    want = sorted(tuple(r) for r in spark.read.parquet(os.path.join(scratch, "inbox-batch", "daily_kpis")).select(cols).collect())
    assert got == want
    assert [(r.order_id, r.order_status) for r in s.orders_table().orderBy("order_id").collect()] == [
        ("SO-1", "In Transit"), ("SO-2", "Cancelled"), ("SO-3", "Pending")]
    del batch


def test_no_report_file_is_passed_over(spark):
    d = tempfile.mkdtemp()
    wide = ["x"] * 127 + [""] + ["y"] * 7
    # Made-up files for the test: odd names, other separators, a type that can't be read and a damaged workbook.
    files = {
        "REPORT.CSV": "Order ID,Order Date\nSO-1,2025-09-03\n",
        "sales 1.csv": "Order ID;Order Date;Note\nSO-2;2025-09-03;\"a; b, c\"\n",
        "tabs.csv": "Order ID\tOrder Date\nSO-3\t2025-09-03\n",
        "wide.csv": ",".join(wide) + "\n",
        "old.xls": "another format",
        "broken.xlsx": "no zip file",
    }
    for name, text in files.items():
        with open(os.path.join(d, name), "w", encoding="utf-8") as f:
            f.write(text)
    _xlsx(os.path.join(d, "macro.XLSM"), [("Sheet1", [(1, [("A1", "n", 7)])])], [])
    rows = read_report_files(spark, d).cache()
    files_found, grid = as_report_tables(readable(rows), "orders")
    names = {r.file_id: r.file_name for r in files_found.collect()}
    cells = {(names[r.file_id], r.row_no): r.cells for r in grid.collect()}
    assert cells[("REPORT.CSV", 1)] == ["SO-1", "2025-09-03"]
    assert cells[("sales 1.csv", 1)] == ["SO-2", "2025-09-03", "a; b, c"]
    assert cells[("tabs.csv", 1)] == ["SO-3", "2025-09-03"]
    assert cells[("wide.csv", 0)] == wide
    assert cells[("macro.XLSM", 0)] == ["7"]
    problems = {r.file_path.rsplit("/", 1)[-1]: r.problem for r in unreadable(rows).collect()}
    assert set(problems) == {"old.xls", "broken.xlsx"} and "unsupported file type" in problems["old.xls"]
    rows.unpersist()


def test_encodings_are_read_or_listed(spark):
    d = tempfile.mkdtemp()
    text = "Order ID;Order Date;Order Status;Note\nSO-1;2025-09-03;Pending;café ৳\n"
    for name, encoding in (("a", "utf-16"), ("b", "utf-8-sig"), ("c", "utf-32"), ("d", "utf-8"), ("e", "utf-16-le"), ("f", "latin-1")):
        with open(os.path.join(d, f"{name}.csv"), "wb") as f:
            f.write(text.replace("৳", "x" if name == "f" else "৳").encode(encoding))
    rows = read_report_files(spark, d)
    got = {r.file_path[-5]: r.cells for r in readable(rows).where("row_no = 1").collect()}
    assert got == {k: ["SO-1", "2025-09-03", "Pending", "café ৳"] for k in "abcd"}
    assert sorted(r.file_path[-5] for r in unreadable(rows).collect()) == ["e", "f"]


def test_order_workbook_gives_the_orders_of_one_sheet(spark):
    """A workbook with orders below a title, and a second sheet with notes."""
    d = tempfile.mkdtemp()
    shared = ["Order ID", "Order Date", "Order Status", "SO-1", "Pending", "hello", "2025-09-03", "Sales of the day", "invoice number to follow"]
    orders = [(1, [("A1", "s", 7)]), (2, [("A2", "s", 0), ("B2", "s", 1), ("C2", "s", 2)]), (3, [("A3", "s", 3), ("B3", "s", 6), ("C3", "s", 8)])]
    notes = [(1, [("A1", "s", 5), ("B1", "s", 6)]), (2, [("A2", "s", 5), ("B2", "s", 6)]), (3, [("A3", "s", 5), ("B3", "s", 6)])]
    _xlsx(os.path.join(d, "orders.xlsx"), [("Orders", orders), ("Notes", notes)], shared)
    files, grid = as_report_tables(readable(read_report_files(spark, d)), "orders")
    found = I.order_records(files, grid).collect()
    assert [(r.order_id, r.valid, r.row_no) for r in found] == [("SO-1", True, 2)]
