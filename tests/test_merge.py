"""Upsert semantics on small rows, and the jobs' laws on the test tables."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from adledger.plans import batch as B
from adledger.plans.ingest import as_timestamp

T0 = dt.datetime(2025, 1, 1, 0, 0)
NOW = dt.datetime(2025, 2, 1, 12, 0)
D1, D2 = dt.date(2025, 1, 10), dt.date(2025, 1, 11)

BOOK = (
    "order_id string, order_date date, order_status string, paid_amount_bdt decimal(18,6), "
    "due_amount_bdt decimal(18,6), conversation_id string, inserted_at timestamp, updated_at timestamp"
)
RECORDS = (
    "order_id string, order_date date, order_status string, paid_amount_bdt decimal(18,6), "
    "due_amount_bdt decimal(18,6), conversation_id string, valid boolean, modified_at timestamp, "
    "file_name string, file_id bigint, row_no bigint, uploaded_at timestamp"
)


def _book(spark):
    return spark.createDataFrame(
        [
            ("SO-1", D1, "Pending", Decimal(0), Decimal(700), "c1", T0, T0),
            ("SO-2", D1, "Pending", Decimal(0), Decimal(900), None, T0, T0),
            ("SO-3", D1, "Pending", Decimal(0), Decimal(500), None, T0, T0),
        ],
        BOOK,
    )


def _rec(oid, date, status, due, conv, file_id, row_no, valid=True, minute=0):
    return (oid, date, status, Decimal(0), due, conv, valid, T0 + dt.timedelta(minutes=minute),
            f"f{file_id}.csv", file_id, row_no, T0 + dt.timedelta(minutes=minute + 1))


def test_upsert_orders_semantics(spark):
    records = spark.createDataFrame(
        [
            _rec("SO-1", D1, "Pending", Decimal(700), "c1", 1, 1),
            _rec("SO-1", D1, "Cancelled", Decimal(700), None, 1, 2),  # later row of the batch wins, null overwrites
            _rec("SO-3", D2, "Pending", Decimal(500), None, 1, 3),  # the order moves to another day
            _rec("SO-9", D2, "Approved", Decimal(2500), None, 2, 1, minute=5),  # new order
            _rec("SO-2", D2, "Pending", Decimal(1), None, 2, 2, valid=False, minute=5),  # rejected rows never apply
        ],
        RECORDS,
    )
    out = {r.order_id: r for r in B.merge_orders(_book(spark), records, as_timestamp(NOW)).collect()}
    assert set(out) == {"SO-1", "SO-2", "SO-3", "SO-9"}
    assert out["SO-1"].order_status == "Cancelled" and out["SO-1"].conversation_id is None
    assert out["SO-1"].successful_order_flag is False
    assert (out["SO-1"].inserted_at, out["SO-1"].updated_at) == (T0, NOW)
    assert out["SO-2"].updated_at == T0 and out["SO-2"].due_amount_bdt == Decimal(900)
    assert out["SO-3"].order_date == D2
    assert (out["SO-9"].inserted_at, out["SO-9"].classification) == (NOW, "PCMO")
    moved = B.moved_orders(_book(spark), records).collect()
    assert [(r.order_id, r.old_date, r.new_date) for r in moved] == [("SO-3", D1, D2)]
    touched = {r.date: (r.by_orders, r.by_ads) for r in B.touched_dates(
        records.limit(0).select(F.lit(None).cast("date").alias("date"), F.lit(True).alias("valid")),
        records, _book(spark)).collect()}
    assert touched == {D1: (True, False), D2: (True, False)}
    late = B.late_cancellations(_book(spark), records).collect()
    assert [(r.date, r.orders, r.revenue_bdt) for r in late] == [(D1, 1, Decimal(700))]


def test_identical_row_sent_again_only_advances_updated_at(spark):
    records = spark.createDataFrame([_rec("SO-2", D1, "Pending", Decimal(900), None, 1, 1)], RECORDS)
    r = {r.order_id: r for r in B.merge_orders(_book(spark), records, as_timestamp(NOW)).collect()}["SO-2"]
    assert (r.order_status, r.due_amount_bdt, r.inserted_at, r.updated_at) == ("Pending", Decimal(900), T0, NOW)


def test_merge_is_idempotent_apart_from_updated_at(spark):
    records = spark.createDataFrame(
        [_rec("SO-1", D1, "Cancelled", Decimal(700), None, 1, 1), _rec("SO-7", D2, "Pending", Decimal(10), None, 1, 2)],
        RECORDS,
    )
    once = B.merge_orders(_book(spark), records, as_timestamp(NOW))
    twice = B.merge_orders(once.select(*_book(spark).columns), records, as_timestamp(NOW))
    cols = [c for c in once.columns if c != "updated_at"]
    assert sorted(once.select(cols).collect()) == sorted(twice.select(cols).collect())


def test_replay_equals_file_by_file_application(spark):
    """The one-aggregate replay equals applying the files one at a time in upload order."""
    rows = [
        _rec("SO-1", D1, "Pending", Decimal(700), None, 1, 1, minute=30),
        _rec("SO-1", D2, "Cancelled", Decimal(700), None, 2, 1, minute=10),
        _rec("SO-5", D2, "Pending", Decimal(100), None, 2, 2, minute=10),
        _rec("SO-5", D2, "Approved", Decimal(100), None, 3, 7, minute=50),
    ]
    records = spark.createDataFrame(rows, RECORDS)
    fast = {r.order_id: r for r in B.replay_orders(_book(spark), records).collect()}
    state = _book(spark)
    for fid in sorted({r[9] for r in rows}, key=lambda f: [r[11] for r in rows if r[9] == f][0]):
        batch = records.where(F.col("file_id") == fid)
        up = batch.first()["uploaded_at"]
        state = B.merge_orders(state, batch, as_timestamp(up)).select(*_book(spark).columns)
    slow = {r.order_id: r for r in state.collect()}
    assert fast.keys() == slow.keys()
    for k in slow:
        for c in _book(spark).columns:
            assert fast[k][c] == slow[k][c], (k, c)


AD_RECORDS = (
    "date date, campaign_name string, adset_name string, ad_name string, delivery_level string, "
    "is_prospecting boolean, spend_bdt decimal(18,6), impressions decimal(38,10), ctr_all double, frequency double, "
    "conversations decimal(18,6), valid boolean, modified_at timestamp, file_name string, file_id bigint, row_no bigint"
)
AD_STATS = (
    "date date, campaign_name string, adset_name string, ad_name string, delivery_level string, "
    "spend_bdt decimal(18,6), impressions bigint, ctr_all double, frequency double, conversations decimal(18,6), "
    "inserted_at timestamp, updated_at timestamp"
)


def test_upsert_ads_keys_are_exact(spark):
    stored = spark.createDataFrame(
        [(D1, "C1", "All", "All", "Campaign", Decimal(10), 5, 1.0, 1.0, Decimal(1), T0, T0)], AD_STATS
    )
    records = spark.createDataFrame(
        [
            (D1, "C1", "All", "All", "campaign", True, Decimal(20), Decimal(7), None, None, Decimal(2), True, T0, "a", 1, 1),
            (D1, "C1", "All", "All", "Campaign", False, None, Decimal(9), 2.0, 2.0, None, True, T0, "a", 1, 2),
        ],
        AD_RECORDS,
    )
    out = {r.delivery_level: r for r in B.merge_ads(stored, records, as_timestamp(NOW)).collect()}
    assert set(out) == {"Campaign", "campaign"}
    assert out["Campaign"].spend_bdt is None and out["Campaign"].impressions == 9
    assert out["Campaign"].inserted_at == T0 and out["campaign"].inserted_at == NOW


def test_strict_validation_fails_on_rejected_rows(spark):
    from adledger.operators.validate import RejectedRowsError, fail_if_rejected, validate_orders

    rows = spark.createDataFrame([("SO-1", D1), ("", None)], "order_id string, order_date date")
    checked = validate_orders(rows)
    assert [r.reasons for r in checked.collect()] == [[], ["missing_order_id", "missing_order_date"]]
    with pytest.raises(RejectedRowsError):
        fail_if_rejected(checked.where(~F.col("valid")).count(), "orders")
    fail_if_rejected(0, "orders")


def test_landing_twice_adds_nothing(spark, scratch):
    import os

    from adledger.plans.landing import land

    raw = spark.createDataFrame(
        [("orders", "a.csv", 1, T0, {"Order ID": "SO-1"}), ("orders", "a.csv", 2, T0, {"Order ID": "SO-2"})],
        "report_kind string, source_file string, row_no bigint, uploaded_at timestamp, payload map<string,string>",
    )
    path = os.path.join(scratch, "landing-test")
    assert land(spark, raw, path).count() == 2
    changed = raw.withColumn("payload", F.create_map(F.lit("Order ID"), F.lit("changed")))
    extra = changed.where(F.col("row_no") == 1).withColumn("row_no", F.lit(3).cast("bigint"))
    landed = land(spark, changed.unionByName(extra), path)
    assert landed.count() == 3
    assert landed.where(F.col("payload")["Order ID"] == "changed").count() == 1
    assert landed.where(F.col("row_no") == 1).first().payload == {"Order ID": "SO-1"}


def test_emptied_dates_when_the_only_order_moves(spark):
    """A day whose only order moves away loses its KPI row; the new day gains one."""
    book = spark.createDataFrame([("SO-1", D1, "Pending", Decimal(0), Decimal(700), None, T0, T0)], BOOK)
    records = spark.createDataFrame([_rec("SO-1", D2, "Pending", Decimal(700), None, 1, 1)], RECORDS)
    no_ads = spark.createDataFrame([], "date date, delivery_level string")
    after = B.merge_orders(book, records, as_timestamp(NOW))
    got = [r.date for r in B.emptied_dates(no_ads, book, no_ads, after, [D1, D2]).collect()]
    assert got == [D1]
    assert [r.order_date for r in after.collect()] == [D2]


def test_small_upload_leaves_stored_rows_where_they_lie(spark, scratch):
    """Only the changed rows are dealt out anew; the stored ones go from the scan to the file."""
    import os
    import re

    path = os.path.join(scratch, "stored-orders")
    _book(spark).write.parquet(path)
    new = [("SO-1", D2, "Cancelled", Decimal(0), Decimal(5), None), ("SO-8", D1, "Pending", Decimal(0), Decimal(5), None)]
    updates = spark.createDataFrame(new, BOOK.rsplit(", inserted_at", 1)[0])
    merged = B.merge_orders(spark.read.parquet(path), None, as_timestamp(NOW), updates=updates, to_write=True)
    plan = merged._jdf.queryExecution().executedPlan().toString().splitlines()
    union = next(k for k, line in enumerate(plan) if "Union" in line)
    depth = re.search(r"[:+]- ", plan[union + 1]).start()
    second = next(k for k in range(union + 2, len(plan)) if plan[k][depth : depth + 3] == "+- ")
    kept, changed = plan[union + 1 : second], plan[second:]
    assert any("Scan parquet" in line for line in kept) and not any(re.search(r"- Exchange ", line) for line in kept)
    assert any("REBALANCE" in line for line in changed)
    assert {r.order_id: r.order_date for r in merged.collect()} == {"SO-1": D2, "SO-2": D1, "SO-3": D1, "SO-8": D1}
