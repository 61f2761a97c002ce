"""Values of unit costs and rates, parameters of queries, and exact rounding of cards."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from adledger import config
from adledger.jobs import intake, uploads
from adledger.operators import merge
from adledger.plans import batch
from adledger.streaming import ingest
from tests import brute

RATES = {"clicks_all": "clicks_text", "ctr_all": "ctr_text", "frequency": "frequency_text"}


@pytest.mark.parametrize("fx", [Decimal(95), Decimal(100)])
def test_unit_costs_and_rates_equal_plain_python(spark, sf0001, fx):
    wanted = brute.resolve_ads(sf0001)
    rows = intake.normalize_ads_reports(spark, sf0001, fx=fx).collect()
    assert len(rows) == len(wanted)
    zeros = 0
    for r in rows:
        texts = wanted[r.file_id, r.row_no]
        for column, text in RATES.items():
            value = brute.parse_number(texts[text])
            assert r[column] == (None if value is None else float(value))
        cpm, cost = brute.parse_number(texts["cpm_text"]), brute.parse_number(texts["cost_per_conversation_text"])
        zeros += cpm == 0
        assert (r.cpm_bdt is None) == (not cpm)
        assert (r.cost_per_conversation_bdt is None) == (cost is None)
        if cpm:
            assert float(r.cpm_bdt) == pytest.approx(float(cpm * fx), abs=1e-5)
        if cost is not None:
            assert float(r.cost_per_conversation_bdt) == pytest.approx(float(cost * fx), abs=1e-5)
    assert zeros


def test_upsert_is_the_same_on_both_sides_of_the_broadcast_bound(spark, monkeypatch):
    # Made-up rows with a null that overwrites, a new key and an untouched key.
    columns = "k string, v int, inserted_at string, updated_at string"
    target = spark.createDataFrame([("a", 1, "old", "old"), ("b", 2, "old", "old")], columns)
    latest = spark.createDataFrame([("b", None), ("c", 3)], "k string, v int")
    run = lambda: sorted(tuple(r) for r in merge.upsert(target, latest, ["k"], ["v"], F.lit("now")).collect())
    small = run()
    monkeypatch.setattr(merge, "BROADCAST_MAX_BYTES", 0)
    large = merge.upsert(target, latest, ["k"], ["v"], F.lit("now"))
    assert small == run() == [("a", 1, "old", "old"), ("b", None, "old", "now"), ("c", 3, "now", "now")]
    assert large._jdf.queryExecution().optimizedPlan().toString().count("Join") == 1


def test_a_stream_merge_is_the_same_on_both_sides_of_the_broadcast_bound(spark, scratch, monkeypatch):
    # Made-up orders: "a" has a later stored row, "b" an earlier one, "c" none by a report; "d" is new and "e" untouched.
    at = lambda day: (dt.datetime(2025, 1, day), "f", 1, 1)
    place = "modified_at timestamp, file_name string, file_id int, row_no int"
    state = [("a", 1, at(9), "old", "old"), ("b", 2, at(1), "old", "old"), ("c", 3, None, "old", "old"), ("e", 5, None, "old", "old")]
    state = spark.createDataFrame(state, f"k string, v int, _stamp struct<{place}>, inserted_at string, updated_at string")
    records = spark.createDataFrame([(k, v, True, *at(5)) for k, v in (("a", 10), ("b", None), ("c", 30), ("d", 40))], f"k string, v int, valid boolean, {place}")

    def run(name):
        merged = ingest._stamped_merge(state, records, ["k"], ["v"], F.lit("now"), f"{scratch}/stream_{name}")
        rows = sorted(tuple(r) for r in merged.select("k", "v", "_stamp.modified_at", "inserted_at", "updated_at").collect())
        return rows, merged._jdf.queryExecution().optimizedPlan().toString().count("Join")

    small, _ = run("small")
    monkeypatch.setattr(merge, "BROADCAST_MAX_BYTES", 0)
    large, joins = run("large")
    assert small == large and joins == 1
    assert [r[:2] + r[3:] for r in large] == [
        ("a", 1, "old", "now"), ("b", None, "old", "now"), ("c", 30, "old", "now"), ("d", 40, "now", "now"), ("e", 5, "old", "old"),
    ]


def test_numbers_are_read_by_one_expression_for_all_fields(spark, sf0001):
    # Written out for each field, a row's code is too long for the JVM to compile.
    for rows in (uploads.ads_records(spark, sf0001).select("cpm_bdt"), uploads.order_records(spark, sf0001).select("order_amount_bdt")):
        assert "lambdafunction" in rows._jdf.queryExecution().optimizedPlan().toString()


def test_staged_rows_keep_raw_texts_only_where_rejected(spark, sf0001):
    rows = batch.to_stage(uploads.order_records(spark, sf0001))
    assert rows.where("valid and (cells is not null or paid_text is not null)").isEmpty()
    assert not rows.where("not valid and cells is not null and paid_text is not null").isEmpty()
