"""Jobs that build on the tables of earlier jobs in the same folder."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from adledger.jobs import kpis, streams, uploads
from adledger.plans.store import TableFolder
from adledger.sources import tables

NOW = dt.datetime(2026, 3, 1)


@pytest.fixture(scope="module")
def halves(spark, sf0001, scratch):
    """Two folders of the same tables: one lists the report files up to the middle order file, one all."""
    files = tables.report_files(spark, sf0001)
    middle = files.where("report_kind = 'orders'").agg(F.percentile_approx(F.unix_micros("uploaded_at"), 0.5)).first()[0]
    early = files.where(F.unix_micros("uploaded_at") <= middle)
    return with_files(sf0001, os.path.join(scratch, "early"), early), sf0001


def with_files(folder, path, files):
    """The tables of ``folder`` with another list of report files."""
    os.makedirs(path)
    for name in os.listdir(folder):
        if name != "report_files.parquet":
            os.symlink(os.path.join(folder, name), os.path.join(path, name))
    files.write.parquet(os.path.join(path, "report_files.parquet"))
    return path


def rows(df, *without):
    return sorted(map(str, df.drop("inserted_at", "updated_at", *without).collect()))


def test_second_upload_builds_on_the_first(spark, halves, scratch):
    _, whole = halves
    held = os.path.join(scratch, "uploads")
    first = rows(uploads.upsert_orders_table(spark, whole, NOW, held))
    # The second upload has no files, so it leaves the orders as the first one wrote them.
    none = with_files(whole, os.path.join(scratch, "none"), tables.report_files(spark, whole).limit(0))
    assert rows(uploads.upsert_orders_table(spark, none, NOW, held)) == first
    assert rows(uploads.upsert_orders_table(spark, none, NOW)) != first


def test_landing_the_same_files_twice_adds_nothing(spark, halves, scratch):
    early, whole = halves
    held = os.path.join(scratch, "landed")
    some = uploads.land_raw_reports(spark, early, held).count()
    every = uploads.land_raw_reports(spark, whole, held).count()
    assert 0 < some < every == uploads.land_raw_reports(spark, whole, held).count()
    assert every == uploads.land_raw_reports(spark, whole).count()


def test_backfill_replaces_its_range_only(spark, sf0001, scratch):
    held = TableFolder(spark, os.path.join(scratch, "backfill"))
    good = uploads.kpi_backfill(spark, sf0001, table_dir=held.path)
    days = sorted(r.date for r in good.collect())
    # Made-up stale rows: one day that has no facts, inside the range, and one outside it.
    stored, version = held.current("daily_kpis"), held.new_version()
    stale = stored.where(F.col("date") == days[0])
    inside, outside = days[-1] + dt.timedelta(days=3), days[-1] + dt.timedelta(days=30)
    stored = stored.unionByName(stale.withColumn("date", F.lit(inside))).unionByName(stale.withColumn("date", F.lit(outside)))
    stored.write.parquet(f"{version}/daily_kpis")
    held.commit(version, "daily_kpis")
    uploads.kpi_backfill(spark, sf0001, days[-1], inside, held.path)
    assert sorted(r.date for r in held.current("daily_kpis").collect()) == [*days, outside]


def test_stopped_order_stream_resumes(spark, halves, scratch):
    early, whole = halves
    state = os.path.join(scratch, "order-stream")
    streams.stream_orders_upsert(spark, early, state)
    batches = spark.read.parquet(f"{state}/state/commits").count()
    got = streams.stream_orders_upsert(spark, whole, state)
    assert 0 < batches < spark.read.parquet(f"{state}/state/commits").count()
    assert TableFolder(spark, f"{state}/state").current("ads") is None
    assert rows(got) == rows(uploads.upsert_orders_table(spark, whole, NOW))


def test_upload_without_files_changes_nothing(spark, sf0001, scratch):
    none = with_files(sf0001, os.path.join(scratch, "no-files"), tables.report_files(spark, sf0001).limit(0))
    held = TableFolder(spark, os.path.join(scratch, "no-upload"))
    assert [tuple(r) for r in uploads.ingest_upload_batch(spark, none, NOW, held.path).collect()] == [(0, 0, None)]
    assert held.current("orders").count() == tables.order_book(spark, sf0001).count()
    assert rows(held.current("daily_kpis")) == rows(kpis.daily_kpis(spark, sf0001))
