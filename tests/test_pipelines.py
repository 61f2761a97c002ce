"""Laws of the jobs that write tables: streaming equals batch, incremental equals full."""

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from adledger.operators import intake as I
from adledger.operators import kpis as K
from adledger.plans import batch as B
from adledger.plans import ingest as P
from adledger.sources import tables
from adledger.streaming.ingest import ReportStream, run_stream

NOW = dt.datetime(2026, 3, 1)


@pytest.fixture(scope="module")
def folder(sf0001):
    return sf0001


def _batch_tables(spark, folder):
    files = tables.report_files(spark, folder)
    ads = B.merge_ads(tables.ad_stats(spark, folder), I.ads_records(files, tables.ad_report_grid(spark, folder)),
                      P.as_timestamp(NOW))
    orders = B.merge_orders(tables.order_book(spark, folder),
                            I.order_records(files, tables.order_report_grid(spark, folder)), P.as_timestamp(NOW))
    return ads, orders


def _same(a, b, cols):
    a, b = a.select(*cols), b.select(*cols)
    assert a.exceptAll(b).count() == 0
    assert b.exceptAll(a).count() == 0


def test_stream_equals_batch_across_groupings_and_restart(spark, folder):
    work = tempfile.mkdtemp(prefix="stream-")
    inbox = os.path.join(work, "inbox")
    files = tables.report_files(spark, folder).orderBy("uploaded_at", "file_name").collect()
    half = len(files) // 2
    schema = tables.report_files(spark, folder).schema

    def arrive(rows, name):
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(os.path.join(inbox, name))

    def stream():
        return ReportStream(
            spark, tables.ad_report_grid(spark, folder), tables.order_report_grid(spark, folder),
            tables.ad_stats(spark, folder), tables.order_book(spark, folder), os.path.join(work, "state"),
        )

    # Arrivals land as separate Parquet folders; read them recursively.
    for i, start in enumerate(range(0, half, 3)):
        arrive(files[start:min(start + 3, half)], f"a{i:03d}")
    s = stream()
    spark.conf.set("spark.sql.streaming.schemaInference", "false")
    run_stream(s, inbox, schema, os.path.join(work, "ckpt"), glob="*.parquet", max_files_per_trigger=2,
               recursive=True)
    # Stop, more files arrive, restart from the same checkpoint.
    arrive(files[half:], "b000")
    s = stream()
    run_stream(s, inbox, schema, os.path.join(work, "ckpt"), glob="*.parquet", recursive=True)

    ads, orders = _batch_tables(spark, folder)
    _same(s.orders_table(), orders,
          [c for c in B.ORDER_TABLE_COLUMNS if c not in ("inserted_at", "updated_at")])
    _same(s.ads_table(), ads, [c for c in B.AD_TABLE_COLUMNS if c not in ("inserted_at", "updated_at")])
    _same(s.kpi_table(), K.daily_kpis(ads, orders), list(K.KPI_COLUMNS))

    # A replayed batch id changes nothing.
    before = s.current_version()
    s.apply_batch(tables.report_files(spark, folder), 0)
    assert s.current_version() == before


def test_ingest_refreshes_exactly_the_touched_dates(spark, folder, scratch):
    out = os.path.join(scratch, "ingest-test")
    ad_stats, order_book = tables.ad_stats(spark, folder), tables.order_book(spark, folder)
    stored = P.kpi_table_rows(K.daily_kpis(ad_stats, order_book), P.as_timestamp(dt.datetime(2025, 1, 1)))
    result = P.ingest_upload(
        spark, tables.report_files(spark, folder), tables.ad_report_grid(spark, folder),
        tables.order_report_grid(spark, folder), ad_stats, order_book, NOW, out, stored_kpis=stored,
    )
    ads, orders = _batch_tables(spark, folder)
    full = K.daily_kpis(ads, orders)
    written = spark.read.parquet(os.path.join(out, "daily_kpis"))
    _same(written, full, list(K.KPI_COLUMNS))
    summary = result.summary.first()
    assert summary.ads > 0 and summary.orders > 0 and summary.date is not None
    assert spark.read.parquet(os.path.join(out, "quarantine_orders")).where(F.col("valid")).count() == 0
