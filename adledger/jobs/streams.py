"""Streaming queries: report files arriving over time keep the tables current."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adledger.plans import store
from adledger.sources import tables
from adledger.streaming.ingest import ReportStream, run_stream


# Arrivals that the files listed since the last run are dealt to.
ARRIVALS = 2


def post_arrivals(spark: SparkSession, files: DataFrame, inbox: str, parts: int = ARRIVALS) -> None:
    """List the files not posted yet in ``inbox``, as up to ``parts`` arrivals in upload order."""
    posted = store.read_if_exists(spark, inbox, files.schema)
    new = files if posted is None else files.join(posted.select("file_id"), "file_id", "left_anti").select(*files.columns)
    at = F.unix_micros("uploaded_at")
    cuts = new.agg(F.percentile_approx(at, [k / parts for k in range(1, parts)])).first()[0] or []
    arrival = sum((F.coalesce(at > cut, F.lit(False)).cast("int") for cut in cuts), F.lit(0))
    for k in range(len(cuts) + 1):
        new_part = new.where(arrival == k)
        if not new_part.isEmpty():
            new_part.coalesce(1).write.mode("append").parquet(inbox)


def _stream(spark: SparkSession, folder: str, kinds: tuple[str, ...], state_dir: str | None) -> ReportStream:
    run = state_dir or store.new_run_dir(spark, "report_stream")
    stream = ReportStream(
        spark,
        tables.ad_report_grid(spark, folder),
        tables.order_report_grid(spark, folder),
        tables.ad_stats(spark, folder),
        tables.order_book(spark, folder),
        f"{run}/state",
        kinds,
    )
    files = tables.report_files(spark, folder)
    post_arrivals(spark, files.where(F.col("report_kind").isin(*kinds)), f"{run}/arrivals")
    if store.read_if_exists(spark, f"{run}/arrivals", files.schema) is not None:
        run_stream(stream, f"{run}/arrivals", files.schema, f"{run}/checkpoint", max_files_per_trigger=1)
    return stream


def stream_report_ingest(spark: SparkSession, folder: str, state_dir: str | None = None) -> DataFrame:
    """Final KPI table after streaming every report file through the ingest.

    With the ``state_dir`` of an earlier run, only files listed since then are read.
    """
    return _stream(spark, folder, ("ads", "orders"), state_dir).kpi_table()


def stream_orders_upsert(spark: SparkSession, folder: str, state_dir: str | None = None) -> DataFrame:
    """Final orders table after streaming every order report file through the upsert.

    With the ``state_dir`` of an earlier run, only files listed since then are read.
    """
    return _stream(spark, folder, ("orders",), state_dir).orders_table()
