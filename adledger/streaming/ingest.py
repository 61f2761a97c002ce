"""Report files arriving over time, ingested with Structured Streaming.

Arrivals are rows of the report file list read as a file stream (each new
Parquet file in the folder is an arrival). Every micro-batch runs the batch
logic in ``foreachBatch``; the state lives in tables, not in the stream:

* Each batch takes its files' rows out of the grids, judges them once, merges
  them and writes new versions of the tables they change into a fresh folder,
  then commits these (``plans.store.TableFolder``), so readers never see half
  a batch. A stream of order files alone reads and writes no ads or KPI table.
* A replayed batch (same batch id after a restart) finds its id in the
  commit log and does nothing; a batch that died before committing is
  simply redone into a new folder. Nothing is deleted.
* Rows carry their application stamp (file modified_at, file name, row) in
  the tables, and a merge keeps the larger stamp per key, so the final
  tables do not depend on how files were grouped into micro-batches.
* The touched dates of a batch (incoming dates and former dates of moved
  orders) are written before the new orders table, and the KPI rows of
  exactly those dates are recomputed.

One stream writes to a state folder at a time (the checkpoint of a streaming
query already allows only one active run).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from adledger.operators import intake as I
from adledger.operators import kpis as K
from adledger.operators.merge import broadcastable
from adledger.operators.normalize import with_order_derivations
from adledger.plans import batch as B
from adledger.plans.ingest import collect_dates, kpi_table_rows
from adledger.plans.store import TableFolder, write_and_read, write_table

STAMP = "_stamp"


def _stamp_type(df: DataFrame) -> T.DataType:
    return df.select(B.stamp().alias(STAMP)).schema[STAMP].dataType


def _stamped_merge(state: DataFrame, records: DataFrame, keys, values, now: Column, staging: str) -> DataFrame:
    """Merge valid ``records`` into ``state`` keeping, per key, the row with the larger stamp.

    Stored rows without a stamp (loaded before any report) lose to any report row.
    The newest record of each key is written to ``staging``, since it is read several times.
    Where these are too many to be broadcast, one full join moves each side once.
    """
    valid = records.where(F.col("valid"))
    w = F.max_by(F.struct(*[F.col(v) for v in values], B.stamp().alias(STAMP)), B.stamp()).alias("_w")
    latest = valid.groupBy(*keys).agg(w).select(
        *keys, *[F.col("_w").getField(v).alias(v) for v in values], F.col(f"_w.{STAMP}").alias(STAMP)
    )
    latest = write_and_read(records.sparkSession, latest, staging)
    if not broadcastable(latest, keys):
        new = latest.select(*keys, F.struct(*values, STAMP).alias("_new"))
        both = state.select(*keys, F.struct(*values, STAMP, "inserted_at", "updated_at").alias("_old")).join(new, list(keys), "full")
        reported, before = F.col("_new").isNotNull(), F.col("_old")[STAMP]
        newer = reported & (before.isNull() | (F.col("_new")[STAMP] > before))
        return both.select(
            *keys,
            *[F.when(newer, F.col("_new")[c]).otherwise(F.col("_old")[c]).alias(c) for c in (*values, STAMP)],
            F.when(F.col("_old").isNull(), now).otherwise(F.col("_old.inserted_at")).alias("inserted_at"),
            F.when(reported, now).otherwise(F.col("_old.updated_at")).alias("updated_at"),
        )
    upd_keys = latest.select(*keys)
    kept = state.join(upd_keys, list(keys), "left_anti")
    prior = state.join(upd_keys, list(keys), "left_semi").select(
        *keys,
        *[F.col(v).alias("_old_" + v) for v in values],
        F.col(STAMP).alias("_old_stamp"),
        F.col("inserted_at").alias("_old_inserted_at"),
        F.lit(True).alias("_stored"),
    )
    j = latest.join(prior, list(keys), "left")
    newer = F.col("_old_stamp").isNull() | (F.col(STAMP) > F.col("_old_stamp"))
    changed = j.select(
        *keys,
        *[F.when(newer, F.col(v)).otherwise(F.col("_old_" + v)).alias(v) for v in values],
        F.when(newer, F.col(STAMP)).otherwise(F.col("_old_stamp")).alias(STAMP),
        F.when(F.col("_stored"), F.col("_old_inserted_at")).otherwise(now).alias("inserted_at"),
        now.alias("updated_at"),
    )
    return kept.select(*changed.columns).unionByName(changed)


class ReportStream:
    """Keeps ads, orders and KPI tables current from a stream of report file arrivals."""

    def __init__(
        self,
        spark: SparkSession,
        ad_grid: DataFrame,
        order_grid: DataFrame,
        ad_stats: DataFrame,
        order_book: DataFrame,
        state_dir: str,
        kinds: tuple[str, ...] = ("ads", "orders"),
    ):
        self.spark = spark
        self.ad_grid = ad_grid
        self.order_grid = order_grid
        self.ad_stats = ad_stats
        self.order_book = order_book
        self.tables = TableFolder(spark, state_dir)
        self.kinds = kinds

    # State -----------------------------------------------------------------

    def current_version(self) -> str | None:
        return self.tables.current_version("orders")

    def committed(self, batch_id: int) -> bool:
        return self.tables.committed(batch_id)

    def _ads(self, stamp_type="string") -> DataFrame:
        return self.tables.current("ads", B.stored_ads(self.ad_stats).withColumn(STAMP, F.lit(None).cast(stamp_type)))

    def _orders(self, stamp_type="string") -> DataFrame:
        stored = self.order_book.select(*B.ORDER_KEYS, *B.ORDER_VALUES, "inserted_at", "updated_at")
        return self.tables.current("orders", stored.withColumn(STAMP, F.lit(None).cast(stamp_type)))

    def _kpis(self) -> DataFrame:
        kpis = self.tables.current("daily_kpis")
        if kpis is None:
            kpis = kpi_table_rows(K.daily_kpis(self.ad_stats, self.order_book), F.current_timestamp())
        return kpis

    # One micro-batch ---------------------------------------------------------

    def apply_batch(self, arrivals: DataFrame, batch_id: int) -> None:
        """Apply the report files listed in ``arrivals`` (rows of the report file list)."""
        if self.committed(batch_id):
            return
        files = arrivals.where(F.col("report_kind").isin(*self.kinds))
        self.apply(files, self.ad_grid, self.order_grid, batch_id)

    def apply(self, files: DataFrame, ad_grid: DataFrame, order_grid: DataFrame, batch_id: int) -> None:
        """Merge the rows of ``files`` into new versions of the tables they change and commit these."""
        spark = self.spark
        if self.committed(batch_id):
            return
        out = self.tables.new_version(f"{batch_id:010d}")
        now = F.lit(spark.range(1).select(F.current_timestamp()).first()[0]).cast("timestamp")
        files = write_and_read(spark, files, f"{out}/files")
        wanted = files.select("file_id").distinct()

        changed = {}
        if "orders" in self.kinds:
            records = B.to_stage(I.order_records(files, order_grid.join(wanted, "file_id", "left_semi")))
            ord_rec = write_and_read(spark, records, f"{out}/staged_orders")
            write_table(ord_rec.where(~F.col("valid")), f"{out}/quarantine_orders")
            orders = self._orders(_stamp_type(ord_rec))
        if "ads" in self.kinds:
            records = B.to_stage(I.ads_records(files, ad_grid.join(wanted, "file_id", "left_semi")))
            ads_rec = write_and_read(spark, records, f"{out}/staged_ads")
            write_table(ads_rec.where(~F.col("valid")), f"{out}/quarantine_ads")
            ads = self._ads(_stamp_type(ads_rec))
        keeps_kpis = {"ads", "orders"} <= set(self.kinds)
        if keeps_kpis:
            touched = collect_dates(write_and_read(spark, B.touched_dates(ads_rec, ord_rec, orders), f"{out}/touched"))

        if "orders" in self.kinds:
            merged = _stamped_merge(orders, ord_rec, B.ORDER_KEYS, B.ORDER_VALUES, now, f"{out}/order_updates")
            changed["orders"] = write_and_read(spark, merged, f"{out}/orders")
        if "ads" in self.kinds:
            whole = ads_rec.withColumn("impressions", F.col("impressions").cast("bigint"))
            merged = _stamped_merge(ads, whole, B.AD_KEYS, B.AD_VALUES, now, f"{out}/ads_updates")
            changed["ads"] = write_and_read(spark, merged, f"{out}/ads")
        if keeps_kpis:
            fresh = kpi_table_rows(K.daily_kpis(changed["ads"], changed["orders"], touched), now)
            kpis = self._kpis()
            keep = kpis.where(~F.col("date").isin(*[F.lit(d) for d in touched])) if touched else kpis
            changed["daily_kpis"] = write_and_read(spark, keep.select(*fresh.columns).unionByName(fresh), f"{out}/daily_kpis")
        self.tables.commit(out, *changed, batch_id=batch_id)

    # Results ---------------------------------------------------------------

    def orders_table(self) -> DataFrame:
        return with_order_derivations(self._orders()).select(*B.ORDER_TABLE_COLUMNS)

    def ads_table(self) -> DataFrame:
        return self._ads().select(*B.AD_TABLE_COLUMNS)

    def kpi_table(self) -> DataFrame:
        return self._kpis().select(*K.KPI_COLUMNS)


def run_stream(
    stream: ReportStream,
    files_dir: str,
    files_schema: T.StructType,
    checkpoint: str,
    glob: str = "*.parquet",
    max_files_per_trigger: int | None = None,
    recursive: bool = False,
) -> None:
    """Process every arrival available in ``files_dir`` and stop (availableNow trigger)."""
    reader = stream.spark.readStream.schema(files_schema).option("pathGlobFilter", glob)
    if recursive:
        reader = reader.option("recursiveFileLookup", "true")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    arrivals = reader.parquet(files_dir)
    query = (
        arrivals.writeStream.foreachBatch(stream.apply_batch)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
