"""Where jobs write their tables.

Written tables live under a shared folder that every executor can reach:
the session setting ``adledger.store.dir`` when given, otherwise the
cluster's ``spark.checkpoint.dir``. Each job run writes into a fresh folder
of its own (``<root>/adledger/<job>/<run id>``), so a run never replaces or
removes files that it did not create.

Runs that build on each other share a ``TableFolder``: every run writes new
versions of the tables it changes and then commits them in one small file.
"""

from __future__ import annotations

import datetime as _dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adledger.operators.merge import clustered

STORE_SETTING = "adledger.store.dir"
COMMIT_SCHEMA = "number long, batch_id long, version string, tables array<string>"


class StoreNotConfigured(RuntimeError):
    pass


def shared_root(spark: SparkSession) -> str:
    root = spark.conf.get(STORE_SETTING, None) or spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise StoreNotConfigured(f"set {STORE_SETTING} or spark.checkpoint.dir to a folder shared by the cluster")
    return root.rstrip("/")


def new_run_dir(spark: SparkSession, job: str) -> str:
    stamp = _dt.datetime.now(_dt.timezone.utc).strftime("%Y%m%dT%H%M%S")
    return f"{shared_root(spark)}/adledger/{job}/{stamp}-{uuid.uuid4().hex[:12]}"


def write_table(
    df: DataFrame, path: str, partition_by: str | None = None, cluster_by: str | None = None, folders: str | None = None
) -> None:
    """Write ``df`` as Parquet to a new folder (fails if the folder exists).

    A partitioned write first rebalances rows on the partition column, so
    each partition folder gets few files; adaptive execution splits a
    partition value that holds a large share of the rows (such as a sale
    day) over several tasks instead of one. ``folders`` is such a column too, for
    rows that lie together already, which then aren't moved.
    """
    if partition_by:
        df = df.hint("rebalance", partition_by)
    df = clustered(df, cluster_by)
    w = df.write.mode("errorifexists")
    if partition_by or folders:
        w = w.partitionBy(partition_by or folders)
    w.parquet(path)


def write_and_read(
    spark: SparkSession, df: DataFrame, path: str, partition_by: str | None = None, cluster_by: str | None = None, folders: str | None = None
) -> DataFrame:
    """Write ``df`` and return the written table, cutting the lineage behind it."""
    write_table(df, path, partition_by, cluster_by, folders)
    return spark.read.schema(df.schema).parquet(path).select(*df.columns)


def read_if_exists(spark: SparkSession, path: str, schema=None) -> DataFrame | None:
    """The table at ``path``, or None when nothing was written there yet."""
    jvm_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    fs = jvm_path.getFileSystem(spark._jsc.hadoopConfiguration())
    if not fs.exists(jvm_path):
        return None
    reader = spark.read.schema(schema) if schema is not None else spark.read
    return reader.parquet(path)


class TableFolder:
    """Tables that one run hands on to the next.

    A version is a folder that holds some tables; the commit log says which
    ones. A table's current state lies in the last committed version that has
    it, so readers never see half a run, and a run that died before its commit
    leaves no trace in the tables. One run at a time may write to a folder.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path.rstrip("/")

    def new_version(self, name: str = "run") -> str:
        """Folder for the tables of a run, to be written and then committed."""
        return f"{self.path}/versions/{name}-{uuid.uuid4().hex[:12]}"

    def _log(self) -> DataFrame | None:
        return read_if_exists(self.spark, f"{self.path}/commits", COMMIT_SCHEMA)

    def current_version(self, table: str) -> str | None:
        log = self._log()
        if log is None:
            return None
        last = log.where(F.array_contains("tables", table)).orderBy(F.desc("number")).select("version").first()
        return f"{self.path}/{last[0]}" if last else None

    def current(self, table: str, otherwise: DataFrame | None = None) -> DataFrame | None:
        """The table as last committed, or ``otherwise`` when no run has written it."""
        version = self.current_version(table)
        return self.spark.read.parquet(f"{version}/{table}") if version else otherwise

    def committed(self, batch_id: int) -> bool:
        log = self._log()
        return log is not None and not log.where(F.col("batch_id") == batch_id).isEmpty()

    def commit(self, version: str, *tables: str, batch_id: int | None = None) -> None:
        """Make the ``tables`` written below ``version`` the current ones."""
        log = self._log()
        last = log.agg(F.max("number")).first()[0] if log is not None else None
        row = (0 if last is None else last + 1, batch_id, version.removeprefix(f"{self.path}/"), list(tables))
        self.spark.createDataFrame([row], COMMIT_SCHEMA).coalesce(1).write.mode("append").parquet(f"{self.path}/commits")


def job_tables(spark: SparkSession, job: str, path: str | None) -> TableFolder:
    """The tables at ``path``, or a new empty folder for a run that builds on no earlier one."""
    return TableFolder(spark, path or new_run_dir(spark, job))
