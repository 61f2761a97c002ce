"""Intermediate tables in the folder that the whole cluster shares.

Each run gets a folder of its own below ``spark.checkpoint.dir``. A written
table cuts the lineage, so a lost executor costs only the work since then.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_folder(spark: SparkSession) -> str:
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if spark.sparkContext.master.startswith("local["):
        return f"file://{tempfile.gettempdir()}/llm-staging"
    raise RuntimeError("set spark.checkpoint.dir to a folder that the whole cluster shares")


class Staging:
    def __init__(self, spark: SparkSession, job: str):
        self.spark, self.folder = spark, f"{shared_folder(spark)}/{job}-{uuid.uuid4().hex[:12]}"
        self.written: dict[str, str] = {}

    def keep(self, df: DataFrame, name: str) -> DataFrame:
        """Write ``df`` and return the written table."""
        path = f"{self.folder}/{name}-{uuid.uuid4().hex[:6]}"
        df.write.parquet(path)
        self.written[name] = path
        return self.spark.read.schema(df.schema).parquet(path)

    def drop(self, *names: str) -> None:
        """Remove tables that this run has written and needs no more."""
        for name in names:
            path = self.spark._jvm.org.apache.hadoop.fs.Path(self.written.pop(name))
            path.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(path, True)
