"""Raw landing: keep every report data row as a payload map with its file name and upload time.

The raw tables are append-only and keyed by (report_kind, source_file,
row_no): landing the same files again adds nothing, and landed rows never
change. New rows are found with an anti join against the landed keys.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adledger.plans.store import read_if_exists

RAW_KEYS = ("report_kind", "source_file", "row_no")
RAW_COLUMNS = ("report_kind", "source_file", "row_no", "uploaded_at", "payload")


def raw_rows(rows: DataFrame, kind: str) -> DataFrame:
    """Raw landing rows from data rows of ``sources.grid.report_rows`` (with a ``payload`` column)."""
    return rows.select(
        F.lit(kind).alias("report_kind"),
        F.col("file_name").alias("source_file"),
        "row_no",
        "uploaded_at",
        "payload",
    )


def land(spark: SparkSession, raw: DataFrame, table_path: str) -> DataFrame:
    """Append the rows of ``raw`` whose key is not landed yet; returns the landed table.

    Keys are unique within ``raw`` (one row per report file row).
    """
    landed = read_if_exists(spark, table_path, raw.select(*RAW_COLUMNS).schema)
    new = raw if landed is None else raw.join(landed.select(*RAW_KEYS), list(RAW_KEYS), "left_anti")
    new.select(*RAW_COLUMNS).write.mode("append").parquet(table_path)
    return spark.read.schema(raw.select(*RAW_COLUMNS).schema).parquet(table_path)
