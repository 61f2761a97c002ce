"""Report files landing in inbox folders, ingested as a stream.

A ``binaryFile`` stream over each inbox only discovers new files (the
content column is never selected, so files are not read by the stream
itself). Each micro-batch then unpacks just its files, once, into the stream's
state folder (``sources.files``), lists those that can't be read there, and
applies the others with ``ReportStream.apply``, which keeps the tables current and
commits each batch once.
"""

from __future__ import annotations

import re
import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adledger.plans.store import write_and_read, write_table
from adledger.sources.files import GRID_SCHEMA, as_report_tables, read_report_files, readable, unreadable
from adledger.streaming.ingest import ReportStream

# Files per micro-batch: this bounds the list of paths a batch handles.
DEFAULT_MAX_FILES_PER_TRIGGER = 200

# Characters that Spark would take as a pattern in a path.
_GLOB = re.compile(r"[\[\]{}*?]")

# The fixed schema of the binaryFile source.
BINARY_FILE_SCHEMA = "path string, modificationTime timestamp, length bigint, content binary"


def _arrivals(spark, inbox: str, kind: str, max_files: int) -> DataFrame:
    return (
        spark.readStream.format("binaryFile")
        .schema(BINARY_FILE_SCHEMA)
        .option("recursiveFileLookup", "true")
        .option("maxFilesPerTrigger", max_files)
        .load(inbox)
        .select("path", F.lit(kind).alias("report_kind"))
    )


def apply_inbox_batch(stream: ReportStream, arrivals: DataFrame, batch_id: int) -> None:
    """Read the files of one micro-batch into grids and apply them."""
    if stream.committed(batch_id):
        return
    spark = stream.spark
    listed = arrivals.collect()
    folder = f"{stream.tables.path}/inbox/{batch_id}-{uuid.uuid4().hex[:8]}"
    tables = []
    for kind in ("ads", "orders"):
        paths = [_GLOB.sub(r"\\\g<0>", r.path) for r in listed if r.report_kind == kind]
        rows = read_report_files(spark, paths) if paths else spark.createDataFrame([], GRID_SCHEMA)
        rows = write_and_read(spark, rows, f"{folder}/{kind}")
        write_table(unreadable(rows), f"{folder}/unreadable_{kind}")
        tables.append(as_report_tables(readable(rows), kind))
    (ad_files, ad_rows), (order_files, order_rows) = tables
    stream.apply(ad_files.unionByName(order_files), ad_rows, order_rows, batch_id)


def run_inbox_stream(
    stream: ReportStream,
    ads_inbox: str,
    orders_inbox: str,
    checkpoint: str,
    max_files_per_trigger: int = DEFAULT_MAX_FILES_PER_TRIGGER,
) -> None:
    """Ingest every file now in the inboxes, then stop (availableNow trigger)."""
    spark = stream.spark
    arrivals = _arrivals(spark, ads_inbox, "ads", max_files_per_trigger).unionByName(
        _arrivals(spark, orders_inbox, "orders", max_files_per_trigger)
    )
    query = (
        arrivals.writeStream.foreachBatch(lambda df, batch_id: apply_inbox_batch(stream, df, batch_id))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
