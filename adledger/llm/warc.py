"""Web archives: writing pages as segmented WARC records and putting them together again.

A payload travels in HTTP's chunked framing. A record longer than a segment
goes on in continuation records, which may stand in any archive. Reading groups
them by the identifier of the first, orders them by segment number, checks the
total length and takes the framing away. Records are named by a number of their
row, and carry the page's own id, which may repeat or be missing, in a header.
"""

from __future__ import annotations

import base64
import gzip
import hashlib

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adledger.llm.staging import Staging

SEGMENT = 1 << 15
CHUNK = 1 << 13
ARCHIVE_BYTES = 1 << 26
LEAST_REVISIT = 0
END = "\r\n\r\n"
HTTP = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nTransfer-Encoding: chunked\r\n\r\n"
DATE = "2024-01-01T00:00:00Z"
FIELDS = "record string, type string, digest string, refers string, origin string, page long, segment long, total long, block binary"


def sha1(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def framed(payload: bytes, size: int = CHUNK) -> bytes:
    parts = [payload[k : k + size] for k in range(0, len(payload), size)]
    return b"".join(b"%x\r\n%s\r\n" % (len(p), p) for p in parts) + b"0\r\n\r\n"


def unframed(body: bytes) -> bytes:
    out, at = [], 0
    while True:
        line = body.index(b"\r\n", at)
        size = int(body[at:line].split(b";")[0], 16)
        if not size:
            return b"".join(out)
        out.append(body[line + 2 : line + 2 + size])
        if len(out[-1]) != size:
            raise ValueError("a chunk is cut short")
        at = line + 4 + size


def identifier(row: int, segment: int = 1) -> str:
    return f"<urn:page-row:{row}:{segment}>"


def record(headers: dict, block: bytes) -> bytes:
    lines = [f"{k}: {v}" for k, v in (headers | {"WARC-Date": DATE, "Content-Length": len(block)}).items() if v is not None]
    return "\r\n".join(["WARC/1.1", *lines]).encode() + END.encode() + block


def page_records(row: int, page: int | None, url: str | None, payload: bytes, first: int, segment: int) -> list[bytes]:
    """The records of a row: one that refers to the row ``first``, or its response in segments."""
    headers = {"WARC-Record-ID": identifier(row), "Page-ID": page, "WARC-Target-URI": "".join((url or "").split()) or None, "WARC-Payload-Digest": "sha1:" + sha1(payload)}
    if first != row:
        return [record({"WARC-Type": "revisit", "WARC-Refers-To": identifier(first)} | headers, b"")]
    block = HTTP + framed(payload)
    parts = [block[k : k + segment] for k in range(0, len(block), segment)]
    out = [record({"WARC-Type": "response", "WARC-Segment-Number": 1 if len(parts) > 1 else None} | headers, parts[0])]
    for k, part in enumerate(parts[1:], 2):
        total = len(block) if k == len(parts) else None
        own = {"WARC-Type": "continuation", "WARC-Record-ID": identifier(row, k), "WARC-Segment-Origin-ID": identifier(row), "WARC-Segment-Number": k, "WARC-Segment-Total-Length": total}
        out.append(record(own, part))
    return out


def _records(segment: int):
    def rows(batches):
        for batch in batches:
            made = [r for values in zip(*(c.to_pylist() for c in batch.columns)) for r in page_records(*values, segment)]
            yield pa.RecordBatch.from_arrays([pa.array(made, pa.binary())], ["record"])

    return rows


def write_archives(pages: DataFrame, path: str, id_col: str = "page_id", url_col: str = "url", html_col: str = "html", segment: int = SEGMENT, least: int = LEAST_REVISIT) -> None:
    """Write each row as WARC records below ``path``, in compressed archives of bounded size.

    A null text has an empty payload. Of equal payloads of ``least`` bytes or
    more, a row with the smallest id is the response and the others revisit it.
    Ids may repeat or be null; every row has a record of its own.
    """
    payload = F.coalesce(F.col(html_col).cast("binary"), F.lit(b""))
    named = pages.select(F.monotonically_increasing_id().alias("row"), F.col(id_col).cast("long").alias("page"), F.col(url_col).alias("url"), payload.alias("payload"))
    # Written down, since a row must have the same number each time it is read.
    staging = Staging(pages.sparkSession, "warc-pages")
    named = staging.keep(named, "numbered")
    digests = named.select("row", "page", F.sha1("payload").alias("sha"), F.octet_length("payload").alias("size"))
    order = F.struct(F.col("page").isNull(), "page", "row")
    groups = digests.where(F.col("size") >= least).groupBy("sha", "size").agg(F.min_by("row", order).alias("first"))
    revisits = digests.join(groups, ["sha", "size"]).where("first != row").select("row", "first")
    ready = named.join(revisits, "row", "left").select("row", "page", "url", "payload", F.coalesce("first", "row").alias("first"))
    text = ready.mapInArrow(_records(segment), "record binary").select(F.col("record").cast("string"))
    # Every record ends with two line ends, which the text writer puts there.
    # A record is hardly longer than a segment, so their number bounds the file.
    writer = text.write.option("lineSep", END).option("compression", "gzip").option("maxRecordsPerFile", max(1, ARCHIVE_BYTES // segment))
    writer.text(path)
    staging.drop("numbered")


def _parsed(batches):
    names = ("record", "type", "digest", "refers", "origin", "page", "segment", "total", "block")
    schema = pa.schema(list(zip(names, [pa.string()] * 5 + [pa.int64()] * 3 + [pa.binary()])))
    for batch in batches:
        for content in batch.column(0):
            raw = gzip.decompress(content.as_buffer())
            at, rows, held = 0, [], 0
            while at < len(raw):
                end = raw.index(b"\r\n\r\n", at)
                head = dict(line.split(": ", 1) for line in raw[at:end].decode().split("\r\n")[1:])
                size, at = int(head["Content-Length"]), end + 4
                number = lambda key: int(head[key]) if key in head else None
                values = (head["WARC-Record-ID"], head["WARC-Type"], head.get("WARC-Payload-Digest"), head.get("WARC-Refers-To"), head.get("WARC-Segment-Origin-ID", head["WARC-Record-ID"]))
                rows.append(dict(zip(names, (*values, number("Page-ID"), number("WARC-Segment-Number"), number("WARC-Segment-Total-Length"), raw[at : at + size]))))
                at, held = at + size + 4, held + size
                if held > 1 << 22:
                    yield pa.RecordBatch.from_pylist(rows, schema)
                    rows, held = [], 0
            yield pa.RecordBatch.from_pylist(rows, schema)


def _payloads(batches):
    for batch in batches:
        out = []
        for kind, digest, parts, total in zip(*(batch.column(k).to_pylist() for k in (1, 3, 5, 6))):
            if kind == "revisit":
                out.append(None)
                continue
            block = b"".join(p["block"] for p in parts)
            if [p["segment"] for p in parts] != list(range(1, len(parts) + 1)) or total != (len(block) if len(parts) > 1 else None):
                raise ValueError("segments of a record are missing")
            out.append(unframed(block[block.index(b"\r\n\r\n") + 4 :]))
            if digest != "sha1:" + sha1(out[-1]):
                raise ValueError("a payload differs from its digest")
        yield pa.RecordBatch.from_arrays([*batch.columns[:5], pa.array(out, pa.binary())], ["record_id", "record_type", "refers_to", "payload_digest", "page_id", "payload"])


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """Read archives below ``path`` back into one row per page.

    Returns record_id, record_type, refers_to (a record_id), payload_digest,
    page_id and payload, which is null for revisits. Missing segments or changed payloads raise an error.
    """
    files = spark.read.format("binaryFile").load(path).select("content")
    part = F.struct(F.coalesce("segment", F.lit(1).cast("long")).alias("segment"), "block")
    first = F.min_by(F.struct("type", "refers", "digest", "page"), F.coalesce("segment", F.lit(1).cast("long"))).alias("first")
    whole = files.mapInArrow(_parsed, FIELDS).groupBy("origin").agg(first, F.sort_array(F.collect_list(part)).alias("parts"), F.max("total").alias("total"))
    whole = whole.select("origin", "first.*", "parts", "total")
    return whole.mapInArrow(_payloads, "record_id string, record_type string, refers_to string, payload_digest string, page_id long, payload binary")


def archive_round_trip(pages: DataFrame) -> DataFrame:
    """Write all pages to archives and report what reading them back gives.

    Returns page_id, payload_bytes, payload_digest, record_type and refers_to;
    a revisit has the size of the response that it refers to, and its page_id in refers_to.
    """
    spark, staging = pages.sparkSession, Staging(pages.sparkSession, "warc")
    path = f"{staging.folder}/archives"
    write_archives(pages, path)
    found = read_archives(spark, path).select(
        "record_id",
        "page_id",
        F.octet_length("payload").cast("long").alias("size"),
        F.substring_index("payload_digest", ":", -1).alias("payload_digest"),
        "record_type",
        F.col("refers_to").alias("first"),
    )
    found = staging.keep(found, "found")
    responses = found.where("record_type = 'response'").select(F.col("record_id").alias("first"), F.col("size").alias("first_size"), F.col("page_id").alias("refers_to"))
    out = found.join(responses, "first", "left")
    return out.select("page_id", F.coalesce("size", "first_size").alias("payload_bytes"), "payload_digest", "record_type", "refers_to")
