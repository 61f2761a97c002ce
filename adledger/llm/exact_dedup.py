"""Exact duplicates through content-defined chunks.

A text is cut where a hash of the last bytes says so, so equal passages give
equal chunks wherever they stand. Each distinct chunk travels once and gets an
identifier after its bytes were compared with others of the same digest. A
passage that very many texts hold is compared in parts, then part by part. Texts
are equal if their lists of identifiers are, so long texts never move again.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adledger.llm import words
from adledger.llm.staging import Staging
from adledger.llm.words import U

WINDOW = 32
MASK = U((1 << 11) - 1)
LEAST, MOST = 1 << 10, 1 << 14
BATCH_BYTES = 1 << 23
MOST_COMMON = 50_000  # chunks whose bytes are compared in parts
PART_COPIES = 1_000
UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def chunk_ends(data: np.ndarray, offsets: np.ndarray) -> list[list[int]]:
    """Ends of each row's chunks: at set hashes of the last 32 bytes, ``LEAST`` to ``MOST`` bytes apart."""
    running = words.running_hash(data)
    at = np.arange(WINDOW, len(data) + 1)
    cuts = at[words.span_hashes(running, at - WINDOW, at) & MASK == 0] if len(at) else at
    first, out = np.searchsorted(cuts, offsets, "right"), []
    for k, (start, end) in enumerate(zip(offsets[:-1].tolist(), offsets[1:].tolist())):
        ends = []
        if end - start > LEAST:
            for cut in [*cuts[first[k] : first[k + 1]].tolist(), end]:
                while cut - start > MOST:
                    start += MOST
                    ends.append(start)
                if cut - start >= LEAST and cut < end:
                    ends.append(start := cut)
        out.append([*ends, end] if end > (ends[-1] if ends else offsets[k]) else ends)
    return out


def _chunks(column: pa.Array):
    """Row by row, the normalised text and its chunks."""
    for _, _, data, offsets in words.blocks(column):
        raw = data.tobytes().lower()
        for start, end, ends in zip(offsets[:-1].tolist(), offsets[1:].tolist(), chunk_ends(data, offsets)):
            yield raw[start:end], [raw[a:b] for a, b in zip([start, *ends], ends)]


def _digest(chunk: bytes) -> tuple[int, int]:
    return tuple(np.frombuffer(hashlib.blake2b(chunk, digest_size=16).digest(), np.int64).tolist())


def _recipes(batches):
    kind = pa.list_(pa.struct([("k1", pa.int64()), ("k2", pa.int64())]))
    for batch in batches:
        shas, lists = [], []
        for text, chunks in _chunks(batch.column(1)):
            shas.append(hashlib.sha256(text).hexdigest())
            lists.append([dict(zip(("k1", "k2"), _digest(c))) for c in chunks])
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(shas, pa.string()), pa.array(lists, kind)], ["id", "sha", "chunks"])


def _contents(batches):
    """Distinct chunks, in small batches."""
    for batch in batches:
        found, size = {}, 0
        for _, chunks in _chunks(batch.column(0)):
            for chunk in chunks:
                size += len(chunk)
                found[_digest(chunk)] = chunk
            if size > BATCH_BYTES:
                yield _contents_batch(found)
                found, size = {}, 0
        yield _contents_batch(found)


def _contents_batch(found: dict[tuple[int, int], bytes]) -> pa.RecordBatch:
    keys = np.array(list(found), np.int64).reshape(-1, 2)
    return pa.RecordBatch.from_arrays([pa.array(keys[:, 0]), pa.array(keys[:, 1]), pa.array(found.values(), pa.binary())], ["k1", "k2", "chunk"])


def _verified(batches):
    """The first row of each digest and part, in batches sorted by these, once the others' bytes were found equal."""
    last, held = None, None
    for batch in batches:
        new = []
        for at, (*key, chunk) in enumerate(zip(*(batch.column(k).to_pylist() for k in ("k1", "k2", "part")), batch.column("chunk"))):
            chunk = chunk.as_buffer()
            if key != last:
                new.append(at)
                last, held = key, chunk.to_pybytes()
            elif not chunk.equals(pa.py_buffer(held)):
                raise ValueError(f"two different chunks have the digest {key[:2]}")
        yield batch.take(pa.array(new, pa.int64()))


def _distinct_chunks(contents: DataFrame, rows: DataFrame, staging: Staging, most_common: int, part_copies: int) -> DataFrame:
    """One verified row per distinct chunk: its digest k1, k2 and a number ``chunk``.

    At most ``most_common`` chunks can each be more than one in ``most_common`` of
    all, so the list of these is small enough to send to every task.
    """
    digests = rows.select(F.inline("chunks")).groupBy("k1", "k2").agg(F.count("*").alias("copies"))
    digests = staging.keep(digests, "digests")
    least = max(part_copies, (digests.agg(F.sum("copies")).first()[0] or 0) // most_common)
    common = digests.where(F.col("copies") > least).select("k1", "k2", F.ceil(F.col("copies") / part_copies).alias("parts"))
    contents = contents.withColumn("task", F.spark_partition_id()).join(F.broadcast(common), ["k1", "k2"], "left")
    contents = contents.select("k1", "k2", F.coalesce(F.pmod(F.xxhash64("task"), "parts"), F.lit(-1)).cast("long").alias("part"), "chunk")
    kind = "k1 long, k2 long, part long, chunk binary"
    keys = ["k1", "k2", "part"]
    found = contents.repartition(*keys).sortWithinPartitions(*keys).mapInArrow(_verified, kind)
    found = found.withColumn("number", F.monotonically_increasing_id()).withColumn("chunk", F.when(F.col("part") >= 0, F.col("chunk")))
    found = staging.keep(found, "chunks")
    parts = found.where("part >= 0").withColumn("part", F.lit(-1).cast("long")).repartition("k1", "k2").sortWithinPartitions("k1", "k2", "number")
    whole = parts.mapInArrow(_verified, f"{kind}, number long")
    return found.where("part < 0").union(whole).select("k1", "k2", F.col("number").alias("chunk"))


def equal_texts(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", most_common: int = MOST_COMMON, part_copies: int = PART_COPIES) -> DataFrame:
    """Find rows whose texts are the same but for the case of A-Z; a null text counts as empty.

    Returns for each row id_col, keep_id (the largest id among the rows with
    its text), group_size, kept and text_sha256 (of the normalised text). Of
    rows that share the largest id too, one is kept. ``most_common`` and
    ``part_copies`` only say how the comparison of common passages is dealt out.
    """
    staging = Staging(docs.sparkSession, "exact")
    named = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = named.schema["id"].dataType.simpleString()
    rows = named.mapInArrow(_recipes, f"id {kind}, sha string, chunks array<struct<k1:long,k2:long>>")
    rows = staging.keep(rows.withColumn("row", F.monotonically_increasing_id()), "rows")
    contents = named.select("text").mapInArrow(_contents, "k1 long, k2 long, chunk binary")
    chunks = staging.keep(_distinct_chunks(contents, rows, staging, most_common, part_copies), "numbers")
    used = rows.select("row", F.posexplode("chunks").alias("at", "c")).select("row", "at", "c.k1", "c.k2").join(chunks, ["k1", "k2"])
    recipe = used.groupBy("row").agg(F.sort_array(F.collect_list(F.struct("at", "chunk"))).alias("r")).select("row", F.col("r.chunk").alias("recipe"))
    recipe = rows.select("row", "id", "sha").join(recipe, "row", "left").withColumn("recipe", F.coalesce("recipe", F.expr("cast(array() as array<long>)")))
    recipe = staging.keep(recipe, "recipes")
    groups = recipe.groupBy("recipe").agg(F.max(F.struct("id", "row")).alias("top"), F.count("*").alias("group_size"))
    out = recipe.join(groups, "recipe")
    return out.select(F.col("id").alias(id_col), F.col("top.id").alias("keep_id"), "group_size", (F.col("row") == F.col("top.row")).alias("kept"), F.col("sha").alias("text_sha256"), "row")


def exact_duplicates(docs: DataFrame) -> DataFrame:
    """Every row of ``docs`` with the row that stays for its text."""
    return equal_texts(docs).drop("row")


def without_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Rows of ``docs`` without those whose text another row has; see ``equal_texts``."""
    found = equal_texts(docs, id_col, text_col).where("kept").select(F.col(id_col).alias("kept_id"), F.col("text_sha256").alias("kept_sha"))
    found = Staging(docs.sparkSession, "exact").keep(found, "kept")
    # The user's columns travel inside one, so that no name of theirs can clash.
    rows = docs.select(F.struct("*").alias("row"), F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    same = F.col("id").eqNullSafe(F.col("kept_id"))
    if docs.count() > docs.select(id_col).distinct().count():
        # Ids that repeat don't tell which of their rows stays, so texts have to.
        plain = F.translate(F.coalesce("text", F.lit("")), UPPER, UPPER.lower())
        rows = rows.withColumn("sha", F.sha2(plain.cast("binary"), 256)).dropDuplicates(["id", "sha"])
        same &= F.col("sha") == F.col("kept_sha")
    return rows.join(found, same, "left_semi").select("row.*")
