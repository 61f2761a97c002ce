"""Shards of nearly equal bytes, by Karmarkar-Karp differencing.

Rows with equal texts form a group that stays together. Groups are dealt to
blocks; in each, the two partial partitions with the largest spread are combined
again and again, the largest shard of one with the smallest of the other. What
remains of each block is one partial partition, and these are combined likewise.
"""

from __future__ import annotations

import heapq

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adledger.llm.running import running_total, shuffled
from adledger.llm.staging import Staging

SHARDS = 16
GROUPS_PER_BLOCK = 20_000


def difference(parts: list[list[int]]) -> tuple[list[int], list[list[int]]]:
    """Combine partial partitions into one.

    Each part lists its shards' sizes. Returns the sizes of the result, and for
    each part the shard of the result that each of its shards went to.
    """
    shards = len(parts[0])
    nodes = [sorted(range(shards), key=part.__getitem__, reverse=True) for part in parts]
    heap = [(min(p) - max(p), k, [p[i] for i in order]) for k, (p, order) in enumerate(zip(parts, nodes))]
    heapq.heapify(heap)
    made: list[tuple[int, int, list[int]]] = []
    while len(heap) > 1:
        _, a, one = heapq.heappop(heap)
        _, b, two = heapq.heappop(heap)
        sums = [x + y for x, y in zip(one, reversed(two))]
        order = sorted(range(shards), key=sums.__getitem__, reverse=True)
        sums = [sums[i] for i in order]
        heapq.heappush(heap, (sums[-1] - sums[0], len(parts) + len(made), sums))
        made.append((a, b, order))
    # From the last combination back: where each rank of a part ends up.
    final: dict[int, list[int]] = {heap[0][1]: list(range(shards))}
    for k in range(len(made) - 1, -1, -1):
        a, b, order = made[k]
        ends = final.pop(len(parts) + k)
        place = [0] * shards
        for rank, at in enumerate(order):
            place[at] = ends[rank]
        final[a], final[b] = place, place[::-1]
    out = []
    for k, order in enumerate(nodes):
        went = [0] * shards
        for rank, shard in enumerate(order):
            went[shard] = final[k][rank]
        out.append(went)
    return heap[0][2], out


def _one_block(shards: int):
    def solved(table: pa.Table) -> pa.Table:
        weights = table["weight"].to_numpy()
        order = np.lexsort((table["k2"].to_numpy(), table["k1"].to_numpy(), -weights))
        sums, went = difference([[int(w)] + [0] * (shards - 1) for w in weights[order]])
        part = np.empty(len(order), np.int64)
        part[order] = [w[0] for w in went]
        return pa.table({"k1": table["k1"], "k2": table["k2"], "block": table["block"], "part": part, "sums": pa.array([sums] * len(order), pa.list_(pa.int64()))})

    return solved


def _all_blocks(table: pa.Table) -> pa.Table:
    table = table.sort_by("block")
    parts = table["sums"].to_pylist()
    went = difference(parts)[1]
    blocks = np.repeat(table["block"].to_numpy(), len(parts[0]))
    return pa.table({"block": blocks, "part": np.tile(np.arange(len(parts[0])), len(parts)), "shard": np.array(went).ravel()})


def balanced_shards(docs: DataFrame, shards: int = SHARDS, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Put every row into a shard so that the shards' bytes are nearly equal.

    A row counts its text's UTF-8 bytes and one more. Returns id_col, size,
    text_crc32, shard and slot, the row's place in its shard, from 0 without
    gaps. Rows with equal texts share a shard, and so do rows with null texts.
    """
    staging = Staging(docs.sparkSession, "sharding")
    text = F.col(text_col)
    size = F.coalesce(F.octet_length(text), F.lit(0)).cast("long") + 1
    digest = F.coalesce(F.md5(text.cast("binary")), F.lit("0" * 32))
    half = lambda at: F.conv(F.substring(digest, at, 15), 16, 10).cast("long")
    rows = docs.select(F.col(id_col).alias("id"), size.alias("size"), F.crc32(F.coalesce(text, F.lit("")).cast("binary")).alias("text_crc32"), half(1).alias("k1"), half(16).alias("k2"))
    rows = staging.keep(rows, "rows")
    groups = staging.keep(rows.groupBy("k1", "k2").agg(F.sum("size").alias("weight")), "groups")
    blocks = groups.count() // GROUPS_PER_BLOCK + 1
    parts = groups.withColumn("block", F.pmod(F.xxhash64("k1", "k2"), F.lit(blocks)))
    parts = staging.keep(parts.groupBy("block").applyInArrow(_one_block(shards), "k1 long, k2 long, block long, part long, sums array<long>"), "parts")
    sums = parts.groupBy("block").agg(F.first("sums").alias("sums"))
    places = sums.groupBy().applyInArrow(_all_blocks, "block long, part long, shard long")
    placed = rows.join(parts.join(places, ["block", "part"]).select("k1", "k2", F.col("shard").cast("int").alias("shard")), ["k1", "k2"])
    placed = placed.withColumn("place", shuffled("id")).withColumn("one", F.lit(1).cast("long"))
    placed = running_total(placed, ["shard"], "place", ["id", "k1", "k2", "size"], "one", rows.count(), "slot")
    return placed.select(F.col("id").alias(id_col), "size", "text_crc32", "shard", "slot")


def byte_sharding(docs: DataFrame) -> DataFrame:
    """Shards 0 to 15 of nearly equal bytes; grown_shard is null, as more shards would move all groups."""
    out = balanced_shards(docs)
    return out.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
