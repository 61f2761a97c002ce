"""Near duplicates among embeddings, found through balanced binary codes.

Iterative quantisation rotates the vectors so that the signs of their
components give balanced bits that lose little. The bits are dealt to many short
tables; vectors that agree in one table are compared by their true cosine. The
number of tables follows from the wanted recall and from how often the bits of
vectors at the threshold agree, which depends on where the vectors lie.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adledger.llm.graph import components
from adledger.llm.staging import Staging

COSINE = 0.9
RECALL = 0.95
SAMPLE = 16_384
BUCKET = 4_096
ROWS_PER_TASK = 4_096
MOST_TABLES = 400
FEW = 64


def rotations(sample: np.ndarray, bits: int, rounds: int = 30) -> tuple[np.ndarray, np.ndarray]:
    """Mean of the sample, and columns that project onto at least ``bits`` balanced bits."""
    mean = sample.mean(0)
    _, axes = np.linalg.eigh((sample - mean).T @ (sample - mean))
    flat, made = (sample - mean) @ axes, []
    for seed in range(-(-bits // sample.shape[1])):
        turn = np.linalg.qr(np.random.default_rng(seed).normal(size=(sample.shape[1],) * 2))[0]
        for _ in range(rounds):
            u, _, v = np.linalg.svd(np.where(flat @ turn >= 0, 1.0, -1.0).T @ flat)
            turn = (u @ v).T
        made.append(axes @ turn)
    return mean, np.hstack(made)


def agreement(sample: np.ndarray, cosine: float) -> np.ndarray:
    """How likely a bit is the same for vectors of the sample and others at ``cosine`` from them.

    The others lie in any direction (first row), or towards the rest of the
    sample (second row). Bits are signs after the mean is taken off, so the
    angle as seen from the mean counts; it is wider if all vectors lean one way.
    """
    rng, mean, out = np.random.default_rng(0), sample.mean(0), []
    one = sample[rng.permutation(len(sample))[:4096]]
    for way in (rng.normal(size=one.shape), np.roll(one, 1, 0) + 1e-6 * rng.normal(size=one.shape)):
        way = way - (way * one).sum(1, keepdims=True) * one
        other = cosine * one + math.sqrt(1 - cosine**2) * way / np.maximum(np.linalg.norm(way, axis=1, keepdims=True), 1e-300)
        a, b = one - mean, other - mean
        size = np.maximum(np.linalg.norm(a, axis=1) * np.linalg.norm(b, axis=1), 1e-300)
        out.append(1 - np.arccos(np.clip((a * b).sum(1) / size, -1, 1)) / math.pi)
    return np.stack(out)


def table_plan(rows: int, same: np.ndarray, recall: float) -> tuple[int, int]:
    """Bits of each table and number of tables, so that buckets hold few vectors at any size.

    ``same`` has the chances that a bit agrees, see ``agreement``. Where long
    codes would take too many tables, they are shorter; one without bits finds all.
    So few vectors that their mean says little are all compared.
    """
    if rows <= FEW:
        return 0, 1
    for width in range(min(30, max(6, math.ceil(math.log2(max(rows, 2) / 8)))), 0, -1):
        missed = 1 - same**width
        if (1 - missed**MOST_TABLES).mean(1).min() >= recall:
            return width, next(t for t in range(1, MOST_TABLES + 1) if (1 - missed**t).mean(1).min() >= recall)
    return 0, 1


def _matrix(column) -> np.ndarray:
    column = pa.concat_arrays(column.chunks) if isinstance(column, pa.ChunkedArray) else column
    rows = column.flatten().to_numpy().astype(np.float64).reshape(len(column), -1)
    largest = np.abs(rows).max(1, keepdims=True)
    rows = rows / largest
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def _codes(model, width: int, tables: int):
    def rows(batches):
        mean, turns = model.value
        for batch in batches:
            if not batch.num_rows:
                continue
            bits = (_matrix(batch.column(1)) - mean) @ turns[:, : width * tables] >= 0
            codes = bits.reshape(len(bits), tables, width) @ (1 << np.arange(width))
            offsets = np.arange(0, codes.size + 1, tables, dtype=np.int32)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.ListArray.from_arrays(pa.array(offsets), pa.array(codes.ravel().astype(np.int32)))], ["id", "codes"])

    return rows


def _compare(cosine: float):
    """Count and connect the links of the home rows of each bucket that no earlier table has shown."""

    def compared(table: pa.Table) -> pa.Table:
        ids, copies = table["id"].to_numpy(), table["copies"].to_numpy()
        vectors = _matrix(table["vector"])
        codes = np.stack(table["codes"].to_numpy())
        keys = np.stack([table[c].to_numpy() for c in ("place", "code", "row", "col")])
        role, least, count = table["home"].to_numpy(zero_copy_only=False), ids.copy(), np.zeros(len(ids), np.int64)
        order = np.lexsort(keys)
        bounds = np.flatnonzero(np.append(True, (np.diff(keys[:, order]) != 0).any(0)))
        for a, b in zip(bounds, [*bounds[1:], len(order)]):
            rows = order[a:b]
            place, _, i, j = keys[:, rows[0]]
            home = rows[role[rows]]
            other = home if i == j else rows[~role[rows]]
            found = []
            for k in range(0, len(home), 512):
                x, y = np.nonzero(vectors[home[k : k + 512]] @ vectors[other].T >= cosine)
                x, y = home[x + k], other[y]
                new = ids[x] != ids[y]
                for t in range(place):
                    new &= codes[x, t] != codes[y, t]
                found.append((x[new], y[new]))
            if not found:
                continue
            x, y = (np.concatenate(side) for side in zip(*found))
            np.add.at(count, x, copies[y])
            while len(x):
                low = np.minimum(least[x], least[y])
                if (low == least[x]).all() and (low == least[y]).all():
                    break
                np.minimum.at(least, x, low)
                np.minimum.at(least, y, low)
        some = (count > 0) | (least != ids)
        return pa.table({"id": ids[some], "links": count[some], "least": least[some]})

    return compared


def _links(kinds: DataFrame, n: int, cosine: float, recall: float, sample: int, bucket: int, staging: Staging) -> DataFrame:
    """Links found among the ``n`` distinct vectors ``kinds``, which all have the same length."""
    chance = F.shiftrightunsigned(F.xxhash64("k1", "k2"), 11) / F.lit(float(1 << 53))
    taken = kinds.where(chance < sample / n) if n > sample else kinds
    fitted = _matrix(taken.select("vector").toArrow()["vector"])
    width, tables = table_plan(n, agreement(fitted, cosine), recall)
    model = kinds.sparkSession.sparkContext.broadcast(rotations(fitted, max(1, width * tables)))

    coded = staging.keep(kinds.select("id", "vector").mapInArrow(_codes(model, width, tables), "id long, codes array<int>"), "codes")
    held = coded.select("id", F.posexplode("codes").alias("place", "code"))
    large = held.groupBy("place", "code").agg(F.ceil(F.count("*") / bucket).alias("blocks")).where("blocks > 1")
    held = held.join(large, ["place", "code"], "left").withColumn("blocks", F.coalesce("blocks", F.lit(1).cast("long")))
    own = F.pmod(F.xxhash64("id"), F.col("blocks"))
    pair = lambda home: F.struct((own if home else F.col("o")).alias("row"), (F.col("o") if home else own).alias("col"), F.lit(home).alias("home"))
    held = held.withColumn("o", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
    held = held.select("id", "place", "code", F.inline(F.when(F.col("o") == own, F.array(pair(True))).otherwise(F.array(pair(True), pair(False)))))
    tasks = n * tables // ROWS_PER_TASK + 1
    held = held.withColumn("task", F.pmod(F.xxhash64("place", "code", "row", "col"), F.lit(tasks)))
    full = held.join(coded, "id").join(kinds.select("id", "copies", "vector"), "id")
    return staging.keep(full.groupBy("task").applyInArrow(_compare(cosine), "id long, links long, least long"), "found")


def near_duplicates(
    vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", cosine: float = COSINE, recall: float = RECALL, sample: int = SAMPLE, bucket: int = BUCKET
) -> DataFrame:
    """Link all vectors whose cosine is ``cosine`` or more.

    Returns id_col, n_links (other rows linked directly), component_id (the
    smallest id reachable by links) and kept (whether that is the row itself).
    Only true links count; at the threshold ``recall`` of them are expected to
    be found, and more of closer pairs. The code is learned from about
    ``sample`` vectors of each length and indexes all; only vectors of the same
    length can link. A vector that is null, zero or holds a null or non-finite
    component links with nothing.
    """
    spark, staging = vectors.sparkSession, Staging(vectors.sparkSession, "embeddings")
    named = vectors.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).alias("vector"))
    sound = F.col("id").isNotNull() & F.size("vector").__gt__(0) & ~F.exists("vector", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))) & F.exists("vector", lambda x: x != 0)
    keys = [F.xxhash64("vector"), F.xxhash64("vector", F.lit(1))]
    rows = named.select("id", F.when(sound, F.col("vector")).alias("vector")).select("id", "vector", keys[0].alias("k1"), keys[1].alias("k2"))
    kinds = rows.where("vector is not null").groupBy("k1", "k2").agg(F.min("id").alias("id"), F.count("*").alias("copies"), F.first("vector").alias("vector"))
    kinds = staging.keep(kinds, "kinds")
    sizes = kinds.groupBy(F.size("vector").alias("size")).count().collect()
    if not sizes:
        return rows.select(F.col("id").alias(id_col), F.lit(0).cast("long").alias("n_links"), F.col("id").alias("component_id"), F.lit(True).alias("kept"))
    found = spark.createDataFrame([], "id long, links long, least long")
    for size, n in sizes:
        if n > 1:
            found = found.union(_links(kinds.where(F.size("vector") == size), n, cosine, recall, sample, bucket, staging))

    tied = components(found.select(F.col("id").alias("a"), F.col("least").alias("b")), staging)
    counts = found.groupBy("id").agg(F.sum("links").alias("links"))
    known = kinds.join(counts, "id", "left").join(tied, "id", "left")
    links = F.coalesce("links", F.lit(0)) + F.col("copies") - 1
    known = known.select("k1", "k2", links.alias("links"), F.coalesce("component", "id").alias("component"))
    out = rows.select("id", F.when(F.col("vector").isNotNull(), F.col("k1")).alias("k1"), "k2").join(known, ["k1", "k2"], "left")
    component = F.coalesce("component", "id")
    out = out.select(F.col("id").alias(id_col), F.coalesce("links", F.lit(0)).alias("n_links"), component.alias("component_id"), (component == F.col("id")).alias("kept"))
    return out
