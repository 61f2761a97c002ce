"""Groups of related token lists, so that each finds its nearest ones in one place.

The rarer a term, the more it says about a text. Each text is described by
terms drawn from its own with common random numbers, rare ones more often, so
two texts agree in a place as often as they share what sets them apart. Sorted
by these terms, in several orders, related texts stand side by side at any size
of the table. Each text is tied to the closest that it meets in any order.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adledger.llm import words
from adledger.llm.graph import components
from adledger.llm.staging import Staging

DRAWN, ORDERS, NEAR = 16, 8, 8
LAST = (1 << 16) - 1


def token_lists(column: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Runs of rows of a column of 32-bit ids: first row, end row, ids and the rows' offsets."""
    for first, end, data, offsets in words.blocks(column):
        yield first, end, data.view(np.uint32).astype(np.int64), offsets // 4


def _frequencies(batches):
    total = np.zeros(0, np.int64)
    for batch in batches:
        for _, _, ids, _ in token_lists(batch.column(0)):
            found = np.bincount(ids, minlength=len(total))
            found[: len(total)] += total
            total = found
    terms = np.flatnonzero(total)
    yield pa.RecordBatch.from_arrays([pa.array(terms), pa.array(total[terms])], ["term", "n"])


def draws(terms: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """For each draw, the place of every term: of a text's terms, the first is drawn."""
    out = np.full((DRAWN, int(terms.max(initial=0)) + 1), LAST, np.uint16)
    shared = counts > 1
    for k in range(DRAWN):
        late = np.random.default_rng(k).exponential(size=out.shape[1])[terms[shared]] * np.sqrt(counts[shared])
        out[k, terms[shared][np.argsort(late)]] = np.minimum(np.arange(len(late)), LAST)
    return out


def _described(places):
    def rows(batches):
        for batch in batches:
            for first, end, ids, offsets in token_lists(batch.column(1)):
                some = np.flatnonzero(np.diff(offsets))
                if not len(some):
                    continue
                drawn = np.stack([np.minimum.reduceat(p[ids], offsets[some]) for p in places.value], 1)
                raw = pa.array([d.tobytes() for d in drawn], pa.binary())
                row = batch.column(0).slice(first, end - first).take(pa.array(some))
                for k in range(ORDERS):
                    a, b, c, d = (drawn[:, (2 * k + j) % DRAWN].astype(np.int64) for j in range(4))
                    key = (a - (1 << 15)) << 48 | b << 32 | c << 16 | d
                    yield pa.RecordBatch.from_arrays([pa.array(np.full(len(some), k)), pa.array(key), row, raw], ["turn", "key", "row", "drawn"])

    return rows


def _nearest(batches):
    """Of the rows close by in an order, the one that agrees in most draws."""
    turn, row, drawn = np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros((0, DRAWN), np.uint16)
    for batch in batches:
        if not batch.num_rows:
            continue
        new = np.frombuffer(b"".join(batch.column(2).to_pylist()), np.uint16).reshape(-1, DRAWN)
        turn, row, drawn = np.append(turn, batch.column(0).to_numpy()), np.append(row, batch.column(1).to_numpy()), np.concatenate([drawn, new])
        best, other = np.zeros(len(row), np.int64), row.copy()
        for k in range(1, min(NEAR, len(row) - 1) + 1):
            same = ((drawn[k:] == drawn[:-k]) & (drawn[k:] != LAST)).sum(1) * (turn[k:] == turn[:-k])
            for mine, theirs in ((slice(k, None), slice(None, -k)), (slice(None, -k), slice(k, None))):
                better = same > best[mine]
                best[mine][better], other[mine][better] = same[better], row[theirs][better]
        some = best > 0
        yield pa.RecordBatch.from_arrays([pa.array(row[some]), pa.array(best[some]), pa.array(other[some])], ["row", "same", "other"])
        turn, row, drawn = turn[-NEAR:], row[-NEAR:], drawn[-NEAR:]


def related_groups(lists: DataFrame, most: int, staging: Staging) -> DataFrame:
    """Put related rows in groups of about ``most`` rows or fewer.

    ``lists`` has a unique ``row`` and ``ids``, a binary of 32-bit term ids.
    Returns row and group. A group that is too large is cut by its first drawn
    term, and where all agree in that, as copies do, by row.
    """
    known = lists.select("ids").mapInArrow(_frequencies, "term long, n long").groupBy("term").agg(F.sum("n").alias("n")).toArrow()
    places = lists.sparkSession.sparkContext.broadcast(draws(known["term"].to_numpy(), known["n"].to_numpy()))
    described = staging.keep(lists.select("row", "ids").mapInArrow(_described(places), "turn long, key long, row long, drawn binary"), "described")
    in_order = described.repartitionByRange("turn", "key", "row").sortWithinPartitions("turn", "key", "row")
    near = in_order.select("turn", "row", "drawn").mapInArrow(_nearest, "row long, same long, other long")
    links = near.groupBy("row").agg(F.max(F.struct("same", "other")).alias("best")).select(F.col("row").alias("a"), F.col("best.other").alias("b"))
    tied = components(links, staging).withColumnRenamed("id", "row")
    first = described.where("turn = 0").select("row", F.shiftright("key", 48).alias("first"))
    out = lists.select("row").join(first, "row", "left").join(tied, "row", "left").select("row", "first", F.coalesce("component", "row").alias("group"))
    out = staging.keep(out, "tied")
    for finer in (F.col("first"), F.pmod(F.xxhash64("row"), F.ceil(F.col("held") / most))):
        large = out.groupBy("group").agg(F.count("*").alias("held")).where(F.col("held") > most)
        out = out.join(large, "group", "left")
        out = out.select("row", "first", F.when(F.col("held").isNull(), F.col("group")).otherwise(F.xxhash64("group", finer)).alias("group"))
    return out.select("row", "group")
