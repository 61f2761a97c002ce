"""Exact Jaccard join of documents on their word shingles, in metric space.

Jaccard distance obeys the triangle inequality, so documents can be compared
with a few pivots instead of with each other. At a distance of at most r:

* A document misses at most r of its shingles in a linked one. If more than
  that share of its shingles stand in no other text, it links with nothing; a
  fifth of the shingle space mostly shows this, and few documents remain.
* Of the rest, two linked ones share one of their r * n + 1 rarest shingles.
  Each such shingle is ruled by one pivot document, and a document goes to
  the regions of its pivots.
* A region that is too large for a task is split: each document has its home
  with the nearest of some new pivots (Voronoi regions), and is also sent to
  those whose distance is within 2r of the nearest, as links cross borders
  there only. What can't be split that way meets in pairs of blocks.
* A task joins its region by the same rule, down to regions that it compares
  one by one. Texts that are already connected are not compared.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adledger.llm import words
from adledger.llm.graph import components
from adledger.llm.membership import held, picture, places
from adledger.llm.staging import Staging
from adledger.llm.words import U

SHINGLE_WORDS = 5
PERCENT = 80
REGION_SHINGLES = 2_000_000
LEAF = 48
SAMPLED = 1.6  # share of the shingle space that shows which documents stand alone, over the share that may differ


def shingle_sets(column: pa.Array, width: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Each block's distinct shingle fingerprints, sorted within rows, and the rows' offsets."""
    for first, end, data, offsets in words.blocks(column):
        hashes, rows = words.word_hashes(data, offsets)
        counts = np.diff(rows)
        made = np.where(counts >= width, counts - width + 1, np.minimum(counts, 1))
        at = words.gather(rows[:-1], made)
        padded = np.concatenate([hashes, np.zeros(width, np.uint64)])
        row = np.repeat(np.arange(end - first), made)
        held = np.minimum(counts, width)[row]
        out = held.astype(np.uint64)
        for k in range(width):
            out = np.where(k < held, words.mix(out ^ padded[at + k]) + U(k), out)
        bounds = np.concatenate([[0], np.cumsum(made)])
        for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
            out[a:b].sort()
        new = np.ones(len(out), bool)
        new[1:] = (out[1:] != out[:-1]) | (row[1:] != row[:-1])
        yield out[new], np.concatenate([[0], np.cumsum(np.bincount(row[new], minlength=end - first))])


def _lists(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(offsets.astype(np.int32)), pa.array(values.view(np.int64)))


def _profiles(width: int, percent: int):
    most = U(min(1.0, SAMPLED * (1 - percent / 100) + 0.01) * ((1 << 64) - 1025))

    def rows(batches):
        for batch in batches:
            ids, at = batch.column(0), 0
            for found, offsets in shingle_sets(batch.column(1), width):
                n = len(offsets) - 1
                total = [np.concatenate([np.zeros(1, np.uint64), np.cumsum(words.mix(found ^ U(salt)))]) for salt in (1, 2)]
                keys = [pa.array((t[offsets[1:]] - t[offsets[:-1]]).view(np.int64)) for t in total]
                some = found <= most
                held = np.concatenate([[0], np.cumsum(some)])[offsets]
                yield pa.RecordBatch.from_arrays([ids.slice(at, n), pa.array(np.diff(offsets)), *keys, _lists(found[some], held)], ["id", "n", "k1", "k2", "some"])
                at += n

    return rows


def _sets(width: int, wanted):
    def rows(batches):
        for batch in batches:
            batch = batch.filter(pa.array(held(wanted.value, batch.column(2).to_numpy())))
            at = 0
            for found, offsets in shingle_sets(batch.column(1), width):
                n = len(offsets) - 1
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(at, n), pa.array(np.diff(offsets)), _lists(found, offsets)], ["id", "n", "shingles"])
                at += n

    return rows


class Region:
    """Documents as sets of small integers, and which of them are connected."""

    def __init__(self, values: np.ndarray, offsets: np.ndarray, percent: int):
        _, self.items = np.unique(values, return_inverse=True)
        self.offsets, self.sizes = offsets, np.diff(offsets)
        self.percent, self.radius = percent, 1 - percent / 100
        self.mark = np.zeros(int(self.items.max(initial=0)) + 1, np.int32)
        self.group = np.arange(len(self.sizes))

    def shared(self, one: int, items: np.ndarray, starts: np.ndarray) -> np.ndarray:
        own = self.items[self.offsets[one] : self.offsets[one + 1]]
        self.mark[own] = 1
        found = np.add.reduceat(self.mark[items], starts)
        self.mark[own] = 0
        return found

    def flat(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        sizes = self.sizes[rows]
        return self.items[words.gather(self.offsets[:-1][rows], sizes)], np.cumsum(sizes) - sizes

    def link(self, one: int, rows: np.ndarray, shared: np.ndarray) -> np.ndarray:
        """Connect the rows close enough to ``one``; returns all distances."""
        union = self.sizes[rows] + self.sizes[one] - shared
        for old in np.unique(self.group[rows[100 * shared >= self.percent * union]]):
            self.group[self.group == old] = self.group[one]
        return 1 - shared / union

    def join(self) -> np.ndarray:
        """Find every connection between the documents; returns a group number for each."""
        waiting = [(np.arange(len(self.sizes)), np.zeros(0, np.int64))]
        while waiting:
            core, guests = waiting.pop()
            both = np.concatenate([core, guests])
            if not len(core) or (self.group[both] == self.group[core[0]]).all():
                continue
            items, starts = self.flat(both)
            if len(core) > LEAF:
                pivots = core[np.linspace(0, len(core) - 1, 8).astype(int)]
                away = np.array([self.link(p, both, self.shared(p, items, starts)) for p in pivots])
                home = away.argmin(0)
                near = away <= away.min(0) + 2 * self.radius + 1e-9
                parts = []
                for k in range(len(pivots)):
                    mine = home[: len(core)] == k
                    guest = near[k] & np.concatenate([home[: len(core)] > k, np.ones(len(guests), bool)])
                    parts.append((core[mine], both[guest]))
                if max(len(a) + len(b) for a, b in parts) <= 0.7 * len(both):
                    waiting += parts
                    continue
            for k, one in enumerate(core):
                rest = both[k + 1 :]
                if len(rest) and (self.group[rest] != self.group[one]).any():
                    at = starts[k + 1]
                    self.link(one, rest, self.shared(one, items[at:], starts[k + 1 :] - at))
        return self.group


def _flat_sets(column: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    column = column.combine_chunks()
    column = pa.concat_arrays(column.chunks) if isinstance(column, pa.ChunkedArray) else column
    offsets = column.offsets.to_numpy()
    return column.values.to_numpy()[offsets[0] : offsets[-1]].view(np.uint64), (offsets - offsets[0]).astype(np.int64)


def _join_region(percent: int):
    def joined(table: pa.Table) -> pa.Table:
        ids = table["id"].to_numpy()
        group = Region(*_flat_sets(table["shingles"]), percent).join()
        order = np.lexsort((ids, group))
        first = np.concatenate([[True], group[order][1:] != group[order][:-1]])
        least = ids[order][first][np.cumsum(first) - 1]
        tied = least != ids[order]
        return pa.table({"a": least[tied], "b": ids[order][tied]})

    return joined


def _to_pivots(percent: int):
    """Distances to a region's new pivots: home region, regions to visit, and links found."""

    def rows(batches):
        for batch in batches:
            out = {"region": [], "pivot": [], "id": [], "n": [], "linked": []}
            for region, one, n, own, pivots in zip(*(batch.column(k) for k in ("region", "id", "n", "shingles", "pivots"))):
                own, others = own.values.to_numpy(), pivots.values.field("shingles")
                starts, held = others.offsets.to_numpy(), others.values.to_numpy()
                held = held[starts[0] : starts[-1]].view(np.uint64)
                own = own.view(np.uint64)
                same = own[np.minimum(np.searchsorted(own, held), len(own) - 1)] == held
                shared = np.add.reduceat(same.astype(np.int64), starts[:-1] - starts[0])
                union = len(own) + np.diff(starts) - shared
                names, away = pivots.values.field("id").to_pylist(), 1 - shared / union
                for k in np.flatnonzero(away <= away.min() + 2 * (1 - percent / 100) + 1e-9):
                    linked = names[k] if 100 * shared[k] >= percent * union[k] else None
                    for key, value in zip(out, (region.as_py(), names[k], one.as_py(), n.as_py(), linked)):
                        out[key].append(value)
            yield pa.RecordBatch.from_arrays([pa.array(v, pa.int64()) for v in out.values()], list(out))

    return rows


def _split(members: DataFrame, sets: DataFrame, percent: int, most: int, staging: Staging) -> tuple[DataFrame, DataFrame | None]:
    """Regions of at most ``most`` shingles or so, and the links found on the way."""
    weights = staging.keep(members.groupBy("region").agg(F.sum("n").alias("weight"), F.count("*").alias("docs")), "weights")
    if weights.where(F.col("weight") > most).isEmpty():
        return members, None
    large = members.join(weights.where(F.col("weight") > most), "region")
    small = members.join(weights.where(F.col("weight") <= most), "region", "left_semi")
    wanted = F.least(F.lit(24), F.ceil(4 * F.col("weight") / most)) / F.col("docs")
    chance = F.shiftrightunsigned(F.xxhash64("id", "region"), 11) / F.lit(float(1 << 53))
    chosen = large.where((chance < wanted) | (F.col("id") == F.col("region"))).select("region", "id").join(sets.select("id", "shingles"), "id")
    pivots = chosen.groupBy("region").agg(F.collect_list(F.struct("id", "shingles")).alias("pivots"))
    near = large.select("region", "id", "n").join(sets.select("id", "shingles"), "id").join(pivots, "region")
    near = staging.keep(near.mapInArrow(_to_pivots(percent), "region long, pivot long, id long, n long, linked long"), "near")
    links = near.where("linked is not null and linked != id").select(F.col("linked").alias("a"), F.col("id").alias("b"))
    parts = near.select(F.xxhash64("region", "pivot").alias("region"), "id", "n")
    weights = parts.groupBy("region").agg(F.ceil(2 * F.sum("n") / most).alias("blocks"))
    parts = parts.join(weights, "region").withColumn("block", F.pmod(F.xxhash64("id"), F.col("blocks")))
    other = F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)).alias("other")
    parts = parts.select("region", "id", "n", "block", "blocks", other)
    parts = parts.where("blocks <= 2 or block != other")
    pair = F.when(F.col("blocks") <= 2, F.lit(0).cast("long")).otherwise(F.least("block", "other") * F.col("blocks") + F.greatest("block", "other"))
    return small.unionByName(parts.select(F.xxhash64("region", pair).alias("region"), "id", "n").distinct()), links


def jaccard_components(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", width: int = SHINGLE_WORDS, percent: int = PERCENT, region_shingles: int = REGION_SHINGLES
) -> DataFrame:
    """Group documents that are linked by a shingle similarity of ``percent`` / 100 or more.

    Returns id_col, n_shingles and component_id, the smallest id reachable by
    links. A-Z count as a-z. A text of fewer words than a shingle is one
    shingle; a null text, or one without words, links with nothing. Equal rows
    each get a row; rows with a null id are joined with nothing. Shingles are
    compared by 64-bit fingerprints.
    """
    staging = Staging(docs.sparkSession, "jaccard")
    named = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    rows = staging.keep(named.mapInArrow(_profiles(width, percent), "id long, n long, k1 long, k2 long, some array<long>"), "profiles")
    kinds = rows.where("n > 0 and id is not null").groupBy("k1", "k2").agg(F.min("id").alias("rep"), F.first("n").alias("n"))
    kinds = staging.keep(kinds, "kinds")

    seen = rows.select("k1", F.explode("some").alias("s")).groupBy("s").agg(F.min("k1").alias("k1"), F.max("k1").alias("other"))
    alone = seen.where("k1 = other").groupBy("k1").agg(F.count("*").alias("alone"))
    missing = (100 - percent) * F.col("n")
    open_ = kinds.join(alone, "k1", "left").where(100 * F.coalesce("alone", F.lit(0)) <= missing).select(F.col("rep").alias("id"))
    open_ = staging.keep(open_, "open")
    # The scan leaves out most texts that stand alone, so only sets that matter move.
    seen, bits = picture(open_, "id", kinds.count())
    wanted = named.sparkSession.sparkContext.broadcast(seen)
    sets = named.where("id is not null").withColumn("at", places("id", bits)).mapInArrow(_sets(width, wanted), "id long, n long, shingles array<long>")
    sets = staging.keep(sets.where("n > 0").join(open_, "id", "left_semi").dropDuplicates(["id"]), "sets")

    items = sets.select("id", F.explode("shingles").alias("s"))
    common = items.groupBy("s").agg(F.count("*").cast("int").alias("df")).where("df > 1")
    ranked = items.join(common, "s").groupBy("id").agg(F.sort_array(F.collect_list(F.struct("df", "s"))).alias("held")).join(sets.select("id", "n"), "id")
    # Shingles that no other set holds come first among the rarest, and tie with nothing.
    reach = F.floor(missing / 100).cast("int") + 1 - (F.col("n").cast("int") - F.size("held"))
    anchors = staging.keep(ranked.where(reach > 0).select("id", "n", F.explode(F.slice("held", 1, reach)).alias("a")).select("id", "n", "a.s"), "anchors")
    ruler = anchors.groupBy("s").agg(F.min(F.struct(F.xxhash64("id").alias("h"), "id")).alias("p"), F.count("*").alias("df")).where("df > 1")
    members = staging.keep(anchors.join(ruler, "s").select(F.col("p.id").alias("region"), "id", "n").distinct(), "members")
    members, found = _split(members, sets, percent, region_shingles, staging)
    links = members.join(sets.select("id", "shingles"), "id").groupBy("region").applyInArrow(_join_region(percent), "a long, b long")
    tied = components(links if found is None else links.union(found), staging).withColumnRenamed("id", "rep")
    named_kinds = kinds.join(tied, "rep", "left").select("k1", "k2", F.coalesce("component", "rep").alias("component"))
    out = rows.select("id", "n", "k1", "k2").join(named_kinds, ["k1", "k2"], "left")
    alone_id = F.when(F.col("n") > 0, F.coalesce("component", "id")).otherwise(F.col("id"))
    result = staging.keep(out.select(F.col("id").alias(id_col), F.col("n").alias("n_shingles"), alone_id.alias("component_id")), "result")
    staging.drop(*(name for name in list(staging.written) if name != "result"))
    return result


def one_of_each_group(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", **options) -> DataFrame:
    """Rows of ``docs`` whose id is the smallest of its group; see ``jaccard_components``."""
    groups = jaccard_components(docs, id_col, text_col, **options)
    first = groups.where(F.col(id_col).eqNullSafe(F.col("component_id"))).select(F.col(id_col).alias("first_id")).distinct()
    # The user's columns travel inside one, so that no name of theirs can clash.
    rows = docs.select(F.struct("*").alias("row"), F.col(id_col).alias("id"))
    return rows.join(first, F.col("id").eqNullSafe(F.col("first_id")), "left_semi").select("row.*")
