"""How far the vocabulary of each source is from that of its language's other sources.

Only counts decide how far a term's shares in two places lie apart, so terms with
equal counts are taken together: the measure is worked out once for each pair of
counts (a cell), and cells are ranked by it, each as long as it has terms. Only the
terms of the cells at the top are then looked up and put in order.

All arithmetic is on whole numbers, so results don't depend on how rows are dealt out.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from adledger.llm.staging import Staging
from adledger.llm.words import blocks, gather, word_spans

LEAST_DOCS = 10
TOP_TERMS = 10
BLOCK_BYTES = 4 << 20
SCALE = 1_000_000_000

# Each byte as it counts in a term: letters in lower case and all bytes from 128 on; others are blanks.
TERM_BYTES = np.arange(256, dtype=np.uint8)
TERM_BYTES[65:91] += 32
TERM_BYTES[:65] = TERM_BYTES[91:97] = TERM_BYTES[123:128] = 32

COUNTS = pa.schema([("lang", pa.string()), ("source", pa.string()), ("term", pa.string()), ("count", pa.int64()), ("docs", pa.int64())])


def terms_by_row(data: np.ndarray, offsets: np.ndarray) -> pa.Table:
    """How often each row holds each of its terms: row, term, count."""
    starts, ends, rows = word_spans(data, offsets)
    lengths = ends - starts
    ends_at = np.zeros(len(starts) + 1, np.int64)
    np.cumsum(lengths, out=ends_at[1:])
    text = data[gather(starts, lengths)]
    terms = pa.LargeStringArray.from_buffers(len(starts), pa.py_buffer(ends_at), pa.py_buffer(text)).dictionary_encode()
    size = max(1, len(terms.dictionary))
    codes = terms.indices.to_numpy() + np.repeat(np.arange(len(offsets) - 1), np.diff(rows)) * size
    codes, counts = np.unique(codes, return_counts=True)
    return pa.table({"row": codes // size, "term": terms.dictionary.take(pa.array(codes % size)).cast(pa.string()), "count": counts})


def _parts(data: np.ndarray, offsets: np.ndarray) -> Iterator[pa.Table]:
    """A long text alone in its block is cut between terms, so that memory stays bounded."""
    at = 0
    while len(data) - at > 2 * BLOCK_BYTES:
        blanks = np.flatnonzero(data[at + BLOCK_BYTES : at + 2 * BLOCK_BYTES] == 32)
        if not len(blanks):
            break
        end = at + BLOCK_BYTES + int(blanks[0])
        yield terms_by_row(data[at:end], np.array([0, end - at]))
        at = end
    yield terms_by_row(data[at:], offsets - at if not at else np.array([0, len(data) - at]))


def _term_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        groups = pa.table({"lang": batch["lang"], "source": batch["source"]})
        seen = groups.group_by(["lang", "source"]).aggregate([])
        nothing = np.zeros(len(seen), np.int64)
        yield from pa.table({"lang": seen["lang"], "source": seen["source"], "term": [""] * len(seen), "count": nothing, "docs": nothing}, schema=COUNTS).to_batches()
        for first, _, data, offsets in blocks(batch["text"], BLOCK_BYTES):
            found = pa.concat_tables(_parts(TERM_BYTES[data], offsets))
            if len(offsets) == 2:
                found = found.group_by(["row", "term"]).aggregate([("count", "sum")]).rename_columns(["row", "term", "count"])
            at = pc.add(found["row"], first)
            found = found.append_column("lang", groups["lang"].take(at)).append_column("source", groups["source"].take(at))
            counts = found.group_by(["lang", "source", "term"]).aggregate([("count", "sum"), ("count", "count")])
            yield from counts.rename_columns(COUNTS.names).cast(COUNTS).to_batches()


def share(count: str, words: str) -> Column:
    """A count's part of all ``words``, in billionths and one more; every term counts two more than it has."""
    return F.expr(f"1 + {SCALE}BD * (cast({count} as decimal(20, 0)) + 2) div cast({words} + 2 * terms as decimal(20, 0))")


def apart() -> Column:
    return F.expr("(p - q) * (p - q) div (p + q)")


def _source_pairs(key: tuple, terms: pa.Table, sources: pa.Table) -> pa.Table:
    """Sums over some of a language's terms for all pairs of its sources."""
    names = sources["source"].to_pylist()
    number = {name: k for k, name in enumerate(names)}
    found = terms["term"].combine_chunks().dictionary_encode() if len(terms) else None
    found = found.combine_chunks() if isinstance(found, pa.ChunkedArray) else found
    width = len(found.dictionary) if found is not None else 0
    shares = np.repeat(sources["none"].to_numpy()[:, None], width, axis=1)
    if width:
        shares[[number[s] for s in terms["source"].to_pylist()], found.indices.to_numpy()] = terms["p"].to_numpy()
    # Terms that every source has equally often form one cell.
    cells, sizes = np.unique(shares, axis=1, return_counts=True) if width else (shares, np.zeros(0, np.int64))
    sums = [((cells - p) ** 2 // (cells + p)) @ sizes for p in cells]
    count = len(names)
    return pa.table({"lang": [key[0].as_py()] * count**2, "source": np.repeat(np.array(names, object), count), "item": names * count, "value": np.concatenate(sums).astype(np.int64)})


def divergence(docs: DataFrame, least_docs: int = LEAST_DOCS, top: int = TOP_TERMS) -> DataFrame:
    """Rank, for each source of a language, its other sources and its most typical terms.

    Terms are runs of letters and of characters beyond ASCII, with A-Z in lower
    case; those in fewer than ``least_docs`` documents of their language don't
    count. Part 'pair' has every other source of the language with the sum over all
    terms; part 'term' the ``top`` terms that the source has more often than the
    language as a whole. Equal values are ordered by item, bytewise.

    Null texts, languages and sources read as empty ones, and repeated rows count
    each time. A source without terms is still compared; where a language has no
    terms that count, all its pairs have the value 0. No documents, no rows.
    """
    staging = Staging(docs.sparkSession, "divergence")
    filled = docs.select(*[F.coalesce(F.col(c), F.lit("")).alias(c) for c in ("lang", "source", "text")])
    counts = filled.mapInArrow(_term_counts, "lang string, source string, term string, count long, docs long")
    counts = staging.keep(counts.groupBy("lang", "source", "term").agg(F.sum("count").alias("count"), F.sum("docs").alias("docs")), "counts")

    whole = counts.where("term != ''").groupBy("lang", "term").agg(F.sum("count").alias("whole"), F.sum("docs").alias("docs"))
    kept = counts.drop("docs").join(whole.where(F.col("docs") >= least_docs).drop("docs"), ["lang", "term"])
    kept = staging.keep(kept, "kept")
    langs = kept.groupBy("lang", "term").agg(F.sum("count").alias("count")).groupBy("lang").agg(F.sum("count").alias("lang_words"), F.count(F.lit(1)).alias("terms"))
    words = kept.groupBy("lang", "source").agg(F.sum("count").alias("words"))
    sources = counts.where("term = ''").select("lang", "source").join(words, ["lang", "source"], "left").join(langs, "lang", "left")
    sources = staging.keep(sources.na.fill(0, ["words", "lang_words", "terms"]), "sources")
    return _pairs(kept, sources).unionByName(_terms(kept, sources, top))


def _by_rank(*order: Column) -> Column:
    return F.row_number().over(Window.partitionBy("lang", "source").orderBy(*order))


def _pairs(kept: DataFrame, sources: DataFrame) -> DataFrame:
    # A part of a language's terms has a bounded number of cells over all its sources.
    sizes = sources.groupBy("lang").agg(F.count(F.lit(1)).alias("n"), F.max("terms").alias("terms"))
    bound = F.greatest(F.lit(1 << 16), F.least(F.lit(1 << 22), 16 * F.col("n") * F.col("n")))
    sizes = sizes.select("lang", (F.col("n") * F.col("terms") / bound).cast("long").alias("more"))
    rows = kept.join(sources, ["lang", "source"]).join(sizes, "lang")
    rows = rows.select("lang", "source", "term", share("count", "words").alias("p"), F.pmod(F.xxhash64("term"), F.col("more") + 1).alias("part"))
    # Without terms the share is never used, but must not divide by zero.
    none = F.when(F.col("terms") > 0, share("0", "words")).otherwise(F.lit(1))
    others = sources.join(sizes, "lang").select("lang", "source", none.alias("none"), F.explode(F.sequence(F.lit(0), F.col("more"))).alias("part"))
    sums = rows.groupBy("lang", "part").cogroup(others.groupBy("lang", "part")).applyInArrow(_source_pairs, "lang string, source string, item string, value long")
    sums = sums.where("source != item").groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))
    return sums.select("lang", "source", F.lit("pair").alias("part"), "item", "value", _by_rank(F.desc("value"), F.col("item")).alias("rank"))


def _terms(kept: DataFrame, sources: DataFrame, top: int) -> DataFrame:
    cell = ["lang", "source", "count", "whole"]
    cells = kept.groupBy(*cell).agg(F.count(F.lit(1)).alias("n")).join(sources, ["lang", "source"])
    cells = cells.withColumns({"p": share("count", "words"), "q": share("whole", "lang_words")}).where("p > q")
    cells = cells.select(*cell, "n", apart().alias("value"))
    # Each value has a term at least, so no more than ``top`` values can matter.
    values = cells.groupBy("lang", "source", "value").agg(F.sum("n").alias("n")).withColumn("place", _by_rank(F.desc("value"))).where(F.col("place") <= top)
    earlier = Window.partitionBy("lang", "source").orderBy("place").rowsBetween(Window.unboundedPreceding, -1)
    values = values.withColumn("before", F.coalesce(F.sum("n").over(earlier), F.lit(0))).where(F.col("before") < top)
    wanted = cells.drop("n").join(values.select("lang", "source", "value"), ["lang", "source", "value"])
    found = kept.join(wanted, cell).withColumn("rank", _by_rank(F.desc("value"), F.col("term"))).where(F.col("rank") <= top)
    return found.select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"), "value", "rank")
