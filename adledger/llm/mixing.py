"""Mixing sources to target weights by weighted fair queueing.

Every source queues its documents in a fixed random order, as often as its
target asks for. A document finishes at the words that its source has served by
then, divided by the source's target. All sources that are served in the order
of these virtual times reach their targets together, at time 1, when the whole
budget is used up; the mix ends there.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from adledger.llm import words
from adledger.llm.running import running_total, shuffled
from adledger.llm.staging import Staging

WEIGHTS = (3, 1, 2)
BUDGET = 1.5
MOST_REPEATS = 2
BLANKS = r"\x20\x09-\x0D"


def _sizes(batches):
    for batch in batches:
        yield pa.RecordBatch.from_arrays([*(batch.column(k) for k in range(3)), pa.array(words.word_counts(batch.column(3)))], ["id", "source", "key", "size"])


def _key(text_col: str, source_col: str) -> F.Column:
    """Tells rows of equal ids apart."""
    return F.xxhash64(F.col(text_col), F.col(source_col).cast("string"))


def source_targets(sizes: DataFrame, weights: tuple = WEIGHTS, budget: float = BUDGET, most: int = MOST_REPEATS) -> DataFrame:
    """Words to take from each source: source, number, source_size and target.

    Sources in the order of their code points, null last, weigh ``weights``,
    repeating, and share ``budget`` times all words. No source gives more than
    ``most`` times its words; what it can't give is shared by the others.
    """
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    number = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    totals = totals.withColumn("number", number)
    totals = totals.withColumn("weight", F.element_at(F.array(*(F.lit(float(w)) for w in weights)), (F.col("number") % len(weights) + 1).cast("int")))
    # Filled in the order in which sources reach their limits; the first level
    # that its own source can bear is the level of all, and later ones are lower.
    by_limit = Window.orderBy(most * F.col("source_size") / F.col("weight"), "number")
    before, after = by_limit.rowsBetween(Window.unboundedPreceding, -1), by_limit.rowsBetween(0, Window.unboundedFollowing)
    everything = Window.partitionBy(F.lit(1))
    left = budget * F.sum("source_size").over(everything) - most * F.coalesce(F.sum("source_size").over(before), F.lit(0))
    totals = totals.withColumn("level", left / F.sum("weight").over(after))
    fits = F.when(F.col("level") * F.col("weight") <= most * F.col("source_size"), F.col("level"))
    level = F.coalesce(F.max(fits).over(everything), F.lit(float("inf")))
    limit = (most * F.col("source_size")).cast("double")
    return totals.withColumn("all", level).select("source", "number", "source_size", F.when(F.col("all") * F.col("weight") < limit, F.col("all") * F.col("weight")).otherwise(limit).alias("target"))


def schedule(
    docs: DataFrame, staging: Staging, weights: tuple = WEIGHTS, budget: float = BUDGET, most: int = MOST_REPEATS, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source"
) -> DataFrame:
    """When the mix serves each document: one row per document and turn.

    Returns row (a number for each row of ``docs``), id, source, key (of text
    and source), size, source_size, target, turn, finish (virtual time) and taken, the words taken at that turn: all before time 1, none after it,
    and a part of the document that each source is serving just then. Null or
    empty texts have no words. Null is a source of its own.
    """
    named = docs.select(F.col(id_col).alias("id"), F.col(source_col).cast("string").alias("source"), _key(text_col, source_col).alias("key"), F.col(text_col).alias("text"))
    kind = named.schema["id"].dataType.simpleString()
    sizes = named.mapInArrow(_sizes, f"id {kind}, source string, key long, size long")
    sizes = staging.keep(sizes.withColumn("row", F.monotonically_increasing_id()), "sizes")
    targets = staging.keep(source_targets(sizes, weights, budget, most), "targets")
    queue = sizes.join(targets, sizes["source"].eqNullSafe(targets["source"])).drop(targets["source"])
    queue = queue.withColumn("turn", F.explode(F.sequence(F.lit(0), F.lit(most - 1))))
    queue = queue.withColumn("place", shuffled("id", "key", "turn"))
    queue = running_total(queue, ["number", "turn"], "place", ["id", "key", "row"], "size", sizes.count(), "served")
    served = F.col("turn") * F.col("source_size") + F.col("served")
    taken = F.greatest(F.lit(0), F.least(F.col("size"), F.floor("target") - served))
    finish = F.when(F.col("target") > 0, (served + F.col("size")) / F.col("target")).otherwise(F.lit(0.0))
    return queue.select("row", "id", "source", "key", "size", "source_size", "target", "turn", finish.alias("finish"), taken.alias("taken"))


def mixed(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source", **options) -> DataFrame:
    """The mix itself: rows of ``docs`` in the order of their virtual times, repeated as taken.

    The document at which a source's share ends is cut after the words taken.
    Documents without words aren't taken. Of rows with the same id, source and
    text, one stands for all, as often as all of them are taken.
    """
    turns = schedule(docs, Staging(docs.sparkSession, "mixing"), id_col=id_col, text_col=text_col, source_col=source_col, **options).where("taken > 0")
    turns = turns.select(F.col("id").alias("turn_id"), F.col("key").alias("turn_key"), "size", "taken", "finish")
    # The user's columns travel inside one, so that no name of theirs can clash.
    rows = docs.select(F.struct("*").alias("row"), F.col(id_col).alias("id"), _key(text_col, source_col).alias("key"))
    if docs.count() > docs.select(id_col).distinct().count():
        rows = rows.dropDuplicates(["id", "key"])
    whole = F.col("row").getField(text_col)
    pieces = F.split(F.ltrim(whole, F.lit(" \t\n\x0b\x0c\r")), f"(?<=[{BLANKS}])(?=[^{BLANKS}])")
    text = F.when(F.col("taken") < F.col("size"), F.array_join(F.slice(pieces, 1, F.col("taken").cast("int")), "")).otherwise(whole)
    out = rows.join(turns, F.col("id").eqNullSafe(F.col("turn_id")) & (F.col("key") == F.col("turn_key"))).orderBy("finish", "id", "key")
    return out.select(*((text if c == text_col else F.col("row").getField(c)).alias(c) for c in docs.columns))


def mixing_plan(docs: DataFrame, **options) -> DataFrame:
    """Words that the mix takes of each document, over all its turns.

    Returns doc_id, size, source_size, target and taken for each row of ``docs``.
    """
    turns = schedule(docs, Staging(docs.sparkSession, "mixing"), **options)
    return turns.groupBy("row", F.col("id").alias("doc_id"), "size", "source_size", "target").agg(F.sum("taken").alias("taken")).drop("row")
