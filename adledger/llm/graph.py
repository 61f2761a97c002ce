"""Connected components of links between ids, as Spark joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adledger.llm.staging import Staging


def components(links: DataFrame, staging: Staging) -> DataFrame:
    """Smallest id that each linked id reaches; ``links`` has columns a and b.

    Returns id and component, without rows for ids that are their own
    component. Each round ties the larger neighbours of every id to its
    smallest one, then the smaller ones, until only stars remain; the number
    of links does not grow and no id's neighbours are gathered in one place.
    """
    edges = links.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).where("u != v").distinct()
    edges, before, number = staging.keep(edges, "links-0"), None, 0
    while True:
        now = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("u", "v")), F.bit_xor(F.xxhash64("v", "u"))).first()
        if now == before or not now[0]:
            return edges.select(F.col("u").alias("id"), F.col("v").alias("component"))
        both = edges.union(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        large = both.join(least, "u").where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        least = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(least, "u").select(F.inline(F.array(F.struct(F.col("u"), F.col("m").alias("v")), F.struct(F.col("v").alias("u"), F.col("m").alias("v")))))
        number += 1
        edges, before = staging.keep(small.where("u != v").distinct(), f"links-{number}"), now
        staging.drop(f"links-{number - 1}")
