"""Running totals within groups of any size."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

ROWS_PER_BUCKET = 100_000


def shuffled(*columns) -> F.Column:
    """A fixed random place for each row, from 0 to 2^62 - 1."""
    return F.shiftrightunsigned(F.xxhash64(*columns), 2)


def running_total(df: DataFrame, groups: list[str], place: str, tie: list[str], value: str, rows: int, name: str) -> DataFrame:
    """Add ``name``: the sum of ``value`` over the rows before this one in its group.

    Rows are ordered by ``place`` (see ``shuffled``), then ``tie``. A group is
    cut into buckets of ``place``, so one that holds most of the ``rows`` rows
    is still added up by many tasks; only the buckets' sums meet. The columns
    in ``groups`` may not be null.
    """
    bits = max(0, (rows // ROWS_PER_BUCKET).bit_length())
    df = df.withColumn("_bucket", F.shiftright(place, 62 - bits))
    sums = df.groupBy(*groups, "_bucket").agg(F.sum(value).alias("_sum"))
    earlier = Window.partitionBy(*groups).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    sums = sums.select(*groups, "_bucket", F.coalesce(F.sum("_sum").over(earlier), F.lit(0)).alias("_before"))
    inside = Window.partitionBy(*groups, "_bucket").orderBy(place, *tie).rowsBetween(Window.unboundedPreceding, -1)
    out = df.join(sums, [*groups, "_bucket"])
    return out.withColumn(name, F.col("_before") + F.coalesce(F.sum(value).over(inside), F.lit(0))).drop("_bucket", "_before")
