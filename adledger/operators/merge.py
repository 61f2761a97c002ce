"""Keyed upserts of DataFrames: insert new keys, replace measures of existing keys.

Semantics: the last update row per key wins (by an explicit order, since
DataFrames have none), nulls in the winning row overwrite, ``inserted_at``
is kept for existing keys and set to ``now`` for new ones, ``updated_at`` is
``now`` for every key in the updates, and keys missing from the updates are
left untouched. No row is ever deleted.

Plan shape: the winning update per key comes from one ``max_by`` aggregate
(partial aggregation, so one hot key does not gather in one task). Updates
whose keys fit a fixed number of bytes are broadcast, so the stored table is
scanned without being shuffled; beyond that, one full outer join reads each
side once. Only the rows that an update writes are put in order for the table's
files; all others stay as they lie.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Updates whose keys take at most this many bytes are broadcast to the stored table.
BROADCAST_MAX_BYTES = 64 << 20
# Bytes that a broadcast row takes besides its texts.
ROW_BYTES = 64


def latest_per_key(updates: DataFrame, keys: Sequence[str], values: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """One row per key holding the values of its last update row by ``order``."""
    winner = F.max_by(F.struct(*[F.col(v) for v in values]), F.struct(*order)).alias("_w")
    latest = updates.groupBy(*keys).agg(winner)
    return latest.select(*keys, *[F.col("_w").getField(v).alias(v) for v in values])


def upsert(
    target: DataFrame,
    latest: DataFrame,
    keys: Sequence[str],
    values: Sequence[str],
    now: Column,
    cluster_by: str | None = None,
) -> DataFrame:
    """Merge ``latest`` (one row per key) into ``target`` (one row per key).

    Output columns: keys, values, inserted_at, updated_at. For a result that is
    written, ``cluster_by`` brings together the changed rows with equal values in
    that column. ``latest`` is
    measured before it is joined and read again for the join, so pass a table
    that was written down.
    """
    names, keys = [*keys, *values, "inserted_at", "updated_at"], list(keys)
    if not broadcastable(latest, keys):
        new = latest.select(*keys, F.struct(*values).alias("_new"))
        merged = target.select(*keys, F.struct(*values, "inserted_at", "updated_at").alias("_old")).join(new, keys, "full")
        changed = F.col("_new").isNotNull()
        pick = lambda v: F.when(changed, F.col("_new")[v]).otherwise(F.col("_old")[v]).alias(v)
        inserted = F.when(F.col("_old").isNull(), now).otherwise(F.col("_old.inserted_at")).alias("inserted_at")
        updated = F.when(changed, now).otherwise(F.col("_old.updated_at")).alias("updated_at")
        return clustered(merged.select(*keys, *map(pick, values), inserted, updated), cluster_by)
    update_keys = F.broadcast(latest.select(*keys))
    kept = target.join(update_keys, keys, "left_anti").select(*names)
    # At most one stored row per update key, so the same bound holds.
    stored = target.join(update_keys, keys, "left_semi")
    stored = F.broadcast(stored.select(*keys, F.col("inserted_at").alias("_stored_inserted_at"), F.lit(True).alias("_stored")))
    inserted = F.when(F.col("_stored"), F.col("_stored_inserted_at")).otherwise(now).alias("inserted_at")
    changed = latest.join(stored, keys, "left").select(*keys, *values, inserted, now.alias("updated_at"))
    return kept.unionByName(clustered(changed, cluster_by))


def clustered(df: DataFrame, column: str | None) -> DataFrame:
    """Rows of a value sit together and sorted, so that statistics of Parquet row groups let a filter skip the others."""
    return df.hint("rebalance", column).sortWithinPartitions(column) if column else df


def broadcastable(latest: DataFrame, keys: Sequence[str]) -> bool:
    """Whether the keys of ``latest`` are few enough to be sent to every task; they are measured for that."""
    texts = [F.coalesce(F.octet_length(F.col(k).cast("string")), F.lit(0)) for k in keys]
    return (latest.agg(F.sum(sum(texts, F.lit(ROW_BYTES)).cast("long"))).first()[0] or 0) <= BROADCAST_MAX_BYTES
