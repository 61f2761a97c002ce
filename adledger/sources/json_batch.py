"""JSON batches of records: one JSON array of objects per row, as an upload API sends them.

``unnest_json_batch`` expands each array into one typed row per element,
keeping the element's position. Each element is read as a string map first
and every field is then cast with ``try_cast``, so a missing key gives null,
an extra key is ignored, and a value that does not fit its type gives null
instead of failing the batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

_ELEMENTS = "array<map<string,string>>"


def unnest_json_batch(df: DataFrame, column: str, schema: T.StructType, keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per array element of the JSON text in ``column``, typed by ``schema``.

    Output columns: ``keep``, ``pos`` (0-based position in the array) and the
    fields of ``schema``.
    """
    exploded = df.select(*keep, F.posexplode(F.from_json(F.col(column), _ELEMENTS)).alias("pos", "_e"))
    fields = [
        F.try_element_at(F.col("_e"), F.lit(f.name)).try_cast(f.dataType).alias(f.name) for f in schema.fields
    ]
    return exploded.select(*keep, "pos", *fields)


def to_json_batch(records: DataFrame, group_by: list[str], order_by: str, columns: list[str]) -> DataFrame:
    """Pack records into one JSON array per group, in ``order_by`` order (the inverse of unnesting)."""
    entry = F.struct(F.col(order_by).alias("_o"), F.struct(*[F.col(c) for c in columns]).alias("_r"))
    packed = records.groupBy(*group_by).agg(F.array_sort(F.collect_list(entry)).alias("_a"))
    return packed.select(*group_by, F.to_json(F.transform("_a", lambda e: e["_r"])).alias("records"))
