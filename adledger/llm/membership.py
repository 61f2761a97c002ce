"""A small picture of a set of ids, which lets scans skip most other rows."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

GROUP = 15  # bits of a place within one stored bitmap


def places(id_col: str, bits: int) -> Column:
    return F.shiftrightunsigned(F.xxhash64(id_col), 64 - bits)


def picture(ids: DataFrame, id_col: str, rows: int) -> tuple[np.ndarray, int]:
    """One bit for each place that an id falls on, in at most 128 MB.

    ``rows`` ids in all are expected. Returns the bits and the number to give
    to ``places``. Every id of the set is found again, and few others while
    there are fewer than a billion.
    """
    bits = min(30, max(GROUP + 1, (16 * rows).bit_length()))
    at = ids.select(places(id_col, bits).alias("at"))
    groups = at.groupBy(F.shiftright("at", GROUP).alias("part")).agg(F.bitmap_construct_agg(F.col("at").bitwiseAND(F.lit((1 << GROUP) - 1).cast("long"))).alias("bits"))
    out = np.zeros((1 << (bits - GROUP), 1 << (GROUP - 3)), np.uint8)
    for row in groups.toLocalIterator():
        out[row["part"]] = np.frombuffer(row["bits"], np.uint8)
    return out.ravel(), bits


def held(picture: np.ndarray, at: np.ndarray) -> np.ndarray:
    return (picture[at >> 3] >> (at & 7).astype(np.uint8) & 1).astype(bool)
