"""A filter that tells which digests a table may hold.

It has one bit for each value of a digest's last bits, so every task can hold
it. A digest that the table has always passes; one that it lacks seldom does
while the table has far fewer rows than the filter has bits.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Bits of the smallest and of the largest filter: 2 MB and 32 MB.
FILTER_BITS, MOST_BITS = 1 << 24, 1 << 28


def bits_for(rows: int) -> int:
    """Filter size for a table of ``rows`` digests: sixteen bits for each, within the bounds."""
    return min(max(FILTER_BITS, 1 << (16 * rows).bit_length()), MOST_BITS)


def bit_filter(table: DataFrame, digest: str, bits: int = FILTER_BITS) -> np.ndarray:
    """The filter's bytes for a column of 64-bit digests; nulls are left out. ``bits`` is a power of two."""
    words = (
        table.select(F.col(digest).bitwiseAND(F.lit(bits - 1)).alias("bit"))
        .dropna()
        .selectExpr("shiftright(bit, 6) AS word", "shiftleft(1L, cast(bit & 63 AS int)) AS bits")
        .groupBy("word")
        .agg(F.bit_or("bits").alias("bits"))
        .toArrow()
    )
    field = np.zeros(bits // 64, dtype=np.int64)
    field[words.column(0).to_numpy()] = words.column(1).to_numpy()
    return field.view(np.uint8)


def in_filter(field: np.ndarray, digests: np.ndarray) -> np.ndarray:
    """For each digest, whether the table may hold it."""
    bits = digests.view(np.int64) & (8 * len(field) - 1)
    return (field[bits >> 3] >> (bits & 7).astype(np.uint8) & 1).astype(bool)
