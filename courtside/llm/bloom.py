"""Bloom filters over 64-bit hashes, built by Spark and probed inside tasks.

A filter has about 16 bits a key and at most ``MAX_BITS``, so what is broadcast
never exceeds 32 MB. Beyond that size more rows pass the filter by chance; the
exact step behind it then sees more rows and the result stays the same.
"""

from __future__ import annotations

import sys
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from courtside.session import ship_by_value

BITS_PER_KEY = 16
MAX_BITS = 1 << 28


def filter_table(hashes: DataFrame, column: str, at_least: int = 1) -> np.ndarray:
    """The filter's words, with the places set that ``at_least`` hashes share."""
    bits = 1 << 16
    wanted = BITS_PER_KEY * hashes.count()
    while bits < min(wanted, MAX_BITS):
        bits *= 2
    h = F.col(column)
    both = F.array(h.bitwiseAND(F.lit(bits - 1)),
                   F.shiftrightunsigned(h, 32).bitwiseAND(F.lit(bits - 1)))
    places = hashes.select(F.explode(both).alias("place"))
    if at_least > 1:
        places = places.groupBy("place").count().where(F.col("count") >= at_least)
    words = (places.groupBy(F.shiftright("place", 6).alias("word"))
             .agg(F.bit_or(F.expr("shiftleft(1L, cast(place & 63 AS int))")).alias("bits"))
             .toArrow())
    table = np.zeros(bits // 64, dtype=np.int64)
    table[words["word"].to_numpy()] = words["bits"].to_numpy()
    return table


def _build(hashes: DataFrame, column: str, at_least: int) -> Callable[[Column], Column]:
    shared = hashes.sparkSession.sparkContext.broadcast(filter_table(hashes, column, at_least))
    ship_by_value(sys.modules[__name__])

    @F.arrow_udf("boolean")
    def possible(values: pa.Array) -> pa.Array:
        return pa.array(probe(shared.value, values.to_numpy(zero_copy_only=False)))

    return possible


def probe(table: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Whether both places of each hash are set in ``table``."""
    last = np.uint64(len(table) * 64 - 1)
    h, words = hashes.astype(np.int64).view(np.uint64), table.view(np.uint64)
    found = np.ones(len(h), dtype=bool)
    for place in (h & last, (h >> np.uint64(32)) & last):
        found &= (words[place >> np.uint64(6)] >> (place & np.uint64(63))) & np.uint64(1) == 1
    return found


def membership(hashes: DataFrame, column: str) -> Callable[[Column], Column]:
    """A test that is true for every hash in ``column`` and for few others."""
    return _build(hashes, column, 1)


def repetition(hashes: DataFrame, column: str) -> Callable[[Column], Column]:
    """A test that is true for every hash that occurs twice or more, and for few others."""
    return _build(hashes, column, 2)
