"""A filter of fixed size over the keys of a table, which lets tasks pass over rows that a join can't match."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Bits of a filter; 8 MB, whatever the number of keys.
FILTER_BITS = 1 << 26


def key_bits(keys: DataFrame, key: str | Column) -> np.ndarray:
    """One bit for each value of the bigint ``key`` modulo :data:`FILTER_BITS`, eight a byte; nulls have none."""
    bit = F.pmod(F.col(key) if isinstance(key, str) else key, F.lit(FILTER_BITS)) + 1  # bitmaps count from one
    found = keys.select(bit.alias("bit")).dropna()
    parts = found.groupBy(F.bitmap_bucket_number("bit").alias("part")).agg(F.bitmap_construct_agg(F.bitmap_bit_position("bit")).alias("bits"))
    bits = np.zeros(FILTER_BITS // 8, np.uint8)
    for part, some in parts.collect():
        some = np.frombuffer(some, np.uint8)
        bits[(part - 1) * len(some) : part * len(some)] = some
    return bits


def has_bit(bits: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Whether the bit of each unsigned key is set: always for keys of the table, seldom for others."""
    bit = keys % np.uint64(FILTER_BITS)
    return (bits[bit >> np.uint64(3)] >> (bit & np.uint64(7)).astype(np.uint8)) & 1 == 1


def may_match(keys: DataFrame, key: Column, own: Column) -> Column:
    """A condition on ``own`` that holds for every row with a ``key`` of ``keys``, and for few others."""
    wanted = keys.sparkSession.sparkContext.broadcast(key_bits(keys, key))

    def test(values: pa.Array) -> pa.Array:
        return pa.array(has_bit(wanted.value, np.asarray(values).view(np.uint64)))

    test.__annotations__ = {"values": pa.Array, "return": pa.Array}
    return F.arrow_udf(test, "boolean")(own)
