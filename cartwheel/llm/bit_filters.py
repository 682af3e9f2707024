"""Sets of hash values as bit arrays of a fixed size, sent to every executor.

A filter may say yes to a value that is not in the set, more often the fuller it is, and never no
to one that is. Operators use it to leave out work early and check what passes.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Bits of a filter, as a power of two: 16 MB.
FILTER_BITS = 27


def bit_filter(codes: DataFrame, bits: int = FILTER_BITS) -> Broadcast:
    """A bit array with the low ``bits`` bits of every value in the only column of ``codes``,
    packed and sent to every executor."""
    low = F.col(codes.columns[0]).bitwiseAND((1 << bits) - 1).alias("low")
    block = F.shiftright("low", 6).alias("block")
    marks = codes.select(low).groupBy(block).agg(F.expr("bit_or(shiftleft(1L, CAST(low & 63 AS INT)))").alias("bits")).toArrow()
    array = np.zeros(1 << (bits - 6), np.int64)
    array[marks["block"].to_numpy()] = marks["bits"].to_numpy()
    return codes.sparkSession.sparkContext.broadcast(zlib.compress(array.tobytes(), 1))


def unpacked(packed: Broadcast) -> np.ndarray:
    return np.frombuffer(zlib.decompress(packed.value), np.int64)


def in_filter(bits: np.ndarray, codes: np.ndarray) -> np.ndarray:
    """Which of ``codes`` may be in an unpacked filter."""
    low = codes & (64 * len(bits) - 1)
    return (bits[low >> 6] >> (low & 63)) & 1 == 1


def may_be_in(codes: DataFrame, value: Column) -> Column:
    """Whether ``value``, a 64-bit hash that is never null, may be in the only column of ``codes``.

    For joins of wide rows with many keys: only rows that may have a match need to be shuffled.
    """
    packed = bit_filter(codes)

    @F.pandas_udf("boolean")
    def found(values: Iterator[pd.Series]) -> Iterator[pd.Series]:
        bits = unpacked(packed)
        for v in values:
            yield pd.Series(in_filter(bits, v.to_numpy()))

    return found(value)
