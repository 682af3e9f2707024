"""Scans and small helpers shared by the text operators."""

from __future__ import annotations

from itertools import pairwise

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwheel.sources.tables import table_path

#: Rows up to which a small table may be sent to every executor; larger ones are shuffled.
BROADCAST_ROWS = 200_000


def scan(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """A named table in a folder of Parquet tables."""
    return spark.read.parquet(table_path(data_dir, name))


def remainder(key: str, divisor: int) -> Column:
    """crc32 of a key written as text, modulo ``divisor``; a null key counts as empty text."""
    return F.crc32(F.coalesce(F.col(key).cast("string"), F.lit("")).cast("binary")) % divisor


def broadcast_if_small(df: DataFrame, rows: int = BROADCAST_ROWS) -> DataFrame:
    """Mark ``df`` for broadcast if it has at most ``rows`` rows; otherwise leave the join to shuffle."""
    return F.broadcast(df) if df.limit(rows + 1).count() <= rows else df


def slices(ends: np.ndarray, size: int) -> list[tuple[int, int]]:
    """First and last-plus-one row of slices of a batch that hold about ``size`` each.

    ``ends`` has the running total of whatever is to be bounded (bytes, words) after each row. A
    row larger than ``size`` is in a slice with few others.
    """
    cuts = np.flatnonzero(np.diff(ends // size)) + 1
    return list(pairwise([0, *cuts.tolist(), len(ends)])) if len(ends) else []
