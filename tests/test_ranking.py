"""The distributed ranking stages against Spark's single-task window functions."""

import random
from decimal import Decimal

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from cartwheel.operators.ranking import equal_count_tiles, global_position, group_sequence, last_step_before, max_before, tile_cut_ranks

ORDER = [("value", True), ("id", False)]


def _values(spark, n, zeros):
    rng = random.Random(n)
    rows = [(i, Decimal(0) if i < zeros else Decimal(rng.randint(0, 500)) / 4) for i in range(n)]
    rng.shuffle(rows)
    return spark.createDataFrame(rows, "id long, value decimal(22,2)").repartition(3)


@pytest.mark.parametrize("n_rows,zeros,per_range", [(1, 0, 1), (3, 0, 1), (6, 2, 2), (101, 30, 7), (1000, 250, 40)])
def test_tiles_match_ntile(spark, n_rows, zeros, per_range):
    df = _values(spark, n_rows, zeros)
    ours = equal_count_tiles(df, 4, ORDER, "tile", rows_per_range=per_range)
    ref = df.withColumn("tile", F.ntile(4).over(Window.orderBy(F.col("value").desc(), F.col("id"))))
    assert sorted(ours.select("id", "tile").collect()) == sorted(ref.select("id", "tile").collect())


def test_tiles_empty(spark):
    df = spark.createDataFrame([], "id long, value decimal(22,2)")
    assert equal_count_tiles(df, 4, ORDER, "tile", rows_per_range=1).count() == 0


def test_cut_ranks():
    assert tile_cut_ranks(6, 4) == [2, 4, 5]
    assert tile_cut_ranks(2, 4) == [1, 2, 2]


@pytest.mark.parametrize("per_range", [1, 5, 10_000])
def test_global_position_matches_row_number(spark, per_range):
    df = _values(spark, 300, 90)
    ours = global_position(df, ORDER, "pos", rows_per_range=per_range)
    ref = df.withColumn("pos", F.row_number().over(Window.orderBy(F.col("value").desc(), F.col("id"))))
    assert sorted(ours.select("id", "pos").collect()) == sorted(ref.select("id", "pos").collect())


@pytest.mark.parametrize("per_range", [3, 17, 10_000])
def test_group_sequence_with_hot_group(spark, per_range):
    rng = random.Random(7)
    rows = []
    for i in range(600):
        # one hot group with about a third of the rows, a NULL group, NULL dates, repeated rows
        g = 1 if i % 3 == 0 else (None if i % 29 == 0 else rng.randint(2, 40))
        day = None if i % 31 == 0 else rng.randint(1, 20)
        rows.append((g, day, rng.randint(1, 50)))
    rows += rows[:40]
    df = spark.createDataFrame(rows, "g long, day int, oid long").repartition(4)
    ours = group_sequence(df, "g", ["day", "oid"], "seq", rows_per_range=per_range)
    w = Window.partitionBy("g").orderBy(F.col("day").asc_nulls_first(), F.col("oid").asc_nulls_first())
    ref = df.withColumn("seq", F.row_number().over(w))
    assert sorted(ours.select("g", "day", "oid", "seq").collect(), key=str) == sorted(
        ref.select("g", "day", "oid", "seq").collect(), key=str
    )


@pytest.mark.parametrize("n_rows,per_range", [(1, 1), (5, 1), (200, 7), (600, 1000)])
def test_max_before_against_brute_force(spark, n_rows, per_range):
    rng = random.Random(n_rows)
    rows = []
    for i in range(n_rows):
        # a third of the rows share one key; values are sometimes NULL
        key = 50 if i % 3 == 0 else rng.randint(0, 120)
        rows.append((i, key, None if rng.random() < 0.2 else rng.randint(0, 1000)))
    df = spark.createDataFrame(rows, "id long, k long, v long").repartition(4)
    out = {r.id: r.m for r in max_before(df, "k", "v", "m", rows_per_range=per_range).collect()}
    for i, k, _ in rows:
        earlier = [v for _, k2, v in rows if k2 < k and v is not None]
        assert out[i] == (max(earlier) if earlier else None)


def test_hot_group_over_many_ranges(spark):
    """More than 512 ranges, most of them within one group."""
    df = spark.range(1800).selectExpr("if(id % 3 = 0, id % 40, -1) as g", "id % 700 as day", "id as oid")
    ours = group_sequence(df, "g", ["day", "oid"], "seq", rows_per_range=3)
    ref = df.withColumn("seq", F.row_number().over(Window.partitionBy("g").orderBy("day", "oid")))
    assert sorted(ours.collect()) == sorted(ref.collect())


@pytest.mark.parametrize("places", [[], [5], [0, 3, 4, 90], [-(10**15), 7, 8, 50, 10**15]])
def test_last_step_before_against_brute_force(spark, places):
    steps = [(p, i) for i, p in enumerate(places)]
    keys = sorted({k + d for k in (0, *places) for d in (-1, 0, 1)}) * 2
    df = spark.createDataFrame([(k,) for k in keys], "k long")
    got = sorted((r.k, r.v) for r in last_step_before(df, "k", steps, "v", "int").collect())
    assert got == sorted((k, max((v for p, v in steps if p < k), default=None)) for k in keys)
