"""Ranking stages that stay distributed when one group or one value dominates.

All of them first deal the rows into ranges of the wanted order (``repartitionByRange``) and
write them once with the number of their range. Inside a range a window ranks the rows; what
the earlier ranges add comes from a table with one row per range. Ranges multiply with the
rows, and small and large inputs take the same plan.

``equal_count_tiles``
    Exact ``NTILE(n)`` over a global order without the single-partition window that
    ``F.ntile(...).over(Window.orderBy(...))`` plans. Only the ``n - 1`` keys where tiles
    change are ranked; every row is then labelled by comparing its key with them.

``group_sequence``
    ``ROW_NUMBER()`` within groups whose largest group may hold a third of all rows: rows
    are numbered within ``(range, group)``, and groups that span ranges get the counts of
    their earlier ranges added. Each range starts and ends at most one such group.

``next_in_group``
    ``LEAD`` within groups of any size: the row after the last one of a range is the first one
    of the next range that has rows.

``nth_in_group``
    The n-th row per group through ``row_number() = n``; Spark applies a partial per-group
    limit before the shuffle, so a hot group sends at most n rows per map task.

``max_before``
    The running maximum of a value over all rows strictly earlier in a global order.

``last_step_before``
    The value that a short list of steps has reached just before each row; it moves no rows.

Where the ranges are cut only affects balance, never results.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cartwheel.session import materialized

ROWS_PER_RANGE = 1_000_000


# ---------------------------------------------------------------------------------------
# Composite keys: a list of (column name, descending) pairs, NULLs first when ascending
# and last when descending, as Spark orders them by default.


def _before(spec, key) -> Column:
    """Row key strictly before a literal key in the order given by ``spec``."""
    expr = None
    for (name, desc), value in reversed(list(zip(spec, key))):
        col = F.col(name)
        if value is None:
            lt = col.isNotNull() if desc else F.lit(False)
            eq = col.isNull()
        else:
            lit = F.lit(value)
            if desc:
                lt = F.coalesce(col > lit, F.lit(False))
            else:
                lt = col.isNull() | F.coalesce(col < lit, F.lit(False))
            eq = F.coalesce(col == lit, F.lit(False))
        expr = lt if expr is None else (lt | (eq & expr))
    return expr


def _order_columns(spec):
    return [F.col(n).desc_nulls_last() if d else F.col(n).asc_nulls_first() for n, d in spec]


def _ranged(df: DataFrame, order: list[tuple[str, bool]], rows_per_range: int) -> DataFrame:
    """``df`` written once with ``_range``, the place of each row's range in ``order``.

    Rows with equal keys share a range. There are as many ranges as the session has shuffle
    partitions, or more if a range would hold over ``rows_per_range`` rows.
    """
    wanted = math.ceil(df.count() / max(1, rows_per_range))
    ranges = max(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), wanted)
    dealt = df.repartitionByRange(ranges, *_order_columns(order))
    return materialized(dealt.withColumn("_range", F.spark_partition_id()), "ranged")


def _sizes(ranged: DataFrame) -> dict[int, int]:
    """Rows in each range, in order."""
    return dict(sorted(ranged.groupBy("_range").count().collect()))


def _with_offsets(ranged: DataFrame, offsets: list[tuple], kind: str) -> DataFrame:
    """``ranged`` with ``_offset`` from a table that has one row per range."""
    table = ranged.sparkSession.createDataFrame(offsets, f"_range int, _offset {kind}")
    return ranged.join(F.broadcast(table), "_range", "left")


# ---------------------------------------------------------------------------------------


def tile_cut_ranks(total: int, n: int) -> list[int]:
    """Last rank of each of the first ``n - 1`` tiles of ``total`` ranked rows.

    The first ``total mod n`` tiles hold one row more than the others, as ``NTILE`` does.
    """
    q, m = divmod(total, n)
    return [t * q + min(t, m) for t in range(1, n)]


def equal_count_tiles(
    df: DataFrame,
    n: int,
    order: list[tuple[str, bool]],
    tile_col: str = "tile",
    rows_per_range: int = ROWS_PER_RANGE,
) -> DataFrame:
    """Add ``tile_col``: the ``NTILE(n)`` of each row over the global ``order``.

    ``order`` lists ``(column, descending)`` pairs and must make every row's key unique, for
    instance a value and then a unique id. Only the key columns are written out in ranges.
    """
    names = [c for c, _ in order]
    ranged = _ranged(df.select(*names), order, rows_per_range)
    starts, total = {}, 0
    for r, size in _sizes(ranged).items():
        starts[r] = total
        total += size
    if total == 0:
        return df.withColumn(tile_col, F.lit(None).cast("int"))

    wanted = {}
    for rank in tile_cut_ranks(total, n):
        r = max(k for k in starts if starts[k] < rank)
        wanted.setdefault(r, set()).add(rank - starts[r])

    pos = F.row_number().over(Window.partitionBy("_range").orderBy(*_order_columns(order)))
    hit = F.lit(False)
    for r, ps in wanted.items():
        hit = hit | ((F.col("_range") == r) & F.col("_pos").isin(sorted(ps)))
    picked = (
        ranged.filter(F.col("_range").isin(list(wanted)))
        .withColumn("_pos", pos)
        .filter(hit)
        .select("_range", "_pos", *names)
        .collect()
    )
    cut_keys = {(row["_range"], row["_pos"]): tuple(row[c] for c in names) for row in picked}
    cuts = []
    for rank in tile_cut_ranks(total, n):
        r = max(k for k in starts if starts[k] < rank)
        cuts.append(cut_keys[(r, rank - starts[r])])

    tile = F.lit(1)
    for key in cuts:
        # a row strictly after a cut key belongs to a later tile
        tile = tile + F.when(~_before(order, key) & ~_equal(order, key), 1).otherwise(0)
    return df.withColumn(tile_col, tile.cast("int"))


def _equal(spec, key) -> Column:
    expr = F.lit(True)
    for (name, _), value in zip(spec, key):
        col = F.col(name)
        expr = expr & (col.isNull() if value is None else F.coalesce(col == F.lit(value), F.lit(False)))
    return expr


def group_sequence(
    df: DataFrame,
    group: str,
    order: list[str],
    seq_col: str = "seq",
    rows_per_range: int = ROWS_PER_RANGE,
) -> DataFrame:
    """Add ``seq_col``: 1, 2, ... within each ``group`` by ``order`` ascending, NULLs first.

    Rows equal in the group and every order column take consecutive numbers in either
    order. A group holding a large share of all rows is numbered across many tasks.
    """
    spec = [(group, False)] + [(c, False) for c in order]
    ranged = _ranged(df, spec, rows_per_range)
    local = F.row_number().over(Window.partitionBy("_range", group).orderBy(*_order_columns(spec[1:])))
    parts = ranged.groupBy(group, "_range").agg(F.count("*").alias("_n"))
    # groups found in several ranges: no more than there are ranges
    several = parts.groupBy(group).agg(F.collect_list(F.struct("_range", "_n")).alias("_parts")).filter(F.size("_parts") > 1)
    offsets = []
    for row in several.collect():
        running = 0
        for r, n in sorted(row["_parts"]):
            offsets.append((row[group], r, running))
            running += n
    kind = df.schema[group].dataType.simpleString()
    table = df.sparkSession.createDataFrame(offsets, f"_g {kind}, _r int, _offset long")
    same = F.col(group).eqNullSafe(F.col("_g")) & (F.col("_range") == F.col("_r"))
    joined = ranged.withColumn("_local", local).join(F.broadcast(table), same, "left")
    seq = (F.col("_local") + F.coalesce("_offset", F.lit(0))).cast("int")
    return joined.select(*df.columns, seq.alias(seq_col))


def next_in_group(
    df: DataFrame,
    group: str,
    order: list[str],
    columns: list[str],
    col: str,
    rows_per_range: int = ROWS_PER_RANGE,
) -> DataFrame:
    """Add ``col``: ``columns`` of the next row of the same ``group`` by ``order``, as a struct;
    NULL for a group's last row. ``group`` and ``order`` together must be unique."""
    ranged = _ranged(df, [(c, False) for c in (group, *order)], rows_per_range)
    firsts = ranged.groupBy("_range").agg(F.min(F.struct(group, *order, F.struct(*columns).alias("_after"))).alias("_first"))
    table = firsts.select(
        # one row per range: what follows its last row
        F.lag("_range").over(Window.orderBy("_range")).alias("_range"),
        F.col(f"_first.{group}").alias("_group"), "_first._after",
    )
    local = F.lead(F.struct(*columns)).over(Window.partitionBy("_range", group).orderBy(*_order_columns([(c, False) for c in order])))
    placed = ranged.withColumn(col, local).join(F.broadcast(table), "_range", "left")
    found = F.coalesce(F.col(col), F.when(F.col("_group").eqNullSafe(F.col(group)), F.col("_after")))
    return placed.select(*df.columns, found.alias(col))


def nth_in_group(df: DataFrame, group: str, order: list[str], n: int = 2) -> DataFrame:
    """The row numbered ``n`` in each group by ``order`` ascending, NULLs first."""
    w = Window.partitionBy(group).orderBy(*[F.col(c).asc_nulls_first() for c in order])
    return df.withColumn("_n", F.row_number().over(w)).filter(F.col("_n") == n).drop("_n")


def global_position(
    df: DataFrame,
    order: list[tuple[str, bool]],
    col: str = "position",
    rows_per_range: int = ROWS_PER_RANGE,
) -> DataFrame:
    """Add ``col``: the 1-based place of each row in the global ``order``.

    Keys should be unique; equal keys get distinct positions in an arbitrary order.
    """
    ranged = _ranged(df, order, rows_per_range)
    offsets, running = [], 0
    for r, size in _sizes(ranged).items():
        offsets.append((r, running))
        running += size
    local = F.row_number().over(Window.partitionBy("_range").orderBy(*_order_columns(order)))
    placed = _with_offsets(ranged.withColumn("_local", local), offsets, "long")
    return placed.select(*df.columns, (F.col("_local") + F.col("_offset")).cast("bigint").alias(col))


def small_report_position(df: DataFrame, order: list[Column], col: str = "position") -> DataFrame:
    """Add a 1-based position to a report whose row count is bounded by its labels.

    Only for results with a fixed, small number of rows (bands, channels, months); the
    window runs in one task.
    """
    return df.withColumn(col, F.row_number().over(Window.orderBy(*order)).cast("bigint"))


def max_before(
    df: DataFrame,
    order: str,
    value: str,
    col: str,
    rows_per_range: int = ROWS_PER_RANGE,
) -> DataFrame:
    """Add ``col``: the largest ``value`` among rows whose numeric ``order`` is strictly
    smaller (NULL when there is none).

    Every strictly earlier row is either earlier in the row's own range, where a window
    takes the maximum, or in an earlier range, whose maxima are in a table of ranges.
    """
    ranged = _ranged(df, [(order, False)], rows_per_range)
    offsets, running = [], None
    for r, highest in sorted(ranged.groupBy("_range").agg(F.max(value)).collect()):
        offsets.append((r, running))
        running = max((m for m in (running, highest) if m is not None), default=None)
    earlier = Window.partitionBy("_range").orderBy(F.col(order).asc_nulls_first())
    local = F.max(value).over(earlier.rangeBetween(Window.unboundedPreceding, -1))
    placed = _with_offsets(ranged.withColumn("_local", local), offsets, df.schema[value].dataType.simpleString())
    return placed.select(*df.columns, F.greatest("_local", "_offset").alias(col))


#: Blocks over the span of a list of steps, each joined with the steps in force inside it.
STEP_BLOCKS = 10_000


def last_step_before(df: DataFrame, order: str, steps: list[tuple], col: str, kind: str) -> DataFrame:
    """Add ``col``: the value of the last of ``steps`` whose place is strictly below the row's
    whole number ``order`` (NULL when there is none).

    ``steps`` are ``(place, value)`` pairs in rising order of place, values being of the type
    ``kind``. Rows are joined with a broadcast table of steps by block of ``order``, so each is
    compared only with the steps of its block and stays where it is.
    """
    if not steps:
        return df.withColumn(col, F.lit(None).cast(kind))
    first, last = steps[0][0], steps[-1][0]
    width = (last - first) // STEP_BLOCKS + 1

    def block(place: Column) -> Column:
        # all rows after the last step share its last block
        return F.floor((F.least(F.greatest(place, F.lit(first)), F.lit(last + 1)) - F.lit(first)) / F.lit(width))

    spans = [(place, after, value) for (place, value), (after, _) in zip(steps, [*steps[1:], (2**63 - 1, None)])]
    table = df.sparkSession.createDataFrame(spans, f"_after long, _until long, {col} {kind}")
    blocks = F.sequence(block(F.col("_after") + 1), block(F.col("_until")))
    within = (F.col("_row_block") == F.col("_block")) & (F.col(order) > F.col("_after")) & (F.col(order) <= F.col("_until"))
    joined = df.withColumn("_row_block", block(F.col(order))).join(
        F.broadcast(table.withColumn("_block", F.explode(blocks))), within, "left"
    )
    return joined.select(*df.columns, col)
