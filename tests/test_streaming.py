"""Streaming jobs: results equal the one-batch answer whatever the batch sizes and restarts."""

import datetime as dt
import tempfile
from decimal import Decimal

import pytest
from cartwheel.schema import PURCHASES, STATUS_UPDATES
from cartwheel.streaming import orders as SO
from cartwheel.streaming import status as SS
from cartwheel.streaming.feeds import feed_stream, run_to_end

T0 = dt.datetime(2025, 1, 1, 12, 0, 0)


def _order(oid, minutes, day, status="Delivered", category="Books", subtotal="10.00"):
    # made-up order rows: re-deliveries, late dates, NULL dates and cancelled rows
    d = None if day is None else dt.date(2025, 1, 1) + dt.timedelta(days=day)
    s = Decimal(subtotal)
    return (oid, 7, d, category, 1, s, Decimal("0"), s, Decimal("1.00"), s + 1, status, "Standard", "Card",
            T0 + dt.timedelta(minutes=minutes))


FILES = [
    [_order(1, 0, 0), _order(2, 1, 1), _order(3, 2, 2, status="Cancelled")],
    [_order(1, 10, 0, status="Returned"), _order(4, 11, 20), _order(5, 12, 3)],
    [_order(6, 20, None), _order(2, 21, 1, subtotal="12.00"), _order(7, 22, 21, category="Toys")],
    [_order(8, 30, 10), _order(8, 30, 10), _order(1, 31, 0, status="Delivered")],
]


def _land(spark, folder, files, schema=PURCHASES):
    for rows in files:
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(folder)


def _run(spark, files_per_batch, start, reader, stop_after=None):
    """Run ``start`` over the files; with ``stop_after`` the query is stopped after that
    many files have landed and restarted from its checkpoint once the rest arrive."""
    run = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    feed_dir = f"{run}/feed"
    first = FILES if stop_after is None else FILES[:stop_after]
    _land(spark, feed_dir, first)
    run_to_end(start(feed_stream(spark, feed_dir, PURCHASES, files_per_batch), run))
    if stop_after is not None:
        _land(spark, feed_dir, FILES[stop_after:])
        run_to_end(start(feed_stream(spark, feed_dir, PURCHASES, files_per_batch), run))
    return sorted((tuple(r) for r in reader(run).collect()), key=str)


def _all_rows():
    return [r for f in FILES for r in f]


@pytest.mark.parametrize("files_per_batch,stop_after", [(1, None), (3, None), (1, 2), (2, 1)])
def test_first_arrival_dedup(spark, files_per_batch, stop_after):
    got = _run(
        spark, files_per_batch,
        lambda feed, run: SO.start_first_arrival_dedup(feed, f"{run}/t", f"{run}/ck"),
        lambda run: SO.first_arrivals(spark, f"{run}/t"), stop_after,
    )
    first = {}
    for r in _all_rows():
        if r[0] not in first or r[-1] < first[r[0]][-1]:
            first[r[0]] = r
    assert got == sorted(first.values(), key=str)


@pytest.mark.parametrize("files_per_batch,stop_after", [(1, None), (4, None), (1, 3)])
def test_incremental_load(spark, files_per_batch, stop_after):
    got = _run(
        spark, files_per_batch,
        lambda feed, run: SO.start_incremental_order_load(feed, f"{run}/t", f"{run}/ck"),
        lambda run: SO.current_orders(spark, f"{run}/t"), stop_after,
    )
    newest = {}
    for r in _all_rows():
        if r[0] not in newest or r[-1] > newest[r[0]][-1]:
            newest[r[0]] = r
    assert got == sorted(newest.values(), key=str)


@pytest.mark.parametrize("files_per_batch,stop_after", [(1, None), (4, None), (2, 2)])
def test_daily_revenue(spark, files_per_batch, stop_after):
    got = _run(
        spark, files_per_batch,
        lambda feed, run: SO.start_daily_category_revenue(feed, f"{run}/t", f"{run}/ck"),
        lambda run: spark.read.parquet(f"{run}/t"), stop_after,
    )
    want = {}
    for r in _all_rows():
        if r[10] in (None, "Cancelled"):
            continue
        n, s = want.get((r[2], r[3]), (0, Decimal(0)))
        want[(r[2], r[3])] = (n + 1, s + r[7])
    assert got == sorted(((k[0], k[1], n, s) for k, (n, s) in want.items()), key=str)


def _late_brute_force(rows, lateness=7):
    out = []
    for r in rows:
        earlier = [x[2] for x in rows if x[-1] < r[-1] and x[2] is not None]
        wm = max(earlier) - dt.timedelta(days=lateness) if earlier else None
        if r[2] is None or (wm is not None and r[2] < wm):
            out.append((r[0], r[2], r[-1], wm))
    return sorted(out, key=str)


@pytest.mark.parametrize("per_range", [1, 2, 5])
def test_late_marking_across_arrival_ranges(spark, per_range):
    rows = _all_rows()
    batch = spark.createDataFrame(rows, PURCHASES).repartition(3)
    marked = SO.mark_late_rows(batch, None, rows_per_range=per_range).filter("is_late")
    got = sorted((tuple(r) for r in marked.select("order_id", "order_date", "recorded_at", "watermark_date").collect()), key=str)
    assert got == _late_brute_force(rows)


def test_late_marking_leaves_rows_where_they_are(spark):
    marked = SO.mark_late_rows(spark.createDataFrame(_all_rows(), PURCHASES), None)
    plan = marked._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan and not any(step in plan for step in ("Window", "Sort", "hashpartitioning", "rangepartitioning"))


@pytest.mark.parametrize("files_per_batch,stop_after", [(1, None), (4, None), (1, 2)])
def test_late_quarantine(spark, files_per_batch, stop_after):
    got = _run(
        spark, files_per_batch,
        lambda feed, run: SO.start_late_order_quarantine(feed, f"{run}/o", f"{run}/ck"),
        lambda run: SO.quarantined_rows(spark, f"{run}/o"), stop_after,
    )
    assert sorted(got, key=str) == _late_brute_force(_all_rows())


def test_late_quarantine_with_one_arrival_time_in_two_batches(spark):
    run = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    # made-up rows: orders 3 and 4 arrive in the same moment, one in each batch
    files = [[_order(1, 0, 0), _order(2, 1, 2), _order(3, 5, 30)], [_order(4, 5, 1), _order(5, 6, 3), _order(6, 7, 29)]]
    for rows in files:
        _land(spark, f"{run}/feed", [rows])
        run_to_end(SO.start_late_order_quarantine(feed_stream(spark, f"{run}/feed", PURCHASES, 1), f"{run}/o", f"{run}/ck"))
    got = sorted((tuple(r) for r in SO.quarantined_rows(spark, f"{run}/o").collect()), key=str)
    assert got == _late_brute_force([r for f in files for r in f])
    assert [r[0] for r in got] == [5]


def _after(minutes):
    return T0 + dt.timedelta(minutes=minutes)


def test_current_status_never_goes_back(spark):
    run = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    ts = _after
    # made-up status messages: a newer change arriving before an older one, a repeat, a NULL
    files = [
        [(1, 10, "Shipped", ts(5), ts(6)), (2, 11, "Delivered", ts(9), ts(9))],
        [(3, 10, "Returned", ts(20), ts(21)), (4, 10, "Delivered", ts(8), ts(22))],
        [(5, 11, None, ts(30), ts(30)), (6, 11, "Returned", ts(9), ts(31)), (7, 12, "returned", ts(1), ts(31))],
    ]
    _land(spark, f"{run}/feed", files[:2], STATUS_UPDATES)
    run_to_end(SS.start_current_status(feed_stream(spark, f"{run}/feed", STATUS_UPDATES, 1), f"{run}/t", f"{run}/ck"))
    _land(spark, f"{run}/feed", files[2:], STATUS_UPDATES)
    run_to_end(SS.start_current_status(feed_stream(spark, f"{run}/feed", STATUS_UPDATES, 1), f"{run}/t", f"{run}/ck"))
    got = {r.order_id: (r.order_status, r.update_id) for r in SS.current_status(spark, f"{run}/t").collect()}
    assert got == {10: ("Returned", 3), 11: ("Returned", 6), 12: ("returned", 7)}


def test_first_arrival_dedup_keeps_no_rows_in_its_state(spark):
    folder, run = tempfile.mkdtemp(prefix="run-", dir="/tmp"), tempfile.mkdtemp(prefix="run-", dir="/tmp")
    _land(spark, folder, [[_order(1, 0, 1), _order(1, 5, 1)]])
    query = SO.start_first_arrival_dedup(feed_stream(spark, folder, PURCHASES, None), f"{run}/t", f"{run}/ck")
    run_to_end(query)
    assert not query.lastProgress.stateOperators
    assert SO.first_arrivals(spark, f"{run}/t").count() == 1
