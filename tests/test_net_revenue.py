"""Live net revenue equals the answer over all rows, whatever arrives first and after a restart."""

import datetime as dt
import tempfile
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from cartwheel.schema import PURCHASES, STATUS_UPDATES
from cartwheel.streaming.feeds import feed_stream, run_to_end
from cartwheel.streaming.net_revenue import CHANGE, VERSION, _differences, net_revenue, start_net_revenue

T0 = dt.datetime(2025, 1, 1, 12, 0, 0)


def order(oid, minute, status="Delivered", category="Books", subtotal="10.00", day=dt.date(2025, 1, 5)):
    # made-up order rows
    values = dict(order_id=oid, product_category=category, order_date=day, subtotal=subtotal and Decimal(subtotal), order_status=status, recorded_at=T0 + dt.timedelta(minutes=minute))
    return tuple(values.get(f.name) for f in PURCHASES.fields)


def change(uid, oid, minute, status):
    at = T0 + dt.timedelta(minutes=minute)
    values = dict(update_id=uid, order_id=oid, order_status=status, changed_at=at, received_at=at)
    return tuple(values.get(f.name) for f in STATUS_UPDATES.fields)


# each step lands order rows and status changes
STEPS = [
    ([order(1, 0), order(2, 0), order(3, 0, category=None, subtotal=None)], [change(1, 4, 9, "Returned")]),
    ([order(4, 5, subtotal="7.50"), order(1, 0)], [change(2, 2, 3, "Cancelled"), change(3, 1, 4, None)]),
    ([order(5, 1, day=None), order(2, 8, category="Toys")], [change(4, 1, 6, "Returned"), change(5, 1, 6, "Delivered")]),
    ([order(6, 2, status=None), order(7, 2, subtotal="3.00"), order(7, 2, subtotal="2.00")], [change(6, 5, 0, "Cancelled")]),
]
EXPECTED = {
    ("Books", dt.date(2025, 1, 1)): (3, Decimal("19.50"), Decimal("12.00")),  # orders 1, 4 (returned) and 7
    ("Toys", dt.date(2025, 1, 1)): (1, Decimal("10.00"), Decimal("10.00")),  # delivered again after the change
    (None, dt.date(2025, 1, 1)): (1, None, None),
    ("Books", None): (1, Decimal("10.00"), Decimal("10.00")),
}


@pytest.mark.parametrize("steps", [STEPS, STEPS[::-1]])
@pytest.mark.parametrize("runs", [1, 4])
def test_net_revenue(spark, steps, runs):
    run = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    for i, landed in enumerate(steps):
        for rows, schema, name in zip(landed, (PURCHASES, STATUS_UPDATES), ("orders", "updates"), strict=True):
            spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(f"{run}/{name}")
        if runs > 1 or i == len(steps) - 1:
            feeds = [feed_stream(spark, f"{run}/{n}", s, None) for n, s in (("orders", PURCHASES), ("updates", STATUS_UPDATES))]
            run_to_end(start_net_revenue(*feeds, f"{run}/table", f"{run}/checkpoint"))
    got = {(r.product_category, r.order_month): (r.order_count, r.gross_revenue, r.net_revenue) for r in net_revenue(spark, f"{run}/table").collect()}
    assert got == EXPECTED


def test_many_orders_are_compared_without_python(spark):
    orders = spark.range(5).selectExpr("id AS order_id", "named_struct('before_now', -id, 'product_category', 'Books', 'order_date', DATE'2025-01-05', 'cents', 100L, 'order_status', 'Shipped') AS version")
    rows = orders.withColumn("change", F.lit(None).cast(CHANGE))
    cancelled = rows.filter("order_id = 3").select("order_id", F.lit(None).cast(VERSION).alias("version"), F.expr("named_struct('changed_at', 9L, 'update_id', 1L, 'order_status', 'Cancelled')").alias("change"))
    found = _differences(cancelled, rows)
    assert [(r.sign, r.product_category, r.cents, r.returned) for r in found.collect()] == [(-1, "Books", 100, False)]
    assert "Pandas" not in found._jdf.queryExecution().toString()
