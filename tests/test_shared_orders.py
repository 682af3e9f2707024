"""Curated orders, category affinity, re-tiering and return reserve: reference SQL, laws, made-up rows."""

import datetime as dt
import os
from decimal import Decimal

import pytest
from oracle import assert_same
from pyspark.sql import functions as F

from cartwheel import schema as S
from cartwheel.plans import curated, customer_value, outcomes
from cartwheel.session import scratch_path
from cartwheel.sources.tables import orders_in, status_updates_in

EXACT = {
    "curated_orders": (curated.run_curated_orders, curated.CURATED_ORDERS_SQL),
    "loyalty_retiering": (customer_value.run_loyalty_retiering, customer_value.LOYALTY_RETIERING_SQL),
}


@pytest.mark.parametrize("name", EXACT)
@pytest.mark.parametrize("size", ["sf0.01", "odd"])
def test_matches_reference_sql(spark, data_root, name, size):
    job, sql = EXACT[name]
    data_dir = os.path.join(data_root, size)
    assert_same(job(spark, data_dir), sql, data_dir)


def orders(spark, rows):
    """Order rows made up for a test: each names only the columns that matter."""
    defaults = {"order_status": "Delivered", "order_date": dt.date(2025, 5, 1), "recorded_at": dt.datetime(2025, 5, 1), "customer_id": 1}
    full = [{"order_id": i, **defaults, **row} for i, row in enumerate(rows)]
    return spark.createDataFrame([tuple(r.get(f.name) for f in S.PURCHASES.fields) for r in full], S.PURCHASES)


def rows_of(df):
    return sorted(map(str, df.collect()))


def test_curated_labels(spark):
    rows = [{"product_category": c} for c in ("books", "\u00a0 BOOKS\t\n", " \u3000", "boo ks", "Boo\u212as", None)]
    out = curated.curated_orders(orders(spark, rows), spark.createDataFrame([], S.STATUS_UPDATES)).orderBy("order_id").collect()
    # the last but one holds a Kelvin sign, which is not a letter of A-Z
    assert [r.product_category for r in out] == ["Books", "Books", None, "boo ks", "Boo\u212as", None]
    assert {(r.shipping_method, r.discount_percent) for r in out} == {("Unknown", Decimal(0))}


def test_curated_reruns_and_copies(spark, odd_dir):
    feed, updates = orders_in(spark, odd_dir), status_updates_in(spark, odd_dir)
    path = scratch_path(spark, "curated-test")
    once = rows_of(curated.write_curated_orders(feed, updates, path))
    louder = feed.withColumn("order_status", F.when(F.col("order_status").isin("Returned", "Shipped"), F.concat(F.lit(" "), F.upper("order_status"))).otherwise(F.col("order_status")))
    assert rows_of(curated.write_curated_orders(louder.unionByName(feed).orderBy(F.rand(3)), updates, path)) == once
    assert len(once) == feed.select("order_id").distinct().count()


@pytest.mark.parametrize("rows_per_range", [2, 1_000_000])
def test_tiers_keep_their_size(spark, rows_per_range):
    held = ["Gold", "Bronze", "Silver", "Platinum", None, "gold", "Silver"]
    rows = [(i, tier, Decimal(value)) for i, (tier, value) in enumerate(zip(held, [5, 90, 5, 0, 70, 5, 60], strict=True))]
    customers = spark.createDataFrame(rows, "customer_id long, loyalty_tier string, lifetime_value decimal(22,2)")
    out = customer_value.loyalty_retiering(customers, rows_per_range=rows_per_range).orderBy("customer_id").collect()
    assert [(r.proposed_tier, r.tier_change) for r in out] == [
        ("Silver", -1), ("Platinum", 3), ("Bronze", -1), ("Bronze", -3), ("Gold", None), ("Bronze", None), ("Silver", 0)
    ]


def test_reserve_of_two_months(spark):
    # of November's 100, 20 came back a month later; December is a month behind
    def order(month, value, status="Delivered", back=None):
        day = dt.datetime(2025, month, 5)
        return {"order_date": day.date(), "subtotal": Decimal(value), "order_status": status, "recorded_at": back or day}

    rows = [order(11, 80), order(11, 20, "Returned", dt.datetime(2025, 12, 20)), order(12, 50), order(12, 70, "Returned", dt.datetime(2026, 1, 1))]
    out = outcomes.return_reserve(orders(spark, rows), spark.createDataFrame([], S.STATUS_UPDATES)).orderBy("order_month").collect()
    assert [tuple(r) for r in out] == [
        (dt.date(2025, 11, 1), Decimal(100), Decimal(20), 0.0), (dt.date(2025, 12, 1), Decimal(50), Decimal(0), pytest.approx(10.0))
    ]
