"""Spend forecast: its promised bounds at every size, and no use of later orders."""

import json
import os

import pytest

from cartwheel.plans import spend_forecast
from cartwheel.session import scratch_path
from cartwheel.sources.tables import customers_in, orders_in


@pytest.mark.parametrize("size", ["sf0.001", "sf0.01", "sf0.1", "odd"])
def test_bounds(spark, data_root, size):
    out = scratch_path(spark, "spend-test")
    scores = spend_forecast.run_customer_spend_forecast(spark, os.path.join(data_root, size), out)
    assert scores.count() == scores.select("customer_id", "score_date").distinct().count() > 0
    assert scores.filter("expected_spend IS NULL OR isnan(expected_spend) OR expected_spend < 0 OR expected_spend > 1e300").count() == 0
    m = {r.figure: json.loads(r.value) for r in spark.read.parquet(f"{out}/evaluation").collect()}
    slack = 0.02 * m["actual"]
    assert m["top_tenth"] >= m["top_tenth_by_past_spend"] - slack, m
    assert abs(m["expected"] - m["actual"]) <= abs(m["recent"] - m["actual"]) + slack, m


def test_later_orders_are_not_used(spark, small_dir):
    customers, feed = customers_in(spark, small_dir), orders_in(spark, small_dir)

    def scores(orders):
        rows = spend_forecast.customer_spend_forecast(customers, orders).scores.filter("score_date = '2025-10-02'").collect()
        return {r.customer_id: r.expected_spend for r in rows}

    assert scores(feed.filter("order_date <= '2025-10-02'")) == pytest.approx(scores(feed))
