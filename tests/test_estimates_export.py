"""Estimates against exact answers within their stated error, and report write-backs."""

import math

from cartwheel.plans import dashboard, discounts, estimates
from cartwheel.plans.customer_value import _values
from oracle import assert_same, duckdb_rows


def _within_rank(est, values, q):
    values = sorted(values)
    n = len(values)
    lo = values[max(1, math.ceil((q - 0.01) * n)) - 1]
    hi = values[min(n, math.ceil((q + 0.01) * n)) - 1]
    return float(lo) <= est <= float(hi)


def test_distinct_buyers_within_five_percent(spark, medium_dir, odd_dir):
    for d in (medium_dir, odd_dir):
        est = {r.order_month: r.distinct_buyers_est for r in estimates.run_approx_monthly_distinct_buyers(spark, d).collect()}
        _, exact = duckdb_rows(
            "SELECT CAST(date_trunc('month', order_date) AS DATE), COUNT(DISTINCT customer_id) FROM purchases "
            "WHERE customer_id IS NOT NULL AND order_date IS NOT NULL GROUP BY 1", d)
        assert len(est) == len(exact)
        for month, n in exact:
            assert abs(est[month] - n) <= 0.05 * n


def test_order_value_percentiles_within_rank_error(spark, odd_dir):
    rows = estimates.run_approx_order_value_percentiles(spark, odd_dir).collect()
    _, raw = duckdb_rows("SELECT product_category, total_amount FROM purchases WHERE total_amount IS NOT NULL", odd_dir)
    groups = {}
    for cat, v in raw:
        groups.setdefault(cat, []).append(v)
    assert len(rows) == len(groups)
    for r in rows:
        vals = groups[r.product_category]
        assert r.order_rows == len(vals)
        for q, est in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            assert _within_rank(est, vals, q)


def test_lifetime_value_quantiles_within_rank_error(spark, medium_dir):
    row = estimates.run_approx_lifetime_value_quantiles(spark, medium_dir).first()
    vals = [r.lifetime_value for r in _values(spark, medium_dir).collect()]
    assert row.customer_count == len(vals)
    for q, est in ((0.25, row.q25), (0.5, row.q50), (0.75, row.q75)):
        assert _within_rank(est, vals, q)


def test_export_report_reads_back_unchanged(spark, medium_dir, odd_dir):
    for d in (medium_dir, odd_dir):
        assert_same(dashboard.run_export_report(spark, d), discounts.DISCOUNT_EFFECTIVENESS_SQL, d)


def test_dashboard_extract_counts(spark, medium_dir):
    out = {r.report_name: r.row_count for r in dashboard.run_dashboard_extract(spark, medium_dir).collect()}
    assert set(out) == set(dashboard.REPORT_NAMES)
    assert out["discount_effectiveness"] == len(duckdb_rows(discounts.DISCOUNT_EFFECTIVENESS_SQL, medium_dir)[1])
    assert out["customer_value_segments"] == len(duckdb_rows("SELECT * FROM shoppers", medium_dir)[1])
