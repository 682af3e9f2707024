import pytest

from cartwheel.plans import discounts as D
from cartwheel.plans import retention as R
from cartwheel.plans import shipping as S
from oracle import assert_same

CASES = [
    (D.run_discount_bucket, D.DISCOUNT_BUCKET_SQL),
    (D.run_discount_effectiveness, D.DISCOUNT_EFFECTIVENESS_SQL),
    (D.run_basket_metrics, D.BASKET_METRICS_SQL),
    (D.run_outcome_rates, D.OUTCOME_RATES_SQL),
    (D.run_sort_by_labels, D.SORT_BY_LABELS_SQL),
    (D.run_category_discount_matrix, D.CATEGORY_DISCOUNT_MATRIX_SQL),
    (D.run_discount_usage_by_tier, D.DISCOUNT_USAGE_BY_TIER_SQL),
    (S.run_free_shipping_flag, S.FREE_SHIPPING_FLAG_SQL),
    (S.run_paid_shipping_baseline, S.PAID_SHIPPING_BASELINE_SQL),
    (S.run_shipping_subsidy, S.SHIPPING_SUBSIDY_SQL),
    (S.run_shipping_payment_friction, S.SHIPPING_PAYMENT_FRICTION_SQL),
    (S.run_friction_extremes, S.FRICTION_EXTREMES_SQL),
    (S.run_friction_hotspots, S.FRICTION_HOTSPOTS_SQL),
    (R.run_signup_cohort, R.SIGNUP_COHORT_SQL),
    (R.run_order_sequence, R.ORDER_SEQUENCE_SQL),
    (R.run_nth_order, R.NTH_ORDER_SQL),
    (R.run_retained_flag, R.RETAINED_FLAG_SQL),
    (R.run_cohort_second_order, R.COHORT_SECOND_ORDER_SQL),
    (R.run_retention_rate, R.RETENTION_RATE_SQL),
    (R.run_cohort_retention, R.COHORT_RETENTION_SQL),
    (R.run_retention_overall, R.RETENTION_OVERALL_SQL),
    (R.run_retention_by_channel, R.RETENTION_BY_CHANNEL_SQL),
    (R.run_channel_retention_gap, R.CHANNEL_RETENTION_GAP_SQL),
    (R.run_cohort_retention_curve, R.COHORT_RETENTION_CURVE_SQL),
    (R.run_cohort_value_curve, R.COHORT_VALUE_CURVE_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, medium_dir, odd_dir, job, sql):
    for d in (medium_dir, odd_dir):
        assert_same(job(spark, d), sql, d)


@pytest.mark.parametrize(
    "job,sql",
    [(D.run_discount_effectiveness, D.DISCOUNT_EFFECTIVENESS_SQL), (S.run_shipping_payment_friction, S.SHIPPING_PAYMENT_FRICTION_SQL),
     (R.run_cohort_retention, R.COHORT_RETENTION_SQL), (D.run_sort_by_labels, D.SORT_BY_LABELS_SQL)],
)
def test_report_order(spark, medium_dir, job, sql):
    assert_same(job(spark, medium_dir), sql, medium_dir, ordered=True)


def test_cohort_value_curve_horizons_on_built_rows(spark):
    import datetime as dt
    from decimal import Decimal

    from cartwheel.schema import PURCHASES, SHOPPERS

    signup = dt.date(2024, 1, 15)
    customers = spark.createDataFrame(
        [
            (1, "A", "B", "Gold", "CA", "Search", signup, 30),
            (2, "C", "D", "Bronze", "NY", "Search", signup, 40),  # never buys
            (3, "E", "F", "Silver", "TX", "Search", None, 50),  # no signup date
        ],
        SHOPPERS,
    )

    def order(oid, cust, day, subtotal, status="Delivered"):
        return (oid, cust, day, "Books", 1, Decimal(subtotal), None, Decimal(subtotal), Decimal("0.00"),
                Decimal(subtotal), status, "Standard", "Card", dt.datetime(2024, 6, 1))

    orders = spark.createDataFrame(
        [
            order(1, 1, signup + dt.timedelta(days=30), "10.00"),  # on the 30-day boundary
            order(2, 1, signup + dt.timedelta(days=31), "5.00"),
            order(3, 1, signup + dt.timedelta(days=200), "2.50"),
            order(4, 1, signup + dt.timedelta(days=10), "99.00", "Cancelled"),
            order(5, 1, None, "7.00"),
            order(6, 3, signup, "8.00"),
            order(7, 9, signup, "4.00"),  # an account missing from the customer master
        ],
        PURCHASES,
    )
    out = {r.cohort_month: r for r in R.cohort_value_curve(customers, orders).collect()}
    jan = out[dt.date(2024, 1, 1)]
    assert jan.customers == 2
    assert (jan.revenue_30d, jan.revenue_90d, jan.revenue_180d, jan.revenue_365d) == (
        Decimal("10.00"), Decimal("15.00"), Decimal("15.00"), Decimal("17.50"))
    assert jan.revenue_per_customer_365d == Decimal("8.75")
    undated = out[None]
    assert undated.customers == 1 and undated.revenue_365d == Decimal("0.00")
