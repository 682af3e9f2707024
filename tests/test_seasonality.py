import pytest

from cartwheel.plans import seasonality as P
from oracle import assert_same

CASES = [
    (P.run_monthly_category_revenue, P.MONTHLY_CATEGORY_REVENUE_SQL),
    (P.run_category_baseline, P.CATEGORY_BASELINE_SQL),
    (P.run_seasonality_index, P.SEASONALITY_INDEX_SQL),
    (P.run_season_flag, P.SEASON_FLAG_SQL),
    (P.run_category_month_seasonality, P.CATEGORY_MONTH_SEASONALITY_SQL),
    (P.run_category_revenue_totals, P.CATEGORY_REVENUE_TOTALS_SQL),
    (P.run_holiday_lift, P.HOLIDAY_LIFT_SQL),
    (P.run_holiday_lift_by_category, P.HOLIDAY_LIFT_BY_CATEGORY_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, medium_dir, odd_dir, job, sql):
    for d in (medium_dir, odd_dir):
        assert_same(job(spark, d), sql, d)


def test_report_order(spark, medium_dir):
    rows = P.run_category_month_seasonality(spark, medium_dir).collect()
    keys = [(r.product_category, r.order_month is not None, r.order_month) for r in rows]
    assert keys == sorted(keys, key=lambda k: (k[0], k[1], k[2] or 0))
