import pytest

from cartwheel.plans import customer_value as P
from oracle import assert_same

CASES = [
    (P.run_rfm_scores, P.RFM_SCORES_SQL),
    (P.run_customer_order_stats, P.CUSTOMER_ORDER_STATS_SQL),
    (P.run_customer_base, P.CUSTOMER_BASE_SQL),
    (P.run_customer_recency, P.CUSTOMER_RECENCY_SQL),
    (P.run_lifecycle_status, P.LIFECYCLE_STATUS_SQL),
    (P.run_value_quartile, P.VALUE_QUARTILE_SQL),
    (P.run_spend_segment, P.SPEND_SEGMENT_SQL),
    (P.run_tier_mismatch_flag, P.TIER_MISMATCH_FLAG_SQL),
    (P.run_customer_value_segments, P.CUSTOMER_VALUE_SEGMENTS_SQL),
    (P.run_sort_report, P.SORT_REPORT_SQL),
    (P.run_under_tiered_summary, P.UNDER_TIERED_SUMMARY_SQL),
    (P.run_top_under_tiered, P.TOP_UNDER_TIERED_SQL),
    (P.run_winback_list, P.WINBACK_LIST_SQL),
    (P.run_lifecycle_distribution, P.LIFECYCLE_DISTRIBUTION_SQL),
    (P.run_tier_spend_crosstab, P.TIER_SPEND_CROSSTAB_SQL),
    (P.run_channel_value_mix, P.CHANNEL_VALUE_MIX_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, medium_dir, odd_dir, job, sql):
    for d in (medium_dir, odd_dir):
        assert_same(job(spark, d), sql, d)


def test_report_sorted_by_value(spark, medium_dir):
    rows = P.run_customer_value_segments(spark, medium_dir).collect()
    keys = [(-r.lifetime_value, r.customer_id) for r in rows]
    assert keys == sorted(keys)


def test_rfm_scores_across_ranges(spark, medium_dir):
    from cartwheel.sources.tables import orders_in

    assert_same(P.rfm_scores(orders_in(spark, medium_dir), rows_per_range=97), P.RFM_SCORES_SQL, medium_dir)
