import datetime as dt
from decimal import Decimal

from cartwheel.plans import outcomes as O
from cartwheel.schema import PURCHASES, STATUS_UPDATES
from oracle import assert_same


def test_current_status_outcomes_matches_reference_sql(spark, medium_dir):
    assert_same(O.run_current_status_outcomes(spark, medium_dir), O.CURRENT_STATUS_OUTCOMES_SQL, medium_dir)


def test_category_return_trend_matches_reference_sql(spark, medium_dir, odd_dir):
    for d in (medium_dir, odd_dir):
        assert_same(O.run_category_return_trend(spark, d), O.CATEGORY_RETURN_TREND_SQL, d)


def _order(order_id, category, discount, status, recorded_at):
    return (
        order_id, 1, dt.date(2024, 1, 1), category, 1, Decimal("10.00"),
        None if discount is None else Decimal(discount), Decimal("10.00"), Decimal("0.00"),
        Decimal("10.00"), status, "Standard", "Card", recorded_at,
    )


def _at(hour):
    return dt.datetime(2024, 1, 2, hour)


def test_current_status_outcomes_on_built_rows(spark):
    t = _at
    orders = spark.createDataFrame(
        [
            # order 1: delivered twice; the newer row moves it to Toys and 15% off
            _order(1, "Books", "0", "Delivered", t(1)),
            _order(1, "Toys", "15", "Delivered", t(2)),
            # order 2: no discount recorded, later returned by a change delivered twice
            _order(2, "Books", None, "Delivered", t(1)),
            # order 3: returned in the feed, a later change reverts it to delivered
            _order(3, "Books", "25", "Returned", t(1)),
            # order 4: a change at the same time as the row beats the row
            _order(4, "Toys", "5", "Shipped", t(3)),
        ],
        PURCHASES,
    )
    updates = spark.createDataFrame(
        [
            (10, 2, "Returned", t(5), t(6)),
            (11, 2, "Returned", t(5), t(7)),
            (12, 3, "Delivered", t(4), t(4)),
            (13, 3, None, t(9), t(9)),  # a change without a status is ignored
            (14, 4, "Cancelled", t(3), t(3)),
            (15, 99, "Returned", t(1), t(1)),  # an order the feed never delivered
        ],
        STATUS_UPDATES,
    )
    out = {(r.dimension, r.dimension_value): r for r in O.current_status_outcomes(orders, updates).collect()}
    assert set(out) == {
        ("product_category", "Books"),
        ("product_category", "Toys"),
        ("discount_band", "No Discount"),
        ("discount_band", "Low (1-10%)"),
        ("discount_band", "Medium (11-20%)"),
        ("discount_band", "High (21%+)"),
    }
    books = out[("product_category", "Books")]
    assert (books.orders, books.returned_orders, books.cancelled_orders, books.feed_returned_orders) == (2, 1, 0, 1)
    assert books.return_rate_pct == Decimal("50.00") and books.return_rate_lag_pts == Decimal("0.00")
    toys = out[("product_category", "Toys")]
    assert (toys.orders, toys.returned_orders, toys.cancelled_orders) == (2, 0, 1)
    assert toys.cancel_rate_pct == Decimal("50.00")
    none = out[("discount_band", "No Discount")]
    assert (none.orders, none.returned_orders, none.feed_returned_orders) == (1, 1, 0)
    assert none.return_rate_lag_pts == Decimal("100.00")
    high = out[("discount_band", "High (21%+)")]
    assert (high.orders, high.returned_orders, high.feed_returned_orders) == (1, 0, 1)
    assert high.return_rate_lag_pts == Decimal("-100.00")
    assert out[("discount_band", "Medium (11-20%)")].orders == 1
    assert out[("discount_band", "Low (1-10%)")].cancelled_orders == 1


def _dated(row, order_date):
    return row[:2] + (order_date,) + row[3:]
