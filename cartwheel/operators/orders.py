"""Row-level stages over the order feed: filters, cleaning and 0/1 flags.

All are narrow projections or filters, so they fuse into the scan's whole-stage code and a
status filter is pushed into the Parquet reader.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartwheel.functions import labels as L
from cartwheel.functions.dates import month_start


def not_cancelled(status: Column | None = None) -> Column:
    """Predicate of orders that count as placed: status known and not exactly 'Cancelled'."""
    s = F.col("order_status") if status is None else status
    return s.isNotNull() & (s != L.CANCELLED)


def exclude_cancelled(orders: DataFrame) -> DataFrame:
    """Drop cancelled orders and orders without a status; returns stay."""
    return orders.filter(not_cancelled())


def discount_or_zero(col: str = "discount_percent") -> Column:
    """Discount in percentage points with a missing value read as zero."""
    return F.coalesce(F.col(col), F.lit(0).cast("decimal(5,2)"))


def shipping_or_unknown(col: str = "shipping_method") -> Column:
    """Shipping method with a missing value read as 'Unknown'."""
    return F.coalesce(F.col(col), F.lit(L.UNKNOWN_SHIPPING))


CLEAN_COLUMNS = [
    "order_id",
    "customer_id",
    "order_date",
    "product_category",
    "quantity",
    "unit_price",
    "discount_percent",
    "subtotal",
    "shipping_cost",
    "total_amount",
    "order_status",
    "shipping_method",
    "payment_method",
]


def clean_orders(orders: DataFrame) -> DataFrame:
    """Project the columns the analyses use, defaulting discount to 0 and shipping to 'Unknown'."""
    cols = []
    for name in CLEAN_COLUMNS:
        if name == "discount_percent":
            cols.append(discount_or_zero().alias(name))
        elif name == "shipping_method":
            cols.append(shipping_or_unknown().alias(name))
        else:
            cols.append(F.col(name))
    return orders.select(*cols)


def flag(condition: Column) -> Column:
    """0/1 integer flag; a NULL condition gives 0, never NULL."""
    return F.when(condition, 1).otherwise(0)


def is_returned() -> Column:
    return flag(F.col("order_status") == L.RETURNED)


def is_cancelled() -> Column:
    return flag(F.col("order_status") == L.CANCELLED)


def status_flags(orders: DataFrame) -> DataFrame:
    """Add ``is_returned`` and ``is_cancelled`` (exact status text)."""
    return orders.withColumn("is_returned", is_returned()).withColumn("is_cancelled", is_cancelled())


def qualifies_free_shipping(free_threshold=L.FREE_SHIPPING_THRESHOLD) -> Column:
    """Subtotal at or above the threshold; a NULL subtotal is not free."""
    return F.col("subtotal") >= F.lit(free_threshold)


def free_shipping_flag(orders: DataFrame, free_threshold=L.FREE_SHIPPING_THRESHOLD) -> DataFrame:
    """Add ``qualified_free_shipping``: 1 when the subtotal reaches the threshold."""
    return orders.withColumn("qualified_free_shipping", flag(qualifies_free_shipping(free_threshold)))


def discount_band(edges=L.DISCOUNT_EDGES, col: str = "discount_percent") -> Column:
    """Band of a discount, first match: zero, up to the first edge, up to the second, above.

    A missing discount is zero; a negative one falls in the low band.
    """
    none, low, mid, high = L.discount_band_labels(edges)
    d = discount_or_zero(col)
    return (
        F.when(d == 0, none)
        .when(d <= F.lit(edges[0]), low)
        .when(d <= F.lit(edges[1]), mid)
        .otherwise(high)
    )


def discount_bucket(orders: DataFrame, edges=L.DISCOUNT_EDGES) -> DataFrame:
    """Add ``discount_bucket``; ``discount_percent`` itself is left as given."""
    return orders.withColumn("discount_bucket", discount_band(edges))


def band_position(col: str, labels) -> Column:
    """1-based position of a label in a fixed order; other labels get ``len(labels) + 1``."""
    expr = F.when(F.col(col) == labels[0], 1)
    for i, label in enumerate(labels[1:], start=2):
        expr = expr.when(F.col(col) == label, i)
    return expr.otherwise(len(labels) + 1)


def season_label(month_col: str = "order_month", holiday_months=L.HOLIDAY_MONTHS) -> Column:
    """'Holiday' for the holiday months of any year, else 'Non-Holiday' (NULL month too)."""
    return F.when(F.month(F.col(month_col)).isin(list(holiday_months)), L.HOLIDAY).otherwise(L.NON_HOLIDAY)


def season_flag(df: DataFrame, month_col: str = "order_month", holiday_months=L.HOLIDAY_MONTHS) -> DataFrame:
    """Add ``season_flag`` to rows keyed by month."""
    return df.withColumn("season_flag", season_label(month_col, holiday_months))


def with_order_month(orders: DataFrame) -> DataFrame:
    """Add ``order_month``, the first day of the order date's month."""
    return orders.withColumn("order_month", month_start("order_date"))
