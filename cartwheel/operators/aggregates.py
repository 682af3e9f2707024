"""Aggregation stages shared by the analyses.

Every aggregate carries sums and counts and forms rounded means at the end, so Spark's
partial (map-side) aggregation applies and a hot customer or category collapses to one row
per task before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cartwheel.functions import labels as L
from cartwheel.functions.dates import days_until, month_start
from cartwheel.functions.numeric import half_up_ratio, mean_money, percent, sum_money
from cartwheel.operators.orders import (
    exclude_cancelled,
    not_cancelled,
    is_cancelled,
    is_returned,
    qualifies_free_shipping,
    shipping_or_unknown,
)

D22 = "decimal(22,2)"


def monthly_category_revenue(orders: DataFrame) -> DataFrame:
    """Gross and net revenue, orders, units and order value per category and month.

    Input rows are counted as given; callers drop cancelled orders first. A returned order
    adds nothing to net revenue and counts fully in every other measure.
    """
    net = (F.col("subtotal") * (1 - is_returned())).cast("decimal(12,2)")
    return (
        orders.groupBy("product_category", month_start("order_date").alias("order_month"))
        .agg(
            sum_money(F.col("subtotal")).alias("gross_revenue"),
            sum_money(net).alias("net_revenue"),
            F.count(F.lit(1)).alias("order_count"),
            F.sum("quantity").alias("units_sold"),
            sum_money(F.col("total_amount")).alias("_amount_sum"),
            F.count("total_amount").alias("_amount_n"),
        )
        .withColumn("avg_order_value", mean_money(F.col("_amount_sum"), F.col("_amount_n")))
        .drop("_amount_sum", "_amount_n")
    )


def category_baseline(monthly: DataFrame) -> DataFrame:
    """A category's typical month: mean gross revenue over its months with orders."""
    return (
        monthly.groupBy("product_category")
        .agg(
            F.count("gross_revenue").alias("month_count"),
            F.sum("gross_revenue").cast(D22).alias("revenue_sum"),
        )
        .withColumn("avg_monthly_revenue", mean_money(F.col("revenue_sum"), F.col("month_count")))
    )


def seasonality_index(monthly: DataFrame) -> DataFrame:
    """Add ``pct_of_avg_month``: gross revenue over the category's exact mean month.

    The mean comes from a window over the (small) monthly table rather than a join back to a
    second aggregate. Rows without a category are dropped, as an inner join on it would.
    ``gross / (sum / n)`` is computed as ``gross * n / sum`` and rounded once.
    """
    by_category = Window.partitionBy("product_category")
    return (
        monthly.filter(F.col("product_category").isNotNull())
        .withColumn("_sum", F.sum("gross_revenue").over(by_category))
        .withColumn("_n", F.count("gross_revenue").over(by_category))
        .withColumn(
            "pct_of_avg_month",
            half_up_ratio(
                F.col("gross_revenue") * F.col("_n"),
                F.col("_sum"),
                num_scale=2,
                den_scale=2,
                result_type="decimal(12,2)",
            ),
        )
        .drop("_sum", "_n")
    )


def customer_order_stats(orders: DataFrame) -> DataFrame:
    """Per buying account over non-cancelled orders: count, value, mean value, first and last date."""
    return (
        exclude_cancelled(orders)
        .groupBy("customer_id")
        .agg(
            F.count(F.lit(1)).alias("total_orders"),
            sum_money(F.col("total_amount")).alias("lifetime_value"),
            F.count("total_amount").alias("_amount_n"),
            F.min("order_date").alias("first_order_date"),
            F.max("order_date").alias("last_order_date"),
        )
        .withColumn("avg_order_value", mean_money(F.col("lifetime_value"), F.col("_amount_n")))
        .drop("_amount_n")
    )


def customer_activity_stats(orders: DataFrame) -> DataFrame:
    """``customer_order_stats`` over placed orders plus outcome counts over every row, in one
    aggregation per customer: order rows, returned, cancelled and discounted rows."""
    placed = not_cancelled()
    return (
        orders.groupBy("customer_id")
        .agg(
            F.count_if(placed).alias("total_orders"),
            sum_money(F.when(placed, F.col("total_amount"))).alias("lifetime_value"),
            F.count(F.when(placed, F.col("total_amount"))).alias("_amount_n"),
            F.min(F.when(placed, F.col("order_date"))).alias("first_order_date"),
            F.max(F.when(placed, F.col("order_date"))).alias("last_order_date"),
            F.count(F.lit(1)).alias("order_rows"),
            F.sum(is_returned()).cast("bigint").alias("returned_orders"),
            F.sum(is_cancelled()).cast("bigint").alias("cancelled_orders"),
            F.count_if(F.col("discount_percent") > 0).alias("discounted_orders"),
        )
        .withColumn("avg_order_value", mean_money(F.col("lifetime_value"), F.col("_amount_n")))
        .drop("_amount_n")
    )


def customer_base(customers: DataFrame, stats: DataFrame, as_of: str = L.AS_OF) -> DataFrame:
    """Every customer with order statistics; non-buyers get 0 orders and 0.00 value.

    Both sides are one row per customer, so the left join multiplies nothing; Spark picks a
    sort-merge join, or a broadcast when adaptive execution sees a small side.
    """
    return (
        customers.join(stats, "customer_id", "left")
        .withColumn("total_orders", F.coalesce(F.col("total_orders"), F.lit(0).cast("bigint")))
        .withColumn("lifetime_value", F.coalesce(F.col("lifetime_value"), F.lit(0).cast(D22)))
        .withColumn("days_since_last_order", days_until(as_of, "last_order_date"))
    )


def basket_metrics(orders: DataFrame, by: list[str]) -> DataFrame:
    """Orders, mean items, mean order value and subtotal revenue per group."""
    return (
        orders.groupBy(*by)
        .agg(
            F.count(F.lit(1)).alias("order_count"),
            F.sum("quantity").alias("_qty_sum"),
            F.count("quantity").alias("_qty_n"),
            sum_money(F.col("total_amount")).alias("_amount_sum"),
            F.count("total_amount").alias("_amount_n"),
            sum_money(F.col("subtotal")).alias("total_subtotal_revenue"),
        )
        .withColumn("avg_items_per_order", half_up_ratio(F.col("_qty_sum"), F.col("_qty_n"), result_type="decimal(16,2)"))
        .withColumn("avg_order_value", mean_money(F.col("_amount_sum"), F.col("_amount_n")))
        .drop("_qty_sum", "_qty_n", "_amount_sum", "_amount_n")
    )


def outcome_rates(orders: DataFrame, by: list[str]) -> DataFrame:
    """Returned and cancelled orders and their percentages of all orders per group."""
    return (
        orders.groupBy(*by)
        .agg(
            F.count(F.lit(1)).alias("order_count"),
            F.sum(is_returned()).cast("bigint").alias("returned_orders"),
            F.sum(is_cancelled()).cast("bigint").alias("cancelled_orders"),
        )
        .withColumn("return_rate_pct", percent(F.col("returned_orders"), F.col("order_count")))
        .withColumn("cancel_rate_pct", percent(F.col("cancelled_orders"), F.col("order_count")))
    )


def paid_shipping_baseline(orders: DataFrame, free_threshold=L.FREE_SHIPPING_THRESHOLD) -> DataFrame:
    """Mean fee per shipping method over orders that did not qualify for free shipping."""
    paid = orders.filter(~F.coalesce(qualifies_free_shipping(free_threshold), F.lit(False)))
    return (
        paid.groupBy(shipping_or_unknown().alias("shipping_method"))
        .agg(
            F.count(F.lit(1)).alias("paid_orders"),
            F.count("shipping_cost").alias("fee_count"),
            sum_money(F.col("shipping_cost")).alias("fee_sum"),
        )
        .withColumn("avg_paid_shipping", mean_money(F.col("fee_sum"), F.col("fee_count")))
    )


def shipping_pair_totals(orders: DataFrame, free_threshold=L.FREE_SHIPPING_THRESHOLD) -> DataFrame:
    """One pass over the orders per (shipping, payment) pair: outcome counts, free orders,
    and the paid fees' sum and count, from which the method baseline is formed later."""
    free = F.coalesce(qualifies_free_shipping(free_threshold), F.lit(False))
    return orders.groupBy(shipping_or_unknown().alias("shipping_method"), "payment_method").agg(
        F.count(F.lit(1)).alias("order_count"),
        F.sum(is_returned()).cast("bigint").alias("returned_orders"),
        F.sum(is_cancelled()).cast("bigint").alias("cancelled_orders"),
        F.count(F.when(free, 1)).alias("free_shipping_orders"),
        sum_money(F.when(~free, F.col("shipping_cost"))).alias("_fee_sum"),
        F.count(F.when(~free, F.col("shipping_cost"))).alias("_fee_n"),
    )


def with_shipping_subsidy(pairs: DataFrame) -> DataFrame:
    """Add ``est_subsidized_shipping_cost``: free orders times the method's exact mean paid fee.

    The method baseline pools every payment method; it is a window over the small pair
    table. ``free * (sum / n)`` is computed as ``free * sum / n`` and rounded once; a method
    without any paid fee gets NULL.
    """
    by_method = Window.partitionBy("shipping_method")
    fee_sum = F.sum("_fee_sum").over(by_method)
    fee_n = F.sum("_fee_n").over(by_method)
    return pairs.withColumn(
        "est_subsidized_shipping_cost",
        half_up_ratio(F.col("free_shipping_orders") * fee_sum, fee_n, num_scale=2, result_type=D22),
    ).drop("_fee_sum", "_fee_n")


def retention_rate(flagged: DataFrame, by: list[str]) -> DataFrame:
    """Cohort size, retained customers and retention percentage per group."""
    return (
        flagged.groupBy(*by)
        .agg(
            F.count(F.lit(1)).alias("cohort_size"),
            F.sum("retained_within_90d").cast("bigint").alias("retained_customers"),
        )
        .withColumn("retention_rate_90d_pct", percent(F.col("retained_customers"), F.col("cohort_size")))
    )
