"""Whether discounts grow baskets or only cost margin.

Every order row counts here, cancelled ones included: the question is how orders placed
at each discount depth behave, and cancellation is one of the outcomes measured.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwheel.functions import labels as L
from cartwheel.functions import sqltext as Q
from cartwheel.functions.numeric import half_up_ratio, mean_money, percent, sum_money
from cartwheel.operators import aggregates as A
from cartwheel.operators.orders import (
    band_position,
    discount_band,
    discount_or_zero,
    flag,
    is_cancelled,
    is_returned,
    not_cancelled,
)
from cartwheel.operators.ranking import next_in_group, small_report_position
from cartwheel.sources.tables import customers_in, orders_in

DISCOUNT_COLUMNS = [
    "discount_bucket",
    "order_count",
    "avg_items_per_order",
    "avg_order_value",
    "return_rate_pct",
    "cancel_rate_pct",
    "total_subtotal_revenue",
]


def discount_effectiveness(orders: DataFrame, edges=L.DISCOUNT_EDGES) -> DataFrame:
    """Basket size, order value, outcome rates and revenue per discount band, in band order."""
    # basket metrics and outcome rates come from one aggregate, so the orders are read once
    merged = _basket_and_rates(orders.withColumn("discount_bucket", discount_band(edges)))
    labels = L.discount_band_labels(edges)
    return (
        merged.select(*DISCOUNT_COLUMNS)
        .withColumn("_band", band_position("discount_bucket", labels))
        .orderBy("_band", "discount_bucket")
        .drop("_band")
    )


def _basket_and_rates(banded: DataFrame) -> DataFrame:
    return (
        banded.groupBy("discount_bucket")
        .agg(
            F.count(F.lit(1)).alias("order_count"),
            F.sum("quantity").alias("_qty_sum"),
            F.count("quantity").alias("_qty_n"),
            sum_money(F.col("total_amount")).alias("_amount_sum"),
            F.count("total_amount").alias("_amount_n"),
            F.sum(is_returned()).alias("_ret"),
            F.sum(is_cancelled()).alias("_can"),
            sum_money(F.col("subtotal")).alias("total_subtotal_revenue"),
        )
        .withColumn("avg_items_per_order", half_up_ratio(F.col("_qty_sum"), F.col("_qty_n"), result_type="decimal(16,2)"))
        .withColumn("avg_order_value", mean_money(F.col("_amount_sum"), F.col("_amount_n")))
        .withColumn("return_rate_pct", percent(F.col("_ret"), F.col("order_count")))
        .withColumn("cancel_rate_pct", percent(F.col("_can"), F.col("order_count")))
    )


def sort_by_labels(report: DataFrame, col: str, labels) -> DataFrame:
    """Position rows of a small report by a fixed label order; other labels last, by label."""
    return small_report_position(report, [band_position(col, labels), F.col(col)], "position")


def category_discount_matrix(orders: DataFrame, edges=L.DISCOUNT_EDGES) -> DataFrame:
    """Orders, order value and return rate per product category and discount band."""
    banded = orders.withColumn("discount_bucket", discount_band(edges))
    return (
        banded.groupBy("product_category", "discount_bucket")
        .agg(
            F.count(F.lit(1)).alias("order_count"),
            sum_money(F.col("total_amount")).alias("_s"),
            F.count("total_amount").alias("_n"),
            F.sum(is_returned()).alias("_ret"),
        )
        .select(
            "product_category",
            "discount_bucket",
            "order_count",
            mean_money(F.col("_s"), F.col("_n")).alias("avg_order_value"),
            percent(F.col("_ret"), F.col("order_count")).alias("return_rate_pct"),
        )
    )


def discount_usage_by_tier(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """How often and how deeply each loyalty tier buys at a discount.

    Orders take their buyer's tier through an inner join on the customer key; orders of
    unknown accounts drop out. The order side is aggregated per customer first, so the join
    moves one row per customer and a hot account costs nothing extra.
    """
    per_customer = orders.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("_orders"),
        F.sum(flag(F.col("discount_percent") > 0)).alias("_discounted"),
        F.sum(discount_or_zero()).alias("_discount_sum"),
    )
    joined = per_customer.join(customers.select("customer_id", "loyalty_tier"), "customer_id", "inner")
    return (
        joined.groupBy("loyalty_tier")
        .agg(
            F.sum("_orders").alias("order_count"),
            F.sum("_discounted").cast("bigint").alias("discounted_orders"),
            F.sum("_discount_sum").alias("_discount_sum"),
        )
        .withColumn("discounted_share_pct", percent(F.col("discounted_orders"), F.col("order_count")))
        .withColumn(
            "avg_discount_pct",
            half_up_ratio(F.col("_discount_sum"), F.col("order_count"), num_scale=2, result_type="decimal(5,2)"),
        )
        .drop("_discount_sum")
    )


def discount_effect_adjusted(orders: DataFrame, edges=L.DISCOUNT_EDGES) -> DataFrame:
    """Order value, basket size and return rate per discount band, plain and at an equal category
    mix, so that a band full of cheap categories does not pass for a discount effect.

    The adjusted figure is the band's mean within each category, weighted by the category's share
    of all orders (direct standardisation). Only categories sold in every band can be compared, so
    others are left out of both figures. Orders are read once; the rest works on one row per
    category and band.
    """
    known = F.col("product_category").isNotNull() & F.col("quantity").isNotNull() & F.col("total_amount").isNotNull()
    cells = (
        orders.filter(known).withColumn("discount_bucket", discount_band(edges))
        .groupBy("product_category", "discount_bucket")
        .agg(
            F.count(F.lit(1)).alias("n"),
            sum_money(F.col("total_amount")).cast("double").alias("avg_order_value"),
            F.sum("quantity").cast("double").alias("avg_items_per_order"),
            (F.sum(is_returned()) * 100).cast("double").alias("return_rate_pct"),
        )
    )
    bands = cells.groupBy("product_category").agg(F.count("*").alias("_in"), F.sum("n").alias("_category_n"))
    complete = bands.join(cells.agg(F.countDistinct("discount_bucket").alias("_all")), F.col("_in") == F.col("_all"))
    weights = complete.join(complete.agg(F.sum("_category_n").alias("_total")), F.lit(True)).select(
        "product_category", (F.col("_category_n") / F.col("_total")).alias("_weight")
    )
    measures = ["avg_order_value", "avg_items_per_order", "return_rate_pct"]
    columns = []
    for m in measures:
        columns.append((F.sum(m) / F.sum("n")).alias(m))
        columns.append(F.sum(F.col("_weight") * F.col(m) / F.col("n")).alias(f"adjusted_{m}"))
    return cells.join(weights, "product_category").groupBy("discount_bucket").agg(F.sum("n").alias("order_count"), *columns)


def current_versions(orders: DataFrame) -> DataFrame:
    """One row per order with the columns that discount waiting uses, from its latest delivery.

    Of deliveries at the same time the smallest by status, date, customer and discount counts.
    """
    newest = F.struct((-F.unix_micros("recorded_at")).alias("_age"), "order_status", "order_date", "customer_id", "discount_percent")
    return orders.groupBy("order_id").agg(F.min(newest).alias("_row")).select("order_id", "_row.*").drop("_age")


def discount_waiting(orders: DataFrame, customers: DataFrame, edges=L.DISCOUNT_EDGES) -> DataFrame:
    """How soon the next order follows one at each discount band, and how often that one is
    discounted too, per loyalty tier of the buyer.

    A customer's next order may lie in another task than the order itself, so an account with a
    large share of all orders is spread like the rest. Tiers join one row per customer and band.
    """
    placed = current_versions(orders).filter(not_cancelled() & F.col("order_date").isNotNull() & F.col("customer_id").isNotNull())
    used = placed.select("customer_id", "order_date", "order_id", "discount_percent")
    followed = next_in_group(used, "customer_id", ["order_date", "order_id"], ["order_date", "discount_percent"], "_next")
    days = F.datediff("_next.order_date", "order_date")
    per_customer = followed.groupBy("customer_id", discount_band(edges).alias("discount_bucket")).agg(
        F.count(F.lit(1)).alias("order_count"),
        F.count("_next").alias("followed_orders"),
        F.sum(flag(F.col("_next.discount_percent") > 0)).alias("_discounted"),
        F.sum(F.coalesce(days, F.lit(0))).alias("_days"),
    )
    totals = per_customer.join(customers.select("customer_id", "loyalty_tier"), "customer_id").groupBy("loyalty_tier", "discount_bucket").agg(
        *[F.sum(c).alias(c) for c in ("order_count", "followed_orders", "_discounted", "_days")]
    )
    return totals.select(
        "loyalty_tier", "discount_bucket", "order_count", "followed_orders",
        percent(F.col("_discounted"), F.col("followed_orders")).alias("next_discounted_pct"),
        half_up_ratio(F.col("_days"), F.col("followed_orders"), result_type="decimal(12,2)").alias("avg_days_to_next"),
    )


# ---------------------------------------------------------------------------------------
# Jobs over a folder of tables


def run_discount_bucket(spark: SparkSession, data_dir: str) -> DataFrame:
    return orders_in(spark, data_dir).select("order_id", "discount_percent", discount_band().alias("discount_bucket"))


def run_discount_effectiveness(spark: SparkSession, data_dir: str) -> DataFrame:
    return discount_effectiveness(orders_in(spark, data_dir))


def run_basket_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.basket_metrics(orders_in(spark, data_dir), ["product_category"]).select(
        "product_category", "order_count", "avg_items_per_order", "avg_order_value", "total_subtotal_revenue"
    )


def run_outcome_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.outcome_rates(orders_in(spark, data_dir), ["payment_method"])


def run_sort_by_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    report = discount_effectiveness(orders_in(spark, data_dir)).select("discount_bucket", "order_count")
    return sort_by_labels(report, "discount_bucket", L.discount_band_labels()).orderBy("position")


def run_category_discount_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    return category_discount_matrix(orders_in(spark, data_dir))


def run_discount_usage_by_tier(spark: SparkSession, data_dir: str) -> DataFrame:
    return discount_usage_by_tier(orders_in(spark, data_dir), customers_in(spark, data_dir))


def run_discount_effect_adjusted(spark: SparkSession, data_dir: str) -> DataFrame:
    return discount_effect_adjusted(orders_in(spark, data_dir))


def run_discount_waiting(spark: SparkSession, data_dir: str) -> DataFrame:
    return discount_waiting(orders_in(spark, data_dir), customers_in(spark, data_dir))


# ---------------------------------------------------------------------------------------
# Reference SQL (DuckDB) stating what the jobs return

DISCOUNT_BUCKET_SQL = f"SELECT order_id, discount_percent, {Q.DISCOUNT_BAND} AS discount_bucket FROM purchases"

DISCOUNT_EFFECTIVENESS_SQL = f"""
SELECT discount_bucket, COUNT(*) AS order_count,
       {Q.half_up('SUM(quantity)', 'COUNT(quantity)')} AS avg_items_per_order,
       {Q.mean_money('SUM(total_amount)', 'COUNT(total_amount)')} AS avg_order_value,
       {Q.pct("COUNT(*) FILTER (WHERE order_status = 'Returned')", 'COUNT(*)')} AS return_rate_pct,
       {Q.pct("COUNT(*) FILTER (WHERE order_status = 'Cancelled')", 'COUNT(*)')} AS cancel_rate_pct,
       CAST(SUM(subtotal) AS DECIMAL(22,2)) AS total_subtotal_revenue
FROM (SELECT *, {Q.DISCOUNT_BAND} AS discount_bucket FROM purchases)
GROUP BY discount_bucket
ORDER BY CASE discount_bucket WHEN 'No Discount' THEN 1 WHEN 'Low (1-10%)' THEN 2
                              WHEN 'Medium (11-20%)' THEN 3 ELSE 4 END
"""

BASKET_METRICS_SQL = f"""
SELECT product_category, COUNT(*) AS order_count,
       {Q.half_up('SUM(quantity)', 'COUNT(quantity)')} AS avg_items_per_order,
       {Q.mean_money('SUM(total_amount)', 'COUNT(total_amount)')} AS avg_order_value,
       CAST(SUM(subtotal) AS DECIMAL(22,2)) AS total_subtotal_revenue
FROM purchases GROUP BY 1
"""

OUTCOME_RATES_SQL = f"""
SELECT payment_method, COUNT(*) AS order_count,
       COUNT(*) FILTER (WHERE order_status = 'Returned') AS returned_orders,
       COUNT(*) FILTER (WHERE order_status = 'Cancelled') AS cancelled_orders,
       {Q.pct("COUNT(*) FILTER (WHERE order_status = 'Returned')", 'COUNT(*)')} AS return_rate_pct,
       {Q.pct("COUNT(*) FILTER (WHERE order_status = 'Cancelled')", 'COUNT(*)')} AS cancel_rate_pct
FROM purchases GROUP BY 1
"""

SORT_BY_LABELS_SQL = f"""
SELECT discount_bucket, order_count,
       ROW_NUMBER() OVER (ORDER BY CASE discount_bucket WHEN 'No Discount' THEN 1 WHEN 'Low (1-10%)' THEN 2
                              WHEN 'Medium (11-20%)' THEN 3 WHEN 'High (21%+)' THEN 4 ELSE 5 END, discount_bucket) AS position
FROM ({DISCOUNT_EFFECTIVENESS_SQL}) ORDER BY position
"""

CATEGORY_DISCOUNT_MATRIX_SQL = f"""
SELECT product_category, discount_bucket, COUNT(*) AS order_count,
       {Q.mean_money('SUM(total_amount)', 'COUNT(total_amount)')} AS avg_order_value,
       {Q.pct("COUNT(*) FILTER (WHERE order_status = 'Returned')", 'COUNT(*)')} AS return_rate_pct
FROM (SELECT *, {Q.DISCOUNT_BAND} AS discount_bucket FROM purchases)
GROUP BY 1, 2
"""

DISCOUNT_USAGE_BY_TIER_SQL = f"""
SELECT c.loyalty_tier, COUNT(*) AS order_count,
       COUNT(*) FILTER (WHERE o.discount_percent > 0) AS discounted_orders,
       {Q.pct('COUNT(*) FILTER (WHERE o.discount_percent > 0)', 'COUNT(*)')} AS discounted_share_pct,
       {Q.half_up('SUM(coalesce(o.discount_percent, 0))', 'COUNT(*)', num_scale=2, type_='DECIMAL(5,2)')} AS avg_discount_pct
FROM purchases o JOIN shoppers c ON o.customer_id = c.customer_id
GROUP BY 1
"""

DISCOUNT_EFFECT_ADJUSTED_SQL = f"""
WITH o AS (SELECT *, {Q.DISCOUNT_BAND} AS discount_bucket FROM purchases
           WHERE product_category IS NOT NULL AND quantity IS NOT NULL AND total_amount IS NOT NULL),
k AS (SELECT product_category FROM o GROUP BY 1
      HAVING COUNT(DISTINCT discount_bucket) = (SELECT COUNT(DISTINCT discount_bucket) FROM o)),
r AS (SELECT * FROM o WHERE product_category IN (FROM k)),
w AS (SELECT product_category, COUNT(*) / (SELECT COUNT(*) FROM r) AS weight FROM r GROUP BY 1),
c AS (SELECT discount_bucket, product_category, AVG(total_amount) AS v, AVG(quantity) AS q,
             100 * AVG(CASE WHEN order_status = 'Returned' THEN 1.0 ELSE 0.0 END) AS t FROM r GROUP BY 1, 2),
a AS (SELECT discount_bucket, SUM(weight * v) AS v, SUM(weight * q) AS q, SUM(weight * t) AS t
      FROM c JOIN w USING (product_category) GROUP BY 1)
SELECT r.discount_bucket, COUNT(*) AS order_count, AVG(total_amount) AS avg_order_value, any_value(a.v) AS adjusted_avg_order_value,
       AVG(quantity) AS avg_items_per_order, any_value(a.q) AS adjusted_avg_items_per_order,
       100 * AVG(CASE WHEN order_status = 'Returned' THEN 1.0 ELSE 0.0 END) AS return_rate_pct,
       any_value(a.t) AS adjusted_return_rate_pct
FROM r JOIN a USING (discount_bucket) GROUP BY 1
"""

DISCOUNT_WAITING_SQL = f"""
WITH v AS (SELECT * FROM purchases QUALIFY ROW_NUMBER() OVER (
             PARTITION BY order_id ORDER BY recorded_at DESC, order_status NULLS FIRST, order_date NULLS FIRST,
             customer_id NULLS FIRST, discount_percent NULLS FIRST) = 1),
o AS (SELECT v.*, s.loyalty_tier, {Q.DISCOUNT_BAND} AS discount_bucket FROM v JOIN shoppers s USING (customer_id)
      WHERE {Q.NOT_CANCELLED} AND order_date IS NOT NULL),
n AS (SELECT *, lead(order_date) OVER w AS next_date, lead(discount_percent) OVER w AS next_discount
      FROM o WINDOW w AS (PARTITION BY customer_id ORDER BY order_date, order_id))
SELECT loyalty_tier, discount_bucket, COUNT(*) AS order_count, COUNT(next_date) AS followed_orders,
       {Q.pct('COUNT(*) FILTER (WHERE next_discount > 0)', 'COUNT(next_date)')} AS next_discounted_pct,
       {Q.half_up('coalesce(SUM(next_date - order_date), 0)', 'COUNT(next_date)', type_='DECIMAL(12,2)')} AS avg_days_to_next
FROM n GROUP BY 1, 2
"""
