"""Further views of shop activity: monthly KPIs, geography, repeat buying, buyer skew and a
wide per-customer profile.

Where orders meet customers, orders are first aggregated per customer (or per customer and
day), so a join or window never holds one account's whole history in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cartwheel.functions import labels as L
from cartwheel.functions import sqltext as Q
from cartwheel.functions.dates import month_start
from cartwheel.functions.numeric import half_up_ratio, mean_money, percent, sum_money
from cartwheel.operators.orders import exclude_cancelled, flag, is_cancelled, is_returned, not_cancelled
from cartwheel.plans.customer_value import customer_segments
from cartwheel.plans.retention import cohort_second_order
from cartwheel.sources.tables import customers_in, orders_in

D22 = "decimal(22,2)"


def monthly_kpi_summary(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """One line per month: order rows, cancellations, returns, placed revenue and value, signups."""
    placed = not_cancelled()
    kpis = (
        orders.filter(F.col("order_date").isNotNull())
        .groupBy(month_start("order_date").alias("month"))
        .agg(
            F.count(F.lit(1)).alias("order_rows"),
            F.sum(is_cancelled()).cast("bigint").alias("cancelled_rows"),
            F.sum(is_returned()).cast("bigint").alias("returned_rows"),
            sum_money(F.when(placed, F.col("subtotal"))).alias("gross_revenue"),
            sum_money(F.when(placed, F.col("total_amount"))).alias("_s"),
            F.count(F.when(placed, F.col("total_amount"))).alias("_n"),
        )
        .withColumn("avg_order_value", mean_money(F.col("_s"), F.col("_n")))
        .drop("_s", "_n")
    )
    signups = (
        customers.filter(F.col("signup_date").isNotNull())
        .groupBy(month_start("signup_date").alias("month"))
        .agg(F.count(F.lit(1)).alias("new_signups"))
    )
    zero = F.lit(0).cast("bigint")
    return kpis.join(signups, "month", "full_outer").select(
        "month",
        F.coalesce("order_rows", zero).alias("order_rows"),
        F.coalesce("cancelled_rows", zero).alias("cancelled_rows"),
        F.coalesce("returned_rows", zero).alias("returned_rows"),
        F.col("gross_revenue").cast(D22).alias("gross_revenue"),
        "avg_order_value",
        F.coalesce("new_signups", zero).alias("new_signups"),
    )


def state_category_revenue(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Placed orders and revenue per customer state and category (known accounts only)."""
    per_customer = (
        exclude_cancelled(orders)
        .groupBy("customer_id", "product_category")
        .agg(F.count(F.lit(1)).alias("_n"), sum_money(F.col("subtotal")).alias("_s"))
    )
    joined = per_customer.join(customers.select("customer_id", "state"), "customer_id", "inner")
    return joined.groupBy("state", "product_category").agg(
        F.sum("_n").cast("bigint").alias("order_count"),
        F.sum("_s").cast(D22).alias("gross_revenue"),
    )


def repeat_purchase_gaps(orders: DataFrame) -> DataFrame:
    """Per repeat buyer: orders, first and last date, mean gap and longest gap in days.

    The longest gap only needs each customer's distinct order days, so rows are first
    reduced to (customer, day); the gap window then sees at most one row per day.
    """
    placed = exclude_cancelled(orders).filter(F.col("customer_id").isNotNull() & F.col("order_date").isNotNull())
    days = placed.groupBy("customer_id", "order_date").agg(F.count(F.lit(1)).alias("_rows"))
    w = Window.partitionBy("customer_id").orderBy("order_date")
    gaps = days.withColumn("_gap", F.datediff(F.col("order_date"), F.lag("order_date").over(w)))
    out = gaps.groupBy("customer_id").agg(
        F.sum("_rows").cast("bigint").alias("order_rows"),
        F.min("order_date").alias("first_order_date"),
        F.max("order_date").alias("last_order_date"),
        F.coalesce(F.max("_gap"), F.lit(0)).cast("int").alias("max_gap_days"),
    )
    span = F.datediff(F.col("last_order_date"), F.col("first_order_date"))
    return out.filter(F.col("order_rows") >= 2).select(
        "customer_id",
        "order_rows",
        "first_order_date",
        "last_order_date",
        half_up_ratio(span, F.col("order_rows") - 1, result_type="decimal(12,2)").alias("mean_gap_days"),
        "max_gap_days",
    )


def new_vs_repeat_revenue(orders: DataFrame) -> DataFrame:
    """Per month, rows and revenue of customers' first orders against their repeat orders.

    A customer's first order is the smallest (date with unknown dates first, order id), and of
    its deliveries the one with the smallest subtotal, so that every run takes the same; it
    is found with a per-customer ``min_by`` aggregate, and repeat figures are the month
    totals less the first-order figures, so no per-customer window is needed.
    """
    placed = exclude_cancelled(orders).filter(F.col("customer_id").isNotNull())
    key = F.struct(F.col("order_date").isNotNull(), F.col("order_date"), F.col("order_id"), F.col("subtotal"))
    firsts = placed.groupBy("customer_id").agg(
        F.min_by(F.struct(month_start("order_date").alias("m"), F.col("subtotal").alias("s")), key).alias("f")
    )
    first_by_month = firsts.groupBy(F.col("f.m").alias("order_month")).agg(
        F.count(F.lit(1)).alias("first_order_rows"),
        F.sum("f.s").alias("_first_rev"),
    )
    totals = placed.groupBy(month_start("order_date").alias("order_month")).agg(
        F.count(F.lit(1)).alias("_rows"), sum_money(F.col("subtotal")).alias("_rev")
    )
    zero = F.lit(0).cast(D22)
    joined = totals.join(first_by_month, totals["order_month"].eqNullSafe(first_by_month["order_month"]), "left")
    first_rows = F.coalesce(first_by_month["first_order_rows"], F.lit(0).cast("bigint"))
    first_rev = F.coalesce(F.col("_first_rev"), zero)
    return joined.select(
        totals["order_month"].alias("order_month"),
        first_rows.alias("first_order_rows"),
        (F.col("_rows") - first_rows).alias("repeat_rows"),
        first_rev.cast(D22).alias("first_order_revenue"),
        (F.coalesce(F.col("_rev"), zero) - first_rev).cast(D22).alias("repeat_revenue"),
    )


def top_customers_by_orders(orders: DataFrame, k: int = 10) -> DataFrame:
    """The k accounts with the most order rows and their share of all rows.

    The total row count is a scalar subquery; the ranking is a top-k, planned as a
    per-partition top-k followed by a merge of k rows per task.
    """
    total = orders.select(F.count(F.lit(1))).scalar()
    counts = orders.filter(F.col("customer_id").isNotNull()).groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("order_rows")
    )
    top = counts.orderBy(F.col("order_rows").desc(), F.col("customer_id").asc()).limit(k)
    return top.select(
        "customer_id",
        "order_rows",
        percent(F.col("order_rows"), total).alias("share_pct"),
        F.row_number().over(Window.orderBy(F.col("order_rows").desc(), F.col("customer_id").asc())).alias("position"),
    )


def customer_profile_360(customers: DataFrame, orders: DataFrame, as_of: str = L.AS_OF) -> DataFrame:
    """One wide row per customer: value and labels, cohort retention and order outcomes.

    Placed-order statistics and outcome counts come from one aggregation per customer.
    """
    from cartwheel.operators.aggregates import customer_activity_stats

    segs = customer_segments(customers, orders, as_of, stats=customer_activity_stats(orders))
    cohort = cohort_second_order(customers.select("customer_id", "signup_date", "marketing_channel"), orders).select(
        "customer_id", "cohort_month", "retained_within_90d"
    )
    zero = F.lit(0).cast("bigint")
    return segs.join(cohort, "customer_id", "left").select(
        "customer_id", "lifetime_value", "spend_segment", "lifecycle_status", "tier_mismatch_flag",
        "cohort_month", "retained_within_90d",
        *[F.coalesce(c, zero).alias(c) for c in ("order_rows", "returned_orders", "cancelled_orders", "discounted_orders")],
    )


# ---------------------------------------------------------------------------------------
# Jobs over a folder of tables


def run_scan_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    return customers_in(spark, data_dir)


def run_monthly_kpi_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return monthly_kpi_summary(orders_in(spark, data_dir), customers_in(spark, data_dir))


def run_state_category_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    return state_category_revenue(orders_in(spark, data_dir), customers_in(spark, data_dir))


def run_repeat_purchase_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    return repeat_purchase_gaps(orders_in(spark, data_dir))


def run_new_vs_repeat_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    return new_vs_repeat_revenue(orders_in(spark, data_dir))


def run_top_customers_by_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    return top_customers_by_orders(orders_in(spark, data_dir))


def run_customer_profile_360(spark: SparkSession, data_dir: str) -> DataFrame:
    return customer_profile_360(customers_in(spark, data_dir), orders_in(spark, data_dir))


# ---------------------------------------------------------------------------------------
# Reference SQL (DuckDB) stating what the jobs return

SCAN_CUSTOMERS_SQL = "SELECT customer_id, first_name, last_name, loyalty_tier, state, marketing_channel, signup_date, age FROM shoppers"

MONTHLY_KPI_SUMMARY_SQL = f"""
WITH k AS (
  SELECT {Q.month('order_date')} AS month, COUNT(*) AS order_rows,
         COUNT(*) FILTER (WHERE order_status = 'Cancelled') AS cancelled_rows,
         COUNT(*) FILTER (WHERE order_status = 'Returned') AS returned_rows,
         CAST(SUM(subtotal) FILTER (WHERE {Q.NOT_CANCELLED}) AS DECIMAL(22,2)) AS gross_revenue,
         {Q.mean_money(f'SUM(total_amount) FILTER (WHERE {Q.NOT_CANCELLED})', f'COUNT(total_amount) FILTER (WHERE {Q.NOT_CANCELLED})')} AS avg_order_value
  FROM purchases WHERE order_date IS NOT NULL GROUP BY 1),
s AS (SELECT {Q.month('signup_date')} AS month, COUNT(*) AS new_signups FROM shoppers
      WHERE signup_date IS NOT NULL GROUP BY 1)
SELECT coalesce(k.month, s.month) AS month, coalesce(k.order_rows, 0) AS order_rows,
       coalesce(k.cancelled_rows, 0) AS cancelled_rows, coalesce(k.returned_rows, 0) AS returned_rows,
       k.gross_revenue, k.avg_order_value, coalesce(s.new_signups, 0) AS new_signups
FROM k FULL OUTER JOIN s ON k.month = s.month
"""

STATE_CATEGORY_REVENUE_SQL = f"""
SELECT c.state, o.product_category, COUNT(*) AS order_count, CAST(SUM(o.subtotal) AS DECIMAL(22,2)) AS gross_revenue
FROM purchases o JOIN shoppers c ON o.customer_id = c.customer_id
WHERE o.{Q.NOT_CANCELLED.replace(' AND order_status', ' AND o.order_status')}
GROUP BY 1, 2
"""

REPEAT_PURCHASE_GAPS_SQL = f"""
WITH p AS (SELECT customer_id, order_date FROM purchases
           WHERE {Q.NOT_CANCELLED} AND customer_id IS NOT NULL AND order_date IS NOT NULL),
g AS (SELECT customer_id, order_date,
             order_date - LAG(order_date) OVER (PARTITION BY customer_id ORDER BY order_date) AS gap FROM p)
SELECT customer_id, COUNT(*) AS order_rows, MIN(order_date) AS first_order_date, MAX(order_date) AS last_order_date,
       {Q.half_up('MAX(order_date) - MIN(order_date)', 'COUNT(*) - 1', type_='DECIMAL(12,2)')} AS mean_gap_days,
       CAST(coalesce(MAX(gap), 0) AS INTEGER) AS max_gap_days
FROM g GROUP BY 1 HAVING COUNT(*) >= 2
"""

NEW_VS_REPEAT_REVENUE_SQL = f"""
WITH s AS (SELECT {Q.month('order_date')} AS order_month, subtotal,
                  ROW_NUMBER() OVER (PARTITION BY customer_id ORDER BY order_date NULLS FIRST, order_id) AS seq
           FROM purchases WHERE {Q.NOT_CANCELLED} AND customer_id IS NOT NULL)
SELECT order_month, COUNT(*) FILTER (WHERE seq = 1) AS first_order_rows,
       COUNT(*) FILTER (WHERE seq > 1) AS repeat_rows,
       CAST(coalesce(SUM(subtotal) FILTER (WHERE seq = 1), 0) AS DECIMAL(22,2)) AS first_order_revenue,
       CAST(coalesce(SUM(subtotal) FILTER (WHERE seq > 1), 0) AS DECIMAL(22,2)) AS repeat_revenue
FROM s GROUP BY 1
"""

TOP_CUSTOMERS_BY_ORDERS_SQL = f"""
WITH c AS (SELECT customer_id, COUNT(*) AS order_rows FROM purchases WHERE customer_id IS NOT NULL GROUP BY 1)
SELECT customer_id, order_rows, {Q.pct('order_rows', '(SELECT COUNT(*) FROM purchases)')} AS share_pct,
       CAST(ROW_NUMBER() OVER (ORDER BY order_rows DESC, customer_id) AS INTEGER) AS position
FROM c ORDER BY order_rows DESC, customer_id LIMIT 10
"""

def _profile_sql() -> str:
    from cartwheel.plans.customer_value import _LABELLED_SQL
    from cartwheel.plans.retention import _FLAGGED_SQL

    return f"""
WITH s AS ({_LABELLED_SQL}), f AS ({_FLAGGED_SQL}),
o AS (SELECT customer_id, COUNT(*) AS order_rows,
             COUNT(*) FILTER (WHERE order_status = 'Returned') AS returned_orders,
             COUNT(*) FILTER (WHERE order_status = 'Cancelled') AS cancelled_orders,
             COUNT(*) FILTER (WHERE discount_percent > 0) AS discounted_orders
      FROM purchases GROUP BY 1)
SELECT s.customer_id, s.lifetime_value, s.spend_segment, s.lifecycle_status, s.tier_mismatch_flag,
       f.cohort_month, f.retained_within_90d,
       coalesce(o.order_rows, 0) AS order_rows, coalesce(o.returned_orders, 0) AS returned_orders,
       coalesce(o.cancelled_orders, 0) AS cancelled_orders, coalesce(o.discounted_orders, 0) AS discounted_orders
FROM s LEFT JOIN f ON s.customer_id = f.customer_id LEFT JOIN o ON s.customer_id = o.customer_id
"""


CUSTOMER_PROFILE_360_SQL = _profile_sql()
