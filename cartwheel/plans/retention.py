"""What share of new customers place a second order within 90 days of signing up.

The clock starts at signup. A customer's orders are the placed (non-cancelled) order rows,
numbered by date (unknown dates first) and order id; the second one decides retention.
Every customer is in the denominator, buyers or not.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cartwheel.functions import labels as L
from cartwheel.functions import sqltext as Q
from cartwheel.functions.dates import month_start
from cartwheel.functions.numeric import mean_money, percent, sum_money
from cartwheel.operators import aggregates as A
from cartwheel.operators.orders import exclude_cancelled, flag, not_cancelled
from cartwheel.operators.ranking import group_sequence, nth_in_group
from cartwheel.sources.tables import customers_in, orders_in

SEQUENCE_ORDER = ["order_date", "order_id"]
CURVE_DAYS = (30, 60, 90, 180)
VALUE_CURVE_DAYS = (30, 90, 180, 365)


def signup_cohort(customers: DataFrame) -> DataFrame:
    """Add ``cohort_month``, the first day of the signup month."""
    return customers.withColumn("cohort_month", month_start("signup_date"))


def order_sequence(orders: DataFrame) -> DataFrame:
    """Number each customer's placed orders 1, 2, ... by date, then order id.

    Numbering spreads a customer holding a large share of the feed over many tasks.
    """
    placed = exclude_cancelled(orders).select("order_id", "customer_id", "order_date")
    return group_sequence(placed, "customer_id", SEQUENCE_ORDER, "order_seq")


def nth_order(orders: DataFrame, n: int = 2) -> DataFrame:
    """Each customer's n-th placed order (id and date)."""
    placed = exclude_cancelled(orders).select("customer_id", "order_id", "order_date")
    return nth_in_group(placed, "customer_id", SEQUENCE_ORDER, n)


def within_days(second: str, start: str, days: int):
    """Second order known, start known, and second on or before start + days."""
    return flag(F.col(second).isNotNull() & F.col(start).isNotNull() & (F.col(second) <= F.date_add(F.col(start), days)))


def cohort_second_order(customers: DataFrame, orders: DataFrame, days: int = L.RETENTION_DAYS) -> DataFrame:
    """Every customer with cohort month, second order date and the retention flag."""
    second = nth_order(orders, 2).select("customer_id", F.col("order_date").alias("second_order_date"))
    return (
        signup_cohort(customers)
        .join(second, "customer_id", "left")
        .withColumn("retained_within_90d", within_days("second_order_date", "signup_date", days))
    )


def cohort_retention(customers: DataFrame, orders: DataFrame, days: int = L.RETENTION_DAYS) -> DataFrame:
    """Retention per signup month and channel, by month then best rate first."""
    flagged = cohort_second_order(customers, orders, days)
    return A.retention_rate(flagged, ["cohort_month", "marketing_channel"]).orderBy(
        F.col("cohort_month").asc_nulls_first(),
        F.col("retention_rate_90d_pct").desc(),
        F.col("marketing_channel").asc_nulls_first(),
    )


def mature_cohort_retention(customers: DataFrame, orders: DataFrame, as_of: str = L.AS_OF, days: int = L.RETENTION_DAYS) -> DataFrame:
    """Retention per signup month and channel over customers whose ``days`` have passed by
    ``as_of``; the rest are counted in ``cohort_size`` but neither as retained nor as lost."""
    mature = F.coalesce(F.date_add("signup_date", days) <= F.lit(as_of).cast("date"), F.lit(False))
    flagged = cohort_second_order(customers, orders, days).withColumn("_mature", flag(mature))
    sums = flagged.groupBy("cohort_month", "marketing_channel").agg(
        F.count(F.lit(1)).alias("cohort_size"),
        F.sum("_mature").cast("bigint").alias("mature_customers"),
        F.sum(F.col("_mature") * F.col("retained_within_90d")).cast("bigint").alias("retained_customers"),
    )
    return sums.withColumn("retention_rate_90d_pct", percent(F.col("retained_customers"), F.col("mature_customers")))


def retention_overall(cohorts: DataFrame) -> DataFrame:
    """Pooled retention over all cohort rows; exactly one row."""
    return cohorts.agg(
        F.sum("cohort_size").cast("bigint").alias("cohort_size"),
        F.sum("retained_customers").cast("bigint").alias("retained_customers"),
    ).withColumn("retention_rate_90d_pct", percent(F.col("retained_customers"), F.col("cohort_size")))


def retention_by_channel(cohorts: DataFrame) -> DataFrame:
    """Pooled retention per channel over all months; counts are summed, rates never averaged."""
    return (
        cohorts.groupBy("marketing_channel")
        .agg(
            F.sum("cohort_size").cast("bigint").alias("cohort_size"),
            F.sum("retained_customers").cast("bigint").alias("retained_customers"),
        )
        .withColumn("retention_rate_90d_pct", percent(F.col("retained_customers"), F.col("cohort_size")))
    )


def channel_retention_gap(by_channel: DataFrame) -> DataFrame:
    """Each channel's gap to the best channel and to the overall rate, in points.

    The overall rate pools the channel rows; the channel table is small, so both come from
    windows over it.
    """
    whole = Window.partitionBy()
    overall = percent(F.sum("retained_customers").over(whole), F.sum("cohort_size").over(whole))
    rate = F.col("retention_rate_90d_pct")
    return by_channel.select(
        "marketing_channel",
        "retention_rate_90d_pct",
        (F.max(rate).over(whole) - rate).cast("decimal(6,2)").alias("gap_to_best_pts"),
        (rate - overall).cast("decimal(6,2)").alias("gap_to_overall_pts"),
    )


def cohort_retention_curve(flagged: DataFrame, days=CURVE_DAYS) -> DataFrame:
    """Per signup month, customers whose second order came within each number of days."""
    aggs = [F.count(F.lit(1)).alias("cohort_size")]
    for d in days:
        aggs.append(F.sum(within_days("second_order_date", "signup_date", d)).cast("bigint").alias(f"retained_{d}d"))
    return flagged.groupBy("cohort_month").agg(*aggs)


def cohort_value_curve(customers: DataFrame, orders: DataFrame, days=VALUE_CURVE_DAYS) -> DataFrame:
    """Per signup month and marketing channel: cohort size and the placed revenue (order
    subtotals) its customers brought within each number of days of signup, in total and per
    customer, so channels can be compared by value as well as by second orders.

    As in the retention rule, an order counts toward a horizon when it is dated on or
    before signup + days; undated orders and customers without a signup date count toward
    no horizon, and every customer, buyer or not, is in the cohort size.

    Orders are first summed per customer and day, which collapses a customer holding a
    large share of the feed before the join to customers; the cohort sizes and the revenue
    then meet in one aggregation over a union, so no second join is needed.
    """
    daily = (
        orders.filter(not_cancelled() & F.col("order_date").isNotNull())
        .groupBy("customer_id", "order_date")
        .agg(F.sum((F.col("subtotal") * F.lit(100)).cast("bigint")).alias("cents"))
    )
    members = signup_cohort(customers).select("customer_id", "signup_date", "cohort_month", "marketing_channel")
    dated = members.filter(F.col("signup_date").isNotNull())
    revenue = daily.join(dated, "customer_id").select(
        "cohort_month",
        "marketing_channel",
        F.lit(0).alias("member"),
        *[
            F.when(F.col("order_date") <= F.date_add("signup_date", d), F.col("cents")).otherwise(F.lit(0)).alias(f"c{d}")
            for d in days
        ],
    )
    sizes = members.select("cohort_month", "marketing_channel", F.lit(1).alias("member"),
                           *[F.lit(0).cast("bigint").alias(f"c{d}") for d in days])
    agg = sizes.unionByName(revenue).groupBy("cohort_month", "marketing_channel").agg(
        F.sum("member").cast("bigint").alias("customers"),
        *[F.sum(f"c{d}").alias(f"c{d}") for d in days],
    )
    dollars = {d: (F.col(f"c{d}").cast("decimal(20,0)") * F.lit(Decimal("0.01"))).cast("decimal(22,2)") for d in days}
    return agg.select(
        "cohort_month",
        "marketing_channel",
        "customers",
        *[dollars[d].alias(f"revenue_{d}d") for d in days],
        *[mean_money(dollars[d], F.col("customers")).alias(f"revenue_per_customer_{d}d") for d in days],
    )


# ---------------------------------------------------------------------------------------
# Jobs over a folder of tables


def _flagged(spark: SparkSession, data_dir: str) -> DataFrame:
    return cohort_second_order(customers_in(spark, data_dir), orders_in(spark, data_dir))


def _cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    return cohort_retention(customers_in(spark, data_dir), orders_in(spark, data_dir))


def run_signup_cohort(spark: SparkSession, data_dir: str) -> DataFrame:
    return signup_cohort(customers_in(spark, data_dir)).select("customer_id", "marketing_channel", "signup_date", "cohort_month")


def run_order_sequence(spark: SparkSession, data_dir: str) -> DataFrame:
    return order_sequence(orders_in(spark, data_dir)).select("order_id", "customer_id", "order_date", "order_seq")


def run_nth_order(spark: SparkSession, data_dir: str) -> DataFrame:
    return nth_order(orders_in(spark, data_dir), 2).select("customer_id", "order_id", "order_date")


def run_retained_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    return _flagged(spark, data_dir).select("customer_id", "signup_date", "second_order_date", "retained_within_90d")


def run_cohort_second_order(spark: SparkSession, data_dir: str) -> DataFrame:
    return _flagged(spark, data_dir).select(
        "customer_id", "cohort_month", "marketing_channel", "signup_date", "second_order_date", "retained_within_90d"
    )


def run_retention_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.retention_rate(_flagged(spark, data_dir), ["cohort_month"])


def run_mature_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    return mature_cohort_retention(customers_in(spark, data_dir), orders_in(spark, data_dir))


def run_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    return _cohorts(spark, data_dir)


def run_retention_overall(spark: SparkSession, data_dir: str) -> DataFrame:
    return retention_overall(_cohorts(spark, data_dir))


def run_retention_by_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    return retention_by_channel(_cohorts(spark, data_dir))


def run_channel_retention_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    return channel_retention_gap(retention_by_channel(_cohorts(spark, data_dir)))


def run_cohort_retention_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    return cohort_retention_curve(_flagged(spark, data_dir))


def run_cohort_value_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    return cohort_value_curve(customers_in(spark, data_dir), orders_in(spark, data_dir))


# ---------------------------------------------------------------------------------------
# Reference SQL (DuckDB) stating what the jobs return

SIGNUP_COHORT_SQL = f"SELECT customer_id, marketing_channel, signup_date, {Q.month('signup_date')} AS cohort_month FROM shoppers"

ORDER_SEQUENCE_SQL = f"""
SELECT order_id, customer_id, order_date,
       CAST(ROW_NUMBER() OVER (PARTITION BY customer_id ORDER BY order_date NULLS FIRST, order_id NULLS FIRST) AS INTEGER) AS order_seq
FROM purchases WHERE {Q.NOT_CANCELLED}
"""

NTH_ORDER_SQL = f"SELECT customer_id, order_id, order_date FROM ({ORDER_SEQUENCE_SQL}) WHERE order_seq = 2"

_FLAGGED_SQL = f"""
SELECT c.customer_id, {Q.month('c.signup_date')} AS cohort_month, c.marketing_channel, c.signup_date,
       s.order_date AS second_order_date,
       CASE WHEN s.order_date IS NOT NULL AND c.signup_date IS NOT NULL
                 AND s.order_date <= c.signup_date + INTERVAL 90 DAY THEN 1 ELSE 0 END AS retained_within_90d
FROM shoppers c LEFT JOIN ({NTH_ORDER_SQL}) s ON c.customer_id = s.customer_id
"""

RETAINED_FLAG_SQL = f"SELECT customer_id, signup_date, second_order_date, retained_within_90d FROM ({_FLAGGED_SQL})"

COHORT_SECOND_ORDER_SQL = f"""
SELECT customer_id, cohort_month, marketing_channel, signup_date, second_order_date, retained_within_90d
FROM ({_FLAGGED_SQL})
"""

RETENTION_RATE_SQL = f"""
SELECT cohort_month, COUNT(*) AS cohort_size, CAST(SUM(retained_within_90d) AS BIGINT) AS retained_customers,
       {Q.pct('SUM(retained_within_90d)', 'COUNT(*)')} AS retention_rate_90d_pct
FROM ({_FLAGGED_SQL}) GROUP BY 1
"""

COHORT_RETENTION_SQL = f"""
SELECT cohort_month, marketing_channel, COUNT(*) AS cohort_size,
       CAST(SUM(retained_within_90d) AS BIGINT) AS retained_customers,
       {Q.pct('SUM(retained_within_90d)', 'COUNT(*)')} AS retention_rate_90d_pct
FROM ({_FLAGGED_SQL}) GROUP BY 1, 2
ORDER BY cohort_month NULLS FIRST, retention_rate_90d_pct DESC, marketing_channel NULLS FIRST
"""

MATURE_COHORT_RETENTION_SQL = f"""
WITH m AS (SELECT *, coalesce(signup_date + 90 <= DATE '2025-12-31', false) AS mature FROM ({_FLAGGED_SQL}))
SELECT cohort_month, marketing_channel, COUNT(*) AS cohort_size, COUNT(*) FILTER (WHERE mature) AS mature_customers,
       COUNT(*) FILTER (WHERE mature AND retained_within_90d = 1) AS retained_customers,
       {Q.pct('COUNT(*) FILTER (WHERE mature AND retained_within_90d = 1)', 'COUNT(*) FILTER (WHERE mature)')} AS retention_rate_90d_pct
FROM m GROUP BY 1, 2
"""

RETENTION_OVERALL_SQL = f"""
SELECT CAST(SUM(cohort_size) AS BIGINT) AS cohort_size, CAST(SUM(retained_customers) AS BIGINT) AS retained_customers,
       {Q.pct('SUM(retained_customers)', 'SUM(cohort_size)')} AS retention_rate_90d_pct
FROM ({COHORT_RETENTION_SQL})
"""

RETENTION_BY_CHANNEL_SQL = f"""
SELECT marketing_channel, CAST(SUM(cohort_size) AS BIGINT) AS cohort_size,
       CAST(SUM(retained_customers) AS BIGINT) AS retained_customers,
       {Q.pct('SUM(retained_customers)', 'SUM(cohort_size)')} AS retention_rate_90d_pct
FROM ({COHORT_RETENTION_SQL}) GROUP BY 1
"""

CHANNEL_RETENTION_GAP_SQL = f"""
WITH ch AS ({RETENTION_BY_CHANNEL_SQL}), o AS ({RETENTION_OVERALL_SQL})
SELECT marketing_channel, retention_rate_90d_pct,
       CAST((SELECT MAX(retention_rate_90d_pct) FROM ch) - retention_rate_90d_pct AS DECIMAL(6,2)) AS gap_to_best_pts,
       CAST(retention_rate_90d_pct - (SELECT retention_rate_90d_pct FROM o) AS DECIMAL(6,2)) AS gap_to_overall_pts
FROM ch
"""

COHORT_RETENTION_CURVE_SQL = f"""
SELECT cohort_month, COUNT(*) AS cohort_size,
""" + ",\n".join(
    f"""COUNT(*) FILTER (WHERE second_order_date IS NOT NULL AND signup_date IS NOT NULL
                     AND second_order_date <= signup_date + INTERVAL {d} DAY) AS retained_{d}d"""
    for d in CURVE_DAYS
) + f"""
FROM ({_FLAGGED_SQL}) GROUP BY 1
"""

COHORT_VALUE_CURVE_SQL = f"""
WITH c AS (
  SELECT customer_id, signup_date, {Q.month('signup_date')} AS cohort_month, marketing_channel FROM shoppers
), r AS (
  SELECT c.cohort_month, c.marketing_channel,
""" + ",\n".join(
    f"         SUM(CASE WHEN o.order_date <= c.signup_date + INTERVAL {d} DAY THEN o.subtotal ELSE 0 END) AS r{d}"
    for d in VALUE_CURVE_DAYS
) + f"""
  FROM purchases o JOIN c ON o.customer_id = c.customer_id
  WHERE {Q.NOT_CANCELLED.replace('order_status', 'o.order_status')} AND o.order_date IS NOT NULL AND c.signup_date IS NOT NULL
  GROUP BY 1, 2
), n AS (
  SELECT cohort_month, marketing_channel, COUNT(*) AS customers FROM c GROUP BY 1, 2
), j AS (
  SELECT n.cohort_month, n.marketing_channel, n.customers,
""" + ",\n".join(f"         CAST(COALESCE(r.r{d}, 0) AS DECIMAL(22,2)) AS revenue_{d}d" for d in VALUE_CURVE_DAYS) + """
  FROM n LEFT JOIN r ON n.cohort_month IS NOT DISTINCT FROM r.cohort_month
                    AND n.marketing_channel IS NOT DISTINCT FROM r.marketing_channel
)
SELECT *, """ + ", ".join(
    f"{Q.mean_money(f'revenue_{d}d', 'customers')} AS revenue_per_customer_{d}d" for d in VALUE_CURVE_DAYS
) + """
FROM j
"""
