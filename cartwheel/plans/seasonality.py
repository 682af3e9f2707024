"""Which categories and months drive revenue, and how strong the holiday peak is.

Revenue is the sum of subtotals over placed (non-cancelled) orders; a category's typical
month is its mean monthly gross revenue over all months with orders, and each month is
reported as a multiple of it, labelled holiday (November, December) or not.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwheel.functions import labels as L
from cartwheel.functions import sqltext as Q
from cartwheel.functions.dates import month_start
from cartwheel.functions.numeric import half_up_ratio
from cartwheel.operators import aggregates as A
from cartwheel.operators.orders import exclude_cancelled, season_flag, season_label
from cartwheel.sources.tables import orders_in

SEASONALITY_COLUMNS = [
    "product_category",
    "order_month",
    "gross_revenue",
    "net_revenue",
    "order_count",
    "units_sold",
    "avg_order_value",
    "pct_of_avg_month",
    "season_flag",
]


def category_month_seasonality(orders: DataFrame, holiday_months=L.HOLIDAY_MONTHS) -> DataFrame:
    """Revenue per category and month against the category's typical month, sorted."""
    placed = exclude_cancelled(orders).filter(F.col("product_category").isNotNull())
    monthly = A.monthly_category_revenue(placed)
    indexed = A.seasonality_index(monthly)
    return season_flag(indexed, "order_month", holiday_months).select(*SEASONALITY_COLUMNS).orderBy(
        F.col("product_category").asc(), F.col("order_month").asc_nulls_first()
    )


def revenue_growth_drivers(orders: DataFrame, as_of: str = L.AS_OF) -> DataFrame:
    """Each category's revenue change from the same month a year earlier, split exactly into more
    buyers, more orders per buyer and more revenue per order.

    Revenue is buyers times orders per buyer times revenue per order; the factors change one after
    the other in this order, so the effects add up to the whole change. Months without orders in
    the year before are left out.
    """
    known = F.col("customer_id").isNotNull() & F.col("product_category").isNotNull() & F.col("subtotal").isNotNull()
    used = exclude_cancelled(orders).filter(known & (F.col("order_date") <= F.lit(as_of).cast("date")))
    cents = F.sum((F.col("subtotal") * 100).cast("bigint"))
    # one row per buyer first, so that a hot account is a single row when buyers are counted
    buyers = used.groupBy("product_category", month_start("order_date").alias("order_month"), "customer_id").agg(
        F.count(F.lit(1)).alias("orders"), cents.alias("cents")
    )
    month = buyers.groupBy("product_category", "order_month").agg(
        F.count(F.lit(1)).alias("b"), F.sum("orders").alias("n"), F.sum("cents").alias("r")
    )
    month = month.select("product_category", "order_month", *[F.col(c).cast("decimal(38,0)").alias(c) for c in "bnr"])
    earlier = month.select("product_category", F.add_months("order_month", 12).alias("order_month"), *[F.col(c).alias(f"{c}0") for c in "bnr"])
    b, n, r, b0, n0, r0 = (F.col(c) for c in ("b", "n", "r", "b0", "n0", "r0"))
    effects = {
        "revenue": r, "prior_revenue": r0,
        "buyers_effect": half_up_ratio(r0 * (b - b0), b0, scale=0),
        "frequency_effect": half_up_ratio(r0 * (n * b0 - b * n0), n0 * b0, scale=0),
        "order_value_effect": half_up_ratio(r * n0 - r0 * n, n0, scale=0),
    }
    money = [(value * F.lit(Decimal("0.01"))).cast("decimal(22,2)").alias(name) for name, value in effects.items()]
    return month.join(earlier, ["product_category", "order_month"]).select("product_category", "order_month", *money)


def category_revenue_totals(seasonality: DataFrame) -> DataFrame:
    """Revenue, orders and revenue per order per category, ranked by gross revenue."""
    totals = seasonality.groupBy("product_category").agg(
        F.sum("gross_revenue").alias("gross_revenue"),
        F.sum("net_revenue").alias("net_revenue"),
        F.sum("order_count").cast("bigint").alias("order_count"),
    )
    totals = totals.withColumn("gross_revenue", F.col("gross_revenue").cast("decimal(22,2)")).withColumn(
        "net_revenue", F.col("net_revenue").cast("decimal(22,2)")
    )
    totals = totals.withColumn(
        "revenue_per_order",
        half_up_ratio(F.col("gross_revenue"), F.col("order_count"), num_scale=2, result_type="decimal(16,2)"),
    )
    # one row per category: a bounded report, ranked in a single task
    from cartwheel.operators.ranking import small_report_position

    ranked = small_report_position(
        totals, [F.col("gross_revenue").desc_nulls_last(), F.col("product_category").asc()], "revenue_rank"
    )
    return ranked.withColumn("revenue_rank", F.col("revenue_rank").cast("int"))


def holiday_lift(seasonality: DataFrame) -> DataFrame:
    """Mean seasonality index of holiday months against other months."""
    return (
        seasonality.groupBy("season_flag")
        .agg(
            F.count(F.lit(1)).alias("month_rows"),
            F.sum("pct_of_avg_month").alias("_s"),
            F.count("pct_of_avg_month").alias("_n"),
        )
        .withColumn("avg_pct_of_avg_month", half_up_ratio(F.col("_s"), F.col("_n"), num_scale=2, result_type="decimal(12,2)"))
        .drop("_s", "_n")
    )


def holiday_lift_by_category(seasonality: DataFrame) -> DataFrame:
    """Per category, mean seasonality index in holiday and in other months."""
    hol = F.col("season_flag") == L.HOLIDAY
    non = F.col("season_flag") == L.NON_HOLIDAY
    pct = F.col("pct_of_avg_month")
    out = seasonality.groupBy("product_category").agg(
        F.sum(F.when(hol, pct)).alias("_hs"),
        F.count(F.when(hol, pct)).alias("_hn"),
        F.sum(F.when(non, pct)).alias("_ns"),
        F.count(F.when(non, pct)).alias("_nn"),
    )
    return out.select(
        "product_category",
        half_up_ratio(F.col("_hs"), F.col("_hn"), num_scale=2, result_type="decimal(12,2)").alias("holiday_avg"),
        half_up_ratio(F.col("_ns"), F.col("_nn"), num_scale=2, result_type="decimal(12,2)").alias("non_holiday_avg"),
    )


# ---------------------------------------------------------------------------------------
# Jobs over a folder of tables


def run_monthly_category_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.monthly_category_revenue(exclude_cancelled(orders_in(spark, data_dir)))


def run_category_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    monthly = A.monthly_category_revenue(exclude_cancelled(orders_in(spark, data_dir)))
    return A.category_baseline(monthly)


def run_seasonality_index(spark: SparkSession, data_dir: str) -> DataFrame:
    monthly = A.monthly_category_revenue(exclude_cancelled(orders_in(spark, data_dir)))
    return A.seasonality_index(monthly).select("product_category", "order_month", "gross_revenue", "pct_of_avg_month")


def run_season_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    from cartwheel.functions.dates import month_start

    months = orders_in(spark, data_dir).select(month_start("order_date").alias("order_month")).distinct()
    return months.withColumn("season_flag", season_label("order_month"))


def run_revenue_growth_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    return revenue_growth_drivers(orders_in(spark, data_dir))


def run_category_month_seasonality(spark: SparkSession, data_dir: str) -> DataFrame:
    return category_month_seasonality(orders_in(spark, data_dir))


def run_category_revenue_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return category_revenue_totals(category_month_seasonality(orders_in(spark, data_dir)))


def run_holiday_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    return holiday_lift(category_month_seasonality(orders_in(spark, data_dir)))


def run_holiday_lift_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    return holiday_lift_by_category(category_month_seasonality(orders_in(spark, data_dir)))


# ---------------------------------------------------------------------------------------
# Reference SQL (DuckDB) stating what the jobs return

MONTHLY_CATEGORY_REVENUE_SQL = f"""
SELECT product_category, {Q.month('order_date')} AS order_month,
       CAST(SUM(subtotal) AS DECIMAL(22,2)) AS gross_revenue,
       CAST(SUM(subtotal * (CASE WHEN order_status = 'Returned' THEN 0 ELSE 1 END)) AS DECIMAL(22,2)) AS net_revenue,
       COUNT(*) AS order_count,
       CAST(SUM(quantity) AS BIGINT) AS units_sold,
       {Q.mean_money('SUM(total_amount)', 'COUNT(total_amount)')} AS avg_order_value
FROM purchases
WHERE {Q.NOT_CANCELLED}
GROUP BY 1, 2
"""

CATEGORY_BASELINE_SQL = f"""
WITH monthly AS ({MONTHLY_CATEGORY_REVENUE_SQL})
SELECT product_category, COUNT(gross_revenue) AS month_count,
       CAST(SUM(gross_revenue) AS DECIMAL(22,2)) AS revenue_sum,
       {Q.mean_money('SUM(gross_revenue)', 'COUNT(gross_revenue)')} AS avg_monthly_revenue
FROM monthly GROUP BY 1
"""

_INDEX_SQL = f"""
WITH monthly AS ({MONTHLY_CATEGORY_REVENUE_SQL}),
base AS (SELECT product_category, SUM(gross_revenue) AS s, COUNT(gross_revenue) AS n
         FROM monthly GROUP BY 1)
SELECT m.*, {Q.half_up('m.gross_revenue * b.n', 'b.s', num_scale=2, den_scale=2, type_='DECIMAL(12,2)')} AS pct_of_avg_month
FROM monthly m JOIN base b ON m.product_category = b.product_category
"""

SEASONALITY_INDEX_SQL = f"""
SELECT product_category, order_month, gross_revenue, pct_of_avg_month FROM ({_INDEX_SQL})
"""

SEASON_FLAG_SQL = f"""
SELECT DISTINCT {Q.month('order_date')} AS order_month,
       CASE WHEN month(order_date) IN (11, 12) THEN 'Holiday' ELSE 'Non-Holiday' END AS season_flag
FROM purchases
"""

CATEGORY_MONTH_SEASONALITY_SQL = f"""
SELECT product_category, order_month, gross_revenue, net_revenue, order_count, units_sold,
       avg_order_value, pct_of_avg_month,
       CASE WHEN month(order_month) IN (11, 12) THEN 'Holiday' ELSE 'Non-Holiday' END AS season_flag
FROM ({_INDEX_SQL})
ORDER BY product_category, order_month NULLS FIRST
"""

CATEGORY_REVENUE_TOTALS_SQL = f"""
WITH q AS ({CATEGORY_MONTH_SEASONALITY_SQL}),
t AS (SELECT product_category, CAST(SUM(gross_revenue) AS DECIMAL(22,2)) AS gross_revenue,
             CAST(SUM(net_revenue) AS DECIMAL(22,2)) AS net_revenue, CAST(SUM(order_count) AS BIGINT) AS order_count
      FROM q GROUP BY 1)
SELECT *, {Q.half_up('gross_revenue', 'order_count', num_scale=2)} AS revenue_per_order,
       CAST(ROW_NUMBER() OVER (ORDER BY gross_revenue DESC NULLS LAST, product_category) AS INTEGER) AS revenue_rank
FROM t
"""

HOLIDAY_LIFT_SQL = f"""
WITH q AS ({CATEGORY_MONTH_SEASONALITY_SQL})
SELECT season_flag, COUNT(*) AS month_rows,
       {Q.half_up('SUM(pct_of_avg_month)', 'COUNT(pct_of_avg_month)', num_scale=2, type_='DECIMAL(12,2)')} AS avg_pct_of_avg_month
FROM q GROUP BY 1
"""

HOLIDAY_LIFT_BY_CATEGORY_SQL = f"""
WITH q AS ({CATEGORY_MONTH_SEASONALITY_SQL})
SELECT product_category,
  {Q.half_up("SUM(CASE WHEN season_flag = 'Holiday' THEN pct_of_avg_month END)", "COUNT(CASE WHEN season_flag = 'Holiday' THEN pct_of_avg_month END)", num_scale=2, type_='DECIMAL(12,2)')} AS holiday_avg,
  {Q.half_up("SUM(CASE WHEN season_flag = 'Non-Holiday' THEN pct_of_avg_month END)", "COUNT(CASE WHEN season_flag = 'Non-Holiday' THEN pct_of_avg_month END)", num_scale=2, type_='DECIMAL(12,2)')} AS non_holiday_avg
FROM q GROUP BY 1
"""

REVENUE_GROWTH_DRIVERS_SQL = f"""
WITH m AS (SELECT product_category, {Q.month('order_date')} AS order_month, COUNT(DISTINCT customer_id) AS b, COUNT(*) AS n,
                  CAST(SUM(subtotal) * 100 AS HUGEINT) AS r
           FROM purchases WHERE {Q.NOT_CANCELLED} AND order_date <= DATE '2025-12-31' AND customer_id IS NOT NULL
             AND product_category IS NOT NULL AND subtotal IS NOT NULL GROUP BY 1, 2)
SELECT m.product_category, m.order_month, CAST(m.r * 0.01 AS DECIMAL(22,2)) AS revenue, CAST(p.r * 0.01 AS DECIMAL(22,2)) AS prior_revenue,
       {Q.half_up('p.r * (m.b - p.b)', 'p.b * 100', type_='DECIMAL(22,2)')} AS buyers_effect,
       {Q.half_up('p.r * (m.n * p.b - m.b * p.n)', 'p.n * p.b * 100', type_='DECIMAL(22,2)')} AS frequency_effect,
       {Q.half_up('m.r * p.n - p.r * m.n', 'p.n * 100', type_='DECIMAL(22,2)')} AS order_value_effect
FROM m JOIN m p ON p.product_category = m.product_category AND p.order_month = m.order_month - INTERVAL 1 YEAR
"""
