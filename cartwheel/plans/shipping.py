"""Which shipping and payment combinations see the most returns and cancellations, and what
the free-shipping threshold costs in waived fees.

Every order row counts. The fee a free order would have paid is estimated by the mean fee
paid on its shipping method by orders below the threshold, pooled over payment methods.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cartwheel.functions import labels as L
from cartwheel.functions import sqltext as Q
from cartwheel.functions.numeric import percent
from cartwheel.operators import aggregates as A
from cartwheel.operators.orders import flag, is_returned, qualifies_free_shipping, shipping_or_unknown
from cartwheel.sources.tables import orders_in

FRICTION_COLUMNS = [
    "shipping_method",
    "payment_method",
    "order_count",
    "return_rate_pct",
    "cancel_rate_pct",
    "free_shipping_orders",
    "est_subsidized_shipping_cost",
]


def shipping_payment_friction(orders: DataFrame, free_threshold=L.FREE_SHIPPING_THRESHOLD) -> DataFrame:
    """Outcome rates and estimated waived fees per (shipping, payment) pair, worst first.

    One aggregation pass per pair carries the paid fees' sum and count; the method baseline
    is a window over the small pair table instead of a second scan and a join.
    """
    pairs = A.shipping_pair_totals(orders, free_threshold)
    report = A.with_shipping_subsidy(pairs)
    report = report.withColumn("return_rate_pct", percent(F.col("returned_orders"), F.col("order_count"))).withColumn(
        "cancel_rate_pct", percent(F.col("cancelled_orders"), F.col("order_count"))
    )
    return report.select(*FRICTION_COLUMNS).orderBy(
        F.col("return_rate_pct").desc(), F.col("shipping_method").asc(), F.col("payment_method").asc_nulls_first()
    )


def friction_extremes(friction: DataFrame) -> DataFrame:
    """Pairs at the highest and at the lowest return rate, ties kept (small pair table)."""
    whole = Window.partitionBy()
    rated = friction.select(
        "shipping_method", "payment_method", "order_count", "return_rate_pct",
        F.max("return_rate_pct").over(whole).alias("_hi"), F.min("return_rate_pct").over(whole).alias("_lo"),
    )
    keep = ["shipping_method", "payment_method", "order_count", "return_rate_pct"]
    highest = rated.filter(F.col("return_rate_pct") == F.col("_hi")).select(*keep, F.lit("highest").alias("extreme"))
    lowest = rated.filter(F.col("return_rate_pct") == F.col("_lo")).select(*keep, F.lit("lowest").alias("extreme"))
    return highest.unionByName(lowest)


def friction_hotspots(friction: DataFrame, min_share: float = 0.01) -> DataFrame:
    """High-volume pairs ranked by return rate; ties share a rank.

    A pair is high-volume when its orders are at least ``min_share`` of all order rows.
    """
    whole = Window.partitionBy()
    total = F.sum("order_count").over(whole)
    # the share is compared as an exact decimal, so a pair exactly at the cut-off is kept
    share = F.lit(Decimal(str(min_share)))
    kept = friction.withColumn("_total", total).filter(F.col("order_count") >= F.col("_total") * share)
    ranked = kept.withColumn("hotspot_rank", F.rank().over(Window.orderBy(F.col("return_rate_pct").desc())))
    return ranked.select("shipping_method", "payment_method", "order_count", "return_rate_pct",
                         F.col("hotspot_rank").cast("int").alias("hotspot_rank"))


#: Standard errors to either side that give 95 % certainty.
Z_95 = 1.96


def friction_return_intervals(orders: DataFrame, z: float = Z_95) -> DataFrame:
    """Return rate per shipping and payment pair with its Wilson score interval, and whether the
    pair returns more or less than the shop overall.

    The interval stays within 0 and 100 % and is honest for pairs with few orders or no returns.
    ``versus_overall`` is 'Unclear' where the difference may be chance.
    """
    pairs = orders.groupBy(shipping_or_unknown().alias("shipping_method"), "payment_method").agg(
        F.count(F.lit(1)).alias("order_count"), F.sum(is_returned()).cast("bigint").alias("returned_orders")
    )
    n, r = F.col("order_count").cast("double"), F.col("returned_orders").cast("double")
    spread = z * F.sqrt(r * (n - r) / n + z * z / 4)
    low, high = (100 * (r + z * z / 2 + side * spread) / (n + z * z) for side in (-1, 1))
    whole = Window.partitionBy()
    overall = percent(F.sum("returned_orders").over(whole), F.sum("order_count").over(whole))
    rated = pairs.select(
        "*", percent(F.col("returned_orders"), F.col("order_count")).alias("return_rate_pct"),
        F.round(low, 2).cast("decimal(5,2)").alias("return_low_pct"), F.round(high, 2).cast("decimal(5,2)").alias("return_high_pct"),
        overall.alias("_overall"),
    )
    above, below = F.col("return_low_pct") > F.col("_overall"), F.col("return_high_pct") < F.col("_overall")
    return rated.withColumn("versus_overall", F.when(above, "Above").when(below, "Below").otherwise("Unclear")).drop("_overall")


# ---------------------------------------------------------------------------------------
# Jobs over a folder of tables


def run_free_shipping_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    return orders_in(spark, data_dir).select(
        "order_id", "subtotal", "shipping_cost", flag(qualifies_free_shipping()).alias("qualified_free_shipping")
    )


def run_paid_shipping_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.paid_shipping_baseline(orders_in(spark, data_dir)).withColumn(
        "fee_sum", F.col("fee_sum").cast("decimal(22,2)")
    )


def run_shipping_subsidy(spark: SparkSession, data_dir: str) -> DataFrame:
    pairs = A.shipping_pair_totals(orders_in(spark, data_dir))
    return A.with_shipping_subsidy(pairs).select(
        "shipping_method", "payment_method", "free_shipping_orders", "est_subsidized_shipping_cost"
    )


def run_shipping_payment_friction(spark: SparkSession, data_dir: str) -> DataFrame:
    return shipping_payment_friction(orders_in(spark, data_dir))


def run_friction_extremes(spark: SparkSession, data_dir: str) -> DataFrame:
    return friction_extremes(shipping_payment_friction(orders_in(spark, data_dir)))


def run_friction_hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    return friction_hotspots(shipping_payment_friction(orders_in(spark, data_dir)))


def run_friction_return_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    return friction_return_intervals(orders_in(spark, data_dir))


# ---------------------------------------------------------------------------------------
# Reference SQL (DuckDB) stating what the jobs return

FREE_SHIPPING_FLAG_SQL = """
SELECT order_id, subtotal, shipping_cost,
       CASE WHEN subtotal >= 75 THEN 1 ELSE 0 END AS qualified_free_shipping
FROM purchases
"""

PAID_SHIPPING_BASELINE_SQL = f"""
SELECT coalesce(shipping_method, 'Unknown') AS shipping_method, COUNT(*) AS paid_orders,
       COUNT(shipping_cost) AS fee_count, CAST(SUM(shipping_cost) AS DECIMAL(22,2)) AS fee_sum,
       {Q.mean_money('SUM(shipping_cost)', 'COUNT(shipping_cost)')} AS avg_paid_shipping
FROM purchases WHERE subtotal IS NULL OR subtotal < 75
GROUP BY 1
"""

_FRICTION_SQL = f"""
WITH c AS (SELECT *, coalesce(shipping_method, 'Unknown') AS method,
                  CASE WHEN subtotal >= 75 THEN 1 ELSE 0 END AS free FROM purchases),
b AS (SELECT method, SUM(shipping_cost) AS s, COUNT(shipping_cost) AS n FROM c WHERE free = 0 GROUP BY 1),
p AS (SELECT method AS shipping_method, payment_method, COUNT(*) AS order_count,
             COUNT(*) FILTER (WHERE order_status = 'Returned') AS r,
             COUNT(*) FILTER (WHERE order_status = 'Cancelled') AS x,
             CAST(SUM(free) AS BIGINT) AS free_shipping_orders
      FROM c GROUP BY 1, 2)
SELECT p.shipping_method, p.payment_method, p.order_count,
       {Q.pct('p.r', 'p.order_count')} AS return_rate_pct,
       {Q.pct('p.x', 'p.order_count')} AS cancel_rate_pct,
       p.free_shipping_orders,
       {Q.half_up('p.free_shipping_orders * b.s', 'b.n', num_scale=2, type_='DECIMAL(22,2)')} AS est_subsidized_shipping_cost
FROM p LEFT JOIN b ON p.shipping_method = b.method
"""

SHIPPING_SUBSIDY_SQL = f"""
SELECT shipping_method, payment_method, free_shipping_orders, est_subsidized_shipping_cost FROM ({_FRICTION_SQL})
"""

SHIPPING_PAYMENT_FRICTION_SQL = f"""
SELECT * FROM ({_FRICTION_SQL})
ORDER BY return_rate_pct DESC, shipping_method, payment_method NULLS FIRST
"""

FRICTION_EXTREMES_SQL = f"""
WITH f AS ({_FRICTION_SQL})
SELECT shipping_method, payment_method, order_count, return_rate_pct, 'highest' AS extreme
FROM f WHERE return_rate_pct = (SELECT MAX(return_rate_pct) FROM f)
UNION ALL
SELECT shipping_method, payment_method, order_count, return_rate_pct, 'lowest' AS extreme
FROM f WHERE return_rate_pct = (SELECT MIN(return_rate_pct) FROM f)
"""

FRICTION_HOTSPOTS_SQL = f"""
WITH f AS ({_FRICTION_SQL})
SELECT shipping_method, payment_method, order_count, return_rate_pct,
       CAST(RANK() OVER (ORDER BY return_rate_pct DESC) AS INTEGER) AS hotspot_rank
FROM f WHERE order_count * 100 >= (SELECT COUNT(*) FROM purchases)
"""

FRICTION_RETURN_INTERVALS_SQL = f"""
WITH p AS (SELECT coalesce(shipping_method, 'Unknown') AS shipping_method, payment_method, COUNT(*) AS n,
                  COUNT(*) FILTER (WHERE order_status = 'Returned') AS r FROM purchases GROUP BY 1, 2),
i AS (SELECT *, 1.96::DOUBLE * sqrt(r::DOUBLE * (n - r) / n + 1.96::DOUBLE * 1.96 / 4) AS s, 1.96::DOUBLE * 1.96 AS zz FROM p),
b AS (SELECT shipping_method, payment_method, n AS order_count, r AS returned_orders, {Q.pct('r', 'n')} AS return_rate_pct,
             CAST(round(100 * (r + zz / 2 - s) / (n + zz), 2) AS DECIMAL(5,2)) AS return_low_pct,
             CAST(round(100 * (r + zz / 2 + s) / (n + zz), 2) AS DECIMAL(5,2)) AS return_high_pct,
             (SELECT {Q.pct('SUM(r)', 'SUM(n)')} FROM p) AS overall FROM i)
SELECT * EXCLUDE (overall), CASE WHEN return_low_pct > overall THEN 'Above' WHEN return_high_pct < overall THEN 'Below' ELSE 'Unclear' END
       AS versus_overall
FROM b
"""
