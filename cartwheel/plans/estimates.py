"""Cheap estimates for dashboards: distinct buyers per month and order-value percentiles.

They use Spark's mergeable sketches (HyperLogLog++ for distinct counts, Greenwald-Khanna
summaries for percentiles), so each task summarises its rows in fixed memory and only the
small summaries are shuffled, however many rows a month or category holds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwheel.functions.dates import month_start
from cartwheel.plans.customer_value import _values
from cartwheel.sources.tables import orders_in

DISTINCT_RSD = 0.01
PERCENTILE_ACCURACY = 10_000


def approx_monthly_distinct_buyers(orders: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Estimated distinct buying accounts per order month."""
    return (
        orders.filter(F.col("customer_id").isNotNull() & F.col("order_date").isNotNull())
        .groupBy(month_start("order_date").alias("order_month"))
        .agg(F.approx_count_distinct("customer_id", rsd).cast("double").alias("distinct_buyers_est"))
    )


def approx_order_value_percentiles(orders: DataFrame, accuracy: int = PERCENTILE_ACCURACY) -> DataFrame:
    """Estimated median, 90th and 99th percentile order value per category, with exact row counts."""
    q = F.percentile_approx(F.col("total_amount"), [0.5, 0.9, 0.99], accuracy)
    return (
        orders.filter(F.col("total_amount").isNotNull())
        .groupBy("product_category")
        .agg(F.count(F.lit(1)).alias("order_rows"), q.alias("_q"))
        .select(
            "product_category",
            "order_rows",
            *[F.col("_q")[i].cast("double").alias(n) for i, n in enumerate(("p50", "p90", "p99"))],
        )
    )


def approx_lifetime_value_quantiles(customer_values: DataFrame, accuracy: int = PERCENTILE_ACCURACY) -> DataFrame:
    """Estimated lifetime-value cut points between spend quartiles, over all customers."""
    q = F.percentile_approx(F.col("lifetime_value"), [0.25, 0.5, 0.75], accuracy)
    return customer_values.agg(F.count(F.lit(1)).alias("customer_count"), q.alias("_q")).select(
        "customer_count", *[F.col("_q")[i].cast("double").alias(n) for i, n in enumerate(("q25", "q50", "q75"))]
    )


def run_approx_monthly_distinct_buyers(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx_monthly_distinct_buyers(orders_in(spark, data_dir))


def run_approx_order_value_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx_order_value_percentiles(orders_in(spark, data_dir))


def run_approx_lifetime_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx_lifetime_value_quantiles(_values(spark, data_dir))
