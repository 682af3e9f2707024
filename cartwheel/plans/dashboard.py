"""Refreshing the dashboard feed: the five analyses written as datasets of their own."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cartwheel.plans import customer_value, discounts, retention, seasonality, shipping
from cartwheel.session import scratch_path
from cartwheel.sources.export import export_report, write_dataset
from cartwheel.sources.tables import customers_in, orders_in

REPORT_NAMES = (
    "category_month_seasonality",
    "customer_value_segments",
    "discount_effectiveness",
    "shipping_payment_friction",
    "cohort_retention",
)


def five_analyses(customers: DataFrame, orders: DataFrame) -> dict[str, DataFrame]:
    """The five analyses with their default parameters, by report name."""
    return {
        "category_month_seasonality": seasonality.category_month_seasonality(orders),
        "customer_value_segments": customer_value.customer_value_segments(customers, orders),
        "discount_effectiveness": discounts.discount_effectiveness(orders),
        "shipping_payment_friction": shipping.shipping_payment_friction(orders),
        "cohort_retention": retention.cohort_retention(customers, orders),
    }


def dashboard_extract(customers: DataFrame, orders: DataFrame, out_dir: str) -> DataFrame:
    """Write each analysis to ``out_dir/<report name>`` (replacing earlier output) and report
    the rows written per dataset, counted from what was written."""
    spark = orders.sparkSession
    counts = []
    for name, report in five_analyses(customers, orders).items():
        written = write_dataset(report, f"{out_dir.rstrip('/')}/{name}")
        counts.append((name, written.count()))
    return spark.createDataFrame(counts, "report_name string, row_count bigint")


def run_dashboard_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    return dashboard_extract(customers_in(spark, data_dir), orders_in(spark, data_dir), scratch_path(spark, "dashboard"))


def run_export_report(spark: SparkSession, data_dir: str) -> DataFrame:
    report = discounts.discount_effectiveness(orders_in(spark, data_dir))
    return export_report(report, scratch_path(spark, "discount_report"))


def _row_counts_sql() -> str:
    parts = {
        "category_month_seasonality": seasonality.CATEGORY_MONTH_SEASONALITY_SQL,
        "customer_value_segments": customer_value.CUSTOMER_VALUE_SEGMENTS_SQL,
        "discount_effectiveness": discounts.DISCOUNT_EFFECTIVENESS_SQL,
        "shipping_payment_friction": shipping.SHIPPING_PAYMENT_FRICTION_SQL,
        "cohort_retention": retention.COHORT_RETENTION_SQL,
    }
    return "\nUNION ALL\n".join(
        f"SELECT '{name}' AS report_name, COUNT(*) AS row_count FROM ({sql})" for name, sql in parts.items()
    )


# Reference SQL (DuckDB): rows per written dashboard dataset, and the exported discount report.
DASHBOARD_ROW_COUNTS_SQL = _row_counts_sql()
EXPORTED_DISCOUNT_REPORT_SQL = discounts.DISCOUNT_EFFECTIVENESS_SQL
