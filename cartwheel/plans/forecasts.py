"""Monthly revenue per category for the coming quarter, to plan stock for the holidays.

Two simple views of next month are mixed. One takes the category's own revenue of the same month
a year earlier. The other takes that of all categories together and gives the category its usual
share, which is steadier where a category sells little. Both are scaled by how much the shop has
grown since. How much weight each view gets is decided by a backtest on the quarter before.

All of this works on one row per category and month; the orders are read once for it.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwheel.functions.dates import month_start
from cartwheel.functions.numeric import sum_money
from cartwheel.operators.orders import exclude_cancelled
from cartwheel.plans.models import ScoredModel, write_scored
from cartwheel.session import materialized, scratch_path
from cartwheel.sources.tables import orders_in

FIRST_MONTH = "2025-10-01"
MONTHS = 3
#: Months before the forecast over which growth is measured.
GROWTH_MONTHS = 9
#: Weights of a category's own last year that the backtest compares.
WEIGHTS = (0.0, 0.25, 0.5, 0.75, 1.0)


def monthly_revenue(orders: DataFrame) -> DataFrame:
    """Placed revenue per category and month; orders without category, date or value don't count."""
    known = F.col("product_category").isNotNull() & F.col("order_date").isNotNull() & F.col("subtotal").isNotNull()
    return exclude_cancelled(orders).filter(known).groupBy("product_category", month_start("order_date").alias("month")).agg(
        sum_money(F.col("subtotal")).cast("double").alias("revenue")
    )


def _month(first: str, shift: int) -> dt.date:
    day = dt.date.fromisoformat(first)
    years, month = divmod(day.month - 1 + shift, 12)
    return dt.date(day.year + years, month + 1, 1)


def growth(past: DataFrame, first_month: str) -> float:
    """Revenue of the last ``GROWTH_MONTHS`` months against the same months a year earlier, as far
    as these have any; 1 if none has."""
    totals = dict(past.groupBy("month").agg(F.sum("revenue")).collect())
    months = [(_month(first_month, -i), _month(first_month, -i - 12)) for i in range(1, GROWTH_MONTHS + 1)]
    pairs = [(totals.get(now, 0.0), totals[before]) for now, before in months if totals.get(before)]
    return sum(now for now, _ in pairs) / sum(before for _, before in pairs) if pairs else 1.0


def seasonal_views(monthly: DataFrame, first_month: str, months: int = MONTHS) -> DataFrame:
    """Both views, ``own`` and ``pooled``, per category and forecast month.

    Only months before ``first_month`` are used. Every category sold in them gets a row for each
    forecast month; one without revenue a year earlier has 0 as its own view.
    """
    past = monthly.filter(F.col("month") < F.lit(first_month).cast("date"))
    factor = growth(past, first_month)
    ahead = F.explode(F.array(*[F.lit(_month(first_month, i)) for i in range(months)])).alias("forecast_month")
    recent = F.when(F.col("month") >= F.lit(_month(first_month, -12)), F.col("revenue")).otherwise(0.0)
    shares = past.groupBy("product_category").agg(F.sum(recent).alias("_recent")).join(past.agg(F.sum(recent).alias("_all")), F.lit(True))
    rows = shares.select("product_category", ahead, (F.coalesce(F.try_divide("_recent", "_all"), F.lit(0.0))).alias("_share"))
    last_year = past.select("product_category", F.add_months("month", 12).alias("forecast_month"), F.col("revenue").alias("_own"))
    totals = last_year.groupBy("forecast_month").agg(F.sum("_own").alias("_total"))
    joined = rows.join(last_year, ["product_category", "forecast_month"], "left").join(totals, "forecast_month", "left")
    return joined.select(
        "product_category", "forecast_month",
        (F.coalesce("_own", F.lit(0.0)) * factor).alias("own"),
        (F.coalesce("_total", F.lit(0.0)) * F.col("_share") * factor).alias("pooled"),
    )


def _error(views: DataFrame, monthly: DataFrame, weights: tuple) -> list[float]:
    """Sum of absolute errors of the mixed forecast, for each weight of the own view."""
    actual = monthly.select("product_category", F.col("month").alias("forecast_month"), F.col("revenue").alias("_actual"))
    joined = views.join(actual, ["product_category", "forecast_month"], "left")
    off = [F.sum(F.abs(_mixed(w) - F.coalesce("_actual", F.lit(0.0)))) for w in weights]
    return [x or 0.0 for x in joined.agg(*off).first()]


def _mixed(weight: float):
    return weight * F.col("own") + (1 - weight) * F.col("pooled")


def category_revenue_forecast(orders: DataFrame, first_month: str = FIRST_MONTH, months: int = MONTHS) -> ScoredModel:
    """Forecast revenue per category and month, with its error beside that of the own view alone.

    The weight is the one with the smallest error on the ``months`` before ``first_month``, as
    forecast from what was known before them. Errors of the forecast months themselves are only
    reported; they are 0 revenue as long as these months lie ahead.
    """
    monthly = materialized(monthly_revenue(orders), "monthly-revenue")
    past = monthly.filter(F.col("month") < F.lit(first_month).cast("date"))
    errors = _error(seasonal_views(past, str(_month(first_month, -months)), months), past, WEIGHTS)
    weight = WEIGHTS[errors.index(min(errors))]
    views = seasonal_views(monthly, first_month, months)
    error, baseline = _error(views, monthly, (weight, 1.0))
    metrics = {"own_weight": weight, "backtest_errors": dict(zip(map(str, WEIGHTS), errors, strict=True)), "error": error, "baseline_error": baseline}
    return ScoredModel(views.select("product_category", "forecast_month", _mixed(weight).alias("forecast_revenue")), metrics)


def run_category_revenue_forecast(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The forecast; it and its errors are written to ``out_dir``, by default a new folder under
    the checkpoint folder."""
    return write_scored(category_revenue_forecast(orders_in(spark, data_dir)), out_dir or scratch_path(spark, "revenue_forecast"))
