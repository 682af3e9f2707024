"""Customer history, adjusted comparisons, forecasts and churn: reference SQL, laws, made-up rows."""

import datetime as dt
import json
import os
from decimal import Decimal

import pytest
from oracle import assert_same
from pyspark.sql import Window
from pyspark.sql import functions as F

from cartwheel import schema as S
from cartwheel.operators.ranking import next_in_group
from cartwheel.plans import churn, customer_master, discounts, forecasts, retention, seasonality, shipping
from cartwheel.session import scratch_path
from cartwheel.sources.tables import customer_import_in, customers_in

JOBS = {
    "customer_history": (customer_master.run_customer_history, customer_master.CUSTOMER_HISTORY_SQL),
    "discount_effect_adjusted": (discounts.run_discount_effect_adjusted, discounts.DISCOUNT_EFFECT_ADJUSTED_SQL),
    "discount_waiting": (discounts.run_discount_waiting, discounts.DISCOUNT_WAITING_SQL),
    "revenue_growth_drivers": (seasonality.run_revenue_growth_drivers, seasonality.REVENUE_GROWTH_DRIVERS_SQL),
    "friction_return_intervals": (shipping.run_friction_return_intervals, shipping.FRICTION_RETURN_INTERVALS_SQL),
    "mature_cohort_retention": (retention.run_mature_cohort_retention, retention.MATURE_COHORT_RETENTION_SQL),
}


@pytest.mark.parametrize("name", JOBS)
@pytest.mark.parametrize("size", ["sf0.01", "odd"])
def test_matches_reference_sql(spark, data_root, name, size):
    job, sql = JOBS[name]
    data_dir = os.path.join(data_root, size)
    assert_same(job(spark, data_dir), sql, data_dir)


def orders(spark, rows):
    """Order rows made up for a test: each names only the columns that matter."""
    defaults = {"order_status": "Delivered", "order_date": dt.date(2025, 5, 1), "recorded_at": dt.datetime(2025, 5, 1), "customer_id": 1}
    full = [{"order_id": i, **defaults, **row} for i, row in enumerate(rows)]
    return spark.createDataFrame([tuple(r.get(f.name) for f in S.PURCHASES.fields) for r in full], S.PURCHASES)


def rows_of(df):
    return sorted(map(str, df.collect()))


# --- customer history


def test_history_laws(spark, odd_dir):
    customers, lines = customers_in(spark, odd_dir), customer_import_in(spark, odd_dir)
    path = scratch_path(spark, "history-test")
    once = rows_of(customer_master.write_customer_history(customers, lines, path))
    again = customer_master.write_customer_history(customers, lines.unionByName(lines).orderBy(F.rand(1)), path)
    assert rows_of(again) == once
    last = again.filter("valid_to IS NULL").select("customer_id", *customer_master.MASTER_FIELDS)
    assert rows_of(last) == rows_of(customer_master.customer_master_upsert(customers, lines))
    assert rows_of(customer_master.customers_as_of(again, "2100-01-01")) == rows_of(last)


def test_history_of_one_account(spark):
    master = spark.createDataFrame([(7, "Ann", "Lee", "Gold", "CA", "Search", None, 30)], S.SHOPPERS)
    fields = [f.name for f in S.SHOPPER_IMPORT.fields]

    def line(day, no, **changed):
        values = {"source_file": f"{day}.csv", "line_no": no, "exported_at": dt.datetime(2026, 1, day), "customer_id": "7",
                  "first_name": "Ann", "last_name": "Lee", "loyalty_tier": "Gold", "state": "CA", "marketing_channel": "Search", "age": "30"}
        return tuple({**values, **changed}.get(f) for f in fields)

    lines = [line(1, 2), line(2, 2, state="NY"), line(3, 5, state="NY"), line(3, 2, state="TX"), line(4, 2), line(5, 2, age="n/a")]
    out = customer_master.customer_history(master, spark.createDataFrame(lines, S.SHOPPER_IMPORT)).orderBy("version").collect()
    day = {d: dt.datetime(2026, 1, d) for d in range(1, 6)}
    assert [(r.version, r.valid_from, r.valid_to, r.state, r.age) for r in out] == [
        (1, None, day[2], "CA", 30), (2, day[2], day[4], "NY", 30), (3, day[4], day[5], "CA", 30), (4, day[5], None, "CA", None)
    ]


# --- discounts


def test_equal_mix_changes_the_answer(spark):
    # every category has the same order value with and without discount, but discounts go to books
    rows = []
    for category, value, plain, discounted in (("Books", 10, 10, 90), ("Office", 100, 90, 10)):
        for n, percent in ((plain, 0), (discounted, 5)):
            rows += [{"product_category": category, "total_amount": Decimal(value), "quantity": 1, "discount_percent": Decimal(percent)}] * n
    rows += [{"product_category": "Toys", "total_amount": Decimal(999), "quantity": 1, "discount_percent": Decimal(5)}]
    out = {r.discount_bucket: r for r in discounts.discount_effect_adjusted(orders(spark, rows)).collect()}
    plain, low = out["No Discount"], out["Low (1-10%)"]
    assert (plain.avg_order_value, low.avg_order_value, low.order_count) == (91.0, 19.0, 100)
    assert plain.adjusted_avg_order_value == pytest.approx(55) and low.adjusted_avg_order_value == pytest.approx(55)


@pytest.mark.parametrize("rows_per_range", [7, 1_000_000])
def test_next_in_group_equals_lead(spark, rows_per_range):
    # group 1 holds most rows and so lies in many ranges; one group has no key
    df = spark.range(400).select(
        F.when(F.col("id") % 10 < 7, 1).when(F.col("id") % 10 < 9, F.col("id") % 23).cast("long").alias("g"),
        (F.col("id") * 37 % 11).alias("day"), "id", (F.col("id") * 3).alias("value"),
    )
    got = next_in_group(df, "g", ["day", "id"], ["day", "value"], "following", rows_per_range)
    want = df.withColumn("following", F.lead(F.struct("day", "value")).over(Window.partitionBy("g").orderBy("day", "id")))
    assert rows_of(got) == rows_of(want)


# --- growth, returns


def test_effects_add_up(spark, medium_dir):
    out = seasonality.run_revenue_growth_drivers(spark, medium_dir)
    gap = F.abs(F.col("revenue") - F.col("prior_revenue") - F.col("buyers_effect") - F.col("frequency_effect") - F.col("order_value_effect"))
    assert out.count() > 0 and out.filter(gap > 0.02).count() == 0


def test_wilson_intervals(spark):
    def pair(method, n, returned):
        return [{"shipping_method": method, "order_status": "Returned" if i < returned else "Delivered"} for i in range(n)]

    out = shipping.friction_return_intervals(orders(spark, pair("none", 10, 0) + pair("all", 10, 10) + pair(None, 80, 8))).collect()
    got = {r.shipping_method: [str(x) for x in (r.return_rate_pct, r.return_low_pct, r.return_high_pct, r.versus_overall)] for r in out}
    assert got == {
        "none": ["0.00", "0.00", "27.75", "Unclear"], "all": ["100.00", "72.25", "100.00", "Above"], "Unknown": ["10.00", "5.15", "18.51", "Unclear"],
    }


# --- models: written figures hold the promised bound, and later orders change nothing


def figures(spark, out):
    return {r.figure: json.loads(r.value) for r in spark.read.parquet(f"{out}/evaluation").collect()}


@pytest.mark.parametrize("size", ["sf0.001", "sf0.01", "sf0.1", "odd"])
def test_forecast_and_churn_bounds(spark, data_root, size):
    data_dir, out = os.path.join(data_root, size), scratch_path(spark, "bounds-test")
    forecast = forecasts.run_category_revenue_forecast(spark, data_dir, f"{out}/forecast")
    assert forecast.filter("forecast_revenue IS NULL OR isnan(forecast_revenue)").count() == 0
    m = figures(spark, f"{out}/forecast")
    assert m["error"] <= 1.1 * m["baseline_error"], m
    scores = churn.run_churn_risk_model(spark, data_dir, f"{out}/churn")
    assert scores.filter("churn_probability IS NULL OR churn_probability NOT BETWEEN 0 AND 1").count() == 0
    m = figures(spark, f"{out}/churn")
    assert m["model_auc"] >= max(m["recency_auc"], m["few_orders_auc"]) - 0.02, m
