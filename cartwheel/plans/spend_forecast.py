"""What each customer will spend in the next 90 days.

The forecast has two parts. How much all known customers will spend together follows from their
latest 90 days, from how the same season changed spending a year earlier, and from the part of
spending that comes from customers already known. How that sum is shared among them is learned on
earlier days, from each customer's recent and longer spending relative to the average customer.

One pass over the orders gives one row per customer with all sums that are needed.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwheel.functions import labels as L
from cartwheel.functions.numeric import sum_money
from cartwheel.operators.orders import exclude_cancelled
from cartwheel.operators.ranking import equal_count_tiles
from cartwheel.plans.churn import past_dates
from cartwheel.plans.models import ScoredModel, write_scored
from cartwheel.session import materialized, scratch_path
from cartwheel.sources.tables import customers_in, orders_in

#: The day scored to check the forecast, and the reporting day.
CHECK_DATE = "2025-10-02"
SCORE_DATES = (CHECK_DATE, L.AS_OF)
DAYS = 90
#: Spending looked at: the latest days, a longer stretch, and everything known.
SPANS = {"recent": DAYS, "longer": 270, "all": 100_000}
FEATURES = [f"{name}_relative" for name in SPANS]


def customer_spend(customers: DataFrame, orders: DataFrame, dates: list[str]) -> DataFrame:
    """Per date, each customer with an order by then: spending up to it, and ``next`` after it."""
    day, amount = F.col("order_date"), F.col("total_amount")
    sums = [F.min(day).alias("first")]
    for i, date in enumerate(dates):
        at = F.lit(date).cast("date")
        for name, span in SPANS.items():
            sums.append(sum_money(F.when((day <= at) & (F.datediff(at, day) < span), amount)).alias(f"{name}_{i}"))
        sums.append(sum_money(F.when((day > at) & (day <= F.date_add(at, DAYS)), amount)).alias(f"next_{i}"))
    wide = orders.filter(F.col("customer_id").isNotNull()).groupBy("customer_id").agg(*sums)
    wide = wide.join(customers.select("customer_id").distinct(), "customer_id", "left_semi")
    value = lambda name: F.coalesce(F.col(name).cast("double"), F.lit(0.0))
    rows = F.explode(F.array(*[
        F.struct(F.lit(date).cast("date").alias("score_date"), *[value(f"{name}_{i}").alias(name) for name in (*SPANS, "next")])
        for i, date in enumerate(dates)
    ])).alias("r")
    return wide.select("customer_id", "first", rows).select("customer_id", "first", "r.*").filter("first <= score_date").drop("first")


def _relative(rows: DataFrame) -> DataFrame:
    """``rows`` with each sum relative to the average customer of its date, 0 if that is 0."""
    means = rows.groupBy("score_date").agg(*[F.avg(c).alias(f"_{c}") for c in (*SPANS, "next")])
    named = {c: f"{c}_relative" for c in (*SPANS, "next")}
    joined = rows.join(F.broadcast(means), "score_date")
    return joined.withColumns({new: F.coalesce(F.try_divide(F.col(c), F.col(f"_{c}")), F.lit(0.0)) for c, new in named.items()}).drop(*[f"_{c}" for c in named])


def season(daily: dict[dt.date, float], date: str) -> float:
    """Spending in the ``DAYS`` after ``date`` over that in the days up to it, as it was a year
    earlier; 1 if there was none."""
    at = dt.date.fromisoformat(date) - dt.timedelta(365)
    before, after = (sum(daily.get(at + dt.timedelta(d), 0.0) for d in days) for days in (range(1 - DAYS, 1), range(1, DAYS + 1)))
    return after / before if before > 0 and after > 0 else 1.0


def customer_spend_forecast(customers: DataFrame, orders: DataFrame) -> ScoredModel:
    """Expected spending of every customer with an order by a score date, in the 90 days after it.

    Nothing dated after the first score date is learned from, and no score uses later orders than
    its own date. Without past spending to learn from, the sum is shared by what was spent so far.
    """
    placed = exclude_cancelled(orders).filter(F.col("order_date").isNotNull())
    past = past_dates(CHECK_DATE)
    rows = materialized(customer_spend(customers, placed, [*past, *SCORE_DATES]), "customer-spend")
    on = lambda dates: F.col("score_date").isin([dt.date.fromisoformat(d) for d in dates])
    sums = {str(r.score_date): r for r in rows.groupBy("score_date").agg(F.sum("recent").alias("recent"), F.sum("next").alias("next")).collect()}

    # one value per day, whatever the number of orders
    known = placed.filter(F.col("order_date") <= F.lit(CHECK_DATE).cast("date"))
    daily = {r.order_date: float(r.spend or 0) for r in known.groupBy("order_date").agg(sum_money(F.col("total_amount")).alias("spend")).collect()}
    last = dt.date.fromisoformat(past[0])
    everyone = sum(daily.get(last + dt.timedelta(d), 0.0) for d in range(1, DAYS + 1))
    from_known = min(1.0, sums[past[0]].next / everyone) if past[0] in sums and everyone > 0 else 1.0
    totals = {d: max(0.0, sums[d].recent) * season(daily, d) * from_known for d in SCORE_DATES if d in sums}

    relative = _relative(rows)
    train = relative.filter(on(past)).withColumn("weight", 1 / (1 + F.greatest("all_relative", F.lit(0.0))))
    scored = relative.filter(on(SCORE_DATES))
    weights = []
    if train.filter("next_relative > 0").limit(1).count():
        model = Pipeline(stages=[
            VectorAssembler(inputCols=FEATURES, outputCol="features"),
            LinearRegression(featuresCol="features", labelCol="next_relative", weightCol="weight", solver="normal", regParam=0.001),
        ]).fit(train)
        weights = [float(w) for w in model.stages[-1].coefficients]
        scored = model.transform(scored).withColumn("part", F.greatest("prediction", F.lit(0.0)))
    else:
        scored = scored.withColumn("part", F.greatest("all_relative", F.lit(0.0)))
    parts = scored.groupBy("score_date").agg(F.sum("part").alias("_parts"))
    total = F.lit(0.0)
    for date, value in totals.items():
        total = F.when(F.col("score_date") == F.lit(date).cast("date"), F.lit(value)).otherwise(total)
    share = F.coalesce(F.try_divide(F.col("part"), F.col("_parts")), F.lit(0.0))
    scored = materialized(scored.join(F.broadcast(parts), "score_date").withColumn("expected_spend", total * share), "expected-spend")

    check = scored.filter(on([CHECK_DATE]))
    metrics = check.agg(F.sum("next").alias("actual"), F.sum("expected_spend").alias("expected"), F.sum("recent").alias("recent")).first().asDict()
    for name, by in (("top_tenth", "expected_spend"), ("top_tenth_by_past_spend", "all")):
        tiles = equal_count_tiles(check.select("customer_id", "next", by), 10, [(by, True), ("customer_id", False)])
        metrics[name] = tiles.filter("tile = 1").agg(F.sum("next")).first()[0]
    metrics |= {"from_known": from_known, "season": season(daily, CHECK_DATE), "weights": weights, "past_dates": past}
    return ScoredModel(scored.select("customer_id", "score_date", "expected_spend"), metrics)


def run_customer_spend_forecast(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The forecast; it and its figures are written to ``out_dir``, by default a new folder under
    the checkpoint folder."""
    return write_scored(customer_spend_forecast(customers_in(spark, data_dir), orders_in(spark, data_dir)), out_dir or scratch_path(spark, "spend_forecast"))
