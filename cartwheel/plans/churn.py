"""Which active customers will place no order in the next 90 days.

The model learns from the past as it looked at the time. On several earlier days it takes every
customer who was active then, with what was known by that day, and whether an order followed
within 90 days. It is then applied to the customers active on the score dates. One pass over the
orders counts all of it, first per customer and day.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwheel.functions import labels as L
from cartwheel.operators.orders import exclude_cancelled
from cartwheel.plans.feed import dealt_by_key
from cartwheel.plans.models import ScoredModel, area_under_curve, probability, write_scored
from cartwheel.session import materialized, scratch_path
from cartwheel.sources.tables import customers_in, orders_in

#: The day scored to check the model, and the reporting day.
CHECK_DATE = "2025-10-02"
SCORE_DATES = (CHECK_DATE, L.AS_OF)
DAYS = 90
#: Past days to learn from, each this many days before the next and the last one before the check.
PAST_DAYS = 4
PAST_STEP = 60
#: Days back over which a customer's orders are counted, equally long on every day used.
SPANS = (30, 90, 270)
FEATURES = ["recency", *(f"orders_{s}" for s in SPANS)]


def active_customers(customers: DataFrame, orders: DataFrame, dates: list[str], days: int = DAYS) -> DataFrame:
    """Per date, the customers with an order in the ``days`` up to it, as known on that date.

    ``ordered_again`` tells whether an order followed within ``days``; it is the only column that
    looks at later orders.
    """
    day = F.col("order_date")
    orders_if = lambda condition: F.coalesce(F.sum(F.when(condition, F.col("n"))), F.lit(0))
    columns = []
    for i, date in enumerate(dates):
        at = F.lit(date).cast("date")
        columns += [F.max(F.when(day <= at, day)).alias(f"last_{i}"), F.max((day > at) & (day <= F.date_add(at, days))).alias(f"again_{i}")]
        columns += [orders_if((day <= at) & (day > F.date_sub(at, span))).alias(f"orders_{span}_{i}") for span in SPANS]
        columns.append(orders_if(day <= at).alias(f"orders_{i}"))
    known = exclude_cancelled(orders).filter(day.isNotNull() & F.col("customer_id").isNotNull())
    # an account with very many orders has few days; the wide sums are made where all its days are
    days_of = known.groupBy("customer_id", "order_date").agg(F.count("*").alias("n")).withColumn("_listed", F.lit(False))
    listed = customers.select("customer_id", F.lit(True).alias("_listed"))
    both = dealt_by_key(days_of.unionByName(listed, allowMissingColumns=True), "customer_id", orders.count() + customers.count())
    wide = both.groupBy("customer_id").agg(*columns, F.max("_listed").alias("_listed")).filter("_listed")
    rows = F.explode(F.array(*[
        F.struct(
            F.lit(date).cast("date").alias("score_date"),
            F.datediff(F.lit(date).cast("date"), f"last_{i}").alias("days_since_last_order"),
            F.col(f"again_{i}").alias("ordered_again"), F.col(f"orders_{i}").alias("total_orders"),
            *[F.log1p(f"orders_{span}_{i}").alias(f"orders_{span}") for span in SPANS],
        )
        for i, date in enumerate(dates)
    ])).alias("r")
    active = wide.select("customer_id", rows).select("customer_id", "r.*").filter(F.col("days_since_last_order") <= days)
    return active.withColumn("recency", F.log1p("days_since_last_order"))


def past_dates(before: str, n: int = PAST_DAYS, days: int = DAYS) -> list[str]:
    """Days to learn from: what followed each within ``days`` was known on the day ``before``."""
    last = dt.date.fromisoformat(before) - dt.timedelta(days)
    return [str(last - dt.timedelta(i * PAST_STEP)) for i in range(n)]


def churn_risk(customers: DataFrame, orders: DataFrame) -> ScoredModel:
    """Chance of no order within 90 days for every customer active on a score date.

    Without past examples of both outcomes, every score is the share of past customers who stayed
    away, or one half if there are none.
    """
    past = past_dates(CHECK_DATE)
    rows = materialized(active_customers(customers, orders, [*past, *SCORE_DATES]), "active-customers")
    labelled = rows.withColumn("label", F.when(F.col("ordered_again"), 0.0).otherwise(1.0))
    train = labelled.filter(F.col("score_date").isin([dt.date.fromisoformat(d) for d in past]))
    scored_rows = labelled.filter(F.col("score_date").isin([dt.date.fromisoformat(d) for d in SCORE_DATES]))
    n, share = train.agg(F.count("*"), F.avg("label")).first()
    if n and 0 < share < 1:
        model = Pipeline(stages=[
            VectorAssembler(inputCols=FEATURES, outputCol="features"),
            LogisticRegression(featuresCol="features", labelCol="label", regParam=0.001, maxIter=50),
        ]).fit(train)
        scored = model.transform(scored_rows).withColumn("churn_probability", probability())
    else:
        scored = scored_rows.withColumn("churn_probability", F.lit(0.5 if share is None else share))
    check = scored.filter(F.col("score_date") == F.lit(CHECK_DATE).cast("date"))
    metrics = {
        "model_auc": area_under_curve(check, "churn_probability"),
        "recency_auc": area_under_curve(check, "days_since_last_order"),
        "few_orders_auc": area_under_curve(check.withColumn("few", -F.col("total_orders")), "few"),
        "train_rows": n, "past_dates": past,
    }
    return ScoredModel(scored.select("customer_id", "score_date", "days_since_last_order", "churn_probability"), metrics)


def run_churn_risk_model(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Scores of all active customers; they and the evaluation figures are written to ``out_dir``,
    by default a new folder under the checkpoint folder."""
    return write_scored(churn_risk(customers_in(spark, data_dir), orders_in(spark, data_dir)), out_dir or scratch_path(spark, "churn_risk"))
