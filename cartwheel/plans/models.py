"""Customer segments and risk scores learned with Spark MLlib.

* ``rfm_kmeans_segments``: k-means on recency, frequency and monetary value per customer;
* ``retention_propensity``: chance of a second order within 90 days, from signup facts only;
* ``return_risk``: chance that an order is returned, from what is known when it is placed.

Training and scoring are MLlib pipelines (distributed feature encoding, L-BFGS logistic
regression, k-means||), and evaluation is a distributed area under the ROC curve on a
held-out, later time window, compared with a simple rate-per-group baseline. The jobs write
the figures as a table beside the scores.
"""

from __future__ import annotations

import json
import math
from dataclasses import dataclass, field

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import OneHotEncoder, StandardScaler, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwheel.functions import labels as L
from cartwheel.operators import aggregates as A
from cartwheel.operators.orders import discount_band, not_cancelled
from cartwheel.plans.feed import order_dedup
from cartwheel.plans.retention import cohort_second_order
from cartwheel.session import materialized, scratch_path
from cartwheel.sources.tables import customers_in, orders_in

RETENTION_TRAIN_BEFORE = "2025-06-01"
RETENTION_EVAL = ("2025-06-01", "2025-10-02")
RETURN_TRAIN_BEFORE = "2025-10-01"
RETURN_EVAL = ("2025-10-01", "2025-12-31")
SEED = 42


@dataclass
class ScoredModel:
    """Scores for every row, with the held-out evaluation figures."""

    scores: DataFrame
    metrics: dict = field(default_factory=dict)


def _categorical_stages(columns: list[str]):
    idx = StringIndexer(inputCols=columns, outputCols=[f"{c}_idx" for c in columns], handleInvalid="keep",
                        stringOrderType="alphabetAsc")
    enc = OneHotEncoder(inputCols=[f"{c}_idx" for c in columns], outputCols=[f"{c}_vec" for c in columns],
                        handleInvalid="keep")
    return [idx, enc], [f"{c}_vec" for c in columns]


def probability(col: str = "probability") -> Column:
    """The chance of label 1 from a classifier's output column."""
    return vector_to_array(F.col(col))[1].cast("double")


def area_under_curve(df: DataFrame, score: str, label: str = "label", weight: str | None = None) -> float | None:
    """Area under the ROC curve, or None where only one label occurs; a row counts ``weight`` times."""
    if df.select(label).distinct().count() < 2:
        return None
    ev = BinaryClassificationEvaluator(rawPredictionCol="_score", labelCol="_label", weightCol="_weight", metricName="areaUnderROC")
    times = F.lit(1.0) if weight is None else F.col(weight)
    return ev.evaluate(df.select(*[c.cast("double").alias(n) for n, c in (("_score", F.col(score)), ("_label", F.col(label)), ("_weight", times))]))


def _group_rate_baseline(train: DataFrame, evaluation: DataFrame, group: str) -> DataFrame:
    """Score evaluation rows by the training rate of their group (unseen groups: overall rate).

    The rows keep their ``weight`` if they have one."""
    rates = train.groupBy(group).agg(F.avg("label").alias("_rate"))
    overall = train.select(F.avg("label")).scalar()
    return evaluation.join(rates, evaluation[group].eqNullSafe(rates[group]), "left").select(
        *[evaluation[c] for c in ("label", "weight") if c in evaluation.columns], F.coalesce(F.col("_rate"), overall).alias("baseline_score")
    )


# ---------------------------------------------------------------------------------------
# RFM segments


def rfm_features(customers: DataFrame, orders: DataFrame, as_of: str = L.AS_OF) -> DataFrame:
    """Recency (days since the last order, or since signup for non-buyers), order count and
    lifetime value per customer."""
    base = A.customer_base(customers, A.customer_order_stats(orders), as_of)
    since_signup = F.datediff(F.lit(as_of).cast("date"), F.col("signup_date"))
    return base.select(
        "customer_id",
        F.coalesce(F.col("days_since_last_order"), since_signup, F.lit(0)).cast("double").alias("recency_days"),
        F.col("total_orders").cast("double").alias("frequency"),
        F.col("lifetime_value").cast("double").alias("monetary"),
    )


def rfm_kmeans_segments(customers: DataFrame, orders: DataFrame, k: int = 4, as_of: str = L.AS_OF) -> DataFrame:
    """Cluster customers on standardised log recency, frequency and value with k-means."""
    feats = rfm_features(customers, orders, as_of).select(
        "*",
        F.log1p(F.greatest(F.col("recency_days"), F.lit(0.0))).alias("r"),
        F.log1p("frequency").alias("f"),
        F.log1p(F.greatest(F.col("monetary"), F.lit(0.0))).alias("m"),
    )
    pipeline = Pipeline(stages=[
        VectorAssembler(inputCols=["r", "f", "m"], outputCol="raw"),
        StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True),
        KMeans(k=k, seed=SEED, featuresCol="features", predictionCol="segment"),
    ])
    feats = materialized(feats, "rfm_features")
    model = pipeline.fit(feats)
    return model.transform(feats).select(
        "customer_id", "recency_days", "frequency", "monetary", F.col("segment").cast("int").alias("segment")
    )


# ---------------------------------------------------------------------------------------
# Retention propensity

# Candidate feature sets, simplest first; the one that validates best is used.
SIGNUP_FEATURE_SETS = (
    ("marketing_channel",),
    ("marketing_channel", "signup_month"),
    ("marketing_channel", "loyalty_tier", "age_band"),
    ("marketing_channel", "signup_month", "loyalty_tier", "age_band", "state"),
)
RETENTION_VALIDATE_FROM = "2025-01-01"


def signup_features(customers: DataFrame) -> DataFrame:
    """What is known at signup: channel, tier, state, month of year and age band."""
    age = F.col("age")
    band = (
        F.when(age.isNull(), "unknown")
        .when(age < 25, "<25").when(age < 35, "25-34").when(age < 45, "35-44").when(age < 55, "45-54")
        .when(age < 65, "55-64").otherwise("65+")
    )
    return customers.select(
        "customer_id", "signup_date", "marketing_channel", "loyalty_tier", "state",
        F.month("signup_date").cast("string").alias("signup_month"), band.alias("age_band"),
    )


def _signup_model(features) -> Pipeline:
    stages, vecs = _categorical_stages(list(features))
    return Pipeline(stages=stages + [
        VectorAssembler(inputCols=vecs, outputCol="features"),
        LogisticRegression(featuresCol="features", labelCol="label", regParam=0.01, maxIter=50),
    ])


def choose_signup_features(train: DataFrame) -> tuple:
    """Pick the feature set with the best AUC when fitted on the earlier part of the training
    signups and scored on the later part; a richer set must beat a simpler one outright."""
    cut = F.lit(RETENTION_VALIDATE_FROM).cast("date")
    fit_part, check_part = train.filter(F.col("signup_date") < cut), train.filter(F.col("signup_date") >= cut)
    best, best_auc = SIGNUP_FEATURE_SETS[0], None
    for features in SIGNUP_FEATURE_SETS:
        scored = _signup_model(features).fit(fit_part).transform(check_part).select("label", probability().alias("p"))
        auc = area_under_curve(scored, "p")
        if auc is not None and (best_auc is None or auc > best_auc):
            best, best_auc = features, auc
    return best


def retention_propensity(customers: DataFrame, orders: DataFrame) -> ScoredModel:
    """Train on signups before the cut-off, score every customer, evaluate on later signups."""
    labels = cohort_second_order(customers, orders).select("customer_id", F.col("retained_within_90d").alias("label"))
    data = signup_features(customers).join(labels, "customer_id", "left").withColumn(
        "label", F.coalesce("label", F.lit(0)).cast("double")
    ).persist()
    train = data.filter(F.col("signup_date") < F.lit(RETENTION_TRAIN_BEFORE).cast("date"))
    features = choose_signup_features(train)
    model = _signup_model(features).fit(train)
    scored = model.transform(data).select("customer_id", "signup_date", "marketing_channel", "label",
                                          probability().alias("retention_probability"))
    lo, hi = RETENTION_EVAL
    in_eval = F.col("signup_date").between(F.lit(lo).cast("date"), F.lit(hi).cast("date"))
    evaluation = scored.filter(in_eval)
    metrics = {
        "features": list(features),
        "model_auc": area_under_curve(evaluation, "retention_probability"),
        "baseline_auc": area_under_curve(_group_rate_baseline(train, data.filter(in_eval), "marketing_channel"), "baseline_score"),
        "train_rows": train.count(),
        "eval_rows": evaluation.count(),
    }
    return ScoredModel(scored.select("customer_id", "retention_probability"), metrics)


# ---------------------------------------------------------------------------------------
# Return risk

# Candidate feature sets (labels, numbers), simplest first.
ORDER_FEATURE_SETS = (
    (("discount_bucket",), ()),
    (("discount_bucket", "product_category"), ()),
    (("discount_bucket", "product_category", "shipping_method", "payment_method"), ("discount", "qty", "log_price")),
)
RETURN_VALIDATE_FROM = "2025-04-01"


def order_features(orders: DataFrame) -> DataFrame:
    """What is known when an order is placed: category, discount, shipping, payment, basket."""
    return orders.select(
        "order_id", "order_date", "order_status", "product_category", "shipping_method", "payment_method",
        discount_band().alias("discount_bucket"),
        F.coalesce(F.col("discount_percent"), F.lit(0)).cast("double").alias("discount"),
        F.coalesce(F.col("quantity"), F.lit(1)).cast("double").alias("qty"),
        F.log1p(F.greatest(F.coalesce(F.col("unit_price"), F.lit(0)).cast("double"), F.lit(0.0))).alias("log_price"),
    )


def _return_model(categories, numbers) -> Pipeline:
    stages, vecs = _categorical_stages(list(categories))
    return Pipeline(stages=stages + [
        VectorAssembler(inputCols=vecs + list(numbers), outputCol="features"),
        LogisticRegression(featuresCol="features", labelCol="label", weightCol="weight", regParam=0.001, maxIter=50),
    ])


def alike_rows(rows: DataFrame, features: tuple) -> DataFrame:
    """``rows`` with the ``weight`` at which a model of ``features`` counts them.

    Labels alone have few combinations: these are counted once, and a model then reads the
    written counts however many orders there are. With numbers, every row stands for itself.
    """
    categories, numbers = features
    if numbers:
        return rows.withColumn("weight", F.lit(1.0))
    return materialized(rows.groupBy("label", *categories).agg(F.count(F.lit(1)).cast("double").alias("weight")), "alike_rows")


#: Counted rows are fitted in about so many pieces.
PIECES = 100_000


def fit_return_model(rows: DataFrame, features: tuple) -> PipelineModel:
    """Fit a model of ``features`` on all labelled ``rows``.

    Spark takes the spread of a feature from the weights' squares too, so a few heavy rows would
    be scaled otherwise than the orders they stand for. Counts are therefore cut into even pieces,
    which are single orders in a small table.
    """
    alike = alike_rows(rows, features)
    if not features[1]:
        most = math.ceil((alike.agg(F.sum("weight")).first()[0] or 1) / PIECES)
        piece = F.explode(F.sequence(F.lit(0), F.ceil(F.col("weight") / most).cast("int") - 1))
        left = F.col("weight") - F.col("_piece") * most
        alike = alike.withColumn("_piece", piece).withColumn("weight", F.least(F.lit(float(most)), left))
    return _return_model(*features).fit(alike)


def auc_error(auc: float, positives: int, negatives: int) -> float:
    """Standard error of an area under the ROC curve, by Hanley and McNeil."""
    q1, q2 = auc / (2 - auc), 2 * auc * auc / (1 + auc)
    spread = auc * (1 - auc) + (positives - 1) * (q1 - auc * auc) + (negatives - 1) * (q2 - auc * auc)
    return math.sqrt(max(spread, 0.0) / (positives * negatives))


def choose_return_features(train: DataFrame) -> tuple:
    """The simplest feature set that validates within two standard errors of the best.

    The sets are fitted on the earlier part of the training orders and scored on the later part.
    Two errors ask for evidence at about the 95 % level before band rates give way to more.
    """
    cut = F.lit(RETURN_VALIDATE_FROM).cast("date")
    fit_part, check_part = train.filter(F.col("order_date") < cut), train.filter(F.col("order_date") >= cut)
    counts = {r["label"]: r["count"] for r in check_part.groupBy("label").count().collect()}
    if len(counts) < 2 or fit_part.isEmpty():
        return ORDER_FEATURE_SETS[0]
    aucs = []
    for features in ORDER_FEATURE_SETS:
        scored = fit_return_model(fit_part, features).transform(alike_rows(check_part, features))
        aucs.append(area_under_curve(scored.select("label", "weight", probability().alias("p")), "p", weight="weight"))
    best = max(aucs)
    good = best - 2 * auc_error(best, counts[1.0], counts[0.0])
    return next(f for f, auc in zip(ORDER_FEATURE_SETS, aucs) if auc >= good)


def return_risk(orders: DataFrame) -> ScoredModel:
    """Score every current order's chance of return; train on placed orders before the cut-off
    and evaluate on the following quarter."""
    used = ["order_id", "order_date", "order_status", "product_category", "shipping_method", "payment_method",
            "discount_percent", "quantity", "unit_price"]
    feats = materialized(order_features(order_dedup(orders, used)), "return_features")
    labelled = feats.filter(not_cancelled()).withColumn(
        "label", (F.col("order_status") == L.RETURNED).cast("double")
    )
    train = labelled.filter(F.col("order_date") < F.lit(RETURN_TRAIN_BEFORE).cast("date"))
    features = choose_return_features(train)
    model = fit_return_model(train, features)
    scored = model.transform(feats).select("order_id", probability().alias("return_probability"))
    lo, hi = RETURN_EVAL
    in_eval = F.col("order_date").between(F.lit(lo).cast("date"), F.lit(hi).cast("date"))
    evaluation = labelled.filter(in_eval)
    checked = model.transform(alike_rows(evaluation, features)).select("label", "weight", probability().alias("p"))
    by_band = _group_rate_baseline(train, alike_rows(evaluation, ORDER_FEATURE_SETS[0]), "discount_bucket")
    metrics = {
        "features": [*features[0], *features[1]],
        "model_auc": area_under_curve(checked, "p", weight="weight"),
        "baseline_auc": area_under_curve(by_band, "baseline_score", weight="weight"),
        "train_rows": train.count(),
        "eval_rows": evaluation.count(),
    }
    return ScoredModel(scored, metrics)


# ---------------------------------------------------------------------------------------
# Jobs over a folder of tables


def run_rfm_kmeans_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    return rfm_kmeans_segments(customers_in(spark, data_dir), orders_in(spark, data_dir))


def write_scored(model: ScoredModel, out_dir: str) -> DataFrame:
    """Write ``out_dir/scores`` and ``out_dir/evaluation``; the scores, read back.

    The evaluation table has one row per figure: its name, and its value as JSON.
    """
    model.scores.write.parquet(f"{out_dir}/scores")
    spark = model.scores.sparkSession
    figures = [(name, json.dumps(value)) for name, value in model.metrics.items()]
    spark.createDataFrame(figures, "figure string, value string").coalesce(1).write.parquet(f"{out_dir}/evaluation")
    return spark.read.parquet(f"{out_dir}/scores")


def run_retention_propensity(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Scores of all customers; they and the evaluation figures are written to ``out_dir``, by
    default a new folder under the checkpoint folder."""
    model = retention_propensity(customers_in(spark, data_dir), orders_in(spark, data_dir))
    return write_scored(model, out_dir or scratch_path(spark, "retention_propensity"))


def run_return_risk_model(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Scores of all orders, written with the evaluation figures as for the retention scores."""
    return write_scored(return_risk(orders_in(spark, data_dir)), out_dir or scratch_path(spark, "return_risk"))
