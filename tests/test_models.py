"""Models: every row scored, and held-out AUC no worse than the simple group-rate baseline."""

import json
import os

import pytest
from pyspark.sql import functions as F

from cartwheel.plans import models as M
from cartwheel.session import scratch_path
from cartwheel.sources.tables import customers_in, orders_in


def test_retention_propensity(spark, medium_dir):
    out = scratch_path(spark, "propensity-test")
    scores = M.run_retention_propensity(spark, medium_dir, out)
    assert scores.count() == customers_in(spark, medium_dir).count()
    assert scores.filter(F.col("retention_probability").isNull() | (F.col("retention_probability") < 0)
                         | (F.col("retention_probability") > 1)).count() == 0
    m = {r.figure: json.loads(r.value) for r in spark.read.parquet(f"{out}/evaluation").collect()}
    assert m["model_auc"] >= m["baseline_auc"] - 0.01, m


@pytest.mark.parametrize("size", ["sf0.001", "sf0.01", "sf0.1", "odd"])
def test_return_risk(spark, data_root, size):
    data_dir, out = os.path.join(data_root, size), scratch_path(spark, "return-risk-test")
    scores = M.run_return_risk_model(spark, data_dir, out)
    assert scores.count() == orders_in(spark, data_dir).select("order_id").distinct().count()
    assert scores.filter(F.col("return_probability").isNull()).count() == 0
    m = {r.figure: json.loads(r.value) for r in spark.read.parquet(f"{out}/evaluation").collect()}
    assert m["model_auc"] >= m["baseline_auc"] - 0.01, m


def test_rfm_segments(spark, odd_dir):
    out = M.run_rfm_kmeans_segments(spark, odd_dir)
    assert out.count() == customers_in(spark, odd_dir).count()
    assert out.select("segment").distinct().count() == 4
    # the top-spending segment should have a higher mean value than the lowest one
    means = sorted(r[1] for r in out.groupBy("segment").agg(F.avg("monetary")).collect())
    assert means[-1] > means[0]


def test_return_model_of_labels_alone_reads_counts(spark):
    # made-up orders: one in five or in nine is returned
    rows = spark.range(3000).selectExpr(
        "IF(id % 3 = 0, 'No', 'High') AS discount_bucket", "CAST(id % IF(id % 3 = 0, 9, 5) = 0 AS double) AS label"
    )
    bands = M.ORDER_FEATURE_SETS[0]
    alike = M.alike_rows(rows, bands)
    assert alike.count() == 4 and alike.agg(F.sum("weight")).first()[0] == 3000
    each = M._return_model(*bands).fit(rows.withColumn("weight", F.lit(1.0)))
    counted = M.fit_return_model(rows, bands)
    scores = [{r.discount_bucket: r.p for r in m.transform(alike).select("discount_bucket", M.probability().alias("p")).collect()} for m in (each, counted)]
    assert scores[1] == pytest.approx(scores[0], abs=1e-7)


def test_counts_are_cut_into_even_pieces(spark, monkeypatch):
    monkeypatch.setattr(M, "PIECES", 100)
    fitted = []
    monkeypatch.setattr(M, "_return_model", lambda *features: type("Model", (), {"fit": lambda self, df: fitted.append(df.collect())})())
    # made-up orders
    rows = spark.range(2050).selectExpr("IF(id < 7, 'Low', 'No') AS discount_bucket", "CAST(id % 2 AS double) AS label")
    M.fit_return_model(rows, M.ORDER_FEATURE_SETS[0])
    weights = [r.weight for r in fitted[0]]
    assert len(weights) <= 104 and sum(weights) == 2050 and 0 < min(weights) and max(weights) <= 21
