"""Models: held-out accuracy of the failure model, shape of the usage segments."""

from __future__ import annotations

import os

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from lakeops.plans import reports as R
from tests.conftest import data_root


def test_failure_model_held_out_auc(spark):
    folder = os.path.join(data_root(), "sf0.1")
    scored = R.job_failure_model(spark, folder).withColumn("y", F.col("label").cast("double")).cache()
    assert scored.filter((F.col("p_fail") < 0) | (F.col("p_fail") > 1)).count() == 0
    assert scored.select("run_id").distinct().count() == scored.count()
    auc = BinaryClassificationEvaluator(rawPredictionCol="p_fail", labelCol="y").evaluate(scored)
    assert auc >= 0.70


def test_segments_cover_clusters_with_usage(spark, sf_small):
    seg = R.cluster_usage_segments(spark, sf_small, k=4)
    usage = R.tables.billing_usage(spark, sf_small).filter(
        "usage_type = 'COMPUTE' AND usage_metadata.cluster_id IS NOT NULL")
    clusters = usage.select("workspace_id", "usage_metadata.cluster_id").distinct().count()
    assert seg.count() == clusters
    assert {r["segment"] for r in seg.select("segment").distinct().collect()} <= {0, 1, 2, 3}
    assert seg.filter("peak_hour < 0 OR peak_hour > 23").count() == 0
