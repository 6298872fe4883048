"""Metrics over scored rows and stored metric reports."""

from __future__ import annotations

import pytest

from tessera.operators import metrics
from tessera.plans import evaluation as ev
from tests.oracle import assert_matches


def _f5(spark):
    rows = [(0.0, s) for s in (0.1, 0.2, 0.4, 0.4, 0.6, 0.7)] + [(1.0, s) for s in (0.4, 0.7, 0.8, 0.9)]
    return spark.createDataFrame([("v", "m", lab, sc, 1.0 if sc > 0.5 else 0.0) for lab, sc in rows],
                                 "variant string, model string, label double, score double, prediction double")


def test_hand_report(spark):
    r = metrics.evaluate(_f5(spark), ["variant", "model"]).first()
    assert (r.roc, r.accuracy, r.kappa, r.recall, r.f1) == (85.417, 70.0, 40.0, 75.0, 66.667)
    cm = metrics.confusion_matrix(_f5(spark), ["variant"]).first()
    assert (cm.tn, cm.fp, cm.fn, cm.tp) == (4, 2, 1, 3)
    m = metrics.classification_metrics(_f5(spark), ["variant"]).first()
    assert m.precision == pytest.approx(0.6)


def test_single_class_gives_nulls(spark):
    df = spark.createDataFrame([("v", 0.0, 0.2, 0.0), ("v", 0.0, 0.3, 0.0)],
                               "variant string, label double, score double, prediction double")
    r = metrics.evaluate(df, ["variant"]).first()
    assert r.accuracy == 100.0 and r.roc is None and r.kappa is None and r.recall is None and r.f1 is None


def test_auc_matches_brute_force(spark):
    import random
    rnd = random.Random(7)
    rows = [("g", float(rnd.random() < 0.4), round(rnd.random(), 2)) for _ in range(400)]
    df = spark.createDataFrame(rows, "g string, label double, score double")
    pos = [s for _, lab, s in rows if lab == 1.0]
    neg = [s for _, lab, s in rows if lab == 0.0]
    brute = sum((p > q) + 0.5 * (p == q) for p in pos for q in neg) / (len(pos) * len(neg))
    assert metrics.roc_auc(df, ["g"]).first().auc == pytest.approx(brute, abs=1e-12)
    assert metrics.roc_auc_binned(df, ["g"]).first().auc == pytest.approx(brute, abs=1e-12)


@pytest.mark.parametrize("name,sql", [
    ("roc_auc_exact", ev.ROC_AUC_EXACT_SQL), ("confusion_matrix", ev.CONFUSION_MATRIX_SQL),
    ("classification_metrics", ev.CLASSIFICATION_METRICS_SQL),
    ("best_model_per_variant", ev.BEST_MODEL_PER_VARIANT_SQL),
    ("evaluation_report_job", ev.EVALUATION_REPORT_SQL), ("compare_runs_job", ev.COMPARE_RUNS_SQL),
])
def test_matches_sql(spark, sf, name, sql):
    assert_matches(getattr(ev, name)(spark, sf), sf, sql)


def test_binned_close_to_exact(spark, sf):
    exact = {(r.variant, r.model): r.auc for r in ev.roc_auc_exact(spark, sf).collect()}
    binned = {(r.variant, r.model): r.auc for r in ev.roc_auc_binned(spark, sf).collect()}
    assert exact.keys() == binned.keys()
    for k, v in exact.items():
        assert binned[k] == pytest.approx(v, rel=0.01)


def test_agrees_with_spark_evaluators(spark, sf):
    from pyspark.ml.evaluation import BinaryClassificationEvaluator, MulticlassClassificationEvaluator
    from pyspark.ml.functions import array_to_vector
    from pyspark.sql import functions as F

    preds = spark.read.parquet(f"{sf}/predictions.parquet")
    pair = preds.where((F.col("variant") == "standard_scaler") & (F.col("model") == "logistic_regression"))
    vec = pair.select("label", "prediction",
                      array_to_vector(F.array(F.lit(1.0) - F.col("score"), F.col("score"))).alias("raw"))
    exact = metrics.roc_auc(pair, []).first().auc
    spark_auc = BinaryClassificationEvaluator(rawPredictionCol="raw", numBins=0).evaluate(vec)
    assert exact == pytest.approx(spark_auc, abs=1e-9)
    m = metrics.classification_metrics(pair, []).first()
    acc = MulticlassClassificationEvaluator(metricName="accuracy").evaluate(vec)
    rec = MulticlassClassificationEvaluator(metricName="recallByLabel", metricLabel=1.0).evaluate(vec)
    prec = MulticlassClassificationEvaluator(metricName="precisionByLabel", metricLabel=1.0).evaluate(vec)
    assert (m.accuracy, m.recall, m.precision) == pytest.approx((acc, rec, prec))


def test_compare_evaluated_runs(spark, sf):
    assert_matches(ev.compare_evaluated_runs(spark, sf), sf, ev.COMPARE_EVALUATED_RUNS_SQL)
