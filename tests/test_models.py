"""Classifier tuning, scoring and the classification jobs: laws and quality floors."""

from __future__ import annotations

import json
import os

import pytest
from pyspark.ml.classification import DecisionTreeClassifier, LinearSVC, RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import functions as F

from tessera.operators import features, models
from tessera.operators.cleaning import encode_label
from tessera.plans import classification as cls


@pytest.mark.parametrize("name,grid", [("tune_logistic_regression", 4), ("tune_naive_bayes", 4),
                                       ("tune_decision_tree", 3), ("tune_random_forest", 6)])
def test_tuning_tables(spark, sf, name, grid):
    rows = getattr(cls, name)(spark, sf).collect()
    assert len(rows) == grid
    best = [r for r in rows if r.best]
    assert len(best) == 1
    top = max(r.mean_auc for r in rows)
    assert best[0].mean_auc == top and best[0] == next(r for r in rows if r.mean_auc == top)
    assert all(0.0 <= r.mean_auc <= 1.0 for r in rows)
    assert top > 0.8


def test_grid_order_depth_slowest(spark):
    s = models.spec("random_forest")
    pts = [(pm[s.estimator.maxDepth], pm[s.estimator.numTrees]) for pm in s.grid]
    assert pts == [(5, 5), (5, 10), (5, 15), (10, 5), (10, 10), (10, 15)]


def test_scoring_laws(spark, sf):
    scored = cls.score_test_rows(spark, sf)
    bad = scored.where((F.col("score") < 0) | (F.col("score") > 1)
                       | (F.col("prediction") != F.when(F.col("score") > 0.5, 1.0).otherwise(0.0)))
    assert bad.count() == 0
    rows = cls.scaled_rows(cls.clean_catalogue(spark, sf), cls.MEASUREMENTS, "standard")
    assert scored.count() == rows.where("split = 'test'").count()


def test_standard_job_reports(spark, sf, tmp_path):
    out = str(tmp_path / "run")
    rep = {r.model: r for r in cls.sky_classification_standard_job(spark, sf, out).collect()}
    assert set(rep) == {"logistic_regression", "decision_tree", "random_forest"}
    for r in rep.values():
        assert 0 <= r.roc <= 100 and 0 <= r.accuracy <= 100 and -100 <= r.kappa <= 100
        assert r.roc > 80
    from tessera.sources.reports import parse_reports, read_report_files
    back = parse_reports(read_report_files(spark, f"{out}/reports"), prefix="").collect()
    assert {(r.variant, r.model) for r in back} == {("standard_scaler", m) for m in rep}


def test_pruned_and_minmax_jobs(spark, sf, tmp_path):
    out = str(tmp_path / "pruned")
    pruned = {r.model: r for r in cls.sky_classification_pruned_job(spark, sf, out).collect()}
    assert set(pruned) == {"logistic_regression", "decision_tree", "random_forest"}
    removed = {r.feature for r in spark.read.option("header", True).csv(f"{out}/removed_features").collect()}
    assert len(set("ugriz") - removed) <= 1
    header = spark.read.text(f"{out}/correlation_matrix").first().value
    assert header == "name," + ",".join(cls.JOB_FEATURES)
    mm = {r.model: r for r in cls.sky_classification_minmax_job(spark, sf, str(tmp_path / "mm")).collect()}
    assert set(mm) == {"logistic_regression", "naive_bayes", "decision_tree", "random_forest"}
    assert all(r.roc > 70 for r in [*pruned.values(), *mm.values()])


def test_minmax_rows_lie_in_unit_interval(spark, sf):
    rows = cls.scaled_rows(cls.clean_catalogue(spark, sf), cls.JOB_FEATURES, "minmax")
    flat = rows.select(F.explode("scaled").alias("v"))
    assert flat.where((F.col("v") < 0) | (F.col("v") > 1)).count() == 0


def test_supplied_classifier_and_one_class_folds(spark):
    # Made-up rows: the third fold holds one class only.
    from pyspark.ml.classification import LogisticRegression
    from pyspark.ml.linalg import Vectors
    rows = [(float(i % 2), Vectors.dense([i % 2 + 0.1 * (i % 5), 1.0 * i]), i % 4 // 2) for i in range(40)]
    train = spark.createDataFrame([*rows, (1.0, Vectors.dense([1.2, 3.0]), 2)], ["label", "features", "fold"])
    lr = LogisticRegression(maxIter=5)
    table = models.tuning_table(lr, [{lr.regParam: 0.1}, {lr.regParam: 0.1}, {lr.regParam: 0.01}], train).collect()
    assert [r.point for r in table] == [1, 2, 3] and table[2].params == {"regParam": 0.01}
    assert [r.best for r in table].count(True) == 1 and not table[1].best and all(0.9 < r.mean_auc <= 1 for r in table)
    assert models.cross_validated_auc(lr, [{}], train.where("label = 1")) == [None]
    with pytest.raises(ValueError, match="no parameter maxDepth"):
        models.cross_validated_auc(lr, [{DecisionTreeClassifier().maxDepth: 3}], train)


def test_depths_are_scored_from_one_fit(spark, monkeypatch):
    rows = spark.range(1500).select(
        "id", (F.col("id") % 3).cast("int").alias("fold"),
        ((F.xxhash64("id") % 7 + F.col("id") % 11) > 4).cast("double").alias("label"),
        array_to_vector(F.array(*[(F.xxhash64("id") % k).cast("double") for k in (5, 7, 90)], (F.col("id") % 11).cast("double"))).alias("features"))
    for est, more in ((DecisionTreeClassifier(seed=3), {}), (RandomForestClassifier(seed=3), {"numTrees": 4})):
        grid = [{est.maxDepth: depth} | {est.getParam(name): v for name, v in more.items()} for depth in (2, 6, 4)]
        alone = [models.cross_validated_auc(est, [point], rows)[0] for point in grid]
        fits = []
        fit = type(est).fitMultiple
        monkeypatch.setattr(type(est), "fitMultiple", lambda self, df, points: fits.append(len(points)) or fit(self, df, points))
        assert models.cross_validated_auc(est, grid, rows) == pytest.approx(alone, abs=1e-12)
        assert fits == [1, 1, 1] and len(set(alone)) == 3


def test_unexpected_classes_are_named(spark):
    types = spark.createDataFrame([("galaxy",), ("star",)], "type string")
    assert [r[0] for r in types.select(encode_label("type", "galaxy", "star")).collect()] == [0.0, 1.0]
    for wrong in ("qso", None):
        with pytest.raises(Exception, match=f"unexpected class in column type: {wrong and repr(wrong) or 'NULL'}"):
            types.union(spark.createDataFrame([(wrong,)], "type string")).select(encode_label("type", "galaxy", "star")).collect()


def test_unlabelled_objects_are_classified_with_the_saved_model(spark, sf, tmp_path):
    got = cls.classify_unlabelled_job(spark, sf, str(tmp_path))
    rows = {r.objID: r for r in got.collect()}
    objects = cls.catalogue(spark, sf).distinct().withColumn("usable", features.usable(cls.MEASUREMENTS))
    wanted = {r.objID: r for r in objects.where("type is null or type not in ('galaxy', 'star')").collect()}
    assert set(rows) == set(wanted) and got.count() == len(rows)
    for key, r in rows.items():
        assert r.type == wanted[key].type and (r.score is not None) == wanted[key].usable
        assert r.score is None and r.predicted_type is None or r.predicted_type == ("star" if r.score > 0.5 else "galaxy")
    model = models.load_model(f"{tmp_path}/model")
    vectors = objects.where("usable").select("objID", array_to_vector(features.assemble(objects, cls.MEASUREMENTS)).alias("features"))
    again = {r.objID: r.score for r in models.predict(model, vectors, keep=("objID",)).collect()}
    assert all(again[key] == r.score for key, r in rows.items() if r.score is not None)


def test_supplied_classifiers_replace_their_reports(spark, sf, tmp_path):
    svm = LinearSVC(maxIter=5)
    for _ in range(2):
        got = cls.supplied_classifiers_job(spark, sf, {"svm": (svm, [{svm.regParam: 0.1}])}, str(tmp_path)).collect()
        assert all(r.prediction == float(r.score > 0) for r in got) and len({r.objID for r in got}) == len(got)
        assert {r.prediction for r in got} == {0.0, 1.0}
    assert os.listdir(tmp_path / "reports" / "standard_scaler") == ["svm.csv"] and len(os.listdir(tmp_path / "models")) == 2
    assert json.loads((tmp_path / "chosen" / "svm.json").read_text())["params"] == {"regParam": 0.1}


def test_partitions_grow_no_faster_than_needed():
    assert [models.partitions_for(n) for n in (0, 1_000, 36_000, 230_000)] == [1, 2, 10, 24]
    assert models.partitions_for(3_600_000) == 24 and models.partitions_for(21_600_000) == 87
