"""Classifier tuning and the catalogue classification jobs.

Rows are the clean catalogue rows (see ``tessera.plans.catalogue``); the
label is 0.0 for 'galaxy' and 1.0 otherwise; the split is a seeded 80/20 hash
of ``objID`` (so repeated rows never straddle) and folds are a second,
independent hash of it.
"""

from __future__ import annotations

import json
import uuid
from functools import reduce

from pyspark.ml import Estimator
from pyspark.ml.classification import DecisionTreeClassifier, GBTClassifier, LinearSVC, LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.ml.tuning import ParamGridBuilder
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators import cleaning, features, metrics, models
from tessera.plans.catalogue import MEASUREMENTS, SEED, SKY_SCHEMA, catalogue, clean_catalogue
from tessera.sources.matrix import write_matrix
from tessera.sources.reports import write_reports, write_texts
from tessera.sources.tables import run_dir

# Features of the classification jobs: every catalogue column except the class, in table order.
JOB_FEATURES = [f.name for f in SKY_SCHEMA.fields if f.name != "type"]
PARALLELISM = 4


def scaled_rows(df: DataFrame, feats: list[str], scaler: str) -> DataFrame:
    """objID, label, split and ``scaled`` features, the scaler fitted on all of ``df``."""
    if scaler == "standard":
        col = features.standard_scaled(feats, features.fit_standard(df, feats), "scaled")
    elif scaler == "minmax":
        col = features.minmax_scaled(feats, features.fit_minmax(df, feats), "scaled")
    else:
        raise ValueError(f"unknown scaler {scaler!r}")
    return df.select("objID", "label", col, features.split_column(df, "objID", 0.2, SEED).alias("split"))


def training_sets(rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(train, test) as objID, label and features vector, training rows with their fold."""
    train = models.as_training(rows.where("split = 'train'"), "scaled", "objID", 3, SEED)
    return train, rows.where("split = 'test'").select("objID", "label", array_to_vector("scaled").alias("features"))


def _measurement_sets(spark: SparkSession, data_dir: str, scaler: str) -> tuple[DataFrame, DataFrame]:
    return training_sets(scaled_rows(clean_catalogue(spark, data_dir), MEASUREMENTS, scaler))


def _tune_query(spark: SparkSession, data_dir: str, model: str, scaler: str) -> DataFrame:
    train, _ = _measurement_sets(spark, data_dir, scaler)
    train = models.spread(train).cache()
    try:
        return models.grid_table(model, train, 3, SEED, PARALLELISM)
    finally:
        train.unpersist()


def tune_logistic_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean 3-fold AUC of each regParam on standard-scaled training rows."""
    return _tune_query(spark, data_dir, "logistic_regression", "standard")


def tune_naive_bayes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean 3-fold AUC of each smoothing on min-max scaled training rows."""
    return _tune_query(spark, data_dir, "naive_bayes", "minmax")


def tune_decision_tree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean 3-fold AUC of each maxDepth on standard-scaled training rows."""
    return _tune_query(spark, data_dir, "decision_tree", "standard")


def tune_random_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean 3-fold AUC of each (maxDepth, numTrees) on standard-scaled training rows."""
    return _tune_query(spark, data_dir, "random_forest", "standard")


def tune_supplied_classifier(spark: SparkSession, data_dir: str, estimator: Estimator | None = None,
                             grid: list[dict] | None = None) -> DataFrame:
    """Mean 3-fold AUC of the caller's classifier over the caller's grid; boosted trees when none is given."""
    if estimator is None:
        estimator = GBTClassifier(seed=SEED)
        grid = (ParamGridBuilder().addGrid(estimator.maxDepth, [3, 5]).addGrid(estimator.maxIter, [5, 10]).build())
    train = models.spread(_measurement_sets(spark, data_dir, "standard")[0]).cache()
    try:
        return models.tuning_table(estimator, grid or [{}], train, 3, PARALLELISM)
    finally:
        train.unpersist()


def score_test_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Logistic regression (regParam 0.01) fitted on the training rows, scoring every test row."""
    train, test = _measurement_sets(spark, data_dir, "standard")
    model = LogisticRegression(maxIter=10, elasticNetParam=0.8, regParam=0.01).fit(models.spread(train))
    return models.predict(model, test)


def model_battery(spark: SparkSession, data_dir: str, chosen: tuple[str, ...] = models.DEFAULT_BATTERY) -> DataFrame:
    """Tune, fit and evaluate the chosen models on standard-scaled measurements."""
    train, test = _measurement_sets(spark, data_dir, "standard")
    return models.run_battery(train, test, chosen, 3, SEED, PARALLELISM)


def classify_unlabelled_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Learn star from galaxy by the objects of known class, save the model, and classify all other objects with it.

    Objects with a missing measurement get no class. The model is a random
    forest, saved to ``out_dir/model``; the scores come from the saved one.
    """
    path = f"{out_dir or run_dir(spark, 'classify_unlabelled')}/model"
    objects = catalogue(spark, data_dir).distinct().withColumn("_usable", features.usable(MEASUREMENTS))
    known = F.coalesce(F.col("type").isin("galaxy", "star"), F.lit(False))
    learned = objects.where(known & F.col("_usable")).select(
        "objID", cleaning.encode_label("type", "galaxy", "star").alias("label"), features.assemble(objects, MEASUREMENTS))
    train = models.spread(models.as_training(learned)).cache()
    try:
        models.save_model(models.tune("random_forest", train, 3, SEED, PARALLELISM).model, path)
    finally:
        train.unpersist()
    filled = F.array(*[F.when(F.col("_usable"), F.col(c)).otherwise(0.0) for c in MEASUREMENTS])
    others = objects.where(~known).select("objID", "type", "_usable", array_to_vector(filled).alias("features"))
    scored = models.predict(models.load_model(path), others, keep=("objID", "type", "_usable"))
    return scored.select("objID", "type", F.when(F.col("_usable"), F.col("score")).alias("score"),
                         F.when(F.col("_usable"), F.when(F.col("prediction") == 1, "star").otherwise("galaxy"))
                         .alias("predicted_type"))


def usual_suspects() -> dict[str, tuple[Estimator, list[dict]]]:
    """A linear support vector machine and a decision tree, with small grids."""
    svm, tree = LinearSVC(), DecisionTreeClassifier(seed=SEED)
    return {"linear_svm": (svm, ParamGridBuilder().addGrid(svm.regParam, [0.1, 0.01]).build()),
            "decision_tree": (tree, ParamGridBuilder().addGrid(tree.impurity, ["gini", "entropy"])
                              .addGrid(tree.maxDepth, [5, 10]).build())}


def supplied_classifiers_job(spark: SparkSession, data_dir: str, classifiers: dict[str, tuple[Estimator, list[dict]]] | None = None,
                             out_dir: str | None = None) -> DataFrame:
    """Tune, fit and save the caller's classifiers, and score the test objects with the saved models.

    ``classifiers`` has an estimator and its grid by name; ``usual_suspects``
    when none are given. Below ``out_dir`` every run saves its models to a new
    folder, and replaces the metric reports ``reports/standard_scaler/<name>.csv``
    and the chosen grid points ``chosen/<name>.json``.
    """
    out = out_dir or run_dir(spark, "supplied_classifiers")
    train, test = _measurement_sets(spark, data_dir, "standard")
    train, test = models.spread(train).cache(), test.dropDuplicates(["objID"])
    scored, chosen = [], {}
    try:
        for name, (estimator, grid) in (classifiers or usual_suspects()).items():
            tuned = models.fit_best(estimator, grid, train, 3, PARALLELISM)
            path = f"{out}/models/{uuid.uuid4().hex}/{name}"
            models.save_model(tuned.model, path)
            chosen[f"{name}.json"] = json.dumps({"mean_auc": tuned.means[tuned.best], "model": path,
                                                 "params": {p.name: v for p, v in grid[tuned.best].items()}})
            scored.append(models.predict(models.load_model(path), test).select(F.lit(name).alias("model"), "*"))
    finally:
        train.unpersist()
    write_texts(chosen, f"{out}/chosen")
    result = reduce(DataFrame.unionAll, scored)
    write_reports(metrics.evaluate(result, ["model"]).withColumn("variant", F.lit("standard_scaler")), f"{out}/reports")
    return result


def _describe(raw: DataFrame) -> None:
    """Print schema, row and column counts and the most frequent classes."""
    raw.printSchema()
    counts = cleaning.class_counts(raw, "type")
    print(f"rows: {raw.count()}  columns: {len(raw.columns)}")
    for r in counts.orderBy(F.desc("count"), "type").limit(20).collect():
        print(f"  {r['type']!r}: {r['count']}")


def classification_job(spark: SparkSession, data_dir: str, variant: str, scaler: str, prune: bool,
                       chosen: tuple[str, ...], out_dir: str | None = None) -> DataFrame:
    """Clean, (prune,) scale, split, tune and evaluate; write one report per model under ``variant/``."""
    out = out_dir or run_dir(spark, variant)
    raw = catalogue(spark, data_dir)
    _describe(raw)
    kept = features.with_label(features.clean_rows(raw, JOB_FEATURES, ("rowv", "colv")))
    feats = list(JOB_FEATURES)
    if prune:
        values = features.correlation_values(kept, feats)
        pairs = [(a, b, values[i][j]) for i, a in enumerate(feats) for j, b in enumerate(feats)]
        matrix = spark.createDataFrame(pairs, "feature_a string, feature_b string, corr double")
        write_matrix(matrix, feats, f"{out}/correlation_matrix")
        keep = features.prune_correlated([p for p in pairs if p[0] != p[1]], feats, 0.7, "keep_first")
        removed = [f for f in feats if not keep[f]]
        print(f"removed correlated features: {removed}")
        spark.createDataFrame([(f,) for f in removed], "feature string").coalesce(1).write.mode(
            "errorifexists").option("header", True).csv(f"{out}/removed_features")
        feats = [f for f in feats if keep[f]]
    train, test = training_sets(scaled_rows(kept, feats, scaler))
    report = models.run_battery(train, test, chosen, 3, SEED, PARALLELISM)
    write_reports(report.withColumn("variant", F.lit(variant)), f"{out}/reports")
    return report.select("model", "roc", "accuracy", "kappa", "recall", "f1")


def sky_classification_standard_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Standard scaling; logistic regression, decision tree and random forest."""
    return classification_job(spark, data_dir, "standard_scaler", "standard", False,
                              models.DEFAULT_BATTERY, out_dir)


def sky_classification_pruned_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """As the standard job after removing correlated features (|r| >= 0.7, keep-first)."""
    return classification_job(spark, data_dir, "standard_scaler_no_correlated_characteristics", "standard",
                              True, models.DEFAULT_BATTERY, out_dir)


def sky_classification_minmax_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Min-max scaling; adds multinomial naive Bayes to the models compared."""
    return classification_job(spark, data_dir, "minmax_scaler", "minmax", False,
                              ("logistic_regression", "naive_bayes", "decision_tree", "random_forest"), out_dir)
