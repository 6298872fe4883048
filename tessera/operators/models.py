"""Binary classifiers: grids, cross-validated tuning, fitting, scoring and a model battery.

Every model follows one recipe: search a grid by cross-validated ROC AUC on
the training rows, fit the best point on all training rows, score the test
rows, evaluate. Folds come from a seeded hash of the row key (``fold``
column), so the search is repeatable whatever the partitioning. Grid points
are fitted concurrently (``parallelism``) over a cached training set.
"""

from __future__ import annotations

import math
import time
from dataclasses import dataclass
from functools import reduce
from multiprocessing.pool import ThreadPool

from pyspark.ml import Estimator, Model, PipelineModel
from pyspark.ml.classification import (DecisionTreeClassifier, LogisticRegression, NaiveBayes,
                                       RandomForestClassifier)
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.tuning import ParamGridBuilder
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.operators import metrics
from tessera.operators.features import fold_column
from tessera.operators.tree_depths import LEAF, depth_of, nested_points, scores_at_depths

SEED = 1701
# A training set of n rows gets the square root of n over this many partitions.
ROOT_ROWS_PER_PARTITION = 20
# Beyond this number of partitions, only as many as keep each below so many rows.
ENOUGH_PARTITIONS, ROWS_PER_PARTITION = 24, 250_000
MODELS = ("logistic_regression", "naive_bayes", "decision_tree", "random_forest")
DEFAULT_BATTERY = ("logistic_regression", "decision_tree", "random_forest")


@dataclass
class Spec:
    """An estimator, its search grid and the names under which grid values are reported."""

    estimator: Estimator
    grid: list
    columns: list[tuple[str, object, str]]  # (report column, Param, Spark type)


def spec(model: str, seed: int = SEED) -> Spec:
    """The estimator and grid of one of ``MODELS``."""
    if model == "logistic_regression":
        est = LogisticRegression(maxIter=10, elasticNetParam=0.8)
        grid = ParamGridBuilder().addGrid(est.regParam, [0.1, 0.01, 0.001, 0.0001]).build()
        return Spec(est, grid, [("reg_param", est.regParam, "double")])
    if model == "naive_bayes":
        est = NaiveBayes(modelType="multinomial")
        grid = ParamGridBuilder().addGrid(est.smoothing, [0.1, 0.5, 1.0, 2.0]).build()
        return Spec(est, grid, [("smoothing", est.smoothing, "double")])
    if model == "decision_tree":
        est = DecisionTreeClassifier(impurity="gini", maxBins=32, seed=seed)
        grid = ParamGridBuilder().addGrid(est.maxDepth, [5, 10, 15]).build()
        return Spec(est, grid, [("max_depth", est.maxDepth, "int")])
    if model == "random_forest":
        # Rows keep the nodes they have come to, instead of going through all trees again for every level.
        est = RandomForestClassifier(seed=seed, cacheNodeIds=True, checkpointInterval=-1)
        grid = (ParamGridBuilder().addGrid(est.maxDepth, [5, 10])
                .addGrid(est.numTrees, [5, 10, 15]).build())
        return Spec(est, grid, [("max_depth", est.maxDepth, "int"), ("num_trees", est.numTrees, "int")])
    raise ValueError(f"unknown model {model!r}; expected one of {MODELS}")


def class_one_score(scored: DataFrame) -> Column:
    """Probability of class 1, or the signed decision value of a classifier that has no probabilities."""
    return vector_to_array(F.col("probability" if "probability" in scored.columns else "rawPrediction"))[1]


def cross_validated_auc(estimator: Estimator, grid: list[dict], train: DataFrame, folds: int = 3,
                        parallelism: int = 4) -> list[float | None]:
    """Mean exact ROC AUC over the held-out folds of every grid point.

    A fold whose held-out rows or remaining rows are all of one class is left
    out; without any other fold the mean is None. All grid points of a fold are
    fitted side by side and evaluated in one job. Trees and forests that differ
    in depth only are fitted once, at the largest depth.
    """
    unknown = {p.name for point in grid for p in point if not estimator.hasParam(p.name)}
    if unknown:
        raise ValueError(f"{type(estimator).__name__} has no parameter {', '.join(sorted(unknown))}")
    classes = [F.count_if((F.col("fold") == k) & (F.col("label") == label)).alias(f"n{k}_{int(label)}")
               for k in range(folds) for label in (0.0, 1.0)]
    n = train.agg(*classes).first()
    total = [sum(n[f"n{k}_{label}"] for k in range(folds)) for label in (0, 1)]

    nested = nested_points(estimator, grid)
    deepest = [grid[points[0]] | ({estimator.leafCol: LEAF} if len(points) > 1 else {}) for points in nested]

    def of_fold(k: int) -> list[float]:
        rest, held = train.where(F.col("fold") != k), train.where(F.col("fold") == k)
        fits = estimator.fitMultiple(rest, deepest)

        def fit_and_score(_) -> DataFrame:
            i, model = next(fits)
            rows, (first, *others) = model.transform(held), nested[i]
            scores = [F.struct(F.lit(first).alias("point"), class_one_score(rows).alias("score"))]
            if others:
                rows = rows.withColumn("_at", scores_at_depths(model, rows, [depth_of(estimator, grid[j]) for j in others]))
                scores += [F.struct(F.lit(j).alias("point"), F.col("_at")[at].alias("score")) for at, j in enumerate(others)]
            return rows.select("label", F.inline(F.array(*scores)))

        with ThreadPool(parallelism) as pool:
            scored = pool.map(fit_and_score, nested)
        scores = reduce(DataFrame.unionAll, scored).cache()
        aucs = metrics.roc_auc(scores, ["point"]).collect()
        scores.unpersist()
        return [row["auc"] for row in sorted(aucs, key=lambda row: row["point"])]

    whole = [k for k in range(folds) if not any(n[f"n{k}_{label}"] in (0, total[label]) for label in (0, 1))]
    with ThreadPool(max(len(whole), 1)) as pool:
        found = pool.map(of_fold, whole)
    return [sum(aucs) / len(aucs) if aucs else None for aucs in ([fold[i] for fold in found] for i in range(len(grid)))]


def best_point(means: list[float | None]) -> int:
    """Index of the highest mean; the first wins ties."""
    return max(range(len(means)), key=lambda i: (-1.0 if means[i] is None else means[i], -i))


def as_training(df: DataFrame, features: str = "features", key: str = "objID", folds: int = 3,
                seed: int = SEED) -> DataFrame:
    """``key``, ``label``, ``features`` as an ML vector and a seeded ``fold`` column from the key."""
    return df.select(key, "label", array_to_vector(F.col(features)).alias("features"),
                     fold_column(df, key, folds, seed).alias("fold"))


def partitions_for(rows: int) -> int:
    """Number of partitions for a training set: every pass of a fit sends a result from each to the driver."""
    by_root = math.ceil((rows + 1) ** 0.5 / ROOT_ROWS_PER_PARTITION)
    return min(by_root, max(ENOUGH_PARTITIONS, math.ceil(rows / ROWS_PER_PARTITION)))


def spread(df: DataFrame, key: str = "objID") -> DataFrame:
    """``df`` dealt by ``key`` over partitions whose number follows from its rows, and ordered in each.

    Iterative fits run one task per partition per pass, and sampling ones draw
    by partition: this way fits neither idle nor depend on the cluster.
    """
    return df.repartition(partitions_for(df.count()), key).sortWithinPartitions(key)


@dataclass
class Tuned:
    """A classifier fitted at the best point of its grid, and how every point did."""

    model: Model
    grid: list[dict]
    means: list[float | None]
    seconds: float

    @property
    def best(self) -> int:
        return best_point(self.means)


def fit_best(estimator: Estimator, grid: list[dict], train: DataFrame, folds: int = 3, parallelism: int = 4) -> Tuned:
    """Search ``grid`` by cross-validated AUC on ``train`` (label, features, fold) and fit the best point on all of it."""
    started = time.perf_counter()
    means = cross_validated_auc(estimator, grid, train, folds, parallelism)
    model = estimator.fit(train, grid[best_point(means)])
    return Tuned(model, grid, means, time.perf_counter() - started)


def tune(model: str, train: DataFrame, folds: int = 3, seed: int = SEED, parallelism: int = 4) -> Tuned:
    """``fit_best`` for one of ``MODELS`` over its own grid."""
    s = spec(model, seed)
    return fit_best(s.estimator, s.grid, train, folds, parallelism)


def grid_table(model: str, train: DataFrame, folds: int = 3, seed: int = SEED, parallelism: int = 4) -> DataFrame:
    """One row per grid point of one of ``MODELS``: its values, mean_auc and best."""
    s = spec(model, seed)
    means = cross_validated_auc(s.estimator, s.grid, train, folds, parallelism)
    rows = [tuple(point[p] for _, p, _ in s.columns) + (means[i], i == best_point(means)) for i, point in enumerate(s.grid)]
    schema = ", ".join(f"{name} {typ}" for name, _, typ in s.columns) + ", mean_auc double, best boolean"
    return train.sparkSession.createDataFrame(rows, schema)


def tuning_table(estimator: Estimator, grid: list[dict], train: DataFrame, folds: int = 3, parallelism: int = 4) -> DataFrame:
    """Any classifier over any grid: point (from 1), params by name, mean_auc and best.

    Parameters are numbers if all values of the grid are, text otherwise.
    """
    numbers = all(isinstance(v, (int, float)) for point in grid for v in point.values())
    kind, typ = (float, "double") if numbers else (str, "string")
    means = cross_validated_auc(estimator, grid, train, folds, parallelism)
    rows = [(i + 1, {p.name: kind(v) for p, v in point.items()}, means[i], i == best_point(means)) for i, point in enumerate(grid)]
    return train.sparkSession.createDataFrame(rows, f"point int, params map<string,{typ}>, mean_auc double, best boolean")


def save_model(model: Model, path: str) -> None:
    """Save any fitted model to the new folder ``path``."""
    PipelineModel([model]).write().save(path)


def load_model(path: str) -> Model:
    """A model saved by ``save_model``; its kind need not be known."""
    return PipelineModel.load(path)


def predict(model: Model, df: DataFrame, keep: tuple[str, ...] = ("objID", "label")) -> DataFrame:
    """``keep`` columns plus score and prediction.

    The score is the probability of class 1 and the prediction 1.0 above 0.5;
    for a classifier without probabilities it is the decision value, and 0 the limit.
    """
    scored = model.transform(df)
    limit = 0.5 if "probability" in scored.columns else 0.0
    return (scored.select(*keep, class_one_score(scored).alias("score"))
            .withColumn("prediction", F.when(F.col("score") > limit, 1.0).otherwise(0.0)))


def run_battery(train: DataFrame, test: DataFrame, models: tuple[str, ...] = DEFAULT_BATTERY,
                folds: int = 3, seed: int = SEED, parallelism: int = 4) -> DataFrame:
    """Tune, fit and evaluate each model; one report row per model with its training time.

    ``train`` and ``test`` carry label, features (vector) and fold; they are
    cached for the duration of the battery and released afterwards.
    """
    spark = train.sparkSession
    train = spread(train).cache()
    test = spread(test).cache()
    try:
        reports = []
        for name in models:
            tuned = tune(name, train, folds, seed, parallelism)
            scored = predict(tuned.model, test).cache()
            row = metrics.evaluate(scored, []).first()
            scored.unpersist()
            reports.append((name, row["roc"], row["accuracy"], row["kappa"], row["recall"], row["f1"],
                            round(tuned.seconds, 3)))
    finally:
        train.unpersist()
        test.unpersist()
    return spark.createDataFrame(reports, "model string, roc double, accuracy double, kappa double, "
                                          "recall double, f1 double, train_seconds double")
