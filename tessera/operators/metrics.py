"""Binary-classification metrics over scored rows, grouped by any keys.

Exact ROC AUC: positives and negatives are counted per distinct score (a
partially aggregated group-by), then each positive is credited with the
negatives scored below it plus half of those tied with it. The running count
of negatives is a two-level prefix sum: scores are cut into ranges of about
equally many rows, however they crowd; range totals are prefix-summed over the
(small) table of ranges and only the distinct scores inside one range are
ordered by a window. No task ever holds all rows of a group.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.functions.ranges import range_of

CONFUSION = {"tn": (0.0, 0.0), "fp": (0.0, 1.0), "fn": (1.0, 0.0), "tp": (1.0, 1.0)}


def _score_range(df: DataFrame, score: str, ranges: int | None) -> Column:
    """Number of the range a score falls in; bounds are approximate quantiles of all scores."""
    n = ranges or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    if n == 1:
        return F.lit(0)
    found = df.agg(F.percentile_approx(score, [i / n for i in range(1, n)], 20 * n)).first()[0]
    return range_of(F.col(score), [F.lit(bound) for bound in sorted(set(found or []))])


def score_counts(df: DataFrame, by: list[str], label: str = "label", score: str = "score",
                 more: dict[str, Column] | None = None) -> DataFrame:
    """Positives and negatives, and what ``more`` counts, per (``by``, distinct score)."""
    return df.groupBy(*by, score).agg(F.count_if(F.col(label) == 1.0).alias("pos"), F.count_if(F.col(label) == 0.0).alias("neg"),
                                      *[column.alias(name) for name, column in (more or {}).items()])


def roc_auc(df: DataFrame, by: list[str], label: str = "label", score: str = "score", ranges: int | None = None,
            more: dict[str, Column] | None = None) -> DataFrame:
    """Exact AUC per group: ``*by, positives, negatives, auc`` (NULL when a class is absent).

    Three shuffles: counts per distinct score (partially aggregated), a
    window over each (group, range)'s distinct scores that also yields the
    range totals, and a prefix over the small per-range table. ``more`` names
    counts of rows to take in the same pass.
    """
    names = list(more or {})
    counts = score_counts(df.withColumn("_range", _score_range(df, score, ranges)), [*by, "_range"], label, score, more)
    ordered = Window.partitionBy(*by, "_range").orderBy(score)
    below = F.coalesce(F.sum("neg").over(ordered.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    within = counts.withColumn("credit", F.col("pos").cast("double") * (below + F.col("neg") / F.lit(2.0)))
    totals = [F.sum(c).alias(c) for c in ["pos", "neg", "credit", *names]]
    per_range = within.groupBy(*by, "_range").agg(*totals)
    prior = Window.partitionBy(*by).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    neg_before = F.coalesce(F.sum("neg").over(prior), F.lit(0))
    credited = per_range.withColumn("credit", F.col("credit") + F.col("pos").cast("double") * neg_before)
    agg = credited.groupBy(*by).agg(*totals)
    return agg.select(*by, F.col("pos").cast("bigint").alias("positives"), F.col("neg").cast("bigint").alias("negatives"),
                      F.try_divide(F.col("credit"), F.col("pos").cast("double") * F.col("neg")).alias("auc"), *names)


def roc_auc_binned(df: DataFrame, by: list[str], label: str = "label", score: str = "score",
                   bins: int = 1000, ranges: int | None = None) -> DataFrame:
    """AUC from at most ``bins`` score thresholds per group (exact with fewer distinct scores).

    Distinct scores are taken in order and cut into ``bins`` runs of about
    equal row counts (the thresholds sit between runs); the ROC curve through
    those thresholds is integrated with the trapezoid rule. Row counts below
    each distinct score come from the same two-level prefix sum as the exact
    AUC, so no group is ever sorted in one task.
    """
    counts = score_counts(df.withColumn("_range", _score_range(df, score, ranges)), [*by, "_range"], label, score)
    ordered = Window.partitionBy(*by, "_range").orderBy(score).rowsBetween(Window.unboundedPreceding, -1)
    within = counts.withColumn("rows_in", F.coalesce(F.sum(F.col("pos") + F.col("neg")).over(ordered), F.lit(0)))
    per_range = counts.groupBy(*by, "_range").agg(F.sum(F.col("pos") + F.col("neg")).alias("r_rows"),
                                                  F.count(F.lit(1)).alias("r_scores"))
    prior = Window.partitionBy(*by).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy(*by)
    offsets = per_range.select(*by, "_range",
                               F.coalesce(F.sum("r_rows").over(prior), F.lit(0)).alias("rows_off"),
                               F.sum("r_rows").over(whole).alias("n_rows"),
                               F.sum("r_scores").over(whole).alias("n_scores"))
    placed = within.join(offsets, [*by, "_range"])
    below = F.col("rows_off") + F.col("rows_in")
    cut = F.floor(below * F.lit(bins) / F.col("n_rows")).cast("double")
    binned = placed.select(*by, F.when(F.col("n_scores") <= bins, F.col(score)).otherwise(cut).alias("_bin"),
                           "pos", "neg")
    per_bin = binned.groupBy(*by, "_bin").agg(F.sum("pos").alias("pos"), F.sum("neg").alias("neg"))
    return _auc_few_scores(per_bin, by, "_bin")


def _auc_few_scores(counts: DataFrame, by: list[str], score: str) -> DataFrame:
    """Exact AUC from (group, score, pos, neg) counts with few distinct scores per group.

    The window orders one group's distinct scores (at most the bin count), never its rows.
    """
    below = Window.partitionBy(*by).orderBy(score).rowsBetween(Window.unboundedPreceding, -1)
    scored = counts.withColumn("neg_below", F.coalesce(F.sum("neg").over(below), F.lit(0)))
    credit = F.col("pos").cast("double") * (F.col("neg_below") + F.col("neg") / F.lit(2.0))
    agg = scored.groupBy(*by).agg(F.sum("pos").alias("positives"), F.sum("neg").alias("negatives"),
                                  F.sum(credit).alias("credit"))
    return agg.select(*by, F.col("positives").cast("bigint").alias("positives"),
                      F.col("negatives").cast("bigint").alias("negatives"),
                      F.try_divide(F.col("credit"),
                                   F.col("positives").cast("double") * F.col("negatives"))
                      .alias("auc"))


def _confusion_counts(label: str, prediction: str) -> dict[str, Column]:
    return {name: F.count_if((F.col(label) == actual) & (F.col(prediction) == said)) for name, (actual, said) in CONFUSION.items()}


def confusion_matrix(df: DataFrame, by: list[str], label: str = "label",
                     prediction: str = "prediction") -> DataFrame:
    """tn, fp, fn, tp per group (class 1.0 positive); absent cells are 0."""
    return df.groupBy(*by).agg(*[count.alias(name) for name, count in _confusion_counts(label, prediction).items()])


def metric_columns(tn: str = "tn", fp: str = "fp", fn: str = "fn", tp: str = "tp") -> dict[str, Column]:
    """Accuracy, kappa, recall, precision and F1 from confusion counts; NULL on a zero denominator."""
    TN, FP, FN, TP = (F.col(c).cast("double") for c in (tn, fp, fn, tp))
    n = TN + FP + FN + TP
    accuracy = F.try_divide(TP + TN, n)
    pe = F.try_divide((TN + FP) * (TN + FN) + (FN + TP) * (FP + TP), n * n)
    kappa = F.try_divide(accuracy - pe, F.lit(1.0) - pe)
    return {
        "accuracy": accuracy,
        "kappa": kappa,
        "recall": F.try_divide(TP, TP + FN),
        "precision": F.try_divide(TP, TP + FP),
        "f1": F.try_divide(F.lit(2.0) * TP, F.lit(2.0) * TP + FP + FN),
    }


def classification_metrics(df: DataFrame, by: list[str], label: str = "label",
                           prediction: str = "prediction") -> DataFrame:
    cm = confusion_matrix(df, by, label, prediction)
    m = metric_columns()
    return cm.select(*by, *[m[k].alias(k) for k in ("accuracy", "kappa", "recall", "precision", "f1")])


def evaluate(df: DataFrame, by: list[str], label: str = "label", prediction: str = "prediction",
             score: str = "score") -> DataFrame:
    """The report row per group: roc, accuracy, kappa, recall, f1, each x100 rounded half-even to 3 places."""
    keys = list(by) or ["_all"]
    data = df if by else df.withColumn("_all", F.lit(0))
    found = roc_auc(data, keys, label, score, more=_confusion_counts(label, prediction))
    measured = {"auc": F.col("auc"), **metric_columns()}
    names = {"auc": "roc", "accuracy": "accuracy", "kappa": "kappa", "recall": "recall", "f1": "f1"}
    return found.select(*by, *[F.bround(measured[m] * F.lit(100.0), 3).alias(name) for m, name in names.items()])


def best_by(df: DataFrame, group: list[str], value: str, name: str) -> DataFrame:
    """Per group, the ``name`` with the highest non-NULL ``value`` (ties to the smallest name).

    Returns ``*group, name, value, candidates`` where ``candidates`` counts the
    rows with a non-NULL value. One partially aggregated group-by.
    """
    order = F.struct(F.negative(F.col(value)), F.col(name))
    return (df.where(F.col(value).isNotNull())
              .groupBy(*group)
              .agg(F.min_by(F.struct(name, value), order).alias("w"),
                   F.count(F.lit(1)).alias("candidates"))
              .select(*group, F.col(f"w.{name}").alias(name), F.col(f"w.{value}").alias(value),
                      "candidates"))
