"""Evaluation of stored classifier scores (``predictions``) and stored reports (``metric_reports``).

``predictions`` holds scored test rows per (variant, model): label (1 = star),
score (probability of class 1) and prediction. Every row counts, repeats
included.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.operators import metrics
from tessera.sources.reports import parse_reports, read_report_files, write_reports
from tessera.sources.tables import read_table, run_dir

PAIR = ["variant", "model"]


def _predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "predictions")


def roc_auc_exact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact ROC AUC per variant/model, ties counting one half."""
    return metrics.roc_auc(_predictions(spark, data_dir), PAIR)


def roc_auc_binned(spark: SparkSession, data_dir: str) -> DataFrame:
    """ROC AUC per variant/model from at most 1,000 score thresholds."""
    return metrics.roc_auc_binned(_predictions(spark, data_dir), PAIR, bins=1000)


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """tn, fp, fn, tp per variant/model."""
    return metrics.confusion_matrix(_predictions(spark, data_dir), PAIR)


def classification_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accuracy, kappa, recall, precision and F1 per variant/model, as fractions."""
    return metrics.classification_metrics(_predictions(spark, data_dir), PAIR)


def best_model_per_variant(spark: SparkSession, data_dir: str) -> DataFrame:
    """The model with the highest exact AUC per variant (ties to the first name)."""
    best = metrics.best_by(roc_auc_exact(spark, data_dir), ["variant"], "auc", "model")
    return best.withColumnRenamed("candidates", "models")


def evaluation_report_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Evaluate every variant/model and write ``<variant>/<model>.csv`` reports.

    Returns the reports read back from storage (accuracy under its own name).
    """
    out = out_dir or run_dir(spark, "evaluation_reports")
    report = metrics.evaluate(_predictions(spark, data_dir), PAIR)
    write_reports(report, out)
    return parse_reports(read_report_files(spark, out), prefix="")


def compare_runs(reports: DataFrame) -> DataFrame:
    """Rank parsed reports by ROC within each variant (1 + models with a strictly higher roc)."""
    w = Window.partitionBy("variant").orderBy(F.desc_nulls_last("roc"))
    return reports.withColumn("rank", F.rank().over(w).cast("int"))


def compare_evaluated_runs(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Evaluate every variant/model, write the reports, then rank what was written by ROC per variant."""
    out = out_dir or run_dir(spark, "evaluated_runs")
    write_reports(metrics.evaluate(_predictions(spark, data_dir), PAIR), out)
    return compare_runs(parse_reports(read_report_files(spark, out), prefix=""))


def compare_runs_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """One comparison table of all stored metric reports, ranked by ROC per variant."""
    return compare_runs(parse_reports(read_table(spark, data_dir, "metric_reports"), prefix="results/"))


def errors_by_brightness_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Errors of every variant and model by whole r magnitude of the object, from 10 to 30; NULL where it is unknown."""
    objects = read_table(spark, data_dir, "sky_objects").select("objID", "r").dropDuplicates(["objID"])
    band = F.when(F.col("r").isNotNull() & ~F.isnan("r"), F.least(F.greatest(F.floor("r"), F.lit(10)), F.lit(30)).cast("int"))
    missed, false = (F.col("label") == 1) & (F.col("prediction") == 0), (F.col("label") == 0) & (F.col("prediction") == 1)
    return (_predictions(spark, data_dir).join(objects, "objID", "left").groupBy(*PAIR, band.alias("band"))
            .agg(F.count("*").alias("scored"), F.count_if(false).alias("false_stars"), F.count_if(missed).alias("missed_stars"))
            .withColumn("error_rate", (F.col("false_stars") + F.col("missed_stars")) / F.col("scored")))


# DuckDB statements over the same tables that state what the queries return.
_COUNTS_SQL = """
SELECT variant, model, score,
       count(*) FILTER (WHERE label = 1.0) AS pos, count(*) FILTER (WHERE label = 0.0) AS neg
FROM predictions GROUP BY variant, model, score
"""

ROC_AUC_EXACT_SQL = f"""
WITH c AS ({_COUNTS_SQL}),
     b AS (SELECT *, coalesce(sum(neg) OVER (PARTITION BY variant, model ORDER BY score
                                             ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0)
                     AS below FROM c)
SELECT variant, model, CAST(sum(pos) AS BIGINT) AS positives, CAST(sum(neg) AS BIGINT) AS negatives,
       CASE WHEN sum(pos) > 0 AND sum(neg) > 0
            THEN sum(pos * (below + neg / 2.0)) / (sum(pos) * sum(neg)) END AS auc
FROM b GROUP BY variant, model
"""

CONFUSION_MATRIX_SQL = """
SELECT variant, model,
       count(*) FILTER (WHERE label = 0 AND prediction = 0) AS tn,
       count(*) FILTER (WHERE label = 0 AND prediction = 1) AS fp,
       count(*) FILTER (WHERE label = 1 AND prediction = 0) AS fn,
       count(*) FILTER (WHERE label = 1 AND prediction = 1) AS tp
FROM predictions GROUP BY variant, model
"""

_RATES_SQL = f"""
SELECT variant, model, CAST(tn AS DOUBLE) tn, CAST(fp AS DOUBLE) fp, CAST(fn AS DOUBLE) fn,
       CAST(tp AS DOUBLE) tp, CAST(tn + fp + fn + tp AS DOUBLE) n
FROM ({CONFUSION_MATRIX_SQL})
"""

_FRACTIONS_SQL = f"""
SELECT variant, model,
       CASE WHEN n > 0 THEN (tp + tn) / n END AS accuracy,
       CASE WHEN n > 0 THEN ((tn + fp) * (tn + fn) + (fn + tp) * (fp + tp)) / (n * n) END AS pe,
       CASE WHEN tp + fn > 0 THEN tp / (tp + fn) END AS recall,
       CASE WHEN tp + fp > 0 THEN tp / (tp + fp) END AS precision,
       CASE WHEN 2 * tp + fp + fn > 0 THEN 2 * tp / (2 * tp + fp + fn) END AS f1
FROM ({_RATES_SQL})
"""

CLASSIFICATION_METRICS_SQL = f"""
SELECT variant, model, accuracy,
       CASE WHEN pe <> 1 THEN (accuracy - pe) / (1 - pe) END AS kappa, recall, precision, f1
FROM ({_FRACTIONS_SQL})
"""

BEST_MODEL_PER_VARIANT_SQL = f"""
SELECT variant, arg_min(model, (-auc, model)) AS model, max(auc) AS auc, count(*) AS models
FROM ({ROC_AUC_EXACT_SQL}) WHERE auc IS NOT NULL GROUP BY variant
"""

EVALUATION_REPORT_SQL = f"""
SELECT m.variant, m.model, round_even(a.auc * 100, 3) AS roc, round_even(m.accuracy * 100, 3) AS accuracy,
       round_even(m.kappa * 100, 3) AS kappa, round_even(m.recall * 100, 3) AS recall,
       round_even(m.f1 * 100, 3) AS f1
FROM ({CLASSIFICATION_METRICS_SQL}) m JOIN ({ROC_AUC_EXACT_SQL}) a USING (variant, model)
"""

COMPARE_RUNS_SQL = r"""
WITH r AS (
  SELECT regexp_extract(path, '^results/([^/]+)/([^/]+)\.csv(/([^/]+))?$', 1) AS variant,
         regexp_extract(path, '^results/([^/]+)/([^/]+)\.csv(/([^/]+))?$', 2) AS model,
         string_split(list_filter(string_split(replace(content, chr(13), ''), chr(10)),
                                  lambda x: trim(x) <> '')[2], ',') AS v
  FROM metric_reports
  WHERE regexp_matches(path, '^results/([^/]+)/([^/]+)\.csv(/([^/]+))?$')
    AND NOT regexp_matches(path, '/[_.][^/]*$')
    AND len(list_filter(string_split(replace(content, chr(13), ''), chr(10)), lambda x: trim(x) <> '')) >= 2)
SELECT variant, model, TRY_CAST(trim(v[1]) AS DOUBLE) AS roc, TRY_CAST(trim(v[2]) AS DOUBLE) AS accuracy,
       TRY_CAST(trim(v[3]) AS DOUBLE) AS kappa, TRY_CAST(trim(v[4]) AS DOUBLE) AS recall,
       TRY_CAST(trim(v[5]) AS DOUBLE) AS f1,
       CAST(rank() OVER (PARTITION BY variant ORDER BY TRY_CAST(trim(v[1]) AS DOUBLE) DESC NULLS LAST)
            AS INTEGER) AS rank
FROM r
"""

COMPARE_EVALUATED_RUNS_SQL = f"""
SELECT *, CAST(rank() OVER (PARTITION BY variant ORDER BY roc DESC NULLS LAST) AS INTEGER) AS rank
FROM ({EVALUATION_REPORT_SQL})
"""

ERRORS_BY_BRIGHTNESS_SQL = """
SELECT variant, model, band, count(*) AS scored, count(*) FILTER (WHERE label = 0 AND prediction = 1) AS false_stars,
       count(*) FILTER (WHERE label = 1 AND prediction = 0) AS missed_stars,
       count(*) FILTER (WHERE (label = 0 AND prediction = 1) OR (label = 1 AND prediction = 0)) / count(*) AS error_rate
FROM (SELECT p.*, CASE WHEN s.r IS NOT NULL AND CAST(s.r AS VARCHAR) <> 'nan' THEN CAST(greatest(10, least(30, floor(s.r))) AS INTEGER) END AS band
      FROM predictions p LEFT JOIN (SELECT DISTINCT ON (objID) objID, r FROM sky_objects) s USING (objID))
GROUP BY variant, model, band
"""
