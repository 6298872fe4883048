"""Queries over the labelled sky catalogue (``sky_objects``): profile, clean, prepare features.

The catalogue is read with its declared schema. "Clean rows" are those whose
proper-motion columns ``rowv`` and ``colv`` hold no -9999 sentinel and whose
eleven measurement features are neither NULL nor NaN; repeated rows are kept
unless a query says otherwise.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.operators import cleaning, features
from tessera.sources.matrix import read_matrix, write_matrix
from tessera.sources.tables import read_csv, read_table, run_dir
from tessera.sources.text_files import merge_parts

SKY_SCHEMA = T.StructType([
    T.StructField("objID", T.LongType()),
    T.StructField("run", T.IntegerType()),
    T.StructField("rerun", T.IntegerType()),
    T.StructField("camcol", T.IntegerType()),
    T.StructField("field", T.IntegerType()),
    T.StructField("type", T.StringType()),
    *[T.StructField(c, T.DoubleType()) for c in
      ("ra", "dec", "u", "g", "r", "i", "z", "psfMag_r", "petroRad_r", "rowv", "colv")],
])

# The eleven measurement features, in table order.
MEASUREMENTS = ["ra", "dec", "u", "g", "r", "i", "z", "psfMag_r", "petroRad_r", "rowv", "colv"]
IDENTIFIERS = ["objID", "run", "rerun", "camcol", "field"]
PROPER_MOTION = ["rowv", "colv"]
SEED = 1701


def catalogue(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "sky_objects", SKY_SCHEMA)


def clean_catalogue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean rows with the encoded ``label``, repeats kept."""
    rows = features.clean_rows(catalogue(spark, data_dir), MEASUREMENTS, tuple(PROPER_MOTION))
    return features.with_label(rows)


def table_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Schema, row count and column count of the raw catalogue."""
    return cleaning.table_profile(catalogue(spark, data_dir))


def preview_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """First five rows in objID order."""
    return cleaning.preview(catalogue(spark, data_dir), 5, ["objID"])


def class_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per class value as written."""
    return cleaning.class_counts(catalogue(spark, data_dir), "type")


def encode_type_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """galaxy 0.0, anything else (NULL included) 1.0."""
    return catalogue(spark, data_dir).select("objID", "type", cleaning.encode_label("type").alias("label"))


def sentinel_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows holding -9999 in rowv and in colv."""
    return cleaning.sentinel_counts(catalogue(spark, data_dir), PROPER_MOTION)


def drop_sentinel_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows whose rowv and colv both differ from -9999 (NULL dropped, NaN kept)."""
    return cleaning.drop_sentinels(catalogue(spark, data_dir), PROPER_MOTION)


def missing_value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """NaN and NULL counts of every column in one pass."""
    return cleaning.missing_counts(catalogue(spark, data_dir))


def drop_missing_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows with no NULL and no NaN anywhere."""
    return cleaning.drop_missing(catalogue(spark, data_dir))


def fill_missing_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """NULL/NaN doubles to 0.0, NULL type to 'unknown'."""
    return cleaning.fill_missing(catalogue(spark, data_dir), 0.0, {"type": "unknown"})


def select_feature_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """The label and the measurement columns, identifiers dropped."""
    labelled = features.with_label(catalogue(spark, data_dir))
    return cleaning.select_features(labelled, "label", MEASUREMENTS)


def cleaning_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Data-quality counts per imaging run.

    One group-by over all columns collapses repeats (with their multiplicity),
    then one group-by per run sums the per-row flags; both are partially
    aggregated, so the run holding a tenth of the rows is no hot spot.
    """
    df = catalogue(spark, data_dir)
    cols = df.columns
    doubles = cleaning.floating_columns(df)
    distinct = df.groupBy(*cols).agg(F.count(F.lit(1)).alias("n"))
    n = F.col("n")
    sentinel = (F.col("rowv") == F.lit(cleaning.SENTINEL)) | (F.col("colv") == F.lit(cleaning.SENTINEL))
    nan_any = F.lit(False)
    for c in doubles:
        nan_any = nan_any | F.coalesce(F.isnan(F.col(c)), F.lit(False))
    null_any = F.lit(False)
    for c in cols:
        null_any = null_any | F.col(c).isNull()
    odd_type = F.col("type").isNull() | ~F.col("type").isin("galaxy", "star")
    clean_cond = (F.col("rowv") != F.lit(cleaning.SENTINEL)) & (F.col("colv") != F.lit(cleaning.SENTINEL))
    for c in MEASUREMENTS:
        clean_cond = clean_cond & F.col(c).isNotNull() & ~F.isnan(F.col(c))

    def weighted(cond):
        return F.sum(F.when(F.coalesce(cond, F.lit(False)), n).otherwise(F.lit(0))).cast("bigint")

    return distinct.groupBy("run").agg(
        F.sum(n).cast("bigint").alias("rows"),
        (F.sum(n) - F.count(F.lit(1))).cast("bigint").alias("repeated_rows"),
        weighted(sentinel).alias("sentinel_rows"),
        weighted(nan_any).alias("nan_rows"),
        weighted(null_any).alias("null_rows"),
        weighted(odd_type).alias("odd_type_rows"),
        weighted(clean_cond).alias("clean_rows"))


def sky_objects_ingest(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Read with the schema, collapse repeats, label, quarantine missing proper motion.

    Writes ``quarantine/`` (rows with rowv or colv -9999 or NULL) and
    ``clean/`` (every other distinct row plus ``label``) below ``out_dir``;
    returns the clean table read back.
    """
    out = out_dir or run_dir(spark, "sky_objects_ingest")
    return ingest_catalogue(spark, catalogue(spark, data_dir), out)


def sky_objects_csv_ingest(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The ingest from headed CSV: the catalogue is written as CSV part files, read back with
    the declared schema (no inference) and ingested as ``sky_objects_ingest`` does."""
    out = out_dir or run_dir(spark, "sky_objects_csv_ingest")
    merge_parts(catalogue(spark, data_dir), f"{out}/csv", ["objID"], files=4, fmt="csv")
    return ingest_catalogue(spark, read_csv(spark, f"{out}/csv", schema=SKY_SCHEMA), f"{out}/ingest")


def ingest_catalogue(spark: SparkSession, raw: DataFrame, out: str) -> DataFrame:
    """Collapse repeated rows, quarantine missing proper motion, label and write; returns the clean rows."""
    distinct = raw.dropDuplicates()
    missing = F.lit(False)
    for c in PROPER_MOTION:
        missing = missing | F.col(c).isNull() | (F.col(c) == F.lit(cleaning.SENTINEL))
    # Stage the de-duplicated rows once so both outputs read the same result.
    staged = f"{out}/staged"
    distinct.withColumn("quarantined", missing).write.mode("errorifexists").parquet(staged)
    written = spark.read.parquet(staged)
    written.where("quarantined").drop("quarantined").write.parquet(f"{out}/quarantine")
    clean = written.where("NOT quarantined").drop("quarantined")
    features.with_label(clean).write.parquet(f"{out}/clean")
    return spark.read.schema(_with_label_schema()).parquet(f"{out}/clean")


def _with_label_schema() -> T.StructType:
    return T.StructType([*SKY_SCHEMA.fields, T.StructField("label", T.DoubleType())])


def assemble_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean rows as (objID, label, features array of the eleven measurements)."""
    df = clean_catalogue(spark, data_dir)
    return df.select("objID", "label", features.assemble(df, MEASUREMENTS))


def feature_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson correlation of every pair of measurements over clean rows."""
    return features.correlations(clean_catalogue(spark, data_dir), MEASUREMENTS)


def correlated_feature_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs with |r| >= 0.7."""
    return features.correlated_pairs(feature_correlations(spark, data_dir), 0.7)


def _pruned(spark: SparkSession, data_dir: str, policy: str) -> DataFrame:
    rows = [tuple(r) for r in feature_correlations(spark, data_dir).collect()]
    kept = features.prune_correlated(rows, MEASUREMENTS, 0.7, policy)
    return features.kept_table(spark, kept, MEASUREMENTS)


def prune_correlated_keep_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep a feature unless it correlates (|r| >= 0.7) with one already kept."""
    return _pruned(spark, data_dir, "keep_first")


def prune_correlated_pairwise(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per correlated pair: remove the first feature if present, else the second."""
    return _pruned(spark, data_dir, "pairwise")


def standard_scale_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """(x - mean) / sample stddev of each measurement over clean rows."""
    df = clean_catalogue(spark, data_dir)
    stats = features.fit_standard(df, MEASUREMENTS)
    return df.select("objID", "label", features.standard_scaled(MEASUREMENTS, stats))


def minmax_scale_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """(x - min) / (max - min) of each measurement over clean rows."""
    df = clean_catalogue(spark, data_dir)
    stats = features.fit_minmax(df, MEASUREMENTS)
    return df.select("objID", "label", features.minmax_scaled(MEASUREMENTS, stats))


def train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seeded 80/20 assignment of the distinct clean objects."""
    objects = clean_catalogue(spark, data_dir).select("objID", "label").dropDuplicates(["objID"])
    return objects.select("objID", features.split_column(objects, "objID", 0.2, SEED).alias("split"))


def correlation_matrix_file(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the full matrix as headed CSV (name column plus feature names) and read it back long."""
    out = out_dir or run_dir(spark, "correlation_matrix")
    df = clean_catalogue(spark, data_dir)
    write_matrix(features.correlation_matrix(df, MEASUREMENTS), MEASUREMENTS, out)
    return read_matrix(spark, out, MEASUREMENTS)


# DuckDB statements over the same tables that state what the queries return.
_FEATURES_SQL = "ra, dec, u, g, r, i, z, psfMag_r, petroRad_r, rowv, colv"
_CLEAN_WHERE_SQL = ("rowv <> -9999 AND colv <> -9999 AND "
                    + " AND ".join(f"{c} IS NOT NULL AND NOT isnan({c})" for c in MEASUREMENTS))
_LABEL_SQL = "CASE WHEN type = 'galaxy' THEN 0.0 ELSE 1.0 END"
_ALL_COLUMNS_SQL = "objID, run, rerun, camcol, field, type, " + _FEATURES_SQL

TABLE_PROFILE_SQL = ("SELECT column_name, data_type, ordinal, (SELECT count(*) FROM sky_objects) AS row_count, "
                     f"CAST({len(SKY_SCHEMA.fields)} AS INTEGER) AS column_count FROM (VALUES "
                     + ", ".join(f"('{f.name}', '{f.dataType.simpleString()}', {i + 1})"
                                 for i, f in enumerate(SKY_SCHEMA.fields))
                     + ") AS t(column_name, data_type, ordinal)")

PREVIEW_ROWS_SQL = "SELECT * FROM sky_objects ORDER BY objID LIMIT 5"

CLASS_COUNTS_SQL = "SELECT type, count(*) AS count FROM sky_objects GROUP BY type"

ENCODE_TYPE_LABEL_SQL = f"SELECT objID, type, {_LABEL_SQL} AS label FROM sky_objects"

SENTINEL_COUNTS_SQL = """
SELECT 'rowv' AS column_name, count(*) FILTER (WHERE rowv = -9999) AS sentinel_rows FROM sky_objects
UNION ALL
SELECT 'colv', count(*) FILTER (WHERE colv = -9999) FROM sky_objects
"""

DROP_SENTINEL_ROWS_SQL = "SELECT * FROM sky_objects WHERE rowv <> -9999 AND colv <> -9999"

MISSING_VALUE_COUNTS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, "
    + (f"count(*) FILTER (WHERE isnan({c}))" if c in MEASUREMENTS else "CAST(0 AS BIGINT)")
    + f" AS nan_count, count(*) FILTER (WHERE {c} IS NULL) AS null_count FROM sky_objects"
    for c in [f.name for f in SKY_SCHEMA.fields])

DROP_MISSING_ROWS_SQL = ("SELECT * FROM sky_objects WHERE "
                         + " AND ".join(f"{f.name} IS NOT NULL" for f in SKY_SCHEMA.fields)
                         + " AND " + " AND ".join(f"NOT isnan({c})" for c in MEASUREMENTS))

FILL_MISSING_VALUES_SQL = ("SELECT objID, run, rerun, camcol, field, coalesce(type, 'unknown') AS type, "
                           + ", ".join(f"CASE WHEN {c} IS NULL OR isnan({c}) THEN 0.0 ELSE {c} END AS {c}"
                                       for c in MEASUREMENTS)
                           + " FROM sky_objects")

SELECT_FEATURE_COLUMNS_SQL = f"SELECT {_LABEL_SQL} AS label, {_FEATURES_SQL} FROM sky_objects"

CLEANING_REPORT_SQL = f"""
WITH d AS (SELECT {_ALL_COLUMNS_SQL}, count(*) AS n FROM sky_objects GROUP BY ALL)
SELECT run,
       CAST(sum(n) AS BIGINT) AS rows,
       CAST(sum(n) - count(*) AS BIGINT) AS repeated_rows,
       CAST(coalesce(sum(n) FILTER (WHERE rowv = -9999 OR colv = -9999), 0) AS BIGINT) AS sentinel_rows,
       CAST(coalesce(sum(n) FILTER (WHERE {' OR '.join(f'isnan({c})' for c in MEASUREMENTS)}), 0) AS BIGINT)
           AS nan_rows,
       CAST(coalesce(sum(n) FILTER (WHERE {' OR '.join(f'{f.name} IS NULL' for f in SKY_SCHEMA.fields)}), 0)
           AS BIGINT) AS null_rows,
       CAST(coalesce(sum(n) FILTER (WHERE type IS NULL OR type NOT IN ('galaxy', 'star')), 0) AS BIGINT)
           AS odd_type_rows,
       CAST(coalesce(sum(n) FILTER (WHERE {_CLEAN_WHERE_SQL}), 0) AS BIGINT) AS clean_rows
FROM d GROUP BY run
"""

SKY_OBJECTS_INGEST_SQL = f"""
SELECT *, {_LABEL_SQL} AS label FROM (SELECT DISTINCT * FROM sky_objects)
WHERE rowv IS NOT NULL AND colv IS NOT NULL AND rowv <> -9999 AND colv <> -9999
"""

ASSEMBLE_FEATURES_SQL = f"""
SELECT objID, {_LABEL_SQL} AS label, [{_FEATURES_SQL}] AS features
FROM sky_objects WHERE {_CLEAN_WHERE_SQL}
"""

_CLEAN_SQL = f"SELECT * FROM sky_objects WHERE {_CLEAN_WHERE_SQL}"

FEATURE_CORRELATIONS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{a}' AS feature_a, '{b}' AS feature_b, "
    f"CASE WHEN stddev_samp({a}) > 0 AND stddev_samp({b}) > 0 THEN corr({a}, {b}) END AS corr "
    f"FROM ({_CLEAN_SQL})"
    for i, a in enumerate(MEASUREMENTS) for b in MEASUREMENTS[i + 1:])

CORRELATED_FEATURE_PAIRS_SQL = f"SELECT * FROM ({FEATURE_CORRELATIONS_SQL}) WHERE abs(corr) >= 0.7"

CORRELATION_MATRIX_FILE_SQL = f"""
WITH u AS ({FEATURE_CORRELATIONS_SQL})
SELECT feature_a, feature_b, corr FROM u
UNION ALL SELECT feature_b, feature_a, corr FROM u
UNION ALL """ + "\nUNION ALL ".join(
    f"SELECT '{c}', '{c}', CASE WHEN stddev_samp({c}) > 0 THEN 1.0 END FROM ({_CLEAN_SQL})"
    for c in MEASUREMENTS)

STANDARD_SCALE_FEATURES_SQL = f"""
WITH c AS ({_CLEAN_SQL}),
     s AS (SELECT {', '.join(f'avg({c}) AS m_{c}, stddev_samp({c}) AS s_{c}' for c in MEASUREMENTS)} FROM c)
SELECT objID, {_LABEL_SQL} AS label,
       [{', '.join(f'CASE WHEN s_{c} > 0 THEN ({c} - m_{c}) / s_{c} ELSE 0.0 END' for c in MEASUREMENTS)}]
           AS scaled
FROM c, s
"""

MINMAX_SCALE_FEATURES_SQL = f"""
WITH c AS ({_CLEAN_SQL}),
     s AS (SELECT {', '.join(f'min({c}) AS a_{c}, max({c}) AS b_{c}' for c in MEASUREMENTS)} FROM c)
SELECT objID, {_LABEL_SQL} AS label,
       [{', '.join(f'CASE WHEN b_{c} > a_{c} THEN ({c} - a_{c}) / (b_{c} - a_{c}) ELSE 0.5 END'
                   for c in MEASUREMENTS)}] AS scaled
FROM c, s
"""

SKY_OBJECTS_CSV_INGEST_SQL = SKY_OBJECTS_INGEST_SQL

_FEATURE_ROWS_SQL = ", ".join(f"('{f}', {i + 1})" for i, f in enumerate(MEASUREMENTS))

PRUNE_CORRELATED_KEEP_FIRST_SQL = f"""
WITH RECURSIVE c AS ({FEATURE_CORRELATIONS_SQL}),
f(feature, position) AS (VALUES {_FEATURE_ROWS_SQL}),
strong AS (SELECT feature_a AS a, feature_b AS b FROM c WHERE abs(corr) >= 0.7
           UNION ALL SELECT feature_b, feature_a FROM c WHERE abs(corr) >= 0.7),
walk(step, kept) AS (
  SELECT 0, CAST([] AS VARCHAR[])
  UNION ALL
  SELECT w.step + 1,
         CASE WHEN (SELECT count(*) FROM strong s JOIN f ON s.a = f.feature
                    WHERE f.position = w.step + 1 AND list_contains(w.kept, s.b)) > 0
              THEN w.kept
              ELSE list_append(w.kept, (SELECT feature FROM f WHERE position = w.step + 1)) END
  FROM walk w WHERE w.step < {len(MEASUREMENTS)})
SELECT f.feature, CAST(f.position AS INTEGER) AS position,
       list_contains((SELECT kept FROM walk WHERE step = {len(MEASUREMENTS)}), f.feature) AS kept
FROM f
"""

PRUNE_CORRELATED_PAIRWISE_SQL = f"""
WITH RECURSIVE c AS ({FEATURE_CORRELATIONS_SQL}),
f(feature, position) AS (VALUES {_FEATURE_ROWS_SQL}),
pairs AS (SELECT row_number() OVER (ORDER BY fa.position, fb.position) AS n, c.feature_a AS a, c.feature_b AS b
          FROM c JOIN f fa ON c.feature_a = fa.feature JOIN f fb ON c.feature_b = fb.feature
          WHERE abs(c.corr) >= 0.7),
walk(step, removed) AS (
  SELECT 0, CAST([] AS VARCHAR[])
  UNION ALL
  SELECT w.step + 1,
         CASE WHEN NOT list_contains(w.removed, p.a) THEN list_append(w.removed, p.a)
              WHEN NOT list_contains(w.removed, p.b) THEN list_append(w.removed, p.b)
              ELSE w.removed END
  FROM walk w JOIN pairs p ON p.n = w.step + 1)
SELECT f.feature, CAST(f.position AS INTEGER) AS position,
       NOT list_contains((SELECT removed FROM walk ORDER BY step DESC LIMIT 1), f.feature) AS kept
FROM f
"""
