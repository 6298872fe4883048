"""Catalogue profiling, cleaning and feature preparation."""

from __future__ import annotations


import pytest
from pyspark.sql import functions as F

from tessera.operators import cleaning, features
from tessera.plans import catalogue as cat
from tests.oracle import assert_matches


@pytest.mark.parametrize("name", [
    "table_profile", "preview_rows", "class_counts", "encode_type_label", "sentinel_counts",
    "drop_sentinel_rows", "missing_value_counts", "drop_missing_rows", "fill_missing_values",
    "select_feature_columns", "cleaning_report", "sky_objects_ingest", "sky_objects_csv_ingest", "assemble_features",
    "feature_correlations", "correlated_feature_pairs", "prune_correlated_keep_first",
    "prune_correlated_pairwise", "standard_scale_features",
    "minmax_scale_features", "correlation_matrix_file",
])
def test_matches_sql(spark, sf, name):
    sql = getattr(cat, name.upper() + "_SQL")
    assert_matches(getattr(cat, name)(spark, sf), sf, sql)


def _f3(spark):
    # Made-up catalogue rows covering the sentinel, NULL and NaN cases.
    rows = [(1, 10, 1, 100, "galaxy", 0.5, 0.1), (2, 10, 2, 101, "star", -0.5, 0.2),
            (3, 11, 3, 102, "galaxy", -9999.0, -9999.0), (4, 11, 4, 103, "star", 0.1, -9999.0),
            (5, 12, 5, 104, None, 0.2, 0.3), (6, 12, 6, 105, "star", None, 0.4),
            (7, 13, 1, 106, "galaxy", float("nan"), 0.5)]
    return spark.createDataFrame(rows, "objID long, run int, camcol int, field int, type string, "
                                       "rowv double, colv double")


def test_hand_catalogue(spark):
    df = _f3(spark)
    prof = cleaning.table_profile(df).collect()
    assert {(r.row_count, r.column_count) for r in prof} == {(7, 7)}
    counts = {r.type: r["count"] for r in cleaning.class_counts(df, "type").collect()}
    assert counts == {"galaxy": 3, "star": 3, None: 1}
    labels = [r.l for r in df.orderBy("objID").select(cleaning.encode_label("type").alias("l")).collect()]
    assert labels == [0.0, 1.0, 0.0, 1.0, 1.0, 1.0, 0.0]
    sent = {r.column_name: r.sentinel_rows for r in cleaning.sentinel_counts(df, ["rowv", "colv"]).collect()}
    assert sent == {"rowv": 1, "colv": 2}
    kept = sorted(r.objID for r in cleaning.drop_sentinels(df, ["rowv", "colv"]).collect())
    assert kept == [1, 2, 5, 7]
    miss = {r.column_name: (r.nan_count, r.null_count) for r in cleaning.missing_counts(df).collect()}
    assert miss["rowv"] == (1, 1) and miss["type"] == (0, 1)


def _f4(spark):
    rows = [(1.0, 0.0, 2.0, 4.0, 1.0, 5.0), (2.0, 0.0, 4.0, 3.0, -1.0, 5.0), (3.0, 1.0, 6.0, 2.0, 0.0, 5.0),
            (4.0, 1.0, 8.0, 1.0, -1.0, 5.0), (5.0, 1.0, 10.0, 0.0, 1.0, 5.0)]
    return spark.createDataFrame(rows, "a double, label double, b double, c double, d double, k double")


def test_correlations_and_pruning(spark):
    df = _f4(spark)
    feats = ["a", "b", "c", "d", "k"]
    corr = {(r.feature_a, r.feature_b): r.corr for r in features.correlations(df, feats).collect()}
    assert corr[("a", "b")] == pytest.approx(1.0) and corr[("a", "c")] == pytest.approx(-1.0)
    assert corr[("a", "d")] == pytest.approx(0.0, abs=1e-12) and corr[("a", "k")] is None
    rows = [(a, b, r) for (a, b), r in corr.items()]
    keep = features.prune_correlated(rows, feats, 0.7, "keep_first")
    assert [f for f in feats if keep[f]] == ["a", "d", "k"]
    pair = features.prune_correlated(rows, feats, 0.7, "pairwise")
    assert [f for f in feats if pair[f]] == ["d", "k"]


def test_scalers(spark):
    df = _f4(spark)
    stats = features.fit_standard(df, ["a", "k"])
    got = [r.scaled for r in df.orderBy("a").select(features.standard_scaled(["a", "k"], stats)).collect()]
    assert [round(v[0], 6) for v in got] == [-1.264911, -0.632456, 0.0, 0.632456, 1.264911]
    assert all(v[1] == 0.0 for v in got)
    mm = features.fit_minmax(df, ["a", "k"])
    got = [r.scaled for r in df.orderBy("a").select(features.minmax_scaled(["a", "k"], mm)).collect()]
    assert [v[0] for v in got] == [0.0, 0.25, 0.5, 0.75, 1.0] and all(v[1] == 0.5 for v in got)


def test_prune_queries(spark, sf):
    keep = {r.feature: r.kept for r in cat.prune_correlated_keep_first(spark, sf).collect()}
    pair = {r.feature: r.kept for r in cat.prune_correlated_pairwise(spark, sf).collect()}
    assert sum(keep[m] for m in "ugriz") <= 1
    assert len(keep) == len(pair) == 11


def test_split_is_stable_and_balanced(spark, sf):
    a = cat.train_test_split(spark, sf)
    b = cat.train_test_split(spark, sf).repartition(7)
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
    n = a.count()
    test = a.where("split = 'test'").count()
    assert abs(test / n - 0.2) <= (0.03 if n < 10000 else 0.01)
    labels = (cat.clean_catalogue(spark, sf).join(a, "objID").groupBy("split")
              .agg(F.countDistinct("label").alias("k")).collect())
    assert all(r.k == 2 for r in labels)
    assert a.groupBy("objID").count().where("count > 1").count() == 0


def test_correlation_of_constant_and_finely_stepped_features(spark):
    df = spark.range(50).selectExpr("double(id) as a", "5 + id * 1e-8 as b", "double(3.3) as c")
    found = {(r["feature_a"], r["feature_b"]): r["corr"] for r in features.correlation_matrix(df, ["a", "b", "c"]).collect()}
    assert found["a", "b"] == pytest.approx(1, abs=1e-6) and found["a", "a"] == pytest.approx(1)
    assert found["c", "c"] is None and found["a", "c"] is None
