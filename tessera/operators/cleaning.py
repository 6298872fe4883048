"""Profiling, label encoding and missing-value handling of labelled tables.

Every profile is one aggregation pass (conditional counts), returned as a
small long table with ``stack``; nothing is collected per column.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

SENTINEL = -9999.0

_FLOATING = (T.DoubleType, T.FloatType)


def floating_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, _FLOATING)]


def _q(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def table_profile(df: DataFrame) -> DataFrame:
    """One row per column: name, simple type name, 1-based ordinal, row and column counts."""
    fields = df.schema.fields
    entries = ", ".join(
        f"'{f.name.replace(chr(39), chr(39) * 2)}', '{f.dataType.simpleString()}', {i + 1}"
        for i, f in enumerate(fields))
    total = df.agg(F.count(F.lit(1)).alias("row_count"))
    return total.selectExpr(
        f"stack({len(fields)}, {entries}) AS (column_name, data_type, ordinal)",
        "row_count", f"CAST({len(fields)} AS INT) AS column_count")


def preview(df: DataFrame, n: int = 5, order_by: list[str] | None = None) -> DataFrame:
    """First ``n`` rows in ``order_by`` order (a top-k, not a full sort)."""
    return (df.orderBy(*order_by) if order_by else df).limit(n)


def class_counts(df: DataFrame, label: str) -> DataFrame:
    """Rows per distinct label value (NULL is its own group)."""
    return df.groupBy(label).agg(F.count(F.lit(1)).alias("count"))


def encode_label(col: str, negative: str = "galaxy", positive: str | None = None) -> Column:
    """0.0 when ``col`` equals ``negative`` exactly, 1.0 otherwise (NULL included).

    With ``positive``, only that class gives 1.0; a row of any other class, or
    of none, fails the query with an error that names it.
    """
    one = F.lit(1.0)
    if positive is not None:
        found = F.coalesce(F.concat(F.lit("'"), F.col(col), F.lit("'")), F.lit("NULL"))
        wrong = F.raise_error(F.concat(F.lit(f"unexpected class in column {col}: "), found)).cast("double")
        one = F.when(F.col(col) == positive, 1.0).otherwise(wrong)
    return F.when(F.col(col) == negative, 0.0).otherwise(one)


def _long_counts(df: DataFrame, named: list[tuple[str, list[Column]]], names: list[str]) -> DataFrame:
    """Aggregate ``named`` conditional counts in one pass and unpivot one row per column."""
    aggs = []
    for i, (_, cols) in enumerate(named):
        for j, c in enumerate(cols):
            aggs.append(c.alias(f"c{i}_{j}"))
    wide = df.agg(*aggs)
    parts = ", ".join(
        f"'{n.replace(chr(39), chr(39) * 2)}', " + ", ".join(f"c{i}_{j}" for j in range(len(named[i][1])))
        for i, n in enumerate(names))
    width = len(named[0][1])
    labels = ", ".join(f"v{j}" for j in range(width))
    return wide.selectExpr(f"stack({len(names)}, {parts}) AS (column_name, {labels})")


def sentinel_counts(df: DataFrame, cols: list[str], sentinel: float = SENTINEL) -> DataFrame:
    """Rows equal to ``sentinel`` per column (NULL and NaN are not the sentinel)."""
    named = [(c, [F.count_if(F.col(c) == F.lit(sentinel))]) for c in cols]
    return _long_counts(df, named, cols).withColumnRenamed("v0", "sentinel_rows")


def drop_sentinels(df: DataFrame, cols: list[str], sentinel: float = SENTINEL) -> DataFrame:
    """Rows whose listed columns all differ from ``sentinel``; NULL fails the test, NaN passes."""
    cond = F.lit(True)
    for c in cols:
        cond = cond & (F.col(c) != F.lit(sentinel))
    return df.where(cond)


def missing_counts(df: DataFrame, cols: list[str] | None = None) -> DataFrame:
    """NaN and NULL counts of every column in one pass; NaN only for floating columns."""
    cols = cols or df.columns
    floats = set(floating_columns(df))
    named = []
    for c in cols:
        nan = F.count_if(F.isnan(F.col(c))) if c in floats else F.lit(0).cast("bigint")
        named.append((c, [nan, F.count_if(F.col(c).isNull())]))
    return (_long_counts(df, named, cols)
            .withColumnRenamed("v0", "nan_count").withColumnRenamed("v1", "null_count"))


def is_missing(df: DataFrame, cols: list[str] | None = None) -> Column:
    """True when any listed column is NULL, or NaN for floating columns."""
    cols = cols or df.columns
    floats = set(floating_columns(df))
    cond = F.lit(False)
    for c in cols:
        cond = cond | F.col(c).isNull()
        if c in floats:
            cond = cond | F.isnan(F.col(c))
    return cond


def drop_missing(df: DataFrame, cols: list[str] | None = None) -> DataFrame:
    """Rows with no NULL (and no NaN in floating columns) among ``cols``."""
    return df.where(~is_missing(df, cols))


def fill_missing(df: DataFrame, number: float = 0.0, text: dict[str, str] | None = None) -> DataFrame:
    """NULL or NaN floating values become ``number``; NULL strings per ``text`` mapping."""
    floats = set(floating_columns(df))
    text = text or {}
    out = []
    for c in df.columns:
        if c in floats:
            out.append(F.when(F.col(c).isNull() | F.isnan(F.col(c)), F.lit(number))
                       .otherwise(F.col(c)).alias(c))
        elif c in text:
            out.append(F.coalesce(F.col(c), F.lit(text[c])).alias(c))
        else:
            out.append(F.col(c))
    return df.select(*out)


def select_features(df: DataFrame, label: str, features: list[str] | None = None,
                    exclude: tuple[str, ...] = ()) -> DataFrame:
    """``label`` followed by the feature columns: ``features`` or every other column minus ``exclude``."""
    feats = features or [c for c in df.columns if c != label and c not in exclude]
    return df.select(label, *feats)
