"""Square matrices stored as headed CSV: a ``name`` column, then one column per feature."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def write_matrix(long: DataFrame, names: list[str], path: str) -> None:
    """Write ``(feature_a, feature_b, corr)`` as one CSV line per feature, header of names only.

    The matrix has d rows, so it is written as a single file.
    """
    wide = (long.groupBy("feature_a").pivot("feature_b", names).agg(F.first("corr"))
                .withColumnRenamed("feature_a", "name"))
    order = F.array_position(F.array(*[F.lit(n) for n in names]), F.col("name"))
    (wide.orderBy(order).select("name", *names).coalesce(1)
         .write.mode("errorifexists").option("header", True).csv(path))


def read_matrix(spark: SparkSession, path: str, names: list[str]) -> DataFrame:
    """Read a matrix written by ``write_matrix`` back as ``(feature_a, feature_b, corr)``."""
    schema = T.StructType([T.StructField("name", T.StringType()),
                           *[T.StructField(n, T.DoubleType()) for n in names]])
    wide = spark.read.option("header", True).schema(schema).csv(path)
    return (wide.unpivot("name", names, "feature_b", "corr")
                .withColumnRenamed("name", "feature_a"))
