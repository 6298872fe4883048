"""Table access and output locations.

Tables are Parquet files named ``<name>.parquet`` inside a data folder.
Job outputs go below the shared folder the session names in
``spark.checkpoint.dir`` so that every executor of a cluster can reach them;
each run gets a fresh sub-folder, so nothing earlier is overwritten.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str,
               schema: T.StructType | None = None) -> DataFrame:
    """Read table ``name`` from ``data_dir``; with ``schema`` no footer inference is used."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(data_dir, name))


def shared_root(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getConf().get("spark.checkpoint.dir")
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; jobs write their outputs below it")
    return root.rstrip("/")


def run_dir(spark: SparkSession, job: str) -> str:
    """A new, unused output folder for one run of ``job`` below the shared root."""
    return f"{shared_root(spark)}/tessera/{job}/{uuid.uuid4().hex}"


def read_csv(spark: SparkSession, path: str, sep: str = ",",
             schema: T.StructType | None = None) -> DataFrame:
    """Read a headed CSV; types are inferred only when no schema is given."""
    reader = spark.read.option("header", True).option("sep", sep)
    if schema is not None:
        return reader.schema(schema).csv(path)
    return reader.option("inferSchema", True).csv(path)


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """One row per text line of every file under ``path`` (column ``value``)."""
    return spark.read.text(path)
