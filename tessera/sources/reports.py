"""Metric report files: ``<variant>/<model>.csv`` with header ``ROC,Precision,Kappa,Recall,F-Score``.

"Precision" in the stored header holds accuracy; readers map it back to
``accuracy``. A report may be a single file or a folder of part files (as a
Spark CSV write produces); empty parts and ``_SUCCESS`` markers are ignored.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.sources.stored_files import new_staging, remove_staging, store_file

REPORT_HEADER = ["ROC", "Precision", "Kappa", "Recall", "F-Score"]
METRICS = ["roc", "accuracy", "kappa", "recall", "f1"]


def write_texts(texts: dict[str, str], root: str) -> list[str]:
    """Write a few small texts as files of the given names below ``root``, replacing earlier ones; return their paths."""
    staging = new_staging(root)
    with ThreadPoolExecutor(max_workers=8) as pool:
        list(pool.map(lambda name: store_file(root, staging, name, [texts[name].encode()]), texts))
    remove_staging(root, staging)
    return [f"{root.rstrip('/')}/{name}" for name in texts]


def write_reports(report: DataFrame, root: str, by: tuple[str, str] = ("variant", "model")) -> list[str]:
    """Write one file ``<root>/<variant>/<model>.csv`` per row of ``report``, replacing earlier ones; return their paths.

    ``report`` has one row per (variant, model), so it is small.
    """
    rows = report.select(*by, *METRICS).collect()
    values = {f"{r[by[0]]}/{r[by[1]]}.csv": ",".join("" if r[m] is None else str(float(r[m])) for m in METRICS) for r in rows}
    return write_texts({name: f"{','.join(REPORT_HEADER)}\n{line}\n" for name, line in values.items()}, root)


def read_report_files(spark: SparkSession, root: str) -> DataFrame:
    """Every file below ``root`` as ``(path, content)``, paths relative to ``root``."""
    files = (spark.read.format("binaryFile").option("recursiveFileLookup", True).load(root)
                  .select(F.col("path").alias("abs_path"),
                          F.decode(F.col("content"), "UTF-8").alias("content")))
    base = root.rstrip("/").split("://")[-1]
    base = base[len("file:"):] if base.startswith("file:") else base
    start = F.instr(F.col("abs_path"), F.lit(base)) + F.lit(len(base) + 1)
    rel = F.substr(F.col("abs_path"), start)
    return files.select(rel.alias("path"), "content")


def _escape(text: str) -> str:
    out = []
    for ch in text:
        out.append("\\" + ch if ch in r".^$*+?()[]{}|\\" else ch)
    return "".join(out)


def parse_reports(files: DataFrame, prefix: str = "results/") -> DataFrame:
    """``(path, content)`` rows to one row per non-empty report file.

    Columns: variant, model (file name without ``.csv``, as written), and the
    five metrics as doubles. Paths not of the form
    ``<prefix><variant>/<model>.csv[/part]`` are ignored.
    """
    pattern = "^" + _escape(prefix) + r"([^/]+)/([^/]+)\.csv(/([^/]+))?$"
    part = F.regexp_extract("path", pattern, 4)
    lines = F.filter(F.split(F.regexp_replace("content", "\r", ""), "\n"), lambda s: F.trim(s) != "")
    good = (files.where(F.col("path").rlike(pattern))
                 .where(~part.startswith("_") & ~part.startswith("."))
                 .where(F.size(lines) >= 2))
    values = F.split(F.element_at(lines, 2), ",")
    return good.select(
        F.regexp_extract("path", pattern, 1).alias("variant"),
        F.regexp_extract("path", pattern, 2).alias("model"),
        *[F.trim(F.element_at(values, i + 1)).try_cast("double").alias(m) for i, m in enumerate(METRICS)])
