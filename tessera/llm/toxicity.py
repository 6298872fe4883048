"""Toxicity scores from a linear classifier over character n-grams.

Features say whether an n-gram occurs in a text, scaled by the n-gram's naive
Bayes log-count ratio between toxic and clean training texts. A logistic
regression over the scaled features gives the probability of toxicity.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.llm.words import mix, slices, text_buffers
from tessera.sources.tables import read_table

NGRAM = 6
HASH_BITS = 20
FEATURES = 32_768
TRAINING_ROWS = 10_000
REGULARISATION = 0.0001
_LETTERS = np.arange(256, dtype=np.uint64)
_LETTERS[ord("A"):ord("Z") + 1] += np.uint64(32)
_LETTERS[[0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = 0x20


class ToxicityModel(NamedTuple):
    """Weights of the hashed n-grams in use, and the score before any of them occurs."""

    buckets: np.ndarray
    weights: np.ndarray
    intercept: float


def distinct_ngrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """(row, hash bucket) of the distinct n-grams of every text, in order.

    N-grams are runs of UTF-8 bytes with ASCII letters in lower case. Texts
    count as if a space stood on either side; shorter ones have no n-gram.
    """
    raw, offs = text_buffers(texts)
    n = len(texts)
    padded = np.full(len(raw) + 2 * n, 0x20, dtype=np.uint8)
    row_of = np.repeat(np.arange(n), np.diff(offs))
    padded[np.arange(len(raw)) + 2 * row_of + 1] = raw
    count = len(padded) - NGRAM + 1
    if count <= 0:
        return np.empty(0, dtype=np.int64), np.empty(0, dtype=np.int64)
    letters, key = _LETTERS[padded], np.zeros(count, dtype=np.uint64)
    for k in range(NGRAM):
        key = (key << np.uint64(8)) | letters[k:k + count]
    rows = np.repeat(np.arange(n), np.diff(offs) + 2)
    inside = rows[:count] == rows[NGRAM - 1:]
    cell = np.sort((rows[:count][inside] << HASH_BITS) | (mix(key[inside]) >> np.uint64(64 - HASH_BITS)).astype(np.int64))
    if len(cell):
        cell = cell[np.concatenate([[True], cell[1:] != cell[:-1]])]
    return cell >> HASH_BITS, cell & ((1 << HASH_BITS) - 1)


def _counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    seen = np.zeros((2, 1 << HASH_BITS), dtype=np.int64)
    for batch in batches:
        label = batch.column(1).to_numpy(zero_copy_only=False)
        for first, last in slices(batch.column(0)):
            row, bucket = distinct_ngrams(batch.column(0).slice(first, last - first))
            for toxic in (0, 1):
                seen[toxic] += np.bincount(bucket[label[first + row] == toxic], minlength=1 << HASH_BITS)
    used = np.flatnonzero(seen.any(axis=0))
    yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(seen[0, used]), pa.array(seen[1, used])],
                                     names=["bucket", "clean", "toxic"])


def _features(buckets: np.ndarray, ratios: np.ndarray):
    """Each text as a sparse vector: the ratios of those of ``buckets`` (rising) that its n-grams fall in."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        place = np.full(1 << HASH_BITS, -1, dtype=np.int32)
        place[buckets] = np.arange(len(buckets))
        for batch in batches:
            for first, last in slices(batch.column(0)):
                row, bucket = distinct_ngrams(batch.column(0).slice(first, last - first))
                used = place[bucket] >= 0
                ends = pa.array(np.concatenate([[0], np.cumsum(np.bincount(row[used], minlength=last - first))]), pa.int32())
                places = place[bucket[used]]
                vectors = pa.StructArray.from_arrays(
                    [pa.array(np.zeros(last - first, np.int8)), pa.array(np.full(last - first, len(buckets), np.int32)),
                     pa.ListArray.from_arrays(ends, pa.array(places)), pa.ListArray.from_arrays(ends, pa.array(ratios[places]))],
                    names=["type", "size", "indices", "values"])
                yield pa.RecordBatch.from_arrays([vectors, *[c.slice(first, last - first) for c in batch.columns[1:]]],
                                                 names=["features", "label", "weight"])
    return run


def training_texts(docs: DataFrame, labels: DataFrame, training_rows: int = TRAINING_ROWS) -> DataFrame:
    """(text, label, weight) of at most ``training_rows`` texts of each label, picked by hashed id.

    ``docs`` has (doc_id, text), ``labels`` (doc_id, label) with 1 for toxic and
    0 for clean; an id with both is toxic. A row weighs as much as the labelled
    texts it stands for. Only the bounded list of picked ids is sent to all tasks.
    """
    known = (labels.filter("doc_id is not null and label in (0, 1)").groupBy("doc_id")
             .agg(F.max("label").cast("int").alias("label")))
    sizes = known.groupBy("label").agg((F.greatest(F.count("*"), F.lit(training_rows)) / training_rows).alias("weight"))
    picked = [known.filter(F.col("label") == label).orderBy(F.xxhash64("doc_id"), "doc_id").limit(training_rows)
              for label in (0, 1)]
    ids = picked[0].unionAll(picked[1]).join(sizes, "label")
    return docs.select("doc_id", "text").join(F.broadcast(ids), "doc_id").select("text", "label", "weight")


def fit_toxicity(sample: DataFrame, features: int = FEATURES) -> ToxicityModel:
    """Fit on ``training_texts``.

    The ``features`` n-grams that tell the labels apart most surely enter the
    model. A fifth of the texts is set aside to fit the probabilities. Where a label has no text there is nothing to learn: all scores are
    then near 1 or 0, by the label there is, and near 0 without any text.
    """
    everything = sample.checkpoint()
    part = F.pmod(F.xxhash64("text"), F.lit(5))
    sample, probe = everything.filter(part != 0), everything.filter(part == 0)
    sizes = {r["label"]: r["count"] for r in sample.groupBy("label").count().collect()}
    if len(sizes) < 2:
        return ToxicityModel(np.zeros(0, np.int64), np.zeros(0), 20.0 if 1 in sizes else -20.0)
    counts = (sample.select("text", "label").mapInArrow(_counts, "bucket long, clean long, toxic long").groupBy("bucket")
              .agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic")))
    ratio = F.log((F.col("toxic") + 1) / (sizes[1] + 2)) - F.log((F.col("clean") + 1) / (sizes[0] + 2))
    certain = F.abs("ratio") / F.sqrt(1 / (F.col("toxic") + 1) + 1 / (F.col("clean") + 1))
    best = (counts.withColumn("ratio", ratio).orderBy(certain.desc(), "bucket").limit(features)
            .select("bucket", "ratio").toPandas().sort_values("bucket"))
    buckets, ratios = best["bucket"].to_numpy(), best["ratio"].to_numpy()
    schema = T.StructType([T.StructField("features", VectorUDT()), T.StructField("label", T.DoubleType()),
                           T.StructField("weight", T.DoubleType())])
    vectors = sample.select("text", F.col("label").cast("double"), "weight").mapInArrow(_features(buckets, ratios), schema)
    line = LogisticRegression(regParam=REGULARISATION, standardization=False, maxIter=50, weightCol="weight").fit(vectors)
    model = ToxicityModel(buckets, line.coefficients.toArray() * ratios, line.intercept)
    return _calibrated(model, probe) if probe.select("label").distinct().count() == 2 else model


def _calibrated(model: ToxicityModel, probe: DataFrame) -> ToxicityModel:
    """Scale and shift the model's log-odds to fit texts that it hasn't seen."""
    score = F.greatest(F.lit(1e-12), F.least(F.lit(1 - 1e-12), F.col("score")))
    odds = (with_toxicity(probe, model).select(array_to_vector(F.array(F.log(score / (1 - score)))).alias("features"),
                                               F.col("label").cast("double").alias("label"), "weight"))
    fit = LogisticRegression(regParam=0.001, standardization=False, weightCol="weight").fit(odds)
    slope = fit.coefficients[0]
    if slope <= 0:
        return model
    return ToxicityModel(model.buckets, model.weights * slope, model.intercept * slope + fit.intercept)


def _scores(model: ToxicityModel):
    def run(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        weight = np.zeros(1 << HASH_BITS)
        weight[model.buckets] = model.weights
        for texts in columns:
            out = [np.empty(0)]
            for first, last in slices(texts):
                row, bucket = distinct_ngrams(texts.slice(first, last - first))
                out.append(np.bincount(row, weights=weight[bucket], minlength=last - first))
            yield pa.array(1 / (1 + np.exp(-np.clip(np.concatenate(out) + model.intercept, -500, 500))))
    return run


def with_toxicity(docs: DataFrame, model: ToxicityModel, text_col: str = "text", score_col: str = "score") -> DataFrame:
    """Add the probability that each whole text is toxic; NULL and empty texts get that of no n-grams."""
    score = F.arrow_udf(_scores(model), "double")
    return docs.withColumn(score_col, score(F.col(text_col)))


def held_out(id_col: str = "doc_id"):
    """Whether a document is kept from training: its id's CRC-32 is divisible by 5."""
    return F.crc32(F.col(id_col).cast("string").cast("binary")) % 5 == 0


def document_model(spark: SparkSession, docs: DataFrame, data_dir: str) -> ToxicityModel:
    """The model of the labelled ``docs`` that aren't held out."""
    labels = read_table(spark, data_dir, "labels").filter(~held_out()).select("doc_id", F.col("toxic").alias("label"))
    return fit_toxicity(training_texts(docs, labels))


def scored_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, from labels of four fifths of the ids."""
    docs = read_table(spark, data_dir, "documents")
    return (with_toxicity(docs.select("doc_id", "text"), document_model(spark, docs, data_dir))
            .select("doc_id", F.coalesce(held_out(), F.lit(False)).alias("held_out"), "score",
                    (F.col("score") >= 0.5).cast("int").alias("predicted")))
