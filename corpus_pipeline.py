"""Turn raw documents into a training set: filter, de-duplicate, decontaminate, mix and encode.

``run(spark, data_dir)`` applies all stages to the table ``documents`` and
returns a summary of the token files. Every stage is written as Parquet below
the session's shared folder and read again, so lost executors cost no more than
the stage at work.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm import decontamination, mixing, near_duplicates, token_files, toxicity
from tessera.sources.tables import read_table, run_dir


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents whose toxicity is below one half."""
    model = toxicity.document_model(spark, docs, data_dir)
    return toxicity.with_toxicity(docs, model, score_col="_toxicity").filter("_toxicity < 0.5").drop("_toxicity")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group whose 5-word shingles overlap by at least 80%; repeated rows count as one."""
    kept = (near_duplicates.near_duplicate_groups(docs, percent=80).filter("kept")
            .select(F.col("doc_id").alias("_kept_id")).distinct())
    return (docs.join(kept, F.col("doc_id").eqNullSafe(F.col("_kept_id")), "left_semi")
            .dropDuplicates(["doc_id", "text"]))


def drop_benchmark_texts(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    matched = decontamination.with_benchmark_matches(docs, read_table(spark, data_dir, "benchmark"))
    return matched.filter("size(benchmark_matches) = 0").drop("benchmark_matches")


def mix_to_weights(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The weighted mix of sources; a document appears as often as it is drawn, at most twice."""
    words = mixing.word_count("text")
    targets = mixing.weighted_targets(docs.select("source", words.alias("size"))).select("source", "target").checkpoint()
    sized = docs.withColumn("_words", words)
    return mixing.mixed_rows(mixing.mix_sources(sized, targets, size_col="_words")).drop("_words")


def encode_to_files(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Place, number and checksum of every document's token ids in the files written, which keep the order of the mix."""
    path = run_dir(spark, "token_files")
    token_files.write_token_files(docs, path, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"),
                                  sort=False)
    return token_files.token_file_summary(spark, path)


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_texts),
    ("mixing", mix_to_weights),
    ("token_files", encode_to_files),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    docs, root = read_table(spark, data_dir, "documents"), run_dir(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, data_dir).write.parquet(f"{root}/{name}")
        docs = spark.read.parquet(f"{root}/{name}")
    return docs
