"""Tokenising and word counting.

All counting is a ``groupBy().count()`` (or ``sum``) so Spark combines counts
map-side before the shuffle; frequent words such as "the" never concentrate raw
rows in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.functions.text import count_line_parts, tokens


def tokenize(df: DataFrame, col: str = "value", mode: str = "whitespace",
             keep: tuple[str, ...] = ("line_id",)) -> DataFrame:
    """One row per token occurrence: ``keep`` columns, ``pos`` (1-based), ``token``."""
    return (df.select(*keep, F.posexplode(tokens(col, mode)).alias("pos0", "token"))
              .select(*keep, (F.col("pos0") + 1).cast("int").alias("pos"), "token"))


def word_count(df: DataFrame, col: str = "value", mode: str = "whitespace",
               by: tuple[str, ...] = (), sort: bool = False) -> DataFrame:
    """Occurrences of every distinct token (per ``by`` group): ``*by, word, count``."""
    words = df.select(*by, F.explode(tokens(col, mode)).alias("word"))
    counts = words.groupBy(*by, "word").agg(F.count(F.lit(1)).alias("count"))
    return counts.orderBy(*by, "word") if sort else counts


def top_words(counts: DataFrame, n: int = 100) -> DataFrame:
    """The ``n`` most frequent words (count descending, then word), ranked 1..n."""
    top = counts.orderBy(F.desc("count"), F.asc("word")).limit(n)
    # The window runs over at most n rows left by the limit.
    w = Window.orderBy(F.desc("count"), F.asc("word"))
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "word", "count")


def parse_count_lines(df: DataFrame, col: str = "value") -> DataFrame:
    """Adds ``word``, ``count`` (NULL when malformed) and ``reason`` to every line."""
    word, count, reason = count_line_parts(F.col(col))
    return df.select("*", word.alias("word"), count.alias("count"), reason.alias("reason"))


def merge_counts(df: DataFrame, col: str = "value") -> DataFrame:
    """Sum ``word<TAB>count`` lines per word, skipping malformed lines.

    Works on lines in any order; merging merged output again is a no-op.
    A total beyond 64 bits stops the job: no word may go missing silently.
    """
    parsed = parse_count_lines(df.select(col), col)
    return (parsed.where(F.col("reason").isNull())
                  .groupBy("word").agg(F.sum(F.col("count").cast("decimal(38,0)")).cast("bigint").alias("count")))


def written_counts(lines: DataFrame, col: str = "value") -> DataFrame:
    """``(word, count)`` of lines that ``write_counts`` wrote; words come back unchanged, whatever they consist of."""
    return lines.select(F.substring_index(col, "\t", 1).alias("word"),
                        F.substring_index(col, "\t", -1).cast("bigint").alias("count"))


def malformed_count_lines(df: DataFrame, col: str = "value") -> DataFrame:
    """The lines ``merge_counts`` skips, with the reason ('no_tab' or 'bad_count')."""
    parsed = parse_count_lines(df, col)
    return (parsed.where(F.col("reason").isNotNull())
                  .drop("word", "count"))


def word_index(lines: DataFrame, col: str = "value") -> DataFrame:
    """Per lower-cased word and book: occurrences, and the ``line_no`` of all lines with the word, ascending."""
    words = lines.select("book", "line_no", F.explode(tokens(col)).alias("token"))
    per_line = words.groupBy(F.lower("token").alias("word"), "book", "line_no").agg(F.count("*").alias("n"))
    return per_line.groupBy("word", "book").agg(F.sum("n").alias("occurrences"),
                                                F.array_sort(F.collect_set("line_no")).alias("lines"))
