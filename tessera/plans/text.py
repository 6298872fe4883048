"""Word-count queries and jobs over the ``book_lines`` table.

``book_lines`` holds one row per text line (``line_id, book, line_no, value``).
The jobs write their text outputs below a fresh run folder (see
``tessera.sources.tables.run_dir``) and return what they wrote, read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tessera.operators import text as ops
from tessera.sources.tables import read_lines, read_table, run_dir
from tessera.sources.text_files import compact_by_key, compact_text_files, write_counts


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "book_lines")


def tokenize_whitespace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokens at runs of space, tab, LF, CR and form feed, one row per occurrence."""
    return ops.tokenize(_lines(spark, data_dir), mode="whitespace")


def tokenize_ascii(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokens at runs of ASCII whitespace, vertical tab included."""
    return ops.tokenize(_lines(spark, data_dir), mode="ascii")


def tokenize_space(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pieces between single spaces, empty pieces kept."""
    return ops.tokenize(_lines(spark, data_dir), mode="space")


def word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Occurrences of every whitespace-separated token over all lines."""
    return ops.word_count(_lines(spark, data_dir), mode="whitespace")


def word_count_ascii(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word frequencies with vertical tab also separating tokens."""
    return ops.word_count(_lines(spark, data_dir), mode="ascii")


def word_count_by_book(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word frequencies per book file."""
    return ops.word_count(_lines(spark, data_dir), mode="whitespace", by=("book",))


def top_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 100 most frequent whitespace-separated words, ranked."""
    return ops.top_words(word_count(spark, data_dir), 100)


def word_count_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Count whitespace tokens of every line and write ``word<TAB>count`` text files.

    Returns ``(word, count)`` parsed back from the written lines, so the result
    is exactly what landed in storage.
    """
    out = out_dir or run_dir(spark, "word_count")
    written = write_counts(word_count(spark, data_dir), out, style="tsv")
    return ops.written_counts(written)


def word_count_space_split_job(spark: SparkSession, data_dir: str,
                               out_dir: str | None = None) -> DataFrame:
    """Single-space word count; writes ``('word', n)`` tuple lines and returns the counts."""
    counts = ops.word_count(_lines(spark, data_dir), mode="space")
    out = out_dir or run_dir(spark, "word_count_space")
    write_counts(counts, out, style="tuple")
    return counts


def write_counts_tsv(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Whitespace word counts rendered and written as ``word<TAB>count`` lines."""
    out = out_dir or run_dir(spark, "counts_tsv")
    return write_counts(word_count(spark, data_dir), out, style="tsv")


def write_counts_tuple(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Single-space word counts rendered and written as ``('word', n)`` lines."""
    counts = ops.word_count(_lines(spark, data_dir), mode="space")
    out = out_dir or run_dir(spark, "counts_tuple")
    return write_counts(counts, out, style="tuple")


def merge_partial_counts_job(spark: SparkSession, data_dir: str,
                             out_dir: str | None = None) -> DataFrame:
    """Reduce stage: sum ``word<TAB>count`` lines of all shards, skipping malformed ones."""
    merged = ops.merge_counts(read_table(spark, data_dir, "partial_counts"))
    out = out_dir or run_dir(spark, "merged_counts")
    written = write_counts(merged, out, style="tsv")
    return ops.written_counts(written)


def word_count_text_files(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Word counts over a folder of text files: the lines are first written as one file per book.

    The books are written as plain text (``compact_text_files``) and read back
    with the text source, so the count runs over real files as a text corpus
    would arrive.
    """
    out = out_dir or run_dir(spark, "book_text_files")
    compact_text_files(_lines(spark, data_dir), out, key="book", order_by=["line_no", "line_id"])
    return ops.word_count(read_lines(spark, out), mode="whitespace")


def malformed_count_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Partial-count lines the merge skips, with the reason."""
    return ops.malformed_count_lines(read_table(spark, data_dir, "partial_counts"))


def compact_text_parts(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Rewrite the lines as one file per book, lines in ``line_no`` order; returns them read back."""
    lines = _lines(spark, data_dir)
    out = out_dir or run_dir(spark, "compacted_lines")
    back = compact_by_key(lines, out, key="book", order_by=["line_no", "line_id"])
    return back.select("line_id", "book", "line_no", "value")


def word_index_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write, for every lower-cased word and book, how often and in which lines the word occurs.

    The index is sorted by word over all files, so a lookup reads only the parts whose range holds the word.
    """
    out = out_dir or run_dir(spark, "word_index")
    ops.word_index(_lines(spark, data_dir)).repartitionByRange("word", "book").sortWithinPartitions("word", "book").write.parquet(out)
    return spark.read.parquet(out)


# DuckDB statements over the same tables that state what the queries return.
TOKENIZE_WHITESPACE_SQL = r"""
SELECT line_id, CAST(generate_subscripts(toks, 1) AS INTEGER) AS pos, unnest(toks) AS token
FROM (SELECT line_id, regexp_extract_all(value, '[^ \t\n\r\f]+') AS toks FROM book_lines)
"""

TOKENIZE_ASCII_SQL = r"""
SELECT line_id, CAST(generate_subscripts(toks, 1) AS INTEGER) AS pos, unnest(toks) AS token
FROM (SELECT line_id, regexp_extract_all(value, '[^ \t\n\x0B\f\r]+') AS toks FROM book_lines)
"""

TOKENIZE_SPACE_SQL = r"""
SELECT line_id, CAST(generate_subscripts(toks, 1) AS INTEGER) AS pos, unnest(toks) AS token
FROM (SELECT line_id, string_split(value, ' ') AS toks FROM book_lines)
"""

WORD_COUNT_SQL = r"""
SELECT word, CAST(count(*) AS BIGINT) AS count
FROM (SELECT unnest(regexp_extract_all(value, '[^ \t\n\r\f]+')) AS word FROM book_lines)
GROUP BY word
"""

WORD_COUNT_ASCII_SQL = r"""
SELECT word, CAST(count(*) AS BIGINT) AS count
FROM (SELECT unnest(regexp_extract_all(value, '[^ \t\n\x0B\f\r]+')) AS word FROM book_lines)
GROUP BY word
"""

WORD_COUNT_SPACE_SQL = r"""
SELECT word, CAST(count(*) AS BIGINT) AS count
FROM (SELECT unnest(string_split(value, ' ')) AS word FROM book_lines)
GROUP BY word
"""

WORD_COUNT_BY_BOOK_SQL = r"""
SELECT book, word, CAST(count(*) AS BIGINT) AS count
FROM (SELECT book, unnest(regexp_extract_all(value, '[^ \t\n\r\f]+')) AS word FROM book_lines)
GROUP BY book, word
"""

TOP_WORDS_SQL = r"""
SELECT CAST(row_number() OVER (ORDER BY count DESC, word) AS INTEGER) AS rank, word, count
FROM (""" + WORD_COUNT_SQL + r""")
ORDER BY count DESC, word
LIMIT 100
"""

WRITE_COUNTS_TSV_SQL = r"""
SELECT word || chr(9) || CAST(count AS VARCHAR) AS value FROM (""" + WORD_COUNT_SQL + r""")
"""

_COUNT_LINE = r"""
SELECT line_id, shard, value, s, strpos(s, chr(9)) AS tab,
       CASE WHEN strpos(s, chr(9)) > 0 THEN substr(s, 1, strpos(s, chr(9)) - 1) END AS word,
       CASE WHEN strpos(s, chr(9)) > 0 THEN substr(s, strpos(s, chr(9)) + 1) END AS ctext
FROM (SELECT line_id, shard, value,
             regexp_replace(value, '^[ \t\n\r\x0B\f]+|[ \t\n\r\x0B\f]+$', '', 'g') AS s
      FROM partial_counts)
"""

_COUNT_PARSED = r"""
SELECT *, CASE WHEN regexp_full_match(ctext, '[ \t\n\r\x0B\f]*[+-]?[0-9]+[ \t\n\r\x0B\f]*')
               THEN TRY_CAST(regexp_replace(ctext, '^[ \t\n\r\x0B\f]+|[ \t\n\r\x0B\f]+$', '', 'g') AS BIGINT)
          END AS n
FROM (""" + _COUNT_LINE + r""")
"""

MERGE_PARTIAL_COUNTS_SQL = r"""
SELECT word, CAST(sum(n) AS BIGINT) AS count FROM (""" + _COUNT_PARSED + r""")
WHERE tab > 0 AND n IS NOT NULL
GROUP BY word
"""

MALFORMED_COUNT_LINES_SQL = r"""
SELECT line_id, shard, value, CASE WHEN tab = 0 THEN 'no_tab' ELSE 'bad_count' END AS reason
FROM (""" + _COUNT_PARSED + r""")
WHERE tab = 0 OR n IS NULL
"""

COMPACT_TEXT_PARTS_SQL = r"""
SELECT line_id, book, line_no, value FROM book_lines
"""

WORD_INDEX_SQL = r"""
SELECT lower(token) AS word, book, count(*) AS occurrences, list_sort(list(DISTINCT line_no)) AS lines
FROM (SELECT book, line_no, unnest(regexp_extract_all(value, '[^ \t\n\r\f]+')) AS token FROM book_lines)
GROUP BY ALL
"""
