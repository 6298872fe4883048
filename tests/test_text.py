"""Tokenising, word counting and count-line merging."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tessera.operators import text as ops
from tessera.plans import text as plans
from tessera.sources.text_files import render_counts
from tests.oracle import assert_matches

LINES = ["to be or  not to be", " To be,\tor", "", "a\x0bb"]


def _lines(spark, values=LINES):
    return spark.createDataFrame([(i + 1, v) for i, v in enumerate(values)], "line_id long, value string")


def _counts(df):
    return {r["word"]: r["count"] for r in df.collect()}


def test_three_tokenisers_on_hand_lines(spark):
    df = _lines(spark)
    ws = _counts(ops.word_count(df, mode="whitespace"))
    assert ws == {"to": 2, "be": 2, "or": 2, "not": 1, "To": 1, "be,": 1, "a\x0bb": 1}
    asc = _counts(ops.word_count(df, mode="ascii"))
    assert asc == {"to": 2, "be": 2, "or": 2, "not": 1, "To": 1, "be,": 1, "a": 1, "b": 1}
    sp = _counts(ops.word_count(df, mode="space"))
    assert sp == {"to": 2, "be": 2, "or": 1, "not": 1, "To": 1, "be,\tor": 1, "a\x0bb": 1, "": 3}
    assert sum(sp.values()) == 12


def test_token_positions(spark):
    rows = ops.tokenize(_lines(spark), mode="space").where("line_id = 1").orderBy("pos").collect()
    assert [(r.pos, r.token) for r in rows] == [
        (1, "to"), (2, "be"), (3, "or"), (4, ""), (5, "not"), (6, "to"), (7, "be")]


def test_merge_counts_skips_malformed(spark):
    values = ["a\t1", "b\t5", "a\t2", "b\tx", "notab", "c\t1\t2", " b\t-1 ",
              "d\t+7\r", "e\t 3", "f\t99999999999999999999", "g\t12x", "h\t9223372036854775807"]
    df = _lines(spark, values)
    merged = _counts(ops.merge_counts(df))
    assert merged == {"a": 3, "b": 4, "d": 7, "e": 3, "h": 9223372036854775807}
    bad = {r["value"]: r["reason"] for r in ops.malformed_count_lines(df).collect()}
    assert bad == {"b\tx": "bad_count", "notab": "no_tab", "c\t1\t2": "bad_count",
                   "f\t99999999999999999999": "bad_count", "g\t12x": "bad_count"}
    assert ops.merge_counts(df.limit(0)).count() == 0


def test_merge_is_idempotent(spark):
    df = _lines(spark, ["a\t1", "a\t2", "b\t1"])
    once = ops.merge_counts(df)
    again = ops.merge_counts(render_counts(once, "tsv"))
    assert _counts(once) == _counts(again) == {"a": 3, "b": 1}


def test_tuple_lines_escape_like_python(spark):
    words = ["be", "it's", "back\\slash", "tab\there", "bell\x07", "del\x7f", "ñandú", ""]
    counts = spark.createDataFrame([(w, 2) for w in words], "word string, count long")
    got = {r.value for r in render_counts(counts, "tuple").collect()}
    expected = {"('be', 2)", "('it\\'s', 2)", "('back\\\\slash', 2)", "('tab\\there', 2)",
                "('bell\\x07', 2)", "('del\\x7f', 2)", "('ñandú', 2)", "('', 2)"}
    assert got == expected


def test_top_words_order(spark):
    df = _lines(spark)
    top = ops.top_words(ops.word_count(df), 3).collect()
    assert [(r["rank"], r.word, r["count"]) for r in top] == [(1, "be", 2), (2, "or", 2), (3, "to", 2)]


def test_word_count_matches_sql(spark, sf):
    assert_matches(plans.word_count(spark, sf), sf, plans.WORD_COUNT_SQL)
    assert_matches(plans.word_count_ascii(spark, sf), sf, plans.WORD_COUNT_ASCII_SQL)
    assert_matches(plans.word_count_by_book(spark, sf), sf, plans.WORD_COUNT_BY_BOOK_SQL)
    assert_matches(plans.top_words(spark, sf), sf, plans.TOP_WORDS_SQL)


def test_tokenizers_match_sql(spark, sf):
    assert_matches(plans.tokenize_whitespace(spark, sf), sf, plans.TOKENIZE_WHITESPACE_SQL)
    assert_matches(plans.tokenize_ascii(spark, sf), sf, plans.TOKENIZE_ASCII_SQL)
    assert_matches(plans.tokenize_space(spark, sf), sf, plans.TOKENIZE_SPACE_SQL)


def test_space_split_job_law(spark, sf):
    counts = plans.word_count_space_split_job(spark, sf)
    lines = spark.read.parquet(f"{sf}/book_lines.parquet")
    spaces = lines.select(F.sum(F.length("value") - F.length(F.regexp_replace("value", " ", ""))))
    total = counts.agg(F.sum("count")).first()[0]
    assert total == spaces.first()[0] + lines.count()
    assert_matches(counts, sf, plans.WORD_COUNT_SPACE_SQL)


def test_jobs_write_and_read_back(spark, sf):
    assert_matches(plans.word_count_job(spark, sf), sf, plans.WORD_COUNT_SQL)
    assert_matches(plans.write_counts_tsv(spark, sf), sf, plans.WRITE_COUNTS_TSV_SQL)
    assert_matches(plans.merge_partial_counts_job(spark, sf), sf, plans.MERGE_PARTIAL_COUNTS_SQL)
    assert_matches(plans.malformed_count_lines(spark, sf), sf, plans.MALFORMED_COUNT_LINES_SQL)
    assert plans.write_counts_tuple(spark, sf).count() == plans.word_count_space_split_job(spark, sf).count()


def test_compaction_keeps_every_row(spark, sf):
    assert_matches(plans.compact_text_parts(spark, sf), sf, plans.COMPACT_TEXT_PARTS_SQL)


def test_word_count_over_text_files(spark, sf):
    assert_matches(plans.word_count_text_files(spark, sf), sf, plans.WORD_COUNT_SQL)


def test_written_words_come_back_unchanged(spark, tmp_path):
    lines = spark.createDataFrame([("\x0bb b \x0b",), ("\x0b",)], "value string")
    lines.write.parquet(str(tmp_path / "book_lines.parquet"))
    found = plans.word_count_job(spark, str(tmp_path), str(tmp_path / "out"))
    assert {r["word"]: r["count"] for r in found.collect()} == {"\x0bb": 1, "b": 1, "\x0b": 2}


def test_totals_beyond_64_bits_stop_the_job(spark):
    df = spark.createDataFrame([(f"w\t{2**63 - 1}",), ("w\t1",)], "value string")
    with pytest.raises(Exception, match="OVERFLOW|out of range"):
        ops.merge_counts(df).collect()
