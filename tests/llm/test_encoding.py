"""Mixing, token files and WARC archives: exact round trips and targets."""

from __future__ import annotations

import base64
import hashlib
import os
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tessera.llm import mixing, token_files, warc
from tessera.sources.tables import run_dir


def test_targets_are_shared_by_weight_and_capped(spark):
    sources = spark.createDataFrame([("a", 10, 5.0), ("b", 100, 2.0), ("c", 1000, 1.0), (None, 0, 3.0)],
                                    "source string, size long, weight double")
    found = {r["source"]: r["target"] for r in mixing.share_by_weight(sources, 1.5, 2.0).collect()}
    assert found == pytest.approx({"a": 20.0, "b": 200.0, "c": 1445.0, None: 0.0})


def test_mix_meets_targets_and_repeats(spark):
    rows = [(i, "ab"[i % 2] if i % 7 else None, i % 50) for i in range(2000)] + [(None, "a", None)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, size long")
    size = {r[0]: r[1] for r in docs.groupBy("source").agg(F.sum("size")).collect()}
    targets = spark.createDataFrame([("a", 1.7 * size["a"]), ("b", 0.4 * size["b"]), (None, 2.0 * size[None])],
                                    "source string, target double")
    mixed = mixing.mix_sources(docs, targets, shards=4)
    found = mixed.collect()
    taken, shards = Counter(), Counter()
    for r in found:
        assert len(r["draws"]) <= 2
        taken[r["source"]] += len(r["draws"]) * (r["size"] or 0)
        shards.update(d["shard"] for d in r["draws"])
    assert taken["a"] == pytest.approx(1.7 * size["a"], rel=0.01)
    assert taken["b"] == pytest.approx(0.4 * size["b"], rel=0.01) and taken[None] == 2 * size[None]
    assert set(shards) == {0, 1, 2, 3} and max(shards.values()) < 1.2 * min(shards.values())
    again = mixing.mix_sources(docs.repartition(7), targets, shards=4).collect()
    assert sorted(map(str, found)) == sorted(map(str, again))
    assert mixing.mixed_rows(mixed).count() == sum(shards.values())
    assert mixing.mix_sources(docs.limit(0), targets).count() == 0


def test_splitting_tree_uses_up_quotas(spark):
    quotas = spark.createDataFrame([("a", 1000), ("b", 0), ("c", 37), (None, 3)], "source string, draws int")
    ends = {r["source"]: r["ends"] for r in mixing.split_quotas(quotas, 8, 3).collect()}
    assert {s: e[-1] for s, e in ends.items()} == {"a": 1000, "b": 0, "c": 37, None: 3}
    sizes = np.diff(np.array([[0, *e] for e in ends.values()]), axis=1).sum(axis=0)
    assert sizes.max() - sizes.min() <= 1


@pytest.mark.parametrize("n", [0, 1, 5, 1000])
def test_chunks_come_back(n):
    ids = np.random.default_rng(n).integers(0, 1 << 32, n, dtype=np.uint32)
    assert (token_files.unpack_chunk(token_files.pack_chunk(ids), n) == ids).all()


def test_words_are_remembered_rightly(monkeypatch):
    """Special tokens depend on case; a full store forgets words, but never confuses them."""
    import pyarrow as pa
    from tokenizers import Tokenizer
    file = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    monkeypatch.setattr(token_files, "CACHED_WORDS", 50)
    plain, store = Tokenizer.from_file(file), token_files._Words(file)
    rare = [" ".join(f"w{i * 40 + k} the" for k in range(40)) for i in range(6)]
    for text in ["<|ENDOFTEXT|>", "<|endoftext|> x", "a<|endoftext|>b C", "<|ENDOFTEXT|> x", "Hello hello HELLO", None, *rare, *rare]:
        ids, counts = store.encode(pa.array([text, "the end"], pa.string()), 2)
        wanted = [plain.encode(t or "", add_special_tokens=False).ids + [2] for t in (text, "the end")]
        assert ids.tolist() == sum(wanted, []) and counts.tolist() == list(map(len, wanted))


def test_token_files_hold_what_the_tokenizer_says(spark):
    from tokenizers import Tokenizer
    file = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    texts = {5: "Hello,  WORLD it's\x0b1234 x", 3: None, 9: "", 4: "é ́a 日本語 \U0001f600 don't" * 50,
             1: "word " * 3000 + "<|endoftext|>", 7: " a\x85b \x1cc"}
    docs = spark.createDataFrame([(i, t, "x") for i, t in texts.items()], "doc_id long, text string, ids string")
    path = run_dir(spark, "test_tokens")
    token_files.write_token_files(docs, path, file, chunk_ids=64)
    expected, start = {}, 0
    for i in sorted(texts):
        ids = Tokenizer.from_file(file).encode(texts[i] or "", add_special_tokens=False).ids + [2]
        expected[i] = (start, ids)
        start += len(ids)
    assert {r["doc_id"]: r["ids"] for r in token_files.read_token_files(spark, path).collect()} == {
        i: ids for i, (_, ids) in expected.items()}
    for r in token_files.token_file_summary(spark, path).collect():
        start, ids = expected[r["doc_id"]]
        assert (r["start"], r["n_tokens"], r["ids_crc32"]) == (start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))


def test_archives_come_back(spark):
    pages = [(3, "http://a.example/x y", "same"), (2, None, "same"), (8, "http://b.example/\r\nInjected: 1", None),
             (9, "u", ""), (4, "u", "WARC/1.1\r\n\r\nübel\r\n\r\n"), (5, "u", "x" * 300_000), (None, "u", "same")]
    path = run_dir(spark, "test_warc")
    warc.write_warc(spark.createDataFrame(pages, "page_id long, url string, html string"), path)
    rows = {r["record_id"]: r for r in warc.read_warc(spark, path).collect()}
    assert len(rows) == len(pages)
    for page_id, _, html in pages:
        row, data = rows[f"<urn:page:{'' if page_id is None else page_id}>"], (html or "").encode()
        again = {3: 2, None: 2, 9: 8}.get(page_id)
        assert row["payload_digest"] == base64.b32encode(hashlib.sha1(data).digest()).decode()
        assert row["payload_bytes"] == len(data)
        assert (row["record_type"], row["refers_to"]) == (("response", None) if again is None else ("revisit", f"<urn:page:{again}>"))
        assert row["payload"] == (data if again is None else None)
    revisits = warc.read_warc(spark, path, payload=False).filter("record_type = 'revisit'")
    assert revisits.count() == 3 and revisits.filter("payload is not null").count() == 0


def test_damaged_payloads_are_noticed(spark):
    path, damaged = run_dir(spark, "test_warc"), run_dir(spark, "test_warc")
    pages = [(1, "a", "whole page"), (2, "b", "other page"), (3, "c", "whole page"), (4, "d", None)]
    warc.write_warc(spark.createDataFrame(pages, "page_id long, url string, html string"), path)
    # One letter of a payload is changed on purpose.
    spark.read.text(path, wholetext=True).selectExpr("replace(value, 'other', 'othes')").write.option("lineSep", "\r\n").text(damaged)
    for folder, second in ((path, "other page"), (damaged, "othes page")):
        rows = {r["record_id"]: r for r in warc.measured(warc.read_warc(spark, folder)).collect()}
        assert [rows[f"<urn:page:{k}>"]["intact"] for k in (1, 2, 3, 4)] == [True, folder == path, None, True]
        for k, text in ((1, "whole page"), (2, second), (3, "whole page"), (4, "")):
            row = rows[f"<urn:page:{k}>"]
            digest = base64.b32encode(hashlib.sha1(text.encode()).digest()).decode()
            assert (row["payload_bytes"], row["payload_digest"]) == (len(text), digest)


def test_unsorted_files_keep_the_order_of_a_mix(spark):
    file, path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), run_dir(spark, "test_tokens")
    docs = spark.createDataFrame([(i, f"text {i}") for i in (5, 3, 9, 3)], "doc_id long, text string").coalesce(1)
    token_files.write_token_files(docs, path, file, sort=False)
    assert [r["doc_id"] for r in token_files.token_file_summary(spark, path).orderBy("start").collect()] == [5, 3, 9, 3]
