"""Merkle manifest against a plain Python tree over small, odd tables."""

from __future__ import annotations

import hashlib

import pytest
from pyspark.sql import functions as F

from tessera.llm import manifest


def h(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf(row) -> str:
    return h(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in row])


def tree(nodes: list[str]) -> tuple[str, list[list[str]]]:
    """The last node over ``nodes`` and the digests beside each one's path."""
    beside, places = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        runs = [nodes[i:i + 8] for i in range(0, len(nodes), 8)]
        for k, place in enumerate(places):
            run = runs[place // 8]
            beside[k] += run[:place % 8] + run[place % 8 + 1:]
            places[k] = place // 8
        nodes = [h(*run) for run in runs]
    return nodes[0], beside


def expected(rows) -> set[tuple]:
    groups: dict = {}
    for row in sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, leaf(r))):
        groups.setdefault(row[1], []).append(row)
    names = sorted(groups, key=lambda g: (g is not None, (g or "").encode()))
    trees = [tree([leaf(r) for r in groups[g]]) for g in names]
    root, above = tree([t[0] for t in trees])
    return {(row[0], leaf(row), subroot, root, h(*beside, *up))
            for g, (subroot, besides), up in zip(names, trees, above) for row, beside in zip(groups[g], besides)}


MANY = [(i, "en", f"text {i} é") for i in range(0, 1200, 2)]
ODD = [(None, None, None), (5, None, ""), (7, "", "x"), (7, "", "y"), (8, "ü", "a" * 100_000), (9, "de", "1"), (10, "de", None)]


@pytest.mark.parametrize("rows", [MANY + ODD, MANY[:64] + ODD[:1], MANY[:9], ODD[:1], MANY[:8] + [(1, g, "") for g in "abcdefghi"]])
def test_against_plain_tree(spark, rows):
    df = spark.createDataFrame(rows, "doc_id long, lang string, text string").repartition(3)
    df = df.withColumn("place", F.lit("clash")).withColumn("digest", F.lit(None))
    got = manifest.build_manifest(df, ["doc_id", "lang", "text"], "lang", "doc_id", keep=("text",)).select(
        "*", manifest.proof_digest(F.col("path")).alias("proof"),
        manifest.folded_root(F.col("leaf"), F.col("path")).alias("folded"),
        manifest.folded_root(F.lit("0" * 64), F.col("path")).alias("forged")).collect()
    assert len(got) == len(rows)
    assert {(r["doc_id"], r["leaf"], r["subroot"], r["root"], r["proof"]) for r in got} == expected(rows)
    assert all(r["folded"] == r["root"] != r["forged"] for r in got)


def test_no_rows(spark):
    df = spark.createDataFrame([], "doc_id long, lang string, text string")
    assert manifest.build_manifest(df, ["text"], "lang", "doc_id").count() == 0
