"""Exact, near and line-level de-duplication against brute force on small tables."""

from __future__ import annotations

import random
import string

import pytest

from tessera.llm.components import connected_components
from tessera.llm.exact_duplicates import (EXACT_DUPLICATE_DOCUMENTS_SQL, exact_duplicate_documents,
                                          exact_duplicate_groups)
from tessera.llm.stars import link_by_stars, shared_buckets
from tests.oracle import assert_matches

DOCS = "doc_id long, text string, n string, component string"


def shingles(text):
    words = "".join(c.lower() if c in string.ascii_uppercase else c for c in text or "")
    for space in "\t\n\x0b\x0c\r":
        words = words.replace(space, " ")
    words = [w for w in words.split(" ") if w]
    return {tuple(words[i:i + 5]) for i in range(max(len(words) - 4, 1))} if words else set()


def closure(ids, linked):
    group = {i: i for i in ids}
    changed = True
    while changed:
        changed = False
        for a, b in linked:
            low = min(group[a], group[b])
            changed |= group[a] != low or group[b] != low
            group[a] = group[b] = low
    return group


@pytest.fixture(scope="module")
def texts():
    # Invented words; copies with a few words changed, short, empty and repeated texts.
    rng = random.Random(5)
    word = lambda: "".join(rng.choice("abcdeé") for _ in range(rng.randint(2, 6)))
    out = ["", None, " \n\t", "One", "one", "one two", "A b c d e", "a B c\x0bd  e", "a b c d e f g", "b a c d e f g"]
    for _ in range(12):
        base = [word() for _ in range(rng.randint(30, 300))]
        for _ in range(8):
            copy = list(base)
            for _ in range(rng.randint(0, max(1, len(base) // 40))):
                copy[rng.randrange(len(copy))] = word()
            out.append(" ".join(copy))
    out.append(" ".join(word() for _ in range(60_000)))
    rng.shuffle(out)
    return dict(enumerate(out))


@pytest.fixture(scope="module")
def family():
    # Invented copies of one text, each changed in its own places, some so much that only a few or none are near.
    rng = random.Random(8)
    base = [f"w{i}" for i in range(150)]
    out = []
    for i in range(400):
        copy = list(base)
        for _ in range(rng.randint(0, 6)):
            copy[rng.randrange(150)] = f"x{rng.randrange(20 if i % 3 else 10**6)}"
        out.append(" ".join(copy))
    return dict(enumerate(out))


def test_components_of_chains_and_stars(spark):
    rng = random.Random(1)
    links = [(i, i + 1) for i in range(0, 60)] + [(100, i) for i in range(101, 160)] + [(7, 7), (None, 3)]
    links += [(rng.randrange(200, 260), rng.randrange(200, 260)) for _ in range(30)]
    found = {r["node"]: r["component"] for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    real = [(a, b) for a, b in links if a is not None and a != b]
    assert found == closure({i for pair in real for i in pair}, real)


def test_links_far_from_every_hub_are_found(spark):
    # Node 0 meets most others but is linked with none; 8 and 9 are linked only with each other.
    members = [(bucket, node) for bucket, nodes in ((1, range(10)), (2, (0, 1)), (3, (0, 2))) for node in nodes]
    shared = shared_buckets(spark.createDataFrame(members, "bucket long, node long"))
    links = link_by_stars(shared, lambda pairs: pairs.filter("a = 8 and b = 9"))
    assert [tuple(r) for r in links.collect()] == [(8, 9)]


@pytest.mark.parametrize("bucket_keys", [1, 3, 1_000_000])
def test_exact_duplicates_equal_brute_force(spark, texts, bucket_keys):
    docs = spark.createDataFrame([(i, t, "x", None) for i, t in texts.items()], DOCS)
    found = exact_duplicate_groups(docs, bucket_keys=bucket_keys).collect()
    import re
    normal = {i: re.sub("[\x20\x09-\x0d]+", " ", t or "") for i, t in texts.items()}
    for r in found:
        same = [i for i, t in normal.items() if t == normal[r["doc_id"]]]
        assert (r["keep_id"], r["group_size"], r["kept"]) == (min(same), len(same), r["doc_id"] == min(same))
    assert len(found) == len(texts)


def test_exact_duplicates_match_sql(spark, sf):
    assert_matches(exact_duplicate_documents(spark, sf), sf, EXACT_DUPLICATE_DOCUMENTS_SQL)
