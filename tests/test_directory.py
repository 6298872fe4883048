"""LDIF parsing, merging, search and uid index, checked against a plain-Python parser."""

from __future__ import annotations

import base64
import re

import pytest
from pyspark.sql import functions as F

from tessera.operators import directory as ops
from tessera.plans import directory as plans
from tessera.sources.ldif import parse_entries, read_ldif_entries, render_entry

# Made-up directory entries for the test.
F9 = """dn: uid=user1,dc=example,dc=org
uid: user1
objectClass: top
objectClass: posixAccount

dn: uid=user2,dc=notexample,dc=org
uid: user2
objectClass: top
"""


def _py_parse(text):
    text = text.replace("\r\n", "\n").replace("\n ", "")
    out = []
    for rec in re.split(r"\n\n+", text):
        lines = [ln for ln in rec.split("\n") if ln and not ln.startswith("#") and ":" in ln]
        pairs = []
        for ln in lines:
            name, rest = ln.split(":", 1)
            if rest.startswith(":"):
                try:
                    val = base64.b64decode(rest[1:].strip(" "), validate=True).decode("utf-8")
                except Exception:
                    val = None
            else:
                val = rest
            pairs.append((name.strip(" ").lower(), val.strip(" ") if val is not None else None))
        if not any(k == "dn" for k, _ in pairs):
            continue
        dn = next(v for k, v in pairs if k == "dn")
        attrs = {}
        for k, v in pairs:
            if k != "dn":
                attrs.setdefault(k, []).append(v)
        out.append((dn, attrs))
    return out


def test_hand_entries(spark):
    files = spark.createDataFrame([(1, "a.ldif", F9)], "file_id long, path string, content string")
    rows = parse_entries(files).orderBy("entry_no").collect()
    assert len(rows) == 2 and rows[0].attrs["objectclass"] == ["top", "posixAccount"]
    found = ops.search(parse_entries(files), "dc=example,dc=org").collect()
    assert [r.attrs["uid"][0] for r in found] == ["user1"]
    by_uid = ops.search(parse_entries(files), "dc=example,dc=org", "uid", "USER1").collect()
    assert [r.dn for r in by_uid] == ["uid=user1,dc=example,dc=org"]


def test_folding_comments_base64_crlf(spark):
    # Made-up export with every syntax feature the parser handles.
    text = ("version: 1\r\n\r\n# a comment\r\ndn: UID=a, DC=Example,dc=test\r\ncn:: " +
            base64.b64encode("Zoë".encode()).decode() + "\r\nhome: /x/y\r\n /z\r\nmail:  A@x \r\n"
            "objectClass: top\r\nobjectclass: person\r\n\r\n\r\ndn: uid=b,dc=example,dc=test\r\n")
    files = spark.createDataFrame([(7, "b.ldif", text)], "file_id long, path string, content string")
    rows = parse_entries(files).orderBy("entry_no").collect()
    assert [(r.entry_no, r.dn) for r in rows] == [(1, "UID=a, DC=Example,dc=test"), (2, "uid=b,dc=example,dc=test")]
    a = rows[0].attrs
    assert a["cn"] == ["Zoë"] and a["home"] == ["/x/y/z"] and a["mail"] == ["A@x"]
    assert a["objectclass"] == ["top", "person"] and rows[1].attrs == {}


def test_parser_matches_python_on_table(spark, sf):
    files = spark.read.parquet(f"{sf}/directory_files.parquet").collect()
    expected = {}
    for f in files:
        for i, (dn, attrs) in enumerate(_py_parse(f.content)):
            expected[(f.file_id, i + 1)] = (dn, attrs)
    got = {(r.file_id, r.entry_no): (r.dn, dict(r.attrs)) for r in plans.entries(spark, sf).collect()}
    assert got == expected


def test_search_and_index_match_python(spark, sf):
    files = spark.read.parquet(f"{sf}/directory_files.parquet").collect()
    ents = [(f.file_id, i + 1, dn, attrs) for f in files for i, (dn, attrs) in enumerate(_py_parse(f.content))]

    def norm(dn):
        return re.sub(" *([,=]) *", r"\1", dn.lower())

    base = "dc=example,dc=test"
    expected = {(fid, n): (dn, attrs.get("uid", [None])[0]) for fid, n, dn, attrs in ents
                if norm(dn) == base or norm(dn).endswith("," + base)}
    got = {(r.file_id, r.entry_no): (r.dn, r.uid) for r in plans.directory_search(spark, sf).collect()}
    assert got == expected
    index = {}
    for fid, _, dn, attrs in ents:
        for uid in {u.lower() for u in attrs.get("uid", [])}:
            e = index.setdefault(uid, [0, set(), fid])
            e[0] += 1
            e[1].add(norm(dn))
            e[2] = min(e[2], fid)
    got = {r.uid: (r.entries, r.dns, r.first_file_id) for r in plans.directory_uid_index(spark, sf).collect()}
    assert got == {u: (e[0], len(e[1]), e[2]) for u, e in index.items()}


def test_merge_first_wins_and_rerun_changes_nothing(spark, sf, tmp_path):
    root = str(tmp_path / "directory")
    first = plans.directory_merge_entries(spark, sf, root)
    again = plans.directory_merge_entries(spark, sf, root)
    cols = ["dn", "file_id", "entry_no", "copies"]
    assert sorted(map(tuple, first.select(cols).collect())) == sorted(map(tuple, again.select(cols).collect()))
    files = sorted(spark.read.parquet(f"{sf}/directory_files.parquet").collect(), key=lambda f: f.path)

    def norm(dn):
        return re.sub(" *([,=]) *", r"\1", dn.lower())

    winners, copies = {}, {}
    for f in files:
        for i, (dn, _) in enumerate(_py_parse(f.content)):
            winners.setdefault(norm(dn), (f.file_id, i + 1))
            copies[norm(dn)] = copies.get(norm(dn), 0) + 1
    got = {r.dn: ((r.file_id, r.entry_no), r.copies) for r in first.collect()}
    assert got == {dn: (winners[dn], copies[dn]) for dn in winners}


def test_binary_values_stay_base64_and_spaced_base_is_found(spark):
    # Made-up entry with bytes that are no text.
    content = "dn: uid=a, dc=x, dc=y\nuid: a\njpegPhoto:: /9j/4A==\ncn:: w6k=\n"
    entries = parse_entries(spark.createDataFrame([(1, content)], "file_id long, content string"))
    row = ops.search(entries, "dc=x, dc=y").first()
    assert row["attrs"]["jpegphoto"] == ["/9j/4A=="] and row["attrs"]["cn"] == ["\u00e9"]


def _merge(spark, root, rows, parse=lambda files: parse_entries(files, keep=("file_id", "path"))):
    files = spark.createDataFrame(rows, "file_id long, path string, content string")
    return {r.dn: (r.file_id, r.copies) for r in ops.merge_into(spark, root, files, parse).collect()}


def test_merge_that_stopped_is_done_again(spark, tmp_path):
    root = str(tmp_path / "directory")
    a, b = (1, "a.ldif", "dn: uid=a\n\ndn: uid=b\n"), (2, "b.ldif", "dn: UID=b\n\ndn: uid=c\n")
    assert _merge(spark, root, [a]) == {"uid=a": (1, 1), "uid=b": (1, 1)}
    # A merge that wrote its tables but never got to publish them.
    (tmp_path / "directory" / "merge-stopped").mkdir()
    spark.createDataFrame([("b.ldif",)], "path string").write.parquet(f"{root}/merge-stopped/files")
    # A merge whose parser fails half-way.
    with pytest.raises(Exception, match="made-up failure"):
        _merge(spark, root, [a, b], lambda files: parse_entries(files, keep=("file_id", "path")).withColumn(
            "dn", F.raise_error(F.lit("made-up failure")).cast("string")))
    expected = {"uid=a": (1, 1), "uid=b": (1, 2), "uid=c": (2, 1)}
    assert _merge(spark, root, [a, b]) == expected
    merges = spark.read.parquet(f"{root}/merges").count()
    assert _merge(spark, root, [b, a]) == expected and spark.read.parquet(f"{root}/merges").count() == merges


@pytest.mark.parametrize("newline", ["\n", "\r\n"])
def test_one_file_is_read_by_many_tasks(spark, tmp_path, newline):
    blanks = ["\n\n", "\n\n\n", "\n\n\n\n", "\n\n# a note\n\n"]
    text = "version: 1\n\n" + "".join(f"dn: uid=u{k},dc=x\nuid: u{k}\ncn: {'n' * (k % 13)}\n  m{blanks[k * k % 7 % 4]}" for k in range(400))
    (tmp_path / "large.ldif").write_bytes(text.replace("\n", newline).encode())
    (tmp_path / "empty.ldif").write_text("")
    expected = [(k + 1, dn, attrs) for k, (dn, attrs) in enumerate(_py_parse(text))]
    for piece_bytes in (97, 1 << 20):
        found = read_ldif_entries(spark, str(tmp_path), piece_bytes)
        assert sorted((r.entry_no, r.dn, r.attrs) for r in found.collect()) == expected


def test_export_holds_every_entry_once(spark, sf, tmp_path):
    merged = {r.dn: r.attrs for r in plans.directory_merge_entries(spark, sf).collect()}
    for _ in range(2):
        rows = plans.directory_export_job(spark, sf, str(tmp_path)).collect()
        assert len(rows) == len(merged) and {r.dn: r.attrs for r in rows} == merged
        by_organisation = {}
        for r in sorted(rows, key=lambda r: r.entry_no):
            by_organisation.setdefault(r.organisation, []).append(r)
        assert len(list(tmp_path.iterdir())) == len(by_organisation)
        for name, entries in by_organisation.items():
            assert [r.entry_no for r in entries] == list(range(1, len(entries) + 1))
            assert [r.dn for r in entries] == sorted(r.dn for r in entries)
            assert all(r.dn == name or r.dn.endswith("," + name) or not name for r in entries)


def test_values_survive_rendering(spark):
    # Made-up values that LDIF does not allow as plain text, and some that it does.
    attrs = {"cn": ["Zo\u00eb", "", "a: b", ":a", "<a", "two\nlines", "b\r", "x" * 5000], "a;b": ["#", "::"]}
    entry = spark.createDataFrame([("uid=\u00e9,dc=x", attrs)], "dn string, attrs map<string,array<string>>")
    text = entry.select(render_entry(F.col("dn"), F.col("attrs")).alias("content"), F.lit(1).alias("file_id"))
    assert text.first().content.isascii()
    back = parse_entries(text).first()
    assert (back.dn, back.attrs) == ("uid=\u00e9,dc=x", attrs)


def test_organisation_is_the_last_run_of_dc_parts(spark):
    names = {"uid=a,dc=b,ou=c,dc=d,dc=e": "dc=d,dc=e", "dc=x": "dc=x", "uid=a,ou=dc=b": "", "": "", "adc=b": "", "dc=a,ou=b": ""}
    found = spark.createDataFrame([(n,) for n in names], "dn string").select("dn", ops.organisation(F.col("dn")))
    assert dict(map(tuple, found.collect())) == names
