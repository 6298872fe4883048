"""Readers and writers: headed CSV, part-file merging, report files, matrices."""

from __future__ import annotations

from pyspark.sql import functions as F

from tessera.plans.catalogue import MEASUREMENTS, SKY_SCHEMA, catalogue
from tessera.sources.reports import parse_reports, read_report_files, write_reports
from tessera.sources.matrix import read_matrix, write_matrix
from tessera.sources.tables import read_csv
from tessera.sources.text_files import merge_parts


def test_csv_round_trip_with_schema(spark, sf, tmp_path):
    df = catalogue(spark, sf)
    path = str(tmp_path / "sky_csv")
    merge_parts(df, path, ["objID"], files=3, fmt="csv")
    back = read_csv(spark, path, schema=SKY_SCHEMA)
    assert back.exceptAll(df).count() == 0 and df.exceptAll(back).count() == 0
    inferred = read_csv(spark, path)
    assert inferred.columns == df.columns


def test_merge_parts_orders_files(spark, sf, tmp_path):
    df = catalogue(spark, sf).select("objID", "run")
    path = str(tmp_path / "merged")
    merge_parts(df, path, ["objID"], files=2)
    import glob
    import pyarrow.parquet as pq
    parts = sorted(glob.glob(f"{path}/part-*.parquet"))
    assert len(parts) == 2
    firsts = [pq.read_table(p).column("objID").to_pylist() for p in parts]
    assert all(a == sorted(a) for a in firsts) and max(firsts[0]) <= min(firsts[1])


def test_reports_round_trip(spark, tmp_path):
    rows = [("v", "a", 85.417, 70.0, 40.0, 75.0, 66.667), ("v", "b", None, 100.0, None, None, None)]
    df = spark.createDataFrame(rows, "variant string, model string, roc double, accuracy double, "
                                     "kappa double, recall double, f1 double")
    root = str(tmp_path / "reports")
    write_reports(df, root)
    text = spark.read.text(f"{root}/v/a.csv").collect()
    assert [r.value for r in text] == ["ROC,Precision,Kappa,Recall,F-Score", "85.417,70.0,40.0,75.0,66.667"]
    back = sorted(map(tuple, parse_reports(read_report_files(spark, root), prefix="").collect()),
                  key=lambda r: r[1])
    assert back == sorted(rows, key=lambda r: r[1])


def test_matrix_round_trip(spark, tmp_path):
    names = MEASUREMENTS[:3]
    long = spark.createDataFrame([(a, b, 1.0 if a == b else (None if "u" in (a, b) else 0.5))
                                  for a in names for b in names], "feature_a string, feature_b string, corr double")
    path = str(tmp_path / "m")
    write_matrix(long, names, path)
    header = spark.read.text(path).first().value
    assert header == "name," + ",".join(names)
    back = sorted(map(tuple, read_matrix(spark, path, names).collect()), key=str)
    assert back == sorted(map(tuple, long.collect()), key=str)


def _png(path, rgb_rows):
    """Write a made-up 8-bit RGB PNG with only the standard library."""
    import struct
    import zlib
    h, w = len(rgb_rows), len(rgb_rows[0])
    raw = b"".join(b"\x00" + bytes(v for px in row for v in px) for row in rgb_rows)

    def chunk(kind, data):
        return struct.pack(">I", len(data)) + kind + data + struct.pack(">I", zlib.crc32(kind + data) & 0xFFFFFFFF)

    with open(path, "wb") as f:
        f.write(b"\x89PNG\r\n\x1a\n" + chunk(b"IHDR", struct.pack(">IIBBBBB", w, h, 8, 2, 0, 0, 0))
                + chunk(b"IDAT", zlib.compress(raw)) + chunk(b"IEND", b""))


def test_ldif_folder_reader(spark, tmp_path):
    from tessera.sources.ldif import parse_entries, read_ldif_folder
    folder = tmp_path / "ldif"
    folder.mkdir()
    # Made-up directory exports for the test.
    (folder / "a.ldif").write_text("dn: uid=a,dc=example,dc=test\nuid: a\n\ndn: uid=b,dc=example,dc=test\nuid: b\n")
    (folder / "notes.txt").write_text("dn: uid=z,dc=example,dc=test\n")
    files = read_ldif_folder(spark, str(folder))
    entries = parse_entries(files, keep=("path",)).collect()
    assert sorted(e.attrs["uid"][0] for e in entries) == ["a", "b"]
