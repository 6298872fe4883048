"""Availability, outage, health-check, index, history and crop jobs."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest

from tessera.operators import directory, events, images
from tessera.plans import evaluation, monitoring, text, vision
from tests.oracle import assert_matches

T0 = dt.datetime(2026, 6, 1)


@pytest.mark.parametrize("job,sql", [
    (monitoring.target_availability_job, monitoring.TARGET_AVAILABILITY_SQL),
    (monitoring.outage_impact_job, monitoring.OUTAGE_IMPACT_SQL),
    (text.word_index_job, text.WORD_INDEX_SQL),
    (evaluation.errors_by_brightness_job, evaluation.ERRORS_BY_BRIGHTNESS_SQL)])
def test_job_matches_sql(spark, sf, job, sql):
    assert_matches(job(spark, sf), sf, sql)


def test_availability_counts_long_gaps_as_unknown(spark):
    # Made-up samples: seconds and values of one target; the gap after 700 splits the second outage.
    samples = [(0, 1.0), (60, 0.0), (200, 0.0), (400, 0.0), (460, 2.0), (520, float("nan")), (580, 0.0), (700, 0.0), (1300, 0.0)]
    df = spark.createDataFrame([("j", "i", T0 + dt.timedelta(seconds=s), v) for s, v in samples],
                               "job string, instance string, ts timestamp, up double")
    row = events.availability(df, ["job", "instance"]).first()
    assert (row.up_seconds, row.down_seconds, row.unknown_seconds, row.outages) == (120, 820, 360, 1)
    assert row.availability == pytest.approx(120 / 940)


def replay(probes, fall, rise, initial):
    down, since, streak, last, changes, total = initial == "down", probes[0][0], 0, None, 0, 0.0
    for ts, ok in probes:
        streak, last = (streak + 1 if ok == last else 1), ok
        if not down and not ok and streak >= fall:
            down, since, changes = True, ts, changes + 1
        elif down and ok and streak >= rise:
            down, total = False, total + (ts - since).total_seconds()
    return changes, total + ((probes[-1][0] - since).total_seconds() if down else 0)


def test_health_check_settings_equal_a_replay(spark):
    # Made-up probes in random runs, one server always down, one always up.
    rng = np.random.default_rng(3)
    oks = {f"s{k}": rng.random(80) < 0.3 + 0.1 * k for k in range(5)} | {"dead": [False] * 4, "fine": [True], "one": [False]}
    probes = {s: [(T0 + dt.timedelta(seconds=7 * i), bool(ok)) for i, ok in enumerate(v)] for s, v in oks.items()}
    df = spark.createDataFrame([("b", s, ts, ok) for s, v in probes.items() for ts, ok in v],
                               "backend string, server string, ts timestamp, ok boolean")
    settings = [*monitoring.HEALTH_CHECK_SETTINGS, (3, 3, "down")]
    found = {(r.server, r.fall, r.rise, r.initial): (r.down_changes, r.down_seconds)
             for r in events.replay_health_checks(df, settings).collect()}
    assert found == {(s, *setting): replay(v, *setting) for s, v in probes.items() for setting in settings}


def test_entry_changes(spark):
    # Made-up entries of one person over three exports, and of one who is exported once.
    rows = [("b", 2, 1, "UID=a, dc=x", {"mail": ["m1", "m2", "m1"], "cn": ["A"]}), ("a", 1, 1, "uid=a,dc=x", {"mail": ["m2"]}),
            ("c", 3, 4, "uid=a,dc=x", {"cn": ["A"], "mail": ["m2", "m1"]}), ("c", 3, 5, "uid=b,dc=x", {"cn": ["B"]})]
    df = spark.createDataFrame(rows, "path string, file_id long, entry_no int, dn string, attrs map<string,array<string>>")
    assert sorted(map(tuple, directory.entry_changes(df).collect())) == [
        ("uid=a,dc=x", 2, 1, "cn", "A", "added"), ("uid=a,dc=x", 2, 1, "mail", "m1", "added")]


def photos(spark):
    # A made-up picture whose pixels are all different, and a narrow grey one.
    image = "image struct<origin:string,height:int,width:int,nChannels:int,mode:int,data:binary>"
    wide = np.arange(20 * 40 * 3, dtype=np.int64).astype(np.uint8).reshape(20, 40, 3)
    return wide, spark.createDataFrame([(1, ("", 20, 40, 3, 16, bytearray(wide.tobytes()))), (2, ("", 2, 3, 1, 0, bytearray(6)))],
                                       f"image_id long, {image}")


def test_crops_are_cut_at_the_edge(spark):
    wide, df = photos(spark)
    boxes = spark.createDataFrame([(1, 1, 0.9, 0.5, 0.25, 1.5, 0.5), (1, 2, 0.9, -0.5, 0.0, 0.0, 1.0), (3, 1, 0.9, 0.0, 0.0, 1.0, 1.0)],
                                  "image_id long, det_id int, confidence double, x1 double, y1 double, x2 double, y2 double")
    row, = images.crop_boxes(df, boxes).collect()
    assert (row.det_id, row.height, row.width, row.n_channels) == (1, 5, 20, 3)
    assert bytes(row.data) == wide[5:10, 20:40].tobytes()


def test_faces_outlined_in_green(spark):
    wide, df = photos(spark)
    rows = {r.image_id: r for r in images.outline_objects(df, lambda: lambda grey: [(10, 5, 20, 10)] if grey.shape[1] > 9 else []).collect()}
    drawn = np.frombuffer(rows[1].data, np.uint8).reshape(20, 40, 3)
    assert [tuple(b) for b in rows[1].boxes] == [(10, 5, 30, 15)] and rows[2].boxes == [] and len(rows[2].data) == 2 * 3 * 3
    for y, x in ((5, 10), (15, 30), (5, 20), (10, 30)):
        assert tuple(drawn[y, x]) == (0, 255, 0)
    assert (drawn[:3] == wide[:3]).all() and (drawn[8:13, 13:28] == wide[8:13, 13:28]).all()


def test_face_crops_hold_their_pixels(spark, sf):
    rows = vision.face_crops_job(spark, sf).collect()
    assert all(len(r.data) == r.height * r.width * r.n_channels > 0 for r in rows)
