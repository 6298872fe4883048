"""Image tables: validity, payloads, suppression, boxes, masks and pixel jobs."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F
from tessera.operators import images as ops
from tessera.plans import vision
from tests.oracle import assert_matches

IMAGE = ("image_id long, image struct<origin:string, height:int, width:int, nChannels:int, mode:int, "
         "data:binary>")


def _photo(image_id, arr):
    h, w, c = arr.shape
    return (image_id, ("mem", h, w, c, {1: 0, 3: 16, 4: 24}[c], arr.astype(np.uint8).tobytes()))


def _dets(spark):
    rows = [(1, 1, 0.99, 0.0, 0.0, 0.5, 0.5), (1, 2, 0.90, 0.125, 0.0, 0.625, 0.5),
            (1, 3, 0.85, 0.25, 0.0, 0.75, 0.5), (1, 4, 0.50, -0.125, 0.75, 0.125, 1.25)]
    return spark.createDataFrame(rows, "image_id long, det_id int, confidence double, "
                                       "x1 double, y1 double, x2 double, y2 double")


def test_hand_detections(spark):
    kept = ops.suppress_overlaps(_dets(spark)).orderBy("rank").collect()
    assert [(r.det_id, r.rank) for r in kept] == [(1, 1), (3, 2), (4, 3)]
    assert sorted(r.det_id for r in ops.filter_detections(_dets(spark)).collect()) == [1, 2, 3]
    sizes = spark.createDataFrame([(1, 50, 100)], "image_id long, height int, width int")
    boxes = {r.det_id: (r.px1, r.py1, r.px2, r.py2) for r in ops.to_pixel_boxes(_dets(spark), sizes).collect()}
    assert boxes == {1: (0, 0, 50, 25), 2: (12, 0, 62, 25), 3: (25, 0, 75, 25), 4: (-12, 37, 12, 62)}


def _greedy(rows, thr=0.45, floor=0.01, top_k=400, keep=200):
    def area(b):
        return max(b[2] - b[0], 0.0) * max(b[3] - b[1], 0.0)

    def iou(a, b):
        iw = min(a[2], b[2]) - max(a[0], b[0])
        ih = min(a[3], b[3]) - max(a[1], b[1])
        inter = iw * ih if iw > 0 and ih > 0 else 0.0
        u = area(a) + area(b) - inter
        return inter / u if u > 0 else 0.0

    cands = sorted((r for r in rows if r[1] > floor), key=lambda r: (-r[1], r[0]))[:top_k]
    kept = []
    for r in cands:
        if len(kept) < keep and all(iou(k[2:], r[2:]) <= thr for k in kept):
            kept.append(r)
    return [k[0] for k in kept]


def test_suppression_matches_brute_force(spark, sf):
    dets = spark.read.parquet(f"{sf}/detections.parquet")
    got = {}
    for r in vision.suppress_overlapping_boxes(spark, sf).collect():
        got.setdefault(r.image_id, []).append((r["rank"], r.det_id))
    by_image = {}
    for r in dets.collect():
        by_image.setdefault(r.image_id, []).append((r.det_id, r.confidence, r.x1, r.y1, r.x2, r.y2))
    expected = {i: _greedy(rows) for i, rows in by_image.items()}
    assert {i: [d for _, d in sorted(v)] for i, v in got.items()} == {i: v for i, v in expected.items() if v}


@pytest.mark.parametrize("name", ["decode_photos", "encode_photo_payloads", "decode_photo_payloads",
                                  "export_file_names", "filter_confident_detections", "pixel_boxes",
                                  "rank_masks"])
def test_matches_sql(spark, sf, name):
    assert_matches(getattr(vision, name)(spark, sf), sf, getattr(vision, name.upper() + "_SQL"))


def test_payload_length(spark):
    df = spark.createDataFrame([_photo(1, np.zeros((10, 10, 1)))], IMAGE)
    p = ops.encode_payloads(df).first().payload
    assert len(p) == 136 and "\n" not in p


def test_colour_conversions(spark):
    solid = np.tile(np.array([104, 177, 123], dtype=np.uint8), (4, 5, 1))
    df = spark.createDataFrame([_photo(1, solid)], IMAGE)
    rgb = ops.convert_color(df, "rgb").first()
    assert np.frombuffer(rgb.data, np.uint8).reshape(4, 5, 3)[0, 0].tolist() == [123, 177, 104]
    grey = ops.convert_color(df, "grey").first()
    expect = round(0.299 * 123 + 0.587 * 177 + 0.114 * 104)
    assert set(np.frombuffer(grey.data, np.uint8).tolist()) == {expect}
    t = ops.to_tensor(df, (6, 6)).first()
    assert np.allclose(np.frombuffer(t.tensor, np.float32), 0.0) and t.channels == 3


def test_no_task_makes_many_tensors(spark):
    pic = np.zeros((2, 2, 3), np.uint8)
    photos = spark.createDataFrame([_photo(i, pic) for i in range(60)], IMAGE).coalesce(1)
    made = ops.to_tensor(photos).select("image_id", F.octet_length("tensor").alias("size"), F.spark_partition_id().alias("task"))
    assert made.count() == 60
    assert made.groupBy("task").agg(F.sum("size").alias("size")).agg(F.max("size")).first()[0] < 100e6


def test_draw_boxes_keeps_photos_without_boxes(spark):
    pic = np.full((10, 12, 3), 50, np.uint8)
    photos = spark.createDataFrame([_photo(1, pic), _photo(2, pic)], IMAGE)
    boxes = spark.createDataFrame([(1, 2, 2, 8, 7)], "image_id long, px1 int, py1 int, px2 int, py2 int")
    out = {r.image_id: np.frombuffer(r.data, np.uint8).reshape(10, 12, 3) for r in ops.draw_boxes(photos, boxes).collect()}
    assert (out[2] == 50).all()
    assert out[1][2, 4].tolist() == [0, 0, 255] and out[1][3, 4].tolist() == [0, 0, 255]
    assert out[1][5, 5].tolist() == [50, 50, 50]


class _Corner:
    """A made-up detector for the test: one box in the top-left quarter."""

    def __call__(self, tensor):
        return np.array([[0.9, 0.0, 0.0, 0.5, 0.5]])


def test_model_jobs_run_once_per_task(spark, sf):
    dets = vision.detect_faces(spark, sf, _Corner)
    n_valid = vision.decode_photos(spark, sf).count()
    assert dets.count() == n_valid
    job = vision.face_detection_job(spark, sf, _Corner)
    assert job.count() == n_valid and job.where("faces = 1").count() == n_valid
    assert job.where("file_name is null").count() == 0


def test_face_counts_match_brute_force(spark, sf):
    dets = spark.read.parquet(f"{sf}/detections.parquet").collect()
    valid = {r.image_id for r in vision.decode_photos(spark, sf).collect()}
    by_image = {}
    for r in dets:
        by_image.setdefault(r.image_id, []).append((r.det_id, r.confidence, r.x1, r.y1, r.x2, r.y2))
    conf = {(r.image_id, r.det_id): r.confidence for r in dets}
    expected = {}
    for image_id in valid:
        kept = [conf[(image_id, d)] for d in _greedy(by_image.get(image_id, []))]
        faces = [c for c in kept if c >= 0.85]
        expected[image_id] = (len(faces), max(faces) if faces else None)
    got = {r.image_id: (r.faces, r.top_confidence) for r in vision.face_count_per_photo(spark, sf).collect()}
    assert got == expected


class _Grid:
    """A made-up detector for the test: overlapping boxes scored by picture brightness."""

    def __call__(self, tensor):
        level = float(tensor.mean())
        rows = []
        for k in range(6):
            c = 1.0 / (1.0 + np.exp(-(level / 50.0) - k * 0.7))
            rows.append((round(c, 3), 0.1 * k, 0.05 * k, 0.1 * k + 0.5, 0.05 * k + 0.6))
        return np.array(rows)


def test_single_pass_job_matches_table_operators(spark, sf):
    photos = spark.read.parquet(f"{sf}/photos.parquet")
    fused = {r.image_id: sorted((b.det_id, b.px1, b.py1, b.px2, b.py2) for b in r.boxes)
             for r in ops.detect_and_draw(photos, _Grid).collect()}
    dets = ops.detect_objects(photos, _Grid)
    faces = ops.filter_detections(ops.suppress_overlaps(dets), 0.85)
    boxes = ops.to_pixel_boxes(faces, ops.photo_sizes(photos)).collect()
    table = {i: [] for i in fused}
    for b in boxes:
        table[b.image_id].append((b.det_id, b.px1, b.py1, b.px2, b.py2))
    assert fused == {i: sorted(v) for i, v in table.items()}
    drawn = {r.image_id: r.data for r in ops.draw_boxes(photos, ops.to_pixel_boxes(faces, ops.photo_sizes(photos)))
             .collect()}
    assert {r.image_id: r.data for r in ops.detect_and_draw(photos, _Grid).collect()} == drawn


def test_colour_conversion_brute_force(spark, sf):
    photos = {r.image_id: r for r in vision.decode_photos(spark, sf).collect()}
    raw = {r.image_id: r.image.data for r in spark.read.parquet(f"{sf}/photos.parquet").collect() if r.image}
    for r in vision.convert_to_rgb(spark, sf).collect():
        p = photos[r.image_id]
        arr = np.frombuffer(raw[r.image_id], np.uint8).reshape(p.height, p.width, p.n_channels)
        bgr = np.repeat(arr, 3, axis=2) if p.n_channels == 1 else arr[:, :, :3]
        assert r.data == bgr[:, :, ::-1].tobytes()
    for r in vision.convert_to_grey(spark, sf).collect():
        p = photos[r.image_id]
        arr = np.frombuffer(raw[r.image_id], np.uint8).reshape(p.height, p.width, p.n_channels).astype(float)
        if p.n_channels == 1:
            expected = arr[:, :, 0]
        else:
            expected = 0.299 * arr[:, :, 2] + 0.587 * arr[:, :, 1] + 0.114 * arr[:, :, 0]
        got = np.frombuffer(r.data, np.uint8).reshape(p.height, p.width).astype(float)
        assert np.abs(got - expected).max() <= 1.0


class _Cascade:
    """A made-up pixel-box detector for the test: the bright square of the picture."""

    def __call__(self, grey):
        ys, xs = np.nonzero(grey > 200)
        if len(xs) == 0:
            return np.zeros((0, 4))
        return np.array([[xs.min(), ys.min(), xs.max() - xs.min(), ys.max() - ys.min()]])


def test_pixel_box_detector_and_green_outlines(spark):
    pic = np.zeros((12, 12, 3), np.uint8)
    pic[3:8, 4:9] = 255
    photos = spark.createDataFrame([_photo(1, pic), _photo(2, np.zeros((5, 5, 1)))], IMAGE)
    boxes = ops.detect_pixel_boxes(photos, _Cascade).collect()
    assert [(b.image_id, b.px1, b.py1, b.px2, b.py2) for b in boxes] == [(1, 4, 3, 8, 7)]
    drawn = {r.image_id: r for r in ops.draw_boxes(photos, ops.detect_pixel_boxes(photos, _Cascade),
                                                   (0, 255, 0)).collect()}
    img = np.frombuffer(drawn[1].data, np.uint8).reshape(12, 12, 3)
    assert img[3, 4].tolist() == [0, 255, 0] and img[5, 6].tolist() == [255, 255, 255]
    assert drawn[2].n_channels == 1
