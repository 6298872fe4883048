"""Image-table operators: validity, payloads, detections, boxes, masks and pixel jobs.

Relational steps (suppression, box conversion, ranking, counting) are Spark
SQL. Pixel steps run NumPy on Arrow batches inside ``mapInPandas`` tasks;
columns are pruned before them (the Python step is opaque to the optimizer)
and pixels never travel through box-only shuffles. Caller-supplied models are
built once per task from a factory.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.functions import pixels as px
from tessera.functions.images import base64_text, from_base64, iou, valid_image

BOX_FIELDS = ["x1", "y1", "x2", "y2"]
PICTURE = "image_id long, height int, width int, n_channels int, data binary"


def valid_photos(photos: DataFrame, image: str = "image") -> DataFrame:
    return photos.where(valid_image(F.col(image)))


def photo_sizes(photos: DataFrame, image: str = "image") -> DataFrame:
    """image_id, height, width, n_channels, mode of every valid photo (pixel data not kept)."""
    return valid_photos(photos, image).select(
        "image_id", F.col(f"{image}.height").alias("height"), F.col(f"{image}.width").alias("width"),
        F.col(f"{image}.nChannels").alias("n_channels"), F.col(f"{image}.mode").alias("mode"))


def pictures(photos: DataFrame, image: str = "image") -> DataFrame:
    """image_id, height, width, n_channels, data of every valid photo."""
    return valid_photos(photos, image).select(
        "image_id", F.col(f"{image}.height").alias("height"), F.col(f"{image}.width").alias("width"),
        F.col(f"{image}.nChannels").alias("n_channels"), F.col(f"{image}.data").alias("data"))


def encode_payloads(photos: DataFrame, image: str = "image") -> DataFrame:
    """image_id and the unwrapped base64 text of each valid photo's pixel bytes."""
    return valid_photos(photos, image).select("image_id", base64_text(F.col(f"{image}.data")).alias("payload"))


def decode_payloads(payloads: DataFrame, payload: str = "payload") -> DataFrame:
    """Adds ``data``: the decoded bytes, NULL when the text is not valid base64."""
    return payloads.withColumn("data", from_base64(F.col(payload)))


def filter_detections(dets: DataFrame, min_confidence: float = 0.85) -> DataFrame:
    return dets.where(F.col("confidence") >= F.lit(min_confidence))


def suppress_overlaps(dets: DataFrame, iou_threshold: float = 0.45, min_score: float = 0.01,
                      top_k: int = 400, keep: int = 200) -> DataFrame:
    """Greedy non-maximum suppression per image, as a detector's output stage.

    Boxes above ``min_score`` are ranked by confidence (det_id on ties); the
    first ``top_k`` are folded in order, keeping a box only when its IoU with
    every kept box is at most ``iou_threshold``, up to ``keep`` boxes. The
    window limit runs before the shuffle, so no image sends more than
    ``top_k`` boxes per task into the fold.
    """
    order = Window.partitionBy("image_id").orderBy(F.desc("confidence"), F.asc("det_id"))
    top = (dets.where(F.col("confidence") > F.lit(min_score))
               .withColumn("_r", F.row_number().over(order))
               .where(F.col("_r") <= top_k))
    boxes = top.groupBy("image_id").agg(F.sort_array(F.collect_list(F.struct(
        "_r", "det_id", "confidence", *BOX_FIELDS))).alias("_cands"))
    empty = F.filter(F.col("_cands"), lambda b: F.lit(False))

    def step(acc, b):
        fits = F.forall(acc, lambda k: iou(k, b) <= F.lit(iou_threshold))
        return F.when((F.size(acc) < keep) & fits, F.concat(acc, F.array(b))).otherwise(acc)

    kept = boxes.select("image_id", F.aggregate("_cands", empty, step).alias("_kept"))
    return (kept.select("image_id", F.posexplode("_kept").alias("_pos", "_b"))
                .select("image_id", "_b.det_id", "_b.confidence", *[f"_b.{c}" for c in BOX_FIELDS],
                        (F.col("_pos") + 1).cast("int").alias("rank")))


def to_pixel_boxes(dets: DataFrame, sizes: DataFrame) -> DataFrame:
    """Fractional corners times the photo's width/height, truncated toward zero, not clipped."""
    j = dets.join(sizes.select("image_id", "height", "width"), "image_id")
    return j.select("image_id", "det_id",
                    (F.col("x1") * F.col("width")).cast("int").alias("px1"),
                    (F.col("y1") * F.col("height")).cast("int").alias("py1"),
                    (F.col("x2") * F.col("width")).cast("int").alias("px2"),
                    (F.col("y2") * F.col("height")).cast("int").alias("py2"))


def boxes_per_photo(boxes: DataFrame, sizes: DataFrame) -> DataFrame:
    """Faces and top confidence per valid photo, 0 and NULL for photos without boxes."""
    per = boxes.groupBy("image_id").agg(F.count(F.lit(1)).alias("faces"),
                                        F.max("confidence").alias("top_confidence"))
    return (sizes.select("image_id").join(per, "image_id", "left")
                 .select("image_id", F.coalesce("faces", F.lit(0)).cast("bigint").alias("faces"),
                         "top_confidence"))


def rank_masks(masks: DataFrame) -> DataFrame:
    """1-based rank of each mask within its image: area descending, mask_id on ties."""
    w = Window.partitionBy("image_id").orderBy(F.desc("area"), F.asc("mask_id"))
    return masks.withColumn("rank", F.row_number().over(w).cast("int"))


def visible_mask_pixels(masks: DataFrame) -> DataFrame:
    """Per mask: set pixels and pixels it still shows once all are painted in rank order."""
    ranked = rank_masks(masks).select("image_id", "mask_id", "rank", "height", "width", "mask")

    def per_image(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("rank")
        h, w = int(pdf["height"].iloc[0]), int(pdf["width"].iloc[0])
        bits = [px.unpack_mask(m, h, w) for m in pdf["mask"]]
        set_px, vis = px.visible_counts(bits)
        return pd.DataFrame({"image_id": pdf["image_id"].to_numpy(), "mask_id": pdf["mask_id"].to_numpy(),
                             "rank": pdf["rank"].to_numpy(), "set_pixels": set_px, "visible_pixels": vis})

    return ranked.groupBy("image_id").applyInPandas(
        per_image, "image_id long, mask_id int, rank int, set_pixels long, visible_pixels long")


OUTPUT_BATCH_BYTES = 64 << 20
# Network inputs made by one task, in bytes.
TENSOR_TASK_BYTES = 32 << 20


def _chunked(rows: Iterator[dict], columns: list[str]) -> Iterator[pd.DataFrame]:
    """Group output rows into frames of about ``OUTPUT_BATCH_BYTES`` of binary payload."""
    chunk, size = [], 0
    for row in rows:
        chunk.append(row)
        size += sum(len(v) for v in row.values() if isinstance(v, (bytes, bytearray)))
        if size >= OUTPUT_BATCH_BYTES:
            yield pd.DataFrame(chunk, columns=columns)
            chunk, size = [], 0
    if chunk:
        yield pd.DataFrame(chunk, columns=columns)


def _map_pictures(pics: DataFrame, fn: Callable[[pd.Series], dict], schema: str) -> DataFrame:
    """Run ``fn`` on every picture row of Arrow batches; ``fn`` returns the output row.

    Output is emitted in bounded frames, so a picture-to-tensor expansion
    never holds a whole input batch's results in memory at once.
    """
    columns = [c.split()[0] for c in schema.split(",")]

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            yield from _chunked((fn(row) for row in pdf.itertuples(index=False)), columns)

    return pics.mapInPandas(run, schema)


def convert_color(photos: DataFrame, to: str) -> DataFrame:
    """RGB (3 channels) or grey (1 channel) pixel bytes of every valid photo."""
    if to not in ("rgb", "grey"):
        raise ValueError(f"unknown colour target {to!r}")
    convert = px.to_rgb if to == "rgb" else px.to_grey

    def fn(r):
        arr = px.as_array(r.data, r.height, r.width, r.n_channels)
        return {"image_id": r.image_id, "height": r.height, "width": r.width,
                "data": convert(arr).tobytes()}

    return _map_pictures(pictures(photos), fn, "image_id long, height int, width int, data binary")


def to_tensor(photos: DataFrame, size: tuple[int, int] = (600, 600),
              mean: tuple[float, float, float] = (104.0, 177.0, 123.0), scale: float = 1.0) -> DataFrame:
    """Network input per valid photo: channels-first float32 bytes of the resized, centred picture.

    An input can be a thousand times as large as its photo, and a file writer
    holds a hundred rows before it looks at their size. So photos are dealt
    over as many tasks as the inputs need, not as the photos do.
    """
    tasks = math.ceil(photos.count() * 3 * size[0] * size[1] * 4 / TENSOR_TASK_BYTES)

    def fn(r):
        t = px.network_input(px.as_array(r.data, r.height, r.width, r.n_channels), size, mean, scale)
        return {"image_id": r.image_id, "channels": 3, "height": size[0], "width": size[1],
                "tensor": t.tobytes()}

    return _map_pictures(pictures(photos).repartition(max(tasks, 1)), fn,
                         "image_id long, channels int, height int, width int, tensor binary")


def detect_objects(photos: DataFrame, model_factory: Callable, size: tuple[int, int] = (600, 600),
                   mean: tuple[float, float, float] = (104.0, 177.0, 123.0), scale: float = 1.0) -> DataFrame:
    """Run a caller's detector over every valid photo; one row per detection.

    ``model_factory()`` is called once per task and returns ``model(tensor)``
    mapping one channels-first float32 input to an array of rows
    ``(confidence, x1, y1, x2, y2)`` with corners as fractions of the picture.
    """

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        model = model_factory()
        for pdf in batches:
            out = []
            for r in pdf.itertuples(index=False):
                t = px.network_input(px.as_array(r.data, r.height, r.width, r.n_channels), size, mean, scale)
                for k, d in enumerate(np.asarray(model(t), dtype=np.float64).reshape(-1, 5)):
                    out.append((r.image_id, k + 1, *map(float, d)))
            yield pd.DataFrame(out, columns=["image_id", "det_id", "confidence", *BOX_FIELDS])

    return pictures(photos).mapInPandas(
        run, "image_id long, det_id int, confidence double, x1 double, y1 double, x2 double, y2 double")


def detect_pixel_boxes(photos: DataFrame, model_factory: Callable) -> DataFrame:
    """Run a caller's grey-image detector that returns unscored pixel boxes; one row per box.

    ``model_factory()`` is called once per task and returns ``model(grey)``
    mapping an H x W ``uint8`` luma array to rows ``(x, y, w, h)``; they
    become corners ``(x, y, x + w, y + h)``, ready for ``draw_boxes``.
    """

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        model = model_factory()
        for pdf in batches:
            out = []
            for r in pdf.itertuples(index=False):
                grey = px.to_grey(px.as_array(r.data, r.height, r.width, r.n_channels))[:, :, 0]
                for k, (x, y, w, h) in enumerate(np.asarray(model(grey), dtype=np.int64).reshape(-1, 4)):
                    out.append((r.image_id, k + 1, int(x), int(y), int(x + w), int(y + h)))
            yield pd.DataFrame(out, columns=["image_id", "det_id", "px1", "py1", "px2", "py2"])

    return pictures(photos).mapInPandas(
        run, "image_id long, det_id int, px1 int, py1 int, px2 int, py2 int")


def segment_images(photos: DataFrame, model_factory: Callable) -> DataFrame:
    """Run a caller's mask generator over every valid photo; one row per mask (bit-packed).

    ``model_factory()`` is called once per task and returns ``model(pixels)``
    mapping an H x W x 3 BGR ``uint8`` array to a list of boolean H x W masks.
    """

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        model = model_factory()
        for pdf in batches:
            out = []
            for r in pdf.itertuples(index=False):
                arr = px.to_bgr(px.as_array(r.data, r.height, r.width, r.n_channels))
                for k, m in enumerate(model(arr)):
                    m = np.asarray(m, dtype=bool)
                    out.append((r.image_id, k + 1, r.height, r.width, int(m.sum()), px.pack_mask(m)))
            yield pd.DataFrame(out, columns=["image_id", "mask_id", "height", "width", "area", "mask"])

    return pictures(photos).mapInPandas(
        run, "image_id long, mask_id int, height int, width int, area long, mask binary")


def draw_boxes(photos: DataFrame, boxes: DataFrame, colour: tuple[int, int, int] = (0, 0, 255),
               thickness: int = 2) -> DataFrame:
    """Outline each photo's pixel boxes (px1, py1, px2, py2); photos without boxes come back unchanged."""
    grouped = boxes.groupBy("image_id").agg(F.collect_list(F.array("px1", "py1", "px2", "py2")).alias("boxes"))
    pics = pictures(photos).join(grouped, "image_id", "left")

    def fn(r):
        if r.boxes is None or len(r.boxes) == 0:
            return {"image_id": r.image_id, "height": r.height, "width": r.width,
                    "n_channels": r.n_channels, "data": r.data}
        arr = px.as_array(r.data, r.height, r.width, r.n_channels)
        out = px.draw_outlines(arr, [tuple(b) for b in r.boxes], colour, thickness)
        return {"image_id": r.image_id, "height": r.height, "width": r.width, "n_channels": 3,
                "data": out.tobytes()}

    return _map_pictures(pics, fn, PICTURE)


def overlay_masks(photos: DataFrame, masks: DataFrame, alpha: float = 0.35, seed: int = 0) -> DataFrame:
    """Blend each photo's masks, painted in rank order, with a seeded random colour per mask."""
    ranked = rank_masks(masks)
    grouped = ranked.groupBy("image_id").agg(
        F.sort_array(F.collect_list(F.struct("rank", "mask_id", "mask"))).alias("masks"))
    pics = pictures(photos).join(grouped, "image_id", "left")

    def fn(r):
        if r.masks is None or len(r.masks) == 0:
            return {"image_id": r.image_id, "height": r.height, "width": r.width,
                    "n_channels": r.n_channels, "data": r.data}
        arr = px.as_array(r.data, r.height, r.width, r.n_channels)
        bits = [px.unpack_mask(m["mask"], r.height, r.width) for m in r.masks]
        cols = [px.mask_colour(seed, r.image_id, m["mask_id"]) for m in r.masks]
        out = px.overlay(arr, bits, cols, alpha)
        return {"image_id": r.image_id, "height": r.height, "width": r.width, "n_channels": 3,
                "data": out.tobytes()}

    return _map_pictures(pics, fn, PICTURE)


FACE_BOX = ("array<struct<det_id:int, confidence:double, x1:double, y1:double, x2:double, y2:double, "
            "px1:int, py1:int, px2:int, py2:int>>")


def detect_and_draw(photos: DataFrame, model_factory: Callable, min_confidence: float = 0.85,
                    iou_threshold: float = 0.45, size: tuple[int, int] = (600, 600),
                    mean: tuple[float, float, float] = (104.0, 177.0, 123.0), scale: float = 1.0,
                    colour: tuple[int, int, int] = (0, 0, 255), thickness: int = 2,
                    keep: tuple[str, ...] = ()) -> DataFrame:
    """Detect, suppress, keep confident boxes and draw them, in one pass per picture.

    Every step works on one picture's own output, so the pixels are read
    once and never shuffled. Returns ``keep`` columns, image_id, faces, the
    kept boxes (fractional and pixel corners) and the drawn picture; a photo
    without faces keeps its pixels unchanged.
    """
    pics = valid_photos(photos).select(
        *keep, "image_id", F.col("image.height").alias("height"), F.col("image.width").alias("width"),
        F.col("image.nChannels").alias("n_channels"), F.col("image.data").alias("data"))
    columns = [*keep, "image_id", "faces", "boxes", "height", "width", "n_channels", "data"]

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        model = model_factory()

        def one(r) -> dict:
            arr = px.as_array(r.data, r.height, r.width, r.n_channels)
            dets = np.asarray(model(px.network_input(arr, size, mean, scale)), dtype=np.float64).reshape(-1, 5)
            order = px.greedy_suppression(dets[:, 1:5], dets[:, 0], iou_threshold)
            boxes = []
            for i in order:
                c, x1, y1, x2, y2 = (float(v) for v in dets[i])
                if c >= min_confidence:
                    boxes.append({"det_id": i + 1, "confidence": c, "x1": x1, "y1": y1, "x2": x2, "y2": y2,
                                  "px1": int(x1 * r.width), "py1": int(y1 * r.height),
                                  "px2": int(x2 * r.width), "py2": int(y2 * r.height)})
            row = {c: getattr(r, c) for c in keep}
            row.update(image_id=r.image_id, faces=len(boxes), boxes=boxes, height=r.height, width=r.width)
            if boxes:
                drawn = px.draw_outlines(arr, [(b["px1"], b["py1"], b["px2"], b["py2"]) for b in boxes],
                                         colour, thickness)
                row.update(n_channels=3, data=drawn.tobytes())
            else:
                row.update(n_channels=r.n_channels, data=r.data)
            return row

        for pdf in batches:
            yield from _chunked((one(r) for r in pdf.itertuples(index=False)), columns)

    kept_types = {f.name: f.dataType.simpleString() for f in pics.schema.fields}
    schema = ", ".join([f"{c} {kept_types[c]}" for c in keep] + [
        "image_id long", "faces int", f"boxes {FACE_BOX}", "height int", "width int", "n_channels int",
        "data binary"])
    return pics.mapInPandas(run, schema)


MASK_LIST = "array<struct<mask_id:int, rank:int, area:long, mask:binary>>"


def segment_and_overlay(photos: DataFrame, model_factory: Callable, alpha: float = 0.35, seed: int = 0,
                        keep: tuple[str, ...] = ()) -> DataFrame:
    """Segment, rank masks by area and blend them, in one pass per picture (no pixel shuffle).

    Returns ``keep`` columns, image_id, the masks (rank 1 = largest, mask_id on
    ties, bit-packed) and the blended picture; a photo without masks keeps its
    pixels unchanged.
    """
    pics = valid_photos(photos).select(
        *keep, "image_id", F.col("image.height").alias("height"), F.col("image.width").alias("width"),
        F.col("image.nChannels").alias("n_channels"), F.col("image.data").alias("data"))
    columns = [*keep, "image_id", "masks", "height", "width", "n_channels", "data"]

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        model = model_factory()

        def one(r) -> dict:
            arr = px.as_array(r.data, r.height, r.width, r.n_channels)
            bits = [np.asarray(m, dtype=bool) for m in model(px.to_bgr(arr))]
            areas = [int(m.sum()) for m in bits]
            order = sorted(range(len(bits)), key=lambda i: (-areas[i], i))
            masks = [{"mask_id": i + 1, "rank": k + 1, "area": areas[i], "mask": px.pack_mask(bits[i])}
                     for k, i in enumerate(order)]
            row = {c: getattr(r, c) for c in keep}
            row.update(image_id=r.image_id, masks=masks, height=r.height, width=r.width)
            if bits:
                colours = [px.mask_colour(seed, r.image_id, i + 1) for i in order]
                out = px.overlay(arr, [bits[i] for i in order], colours, alpha)
                row.update(n_channels=3, data=out.tobytes())
            else:
                row.update(n_channels=r.n_channels, data=r.data)
            return row

        for pdf in batches:
            yield from _chunked((one(r) for r in pdf.itertuples(index=False)), columns)

    kept_types = {f.name: f.dataType.simpleString() for f in pics.schema.fields}
    schema = ", ".join([f"{c} {kept_types[c]}" for c in keep] + [
        "image_id long", f"masks {MASK_LIST}", "height int", "width int", "n_channels int", "data binary"])
    return pics.mapInPandas(run, schema)


def crop_boxes(photos: DataFrame, boxes: DataFrame) -> DataFrame:
    """The pixels inside every box, channels as in the photo; boxes without a pixel in the photo give no row.

    ``boxes`` has image_id, det_id, confidence and corners as fractions of the
    photo. A photo is read once, however many boxes it has.
    """
    grouped = boxes.groupBy("image_id").agg(F.collect_list(F.struct("det_id", "confidence", *BOX_FIELDS)).alias("boxes"))
    columns = ["image_id", "det_id", "confidence", "height", "width", "n_channels", "data"]

    def crops(r) -> Iterator[dict]:
        arr = px.as_array(r.data, r.height, r.width, r.n_channels)
        for b in r.boxes:
            x1, x2 = (min(max(int(b[c] * r.width), 0), r.width) for c in ("x1", "x2"))
            y1, y2 = (min(max(int(b[c] * r.height), 0), r.height) for c in ("y1", "y2"))
            if x1 < x2 and y1 < y2:
                yield dict(zip(columns, (r.image_id, b["det_id"], b["confidence"], y2 - y1, x2 - x1, r.n_channels,
                                         arr[y1:y2, x1:x2].tobytes())))

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            yield from _chunked((crop for r in pdf.itertuples(index=False) for crop in crops(r)), columns)

    return pictures(photos).join(grouped, "image_id").mapInPandas(
        run, "image_id long, det_id int, confidence double, height int, width int, n_channels int, data binary")


def outline_objects(photos: DataFrame, model_factory: Callable, colour: tuple[int, int, int] = (0, 255, 0),
                    thickness: int = 2) -> DataFrame:
    """Every valid photo as BGR with the boxes of a caller's grey-image detector drawn on it, and the boxes.

    ``model_factory`` is as in ``detect_pixel_boxes``. Detection and drawing are
    one pass, so pixels are read once and never shuffled.
    """
    columns = ["image_id", "height", "width", "boxes", "data"]

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        model = model_factory()

        def one(r) -> dict:
            arr = px.as_array(r.data, r.height, r.width, r.n_channels)
            found = np.asarray(model(px.to_grey(arr)[:, :, 0]), dtype=np.int64).reshape(-1, 4).tolist()
            corners = [(x, y, x + w, y + h) for x, y, w, h in found]
            drawn = px.draw_outlines(arr, corners, colour, thickness) if corners else px.to_bgr(arr)
            return dict(zip(columns, (r.image_id, r.height, r.width, [dict(zip(BOX_FIELDS, c)) for c in corners],
                                      drawn.tobytes())))

        for pdf in batches:
            yield from _chunked((one(r) for r in pdf.itertuples(index=False)), columns)

    return pictures(photos).mapInPandas(
        run, "image_id long, height int, width int, boxes array<struct<x1:int, y1:int, x2:int, y2:int>>, data binary")
