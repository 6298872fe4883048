"""Image queries and jobs over ``photos``, ``detections`` and ``masks``.

``photos`` holds one request per row with the fetched, decoded picture
(``image`` struct, BGR, NULL when the fetch failed). ``detections`` and
``masks`` hold raw model outputs keyed by ``image_id``. Detection and
segmentation models are supplied by the caller as factories (see
``tessera.operators.images.detect_objects`` and ``segment_images``).
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.images import base64_text, jpeg_file_name
from tessera.operators import images as ops
from tessera.sources.images import Encoder, Opener, download_files, export_names, export_pictures, fetch_bytes
from tessera.sources.tables import read_table, run_dir

MIN_CONFIDENCE = 0.85


def _photos(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "photos")


def _detections(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "detections")


def _masks(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "masks")


def decode_photos(spark: SparkSession, data_dir: str) -> DataFrame:
    """Size, channels and mode of every photo with valid pixels."""
    return ops.photo_sizes(_photos(spark, data_dir))


def fetch_photo_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bytes behind every request URI, with the reason when there are none."""
    return fetch_bytes(_photos(spark, data_dir), "uri")


def encode_photo_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unwrapped base64 text of each valid photo's pixel bytes."""
    return ops.encode_payloads(_photos(spark, data_dir))


def decode_photo_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode the encoded payloads back to bytes and compare with the original pixels."""
    photos = ops.valid_photos(_photos(spark, data_dir))
    encoded = photos.select("image_id", F.col("image.data").alias("original"),
                            base64_text(F.col("image.data")).alias("payload"))
    decoded = ops.decode_payloads(encoded)
    return decoded.select("image_id", "data",
                          F.coalesce(F.col("data") == F.col("original"), F.lit(False)).alias("roundtrip_ok"))


def export_file_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Output file name of each request with a name."""
    return export_names(_photos(spark, data_dir), "output_name")


def convert_to_rgb(spark: SparkSession, data_dir: str) -> DataFrame:
    """3-channel RGB pixel bytes of each valid photo."""
    return ops.convert_color(_photos(spark, data_dir), "rgb")


def convert_to_grey(spark: SparkSession, data_dir: str) -> DataFrame:
    """1-channel luma bytes of each valid photo."""
    return ops.convert_color(_photos(spark, data_dir), "grey")


def image_to_tensor(spark: SparkSession, data_dir: str) -> DataFrame:
    """600x600 channels-first float32 network input, means (104, 177, 123) subtracted."""
    return ops.to_tensor(_photos(spark, data_dir), (600, 600), (104.0, 177.0, 123.0))


def suppress_overlapping_boxes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detector output stage per photo: floor 0.01, top 400, greedy NMS at IoU 0.45, keep 200."""
    return ops.suppress_overlaps(_detections(spark, data_dir), 0.45, 0.01, 400, 200)


def filter_confident_detections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detections with confidence >= 0.85."""
    return ops.filter_detections(_detections(spark, data_dir), MIN_CONFIDENCE)


def pixel_boxes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pixel corners of every detection of a valid photo."""
    return ops.to_pixel_boxes(_detections(spark, data_dir), ops.photo_sizes(_photos(spark, data_dir)))


def confident_faces(dets: DataFrame) -> DataFrame:
    """Suppressed boxes with confidence >= 0.85: the faces of a photo."""
    return ops.filter_detections(ops.suppress_overlaps(dets), MIN_CONFIDENCE)


def face_count_per_photo(spark: SparkSession, data_dir: str) -> DataFrame:
    """Faces and top confidence per valid photo, photos without faces included."""
    faces = confident_faces(_detections(spark, data_dir))
    return ops.boxes_per_photo(faces, ops.photo_sizes(_photos(spark, data_dir)))


def draw_boxes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each valid photo with its face boxes outlined in red, 2 pixels wide."""
    photos = _photos(spark, data_dir)
    boxes = ops.to_pixel_boxes(confident_faces(_detections(spark, data_dir)), ops.photo_sizes(photos))
    return ops.draw_boxes(photos, boxes, (0, 0, 255), 2)


def rank_masks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Masks of each photo ordered by area, largest first."""
    return ops.rank_masks(_masks(spark, data_dir)).select("image_id", "mask_id", "area", "rank")


def visible_mask_pixels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pixels each mask still shows after painting in rank order."""
    return ops.visible_mask_pixels(_masks(spark, data_dir))


def overlay_masks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each valid photo with its masks blended on at opacity 0.35 (seeded colours)."""
    return ops.overlay_masks(_photos(spark, data_dir), _masks(spark, data_dir), 0.35, 0)


def detect_faces(spark: SparkSession, data_dir: str, model_factory: Callable) -> DataFrame:
    """Run a supplied face detector over every valid photo, one row per box."""
    return ops.detect_objects(_photos(spark, data_dir), model_factory)


def segment_photos(spark: SparkSession, data_dir: str, model_factory: Callable) -> DataFrame:
    """Run a supplied mask generator over every valid photo, one row per mask."""
    return ops.segment_images(_photos(spark, data_dir), model_factory)


def _named_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Photo requests with the file name to save under; those that name none are called after their image_id."""
    return _photos(spark, data_dir).withColumn("file_name", F.coalesce(
        jpeg_file_name(F.col("output_name")), F.concat(F.col("image_id").cast("string"), F.lit(".jpg"))))


def _saved(drawn: DataFrame, out: str, encoder: Encoder | None) -> DataFrame:
    """Write the table ``out/images`` and, with an encoder, every picture as a named file below ``out/files``; read it."""
    drawn.write.parquet(f"{out}/images")
    saved = drawn.sparkSession.read.parquet(f"{out}/images")
    if encoder is not None:
        export_pictures(saved, f"{out}/files", encoder)
    return saved


def face_detection_job(spark: SparkSession, data_dir: str, model_factory: Callable,
                       out_dir: str | None = None, encoder: Encoder | None = None) -> DataFrame:
    """Detect faces, keep confident boxes, draw them and save one named file per request.

    Detection, suppression, the confidence cut and drawing run in one pass
    per picture, and the result is written in the same pass: the pixels are
    read once and never shuffled. The written rows also carry the kept boxes.
    Returns image_id, file_name, faces (and height, width, n_channels).
    """
    out = out_dir or run_dir(spark, "face_detection")
    drawn = ops.detect_and_draw(_named_requests(spark, data_dir), model_factory, MIN_CONFIDENCE,
                                keep=("file_name",))
    return _saved(drawn, out, encoder).select(
        "image_id", "file_name", F.col("faces").cast("bigint").alias("faces"), "height", "width", "n_channels")


def segmentation_overlay_job(spark: SparkSession, data_dir: str, model_factory: Callable,
                             out_dir: str | None = None, encoder: Encoder | None = None) -> DataFrame:
    """Segment every named request, blend its masks on top and save one file per request.

    Segmentation, ranking and blending run in one pass per picture, written
    in the same pass (masks included). Returns image_id, file_name, masks
    (count), height, width, n_channels.
    """
    out = out_dir or run_dir(spark, "segmentation_overlay")
    blended = ops.segment_and_overlay(_named_requests(spark, data_dir), model_factory, 0.35, 0,
                                      keep=("file_name",))
    return _saved(blended, out, encoder).select(
        "image_id", "file_name", F.size("masks").cast("bigint").alias("masks"), "height", "width", "n_channels")


def photo_export_job(spark: SparkSession, data_dir: str, encoder: Encoder, out_dir: str | None = None) -> DataFrame:
    """Save every valid photo as a file under its requested name, encoded by the caller, and read the files back."""
    named = _named_requests(spark, data_dir)
    photos = ops.valid_photos(named).select("image_id", "file_name", "image.height", "image.width",
                                            F.col("image.nChannels").alias("n_channels"), "image.data")
    return export_pictures(photos, out_dir or run_dir(spark, "photo_export"), encoder)


def download_photos_job(spark: SparkSession, data_dir: str, opener: Opener, out_dir: str | None = None) -> DataFrame:
    """Download every requested picture once, whatever its size, and tell how each request went."""
    return download_files(_photos(spark, data_dir).select("image_id", "uri"), out_dir or run_dir(spark, "downloads"), opener=opener)


def face_crops_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every confidently detected face cut out of its photo."""
    return ops.crop_boxes(_photos(spark, data_dir), confident_faces(_detections(spark, data_dir)))


def basic_face_detection_job(spark: SparkSession, data_dir: str, model_factory: Callable,
                             out_dir: str | None = None) -> DataFrame:
    """Outline in green what a detector of unscored pixel boxes finds in each valid photo, and save all photos."""
    out = out_dir or run_dir(spark, "basic_face_detection")
    ops.outline_objects(_photos(spark, data_dir), model_factory).write.parquet(out)
    return spark.read.parquet(out)


# DuckDB statements over the same tables that state what the queries return.
_VALID_SQL = """
image IS NOT NULL AND image.nChannels IN (1, 3, 4) AND image.height > 0 AND image.width > 0
AND octet_length(image.data) = CAST(image.height AS BIGINT) * image.width * image.nChannels
"""

DECODE_PHOTOS_SQL = f"""
SELECT image_id, image.height AS height, image.width AS width, image.nChannels AS n_channels,
       image.mode AS mode
FROM photos WHERE {_VALID_SQL}
"""

ENCODE_PHOTO_PAYLOADS_SQL = f"SELECT image_id, to_base64(image.data) AS payload FROM photos WHERE {_VALID_SQL}"

DECODE_PHOTO_PAYLOADS_SQL = f"SELECT image_id, image.data AS data, true AS roundtrip_ok FROM photos WHERE {_VALID_SQL}"

EXPORT_FILE_NAMES_SQL = r"""
SELECT image_id, CASE WHEN regexp_matches(lower(output_name), '\.(jpg|jpeg)$') THEN output_name
                      ELSE output_name || '.jpg' END AS file_name
FROM photos WHERE output_name IS NOT NULL
"""

FILTER_CONFIDENT_DETECTIONS_SQL = "SELECT * FROM detections WHERE confidence >= 0.85"

PIXEL_BOXES_SQL = f"""
SELECT d.image_id, d.det_id,
       CAST(trunc(d.x1 * p.image.width) AS INTEGER) AS px1, CAST(trunc(d.y1 * p.image.height) AS INTEGER) AS py1,
       CAST(trunc(d.x2 * p.image.width) AS INTEGER) AS px2, CAST(trunc(d.y2 * p.image.height) AS INTEGER) AS py2
FROM detections d JOIN (SELECT * FROM photos WHERE {_VALID_SQL}) p USING (image_id)
"""

RANK_MASKS_SQL = """
SELECT image_id, mask_id, area,
       CAST(row_number() OVER (PARTITION BY image_id ORDER BY area DESC, mask_id) AS INTEGER) AS rank
FROM masks
"""
