"""Column expressions over image structs, boxes and output names."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def valid_image(image: Column) -> Column:
    """Decoded pixels are usable: 1, 3 or 4 channels, positive size, data of the right length."""
    return (image.isNotNull()
            & image["nChannels"].isin(1, 3, 4)
            & (image["height"] > 0) & (image["width"] > 0)
            & (F.octet_length(image["data"]).cast("bigint")
               == image["height"].cast("bigint") * image["width"] * image["nChannels"]))


def base64_text(data: Column) -> Column:
    """Standard base64 of binary data on one line (Spark wraps at 76 characters)."""
    return F.regexp_replace(F.base64(data), "[\r\n]", "")


def from_base64(text: Column) -> Column:
    """Bytes of a base64 text, NULL when the text is not valid base64."""
    return F.try_to_binary(text, F.lit("base64"))


def jpeg_file_name(name: Column) -> Column:
    """``name`` unchanged if it ends in .jpg or .jpeg (any case), else ``name + '.jpg'``."""
    return F.when(F.lower(name).rlike(r"\.(jpg|jpeg)$"), name).otherwise(F.concat(name, F.lit(".jpg")))


def box_area(x1: Column, y1: Column, x2: Column, y2: Column) -> Column:
    return F.greatest(x2 - x1, F.lit(0.0)) * F.greatest(y2 - y1, F.lit(0.0))


def iou(a: Column, b: Column) -> Column:
    """Intersection over union of two box structs with fields x1, y1, x2, y2 (0 when disjoint)."""
    iw = F.least(a["x2"], b["x2"]) - F.greatest(a["x1"], b["x1"])
    ih = F.least(a["y2"], b["y2"]) - F.greatest(a["y1"], b["y1"])
    inter = F.when((iw > 0) & (ih > 0), iw * ih).otherwise(F.lit(0.0))
    union = (box_area(a["x1"], a["y1"], a["x2"], a["y2"])
             + box_area(b["x1"], b["y1"], b["x2"], b["y2"]) - inter)
    return F.when(union > 0, inter / union).otherwise(F.lit(0.0))
