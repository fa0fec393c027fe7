"""Choosing one image out of a list of sized images."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def tallest_image_url(images: Column, null_height: int | None = None) -> Column:
    """URL of the tallest image; the first listed wins among equal heights.

    ``null_height=None`` ranks images without a height below every sized image
    (album covers); a number treats a missing height as that value (artist
    images use 0). Null entries are ignored; no image gives NULL.
    """
    def ranked(img: Column, pos: Column) -> Column:
        h = img["height"].try_cast("bigint")
        if null_height is None:
            missing = h.isNull()
            neg = F.coalesce(-h, F.lit(0))
        else:
            missing = F.lit(False)
            neg = -F.coalesce(h, F.lit(null_height))
        return F.struct(missing.alias("missing"), neg.alias("neg_height"),
                        pos.alias("pos"), img["url"].alias("url"))

    present = F.filter(images, lambda img: img.isNotNull())
    return F.array_min(F.transform(present, ranked))["url"]
