"""A small bitmap of hashes, to drop most rows that cannot join before a shuffle.

Its size is fixed, whatever the table it stands for, so it may be broadcast. It
lets some other hashes through; the join that follows is exact.
"""

from __future__ import annotations

import numpy as np
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BITS = 27
PAGE_BITS = 15


def bitmap_of(hashes: DataFrame, column: str) -> Broadcast:
    """Broadcast 2**27 bits (16 MB), with one set for each value of a long column."""
    place = F.shiftrightunsigned(column, 64 - BITS)
    pages = (hashes.where(F.col(column).isNotNull())
             .groupBy(F.shiftright(place, PAGE_BITS).alias("page"))
             .agg(F.bitmap_construct_agg(place.bitwiseAND(F.lit((1 << PAGE_BITS) - 1))).alias("bits")))
    bitmap = np.zeros((1 << (BITS - PAGE_BITS), 1 << (PAGE_BITS - 3)), np.uint8)
    for page, bits in pages.toLocalIterator():
        bitmap[page] = np.frombuffer(bits, np.uint8)
    return hashes.sparkSession.sparkContext.broadcast(bitmap.ravel())


def may_hold(bitmap: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """True for every hash in the table, and for few others."""
    place = hashes >> np.uint64(64 - BITS)
    return (bitmap[place >> np.uint64(3)] >> (place & np.uint64(7)).astype(np.uint8)) & 1 == 1
