"""A filter of fixed size that tells tasks which hashes are worth looking at.

It has two bits for each hash put in.  A fuller filter lets more others pass,
but never stops one that was put in, so results do not depend on its size.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_INDEX_BITS = 27
_LAST = (1 << _INDEX_BITS) - 1
_BUCKET_BITS = 1 << 15


def filter_of(hashes: DataFrame, column: str) -> np.ndarray:
    """The filter with all values of a column of 64-bit hashes; no more than its 16 MB come back to the driver."""
    both = [F.shiftrightunsigned(column, shift).bitwiseAND(F.lit(_LAST)) + 1 for shift in (0, _INDEX_BITS)]
    at = F.col("at")
    buckets = hashes.select(F.explode(F.array(*both)).alias("at")).groupBy(F.bitmap_bucket_number(at).alias("bucket")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position(at)).alias("bits")
    )
    marks = np.zeros(((_LAST + 1) // _BUCKET_BITS, _BUCKET_BITS // 8), dtype=np.uint8)
    for row in buckets.toLocalIterator():
        marks[row["bucket"] - 1] = np.frombuffer(bytes(row["bits"]), dtype=np.uint8)
    return marks.ravel()


def may_hold(marks: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Which of the hashes the filter lets pass: all that were put in, and few others."""
    found = np.ones(len(hashes), dtype=bool)
    for shift in (0, _INDEX_BITS):
        at = hashes >> np.uint64(shift) & np.uint64(_LAST)
        found &= marks[(at >> np.uint64(3)).astype(np.int64)] >> (at & np.uint64(7)).astype(np.uint8) & np.uint8(1) != 0
    return found
