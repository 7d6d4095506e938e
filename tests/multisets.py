"""Rows of a job as a multiset, so that order does not matter but repeats do."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter


def _norm(value, float_digits: int):
    if isinstance(value, float):
        return None if math.isnan(value) else round(value, float_digits)
    if isinstance(value, dt.datetime):
        return value.replace(tzinfo=None)
    if hasattr(value, "item") and not isinstance(value, (str, bytes)):
        return value.item()
    return value


def multiset(rows, float_digits: int = 6) -> Counter:
    return Counter(tuple(_norm(v, float_digits) for v in row) for row in rows)
