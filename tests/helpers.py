"""Comparison helpers for tests: order-insensitive row multisets."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter


def _norm(v):
    if isinstance(v, list):
        return tuple(sorted((_norm(x) for x in v), key=repr))
    if isinstance(v, dict):
        return tuple(_norm(x) for x in v.values())
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v)
    if isinstance(v, float):
        return "NaN" if math.isnan(v) else round(v, 6)
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return v


def rows(df) -> Counter:
    """The rows of a Spark DataFrame as a multiset, arrays compared as multisets."""
    return Counter(tuple(_norm(x) for x in r) for r in df.collect())


def tuples(records) -> Counter:
    return Counter(tuple(_norm(x) for x in r) for r in records)
