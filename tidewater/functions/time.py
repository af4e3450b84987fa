"""Exact, time-zone independent time arithmetic."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, TimestampNTZType

_MICROS_PER_SECOND = 1_000_000


def floor_div(x: Column, d: int) -> Column:
    """Integer division rounding toward minus infinity, exact for longs."""
    return F.call_function("div", x - F.pmod(x, F.lit(d)), F.lit(d))


def epoch_micros(ts: Column, data_type: DataType) -> Column:
    """Microseconds since the epoch.

    A zone-less timestamp is read as UTC wall time, so the result never depends
    on the session time zone (or on daylight-saving jumps in it).
    """
    if isinstance(data_type, TimestampNTZType):
        return F.timestamp_diff("MICROSECOND", F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"), ts)
    return F.unix_micros(ts)


def whole_seconds(micros: Column) -> Column:
    """Whole seconds (floor) of a microsecond count."""
    return floor_div(micros, _MICROS_PER_SECOND)


def millis_to_timestamp(ms: Column) -> Column:
    """Epoch milliseconds as a timestamp."""
    return F.timestamp_millis(ms)
