"""Boolean state transitions used by status tracking."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def latch(prior: Column, on: Column) -> Column:
    """True once ``on`` holds; otherwise keeps ``prior`` (a null ``on`` keeps it too)."""
    return F.when(on, F.lit(True)).otherwise(prior)


def toggle(prior: Column, on: Column, off: Column) -> Column:
    """``on`` sets, ``off`` clears, anything else keeps ``prior``."""
    return F.when(on, F.lit(True)).when(off, F.lit(False)).otherwise(prior)


def ever(flag: Column) -> Column:
    """Aggregate: whether any row of the group has the flag; false when none or all null."""
    return F.coalesce(F.bool_or(flag), F.lit(False))
