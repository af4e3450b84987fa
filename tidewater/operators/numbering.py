"""Gap-free row numbering within groups, without sorting a whole group in one task."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidewater.functions.time import floor_div


def number_rows(
    df: DataFrame,
    group: list[str],
    order: list[str],
    position: str,
    alias: str,
    chunk_rows: int = 1 << 20,
) -> DataFrame:
    """Add ``alias`` = 1-based rank of each row within ``group`` by ``order`` then ``position``.

    ``position`` must be a non-negative long that is unique within
    (``group``, ``order``), such as a line number.  Rows are cut into chunks of
    ``chunk_rows`` consecutive positions; chunk sizes are counted and summed up
    per group (a table with one row per chunk), and rows are numbered only
    within their chunk.  A group of any size is thus numbered by many tasks, each
    sorting at most one chunk.
    """
    chunked = df.withColumn("_chunk", floor_div(F.col(position), chunk_rows))
    keys = [*group, *order, "_chunk"]
    sizes = chunked.groupBy(*keys).count()
    before = Window.partitionBy(*group).orderBy(*order, "_chunk").rowsBetween(Window.unboundedPreceding, -1)
    bases = sizes.select(*keys, F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_base"))
    within = Window.partitionBy(*keys).orderBy(position)
    return (
        chunked.join(bases, keys, "inner")
        .withColumn(alias, F.col("_base") + F.row_number().over(within))
        .drop("_chunk", "_base")
    )
