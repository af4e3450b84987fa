"""When keys were heard of: silences between their records, and how many were active over spans of days."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewater.functions.decode import epoch_seconds_to_timestamp
from tidewater.functions.time import floor_div

DAY_SECONDS = 86_400
#: Spans of days, each ending with the day it is reported for.
SPANS = (1, 7, 28)
#: Binary logarithm of the sketches' buckets: a standard error of 0.65 %.
SKETCH_BITS = 14


def silences(seen: DataFrame, now_micros: int) -> DataFrame:
    """Spans of more than a day between successive records of an ``id``: ``id, last_heard, heard_again, hours``.

    ``seen`` has ``id`` and ``second`` (epoch seconds, not negative).  A silence that lasts at
    ``now_micros`` has no ``heard_again`` and is counted up to then.  No two seconds of one day are
    more than a day apart, so each id is first reduced to the first and last second of each day.
    """
    days = seen.groupBy("id", floor_div(F.col("second"), DAY_SECONDS).alias("day")).agg(F.min("second").alias("first"), F.max("second").alias("last"))
    in_order = Window.partitionBy("id").orderBy("day")
    gaps = days.select("id", "last", F.lead("first").over(in_order).alias("next"))
    now, fraction = divmod(now_micros, 1_000_000)
    length = F.coalesce("next", F.lit(now)) - F.col("last")
    silent = (length > DAY_SECONDS) | (F.col("next").isNull() & (length == DAY_SECONDS) & F.lit(fraction > 0))
    return gaps.where(silent).select(
        "id",
        epoch_seconds_to_timestamp("last").alias("last_heard"),
        epoch_seconds_to_timestamp("next").alias("heard_again"),
        floor_div(length, 3600).alias("hours"),
    )


def store_active_days(seen: DataFrame, path: str) -> None:
    """Add one summary per ``day`` to the table at ``path``: a distinct-count sketch of the ``id`` values of that day.

    A day may be added in several parts.
    """
    seen.groupBy("day").agg(F.hll_sketch_agg("id", SKETCH_BITS).alias("ids")).write.mode("append").parquet(path)


def active_counts(spark: SparkSession, path: str, name: str = "ids", spans: tuple[int, ...] = SPANS) -> DataFrame:
    """Per stored ``day``, about how many different ids were active in the ``spans`` of days that end with it.

    Only the summaries are read.  An id that is active on several days of a span counts once.
    """
    stored = spark.read.parquet(path)
    ages = F.explode(F.sequence(F.lit(0), F.lit(max(spans) - 1))).alias("age")
    reach = stored.select("day", "ids", ages).select(F.date_add("day", F.col("age")).alias("day"), "age", "ids")
    merged = reach.groupBy("day").agg(
        F.min("age").alias("_age"), *[F.hll_union_agg(F.when(F.col("age") < span, F.col("ids"))).alias(f"_{span}") for span in spans]
    )
    counts = [F.hll_sketch_estimate(f"_{span}").alias(f"{name}_{span}_day{'s' * (span > 1)}") for span in spans]
    return merged.where("_age = 0").select("day", *counts)
