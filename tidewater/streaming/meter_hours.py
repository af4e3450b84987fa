"""Hourly readings per meter, given once when the hour closes.

Event time tolerates 10 seconds of lateness.  An hour closes when the latest event time seen is past
its end by that much; its row is then appended and its state released, so state holds open hours only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.operators.records import decode_readings
from tidewater.streaming.meter_history import LATENESS


def hourly_readings(records: DataFrame) -> DataFrame:
    """Per meter id and UTC hour of a stream of broker records: records, readings, their total, least and greatest.

    Records without a second, or with a negative one, are left out; re-sent records count each time.
    """
    timed = decode_readings(records, keep=()).where(F.col("second") >= 0).withWatermark("event_time", LATENESS)
    return (
        timed.groupBy("id", F.window("event_time", "1 hour").alias("_hour"))
        .agg(
            F.count(F.lit(1)).alias("records"),
            F.count("v").alias("readings"),
            F.coalesce(F.sum("v"), F.lit(0)).cast("long").alias("total"),
            F.min("v").alias("lowest"),
            F.max("v").alias("highest"),
        )
        .select("id", F.col("_hour.start").alias("hour"), "records", "readings", "total", "lowest", "highest")
    )
