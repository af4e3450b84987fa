"""Running per-meter history over the readings topic.

For every meter id the job keeps every reading and every event second seen.
Event time carries a 10-second lateness tolerance, but it is not a grouping
key, so no record is ever late and state is never evicted: the state grows
with the number of records, by design of the history.  Each trigger
re-emits (update mode) the whole history of the ids it touched.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tidewater.functions.time import floor_div
from tidewater.operators.records import decode_readings
from tidewater.streaming.sinks import batch_folder_writer

LATENESS = "10 seconds"
HOUR_SECONDS = 3600


def from_timestamp(records: DataFrame, start: datetime) -> DataFrame:
    """Keep records appended at or after ``start``: a replayed topic read from the offsets current at ``start``."""
    return records.where(F.col("timestamp") >= F.lit(start))


def running_history(records: DataFrame, with_hour: bool = False) -> DataFrame:
    """The history aggregate over a (streaming) DataFrame of broker records.

    With ``with_hour`` each row also carries ``trigger_hour``, the start of the
    latest broker-time hour among the id's records; when a replay delivers
    one hour per trigger this is the hour of the trigger that emitted it.
    """
    decoded = decode_readings(records, keep=("timestamp",))
    aggs = [F.collect_list("v").alias("vs"), F.collect_list("second").alias("seconds")]
    if with_hour:
        hour = floor_div(F.unix_seconds("timestamp"), HOUR_SECONDS) * F.lit(HOUR_SECONDS)
        aggs.append(F.timestamp_seconds(F.max(hour)).alias("trigger_hour"))
    return decoded.withWatermark("event_time", LATENESS).groupBy("id").agg(*aggs)


def start_history(
    history: DataFrame,
    out_dir: str,
    checkpoint: str,
    name: str | None = None,
    trigger_seconds: float | None = 1.0,
) -> StreamingQuery:
    """Start the history query in update mode, writing each trigger's rows to ``out_dir``."""
    writer = (
        history.writeStream.outputMode("update")
        .foreachBatch(batch_folder_writer(out_dir))
        .option("checkpointLocation", checkpoint)
    )
    if name:
        writer = writer.queryName(name)
    if trigger_seconds:
        writer = writer.trigger(processingTime=f"{trigger_seconds} seconds")
    return writer.start()
