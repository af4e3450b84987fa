"""Watching the jobs of running applications by following their logs as a stream."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.functions.json import json_text
from tidewater.operators.eventlog import _of_type, with_folder

LATENESS = "10 seconds"
#: Jobs that take longer are reported without an end.
LIMIT_SECONDS = 30


def watched_jobs(lines: DataFrame, limit_seconds: int = LIMIT_SECONDS) -> DataFrame:
    """Each job start of a stream of log lines once: with its end, or without one when the limit has surely passed.

    The watermark of both sides decides when that is; then the start's state is released.  Lines
    that are no JSON objects, and files that are no logs, are skipped.  Repeated lines repeat their rows.
    """
    logs = with_folder(lines).where(F.col("part").isNotNull()).select("app_dir", "line")
    member = lambda path, kind="string": json_text(F.col("v"), path, kind)
    job = member("$['Job ID']", "bigint")
    starts = _of_type(logs, "SparkListenerJobStart").select(
        "app_dir", job.alias("job_id"), F.timestamp_millis(member("$['Submission Time']", "bigint")).alias("submission_time")
    )
    ends = _of_type(logs, "SparkListenerJobEnd").select(
        F.col("app_dir").alias("_app_dir"),
        job.alias("_job_id"),
        F.timestamp_millis(member("$['Completion Time']", "bigint")).alias("completion_time"),
        member("$['Job Result']['Result']").alias("result"),
    )
    starts = starts.where("submission_time is not null").withWatermark("submission_time", LATENESS)
    ends = ends.where("completion_time is not null").withWatermark("completion_time", LATENESS)
    in_time = F.expr(f"completion_time between submission_time and submission_time + interval {int(limit_seconds)} seconds")
    own = (F.col("app_dir") == F.col("_app_dir")) & (F.col("job_id") == F.col("_job_id"))
    return starts.join(ends, own & in_time, "left").select("app_dir", "job_id", "submission_time", "completion_time", "result")
