"""How applications used their time, from their event logs: busy executors, and the stages that set a job's length.

``events`` are :func:`tidewater.operators.eventlog.checked_lines`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidewater.functions.json import json_text
from tidewater.functions.time import floor_div
from tidewater.operators import eventlog as el

#: Length of the time ranges that an executor's task starts and ends are swept in.
RANGE_MS = 3_600_000


def _swept(runs: DataFrame, keys: list[str], range_ms: int) -> DataFrame:
    """Per key of ``runs`` (``launch_ms``, ``finish_ms``): time with at least one run, and the most runs at once.

    Starts and ends are cut into time ranges.  How many runs are under way when a range begins is
    summed up over the ranges alone, so that no task has to sort more than one range of a key.
    """
    ends = F.array(F.struct(F.col("launch_ms").alias("at"), F.lit(1).alias("change")), F.struct(F.col("finish_ms").alias("at"), F.lit(-1).alias("change")))
    steps = runs.select(*keys, F.inline(ends)).groupBy(*keys, "at").agg(F.sum("change").alias("change"))
    steps = steps.withColumn("range", floor_div(F.col("at"), range_ms))
    in_order = Window.partitionBy(*keys).orderBy("range")
    ranges = steps.groupBy(*keys, "range").agg(F.sum("change").alias("net"), F.min("at").alias("first"))
    ranges = ranges.select(
        *keys,
        "range",
        F.coalesce(F.sum("net").over(in_order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("carried"),
        F.lead("first").over(in_order).alias("following"),
    )
    within = Window.partitionBy(*keys, "range").orderBy("at")
    running = F.col("carried") + F.sum("change").over(within)
    length = F.coalesce(F.lead("at").over(within), F.col("following")) - F.col("at")
    swept = steps.join(ranges, [*keys, "range"]).select(*keys, running.alias("running"), length.alias("length"))
    return swept.groupBy(*keys).agg(F.sum(F.when(F.col("running") > 0, F.col("length"))).alias("busy_ms"), F.max("running").alias("peak_tasks"))


def executor_utilization(events: DataFrame, range_ms: int = RANGE_MS) -> DataFrame:
    """Per folder and executor: its time span, busy and idle time, and how many tasks ran at once (most and mean).

    A task runs from its launch up to, not including, its finish; tasks without length do not
    count.  An executor starts with its registration or first task.  It ends with its last
    removal, or else with the last task of the application, but not before its own last task.
    Executors without an id are left out.
    """
    keys = ["app_dir", "executor_id"]
    runs = el._task_ends(events).where("finish_ms > launch_ms and executor_id is not null").select(*keys, "launch_ms", "finish_ms")

    def registered(event: str, time: str) -> DataFrame:
        member = lambda path, kind="string": json_text(F.col("v"), path, kind)
        found = el._of_type(events, event).select("app_dir", member("$['Executor ID']").alias("executor_id"), member("$.Timestamp", "bigint").alias(time))
        return found.where("executor_id is not null")

    added = registered("SparkListenerExecutorAdded", "start_ms").withColumn("known", F.lit(True))
    removed = registered("SparkListenerExecutorRemoved", "removed_ms")
    tasks = runs.select(*keys, F.col("launch_ms").alias("start_ms"), "finish_ms", (F.col("finish_ms") - F.col("launch_ms")).alias("length"), F.lit(True).alias("known"))
    rows = tasks.unionByName(added, allowMissingColumns=True).unionByName(removed, allowMissingColumns=True)
    spans = rows.groupBy(*keys).agg(
        F.min("start_ms").alias("start_ms"), F.max("removed_ms").alias("removed_ms"), F.max("finish_ms").alias("finish_ms"),
        F.coalesce(F.sum("length"), F.lit(0)).alias("length"), F.bool_or("known").alias("known"),
    )
    last = runs.groupBy("app_dir").agg(F.max("finish_ms").alias("last_ms"))
    end = F.greatest(F.coalesce("removed_ms", "last_ms"), "start_ms", "finish_ms")
    joined = spans.where("known").join(last, "app_dir", "left").join(_swept(runs, keys, range_ms), keys, "left").withColumn("end_ms", end)
    span, busy = F.col("end_ms") - F.col("start_ms"), F.coalesce("busy_ms", F.lit(0))
    return joined.select(
        *keys,
        F.timestamp_millis("start_ms").alias("start_time"),
        F.timestamp_millis("end_ms").alias("end_time"),
        busy.cast("long").alias("busy_ms"),
        (span - busy).cast("long").alias("idle_ms"),
        F.coalesce("peak_tasks", F.lit(0)).cast("long").alias("peak_tasks"),
        F.when(span > 0, F.col("length") / span).alias("mean_tasks"),
    )


def job_critical_path(events: DataFrame) -> DataFrame:
    """The chain of stage attempts that waited for one another and so set each job's length, one row per link.

    The logs do not say which stage needs which, so times must do: the last attempt to complete is
    the chain's end, and before each link comes the last attempt that had completed when it was
    submitted.  ``wait_ms`` is the time since then (for the first link since the job's submission) and
    ``run_ms`` the link's own; over a chain they add up to the job's length.  A stage that several jobs
    planned belongs to the smallest job id.  A job's attempts are walked in one row: there are no
    more of them than its application's driver held at once.
    """
    keys = ["app_dir", "job_id"]
    owners = el._planned_stages(events).groupBy("app_dir", "stage_id").agg(F.min("job_id").alias("job_id"))
    attempts = el.stage_summary(events).where("submission_time is not null and completion_time is not null").select(
        "app_dir", "stage_id", "attempt_id", F.unix_millis("submission_time").alias("begin"), F.unix_millis("completion_time").alias("end")
    )
    order = F.sort_array(F.collect_list(F.struct("end", "stage_id", "attempt_id", "begin")), asc=False)  # the last comes first
    jobs = attempts.join(owners, ["app_dir", "stage_id"]).groupBy(*keys).agg(order.alias("attempts"))
    link = "struct<end:bigint,stage_id:bigint,attempt_id:int,begin:bigint>"
    start = F.array().cast(f"array<{link}>")

    def walk(chain, attempt):
        """Put an attempt before the chain if it had completed when the chain's first link was submitted."""
        return F.when((F.size(chain) == 0) | (attempt["end"] <= chain[0]["begin"]), F.concat(F.array(attempt), chain)).otherwise(chain)

    submitted = el.job_summary(events).select(*keys, F.unix_millis("submission_time").alias("submitted"))
    chains = jobs.select(*keys, F.aggregate("attempts", start, lambda chain, a: walk(chain, a.cast(link))).alias("chain")).join(submitted, keys)
    links = chains.select(*keys, "submitted", "chain", F.posexplode("chain").alias("place", "own"))
    before = F.when(F.col("place") > 0, F.get("chain", F.col("place") - 1)["end"]).otherwise(F.col("submitted"))
    return links.select(
        *keys,
        (F.col("place") + 1).cast("int").alias("link"),
        "own.stage_id",
        "own.attempt_id",
        (F.col("own.begin") - before).alias("wait_ms"),
        (F.col("own.end") - F.col("own.begin")).alias("run_ms"),
    )
