"""Task run times of recurring workloads, answered from small summaries that are stored once per application.

A summary holds counts and a quantile sketch, so any set of applications can be put together
without reading their logs again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.operators import eventlog as el

#: Size of the quantile sketches.  With it, ranks are off by less than 0.4 % of the tasks.
SKETCH_SIZE = 1000


def store_task_times(events: DataFrame, path: str) -> None:
    """Add one summary per application folder and workload to the table at ``path``.

    ``events`` are the checked lines of applications that the table does not hold yet.  A task's
    workload is the description of the job that planned its stage (of several, the smallest job id);
    it is null without one.  A task without a run time counts as 0.
    """
    jobs = el.job_summary(events).select("app_dir", "job_id", F.col("description").alias("workload"))
    owners = el._planned_stages(events).groupBy("app_dir", "stage_id").agg(F.min("job_id").alias("job_id"))
    workloads = owners.join(jobs, ["app_dir", "job_id"]).select("app_dir", "stage_id", "workload")
    tasks = el._task_ends(events).select("app_dir", "stage_id", F.coalesce("run_time", F.lit(0)).alias("run_time"))
    summaries = tasks.join(workloads, ["app_dir", "stage_id"], "left").groupBy("app_dir", "workload").agg(
        F.count(F.lit(1)).alias("tasks"), F.max("run_time").alias("longest_ms"), F.kll_sketch_agg_bigint("run_time", SKETCH_SIZE).alias("run_times")
    )
    summaries.write.mode("append").parquet(path)


def task_times(spark: SparkSession, path: str, applications: list[str] | None = None) -> DataFrame:
    """Per workload over the stored summaries (of the ``applications`` named, if any): applications, tasks, longest run time and quantiles."""
    stored = spark.read.parquet(path)
    if applications is not None:
        stored = stored.where(F.col("app_dir").isin(applications))
    merged = stored.groupBy("workload").agg(
        F.countDistinct("app_dir").alias("applications"),
        F.sum("tasks").alias("tasks"),
        F.max("longest_ms").alias("longest_ms"),
        F.kll_merge_agg_bigint("run_times", SKETCH_SIZE).alias("_all"),
    )
    quantile = lambda q: F.kll_sketch_get_quantile_bigint("_all", F.lit(q))
    return merged.select("workload", "applications", "tasks", "longest_ms", quantile(0.5).alias("p50"), quantile(0.95).alias("p95"), quantile(0.99).alias("p99"))
