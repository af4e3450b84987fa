"""Application event logs: ordering, validation, decoding and per-entity summaries.

Input is one row per log line: ``path`` (folder/file), ``line_no`` and the ``line`` text.  A folder
holds one application's log files, in one of two layouts:

* numbered files ``events_<n>_<app>`` in a folder ``eventlog_v2_<app>``, read by ascending number;
* rotated files ``eventlog-<date>``, read by name, and then the live file ``eventlog``.

Other files are ignored.  Every line must be a JSON object; only the very last line of a folder may be
cut off (it is skipped), a bad line anywhere else fails the load.  Events of unknown types, and SQL
execution events with members outside their allowed list, are dropped and reported.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidewater.functions.json import json_text, with_json_object
from tidewater.operators.numbering import number_rows
from tidewater.session import checkpoint_root

#: Event types are known when they start with one of these prefixes.
KNOWN_EVENT_PREFIXES = ("SparkListener", "org.apache.spark.")
#: Name of the live log file of a folder; rotated files carry a suffix.
LIVE_FILE = "eventlog"
#: Folders with numbered log files start with this, and the files' names match the pattern.
NUMBERED_FOLDER = "eventlog_v2_"
NUMBERED_FILE = r"^events_([0-9]+)_"
SQL_START = "org.apache.spark.sql.execution.ui.SparkListenerSQLExecutionStart"
SQL_END = "org.apache.spark.sql.execution.ui.SparkListenerSQLExecutionEnd"
#: Members a SQL execution start or end line may hold; lines with others are dropped.
ALLOWED_MEMBERS = {
    SQL_START: [
        "Event", "executionId", "rootExecutionId", "description", "details",
        "physicalPlanDescription", "sparkPlanInfo", "time", "modifiedConfigs", "jobTags", "jobGroupId",
    ],
    SQL_END: ["Event", "executionId", "time", "errorMessage"],
}


class EventLogError(ValueError):
    """A log folder cannot be loaded: no log file, or a malformed line before the last one."""


def with_folder(lines: DataFrame) -> DataFrame:
    """Split ``path`` at its last '/' into ``app_dir`` and ``file``, and add ``part``.

    Log files are read by ascending (``part``, ``file``); other files have no ``part``.
    """
    file = F.substring_index("path", "/", -1)
    app_dir = F.expr("substring(path, 1, length(path) - length(substring_index(path, '/', -1)) - 1)")
    numbered = F.substring_index("app_dir", "/", -1).startswith(NUMBERED_FOLDER)
    live_last = F.when(F.col("file").startswith(LIVE_FILE), (F.col("file") == F.lit(LIVE_FILE)).cast("long"))
    number = F.regexp_extract("file", NUMBERED_FILE, 1).try_cast("long")
    return (
        lines.withColumn("app_dir", app_dir)
        .withColumn("file", file)
        .withColumn("part", F.when(numbered, number).otherwise(live_last))
    )


def file_order(lines: DataFrame) -> DataFrame:
    """Per folder, the log files in reading order: ``app_dir, file, position, lines``."""
    files = (
        with_folder(lines).where(F.col("part").isNotNull()).groupBy("app_dir", "part", "file").agg(F.count(F.lit(1)).alias("lines"))
    )
    w = Window.partitionBy("app_dir").orderBy("part", "file")
    return files.select("app_dir", "file", F.row_number().over(w).cast("int").alias("position"), "lines")


def _parsed(located: DataFrame) -> DataFrame:
    """Add ``v`` (the line as an object, null when it is not one), ``event`` (its type) and ``bad_members``
    (members that a SQL execution line may not hold)."""
    event = F.col("event")
    allowed = F.when(event == F.lit(SQL_START), F.array(*map(F.lit, ALLOWED_MEMBERS[SQL_START]))).when(
        event == F.lit(SQL_END), F.array(*map(F.lit, ALLOWED_MEMBERS[SQL_END]))
    )
    return (
        with_json_object(located, F.col("line"), "v")
        .withColumn("event", json_text(F.col("v"), "$.Event"))
        .withColumn("bad_members", F.when(allowed.isNotNull(), F.array_except(F.json_object_keys("line"), allowed)))
    )


def classify_lines(lines: DataFrame) -> DataFrame:
    """Every line with its folder, file and verdict; lines of other files have no ``part`` and no text.

    Columns: ``app_dir, part, file, line_no, line, malformed, event, bad_members``.
    """
    located = with_folder(lines).select(
        "app_dir", "part", "file", "line_no", F.when(F.col("part").isNotNull(), F.col("line")).alias("line")
    )
    malformed = F.col("part").isNotNull() & F.col("v").isNull()
    return _parsed(located).withColumn("malformed", malformed).drop("v")


def _known(event: Column) -> Column:
    cond = F.lit(False)
    for prefix in KNOWN_EVENT_PREFIXES:
        cond = cond | event.startswith(prefix)
    return F.coalesce(cond, F.lit(False))


def _verdicts(classified: DataFrame) -> DataFrame:
    """Per folder what :func:`validate` returns, and ``last_file``.  Only a few numbers per file are shuffled."""
    is_log = F.col("part").isNotNull()
    place = F.struct("part", "file", "line_no")
    files = classified.groupBy("app_dir", "part", "file").agg(
        F.count_if("malformed").alias("bad"),
        F.max(F.when(is_log, place)).alias("last"),
        F.min(F.when(F.col("malformed"), place)).alias("first_bad"),
        F.max(F.when(F.col("malformed"), place)).alias("last_bad"),
    )
    folders = files.groupBy("app_dir").agg(
        F.count_if(is_log).alias("log_files"),
        F.bool_or(is_log & (F.col("file") == F.lit(LIVE_FILE))).alias("has_live"),
        F.sum("bad").alias("malformed_lines"),
        *[f(c).alias(c) for f, c in [(F.max, "last"), (F.min, "first_bad"), (F.max, "last_bad")]],
    )
    return folders.select(
        "app_dir",
        "log_files",
        "has_live",
        "malformed_lines",
        F.coalesce(F.col("last_bad") == F.col("last"), F.lit(False)).alias("last_line_forgiven"),
        ((F.col("log_files") == 0) | F.coalesce(F.col("first_bad") < F.col("last"), F.lit(False))).alias("load_fails"),
        F.col("last.file").alias("last_file"),
    )


def validate(lines: DataFrame) -> DataFrame:
    """Per folder: log files, live file present, malformed lines, whether the load forgives or fails."""
    return _verdicts(classify_lines(lines)).drop("last_file")


def _check(classified: DataFrame) -> None:
    """Raise :class:`EventLogError` with the number of folders that cannot be loaded and the first ten names."""
    bad = _verdicts(classified).where("load_fails").select("app_dir")
    first = bad.orderBy("app_dir").limit(10).collect()
    if first:
        raise EventLogError(f"{bad.count()} event-log folders cannot be loaded: " + ", ".join(str(r.app_dir) for r in first))


def _kept(classified: DataFrame) -> DataFrame:
    """Lines of known events without members that they may not hold."""
    return classified.where(_known(F.col("event")) & (F.coalesce(F.size("bad_members"), F.lit(0)) <= 0))


def _numbered(classified: DataFrame) -> DataFrame:
    numbered = number_rows(_kept(classified).drop("malformed", "bad_members"), ["app_dir"], ["part", "file"], "line_no", "seq")
    text = [F.col("line").alias("json")] if "line" in classified.columns else []
    return numbered.select("app_dir", "file", "line_no", "seq", "event", *text)


def _dropped(classified: DataFrame) -> DataFrame:
    known = _known(F.col("event"))
    unknown = classified.where(F.col("part").isNotNull() & ~F.col("malformed") & ~known).select(
        "app_dir", F.lit("unknown_event").alias("reason"), F.col("event").alias("name")
    )
    members = (
        classified.where(known)
        .select("app_dir", "event", F.explode("bad_members").alias("_m"))
        .select("app_dir", F.lit("unknown_property").alias("reason"), F.concat_ws(".", "event", "_m").alias("name"))
    )
    cut = _verdicts(classified).where("last_line_forgiven").select(
        "app_dir", F.lit("truncated_last_line").alias("reason"), F.col("last_file").alias("name")
    )
    return unknown.unionByName(members).unionByName(cut).groupBy("app_dir", "reason", "name").agg(
        F.count(F.lit(1)).alias("lines")
    )


def _loaded(lines: DataFrame, text: bool = True) -> DataFrame:
    """:func:`classify_lines`, checked, and written once to the shared checkpoint folder.

    The check, the numbering and the report read the written verdicts instead of parsing again.
    """
    checkpoint_root(lines.sparkSession)
    classified = classify_lines(lines)
    classified = (classified if text else classified.drop("line")).checkpoint(eager=True)
    _check(classified)
    return classified


def load_events(lines: DataFrame, text: bool = True) -> DataFrame:
    """The kept events of every folder, in reading order.

    Columns: ``app_dir, file, line_no, seq, event`` and, with ``text``, ``json``; ``seq`` numbers the
    folder's kept lines from 1.  Raises :class:`EventLogError` on folders without log files or with a
    malformed line before the last one.
    """
    return _numbered(_loaded(lines, text))


def load_with_report(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The loaded events and, from the same parsed lines, the report of what was dropped or forgiven."""
    classified = _loaded(lines)
    return _numbered(classified), _dropped(classified)


def dropped_events(lines: DataFrame) -> DataFrame:
    """One row per folder and cause of the lines the load dropped or forgave, with the line count."""
    return _dropped(_loaded(lines, text=False))


def checked_lines(lines: DataFrame) -> DataFrame:
    """The log files' lines, unparsed, for the summaries below: ``app_dir``, ``pos`` (orders a folder's lines) and ``line``.

    The same folders fail as in :func:`load_events`.  Nothing is written: the check reads the lines
    once, and each summary reads them again and parses only lines of the event types it needs.
    """
    _check(classify_lines(lines))
    located = with_folder(lines).where(F.col("part").isNotNull())
    return located.select("app_dir", F.struct("part", "file", "line_no").alias("pos"), "line")


# ---------------------------------------------------------------------------
# Summaries; ``events`` are checked_lines, where not said otherwise
# ---------------------------------------------------------------------------


def _get(path: str, type_name: str = "string") -> Column:
    return json_text(F.col("v"), path, type_name)


def _ms(path: str) -> Column:
    return F.timestamp_millis(_get(path, "bigint"))


def _first(events: DataFrame, keys: list[str], cols: dict[str, Column]) -> DataFrame:
    """Per key, the listed values of the first event in reading order."""
    rows = events.select(*keys, "pos", *[c.alias(n) for n, c in cols.items()])
    return rows.groupBy(*keys).agg(F.min_by(F.struct(*cols), F.col("pos")).alias("_f")).select(
        *keys, *[F.col(f"_f.{n}").alias(n) for n in cols]
    )


def _of_type(events: DataFrame, event: str) -> DataFrame:
    """The kept events of one type, parsed as ``v``.  Lines without the type's name (or an escape that may spell it) are not parsed."""
    may_be = F.col("line").contains(event) | F.col("line").contains("\\u")
    return _kept(_parsed(events.where(may_be))).where(F.col("event") == F.lit(event))


def event_type_counts(events: DataFrame) -> DataFrame:
    """Per folder and event type of :func:`load_events`: lines, first and last number."""
    return events.groupBy("app_dir", "event").agg(
        F.count(F.lit(1)).alias("events"), F.min("seq").alias("first_seq"), F.max("seq").alias("last_seq")
    )


def _task_ends(events: DataFrame) -> DataFrame:
    return _of_type(events, "SparkListenerTaskEnd").select(
        "app_dir",
        _get("$['Stage ID']", "bigint").alias("stage_id"),
        _get("$['Stage Attempt ID']", "int").alias("attempt_id"),
        _get("$['Task Info']['Task ID']", "bigint").alias("task_id"),
        _get("$['Task Info']['Attempt']", "int").alias("task_attempt"),
        _get("$['Task Info']['Executor ID']").alias("executor_id"),
        F.coalesce(_get("$['Task Info']['Failed']", "boolean"), F.lit(False)).alias("failed"),
        _get("$['Task Info']['Launch Time']", "bigint").alias("launch_ms"),
        _get("$['Task Info']['Finish Time']", "bigint").alias("finish_ms"),
        _get("$['Task End Reason']['Reason']").alias("reason"),
        _get("$['Task End Reason']['Class Name']").alias("error_class"),
        _get("$['Task Metrics']['Executor Run Time']", "bigint").alias("run_time"),
        _get("$['Task Metrics']['JVM GC Time']", "bigint").alias("gc_time"),
        _get("$['Task Metrics']['Peak Execution Memory']", "bigint").alias("peak"),
        _get("$['Task Metrics']['Shuffle Read Metrics']['Remote Bytes Read']", "bigint").alias("remote_read"),
        _get("$['Task Metrics']['Shuffle Read Metrics']['Local Bytes Read']", "bigint").alias("local_read"),
        _get("$['Task Metrics']['Shuffle Write Metrics']['Shuffle Bytes Written']", "bigint").alias("written"),
        _get("$['Task Metrics']['Memory Bytes Spilled']", "bigint").alias("mem_spill"),
        _get("$['Task Metrics']['Disk Bytes Spilled']", "bigint").alias("disk_spill"),
    )


def job_summary(events: DataFrame) -> DataFrame:
    """One row per folder and job: times, duration, result, description, SQL execution, stage count."""
    starts = _first(
        _of_type(events, "SparkListenerJobStart").withColumn("job_id", _get("$['Job ID']", "bigint")),
        ["app_dir", "job_id"],
        {
            "submit_ms": _get("$['Submission Time']", "bigint"),
            "description": _get("$['Properties']['spark.job.description']"),
            "sql_execution_id": _get("$['Properties']['spark.sql.execution.id']", "bigint"),
            "_stage_ids": _get("$['Stage IDs']", "array<bigint>"),
        },
    )
    ends = _first(
        _of_type(events, "SparkListenerJobEnd").withColumn("job_id", _get("$['Job ID']", "bigint")),
        ["app_dir", "job_id"],
        {"end_ms": _get("$['Completion Time']", "bigint"), "result": _get("$['Job Result']['Result']")},
    )
    j = starts.join(ends, ["app_dir", "job_id"], "left")
    return j.select(
        "app_dir",
        "job_id",
        F.timestamp_millis("submit_ms").alias("submission_time"),
        F.timestamp_millis("end_ms").alias("completion_time"),
        (F.col("end_ms") - F.col("submit_ms")).alias("duration_ms"),
        "result",
        "description",
        "sql_execution_id",
        F.when(F.col("_stage_ids").isNotNull(), F.size("_stage_ids")).cast("int").alias("stages"),
    )


def _planned_stages(events: DataFrame) -> DataFrame:
    starts = _first(
        _of_type(events, "SparkListenerJobStart").withColumn("job_id", _get("$['Job ID']", "bigint")),
        ["app_dir", "job_id"],
        {"_stage_ids": _get("$['Stage IDs']", "array<bigint>")},
    )
    return starts.select("app_dir", "job_id", F.explode("_stage_ids").alias("stage_id"))


def job_stage_map(events: DataFrame, stages: DataFrame) -> DataFrame:
    """One row per job and planned stage, and whether that stage ran (has a stage summary row)."""
    ran = stages.select("app_dir", "stage_id").distinct().withColumn("ran", F.lit(True))
    return _planned_stages(events).join(ran, ["app_dir", "stage_id"], "left").select(
        "app_dir", "job_id", "stage_id", F.coalesce("ran", F.lit(False)).alias("ran")
    )


def stage_summary(events: DataFrame) -> DataFrame:
    """Per folder and stage attempt: declared facts plus task counts, run time, memory, shuffle and spill."""
    keys = ["app_dir", "stage_id", "attempt_id"]
    completed = _first(
        _of_type(events, "SparkListenerStageCompleted").select(
            "*",
            _get("$['Stage Info']['Stage ID']", "bigint").alias("stage_id"),
            _get("$['Stage Info']['Stage Attempt ID']", "int").alias("attempt_id"),
        ),
        keys,
        {
            "name": _get("$['Stage Info']['Stage Name']"),
            "declared_tasks": _get("$['Stage Info']['Number of Tasks']", "int"),
            "submission_time": _ms("$['Stage Info']['Submission Time']"),
            "completion_time": _ms("$['Stage Info']['Completion Time']"),
        },
    )
    zero = F.lit(0)
    peak = F.coalesce("peak", zero)
    tasks = (
        _task_ends(events)
        .withColumn("peak0", peak)
        .groupBy(*keys)
        .agg(
            F.count(F.lit(1)).alias("tasks"),
            F.count_if("failed").alias("failed_tasks"),
            F.sum(F.coalesce("run_time", zero)).alias("run_time_ms"),
            F.sum("peak0").alias("peak_total"),
            F.min("peak0").alias("peak_min"),
            F.expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY peak0)").alias("peak_median"),
            F.max("peak0").alias("peak_max"),
            F.sum(F.coalesce("remote_read", zero) + F.coalesce("local_read", zero)).alias("shuffle_read_bytes"),
            F.sum(F.coalesce("written", zero)).alias("shuffle_write_bytes"),
            F.sum(F.coalesce("mem_spill", zero)).alias("memory_spilled"),
            F.sum(F.coalesce("disk_spill", zero)).alias("disk_spilled"),
        )
    )
    j = completed.join(tasks, keys, "full")
    counts = ["tasks", "failed_tasks", "run_time_ms", "peak_total", "shuffle_read_bytes", "shuffle_write_bytes", "memory_spilled", "disk_spilled"]
    return j.select(
        *keys,
        "name",
        "declared_tasks",
        "submission_time",
        "completion_time",
        *[F.coalesce(c, zero).cast("long").alias(c) for c in counts[:4]],
        F.col("peak_min").cast("long").alias("peak_min"),
        F.col("peak_median").cast("long").alias("peak_median"),
        F.col("peak_max").cast("long").alias("peak_max"),
        *[F.coalesce(c, zero).cast("long").alias(c) for c in counts[4:]],
    )


def stage_task_quantiles(events: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate run-time quartiles and 95th percentile per stage attempt (values that occur in the group)."""
    keys = ["app_dir", "stage_id", "attempt_id"]
    q = (
        _task_ends(events)
        .groupBy(*keys)
        .agg(
            F.count(F.lit(1)).alias("tasks"),
            F.percentile_approx("run_time", [0.25, 0.5, 0.75, 0.95], accuracy).alias("_q"),
        )
    )
    return q.select(*keys, "tasks", *[F.col("_q")[i].cast("long").alias(n) for i, n in enumerate(["p25", "p50", "p75", "p95"])])


def executor_summary(events: DataFrame) -> DataFrame:
    """Per folder and executor that ran tasks: tasks, failures, run and GC time, first launch, last finish."""
    zero = F.lit(0)
    return (
        _task_ends(events)
        .groupBy("app_dir", "executor_id")
        .agg(
            F.count(F.lit(1)).alias("tasks"),
            F.count_if("failed").alias("failed_tasks"),
            F.sum(F.coalesce("run_time", zero)).cast("long").alias("run_time_ms"),
            F.sum(F.coalesce("gc_time", zero)).cast("long").alias("gc_time_ms"),
            F.timestamp_millis(F.min("launch_ms")).alias("first_launch"),
            F.timestamp_millis(F.max("finish_ms")).alias("last_finish"),
        )
    )


def failed_tasks(events: DataFrame) -> DataFrame:
    """Every failed task attempt with stage, executor and failure reason."""
    return (
        _task_ends(events)
        .where("failed")
        .select(
            "app_dir",
            "stage_id",
            "attempt_id",
            "task_id",
            "task_attempt",
            "executor_id",
            "reason",
            "error_class",
            F.timestamp_millis("finish_ms").alias("finish_time"),
        )
    )


def executor_registry(events: DataFrame) -> DataFrame:
    """Executors each application registered, with host, cores, registration time and tasks run."""
    added = _first(
        _of_type(events, "SparkListenerExecutorAdded").withColumn("executor_id", _get("$['Executor ID']")),
        ["app_dir", "executor_id"],
        {
            "host": _get("$['Executor Info']['Host']"),
            "cores": _get("$['Executor Info']['Total Cores']", "int"),
            "added_time": _ms("$['Timestamp']"),
        },
    )
    ran = _task_ends(events).groupBy("app_dir", "executor_id").agg(F.count(F.lit(1)).alias("tasks"))
    return added.join(ran, ["app_dir", "executor_id"], "left").select(
        "app_dir", "executor_id", "host", "cores", "added_time", F.coalesce("tasks", F.lit(0)).cast("long").alias("tasks")
    )


def _sql_starts(events: DataFrame) -> DataFrame:
    return _first(
        _of_type(events, SQL_START).withColumn("execution_id", _get("$.executionId", "bigint")),
        ["app_dir", "execution_id"],
        {"description": _get("$.description"), "start_ms": _get("$.time", "bigint")},
    )


def sql_summary(events: DataFrame, jobs: DataFrame) -> DataFrame:
    """Per folder and SQL execution: description, times, duration, error and number of jobs."""
    keys = ["app_dir", "execution_id"]
    ends = _first(
        _of_type(events, SQL_END).withColumn("execution_id", _get("$.executionId", "bigint")),
        keys,
        {"end_ms": _get("$.time", "bigint"), "error": _get("$.errorMessage")},
    )
    per_exec = (
        jobs.where(F.col("sql_execution_id").isNotNull())
        .groupBy("app_dir", F.col("sql_execution_id").alias("execution_id"))
        .agg(F.count(F.lit(1)).alias("jobs"))
    )
    j = _sql_starts(events).join(ends, keys, "left").join(per_exec, keys, "left")
    return j.select(
        *keys,
        "description",
        F.timestamp_millis("start_ms").alias("start_time"),
        F.timestamp_millis("end_ms").alias("end_time"),
        (F.col("end_ms") - F.col("start_ms")).alias("duration_ms"),
        F.when(F.col("error") != F.lit(""), F.col("error")).alias("error"),
        F.coalesce("jobs", F.lit(0)).cast("long").alias("jobs"),
    )


def sql_cost(events: DataFrame) -> DataFrame:
    """What each SQL execution cost: jobs, stages, tasks, run time, shuffled and spilled bytes.

    A stage that several jobs planned counts for the smallest job id, so the executions of a folder add
    up to its stage summaries.  Jobs outside SQL and stages of no job share a row without execution id.
    """
    counts = ["tasks", "failed_tasks", "run_time_ms", "shuffle_read_bytes", "shuffle_write_bytes", "memory_spilled", "disk_spilled"]
    jobs = job_summary(events).select("app_dir", "job_id", F.col("sql_execution_id").alias("execution_id"))
    owners = _planned_stages(events).groupBy("app_dir", "stage_id").agg(F.min("job_id").alias("job_id"))
    stages = stage_summary(events).groupBy("app_dir", "stage_id").agg(*[F.sum(c).alias(c) for c in counts])
    owned = stages.join(owners, ["app_dir", "stage_id"], "left").join(jobs, ["app_dir", "job_id"], "left")
    rows = jobs.withColumn("jobs", F.lit(1)).unionByName(owned.withColumn("jobs", F.lit(0)), allowMissingColumns=True)
    costs = rows.groupBy("app_dir", "execution_id").agg(
        F.sum("jobs").alias("jobs"),
        F.count("stage_id").alias("stages"),
        *[F.coalesce(F.sum(c), F.lit(0)).cast("long").alias(c) for c in counts],
    )
    names = _sql_starts(events).select("app_dir", "execution_id", "description")
    return costs.join(names, ["app_dir", "execution_id"], "left").select(
        "app_dir", "execution_id", "description", "jobs", "stages", *counts
    )


def app_summary(events: DataFrame, jobs: DataFrame, stages: DataFrame) -> DataFrame:
    """One row per folder: application identity, run span, completeness, job, stage and task counts."""
    folders = _kept(_parsed(events)).select("app_dir").distinct()
    start = _first(
        _of_type(events, "SparkListenerApplicationStart"),
        ["app_dir"],
        {
            "app_id": _get("$['App ID']"),
            "app_name": _get("$['App Name']"),
            "user": _get("$['User']"),
            "start_time": _ms("$['Timestamp']"),
        },
    )
    end = _first(_of_type(events, "SparkListenerApplicationEnd"), ["app_dir"], {"end_time": _ms("$['Timestamp']")}).withColumn(
        "complete", F.lit(True)
    )
    job_counts = jobs.groupBy("app_dir").agg(
        F.count(F.lit(1)).alias("jobs"), F.count_if(F.col("result") == F.lit("JobFailed")).alias("failed_jobs")
    )
    stage_counts = stages.groupBy("app_dir").agg(F.countDistinct("stage_id").alias("stages"))
    task_counts = _of_type(events, "SparkListenerTaskEnd").groupBy("app_dir").agg(F.count(F.lit(1)).alias("tasks"))
    j = (
        folders.join(start, "app_dir", "left")
        .join(end, "app_dir", "left")
        .join(job_counts, "app_dir", "left")
        .join(stage_counts, "app_dir", "left")
        .join(task_counts, "app_dir", "left")
    )
    zero = F.lit(0)
    return j.select(
        "app_dir",
        "app_id",
        "app_name",
        "user",
        "start_time",
        "end_time",
        F.coalesce("complete", F.lit(False)).alias("complete"),
        *[F.coalesce(c, zero).cast("long").alias(c) for c in ["jobs", "failed_jobs", "stages", "tasks"]],
    )


def stage_skew(events: DataFrame) -> DataFrame:
    """Per stage attempt with tasks: how far its slowest task ran past the typical one.

    ``median_run_ms`` is the lower median of task run times, ``max_run_ms``
    the longest, ``skew`` their ratio (null when the median is 0), and
    ``slowest_task`` / ``slowest_executor`` name the longest task (ties to
    the larger task id).  Stages whose few tasks do most of the work show a
    high ``skew``.
    """
    keys = ["app_dir", "stage_id", "attempt_id"]
    run = F.coalesce("run_time", F.lit(0))
    per_stage = (
        _task_ends(events)
        .withColumn("run0", run)
        .groupBy(*keys)
        .agg(
            F.count(F.lit(1)).alias("tasks"),
            F.expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY run0)").cast("long").alias("median_run_ms"),
            F.max("run0").cast("long").alias("max_run_ms"),
            F.max_by(F.struct("task_id", "executor_id"), F.struct("run0", "task_id")).alias("_slow"),
        )
    )
    return per_stage.select(
        *keys,
        "tasks",
        "median_run_ms",
        "max_run_ms",
        F.when(F.col("median_run_ms") > 0, F.col("max_run_ms") / F.col("median_run_ms")).alias("skew"),
        F.col("_slow.task_id").alias("slowest_task"),
        F.col("_slow.executor_id").alias("slowest_executor"),
    )
