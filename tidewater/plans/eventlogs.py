"""Jobs over application event-log lines (``log_lines``): loading, validation and summaries."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from tidewater.operators import eventlog as el
from tidewater.operators import task_times, utilization
from tidewater.session import work_dir
from tidewater.sources.tables import read_table

logger = logging.getLogger(__name__)


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "log_lines")


def _events(spark: SparkSession, data_dir: str) -> DataFrame:
    return el.checked_lines(_lines(spark, data_dir))


def event_log_file_order(spark: SparkSession, data_dir: str) -> DataFrame:
    return el.file_order(_lines(spark, data_dir))


def event_log_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    return el.validate(_lines(spark, data_dir))


def load_lines(lines: DataFrame, report_dir: str | None = None) -> DataFrame:
    """The ordered, decoded events of log lines; the report of dropped events is written to ``report_dir``.

    Without ``report_dir`` it goes to a new folder under the session's checkpoint folder, which is logged.
    """
    report_dir = report_dir or work_dir(lines.sparkSession, "dropped-events")
    events, report = el.load_with_report(lines)
    report.write.mode("overwrite").parquet(report_dir)
    logger.info("dropped events are reported in %s", report_dir)
    return events


def event_log_load(spark: SparkSession, data_dir: str, report_dir: str | None = None) -> DataFrame:
    """:func:`load_lines` of the recorded log lines."""
    return load_lines(_lines(spark, data_dir), report_dir)


def dropped_event_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return el.dropped_events(_lines(spark, data_dir))


def event_type_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return el.event_type_counts(el.load_events(_lines(spark, data_dir), text=False))


def job_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return el.job_summary(_events(spark, data_dir))


def job_stage_map(spark: SparkSession, data_dir: str) -> DataFrame:
    events = _events(spark, data_dir)
    return el.job_stage_map(events, el.stage_summary(events))


def stage_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return el.stage_summary(_events(spark, data_dir))


def stage_task_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return el.stage_task_quantiles(_events(spark, data_dir))


def executor_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return el.executor_summary(_events(spark, data_dir))


def executor_registry(spark: SparkSession, data_dir: str) -> DataFrame:
    return el.executor_registry(_events(spark, data_dir))


def failed_task_list(spark: SparkSession, data_dir: str) -> DataFrame:
    return el.failed_tasks(_events(spark, data_dir))


def sql_execution_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    events = _events(spark, data_dir)
    return el.sql_summary(events, el.job_summary(events))


def sql_execution_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tasks, run time, shuffle and spill of each SQL execution, to find the queries worth tuning."""
    return el.sql_cost(_events(spark, data_dir))


def app_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    events = _events(spark, data_dir)
    return el.app_summary(events, el.job_summary(events), el.stage_summary(events))


def executor_utilization(spark: SparkSession, data_dir: str) -> DataFrame:
    """Busy and idle time of every executor and how many tasks it ran at once, to size clusters."""
    return utilization.executor_utilization(_events(spark, data_dir))


def job_critical_path(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stages that set each job's length, with waits and run times, to see where speeding up pays."""
    return utilization.job_critical_path(_events(spark, data_dir))


def task_times_by_workload(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    """Run times of each recurring workload's tasks over all applications, from summaries kept in the new folder ``store``."""
    store = store or work_dir(spark, "task-times")
    task_times.store_task_times(_events(spark, data_dir), store)
    return task_times.task_times(spark, store)


EVENT_LOG_FILE_ORDER_SQL = """
WITH f AS (
  SELECT regexp_extract(path, '^(.*)/[^/]*$', 1) AS app_dir, regexp_extract(path, '[^/]*$', 0) AS file, count(*) AS lines
  FROM log_lines GROUP BY 1, 2
)
SELECT app_dir, file, CAST(row_number() OVER (PARTITION BY app_dir ORDER BY file = 'eventlog', file) AS INTEGER) AS position, lines
FROM f WHERE file LIKE 'eventlog%'
"""


def stage_skew_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per stage attempt: median and longest task run time, their ratio and the slowest task."""
    return el.stage_skew(_events(spark, data_dir))


#: Event lines a load keeps, for the statements below: ``eventlog*`` files, valid JSON, known
#: event types.  (Task, stage and job events carry no member restrictions.)
_KEPT_LINES_SQL = """(
  SELECT regexp_extract(path, '^(.*)/[^/]*$', 1) AS app_dir, regexp_extract(path, '[^/]*$', 0) AS file, line_no, line AS j
  FROM log_lines WHERE regexp_extract(path, '[^/]*$', 0) LIKE 'eventlog%' AND json_valid(line)
  AND (json_extract_string(line, '$.Event') LIKE 'SparkListener%' OR json_extract_string(line, '$.Event') LIKE 'org.apache.spark.%'))"""

EXECUTOR_SUMMARY_SQL = """SELECT app_dir, json_extract_string(j, '$."Task Info"."Executor ID"') AS e, count(*),
  count(*) FILTER (WHERE json_extract(j, '$."Task Info".Failed')::BOOLEAN),
  sum(coalesce(json_extract(j, '$."Task Metrics"."Executor Run Time"')::BIGINT, 0))::BIGINT,
  sum(coalesce(json_extract(j, '$."Task Metrics"."JVM GC Time"')::BIGINT, 0))::BIGINT,
  to_timestamp(min(json_extract(j, '$."Task Info"."Launch Time"')::BIGINT) / 1000.0),
  to_timestamp(max(json_extract(j, '$."Task Info"."Finish Time"')::BIGINT) / 1000.0)
  FROM {kept} WHERE json_extract_string(j, '$.Event') = 'SparkListenerTaskEnd' GROUP BY 1, 2""".format(kept=_KEPT_LINES_SQL)

JOB_SUMMARY_SQL = """WITH s AS (SELECT app_dir, json_extract(j, '$."Job ID"')::BIGINT AS job_id,
   arg_min(j, (file = 'eventlog', file, line_no)) AS j FROM {kept} WHERE json_extract_string(j, '$.Event') = 'SparkListenerJobStart' GROUP BY 1, 2),
 e AS (SELECT app_dir, json_extract(j, '$."Job ID"')::BIGINT AS job_id,
   arg_min(j, (file = 'eventlog', file, line_no)) AS j FROM {kept} WHERE json_extract_string(j, '$.Event') = 'SparkListenerJobEnd' GROUP BY 1, 2)
SELECT s.app_dir, s.job_id, to_timestamp(json_extract(s.j, '$."Submission Time"')::BIGINT / 1000.0),
  to_timestamp(json_extract(e.j, '$."Completion Time"')::BIGINT / 1000.0),
  json_extract(e.j, '$."Completion Time"')::BIGINT - json_extract(s.j, '$."Submission Time"')::BIGINT,
  json_extract_string(e.j, '$."Job Result".Result'), json_extract_string(s.j, '$.Properties."spark.job.description"'),
  json_extract_string(s.j, '$.Properties."spark.sql.execution.id"')::BIGINT, json_array_length(s.j, '$."Stage IDs"')::INTEGER
FROM s LEFT JOIN e ON s.app_dir = e.app_dir AND s.job_id = e.job_id""".format(kept=_KEPT_LINES_SQL)

STAGE_SUMMARY_SQL = """WITH t AS (SELECT app_dir, json_extract(j, '$."Stage ID"')::BIGINT AS sid, json_extract(j, '$."Stage Attempt ID"')::INTEGER AS aid,
   coalesce(json_extract(j, '$."Task Info".Failed')::BOOLEAN, false) AS failed,
   coalesce(json_extract(j, '$."Task Metrics"."Executor Run Time"')::BIGINT, 0) AS run,
   coalesce(json_extract(j, '$."Task Metrics"."Peak Execution Memory"')::BIGINT, 0) AS peak,
   coalesce(json_extract(j, '$."Task Metrics"."Shuffle Read Metrics"."Remote Bytes Read"')::BIGINT, 0) + coalesce(json_extract(j, '$."Task Metrics"."Shuffle Read Metrics"."Local Bytes Read"')::BIGINT, 0) AS rd,
   coalesce(json_extract(j, '$."Task Metrics"."Shuffle Write Metrics"."Shuffle Bytes Written"')::BIGINT, 0) AS wr,
   coalesce(json_extract(j, '$."Task Metrics"."Memory Bytes Spilled"')::BIGINT, 0) AS ms,
   coalesce(json_extract(j, '$."Task Metrics"."Disk Bytes Spilled"')::BIGINT, 0) AS ds
  FROM {kept} WHERE json_extract_string(j, '$.Event') = 'SparkListenerTaskEnd'),
 a AS (SELECT app_dir, sid, aid, count(*) AS tasks, count(*) FILTER (WHERE failed) AS failed_tasks, sum(run)::BIGINT AS run, sum(peak)::BIGINT AS pt,
   min(peak) AS pmin, quantile_disc(peak, 0.5) AS pmed, max(peak) AS pmax, sum(rd)::BIGINT AS rd, sum(wr)::BIGINT AS wr, sum(ms)::BIGINT AS ms, sum(ds)::BIGINT AS ds FROM t GROUP BY 1, 2, 3),
 c AS (SELECT app_dir, json_extract(j, '$."Stage Info"."Stage ID"')::BIGINT AS sid, json_extract(j, '$."Stage Info"."Stage Attempt ID"')::INTEGER AS aid,
   arg_min(j, (file = 'eventlog', file, line_no)) AS j FROM {kept} WHERE json_extract_string(j, '$.Event') = 'SparkListenerStageCompleted' GROUP BY 1, 2, 3)
SELECT coalesce(c.app_dir, a.app_dir), coalesce(c.sid, a.sid), coalesce(c.aid, a.aid), json_extract_string(c.j, '$."Stage Info"."Stage Name"'),
  json_extract(c.j, '$."Stage Info"."Number of Tasks"')::INTEGER, to_timestamp(json_extract(c.j, '$."Stage Info"."Submission Time"')::BIGINT / 1000.0),
  to_timestamp(json_extract(c.j, '$."Stage Info"."Completion Time"')::BIGINT / 1000.0),
  coalesce(a.tasks, 0), coalesce(a.failed_tasks, 0), coalesce(a.run, 0), coalesce(a.pt, 0), a.pmin, a.pmed, a.pmax, coalesce(a.rd, 0), coalesce(a.wr, 0), coalesce(a.ms, 0), coalesce(a.ds, 0)
FROM c FULL JOIN a ON c.app_dir = a.app_dir AND c.sid = a.sid AND c.aid = a.aid""".format(kept=_KEPT_LINES_SQL)

FAILED_TASK_LIST_SQL = """
SELECT app_dir, json_extract(j, '$."Stage ID"')::BIGINT AS stage_id, json_extract(j, '$."Stage Attempt ID"')::INTEGER AS attempt_id,
  json_extract(j, '$."Task Info"."Task ID"')::BIGINT AS task_id, json_extract(j, '$."Task Info".Attempt')::INTEGER AS task_attempt,
  json_extract_string(j, '$."Task Info"."Executor ID"') AS executor_id, json_extract_string(j, '$."Task End Reason".Reason') AS reason,
  json_extract_string(j, '$."Task End Reason"."Class Name"') AS error_class,
  to_timestamp(json_extract(j, '$."Task Info"."Finish Time"')::BIGINT / 1000.0) AS finish_time
FROM {kept}
WHERE json_extract_string(j, '$.Event') = 'SparkListenerTaskEnd' AND json_extract(j, '$."Task Info".Failed')::BOOLEAN
""".format(kept=_KEPT_LINES_SQL)

EXECUTOR_REGISTRY_SQL = """
WITH a AS (
  SELECT app_dir, json_extract_string(j, '$."Executor ID"') AS executor_id, arg_min(j, (file = 'eventlog', file, line_no)) AS j
  FROM {kept} WHERE json_extract_string(j, '$.Event') = 'SparkListenerExecutorAdded' GROUP BY 1, 2
), t AS (
  SELECT app_dir, json_extract_string(j, '$."Task Info"."Executor ID"') AS executor_id, count(*) AS tasks
  FROM {kept} WHERE json_extract_string(j, '$.Event') = 'SparkListenerTaskEnd' GROUP BY 1, 2
)
SELECT a.app_dir, a.executor_id, json_extract_string(a.j, '$."Executor Info".Host') AS host,
  json_extract(a.j, '$."Executor Info"."Total Cores"')::INTEGER AS cores,
  to_timestamp(json_extract(a.j, '$.Timestamp')::BIGINT / 1000.0) AS added_time, coalesce(t.tasks, 0) AS tasks
FROM a LEFT JOIN t ON a.app_dir = t.app_dir AND a.executor_id = t.executor_id
""".format(kept=_KEPT_LINES_SQL)

EVENT_TYPE_COUNTS_SQL = """
WITH k AS (
  SELECT app_dir, file, line_no, json_extract_string(j, '$.Event') AS event FROM {kept}
  WHERE NOT (json_extract_string(j, '$.Event') = 'org.apache.spark.sql.execution.ui.SparkListenerSQLExecutionStart'
             AND NOT list_has_all(['Event', 'executionId', 'rootExecutionId', 'description', 'details',
                                   'physicalPlanDescription', 'sparkPlanInfo', 'time', 'modifiedConfigs', 'jobTags',
                                   'jobGroupId'], json_keys(j)))
    AND NOT (json_extract_string(j, '$.Event') = 'org.apache.spark.sql.execution.ui.SparkListenerSQLExecutionEnd'
             AND NOT list_has_all(['Event', 'executionId', 'time', 'errorMessage'], json_keys(j)))
), n AS (
  SELECT app_dir, event, row_number() OVER (PARTITION BY app_dir ORDER BY file = 'eventlog', file, line_no) AS seq FROM k
)
SELECT app_dir, event, count(*) AS events, min(seq) AS first_seq, max(seq) AS last_seq FROM n GROUP BY 1, 2
""".format(kept=_KEPT_LINES_SQL)

JOB_STAGE_MAP_SQL = """
WITH s AS (
  SELECT app_dir, json_extract(j, '$."Job ID"')::BIGINT AS job_id, arg_min(j, (file = 'eventlog', file, line_no)) AS j
  FROM {kept} WHERE json_extract_string(j, '$.Event') = 'SparkListenerJobStart' GROUP BY 1, 2
), planned AS (
  SELECT app_dir, job_id, unnest(json_extract(j, '$."Stage IDs"')::BIGINT[]) AS stage_id FROM s
), ran AS (
  SELECT DISTINCT app_dir, json_extract(j, '$."Stage ID"')::BIGINT AS stage_id FROM {kept}
  WHERE json_extract_string(j, '$.Event') = 'SparkListenerTaskEnd'
  UNION
  SELECT DISTINCT app_dir, json_extract(j, '$."Stage Info"."Stage ID"')::BIGINT FROM {kept}
  WHERE json_extract_string(j, '$.Event') = 'SparkListenerStageCompleted'
)
SELECT p.app_dir, p.job_id, p.stage_id, r.stage_id IS NOT NULL AS ran
FROM planned p LEFT JOIN ran r ON p.app_dir = r.app_dir AND p.stage_id = r.stage_id
""".format(kept=_KEPT_LINES_SQL)

SQL_EXECUTION_SUMMARY_SQL = """
WITH st AS (
  SELECT app_dir, json_extract(j, '$.executionId')::BIGINT AS execution_id, arg_min(j, (file = 'eventlog', file, line_no)) AS j
  FROM {kept} WHERE json_extract_string(j, '$.Event') = 'org.apache.spark.sql.execution.ui.SparkListenerSQLExecutionStart'
    AND list_has_all(['Event', 'executionId', 'rootExecutionId', 'description', 'details', 'physicalPlanDescription',
                      'sparkPlanInfo', 'time', 'modifiedConfigs', 'jobTags', 'jobGroupId'], json_keys(j))
  GROUP BY 1, 2
), en AS (
  SELECT app_dir, json_extract(j, '$.executionId')::BIGINT AS execution_id, arg_min(j, (file = 'eventlog', file, line_no)) AS j
  FROM {kept} WHERE json_extract_string(j, '$.Event') = 'org.apache.spark.sql.execution.ui.SparkListenerSQLExecutionEnd'
    AND list_has_all(['Event', 'executionId', 'time', 'errorMessage'], json_keys(j))
  GROUP BY 1, 2
), jobs AS (
  SELECT app_dir, sql_id, count(*) AS jobs FROM (
    SELECT app_dir, json_extract(j, '$."Job ID"')::BIGINT AS job_id,
           json_extract_string(arg_min(j, (file = 'eventlog', file, line_no)), '$.Properties."spark.sql.execution.id"')::BIGINT AS sql_id
    FROM {kept} WHERE json_extract_string(j, '$.Event') = 'SparkListenerJobStart' GROUP BY 1, 2
  ) WHERE sql_id IS NOT NULL GROUP BY 1, 2
)
SELECT st.app_dir, st.execution_id, json_extract_string(st.j, '$.description') AS description,
  to_timestamp(json_extract(st.j, '$.time')::BIGINT / 1000.0) AS start_time,
  to_timestamp(json_extract(en.j, '$.time')::BIGINT / 1000.0) AS end_time,
  json_extract(en.j, '$.time')::BIGINT - json_extract(st.j, '$.time')::BIGINT AS duration_ms,
  nullif(json_extract_string(en.j, '$.errorMessage'), '') AS error, coalesce(jobs.jobs, 0) AS jobs
FROM st LEFT JOIN en ON st.app_dir = en.app_dir AND st.execution_id = en.execution_id
LEFT JOIN jobs ON st.app_dir = jobs.app_dir AND st.execution_id = jobs.sql_id
""".format(kept=_KEPT_LINES_SQL)

APP_SUMMARY_SQL = """
WITH k AS (SELECT *, json_extract_string(j, '$.Event') AS event FROM {kept}),
folders AS (SELECT DISTINCT app_dir FROM k),
st AS (SELECT app_dir, arg_min(j, (file = 'eventlog', file, line_no)) AS j FROM k
       WHERE event = 'SparkListenerApplicationStart' GROUP BY 1),
en AS (SELECT app_dir, arg_min(j, (file = 'eventlog', file, line_no)) AS j FROM k
       WHERE event = 'SparkListenerApplicationEnd' GROUP BY 1),
js AS (SELECT DISTINCT app_dir, json_extract(j, '$."Job ID"')::BIGINT AS job_id FROM k WHERE event = 'SparkListenerJobStart'),
je AS (SELECT app_dir, json_extract(j, '$."Job ID"')::BIGINT AS job_id,
              json_extract_string(arg_min(j, (file = 'eventlog', file, line_no)), '$."Job Result".Result') AS result
       FROM k WHERE event = 'SparkListenerJobEnd' GROUP BY 1, 2),
jobs AS (SELECT js.app_dir, count(*) AS jobs, count(*) FILTER (WHERE je.result = 'JobFailed') AS failed_jobs
         FROM js LEFT JOIN je ON js.app_dir = je.app_dir AND js.job_id = je.job_id GROUP BY 1),
stages AS (SELECT app_dir, count(DISTINCT stage_id) AS stages FROM (
             SELECT app_dir, json_extract(j, '$."Stage ID"')::BIGINT AS stage_id FROM k WHERE event = 'SparkListenerTaskEnd'
             UNION ALL
             SELECT app_dir, json_extract(j, '$."Stage Info"."Stage ID"')::BIGINT FROM k WHERE event = 'SparkListenerStageCompleted')
           GROUP BY 1),
tasks AS (SELECT app_dir, count(*) AS tasks FROM k WHERE event = 'SparkListenerTaskEnd' GROUP BY 1)
SELECT f.app_dir, json_extract_string(st.j, '$."App ID"') AS app_id, json_extract_string(st.j, '$."App Name"') AS app_name,
  json_extract_string(st.j, '$.User') AS "user", to_timestamp(json_extract(st.j, '$.Timestamp')::BIGINT / 1000.0) AS start_time,
  to_timestamp(json_extract(en.j, '$.Timestamp')::BIGINT / 1000.0) AS end_time, en.j IS NOT NULL AS complete,
  coalesce(jobs.jobs, 0) AS jobs, coalesce(jobs.failed_jobs, 0) AS failed_jobs, coalesce(stages.stages, 0) AS stages,
  coalesce(tasks.tasks, 0) AS tasks
FROM folders f LEFT JOIN st ON f.app_dir = st.app_dir LEFT JOIN en ON f.app_dir = en.app_dir
LEFT JOIN jobs ON f.app_dir = jobs.app_dir LEFT JOIN stages ON f.app_dir = stages.app_dir
LEFT JOIN tasks ON f.app_dir = tasks.app_dir
""".format(kept=_KEPT_LINES_SQL)

#: Every line of the ``eventlog*`` files with its folder, reading rank and verdicts.
_CLASSIFIED_LINES_SQL = """(
  WITH l AS (
    SELECT regexp_extract(path, '^(.*)/[^/]*$', 1) AS app_dir, regexp_extract(path, '[^/]*$', 0) AS file, line_no, line,
           CASE WHEN json_valid(line) THEN line ELSE '{}' END AS j, json_valid(line) AS valid
    FROM log_lines WHERE regexp_extract(path, '[^/]*$', 0) LIKE 'eventlog%'
  ), t AS (
    SELECT *, valid AND json_type(j) = 'OBJECT' AS ok FROM l
  )
  SELECT *,
    CASE WHEN ok THEN json_extract_string(j, '$.Event') END AS event,
    row_number() OVER (PARTITION BY app_dir ORDER BY file = 'eventlog' DESC, file DESC, line_no DESC) = 1 AS is_last,
    CASE WHEN ok AND json_extract_string(j, '$.Event') = 'org.apache.spark.sql.execution.ui.SparkListenerSQLExecutionStart'
         THEN list_filter(json_keys(j), lambda x: NOT list_contains(['Event', 'executionId', 'rootExecutionId', 'description',
              'details', 'physicalPlanDescription', 'sparkPlanInfo', 'time', 'modifiedConfigs', 'jobTags', 'jobGroupId'], x))
         WHEN ok AND json_extract_string(j, '$.Event') = 'org.apache.spark.sql.execution.ui.SparkListenerSQLExecutionEnd'
         THEN list_filter(json_keys(j), lambda x: NOT list_contains(['Event', 'executionId', 'time', 'errorMessage'], x))
         ELSE [] END AS bad_members
  FROM t
)"""

EVENT_LOG_LOAD_SQL = """
WITH c AS (SELECT * FROM {classified}),
k AS (SELECT * FROM c WHERE ok AND (event LIKE 'SparkListener%' OR event LIKE 'org.apache.spark.%') AND len(bad_members) = 0)
SELECT app_dir, file, line_no, row_number() OVER (PARTITION BY app_dir ORDER BY file = 'eventlog', file, line_no) AS seq,
       event, line AS json
FROM k
""".format(classified=_CLASSIFIED_LINES_SQL)

DROPPED_EVENT_REPORT_SQL = """
WITH c AS (SELECT * FROM {classified}),
r AS (
  SELECT app_dir, 'unknown_event' AS reason, event AS name FROM c
  WHERE ok AND NOT coalesce(event LIKE 'SparkListener%' OR event LIKE 'org.apache.spark.%', false)
  UNION ALL
  SELECT app_dir, 'unknown_property', event || '.' || unnest(list_distinct(bad_members)) FROM c
  WHERE ok AND (event LIKE 'SparkListener%' OR event LIKE 'org.apache.spark.%') AND len(bad_members) > 0
  UNION ALL
  SELECT app_dir, 'truncated_last_line', file FROM c WHERE NOT ok AND is_last
)
SELECT app_dir, reason, name, count(*) AS lines FROM r GROUP BY 1, 2, 3
""".format(classified=_CLASSIFIED_LINES_SQL)

EVENT_LOG_VALIDATION_SQL = """
WITH c AS (SELECT * FROM {classified}),
folders AS (SELECT DISTINCT regexp_extract(path, '^(.*)/[^/]*$', 1) AS app_dir FROM log_lines),
v AS (
  SELECT app_dir, count(DISTINCT file) AS log_files, bool_or(file = 'eventlog') AS has_live,
         count(*) FILTER (WHERE NOT ok) AS malformed_lines, bool_or(NOT ok AND is_last) AS last_line_forgiven,
         count(*) FILTER (WHERE NOT ok AND NOT is_last) AS fatal
  FROM c GROUP BY 1
)
SELECT f.app_dir, coalesce(v.log_files, 0) AS log_files, coalesce(v.has_live, false) AS has_live,
       coalesce(v.malformed_lines, 0) AS malformed_lines, coalesce(v.last_line_forgiven, false) AS last_line_forgiven,
       coalesce(v.log_files, 0) = 0 OR coalesce(v.fatal, 0) > 0 AS load_fails
FROM folders f LEFT JOIN v ON f.app_dir = v.app_dir
""".format(classified=_CLASSIFIED_LINES_SQL)

STAGE_SKEW_REPORT_SQL = """
WITH t AS (
  SELECT app_dir, json_extract(j, '$."Stage ID"')::BIGINT AS stage_id, json_extract(j, '$."Stage Attempt ID"')::INTEGER AS attempt_id,
         json_extract(j, '$."Task Info"."Task ID"')::BIGINT AS task_id, json_extract_string(j, '$."Task Info"."Executor ID"') AS executor_id,
         coalesce(json_extract(j, '$."Task Metrics"."Executor Run Time"')::BIGINT, 0) AS run
  FROM {kept} WHERE json_extract_string(j, '$.Event') = 'SparkListenerTaskEnd'
)
SELECT app_dir, stage_id, attempt_id, count(*) AS tasks, quantile_disc(run, 0.5) AS median_run_ms, max(run) AS max_run_ms,
       CASE WHEN quantile_disc(run, 0.5) > 0 THEN max(run) / quantile_disc(run, 0.5) END AS skew,
       arg_max(task_id, (run, task_id)) AS slowest_task, arg_max(executor_id, (run, task_id)) AS slowest_executor
FROM t GROUP BY 1, 2, 3
""".format(kept=_KEPT_LINES_SQL)

SQL_EXECUTION_COST_SQL = """
WITH st AS ({stages}),
jb AS ({jobs}),
mp AS ({map}),
ex AS ({executions}),
owner AS (SELECT app_dir, stage_id, min(job_id) AS job_id FROM mp GROUP BY 1, 2),
r AS (
  SELECT jb.app_dir, jb.sql_id, 1 AS jobs, NULL AS stage_id, 0 AS tasks, 0 AS failed, 0 AS run, 0 AS rd, 0 AS wr, 0 AS ms, 0 AS ds FROM jb
  UNION ALL
  SELECT st.app_dir, jb.sql_id, 0, st.stage_id, st.tasks, st.failed, st.run, st.rd, st.wr, st.ms, st.ds
  FROM st LEFT JOIN owner o ON st.app_dir = o.app_dir AND st.stage_id = o.stage_id
  LEFT JOIN jb ON o.app_dir = jb.app_dir AND o.job_id = jb.job_id
)
SELECT r.app_dir, r.sql_id, any_value(ex.description), sum(r.jobs)::BIGINT, count(DISTINCT stage_id), sum(tasks)::BIGINT, sum(failed)::BIGINT,
       sum(run)::BIGINT, sum(rd)::BIGINT, sum(wr)::BIGINT, sum(ms)::BIGINT, sum(ds)::BIGINT
FROM r LEFT JOIN ex ON r.app_dir = ex.app_dir AND r.sql_id = ex.execution_id GROUP BY 1, 2
""".format(
    stages="SELECT * FROM (" + STAGE_SUMMARY_SQL + ") AS s(app_dir, stage_id, attempt_id, name, declared, t0, t1, tasks, failed, run, pt, pmin, pmed, pmax, rd, wr, ms, ds)",
    jobs="SELECT * FROM (" + JOB_SUMMARY_SQL + ") AS s(app_dir, job_id, t0, t1, duration, result, description, sql_id, stages)",
    map=JOB_STAGE_MAP_SQL,
    executions=SQL_EXECUTION_SUMMARY_SQL,
)

EXECUTOR_UTILIZATION_SQL = """
WITH k AS MATERIALIZED (SELECT app_dir, json_extract_string(j, '$.Event') AS event, j FROM {kept}),
r AS (SELECT app_dir, json_extract_string(j, '$."Task Info"."Executor ID"') AS id, json_extract(j, '$."Task Info"."Launch Time"')::BIGINT AS a,
        json_extract(j, '$."Task Info"."Finish Time"')::BIGINT AS b FROM k WHERE event = 'SparkListenerTaskEnd'),
runs AS (SELECT * FROM r WHERE b > a AND id IS NOT NULL),
x AS (SELECT app_dir, event, json_extract_string(j, '$."Executor ID"') AS id, json_extract(j, '$.Timestamp')::BIGINT AS t FROM k WHERE event LIKE 'SparkListenerExecutor%'),
ids AS (SELECT app_dir, id FROM runs UNION SELECT app_dir, id FROM x WHERE event = 'SparkListenerExecutorAdded' AND id IS NOT NULL),
s AS (SELECT app_dir, id,
        least((SELECT min(a) FROM runs q WHERE q.app_dir = i.app_dir AND q.id = i.id), (SELECT min(t) FROM x WHERE x.app_dir = i.app_dir AND x.id = i.id AND event LIKE '%Added')) AS a,
        coalesce((SELECT max(t) FROM x WHERE x.app_dir = i.app_dir AND x.id = i.id AND event LIKE '%Removed'), (SELECT max(b) FROM runs q WHERE q.app_dir = i.app_dir)) AS e,
        (SELECT max(b) FROM runs q WHERE q.app_dir = i.app_dir AND q.id = i.id) AS own,
        coalesce((SELECT sum(b - a) FROM runs q WHERE q.app_dir = i.app_dir AND q.id = i.id), 0) AS total FROM ids i),
p AS (SELECT app_dir, id, t, lead(t) OVER (PARTITION BY app_dir, id ORDER BY t) AS u
      FROM (SELECT app_dir, id, a AS t FROM runs UNION SELECT app_dir, id, b FROM runs)),
n AS (SELECT p.app_dir, p.id, p.t, p.u, count(*) AS running FROM p JOIN runs q ON q.app_dir = p.app_dir AND q.id = p.id AND q.a <= p.t AND q.b > p.t GROUP BY ALL),
b AS (SELECT app_dir, id, sum(u - t)::BIGINT AS busy, max(running) AS peak FROM n GROUP BY 1, 2),
f AS (SELECT s.*, greatest(e, a, own) AS z FROM s)
SELECT f.app_dir, f.id, to_timestamp(f.a / 1000.0), to_timestamp(z / 1000.0), coalesce(busy, 0), z - f.a - coalesce(busy, 0), coalesce(peak, 0), total / nullif(z - f.a, 0)
FROM f LEFT JOIN b ON b.app_dir = f.app_dir AND b.id = f.id
""".format(kept=_KEPT_LINES_SQL)

JOB_CRITICAL_PATH_SQL = f"""
WITH RECURSIVE stages(app_dir, stage_id, attempt_id, n, d, begin_, end_, t, f, r, p, p1, p2, p3, s1, s2, s3, s4) AS ({STAGE_SUMMARY_SQL}),
jobs(app_dir, job_id, submitted, c, d, r, e, x, n) AS ({JOB_SUMMARY_SQL}),
owners AS (SELECT app_dir, stage_id, min(job_id) AS job_id FROM ({JOB_STAGE_MAP_SQL}) GROUP BY 1, 2),
a AS MATERIALIZED (SELECT s.app_dir, job_id, s.stage_id, attempt_id, begin_, end_, row_number() OVER (PARTITION BY s.app_dir, job_id ORDER BY end_, s.stage_id, attempt_id) AS i
      FROM stages s JOIN owners o ON o.app_dir = s.app_dir AND o.stage_id = s.stage_id WHERE begin_ IS NOT NULL AND end_ IS NOT NULL),
prior AS MATERIALIZED (SELECT a.*, (SELECT max(b.i) FROM a b WHERE b.app_dir = a.app_dir AND b.job_id = a.job_id AND b.i < a.i AND b.end_ <= a.begin_) AS before FROM a),
chain AS (
  SELECT *, 0 AS back FROM prior WHERE i = (SELECT max(i) FROM a b WHERE b.app_dir = prior.app_dir AND b.job_id = prior.job_id)
  UNION ALL SELECT p.*, c.back + 1 FROM chain c JOIN prior p ON p.app_dir = c.app_dir AND p.job_id = c.job_id AND p.i = c.before
)
SELECT c.app_dir, c.job_id, (max(back) OVER (PARTITION BY c.app_dir, c.job_id) - back + 1)::INTEGER, stage_id, attempt_id,
  epoch_ms(begin_) - epoch_ms(coalesce(lag(end_) OVER (PARTITION BY c.app_dir, c.job_id ORDER BY back DESC), submitted)), epoch_ms(end_) - epoch_ms(begin_)
FROM chain c JOIN jobs j ON j.app_dir = c.app_dir AND j.job_id = c.job_id
"""

RUNNING_JOB_WATCH_SQL = """
WITH s AS (SELECT app_dir, json_extract(j, '$."Job ID"')::BIGINT AS job_id, json_extract(j, '$."Submission Time"')::BIGINT AS t FROM {kept} WHERE json_extract_string(j, '$.Event') = 'SparkListenerJobStart'),
e AS (SELECT app_dir, json_extract(j, '$."Job ID"')::BIGINT AS job_id, json_extract(j, '$."Completion Time"')::BIGINT AS t, json_extract_string(j, '$."Job Result".Result') AS r
      FROM {kept} WHERE json_extract_string(j, '$.Event') = 'SparkListenerJobEnd'),
w AS (SELECT least((SELECT max(t) FROM s), (SELECT max(t) FROM e)) - 10000 AS t)
SELECT s.app_dir, s.job_id, to_timestamp(s.t / 1000.0), to_timestamp(e.t / 1000.0), e.r
FROM s LEFT JOIN e ON e.app_dir = s.app_dir AND e.job_id = s.job_id AND e.t BETWEEN s.t AND s.t + 30000, w
WHERE s.t IS NOT NULL AND (e.t IS NOT NULL OR s.t + 30000 < w.t)
""".format(kept=_KEPT_LINES_SQL)
