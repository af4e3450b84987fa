import json

import pytest

from tests.helpers import rows, tuples
from tidewater.operators import eventlog as el

APP = "spark-events/app-1"


def _line(event, **fields):
    return json.dumps({"Event": event, **fields})


def _lines(spark, files):
    data = [(f"{APP}/{name}", i + 1, text) for name, lines in files.items() for i, text in enumerate(lines)]
    return spark.createDataFrame(data, "path string, line_no long, line string")


def _task(stage, task, executor, run, peak, failed=False, gc=None):
    metrics = {"Executor Run Time": run, "Peak Execution Memory": peak}
    if gc is not None:
        metrics["JVM GC Time"] = gc
    return _line(
        "SparkListenerTaskEnd",
        **{
            "Stage ID": stage,
            "Stage Attempt ID": 0,
            "Task End Reason": {"Reason": "ExceptionFailure" if failed else "Success"},
            "Task Info": {"Task ID": task, "Attempt": 0, "Executor ID": executor, "Launch Time": 1000 + task,
                          "Finish Time": 2000 + task, "Failed": failed},
            "Task Metrics": metrics,
        },
    )


# Made-up event-log lines for the test; the live file ends in a cut-off line.
FILES = {
    "eventlog-2022-12-28--03-15.gz": [
        _line("SparkListenerApplicationStart", **{"App Name": "app one", "App ID": "app-1", "Timestamp": 0, "User": "u"}),
        _line("SparkListenerJobStart", **{"Job ID": 0, "Submission Time": 1000, "Stage IDs": [0, 1],
                                          "Properties": {"spark.job.description": "d", "spark.sql.execution.id": "7"}}),
    ],
    "eventlog-2022-12-28--02-17.gz": [_line("SparkListenerLogStart", **{"Spark Version": "x"})],
    "eventlog": [
        _task(0, 1, "1", 10, 5),
        _task(0, 2, "2", 30, 7, failed=True, gc=3),
        _task(0, 3, "1", 20, 6),
        _line("com.example.Custom", x=1),
        _line("com.example.Custom", x=2),
        _line("org.apache.spark.sql.execution.ui.SparkListenerSQLExecutionStart", executionId=7, description="q", time=900),
        _line("org.apache.spark.sql.execution.ui.SparkListenerSQLExecutionStart", executionId=8, time=5, **{"Client Tag": "t", "Other": 1}),
        _line("org.apache.spark.sql.execution.ui.SparkListenerSQLExecutionEnd", executionId=7, time=3000, errorMessage=""),
        _line("SparkListenerJobEnd", **{"Job ID": 0, "Completion Time": 2500, "Job Result": {"Result": "JobSucceeded"}}),
        '{"Event": "SparkListenerTaskEnd", "Stage',
    ],
    "notes.txt": ["not a log"],
}


def test_file_order(spark):
    got = rows(el.file_order(_lines(spark, FILES)))
    assert got == tuples(
        [(APP, "eventlog-2022-12-28--02-17.gz", 1, 1), (APP, "eventlog-2022-12-28--03-15.gz", 2, 2), (APP, "eventlog", 3, 10)]
    )


def test_load_and_report(spark):
    lines = _lines(spark, FILES)
    events = el.load_events(lines)
    got = events.select("file", "line_no", "seq", "event").orderBy("seq").collect()
    assert [r.seq for r in got] == list(range(1, len(got) + 1))
    assert [r.event for r in got][:3] == ["SparkListenerLogStart", "SparkListenerApplicationStart", "SparkListenerJobStart"]
    assert len(got) == 1 + 2 + 3 + 1 + 1 + 1
    report = rows(el.dropped_events(lines))
    start = "org.apache.spark.sql.execution.ui.SparkListenerSQLExecutionStart"
    assert report == tuples(
        [
            (APP, "unknown_event", "com.example.Custom", 2),
            (APP, "unknown_property", start + ".Client Tag", 1),
            (APP, "unknown_property", start + ".Other", 1),
            (APP, "truncated_last_line", "eventlog", 1),
        ]
    )
    check = el.validate(lines).collect()[0]
    assert (check.log_files, check.has_live, check.malformed_lines, check.last_line_forgiven, check.load_fails) == (
        3, True, 1, True, False,
    )


def test_summaries(spark):
    events = el.checked_lines(_lines(spark, FILES))
    stages = el.stage_summary(events).collect()
    assert len(stages) == 1
    s = stages[0]
    assert (s.tasks, s.failed_tasks, s.run_time_ms, s.peak_total, s.peak_min, s.peak_median, s.peak_max) == (3, 1, 60, 18, 5, 6, 7)
    ex = {r.executor_id: (r.tasks, r.failed_tasks, r.run_time_ms, r.gc_time_ms) for r in el.executor_summary(events).collect()}
    assert ex == {"1": (2, 0, 30, 0), "2": (1, 1, 30, 3)}
    jobs = el.job_summary(events).collect()
    assert [(j.job_id, j.duration_ms, j.result, j.description, j.sql_execution_id, j.stages) for j in jobs] == [
        (0, 1500, "JobSucceeded", "d", 7, 2)
    ]
    sql = el.sql_summary(events, el.job_summary(events)).collect()
    assert [(r.execution_id, r.duration_ms, r.error, r.jobs) for r in sql] == [(7, 2100, None, 1)]
    stage_map = rows(el.job_stage_map(events, el.stage_summary(events)))
    assert stage_map == tuples([(APP, 0, 0, True), (APP, 0, 1, False)])
    app = el.app_summary(events, el.job_summary(events), el.stage_summary(events)).collect()[0]
    assert (app.app_id, app.app_name, app.complete, app.jobs, app.stages, app.tasks) == ("app-1", "app one", False, 1, 1, 3)
    q = el.stage_task_quantiles(events).collect()[0]
    assert (q.tasks, q.p50) == (3, 20)


def test_malformed_line_before_the_end_fails(spark):
    bad = dict(FILES)
    bad["eventlog"] = ['{"Event": "Spark'] + FILES["eventlog"][:-1]
    with pytest.raises(el.EventLogError):
        el.load_events(_lines(spark, bad))


def test_folder_without_logs_fails(spark):
    with pytest.raises(el.EventLogError):
        el.load_events(_lines(spark, {"notes.txt": ["x"]}))


def test_row_numbering_spans_chunks(spark):
    from tidewater.operators.numbering import number_rows

    df = spark.range(1, 2001).selectExpr("id % 3 AS g", "id AS pos")
    out = number_rows(df, ["g"], [], "pos", "n", chunk_rows=64).collect()
    by_group = {}
    for r in out:
        by_group.setdefault(r.g, []).append((r.pos, r.n))
    for g, pairs in by_group.items():
        pairs.sort()
        assert [n for _, n in pairs] == list(range(1, len(pairs) + 1))


def test_read_event_log_folders(spark, tmp_path):
    import gzip

    from tidewater.sources.eventlogs import read_event_logs

    app = tmp_path / "logs" / "app-1"
    app.mkdir(parents=True)
    for name, lines in FILES.items():
        text = "\n".join(lines) + "\n"
        if name.endswith(".gz"):
            with gzip.open(app / name, "wt", encoding="utf-8") as f:
                f.write(text)
        else:
            (app / name).write_text(text, encoding="utf-8")
    lines = read_event_logs(spark, str(tmp_path / "logs"))
    got = {(r.path.rsplit("/", 1)[1], r.line_no): r.line for r in lines.collect()}
    want = {(n, i + 1): t for n, ls in FILES.items() if n.startswith("eventlog") for i, t in enumerate(ls)}
    assert got == want
    events = el.load_events(lines).orderBy("seq").collect()
    assert [r.event for r in events][:2] == ["SparkListenerLogStart", "SparkListenerApplicationStart"]


def test_numbered_files_are_read_by_number(spark, tmp_path):
    import gzip

    import zstandard

    from tidewater.sources.eventlogs import read_event_logs

    app = tmp_path / "logs 1+1" / "eventlog_v2_app-7"
    app.mkdir(parents=True)
    (app / "appstatus_app-7").write_text("")
    # Made-up events, one a file: the file's number.
    for n, pack in ((1, zstandard.compress), (2, gzip.compress), (10, bytes)):
        suffix = {1: ".zstd", 2: ".gz", 10: ""}[n]
        (app / f"events_{n}_app-7{suffix}").write_bytes(pack((_line("SparkListenerLogStart", n=n) + "\n").encode()))
    got = el.load_events(read_event_logs(spark, str(tmp_path))).orderBy("seq").collect()
    assert [(r.file, r.seq, json.loads(r.json)["n"]) for r in got] == [(f"events_{n}_app-7", i, n) for i, n in ((1, 1), (2, 2), (3, 10))]
    assert got[0].app_dir.endswith("/logs 1+1/eventlog_v2_app-7")
    (tmp_path / "eventlog_v2_app-8").mkdir()
    (tmp_path / "eventlog_v2_app-8" / "appstatus_app-8").write_text("x")
    with pytest.raises(el.EventLogError, match="app-8"):
        read_event_logs(spark, str(tmp_path))


def test_a_log_that_spark_wrote(spark, tmp_path):
    import subprocess
    import sys

    from tidewater.sources.eventlogs import read_event_logs

    program = """
import sys
from tidewater.session import build_session
conf = {"spark.eventLog.enabled": "true", "spark.eventLog.dir": sys.argv[1]}
spark = build_session("logged", master="local[1]", shuffle_partitions=1, conf=conf)
spark.range(10).selectExpr("sum(id)").collect()
spark.stop()
"""
    subprocess.run([sys.executable, "-c", program, tmp_path.as_uri()], check=True)
    events = el.checked_lines(read_event_logs(spark, str(tmp_path)))
    jobs = el.job_summary(events)
    assert {j.result for j in jobs.collect()} == {"JobSucceeded"}
    app = el.app_summary(events, jobs, el.stage_summary(events)).collect()[0]
    assert (app.app_name, app.complete, app.jobs > 0, app.tasks > 0) == ("logged", True, True, True)


def test_read_event_logs_without_logs_fails(spark, tmp_path):
    from tidewater.sources.eventlogs import read_event_logs

    (tmp_path / "app").mkdir()
    (tmp_path / "app" / "notes.txt").write_text("x")
    with pytest.raises(el.EventLogError):
        read_event_logs(spark, str(tmp_path))


def test_quantiles_within_rank_tolerance(spark):
    import random

    rnd = random.Random(11)
    runs = [rnd.choice([rnd.randrange(0, 50), rnd.randrange(0, 5000)]) for _ in range(1500)]
    # Made-up task ends of one stage attempt, plus a live file holding only the start line.
    files = {"eventlog": [_line("SparkListenerLogStart")] + [_task(3, i, "1", r, 0) for i, r in enumerate(runs)]}
    q = el.stage_task_quantiles(el.checked_lines(_lines(spark, files))).collect()[0]
    ordered = sorted(runs)
    n = len(ordered)
    assert q.tasks == n
    for p, value in ((0.25, q.p25), (0.5, q.p50), (0.75, q.p75), (0.95, q.p95)):
        ranks = [i + 1 for i, v in enumerate(ordered) if v == value]
        assert ranks, value
        assert any(abs(r - p * n) <= 0.01 * n + 1 for r in ranks)


def test_stage_skew(spark):
    # Made-up task ends: one slow task on executor 9.
    files = {"eventlog": [_task(5, i, "1", 10, 0) for i in range(5)] + [_task(5, 99, "9", 200, 0)]}
    r = el.stage_skew(el.checked_lines(_lines(spark, files))).collect()[0]
    assert (r.tasks, r.median_run_ms, r.max_run_ms, r.skew, r.slowest_task, r.slowest_executor) == (6, 10, 200, 20.0, 99, "9")
