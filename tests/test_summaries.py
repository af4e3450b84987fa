"""Stored summaries: what they answer stays within its stated error, for any choice of them."""

import bisect
import datetime as dt
import random

from tests.test_eventlog import _line, _lines
from tests.test_sql import _duck
from tidewater.operators import eventlog as el
from tidewater.operators.activity import active_counts, silences, store_active_days
from tidewater.operators.task_times import store_task_times, task_times
from tidewater.operators.utilization import executor_utilization
from tidewater.plans import meters


def _task(stage, launch, finish, run, executor="1"):
    info = {"Task ID": launch, "Executor ID": executor, "Launch Time": launch, "Finish Time": finish}
    metrics = {} if run is None else {"Executor Run Time": run}
    return _line("SparkListenerTaskEnd", **{"Stage ID": stage, "Stage Attempt ID": 0, "Task Info": info, "Task Metrics": metrics})


def test_task_times_are_kept_per_application(spark, tmp_path):
    draw, store, known = random.Random(1), str(tmp_path / "store"), {}
    for app in ("a", "b"):  # made-up logs of two applications, stored one after the other
        known[app] = [draw.choice([None, draw.randint(0, 10**6), 7]) for _ in range(3000)]
        start = _line("SparkListenerJobStart", **{"Job ID": 0, "Stage IDs": [0], "Properties": {"spark.job.description": "nightly"}})
        lines = [start, *(_task(0, i, i + 1, run) for i, run in enumerate(known[app])), _task(5, 1, 2, 40)]
        events = el.checked_lines(_lines(spark, {"eventlog": lines}).selectExpr(f"'logs/{app}/eventlog' as path", "line_no", "line"))
        store_task_times(events, store)
    for chosen in (None, ["logs/b"]):
        times = sorted(t or 0 for a, ts in known.items() if not chosen or f"logs/{a}" in chosen for t in ts)
        got = {r.workload: r for r in task_times(spark, store, chosen).collect()}
        own, n = got["nightly"], len(times)
        assert (own.applications, own.tasks, own.longest_ms) == (n // 3000, n, times[-1])
        for q, value in ((0.5, own.p50), (0.95, own.p95), (0.99, own.p99)):
            first, last = bisect.bisect_left(times, value) + 1, bisect.bisect_right(times, value)
            assert value in times and first - 0.01 * n - 1 <= q * n <= last + 0.01 * n + 1
        assert (got[None].tasks, got[None].p50) == (n // 3000, 40)


def test_active_meters_are_near_the_exact_counts(spark, sf01):
    exact = {r[0]: r[1:] for r in _duck(sf01).execute(meters.ACTIVE_METERS_SQL).fetchall()}
    got = {r.day: tuple(r)[1:] for r in meters.active_meters(spark, sf01).collect()}
    assert set(got) == set(exact)
    assert all(abs(a - b) <= -(-b // 20) for day in exact for a, b in zip(got[day], exact[day]))


def test_days_may_be_stored_in_parts_and_gaps_keep_their_place(spark, tmp_path):
    day, path = lambda d: dt.date(2023, 1, d), str(tmp_path / "days")
    for part in ([(day(1), "a"), (day(1), "b")], [(day(1), "b"), (day(8), "c")], [(day(9), "a")]):
        store_active_days(spark.createDataFrame(part, "day date, id string"), path)
    assert {tuple(r) for r in active_counts(spark, path).collect()} == {(day(1), 2, 2, 2), (day(8), 1, 1, 3), (day(9), 2 - 1, 2, 3)}


def test_silences_at_their_limits(spark):
    seen = [("a", 0), ("a", 86_400), ("a", 172_801), ("b", 172_801), ("b", 172_801), ("c", 172_800)]
    df = spark.createDataFrame(seen, "id string, second long")
    now = (172_800 + 86_400) * 1_000_000
    found = lambda micros: {(r.id, r.last_heard.timestamp(), r.heard_again and r.heard_again.timestamp(), r.hours) for r in silences(df, micros).collect()}
    assert found(now) == {("a", 86_400, 172_801, 24)}  # exactly a day is no silence
    assert found(now + 1) == {("a", 86_400, 172_801, 24), ("c", 172_800, None, 24)}


def test_utilization_carries_tasks_over_time_ranges(spark):
    runs = [(0, 2500), (100, 200), (200, 300), (4000, 4000), (9000, 9010)]  # the third starts as the second ends; the fourth has no length
    lines = [_line("SparkListenerExecutorAdded", **{"Executor ID": e, "Timestamp": 50}) for e in "12"] + [_task(0, a, b, 1) for a, b in runs]
    events = el.checked_lines(_lines(spark, {"eventlog": lines}))
    for width in (10, 1000, 10**7):
        got = {r.executor_id: (r.busy_ms, r.idle_ms, r.peak_tasks, r.mean_tasks) for r in executor_utilization(events, width).collect()}
        assert got == {"1": (2510, 6500, 2, 2710 / 9010), "2": (0, 8960, 0, 0.0)}
