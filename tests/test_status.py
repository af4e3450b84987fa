import random

import pytest
from pyspark.sql import functions as F

from tests.helpers import rows, tuples
from tidewater.operators.status import (
    STATE_SCHEMA,
    StatusFold,
    apply_status_batch,
    status_as_of,
    status_history,
    status_summary,
)

MSG = "msg_id long, batch_id int, code string, statuses array<struct<status:string,date:string>>"


def _apply(spark, state, batch_rows):
    batch = spark.createDataFrame(batch_rows, MSG)
    created, carried = apply_status_batch(batch, state)
    # Small test states are rebuilt from their rows so each batch starts from a short plan.
    return spark.createDataFrame(created.unionByName(carried).collect(), STATE_SCHEMA)


D = "2022-12-06 "


def _example_state(spark):
    """The three batches of the parcel example, checked after each batch; returns the final state."""
    empty = spark.createDataFrame([], STATE_SCHEMA)
    s1 = _apply(spark, empty, [(1, 1, "001", [("PDD", D + "12:00")])])
    assert rows(s1) == tuples([("001", D + "12:00", True, True, False)])
    s2 = _apply(spark, s1, [(2, 2, "001", [("PDD", D + "12:00"), ("DOR", D + "13:00")])])
    assert rows(s2) == tuples([("001", D + "13:00", True, False, True)])
    s3 = _apply(spark, s2, [(3, 3, "002", [("PDD", D + "12:00")])])
    assert rows(s3) == tuples([("001", D + "13:00", True, False, True), ("002", D + "12:00", True, True, False)])
    return s3


def test_example_batches_and_summary(spark):
    summary = status_summary(_example_state(spark))
    assert rows(summary) == tuples([("001", True, False, True), ("002", True, True, False)])


@pytest.mark.parametrize(
    "statuses, code, want",
    [
        ([("PDD", D + "12:00"), ("DOR", D + "13:00")], "003", ("003", D + "13:00", False, False, True)),
        ([("PDD", D + "14:00")], "001", ("001", D + "14:00", True, True, False)),
        ([("OTHER", D + "14:00")], "002", ("002", D + "14:00", True, True, False)),
        ([(None, D + "14:00")], "002", ("002", D + "14:00", True, True, None)),
        ([("DOR", D + "09:00")], "002", ("002", D + "09:00", True, False, True)),
        ([], "002", None),
        ([("DOR", D + "14:00"), ("PDD", D + "14:00")], "002", ("002", D + "14:00", True, True, False)),
    ],
)
def test_edge_cases(spark, statuses, code, want):
    s3 = _example_state(spark)
    out = _apply(spark, s3, [(9, 4, code, statuses)])
    got = [tuple(r) for r in out.collect() if r.code == code]
    assert got == ([want] if want else [])


def _model(batches):
    """A plain Python model of the fold: the state after each batch, as a list of rows."""
    state = {}
    nulls = []
    history = []
    for b in sorted(batches):
        msgs = batches[b]
        entries = {}
        named = set()
        for msg_id, code, statuses in msgs:
            if code is not None:
                named.add(code)
            for pos, e in enumerate(statuses or []):
                status, date = e if e is not None else (None, None)
                key = ((date is not None, date or ""), msg_id, pos)
                if code not in entries or key > entries[code][0]:
                    entries[code] = (key, status, date)
        created = {}
        for code, (_, status, date) in entries.items():
            prior = state.get(code) if code is not None else None
            ppdd, pcp = (prior[1], prior[2]) if prior else (False, False)
            pdd = True if status == "PDD" else ppdd
            cp = True if status == "PDD" else (False if status == "DOR" else pcp)
            dor = None if status is None else status == "DOR"
            created[code] = (date, pdd, cp, dor)
            history.append((b, code, date, pdd, cp, dor))
        for code in named:
            state.pop(code, None)
        for code, row in created.items():
            if code is None:
                nulls.append((None, *row))
            else:
                state[code] = row
    final = [(c, *r) for c, r in state.items()] + nulls
    return final, history


def _random_batches(seed):
    rnd = random.Random(seed)
    codes = ["a", "b", "c", None]
    stats = ["PDD", "DOR", "OTHER", "pdd", None]
    dates = [None, "2022-12-01 10:00", "2022-12-01 11:00", "2022-12-02 09:00", "2022-12-01T10:00:00"]
    batches = {}
    mid = 0
    for b in range(1, 9):
        msgs = []
        for _ in range(rnd.randrange(0, 5)):
            mid += 1
            kind = rnd.random()
            if kind < 0.1:
                statuses = None
            elif kind < 0.2:
                statuses = []
            else:
                statuses = [None if rnd.random() < 0.05 else (rnd.choice(stats), rnd.choice(dates)) for _ in range(rnd.randrange(1, 4))]
            msgs.append((mid, rnd.choice(codes), statuses))
        batches[b] = msgs
    return batches


@pytest.mark.parametrize("seed", [1, 2, 3, 4, 5])
def test_fold_forms_match_python_model(spark, seed, tmp_path, monkeypatch):
    monkeypatch.setattr("tidewater.operators.status.LEAST_COMPACTED", seed)  # so that states are built from snapshots and changes
    batches = _random_batches(seed)
    flat = [(m, b, c, s) for b, ms in batches.items() for m, c, s in ms]
    df = spark.createDataFrame(flat, MSG)
    final, history = _model(batches)
    assert rows(status_as_of(df)) == tuples(final)
    assert rows(status_history(df)) == tuples(history)
    fold = StatusFold(spark, str(tmp_path / "fold"))
    fold.run(df)
    assert rows(fold.state()) == tuples(final)
    assert rows(fold.history()) == tuples(history)
    copy, nulls = {}, []  # a copy that only follows the changes
    for r in sorted(fold.changes().collect(), key=lambda r: r.batch_id):
        row = (r.code, r.date, r.pdd, r.currently_pdd, r.dor)
        if r.code is None:
            assert r.change == "insert"
            nulls.append(row)
            continue
        assert r.change == ("insert" if r.code not in copy else "delete" if r.pdd is None else "update") and row != copy.get(r.code)
        copy[r.code] = row
        if r.change == "delete":
            del copy[r.code]
    assert tuples([*copy.values(), *nulls]) == tuples(final)


def test_fold_resume_and_closed_form_agree_on_table(spark, sf001, tmp_path):
    # The first thirty batches of the table keep the batch-by-batch run short.
    msgs = spark.read.parquet(f"{sf001}/status_batches.parquet").where("batch_id <= 30")
    ids = sorted(r[0] for r in msgs.select("batch_id").distinct().collect())
    cut = ids[len(ids) // 2]
    fold = StatusFold(spark, str(tmp_path / "fold"))
    assert fold.run(msgs, through=cut) == cut
    resumed = StatusFold(spark, str(tmp_path / "fold"))
    assert resumed.run(msgs) == ids[-1]
    assert rows(resumed.state()) == rows(status_as_of(msgs))
    assert rows(resumed.history()) == rows(status_history(msgs))
    assert rows(resumed.state(cut)) == rows(status_as_of(msgs, cut))


def test_fold_run_again_applies_batches_added_since(spark, sf001):
    from tidewater.operators.status import StatusFold
    from tidewater.session import work_dir

    msgs = spark.read.parquet(f"{sf001}/status_batches.parquet").where("batch_id between 6 and 11")
    fold = StatusFold(spark, work_dir(spark, "test-added-batches"))
    assert fold.run(msgs.where("batch_id <= 8")) == 8
    assert fold.run(msgs) == 11
    assert rows(fold.state()) == rows(status_as_of(msgs))
    late = msgs.limit(1).withColumn("batch_id", F.lit(2))
    with pytest.raises(ValueError, match="in order"):
        fold.run(msgs.unionByName(late))


def test_a_step_writes_only_the_codes_of_its_batch(spark, tmp_path):
    messages = [(i, 1, f"c{i}", [("PDD", "2022-12-01 10:00")]) for i in range(500)] + [(900, 2, "c7", [("DOR", "2022-12-02 10:00")]), (901, 2, "c8", [])]
    fold = StatusFold(spark, str(tmp_path / "fold"))
    fold.run(spark.createDataFrame(messages, MSG))
    second = spark.read.parquet(str(tmp_path / "fold/changes/step=2"))
    assert rows(second.select("code", "change", "dor")) == tuples([("c7", "update", True), ("c8", "delete", None)])
    assert fold.state().count() == 499


def test_change_feed_matches_sql(spark, data_root):
    import duckdb

    from tidewater.plans import parcels

    con = duckdb.connect()
    con.execute(f"CREATE VIEW status_batches AS FROM '{data_root}/odd/status_batches.parquet' WHERE batch_id <= 25")
    fold = parcels.run_fold(spark, spark.read.parquet(f"{data_root}/odd/status_batches.parquet"), through=25)
    assert rows(fold.changes()) == tuples(con.execute(parcels.PARCEL_STATUS_CHANGES_SQL).fetchall())


def test_dates_with_a_line_feed_are_not_in_minute_format(spark):
    from tidewater.operators.status import status_problems

    df = spark.createDataFrame([(1, 1, "a", [("PDD", "2022-12-01 10:00\n")]), (2, 1, "a", [("PDD", "2022-12-01 10:00")])], MSG)
    assert [r.msg_id for r in status_problems(df).where("bad_date").collect()] == [1]
