"""Parcel status tracking: applying batches of status messages to a per-parcel state table.

A message carries a parcel ``code`` and a list of ``(status, date)`` entries.
Within one batch only a code's *decisive* entry counts: the one with the
greatest date text (null dates lowest), ties going to the larger ``msg_id`` and
then the later list position.  With the prior flags of the code (false when
it has none) the new state row is:

* ``date``          - the decisive date (a stale date still wins);
* ``pdd``           - true on a pickup status, else the prior value;
* ``currently_pdd`` - true on pickup, false on delivery, else the prior value;
* ``dor``           - whether the status is delivery (null for a null status).

A code that appears in a batch only with empty or null lists is deleted;
codes not in the batch carry forward.  Null codes never match the state, so
each batch with null-code entries adds one more null-code row.

Two ways compute the same states:

* :class:`StatusFold` applies batches one at a time, writing the state after
  each batch as a table and reading only the previous one;
* :func:`status_history` computes every batch's new rows in one pass with
  window functions, for audits and back-fills over many batches.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidewater import fs
from tidewater.functions.flags import latch, toggle
from tidewater.operators.joins import attach_state, untouched

#: Status that marks a parcel as being at a pickup point.
PICKUP = "PDD"
#: Status that marks a parcel as delivered.
DELIVERED = "DOR"
#: Dates the fold expects: ``YYYY-MM-DD HH:MM``.
MINUTE_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}\z"

#: Steps that a new snapshot of the state takes in, at least.
LEAST_COMPACTED = 16

STATE_SCHEMA = T.StructType(
    [
        T.StructField("code", T.StringType()),
        T.StructField("date", T.StringType()),
        T.StructField("pdd", T.BooleanType()),
        T.StructField("currently_pdd", T.BooleanType()),
        T.StructField("dor", T.BooleanType()),
    ]
)
STATE_COLUMNS = [f.name for f in STATE_SCHEMA.fields]


def unnest_statuses(messages: DataFrame) -> DataFrame:
    """One row per list entry: ``msg_id, batch_id, code, pos`` (1-based), ``status, date``.

    Empty and null lists give no row; a null entry gives null status and date.
    """
    return messages.select(
        "msg_id", "batch_id", "code", F.posexplode("statuses").alias("_pos", "_entry")
    ).select(
        "msg_id",
        "batch_id",
        "code",
        (F.col("_pos") + 1).cast("int").alias("pos"),
        F.col("_entry.status").alias("status"),
        F.col("_entry.date").alias("date"),
    )


def _decisive(entry_present: Column | None = None) -> Column:
    """Aggregate: the decisive ``struct(status, date)`` of the group's entries."""
    value = F.struct("status", "date")
    order = F.struct("date", "msg_id", "pos")
    if entry_present is not None:
        value, order = F.when(entry_present, value), F.when(entry_present, order)
    return F.max_by(value, order)


def decisive_statuses(entries: DataFrame, keys: list[str]) -> DataFrame:
    """Per key, the decisive entry's ``status`` and ``date``."""
    return entries.groupBy(*keys).agg(_decisive().alias("_s")).select(*keys, "_s.status", "_s.date")


def _transition(status: Column, date: Column, prior_pdd: Column, prior_cp: Column) -> list[Column]:
    return [
        date.alias("date"),
        latch(prior_pdd, status == F.lit(PICKUP)).alias("pdd"),
        toggle(prior_cp, status == F.lit(PICKUP), status == F.lit(DELIVERED)).alias("currently_pdd"),
        (status == F.lit(DELIVERED)).alias("dor"),
    ]


def apply_status_batch(batch: DataFrame, state: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Apply one batch of messages to ``state``; returns ``(created, carried)``.

    ``created`` holds the new rows of the codes the batch touched, ``carried``
    the prior rows of codes the batch did not name.  Their union is the next
    state.  The batch is first reduced to one decisive entry per code, so the
    join with the state sees one row per touched code.
    """
    decisive = decisive_statuses(unnest_statuses(batch), ["code"])
    prior = state.select(
        "code", F.col("pdd").alias("_prior_pdd"), F.col("currently_pdd").alias("_prior_cp")
    )
    joined = attach_state(decisive, prior, ["code"])
    created = joined.select(
        "code",
        *_transition(
            F.col("status"),
            F.col("date"),
            F.coalesce(F.col("_prior_pdd"), F.lit(False)),
            F.coalesce(F.col("_prior_cp"), F.lit(False)),
        ),
    )
    named = batch.select("code").where(F.col("code").isNotNull())
    carried = untouched(state, named, ["code"]).select(*STATE_COLUMNS)
    return created, carried


def _named_codes(messages: DataFrame, keys: list[str]) -> DataFrame:
    """Per key the decisive ``status`` and ``date``, and whether there was any entry (``_touched``); without one the code is deleted."""
    entries = messages.select("msg_id", *keys, F.posexplode_outer("statuses").alias("pos", "_entry"))
    entries = entries.select("msg_id", *keys, "pos", F.col("_entry.status").alias("status"), F.col("_entry.date").alias("date"))
    reduced = entries.groupBy(*keys).agg(_decisive(F.col("pos").isNotNull()).alias("_s"), F.count("pos").alias("_entries"))
    return reduced.select(*keys, "_s.status", "_s.date", (F.col("_entries") > 0).alias("_touched"))


def status_changes(batch: DataFrame, state: DataFrame) -> DataFrame:
    """What one batch of messages does to ``state``: the next rows of the codes it names, with ``change``.

    ``change`` is "insert", "update", "delete" (the other columns are null then) or "same" for a row
    that is written again unchanged.  Rows of a null code are inserted by every batch anew.
    """
    row = F.struct(*STATE_COLUMNS[1:])
    joined = _named_codes(batch, ["code"]).join(state.select("code", row.alias("_old")), "code", "left")
    prior = lambda flag: F.coalesce(F.col(f"_old.{flag}"), F.lit(False))
    new = F.when(F.col("_touched"), F.struct(*_transition(F.col("status"), F.col("date"), prior("pdd"), prior("currently_pdd"))))
    change = (
        F.when(F.col("_new").isNull(), "delete")
        .when(F.col("_old").isNull(), "insert")
        .when(F.col("_old").eqNullSafe(F.col("_new")), "same")
        .otherwise("update")
    )
    both = joined.select("code", "_old", new.alias("_new")).where("_old is not null or _new is not null")
    return both.select("code", *[F.col(f"_new.{c}").alias(c) for c in STATE_COLUMNS[1:]], change.alias("change"))


def status_history(messages: DataFrame, through: int | None = None, with_deletions: bool = False) -> DataFrame:
    """Every state row the fold creates, per ``batch_id``, computed in one pass.

    Per (batch, code) the batch is reduced to its decisive entry, or marked as
    a deletion when the code came only with empty lists.  A deletion starts a
    new segment of the code's history; within a segment ``pdd`` is whether any
    decisive status so far was a pickup and ``currently_pdd`` the last pickup
    or delivery seen.  Each code holds at most one row per batch, so the
    per-code windows stay small however busy a parcel is.
    """
    if through is not None:
        messages = messages.where(F.col("batch_id") <= F.lit(through))
    per_batch = _named_codes(messages, ["batch_id", "code"])

    keyed = per_batch.where(F.col("code").isNotNull())
    by_code = Window.partitionBy("code").orderBy("batch_id")
    keyed = keyed.withColumn(
        "_segment", F.sum(F.when(F.col("_touched"), 0).otherwise(1)).over(by_code.rowsBetween(Window.unboundedPreceding, 0))
    )
    seg = Window.partitionBy("code", "_segment").orderBy("batch_id").rowsBetween(Window.unboundedPreceding, 0)
    status = F.col("status")
    pickup_or_delivery = F.when(status == F.lit(PICKUP), True).when(status == F.lit(DELIVERED), False)
    keyed = keyed.select(
        "batch_id",
        "code",
        "_touched",
        "date",
        F.coalesce(F.bool_or(status == F.lit(PICKUP)).over(seg), F.lit(False)).alias("pdd"),
        F.coalesce(F.last(pickup_or_delivery, ignorenulls=True).over(seg), F.lit(False)).alias("currently_pdd"),
        (status == F.lit(DELIVERED)).alias("dor"),
    )
    if not with_deletions:
        keyed = keyed.where("_touched")

    nulls = per_batch.where(F.col("code").isNull() & F.col("_touched")).select(
        "batch_id", "code", F.lit(True).alias("_touched"), *_transition(status, F.col("date"), F.lit(False), F.lit(False))
    )
    out = keyed.unionByName(nulls)
    cols = ["batch_id", *STATE_COLUMNS] + (["_touched"] if with_deletions else [])
    return out.select(*cols)


def status_as_of(messages: DataFrame, through: int | None = None) -> DataFrame:
    """The state after every batch up to ``through`` (all when None), in one pass."""
    hist = status_history(messages, through, with_deletions=True)
    keyed = hist.where(F.col("code").isNotNull())
    last = (
        keyed.groupBy("code")
        .agg(F.max_by(F.struct("_touched", "date", "pdd", "currently_pdd", "dor"), F.col("batch_id")).alias("_r"))
        .where("_r._touched")
        .select("code", "_r.date", "_r.pdd", "_r.currently_pdd", "_r.dor")
    )
    nulls = hist.where(F.col("code").isNull()).select(*STATE_COLUMNS)
    return last.unionByName(nulls)


def status_summary(state: DataFrame) -> DataFrame:
    """Per code (null included): the flags of its row with the greatest date, and whether any row is delivered."""
    return state.groupBy("code").agg(
        F.max_by(F.struct("pdd", "currently_pdd"), F.struct("date")).alias("_last"),
        F.coalesce(F.bool_or("dor"), F.lit(False)).alias("dor"),
    ).select("code", "_last.pdd", "_last.currently_pdd", "dor")


def ever_delivered(history: DataFrame) -> DataFrame:
    """Per non-null code of a status history: ever delivered, date of the latest batch's row, batches."""
    return (
        history.where(F.col("code").isNotNull())
        .groupBy("code")
        .agg(
            F.coalesce(F.bool_or("dor"), F.lit(False)).alias("ever_dor"),
            F.max_by("date", "batch_id").alias("last_date"),
            F.countDistinct("batch_id").alias("batches"),
        )
    )


def status_problems(messages: DataFrame) -> DataFrame:
    """Messages the fold treats specially, with one flag per kind of problem."""
    entries = F.col("statuses")
    flags = messages.select(
        "msg_id",
        "batch_id",
        "code",
        F.col("code").isNull().alias("null_code"),
        (entries.isNull() | (F.size(entries) == 0)).alias("no_statuses"),
        F.coalesce(F.exists(entries, lambda e: e["status"].isNull()), F.lit(False)).alias("null_status"),
        F.coalesce(F.exists(entries, lambda e: e["date"].isNull()), F.lit(False)).alias("null_date"),
        F.coalesce(
            F.exists(entries, lambda e: e["date"].isNotNull() & ~e["date"].rlike(MINUTE_DATE)), F.lit(False)
        ).alias("bad_date"),
    )
    return flags.where("null_code OR no_statuses OR null_status OR null_date OR bad_date")


class StatusFold:
    """Applies status batches strictly in order and keeps the state as a log of changes.

    Layout under ``state_dir``::

        input/batch_id=<b>/   messages, laid out by batch once per run
        changes/step=<n>/     the rows of the codes that step n named, with the kind of ``change``
        snapshots/step=<n>/   the whole state after step n, for some steps
        commits/<n>           marker written once step n's changes are complete

    A step writes only the codes of its batch.  Its prior state is the last snapshot and the
    changes since.  A new snapshot is written when these have grown to the size of the last one
    (and to ``LEAST_COMPACTED`` steps), so that all snapshots together take no more than a small
    multiple of the changes.  A step
    whose marker is missing is redone from scratch on restart, and redoing a step gives the same
    changes, which makes the fold safe to resume and to retry.
    """

    _STORED = T.StructType([*STATE_SCHEMA.fields, T.StructField("change", T.StringType())])

    def __init__(self, spark: SparkSession, state_dir: str):
        self.spark = spark
        self.root = state_dir.rstrip("/")

    # -- bookkeeping -------------------------------------------------------
    def committed_steps(self) -> list[int]:
        return sorted(int(n) for n in fs.list_names(self.spark, f"{self.root}/commits") if n.isdigit())

    def _path(self, kind: str, step: int) -> str:
        return f"{self.root}/{kind}/step={step}"

    def _snapshot(self, step: int) -> int | None:
        """The last complete snapshot up to ``step``."""
        found = (int(n.removeprefix("step=")) for n in fs.list_names(self.spark, f"{self.root}/snapshots"))
        for n in sorted((n for n in found if n <= step), reverse=True):
            if fs.exists(self.spark, f"{self._path('snapshots', n)}/_SUCCESS"):
                return n
        return None

    def _logged(self, steps: list[int]) -> DataFrame:
        """The stored changes of ``steps`` with the number of their ``step``."""
        if not steps:
            return self.spark.createDataFrame([], self._STORED).withColumn("step", F.lit(0))
        step = F.regexp_extract(F.col("_metadata.file_path"), r"/step=(\d+)/", 1).cast("int")
        rows = self.spark.read.schema(self._STORED).parquet(*[self._path("changes", s) for s in steps])
        return rows.select("*", step.alias("step"))

    def _since(self, step: int) -> tuple[int | None, list[int]]:
        """The snapshot that the state after ``step`` builds on, and the committed steps after it."""
        base = self._snapshot(step)
        return base, [s for s in self.committed_steps() if s <= step and (base is None or s > base)]

    def state(self, step: int | None = None) -> DataFrame:
        """The state after ``step`` (the last committed step when None; empty before any)."""
        if step is None:
            steps = self.committed_steps()
            if not steps:
                return self.spark.createDataFrame([], STATE_SCHEMA)
            step = steps[-1]
        return self._built(*self._since(step))

    def _built(self, base: int | None, later: list[int], codes: DataFrame | None = None) -> DataFrame:
        """The state made up of a snapshot and later steps, or its rows of some ``codes`` only."""
        rows = self._logged(later)
        if base is not None:
            whole = self.spark.read.schema(STATE_SCHEMA).parquet(self._path("snapshots", base))
            rows = rows.unionByName(whole.withColumns({"change": F.lit("same"), "step": F.lit(base)})) if later else whole
        keyed = rows.where(F.col("code").isNotNull()) if codes is None else rows.join(codes, "code", "left_semi")
        if later:
            value = F.struct("change", *STATE_COLUMNS[1:])
            latest = keyed.groupBy("code").agg(F.max_by(value, F.col("step")).alias("_r")).where(F.col("_r.change") != "delete")
            keyed = latest.select("code", *[F.col(f"_r.{c}").alias(c) for c in STATE_COLUMNS[1:]])
        return keyed if codes is not None else keyed.unionByName(rows.where(F.col("code").isNull()).select(*STATE_COLUMNS))

    def history(self) -> DataFrame:
        """Rows each committed step created, with the step number as ``batch_id``."""
        rows = self._logged(self.committed_steps()).where(F.col("change") != "delete")
        return rows.select(F.col("step").alias("batch_id"), *STATE_COLUMNS)

    def changes(self) -> DataFrame:
        """What each committed step inserted, updated or deleted, with the step number as ``batch_id``."""
        rows = self._logged(self.committed_steps()).where(F.col("change") != "same")
        return rows.select(F.col("step").alias("batch_id"), "code", "change", *STATE_COLUMNS[1:])

    # -- work --------------------------------------------------------------
    def step(self, batch: DataFrame, step: int, prior_step: int | None = -1) -> None:
        """Apply one batch as step ``step`` on top of the last committed step before it.

        ``prior_step`` names that step when the caller already knows it
        (``None`` for the empty start); by default the commit markers decide.
        """
        if prior_step == -1:
            earlier = [s for s in self.committed_steps() if s < step]
            prior_step = earlier[-1] if earlier else None
        base, later = (None, []) if prior_step is None else self._since(prior_step)
        prior = self._built(base, later, batch.select("code"))
        status_changes(batch, prior).write.mode("overwrite").parquet(self._path("changes", step))
        fs.touch(self.spark, f"{self.root}/commits/{step}", str(step))
        self._compact(step, base, [*later, step])

    def _compact(self, step: int, base: int | None, later: list[int]) -> None:
        size = lambda kind, s: fs.size_bytes(self.spark, self._path(kind, s))
        if len(later) < LEAST_COMPACTED:
            return
        if base is None or sum(size("changes", s) for s in later) >= size("snapshots", base):
            self._built(base, later).write.mode("overwrite").parquet(self._path("snapshots", step))

    def load(self, state: DataFrame, step: int) -> None:
        """Take a state worked out elsewhere as the one after ``step``, for later steps to go on from.

        Only a fold without steps takes one in; one that holds ``step`` already keeps what it has, so
        that a restart may call this again.  The loaded state is no change: history and change feed
        begin with the step after it.
        """
        done = self.committed_steps()
        if step in done:
            return
        if done:
            raise ValueError(f"the fold has steps of its own (the last is {done[-1]}); load a state into an empty folder")
        state.select(*STATE_COLUMNS).write.mode("overwrite").parquet(self._path("snapshots", step))
        self.spark.createDataFrame([], self._STORED).write.mode("overwrite").parquet(self._path("changes", step))
        fs.touch(self.spark, f"{self.root}/commits/{step}", str(step))

    def run(self, messages: DataFrame, through: int | None = None) -> int | None:
        """Apply every batch of ``messages`` after the last committed one, up to ``through``.

        Messages may hold batches that earlier runs did not have; they are added to the laid-out input.
        Returns the last committed batch id.  Batch ids are applied in ascending
        order; the distinct ids are the only thing brought to the driver.
        """
        landing, prefix = f"{self.root}/input", "batch_id="
        names = [n.removeprefix(prefix) for n in fs.list_names(self.spark, landing)]
        known = [int(n) for n in names if n.lstrip("-").isdigit()]
        new = fs.land_new_keys(self.spark, messages.where("batch_id is not null"), "batch_id", landing, known)
        ids = sorted([*known, *new])
        message_schema = messages.drop("batch_id").schema
        done = self.committed_steps()
        last = done[-1] if done else None
        if last is not None and new and new[0] < last:
            raise ValueError(f"batch {new[0]} came after batch {last} was applied; batches must come in order")
        for b in ids:
            if through is not None and b > through:
                break
            if last is not None and b <= last:
                continue
            batch = self.spark.read.schema(message_schema).parquet(f"{landing}/{prefix}{b}").withColumn("batch_id", F.lit(b))
            self.step(batch, b, prior_step=last)
            last = b
        return last


def pickup_stays(messages: DataFrame) -> DataFrame:
    """Every stay of a parcel at a pickup point: ``code, stay, start_time, end_time, minutes``.

    A stay starts at a ``PDD`` status when none is open and ends at the next ``DOR``; the last two
    columns are null while it is open.  Dates are UTC, ``YYYY-MM-DD HH:MM`` or ``YYYY-MM-DDTHH:MM:SS``;
    entries with other or impossible dates do not count.  Repeated reports of a status and time are
    merged before the shuffle, so a code is ordered over at most two entries for each instant.
    """
    date = F.col("date")
    text = F.when(date.rlike(MINUTE_DATE), F.concat(date, F.lit(":00Z"))).when(
        date.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}\z"), F.concat(date, F.lit("Z"))
    )
    entries = (
        unnest_statuses(messages)
        .where(F.col("code").isNotNull() & F.col("status").isin("PDD", "DOR"))
        .withColumn("time", text.try_cast("timestamp"))
        .where(F.col("time").isNotNull())
        .groupBy("code", "status", "time")
        .agg(F.min(F.struct("msg_id", "pos")).alias("first"))
    )
    in_order = Window.partitionBy("code").orderBy("time", "first")
    # only changes matter: a PDD while a stay is open and a DOR while none is are left out
    before = F.coalesce(F.lag("status").over(in_order), F.lit("DOR"))
    changes = entries.withColumn("before", before).where(F.col("status") != F.col("before"))
    stays = changes.withColumn("end_time", F.lead("time").over(in_order)).where(F.col("status") == "PDD")
    return stays.select(
        "code",
        F.row_number().over(in_order).cast("int").alias("stay"),
        F.col("time").alias("start_time"),
        "end_time",
        F.floor((F.unix_seconds("end_time") - F.unix_seconds("time")) / 60).alias("minutes"),
    )
