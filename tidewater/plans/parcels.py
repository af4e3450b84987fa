"""Jobs over parcel status messages (``status_batches``).

Messages arrive in processing batches (``batch_id``).  The status fold keeps
one current row per parcel code; see :mod:`tidewater.operators.status` for
its rules.  The fold itself runs batch by batch, writing the state after each
batch; audits and back-fills of a past state use the one-pass form.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.operators.aggregates import distinct_by_key, latest_by_key
from tidewater.operators.status import (
    StatusFold,
    apply_status_batch,
    ever_delivered,
    pickup_stays,
    status_as_of,
    status_history,
    status_problems,
    status_summary,
    unnest_statuses as unnest,
)
from tidewater.session import work_dir
from tidewater.sources.tables import read_table

#: Batch after which audits and the resumed fold stop by default.
AUDIT_BATCH = 62


def _messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "status_batches")


def unnest_statuses(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per status entry with its message, batch, code and 1-based list position."""
    return unnest(_messages(spark, data_dir))


UNNEST_STATUSES_SQL = """
SELECT msg_id, batch_id, code, CAST(pos AS INTEGER) AS pos, e.status, e.date
FROM (SELECT msg_id, batch_id, code, unnest(statuses) AS e, generate_subscripts(statuses, 1) AS pos
      FROM status_batches)
"""


def latest_status_by_parcel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per code: the entry with the greatest date text (nulls lowest), then larger msg_id, later position."""
    entries = unnest(_messages(spark, data_dir)).where(F.col("code").isNotNull())
    return latest_by_key(entries, ["code"], ["date", "msg_id", "pos"], ["status", "date", "msg_id", "batch_id"])


def distinct_statuses_by_parcel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per code: the distinct status texts it ever reported (exact text)."""
    entries = unnest(_messages(spark, data_dir)).where(F.col("code").isNotNull())
    return distinct_by_key(entries, ["code"], "status", "statuses")


def status_batch_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages with null codes, empty or null lists, null statuses or dates, or non-minute dates."""
    return status_problems(_messages(spark, data_dir))


def run_fold(spark: SparkSession, messages: DataFrame, state_dir: str | None = None, through: int | None = None) -> StatusFold:
    """Run the batch-by-batch status fold into ``state_dir`` (a new folder by default)."""
    fold = StatusFold(spark, state_dir or work_dir(spark, "status-fold"))
    fold.run(messages, through=through)
    return fold


def parcel_status_fold(spark: SparkSession, data_dir: str, state_dir: str | None = None) -> DataFrame:
    """The final state after applying every batch in order from empty state (resumes in ``state_dir``)."""
    return run_fold(spark, _messages(spark, data_dir), state_dir).state()


def parcel_status_history(spark: SparkSession, data_dir: str, state_dir: str | None = None) -> DataFrame:
    """Per batch, the state rows it created (flags against the previous batch's state)."""
    return run_fold(spark, _messages(spark, data_dir), state_dir).history()


def parcel_status_changes(spark: SparkSession, data_dir: str, state_dir: str | None = None) -> DataFrame:
    """The change feed of the fold: per batch and code what was inserted, updated or deleted, for copies that follow it."""
    return run_fold(spark, _messages(spark, data_dir), state_dir).changes()


def parcel_status_fold_resume(
    spark: SparkSession, data_dir: str, stop_after: int = AUDIT_BATCH, state_dir: str | None = None
) -> DataFrame:
    """Run the fold through ``stop_after``, stop, then resume from the saved state to the last batch."""
    state_dir = state_dir or work_dir(spark, "status-fold")
    run_fold(spark, _messages(spark, data_dir), state_dir, through=stop_after)
    return run_fold(spark, _messages(spark, data_dir), state_dir).state()


def parcel_status_as_of_batch(spark: SparkSession, data_dir: str, batch: int = AUDIT_BATCH) -> DataFrame:
    """The state right after ``batch``, computed in one pass (no batch-by-batch replay)."""
    return status_as_of(_messages(spark, data_dir), through=batch)


def parcel_status_apply_batch(spark: SparkSession, data_dir: str, batch: int = AUDIT_BATCH) -> DataFrame:
    """Apply batch ``batch`` to the state as of the batch before it."""
    messages = _messages(spark, data_dir)
    prior = status_as_of(messages, through=batch - 1)
    created, carried = apply_status_batch(messages.where(F.col("batch_id") == F.lit(batch)), prior)
    return created.unionByName(carried)


def parcel_status_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per code of the final state: last pickup flags and whether any row is delivered."""
    return status_summary(status_as_of(_messages(spark, data_dir)))


def parcel_ever_delivered(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per code: whether any batch's state marked it delivered, its latest date and batch count."""
    return ever_delivered(status_history(_messages(spark, data_dir)))


_ENTRIES_SQL = """(
  SELECT msg_id, batch_id, code, pos, e.status AS status, e.date AS date
  FROM (SELECT msg_id, batch_id, code, unnest(statuses) AS e, generate_subscripts(statuses, 1) AS pos FROM status_batches)
)"""

LATEST_STATUS_BY_PARCEL_SQL = f"""
SELECT code,
  arg_max_null(status, (date IS NOT NULL, coalesce(date, ''), msg_id, pos)) AS status,
  arg_max_null(date, (date IS NOT NULL, coalesce(date, ''), msg_id, pos)) AS date,
  arg_max_null(msg_id, (date IS NOT NULL, coalesce(date, ''), msg_id, pos)) AS msg_id,
  arg_max_null(batch_id, (date IS NOT NULL, coalesce(date, ''), msg_id, pos)) AS batch_id
FROM {_ENTRIES_SQL} WHERE code IS NOT NULL GROUP BY code
"""

DISTINCT_STATUSES_BY_PARCEL_SQL = f"""
SELECT code, coalesce(list(DISTINCT status) FILTER (WHERE status IS NOT NULL), []) AS statuses
FROM {_ENTRIES_SQL} WHERE code IS NOT NULL GROUP BY code
"""

STATUS_BATCH_VALIDATION_SQL = r"""
SELECT * FROM (
  SELECT msg_id, batch_id, code,
    code IS NULL AS null_code,
    coalesce(len(statuses) = 0, true) AS no_statuses,
    coalesce(list_bool_or(list_transform(statuses, lambda x: x.status IS NULL)), false) AS null_status,
    coalesce(list_bool_or(list_transform(statuses, lambda x: x.date IS NULL)), false) AS null_date,
    coalesce(list_bool_or(list_transform(statuses, lambda x: x.date IS NOT NULL
      AND NOT regexp_full_match(x.date, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}'))), false) AS bad_date
  FROM status_batches
) WHERE null_code OR no_statuses OR null_status OR null_date OR bad_date
"""


def status_history_sql(through: int | None = None, messages: str = "status_batches") -> str:
    """DuckDB statement of every state row the fold creates, per batch (batches up to ``through``).

    ``messages`` is the relation holding the status messages.
    """
    upto = "" if through is None else f"WHERE batch_id <= {int(through)}"
    return f"""
WITH m AS (SELECT * FROM {messages} {upto}),
e AS (SELECT msg_id, batch_id, code, pos, s.status AS status, s.date AS date
      FROM (SELECT msg_id, batch_id, code, unnest(statuses) AS s, generate_subscripts(statuses, 1) AS pos FROM m)),
dec AS (SELECT batch_id, code,
          arg_max_null(status, (date IS NOT NULL, coalesce(date, ''), msg_id, pos)) AS status,
          arg_max_null(date, (date IS NOT NULL, coalesce(date, ''), msg_id, pos)) AS date
        FROM e GROUP BY batch_id, code),
present AS (SELECT DISTINCT batch_id, code FROM m WHERE code IS NOT NULL),
ev AS (SELECT p.batch_id, p.code, d.status, d.date, d.batch_id IS NOT NULL AS touched
       FROM present p LEFT JOIN dec d ON d.batch_id = p.batch_id AND d.code = p.code),
seg AS (SELECT *, sum(CASE WHEN touched THEN 0 ELSE 1 END)
                    OVER (PARTITION BY code ORDER BY batch_id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS sg FROM ev),
keyed AS (
  SELECT batch_id, code, date, touched,
    coalesce(bool_or(status = 'PDD') OVER w, false) AS pdd,
    coalesce(last_value(CASE WHEN status = 'PDD' THEN true WHEN status = 'DOR' THEN false END IGNORE NULLS) OVER w, false)
      AS currently_pdd,
    status = 'DOR' AS dor
  FROM seg
  WINDOW w AS (PARTITION BY code, sg ORDER BY batch_id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
)
SELECT batch_id, code, date, pdd, currently_pdd, dor, touched FROM keyed
UNION ALL
SELECT batch_id, code, date, coalesce(status = 'PDD', false), coalesce(status = 'PDD', false), status = 'DOR', true
FROM dec WHERE code IS NULL
"""


def status_state_sql(through: int | None = None, messages: str = "status_batches") -> str:
    """DuckDB statement of the fold's state after the batches up to ``through``."""
    return f"""
WITH h AS ({status_history_sql(through, messages)})
SELECT code, arg_max(date, batch_id) AS date, arg_max(pdd, batch_id) AS pdd,
       arg_max(currently_pdd, batch_id) AS currently_pdd, arg_max(dor, batch_id) AS dor
FROM (SELECT *, max(batch_id) OVER (PARTITION BY code) AS last_batch FROM h WHERE code IS NOT NULL)
WHERE batch_id = last_batch AND touched GROUP BY code
UNION ALL
SELECT code, date, pdd, currently_pdd, dor FROM h WHERE code IS NULL
"""


PARCEL_STATUS_HISTORY_SQL = f"""
SELECT CAST(batch_id AS INTEGER) AS batch_id, code, date, pdd, currently_pdd, dor
FROM ({status_history_sql()}) WHERE touched
"""

PARCEL_STATUS_CHANGES_SQL = f"""
WITH h AS ({status_history_sql()}),
k AS (SELECT *, lag(touched) OVER w AS had, lag((date, pdd, currently_pdd, dor)) OVER w AS old
      FROM h WHERE code IS NOT NULL WINDOW w AS (PARTITION BY code ORDER BY batch_id)),
c AS (SELECT *, CASE WHEN touched AND NOT coalesce(had, false) THEN 'insert' WHEN touched AND (date, pdd, currently_pdd, dor) IS DISTINCT FROM old THEN 'update'
                     WHEN had AND NOT touched THEN 'delete' END AS change FROM k)
SELECT CAST(batch_id AS INTEGER), code, change, if(touched, date, NULL), if(touched, pdd, NULL), if(touched, currently_pdd, NULL), if(touched, dor, NULL)
FROM c WHERE change IS NOT NULL
UNION ALL SELECT CAST(batch_id AS INTEGER), code, 'insert', date, pdd, currently_pdd, dor FROM h WHERE code IS NULL
"""

PARCEL_STATUS_STATE_SQL = status_state_sql()

PARCEL_STATUS_AS_OF_AUDIT_BATCH_SQL = status_state_sql(AUDIT_BATCH)

PARCEL_STATUS_SUMMARY_SQL = f"""
SELECT code, arg_max_null(pdd, (date IS NOT NULL, coalesce(date, ''))) AS pdd,
       arg_max_null(currently_pdd, (date IS NOT NULL, coalesce(date, ''))) AS currently_pdd,
       coalesce(bool_or(dor), false) AS dor
FROM ({PARCEL_STATUS_STATE_SQL}) GROUP BY code
"""

PARCEL_EVER_DELIVERED_SQL = f"""
SELECT code, coalesce(bool_or(dor), false) AS ever_dor, arg_max_null(date, batch_id) AS last_date,
       count(DISTINCT batch_id) AS batches
FROM ({PARCEL_STATUS_HISTORY_SQL}) WHERE code IS NOT NULL GROUP BY code
"""


def parcel_pickup_stays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each parcel's stays at pickup points with their length; open stays show what still waits there."""
    return pickup_stays(_messages(spark, data_dir))


PARCEL_PICKUP_STAYS_SQL = r"""
WITH e AS (
  SELECT code, e.status AS status, msg_id, pos,
         CASE WHEN regexp_full_match(e.date, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}') THEN try_strptime(e.date, '%Y-%m-%d %H:%M')
              WHEN regexp_full_match(e.date, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(e.date, '%Y-%m-%dT%H:%M:%S')
         END AS t
  FROM (SELECT msg_id, code, unnest(statuses) AS e, generate_subscripts(statuses, 1) AS pos FROM status_batches)
),
o AS (
  SELECT code, status, t, row_number() OVER (PARTITION BY code ORDER BY t, m) AS i
  FROM (SELECT code, status, t, min((msg_id, pos)) AS m FROM e WHERE code IS NOT NULL AND status IN ('PDD', 'DOR') AND t IS NOT NULL GROUP BY ALL)
),
starts AS (SELECT * FROM o WHERE status = 'PDD' AND NOT EXISTS (FROM o p WHERE p.code = o.code AND p.i = o.i - 1 AND p.status = 'PDD')),
stays AS (SELECT s.code, s.i, s.t, (SELECT min((d.i, d.t)) FROM o d WHERE d.code = s.code AND d.i > s.i AND d.status = 'DOR') AS d FROM starts s)
SELECT code, CAST(row_number() OVER (PARTITION BY code ORDER BY i) AS INTEGER), t, d[2], CAST(floor(epoch(d[2] - t) / 60) AS BIGINT) FROM stays
"""
