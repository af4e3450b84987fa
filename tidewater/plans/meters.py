"""Jobs over the meter readings topic (``meter_records``).

Each record's value is the text ``id,v,second``.  Decoding is lenient: a
record never fails a job, bad tokens become nulls and can be set aside for
inspection.  Meter ids are compared exactly as sent (case, spaces, accents).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tidewater.functions.decode import utf8
from tidewater.functions.time import floor_div
from tidewater.operators.activity import active_counts, silences, store_active_days
from tidewater.operators.aggregates import FoldAggregate, collect_by_key, distinct_by_key, latest_by_key
from tidewater.operators.records import decode_readings
from tidewater.session import work_dir
from tidewater.sources.tables import read_table
from tidewater.streaming.sinks import materialize

#: Event-time lateness the running history tolerates.
LATENESS_SECONDS = 10


def _records(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "meter_records")


def decode_meter_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every record as ``partition, offset, id, v, second, event_time``."""
    return decode_readings(_records(spark, data_dir))


DECODE_METER_RECORDS_SQL = r"""
WITH t AS (
  SELECT "partition", "offset", string_split(decode(value), ',') AS tok FROM meter_records
), p AS (
  SELECT "partition", "offset", tok[1] AS id, trim(tok[2]) AS t2, trim(tok[3]) AS t3 FROM t
), d AS (
  SELECT "partition", "offset", id,
    CASE WHEN regexp_full_match(t2, '[+-]?[0-9]+(\.[0-9]+)?')
         THEN TRY_CAST(regexp_extract(t2, '^([+-]?[0-9]+)', 1) AS INTEGER) END AS v,
    CASE WHEN regexp_full_match(t3, '[+-]?[0-9]+(\.[0-9]+)?')
         THEN TRY_CAST(regexp_extract(t3, '^([+-]?[0-9]+)', 1) AS BIGINT) END AS second
  FROM p
)
SELECT "partition", "offset", id, v, second, to_timestamp(second) AS event_time FROM d
"""


def meter_record_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records that do not decode into a complete reading, with the first reason that applies."""
    records = _records(spark, data_dir)
    decoded = decode_readings(records.select("partition", "offset", "value", utf8("value").alias("text")), keep=("partition", "offset", "text"))
    reason = (
        F.when(F.col("text").isNull(), "null_value")
        .when(F.col("id") == F.lit(""), "no_id")
        .when(F.col("v").isNull(), "bad_v")
        .when(F.col("second").isNull(), "bad_second")
    )
    return decoded.select("partition", "offset", F.col("text").alias("value"), reason.alias("reason")).where(
        F.col("reason").isNotNull()
    )


METER_RECORD_QUARANTINE_SQL = r"""
WITH d AS (""" + DECODE_METER_RECORDS_SQL + r"""), r AS (
  SELECT d."partition", d."offset", decode(m.value) AS value,
    CASE WHEN m.value IS NULL THEN 'null_value' WHEN d.id = '' THEN 'no_id'
         WHEN d.v IS NULL THEN 'bad_v' WHEN d.second IS NULL THEN 'bad_second' END AS reason
  FROM d JOIN meter_records m ON m."partition" = d."partition" AND m."offset" = d."offset"
)
SELECT * FROM r WHERE reason IS NOT NULL
"""


def history_lists(decoded: DataFrame) -> DataFrame:
    """Per id of decoded readings: every non-null ``v`` and ``second``, duplicates kept, lists unaligned."""
    return collect_by_key(decoded, ["id"], {"vs": "v", "seconds": "second"})


def meter_value_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per meter id (null and '' included): every non-null reading and event second, duplicates kept."""
    return history_lists(decode_meter_records(spark, data_dir))


def meter_distinct_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per meter id: the distinct non-null readings."""
    return distinct_by_key(decode_meter_records(spark, data_dir), ["id"], "v", "values")


def meter_latest_reading(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per meter id: the record with the greatest event second (ties: later append, partition, offset)."""
    records = _records(spark, data_dir)
    decoded = decode_readings(records, keep=("partition", "offset", "timestamp")).where(
        F.col("id").isNotNull() & F.col("second").isNotNull()
    )
    return latest_by_key(
        decoded,
        ["id"],
        ["second", "timestamp", "partition", "offset"],
        ["v", "second", "event_time", "partition", "offset"],
    )


def late_readings_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per meter id: readings appended more than the lateness tolerance after their event time."""
    decoded = decode_readings(_records(spark, data_dir), keep=("timestamp",))
    # in whole seconds, as microseconds overflow for the earliest event times; event times have no fraction
    delay, fraction = F.unix_seconds("timestamp") - F.unix_seconds("event_time"), F.date_format("timestamp", "SSSSSS") != "000000"
    late = decoded.withColumn("_delay", delay).where((F.col("_delay") > LATENESS_SECONDS) | ((F.col("_delay") == LATENESS_SECONDS) & fraction))
    return late.groupBy("id").agg(
        F.count(F.lit(1)).alias("late_records"),
        F.max("_delay").alias("max_delay_seconds"),
    )


def meter_silences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every span of more than a day in which a meter sent no reading; meters that are still silent have no end."""
    records = _records(spark, data_dir)
    now = records.agg(F.unix_micros(F.max("timestamp"))).first()[0]
    seen = decode_readings(records, keep=()).where("id is not null and second >= 0").select("id", "second")
    return silences(seen, now or 0)


def active_meters(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    """About how many different meters reported per day, week and four weeks, from daily summaries kept in the new folder ``store``."""
    store = store or work_dir(spark, "active-meters")
    seen = decode_readings(_records(spark, data_dir), keep=("timestamp",)).where("id <> ''")
    utc_day = F.date_add(F.lit("1970-01-01").cast("date"), floor_div(F.unix_seconds("timestamp"), 86_400).cast("int"))
    store_active_days(seen.select(utc_day.alias("day"), "id"), store)
    return active_counts(spark, store, "meters")


def materialize_decoded_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode every record, keep none (``noop`` sink), and report how many rows were computed."""
    seen = Observation("decoded")
    decoded = decode_meter_records(spark, data_dir).observe(seen, F.count(F.lit(1)).alias("records"))
    materialize(decoded)
    return spark.createDataFrame([(int(seen.get["records"]),)], "records bigint")


#: Phases of the demonstration aggregate, constants that ignore the input: initialize 0, update 1, merge 2, evaluate 3.
CONSTANT_PHASES = (0, 1, 2, 3)


def _constant_fold(struct: bool) -> FoldAggregate:
    def val(n: int):
        lit = F.lit(n).cast("long")
        return F.struct(lit.alias("id")) if struct else lit

    init, upd, mrg, fin = CONSTANT_PHASES
    return FoldAggregate(
        initial=val(init),
        update=lambda b, x: val(upd),
        merge=lambda a, b: val(mrg),
        finish=lambda b: val(fin),
    )


def _by_offset_parity(spark: SparkSession, data_dir: str, struct: bool) -> DataFrame:
    records = _records(spark, data_dir).select((F.col("offset") % 2).alias("gid"), "offset")
    return _constant_fold(struct).apply(records, ["gid"], "offset", "agg")


def custom_aggregate_long_buffer(spark: SparkSession, data_dir: str) -> DataFrame:
    """The four-phase demonstration aggregate with a long buffer, per ``offset % 2``: always 3.

    Its phases are constants, so it shows the initialize / update / merge /
    evaluate contract itself: the result is 3 however the rows are split.
    """
    return _by_offset_parity(spark, data_dir, struct=False)


def custom_aggregate_struct_buffer(spark: SparkSession, data_dir: str) -> DataFrame:
    """The same aggregate with a struct buffer ``{id}``: always ``{id: 3}``."""
    return _by_offset_parity(spark, data_dir, struct=True)


CUSTOM_AGGREGATE_LONG_BUFFER_SQL = """
SELECT DISTINCT "offset" % 2 AS gid, CAST(3 AS BIGINT) AS agg FROM meter_records
"""

def sum_count_fold() -> FoldAggregate:
    """Sum and count of readings as a four-phase fold with a ``(total, n)`` buffer."""
    return FoldAggregate(
        initial=F.struct(F.lit(0).cast("long").alias("total"), F.lit(0).cast("long").alias("n")),
        update=lambda b, x: F.when(x.isNull(), b).otherwise(
            F.struct((b["total"] + x).alias("total"), (b["n"] + F.lit(1)).alias("n"))
        ),
        merge=lambda a, b: F.struct((a["total"] + b["total"]).alias("total"), (a["n"] + b["n"]).alias("n")),
    )


def user_fold_sum_count_by_meter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per meter id: sum (as a long) and count of non-null readings, by the four-phase fold."""
    decoded = decode_meter_records(spark, data_dir).select("id", F.col("v").cast("long").alias("v"))
    folded = sum_count_fold().apply(decoded, ["id"], "v", "_buf")
    return folded.select("id", F.col("_buf.total").alias("total"), F.col("_buf.n").alias("n"))


USER_FOLD_SUM_COUNT_BY_METER_SQL = r"""
WITH d AS (""" + DECODE_METER_RECORDS_SQL + r""")
SELECT id, CAST(COALESCE(SUM(v), 0) AS BIGINT) AS total, CAST(COUNT(v) AS BIGINT) AS n FROM d GROUP BY id
"""


#: Decoded readings with the broker timestamp, as a DuckDB subquery for the statements below.
_DECODED_WITH_TIME_SQL = r"""(
  WITH t AS (SELECT "partition", "offset", "timestamp" AS ts, string_split(decode(value), ',') AS tok FROM meter_records),
  p AS (SELECT "partition", "offset", ts, tok[1] AS id, trim(tok[2]) AS t2, trim(tok[3]) AS t3 FROM t)
  SELECT "partition", "offset", ts, id,
    CASE WHEN regexp_full_match(t2, '[+-]?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(regexp_extract(t2, '^([+-]?[0-9]+)', 1) AS INTEGER) END AS v,
    CASE WHEN regexp_full_match(t3, '[+-]?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(regexp_extract(t3, '^([+-]?[0-9]+)', 1) AS BIGINT) END AS second
  FROM p
)"""

METER_VALUE_LISTS_SQL = f"""
SELECT id, coalesce(list(v) FILTER (WHERE v IS NOT NULL), []) AS vs,
       coalesce(list(second) FILTER (WHERE second IS NOT NULL), []) AS seconds
FROM {_DECODED_WITH_TIME_SQL} GROUP BY id
"""

METER_HISTORY_FROM_SPLIT_SQL = f"""
SELECT id, coalesce(list(v) FILTER (WHERE v IS NOT NULL), []) AS vs,
       coalesce(list(second) FILTER (WHERE second IS NOT NULL), []) AS seconds
FROM {_DECODED_WITH_TIME_SQL} WHERE ts >= TIMESTAMPTZ '2022-12-16 00:00:00+00' GROUP BY id
"""

METER_DISTINCT_VALUES_SQL = f"""
SELECT id, coalesce(list(DISTINCT v) FILTER (WHERE v IS NOT NULL), []) AS "values" FROM {_DECODED_WITH_TIME_SQL} GROUP BY id
"""

METER_LATEST_READING_SQL = f"""
SELECT id, arg_max_null(v, (second, ts, "partition", "offset")) AS v, max(second) AS second,
       to_timestamp(max(second)) AS event_time,
       arg_max_null("partition", (second, ts, "partition", "offset")) AS "partition",
       arg_max_null("offset", (second, ts, "partition", "offset")) AS "offset"
FROM {_DECODED_WITH_TIME_SQL} WHERE id IS NOT NULL AND second IS NOT NULL GROUP BY id
"""

LATE_READINGS_REPORT_SQL = f"""
SELECT id, count(*) AS late_records,
       CAST(max(floor((epoch_us(ts) - second * 1000000) / 1000000)) AS BIGINT) AS max_delay_seconds
FROM {_DECODED_WITH_TIME_SQL}
WHERE second IS NOT NULL AND epoch_us(ts) - second * 1000000 > 10000000 GROUP BY id
"""

METER_HISTORY_BY_HOUR_SQL = f"""
WITH d AS (
  SELECT *, time_bucket(INTERVAL 1 HOUR, ts, TIMESTAMPTZ '1970-01-01 00:00:00+00') AS trigger_hour FROM {_DECODED_WITH_TIME_SQL}
), touched AS (SELECT DISTINCT trigger_hour, id FROM d)
SELECT t.trigger_hour, t.id,
       coalesce(list(d.v) FILTER (WHERE d.v IS NOT NULL), []) AS vs,
       coalesce(list(d.second) FILTER (WHERE d.second IS NOT NULL), []) AS seconds
FROM touched t JOIN d ON d.id IS NOT DISTINCT FROM t.id AND d.trigger_hour <= t.trigger_hour
GROUP BY t.trigger_hour, t.id
"""

CUSTOM_AGGREGATE_STRUCT_BUFFER_SQL = """
SELECT DISTINCT "offset" % 2 AS gid, {'id': CAST(3 AS BIGINT)} AS agg FROM meter_records
"""

MATERIALIZE_DECODED_READINGS_SQL = """
SELECT count(*) AS records FROM meter_records
"""

METER_HOURLY_READINGS_SQL = f"""
WITH d AS (SELECT id, v, second FROM {_DECODED_WITH_TIME_SQL} WHERE second >= 0)
SELECT id, to_timestamp(second // 3600 * 3600) AS hour, count(*), count(v), coalesce(sum(v), 0)::BIGINT, min(v), max(v)
FROM d WHERE (second // 3600 + 1) * 3600 <= (SELECT max(second) FROM d) - 10 GROUP BY 1, 2
"""

METER_SILENCES_SQL = f"""
WITH d AS (SELECT DISTINCT id, second FROM {_DECODED_WITH_TIME_SQL} WHERE id IS NOT NULL AND second >= 0),
n AS (SELECT epoch_us(max("timestamp")) AS now FROM meter_records),
g AS (SELECT id, second, lead(second) OVER (PARTITION BY id ORDER BY second) AS next FROM d)
SELECT id, to_timestamp(second), to_timestamp(next), (coalesce(next, now // 1000000) - second) // 3600 FROM g, n
WHERE next - second > 86400 OR next IS NULL AND now - second * 1000000 > 86400000000
"""

#: Exact counts; the job's may differ from them by the error of its summaries.
ACTIVE_METERS_SQL = f"""
WITH d AS (SELECT DISTINCT id, CAST(ts AT TIME ZONE 'UTC' AS DATE) AS day FROM {_DECODED_WITH_TIME_SQL} WHERE id <> ''),
days AS (SELECT DISTINCT day FROM d)
SELECT t.day, count(DISTINCT id) FILTER (WHERE d.day = t.day), count(DISTINCT id) FILTER (WHERE d.day > t.day - 7), count(DISTINCT id)
FROM days t JOIN d ON d.day BETWEEN t.day - 27 AND t.day GROUP BY 1
"""
