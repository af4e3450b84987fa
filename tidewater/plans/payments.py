"""Jobs over the customer registration and payment topics.

Keys are the customer key as UTF-8 text, compared exactly (``' 1000001'`` and
``'1000001'`` differ).  A registration's value is the customer's name (null
deletes it); a payment's value is a JSON object with ``customer_id`` and
``total``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.operators.records import decode_payments, decode_registrations
from tidewater.sources.tables import read_table


def _registrations(spark: SparkSession, data_dir: str) -> DataFrame:
    return decode_registrations(read_table(spark, data_dir, "customer_messages"))


def _payments(spark: SparkSession, data_dir: str, keep_value: bool = False) -> DataFrame:
    return decode_payments(read_table(spark, data_dir, "transaction_messages"), keep_value)


def decode_customer_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return _registrations(spark, data_dir)


DECODE_CUSTOMER_MESSAGES_SQL = """
SELECT "partition", "offset", "timestamp", decode(key) AS key, decode(value) AS name FROM customer_messages
"""


def decode_transaction_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return _payments(spark, data_dir).drop("timestamp")


def latest_names(registrations: DataFrame) -> DataFrame:
    """Per non-null key: the name of the latest registration (broker time, partition, offset) and the count."""
    keyed = registrations.where(F.col("key").isNotNull())
    latest = F.max_by(F.struct("name"), F.struct("timestamp", "partition", "offset"))
    return keyed.groupBy("key").agg(latest["name"].alias("name"), F.count(F.lit(1)).alias("registrations"))


def customer_latest_name(spark: SparkSession, data_dir: str) -> DataFrame:
    return latest_names(_registrations(spark, data_dir))


CUSTOMER_LATEST_NAME_SQL = """
SELECT key, arg_max_null(name, (ts, "partition", "offset")) AS name, COUNT(*) AS registrations
FROM (SELECT decode(key) AS key, decode(value) AS name, "timestamp" AS ts, "partition", "offset" FROM customer_messages)
WHERE key IS NOT NULL GROUP BY key
"""


def payment_join(registrations: DataFrame, payments: DataFrame) -> DataFrame:
    """Every registration paired with every payment of the same non-null key: ``key, name, total``.

    Decoded payments seem much smaller to the optimizer than they are, so it would send them all to
    every task.  Both sides are therefore sorted and merged, in memory that does not grow with them.
    """
    names = registrations.where(F.col("key").isNotNull()).select("key", "name")
    totals = payments.where(F.col("key").isNotNull()).select("key", "total")
    return names.join(totals.hint("merge"), "key", "inner").select("key", "name", "total")


def customer_payment_join_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    return payment_join(_registrations(spark, data_dir), _payments(spark, data_dir))


CUSTOMER_PAYMENT_JOIN_SQL = """
WITH c AS (SELECT decode(key) AS key, decode(value) AS name FROM customer_messages),
t AS (SELECT decode(key) AS key, decode(value) AS v FROM transaction_messages),
p AS (SELECT key, CASE WHEN json_valid(v) AND json_type(v) = 'OBJECT'
                        AND json_type(v, '$.total') IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT')
                       THEN CAST(json_extract(v, '$.total') AS DOUBLE) END AS total FROM t)
SELECT c.key, c.name, p.total FROM c JOIN p ON c.key = p.key
"""


def customer_payment_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per key of the joined stream: every paired total, the distinct names and the pair count.

    Both sides are reduced per key before they meet, so a key with many
    registrations and payments is never expanded into all its pairs; each
    total is repeated once per registration of its key.
    """
    regs = _registrations(spark, data_dir).where(F.col("key").isNotNull())
    pays = _payments(spark, data_dir).where(F.col("key").isNotNull())
    r = regs.groupBy("key").agg(F.count(F.lit(1)).alias("_r"), F.collect_set("name").alias("names"))
    p = pays.groupBy("key").agg(F.count(F.lit(1)).alias("_p"), F.collect_list("total").alias("_totals"))
    j = r.join(p, "key", "inner")
    return j.select(
        "key",
        F.flatten(F.array_repeat("_totals", F.col("_r").cast("int"))).alias("totals"),
        "names",
        (F.col("_r") * F.col("_p")).alias("pairs"),
    )


def unmatched_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payments whose key is null or matches no registration."""
    pays = _payments(spark, data_dir).drop("timestamp")
    keys = _registrations(spark, data_dir).where(F.col("key").isNotNull()).select("key")
    return pays.join(keys, "key", "left_anti").select("partition", "offset", "key", "customer_id", "total")


UNMATCHED_PAYMENTS_SQL = """
WITH t AS (SELECT "partition", "offset", decode(key) AS key, decode(value) AS v FROM transaction_messages),
p AS (SELECT "partition", "offset", key,
        CASE WHEN json_valid(v) AND json_type(v) = 'OBJECT' AND json_type(v, '$.customer_id') IN ('BIGINT', 'UBIGINT')
             THEN CAST(json_extract(v, '$.customer_id') AS BIGINT) END AS customer_id,
        CASE WHEN json_valid(v) AND json_type(v) = 'OBJECT'
              AND json_type(v, '$.total') IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT')
             THEN CAST(json_extract(v, '$.total') AS DOUBLE) END AS total FROM t)
SELECT * FROM p WHERE key IS NULL OR key NOT IN (SELECT decode(key) FROM customer_messages WHERE key IS NOT NULL)
"""


def payment_decode_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payments that do not decode into a customer id and a numeric total matching the key, with the reason."""
    p = _payments(spark, data_dir, keep_value=True)
    reason = (
        F.when(F.col("value").isNull(), "null_value")
        .when(~F.col("is_object"), "bad_json")
        .when(F.col("customer_id").isNull(), "no_customer_id")
        .when(F.col("total").isNull(), "no_total")
        .when(F.col("key").isNull() | (F.col("key") != F.col("customer_id").cast("string")), "key_mismatch")
    )
    return p.select("partition", "offset", "key", "value", reason.alias("reason")).where(F.col("reason").isNotNull())


def payment_join_latest_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each payment with its key's current name (payments of unknown or null keys dropped)."""
    pays = _payments(spark, data_dir).where(F.col("key").isNotNull())
    names = latest_names(_registrations(spark, data_dir)).select("key", "name")
    return pays.hint("merge").join(names, "key", "inner").select("partition", "offset", "key", "name", "total")


def customer_spend_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per registered key: current name, number of payments, those without a total, their sum and the latest one.

    Payments are summed per key before they meet the names, so each counts once however often a
    customer registered.  Keys without payments have zeros and no ``last_payment``.
    """
    zero = F.lit(0)
    paid = (
        _payments(spark, data_dir)
        .where(F.col("key").isNotNull())
        .groupBy("key")
        .agg(
            F.count(F.lit(1)).alias("payments"),
            F.count_if(F.col("total").isNull()).alias("without_total"),
            F.sum("total").alias("total_paid"),
            F.max("timestamp").alias("last_payment"),
        )
    )
    return latest_names(_registrations(spark, data_dir)).join(paid, "key", "left").select(
        "key",
        "name",
        F.coalesce("payments", zero).alias("payments"),
        F.coalesce("without_total", zero).alias("without_total"),
        F.coalesce("total_paid", F.lit(0.0)).alias("total_paid"),
        "last_payment",
    )


#: Decoded payments as a DuckDB subquery for the statements below.
_PAYMENTS_SQL = r"""(
  WITH t AS (SELECT "partition", "offset", decode(key) AS key, decode(value) AS v,
                    CASE WHEN json_valid(decode(value)) THEN decode(value) ELSE '{}' END AS j
             FROM transaction_messages)
  SELECT "partition", "offset", key,
    CASE WHEN json_valid(v) AND json_type(v) = 'OBJECT' AND json_type(j, '$.customer_id') IN ('BIGINT', 'UBIGINT')
         THEN CAST(json_extract(j, '$.customer_id') AS BIGINT) END AS customer_id,
    CASE WHEN json_valid(v) AND json_type(v) = 'OBJECT' AND json_type(j, '$.total') IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT')
         THEN CAST(json_extract(j, '$.total') AS DOUBLE) END AS total
  FROM t
)"""

DECODE_TRANSACTION_MESSAGES_SQL = f"""SELECT * FROM {_PAYMENTS_SQL}"""

PAYMENT_JOIN_LATEST_NAME_SQL = f"""
WITH n AS (
  SELECT key, arg_max_null(name, (ts, "partition", "offset")) AS name
  FROM (SELECT decode(key) AS key, decode(value) AS name, "timestamp" AS ts, "partition", "offset" FROM customer_messages)
  WHERE key IS NOT NULL GROUP BY key
)
SELECT p."partition", p."offset", p.key, n.name, p.total FROM {_PAYMENTS_SQL} p JOIN n ON p.key = n.key
"""

CUSTOMER_SPEND_SUMMARY_SQL = f"""
WITH n AS ({CUSTOMER_LATEST_NAME_SQL}),
p AS (
  SELECT decode(m.key) AS key, count(*) AS payments, max(m."timestamp") AS last_payment
  FROM transaction_messages m WHERE m.key IS NOT NULL GROUP BY 1
),
t AS (SELECT key, count(*) FILTER (WHERE total IS NULL) AS without_total, sum(total) AS total_paid FROM {_PAYMENTS_SQL} GROUP BY key)
SELECT n.key, n.name, coalesce(p.payments, 0), coalesce(t.without_total, 0), coalesce(t.total_paid, 0), p.last_payment
FROM n LEFT JOIN p ON n.key = p.key LEFT JOIN t ON n.key = t.key
"""

CUSTOMER_PAYMENT_HISTORY_SQL = f"""
WITH c AS (SELECT decode(key) AS key, decode(value) AS name FROM customer_messages),
j AS (SELECT c.key, c.name, p.total FROM c JOIN {_PAYMENTS_SQL} p ON c.key = p.key)
SELECT key, coalesce(list(total) FILTER (WHERE total IS NOT NULL), []) AS totals,
       coalesce(list(DISTINCT name) FILTER (WHERE name IS NOT NULL), []) AS names, count(*) AS pairs
FROM j GROUP BY key
"""

PAYMENT_DECODE_QUARANTINE_SQL = r"""
WITH t AS (SELECT "partition", "offset", decode(key) AS key, decode(value) AS v,
                  CASE WHEN json_valid(decode(value)) THEN decode(value) ELSE '{}' END AS j
           FROM transaction_messages),
d AS (
  SELECT "partition", "offset", key, v, json_valid(v) AND json_type(j) = 'OBJECT' AS is_object,
    CASE WHEN json_type(j, '$.customer_id') IN ('BIGINT', 'UBIGINT') THEN CAST(json_extract(j, '$.customer_id') AS BIGINT) END AS customer_id,
    CASE WHEN json_type(j, '$.total') IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT') THEN CAST(json_extract(j, '$.total') AS DOUBLE) END AS total
  FROM t
)
SELECT * FROM (
  SELECT "partition", "offset", key, v AS value,
    CASE WHEN v IS NULL THEN 'null_value' WHEN NOT is_object THEN 'bad_json' WHEN customer_id IS NULL THEN 'no_customer_id'
         WHEN total IS NULL THEN 'no_total' WHEN key IS NULL OR key <> CAST(customer_id AS VARCHAR) THEN 'key_mismatch' END AS reason
  FROM d
) WHERE reason IS NOT NULL
"""
