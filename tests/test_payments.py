from pyspark.sql import functions as F

from tests.helpers import rows, tuples
from tidewater.operators.records import decode_payments, decode_registrations
from tidewater.plans.payments import customer_payment_join_batch, latest_names, payment_join, payment_join_latest_name


def _msgs(spark, data):
    return spark.createDataFrame(data, "partition int, offset long, timestamp timestamp, key binary, value binary")


def test_keyed_join_of_messages(spark):
    import datetime as dt

    t = dt.datetime(2022, 12, 1)
    # Made-up registrations and payments for the test.
    regs = _msgs(spark, [(0, 1, t, b"1", b"Customer One"), (0, 2, t, b" 1", b"Other"), (0, 3, t, None, b"x"), (0, 4, t, b"2", None)])
    pays = _msgs(
        spark,
        [
            (0, 1, t, b"1", b'{"customer_id": 1,\n "total": 200.0}'),
            (0, 2, t, b"1", b'{"customer_id": 1, "total": 105}'),
            (0, 3, t, b"2", b'{"customer_id": 2, "total": "12.50"}'),
            (0, 4, t, b"3", b'{"customer_id": 3, "total": 1}'),
            (0, 5, t, None, b'{"customer_id": 1, "total": 1}'),
        ],
    )
    got = rows(payment_join(decode_registrations(regs), decode_payments(pays)))
    assert got == tuples([("1", "Customer One", 200.0), ("1", "Customer One", 105.0), ("2", None, None)])


def test_latest_name_ties_and_deletions(spark):
    import datetime as dt

    t = dt.datetime(2022, 12, 1)
    regs = _msgs(
        spark,
        [(0, 1, t, b"1", b"a"), (1, 0, t, b"1", b"b"), (0, 2, t, b"2", b"c"), (0, 3, t + dt.timedelta(seconds=1), b"2", None)],
    )
    got = rows(latest_names(decode_registrations(regs)))
    assert got == tuples([("1", "b", 2), ("2", None, 2)])


def test_payment_quarantine_reasons(spark, tmp_path):
    import datetime as dt

    from tidewater.plans.payments import payment_decode_quarantine

    t = dt.datetime(2022, 12, 1)
    # Made-up payment messages for the test, one per problem plus a clean one.
    values = [
        (b"1", None),
        (b"1", b'{"customer_id": 1, "total":'),
        (b"1", b"[1, 2]"),
        (b"1", b'{"total": 5}'),
        (b"1", b'{"customer_id": 1, "total": "12.50"}'),
        (b" 1", b'{"customer_id": 1, "total": 5}'),
        (None, b'{"customer_id": 1, "total": 5}'),
        (b"1", b'{"customer_id": 1,\n "total": 105}'),
    ]
    rows_in = [(k, v, "payments.transactions", 0, i, t, 0) for i, (k, v) in enumerate(values)]
    df = spark.createDataFrame(
        rows_in, "key binary, value binary, topic string, partition int, offset long, timestamp timestamp, timestampType int"
    )
    df.write.parquet(str(tmp_path / "transaction_messages.parquet"))
    got = {r.offset: r.reason for r in payment_decode_quarantine(spark, str(tmp_path)).collect()}
    assert got == {0: "null_value", 1: "bad_json", 2: "bad_json", 3: "no_customer_id", 4: "no_total", 5: "key_mismatch", 6: "key_mismatch"}


def test_last_of_repeated_members_counts(spark):
    from pyspark.sql import functions as F

    from tidewater.functions.json import json_number, with_json_object

    # Made-up values: a repeated member is valid JSON, text after the object is not.
    texts = ['{"customer_id":1,"total":2,"total":3}', '{"total":4} x', '{"total":5', '[{"total":6}]']
    parsed = with_json_object(spark.createDataFrame([(t,) for t in texts], "t string"), F.col("t"), "v")
    assert [r[0] for r in parsed.select(json_number(F.col("v"), "$.total")).collect()] == [3.0, None, None, None]


def test_payments_are_not_sent_whole_to_every_task(spark, tmp_path):
    # Made-up messages, several times as large as what may be sent to every task.
    key = F.col("id").cast("string").cast("binary")
    head = [F.lit(0).alias("partition"), F.col("id").alias("offset"), F.lit(None).cast("timestamp").alias("timestamp"), key.alias("key")]
    total = F.concat(F.lit('{"customer_id": '), F.col("id"), F.lit(', "total": 1.5}')).cast("binary")
    spark.range(20000).select(*head, total.alias("value")).write.parquet(f"{tmp_path}/transaction_messages.parquet")
    spark.range(20000).select(*head, F.lit("n" * 50).cast("binary").alias("value")).write.parquet(f"{tmp_path}/customer_messages.parquet")
    old = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "50000")
    try:
        for job in (customer_payment_join_batch, payment_join_latest_name):
            joined = job(spark, str(tmp_path))
            assert joined.count() == 20000
            assert "Broadcast" not in joined._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", old)
