from pyspark.sql import functions as F

from tidewater.functions.decode import lenient_integer
from tidewater.functions.json import json_integer, json_number, json_object
from tidewater.operators.records import decode_payments, decode_readings


def test_lenient_integer_matches_the_cast_rules(spark):
    cases = [
        ("1", 1), ("+7", 7), (" 42", 42), ("1.9", 1), ("-3.7", -3), ("-0", 0), ("", None), ("x", None),
        ("NaN", None), ("12e3", None), ("0x1F", None), ("٣٤", None), ("3000000000", None),
        ("2147483647", 2147483647), ("-2147483648", -2147483648), ("1.", None), (".5", None), (None, None),
    ]
    df = spark.createDataFrame(cases, "t string, want int")
    got = df.select("want", lenient_integer(F.col("t"), "int").alias("got")).collect()
    assert [r.got for r in got] == [r.want for r in got]


def test_long_range_and_overflow(spark):
    df = spark.createDataFrame([("3000000000",), ("9223372036854775807",), ("9223372036854775808",)], "t string")
    got = [r[0] for r in df.select(lenient_integer(F.col("t"), "bigint")).collect()]
    assert got == [3000000000, 9223372036854775807, None]


def test_decode_readings_tokens(spark):
    # Made-up readings records for the test, including damaged ones.
    values = [b"a,1,100", b"b,1.9,1,extra", b"c", b"", None, b" a,x,501", "é,2,3".encode()]
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "offset long, value binary").withColumn(
        "partition", F.lit(0)
    )
    got = {r.offset: (r.id, r.v, r.second) for r in decode_readings(df).collect()}
    assert got[0] == ("a", 1, 100)
    assert got[1] == ("b", 1, 1)
    assert got[2] == ("c", None, None)
    assert got[3] == ("", None, None)
    assert got[4] == (None, None, None)
    assert got[5] == (" a", None, 501)
    assert got[6] == ("é", 2, 3)


def test_json_members(spark):
    # Made-up payment payloads for the test, including broken JSON.
    texts = [
        '{"customer_id": 1, "total": 200.0}',
        '{"customer_id": 1,\n "total": 105}',
        '{"customer_id": 1, "total": "12.50"}',
        '{"customer_id": 1, "total": null}',
        '{"customer_id": 1}',
        '{"customer_id": 1, "total": 5, "note": "x"}',
        '{"customer_id": 1, "total":',
        '[1, 2]',
        '{"customer_id": 1, "total": 3} trailing',
        '{"customer_id": 99999999999999999999, "total": -2.5}',
        None,
    ]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    obj = json_object(F.col("t"))
    got = df.select(json_integer(obj, "$.customer_id").alias("c"), json_number(obj, "$.total").alias("n")).collect()
    assert [(r.c, r.n) for r in got] == [
        (1, 200.0), (1, 105.0), (1, None), (1, None), (1, None), (1, 5.0),
        (None, None), (None, None), (None, None), (None, -2.5), (None, None),
    ]


def test_decode_payments_keeps_untrimmed_keys(spark):
    df = spark.createDataFrame(
        [(0, 1, b" 1000001", b'{"customer_id": 1000001, "total": 1}'), (0, 2, None, None)],
        "partition int, offset long, key binary, value binary",
    ).withColumn("timestamp", F.current_timestamp())
    got = {r.offset: (r.key, r.customer_id, r.total) for r in decode_payments(df).collect()}
    assert got == {1: (" 1000001", 1000001, 1.0), 2: (None, None, None)}


def test_json_object_takes_exactly_one_object(spark):
    from tidewater.functions.json import with_json_object

    # Made-up texts: one object, then trailing content, a second object, an extra brace, a cut-off line.
    texts = ['{"a":1}', ' {"a":{"b":[2]}} ', '{"a":1} x', '{"a":1} {"b":2}', '{"a":1},{"b":2}', '{"a":1}}', '{"a":', "[1]", "7", "", None]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = {r.t: r.ok for r in with_json_object(df, df.t, "v").selectExpr("t", "v is not null ok").collect()}
    assert [t for t in texts if got[t]] == texts[:2]


def test_integers_are_trimmed_of_all_white_space(spark):
    from tidewater.functions.decode import lenient_integer

    df = spark.createDataFrame([("\t42",), ("42\n",), (" 42 \r\n",), ("4 2",), ("42\nx",)], "t string")
    assert [r[0] for r in df.select(lenient_integer("t")).collect()] == [42, 42, 42, None, None]
