import datetime as dt

import pytest
from pyspark.sql import types as T
from tidewater.sources.topics import BROKER_RECORD_SCHEMA

T0 = dt.datetime(2022, 12, 1, tzinfo=dt.timezone.utc)


def _records(spark, batches):
    data = []
    for unit, values in enumerate(batches):
        for i, v in enumerate(values):
            data.append((None, v, "readings.v1", 0, unit * 100 + i, T0 + dt.timedelta(hours=unit), 0, unit))
    schema = T.StructType([*BROKER_RECORD_SCHEMA.fields, T.StructField("trigger", T.IntegerType())])
    return spark.createDataFrame(data, schema)


# Made-up readings, one list per trigger: new keys, a repeat, junk tokens, a late row with a fraction.
BATCHES = [[b"a,1,100", b"b,2,100"], [b"a,1,500"], [b"a,x,501", b"c"], [b"b,1.9,1,extra"]]
EMITTED = [
    [("a", [1], [100]), ("b", [2], [100])],
    [("a", [1, 1], [100, 500])],
    [("a", [1, 1], [100, 500, 501]), ("c", [], [])],
    [("b", [1, 2], [1, 100])],
]


def test_memory_and_parquet_sinks(spark, tmp_path):
    from tidewater.streaming.sinks import write_stream

    src = tmp_path / "in"
    src.mkdir()
    spark.range(5).write.parquet(str(src / "a"))
    stream = spark.readStream.schema("id long").parquet(str(src / "a"))
    q = write_stream(stream, "memory", name="sink_test_rows", checkpoint=str(tmp_path / "ck1"), available_now=True)
    q.awaitTermination()
    assert sorted(r.id for r in spark.table("sink_test_rows").collect()) == [0, 1, 2, 3, 4]
    q = write_stream(stream, "parquet", checkpoint=str(tmp_path / "ck2"), available_now=True, path=str(tmp_path / "out"))
    q.awaitTermination()
    assert spark.read.parquet(str(tmp_path / "out")).count() == 5


def test_stream_reads_a_table_stored_as_file_or_folder(spark, tmp_path):
    from tidewater.sources.tables import stream_table
    from tidewater.streaming.sinks import write_stream

    spark.range(6).repartition(3).write.parquet(str(tmp_path / "folder.parquet"))
    part = next((tmp_path / "folder.parquet").glob("part-*"))
    (tmp_path / "file.parquet").write_bytes(part.read_bytes())
    for name, want in (("folder", 6), ("file", spark.read.parquet(str(part)).count())):
        stream = stream_table(spark, str(tmp_path), name, spark.range(0).schema)
        out = str(tmp_path / f"out-{name}")
        write_stream(stream, "parquet", checkpoint=str(tmp_path / f"ck-{name}"), available_now=True, path=out).awaitTermination()
        assert spark.read.parquet(out).count() == want
