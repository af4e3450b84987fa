"""Loading the input tables and their fixed schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

#: Parcel status messages grouped into processing batches.
STATUS_BATCH_SCHEMA = T.StructType(
    [
        T.StructField("msg_id", T.LongType()),
        T.StructField("batch_id", T.IntegerType()),
        T.StructField("code", T.StringType()),
        T.StructField(
            "statuses",
            T.ArrayType(
                T.StructType([T.StructField("status", T.StringType()), T.StructField("date", T.StringType())])
            ),
        ),
    ]
)

#: Consolidation events at pickup points (left input of the time-bounded join).
POINT_EVENT_SCHEMA = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("origin_ts", T.TimestampType()),
        T.StructField("aggregate_id", T.LongType()),
        T.StructField("ingest_ts", T.TimestampType()),
    ]
)

#: Parcel scans (right input of the time-bounded join).
PARCEL_EVENT_SCHEMA = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("was_in_point", T.BooleanType()),
        T.StructField("point_id", T.LongType()),
        T.StructField("parcel_ts", T.TimestampType()),
        T.StructField("ingest_ts", T.TimestampType()),
    ]
)

#: Lines of application event-log folders.
LOG_LINE_SCHEMA = T.StructType(
    [
        T.StructField("path", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("line", T.StringType()),
    ]
)


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` from ``data_dir``; projections and filters reach the scan."""
    return spark.read.parquet(table_path(data_dir, name))


def stream_table(spark: SparkSession, data_dir: str, name: str, schema: T.StructType) -> DataFrame:
    """The table ``name`` of ``data_dir`` read as a stream with a fixed schema.

    The table may be one file or a folder of part files.  A file stream takes no
    single file as its path, but it does take a pattern that matches just that one.
    """
    path = table_path(data_dir, name)
    return spark.readStream.schema(schema).parquet(f"{path[:-1]}[{path[-1]}]")
