"""Message-broker topics: the live source and dumps of it in the broker's record layout."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

#: The record layout a broker source delivers (and topic dumps keep).
BROKER_RECORD_SCHEMA = T.StructType(
    [
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("timestampType", T.IntegerType()),
    ]
)


def read_topic(
    spark: SparkSession,
    topic: str,
    servers: str,
    starting_offsets: str = "latest",
    **options: str,
) -> DataFrame:
    """Subscribe to one Kafka topic as a stream.

    With no checkpoint the stream starts at ``starting_offsets`` (the broker's
    latest offsets by default); afterwards the checkpoint decides.  Needs the
    Kafka connector on the classpath.
    """
    reader = (
        spark.readStream.format("kafka")
        .option("subscribe", topic)
        .option("kafka.bootstrap.servers", servers)
        .option("startingOffsets", starting_offsets)
    )
    for key, value in options.items():
        reader = reader.option(key, value)
    return reader.load()


def read_topic_dump(spark: SparkSession, path: str, stream: bool = False) -> DataFrame:
    """A topic dumped to Parquet in the broker record layout, as a batch or as a stream."""
    if stream:
        return spark.readStream.schema(BROKER_RECORD_SCHEMA).parquet(path)
    return spark.read.schema(BROKER_RECORD_SCHEMA).parquet(path)
