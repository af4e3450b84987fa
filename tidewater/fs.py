"""Small file-system actions through Hadoop's FileSystem, so they work on any store Spark can write."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def _path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def exists(spark: SparkSession, path: str) -> bool:
    p, fs = _path(spark, path)
    return bool(fs.exists(p))


def mkdirs(spark: SparkSession, path: str) -> None:
    p, fs = _path(spark, path)
    fs.mkdirs(p)


def touch(spark: SparkSession, path: str, text: str = "") -> None:
    """Create (or replace) a small marker file holding ``text``."""
    p, fs = _path(spark, path)
    out = fs.create(p, True)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()


def read_text(spark: SparkSession, path: str) -> str:
    p, fs = _path(spark, path)
    stream = fs.open(p)
    try:
        jvm = spark.sparkContext._jvm
        return jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()


def list_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly under ``path`` (empty when it does not exist)."""
    p, fs = _path(spark, path)
    if not fs.exists(p):
        return []
    return sorted(str(s.getPath().getName()) for s in fs.listStatus(p))


def rename(spark: SparkSession, src: str, dst: str) -> None:
    """Move ``src`` to ``dst`` in one step; publishing a finished folder this way is atomic on HDFS and local disks."""
    p, fs = _path(spark, src)
    q, _ = _path(spark, dst)
    if not fs.rename(p, q):
        raise OSError(f"could not rename {src} to {dst}")


def land_new_keys(spark: SparkSession, df: DataFrame, column: str, folder: str, known: list[int]) -> list[int]:
    """Add the rows of ``df`` to ``folder``, one sub-folder ``<column>=<key>`` per key, but for the ``known`` keys.

    Rows are first written beside ``folder``; finished sub-folders then move in one by one, so a
    run that breaks off leaves no half-written key.  Returns the new keys in ascending order.
    """
    mkdirs(spark, folder)
    if known:
        df = df.join(F.broadcast(spark.createDataFrame([(k,) for k in known], f"{column} long")), column, "left_anti")
    staged, prefix = f"{folder}-{uuid.uuid4().hex[:12]}", f"{column}="
    df.write.partitionBy(column).parquet(staged)
    names = [n for n in list_names(spark, staged) if n.removeprefix(prefix).lstrip("-").isdigit()]
    for name in names:
        rename(spark, f"{staged}/{name}", f"{folder}/{name}")
    return sorted(int(n.removeprefix(prefix)) for n in names)


def size_bytes(spark: SparkSession, path: str) -> int:
    """Total bytes of the files under ``path``."""
    p, fs = _path(spark, path)
    return int(fs.getContentSummary(p).getLength())
