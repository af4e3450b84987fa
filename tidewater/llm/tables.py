"""Intermediate tables in the shared folder, and runs of equal keys in sorted Arrow batches."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from tidewater.session import work_dir


class Written:
    """A DataFrame written once as Parquet under the shared checkpoint folder.

    Its later readers do not depend on the executors that made it.
    """

    def __init__(self, df: DataFrame, name: str):
        self.spark: SparkSession = df.sparkSession
        self.path = work_dir(self.spark, name)
        df.write.parquet(self.path)
        self.df = self.spark.read.schema(df.schema).parquet(self.path)

    def remove(self) -> None:
        """Delete the folder; only for tables that nothing reads any more."""
        path = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(self.path)
        path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)


def sorted_runs(batches: Iterator[pa.RecordBatch], key: str) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Batches cut so that rows with an equal ``key`` (a non-null long) stay together, and the runs' bounds in each.

    The input must be sorted so that equal keys are neighbours.  Memory holds one batch and one run.
    """
    rest: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        keys = batch.column(key).to_numpy()
        if rest and rest[0].column(key)[0].as_py() == keys[0] == keys[-1]:
            rest.append(batch)
            continue
        last = len(keys) - int(np.argmax(keys[::-1] != keys[-1])) if keys[0] != keys[-1] else 0
        if last or rest:
            yield _with_bounds([*rest, batch.slice(0, last)], key)
        rest = [batch.slice(last)]
    if rest:
        yield _with_bounds(rest, key)


def _with_bounds(parts: list[pa.RecordBatch], key: str) -> tuple[pa.RecordBatch, np.ndarray]:
    whole = pa.concat_batches(parts) if len(parts) > 1 else parts[0]
    keys = whole.column(key).to_numpy()
    return whole, np.concatenate([[0], np.flatnonzero(keys[1:] != keys[:-1]) + 1, [len(keys)]])


def fixed_bytes(column: pa.Array, width: int) -> np.ndarray:
    """A binary column whose values all have ``width`` bytes as a byte matrix."""
    column = column.cast(pa.large_binary())
    _, offsets, data = column.buffers()
    start = np.frombuffer(offsets, np.int64)[column.offset] if len(column) else 0
    return np.frombuffer(data or b"", np.uint8)[start : start + len(column) * width].reshape(-1, width)


def binary(matrix: np.ndarray) -> pa.Array:
    """The rows of a matrix as a binary column."""
    data = np.ascontiguousarray(matrix)
    width = data.shape[1] * data.itemsize
    offsets = (np.arange(len(data) + 1) * width).astype(np.int32)
    return pa.Array.from_buffers(pa.binary(), len(data), [None, pa.py_buffer(offsets), pa.py_buffer(data)])
