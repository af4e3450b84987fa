"""Gathering rows by key within their input partition, so that what follows can fold them before any shuffle."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

#: Rows that are gathered at once.  Memory per task is bounded by them.
CHUNK_ROWS = 1 << 17


def gather_chunks(df: DataFrame, keys: list[str], value: str, chunk_rows: int = CHUNK_ROWS) -> DataFrame:
    """``keys`` and ``value`` as an array: per chunk of a partition's rows one row for each key, in the rows' order.

    Nothing is shuffled.  A key has as many rows as there are chunks that hold it; nulls are
    kept, in keys and in values.
    """
    source = df.select(*keys, value)
    schema = T.StructType([*source.schema.fields[:-1], T.StructField(value, T.ArrayType(source.schema[value].dataType))])

    def gathered(batches: list[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pa.Table.from_batches(batches).combine_chunks()
        rows = table.select(range(len(keys))).append_column("_row", pa.array(np.arange(len(table))))
        groups = rows.group_by(keys, use_threads=False).aggregate([("_row", "list")]).combine_chunks()
        members = groups.column("_row_list").combine_chunks()
        values = table.column(value).take(members.flatten()).combine_chunks()
        lists = pa.ListArray.from_arrays(members.offsets, values)
        yield from pa.Table.from_arrays([*(groups.column(k) for k in keys), lists], names=[*keys, value]).to_batches()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            if batch.num_rows:
                held.append(batch)
                size += batch.num_rows
            if size >= chunk_rows:
                yield from gathered(held)
                held, size = [], 0
        if held:
            yield from gathered(held)

    return source.mapInArrow(run, schema)
