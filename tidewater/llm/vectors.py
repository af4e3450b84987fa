"""Helpers for tables of equally long integer vectors: matrices from Arrow lists, and exact totals over all rows."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def matrix(column: pa.Array) -> np.ndarray:
    """A list column whose values all have the same length, as rows of a matrix."""
    offsets = column.offsets.to_numpy()
    return column.values.to_numpy()[offsets[0] : offsets[-1]].reshape(len(column), -1)


def usual_length(vectors: DataFrame, vector_col: str = "vector") -> int:
    """The number of components that most vectors have (the greater of equally frequent ones), 0 for an empty table."""
    sizes = vectors.groupBy(F.size(vector_col).alias("size")).count()
    top = sizes.orderBy(F.desc("count"), F.desc("size")).first()
    return top["size"] if top else 0


def gathered(
    rows: DataFrame,
    measure: Callable[[pa.RecordBatch], np.ndarray],
    join: np.ufunc = np.add,
    total: Callable[[Column], Column] = F.sum,
    kind: str = "long",
) -> list:
    """``measure`` of every Arrow batch, joined element by element over the whole table; empty for an empty table.

    A task joins its own batches first, so that it passes on one array however many rows it
    has.  ``total`` must do in Spark what ``join`` does in numpy.  ``kind`` is "long" or "double";
    longs are added up as decimals of 38 digits and come back as exact integers.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = None
        for batch in batches:
            if batch.num_rows:
                own = measure(batch)
                found = own if found is None else join(found, own)
        if found is not None:
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(found)), pa.int32()), pa.array(found)], names=["place", "value"])

    value = F.col("value") if kind == "double" else F.col("value").cast("decimal(38,0)")
    parts = rows.mapInArrow(run, f"place int, value {kind}").groupBy("place").agg(total(value).alias("value"))
    found = sorted(parts.collect())
    return [r["value"] if kind == "double" else int(r["value"]) for r in found]
