"""Grouped aggregates: history lists, distinct sets, latest row, and user-defined folds."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewater.operators.chunks import gather_chunks


def collect_by_key(df: DataFrame, keys: list[str], cols: dict[str, str]) -> DataFrame:
    """One list per output column per key: ``cols`` maps output name to input column.

    Lists keep duplicates and skip nulls, each on its own, so two lists of one
    key are not aligned and their order is not promised.  A key whose values
    are all null gets empty lists.
    """
    return df.groupBy(*keys).agg(*[F.collect_list(src).alias(out) for out, src in cols.items()])


def distinct_by_key(df: DataFrame, keys: list[str], col: str, alias: str) -> DataFrame:
    """The distinct non-null values of ``col`` per key (empty when all are null)."""
    return df.groupBy(*keys).agg(F.collect_set(col).alias(alias))


def latest_by_key(df: DataFrame, keys: list[str], order: list[Column | str], values: list[str]) -> DataFrame:
    """Per key, the ``values`` of the row that is greatest by ``order`` (compared left to right).

    Nulls in an ordering column rank lowest.  The choice is deterministic when
    ``order`` is unique within a key, unlike ordering and then taking the last
    row.  ``max_by`` is combined map-side, so a busy key costs no more than a
    quiet one.
    """
    order_cols = [F.col(c) if isinstance(c, str) else c for c in order]
    picked = F.max_by(F.struct(*values), F.struct(*order_cols)).alias("_latest")
    return df.groupBy(*keys).agg(picked).select(*keys, *[F.col(f"_latest.{v}").alias(v) for v in values])


@dataclass(frozen=True)
class FoldAggregate:
    """A user-defined aggregate given as four phases over column expressions.

    * ``initial`` - the empty buffer;
    * ``update(buffer, value)`` - fold one input value into a buffer;
    * ``merge(buffer, buffer)`` - combine two partial buffers;
    * ``finish(buffer)`` - turn the final buffer into the result.

    Rows are folded with ``update`` in chunks of their input partition, and the partition's
    buffers with ``merge``, before anything is shuffled; then the buffers of a key are merged.
    What is shuffled so grows with keys times partitions, not with rows.  For a sound fold
    ``initial`` is an identity of ``merge`` and ``merge`` is associative and commutative; the
    result then does not depend on how rows are split.
    """

    initial: Column
    update: Callable[[Column, Column], Column]
    merge: Callable[[Column, Column], Column]
    finish: Callable[[Column], Column] = staticmethod(lambda b: b)

    def apply(self, df: DataFrame, keys: list[str], value: Column | str, alias: str) -> DataFrame:
        value_col = F.col(value) if isinstance(value, str) else value
        named = [F.col(k).alias(f"_key{i}") for i, k in enumerate(keys)]
        inner = [f"_key{i}" for i in range(len(keys))]

        def folded(rows: DataFrame, step: Callable[[Column, Column], Column]) -> DataFrame:
            return gather_chunks(rows, inner, "_x").select(*inner, F.aggregate("_x", self.initial, step).alias("_x"))

        buffers = folded(folded(df.select(*named, value_col.alias("_x")), self.update), self.merge)
        merged = buffers.groupBy(*inner).agg(F.aggregate(F.collect_list("_x"), self.initial, self.merge, self.finish).alias(alias))
        return merged.select(*[F.col(i).alias(k) for i, k in zip(inner, keys)], alias)


def quantiles(col: str, probabilities: list[float], accuracy: int = 10_000) -> Column:
    """Approximate quantiles (each an actual value of the group; rank error about n/accuracy)."""
    return F.percentile_approx(col, probabilities, accuracy)


def lower_median(col: str) -> Column:
    """The lower middle value of the group (exact)."""
    return F.expr(f"percentile_disc(0.5) WITHIN GROUP (ORDER BY `{col}`)")
