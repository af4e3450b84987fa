"""Near-duplicate documents by word shingles: tensored MinHash finds them, full sets confirm them.

Table keys are pairs (i, j) of entries from two small collections of min-hashes, so 2 * 14
entries serve 14 * 14 tables.  A document is sent to the 14 entries of the first
collection; those of the second are compared inside the task.  Documents of equal sets are
one class throughout.  What the tables propose is first gathered into loose groups by a
spanning forest, never as all pairs; in a loose group the full shingle sets decide.

At a similarity of 0.75 a pair shares a key with probability 0.99998, and the estimate of
128 min-hashes falls under ``FLOOR`` once in 100,000 cases; both odds fall quickly with
higher similarity.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.llm.components import connected_components
from tidewater.llm.sketches import ENTRIES, HASHES, PER_ENTRY, distinct_shingles, sketch
from tidewater.llm.tables import Written, binary, fixed_bytes, sorted_runs
from tidewater.llm.text import blocks, byte_view

#: Documents are linked at this many hundredths of intersection over union.
PERCENT = 75
#: Least estimated similarity of a pair that is looked at.
FLOOR = 0.58
#: Documents of one table key that a task compares at once; larger buckets are split into tiles.
BUCKET_TILE = 4096
#: Shingles of one loose group that a task compares at once; larger groups are split into tiles.
GROUP_TILE = 1 << 19


def sketch_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id``, ``n_shingles``, and for texts with words their set ``digest``, ``keys`` and min-hash bytes (``bytes``)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = byte_view(batch.column(1))
            for a, b in blocks(offsets):
                found, rows = distinct_shingles(data[offsets[a] : offsets[b]], offsets[a : b + 1] - offsets[a])
                size = np.diff(rows)
                parts = [np.zeros((b - a, 2), np.uint64), np.zeros((b - a, ENTRIES), np.uint64), np.zeros((b - a, HASHES), np.uint8)]
                if len(found):
                    for part, values in zip(parts, sketch(found, rows)):
                        part[size > 0] = values
                keys = pa.ListArray.from_arrays(np.arange(b - a + 1, dtype=np.int32) * ENTRIES, pa.array(parts[1].ravel().view(np.int64)))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(a, b - a), pa.array(size), binary(parts[0]), keys, binary(parts[2])],
                    names=["doc_id", "n_shingles", "digest", "keys", "bytes"],
                )

    source = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    return source.mapInArrow(run, "doc_id long, n_shingles long, digest binary, keys array<long>, bytes binary")


def _tiled(rows: DataFrame, group: str, tiles: DataFrame) -> DataFrame:
    """``rows`` with ``task``: one value per pair of tiles of their ``group``, where ``tiles`` gives groups more than one.

    A row goes to every pair that its own tile is in, so that any two rows of the group meet.
    """
    own = F.pmod(F.xxhash64("doc_id"), F.col("_tiles")).cast("int")
    others = F.filter(F.sequence(F.lit(0), F.col("_tiles") - 1), lambda t: t != F.col("_own"))
    split = (
        rows.join(tiles, group)
        .withColumn("_own", own)
        .withColumn("_other", F.explode(others))
        .withColumn("task", F.xxhash64(group, F.least("_own", "_other"), F.greatest("_own", "_other")))
        .drop("_tiles", "_own", "_other")
    )
    whole = rows.join(tiles.select(group), group, "left_anti").withColumn("task", F.xxhash64(group))
    return whole.unionByName(split)


def _forest(count: int, linked) -> list[tuple[int, int]]:
    """Edges of a spanning forest; ``linked(i, rest)`` says which of ``rest`` are linked to ``i``.

    A node that is reached is not compared again with those that reached it, so a dense
    group costs little more than its size.
    """
    rest, queue, edges = np.arange(count), [], []
    while len(rest):
        if not queue:
            queue, rest = [rest[0]], rest[1:]
            continue
        node = queue.pop()
        near = linked(node, rest)
        edges += [(node, other) for other in rest[near]]
        queue += list(rest[near])
        rest = rest[~near]
    return edges


def _propose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Spanning forests of the pairs that share both halves of a table key and look similar enough."""
    for batch, bounds in sorted_runs(batches, "task"):
        many = np.flatnonzero(np.diff(bounds) > 1)
        if not len(many):
            continue
        ids, size = batch.column("doc_id").to_numpy(), batch.column("n_shingles").to_numpy()
        codes = fixed_bytes(batch.column("bytes"), HASHES)
        second = np.ascontiguousarray(codes[:, : ENTRIES * PER_ENTRY]).view(np.uint16)
        edges = []
        for a, b in zip(bounds[many], bounds[many + 1]):
            c, s, n = codes[a:b], second[a:b], size[a:b]

            def linked(i, rest):
                near = (s[rest] == s[i]).any(axis=1) & (100 * np.minimum(n[rest], n[i]) >= PERCENT * np.maximum(n[rest], n[i]))
                near[near] = np.count_nonzero(c[rest[near]] == c[i], axis=1) >= FLOOR * HASHES
                return near

            edges += [(ids[a + x], ids[a + y]) for x, y in _forest(b - a, linked)]
        yield _edges(edges)


def _edges(edges: list[tuple[int, int]]) -> pa.RecordBatch:
    pairs = np.array(edges, np.int64).reshape(-1, 2)
    return pa.RecordBatch.from_arrays([pa.array(pairs[:, 0]), pa.array(pairs[:, 1])], names=["a", "b"])


def _confirm(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Spanning forests of the pairs whose full sets are similar enough."""
    for batch, bounds in sorted_runs(batches, "task"):
        ids, sets = batch.column("doc_id").to_numpy(), batch.column("shingles")
        offsets, values = sets.offsets.to_numpy(), sets.values.to_numpy()
        edges = []
        for a, b in zip(bounds[:-1], bounds[1:]):
            if b - a < 2:
                continue
            _, number = np.unique(values[offsets[a] : offsets[b]], return_inverse=True)
            starts = offsets[a : b + 1] - offsets[a]
            size, marked = np.diff(starts), np.zeros(number.max() + 1, bool)
            state = {"rest": np.arange(b - a), "number": number, "starts": starts}

            def linked(i, rest):
                if 2 * len(rest) < len(state["rest"]):  # drop the sets of those already reached
                    state["number"] = np.concatenate([number[starts[r] : starts[r + 1]] for r in rest]) if len(rest) else number[:0]
                    state["starts"], state["rest"] = np.concatenate([[0], np.cumsum(size[rest])]), rest
                own = number[starts[i] : starts[i + 1]]
                marked[own] = True
                hits = np.concatenate([[0], np.cumsum(marked[state["number"]])])
                marked[own] = False
                common = (hits[state["starts"][1:]] - hits[state["starts"][:-1]])[np.searchsorted(state["rest"], rest)]
                return 100 * common >= PERCENT * (size[rest] + size[i] - common)

            edges += [(ids[a + x], ids[a + y]) for x, y in _forest(b - a, linked)]
        yield _edges(edges)


def _shingle_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        data, offsets = byte_view(batch.column(2))
        for a, b in blocks(offsets):
            found, rows = distinct_shingles(data[offsets[a] : offsets[b]], offsets[a : b + 1] - offsets[a])
            sets = pa.ListArray.from_arrays(rows.astype(np.int32), pa.array(found.view(np.int64)))
            yield pa.RecordBatch.from_arrays([batch.column(0).slice(a, b - a), batch.column(1).slice(a, b - a), sets], names=["doc_id", "component", "shingles"])


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: ``doc_id``, ``n_shingles``, ``component_id`` and ``kept``.

    Words are runs of bytes other than 9-13 and 32, with A-Z lower-cased; a document's set is
    its distinct five-word shingles, or its whole sequence if it has fewer words.  Documents
    are linked from a similarity of 0.75, and a component is named by its smallest id; that
    document is ``kept``.  Null texts and texts without words have an empty set and stand
    alone.  A row that is repeated has its result as often.  Rows whose id is null, or stands
    for different sets, cannot be told apart by it: they stand alone too and are all ``kept``.
    """
    drawn = Written(sketch_documents(docs, id_col, text_col).withColumn("_row", F.monotonically_increasing_id()), "sketches").df
    content = F.xxhash64("digest", "n_shingles")
    unclear = drawn.where("doc_id is not null").groupBy("doc_id").agg(F.min(content).alias("_a"), F.max(content).alias("_b")).where("_a <> _b")
    unclear = Written(unclear.select("doc_id"), "unclear-ids").df
    filled = drawn.where("n_shingles > 0 and doc_id is not null").join(unclear, "doc_id", "left_anti")
    same = filled.groupBy("digest", "n_shingles").agg(
        F.min("doc_id").alias("doc_id"), F.min_by("_row", "doc_id").alias("_row"), F.count("*").alias("_copies")
    )
    classes = filled.join(same.where("_copies > 1").select("digest", F.col("doc_id").alias("_first")), "digest").select("doc_id", "_first").distinct()
    members = (
        filled.join(same.select("_row"), "_row", "left_semi")
        .select("doc_id", "n_shingles", "bytes", F.posexplode("keys").alias("_table", "key"))
        .withColumn("key", F.xxhash64("_table", "key"))
        .drop("_table")
    )
    full = members.groupBy("key").count().where(F.col("count") > BUCKET_TILE)
    full = full.select("key", F.ceil(F.col("count") / BUCKET_TILE).cast("int").alias("_tiles"))
    buckets = _tiled(members, "key", Written(full, "buckets").df).drop("key")
    proposed = buckets.repartition("task").sortWithinPartitions("task").mapInArrow(_propose, "a long, b long")
    loose = connected_components(proposed).df.withColumnRenamed("node", "doc_id")

    sized = loose.join(drawn.select("doc_id", "n_shingles"), "doc_id")
    large = sized.groupBy("component").agg(F.sum("n_shingles").alias("_n")).where(F.col("_n") > GROUP_TILE)
    large = large.select("component", F.ceil(F.col("_n") / GROUP_TILE).cast("int").alias("_tiles"))
    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text")).join(loose, "doc_id")
    sets = texts.select("doc_id", "component", "text").mapInArrow(_shingle_sets, "doc_id long, component long, shingles array<long>")
    groups = _tiled(Written(sets, "shingles").df, "component", Written(large, "groups").df).drop("component")
    confirmed = groups.repartition("task").sortWithinPartitions("task").mapInArrow(_confirm, "a long, b long")
    linked = connected_components(confirmed).df.withColumnRenamed("node", "_first")

    component = F.coalesce("component", "_first", "doc_id")
    named = (
        drawn.where("doc_id is not null")
        .select("doc_id", "n_shingles")
        .join(classes, "doc_id", "left")
        .withColumn("_first", F.coalesce("_first", "doc_id"))
        .join(linked, "_first", "left")
        .select("doc_id", "n_shingles", component.alias("component_id"), (component == F.col("doc_id")).alias("kept"))
    )
    nameless = drawn.where("doc_id is null").select("doc_id", "n_shingles", F.col("doc_id").alias("component_id"), F.lit(True).alias("kept"))
    return named.unionByName(nameless)
