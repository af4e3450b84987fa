"""Vectorised helpers over Arrow text columns: byte views, word hashes, shingles, bounded samples."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Documents are hashed in blocks of about this many bytes, so that the working arrays stay small.
BLOCK_BYTES = 1 << 20

_BASE = np.uint64(0x9E3779B97F4A7C15)
_BYTE_CODES = np.random.default_rng(7).integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
LOWER_CODES = _BYTE_CODES.copy()
LOWER_CODES[ord("A") : ord("Z") + 1] = _BYTE_CODES[ord("a") : ord("z") + 1]
_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
#: All ASCII bytes but letters and digits, for splitting off punctuation.
PUNCTUATION = np.array([i < 128 and not chr(i).isalnum() for i in range(256)])


def byte_view(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a string column and the offsets of its rows; a null row is empty."""
    column = column.fill_null("") if column.null_count else column
    column = column.cast(pa.large_binary())
    _, offsets, data = column.buffers()
    if not len(column):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    offsets = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def blocks(offsets: np.ndarray, size: int = BLOCK_BYTES) -> Iterator[tuple[int, int]]:
    """Row ranges of about ``size`` bytes each; a longer row is a range of its own."""
    first, rows = 0, len(offsets) - 1
    while first < rows:
        last = int(np.searchsorted(offsets, offsets[first] + size, side="right")) - 1
        last = min(rows, max(first + 1, last))
        yield first, last
        first = last


def mix(values: np.ndarray) -> np.ndarray:
    """A bijective 64-bit scrambler: nearby or structured values come out looking random."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def _power_tables(n: int) -> list[np.ndarray]:
    """Powers of the hash base and of its inverse modulo 2**64, at least ``n`` of each."""
    if len(_powers[0]) < n:
        size = max(n, BLOCK_BYTES + 1)
        inverse = np.uint64(pow(int(_BASE), -1, 2**64))
        for k, base in enumerate((_BASE, inverse)):
            steps = np.full(size, base, np.uint64)
            steps[0] = 1
            _powers[k] = np.multiply.accumulate(steps)
    return _powers


def span_hashes(codes: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hashes of ``codes[start:end]`` for many spans at once, by prefix sums of a polynomial."""
    up, down = _power_tables(len(codes) + 1)
    sums = np.zeros(len(codes) + 1, np.uint64)
    np.cumsum(codes * up[: len(codes)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * down[starts])


def words(data: np.ndarray, offsets: np.ndarray, space: np.ndarray = _SPACE) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts and ends of the runs of non-space bytes, and for each row the index of its first word.

    ``space`` marks the bytes that part words: by default 9 to 13 and 32.  A word never runs over the end of its row.
    """
    solid = np.zeros(len(data) + 2, bool)
    np.logical_not(space[data], out=solid[1:-1])
    start, end = solid[1:-1] & ~solid[:-2], solid[1:-1] & ~solid[2:]
    edges = offsets[:-1][offsets[:-1] < offsets[1:]]
    start[edges] = solid[edges + 1]
    ends = edges[edges > 0] - 1
    end[ends] = solid[ends + 1]
    starts = np.flatnonzero(start)
    return starts, np.flatnonzero(end) + 1, np.searchsorted(starts, offsets)


def shingles(data: np.ndarray, offsets: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every run of ``size`` words (A-Z lower-cased), row by row, and the rows' offsets in them.

    A row with fewer words has one shingle, its whole sequence; a row without words has none.
    """
    starts, ends, rows = words(data, offsets)
    hashes = span_hashes(LOWER_CODES[data], starts, ends)
    count = np.diff(rows)
    per_row = np.where(count >= size, count - size + 1, np.minimum(count, 1))
    out_rows = np.zeros(len(rows), np.int64)
    np.cumsum(per_row, out=out_rows[1:])
    first = np.repeat(rows[:-1] - out_rows[:-1], per_row) + np.arange(out_rows[-1])
    length = np.minimum(np.repeat(count, per_row), size)
    padded = np.concatenate([hashes, np.zeros(size, np.uint64)])
    total = length.astype(np.uint64)
    for k in range(size):
        total = total * _BASE + np.where(k < length, padded[first + k], np.uint64(0))
    return mix(total), out_rows


def labelled_sample(
    docs: DataFrame, labels: DataFrame, target: str, per_class: int, id_col: str = "doc_id", text_col: str = "text"
) -> tuple[list[str], np.ndarray, float]:
    """At most ``per_class`` labelled texts of each class, with their 0/1 targets and the share of 1 among all labels.

    Rows are taken in the order of a hash of their id, so the sample does not depend on
    partitioning.  Only the chosen ids are broadcast, and their number is bounded.
    """
    known = labels.select(F.col(id_col).alias("_id"), F.col(target).cast("int").alias("_y")).where("_id is not null and _y in (0, 1)")
    sizes = {r["_y"]: r["count"] for r in known.groupBy("_y").count().collect()}
    picked = None
    for y in sizes:
        part = known.where(F.col("_y") == y).orderBy(F.xxhash64("_id"), "_id").limit(per_class)
        picked = part if picked is None else picked.unionByName(part)
    if picked is None:
        return [], np.zeros(0), 0.5
    texts = docs.select(F.col(id_col).alias("_id"), F.coalesce(text_col, F.lit("")).alias("_text"))
    rows = texts.join(F.broadcast(picked), "_id").collect()
    rows.sort(key=lambda r: (r["_id"], r["_text"]))
    share = sizes.get(1, 0) / max(1, sum(sizes.values()))
    return [r["_text"] for r in rows], np.array([r["_y"] for r in rows], np.float64), min(max(share, 1e-4), 1 - 1e-4)
