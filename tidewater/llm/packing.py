"""Packing of tokenised documents into training sequences by minimum bin slack.

For each window a bitset records which fill levels the waiting pieces can reach; the level
closest to the window's capacity is taken and traced back to a count per piece length.
Every task packs its own documents from a pool of bounded size, so nothing is shuffled.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.llm.words import word_encoder

WINDOW = 4096
#: Tokens that wait in a task's pool before windows are filled from it.
POOL_TOKENS = 1 << 20
PIECES = "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"

def fullest(counts: dict[int, int], capacity: int) -> dict[int, int]:
    """How many pieces of each length to take so that their sum comes closest to ``capacity`` from below.

    ``counts`` has the pieces at hand by length.  Lengths are added from the longest on,
    until the capacity itself can be reached.
    """
    levels, steps = 1, []
    mask = (1 << (capacity + 1)) - 1
    for length in sorted(counts, reverse=True):
        for _ in range(min(counts[length], capacity // length)):
            more = (levels | levels << length) & mask
            if more == levels:
                break
            steps.append((length, levels))
            levels = more
            if levels >> capacity:
                break
        if levels >> capacity:
            break
    level, taken = levels.bit_length() - 1, defaultdict(int)
    for length, before in reversed(steps):
        if not before >> level & 1:
            taken[length] += 1
            level -= length
    return dict(taken)


class Packer:
    """Fills sequences from a pool of pieces (document row, start, ids)."""

    def __init__(self, window: int, first_sequence: int):
        self.window, self.sequence = window, first_sequence
        self.pool: dict[int, list] = defaultdict(list)
        self.waiting = 0

    def add(self, doc: tuple, ids: np.ndarray) -> Iterator[tuple]:
        """Cut full windows off a document and let the rest wait."""
        whole = len(ids) - len(ids) % self.window
        for at in range(0, whole, self.window):
            yield from self._sequence([(doc, at, ids[at : at + self.window])])
        if whole < len(ids):
            self._put((doc, whole, ids[whole:]))

    def _put(self, piece: tuple) -> None:
        self.pool[len(piece[2])].append(piece)
        self.waiting += len(piece[2])

    def _take(self, length: int) -> tuple:
        piece = self.pool[length].pop()
        if not self.pool[length]:
            del self.pool[length]
        self.waiting -= length
        return piece

    def _sequence(self, pieces: list[tuple]) -> Iterator[tuple]:
        offset = 0
        for doc, start, ids in pieces:
            yield (*doc, start, ids, self.sequence, offset)
            offset += len(ids)
        self.sequence += 1

    def _cut(self, size: int) -> list[tuple]:
        """The fullest choice for ``size`` tokens, with one more piece cut to close what gap is left."""
        taken = fullest({n: len(p) for n, p in self.pool.items()}, size)
        pieces = [self._take(n) for n, count in taken.items() for _ in range(count)]
        gap = size - sum(len(p[2]) for p in pieces)
        if gap:
            doc, start, ids = self._take(min(n for n in self.pool if n > gap))
            pieces.append((doc, start, ids[:gap]))
            self._put((doc, start + gap, ids[gap:]))
        return pieces

    def fill(self, keep: int) -> Iterator[tuple]:
        """Emit full windows until no more than ``keep`` tokens, or less than a window, wait."""
        while self.waiting > keep and self.waiting >= self.window:
            yield from self._sequence(self._cut(self.window))

    def finish(self) -> Iterator[tuple]:
        """Emit all that waits; what is left after the last full window goes to sequences of falling powers of two."""
        yield from self.fill(0)
        while self.waiting:
            yield from self._sequence(self._cut(1 << (self.waiting.bit_length() - 1)))


def pack(
    docs: DataFrame, tokenizer_path: str, end_id: int = 2, window: int = WINDOW, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Pieces of documents in sequences of at most ``window`` tokens, with their ids as little-endian 32-bit integers.

    A document's tokens are those of its text, then ``end_id``; a null text is empty, so it is
    ``end_id`` alone.  Documents are cut only at full windows and to close the gap of a window
    that no choice of pieces fills.  All sequences have ``window`` tokens, but for the last few
    of each task, whose lengths are powers of two.  Every row makes its own pieces, repeated
    ids included.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        encode, packer, rows = word_encoder(tokenizer_path), Packer(window, TaskContext.get().partitionId() << 36), []
        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids = np.append(encode(text.as_py() or ""), np.uint32(end_id))
                rows += packer.add((doc_id, len(ids)), ids)
                if packer.waiting > POOL_TOKENS:
                    rows += packer.fill(POOL_TOKENS // 2)
                if len(rows) >= 2000:
                    yield _pieces(rows)
                    rows = []
        yield _pieces([*rows, *packer.finish()])

    return docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text")).mapInArrow(run, PIECES)


def _pieces(rows: list[tuple]) -> pa.RecordBatch:
    doc, tokens, start, ids, sequence, offset = zip(*rows) if rows else [()] * 6
    number = lambda values: pa.array(values, pa.int64())
    data = pa.array([x.astype("<u4").tobytes() for x in ids], pa.binary())
    return pa.RecordBatch.from_arrays(
        [number(doc), number(start), number([len(x) for x in ids]), data, number(tokens), number(sequence), number(offset)],
        names=["doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"],
    )
