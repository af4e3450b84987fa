"""Token ids in binary files of compressed bit planes.

Ids are cut into chunks of a fixed size.  A chunk is transposed, so that equal bits of all its
ids lie together as one plane (or equal bytes, with 8 bits a plane), and every plane is compressed by
zstandard.  The upper planes of common ids are nearly all zeros and almost vanish.

A file is a sequence of segments, each followed by a line feed.  All numbers are little-endian::

    4 bytes    "TIDP"
    6 x int64  documents d, ids, ids of a chunk, bits of a plane, planes p of a chunk, ids of the same part before
    d x int64  document ids (the least long stands for null)
    d x int64  ids of each document
    chunk index: for every chunk p x int32, the compressed bytes of its planes
    the planes, from the lowest bits up, chunk by chunk
    30 digits  number of the part (10), ids of the part up to here (20)

Parts are the ranges of document ids that the tasks wrote, in ascending order.  With the chunk
index a reader unpacks only the chunks that it needs.
"""

from __future__ import annotations

import struct
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm.words import word_encoder

MAGIC = b"TIDP"
HEAD = struct.Struct("<4s6q")
TAIL = 30
NULL_ID = -(2**63)
#: Ids of a chunk.
CHUNK = 1 << 16
#: Ids after which a segment ends with its document, and segments of a file, at most.  They bound what a task holds.
SEGMENT_IDS = 1 << 22
SEGMENTS_PER_FILE = 8


def to_planes(ids: np.ndarray, planes: int, bits: int = 1) -> list[bytes]:
    """The lowest ``planes`` bit planes (or byte planes, with 8 ``bits``) of unsigned 32-bit ids."""
    rows = ids.astype("<u4").view(np.uint8).reshape(-1, 4)
    if bits == 1:
        rows = np.packbits(np.unpackbits(rows, axis=1, bitorder="little")[:, :planes].T, axis=1, bitorder="little")
    else:
        rows = rows.T[:planes]
    return [plane.tobytes() for plane in rows]


def from_planes(planes: list[bytes], count: int, bits: int = 1) -> np.ndarray:
    """The ``count`` ids that :func:`to_planes` took apart."""
    rows = np.zeros((count, 32 // bits), np.uint8)
    for k, plane in enumerate(planes):
        data = np.frombuffer(plane, np.uint8)
        rows[:, k] = np.unpackbits(data, count=count, bitorder="little") if bits == 1 else data
    return (np.packbits(rows, axis=1, bitorder="little") if bits == 1 else rows).view("<u4").ravel()


def write_segment(part: int, before: int, doc_ids: list[int | None], lengths: list[int], ids: np.ndarray, bits: int = 1, chunk: int = CHUNK) -> bytes:
    """One segment; ``before`` counts the part's ids in earlier segments."""
    planes = -(-int(ids.max()).bit_length() // bits) if len(ids) else 0
    pack = zstandard.ZstdCompressor(level=3).compress
    data = [pack(plane) for at in range(0, len(ids), chunk) for plane in to_planes(ids[at : at + chunk], planes, bits)]
    known = np.array([NULL_ID if d is None else d for d in doc_ids], "<i8")
    return b"".join(
        [
            HEAD.pack(MAGIC, len(lengths), len(ids), chunk, bits, planes, before),
            known.tobytes(), np.array(lengths, "<i8").tobytes(), np.array([len(d) for d in data], "<i4").tobytes(),
            *data, b"%010d%020d" % (part, before + len(ids)),
        ]
    )


class Segment:
    """A segment that begins at byte ``at`` of a file; ``end`` is where the next one begins."""

    def __init__(self, data: bytes, at: int = 0):
        magic, docs, self.count, self.chunk, self.bits, self.planes, self.before = HEAD.unpack_from(data, at)
        if magic != MAGIC:
            raise ValueError(f"no segment of token ids at byte {at}")
        at += HEAD.size
        self.doc_ids, self.lengths = np.frombuffer(data, "<i8", 2 * docs, at).reshape(2, docs)
        at += 16 * docs
        sizes = np.frombuffer(data, "<i4", -(-self.count // self.chunk) * self.planes, at)
        self.bounds = at + sizes.nbytes + np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])
        self.data, tail = data, int(self.bounds[-1])
        self.part, self.end = int(data[tail : tail + 10]), tail + TAIL + 1

    def ids(self, first: int = 0, last: int | None = None) -> np.ndarray:
        """The ids from position ``first`` up to ``last``; only the chunks that hold them are unpacked."""
        last = self.count if last is None else min(last, self.count)
        unpack, found = zstandard.ZstdDecompressor().decompress, [np.zeros(0, "<u4")]
        begin = first // self.chunk
        for k in range(begin, -(-last // self.chunk)):
            own = range(k * self.planes, (k + 1) * self.planes)
            planes = [unpack(self.data[self.bounds[p] : self.bounds[p + 1]]) for p in own]
            found.append(from_planes(planes, min(self.chunk, self.count - k * self.chunk), self.bits))
        return np.concatenate(found)[first - begin * self.chunk : last - begin * self.chunk]


def write_token_files(
    docs: DataFrame, path: str, tokenizer_path: str, end_id: int = 1, bits: int = 1, id_col: str = "doc_id", text_col: str = "text"
) -> None:
    """Encode every whole text and write its ids, then ``end_id``, to files in the new folder ``path``, by ascending id.

    A null text is empty, so it is ``end_id`` alone.  Rows without an id come first; rows with equal
    ids are each written, in the order of a hash of their text.  Texts are shuffled once, before they are encoded.
    """
    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text")).withColumn("_hash", F.xxhash64("text"))
    rows = rows.repartitionByRange("doc_id", "_hash").sortWithinPartitions("doc_id", "_hash").select("doc_id", "text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        part, encode, before = TaskContext.get().partitionId(), word_encoder(tokenizer_path), 0
        doc_ids, lengths, found, held = [], [], [], 0

        def segment() -> pa.RecordBatch:
            data = write_segment(part, before, doc_ids, lengths, np.concatenate(found), bits)
            return pa.RecordBatch.from_arrays([pa.array([data], pa.binary())], names=["segment"])

        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids = np.append(encode(text.as_py() or ""), np.uint32(end_id))
                doc_ids.append(doc_id)
                lengths.append(len(ids))
                found.append(ids)
                held += len(ids)
                if held >= SEGMENT_IDS:
                    yield segment()
                    before += held
                    doc_ids, lengths, found, held = [], [], [], 0
        if found:
            yield segment()

    segments = rows.mapInArrow(run, "segment binary").select(F.col("segment").cast("string"))
    segments.write.option("lineSep", "\n").option("maxRecordsPerFile", SEGMENTS_PER_FILE).text(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """``doc_id``, ``start`` and ``ids`` (little-endian unsigned 32-bit integers) of every document in the files of ``path``.

    ``start`` counts the ids of all documents before it.  Only the length of each part, one row
    for each task that wrote, comes to the driver for it.
    """
    files = spark.read.format("binaryFile").load(path).select("content")
    tail = F.substring("content", -TAIL - 1, TAIL).cast("string")
    ends = files.select(F.substring(tail, 1, 10).cast("long").alias("part"), F.substring(tail, 11, 20).cast("long").alias("end"))
    ends = sorted(tuple(r) for r in ends.groupBy("part").agg(F.max("end")).collect())
    parts = np.array([p for p, _ in ends], np.int64)
    starts = np.cumsum([0, *(e for _, e in ends)])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch.column(0):
                data, at = content.as_py(), 0
                while at < len(data):
                    segment = Segment(data, at)
                    at = segment.end
                    edges = np.concatenate([[0], np.cumsum(segment.lengths)])
                    start = edges[:-1] + segment.before + starts[np.searchsorted(parts, segment.part)]
                    ids = pa.Array.from_buffers(pa.binary(), len(start), [None, pa.py_buffer((4 * edges).astype(np.int32)), pa.py_buffer(segment.ids())])
                    doc_ids = pa.array(segment.doc_ids, mask=segment.doc_ids == NULL_ID)
                    yield pa.RecordBatch.from_arrays([doc_ids, pa.array(start), ids], names=["doc_id", "start", "ids"])

    return files.mapInArrow(run, "doc_id long, start long, ids binary")
