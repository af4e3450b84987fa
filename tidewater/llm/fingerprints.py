"""Document fingerprints by winnowing.

Every run of ``GRAM`` characters is hashed; of each window of ``WINDOW`` neighbouring hashes
the least is kept, the rightmost if several are equal, together with its position.  Two
texts that share a passage of ``GRAM + WINDOW - 1`` characters share a fingerprint entry.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tidewater.llm.text import blocks, byte_view, mix, span_hashes

#: Both are small, so that passages of 15 characters are found, also in short texts.
GRAM = 8
WINDOW = 8


def winnow(text: str, gram: int = GRAM, window: int = WINDOW) -> np.ndarray:
    """Rows of position and 32-bit hash, in the order of position.

    A text shorter than ``gram`` is one gram; an empty text has no entry.  Positions count
    code points and must stay below 2**32.
    """
    codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.uint64)
    if not len(codes):
        return np.zeros((0, 2), np.uint32)
    starts = np.arange(max(1, len(codes) - gram + 1))
    hashes = span_hashes(mix(codes + np.uint64(1)), starts, np.minimum(starts + gram, len(codes)))
    # the hash in the upper half, the position counted backwards in the lower: the least is the rightmost least
    least = (hashes >> np.uint64(32) << np.uint64(32)) | (np.uint64(2**32 - 1) - starts.astype(np.uint64))
    width, window = 1, min(window, len(starts))
    while 2 * width <= window:
        least = np.minimum(least[:-width], least[width:])
        width *= 2
    if width < window:
        least = np.minimum(least[: width - window], least[window - width :])
    kept = least[np.concatenate([[True], least[1:] != least[:-1]])]
    return np.stack([2**32 - 1 - (kept & np.uint64(2**32 - 1)).astype(np.int64), (kept >> np.uint64(32)).astype(np.int64)], 1).astype(np.uint32)


def likeness(a: np.ndarray, b: np.ndarray) -> float:
    """Twice the shared distinct hashes over the sum of both sets' sizes; 1 for two empty fingerprints."""
    a, b = np.unique(a[:, 1]), np.unique(b[:, 1])
    return 2 * len(np.intersect1d(a, b, assume_unique=True)) / (len(a) + len(b)) if len(a) + len(b) else 1.0


def fingerprint(docs: DataFrame, text_cols: Sequence[str], compare: Sequence[tuple[str, str]] = ()) -> DataFrame:
    """``docs`` without its texts, with ``<column>_fingerprint`` for each text and ``<a>_<b>_likeness`` for each pair to compare.

    A fingerprint is written as 16 hexadecimal digits per entry: position, then hash.  Null
    texts count as empty.
    """
    kept = [c for c in docs.columns if c not in text_cols]
    schema = docs.select(*kept).schema
    for c in text_cols:
        schema = schema.add(f"{c}_fingerprint", "string")
    for a, b in compare:
        schema = schema.add(f"{a}_{b}_likeness", "double")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = sum(byte_view(c)[1] for c in batch.columns[len(kept) :])
            for part in (batch.slice(first, last - first) for first, last in blocks(sizes)):  # fingerprints are longer than their texts
                prints = [{c: winnow(v.as_py() or "") for c, v in zip(text_cols, row)} for row in zip(*part.columns[len(kept) :])]
                written = [pa.array([p[c].astype(">u4").tobytes().hex() for p in prints], pa.string()) for c in text_cols]
                alike = [pa.array([likeness(p[a], p[b]) for p in prints], pa.float64()) for a, b in compare]
                yield pa.RecordBatch.from_arrays([*part.columns[: len(kept)], *written, *alike], names=schema.names)

    return docs.select(*kept, *text_cols).mapInArrow(run, schema)
