"""MinHash sketches of texts as sets of word shingles."""

from __future__ import annotations

import numpy as np

from tidewater.llm.text import mix, shingles

SHINGLE_WORDS = 5
#: Entries of each of the two hash collections that table keys are combined from, and min-hashes per entry.
ENTRIES, PER_ENTRY = 14, 2
#: Min-hashes in all; those beyond the two collections only sharpen the similarity estimate.
HASHES = 128

_FACTORS = np.random.default_rng(11).integers(1, 2**62, HASHES, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def distinct_shingles(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each row's distinct shingle hashes in ascending order, and the rows' offsets in them."""
    found, rows = shingles(data, offsets, SHINGLE_WORDS)
    new = np.ones(len(found), bool)
    for a, b in zip(rows[:-1], rows[1:]):
        found[a:b].sort()
    new[1:] = found[1:] != found[:-1]
    new[rows[:-1][np.diff(rows) > 0]] = True
    total = np.zeros(len(found) + 1, np.int64)
    np.cumsum(new, out=total[1:])
    return found[new], total[rows]


def sketch(found: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For every row with shingles: a 128-bit digest of its set, its first-collection keys and one byte of each min-hash.

    The bytes start with those of the second collection, two per entry.
    """
    filled = rows[:-1][np.diff(rows) > 0]
    digest = np.stack([np.add.reduceat(mix(found ^ np.uint64(k)), filled) for k in (1, 2)], axis=1)
    least = np.empty((HASHES, len(filled)), np.uint64)
    for k, factor in enumerate(_FACTORS):
        least[k] = np.minimum.reduceat(found * factor, filled)
    first = least[-ENTRIES * PER_ENTRY :].reshape(ENTRIES, PER_ENTRY, -1)
    keys = np.zeros((ENTRIES, len(filled)), np.uint64)
    for k in range(PER_ENTRY):
        keys = mix(keys ^ first[:, k]) + np.uint64(k + 1)
    return digest, keys.T.copy(), (least & np.uint64(255)).astype(np.uint8).T.copy()
