"""Quality scores from a small convolutional network over the bytes of a text.

A text is cut into overlapping chunks that cover all of it.  Learned filters slide over
each chunk, their highest responses are kept (max-pooling), a hidden layer judges the
chunk, and the mean over all chunks gives one probability for the text.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tidewater.llm.text import blocks, byte_view, labelled_sample

CHUNK = 256  # bytes of a chunk
STEP = 192  # bytes from one chunk to the next
WIDTH = 8  # bytes a filter sees
STRIDE = 4  # bytes a filter moves
FILTERS = 32
HIDDEN = 16

#: Labelled texts of each class that the network is fitted on, at most.
TRAIN_PER_CLASS = 2000


def chunks(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The chunks of all rows as a byte matrix, and the rows' offsets in it.

    Every byte lies in a chunk.  The last chunk of a row ends with the row; a row
    shorter than a chunk (an empty one too) is filled up with zero bytes.
    """
    length = np.diff(offsets)
    count = 1 + np.maximum(0, -(-(length - CHUNK) // STEP))
    rows = np.zeros(len(offsets), np.int64)
    np.cumsum(count, out=rows[1:])
    row = np.repeat(np.arange(len(length)), count)
    start = (np.arange(rows[-1]) - rows[row]) * STEP
    start = np.minimum(start, np.maximum(length[row] - CHUNK, 0)) + offsets[row]
    padded = np.concatenate([data, np.zeros(CHUNK, np.uint8)])
    out = np.lib.stride_tricks.sliding_window_view(padded, CHUNK)[start]
    short = np.flatnonzero(length < CHUNK)
    for r in short:
        out[rows[r], length[r] :] = 0
    return out, rows


def _patches(chunk: np.ndarray) -> np.ndarray:
    """What each filter position sees: the bits of WIDTH bytes as -1 and 1."""
    bits = np.unpackbits(chunk, axis=1).astype(np.float32)
    bits = bits * np.float32(2) - np.float32(1)
    view = np.lib.stride_tricks.sliding_window_view(bits, WIDTH * 8, axis=1)[:, :: STRIDE * 8]
    return np.ascontiguousarray(view)


@dataclass
class ByteNetwork:
    """Weights of the network; ``score`` applies it to chunks."""

    weights: dict[str, np.ndarray]

    @classmethod
    def new(cls, seed: int = 1) -> ByteNetwork:
        draw = np.random.default_rng(seed)
        return cls(
            {
                "filters": draw.normal(0, (WIDTH * 8) ** -0.5, (WIDTH * 8, FILTERS)).astype(np.float32),
                "bias": np.zeros(FILTERS, np.float32),
                "hidden": draw.normal(0, (2 / FILTERS) ** 0.5, (FILTERS, HIDDEN)).astype(np.float32),
                "hidden_bias": np.zeros(HIDDEN, np.float32),
                "out": draw.normal(0, HIDDEN**-0.5, HIDDEN).astype(np.float32),
                "out_bias": np.zeros(1, np.float32),
            }
        )

    def logits(self, chunk: np.ndarray, rows: np.ndarray) -> np.ndarray:
        w, pooled = self.weights, np.empty((len(chunk), FILTERS), np.float32)
        for at in range(0, len(chunk), 512):
            patch = _patches(chunk[at : at + 512])
            pooled[at : at + 512] = (patch.reshape(-1, WIDTH * 8) @ w["filters"]).reshape(*patch.shape[:2], FILTERS).max(axis=1)
        hidden = np.maximum(np.maximum(pooled + w["bias"], 0) @ w["hidden"] + w["hidden_bias"], 0)
        mean = np.add.reduceat(hidden.astype(np.float64), rows[:-1]) / np.diff(rows)[:, None]
        return mean @ w["out"] + w["out_bias"][0]

    def gradients(self, chunk: np.ndarray, rows: np.ndarray, target: np.ndarray) -> dict[str, np.ndarray]:
        """Of the mean log loss over the rows."""
        w, n = self.weights, len(target)
        patch = _patches(chunk)
        response = (patch.reshape(-1, WIDTH * 8) @ w["filters"]).reshape(*patch.shape[:2], FILTERS)
        best = response.argmax(axis=1)
        pooled = np.take_along_axis(response, best[:, None], 1)[:, 0] + w["bias"]
        active = np.maximum(pooled, 0)
        hidden = active @ w["hidden"] + w["hidden_bias"]
        judged = np.maximum(hidden, 0)
        size = np.diff(rows)
        mean = np.add.reduceat(judged, rows[:-1]) / size[:, None]
        error = ((1 / (1 + np.exp(-(mean @ w["out"] + w["out_bias"][0]))) - target) / n).astype(np.float32)
        back = np.repeat(error / size, size)[:, None].astype(np.float32) * w["out"] * (hidden > 0)
        front = (back @ w["hidden"].T) * (pooled > 0)
        seen = patch[np.arange(len(chunk))[:, None], best]
        return {
            "filters": np.einsum("cfp,cf->pf", seen, front),
            "bias": front.sum(0),
            "hidden": active.T @ back,
            "hidden_bias": back.sum(0),
            "out": mean.T @ error,
            "out_bias": error.sum(keepdims=True),
        }


def fit(texts: list[str], target: np.ndarray, share: float, epochs: int = 12, batch: int = 32, seed: int = 1) -> ByteNetwork:
    """Train on whole texts with Adam; the bias is then moved from the sample's class balance to ``share``."""
    net = ByteNetwork.new(seed)
    if not len(texts) or target.min() == target.max():
        net.weights["out"][:] = 0
        net.weights["out_bias"][:] = np.log(share / (1 - share))
        return net
    encoded = [np.frombuffer(t.encode(), np.uint8) for t in texts]
    draw, step = np.random.default_rng(seed), 0
    first = {k: np.zeros_like(v) for k, v in net.weights.items()}
    second = {k: np.zeros_like(v) for k, v in net.weights.items()}
    steps = epochs * -(-len(texts) // batch)
    for _ in range(epochs):
        order = draw.permutation(len(texts))
        for at in range(0, len(order), batch):
            rows = order[at : at + batch]
            step += 1
            rate = 0.006 * (1 - step / (steps + 1))
            part = [encoded[i] for i in rows]
            chunk, bounds = chunks(np.concatenate(part), np.cumsum([0, *map(len, part)]))
            for k, g in net.gradients(chunk, bounds, target[rows]).items():
                first[k] = 0.9 * first[k] + 0.1 * g
                second[k] = 0.99 * second[k] + 0.01 * g * g
                scale = np.sqrt(second[k] / (1 - 0.99**step)) + 1e-8
                net.weights[k] -= (rate * first[k] / (1 - 0.9**step) / scale).astype(np.float32)
    held = target.mean()
    net.weights["out_bias"] += np.float32(np.log(share / (1 - share)) - np.log(held / (1 - held)))
    return net


def train(docs: DataFrame, labels: DataFrame, per_class: int = TRAIN_PER_CLASS, id_col: str = "doc_id", text_col: str = "text") -> ByteNetwork:
    """Fit the network to ``labels.quality`` (1 good, 0 poor) on at most ``per_class`` texts of each class."""
    return fit(*labelled_sample(docs, labels, "quality", per_class, id_col, text_col))


def score(docs: DataFrame, network: ByteNetwork, text_col: str = "text", output: str = "score") -> DataFrame:
    """``docs`` with the probability that each whole text is good.

    Null and empty texts are scored as a chunk of zero bytes.  An existing column named
    as ``output`` is replaced.
    """
    kept = [c for c in docs.columns if c != output]
    schema = docs.select(*kept).schema.add(output, "double")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = byte_view(batch.column(kept.index(text_col)))
            found = [np.zeros(0)]
            for a, b in blocks(offsets):
                found.append(network.logits(*chunks(data[offsets[a] : offsets[b]], offsets[a : b + 1] - offsets[a])))
            probability = 1 / (1 + np.exp(-np.concatenate(found)))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(probability, pa.float64())], names=[*kept, output])

    return docs.select(*kept).mapInArrow(run, schema)
