"""Toxicity categories predicted by a classifier chain.

One linear model per category, in a fixed order.  Each model sees the words of the text
and the probabilities that the models before it gave.  While training, those
probabilities are out-of-fold: they come from models that have not seen the text, as
will be the case for new texts.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tidewater.llm.text import LOWER_CODES, PUNCTUATION, blocks, byte_view, labelled_sample, span_hashes, words

#: Words are hashed to this many features.
FEATURES = 1 << 18
#: Bytes of the word beginnings that are features too; they join the inflected forms of a word.
STEM = 5
FOLDS = 3
#: Standard errors by which a feature's share must differ between the classes to get a weight.
TELLING = 4.5

#: Labelled texts of each class that the chain is fitted on, at most.
TRAIN_PER_CLASS = 2000

#: Abusive words that turn the one label "toxic" into narrower categories, in chain order.
CATEGORY_TERMS = {
    "insult": ("clown", "idiot", "loser", "moron", "scum"),
    "contempt": ("disgusting", "pathetic", "stupid", "trash", "worthless"),
}


def features(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Feature numbers of all words and word beginnings, and the row of each."""
    starts, ends, rows = words(data, offsets, PUNCTUATION)
    codes = LOWER_CODES[data]
    whole = span_hashes(codes, starts, ends)
    stem = span_hashes(codes, starts, np.minimum(ends, starts + STEM)) + np.uint64(1)
    row = np.repeat(np.arange(len(offsets) - 1), np.diff(rows))
    column = np.concatenate([whole, stem]) % np.uint64(FEATURES)
    return column.astype(np.int64), np.concatenate([row, row])


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -50, 50)))


@dataclass
class Chain:
    """Per category: weights of the words, of the earlier categories' probabilities, and a bias."""

    categories: tuple[str, ...]
    words: np.ndarray
    earlier: np.ndarray
    bias: np.ndarray

    def probabilities(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """One row per text and one column per category."""
        column, row = features(data, offsets)
        used = self.words.any(axis=0)[column]
        pairs, count = np.unique(row[used] * FEATURES + column[used], return_counts=True)
        row, column, value = pairs // FEATURES, pairs % FEATURES, np.log1p(count)
        out = np.zeros((len(offsets) - 1, len(self.categories)))
        for k in range(len(self.categories)):
            heat = np.bincount(row, self.words[k][column] * value, len(out))
            out[:, k] = _sigmoid(heat + out[:, :k] @ self.earlier[k, :k] + self.bias[k])
        return out


def _telling(column: np.ndarray, row: np.ndarray, target: np.ndarray, size: int) -> np.ndarray:
    """Features whose share of texts differs between the classes by more than chance (a two-proportion z-test)."""
    ones = max(target.sum(), 1)
    zeros = max(len(target) - target.sum(), 1)
    with_one = np.bincount(column, target[row], size)
    seen = np.bincount(column, minlength=size)
    share = seen / len(target)
    spread = np.sqrt(np.maximum(share * (1 - share) * (1 / ones + 1 / zeros), 1e-12))
    return (np.abs(with_one / ones - (seen - with_one) / zeros) > TELLING * spread) & (seen >= 3)


def _fit_linear(column, row, value, dense, target, size, steps=150, decay=1e-4):
    """Logistic regression with Adam on the telling features and the dense ones; returns all word weights, the dense weights and the bias."""
    chosen = np.flatnonzero(_telling(column, row, target, size))
    number = np.full(size, -1)
    number[chosen] = np.arange(len(chosen))
    keep = number[column] >= 0
    column, row, value = number[column[keep]], row[keep], value[keep]
    weights = [np.zeros(len(chosen)), np.zeros(dense.shape[1]), np.zeros(1)]
    first, second = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights]
    for t in range(1, steps + 1):
        logit = np.bincount(row, weights[0][column] * value, len(target)) + dense @ weights[1] + weights[2][0]
        error = (_sigmoid(logit) - target) / len(target)
        slopes = [np.bincount(column, error[row] * value, len(chosen)) + decay * weights[0], dense.T @ error + decay * weights[1], error.sum(keepdims=True)]
        for w, g, m, v in zip(weights, slopes, first, second):
            m += 0.1 * (g - m)
            v += 0.01 * (g * g - v)
            w -= 0.3 * (1 - t / (steps + 1)) * (m / (1 - 0.9**t)) / (np.sqrt(v / (1 - 0.99**t)) + 1e-7)
    words = np.zeros(size)
    words[chosen] = weights[0]
    return words, weights[1], weights[2]


def _counted(texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row, feature and number of occurrences, a few texts at a time to keep the driver's memory small."""
    found = []
    for at in range(0, len(texts), 100):
        encoded = [np.frombuffer(t.encode(), np.uint8) for t in texts[at : at + 100]]
        column, row = features(np.concatenate(encoded), np.cumsum([0, *map(len, encoded)]))
        pairs, count = np.unique(row * FEATURES + column, return_counts=True)
        found.append((pairs // FEATURES + at, pairs % FEATURES, count))
    return tuple(np.concatenate(x) for x in zip(*found))


def fit(texts: Sequence[str], targets: Mapping[str, np.ndarray]) -> Chain:
    """Fit the chain to 0/1 ``targets`` per category, in the mapping's order.

    A category without both classes gets its constant share as its probability.
    """
    names = tuple(targets)
    chain = Chain(names, np.zeros((len(names), FEATURES), np.float32), np.zeros((len(names), len(names))), np.full(len(names), -10.0))
    if not len(texts):
        return chain
    row, column, count = _counted(texts)
    known, column = np.unique(column, return_inverse=True)
    value = np.log1p(count)
    fold = np.random.default_rng(3).permutation(len(texts)) % FOLDS
    before = np.zeros((len(texts), len(names)))
    for k, name in enumerate(names):
        target = np.asarray(targets[name], np.float64)
        if target.min() == target.max():
            chain.bias[k] = 10.0 if target[0] else -10.0
            before[:, k] = target
            continue
        for f in range(FOLDS if k + 1 < len(names) else 0):
            seen, own = fold != f, fold[row] != f
            number = np.cumsum(seen) - 1
            w, d, b = _fit_linear(column[own], number[row[own]], value[own], before[seen, :k], target[seen], len(known))
            logit = np.bincount(row[~own], w[column[~own]] * value[~own], len(texts)) + before[:, :k] @ d + b[0]
            before[~seen, k] = _sigmoid(logit[~seen])
        w, d, b = _fit_linear(column, row, value, before[:, :k], target, len(known))
        chain.words[k, known], chain.earlier[k, :k], chain.bias[k] = w, d, b[0]
    return chain


def category_targets(texts: Sequence[str], toxic: np.ndarray, terms: Mapping[str, Sequence[str]] = CATEGORY_TERMS) -> dict[str, np.ndarray]:
    """Targets of the chain from one overall label: a toxic text is in each category of which it holds a term; "toxic" comes last."""
    out = {}
    for name, listed in terms.items():
        found = re.compile(r"\b(?:" + "|".join(map(re.escape, listed)) + r")\b", re.IGNORECASE)
        out[name] = np.array([float(y == 1 and bool(found.search(t))) for t, y in zip(texts, toxic)])
    return out | {"toxic": np.asarray(toxic, np.float64)}


def train(docs: DataFrame, labels: DataFrame, per_class: int = TRAIN_PER_CLASS, id_col: str = "doc_id", text_col: str = "text") -> Chain:
    """Fit the chain to ``labels.toxic`` on at most ``per_class`` texts of each class."""
    texts, toxic, _ = labelled_sample(docs, labels, "toxic", per_class, id_col, text_col)
    return fit(texts, category_targets(texts, toxic))


def score(docs: DataFrame, chain: Chain, text_col: str = "text") -> DataFrame:
    """``docs`` with one probability column per category, from the whole text.

    Null and empty texts have no words and get the probabilities of the biases alone.
    Existing columns named as a category are replaced.
    """
    kept = [c for c in docs.columns if c not in chain.categories]
    schema = docs.select(*kept).schema
    for name in chain.categories:
        schema = schema.add(name, "double")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = byte_view(batch.column(kept.index(text_col)))
            found = [np.zeros((0, len(chain.categories)))]
            for a, b in blocks(offsets):
                found.append(chain.probabilities(data[offsets[a] : offsets[b]], offsets[a : b + 1] - offsets[a]))
            found = np.concatenate(found)
            yield pa.RecordBatch.from_arrays([*batch.columns, *(pa.array(x) for x in found.T.copy())], names=schema.names)

    return docs.select(*kept).mapInArrow(run, schema)
