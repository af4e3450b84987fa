"""Token counts per section of a document that is encoded as a whole.

Encoding sections one by one gives other tokens at their edges than the model will see.
Here the whole text is encoded once, the byte span of every token is joined to the spans of
the sections, and a token that crosses an edge is allocated by a stated rule.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.llm.vocabulary import encoder, read_ranks

#: How a token that crosses the edge of a section is counted.
RULES = ("first", "last", "most")


def allocate(lengths: np.ndarray, edges: np.ndarray, rule: str = "first") -> tuple[np.ndarray, np.ndarray]:
    """Tokens per section, and how many of them cross an edge.

    ``lengths`` are the tokens' bytes in order and ``edges`` the sections' bounds from 0 to the
    end.  A token belongs to the section of its first byte, of its last byte, or to that which
    holds most of its bytes (the earliest of equals).  Empty sections get no token.
    """
    ends = np.cumsum(lengths)
    starts = ends - lengths
    first = np.searchsorted(edges, starts, side="right") - 1
    last = np.searchsorted(edges, ends - 1, side="right") - 1
    owner = last if rule == "last" else first.copy()
    crossing = np.flatnonzero(first != last)
    if rule == "most":
        for t in crossing:
            part = np.minimum(edges[first[t] + 1 : last[t] + 2], ends[t]) - np.maximum(edges[first[t] : last[t] + 1], starts[t])
            owner[t] = first[t] + int(part.argmax())
    size = len(edges) - 1
    return np.bincount(owner, minlength=size), np.bincount(owner[crossing], minlength=size)


def count_tokens(docs: DataFrame, ranks_path: str, rule: str = "first", id_col: str = "doc_id", sections_col: str = "sections") -> DataFrame:
    """One row per section: ``doc_id``, ``section`` (from 0), ``n_bytes``, ``n_tokens`` and ``n_crossing``.

    ``sections`` is an array of strings whose concatenation is the whole text; null elements
    are empty, and a null or empty array gives no row.  A document's counts add up to the
    tokens of its whole text.
    """
    if rule not in RULES:
        raise ValueError(f"rule must be one of {RULES}")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ranks = read_ranks(ranks_path)
        encode, width = encoder(ranks), np.zeros(max(ranks.values()) + 1, np.int64)
        for token, rank in ranks.items():
            width[rank] = len(token)
        for batch in batches:
            out = [[], [], [], [], []]
            for doc_id, sections in zip(batch.column(0), batch.column(1)):
                parts = sections.as_py() or []
                size = np.array([len(p.encode()) for p in parts], np.int64)
                tokens, crossing = allocate(width[encode("".join(parts))], np.concatenate([[0], np.cumsum(size)]), rule)
                for column, values in zip(out, ([doc_id.as_py()] * len(parts), range(len(parts)), size, tokens, crossing)):
                    column.extend(values)
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in out], names=["doc_id", "section", "n_bytes", "n_tokens", "n_crossing"])

    texts = F.transform(sections_col, lambda s: F.coalesce(s, F.lit("")))
    return docs.select(F.col(id_col).cast("long").alias("doc_id"), texts.alias("sections")).mapInArrow(
        run, "doc_id long, section long, n_bytes long, n_tokens long, n_crossing long"
    )


def lines(text_col: str = "text"):
    """The lines of a text, each with its line feed; a null or empty text is one empty line."""
    return F.split(F.coalesce(text_col, F.lit("")), "(?<=\n)")
