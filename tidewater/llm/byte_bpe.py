"""Byte-level BPE as Spark expressions over distinct words.

Spark's higher-order functions fold the ranked merges over the bytes of a word, looking ranks
up in a literal map.  That is costly per word, so each word is worked out as seldom as
possible: frequent words once for all, other words once for every batch of documents that
holds them.  Documents themselves are never shuffled.
"""

from __future__ import annotations

import json
from collections import Counter
from collections.abc import Callable, Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewater.llm.vocabulary import read_ranks, splitter

#: Documents (expected number) whose words are counted to find frequent ones.
SAMPLE = 20_000
#: Frequent words that are encoded beforehand and sent to every task, at most, and their characters, at most.
FREQUENT, FREQUENT_LENGTH = 1 << 18, 64
#: Characters of text whose words are encoded together.
BATCH_CHARS = 1 << 23
#: Parts of the literal rank map.  Spark searches a map from end to end, so it is kept as an array of small maps.
BUCKETS = 131_071
#: Ids and places are packed into one long, so that the least one names the lowest rank and its first place.
PLACES = 1 << 32
#: Words of more bytes are merged at all places of the lowest rank at once.
LONG = 64


def _rank_map(ranks: dict[bytes, int]) -> Column:
    """For every pair of tokens that make up a third: the third's id times ``PLACES``, in a literal array of maps.

    The key is ``first * 65536 + second``, and its remainder by ``BUCKETS`` names the map.
    """
    buckets: list[dict[int, int]] = [{} for _ in range(BUCKETS)]
    for token, rank in ranks.items():
        for cut in range(1, len(token)):
            first, second = ranks.get(token[:cut]), ranks.get(token[cut:])
            if first is not None and second is not None:
                key = first << 16 | second
                buckets[key % BUCKETS][key] = rank * PLACES
    return F.from_json(F.lit(json.dumps(buckets)), "array<map<string,long>>").cast("array<map<long,long>>")


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` worked out once."""
    return F.transform(F.array(value), body)[0]


def encode_words(words: Column, ranks: dict[bytes, int]) -> Column:
    """Ids of each word of an array of non-empty words.

    The rank map is bound once, since each mention of it would put another copy into the plan.
    """
    if max(ranks.values()) >= 1 << 16:
        raise ValueError("ids must be below 65536")
    letters = F.from_json(F.lit(json.dumps([ranks[bytes([b])] for b in range(256)])), "array<long>")
    return _let(_rank_map(ranks), lambda table: _let(letters, lambda ids: F.transform(words, lambda word: _encode_word(word, table, ids))))


def _encode_word(word: Column, table: Column, letters: Column) -> Column:
    """Ids of one word: neighbours are merged from the lowest rank up, the leftmost first, until no merge is left."""

    def ranked(parts: Column) -> Column:
        """For every part and its right neighbour: the id of both together and the place."""

        def pair(part: Column, place: Column) -> Column:
            key = part * 65536 + F.get(parts, place + 1)
            return F.get(table, key % BUCKETS)[key] + place

        return F.transform(parts, pair)

    def without_gaps(parts: Column) -> Column:
        return F.filter(parts, lambda part: part.isNotNull())

    def first_place(parts: Column, _: Column) -> Column:
        def merge(least: Column) -> Column:
            joined, at = F.shiftright(least, 32), least % PLACES
            return without_gaps(F.transform(parts, lambda part, i: F.when(i == at, joined).when(i != at + 1, part)))

        return _let(F.array_min(ranked(parts)), lambda least: F.when(least.isNull(), parts).otherwise(merge(least)))

    def all_places(state: Column, _: Column) -> Column:
        parts = state["parts"]

        def merge(pairs: Column) -> Column:
            joined = F.shiftright(F.array_min(pairs), 32)

            def put(id_: Column) -> Column:
                marks = F.array_join(F.transform(pairs, lambda p: F.when(F.shiftright(p, 32) == id_, "1").otherwise("0")), "")
                chosen = F.split(F.replace(marks, F.lit("11"), F.lit("10")), "")  # of overlapping pairs the left one is merged
                put_in = lambda c: F.transform(parts, lambda part, i: F.when(F.get(c, i) == "1", id_).when(~F.coalesce(F.get(c, i - 1) == "1", F.lit(False)), part))
                return F.struct(without_gaps(_let(chosen, put_in)).alias("parts"), id_.isNull().alias("done"))

            return _let(joined, put)

        return F.when(state["done"], state).otherwise(_let(ranked(parts), merge))

    def fold(parts: Column) -> Column:
        merges = F.sequence(F.lit(1), F.size(parts))
        start = F.struct(parts.alias("parts"), F.lit(False).alias("done"))
        whole = F.aggregate(merges, start, all_places, lambda state: state["parts"])
        return F.when(F.size(parts) > LONG, whole).otherwise(F.aggregate(merges, parts, first_place)).cast("array<int>")

    signs = F.split(F.decode(F.encode(word, "UTF-8"), "ISO-8859-1"), "")
    return _let(F.transform(signs, lambda sign: F.get(letters, F.ascii(sign))), fold)


def _flat(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Values and offsets of a list column."""
    offsets = column.offsets.to_numpy()
    return column.values.to_numpy()[offsets[0] : offsets[-1]], offsets - offsets[0]


def frequent_words(texts: DataFrame, most: int = FREQUENT) -> DataFrame:
    """``word`` for at most ``most`` words that are frequent in a sample of the texts.

    Which words these are changes the time that encoding takes, not its result.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        split = splitter()
        for batch in batches:
            seen = Counter()
            for text in batch.column(0):
                seen.update(w for w in split(text.as_py() or "") if len(w) <= FREQUENT_LENGTH)
            yield pa.RecordBatch.from_arrays([pa.array(seen.keys(), pa.string()), pa.array(seen.values(), pa.int64())], names=["word", "n"])

    sample = texts.sample(min(1.0, SAMPLE / max(1, texts.count())), seed=1)
    counts = sample.mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))
    return counts.orderBy(F.desc("n"), "word").limit(most).select("word").repartition(64)  # else one task encodes them all


ENCODED = "doc_id long, ids binary"
DECODED = f"{ENCODED}, decoded binary"


def encode(docs: DataFrame, ranks_path: str, id_col: str = "doc_id", text_col: str = "text", decoded: bool = False) -> DataFrame:
    """``doc_id`` and ``ids`` (little-endian 32-bit integers) of every whole text, as the tiktoken library would encode it without special tokens.

    Null and empty texts have no ids.  Every row has its result, repeated ids included.  With
    ``decoded`` the result is that of :func:`decode`, made in the same Python process, which
    saves an executor the memory of another one for every task.
    """
    ranks = read_ranks(ranks_path)
    source = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    common = frequent_words(source.select("text"))
    common = common.select("word", encode_words(F.array("word"), ranks)[0].alias("ids")).toArrow().combine_chunks()
    words = common.column("word").to_pylist()
    values, offsets = _flat(common.column("ids").combine_chunks()) if words else (np.zeros(0, np.int32), np.zeros(1, np.int64))
    known = docs.sparkSession.sparkContext.broadcast({word: k for k, word in enumerate(words)})
    known_ids = docs.sparkSession.sparkContext.broadcast((values.astype(np.int32), offsets.astype(np.int64)))

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        class Numbers(dict):
            def __missing__(self, word: str) -> int:
                self[word] = k = len(self)
                return k

        find, common = splitter(), len(known.value)
        numbers, ids, sizes, places, held = Numbers(known.value), [], [], [], 0

        def row() -> pa.RecordBatch:
            others = list(islice(numbers, common, None))
            columns = (others, pa.list_(pa.string())), (ids, pa.list_(pa.int64())), (sizes, pa.list_(pa.int32())), (b"".join(places), pa.binary())
            return pa.RecordBatch.from_arrays([pa.array([c], t) for c, t in columns], names=["words", "docs", "sizes", "places"])

        for batch in batches:
            for doc_id, text in zip(batch.column(0), batch.column(1)):
                text = text.as_py() or ""
                place = np.fromiter(map(numbers.__getitem__, find(text)), np.int32)
                ids.append(doc_id.as_py())
                sizes.append(len(place))
                places.append(place)
                held += len(text)
                if held > BATCH_CHARS:
                    yield row()
                    numbers, ids, sizes, places, held = Numbers(known.value), [], [], [], 0
        yield row()

    def assemble(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        common, ends = known_ids.value
        for batch in batches:
            for r in range(batch.num_rows):
                own, docs_, sizes = (batch.column(c)[r].values for c in ("coded", "docs", "sizes"))
                values, offsets = _flat(own) if len(own) else (np.zeros(0, np.int32), np.zeros(1, np.int64))
                values, offsets = np.concatenate([common, values]), np.concatenate([ends, ends[-1] + offsets[1:]])
                places, first = np.frombuffer(batch.column("places")[r].as_buffer(), np.int32), np.concatenate([[0], np.cumsum(sizes.to_numpy())])
                for a in range(0, len(docs_), 500):
                    b = min(a + 500, len(docs_))
                    place = places[first[a] : first[b]]
                    length = offsets[place + 1] - offsets[place]
                    ends_ = np.concatenate([[0], np.cumsum(length)])
                    tokens = values[np.repeat(offsets[place] - ends_[:-1], length) + np.arange(ends_[-1])]
                    edges = (4 * ends_[first[a : b + 1] - first[a]]).astype(np.int32)
                    rows = pa.Array.from_buffers(pa.binary(), b - a, [None, pa.py_buffer(edges), pa.py_buffer(tokens.astype("<i4"))])
                    yield pa.RecordBatch.from_arrays([docs_.slice(a, b - a), rows], names=["doc_id", "ids"])

    batches = source.mapInArrow(split, "words array<string>, docs array<long>, sizes array<int>, places binary")
    coded = batches.select(encode_words(F.col("words"), ranks).alias("coded"), "docs", "sizes", "places")
    if decoded:
        return coded.mapInArrow(lambda batches: _decoded(assemble(batches), ranks_path), DECODED)
    return coded.mapInArrow(assemble, ENCODED)


def _decoded(batches: Iterator[pa.RecordBatch], ranks_path: str) -> Iterator[pa.RecordBatch]:
    tokens = {rank: token for token, rank in read_ranks(ranks_path).items()}.__getitem__
    for batch in batches:
        texts = [b"".join(map(tokens, np.frombuffer(ids.as_py() or b"", "<u4").tolist())) for ids in batch.column(1)]
        yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.binary())], names=["doc_id", "ids", "decoded"])


def decode(encoded: DataFrame, ranks_path: str) -> DataFrame:
    """``encoded`` (``doc_id``, ``ids``) with ``decoded``: the bytes of all its tokens in order.  Null ids decode to no bytes."""
    return encoded.select("doc_id", "ids").mapInArrow(lambda batches: _decoded(batches, ranks_path), DECODED)
