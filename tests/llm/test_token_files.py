"""Files of token ids: bit planes, segments and whole tables are read back exactly."""

import os
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from tidewater.llm import queries, token_files
from tidewater.session import work_dir


@pytest.fixture(scope="module")
def tokenizer():
    found = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    found.encode_special_tokens = True
    return found


@pytest.mark.parametrize("bits", [1, 8])
@pytest.mark.parametrize("count", [0, 1, 7, 100, 257])
def test_segments_give_back_any_range(bits, count):
    ids = np.random.default_rng(count).integers(0, 2**32 if count == 7 else 50_000, count).astype("<u4")
    lengths = [0, count // 2, count - count // 2]
    data = token_files.write_segment(3, 11, [None, -5, 2**62], lengths, ids, bits, chunk=64)
    segment = token_files.Segment(b"before" + data + b"\n", 6)
    assert (segment.part, segment.before, segment.end) == (3, 11, len(data) + 7)
    assert segment.doc_ids.tolist() == [token_files.NULL_ID, -5, 2**62] and segment.lengths.tolist() == lengths
    for a, b in [(0, None), (0, count), (count // 3, count), (count // 3, count // 2), (count, count)]:
        assert segment.ids(a, b).tolist() == ids[a:b].tolist()


def test_small_ids_need_few_planes():
    data = token_files.write_segment(0, 0, [1], [10_000], np.full(10_000, 5, "<u4"))
    assert token_files.Segment(data + b"\n").planes == 3 and len(data) < 250


def test_files_are_in_the_order_of_ids(spark, tokenizer, monkeypatch):
    texts = {9: "one two", -3: None, 4: "", 5: "\n\n\n", 70: "été " * 3000, 71: "<|endoftext|>"}
    df = spark.createDataFrame([(i, t, 1) for i, t in texts.items()] + [(None, "x", 1), (9, "one two", 1)], "doc_id long, text string, start int")
    path = work_dir(spark, "test-token-files")
    token_files.write_token_files(df.repartition(3), path, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    got = sorted(token_files.read_token_files(spark, path).collect(), key=lambda r: r.start)
    assert [r.doc_id for r in got] == [None, -3, 4, 5, 9, 9, 70, 71]
    start = 0
    for r in got:
        want = [*tokenizer.encode("x" if r.doc_id is None else texts[r.doc_id] or "", add_special_tokens=False).ids, 1]
        assert r.start == start and np.frombuffer(r.ids, "<u4").tolist() == want
        start += len(want)


def test_empty_table_gives_no_documents(spark):
    path = work_dir(spark, "test-no-token-files")
    none = spark.createDataFrame([], "doc_id long, text string")
    token_files.write_token_files(none, path, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    assert token_files.read_token_files(spark, path).count() == 0


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_whole_table_is_read_back(spark, data_root, folder, tokenizer):
    start, want = 0, []
    for r in sorted(spark.read.parquet(f"{data_root}/{folder}/documents.parquet").collect(), key=lambda r: r.doc_id):
        ids = np.array([*tokenizer.encode(r.text or "", add_special_tokens=False).ids, 1], "<u4")
        want.append((r.doc_id, start, len(ids), zlib.crc32(ids.tobytes())))
        start += len(ids)
    got = queries.token_file_documents(spark, f"{data_root}/{folder}")
    assert got.columns == ["doc_id", "start", "n_tokens", "ids_crc32"]
    assert sorted(map(tuple, got.collect())) == want
