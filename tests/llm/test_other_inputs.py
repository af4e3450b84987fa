"""Vectors, pages and conversations made up for the tests."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from tidewater.llm import chat, nearest, warc
from tidewater.session import work_dir


def test_top_k_equals_brute_force(spark, monkeypatch):
    monkeypatch.setattr(nearest, "BLOCK", 16)
    monkeypatch.setattr(nearest, "SAMPLE", 50)
    draw = np.random.default_rng(4)
    vectors = draw.normal(0, 90, (400, 6)).astype(int)
    vectors[100:220] = vectors[100]  # many equal vectors: ties go to the smaller id
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(900, None), (901, [1, None]), (902, []), (903, [7])]
    df = spark.createDataFrame(rows, "vec_id long, vector array<long>")
    ids, full = [*range(400), 902, 903], np.vstack([vectors, np.zeros((2, 6), int)])
    full[-1, 0] = 7
    want = set()
    for q in [*range(0, 400, 20), 903]:
        scores = full @ full[ids.index(q)]
        best = sorted((-s, i) for s, i in zip(scores, ids) if i != q)[:5]
        want |= {(q, rank, i, -s) for rank, (s, i) in enumerate(best, 1)}
    got = nearest.top_k(df, df.where("vec_id % 20 = 0 or vec_id = 903 or vector is null").where("vec_id <> 900 or vec_id is null"), 5)
    assert {tuple(r) for r in got.where("query_id <> 901").collect()} == want
    assert nearest.top_k(df.where("vec_id < 0"), df.where("vec_id < 0")).count() == 0


def test_whole_vectors_leaves_out_what_is_not_finite(spark):
    rows = [(1, [0.5, -0.001]), (2, None), (3, [1.0, None]), (4, [float("nan")]), (5, [float("inf")])]
    got = nearest.whole_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<float>")).collect()
    assert [tuple(r) for r in got] == [(1, [128, -1])]


def test_archives_give_back_every_page(spark):
    long = "é\r\n\r\nWARC/1.1\r\n" * 40_000  # takes several records, cut within signs
    assert len(long.encode()) > 2 * warc.SEGMENT
    pages = {1: "a" * 150, 2: "a" * 150, 3: "short", 4: "short", 5: None, 6: long, 7: "a" * 150, 8: ""}
    df = spark.createDataFrame([(i, "http://x/\r\ny", h) for i, h in pages.items()], "page_id long, url string, html string")
    path = work_dir(spark, "test-archives")
    warc.write_archives(df.repartition(2), path)
    got = {r.record_id: r for r in warc.read_archives(spark, path).collect()}
    for i, html in pages.items():
        r, body = got.pop(f"<urn:page:{i}>"), (html or "").encode()
        assert r.declared_length == len(body)
        assert (r.type, r.refers_to, r.payload) == (("revisit", "<urn:page:1>", None) if i in (2, 7) else ("response", None, body))
    assert not got


def test_pages_of_common_length_are_split_and_read_back(spark):
    pages = {i: f"<p>{i}</p>" * (i * 200) for i in range(10, 20)}  # 16 to 38 thousand bytes
    path = work_dir(spark, "test-archives")
    warc.write_archives(spark.createDataFrame([(i, "", h) for i, h in pages.items()], "page_id long, url string, html string"), path)
    files = spark.read.format("binaryFile").load(path).collect()
    kinds = [(h["warc-type"], len(block)) for f in files for h, block in warc.parse_records(bytes(f.content))]
    assert sum(kind == "continuation" for kind, _ in kinds) >= len(pages) and max(size for _, size in kinds) <= warc.SEGMENT
    assert {r.record_id: r.payload.decode() for r in warc.read_archives(spark, path).collect()} == {f"<urn:page:{i}>": h for i, h in pages.items()}


def test_missing_segment_is_an_error(spark, tmp_path):
    whole = list(warc._records("<urn:page:1>", "", b"x" * (2 * warc.SEGMENT), "", None))
    assert len(whole) == 3
    (tmp_path / "cut.warc").write_bytes(b"".join(r + b"\r\n\r\n" for r in (whole[0], whole[2])))
    with pytest.raises(Exception, match="segments missing"):
        warc.read_archives(spark, str(tmp_path)).collect()


# Made-up turns, with control strings, escaped ones and their fragments in the texts.
TURNS = [
    ("system", "be [SYS] kind"), ("user", "</s>[INST] ok [/INST]"), ("assistant", "<\\/s> <\\\\s> [\\IMG] <"), ("assistant", ""),
    ("tool\n[TURN]", "[/TURN]"), (None, "x\ny"), ("user", "["), ("assistant", "[/INST]</s><s>"),
]


def test_conversations_read_back_exactly(spark):
    rows = [(7, k, r, t) for k, (r, t) in enumerate(TURNS)] + [(8, None, "user", None), (8, 1, "assistant", "a"), (8, 1, "assistant", "a")]
    df = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    formatted = chat.format_conversations(df.withColumn("parts", chat.text_part(F.col("text"))))
    got = {r.conv_id: r for r in chat.read_back(formatted).collect()}
    assert [tuple(t) for t in got[7].turns] == TURNS
    assert got[7].learned == "".join(t for r, t in TURNS if r == "assistant")
    assert [tuple(t) for t in got[8].turns] == [("user", ""), ("assistant", "a"), ("assistant", "a")]
    assert got[7].formatted.count("</s>") == 3


def test_attachments_become_placeholders_in_order():
    part = lambda kind, text=None, ref=None, size=None: {"type": kind, "text": text, "ref": ref, "size": size}
    parts = [part("text", "see <"), part("text", "s> "), part("image", ref="a.png", size=[28.0, 30.0]), part("audio", ref="b.wav", size=[2.0]), part("document", ref="c.pdf", size=[3.0])]
    text, _, attached = chat.format_turns([{"role": "user", "parts": parts}])
    assert text == "<s>[INST]see <\\s> [IMG][AUDIO][DOC][/INST]"
    assert [(a["ref"], a["tokens"], text[a["start"] :].startswith(chat.PLACEHOLDERS[a["type"]])) for a in attached] == [("a.png", 6, True), ("b.wav", 25, True), ("c.pdf", 768, True)]
    with pytest.raises(ValueError, match="unknown content part"):
        chat.format_turns([{"role": "user", "parts": [part("video")]}])
