"""Document operators on rows made up for the tests, against brute force, the public libraries and exact round trips."""

import os
import random
import re
from collections import Counter

import numpy as np
import pytest
import regex
from tokenizers import Tokenizer

import corpus_pipeline
from tidewater.llm import byte_bpe, fingerprints, near_duplicates, packing, quality, token_counts, toxicity, vocabulary, words

SCHEMA = "doc_id long, text string, component string, key int"
DRAW = random.Random(5)
WORDS = ["".join(DRAW.choices("abcdefgh", k=DRAW.randint(1, 7))) for _ in range(300)]


def _text(n):
    return " ".join(DRAW.choices(WORDS, k=n))


@pytest.fixture(scope="module")
def texts():
    """Nulls, empty and blank texts, repeated and edited ones, one very long, signs of many kinds."""
    base = _text(120)
    edited = [" ".join(_text(1) if DRAW.random() < rate else w for w in base.split()) for rate in (0.01, 0.02, 0.03, 0.05, 0.2)]
    odd = [None, "", "  \n", "one", "One  two\tthree four", "one two three four", "<|endoftext|> a\0b", "été é ΣΣ 你好 \U0001f600", "x" * 3000]
    found = [*odd, base, base, base.upper(), *edited, _text(20000), *(_text(DRAW.randint(1, 60)) for _ in range(40))]
    return {i * 3: t for i, t in enumerate(found)}


@pytest.fixture(scope="module")
def docs(spark, texts):
    """The texts with further columns named as some that operators use themselves."""
    return spark.createDataFrame([(i, t, "x", 1) for i, t in texts.items()], SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def vocabularies():
    folder = os.environ["TOKENIZER_DIR"]
    return os.path.join(folder, "word_bpe_49k.json"), os.path.join(folder, "byte_bpe_50k.tiktoken")


def _set(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


@pytest.mark.parametrize("tile", [None, 3])
def test_near_duplicates_equal_brute_force(docs, texts, tile, monkeypatch):
    if tile:  # so small that every bucket and group is split
        monkeypatch.setattr(near_duplicates, "BUCKET_TILE", tile)
        monkeypatch.setattr(near_duplicates, "GROUP_TILE", 200)
    sets, component = {i: _set(t) for i, t in texts.items()}, {i: i for i in texts}
    linked = [(a, b) for a in sets for b in sets if a < b and sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b])]
    for _ in sets:
        for a, b in linked:
            component[a] = component[b] = min(component[a], component[b])
    got = near_duplicates.near_duplicates(docs).collect()
    assert len(linked) > 5
    assert sorted(map(tuple, got)) == [(i, len(sets[i]), component[i], component[i] == i) for i in sorted(texts)]


def test_near_duplicates_keep_rows_without_a_clear_id(spark):
    a, b, c, d = (_text(80) for _ in range(4))
    rows = [(1, a), (1, a), (2, a), (2, a), (3, b), (3, b), (None, c), (None, c), (None, a), (4, a), (4, d), (5, None), (5, None)]
    made = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    got = Counter((r.doc_id, r.component_id, r.kept) for r in near_duplicates.near_duplicates(made).collect())
    assert got == {(1, 1, True): 2, (2, 1, False): 2, (3, 3, True): 2, (None, None, True): 3, (4, 4, True): 2, (5, 5, True): 2}
    left = Counter(map(tuple, corpus_pipeline.without_near_duplicates(spark, made, "").collect()))
    assert left == Counter(set(rows) - {(2, a)})


def test_packing_places_every_token_once(docs, texts, vocabularies):
    tokenizer = Tokenizer.from_file(vocabularies[0])
    tokenizer.encode_special_tokens = True
    rows = packing.pack(docs, vocabularies[0], window=512).collect()
    for doc, text in texts.items():
        pieces = sorted((r for r in rows if r.doc_id == doc), key=lambda r: r.start)
        want = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        assert np.frombuffer(b"".join(r.ids for r in pieces), "<u4").tolist() == want
        assert [r.start for r in pieces] == np.cumsum([0, *(r.length for r in pieces)])[:-1].tolist()
    filled = Counter()
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == filled[r.sequence_id]
        filled[r.sequence_id] += r.length
    assert all(n <= 512 and n & (n - 1) == 0 for n in filled.values())


def test_fullest_is_the_best_sum():
    for _ in range(200):
        lengths, capacity = [DRAW.randint(1, 30) for _ in range(DRAW.randint(1, 9))], DRAW.randint(1, 80)
        sums = {0}
        for n in lengths:
            sums |= {s + n for s in sums}
        taken = packing.fullest(Counter(lengths), capacity)
        assert all(Counter(lengths)[n] >= k for n, k in taken.items())
        assert sum(n * k for n, k in taken.items()) == max(s for s in sums if s <= capacity)


def test_byte_bpe_equals_the_library_and_decodes_back(docs, texts, vocabularies):
    encode = vocabulary.encoder(vocabulary.read_ranks(vocabularies[1]))
    rows = byte_bpe.decode(byte_bpe.encode(docs, vocabularies[1]), vocabularies[1]).collect()
    got = {r.doc_id: (np.frombuffer(r.ids, "<u4").tolist(), bytes(r.decoded)) for r in rows}
    assert got == {i: (encode(t or "").tolist(), (t or "").encode()) for i, t in texts.items()}


def test_ascii_texts_are_parted_by_the_same_rule():
    every, draw = regex.compile(vocabulary.SPLIT_PATTERN).findall, random.Random(1)
    for _ in range(20_000):
        text = "".join(draw.choice([chr(draw.randrange(128)), draw.choice(" \n\t'stredvml\x1ca0é")]) for _ in range(draw.randrange(12)))
        assert vocabulary.splitter()(text) == every(text)


def test_very_long_words_are_merged_in_few_steps(spark, vocabularies):
    encode = vocabulary.encoder(vocabulary.read_ranks(vocabularies[1]))
    made = ["x" * 100_000, "ab" * 20_000 + "a", "=" * 77, *("".join(DRAW.choices("abcdehinorst", k=n)) for n in (65, 66, 300, 2000)), "\U0001f600" * 30]
    df = spark.createDataFrame(list(enumerate(made)), "doc_id long, text string")
    got = {r.doc_id: np.frombuffer(r.ids, "<u4").tolist() for r in byte_bpe.encode(df, vocabularies[1]).collect()}
    assert got == {i: encode(t).tolist() for i, t in enumerate(made)}


def test_word_ids_equal_the_library_for_any_signs(vocabularies):
    tokenizer, encode, draw = Tokenizer.from_file(vocabularies[0]), words.word_encoder(vocabularies[0]), random.Random(8)
    tokenizer.encode_special_tokens = True
    kinds = [range(32, 127), range(128, 592), range(592, 0x3000), range(0x3000, 0xD7FF), range(0xE000, 0x1FFFF), [0, 9, 10, 13, 28, 32, 39, 133, 160, 0x300, 0x301, 0x345, 0x3A3, 0x2003]]
    for _ in range(20_000):
        text = "".join(chr(draw.choice(draw.choice(kinds))) for _ in range(draw.randint(1, 12)))
        assert encode(text).tolist() == tokenizer.encode(text, add_special_tokens=False).ids, ascii(text)


def test_line_tokens_add_up_to_the_whole(docs, texts, vocabularies):
    encode = vocabulary.encoder(vocabulary.read_ranks(vocabularies[1]))
    rows = token_counts.count_tokens(docs.select("doc_id", token_counts.lines().alias("sections")), vocabularies[1]).collect()
    total = Counter()
    for r in rows:
        total[r.doc_id] += r.n_tokens
    assert total == Counter({i: len(encode(t or "")) for i, t in texts.items()})


def test_crossing_tokens_follow_the_rule():
    lengths, edges = np.array([2, 4, 1]), np.array([0, 3, 3, 7])  # the second token has one byte before the edge, three after
    assert [token_counts.allocate(lengths, edges, r)[0].tolist() for r in token_counts.RULES] == [[2, 0, 1], [1, 0, 2], [1, 0, 2]]


def test_winnowing_keeps_the_rightmost_least_and_finds_shared_passages():
    text = _text(200)
    found = fingerprints.winnow(text, 8, 10)
    hashes = {i: fingerprints.winnow(text[i : i + 8], 8, 1)[0, 1] for i in range(len(text) - 7)}
    want = {min(range(i, i + 10), key=lambda p: (hashes[p], -p)) for i in range(len(hashes) - 9)}
    assert found[:, 0].tolist() == sorted(want) and all(hashes[p] == h for p, h in found)
    passage = _text(60)[:130]
    a, b = (fingerprints.winnow(_text(50) + passage + _text(50)) for _ in range(2))
    assert fingerprints.likeness(a, b) > 0 and fingerprints.likeness(a, a) == 1
    assert fingerprints.winnow("").shape == (0, 2) and len(fingerprints.winnow("ab")) == 1


def test_half_edited_short_texts_stay_alike():
    for size in range(40, 201):
        text, other = _text(200)[:size], _text(200)[:size]
        edited = text[: size - size // 2] + other[: size // 2]
        assert fingerprints.likeness(*map(fingerprints.winnow, (text, edited))) > 0, size


def test_fingerprints_of_odd_texts(docs, texts):
    got = {r.doc_id: r for r in fingerprints.fingerprint(docs, ["text"], [("text", "text")]).collect()}
    assert set(got) == set(texts) and {r.text_text_likeness for r in got.values()} == {1.0}
    assert got[0].text_fingerprint == got[3].text_fingerprint == ""


def test_classifiers_learn_and_score_every_row(spark, docs, texts):
    draw = random.Random(2)
    made = [(" ".join(draw.choices(WORDS, k=60) + ["idiot", "trash"] * (i % 4 == 0)), int(i % 4 == 0)) for i in range(400)]
    rows = [(i, t.upper().replace(" ", "!! ") if i % 3 == 0 else t, int(i % 3 != 0), y) for i, (t, y) in enumerate(made)]
    known = spark.createDataFrame(rows, "doc_id long, text string, quality int, toxic int")
    labels = known.drop("text").unionByName(spark.createDataFrame([(None, 1, 1), (5000, None, None)], "doc_id long, quality int, toxic int"))
    learned = known.where("doc_id % 5 > 0")
    chain, network = toxicity.train(learned, labels), quality.train(learned, labels)
    unseen = known.where("doc_id % 5 = 0")
    toxic = toxicity.score(unseen, chain).drop("quality").join(labels.select("doc_id", labels.toxic.alias("y")), "doc_id").collect()
    good = quality.score(unseen, network).collect()
    assert np.mean([(r.toxic >= 0.5) == r.y for r in toxic]) > 0.95
    assert np.mean([(r.score >= 0.5) == r.quality for r in good]) > 0.95
    scored = quality.score(toxicity.score(docs, chain), network).collect()
    assert len(scored) == len(texts) and all(0 <= r.score <= 1 and 0 <= r.toxic <= 1 for r in scored)


def test_empty_tables(docs, vocabularies):
    none = docs.where("doc_id < 0")
    labels = docs.selectExpr("doc_id", "1 as quality", "1 as toxic").where("doc_id < 0")
    assert near_duplicates.near_duplicates(none).count() == 0
    assert packing.pack(none, vocabularies[0]).count() == 0
    assert byte_bpe.encode(none, vocabularies[1]).count() == 0
    assert fingerprints.fingerprint(none, ["text"]).count() == 0
    assert quality.score(docs, quality.train(none, labels)).count() == docs.count()
    assert toxicity.score(none, toxicity.train(none, labels)).count() == 0
