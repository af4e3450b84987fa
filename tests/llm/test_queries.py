"""Corpus jobs as a whole: the columns they return on the smallest table and the odd copy, against plain versions."""

import os
from hashlib import sha256

import pytest

from tidewater.llm import queries, vocabulary

FOLDERS = pytest.mark.parametrize("folder", ["sf0.001", "odd"])


@FOLDERS
def test_byte_encoded_documents_equal_the_library(spark, data_root, folder):
    encode = vocabulary.encoder(vocabulary.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], queries.BYTE_RANKS)))
    want = set()
    for r in spark.read.parquet(f"{data_root}/{folder}/documents.parquet").collect():
        ids = encode(r.text or "").astype("<u4")
        want.add((r.doc_id, len(ids), sha256(ids.tobytes()).hexdigest(), sha256((r.text or "").encode()).hexdigest()))
    got = queries.byte_encoded_documents(spark, f"{data_root}/{folder}")
    assert got.columns == ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"]
    assert set(map(tuple, got.collect())) == want
