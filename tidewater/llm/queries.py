"""Corpus jobs over the tables ``documents``, ``embeddings``, ``pages`` and ``labels`` of a data folder.

Each job applies one operator of this package with its production parameters to the whole table.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm import (
    byte_bpe, clustering, near_duplicates, nearest, packing, quality, token_counts, token_files, toxicity, warc, whitening,
)
from tidewater.session import work_dir
from tidewater.sources.tables import read_table

#: Vocabulary files in the folder that TOKENIZER_DIR names.
WORD_TOKENIZER = "word_bpe_49k.json"
BYTE_RANKS = "byte_bpe_50k.tiktoken"


def _vocabulary(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def similar_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five best matches of every fiftieth vector among all others."""
    vectors = nearest.whole_vectors(read_table(spark, data_dir, "embeddings"))
    return nearest.top_k(vectors, vectors.where("vec_id % 50 = 0"), 5)


def toxic_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's toxicity probabilities by category, and whether it counts as toxic."""
    docs = read_table(spark, data_dir, "documents")
    chain = toxicity.train(docs, read_table(spark, data_dir, "labels"))
    scored = toxicity.score(docs.select("doc_id", "text"), chain)
    return scored.select("doc_id", *(F.col(c).alias(f"p_{c}") for c in chain.categories), (F.col("toxic") >= 0.5).alias("is_toxic"))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where every piece of every document lies in sequences of 4096 tokens, with a checksum of its ids."""
    pieces = packing.pack(read_table(spark, data_dir, "documents"), _vocabulary(WORD_TOKENIZER))
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def byte_encoded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token count of every document, and digests of its ids and of the bytes decoded from them."""
    decoded = byte_bpe.encode(read_table(spark, data_dir, "documents"), _vocabulary(BYTE_RANKS), decoded=True)
    n_tokens = (F.octet_length("ids") / 4).cast("long")
    return decoded.select("doc_id", n_tokens.alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The component of near-duplicates that every document belongs to."""
    return near_duplicates.near_duplicates(read_table(spark, data_dir, "documents"))


def tokens_per_line(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokens of every line of every document, as they fall when the document is encoded as a whole."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", token_counts.lines().alias("sections"))
    return token_counts.count_tokens(docs, _vocabulary(BYTE_RANKS))


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to web archives and report what a reader finds there."""
    path = work_dir(spark, "archives")
    warc.write_archives(read_table(spark, data_dir, "pages"), path)
    number = lambda c: F.regexp_extract(c, r"(\d+)>$", 1).cast("long")
    own = F.sha2("payload", 256)
    return warc.read_archives(spark, path).select(
        number("record_id").alias("page_id"),
        F.col("declared_length").alias("payload_bytes"),
        F.coalesce(own, "digest").alias("payload_digest"),
        F.col("type").alias("record_type"),
        F.when(F.col("refers_to").isNotNull(), number("refers_to")).alias("refers_to"),
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document, learned from two thirds of the labels; the rest are held out."""
    docs = read_table(spark, data_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    network = quality.train(docs, read_table(spark, data_dir, "labels").where(~held_out))
    scored = quality.score(docs.select("doc_id", "text"), network)
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def clustered_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every vector's cluster of forty after five rounds, its distance to the centroid and how tight the clusters are."""
    return clustering.cluster(nearest.whole_vectors(read_table(spark, data_dir, "embeddings")))


#: Whitened values do not depend on the scale; it sets how finely entries are told apart.
WHITENING_SCALE, WHITENING_SHIFT = 1024, 100_000


def whitened_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first eight whitened components of every vector, with their share of all variance."""
    vectors = nearest.whole_vectors(read_table(spark, data_dir, "embeddings"), WHITENING_SCALE)
    return whitening.whiten(vectors.withColumn("vector", F.transform("vector", lambda x: x + WHITENING_SHIFT)))


def token_file_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the token ids of all documents to files of bit planes and report what a reader finds there."""
    path = work_dir(spark, "token-files")
    token_files.write_token_files(read_table(spark, data_dir, "documents"), path, _vocabulary(WORD_TOKENIZER))
    ids = token_files.read_token_files(spark, path)
    n_tokens = (F.octet_length("ids") / 4).cast("long")
    return ids.select("doc_id", "start", n_tokens.alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))
