"""Cleaning a corpus for training: toxic, poor and repeated documents go, the rest is packed into sequences.

Every stage works on what the one before it kept, and is written out before the next begins.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from tidewater.llm import near_duplicates, packing, quality, toxicity
from tidewater.llm.tables import Written
from tidewater.sources.tables import read_table


def without_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents whose overall toxicity is 0.5 or more."""
    chain = toxicity.train(docs, read_table(spark, sf_dir, "labels"))
    scored = toxicity.score(docs.withColumn("_text", docs["text"]), chain, "_text")
    return scored.where("toxic < 0.5").select(docs.columns)


def without_poor(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents whose quality score is below 0.5."""
    network = quality.train(docs, read_table(spark, sf_dir, "labels"))
    return quality.score(docs, network, output="_score").where("_score >= 0.5").select(docs.columns)


def without_repeated_rows(docs: DataFrame) -> DataFrame:
    """Keep one of several equal rows; whole rows are compared only where the id is null or repeated."""
    repeated = docs.where("doc_id is not null").groupBy("doc_id").count().where("count > 1").select("doc_id")
    repeated = Written(repeated, "repeated-ids").df
    compared = docs.join(repeated, "doc_id", "left_semi").select(docs.columns).unionByName(docs.where("doc_id is null"))
    single = docs.where("doc_id is not null").join(repeated, "doc_id", "left_anti").select(docs.columns)
    return single.unionByName(compared.distinct())


def without_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of every group of near-duplicates, and one of several equal rows.

    Documents without an id are kept.
    """
    dropped = near_duplicates.near_duplicates(docs).where("not kept").select("doc_id")
    return without_repeated_rows(docs).join(dropped, "doc_id", "left_anti").select(docs.columns)


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Training sequences of 4096 tokens, as pieces of documents with their token ids."""
    return packing.pack(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("toxicity", without_toxic),
    ("quality", without_poor),
    ("near_duplicates", without_near_duplicates),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The result of the last stage over the table ``documents`` of ``sf_dir``."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = Written(stage(spark, docs, sf_dir), f"corpus-{name}").df
    return docs
