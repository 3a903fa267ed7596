"""From raw documents to packed training sequences, one stored stage after another.

Every stage takes the documents that the one before it kept and returns them in
the same columns; the last returns the place of each piece in a sequence. Stages
are written as Parquet to the session's shared folder and read again, so that a
stage never computes an earlier one a second time.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from yieldlens.llm import exact_index, ngram_join, packing, quality_rules, repeats
from yieldlens.llm.pieces import tokenizer_file
from yieldlens.session import store_path

#: Bytes that a passage of over 50 words has in 99 of 100 places of ordinary prose.
PASSAGE_BYTES = 225


def good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the weighed quality rules accept."""
    return quality_rules.keep_good(docs)


def distinct_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of equal texts."""
    return exact_index.keep_one(docs, store_path(spark, "exact-index", uuid.uuid4().hex))


def dissimilar_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each class of near-duplicates."""
    return ngram_join.keep_one_per_class(docs)


def documents_without_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the passages of over 50 words that occur more than once."""
    return repeats.drop_repeats(docs, PASSAGE_BYTES)


def packed_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Place of every document piece in training sequences."""
    return packing.pack_documents(docs, tokenizer_file("byte_bpe_50k.json"))


STAGES = [
    ("quality rules", good_documents),
    ("exact dedup", distinct_documents),
    ("n-gram similarity join", dissimilar_documents),
    ("repeated string removal", documents_without_repeats),
    ("best-fit packing", packed_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table of a folder."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    folder = store_path(spark, "corpus", uuid.uuid4().hex)
    for k, (name, stage) in enumerate(STAGES):
        path = f"{folder}/{k}-{name.replace(' ', '-')}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
