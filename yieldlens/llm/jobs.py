"""Runnable jobs on raw documents: each takes a Spark session and a source folder.

They read ``documents`` whole and return one row per document (or per piece),
with digests in place of texts and ids, so that a run can be compared with
another. The operators themselves return the texts, ids, spans and files.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from yieldlens.llm import (
    centroids,
    exact_index,
    license_notices,
    line_chunks,
    ngram_join,
    packing,
    quality_rules,
    repeats,
    segment_bpe,
    token_counts,
    token_files,
    toxicity,
)
from yieldlens.llm.pieces import tokenizer_file
from yieldlens.session import store_path


def documents(spark: SparkSession, source_dir: str) -> DataFrame:
    return spark.read.parquet(f"{source_dir}/documents.parquet")


def encoding_round_trip(spark: SparkSession, source_dir: str) -> DataFrame:
    """Byte-pair ids of every document and the text they decode to."""
    path = tokenizer_file("byte_bpe_50k.json")
    decoded = segment_bpe.decode_documents(segment_bpe.encode_documents(documents(spark, source_dir), path), path)
    return decoded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ",").cast("binary"), 256).alias("ids_sha256"),
        F.sha2(F.col("text").cast("binary"), 256).alias("decoded_sha256"),
    )


def packed_pieces(spark: SparkSession, source_dir: str) -> DataFrame:
    """Place of every document piece in training sequences of 1024 tokens."""
    return packing.pack_documents(documents(spark, source_dir), tokenizer_file("byte_bpe_50k.json"))


def stored_tokens(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write all documents as token files in a new shared folder and read them back."""
    folder = store_path(spark, "token-files", uuid.uuid4().hex)
    token_files.write_token_files(documents(spark, source_dir), folder, tokenizer_file("byte_bpe_50k.json"))
    return token_files.read_token_files(spark, folder).select(
        "doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32")
    )


def quality_verdicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Measures, quality probability and verdict of every document."""
    return quality_rules.judge(documents(spark, source_dir))


def exact_copies(spark: SparkSession, source_dir: str) -> DataFrame:
    """Group of equal texts of every document, and which document of it stays."""
    folder = store_path(spark, "exact-index", uuid.uuid4().hex)
    return exact_index.exact_groups(documents(spark, source_dir), folder)


def deduplicated_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document without the passages of several lines that earlier documents hold."""
    return line_chunks.drop_repeated_chunks(documents(spark, source_dir)).select(
        "doc_id", "n_lines", "n_removed", F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256")
    )


def without_repeats(spark: SparkSession, source_dir: str) -> DataFrame:
    """What remains of every document without strings of 400 bytes that occur elsewhere."""
    return repeats.remove_repeats(documents(spark, source_dir)).select(
        "row.doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"), "text"
    )


def near_duplicate_classes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Class of near-duplicates of every document, on five-word n-grams at a similarity of 0.8."""
    return ngram_join.near_duplicates(documents(spark, source_dir))


def document_token_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Token count of every document, and whether it exceeds 4096 tokens."""
    return token_counts.count_tokens(documents(spark, source_dir), tokenizer_file("piece_bpe_32k.model"))


def toxicity_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Toxicity score of every document, learned from the labelled ones that are not held out."""
    return toxicity.score(documents(spark, source_dir), spark.read.parquet(f"{source_dir}/labels.parquet"))


def named_licenses(spark: SparkSession, source_dir: str) -> DataFrame:
    """Licenses that every document names: word for word (``base_labels``), and also with typing errors (``labels``).

    ``n_base`` counts the places of exact notices, and ``first_word`` and
    ``last_word`` are where the first and last of them begin. ``score`` is the
    likeness of the best notice, 0 without any.
    """
    found = license_notices.find_notices(documents(spark, source_dir))
    exact = F.filter("found", lambda x: x["exact"])

    def joined(of: Column) -> Column:
        return F.array_join(F.array_sort(F.array_distinct(of["label"])), ",")

    return found.select(
        "doc_id", "n_words",
        F.size(exact).cast("long").alias("n_base"),
        F.array_min(exact["first_word"]).alias("first_word"),
        F.array_max(exact["first_word"]).alias("last_word"),
        joined(exact).alias("base_labels"),
        joined(F.col("found")).alias("labels"),
        F.coalesce(F.array_max("found.likeness"), F.lit(0.0)).alias("score"),
    )


def embedding_clusters(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cluster of every embedding, its squared distance to the centroid, and how tight the clusters are."""
    vectors = spark.read.parquet(f"{source_dir}/embeddings.parquet")
    return centroids.with_inertia(*centroids.cluster_vectors(vectors))
