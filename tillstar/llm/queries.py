"""Jobs over a folder that holds the tables ``documents``, ``embeddings``, ``benchmark`` and ``pages``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstar.llm import (
    decontamination,
    hash_ring,
    language_id,
    lm_scoring,
    nearest,
    packing,
    repeated_bytes,
    shingle_join,
    token_alignment,
    vector_dedup,
)
from tillstar.llm.text_arrays import held_out


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def language_predictions(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from two thirds of the labelled ones; ``held_out`` marks the others."""
    docs = _table(spark, folder, "documents").select("doc_id", "text", "lang", held_out("doc_id", 3).alias("held_out"))
    profiles = language_id.learn_profiles(docs.where("not held_out"))
    return language_id.identify_language(docs.select("doc_id", "held_out", "text"), profiles).drop("text")


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Log-probability of every document by an n-gram model and by word frequencies, learned from four fifths of them."""
    docs = _table(spark, folder, "documents").select("doc_id", "text", (~held_out("doc_id", 5)).alias("training"))
    known = lm_scoring.Vocabulary.learn(docs.where("training"))
    scores = lm_scoring.score_texts(docs, "training", known)
    kept = [c for c in scores.columns if c not in ("doc_id", "training")]
    return scores.select("doc_id", (~F.col("training")).alias("held_out"), *kept)


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents as token pieces in sequences of 2048 tokens."""
    return packing.pack_documents(_table(spark, folder, "documents"))


def document_shards(spark: SparkSession, folder: str, shards: int = 16) -> DataFrame:
    """All documents in shards whose row counts differ by one at most; copies of a text lie together."""
    text = F.coalesce("text", F.lit(""))
    docs = _table(spark, folder, "documents").select(
        "doc_id",
        (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        F.xxhash64(text).alias("copies"),
    )
    placed = hash_ring.assign_shards(docs, ["copies"], ["copies", "doc_id"], shards)
    return placed.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold a benchmark item, as it is or with other numbers, names or units."""
    return decontamination.find_leaks(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def near_duplicate_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near copies that every document belongs to."""
    return shingle_join.similar_texts(_table(spark, folder, "documents"))


def near_duplicate_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """How many near copies every embedding has, and the group it belongs to."""
    return vector_dedup.similar_vectors(_table(spark, folder, "embeddings"))


def documents_without_repeated_strings(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document repeats 100 bytes or more of earlier text, and a digest of the rest."""
    cut = repeated_bytes.remove_repeats(_table(spark, folder, "documents"))
    removed = F.aggregate("removed", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])
    return cut.select("doc_id", "n_bytes", removed.alias("n_removed"), F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))


def token_alignments(spark: SparkSession, folder: str) -> DataFrame:
    """How the tokens of two tokenizers align in every document, and how usual the id pairs are that they link."""
    return token_alignment.rate_alignment(_table(spark, folder, "documents"))


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 embeddings of largest inner product for every twentieth one."""
    return nearest.nearest_vectors(_table(spark, folder, "embeddings"), F.col("vec_id") % 20 == 0, 20)
