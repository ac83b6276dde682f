"""The corpus jobs over a folder of tables, each a function of (spark, table folder)."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crashlens.llm import (
    centroid_clusters,
    html_text,
    language,
    mixing,
    near_duplicates,
    packing,
    personal_data,
    quality,
    refill_packing,
    repeated_passages,
    token_alignment,
)
from crashlens.llm.bytehash import bound_batches
from crashlens.sources import read_table


def default_tokenizer(name: str = "word_bpe_49k.json") -> str:
    """A tokenizer file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document the mix of all sources takes, repeats counted."""
    docs = mixing.with_keys(read_table(spark, data_dir, "documents")).select("doc_id", "source", "size", "order_key")
    return mixing.taken_words(docs, mixing.mix_plan(docs)).select("doc_id", "size", "source_size", "target", "taken", "source")


def repeated_passage_cuts(spark: SparkSession, data_dir: str) -> DataFrame:
    """What removing repeated passages of 200 bytes takes from every document, and a digest of what is left."""
    cut = repeated_passages.remove_repeated_passages(read_table(spark, data_dir, "documents"))
    return cut.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The near-duplicate class of every document."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return near_duplicates.near_duplicate_classes(docs).select("doc_id", "class_id", "class_texts")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every page and its length."""
    bound_batches(spark)
    pages = read_table(spark, data_dir, "pages").select("page_id", "url", html_text.extract_text("html").alias("text"))
    return pages.withColumn("n_chars", F.length("text").cast("long"))


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in every document: counts and a digest of the four base kinds, and the list of all spans."""
    found = read_table(spark, data_dir, "documents").select("doc_id", personal_data.personal_data(F.col("text")).alias("found"))
    base = personal_data.KINDS[:4]
    count = lambda rank: F.size(F.filter("found", lambda s: s["rank"] == rank)).cast("long")
    digest = F.sha2(personal_data.span_list(F.filter("found", lambda s: s["rank"] < len(base))), 256)
    counts = [count(rank).alias(f"n_{kind.name}") for rank, kind in enumerate(base)]
    return found.select("doc_id", *counts, digest.alias("base_sha256"), personal_data.span_list(F.col("found")).alias("spans"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality counts, distances to the language's habits and the verdict for every document."""
    return quality.quality_verdicts(read_table(spark, data_dir, "documents").select("doc_id", "text", "lang"))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents packed into sequences of at most 2048 token ids."""
    return packing.pack_documents(read_table(spark, data_dir, "documents"), default_tokenizer())


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, by a model that learns from two thirds of them."""
    held_out = F.coalesce(F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(3)) == 1, F.lit(False))
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text", "lang", held_out.alias("held_out"))
    model = language.train(docs.where("not held_out"))
    return language.predict(docs.drop("lang"), model).select("doc_id", "held_out", "lang_pred", "score", "bits_per_byte")


def aligned_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the tokens of a byte-level and a sentencepiece tokenizer line up in every document."""
    docs = read_table(spark, data_dir, "documents")
    return token_alignment.align_documents(docs, default_tokenizer("byte_bpe_50k.json"), default_tokenizer("piece_bpe_32k.model"))


def vector_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cluster of every embedding, with a digest of its centroid."""
    placed = centroid_clusters.cluster_vectors(read_table(spark, data_dir, "embeddings"))
    return placed.withColumn("centroid_sha256", F.sha2(F.array_join("centroid", ","), 256)).drop("centroid")


def refilled_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents packed whole into as few sequences as possible of at most 4096 token ids."""
    return refill_packing.pack_whole_documents(read_table(spark, data_dir, "documents"), default_tokenizer())
