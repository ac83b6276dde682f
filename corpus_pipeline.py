"""Preparing a corpus for training: from raw documents to packed token sequences.

``run(spark, folder)`` applies the stages to the folder's documents. Each stage is
written as a table in the shared checkpoint folder and read again by the next, so a
lost executor never sets the work back by more than one stage.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crashlens.llm import language, mixing, near_duplicates, packing, personal_data
from crashlens.llm.queries import default_tokenizer
from crashlens.session import checkpoint_root
from crashlens.sources import read_table


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents that are in no language: null texts and texts without a letter.

    The lang column becomes the language found. Where no text is labelled, there is
    nothing to learn languages from, and lang stays null.
    """
    model = language.train(docs)
    if not model.languages:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    # The other columns wait in one of their own, so that none is taken for a figure of the model.
    others = F.struct(F.lit(0), *[F.col(f"`{c}`") for c in docs.columns if c != "text"])
    found = language.predict(docs.select("text", others.alias("document")), model)
    kept = found.where(F.col("lang_pred") != language.UNKNOWN)
    return kept.select(*[F.col({"lang": "lang_pred", "text": "text"}.get(c, f"document.`{c}`")).alias(c) for c in docs.columns])


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps one document of each group of near duplicates."""
    return near_duplicates.drop_near_duplicates(docs)


def hide_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replaces personal data by marks."""
    return personal_data.mask_personal_data(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Takes from every source the number of words that its weight gives it."""
    return mixing.mix_documents(docs)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Packs all documents into token sequences."""
    return packing.pack_documents(docs, default_tokenizer())


STAGES = [
    ("language", keep_known_languages),
    ("near_duplicates", keep_one_of_each),
    ("personal_data", hide_personal_data),
    ("mixing", mix_sources),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The packed sequences of the folder's documents."""
    docs = read_table(spark, sf_dir, "documents")
    folder = f"{checkpoint_root(spark)}/corpus-{uuid.uuid4().hex}"
    for number, (name, stage) in enumerate(STAGES):
        path = f"{folder}/{number}-{name}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
