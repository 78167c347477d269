"""Preparation of a training corpus, from raw documents to packed token sequences.

Stages run in order; each gets all that the one before kept, as a table that
was written out and read again, so a failure repeats one stage only.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from greenmiles.llm import minhash, mixture, packing, pii, toxicity
from greenmiles.llm.queries import TOXIC_FROM, held_out
from greenmiles.llm.shared import staged


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the toxicity model, fitted to the labelled ones among them, does not reject."""
    labels = spark.read.parquet(f"{folder}/labels.parquet").filter(~held_out())
    return docs.filter(toxicity.train(docs, labels).score("text") < TOXIC_FROM)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return minhash.one_of_each_group(docs)


def redact_personal_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, with personal data replaced by its kind."""
    clean = docs.withColumn("text", pii.redacted("text"))
    if "n_chars" in docs.columns:
        clean = clean.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType))
    return clean


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents drawn so that sources have their target share of words."""
    return mixture.mixed(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token sequences of full length, with the ids of every piece."""
    return packing.pack(docs, os.path.join(os.environ["TOKENIZER_DIR"], packing.RANKS))


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("personal_data", redact_personal_data),
    ("mixture", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of ``folder``."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for _, stage in STAGES:
        docs = staged(stage(spark, docs, folder))
    return docs
