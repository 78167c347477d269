"""The corpus operators applied to whole tables.

Each job is a function ``(spark, folder) -> DataFrame`` over a folder with the
tables ``documents``, ``labels``, ``embeddings`` and ``pages`` as Parquet.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from greenmiles.llm import (
    bestfit, centroids, embeddings, fingerprints, html, infill, licenses, minhash, neighbours, packing, pii, shards, tokens,
    toxicity,
)

#: Ids with this remainder are held out from every training.
HELD_OUT = 2
TOXIC_FROM = 0.3


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def held_out(id_col: str = "doc_id"):
    """True for the quarter of ids, by their CRC-32, that no model learns from."""
    return F.crc32(F.col(id_col).cast("string")) % 4 == HELD_OUT


def toxicity_model(spark: SparkSession, folder: str) -> toxicity.CompressionModel:
    """The toxicity model fitted to the labelled documents that are not held out."""
    labels = _table(spark, folder, "labels").filter(~held_out())
    return toxicity.train(_table(spark, folder, "documents"), labels)


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score of every document, and whether its label was held out."""
    score = toxicity_model(spark, folder).score("text")
    return (
        _table(spark, folder, "documents").select("doc_id", F.coalesce(held_out(), F.lit(False)).alias("held_out"), score.alias("score"))
        .withColumn("predicted", (F.col("score") >= TOXIC_FROM).cast("int"))
    )


def balanced_shards(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in 16 shards of nearly equal size, equal texts together."""
    return shards.balanced_shards(_table(spark, folder, "documents"), 16)


def fingerprint_stability(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of all documents, of an edited version of each (its last quarter
    replaced by the start of the next document) and how alike they are."""
    docs = _table(spark, folder, "documents").select(
        F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    n_chars = F.char_length("text")
    replaced = F.floor(n_chars / 4).cast("int")
    edited = F.concat(F.substring("text", F.lit(1), n_chars - replaced), F.substring(
        F.coalesce("next_value", F.lit("")), F.lit(1), replaced))
    rows = neighbours.with_next(docs, "doc_id", "text").select(
        "bucket", "copied", "doc_id", "text", n_chars.cast("long").alias("n_chars"), edited.alias("edited"),
        F.monotonically_increasing_id().alias("row"), F.sha2(edited, 256).alias("edited_sha256"), F.xxhash64("text").alias("text_hash"))
    keys = ["bucket", "row", "copied", "doc_id", "n_chars", "edited_sha256", "text_hash"]
    prints = fingerprints.fingerprints(rows, fingerprints.lexicon(docs), keys, ["text", "edited"])
    following = F.lead("text_fingerprint").over(neighbours.next_in_order("doc_id", "text_hash"))
    return (
        prints.withColumn("next_fingerprint", following).filter(~F.col("copied"))
        .select("doc_id", "n_chars", "edited_sha256",
                F.array_join("text_fingerprint", "-").alias("fingerprint"),
                F.array_join("edited_fingerprint", "-").alias("edited_fingerprint"),
                fingerprints.likeness("text_fingerprint", "edited_fingerprint").alias("near_edited"),
                F.coalesce(fingerprints.likeness("text_fingerprint", "next_fingerprint"), F.lit(0.0)).alias("near_next"))
    )


def similar_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of vectors with the same label and a cosine of 0.98 or more."""
    return embeddings.similar_vectors(_table(spark, folder, "embeddings"), at_least=0.98)


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share three quarters of their five-word shingles."""
    return minhash.near_duplicates(_table(spark, folder, "documents")).drop("content_key", "group")


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Where personal data stands in each document: counts, spans and a digest of the base kinds."""

    def listed(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")

    def of(*kinds):
        return F.filter("found", lambda s: s.kind.isin(*kinds))

    base = of(*pii.BASE_KINDS)
    count = [F.size(of(kind)).cast("long").alias(f"n_{kind}") for kind in pii.BASE_KINDS]
    return _table(spark, folder, "documents").select("doc_id", pii.personal_data("text").alias("found")).select(
        "doc_id", *count, F.sha2(listed(base), 256).alias("base_sha256"), listed(F.col("found")).alias("spans"))


def license_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Licenses that each document names or quotes."""
    return licenses.scan_licenses(_table(spark, folder, "documents"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """All documents as token ids in full sequences, neighbours on a space-filling curve together."""
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], packing.RANKS)
    return packing.pack(_table(spark, folder, "documents"), ranks).drop("ids")


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of each web page."""
    return _table(spark, folder, "pages").select("page_id", "url", html.extracted("html").alias("text")).withColumn(
        "n_chars", F.char_length("text").cast("long"))


def vector_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """All vectors of 64 components around 16 centroids."""
    return centroids.cluster_vectors(_table(spark, folder, "embeddings"))


def tight_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """All documents as token ids in as few sequences as possible, none cut that fits into one."""
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], tokens.RANKS)
    return bestfit.pack_tightly(_table(spark, folder, "documents"), ranks).drop("ids")


def infilling_texts(spark: SparkSession, folder: str) -> DataFrame:
    """All documents with their middle moved to the end, as digests of the new and of the restored text."""
    return infill.infilled(_table(spark, folder, "documents")).select(
        "doc_id", "n", "form", "prefix_chars", "middle_chars", F.sha2("output", 256).alias("output_sha256"),
        F.sha2(infill.restored(), 256).alias("restored_sha256"))
