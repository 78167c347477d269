"""License notices in text by diagonal voting.

Every run of words in a text is looked up among the runs of words of known
notices.  A hit at word i of the text and word j of the notice votes for the
diagonal i - j.  A notice that stands in the text puts all its votes on one
diagonal; where words were added or left out, on neighbouring ones, which are
merged.  A place counts if enough of the notice's runs lie on it.

Everything here is DataFrame expressions; there is no Python on the data path.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

#: Names of licenses as they stand in running text; all words must stand together.
PHRASES = {
    "mit license": "mit",
    "apache license": "apache",
    "general public license": "gpl",
}
#: Openings of notices; a place needs SPAN_SHARE of their runs of three words.
NOTICES = {
    "permission is hereby granted free of charge to any person obtaining a copy of this software": "mit",
    "you may not use this file except in compliance with the license": "apache",
    "this program is free software you can redistribute it and or modify it under the terms of the gnu": "gpl",
    "redistribution and use in source and binary forms with or without modification are permitted": "bsd",
    "this source code form is subject to the terms of the mozilla public license": "mpl",
    "licensed under cc by": "cc",
    "licensed under a creative commons attribution": "cc",
}
SPAN_SHARE = 0.6
#: Diagonals at most so far apart are one place.
DRIFT_WORDS = 4


def words(text: Column | str) -> Column:
    """Lower-case runs of ASCII letters and digits and of all characters beyond ASCII; null gives none."""
    text = F.col(text) if isinstance(text, str) else text
    return F.array_remove(F.split(F.lower(F.coalesce(text, F.lit(""))), r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"), "")


def _runs(spark: SparkSession) -> DataFrame:
    """The runs of words of all phrases (two words) and notices (three): a few hundred rows."""
    rows = []
    for i, (text, label) in enumerate([*PHRASES.items(), *NOTICES.items()]):
        w, size = text.split(), 2 if i < len(PHRASES) else 3
        n = len(w) - size + 1
        rows += [(w[j], w[j + 1], w[j + 2] if size == 3 else None, i, label, i < len(PHRASES), j, 1 << j, n) for j in range(n)]
    return spark.createDataFrame(
        rows, "t0 string, t1 string, t2 string, notice int, label string, is_phrase boolean, at int, bit long, n_runs int")


def license_places(docs: DataFrame, key: Column, text_col: str = "text") -> DataFrame:
    """One row for each place of a phrase or notice: ``key``, ``label``, ``is_phrase``,
    ``start`` (word from 0) and ``share`` of the runs found there.  Rows with equal
    keys must have equal texts and are reported once."""
    w = F.col("w")
    following = F.arrays_zip(w.alias("a"), F.slice(w, 2, F.greatest(F.size(w), F.lit(1))).alias("b"),
                             F.slice(w, 3, F.greatest(F.size(w), F.lit(1))).alias("c"))
    hits = (
        docs.select(key.alias("key"), words(text_col).alias("w"))
        .select("key", F.posexplode(following).alias("i", "run"))
        .select("key", "i", F.col("run.a").alias("w0"), F.col("run.b").alias("w1"), F.col("run.c").alias("w2"))
        .join(F.broadcast(_runs(docs.sparkSession)),
              (F.xxhash64("w0", "w1") == F.xxhash64("t0", "t1")) & (F.col("t2").isNull() | (F.col("w2") == F.col("t2"))))
    )
    votes = hits.groupBy("key", "notice", "label", "is_phrase", "n_runs", (F.col("i") - F.col("at")).alias("diagonal")).agg(
        F.bit_or("bit").alias("runs"))
    order = Window.partitionBy("key", "notice").orderBy("diagonal")
    apart = F.col("diagonal") - F.lag("diagonal").over(order)
    places = votes.withColumn("opens", (F.col("is_phrase") | apart.isNull() | (apart > DRIFT_WORDS)).cast("int"))
    places = places.withColumn("place", F.sum("opens").over(order))
    merged = places.groupBy("key", "notice", "label", "is_phrase", "n_runs", "place").agg(
        F.min("diagonal").alias("start"), F.bit_count(F.bit_or("runs")).alias("found"))
    share = F.col("found") / F.col("n_runs")
    enough = F.when(F.col("is_phrase"), F.col("found") == F.col("n_runs")).otherwise(share >= SPAN_SHARE)
    return merged.filter(enough).select("key", "label", "is_phrase", F.greatest("start", F.lit(0)).alias("start"), share.alias("share"))


def scan_licenses(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Licenses named or quoted in each document.

    Returns for each row of ``docs``: the id as ``doc_id``, ``n_words``,
    ``n_base`` (places of license names), ``first_word`` and ``last_word``
    (their first and last start), ``base_labels`` and ``labels`` (with the
    notices' labels; distinct, sorted, comma-joined, empty for none) and
    ``score`` (the largest share found of any).  Null and empty texts have no
    words.  Repeated rows each get the same result.  Other columns are ignored.
    """
    key = F.xxhash64(F.col(id_col), F.col(text_col))
    base = F.col("is_phrase")
    found = license_places(docs, key, text_col).groupBy("key").agg(
        F.count(F.when(base, 1)).alias("n_base"),
        F.min(F.when(base, F.col("start"))).cast("long").alias("first_word"),
        F.max(F.when(base, F.col("start"))).cast("long").alias("last_word"),
        F.array_join(F.sort_array(F.collect_set(F.when(base, F.col("label")))), ",").alias("base_labels"),
        F.array_join(F.sort_array(F.collect_set("label")), ",").alias("labels"),
        F.max("share").alias("score"))
    rows = docs.select(F.col(id_col).alias("doc_id"), key.alias("key"), F.size(words(text_col)).cast("long").alias("n_words"))
    return rows.join(found, "key", "left").select(
        "doc_id", "n_words", F.coalesce("n_base", F.lit(0).cast("long")).alias("n_base"), "first_word", "last_word",
        F.coalesce("base_labels", F.lit("")).alias("base_labels"), F.coalesce("labels", F.lit("")).alias("labels"),
        F.coalesce("score", F.lit(0.0)).alias("score"))
