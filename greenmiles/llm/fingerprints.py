"""Document fingerprints by I-Match with several randomised lexicons.

A text is reduced to the terms whose document frequency lies within a band:
very common terms say nothing, very rare ones change with every typing error.
The sorted distinct terms are hashed once for each of many random subsets of the
lexicon.  A local edit changes only the subsets that its terms fall in, so the
share of equal hashes tells how alike two texts are.  Short texts may have hardly
a term within the band, so subsets of all terms are hashed beside them.

Everything here is DataFrame expressions; there is no Python on the data path.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Share of all documents that a term of the lexicon occurs in.
LEAST_SHARE, MOST_SHARE = 0.001, 0.1
#: Each tier has SUBSETS disjoint subsets, each with one in so many terms: one
#: tier suits short texts, another long ones.
TIERS = (32, 256, 2048)
SUBSETS = 12


def terms(text: Column | str) -> Column:
    """Distinct lower-case runs of letters and digits; null gives none."""
    text = F.col(text) if isinstance(text, str) else text
    parts = F.split(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}\p{N}]+")
    return F.array_distinct(F.array_remove(parts, ""))


def lexicon(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Hashes of the terms within the band, from the document frequencies over all of ``docs``.

    The result is small whatever the size of the corpus: terms that occur in a
    share s of all documents number at most (mean terms per document) / s.
    """
    n = docs.count()
    counts = docs.select(F.explode(terms(text_col)).alias("term")).groupBy(F.xxhash64("term").alias("term")).count()
    return counts.filter(F.col("count").between(LEAST_SHARE * n, max(2.0, MOST_SHARE * n))).select("term")


def _hash(found: Column) -> Column:
    return F.lower(F.lpad(F.hex(F.xxhash64(found)), 16, "0"))


def _once(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once, however often ``body`` uses it."""
    return F.transform(F.array(value), body)[0]


def _fingerprint(text_hash: Column, found: Column) -> Column:
    """Array of hashes: all terms first, then for each tier the subsets of the lexicon's terms and those of all terms; '' for an empty subset."""
    whole = F.when(F.size(found) > 0, _hash(found)).otherwise(F.lower(F.lpad(F.hex(text_hash), 16, "0")))
    inside = F.filter(found, lambda t: t.bitwiseAND(F.lit(1)) == 1)
    return F.concat(F.array(whole), *[_subset_hashes(kind, tier) for tier in range(len(TIERS)) for kind in (inside, found)])


def _subset_hashes(found: Column, tier: int) -> Column:
    def subset(term: Column) -> Column:
        return F.pmod(F.shiftright(term, 8 + 12 * tier), F.lit(TIERS[tier]))

    def hashes(picked: Column) -> Column:
        return F.transform(F.sequence(F.lit(0).cast("long"), F.lit(SUBSETS - 1).cast("long")), lambda k: _once(
            F.filter(picked, lambda t: subset(t) == k), lambda own: F.when(F.size(own) > 0, F.substring(_hash(own), 1, 8)).otherwise("")))

    return _once(F.filter(found, lambda t: subset(t) < SUBSETS), hashes)


def fingerprints(texts: DataFrame, lexicon_terms: DataFrame, keys: list[str], text_cols: list[str]) -> DataFrame:
    """One row for each distinct ``keys`` with an array column ``<text>_fingerprint`` for each text column.

    Null counts as empty.  Rows with equal keys must have equal texts.  If
    ``texts`` is already partitioned by some of the keys, no row moves.
    """
    marked = [F.struct(F.lit(i).alias("which"), F.array_append(terms(c), F.concat(
        F.lit("\0"), F.xxhash64(F.coalesce(F.col(c), F.lit(""))).cast("string"))).alias("terms"))
        for i, c in enumerate(text_cols)]
    exploded = (
        texts.select(*keys, F.explode(F.array(*marked)).alias("v"))
        .select(*keys, F.col("v.which").alias("which"), F.explode("v.terms").alias("word"))
        .withColumn("own", F.when(F.startswith("word", F.lit("\0")), F.substring("word", 2, 20).cast("long")))
        .withColumn("term", F.xxhash64("word"))
    )
    inside = F.broadcast(lexicon_terms.withColumn("inside", F.lit(1).cast("long")))
    flagged = exploded.join(inside, "term", "left").withColumn(
        "term", F.when(F.col("own").isNull(),
                       F.col("term").bitwiseAND(F.lit(-2)).bitwiseOR(F.coalesce("inside", F.lit(0).cast("long")))))
    sets = flagged.groupBy(*keys).agg(*[
        e for i in range(len(text_cols)) for e in (
            F.collect_set(F.when(F.col("which") == i, F.col("term"))).alias(f"all{i}"),
            F.max(F.when(F.col("which") == i, F.col("own"))).alias(f"own{i}"))])
    return sets.select(*keys, *[
        _once(F.sort_array(f"all{i}"), partial(_fingerprint, F.col(f"own{i}"))).alias(f"{c}_fingerprint") for i, c in enumerate(text_cols)])


def likeness(a: Column | str, b: Column | str) -> Column:
    """How alike two fingerprints are, 0 to 1: 1 if all terms agree, else the share of
    equal subsets in the tier where most agree.

    Subsets of the lexicon's terms only meet their own kind, as do subsets of all
    terms.  So a text with few terms in the lexicon is told by its other terms, and
    no edit changes how a text is described.
    """
    a, b = (F.col(x) if isinstance(x, str) else x for x in (a, b))
    shares = []
    for tier in range(len(TIERS)):
        pairs = F.zip_with(*[F.slice(x, 2 + 2 * SUBSETS * tier, 2 * SUBSETS) for x in (a, b)],
                           lambda x, y: F.when((x == "") & (y == ""), 0).when(x == y, 1).otherwise(2))
        used, same = F.size(F.filter(pairs, lambda p: p > 0)), F.size(F.filter(pairs, lambda p: p == 1))
        shares.append(same / F.greatest(used, F.lit(SUBSETS // 2)))
    return F.when(a[0] == b[0], 1.0).otherwise(F.greatest(*shares).cast("double"))
