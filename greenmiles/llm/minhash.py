"""Near-duplicate documents by MinHash with sequential Bayesian verification.

1. Each text becomes its set of five-word shingles, a digest of that set and a
   MinHash signature.  Texts with equal sets count as one node from here on.
2. Signatures are cut into bands; nodes that agree on a band are candidates.
   With 25 bands of 4 values, a pair of similarity 0.75 is missed with
   probability 7e-5.
3. A candidate pair's signatures are compared batch by batch.  It is dropped
   as soon as the posterior probability that its similarity reaches the
   threshold falls below ``MISS``.
4. Surviving pairs are decided on their full shingle sets.

A group of near copies may hold a third of the corpus, so pairs within a band
are never all listed.  First every node is compared with one node of each of
its buckets, in rounds with fresh random choices, as long as rounds bring many
nodes into groups.  Buckets that then still hold separate components are
compared in full, in blocks, across components only.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from greenmiles.llm.components import connected_components
from greenmiles.llm.shared import staged
from greenmiles.llm.shingles import shingle_set

BANDS, BAND_VALUES = 25, 4
VALUES = BANDS * BAND_VALUES
BATCH_VALUES = 20
#: Chosen chance that a comparison of signatures drops a pair above the threshold.
MISS = 1e-4
#: Similarity of 0.75 or more, as a fraction, so that the test is exact.
AT_LEAST = (75, 100)
#: Rounds of single comparisons go on while one brings this share of the nodes into groups.
ROUND_SHARE = 0.05
#: Nodes of a bucket compared at once with as many others.
BLOCK_NODES = 2048

_seeds = np.random.Generator(np.random.PCG64(7))
_TIMES = (_seeds.integers(1, 2**31, VALUES, dtype=np.uint32) * np.uint32(2) + np.uint32(1))[:, None]
_PLUS = _seeds.integers(0, 2**32, VALUES, dtype=np.uint32)[:, None]


def signature(shingles: np.ndarray) -> np.ndarray:
    """The smallest value of each of ``VALUES`` hash functions over the set."""
    low = (shingles >> np.uint64(32)).astype(np.uint32)
    best = np.full(VALUES, 2**32 - 1, dtype=np.uint32)
    for at in range(0, len(low), 2048):
        np.minimum(best, (low[at:at + 2048] * _TIMES + _PLUS).min(axis=1), out=best)
    return best


def least_matches(compared: int, at_least: float = AT_LEAST[0] / AT_LEAST[1], miss: float = MISS) -> int:
    """The fewest equal values among ``compared`` with which the posterior
    probability (uniform prior) of a similarity of ``at_least`` is over ``miss``."""
    below = 0.0
    for m in range(compared + 1):
        below += math.comb(compared + 1, m) * at_least**m * (1 - at_least) ** (compared + 1 - m)
        if below > miss:
            return m
    return compared


_STEPS = [(n, least_matches(n)) for n in range(BATCH_VALUES, VALUES + 1, BATCH_VALUES)]


def survivors(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Positions of the row pairs that no batch of signature values rules out."""
    alive, same = np.arange(len(left)), np.zeros(len(left), dtype=np.int64)
    for n, least in _STEPS:
        part = slice(n - BATCH_VALUES, n)
        same = same + (left[alive, part] == right[alive, part]).sum(axis=1)
        alive, same = alive[same >= least], same[same >= least]
    return alive


def _signatures(column: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), dtype=np.uint32).reshape(-1, VALUES)


def _sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sizes, digests, signatures = [], [], []
        for text in batch.column("text").to_pylist():
            shingles = shingle_set(text)
            sizes.append(len(shingles))
            digests.append(xxhash.xxh3_128_digest(shingles.tobytes()))
            signatures.append(signature(shingles).tobytes() if len(shingles) else None)
        yield pa.RecordBatch.from_arrays(
            [batch.column("id"), batch.column("key"), pa.array(sizes, pa.int64()), pa.array(digests, pa.binary()),
             pa.array(signatures, pa.binary())], ["id", "key", "n_shingles", "digest", "signature"])


def _prune(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        if batch.num_rows:
            alive = survivors(_signatures(batch.column("sa")), _signatures(batch.column("sb")))
            yield batch.select(["a", "b"]).take(pa.array(alive))


def _similar(a: np.ndarray, b: np.ndarray) -> bool:
    """Whether the two sets' similarity reaches the threshold, in whole numbers."""
    if AT_LEAST[1] * min(len(a), len(b)) < AT_LEAST[0] * max(len(a), len(b)):
        return False
    both = len(np.intersect1d(a, b, assume_unique=True))
    return AT_LEAST[1] * both >= AT_LEAST[0] * (len(a) + len(b) - both)


def _confirm(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    known: dict[int, np.ndarray] = {}
    for batch in batches:
        linked = []
        ids_a, ids_b = batch.column("a").to_pylist(), batch.column("b").to_pylist()
        texts_a, texts_b = batch.column("ta"), batch.column("tb")
        for i, pair in enumerate(zip(ids_a, ids_b, strict=True)):
            sets = []
            for node, texts in zip(pair, (texts_a, texts_b), strict=True):
                if node not in known:
                    if len(known) >= 500:
                        known.clear()
                    known[node] = shingle_set(texts[i].as_py())
                sets.append(known[node])
            if _similar(*sets):
                linked.append(i)
        yield batch.select(["a", "b"]).take(pa.array(linked, pa.int64()))


def _link_blocks(key: tuple, table: pa.Table) -> pa.Table:
    """Links across components between two blocks of a bucket (or within one).

    A pair is looked at only in the first band that it agrees on, so no pair is
    compared on its full sets twice.
    """
    band, low, high = key[0].as_py(), key[2].as_py(), key[3].as_py()
    node, root = table.column("node").to_numpy(), table.column("root").to_numpy()
    block, signed = table.column("block").to_numpy(), _signatures(table.column("signature"))
    texts, sets = table.column("text"), {}
    left, right = np.flatnonzero(block == low), np.flatnonzero(block == high)
    links = []
    for i in left:
        others = right[(root[right] != root[i]) & ((node[right] > node[i]) if low == high else True)]
        others = others[survivors(np.broadcast_to(signed[i], (len(others), VALUES)), signed[others])]
        agreed = (signed[others] == signed[i]).reshape(-1, BANDS, BAND_VALUES).all(axis=2).argmax(axis=1)
        for j in others[agreed == band]:
            for row in (i, j):
                if row not in sets:
                    sets[row] = shingle_set(texts[int(row)].as_py())
            if _similar(sets[i], sets[j]):
                links.append((node[i], node[j]))
    a, b = zip(*links, strict=True) if links else ((), ())
    return pa.table({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})


def _pairs(rows: DataFrame, a: str, b: str) -> DataFrame:
    return rows.select(F.least(a, b).alias("a"), F.greatest(a, b).alias("b")).filter("a <> b").distinct()


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Group documents whose five-word shingle sets are at least 0.75 similar.

    Returns one row for each row of ``docs``: the id column, ``n_shingles``,
    ``component_id`` (the smallest id reachable over links, its own included),
    ``kept`` (the id is that smallest one), ``group`` (a number that exactly the
    members of a group share) and ``content_key`` (a hash of id and text, to
    join the result to the texts again).

    Texts without words (null, empty or blank) have no shingles and link with
    nothing.  Repeated rows are linked with each other and all returned.  Rows
    with a null id take part; their ``component_id`` is the smallest id that is
    not null, if any, and ``kept`` is false unless there is none.  Other
    columns of ``docs`` are ignored.
    """
    rows = docs.select(F.col(id_col).cast("long").alias("id"), content_key(id_col, text_col).alias("key"),
                       F.col(text_col).cast("string").alias("text"))
    signed = staged(rows.mapInArrow(_sign, "id long, key long, n_shingles long, digest binary, signature binary"))
    sets = staged(
        signed.filter("n_shingles > 0").groupBy("digest")
        .agg(F.min("key").alias("node"), F.min("id").alias("first_id"), F.first("signature").alias("signature"))
    )
    band = F.posexplode(F.array(*[
        F.xxhash64(F.lit(i), F.substring("signature", 1 + 4 * BAND_VALUES * i, 4 * BAND_VALUES)) for i in range(BANDS)
    ])).alias("band", "bucket")
    banded = sets.select("node", band)
    shared = banded.groupBy("bucket").agg(F.count(F.lit(1)).alias("n")).filter("n > 1")
    banded = staged(banded.join(shared, "bucket"))
    texts = staged(
        rows.join(banded.select(F.col("node").alias("key")).distinct(), "key", "left_semi")
        .groupBy("key").agg(F.first("text").alias("text"))
    )
    signatures = sets.select("node", "signature")

    def linked(pairs: DataFrame) -> DataFrame:
        return staged(
            pairs.join(texts.select(F.col("key").alias("b"), F.col("text").alias("tb")), "b")
            .join(texts.select(F.col("key").alias("a"), F.col("text").alias("ta")), "a")
            .select("a", "b", "ta", "tb").mapInArrow(_confirm, "a long, b long")
        )

    links = docs.sparkSession.createDataFrame([], "a long, b long")
    roots, turn, in_groups = None, 0, 0
    open_rows = banded.withColumn("root", F.col("node"))
    joined = nodes = texts.count()
    while joined > ROUND_SHARE * nodes:
        first = F.min(F.struct(F.xxhash64("node", F.lit(turn)), "node", "root")).alias("first")
        firsts = open_rows.groupBy("bucket").agg(first).select("bucket", "first.node", "first.root")
        pairs = _pairs(
            open_rows.alias("o").join(firsts.alias("f"), "bucket").filter("o.root <> f.root")
            .select(F.col("o.node").alias("x"), F.col("f.node").alias("y")), "x", "y")
        pruned = (
            pairs.join(signatures.select(F.col("node").alias("b"), F.col("signature").alias("sb")), "b")
            .join(signatures.select(F.col("node").alias("a"), F.col("signature").alias("sa")), "a")
            .select("a", "b", "sa", "sb").mapInArrow(_prune, "a long, b long")
        )
        links = links.unionByName(linked(staged(pruned)))
        roots = connected_components(links)
        before, in_groups = in_groups, roots.count()
        joined = in_groups - before
        open_rows = _still_open(banded, roots)
        turn += 1
    found = staged(_remaining_links(open_rows, signatures, texts))
    if not found.isEmpty():
        roots = connected_components(links.unionByName(found))
    return _grouped(signed, sets, roots)


def _still_open(banded: DataFrame, roots: DataFrame) -> DataFrame:
    """Rows of the buckets that hold more than one component."""
    rows = banded.join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
    mixed = rows.groupBy("bucket").agg(F.min("root").alias("lo"), F.max("root").alias("hi")).filter("lo <> hi")
    return staged(rows.join(mixed.select("bucket"), "bucket").select("band", "bucket", "node", "root"))


def _remaining_links(open_rows: DataFrame, signatures: DataFrame, texts: DataFrame) -> DataFrame:
    """All links between components that share a bucket, found in blocks of bounded size."""
    # A component with many rows in a bucket has blocks of its own, and small ones share some.  Two
    # blocks of one component never meet, so each of its rows is sent out once for each block of others.
    open_rows = open_rows.select("band", "bucket", "node", "root")
    sizes = open_rows.groupBy("bucket", "root").agg(F.count(F.lit(1)).alias("n"))
    large = F.col("n") * 4 > BLOCK_NODES
    shared = sizes.groupBy("bucket").agg(F.sum("n").alias("in_bucket"), F.sum(F.when(~large, F.col("n"))).alias("in_small")).filter("in_bucket > 2")
    placed = (
        open_rows.join(sizes.join(shared, "bucket"), ["bucket", "root"])
        .withColumn("owner", F.when(large, F.col("root")))
        .withColumn("part", F.when(large, F.pmod(F.xxhash64("node"), F.ceil(F.col("n") / BLOCK_NODES))).otherwise(
            F.pmod(F.xxhash64("root"), F.ceil(F.col("in_small") / BLOCK_NODES))))
        .select("band", "bucket", "node", "root", F.struct("owner", "part").alias("place"))
    )
    blocks = placed.groupBy("bucket").agg(F.sort_array(F.collect_set("place")).alias("places"))
    rows = (
        placed.join(blocks, "bucket")
        .withColumn("block", (F.array_position("places", F.col("place")) - 1).cast("int"))
        .select("*", F.posexplode("places").alias("other", "met"))
        .filter("place.owner IS NULL OR met.owner IS NULL OR place.owner <> met.owner")
        .join(signatures, "node").join(texts.withColumnRenamed("key", "node"), "node")
        .select("band", "bucket", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"),
                "block", "node", "root", "signature", "text")
    )
    return rows.groupBy("band", "bucket", "low", "high").applyInArrow(_link_blocks, "a long, b long")


def _grouped(signed: DataFrame, sets: DataFrame, roots: DataFrame | None) -> DataFrame:
    groups = sets.select("digest", "node", "first_id")
    if roots is None:
        groups = groups.withColumn("component_id", F.col("first_id")).withColumn("group", F.col("node"))
    else:
        grouped = groups.join(roots, "node", "left").withColumn("group", F.coalesce("root", "node"))
        smallest = grouped.groupBy("group").agg(F.min("first_id").alias("component_id"))
        groups = grouped.join(smallest, "group")
    own = F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("id"))
    return (
        signed.select("id", "key", "n_shingles", "digest")
        .join(groups.select("digest", "component_id", "group"), "digest", "left")
        .select(F.col("id").alias("doc_id"), "n_shingles", own.alias("component_id"),
                F.col("id").eqNullSafe(own).alias("kept"), "group", F.col("key").alias("content_key"))
    )


def one_of_each_group(docs: DataFrame) -> DataFrame:
    """``docs`` without near duplicates: of each group the document with the smallest
    ``doc_id`` stays, once.  Texts without words all stay."""
    groups = near_duplicates(docs).filter("group IS NOT NULL")
    first = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "content_key")).alias("first")
    chosen = groups.groupBy("group").agg(first).select(F.col("first.content_key").alias("_content_key"))
    wordless = ~F.coalesce("text", F.lit("")).rlike(r"[^\x20\x09-\x0D]")
    keyed = docs.filter(~wordless).withColumn("_content_key", content_key())
    kept = keyed.join(chosen, "_content_key", "left_semi").dropDuplicates(["_content_key"]).drop("_content_key")
    return kept.unionByName(docs.filter(wordless))


def content_key(id_col: str = "doc_id", text_col: str = "text"):
    """Hash of a row's id and text, which finds the row again in its table."""
    return F.xxhash64(F.col(id_col).cast("long"), F.col(text_col).cast("string"))
