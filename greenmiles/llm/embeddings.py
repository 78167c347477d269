"""Near-duplicate vectors by products of int8 tiles with exact error bounds.

Unit vectors are rounded to int8 codes with one scale each, and the length of
what rounding took away is kept.  The product of two tiles of codes then bounds
every cosine from above; only pairs whose bound reaches the threshold are
computed again in double precision, so none is lost and none is wrong.

Vectors meet only within a label.  A label's vectors are dealt into blocks and
each pair of blocks is one task's tile: a large label becomes more tiles, never
a larger one.  Tiles first get codes alone and name the vectors that may have a
partner there; these alone follow in double precision.  A tile then returns counts
of links and a spanning forest of them, not the links.  Exact copies are one
weighted vector throughout.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from greenmiles.llm.components import connected_components
from greenmiles.llm.shared import staged

BLOCK_VECTORS = 2048


def quantised(unit: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Int8 codes, their scales, and a bound on the length of each rounding error."""
    scale = np.abs(unit).max(axis=1) / 127
    codes = np.rint(unit / scale[:, None]).astype(np.int8)
    return codes, scale, np.linalg.norm(unit - codes * scale[:, None], axis=1) + 1e-9


Quantised = tuple[np.ndarray, np.ndarray, np.ndarray]


def possible_pairs(left: Quantised, right: Quantised, at_least: float) -> tuple[np.ndarray, np.ndarray]:
    """Positions of all pairs whose cosine can be ``at_least`` or more, as far as the codes tell."""
    (qa, sa, ea), (qb, sb, eb) = left, right
    # Products of int8 codes are whole numbers that float32 holds exactly up to 1,024 dimensions.
    exact = np.float32 if qa.shape[1] <= 1024 else np.float64
    bound = (qa.astype(exact) @ qb.astype(exact).T) * sa[:, None] * sb[None, :]
    bound += ea[:, None] + (1 + ea[:, None]) * eb[None, :]
    return np.nonzero(bound >= at_least - 1e-6)


def linked_pairs(left: np.ndarray, right: np.ndarray, at_least: float) -> tuple[np.ndarray, np.ndarray]:
    """Positions of all pairs of rows with a cosine of ``at_least`` or more."""
    a, b = (quantised(v / np.linalg.norm(v, axis=1)[:, None]) for v in (left, right))
    i, j = possible_pairs(a, b, at_least)
    sure = [np.empty(0, bool)]
    for at in range(0, len(i), 100_000):
        x, y = left[i[at:at + 100_000]], right[j[at:at + 100_000]]
        cosine = (x * y).sum(axis=1) / (np.linalg.norm(x, axis=1) * np.linalg.norm(y, axis=1))
        sure.append(cosine >= at_least)
    sure = np.concatenate(sure)
    return i[sure], j[sure]


def _forest(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For each of n rows the smallest row that links reach."""
    root = np.arange(n)
    while True:
        low = np.minimum(root[a], root[b])
        new = root.copy()
        np.minimum.at(new, a, low)
        np.minimum.at(new, b, low)
        np.minimum.at(new, root[a], low)
        np.minimum.at(new, root[b], low)
        new = new[new]
        if (new == root).all():
            return root
        root = new


def with_codes(nodes: DataFrame) -> DataFrame:
    """Vectors by their int8 ``code``, its ``scale`` and the bound ``error``, in place of ``vector``."""
    def coded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths = batch.column("length").to_numpy()
            for length in np.unique(lengths):
                rows = batch.filter(pa.array(lengths == length))
                vectors = rows.column("vector").flatten().to_numpy().reshape(-1, length)
                codes, scale, error = quantised(vectors / np.linalg.norm(vectors, axis=1)[:, None])
                columns = [rows.column(c) for c in kept] + [pa.array([c.tobytes() for c in codes], pa.binary()), pa.array(scale), pa.array(error)]
                yield pa.RecordBatch.from_arrays(columns, names=[*kept, "code", "scale", "error"])

    kept = [c for c in nodes.columns if c != "vector"]
    schema = StructType([nodes.schema[c] for c in kept]).add("code", "binary").add("scale", "double").add("error", "double")
    return nodes.mapInArrow(coded, schema)


def similar_vectors(vectors: DataFrame, at_least: float = 0.98) -> DataFrame:
    """Link vectors of the same label whose cosine is ``at_least`` or more.

    ``vectors`` has ``vec_id``, ``embedding`` and ``label``.  Returns for each
    row ``vec_id``, ``n_links`` (other vectors linked with it), ``component_id``
    (the smallest ``vec_id`` that links reach, its own included) and ``kept``
    (``vec_id`` is that one).

    Vectors without a label, and those that are null, empty, all zero or hold a
    null, NaN or infinite component link with nothing, nor do vectors of
    different lengths.  Repeated rows link with each other.
    """

    def partnered(key: tuple, table: pa.Table) -> pa.Table:
        """The vectors of a tile that may have a partner in it."""
        low, high = key[2].as_py(), key[3].as_py()
        node, block = table.column("node").to_numpy(), table.column("block").to_numpy()
        codes = np.frombuffer(b"".join(table.column("code").to_pylist()), np.int8).reshape(len(node), -1)
        scale, error = table.column("scale").to_numpy(), table.column("error").to_numpy()
        left, right = np.flatnonzero(block == low), np.flatnonzero(block == high)
        i, j = possible_pairs(*((codes[x], scale[x], error[x]) for x in (left, right)), at_least)
        i, j = left[i], right[j]
        some = np.unique(np.concatenate([i[i != j], j[i != j]]))
        return pa.table({"node": node[some], "low": np.full(len(some), low, np.int32), "high": np.full(len(some), high, np.int32),
                         "block": block[some]})

    def tile(key: tuple, table: pa.Table) -> pa.Table:
        low, high = key[2].as_py(), key[3].as_py()
        node, block = table.column("node").to_numpy(), table.column("block").to_numpy()
        weight = table.column("weight").to_numpy()
        values = table.column("vector").combine_chunks().flatten().to_numpy().reshape(len(node), -1)
        left, right = np.flatnonzero(block == low), np.flatnonzero(block == high)
        i, j = linked_pairs(values[left], values[right], at_least) if len(left) and len(right) else (left[:0], left[:0])
        i, j = left[i], right[j]
        if low == high:
            i, j = i[i < j], j[i < j]
        links = np.zeros(len(node), np.int64)
        np.add.at(links, i, weight[j])
        np.add.at(links, j, weight[i])
        root, some = _forest(len(node), i, j), np.flatnonzero(links)
        return pa.table({"node": node[some], "n_links": links[some], "other": node[root[some]]})

    sound = F.coalesce(
        F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
        & F.exists("embedding", lambda x: x != 0), F.lit(False)) & F.col("label").isNotNull()
    rows = vectors.select(
        "vec_id", "label", F.when(sound, F.col("embedding").cast("array<double>")).alias("vector"),
    ).withColumn("node", F.when(F.col("vector").isNotNull(), F.xxhash64("label", "vector")))
    nodes = staged(
        rows.filter("node IS NOT NULL").groupBy("node", "label", "vector")
        .agg(F.count(F.lit(1)).alias("weight"), F.min("vec_id").alias("first_id"))
        .withColumn("length", F.size("vector"))
    )
    blocks = nodes.groupBy("label", "length").agg(
        F.ceil(F.count(F.lit(1)) / BLOCK_VECTORS).cast("int").alias("n_blocks"))
    tiles = ["label", "length", "low", "high"]
    dealt = (
        with_codes(nodes.select("node", "label", "length", "vector")).join(blocks, ["label", "length"])
        .withColumn("block", F.pmod(F.xxhash64("node", F.lit(1)), "n_blocks").cast("int"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("n_blocks") - 1)))
        .select("label", "length", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"),
                "block", "node", "code", "scale", "error")
    )
    candidates = staged(dealt.groupBy(*tiles).applyInArrow(partnered, "node long, low int, high int, block int"))
    found = staged(
        candidates.join(nodes.select("node", "label", "length", "weight", "vector"), "node")
        .groupBy(*tiles).applyInArrow(tile, "node long, n_links long, other long"))
    roots = connected_components(found.select(F.col("node").alias("a"), F.col("other").alias("b")))
    counts = found.groupBy("node").agg(F.sum("n_links").alias("n_links"))
    grouped = nodes.select("node", "first_id", "weight").join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
    smallest = grouped.groupBy("root").agg(F.min("first_id").alias("component"))
    known = grouped.join(smallest, "root").join(counts, "node", "left").select(
        "node", "component", (F.coalesce("n_links", F.lit(0).cast("long")) + F.col("weight") - 1).alias("n_links"))
    component = F.when(F.col("node").isNull(), F.col("vec_id")).otherwise(F.col("component"))
    return rows.drop("vector", "label").join(known, "node", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0).cast("long")).alias("n_links"), component.alias("component_id"),
        F.col("vec_id").eqNullSafe(component).alias("kept"))
