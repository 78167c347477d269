"""Centroid clustering in whole numbers, with a progressive nearest-centroid search.

Vectors and centroids go through a Walsh-Hadamard transform: sums and differences
of their 64 components, exact in whole numbers.  It keeps distances (times 64)
and gathers most of them in the coarse coefficients.  So the search adds up
squared differences from coarse to fine: the centroid that is nearest after the
coarse ones is measured in full, and those that are already further away than
that are dropped.  Only the others are followed to the last coefficient, so the
nearest centroid is exact, ties included.

The transform is linear, hence the sums that new centroids are made of are taken
from the same coefficients and turned back exactly.  Vectors are transformed once
and each round reads them once.  Only the centroids and their sums reach the driver.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from greenmiles.llm.shared import staged

SIZE = 64
#: Coefficients that the search adds up before it drops centroids again.
STEP = 8
#: Largest whole component whose squared distances fit into 64 bits.
LARGEST = 1 << 21


def transform() -> np.ndarray:
    """The Walsh-Hadamard matrix of 64 rows, from few changes of sign (coarse) to many (fine)."""
    matrix = np.ones((1, 1), np.int64)
    while len(matrix) < SIZE:
        matrix = np.block([[matrix, matrix], [matrix, -matrix]])
    return matrix[np.argsort((np.diff(matrix, axis=1) != 0).sum(axis=1))]


def nearest(vectors: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number of each vector's nearest centroid and the squared distance to it, from coefficients.

    Of equally near centroids the one with the smallest number is taken.
    """
    coarse = ((vectors[:, None, :STEP] - centroids[None, :, :STEP]) ** 2).sum(axis=2)
    first = coarse.argmin(axis=1)
    reach = ((vectors - centroids[first]) ** 2).sum(axis=1)
    row, candidate = np.nonzero(coarse <= reach[:, None])
    distance = coarse[row, candidate]
    for at in range(STEP, SIZE, STEP):
        distance = distance + ((vectors[row, at:at + STEP] - centroids[candidate, at:at + STEP]) ** 2).sum(axis=1)
        near = distance <= reach[row]
        row, candidate, distance = row[near], candidate[near], distance[near]
    found = np.full(coarse.shape, np.iinfo(np.int64).max)
    found[row, candidate] = distance
    cluster = found.argmin(axis=1)
    return cluster, found[np.arange(len(vectors)), cluster] // SIZE


def _coefficients(batch: pa.RecordBatch) -> np.ndarray:
    return batch.column("coefficients").flatten().to_numpy(zero_copy_only=False).reshape(-1, SIZE).astype(np.int64)


def _transformed(scale: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        matrix = transform()
        for batch in batches:
            values = batch.column("vector").flatten().to_numpy(zero_copy_only=False).reshape(-1, SIZE)
            coefficients = (np.floor(scale * values).astype(np.int64) @ matrix.T).astype(np.int32)
            yield pa.RecordBatch.from_arrays([batch.column("vec_id"), pa.ListArray.from_arrays(
                np.arange(0, coefficients.size + 1, SIZE, dtype=np.int32), coefficients.ravel())], ["vec_id", "coefficients"])

    return run


def _summed(centroids: np.ndarray):
    """Totals of the vectors nearest to each centroid, one row for each in a task."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count, total = np.zeros(len(centroids), np.int64), np.zeros(centroids.shape, np.int64)
        for batch in batches:
            vectors = _coefficients(batch)
            cluster, _ = nearest(vectors, centroids)
            count += np.bincount(cluster, minlength=len(centroids))
            np.add.at(total, cluster, vectors)
        some = np.flatnonzero(count)
        yield pa.RecordBatch.from_arrays(
            [pa.array(some, pa.int32()), pa.array(count[some]), pa.array(total[some].tolist(), pa.list_(pa.int64()))],
            ["cluster", "vectors", "total"])

    return run


def _assigned(centroids: np.ndarray):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cluster, distance = nearest(_coefficients(batch), centroids)
            yield pa.RecordBatch.from_arrays(
                [batch.column("vec_id"), pa.array(cluster, pa.int32()), pa.array(distance)], ["vec_id", "cluster", "distance"])

    return run


def _sound(scale: int) -> Column:
    whole = lambda x: F.abs(x.cast("double")) * scale < LARGEST
    return F.coalesce((F.size("embedding") == SIZE) & F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & whole(x)), F.lit(False))


def cluster_vectors(vectors: DataFrame, k: int = 16, rounds: int = 3, seed: int = 1, scale: int = 64) -> DataFrame:
    """Group vectors of 64 components around ``k`` centroids, in whole numbers throughout.

    Components become ``floor(scale * x)``.  The first centroids are the vectors
    whose ``seed`` and ``vec_id`` have the smallest SHA-256 digests; in each round every
    vector goes to its nearest centroid (the smaller number of equally near ones) and
    each centroid that has vectors moves to the floor of their mean.

    Returns for each vector ``vec_id``, ``cluster``, ``distance`` (squared),
    ``cluster_inertia`` and ``inertia`` (distances summed over the cluster and over
    all) and ``centroid_sha256`` (of the centroid's components as decimal integers,
    joined by commas).

    Left out are vectors that are null, have another length, hold a null, NaN or
    infinite component, or one of 32,768 or more at the default scale, whose
    distances would not fit into 64 bits.  Repeated rows count as often as they
    occur.  With fewer than ``k`` vectors each is a centroid.
    """
    matrix = transform()
    back = matrix.T.astype(object)
    rows = staged(
        vectors.filter(_sound(scale)).select("vec_id", F.col("embedding").cast("array<double>").alias("vector"))
        .mapInArrow(_transformed(scale), f"vec_id {vectors.schema['vec_id'].dataType.simpleString()}, coefficients array<int>"))
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("vec_id").cast("string"), F.lit(""))), 256)
    first = rows.orderBy(digest, "coefficients").limit(k).collect()
    centroids = np.array([r.coefficients for r in first], np.int64).reshape(-1, SIZE)
    for _ in range(rounds if first else 0):
        sums = rows.mapInArrow(_summed(centroids), "cluster int, vectors long, total array<long>").groupBy("cluster").agg(
            F.sum("vectors").alias("vectors"), F.array(*[F.sum(F.col("total")[i]) for i in range(SIZE)]).alias("total"))
        for moved in sums.collect():  # one row for each centroid
            mean = back @ np.array(moved.total, object) // SIZE // moved.vectors
            centroids[moved.cluster] = matrix @ mean.astype(np.int64)
    if not first:
        return rows.selectExpr("vec_id", "0 AS cluster", "0L AS distance", "0L AS cluster_inertia", "0L AS inertia", "'' AS centroid_sha256")
    near = staged(rows.mapInArrow(_assigned(centroids), f"vec_id {rows.schema['vec_id'].dataType.simpleString()}, cluster int, distance long"))
    spread = {r.cluster: r.inertia for r in near.groupBy("cluster").agg(F.sum("distance").alias("inertia")).collect()}
    components = (centroids @ matrix) // SIZE
    about = vectors.sparkSession.createDataFrame(
        [(i, spread.get(i, 0), sum(spread.values()), hashlib.sha256(",".join(map(str, c)).encode()).hexdigest())
         for i, c in enumerate(components.tolist())], "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return near.join(F.broadcast(about), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")
