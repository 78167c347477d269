"""Clusters in whole numbers against a plain calculation of every distance."""

import hashlib
import math
from collections import defaultdict

import numpy as np
import pytest

from greenmiles.llm import centroids

SCHEMA = "vec_id long, embedding array<float>, label int, cluster int, distance string, coefficients string"


def plain_clusters(rows, k=16, rounds=3, seed=1):
    """vec_id, cluster and distance of each vector, and the centroids."""
    whole = [(i, [math.floor(64 * x) for x in v]) for i, v in rows]
    middle = [v for _, v in sorted(whole, key=lambda r: (hashlib.sha256(f"{seed}:{'' if r[0] is None else r[0]}".encode()).hexdigest(), r[1]))[:k]]

    def assigned():
        return [(i, *min((sum((a - b) ** 2 for a, b in zip(v, c)), n) for n, c in enumerate(middle)), v) for i, v in whole]

    for _ in range(rounds):
        members = defaultdict(list)
        for _, _, n, v in assigned():
            members[n].append(v)
        for n, of in members.items():
            middle[n] = [sum(x) // len(of) for x in zip(*of)]
    return [(i, n, d) for i, d, n, _ in assigned()], middle


@pytest.fixture(scope="module")
def rows():
    rng = np.random.default_rng(6)
    heart = rng.normal(size=(9, 64))
    made = [(i, np.float32(heart[i % 9] / 8 + rng.normal(size=64) * 0.02).tolist()) for i in range(400)]
    made += [(1000 + i, made[i % 3][1]) for i in range(60)]  # copies, some of them among the first centroids
    made += [(2000, [0.0] * 64), (2001, [-3.5] * 64), (2002, [30_000.0] * 63 + [-30_000.0]), (None, made[5][1])]
    return made


def test_clusters_equal_every_distance(spark, rows):
    for some in (rows, rows[:7], [rows[0]] * 20):
        odd = [(3000, None), (3001, []), (3002, [1.0] * 63), (3003, [1.0] * 65), (3004, [None] * 64),
               (3005, [float("nan")] * 64), (3006, [float("inf")] + [0.0] * 63), (3007, [1e30] * 64)]
        vectors = spark.createDataFrame([(i, v, 1, 2, "a", "b") for i, v in some + odd], SCHEMA).repartition(5)
        want, middle = plain_clusters(some)
        inertia = defaultdict(int)
        for _, n, d in want:
            inertia[n] += d
        digest = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in middle]
        got = [tuple(r) for r in centroids.cluster_vectors(vectors).collect()]
        assert sorted(got, key=repr) == sorted(
            ((i, n, d, inertia[n], sum(inertia.values()), digest[n]) for i, n, d in want), key=repr)


def test_transform_keeps_distances():
    matrix = centroids.transform()
    assert (matrix @ matrix.T == 64 * np.eye(64)).all()
    rng = np.random.default_rng(7)
    vectors, middle = rng.integers(-3, 4, (500, 64)), rng.integers(-3, 4, (20, 64))
    middle[7] = middle[11]
    cluster, distance = centroids.nearest(vectors @ matrix.T, middle @ matrix.T)
    every = ((vectors[:, None] - middle[None]) ** 2).sum(axis=2)
    assert (cluster == every.argmin(axis=1)).all() and (distance == every.min(axis=1)).all()


def test_no_vectors(spark):
    got = centroids.cluster_vectors(spark.createDataFrame([(1, None, 1, 2, "a", "b")], SCHEMA))
    assert got.count() == 0 and got.columns[:3] == ["vec_id", "cluster", "distance"]
