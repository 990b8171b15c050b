import hashlib
import math
import random
from collections import Counter

import numpy as np
import pytest

from kassaflow.llm.centroids import cluster_vectors, nearest, pack, unpack
from kassaflow.llm.jobs import centroid_clusters

SCHEMA = "vec_id long, embedding array<float>, cluster string"


def plain_kmeans(rows, clusters, rounds, dimensions):
    """The same clustering, vector by vector in plain Python."""
    kept = [(i, [math.floor(256 * x) for x in np.array(v, np.float32).astype(float)]) for i, v, _ in rows
            if v is not None and len(v) == dimensions and all(x is not None and math.isfinite(x) for x in v)]
    marks = [hashlib.sha256(f"2:{'' if i is None else i}".encode()).hexdigest() for i, _ in kept]
    centroids = [v for _, v in sorted(zip(marks, (v for _, v in kept)))][:clusters]

    def assign():
        found = []
        for i, v in kept:
            apart = [sum((a - b) ** 2 for a, b in zip(v, c)) for c in centroids]
            found.append((i, apart.index(min(apart)), min(apart)))
        return found

    for _ in range(rounds):
        members = {}
        for (_, v), (_, c, _) in zip(kept, assign()):
            members.setdefault(c, []).append(v)
        for c, own in members.items():
            centroids[c] = [sum(column) // len(own) for column in zip(*own)]
    return assign(), centroids


def made_vectors(count, dimensions, seed=3):
    rng = random.Random(seed)
    rows = [(i, [rng.gauss(i % 5 / 4, 0.1) for _ in range(dimensions)], "x") for i in range(count)]
    rows += [rows[0], rows[0], (count, rows[1][1], "x"), (None, rows[2][1], "x"), (0, rows[3][1], "x")]
    odd = [None, [], [0.5], [None] * dimensions, [math.nan] * dimensions, [math.inf] + [0.0] * (dimensions - 1)]
    return rows + [(1000 + i, v, "x") for i, v in enumerate(odd)]


@pytest.mark.parametrize("clusters,dimensions", [(7, 6), (3, 5), (500, 4)])
def test_equals_a_plain_version(spark, clusters, dimensions):
    rows = made_vectors(120, dimensions)
    got = cluster_vectors(spark.createDataFrame(rows, SCHEMA).repartition(3), clusters, 4, dimensions=dimensions)
    want, centroids = plain_kmeans(rows, clusters, 4, dimensions)
    assert Counter(tuple(r) for r in got.members.collect()) == Counter(want)
    assert got.centroids == centroids


def test_dictionaries_lose_nothing():
    rng = np.random.default_rng(1)
    vectors = rng.integers(-3, 3, (400, 7)).astype(np.int32)
    codes, entries = pack(vectors)
    assert (unpack(codes, entries) == vectors).all()
    assert all(len(known) == len(np.unique(known, axis=0)) for known in entries)
    centroids = vectors[:9].astype(np.int64)
    apart = ((vectors[:, None, :] - centroids[None]) ** 2).sum(axis=2)
    best, distance = nearest(codes, entries, centroids)
    assert (best == apart.argmin(axis=1)).all() and (distance == apart.min(axis=1)).all()


def test_result_columns_add_up(spark, scratch):
    rows = made_vectors(90, 64)
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{scratch}/embeddings.parquet")
    got = centroid_clusters(spark, scratch).collect()
    want, centroids = plain_kmeans(rows, 40, 5, 64)
    assert len(got) == len(want)
    inertia = {}
    for _, cluster, distance in want:
        inertia[cluster] = inertia.get(cluster, 0) + distance
    for r in got:
        assert r.cluster_inertia == inertia[r.cluster] and r.inertia == sum(inertia.values())
        assert r.centroid_sha256 == hashlib.sha256(",".join(map(str, centroids[r.cluster])).encode()).hexdigest()


def test_empty_table(spark, scratch):
    spark.createDataFrame([], SCHEMA).write.parquet(f"{scratch}/embeddings.parquet")
    assert centroid_clusters(spark, scratch).collect() == []
