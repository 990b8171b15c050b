"""Exact k-means over integer vectors, with distances summed from subvector dictionaries.

Vectors are cut into blocks of neighbouring dimensions. A pack of vectors stores, for each block, the distinct
subvectors that occur there and a code for each vector, which loses nothing. In every round the distances from a
pack's distinct subvectors to the centroids are computed once, and a vector's distance is the sum of its codes'
distances. Packs have their own dictionaries, so none grows with the table, and no vector is shuffled: tasks send
back one row of sums for each centroid.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kassaflow.operators.sequence import materialize

BLOCK = 2
LARGEST = 1 << 27  # squared distances of 64 components this large still fit 64 bits
_PACKED = "ids array<long>, codes binary, sizes array<int>, entries binary"


@dataclass(frozen=True)
class Clustering:
    """``members``: ``vec_id, cluster, distance`` for each vector; ``centroids``: the final ones, in order."""

    members: DataFrame
    centroids: list[list[int]]


def whole_vectors(vectors: DataFrame, dimensions: int, scale: int) -> DataFrame:
    """``vec_id, vector`` of integers floor(scale * x), for vectors of ``dimensions`` finite components.

    Vectors that are null, of another length or with a null, infinite or NaN component are left out. Components
    beyond +-``LARGEST`` become that limit.
    """
    whole = F.transform("embedding", lambda x: F.greatest(F.lit(-LARGEST), F.least(F.lit(LARGEST), F.floor(
        F.lit(float(scale)) * x.cast("double")))).cast("int"))
    usable = (F.size("embedding") == dimensions) & F.forall(
        "embedding", lambda x: F.coalesce(F.abs(x.cast("double")) < float("inf"), F.lit(False)))
    return vectors.where(usable).select("vec_id", whole.alias("vector"))


def pack(vectors: np.ndarray, block: int = BLOCK) -> tuple[np.ndarray, list[np.ndarray]]:
    """Codes (one row for each block) and the distinct subvectors of each block, from a matrix of vectors."""
    codes, entries = [], []
    for first in range(0, vectors.shape[1], block):
        part = np.ascontiguousarray(vectors[:, first:first + block])
        whole = part.view(np.dtype((np.void, part.dtype.itemsize * part.shape[1]))).ravel()
        _, where, code = np.unique(whole, return_index=True, return_inverse=True)
        entries.append(part[where])
        codes.append(code.astype(np.uint32))
    return np.array(codes), entries


def unpack(codes: np.ndarray, entries: list[np.ndarray]) -> np.ndarray:
    """The matrix of vectors that ``pack`` took."""
    return np.hstack([known[code] for code, known in zip(codes, entries)])


def nearest(codes: np.ndarray, entries: list[np.ndarray], centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The number of each vector's nearest centroid (the smallest of equal ones) and the squared distance to it."""
    total = np.zeros((codes.shape[1], len(centroids)), np.int64)
    first = 0
    for code, known in zip(codes, entries):
        apart = known[:, None, :].astype(np.int64) - centroids[None, :, first:first + known.shape[1]]
        total += (apart * apart).sum(axis=2)[code]
        first += known.shape[1]
    best = total.argmin(axis=1)
    return best, total[np.arange(len(best)), best]


def _packed(dimensions: int, block: int):
    def run(batches):
        for batch in batches:
            if not batch.num_rows:
                continue
            vectors = batch.column("vector").flatten().to_numpy().astype(np.int32).reshape(-1, dimensions)
            codes, entries = pack(vectors, block)
            yield pa.RecordBatch.from_arrays(
                [pa.array([batch.column("vec_id")], pa.list_(pa.int64())), pa.array([codes.tobytes()], pa.binary()),
                 pa.array([[len(known) for known in entries]], pa.list_(pa.int32())),
                 pa.array([b"".join(known.tobytes() for known in entries)], pa.binary())],
                names=["ids", "codes", "sizes", "entries"])
    return run


def _read_packs(batches, dimensions: int, block: int):
    """Each pack as (ids, codes, entries)."""
    widths = [min(block, dimensions - first) for first in range(0, dimensions, block)]
    for batch in batches:
        for row in range(batch.num_rows):
            sizes = batch.column("sizes")[row].values.to_numpy()
            flat = np.frombuffer(batch.column("entries")[row].as_buffer(), np.int32)
            ends = np.cumsum(sizes * widths)
            entries = [flat[end - size * width:end].reshape(size, width) for end, size, width in zip(ends, sizes, widths)]
            codes = np.frombuffer(batch.column("codes")[row].as_buffer(), np.uint32).reshape(len(widths), -1)
            yield batch.column("ids")[row].values, codes, entries


def _moved(packs: DataFrame, centroids: np.ndarray, block: int) -> np.ndarray:
    """Centroids after one round: each the floored mean of its nearest vectors, or unchanged without any."""
    count, dimensions = centroids.shape

    def sums(batches):
        total, members = np.zeros((count, dimensions), np.int64), np.zeros(count, np.int64)
        for _, codes, entries in _read_packs(batches, dimensions, block):
            best, _ = nearest(codes, entries, centroids)
            order = np.argsort(best, kind="stable")
            found, starts = np.unique(best[order], return_index=True)
            total[found] += np.add.reduceat(unpack(codes, entries)[order].astype(np.int64), starts, axis=0)
            members += np.bincount(best, minlength=count)
        held = np.flatnonzero(members)
        yield pa.RecordBatch.from_arrays(
            [pa.array(held, pa.int32()), pa.array(members[held]), pa.array(list(total[held]), pa.list_(pa.int64()))],
            names=["cluster", "members", "total"])

    rows = packs.mapInArrow(sums, "cluster int, members long, total array<long>").groupBy("cluster").agg(
        F.sum("members").alias("members"), *[F.sum(F.col("total")[d]).alias(f"d{d}") for d in range(dimensions)]).collect()
    after = centroids.copy()
    for row in rows:
        after[row.cluster] = [row[2 + d] // row.members for d in range(dimensions)]
    return after


def cluster_vectors(vectors: DataFrame, clusters: int = 40, rounds: int = 5, seed: str = "2", dimensions: int = 64,
                    scale: int = 256, block: int = BLOCK) -> Clustering:
    """Assign each vector of ``vectors`` (``vec_id, embedding``) to the nearest of ``clusters`` centroids.

    Components become integers first (see ``whole_vectors``, which also says which vectors are left out), so the
    result doesn't depend on the order of additions. The first centroids are the vectors with the smallest SHA-256 of
    ``<seed>:<vec_id>``; vectors that share an id are taken in order of their components, a null id counts as empty.
    Each round moves every centroid to the floored mean of its vectors; one without vectors stays. With fewer vectors
    than ``clusters`` there are as many centroids as vectors, and none for an empty table. Repeated rows count each
    time. Columns other than the two are ignored.

    Only the centroids and one row of sums for each come to the driver.
    """
    whole = whole_vectors(vectors, dimensions, scale)
    mark = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("vec_id").cast("string"), F.lit(""))), 256)
    first = whole.select(mark.alias("mark"), "vector").orderBy("mark", "vector").limit(clusters).collect()
    if not first:
        return Clustering(whole.select("vec_id", F.lit(0).alias("cluster"), F.lit(0).cast("long").alias("distance")), [])
    centroids = np.array([row.vector for row in first], np.int64)
    packs = materialize(whole.mapInArrow(_packed(dimensions, block), _PACKED), "vector_packs")
    for _ in range(rounds):
        centroids = _moved(packs, centroids, block)

    def assign(batches):
        for ids, codes, entries in _read_packs(batches, dimensions, block):
            best, distance = nearest(codes, entries, centroids)
            yield pa.RecordBatch.from_arrays([ids, pa.array(best, pa.int32()), pa.array(distance)],
                                             names=["vec_id", "cluster", "distance"])

    return Clustering(packs.mapInArrow(assign, "vec_id long, cluster int, distance long"), centroids.tolist())
