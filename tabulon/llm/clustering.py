"""K-means clustering in whole numbers, with centroids ruled out by Ptolemy's inequality.

For any four points, the products of opposite sides bound the product of the diagonals. With two
fixed pivots p and q, a vector v is therefore at least |d(v,p) d(c,q) - d(v,q) d(c,p)| / d(p,q) away
from a centroid c. Every vector's distances to the pivots are computed once and stored beside it, and
each round only needs those of the few centroids. A centroid whose bound, rounded down, exceeds the
distance to the best one known so far can't be nearest. All others are measured exactly.

Components are scaled to whole numbers first. Sums and squared distances are then exact, so that
neither the number of tasks nor their order changes a result. A round sends one row of sums per task and
cluster; only the centroids themselves reach the driver.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..session import stage

SCALE = 256
PIVOTS = 10
#: Products and roots of doubles are off by a few units in the last place at most.
SLACK = 1e-12
#: Vectors worked on at a time.
ROWS = 4096
#: Squared distances of larger whole numbers could exceed 64 bits.
LARGEST = 1 << 27


def whole(vectors: np.ndarray) -> np.ndarray:
    """``floor(SCALE * x)`` of every component."""
    scaled = np.floor(SCALE * vectors.astype(np.float64))
    if scaled.size and np.abs(scaled).max() > LARGEST:
        raise ValueError(f"components beyond {LARGEST // SCALE} are too large to measure distances exactly")
    return scaled.astype(np.int64)


def squared_distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact squared distances of the rows of ``a`` to those of ``b`` (or to a single vector)."""
    return np.square(a - b).sum(-1)


def choose_pivots(centroids: np.ndarray, pivots: int = PIVOTS) -> np.ndarray:
    """Distinct centroids far from each other: the first, then always the one farthest from all chosen."""
    chosen = [0]
    while len(chosen) < pivots:
        away = np.min([squared_distances(centroids, centroids[p]) for p in chosen], axis=0)
        if not away.max():
            break
        chosen.append(int(away.argmax()))
    return centroids[chosen]


def _to_pivots(vectors: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    return np.sqrt(np.stack([squared_distances(vectors, p) for p in pivots], 1).astype(np.float64))


def lower_bounds(of_vectors: np.ndarray, of_centroids: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    """Squared distances of vectors to centroids are at least these, given their distances to the pivots."""
    best = np.zeros((len(of_vectors), len(of_centroids)))
    for p, q in combinations(range(len(pivots)), 2):
        a, b = np.outer(of_vectors[:, p], of_centroids[:, q]), np.outer(of_vectors[:, q], of_centroids[:, p])
        least = np.abs(a - b) - SLACK * (a + b)
        np.maximum(best, least / np.sqrt(float(squared_distances(pivots[p], pivots[q]))), out=best)
    return np.square(best) * (1 - SLACK)


def nearest(vectors: np.ndarray, of_vectors: np.ndarray, centroids: np.ndarray,
            pivots: np.ndarray) -> tuple[np.ndarray, np.ndarray, int]:
    """The nearest centroid of each vector (the smaller number on a tie), its squared distance, and how
    many distances were measured."""
    bounds = lower_bounds(of_vectors, _to_pivots(centroids, pivots), pivots)
    cluster = bounds.argmin(1)
    distance = squared_distances(vectors, centroids[cluster])
    measured = len(vectors)
    for k, centroid in enumerate(centroids):
        open_ = np.flatnonzero((bounds[:, k] <= distance) & (cluster != k))
        found = squared_distances(vectors[open_], centroid)
        closer = (found < distance[open_]) | (found == distance[open_]) & (k < cluster[open_])
        cluster[open_[closer]], distance[open_[closer]] = k, found[closer]
        measured += len(open_)
    return cluster, distance, measured


def _matrix(column: pa.Array, dtype: type) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).astype(dtype).reshape(len(column), -1)


def _slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield from (batch.slice(at, ROWS) for at in range(0, batch.num_rows, ROWS))


def _usable(vector: Column, dimensions: int) -> Column:
    """True for ``dimensions`` components, none of them null, NaN (greater than any number here) or infinite."""
    inf = float("inf")
    return F.coalesce((F.size(vector) == dimensions) & (F.size(F.array_compact(vector)) == dimensions)
                      & (F.array_max(vector) < inf) & (F.array_min(vector) > -inf), F.lit(False))


def _assigned(stored: DataFrame, centroids: np.ndarray, pivots: np.ndarray) -> DataFrame:
    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _slices(batches):
            cluster, distance, _ = nearest(_matrix(batch["vector"], np.int64), _matrix(batch["to_pivots"], np.float64), centroids, pivots)
            yield pa.record_batch([batch["id"], pa.array(cluster.astype(np.int32)), pa.array(distance)], names=["id", "cluster", "distance"])

    return stored.mapInArrow(assign, "id bigint, cluster int, distance bigint")


def _moved(stored: DataFrame, centroids: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    """The centroids after one round: the floor of the mean of each one's vectors; empty ones stay."""
    size, dimensions = centroids.shape

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((size, 1 + dimensions), np.int64)
        for batch in _slices(batches):
            vectors = _matrix(batch["vector"], np.int64)
            cluster, _, _ = nearest(vectors, _matrix(batch["to_pivots"], np.float64), centroids, pivots)
            for k in np.unique(cluster):
                own = vectors[cluster == k]
                sums[k] += np.append(len(own), own.sum(0))
        held = np.flatnonzero(sums[:, 0])
        yield pa.record_batch([pa.array(held.astype(np.int32)), *(pa.array(c) for c in sums[held].T)],
                              names=["cluster", *(f"s{i}" for i in range(1 + dimensions))])

    columns = [f"s{i}" for i in range(1 + dimensions)]
    rows = (stored.select("vector", "to_pivots").mapInArrow(add_up, "cluster int, " + ", ".join(f"{c} bigint" for c in columns))
            .groupBy("cluster").agg(*[F.sum(c).alias(c) for c in columns]).collect())
    after = centroids.copy()
    for cluster, n, *sums in rows:
        after[cluster] = [s // n for s in sums]
    return after


def clusters(vectors: DataFrame, vec_id: str = "vec_id", vector: str = "embedding", dimensions: int = 64,
             k: int = 40, rounds: int = 5, seed: int = 2) -> tuple[DataFrame, np.ndarray]:
    """``id, cluster, distance``, a row per usable vector, and the final centroids.

    Vectors of another length, or with a null or non-finite component, are left out. The ``k`` vectors
    whose ids have the smallest seeded checksums are the first centroids; with fewer vectors there are
    fewer clusters, and with none the result is empty. Rows that repeat an id are vectors of their own. A null id
    counts as an empty text in the checksum.
    """
    kept = vectors.select(F.col(vec_id).cast("bigint").alias("id"), F.col(vector).cast("array<double>").alias("vector")).where(
        _usable(F.col("vector"), dimensions))
    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("id").cast("string"), F.lit(""))).cast("binary"), 256)
    first = kept.orderBy(order, "vector").limit(k).collect()
    centroids = whole(np.array([r.vector for r in first], np.float64).reshape(-1, dimensions))
    pivots = choose_pivots(centroids) if first else centroids

    def scale(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _slices(batches):
            scaled = whole(_matrix(batch["vector"], np.float64))
            yield pa.record_batch([batch["id"], pa.array(list(scaled), pa.list_(pa.int64())),
                                   pa.array(list(_to_pivots(scaled, pivots)), pa.list_(pa.float64()))], names=["id", "vector", "to_pivots"])

    stored = stage(kept.mapInArrow(scale, "id bigint, vector array<bigint>, to_pivots array<double>"), "whole-vectors")
    for _ in range(rounds if first else 0):
        centroids = _moved(stored, centroids, pivots)
    return _assigned(stored, centroids, pivots), centroids


def centroid_checksum(centroid: np.ndarray) -> str:
    """SHA-256 of the components as decimal numbers joined by commas."""
    return hashlib.sha256(",".join(map(str, centroid.tolist())).encode()).hexdigest()
