"""Clusters around centroids, with most exact distances ruled out by a few cached ones.

The distances of a vector to several pivots place it as the apex of a simplex over them. The
distance between two apexes is never above the distance of the vectors, and the distance to
the mirrored apex is never below it. So a few coordinates tell which centroids can't be the
nearest; the rest are compared exactly, in whole numbers.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimflow.llm.tables import stored

DIMENSIONS = 64
SCALE = 256
CLUSTERS = 40
ROUNDS = 5
PIVOTS = 40
#: Components below this keep all squared distances and sums within 64 bits.
LARGEST = 1 << 26
BLOCK_ROWS = 1024


class Simplex:
    """Pivots, and their places in the space that they span."""

    def __init__(self, candidates: np.ndarray, count: int):
        """Take up to `count` candidates, each time the one farthest from the space of those before."""
        rest = (candidates - candidates[0]).astype(float)
        chosen, axes, widest = [0], [], 0.0
        while len(chosen) < count:
            heights = np.sqrt((rest**2).sum(axis=1))
            top = int(np.argmax(heights))
            widest = max(widest, heights[top])
            # A nearly flat simplex would make the places inexact.
            if heights[top] <= 1e-3 * widest:
                break
            chosen.append(top)
            axes.append(rest[top] / heights[top])
            rest -= np.outer(rest @ axes[-1], axes[-1])
        self.pivots = candidates[chosen]
        offsets = (self.pivots[1:] - self.pivots[0]).astype(float)
        self.corners = offsets @ np.array(axes).reshape(len(axes), candidates.shape[1]).T

    def apexes(self, vectors: np.ndarray) -> np.ndarray:
        """Coordinates of each vector by its distances to the pivots; the last one is its height over them."""
        squares = np.stack([((vectors - pivot) ** 2).sum(axis=1) for pivot in self.pivots], axis=1).astype(float)
        known = (squares[:, :1] + (self.corners**2).sum(axis=1) - squares[:, 1:]) / 2
        flat = np.linalg.solve(self.corners, known.T).T if len(self.corners) else known
        height = np.sqrt(np.maximum(0, squares[:, 0] - (flat**2).sum(axis=1)))
        return np.column_stack([flat, height])


def bounds(apexes: np.ndarray, centroid_apexes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """What the squared distance of each vector to each centroid is at least and at most."""
    flat = ((apexes[:, None, :-1] - centroid_apexes[None, :, :-1]) ** 2).sum(axis=2)
    lower = flat + (apexes[:, None, -1] - centroid_apexes[None, :, -1]) ** 2
    upper = flat + (apexes[:, None, -1] + centroid_apexes[None, :, -1]) ** 2
    rounding = 1e-6 * (1 + (apexes**2).sum(axis=1)[:, None] + (centroid_apexes**2).sum(axis=1))
    return lower - rounding, upper + rounding


def nearest(vectors: np.ndarray, apexes: np.ndarray, centroids: np.ndarray, centroid_apexes: np.ndarray) -> tuple:
    """Number of the nearest centroid, the smaller one if several are, and its squared distance.

    The centroid with the lowest upper bound is measured first; its distance rules out more of the others.
    """
    lower, upper = bounds(apexes, centroid_apexes)
    likely = upper.argmin(axis=1)
    limit = np.minimum(upper.min(axis=1), ((vectors - centroids[likely]) ** 2).sum(axis=1))
    rows, numbers = np.nonzero(lower <= limit[:, None])
    squares = np.full((len(vectors), len(centroids)), np.iinfo(np.int64).max)
    squares[rows, numbers] = ((vectors[rows] - centroids[numbers]) ** 2).sum(axis=1)
    best = squares.argmin(axis=1)
    return best, squares[np.arange(len(best)), best]


def whole_vectors(embeddings: DataFrame, dimensions: int = DIMENSIONS, scale: int = SCALE) -> DataFrame:
    """vec_id and floor(scale * x) of each component, for vectors of `dimensions` finite components."""
    usable = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale))
    return embeddings.where(F.size("embedding") == dimensions).where(usable).select("vec_id", whole.alias("vector"))


def centroid_clusters(vectors: DataFrame, clusters: int = CLUSTERS, rounds: int = ROUNDS, seed: str = "2:") -> DataFrame:
    """Assign each vector to the nearest centroid after `rounds` rounds of moving the centroids.

    `vectors` has vec_id and vector, arrays of whole numbers of one length. The first centroids are
    the vectors with the smallest SHA-256 of `seed` and the vec_id; a vector without vec_id is none.
    A centroid moves to the floor of its vectors' mean, and stays if it has none. Returns vec_id,
    cluster, distance (squared), cluster_inertia, inertia and centroid_sha256 per row. Rows that
    repeat a vec_id are vectors of their own. An empty table gives no rows, and a component of 2^26
    or more is an error. The driver holds no more than the centroids and their sums.
    """
    spark = vectors.sparkSession
    order = F.sha2(F.concat(F.lit(seed), F.col("vec_id").cast("string")), 256)
    first = vectors.where("vec_id is not null").orderBy(order, "vector").limit(clusters).select("vector").collect()
    centroids = np.array([row["vector"] for row in first], np.int64)
    if not len(centroids):
        return spark.createDataFrame([], f"{_ASSIGNED}, {_TOTALS}")
    width = centroids.shape[1]
    simplex = Simplex(centroids, PIVOTS)
    placed = vectors.mapInArrow(_placed(simplex), "vec_id long, vector array<long>, apex array<double>")
    placed = stored(placed, "vectors-with-apexes")
    sums = [f"sum_{i}" for i in range(width)]
    for _ in range(rounds):
        parts = placed.mapInArrow(_sums(simplex, centroids), ", ".join(f"{x} long" for x in ["cluster", "size", *sums]))
        moved = centroids.copy()
        for row in parts.groupBy("cluster").agg(*(F.sum(x).alias(x) for x in ["size", *sums])).collect():
            moved[row["cluster"]] = [row[x] // row["size"] for x in sums]
        if (moved == centroids).all():
            break
        centroids = moved
    assigned = stored(placed.mapInArrow(_assigned(simplex, centroids), _ASSIGNED), "assigned-vectors")
    inertia = {row["cluster"]: row["total"] for row in assigned.groupBy("cluster").agg(F.sum("distance").alias("total")).collect()}
    totals = [
        (number, total, sum(inertia.values()), hashlib.sha256(",".join(map(str, centroids[number].tolist())).encode()).hexdigest())
        for number, total in inertia.items()
    ]
    return assigned.join(F.broadcast(spark.createDataFrame(totals, f"cluster int, {_TOTALS}")), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256"
    )


_ASSIGNED = "vec_id long, cluster int, distance long"
_TOTALS = "cluster_inertia long, inertia long, centroid_sha256 string"


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, batch.num_rows, BLOCK_ROWS):
            yield batch.slice(start, BLOCK_ROWS)


def _placed(simplex: Simplex):
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in _blocks(batches):
            vectors = _matrix(block.column(1))
            if np.abs(vectors).max() >= LARGEST:
                raise OverflowError(f"a component of {LARGEST} or more has no exact distance in 64 bits")
            apexes = simplex.apexes(vectors)
            lists = pa.FixedSizeListArray.from_arrays(pa.array(apexes.ravel()), apexes.shape[1])
            columns = [block.column(0).cast(pa.int64()), block.column(1), lists.cast(pa.list_(pa.float64()))]
            yield pa.record_batch(columns, names=["vec_id", "vector", "apex"])

    return rows


def _sums(simplex: Simplex, centroids: np.ndarray):
    """Each task's vectors added up by cluster: no more rows than centroids."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        apexes = simplex.apexes(centroids)
        totals = np.zeros((len(centroids), centroids.shape[1] + 1), np.int64)
        for block in _blocks(batches):
            vectors = _matrix(block.column(1))
            found, _ = nearest(vectors, _matrix(block.column(2)), centroids, apexes)
            np.add.at(totals, found, np.column_stack([np.ones(len(vectors), np.int64), vectors]))
        used = np.flatnonzero(totals[:, 0])
        names = ["cluster", "size", *(f"sum_{i}" for i in range(centroids.shape[1]))]
        yield pa.record_batch([pa.array(x) for x in np.column_stack([used, totals[used]]).T.copy()], names=names)

    return rows


def _assigned(simplex: Simplex, centroids: np.ndarray):
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        apexes = simplex.apexes(centroids)
        for block in _blocks(batches):
            found, squares = nearest(_matrix(block.column(1)), _matrix(block.column(2)), centroids, apexes)
            columns = [block.column(0), pa.array(found.astype(np.int32)), pa.array(squares)]
            yield pa.record_batch(columns, names=["vec_id", "cluster", "distance"])

    return rows


def embedding_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """All embeddings of 64 components in 40 clusters."""
    return centroid_clusters(whole_vectors(spark.read.parquet(f"{folder}/embeddings.parquet")))
