"""Exact top-k by inner product: ball trees, searched with the bound of the k-th score so far.

Vectors are dealt into shards of a fixed size, each with its own ball tree. A block of queries
passes the shards one after another in one task and takes its k best scores along. In each
tree, the balls with the highest possible inner product come first, and a ball is left out
once that bound is below every query's k-th score.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from claimflow.llm.tables import stored

SHARD_ROWS = 2048
LEAF_ROWS = 64
BLOCK_QUERIES = 256
QUERY_STEP = 20
TOP = 20
SCALE = 64


def scaled_vectors(embeddings: DataFrame, scale: int = SCALE) -> DataFrame:
    """vec_id and floor(scale * x) of each component; rows with null or non-finite ones are left out."""
    x = F.transform("embedding", lambda v: F.floor(v.cast("double") * scale).cast("double"))
    usable = F.forall("embedding", lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    return embeddings.where("vec_id is not null and size(embedding) > 0").where(usable).select("vec_id", x.alias("vector"))


class Ball:
    """A node of a ball tree: the vectors within `radius` of `center`, split along their widest axis."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        self.center = vectors.mean(axis=0)
        self.radius = float(np.sqrt(((vectors - self.center) ** 2).sum(axis=1).max()))
        self.parts: list[Ball] = []
        self.ids, self.vectors = ids, vectors
        if len(ids) > LEAF_ROWS and self.radius > 0:
            axis = int(np.argmax(vectors.var(axis=0)))
            order = np.argsort(vectors[:, axis], kind="stable")
            half = len(ids) // 2
            self.parts = [Ball(ids[part], vectors[part]) for part in (order[:half], order[half:])]


class Search:
    """The k best of a block of queries, over all balls shown to it."""

    def __init__(self, ids: np.ndarray, queries: np.ndarray, k: int):
        self.ids, self.queries = ids, queries
        self.norms = np.sqrt((queries**2).sum(axis=1))
        self.scores = np.full((len(ids), k), -np.inf)
        self.found = np.full((len(ids), k), np.iinfo(np.int64).max)

    def bound(self, ball: Ball) -> np.ndarray:
        """Highest inner product that each query can have in the ball, and a little more for rounding."""
        reach = self.queries @ ball.center + self.norms * ball.radius
        return reach + 1e-9 * np.abs(reach) + 1e-6

    def visit(self, ball: Ball, bound: np.ndarray | None = None) -> None:
        bound = self.bound(ball) if bound is None else bound
        open_queries = np.flatnonzero(bound >= self.scores[:, -1])
        if not len(open_queries):
            return
        if ball.parts:
            bounds = [(self.bound(x), x) for x in ball.parts]
            for part_bound, part in sorted(bounds, key=lambda b: -b[0][open_queries].sum()):
                self.visit(part, part_bound)
            return
        scores = self.queries[open_queries] @ ball.vectors.T
        scores[self.ids[open_queries, None] == ball.ids] = -np.inf
        better = (scores >= self.scores[open_queries, -1:]).any(axis=1)
        rows = open_queries[better]
        scores = np.hstack([self.scores[rows], scores[better]])
        ids = np.hstack([self.found[rows], np.broadcast_to(ball.ids, (len(rows), len(ball.ids)))])
        ids = np.where(scores == -np.inf, np.iinfo(np.int64).max, ids)
        best = np.lexsort((ids, -scores), axis=1)[:, : self.scores.shape[1]]
        self.scores[rows] = np.take_along_axis(scores, best, axis=1)
        self.found[rows] = np.take_along_axis(ids, best, axis=1)

    def result(self) -> pa.RecordBatch:
        filled = self.scores > -np.inf
        ranks = np.broadcast_to(np.arange(1, self.scores.shape[1] + 1, dtype=np.int32), self.scores.shape)
        return pa.record_batch(
            [
                pa.array(np.repeat(self.ids, filled.sum(axis=1))),
                pa.array(ranks[filled]),
                pa.array(self.found[filled]),
                pa.array(self.scores[filled].astype(np.int64)),
            ],
            names=["query_id", "rank", "vec_id", "score"],
        )


def _packed(vectors: DataFrame, rows: int, name: str) -> DataFrame:
    """Vectors of one length in arrays of about `rows`: dimensions, number, ids and data as bytes."""
    sizes = vectors.groupBy(F.size("vector").alias("dimensions")).count().collect()
    parts = {r["dimensions"]: -(-r["count"] // rows) for r in sizes}
    count = F.coalesce(*[F.when(F.size("vector") == d, F.lit(n)) for d, n in parts.items()], F.lit(1))
    dealt = vectors.select(
        F.size("vector").alias("dimensions"), F.pmod(F.xxhash64("vec_id", "vector"), count).alias(name), "vec_id", "vector"
    )

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, ids, data = None, [], []

        def packed() -> pa.RecordBatch:
            return pa.record_batch(
                [
                    pa.array([key[0]], pa.int32()),
                    pa.array([key[1]], pa.int64()),
                    pa.array([np.concatenate(ids).tobytes()], pa.binary()),
                    pa.array([np.concatenate(data).tobytes()], pa.binary()),
                ],
                names=["dimensions", name, "ids", "data"],
            )

        for batch in batches:
            keys = list(zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True))
            cuts = [0, *(i for i in range(1, len(keys)) if keys[i] != keys[i - 1]), len(keys)]
            for a, b in zip(cuts, cuts[1:], strict=False):
                if a == b:
                    continue
                # Copies of one row share a hash, so a part may grow beyond its size and is cut.
                if key is not None and (keys[a] != key or sum(map(len, ids)) > 2 * rows):
                    yield packed()
                    ids, data = [], []
                key = keys[a]
                ids.append(batch.column(2).slice(a, b - a).to_numpy())
                data.append(batch.column(3).slice(a, b - a).flatten().to_numpy())
        if key is not None:
            yield packed()

    total = max(1, sum(parts.values()))
    return (
        dealt.repartition(min(total, 2000), "dimensions", name)
        .sortWithinPartitions("dimensions", name)
        .mapInArrow(pack, f"dimensions int, {name} long, ids binary, data binary")
    )


def nearest_vectors(queries: DataFrame, vectors: DataFrame, k: int = TOP) -> DataFrame:
    """The k highest inner products of each query among `vectors`, without its own vec_id.

    Both tables have vec_id and vector, an array of whole numbers as double. Returns query_id,
    rank from 1, vec_id and score; ties go to the smaller vec_id. A query meets only vectors of
    its own length, and has fewer rows if there are fewer than k. Rows that repeat a vec_id are
    vectors of their own. Empty tables give no rows.
    """
    shards = stored(_packed(vectors, SHARD_ROWS, "shard"), "vector-shards")
    packed = _packed(queries, BLOCK_QUERIES, "block").withColumn("block", F.monotonically_increasing_id())
    packed = stored(packed, "query-blocks")
    # One task numbers all blocks of a length, so it gets their keys alone.
    order = F.row_number().over(Window.partitionBy("dimensions").orderBy("block"))
    numbers = stored(packed.select("dimensions", "block").withColumn("number", order), "block-numbers")
    blocks = packed.join(numbers, ["dimensions", "block"]).drop("block").withColumnRenamed("number", "block")
    number = numbers.groupBy("dimensions").agg(F.max("number").alias("blocks"))
    passing = shards.join(number, "dimensions").select(
        "dimensions", F.explode(F.sequence(F.lit(1), "blocks")).alias("block"), F.col("shard") + 1, "ids", "data"
    )
    stream = blocks.select("dimensions", "block", F.lit(0).cast("long").alias("shard"), "ids", "data").union(passing)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current = None
        for batch in batches:
            for dimensions, shard, ids, data in zip(*(batch.column(i).to_pylist() for i in (0, 2, 3, 4)), strict=True):
                ids = np.frombuffer(ids, np.int64)
                data = np.frombuffer(data, np.float64).reshape(len(ids), dimensions)
                if shard == 0:
                    if current:
                        yield current.result()
                    current = Search(ids, data, k)
                else:
                    current.visit(Ball(ids, data))
        if current:
            yield current.result()

    return (
        stream.repartition("dimensions", "block")
        .sortWithinPartitions("dimensions", "block", "shard")
        .mapInArrow(search, "query_id long, rank int, vec_id long, score long")
    )


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 best matches of every twentieth embedding among all others."""
    vectors = scaled_vectors(spark.read.parquet(f"{folder}/embeddings.parquet"))
    return nearest_vectors(vectors.where(F.col("vec_id") % QUERY_STEP == 0), vectors)
