"""Exact search for the vectors with the highest inner products.

Vectors are dealt to shards at random and each shard builds a ball tree. No
vector of a ball can score more against a query than the query's product with
the ball's centre plus the ball's radius times the query's length. A query visits
balls in descending order of that bound and stops once it falls below its k-th
best score so far. The queries first search one shard each; the k-th score found
there is handed to all other shards, which then skip most of their balls.
"""

from __future__ import annotations

import heapq

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidewatch.llm.tables import saved, with_row_key

SHARD_ROWS = 20_000
LEAF_ROWS = 128


class BallTree:
    """Balls over the rows of ``points``; ``children[i]`` is a pair of balls or a row range."""

    def __init__(self, points: np.ndarray):
        self.points, self.order = points, np.arange(len(points))
        self.centres, self.radii, self.children = [], [], []
        if len(points):
            self._grow(0, len(points))
        self.centres, self.radii = np.array(self.centres), np.array(self.radii)

    def _grow(self, start: int, end: int) -> int:
        rows = self.points[self.order[start:end]]
        node, centre = len(self.radii), rows.mean(axis=0)
        self.centres.append(centre)
        self.radii.append(float(np.sqrt(((rows - centre) ** 2).sum(axis=1).max())))
        self.children.append((start, end, True))
        if end - start > LEAF_ROWS:
            far = rows[((rows - centre) ** 2).sum(axis=1).argmax()]
            other = rows[((rows - far) ** 2).sum(axis=1).argmax()]
            half = (end - start) // 2
            self.order[start:end] = self.order[start:end][np.argpartition(rows @ (far - other), half)]
            self.children[node] = (self._grow(start, start + half), self._grow(start + half, end), False)
        return node

    def search(self, queries: np.ndarray, own: np.ndarray, ids: np.ndarray, k: int, floor: np.ndarray):
        """Rows ``(position of the query, id, score)`` of each query's ``k`` best, none of
        them below ``floor``."""
        if not len(self.points) or not len(queries):
            return np.zeros((3, 0), np.int64)
        reach = np.outer(np.sqrt((queries**2).sum(axis=1)), self.radii)
        bounds = queries @ self.centres.T
        bounds += reach + 1e-9 * (np.abs(bounds) + reach) + 1e-6
        found = []
        for q, query in enumerate(queries):
            ids_best, best, least = np.zeros(0, np.int64), np.zeros(0), floor[q]
            waiting = [(-bounds[q, 0], 0)]
            while waiting:
                bound, node = heapq.heappop(waiting)
                if -bound < least:
                    break
                a, b, leaf = self.children[node]
                if not leaf:
                    heapq.heappush(waiting, (-bounds[q, a], a))
                    heapq.heappush(waiting, (-bounds[q, b], b))
                    continue
                rows = self.order[a:b]
                scores = self.points[rows] @ query
                keep = (scores >= least) & (ids[rows] != own[q])
                if keep.any():
                    ids_best = np.concatenate([ids_best, ids[rows[keep]]])
                    best = np.concatenate([best, scores[keep]])
                    top = np.lexsort((ids_best, -best))[:k]
                    ids_best, best = ids_best[top], best[top]
                    if len(best) == k:
                        least = max(least, best[-1])
            found.append(np.stack([np.full(len(best), q), ids_best, best.astype(np.int64)]))
        return np.concatenate(found, axis=1)


def quantised(vectors: DataFrame, scale: int = 256) -> DataFrame:
    """``vec_id, point``: every component x as the integer floor(scale * x).

    Vectors that are null or empty or hold a null or non-finite component are left
    out, and so are rows without a ``vec_id``.
    """
    x = F.col("embedding")
    sound = F.forall(x, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    point = F.transform(x, lambda v: F.floor(v.cast("double") * scale).cast("double"))
    return vectors.where(F.col("vec_id").isNotNull() & (F.size(x) > 0) & sound).select(F.col("vec_id").cast("long"), point.alias("point"))


def top_products(points: DataFrame, queries: DataFrame, k: int = 5) -> DataFrame:
    """``query_id, rank, vec_id, score``: for each query the ``k`` other vectors of
    the same length with the highest inner product, ties to the smaller ``vec_id``.

    Both tables hold ``vec_id, point`` with whole-numbered components; products
    are exact up to 2^53. A query with fewer candidates gets all of them. Rows with the
    query's own ``vec_id`` are no candidates; a repeated query gets its rows repeatedly.
    Vectors are stored once. The queries follow them into every shard, whose tree is
    built once and answers them batch by batch.
    """
    points = points.select("vec_id", "point", F.size("point").alias("length"))
    queries = with_row_key(queries.select("vec_id", "point", F.size("point").alias("length")))
    shards = 1 + points.count() // SHARD_ROWS
    home = F.pmod(F.xxhash64("vec_id", F.lit(3)), F.lit(shards)).cast("int")
    stored = points.withColumn("shard", home).withColumns({"_row": F.lit(None).cast("long"), "floor": F.lit(None).cast("double")})

    def search(batches):
        key, ids, held, tree = None, [], [], None
        for batch in batches:
            names = ("length", "shard", "asked", "vec_id", "_row", "floor")
            rows = {n: batch.column(n).to_numpy(zero_copy_only=False) for n in names}
            marks = np.stack([rows[n].astype(np.int64) for n in names[:3]])
            edges = [0, *(np.flatnonzero((marks[:, 1:] != marks[:, :-1]).any(axis=0)) + 1).tolist(), batch.num_rows]
            for start, end in zip(edges, edges[1:]):
                *now, asked = marks[:, start].tolist()
                if now != key:
                    key, ids, held, tree = now, [], [], None
                part = batch.column("point").slice(start, end - start)
                matrix = part.flatten().to_numpy(zero_copy_only=False).reshape(end - start, -1)
                if not asked:
                    ids.append(rows["vec_id"][start:end])
                    held.append(matrix)
                elif held:
                    if tree is None:
                        tree, own = BallTree(np.concatenate(held)), np.concatenate(ids)
                    at, found, score = tree.search(matrix, rows["vec_id"][start:end], own, k, rows["floor"][start:end])
                    columns = rows["_row"][start:end][at].astype(np.int64), rows["vec_id"][start:end][at], found, score
                    yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["_row", "query_id", "vec_id", "score"])

    def searched(queries: DataFrame) -> DataFrame:
        keys = ["length", "shard", "asked"]
        both = stored.withColumn("asked", F.lit(0)).unionByName(queries.withColumn("asked", F.lit(1)))
        dealt = both.repartition(*keys[:2]).sortWithinPartitions(*keys)
        return dealt.mapInArrow(search, "_row long, query_id long, vec_id long, score long")

    first = saved(searched(queries.withColumn("shard", home).withColumn("floor", F.lit(float("-inf")))), "first")
    kth = first.groupBy("_row").agg(F.min("score").cast("double").alias("kth"), F.count("*").alias("n"))
    known = queries.join(kth.where(F.col("n") == k), "_row", "left")
    others = known.withColumn("floor", F.coalesce("kth", F.lit(float("-inf")))).drop("kth", "n")
    others = others.withColumn("shard", F.explode(F.sequence(F.lit(0), F.lit(shards - 1)))).where(F.col("shard") != home)
    best = Window.partitionBy("_row").orderBy(F.desc("score"), "vec_id")
    found = first.union(searched(others)).withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
    return found.select("query_id", "rank", "vec_id", "score")
