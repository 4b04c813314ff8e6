"""Nearest neighbours by inner product with vantage-point trees.

Vectors are dealt to shards, and each block of queries searches each shard in a task of
its own. A shard's tree splits its vectors by their distance to a vantage point, over
and over. The triangle inequality shows which side of a split cannot hold a nearer
vector. ``relax`` skips a side already when it could hold only slightly nearer ones:
1.0 searches exactly, higher values skip more.

Inner products become distances by one more coordinate, which gives all vectors of a
shard the same length; nearness then is the angle to the query.

Odd input: vectors that are NULL, empty, zero or hold NULL or non-finite numbers take
no part, nor do rows without an id. Only vectors of equal dimension are compared.
Equal scores go to the smaller id.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SHARD_ROWS = 16_384
BLOCK_QUERIES = 4_096
LEAF_ROWS = 256
# Rounding may swap close vectors in the search; this many more are scored exactly.
SPARE = 8


class VantageTree:
    """A tree over unit vectors; leaves hold runs of ``order``."""

    def __init__(self, points: np.ndarray):
        self.points = points
        self.order = np.arange(len(points))
        self.root = self._split(0, len(points), np.random.default_rng(5))

    def _split(self, start: int, end: int, random: np.random.Generator) -> tuple:
        if end - start <= LEAF_ROWS:
            return (start, end)
        rows = self.order[start:end]
        vantage = self.points[random.choice(rows)]
        distance = np.linalg.norm(self.points[rows] - vantage, axis=1)
        middle = len(rows) // 2
        order = np.argpartition(distance, middle)
        self.order[start:end] = rows[order]
        radius = distance[order[middle]]
        return (vantage, radius, self._split(start, start + middle, random), self._split(start + middle, end, random))

    def search(self, queries: np.ndarray, k: int, relax: float = 1.0) -> np.ndarray:
        """Rows of the k nearest points of each query, in no order; -1 where there are fewer."""
        cosine = np.full((len(queries), k), -np.inf)
        nearest = np.full((len(queries), k), -1)

        def visit(node: tuple, active: np.ndarray) -> None:
            if not len(active):
                return
            if len(node) == 2:
                rows = self.order[node[0]:node[1]]
                scores = np.hstack([cosine[active], queries[active] @ self.points[rows].T])
                ids = np.hstack([nearest[active], np.broadcast_to(rows, (len(active), len(rows)))])
                best = np.argpartition(-scores, k - 1, axis=1)[:, :k]
                cosine[active] = np.take_along_axis(scores, best, 1)
                nearest[active] = np.take_along_axis(ids, best, 1)
                return
            vantage, radius, inside, outside = node
            margin = np.linalg.norm(queries[active] - vantage, axis=1) - radius
            first_in = margin < 0
            visit(inside, active[first_in])
            visit(outside, active[~first_in])
            # A side is worth a visit if the split is no further than the k-th nearest point so far.
            reach = np.sqrt(np.maximum(0, 2 - 2 * cosine[active].min(axis=1))) + 1e-9
            again = np.abs(margin) * relax <= reach
            visit(outside, active[first_in & again])
            visit(inside, active[~first_in & again])

        visit(self.root, np.arange(len(queries)))
        return nearest


def _matrix(column: pa.ChunkedArray) -> np.ndarray:
    values = column.combine_chunks()
    return values.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(values), -1)


def search_shard(ids: np.ndarray, vectors: np.ndarray, query_ids: np.ndarray, queries: np.ndarray,
                 k: int, relax: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(query_id, vec_id, score) of each query's k nearest other rows of one shard."""
    order = np.argsort(ids, kind="stable")
    ids, vectors = ids[order], vectors[order]
    # Equal vectors are searched as one, which stands for its rows in order of id.
    points, member = np.unique(vectors, axis=0, return_inverse=True)
    rows = np.argsort(member.ravel(), kind="stable")
    first = np.searchsorted(member.ravel()[rows], np.arange(len(points) + 1))
    longest = (points ** 2).sum(axis=1).max()
    lifted = np.hstack([points, np.sqrt(np.maximum(0, longest - (points ** 2).sum(axis=1)))[:, None]]) / np.sqrt(longest)
    directions = np.hstack([queries / np.linalg.norm(queries, axis=1)[:, None], np.zeros((len(queries), 1))])
    found = VantageTree(lifted).search(directions, min(k + 1 + SPARE, len(points)), relax)
    out = []
    for query_id, query, near in zip(query_ids, queries, found):
        near = near[near >= 0]
        scores = (points[near] * query).sum(axis=1)
        taken = [rows[first[p]:first[p + 1]][:k + 1] for p in near]
        scores = np.repeat(scores, list(map(len, taken)))
        candidates = ids[np.concatenate(taken)]
        other = candidates != query_id
        candidates, scores = candidates[other], scores[other]
        best = np.lexsort((candidates, -scores))[:k]
        out.append((np.full(len(best), query_id), candidates[best], scores[best]))
    return tuple(np.concatenate(part) for part in zip(*out))


def nearest_neighbours(vectors: DataFrame, is_query: Column, k: int = 20, relax: float = 1.0,
                       id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """(query_id, rank, vec_id, score): the k rows with the largest inner product with each query row."""
    usable = F.forall("v", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists("v", lambda x: x != 0)
    rows = vectors.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).alias("v"), is_query.alias("asks"))
    rows = rows.where(F.col("id").isNotNull() & usable).withColumn("dim", F.size("v"))
    n_rows, n_queries = rows.agg(F.count("*"), F.count_if("asks")).first()
    shards, blocks = n_rows // SHARD_ROWS + 1, n_queries // BLOCK_QUERIES + 1

    def every(n: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(n - 1)))

    def own(n: int) -> Column:
        return F.pmod(F.xxhash64("id"), F.lit(n)).cast("int")

    stored = rows.select("dim", own(shards).alias("shard"), every(blocks).alias("block"), "id", "v")
    asked = rows.where("asks").select("dim", every(shards).alias("shard"), own(blocks).alias("block"), "id", "v")

    def search(shard: pa.Table, queries: pa.Table) -> pa.Table:
        names = ["query_id", "vec_id", "score"]
        if not len(shard) or not len(queries):
            return pa.table([pa.array([], pa.int64()), pa.array([], pa.int64()), pa.array([], pa.float64())], names)
        found = search_shard(shard["id"].to_numpy(), _matrix(shard["v"]), queries["id"].to_numpy(), _matrix(queries["v"]), k, relax)
        return pa.table(list(map(pa.array, found)), names)

    key = ["dim", "shard", "block"]
    found = stored.groupBy(*key).cogroup(asked.groupBy(*key)).applyInArrow(search, "query_id long, vec_id long, score double")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score")
