"""Approximate nearest neighbours by counting collisions on single projections.

Each block of vectors is projected on many random lines and sorted along each. A query opens a window
around its own place on every line; a vector collides with it on the lines whose window holds it.
Windows widen together, which stands in for hashing anew with wider buckets, until enough vectors
collide on most lines. Those are then compared exactly. The largest inner product is sought; one more
coordinate gives all vectors the same length, so that it belongs to the least distance.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.session import ship_package

LINES = 128
# Share of the lines on which a vector must collide to be compared exactly.
COLLISIONS = 0.6
# Windows widen until so large a share of a block collides that often; found to give a recall over 0.9.
COMPARED = 0.4
# Half the first window, as a share of the vectors' length, and the factor by which windows widen.
FIRST_WINDOW, WIDER = 1.1, 1.1
# Vectors of one index block, and queries that are answered together.
BLOCK_ROWS, QUERY_ROWS = 10_000, 1_000

FOUND = "query_id bigint, vec_id bigint, score double"


class Projections:
    """Index of one block: the vectors' places along random lines, sorted, and their ranks there."""

    def __init__(self, vectors: np.ndarray, length: float):
        self.vectors, self.length = vectors, length
        n = len(vectors)
        rest = np.sqrt(np.maximum(0, length**2 - (vectors**2).sum(axis=1)))
        self.lines = np.random.default_rng(11).normal(size=(vectors.shape[1] + 1, LINES))
        places = (np.column_stack([vectors, rest]) @ self.lines).T
        order = np.argsort(places, axis=1)
        self.places = np.take_along_axis(places, order, axis=1)
        self.ranks = np.empty((LINES, n), np.min_scalar_type(n))
        np.put_along_axis(self.ranks, order, np.arange(n, dtype=self.ranks.dtype)[None], axis=1)
        self._offsets, self._inside = np.empty_like(self.ranks), np.empty((LINES, n), bool)

    def _colliding(self, low: np.ndarray, high: np.ndarray) -> np.ndarray:
        """Vectors whose ranks lie in the windows from ``low`` to ``high`` on enough lines."""
        # Ranks are unsigned, so one below the window wraps round to a large offset.
        np.subtract(self.ranks, low[:, None], out=self._offsets)
        np.less(self._offsets, (high - low)[:, None], out=self._inside)
        counts = np.add.reduce(self._inside.view(np.uint8), axis=0, dtype=np.uint8)
        return np.flatnonzero(counts >= COLLISIONS * LINES)

    def candidates(self, queries: np.ndarray, least: int) -> Iterator[tuple[int, np.ndarray]]:
        """(query, vectors that collide with it on enough lines), at least ``least`` if there are so many."""
        n = len(self.vectors)
        least = min(n, max(least, int(COMPARED * n)))
        centres = (queries * (self.length / np.linalg.norm(queries, axis=1))[:, None] @ self.lines[:-1]).T
        open_queries, width = np.arange(len(queries)), FIRST_WINDOW * self.length
        while len(open_queries):
            around = list(zip(self.places, centres[:, open_queries]))
            low = np.stack([np.searchsorted(p, c - width) for p, c in around], axis=1).astype(self.ranks.dtype)
            high = np.stack([np.searchsorted(p, c + width, "right") for p, c in around], axis=1).astype(self.ranks.dtype)
            unanswered = []
            for i, query in enumerate(open_queries):
                near = self._colliding(low[i], high[i])
                if len(near) >= least:
                    yield query, near
                else:
                    unanswered.append(query)
            open_queries, width = np.array(unanswered, np.int64), width * WIDER

    def best(self, query: np.ndarray, near: np.ndarray, ids: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """The ``k`` of the vectors ``near`` with the largest inner product, and these products."""
        if len(near) > k:
            # Matrix products may round equal rows differently, so they only narrow the choice.
            rough = self.vectors[near] @ query
            slack = 1e-9 * self.length * np.linalg.norm(query)
            near = near[rough >= np.partition(rough, -k)[-k] - slack]
        scores = (self.vectors[near] * query).sum(axis=1)
        order = np.lexsort((ids[near], -scores))[:k]
        return near[order], scores[order]


def _searching(k: int, length: float):
    def search(queries: pd.DataFrame, vectors: pd.DataFrame) -> pd.DataFrame:
        if queries.empty or vectors.empty:
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []})
        ids, asked = vectors["vec_id"].to_numpy(), queries["query_id"].to_numpy()
        index = Projections(np.stack(vectors["embedding"]).astype(np.float64), length)
        wanted = np.stack(queries["embedding"]).astype(np.float64)
        found = []
        own = np.unique(ids, return_counts=True)[1].max()  # rows that may drop out as the query's own
        for i, near in index.candidates(wanted, k + own):
            best, scores = index.best(wanted[i], near[ids[near] != asked[i]], ids, k)
            found.append((np.full(len(best), asked[i]), ids[best], scores))
        return pd.DataFrame(dict(zip(("query_id", "vec_id", "score"), map(np.concatenate, zip(*found)))))

    return search


def usable(embedding: Column) -> Column:
    """Whether a vector has a direction: not null, all components finite, and not all zero."""
    finite = F.forall(embedding, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(embedding, lambda x: x != 0), F.lit(False))


def nearest(vectors: DataFrame, wanted: Column, k: int = 20) -> DataFrame:
    """The ``k`` vectors with the largest inner product for each vector that ``wanted`` selects.

    ``vectors`` has vec_id and embedding. Returns query_id, rank (from 1), vec_id and score, the exact
    inner product; equal scores go by the smaller vec_id. Vectors that are null, zero or not finite,
    or whose length is not the most frequent one, take no part, and neither does the query's own
    vec_id. Every vector is indexed; recall against an exact search is above 0.9.
    """
    ship_package(vectors.sparkSession)
    good = vectors.select(F.col("vec_id").cast("long"), "embedding").where(F.col("vec_id").isNotNull() & usable(F.col("embedding")))
    square = F.aggregate("embedding", F.lit(0.0), lambda total, x: total + x.cast("double") * x.cast("double"))
    sizes = good.groupBy(F.size("embedding").alias("size")).agg(F.count(F.lit(1)).alias("n"), F.sqrt(F.max(square)).alias("length"))
    shape = sizes.orderBy(F.desc("n"), "size").first()
    size, n, length = shape or (0, 0, 0.0)
    good = good.where(F.size("embedding") == size)
    blocks = max(1, -(-n // BLOCK_ROWS))
    queries = good.where(wanted).dropDuplicates(["vec_id"]).withColumnRenamed("vec_id", "query_id")
    groups = max(1, -(-queries.count() // QUERY_ROWS))
    each_block = F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))
    each_group = F.explode(F.sequence(F.lit(0), F.lit(groups - 1)))
    asked = queries.withColumn("part", F.pmod(F.xxhash64("query_id"), F.lit(groups)).cast("int")).withColumn("block", each_block)
    held = good.withColumn("block", F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).cast("int")).withColumn("part", each_group)
    found = asked.groupBy("block", "part").cogroup(held.groupBy("block", "part")).applyInPandas(_searching(k, length), FOUND)
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def neighbours_of_every_twentieth(vectors: DataFrame) -> DataFrame:
    """The 20 nearest vectors of each one whose vec_id is divisible by 20."""
    return nearest(vectors, F.col("vec_id") % 20 == 0, 20)
