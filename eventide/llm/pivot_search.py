"""Exact top-k search by inner product with a table of distances to pivots.

For any pivot, the distances of two vectors to it differ by at most their own distance.
The largest difference over many pivots therefore bounds their distance from below and,
with their lengths, their inner product from above.  Each query looks at the candidates of
a block in the order of that bound and stops once no bound reaches its k-th best score.
Blocks of queries meet blocks of candidates; only block numbers are joined.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

PIVOTS, BLOCK_ROWS, STEP = 48, 4096, 64


def pivots_for(size: int, n: int = PIVOTS, seed: int = 11) -> np.ndarray:
    """Points of length 256 in random directions, the same in every task."""
    points = np.random.default_rng(seed).normal(size=(n, size))
    return 256 * points / np.linalg.norm(points, axis=1, keepdims=True)


def pivot_table(vectors: np.ndarray, pivots: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Squared lengths and distances to each pivot."""
    squares = np.einsum("ij,ij->i", vectors, vectors)
    away = squares[:, None] - 2 * vectors @ pivots.T + np.einsum("ij,ij->i", pivots, pivots)
    return squares, np.sqrt(np.maximum(away, 0))


def search_block(query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, vectors: np.ndarray,
                 k: int) -> Iterator[tuple[int, int, int]]:
    """``query id, id, score`` of the ``k`` best candidates of each query, ties to the smaller id."""
    pivots = pivots_for(vectors.shape[1])
    squares, table = pivot_table(vectors, pivots)
    own_squares, own_table = pivot_table(queries, pivots)
    table = np.ascontiguousarray(table.T)
    for q, query in enumerate(queries):
        nearest = np.abs(table[0] - own_table[q, 0])
        for row, distance in zip(table[1:], own_table[q, 1:]):
            np.maximum(nearest, np.abs(row - distance), out=nearest)
        # Rounding may take a hair off a bound: it is widened by as much.
        bound = (squares + own_squares[q] - nearest * nearest) / 2
        bound += 1e-9 * (squares + own_squares[q]) + 1e-6
        bound[ids == query_ids[q]] = -np.inf
        best_scores, best_ids = np.empty(0), np.empty(0, dtype=ids.dtype)
        left, step = np.arange(len(ids)), STEP
        while len(left):
            if step < len(left):
                split = np.argpartition(-bound[left], step)
                near, left = left[split[:step]], left[split[step:]]
            else:
                near, left = left, left[:0]
            near = near[bound[near] > -np.inf]
            scores = np.r_[best_scores, vectors[near] @ query]
            found = np.r_[best_ids, ids[near]]
            order = np.lexsort((found, -scores))[:k]
            best_scores, best_ids = scores[order], found[order]
            if len(order) == k:
                left = left[bound[left] >= best_scores[-1]]
            step *= 2
        for score, other in zip(best_scores.tolist(), best_ids.tolist()):
            yield int(query_ids[q]), other, int(score)


def stacked(rows: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Ids and vectors of a block; a repeated id counts once, with its first vector by value."""
    ids = rows["vec_id"].to_numpy()
    vectors = rows["vector"].combine_chunks().flatten().to_numpy().reshape(len(ids), -1)
    order = np.lexsort((*vectors.T[::-1], ids)) if len(np.unique(ids)) < len(ids) else np.arange(len(ids))
    _, first = np.unique(ids[order], return_index=True)
    return ids[order][first], vectors[order][first]


def search(k: int) -> Callable:
    def pair(queries: pa.Table, candidates: pa.Table) -> pa.Table:
        found = []
        if queries.num_rows and candidates.num_rows:
            found = list(search_block(*stacked(queries), *stacked(candidates), k))
        columns = zip(*found) if found else ([], [], [])
        return pa.table([pa.array(c, pa.int64()) for c in columns], ["query_id", "vec_id", "score"])

    return pair


def whole_vectors(embeddings: DataFrame) -> DataFrame:
    """``vec_id, vector`` with each component x as floor(256 x); rows with missing or non-finite ones go."""
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf"))
    vector = F.transform("embedding", lambda x: F.floor(x.cast("double") * 256).cast("double"))
    return (embeddings.where(F.col("vec_id").isNotNull() & (F.size("embedding") > 0) & F.forall("embedding", finite))
            .select(F.col("vec_id").cast("long").alias("vec_id"), vector.alias("vector")))


def nearest_vectors(embeddings: DataFrame, is_query: Column, k: int = 5, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """The ``k`` vectors with the highest inner product for each row of ``vec_id, embedding`` that ``is_query``.

    Returns ``query_id, rank, vec_id, score``.  A query never finds its own id; equal scores go
    to the smaller id; vectors of different lengths do not meet.  Rows that repeat an id count
    once, and vectors with null or non-finite components take no part.
    """
    vectors = whole_vectors(embeddings).withColumn("size", F.size("vector"))
    queries = vectors.where(is_query)
    blocks, groups = (max(1, -(-rows.count() // block_rows)) for rows in (vectors, queries))
    spread = lambda n: F.pmod(F.xxhash64("vec_id"), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    asked = queries.select("*", spread(groups).alias("group")).select("*", every(blocks).alias("block"))
    offered = vectors.select("*", spread(blocks).alias("block")).select("*", every(groups).alias("group"))
    keys = ["size", "group", "block"]
    found = asked.groupBy(*keys).cogroup(offered.groupBy(*keys)).applyInArrow(
        search(k), "query_id long, vec_id long, score long")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
