"""Approximate nearest neighbours by inner product, with collision counting.

All vectors are projected on random lines, and each line keeps its vectors in sorted order. A
vector collides with a query on a line if it lies within a window of that order around the query.
The windows of all lines widen together (each step is a coarser hash of the same sorted arrays)
until enough vectors collide on most lines; only those are compared exactly. An extra component
gives all vectors the same length, so that near on the lines means a large inner product.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LINES = 96
#: Share of the lines on which a candidate collides.
COLLISIONS = 0.6
#: Share of a block that becomes candidates, at least. Vectors without clusters need about this
#: much for a recall of 0.9; windows stop widening sooner where neighbours stand out.
CANDIDATES = 0.25
#: Vectors indexed together, and queries that search them together.
BLOCK_ROWS = 8_192
QUERY_ROWS = 4_096


class BlockIndex:
    """Sorted projections of one block; positions are in 256 steps."""

    def __init__(self, vectors: np.ndarray, longest: float, seed: int = 0):
        self.vectors, self.longest = vectors, longest
        rest = np.sqrt(np.maximum(longest**2 - (vectors**2).sum(1), 0))
        self.lines = np.random.default_rng(seed).normal(size=(vectors.shape[1] + 1, LINES))
        values = np.column_stack([vectors, rest]) @ self.lines
        order = np.argsort(values, axis=0)
        self.values = np.take_along_axis(values, order, 0)
        steps = (np.arange(len(vectors)) * 256 // len(vectors)).astype(np.uint8)
        self.position = np.empty((LINES, len(vectors)), np.uint8)
        np.put_along_axis(self.position, order.T, steps[None, :], 1)

    def search(self, query: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Candidates and their exact inner products with the query, at least ``k`` if there are."""
        n = len(self.vectors)
        projected = (query * (self.longest / np.linalg.norm(query))) @ self.lines[:-1]
        centre = np.array([np.searchsorted(self.values[:, j], projected[j]) for j in range(LINES)]) * 256 // n
        near, half = np.arange(n), 48
        while half < 256:
            low, high = np.maximum(centre - half, 0), np.minimum(centre + half, 255)
            inside = (self.position - low.astype(np.uint8)[:, None]) <= (high - low).astype(np.uint8)[:, None]
            found = np.flatnonzero(inside.view(np.uint8).sum(0, dtype=np.uint8) >= COLLISIONS * LINES)
            if len(found) >= k + CANDIDATES * n:
                near = found
                break
            half += 12
        return near, self.vectors[near] @ query


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, k: int = 20, id_col: str = "vec_id", vector_col: str = "embedding",
                       block_rows: int = BLOCK_ROWS, query_rows: int = QUERY_ROWS) -> DataFrame:
    """The ``k`` vectors with the largest inner product for each query, its own row left out.

    Both tables have integer ids and arrays of numbers. Vectors that are null, all zero, or hold a
    null or non-finite component take no part, and vectors of another dimension are not compared.
    Returns ``query_id, rank`` (from 1), ``vec_id, score``; equal scores go by id. Rows that repeat an
    id are candidates each. Every block of vectors meets every part of the queries in one task, and
    sends on ``k`` rows a query.
    """
    def usable(table: DataFrame) -> DataFrame:
        table = table.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast("array<double>").alias("vector"))
        finite = F.forall("vector", lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
        return table.where(finite & F.exists("vector", lambda x: x != 0)).withColumn("size", F.size("vector"))

    def parts(table: DataFrame, rows: int) -> int:
        return max(1, -(-table.count() // rows))

    vectors, queries = usable(vectors), usable(queries)
    length = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda total, x: total + x * x))
    longest = vectors.agg(F.max(length)).first()[0] or 1.0
    blocks, query_parts = parts(vectors, block_rows), parts(queries, query_rows)

    def each(n: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(n - 1)))

    indexed = vectors.withColumn("block", F.pmod(F.xxhash64("id"), F.lit(blocks)).cast("int")).withColumn("part", each(query_parts))
    asked = queries.withColumn("part", F.pmod(F.xxhash64("id"), F.lit(query_parts)).cast("int")).withColumn("block", each(blocks))

    def matrix(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        flat = table.column("vector").combine_chunks().flatten().to_numpy(zero_copy_only=False)
        return table.column("id").to_numpy(), flat.reshape(table.num_rows, -1)

    def search(block: pa.Table, part: pa.Table) -> pa.Table:
        found = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))]
        if block.num_rows and part.num_rows:
            ids, rows = matrix(block)
            index = BlockIndex(rows, longest)
            for query_id, query in zip(*matrix(part)):
                near, scores = index.search(query, k + 1)
                other = ids[near] != query_id
                near, scores = ids[near[other]], scores[other]
                best = np.lexsort((near, -scores))[:k]
                found.append((np.full(len(best), query_id), near[best], scores[best]))
        return pa.table(dict(zip(("query_id", "vec_id", "score"), (np.concatenate(c) for c in zip(*found)))))

    keys = ["size", "block", "part"]
    near = indexed.groupBy(*keys).cogroup(asked.groupBy(*keys)).applyInArrow(search, "query_id long, vec_id long, score double")
    ranked = near.groupBy("query_id").agg(F.array_sort(F.collect_list(F.struct((-F.col("score")).alias("far"), "vec_id", "score"))).alias("all"))
    best = ranked.select("query_id", F.posexplode(F.slice("all", 1, k)).alias("rank", "hit"))
    return best.select("query_id", (F.col("rank") + 1).alias("rank"), "hit.vec_id", "hit.score")
