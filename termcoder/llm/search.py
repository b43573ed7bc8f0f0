"""Exact top-k search by inner product over an impact-ordered index.

Components are turned into integers. In the index, the postings of a block of
vectors (vector, dimension, value) are kept in segments of descending impact, the
size of the value. A search adds up scores one segment at a time, for all its
queries together. After each segment, what the smaller impacts can still add is
known exactly; once that leaves only few vectors as possible members of a top
k, the rest is skipped and those are scored in full.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from termcoder.llm.tables import read_table
from termcoder.session import materialize

SCALE = 256
#: Vectors in a block of the index, and queries that are sent to it at a time.
BLOCK_ROWS = 8192
BLOCK_QUERIES = 8192
#: Queries scored together, which bounds the memory of a task.
BATCH = 128
#: Impacts from which a segment starts, as shares of the block's largest.
LEVELS = (0.5, 0.3, 0.15, 0.0)
#: Scoring in full starts when at most this share of a block can be members.
FEW = 0.02


def quantise(vectors: DataFrame, key: str, vector: str, scale: int = SCALE) -> DataFrame:
    """``id, impacts``: ``floor(scale * x)`` for each component, without unusable vectors.

    A vector is left out if it or its key is null or if it holds a null, NaN or infinity.
    """
    x = F.col(vector).cast("array<double>")
    good = F.forall(x, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    return vectors.where(F.col(key).isNotNull() & F.col(vector).isNotNull() & good).select(
        F.col(key).cast("bigint").alias("id"), F.transform(x, lambda v: F.floor(v * scale)).alias("impacts"))


class ImpactIndex:
    """The postings of one block, in segments of descending impact."""

    def __init__(self, ids: np.ndarray, values: np.ndarray):
        self.ids, self.values = ids, values.astype(np.float64)
        impact = np.abs(self.values)
        bounds = [impact.max(initial=0) * level for level in LEVELS]
        #: For each segment its postings, and the norm of what is left of each vector after it.
        self.segments, above = [], np.inf
        for bound in bounds:
            part = np.where((impact >= bound) & (impact < above), self.values, 0.0)
            rest = np.where(impact < bound, self.values, 0.0)
            self.segments.append((part, np.sqrt((rest ** 2).sum(axis=1))))
            above = bound

    def search(self, query_ids: np.ndarray, queries: np.ndarray, k: int):
        """``(query row, vector id, score)`` of each query's ``k`` best vectors other than itself."""
        scores = np.zeros((len(queries), len(self.ids)))
        own = query_ids[:, None] == self.ids[None, :]
        norms = np.sqrt((queries ** 2).sum(axis=1))[:, None]
        k = min(k + 1, len(self.ids))
        for part, rest in self.segments:
            scores += queries @ part.T
            # a vector's final score differs from its score so far by at most this
            slack = norms * rest[None, :] * (1 + 1e-9)
            least = np.where(own, -np.inf, scores - slack)
            kth = np.partition(least, -k, axis=1)[:, -k] if k < len(self.ids) else np.full(len(queries), -np.inf)
            possible = (scores + slack >= kth[:, None]) & ~own
            if possible.mean() <= FEW:
                break
        row, at = np.nonzero(possible)
        # integers of this size are exact in double precision
        exact = np.einsum("ij,ij->i", queries[row], self.values[at]).astype(np.int64)
        order = np.lexsort((self.ids[at], -exact, row))
        row, at, exact = row[order], at[order], exact[order]
        rank = np.arange(len(row)) - np.searchsorted(row, row)
        best = rank < k
        return row[best], self.ids[at[best]], exact[best]


def top_k(vectors: DataFrame, queries: DataFrame, k: int = 5, block_rows: int = BLOCK_ROWS,
          block_queries: int = BLOCK_QUERIES) -> DataFrame:
    """``query_id, rank, vec_id, score``: the ``k`` rows of ``vectors`` with the highest inner product.

    Both inputs have the columns ``id`` and ``impacts`` of :func:`quantise`. A row
    is not its own neighbour. Ties go to the smaller id; fewer than ``k`` other
    rows give fewer results. All vectors must have the same length. Every block
    of queries meets every block of vectors in a task of its own.
    """
    def blocks(df, rows, name):
        n = df.count()
        # blocks by hash: about equal, and the same on every run
        return df.withColumn(name, F.pmod(F.xxhash64("id"), F.lit(max(1, -(-n // rows))))), max(1, -(-n // rows))

    table, n_blocks = blocks(materialize(vectors, "vectors"), block_rows, "block")
    asked, n_asked = blocks(materialize(queries, "queries"), block_queries, "part")
    left = table.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(n_asked - 1)))).select(
        F.col("part").cast("bigint"), F.col("block").cast("bigint"), "id", "impacts")
    right = asked.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(n_blocks - 1)))).select(
        F.col("part").cast("bigint"), F.col("block").cast("bigint"), "id", "impacts")

    def matrix(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        ids = np.asarray(table["id"].combine_chunks())
        values = np.asarray(table["impacts"].combine_chunks().flatten()).reshape(len(ids), -1)
        return ids, values.astype(np.float64)

    def search(candidates: pa.Table, queries: pa.Table) -> pa.Table:
        found = [np.empty((3, 0), dtype=np.int64)]
        if candidates.num_rows and queries.num_rows:
            ids, values = matrix(queries)
            index = ImpactIndex(*matrix(candidates))
            for at in range(0, len(ids), BATCH):
                row, vector, score = index.search(ids[at:at + BATCH], values[at:at + BATCH], k)
                found.append(np.stack([ids[at + row], vector, score]))
        return pa.table([pa.array(x) for x in np.concatenate(found, axis=1)], names=["query_id", "vec_id", "score"])

    found = left.groupBy("part", "block").cogroup(right.groupBy("part", "block")).applyInArrow(
        search, "query_id bigint, vec_id bigint, score bigint")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score")


def nearest_embeddings_from_dir(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five best matches of every fiftieth embedding of the folder among all others."""
    vectors = quantise(read_table(spark, data_dir, "embeddings"), "vec_id", "embedding")
    return top_k(vectors, vectors.where("id % 50 = 0"), k=5)
