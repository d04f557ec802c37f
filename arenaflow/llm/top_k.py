"""Exact search for the vectors with the highest inner product, by MaxScore.

A query's terms are its vector's components, and a term's posting list holds
what the candidates have there. Within a shard each term can change a score by
no more than a known range. The terms with the smallest ranges are
non-essential as long as they cannot, together, lift a candidate from the
lowest possible score to the k-th best one found so far. The essential terms
are summed for all candidates. The others are then probed, a few at a time,
for the candidates that can still reach the k-th best score.

Queries are cut into blocks and candidates into shards of bounded size. Each
block meets each shard in a task of its own, and a query's best candidates of
all shards are merged at the end.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

SHARD_ROWS = 12_000
BLOCK_ROWS = 20_000
_PIECE = 4096
_PROBED = 8


class Shard:
    """Posting lists of some candidates, with the extreme values of each."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        self.ids, self.postings = ids, np.ascontiguousarray(vectors.T)
        self.high, self.low = vectors.max(axis=0), vectors.min(axis=0)
        self.exact = self.postings.astype(np.float64)
        self.largest = np.maximum(np.abs(self.high), np.abs(self.low)).astype(float)

    def best(self, query: np.ndarray, own: int, k: int) -> tuple[np.ndarray, np.ndarray]:
        """``(ids, scores)`` of the ``k`` best candidates but for ``own``, ties going to the smaller id."""
        whole = float(np.abs(query) @ self.largest) < 2**53  # then doubles hold all sums exactly
        postings, query = (self.exact, query.astype(float)) if whole else (self.postings, query)
        ends = np.stack([query * self.high, query * self.low])
        most, least = ends.max(axis=0), ends.min(axis=0)
        order = np.argsort(least - most, kind="stable")
        query, most = query[order], most[order]
        tail = np.append(np.cumsum((most - least[order])[::-1])[::-1], 0)
        above = np.append(np.cumsum(most[::-1])[::-1], 0)  # the most that the terms from here on add
        ids, scores = np.zeros(0, np.int64), np.zeros(0, np.int64)
        for at in range(0, len(self.ids), _PIECE):
            need = scores[-1] if len(ids) == k else -math.inf
            rows = np.arange(at, min(at + _PIECE, len(self.ids)))
            done = int(np.count_nonzero(tail[:-1] >= need - least.sum()))  # the essential terms
            found = query[:done] @ postings[order[:done], at:at + _PIECE] if done else np.zeros(len(rows), query.dtype)
            while True:
                alive = found + above[done] >= need
                rows, found = rows[alive], found[alive]
                if done == len(query) or not len(rows):
                    break
                terms = order[done:done + _PROBED]
                found = found + query[done:done + _PROBED] @ postings[np.ix_(terms, rows)]
                done += len(terms)
            others = self.ids[rows] != own
            ids = np.concatenate([ids, self.ids[rows][others]])
            scores = np.concatenate([scores, found[others].astype(np.int64)])
            first = np.lexsort((ids, -scores))[:k]
            ids, scores = ids[first], scores[first]
        return ids, scores


def _matrix(column: pa.ChunkedArray, rows: int) -> np.ndarray:
    return pa.concat_arrays(column.chunks).flatten().to_numpy().reshape(rows, -1)


def scaled(vector: Column, scale: int = 1024) -> Column:
    """The vector's components as whole numbers, ``floor(scale * x)``; NULL if any is NULL or not finite."""
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(math.inf))
    whole = F.transform(vector, lambda x: F.floor(x.cast("double") * scale))
    return F.when(F.forall(vector, finite), whole)


def top_matches(queries: DataFrame, candidates: DataFrame, k: int = 10) -> DataFrame:
    """``query_id, rank, vec_id, score``: for each query the ``k`` candidates with the highest inner product.

    Both tables have ``vec_id`` and ``terms``, an array of whole numbers. A
    query is compared with the candidates that have as many terms, but for
    those with its own id; equal scores go to the smaller id. Rows without id or
    terms take no part. A repeated query is answered once, a repeated candidate
    is a match of its own. Scores must fit in 64 bits.
    """
    usable = lambda df: df.select(F.col("vec_id").cast("bigint").alias("vec_id"), "terms", F.size("terms").alias("n")).filter(
        "vec_id is not null and terms is not null"
    )
    asked, offered = usable(queries).distinct(), usable(candidates)
    blocks = max(1, math.ceil(asked.count() / BLOCK_ROWS))
    shards = max(1, math.ceil(offered.count() / SHARD_ROWS))
    spread = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    part = lambda n: F.pmod(F.xxhash64("vec_id", "terms"), F.lit(n)).cast("int")
    left = asked.select("*", part(blocks).alias("block"), spread(shards).alias("shard"))
    right = offered.select("*", part(shards).alias("shard"), spread(blocks).alias("block"))

    def search(asked: pa.Table, offered: pa.Table) -> pa.Table:
        found = []
        if asked.num_rows and offered.num_rows:
            shard = Shard(offered["vec_id"].to_numpy(), _matrix(offered["terms"], offered.num_rows))
            for own, query in zip(asked["vec_id"].to_numpy(), _matrix(asked["terms"], asked.num_rows)):
                ids, scores = shard.best(query, own, k)
                found.append((np.full(len(ids), own), np.full(len(ids), hash(query.tobytes())), ids, scores))
        columns = [np.concatenate(c) for c in zip(*found)] or [np.zeros(0, np.int64)] * 4
        return pa.table(columns, names=["query_id", "query", "vec_id", "score"])

    keys = "n", "block", "shard"
    found = left.groupBy(*keys).cogroup(right.groupBy(*keys)).applyInArrow(search, "query_id bigint, query bigint, vec_id bigint, score bigint")
    best = Window.partitionBy("query_id", "query").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def vector_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten best matches of every hundredth vector among all others."""
    vectors = spark.read.parquet(f"{data_dir}/embeddings.parquet").select("vec_id", scaled(F.col("embedding")).alias("terms"))
    return top_matches(vectors.filter("vec_id % 100 = 0"), vectors)
