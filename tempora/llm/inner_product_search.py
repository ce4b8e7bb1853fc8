"""Exact nearest vectors by inner product, with branch and bound over blocks of dimensions.

Queries and candidates meet in the cells of a grid: a block of queries (of bounded
size) and a share of the candidates, which streams past it. Candidates lie in columns.
Scores grow by one block of dimensions at a time; what the remaining dimensions can
still add is at most the product of both remaining lengths. Candidates that cannot
reach any query's current top are taken out before the next block. Every cell
returns its own top, and the tops of a query's cells are merged.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tempora.llm.frames import kept_table
from tempora.llm.vectors import padded, table_of, usable, whole
from tempora.session import ship_package

#: Queries that one task holds (with 64 dimensions about 200 MB with their results), and candidates that pass by.
QUERY_BLOCK, CANDIDATE_SHARE = 1 << 18, 1 << 22
LEAST_SHARE = 1 << 12
TILE, DIMENSIONS = 512, 16
NONE = -(1 << 63)


def remaining(vectors: np.ndarray) -> np.ndarray:
    """Length of every column from each dimension on; slightly rounded up."""
    squares = vectors.astype(np.float64) ** 2
    return np.sqrt(np.cumsum(squares[::-1], axis=0)[::-1]) * (1 + 1e-6)


class Tops:
    """Best candidates of a block of queries so far."""

    def __init__(self, rows: np.ndarray, vectors: np.ndarray, k: int):
        order = np.argsort(rows)
        self.rows, self.vectors, self.k = rows[order], vectors[order], k
        self.left = remaining(self.vectors.T)
        self.scores = np.full((len(rows), k), NONE)
        self.ids = np.zeros((len(rows), k), np.int64)
        self.typed: dict[object, np.ndarray] = {}

    def add(self, rows: np.ndarray, ids: np.ndarray, vectors: np.ndarray) -> None:
        """Score more candidates, given as one vector a row; a query's own row is left out."""
        if not len(self.rows) or not len(rows):
            return
        left = remaining(vectors.T)
        # no partial sum exceeds the product of both lengths; up to there these types hold every whole number
        reach = self.left[0].max() * left[0].max() if vectors.shape[1] else 0.0
        kind = np.float32 if reach < 1 << 24 else np.float64 if reach < 1 << 53 else object
        if kind not in self.typed:
            self.typed[kind] = self.vectors.astype(kind)
        queries, columns = self.typed[kind], np.ascontiguousarray(vectors.T.astype(kind))
        at = np.minimum(np.searchsorted(self.rows, rows), len(self.rows) - 1)
        own = np.flatnonzero(self.rows[at] == rows)
        for start in range(0, len(self.rows), TILE):
            tile = slice(start, start + TILE)
            mine = own[(at[own] >= start) & (at[own] < start + TILE)]
            self._add_tile(tile, queries[tile], columns, left, ids, mine, at[mine] - start)

    def _add_tile(self, tile: slice, queries: np.ndarray, columns: np.ndarray, left: np.ndarray, ids: np.ndarray,
                  own: np.ndarray, own_query: np.ndarray) -> None:
        floor = self.scores[tile, -1].astype(queries.dtype)
        step = DIMENSIONS if queries.dtype != object else max(len(columns), 1)
        alive = np.arange(len(ids))
        scores = queries[:, :step] @ columns[:step]
        for d in range(step, len(columns), step):
            possible = scores + self.left[d, tile].astype(scores.dtype)[:, None] * left[d, alive].astype(scores.dtype)
            keep = (possible >= floor[:, None]).any(axis=0)
            if not keep.all():
                alive, scores = alive[keep], scores[:, keep]
                columns = columns[:, keep]
            scores += queries[:, d:d + step] @ columns[d:d + step]
        place = np.searchsorted(alive, own)
        found = place < len(alive)
        found[found] = alive[place[found]] == own[found]
        scores[own_query[found], place[found]] = NONE
        if scores.shape[1] > self.k:
            floor = np.maximum(floor, np.partition(scores, -self.k, axis=1)[:, -self.k])
        query, column = np.nonzero((scores >= floor[:, None]) & (scores > NONE))
        if not len(query):
            return
        new = scores[query, column]
        if new.dtype == object:
            new = np.clip(new, 1 - (1 << 63), (1 << 63) - 1)
        n = len(queries)
        query = np.concatenate([np.repeat(np.arange(n), self.k), query])
        score = np.concatenate([self.scores[tile].ravel(), new.astype(np.int64)])
        vec = np.concatenate([self.ids[tile].ravel(), ids[alive[column]]])
        order = np.lexsort((vec, ~score, query))
        best = order[np.searchsorted(query[order], np.arange(n))[:, None] + np.arange(self.k)]
        self.scores[tile], self.ids[tile] = score[best], vec[best]

    def results(self) -> Iterator[pa.RecordBatch]:
        for start in range(0, len(self.rows), 64 * TILE):
            part = slice(start, start + 64 * TILE)
            query, rank = np.nonzero(self.scores[part] > NONE)
            yield pa.RecordBatch.from_arrays(
                [pa.array(self.rows[part][query]), pa.array(self.ids[part][query, rank]), pa.array(self.scores[part][query, rank])],
                ["query", "vec_id", "score"])


def nearest(vectors: DataFrame, is_query: Column, k: int = 20, vec_id: str = "vec_id", vector: str = "embedding",
            scale: int = 64) -> DataFrame:
    """The ``k`` candidates with the highest scores of every query: ``query_id``, ``rank`` from 1, ``vec_id``, ``score``.

    Queries are the rows for which ``is_query`` holds; candidates are all rows but the query's own. The score is
    the inner product of both vectors, each entry times ``scale`` and rounded down, and is exact; beyond the range of a
    long it is held at its end. Ties go to the smaller id. Rows without an id, without a vector or with null or
    non-finite entries take no part. Shorter vectors count as having zeros behind them. Repeated rows are
    candidates, and queries, of their own. With fewer than ``k`` candidates all are returned.
    """
    spark = vectors.sparkSession
    ship_package(spark)
    rows = kept_table(vectors.where(F.col(vec_id).isNotNull() & usable(vector)).select(
        F.monotonically_increasing_id().alias("row"), F.col(vec_id).cast("long").alias("id"),
        F.coalesce(is_query, F.lit(False)).alias("asks"), whole(vector, scale).alias("v")), "whole_vectors")
    size = rows.agg(F.count("*").alias("n"), F.count_if("asks").alias("asking"), F.coalesce(F.max(F.size("v")), F.lit(0)).alias("d")).first()
    blocks = max(1, math.ceil(size.asking / QUERY_BLOCK))
    shares = max(math.ceil(size.n / CANDIDATE_SHARE),
                 min(math.ceil(2 * spark.sparkContext.defaultParallelism / blocks), size.n // LEAST_SHARE), 1)
    dealt = rows.withColumn("v", padded("v", size.d)).withColumn("deal", F.xxhash64("row"))
    asking = dealt.where("asks").select(
        "row", "id", "v", F.lit(False).alias("candidate"),
        F.explode(F.sequence(F.lit(0), F.lit(shares - 1))).alias("share"), F.pmod("deal", F.lit(blocks)).cast("int").alias("block"))
    offered = dealt.select(
        "row", "id", "v", F.lit(True).alias("candidate"), F.pmod("deal", F.lit(shares)).cast("int").alias("share"),
        F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block"))
    cells = asking.unionByName(offered).repartitionById(blocks * shares, F.col("block") * shares + F.col("share")).select(
        "candidate", "row", "id", "v").sortWithinPartitions("candidate")
    dimensions = size.d

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        queries: list[tuple[np.ndarray, np.ndarray]] = []
        tops = None
        for batch in batches:
            offers = batch.column("candidate").to_numpy(zero_copy_only=False)
            row, ids = batch.column("row").to_numpy(), batch.column("id").to_numpy()
            table = table_of(batch.column("v"), dimensions)
            first = int(np.searchsorted(offers, True))
            if first:
                queries.append((row[:first], table[:first]))
            if first < len(row):
                if tops is None:
                    queries = queries or [(row[:0], table[:0])]
                    tops = Tops(*(np.concatenate(part) for part in zip(*queries)), k)
                tops.add(row[first:], ids[first:], table[first:])
        if tops is not None:
            yield from tops.results()

    found = cells.mapInArrow(run, "query long, vec_id long, score long")
    order = Window.partitionBy("query").orderBy(F.desc("score"), "vec_id")
    best = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    names = rows.where("asks").select(F.col("row").alias("query"), F.col("id").alias("query_id"))
    return best.join(names, "query").select("query_id", "rank", "vec_id", "score")
