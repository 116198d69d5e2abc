"""Exact nearest neighbours of a query set by a blocked matrix join on 8-bit vectors.

Queries and candidates are packed into matrices of some thousand rows, and every query matrix meets every
candidate matrix in one tile of a grid that Spark shuffles like any other join. In a tile, one product of the
8-bit codes gives all distances at once, each with a bound on what rounding to 8 bits can have changed. Only
candidates whose least possible distance is within a query's k-th best so far are computed again, from the
original vectors in double precision, and pushed on the query's heap. The heaps of all tasks, k rows for each
query and task, are merged at the end.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from moneyflow.llm.storage import table
from moneyflow.llm.vectors import comparable, matrix

BLOCK = "ids binary, vectors binary, dim int"
FOUND = "query_id long, vec_id long, score double"


def quantised(x: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each row as 8-bit codes times a scale: codes, scales, and the length of what rounding took away."""
    scale = np.abs(x).max(1) / 127
    codes = np.rint(x / scale[:, None]).astype(np.int8)
    return codes, scale, np.linalg.norm(x - codes * scale[:, None], axis=1)


def squared_distance_bounds(q: np.ndarray, c: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Least and greatest squared distance between all rows of two matrices, from their 8-bit codes."""
    (qc, qs, qe), (cc, cs, ce) = quantised(q), quantised(c)
    exact = np.float32 if q.shape[1] * 127 * 127 < 1 << 24 else np.float64  # holds the integer products exactly
    dot = (qc.astype(exact) @ cc.astype(exact).T) * qs[:, None] * cs
    qn, cn = np.linalg.norm(q, axis=1), np.linalg.norm(c, axis=1)
    off = (qn + qe)[:, None] * ce + qe[:, None] * (cn + ce)
    off = 2 * off + 1e-5 * (qn[:, None] + cn) ** 2
    middle = qn[:, None] ** 2 + cn**2 - 2 * dot
    return middle - off, middle + off


class Nearest:
    """The k nearest of all candidates seen, one heap for each query."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, k: int):
        self.ids, self.vectors, self.k = ids, vectors, k
        self.heaps: list[list[tuple[float, int]]] = [[] for _ in ids]  # (-distance, -vec_id): the worst is on top

    def see(self, ids: np.ndarray, vectors: np.ndarray) -> None:
        low, high = squared_distance_bounds(self.vectors, vectors)
        # a query may meet itself, and a vec_id may occur again: leave room for one, bound by full heaps otherwise
        room = min(self.k, len(ids) - 1)
        worst = np.array([heap[0][0] ** 2 * (1 + 1e-12) if len(heap) == self.k else np.inf for heap in self.heaps])
        if len(np.unique(ids)) == len(ids) and len(ids) > self.k:
            worst = np.minimum(worst, np.partition(high, room, axis=1)[:, room])
        for i, near in enumerate(low <= worst[:, None]):
            near = np.flatnonzero(near & (ids != self.ids[i]))
            if len(near):
                distances = np.sqrt(((vectors[near] - self.vectors[i]) ** 2).sum(1))
                for distance, vec_id in sorted(zip(distances.tolist(), ids[near].tolist())):
                    if not self._push(self.heaps[i], distance, vec_id):
                        break

    def _push(self, heap: list[tuple[float, int]], distance: float, vec_id: int) -> bool:
        """Keep a candidate if it is among the k nearest; a repeated vec_id counts once, at its nearest."""
        entry = (-distance, -vec_id)
        if len(heap) == self.k and entry <= heap[0]:
            return False
        for at, (other, known) in enumerate(heap):
            if known == -vec_id:
                if entry[0] > other:
                    heap[at] = entry
                    heapq.heapify(heap)
                return True
        if len(heap) == self.k:
            heapq.heappushpop(heap, entry)
        else:
            heapq.heappush(heap, entry)
        return True

    def rows(self) -> pa.RecordBatch:
        found = [(query, -v, -d) for query, heap in zip(self.ids.tolist(), self.heaps) for d, v in heap]
        columns = zip(*found) if found else ((), (), ())
        return pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(columns, (pa.int64(), pa.int64(), pa.float64()))], ["query_id", "vec_id", "score"])


def candidate_blocks(vectors: DataFrame, rows: int) -> DataFrame:
    """Pack each partition's rows as matrices of at most ``rows`` vectors of equal length."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths = np.asarray(batch.column(1).value_lengths())
            for dim in np.unique(lengths):
                at = np.flatnonzero(lengths == dim)
                for part in np.array_split(at, -(-len(at) // rows)):
                    own = batch.take(pa.array(part))
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([own.column(0).to_numpy().astype("<i8").tobytes()]), pa.array([matrix(own.column(1)).tobytes()]), pa.array([dim], pa.int32())],
                        ["ids", "vectors", "dim"])

    return vectors.select("vec_id", "embedding").mapInArrow(pack, BLOCK)


def query_blocks(queries: DataFrame, n_blocks: int) -> DataFrame:
    """Deal the queries out to blocks by their id, one row for each block and vector length."""

    def pack(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.assign(order=pdf.embedding.map(tuple)).sort_values(["vec_id", "order"]).drop_duplicates("vec_id")
        vectors = np.stack(pdf.embedding.to_numpy()).astype(np.float64)
        return pd.DataFrame({"block": [int(pdf.block.iloc[0])], "query_ids": [pdf.vec_id.to_numpy(np.int64).tobytes()],
                             "query_vectors": [vectors.tobytes()], "query_dim": [vectors.shape[1]]})

    dealt = queries.select("vec_id", "embedding", F.pmod(F.xxhash64("vec_id"), F.lit(n_blocks)).cast("int").alias("block"), F.size("embedding").alias("dim"))
    return dealt.groupBy("block", "dim").applyInPandas(pack, "block int, query_ids binary, query_vectors binary, query_dim int")


def nearest_neighbours(queries: DataFrame, candidates: DataFrame, k: int = 10, query_rows: int = 1024, candidate_rows: int = 4096,
                       lanes: int = 64) -> DataFrame:
    """The ``k`` candidates at the smallest Euclidean distance from each query: query_id, rank, vec_id, score.

    Both tables have vec_id and embedding. Ties go to the smaller vec_id; fewer candidates than ``k`` are all
    returned. Vectors that are null, empty, zero or hold null or non-finite components take no part, vectors of
    different lengths are not compared, and rows with the query's own vec_id are not its neighbours. A vec_id
    that occurs several times is one query and, as a candidate, counts once at its nearest. Columns other than
    these two are ignored; empty tables give an empty result. ``lanes`` is into how many tasks the candidates
    of one query block are spread.
    """
    queries, candidates = comparable(queries), comparable(candidates)
    n_blocks = max(1, -(-queries.count() // query_rows))
    lane = F.explode(F.sequence(F.lit(0), F.lit(lanes - 1))).alias("lane")
    left = query_blocks(queries, n_blocks).select("*", lane)
    right = candidate_blocks(candidates, candidate_rows).withColumn("lane", F.pmod(F.xxhash64("ids"), F.lit(lanes)).cast("int"))
    right = right.select("*", F.explode(F.sequence(F.lit(0), F.lit(n_blocks - 1))).alias("block"))
    tiles = right.join(left, ["block", "lane"]).where(F.col("dim") == F.col("query_dim"))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        open_: dict[tuple[int, int], Nearest] = {}
        for batch in batches:
            for row in range(len(batch)):
                block, dim, ids, vectors, query_ids, query_vectors = (batch.column(c)[row].as_py() for c in range(6))
                if (block, dim) not in open_:
                    if len(open_) == 16:  # a few thousand queries at a time
                        yield open_.pop(next(iter(open_))).rows()
                    open_[block, dim] = Nearest(np.frombuffer(query_ids, np.int64), np.frombuffer(query_vectors).reshape(-1, dim), k)
                open_[block, dim].see(np.frombuffer(ids, np.int64), np.frombuffer(vectors).reshape(-1, dim))
        for nearest in open_.values():
            yield nearest.rows()

    found = tiles.select("block", "dim", "ids", "vectors", "query_ids", "query_vectors").mapInArrow(search, FOUND)
    best = found.groupBy("query_id", "vec_id").agg(F.min("score").alias("score"))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy("score", "vec_id"))
    return best.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 10 nearest of all ``embeddings`` for each row whose vec_id is divisible by 100."""
    embeddings = table(spark, data_dir, "embeddings")
    return nearest_neighbours(embeddings.where(F.col("vec_id") % 100 == 0), embeddings, k=10)
