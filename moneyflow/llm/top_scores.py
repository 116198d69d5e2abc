"""Exact top-k by inner product from sorted lists that are only read in order.

Candidates are packed into blocks of some thousand vectors. A block holds one list for each component, sorted by value.
A query reads all lists in step: from the large end where its own component is positive, from the small end where it
is negative. What it has read gives each candidate a lower and an upper bound of its score, as an entry not yet read
lies between the last value read and the far end of the list. As soon as only a few candidates can still reach the
query's k best so far, reading stops, and just these few get their final scores. Queries in blocks meet candidates in
blocks in a grid that Spark shuffles like any other join; each task keeps k candidates for each of its queries.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from moneyflow.llm.storage import table
from moneyflow.llm.vectors import matrix

FOUND = "query_id long, vec_id long, score long"


class SortedLists:
    """The vectors of one block, known only as far as their sorted lists have been read.

    ``order[c]`` numbers the candidates by ascending component c, ``values[c]`` are the components in that order.
    """

    def __init__(self, order: np.ndarray, values: np.ndarray):
        self.order, self.values = order.astype(np.int64), values
        self.depth, self.size = 0, values.shape[1]
        ends = np.concatenate([values[:, 0], values[:, -1]]).astype(np.float64)
        self.far = ends[:, None]  # the worst that an entry can be: the other end of its list
        self.seen = np.zeros((2 * len(values), self.size), bool)  # from the large ends, then from the small ends
        self.known = np.zeros(self.seen.shape)

    def read(self, depth: int) -> None:
        """Read on until ``depth`` entries of each list are known from either end."""
        n = len(self.values)
        for rows, part in ((slice(n), slice(self.size - depth, self.size - self.depth)), (slice(n, None), slice(self.depth, depth))):
            np.put_along_axis(self.seen[rows], self.order[:, part], True, 1)
            np.put_along_axis(self.known[rows], self.order[:, part], self.values[:, part].astype(np.float64), 1)
        self.depth = depth

    def bounds(self, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Least and greatest possible score of every candidate for each row of ``weights``."""
        signed = np.concatenate([np.maximum(weights, 0), np.minimum(weights, 0)], 1)
        last = np.concatenate([self.values[:, self.size - self.depth], self.values[:, self.depth - 1]])[:, None]
        off = np.abs(weights).sum(1) * np.abs(self.far).max() * 1e-12  # sums in double precision are this exact
        return signed @ np.where(self.seen, self.known, self.far) - off[:, None], signed @ np.where(self.seen, self.known, last) + off[:, None]

    def vectors(self) -> np.ndarray:
        """The integer vectors behind the lists, for final scores."""
        out = np.empty(self.values.shape, np.int64)
        np.put_along_axis(out, self.order, self.values.astype(np.int64), 1)
        return out.T


class Best:
    """The k best candidates seen so far of each query in a block."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, k: int):
        self.ids, self.vectors, self.k = ids, vectors, k
        self.weights = vectors.astype(np.float64)
        self.found: list[list[tuple[int, int]]] = [[] for _ in ids]  # (-score, vec_id), best first

    def see(self, ids: np.ndarray, lists: SortedLists) -> None:
        """Read the block's lists, twice as deep each time, until no query has more than a few candidates left."""
        vectors, distinct = lists.vectors(), len(np.unique(ids)) == len(ids)
        open_, depth = np.arange(len(self.ids)), max(1, lists.size // 32)
        while len(open_):
            lists.read(depth)
            low, high = lists.bounds(self.weights[open_])
            own = self.ids[open_, None] == ids
            least = np.array([-self.found[q][-1][0] if len(self.found[q]) == self.k else -np.inf for q in open_.tolist()])
            if distinct and lists.size > self.k:  # k others in this block reach at least this score
                low[own] = -np.inf
                least = np.maximum(least, np.partition(low, -self.k, 1)[:, -self.k])
            may = (high >= least[:, None]) & ~own
            done = (may.sum(1) <= 4 * self.k) | (depth == lists.size)
            for q, near in zip(open_[done].tolist(), may[done]):
                near = np.flatnonzero(near)
                self._keep(q, ids[near], vectors[near] @ self.vectors[q])
            open_, depth = open_[~done], min(2 * depth, lists.size)

    def _keep(self, q: int, ids: np.ndarray, scores: np.ndarray) -> None:
        """Merge final scores; a repeated vec_id counts once, at its best."""
        first = np.lexsort((ids, -scores))
        best: dict[int, int] = {}
        for i in first.tolist():
            best.setdefault(int(ids[i]), -int(scores[i]))
            if len(best) == self.k:
                break
        for score, vec_id in self.found[q]:
            best[vec_id] = min(score, best.get(vec_id, score))
        self.found[q] = sorted((score, vec_id) for vec_id, score in best.items())[:self.k]

    def rows(self) -> pa.RecordBatch:
        found = [(query, vec_id, -score) for query, own in zip(self.ids.tolist(), self.found) for score, vec_id in own]
        return pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in (zip(*found) if found else ((), (), ()))], ["query_id", "vec_id", "score"])


def usable(vectors: DataFrame) -> DataFrame:
    """Rows with a key and a vector of integers without nulls."""
    return vectors.where(F.col("vec_id").isNotNull() & (F.size("vector") > 0) & F.forall("vector", lambda x: x.isNotNull())).select("vec_id", "vector")


def candidate_lists(candidates: DataFrame, rows: int) -> DataFrame:
    """Pack each partition's vectors as blocks of at most ``rows``, each with its sorted lists."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths = np.asarray(batch.column(1).value_lengths())
            for dim in np.unique(lengths):
                at = np.flatnonzero(lengths == dim)
                for part in np.array_split(at, -(-len(at) // rows)):
                    own = batch.take(pa.array(part))
                    x = own.column(1).flatten().to_numpy().reshape(len(part), dim).T
                    order = np.argsort(x, axis=1, kind="stable")
                    values = np.take_along_axis(x, order, 1)
                    small = np.abs(x).max() < 1 << 15
                    columns = own.column(0).to_numpy().astype("<i8"), order.astype("<u2"), values.astype("<i2" if small else "<i8")
                    yield pa.RecordBatch.from_arrays([*(pa.array([c.tobytes()]) for c in columns), pa.array([dim], pa.int32())], ["ids", "order", "values", "dim"])

    return candidates.mapInArrow(pack, "ids binary, order binary, values binary, dim int")


def query_blocks(queries: DataFrame, n_blocks: int) -> DataFrame:
    """Deal the queries out to blocks by their id, one row for each block and vector length."""

    def pack(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.assign(key=pdf.vector.map(tuple)).sort_values(["vec_id", "key"]).drop_duplicates("vec_id")
        vectors = np.stack(pdf.vector.to_numpy()).astype(np.int64)
        return pd.DataFrame({"block": [int(pdf.block.iloc[0])], "query_ids": [pdf.vec_id.to_numpy(np.int64).tobytes()],
                             "query_vectors": [vectors.tobytes()], "query_dim": [vectors.shape[1]]})

    dealt = queries.withColumn("block", F.pmod(F.xxhash64("vec_id"), F.lit(n_blocks)).cast("int")).withColumn("dim", F.size("vector"))
    return dealt.groupBy("block", "dim").applyInPandas(pack, "block int, query_ids binary, query_vectors binary, query_dim int")


def top_scores(queries: DataFrame, candidates: DataFrame, k: int, query_rows: int = 512, candidate_rows: int = 4096, lanes: int = 32) -> DataFrame:
    """The ``k`` candidates with the highest inner product with each query: query_id, rank, vec_id, score.

    Both tables have vec_id and ``vector``, an array of integers; scores must fit into 64 bits. Ties go to the smaller
    vec_id; fewer candidates than ``k`` are all returned. Vectors that are null, empty or hold nulls take no part,
    vectors of different lengths are not compared, and rows with the query's own vec_id don't count. A vec_id that
    occurs several times is one query (its smallest vector) and, as a candidate, counts once at its best. Other columns
    are ignored; empty tables give an empty result. ``lanes`` is into how many tasks the candidates of one query block
    are spread.
    """
    queries, candidates = usable(queries), usable(candidates)
    n_blocks = max(1, -(-queries.count() // query_rows))
    left = query_blocks(queries, n_blocks).select("*", F.explode(F.sequence(F.lit(0), F.lit(lanes - 1))).alias("lane"))
    right = candidate_lists(candidates, min(candidate_rows, 1 << 16)).withColumn("lane", F.pmod(F.xxhash64("ids"), F.lit(lanes)).cast("int"))
    right = right.select("*", F.explode(F.sequence(F.lit(0), F.lit(n_blocks - 1))).alias("block"))
    tiles = right.join(left, ["block", "lane"]).where(F.col("dim") == F.col("query_dim"))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        open_: dict[tuple[int, int], Best] = {}
        for batch in batches:
            for row in range(len(batch)):
                block, dim, ids, order, values, query_ids, query_vectors = (batch.column(c)[row].as_py() for c in range(7))
                if (block, dim) not in open_:
                    if len(open_) == 16:  # a few thousand queries at a time
                        yield open_.pop(next(iter(open_))).rows()
                    open_[block, dim] = Best(np.frombuffer(query_ids, "<i8"), np.frombuffer(query_vectors, "<i8").reshape(-1, dim), k)
                order = np.frombuffer(order, "<u2").reshape(dim, -1)
                values = np.frombuffer(values, f"<i{len(values) // order.size}").reshape(dim, -1)
                open_[block, dim].see(np.frombuffer(ids, "<i8"), SortedLists(order, values))
        for best in open_.values():
            yield best.rows()

    found = tiles.select("block", "dim", "ids", "order", "values", "query_ids", "query_vectors").mapInArrow(search, FOUND)
    best = found.groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return best.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def in_steps(vectors: DataFrame, steps: int) -> DataFrame:
    """``embedding`` as integers, ``steps`` to each unit and rounded down (``vector``); null if a component isn't finite."""
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * steps))
    return vectors.select("vec_id", F.when(finite, whole).alias("vector"))


def best_matching_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 5 best of all ``embeddings``, in steps of 1/256, for each row whose vec_id is divisible by 50."""
    vectors = in_steps(table(spark, data_dir, "embeddings"), 256)
    return top_scores(vectors.where(F.col("vec_id") % 50 == 0), vectors, k=5)
