"""Near-duplicate vectors by a forest of random-projection trees.

Every tree splits a group of vectors by a random direction at the median, again and again, until the parts are
small. Vectors close to a split go to both sides, so near pairs seldom part. Within each leaf all pairs are
compared and the linked ones united, which leaves one edge for each linked vector and leaf, however dense the
leaf. Connected components over the edges of all trees are the groups of near-duplicates; links are then counted
exactly within each group, in square blocks if a group is large.

The first splits of very large groups, which decide what task a vector goes to, are fitted on a bounded sample;
every vector goes through them. A part that no direction divides, such as many near copies of one vector, isn't split
further. If it, or any other part, is too large for one task, it is cut into blocks, and each pair of blocks is
compared in a task of its own.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moneyflow.llm.storage import materialise, table
from moneyflow.llm.vectors import is_comparable, matrix
from moneyflow.operators.graph.components import star_forest

EDGES = "a long, b long"


def margin(x: np.ndarray, spill: float) -> float:
    """How far from a split unit vectors go to both sides. Along a random direction they, and the gaps between similar ones,
    spread by 1 / sqrt(length), so at any length as many go to both sides and as few links are cut."""
    return spill / np.sqrt(x.shape[1])


def split(x: np.ndarray, rng: np.random.Generator, spill: float) -> tuple[np.ndarray, float, np.ndarray, np.ndarray]:
    """A random direction, its median, and the rows on either side; rows near the median are on both (see ``margin``)."""
    direction = rng.standard_normal(x.shape[1])
    direction /= np.linalg.norm(direction)
    along = x @ direction
    at = float(np.median(along))
    near = margin(x, spill)
    return direction, at, np.flatnonzero(along <= at + near), np.flatnonzero(along > at - near)


def dividing(x: np.ndarray, rng: np.random.Generator, spill: float, most: float) -> tuple[np.ndarray, float, np.ndarray, np.ndarray] | None:
    """A split with at most this share of the rows on either side, or None if none of several directions has one."""
    for _ in range(4):
        found = split(x, rng, spill)
        if max(len(found[2]), len(found[3])) <= most * len(x):
            return found
    return None


def leaves(x: np.ndarray, rows: np.ndarray, rng: np.random.Generator, leaf_size: int, spill: float) -> Iterator[np.ndarray]:
    """Split ``rows`` recursively; a part that no direction divides, a dense group, is a leaf of its own."""
    found = dividing(x[rows], rng, spill, 0.8) if len(rows) > leaf_size else None
    if found:
        for side in found[2:]:
            yield from leaves(x, rows[side], rng, leaf_size, spill)
    else:
        yield rows


def united(x: np.ndarray, threshold: float, block: int = 2048) -> np.ndarray:
    """For each row the first row that it reaches by links, comparing all pairs in blocks."""
    root = np.arange(len(x))
    while True:
        before = root.copy()
        for i in range(0, len(x), block):
            for j in range(0, i + 1, block):
                near = x[i:i + block] @ x[j:j + block].T >= threshold
                low = np.where(near, root[j:j + block], len(x)).min(1)
                root[i:i + block] = np.minimum(root[i:i + block], low)
                low = np.where(near, root[i:i + block, None], len(x)).min(0)
                root[j:j + block] = np.minimum(root[j:j + block], low)
        root = root[root]
        if (root == before).all():
            return root


@dataclass
class TopSplits:
    """The first splits of a tree. Node i is split at ``at[i]`` along ``directions[i]`` into the nodes ``below[i]``;
    a node that isn't split has none (-1)."""

    directions: np.ndarray
    at: np.ndarray
    below: np.ndarray


def top_splits(sample: np.ndarray, part_rows: float, rng: np.random.Generator, spill: float) -> TopSplits:
    """Split a sample until no part has over ``part_rows`` rows, except for parts that no direction divides.

    Two sides of over 0.7 of the rows each would have more pairs than the part itself."""
    directions, at, below, nodes = [], [], [], [np.arange(len(sample))]
    for rows in nodes:  # grows meanwhile
        found = dividing(sample[rows], rng, spill, 0.7) if len(rows) > max(1, part_rows) else None
        directions.append(found[0] if found else np.zeros(sample.shape[1]))
        at.append(found[1] if found else 0.0)
        below.append((len(nodes), len(nodes) + 1) if found else (-1, -1))
        nodes += [rows[side] for side in found[2:]] if found else []
    return TopSplits(np.array(directions), np.array(at), np.array(below))


def route(x: np.ndarray, top: TopSplits | None, spill: float) -> tuple[np.ndarray, np.ndarray]:
    """(row, node) for every node without further splits that a row goes to."""
    rows, node, ended = np.arange(len(x)), np.zeros(len(x), np.int64), []
    while top and len(rows):
        last = top.below[node, 0] < 0
        ended.append((rows[last], node[last]))
        rows, node = rows[~last], node[~last]
        along = np.einsum("ij,ij->i", x[rows], top.directions[node]) - top.at[node]
        left, right = along <= margin(x, spill), along > -margin(x, spill)
        rows, node = np.concatenate([rows[left], rows[right]]), np.concatenate([top.below[node[left], 0], top.below[node[right], 1]])
    return tuple(np.concatenate(each) for each in zip(*ended)) if ended else (rows, node)


def dealt(vectors: DataFrame, trees: int, group_rows: int, sample_rows: int, spill: float) -> DataFrame:
    """``vectors`` (id, label, dim, x) once for each tree and part, by label, dim, tree, node, i and j, that they are compared in.

    A node of over ``group_rows`` vectors is cut into ``blocks`` of about half as many; a part has the blocks i and j.
    """
    largest = vectors.groupBy("label", "dim").count().agg(F.max("count")).first()[0] or 0
    tops: dict[tuple[int, int], TopSplits] = {}
    if largest > group_rows:
        share = min(1.0, sample_rows / vectors.count())
        sample = vectors.sample(share, seed=7).select("dim", "x").limit(2 * sample_rows).toPandas()
        for dim, own in sample.groupby("dim"):
            x = np.stack(own.x.to_numpy())
            tops |= {(int(dim), t): top_splits(x, len(x) * group_rows / largest, np.random.default_rng(t), spill) for t in range(trees)}

    def deal(columns: list[str]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                dims = batch.column("dim").to_numpy()
                for dim in np.unique(dims):
                    own = batch.take(pa.array(np.flatnonzero(dims == dim)))
                    x = matrix(own.column("x"))
                    for tree in range(trees):
                        rows, node = route(x, tops.get((int(dim), tree)), spill)
                        out = own.select(columns).take(pa.array(rows))
                        yield pa.RecordBatch.from_arrays([*out.columns, pa.array(np.full(len(rows), tree, np.int32)), pa.array(node)], [*columns, "tree", "node"])
        return run

    vectors, part = vectors.select("id", "label", "dim", "x"), ["label", "dim", "tree", "node"]
    every = vectors.mapInArrow(deal(vectors.columns), "id long, label string, dim int, x array<double>, tree int, node long")
    if largest <= group_rows:
        return every.withColumns({c: F.lit(n) for c, n in (("i", 0), ("j", 0), ("block", 0), ("blocks", 1))})
    sizes = vectors.mapInArrow(deal(["label", "dim"]), "label string, dim int, tree int, node long").groupBy(part).count()
    blocks = sizes.where(F.col("count") > group_rows).select(*part, F.ceil(F.col("count") * 2 / group_rows).cast("int").alias("blocks"))
    every = every.join(blocks, part, "left").withColumn("blocks", F.coalesce("blocks", F.lit(1)))
    every = every.withColumn("block", F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int"))
    every = every.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    return every.select("id", "x", *part, F.least("block", "other").alias("i"), F.greatest("block", "other").alias("j"), "block", "blocks")


def forest_edges(vectors: DataFrame, threshold: float, trees: int, leaf_size: int, group_rows: int, sample_rows: int, spill: float) -> DataFrame:
    """Edges (a, b) between vectors of equal label and cosine >= threshold that meet in a leaf of some tree.

    ``vectors`` has id, label, dim and x, the unit vector.
    """

    def link(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("id")
        ids, x = pdf.id.to_numpy(), np.stack(pdf.x.to_numpy()).astype(np.float64)
        rng = np.random.default_rng([int(pdf.tree.iloc[0]), int(pdf.node.iloc[0])])
        every = np.arange(len(x))
        found = []
        for rows in leaves(x, every, rng, leaf_size, spill) if pdf.blocks.iloc[0] == 1 else [every]:
            rows = np.sort(rows)
            root = united(x[rows], threshold)
            linked = root != np.arange(len(rows))
            if pdf.i.iloc[0] < pdf.j.iloc[0]:  # links within a block are found where it meets itself
                for block in (pdf.i.iloc[0], pdf.j.iloc[0]):
                    own = np.flatnonzero(pdf.block.to_numpy() == block)
                    linked[own] &= united(x[own], threshold) == np.arange(len(own))
            found.append(np.stack([ids[rows[linked]], ids[rows[root[linked]]]], 1))
        return pd.DataFrame(np.unique(np.concatenate(found), axis=0), columns=["a", "b"])

    parts = dealt(vectors, trees, group_rows, sample_rows, spill)
    return parts.groupBy("label", "dim", "tree", "node", "i", "j").applyInPandas(link, EDGES).distinct()


def count_links(members: DataFrame, threshold: float, cell_rows: int, cells: int) -> DataFrame:
    """(id, n): total weight of the other members of the same component with cosine >= threshold.

    ``members`` has id, component, size (rows of the component), weight and x. Small components share a cell; a
    large one is cut into blocks, and each pair of its blocks is a cell.
    """
    blocks = F.ceil(F.col("size") / cell_rows).cast("int")
    own = members.withColumn("blocks", blocks).withColumn("block", F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int"))
    own = own.withColumn("cell", F.when(F.col("blocks") > 1, F.col("component")).otherwise(-1 - F.pmod(F.xxhash64("component"), F.lit(cells))))
    each = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    columns = ["id", "component", "weight", "x", "cell"]
    rows = own.select(*columns, F.col("block").alias("i"), each.alias("j"), F.lit(True).alias("counts"))
    rows = rows.unionByName(own.select(*columns, each.alias("i"), F.col("block").alias("j"), F.lit(False).alias("counts")))

    def count(pdf: pd.DataFrame) -> pd.DataFrame:
        found = []
        others = {component: own for component, own in pdf[~pdf.counts].groupby("component")}
        for component, own in pdf[pdf.counts].groupby("component"):
            other = others[component] if component in others else own.iloc[:0]
            if len(other):
                y, weight = np.stack(other.x.to_numpy()), other.weight.to_numpy()
                x = np.stack(own.x.to_numpy())
                n = np.concatenate([(x[at:at + 1024] @ y.T >= threshold) @ weight for at in range(0, len(x), 1024)])
                n -= np.where(np.isin(own.id.to_numpy(), other.id.to_numpy()), own.weight.to_numpy(), 0)
                found.append(pd.DataFrame({"id": own.id.to_numpy(), "n": n}))
        return pd.concat(found) if found else pd.DataFrame({"id": [], "n": []})

    return rows.groupBy("cell", "i", "j").applyInPandas(count, "id long, n long").groupBy("id").agg(F.sum("n").alias("n"))


def near_duplicates(spark: SparkSession, embeddings: DataFrame, threshold: float = 0.93, trees: int = 8, leaf_size: int = 400,
                    group_rows: int = 50_000, sample_rows: int = 20_000, spill: float = 0.24) -> DataFrame:
    """Link vectors of equal label whose cosine is at least ``threshold``; one row for each input row.

    Returns vec_id, n_links (other rows linked directly), component_id (smallest vec_id reachable by links) and
    kept (vec_id = component_id). ``spill`` is how far from a split vectors go to both sides, in standard
    deviations of random vectors along its direction. ``sample_rows`` bounds the sample that the first splits are fitted on, needed only
    when a label has over ``group_rows`` vectors.

    Rows with a null label, or a vector that is null, empty, zero or has null or non-finite components, link with
    nothing; so do vectors of different lengths. Equal vectors are one group member that counts as often as it
    occurs, so any number of exact copies costs no more than one. Other columns are ignored; an empty table gives
    an empty result.
    """
    rows = embeddings.select("vec_id", "embedding", F.col("label").cast("string").alias("label"))
    usable = F.coalesce(is_comparable() & F.col("label").isNotNull(), F.lit(False))
    # a vector and its label are known by their hash; rows that take no part get one that matches nothing
    keyed = rows.withColumn("id", F.when(usable, F.xxhash64("label", "embedding")))
    x = F.transform("embedding", lambda v: v.cast("double"))
    distinct = keyed.where(F.col("id").isNotNull()).groupBy("id", "label").agg(
        F.min("vec_id").alias("vec_id"), F.count(F.lit(1)).alias("weight"), F.first(x).alias("x"))
    norm = F.sqrt(F.aggregate("x", F.lit(0.0), lambda a, v: a + v * v))
    distinct = distinct.withColumn("norm", norm).withColumn("x", F.transform("x", lambda v: v / F.col("norm"))).drop("norm")
    distinct = materialise(spark, distinct.withColumn("dim", F.size("x")), "vectors")

    edges = forest_edges(distinct, threshold, trees, leaf_size, group_rows, sample_rows, spill)
    stars = star_forest(spark, edges).select(F.col("a").alias("id"), F.col("b").alias("component"))
    members = stars.unionByName(stars.select(F.col("component").alias("id"), "component").distinct())
    linked = members.join(distinct.select("id", "vec_id", "weight", "x"), "id")
    components = linked.groupBy("component").agg(F.count(F.lit(1)).alias("size"), F.min("vec_id").alias("component_id"))
    linked = materialise(spark, linked.join(components, "component"), "linked-vectors")
    links = count_links(linked, threshold, cell_rows=4096, cells=256)

    groups = distinct.select("id", "vec_id", "weight").join(linked.select("id", "component_id"), "id", "left").join(links, "id", "left").select(
        "id", F.coalesce("component_id", "vec_id").alias("component_id"), (F.coalesce("n", F.lit(0)) + F.col("weight") - 1).alias("n_links"))
    result = keyed.select("vec_id", F.coalesce("id", F.xxhash64("vec_id")).alias("id")).join(groups, "id", "left")
    return result.select("vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
                         F.coalesce("component_id", "vec_id").alias("component_id"),
                         F.coalesce(F.col("component_id") == F.col("vec_id"), F.lit(True)).alias("kept"))


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicates among ``embeddings`` of equal label, at a cosine of 0.93."""
    return near_duplicates(spark, table(spark, data_dir, "embeddings"))
