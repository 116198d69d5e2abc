"""Connected components by alternating large-star and small-star rounds (Kiveris et al., 2014).

Each round re-links every vertex to the smallest id in a neighbourhood; the graph converges to one star per
component, centred on the component's smallest id, in O(log n) rounds. All steps are group-by-min aggregates
and equi-joins on the vertex id, so a vertex with a huge neighbourhood is aggregated with map-side partial
aggregation and its join rows are split by adaptive skew handling. Convergence is tested exactly: the edge set
is a star forest when every vertex with a smaller neighbour has exactly one neighbour, and that neighbour has
no smaller neighbour.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moneyflow.operators.graph.build import both_ways, cut_lineage


def _large_star(pairs: DataFrame) -> DataFrame:
    sym = both_ways(pairs)
    m = sym.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
    return (sym.where(F.col("v") > F.col("u")).join(m, "u")
            .select(F.col("v").alias("a"), F.col("m").alias("b")).distinct())


def _small_star(pairs: DataFrame) -> DataFrame:
    sym = both_ways(pairs).where(F.col("v") < F.col("u"))
    m = sym.groupBy("u").agg(F.min("v").alias("m"))
    linked = sym.join(m, "u")
    return (linked.where(F.col("v") != F.col("m")).select(F.col("v").alias("a"), F.col("m").alias("b"))
            .unionByName(linked.select(F.col("u").alias("a"), F.col("m").alias("b")))
            .distinct())


def _not_a_star_forest(pairs: DataFrame) -> DataFrame:
    sym = both_ways(pairs)
    stats = sym.groupBy("u").agg(F.count(F.lit(1)).alias("deg"), F.min("v").alias("mn"))
    leaves = stats.where(F.col("mn") < F.col("u"))
    centre = stats.select(F.col("u").alias("mn"), F.col("mn").alias("centre_mn"))
    return leaves.join(centre, "mn", "left").where((F.col("deg") > 1) | (F.col("centre_mn") < F.col("mn")))


def star_forest(spark: SparkSession, pairs: DataFrame) -> DataFrame:
    """Edges (a, b) from every non-minimal vertex a to its component's smallest id b. ``pairs`` may repeat, in either
    direction: the first round drops copies."""
    cur = cut_lineage(spark, pairs.select("a", "b"))
    while True:
        cur = cut_lineage(spark, _small_star(_large_star(cur)))  # before the test, which would compute it again
        if _not_a_star_forest(cur).isEmpty():
            return cur


def connected_components(spark: SparkSession, vertices: DataFrame, edges: DataFrame) -> DataFrame:
    """(id, component_id = smallest id of its weakly connected component, component_size)."""
    stars = star_forest(spark, edges.where(F.col("src") != F.col("dst")).select(F.col("src").alias("a"), F.col("dst").alias("b")))
    labelled = (vertices.select("id").join(stars.select(F.col("a").alias("id"), F.col("b").alias("c")), "id", "left")
                .select("id", F.coalesce(F.col("c"), F.col("id")).alias("component_id")))
    sizes = labelled.groupBy("component_id").agg(F.count(F.lit(1)).alias("component_size"))
    return labelled.join(sizes, "component_id").select("id", "component_id", "component_size")
