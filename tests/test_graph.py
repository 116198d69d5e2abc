import collections
import re

import pandas as pd
import pytest
from pyspark.sql import functions as F

from moneyflow.operators.graph import build, components
from moneyflow.plans import graph
from tests.oracle import check_query, duckdb_frame

CASES = [
    ("connected_components", graph.connected_components, graph.CONNECTED_COMPONENTS_SQL, ["account_id"]),
    ("pagerank", graph.pagerank, graph.PAGERANK_SQL, ["account_id"]),
    ("label_propagation", graph.label_propagation, graph.LABEL_PROPAGATION_SQL, ["account_id"]),
    ("triangle_count", graph.triangle_count, graph.TRIANGLE_COUNT_SQL, ["account_id"]),
    ("directed_cycles_3", graph.directed_cycles_3, graph.DIRECTED_CYCLES_3_SQL, ["a", "b", "c"]),
    ("device_clusters", graph.device_clusters, graph.DEVICE_CLUSTERS_SQL, ["account_id"]),
    ("two_hop_reach", graph.two_hop_reach, graph.TWO_HOP_REACH_SQL, ["account_id"]),
    ("personalised_pagerank", graph.personalised_pagerank, graph.PERSONALISED_PAGERANK_SQL, ["account_id"]),
    ("masked_pagerank", graph.masked_pagerank, graph.MASKED_PAGERANK_SQL, ["account_id"]),
    ("listed_ego_network", graph.listed_ego_network, graph.LISTED_EGO_NETWORK_SQL, ["account_id"]),
    ("ring_components", graph.ring_components, graph.RING_COMPONENTS_SQL, ["account_id"]),
    ("ring_offboard_list", graph.ring_offboard_list, graph.RING_OFFBOARD_LIST_SQL, ["account_id"]),
    ("neighbour_jaccard", graph.neighbour_jaccard, graph.NEIGHBOUR_JACCARD_SQL, ["account_a", "account_b"]),
]


@pytest.mark.parametrize("name,job,sql,key", CASES, ids=[c[0] for c in CASES])
def test_graph_jobs_match_sql(spark, sf_small, odd_dir, name, job, sql, key):
    for data_dir in (sf_small, odd_dir):
        check_query(job(spark, data_dir), sql, data_dir, key)


# Two triangles joined by one edge, with a tail on the second, and a separate pair.
SMALL_GRAPH = [(10, 20), (20, 30), (10, 30), (30, 40), (40, 50), (50, 60), (40, 60), (60, 70), (80, 90)]


def _core_numbers_by_peeling(pairs: pd.DataFrame) -> dict:
    adj = collections.defaultdict(set)
    for a, b in zip(pairs["a"], pairs["b"]):
        adj[a].add(b)
        adj[b].add(a)
    deg = {v: len(n) for v, n in adj.items()}
    core, k, alive = {}, 0, set(adj)
    while alive:
        k = max(k, min(deg[v] for v in alive))
        drop = [v for v in alive if deg[v] <= k]
        while drop:
            v = drop.pop()
            if v not in alive:
                continue
            alive.discard(v)
            core[v] = k
            for u in adj[v]:
                if u in alive:
                    deg[u] -= 1
                    if deg[u] <= k:
                        drop.append(u)
    return core


def test_k_core_equals_peeling(spark, sf_small):
    got = graph.k_core(spark, sf_small).toPandas()
    pairs = duckdb_frame(f"WITH {graph.TRANSFER_GRAPH_CTE} SELECT DISTINCT least(src, dst) AS a, greatest(src, dst) AS b "
                         "FROM te", sf_small)
    expected = _core_numbers_by_peeling(pairs)
    assert len(got) == len(expected)
    assert all(expected[r.account_id] == r.core_number for r in got.itertuples())
    assert (got["core_number"] <= got["degree"]).all()


def test_harmonic_centrality_accuracy(spark, sf_small):
    got = graph.harmonic_centrality(spark, sf_small).toPandas().set_index("account_id")["approx_harmonic"]
    exact = duckdb_frame(f"""
        WITH RECURSIVE {graph.TRANSFER_GRAPH_CTE},
        d1 AS (SELECT DISTINCT u AS s, v AS t FROM tadj WHERE u <> v),
        d2 AS (SELECT DISTINCT a.s, b.v AS t FROM d1 a JOIN tadj b ON b.u = a.t WHERE b.v <> a.s),
        d3 AS (SELECT DISTINCT a.s, b.v AS t FROM d2 a JOIN tadj b ON b.u = a.t WHERE b.v <> a.s),
        dist AS (SELECT s, t, min(h) AS h FROM (SELECT s, t, 1 AS h FROM d1 UNION ALL SELECT s, t, 2 FROM d2
                 UNION ALL SELECT s, t, 3 FROM d3) GROUP BY s, t)
        SELECT tv.id AS account_id, coalesce(sum(1.0 / h), 0) AS harmonic FROM tv LEFT JOIN dist ON dist.s = tv.id
        GROUP BY tv.id""", sf_small).set_index("account_id")["harmonic"]
    assert set(got.index) == set(exact.index)
    rel = ((got - exact.loc[got.index]).abs() / exact.loc[got.index].clip(lower=1e-9))
    assert (rel <= 0.10).mean() >= 0.95


def test_approx_counterparties_accuracy(spark, sf_small, odd_dir):
    for d in (sf_small, odd_dir):
        got = graph.approx_counterparties(spark, d).toPandas().set_index("account_id")
        exact = duckdb_frame(f"""
            WITH {graph.VALID_SQL}
            SELECT account_id, count(DISTINCT counterparty) FILTER (WHERE direction = 1) AS s,
              count(DISTINCT counterparty) FILTER (WHERE direction = -1) AS r FROM ev GROUP BY 1""", d
                             ).set_index("account_id")
        assert set(got.index) == set(exact.index)
        for a, b in (("approx_senders", "s"), ("approx_receivers", "r")):
            x, y = got[a], exact.loc[got.index, b]
            small = y < 10
            assert ((x[small] - y[small]).abs() < 1).all()
            rel = (x - y).abs() / y.clip(lower=1)
            assert (rel <= 0.05).mean() >= 0.95


def test_sketches_merge_to_the_whole(spark, sf_small):
    from moneyflow.operators.transfers import valid_transfers
    from moneyflow.sources.tables import Tables

    v = valid_transfers(Tables(spark, sf_small).transfers).where(F.col("to_account").isNotNull())
    parts = v.withColumn("half", F.col("txn_id") % 2).groupBy("to_account", "half").agg(
        F.hll_sketch_agg("from_account").alias("s"))
    merged = parts.groupBy("to_account").agg(F.hll_union_agg("s").alias("s")).select(
        "to_account", F.hll_sketch_estimate("s").alias("m"))
    whole = v.groupBy("to_account").agg(F.hll_sketch_estimate(F.hll_sketch_agg("from_account")).alias("w"),
                                        F.count_distinct("from_account").alias("x"))
    # a merged sketch loses the running estimator of a directly built one, so estimates may differ slightly;
    # both must stay within the sketch's error band around the exact count
    rows = merged.join(whole, "to_account").toPandas()
    assert len(rows) == whole.count()
    assert ((rows["m"] - rows["x"]).abs() <= 0.05 * rows["x"].clip(lower=1) + 1).all()
    assert ((rows["m"] - rows["w"]).abs() <= 0.02 * rows["w"].clip(lower=1) + 1).all()


def _counted(spark, rows, schema):
    """A table, and a counter of how many of its rows Spark has computed."""
    seen = spark.sparkContext.accumulator(0)

    def look(row):
        seen.add(1)
        return row

    return spark.createDataFrame(spark.sparkContext.parallelize(rows, 2).map(look), schema), seen


def test_components_of_repeated_pairs(spark):
    pairs = spark.createDataFrame([(5, 3), (3, 5), (5, 3), (9, 5), (8, 7)], "a long, b long")
    assert {tuple(r) for r in components.star_forest(spark, pairs).collect()} == {(5, 3), (9, 3), (8, 7)}
