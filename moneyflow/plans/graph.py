"""Graph jobs over the account graph (payments plus shared devices and phones) and the payment graph."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moneyflow.operators.graph import build, components, labelprop, neighbourhood, triangles
from moneyflow.operators.graph import pagerank as ranking
from moneyflow.operators.links import account_devices, account_emails, account_phones, attribute_star_edges
from moneyflow.operators.transfers import account_events, listed_ids, valid_transfers
from moneyflow.plans.common import VALID_SQL, tables
from moneyflow.plans.links import HOLDERS_CTE


def _account_graph(spark: SparkSession, data_dir: str):
    t = tables(spark, data_dir)
    return build.account_graph(t.accounts, build.cut_lineage(spark, valid_transfers(t.transfers)), t.logins, t.contacts)


def _transfer_graph(spark: SparkSession, data_dir: str):
    return build.transfer_graph(valid_transfers(tables(spark, data_dir).transfers))


# the account graph in SQL: vertices gv(id), distinct directed edges ge(src, dst), both directions gadj(u, v)
GRAPH_CTE = f"""{VALID_SQL}, {HOLDERS_CTE},
te AS (
  SELECT DISTINCT from_account AS src, to_account AS dst FROM valid
  WHERE to_account IS NOT NULL AND from_account <> to_account
),
le AS (
  SELECT a.account_id AS src, b.account_id AS dst FROM hd a JOIN hd b ON a.v = b.v AND a.account_id < b.account_id
  UNION SELECT a.account_id, b.account_id FROM hp a JOIN hp b ON a.v = b.v AND a.account_id < b.account_id
),
ge AS (SELECT src, dst FROM te UNION SELECT src, dst FROM le),
gv AS (SELECT account_id AS id FROM accounts UNION SELECT account_id FROM ev),
gadj AS (SELECT src AS u, dst AS v FROM ge UNION SELECT dst, src FROM ge)"""

# the payment graph alone: tv(id), te(src, dst), tadj(u, v)
TRANSFER_GRAPH_CTE = f"""{VALID_SQL},
te AS (
  SELECT DISTINCT from_account AS src, to_account AS dst FROM valid
  WHERE to_account IS NOT NULL AND from_account <> to_account
),
tv AS (SELECT src AS id FROM te UNION SELECT dst FROM te),
tadj AS (SELECT src AS u, dst AS v FROM te UNION SELECT dst, src FROM te)"""


def _components_sql(vertices: str, adj: str, name: str = "cc") -> str:
    return f"""{name}(id, comp) USING KEY (id) AS (
  SELECT id, id FROM {vertices}
  UNION
  (SELECT a.u, min(c.comp) FROM {adj} a JOIN {name} c ON a.v = c.id JOIN recurring.{name} r ON r.id = a.u
   GROUP BY a.u, r.comp HAVING min(c.comp) < r.comp)
)"""


def connected_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weakly connected components of the account graph: smallest member id and size."""
    t = tables(spark, data_dir)
    valid = build.cut_lineage(spark, valid_transfers(t.transfers))
    v = t.accounts.select(F.col("account_id").alias("id")).unionByName(account_events(valid).select(F.col("account_id").alias("id"))).distinct()
    cc = components.connected_components(spark, v, build.connectivity_edges(valid, t.logins, t.contacts))
    return cc.select(F.col("id").alias("account_id"), "component_id", "component_size")


CONNECTED_COMPONENTS_SQL = f"""
WITH RECURSIVE {GRAPH_CTE}, {_components_sql("gv", "gadj")}
SELECT id AS account_id, comp AS component_id, count(*) OVER (PARTITION BY comp) AS component_size FROM cc
"""


def _pagerank_sql(vertices: str, edges: str, iterations: int = 10) -> str:
    parts = [f"outdeg AS (SELECT src, count(*) AS d FROM {edges} GROUP BY src)",
             f"r0 AS MATERIALIZED (SELECT id, 1.0::DOUBLE AS r FROM {vertices})"]
    for i in range(1, iterations + 1):
        parts.append(
            f"r{i} AS MATERIALIZED (SELECT x.id, 0.15 + 0.85 * coalesce(s.s, 0) AS r FROM {vertices} x LEFT JOIN "
            f"(SELECT e.dst AS id, sum(p.r / o.d) AS s FROM {edges} e JOIN r{i - 1} p ON p.id = e.src "
            f"JOIN outdeg o ON o.src = e.src GROUP BY e.dst) s USING (id))")
    parts.append(f"pr AS (SELECT id, r * (SELECT count(*) FROM r{iterations}) / (SELECT sum(r) FROM r{iterations}) AS pagerank "
                 f"FROM r{iterations})")
    return ",\n".join(parts)


def pagerank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten-iteration static PageRank of the account graph with a max-normalised score."""
    v, e = _account_graph(spark, data_dir)
    pr = ranking.static_pagerank(spark, v, e)
    return ranking.with_max_normalised(pr).select(F.col("id").alias("account_id"), "pagerank", "pagerank_score")


PAGERANK_SQL = f"""
WITH {GRAPH_CTE}, {_pagerank_sql("gv", "ge")}
SELECT id AS account_id, pagerank, round(pagerank / (SELECT max(pagerank) FROM pr), 6) AS pagerank_score FROM pr
"""


def _lpa_sql(vertices: str, edges: str, rounds: int = 5) -> str:
    parts = [f"msgs AS (SELECT dst AS id, src AS nb FROM {edges} UNION ALL SELECT src, dst FROM {edges})",
             f"l0 AS MATERIALIZED (SELECT id, id AS label FROM {vertices})"]
    for i in range(1, rounds + 1):
        parts.append(
            f"l{i} AS MATERIALIZED (SELECT x.id, coalesce(b.label, x.label) AS label FROM l{i - 1} x LEFT JOIN "
            f"(SELECT id, label FROM (SELECT m.id, p.label, row_number() OVER (PARTITION BY m.id ORDER BY count(*) DESC, "
            f"p.label) AS rn FROM msgs m JOIN l{i - 1} p ON p.id = m.nb GROUP BY m.id, p.label) WHERE rn = 1) b USING (id))")
    return ",\n".join(parts)


def label_propagation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Communities by five synchronous label-propagation rounds, with community sizes."""
    v, e = _account_graph(spark, data_dir)
    lp = labelprop.label_propagation(spark, v, e)
    return lp.select(F.col("id").alias("account_id"), "community_id", "community_size")


LABEL_PROPAGATION_SQL = f"""
WITH {GRAPH_CTE}, {_lpa_sql("gv", "ge")}
SELECT id AS account_id, label AS community_id, count(*) OVER (PARTITION BY label) AS community_size FROM l5
"""


def triangle_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Triangles through each account of the undirected account graph."""
    v, e = _account_graph(spark, data_dir)
    tc = triangles.triangle_counts(v, build.undirected(e))
    return tc.select(F.col("id").alias("account_id"), F.col("triangle_count").cast("long"))


TRIANGLE_COUNT_SQL = f"""
WITH {GRAPH_CTE},
up AS (SELECT DISTINCT least(src, dst) AS a, greatest(src, dst) AS b FROM ge WHERE src <> dst),
tri AS (
  SELECT x.a AS p, x.b AS q, y.b AS r FROM up x JOIN up y ON x.a = y.a AND x.b < y.b
  JOIN up z ON z.a = x.b AND z.b = y.b
),
c AS (SELECT id, count(*) AS n FROM (SELECT p AS id FROM tri UNION ALL SELECT q FROM tri UNION ALL SELECT r FROM tri) GROUP BY id)
SELECT gv.id AS account_id, coalesce(c.n, 0) AS triangle_count FROM gv LEFT JOIN c USING (id)
"""


def directed_cycles_3(spark: SparkSession, data_dir: str) -> DataFrame:
    """Three-account payment cycles a -> b -> c -> a, starting at the smallest account."""
    _, e = _transfer_graph(spark, data_dir)
    return triangles.directed_cycles_3(e)


DIRECTED_CYCLES_3_SQL = f"""
WITH {TRANSFER_GRAPH_CTE}
SELECT x.src AS a, x.dst AS b, y.dst AS c FROM te x JOIN te y ON y.src = x.dst JOIN te z ON z.src = y.dst AND z.dst = x.src
WHERE x.src < x.dst AND x.src < y.dst AND y.dst <> x.dst
"""


def device_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clusters of accounts tied together through shared devices."""
    t = tables(spark, data_dir)
    holders = account_devices(t.logins)
    v = holders.select(F.col("account_id").alias("id")).distinct()
    cc = components.connected_components(spark, v, attribute_star_edges(holders))
    return cc.select(F.col("id").alias("account_id"), F.col("component_id").alias("device_cluster_id"),
                     F.col("component_size").alias("cluster_size"))


DEVICE_CLUSTERS_SQL = f"""
WITH RECURSIVE {HOLDERS_CTE},
dv AS (SELECT DISTINCT account_id AS id FROM hd),
dadj AS (SELECT a.account_id AS u, b.account_id AS v FROM hd a JOIN hd b ON a.v = b.v AND a.account_id <> b.account_id),
{_components_sql("dv", "dadj")}
SELECT id AS account_id, comp AS device_cluster_id, count(*) OVER (PARTITION BY comp) AS cluster_size FROM cc
"""


def two_hop_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct accounts reachable in exactly two forward payment steps, per sender."""
    _, e = _transfer_graph(spark, data_dir)
    return neighbourhood.two_hop_reach(e).select(F.col("id").alias("account_id"), "two_hop_reach")


TWO_HOP_REACH_SQL = f"""
WITH {TRANSFER_GRAPH_CTE},
r AS (SELECT x.src AS u, count(DISTINCT y.dst) AS n FROM te x JOIN te y ON y.src = x.dst WHERE y.dst <> x.src GROUP BY 1)
SELECT s.u AS account_id, coalesce(r.n, 0) AS two_hop_reach FROM (SELECT DISTINCT src AS u FROM te) s LEFT JOIN r USING (u)
"""


def k_core(spark: SparkSession, data_dir: str) -> DataFrame:
    """Core number of every account of the undirected payment graph."""
    _, e = _transfer_graph(spark, data_dir)
    return (neighbourhood.core_numbers(spark, build.undirected(e))
            .select(F.col("id").alias("account_id"), "degree", "core_number"))


def personalised_pagerank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Proximity to listed accounts: PageRank restarting only at listed accounts, twenty rounds, sum 1."""
    t = tables(spark, data_dir)
    v, e = build.account_graph(t.accounts, valid_transfers(t.transfers), t.logins, t.contacts)
    seeds = listed_ids(t.watchlist).select(F.col("account_id").alias("id"))
    return ranking.personalised_pagerank(spark, v, e, seeds).select(F.col("id").alias("account_id"), "ppr")


def _ppr_sql(vertices: str, edges: str, iterations: int = 20) -> str:
    parts = [f"outdeg AS (SELECT src, count(*) AS d FROM {edges} GROUP BY src)",
             f"seeds AS (SELECT id FROM {vertices} WHERE id IN (SELECT account_id FROM listed))",
             f"base AS MATERIALIZED (SELECT id, CASE WHEN id IN (SELECT id FROM seeds) THEN 1.0 / (SELECT count(*) FROM seeds) "
             f"ELSE 0.0 END AS t FROM {vertices})",
             "p0 AS MATERIALIZED (SELECT id, t AS r FROM base)"]
    for i in range(1, iterations + 1):
        parts.append(
            f"p{i} AS MATERIALIZED (SELECT x.id, 0.15 * x.t + 0.85 * coalesce(s.s, 0) AS r FROM base x LEFT JOIN "
            f"(SELECT e.dst AS id, sum(p.r / o.d) AS s FROM {edges} e JOIN p{i - 1} p ON p.id = e.src "
            f"JOIN outdeg o ON o.src = e.src GROUP BY e.dst) s USING (id))")
    return ",\n".join(parts)


PERSONALISED_PAGERANK_SQL = f"""
WITH {GRAPH_CTE}, {_ppr_sql("gv", "ge")}
SELECT id AS account_id, r / (SELECT sum(r) FROM p20) AS ppr FROM p20 WHERE r > 0
"""


def masked_pagerank(spark: SparkSession, data_dir: str, max_neighbours: int = 1000) -> DataFrame:
    """PageRank of the account graph without supernodes (more than 1000 distinct neighbours)."""
    v, e = _account_graph(spark, data_dir)
    mv, me = ranking.mask_supernodes(v, build.cut_lineage(spark, e), max_neighbours)
    return ranking.static_pagerank(spark, mv, me).select(F.col("id").alias("account_id"), "pagerank")


MASKED_PAGERANK_SQL = f"""
WITH {GRAPH_CTE},
hubs AS (SELECT u AS id FROM gadj GROUP BY u HAVING count(*) > 1000),
mv AS (SELECT id FROM gv WHERE id NOT IN (SELECT id FROM hubs)),
me AS (SELECT src, dst FROM ge WHERE src NOT IN (SELECT id FROM hubs) AND dst NOT IN (SELECT id FROM hubs)),
{_pagerank_sql("mv", "me")}
SELECT id AS account_id, pagerank FROM pr
"""


def listed_ego_network(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accounts within two undirected payment steps of a listed account, with distance and adjacent seeds."""
    t = tables(spark, data_dir)
    _, e = build.transfer_graph(valid_transfers(t.transfers))
    adj = build.both_ways(build.undirected(e))
    seeds = listed_ids(t.watchlist).select(F.col("account_id").alias("id"))
    ego = neighbourhood.seeded_ego_network(adj, seeds)
    near = (adj.join(seeds.select(F.col("id").alias("v")), "v", "left_semi")
            .groupBy(F.col("u").alias("id")).agg(F.count(F.lit(1)).alias("n_seed_neighbours")))
    return (ego.join(near, "id", "left").na.fill(0, subset=["n_seed_neighbours"])
            .select(F.col("id").alias("account_id"), "hops", "n_seed_neighbours"))


LISTED_EGO_NETWORK_SQL = f"""
WITH {TRANSFER_GRAPH_CTE},
s AS (SELECT account_id AS id FROM listed),
d1 AS (SELECT DISTINCT v AS id FROM tadj WHERE u IN (SELECT id FROM s) AND v NOT IN (SELECT id FROM s)),
d2 AS (SELECT DISTINCT v AS id FROM tadj WHERE u IN (SELECT id FROM d1)
       AND v NOT IN (SELECT id FROM s) AND v NOT IN (SELECT id FROM d1)),
allr AS (SELECT id, 0 AS hops FROM s UNION ALL SELECT id, 1 FROM d1 UNION ALL SELECT id, 2 FROM d2),
nn AS (SELECT u AS id, count(*) AS n FROM tadj WHERE v IN (SELECT id FROM s) GROUP BY 1)
SELECT allr.id AS account_id, CAST(hops AS INTEGER) AS hops, coalesce(nn.n, 0) AS n_seed_neighbours
FROM allr LEFT JOIN nn USING (id)
"""


def ring_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rings: components of listed accounts tied by payments or shared devices/phones among themselves."""
    t = tables(spark, data_dir)
    listed = listed_ids(t.watchlist)
    edges = build.connectivity_edges(valid_transfers(t.transfers), t.logins, t.contacts, only=listed)
    cc = components.connected_components(spark, listed.toDF("id"), edges)
    return cc.select(F.col("id").alias("account_id"), F.col("component_id").alias("ring_id"),
                     F.col("component_size").alias("ring_size"))


RING_COMPONENTS_SQL = f"""
WITH RECURSIVE {GRAPH_CTE},
lv AS (SELECT account_id AS id FROM listed),
ladj AS (SELECT u, v FROM gadj WHERE u IN (SELECT id FROM lv) AND v IN (SELECT id FROM lv)),
{_components_sql("lv", "ladj")}
SELECT id AS account_id, comp AS ring_id, count(*) OVER (PARTITION BY comp) AS ring_size FROM cc
"""


def ring_offboard_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every account of a shared-attribute cluster (size >= 2) that holds a listed account."""
    t = tables(spark, data_dir)
    pairs = (attribute_star_edges(account_devices(t.logins))
             .unionByName(attribute_star_edges(account_phones(t.contacts)))
             .unionByName(attribute_star_edges(account_emails(t.contacts))).distinct())
    v = pairs.select(F.col("src").alias("id")).unionByName(pairs.select(F.col("dst").alias("id"))).distinct()
    cc = components.connected_components(spark, v, pairs)
    listed = listed_ids(t.watchlist).select(F.col("account_id").alias("id"), F.lit(True).alias("listed"))
    tagged = cc.join(listed, "id", "left").withColumn("listed", F.coalesce(F.col("listed"), F.lit(False)))
    per = tagged.groupBy("component_id").agg(F.count(F.when(F.col("listed"), F.lit(1))).alias("n_listed"))
    return (tagged.join(per.where(F.col("n_listed") > 0), "component_id")
            .select(F.col("id").alias("account_id"), F.col("component_id").alias("cluster_id"), "listed", "n_listed"))


RING_OFFBOARD_LIST_SQL = f"""
WITH RECURSIVE {HOLDERS_CTE},
h AS (SELECT 'd' AS t, * FROM hd UNION ALL SELECT 'p', * FROM hp UNION ALL SELECT 'e', * FROM he),
ladj AS (
  SELECT DISTINCT a.account_id AS u, b.account_id AS v FROM h a JOIN h b
    ON a.t = b.t AND a.v = b.v AND a.account_id <> b.account_id
),
lv AS (SELECT DISTINCT u AS id FROM ladj),
{_components_sql("lv", "ladj")},
tag AS (SELECT id, comp, id IN (SELECT account_id FROM watchlist WHERE account_id IS NOT NULL) AS listed FROM cc),
per AS (SELECT comp, count(*) FILTER (WHERE listed) AS n_listed FROM tag GROUP BY comp)
SELECT id AS account_id, comp AS cluster_id, listed, n_listed FROM tag JOIN per USING (comp) WHERE n_listed > 0
"""


def neighbour_jaccard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of accounts whose payment-counterparty sets overlap with Jaccard >= 0.5."""
    _, e = _transfer_graph(spark, data_dir)
    return neighbourhood.neighbour_jaccard(build.cut_lineage(spark, build.both_ways(build.undirected(e))))


NEIGHBOUR_JACCARD_SQL = f"""
WITH {TRANSFER_GRAPH_CTE},
k AS (SELECT u, count(*) AS k FROM tadj GROUP BY u),
c AS (SELECT x.u AS a, y.u AS b, count(*) AS common FROM tadj x JOIN tadj y ON x.v = y.v AND x.u < y.u GROUP BY 1, 2)
SELECT a AS account_a, b AS account_b, common, common / (ka.k + kb.k - common) AS jaccard
FROM c JOIN k ka ON ka.u = c.a JOIN k kb ON kb.u = c.b
WHERE common / (ka.k + kb.k - common) >= 0.5
"""


def harmonic_centrality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate harmonic centrality up to three undirected payment hops (HyperLogLog sketches)."""
    v, e = _transfer_graph(spark, data_dir)
    adj = build.both_ways(build.undirected(e))
    return neighbourhood.harmonic_centrality(spark, v, adj).select(F.col("id").alias("account_id"), "approx_harmonic")


def approx_counterparties(spark: SparkSession, data_dir: str, lg_k: int = 12) -> DataFrame:
    """Approximate distinct senders and receivers per account from mergeable HLL sketches."""
    ev = account_events(valid_transfers(tables(spark, data_dir).transfers))
    sk = ev.groupBy("account_id").agg(
        F.hll_sketch_agg(F.when(F.col("direction") == 1, F.col("counterparty")), lg_k).alias("s_in"),
        F.hll_sketch_agg(F.when(F.col("direction") == -1, F.col("counterparty")), lg_k).alias("s_out"))
    return sk.select("account_id", F.round(F.hll_sketch_estimate("s_in")).cast("long").alias("approx_senders"),
                     F.round(F.hll_sketch_estimate("s_out")).cast("long").alias("approx_receivers"))
