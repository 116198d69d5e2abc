"""The account graph as a pair of DataFrames, and the iteration helper shared by the graph algorithms.

``vertices``: one column ``id``. ``edges``: ``src``, ``dst`` (distinct pairs unless stated otherwise).
"""

from __future__ import annotations

import uuid

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moneyflow.operators.links import account_devices, account_phones, attribute_pairs, attribute_star_edges
from moneyflow.operators.transfers import account_events
from moneyflow.session import checkpoint_dir


def transfer_edges(valid: DataFrame) -> DataFrame:
    """Distinct (src, dst) payment pairs with non-null, different ends."""
    return _payment_ends(valid).distinct()


def _payment_ends(valid: DataFrame) -> DataFrame:
    return (valid.where(F.col("to_account").isNotNull() & (F.col("from_account") != F.col("to_account")))
            .select(F.col("from_account").alias("src"), F.col("to_account").alias("dst")))


def link_edges(logins: DataFrame, contacts: DataFrame) -> DataFrame:
    """account_a -> account_b for every same-device and same-phone pair (e-mail links are not graph edges)."""
    pairs = (attribute_pairs(account_devices(logins), "same_device")
             .unionByName(attribute_pairs(account_phones(contacts), "same_phone")))
    return pairs.select(F.col("account_a").alias("src"), F.col("account_b").alias("dst"))


def account_graph(accounts: DataFrame, valid: DataFrame, logins: DataFrame, contacts: DataFrame):
    """Vertices: accounts plus every account in a valid transfer. Edges: distinct transfer pairs united with
    device and phone links, as distinct directed pairs."""
    vertices = (accounts.select(F.col("account_id").alias("id"))
                .unionByName(account_events(valid).select(F.col("account_id").alias("id")))
                .distinct())
    edges = _payment_ends(valid).unionByName(link_edges(logins, contacts)).distinct()
    return vertices, edges


def connectivity_edges(valid: DataFrame, logins: DataFrame, contacts: DataFrame, only: DataFrame | None = None) -> DataFrame:
    """Edges that connect the same accounts as the account graph's, but tie the holders of a shared device or phone
    to one of them instead of pairing them all. ``only`` (account_id) limits the graph to some accounts first."""
    payments, holders = transfer_edges(valid), [account_devices(logins), account_phones(contacts)]
    if only is not None:
        payments = payments.join(only.toDF("src"), "src", "left_semi").join(only.toDF("dst"), "dst", "left_semi").select("src", "dst")
        holders = [h.join(only.toDF("account_id"), "account_id", "left_semi") for h in holders]
    devices, phones = map(attribute_star_edges, holders)
    return payments.unionByName(devices).unionByName(phones).distinct()


def transfer_graph(valid: DataFrame):
    """Vertices and edges of the payment graph alone (vertices = ends of the distinct pairs)."""
    edges = transfer_edges(valid)
    return edge_ends(edges), edges


def edge_ends(edges: DataFrame) -> DataFrame:
    """(id) of every vertex that an edge touches."""
    return edges.select(F.explode(F.array("src", "dst")).alias("id")).distinct()


def undirected(edges: DataFrame) -> DataFrame:
    """Simple undirected graph as canonical pairs (a < b)."""
    return (edges.where(F.col("src") != F.col("dst"))
            .select(F.least("src", "dst").alias("a"), F.greatest("src", "dst").alias("b")).distinct())


def both_ways(pairs: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """Each undirected pair as two directed rows (u, v). One ``explode`` reads the pairs once."""
    ways = F.explode(F.array(F.struct(F.col(a).alias("u"), F.col(b).alias("v")), F.struct(F.col(b).alias("u"), F.col(a).alias("v")))).alias("e")
    return pairs.select(ways).select("e.u", "e.v")


def cut_lineage(spark: SparkSession, df: DataFrame) -> DataFrame:
    """Write an iteration's state as a table in the shared checkpoint folder and return the table, so that plans don't
    grow with the number of iterations and lost executors cost no earlier round.

    Spark's own checkpoints keep the estimated size of the plan behind them. With joins in every round the estimate
    squares each time, until planning takes longer than the work; a table has its true size.
    """
    path = f"{checkpoint_dir(spark).rstrip('/')}/state-{uuid.uuid4().hex}"
    df.write.option("compression", "zstd").parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def keep_by(df: DataFrame, *key: str) -> DataFrame:
    """Keep ``df`` on the executors' disks, dealt out and sorted by ``key``, so that the joins of every round find it in place
    instead of shuffling and sorting it again. The caller releases it with ``unpersist``, once its result is written.

    The rows are put there at once: Spark only knows that they are in place after that, and would move them again for the
    first joins.
    """
    parts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    kept = df.repartition(parts, *key).sortWithinPartitions(*key).persist(StorageLevel.DISK_ONLY)
    kept.count()
    return kept
