"""Local graph features and their incremental refresh.

Local features (payment counts and sums, distinct in/out neighbours, two-hop reach) of an account change only
when a new payment touches it or, for two-hop reach, when one of its receivers sends a new payment. The refresh
recomputes exactly those accounts over the full history and keeps every other row of the previous snapshot.
Global features (components, PageRank, label propagation) are not local and need a full pass.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moneyflow.operators.graph.build import cut_lineage, transfer_edges
from moneyflow.operators.graph.neighbourhood import two_hop_reach
from moneyflow.operators.transfers import account_events

LOCAL_FEATURES = ["in_count", "in_amt", "out_count", "out_amt", "in_degree", "out_degree", "two_hop_reach"]
SCHEMA = ", ".join(["account_id long", *(f"{c} {'double' if c.endswith('amt') else 'long'}" for c in LOCAL_FEATURES)])


def local_features(valid: DataFrame, only: DataFrame | None = None) -> DataFrame:
    """Local features of every account with events, or of the accounts in ``only`` (column account_id)."""
    ev = account_events(valid)
    edges = cut_lineage(valid.sparkSession, transfer_edges(valid))  # read several times
    if only is not None:
        ids = only.select("account_id").distinct()
        ev = ev.join(ids, "account_id", "left_semi")
        own = edges.join(ids.withColumnRenamed("account_id", "src"), "src", "left_semi")
        second = edges.join(own.select(F.col("dst").alias("src")).distinct(), "src", "left_semi")
        reach_edges = own.unionByName(second).distinct()
        e_in = edges.join(ids.withColumnRenamed("account_id", "dst"), "dst", "left_semi")
    else:
        own, reach_edges, e_in = edges, edges, edges
    is_in = F.col("direction") == 1
    flows = ev.groupBy("account_id").agg(
        F.count(F.when(is_in, F.lit(1))).alias("in_count"),
        F.coalesce(F.sum(F.when(is_in, F.col("amount"))), F.lit(0.0)).alias("in_amt"),
        F.count(F.when(~is_in, F.lit(1))).alias("out_count"),
        F.coalesce(F.sum(F.when(~is_in, F.col("amount"))), F.lit(0.0)).alias("out_amt"))
    out_deg = own.groupBy(F.col("src").alias("account_id")).agg(F.count(F.lit(1)).alias("out_degree"))
    in_deg = e_in.groupBy(F.col("dst").alias("account_id")).agg(F.count(F.lit(1)).alias("in_degree"))
    reach = two_hop_reach(reach_edges).select(F.col("id").alias("account_id"), "two_hop_reach")
    return (flows.join(in_deg, "account_id", "left").join(out_deg, "account_id", "left")
            .join(reach, "account_id", "left").na.fill(0, ["in_degree", "out_degree", "two_hop_reach"])
            .select("account_id", *[F.col(c).cast("double" if c.endswith("amt") else "long") for c in LOCAL_FEATURES]))


def affected_accounts(all_valid: DataFrame, new_valid: DataFrame) -> DataFrame:
    """Ends of the new payments, plus every account that pays a new payment's sender (its two-hop reach
    may grow)."""
    ends = account_events(new_valid).select("account_id")
    senders = new_valid.select(F.col("from_account").alias("dst")).distinct()
    payers = transfer_edges(all_valid).join(senders, "dst", "left_semi").select(F.col("src").alias("account_id"))
    return ends.unionByName(payers).distinct()


def refresh(previous: DataFrame, all_valid: DataFrame, new_valid: DataFrame) -> DataFrame:
    """The snapshot after ``new_valid`` arrived: affected rows recomputed, the rest kept; ``recomputed`` flags
    which is which."""
    affected = affected_accounts(all_valid, new_valid)
    fresh = local_features(all_valid, affected).withColumn("recomputed", F.lit(True))
    kept = previous.join(affected, "account_id", "left_anti").withColumn("recomputed", F.lit(False))
    return kept.select(*fresh.columns).unionByName(fresh)
