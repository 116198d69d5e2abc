"""Labelled feature tables and the stable train/test split every scoring tier shares."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moneyflow.operators import flows
from moneyflow.operators.transfers import listed_ids

SPLIT_SEED = 42


def stable_bucket(col: str = "account_id", buckets: int = 100, salt: int | None = None) -> F.Column:
    """Bucket 0..buckets-1 from a 64-bit hash of the id (Spark's xxhash64, seed 42): the same on every run,
    independent of partitioning. ``salt`` gives an independent second split."""
    h = F.xxhash64(F.col(col)) if salt is None else F.xxhash64(F.col(col), F.lit(salt))
    return F.pmod(h, F.lit(buckets))


def is_train(col: str = "account_id", train_pct: int = 70) -> F.Column:
    return stable_bucket(col) < train_pct


def with_label(df: DataFrame, watchlist: DataFrame, label: str = "is_mule") -> DataFrame:
    listed = listed_ids(watchlist).withColumn(label, F.lit(True))
    return (df.join(listed, "account_id", "left")
            .withColumn(label, F.coalesce(F.col(label), F.lit(False))))


def labelled_flow_features(accounts: DataFrame, valid: DataFrame, watchlist: DataFrame) -> DataFrame:
    """The ten lifetime flow features of every account with ``is_mule`` = listed."""
    return with_label(flows.account_features(accounts, valid), watchlist)


def class_weight(df: DataFrame, label: str, out: str = "weight") -> DataFrame:
    """Weight negatives/positives on positive rows, 1 on negatives (one-row aggregate joined back)."""
    ratio = df.agg((F.sum(F.when(~F.col(label), 1).otherwise(0))
                    / F.greatest(F.sum(F.when(F.col(label), 1).otherwise(0)), F.lit(1))).alias("_ratio"))
    return (df.crossJoin(F.broadcast(ratio))
            .withColumn(out, F.when(F.col(label), F.col("_ratio")).otherwise(F.lit(1.0)).cast("double"))
            .drop("_ratio"))
