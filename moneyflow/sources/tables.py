"""Declared schemas of the raw bank tables and a reader that never infers them.

The raw tables arrive as one Parquet dataset each, ``<data_dir>/<name>.parquet``. Reading with the declared
schema keeps column types fixed whatever the files hold, and lets Catalyst prune columns and push filters
down to the Parquet scan.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

ACCOUNTS = T.StructType([
    T.StructField("account_id", T.LongType()),
    T.StructField("customer_name", T.StringType()),
    T.StructField("age", T.LongType()),
    T.StructField("occupation", T.StringType()),
    T.StructField("monthly_income", T.DoubleType()),
    T.StructField("province", T.StringType()),
    T.StructField("account_open_date", T.StringType()),
    T.StructField("account_type", T.StringType()),
    T.StructField("kyc_risk_level", T.StringType()),
])

TRANSFERS = T.StructType([
    T.StructField("txn_id", T.LongType()),
    T.StructField("from_account", T.LongType()),
    T.StructField("to_account", T.LongType()),
    T.StructField("amount", T.DoubleType()),
    T.StructField("txn_ts", T.TimestampType()),
    T.StructField("channel", T.StringType()),
    T.StructField("memo", T.StringType()),
    T.StructField("ingested_at", T.TimestampType()),
])

LOGINS = T.StructType([
    T.StructField("login_id", T.LongType()),
    T.StructField("account_id", T.LongType()),
    T.StructField("device_fingerprint", T.StringType()),
    T.StructField("ip_address", T.StringType()),
    T.StructField("login_ts", T.TimestampType()),
    T.StructField("os", T.StringType()),
])

CONTACTS = T.StructType([
    T.StructField("account_id", T.LongType()),
    T.StructField("phone_number", T.StringType()),
    T.StructField("email", T.StringType()),
    T.StructField("registered_address", T.StringType()),
])

WATCHLIST = T.StructType([
    T.StructField("account_id", T.LongType()),
    T.StructField("flagged_date", T.StringType()),
    T.StructField("reason", T.StringType()),
    T.StructField("category", T.StringType()),
    T.StructField("source", T.StringType()),
])

ACCOUNT_UPDATES = T.StructType([
    T.StructField("account_id", T.LongType()),
    T.StructField("seq", T.LongType()),
    T.StructField("op", T.StringType()),
    T.StructField("changed_at", T.TimestampType()),
    T.StructField("monthly_income", T.DoubleType()),
    T.StructField("province", T.StringType()),
    T.StructField("occupation", T.StringType()),
    T.StructField("account_type", T.StringType()),
    T.StructField("kyc_risk_level", T.StringType()),
])

VERDICTS = T.StructType([
    T.StructField("case_id", T.LongType()),
    T.StructField("account_id", T.LongType()),
    T.StructField("verdict", T.StringType()),
    T.StructField("decided_at", T.TimestampType()),
    T.StructField("analyst", T.StringType()),
    T.StructField("notes", T.StringType()),
])

RISK_SCORES = T.StructType([
    T.StructField("score_id", T.LongType()),
    T.StructField("account_id", T.LongType()),
    T.StructField("rm_id", T.StringType()),
    T.StructField("score", T.IntegerType()),
    T.StructField("score_type", T.StringType()),
    T.StructField("input_params", T.StringType()),
    T.StructField("calculated_at", T.TimestampType()),
    T.StructField("expires_at", T.TimestampType()),
])

WATCH_CATEGORIES = T.StructType([
    T.StructField("category", T.StringType()),
    T.StructField("action", T.StringType()),
    T.StructField("severity", T.IntegerType()),
])

PAYMENT_DEVICES = T.StructType([
    T.StructField("txn_id", T.LongType()),
    T.StructField("device_fingerprint", T.StringType()),
])

TIER_SCORES = T.StructType([
    T.StructField("tier_score_id", T.LongType()),
    T.StructField("account_id", T.LongType()),
    T.StructField("tier_name", T.StringType()),
    T.StructField("run_ts", T.TimestampType()),
    T.StructField("score", T.DoubleType()),
])

SCHEMAS: dict[str, T.StructType] = {
    "accounts": ACCOUNTS,
    "transfers": TRANSFERS,
    "logins": LOGINS,
    "contacts": CONTACTS,
    "watchlist": WATCHLIST,
    "account_updates": ACCOUNT_UPDATES,
    "verdicts": VERDICTS,
    "risk_scores": RISK_SCORES,
    "watch_categories": WATCH_CATEGORIES,
    "payment_devices": PAYMENT_DEVICES,
    "tier_scores": TIER_SCORES,
}


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one raw table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


class Tables:
    """Lazy access to the raw tables of one data folder: ``Tables(spark, d).transfers``."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name in SCHEMAS:
            return read_table(self.spark, self.data_dir, name)
        raise AttributeError(name)
