"""Ingestion jobs: the canonical transfers table with its quarantine, and the current account master.

Each job writes its table (replacing the previous one) and returns the table as written, so later jobs read
the materialised result instead of re-running the reduction.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moneyflow.operators import ingest
from moneyflow.plans.common import tables
from moneyflow.session import output_path
from moneyflow.sources.sinks import write_overwrite


def ingest_transfers(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Clean one row per payment into ``<out>/transfers``; invalid rows go to ``<out>/transfers_quarantine``.

    The canonical table is partitioned by payment day, so readers that filter on time prune whole folders
    and a later stream can look up earlier copies of a payment only in the days it touches.
    """
    raw = tables(spark, data_dir).transfers
    target = output_path(spark, "transfers", out_dir)
    canonical = ingest.canonical_transfers(raw).withColumn("txn_date", F.to_date("txn_ts"))
    write_overwrite(canonical.repartition("txn_date").sortWithinPartitions("txn_id"), target, ["txn_date"])
    write_overwrite(ingest.quarantined_transfers(raw), output_path(spark, "transfers_quarantine", out_dir))
    return spark.read.parquet(target).select(*ingest.CANONICAL_TRANSFER_COLUMNS)


INGEST_TRANSFERS_SQL = """
SELECT txn_id, from_account, to_account, amount, txn_ts, channel, memo, ingested_at
FROM (
  SELECT *, row_number() OVER (PARTITION BY txn_id ORDER BY ingested_at, from_account NULLS FIRST,
    to_account NULLS FIRST, amount NULLS FIRST, txn_ts NULLS FIRST, channel NULLS FIRST, memo NULLS FIRST) AS rn
  FROM (
    SELECT txn_id, from_account, to_account, round(amount::DECIMAL(38, 10), 2)::DOUBLE AS amount, txn_ts,
      lower(trim(channel)) AS channel, memo, ingested_at
    FROM transfers WHERE amount IS NOT NULL AND amount > 0
  )
) WHERE rn = 1
"""


def account_master_merge(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Apply the change feed to the account snapshot and write the current master to ``<out>/accounts_master``."""
    t = tables(spark, data_dir)
    latest = ingest.latest_changes(ingest.normalised_changes(t.account_updates))
    master = ingest.apply_changes(t.accounts, latest)
    target = output_path(spark, "accounts_master", out_dir)
    write_overwrite(master, target)
    return spark.read.parquet(target)


ACCOUNT_MASTER_MERGE_SQL = """
WITH ch AS (
  SELECT *, CASE upper(trim(op)) WHEN 'I' THEN 'I' WHEN 'INSERT' THEN 'I' WHEN 'U' THEN 'U' WHEN 'UPDATE' THEN 'U'
    WHEN 'D' THEN 'D' WHEN 'DELETE' THEN 'D' END AS op_n
  FROM account_updates
),
latest AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY account_id ORDER BY seq DESC) AS rn FROM ch WHERE op_n IS NOT NULL
  ) WHERE rn = 1
)
SELECT coalesce(a.account_id, l.account_id) AS account_id, a.customer_name, a.age,
  CASE WHEN l.op_n IN ('I', 'U') THEN l.occupation ELSE a.occupation END AS occupation,
  CASE WHEN l.op_n IN ('I', 'U') THEN l.monthly_income ELSE a.monthly_income END AS monthly_income,
  CASE WHEN l.op_n IN ('I', 'U') THEN l.province ELSE a.province END AS province,
  a.account_open_date,
  CASE WHEN l.op_n IN ('I', 'U') THEN l.account_type ELSE a.account_type END AS account_type,
  CASE WHEN l.op_n IN ('I', 'U') THEN l.kyc_risk_level ELSE a.kyc_risk_level END AS kyc_risk_level
FROM accounts a FULL OUTER JOIN latest l ON a.account_id = l.account_id
WHERE coalesce(l.op_n, '') <> 'D'
"""
