"""Shared pieces of the ready-made jobs: table access and the common SQL prologue of their SQL statements.

The SQL constants in ``moneyflow.plans`` state in plain SQL what each job returns. They run on any engine that
exposes the raw tables as views under their own names (the tests use DuckDB); they are specifications, not the
execution path.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

from moneyflow.sources.tables import Tables

# valid transfers (one row per txn_id, positive amount, first-arrived copy) and per-account events in SQL
VALID_SQL = """
valid AS (
  SELECT txn_id, from_account, to_account, amount, txn_ts, channel, memo, ingested_at FROM (
    SELECT *, row_number() OVER (PARTITION BY txn_id ORDER BY ingested_at, from_account NULLS FIRST,
      to_account NULLS FIRST, amount NULLS FIRST, txn_ts NULLS FIRST, channel NULLS FIRST, memo NULLS FIRST) AS rn
    FROM transfers WHERE amount IS NOT NULL AND amount > 0
  ) WHERE rn = 1
),
ev AS (
  SELECT from_account AS account_id, -1 AS direction, to_account AS counterparty, txn_id, amount, txn_ts FROM valid
  UNION ALL
  SELECT to_account, 1, from_account, txn_id, amount, txn_ts FROM valid WHERE to_account IS NOT NULL
),
listed AS (SELECT DISTINCT account_id FROM watchlist WHERE account_id IS NOT NULL)
"""


def tables(spark: SparkSession, data_dir: str) -> Tables:
    """The raw tables. Days and hours are UTC in all jobs, so the session's time zone is set to it."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return Tables(spark, data_dir)
