"""Report jobs: channel mix, top receivers and suspects, listed exposure, daily volumes, overview, lookups."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from moneyflow.operators import passthrough, reports
from moneyflow.operators.transfers import valid_transfers
from moneyflow.plans.common import VALID_SQL, tables
from moneyflow.session import output_path
from moneyflow.sources.sinks import publish


def channel_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number, total and average amount of valid payments per normalised channel."""
    return reports.channel_summary(valid_transfers(tables(spark, data_dir).transfers, ["from_account", "to_account",
                                                                                      "amount", "txn_ts", "channel"]))


CHANNEL_SUMMARY_SQL = f"""
WITH {VALID_SQL}
SELECT lower(trim(channel)) AS channel, count(*) AS txn_count, sum(amount) AS total_amount, avg(amount) AS avg_amount
FROM valid GROUP BY 1
"""


def top_receivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fifteen accounts receiving the most money."""
    return reports.top_receivers(valid_transfers(tables(spark, data_dir).transfers))


TOP_RECEIVERS_SQL = f"""
WITH {VALID_SQL},
r AS (
  SELECT to_account AS account_id, count(*) AS txn_count, sum(amount) AS total_received,
    count(DISTINCT from_account) AS distinct_senders
  FROM valid WHERE to_account IS NOT NULL GROUP BY 1
)
SELECT CAST(row_number() OVER (ORDER BY total_received DESC, account_id) AS INTEGER) AS rank,
  account_id, txn_count, total_received, distinct_senders
FROM r ORDER BY total_received DESC, account_id LIMIT 15
"""


def suspect_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Twenty unlisted receivers with the most money received, as review leads."""
    t = tables(spark, data_dir)
    return reports.suspect_candidates(valid_transfers(t.transfers), t.watchlist)


SUSPECT_CANDIDATES_SQL = f"""
WITH {VALID_SQL},
r AS (
  SELECT to_account AS account_id, count(DISTINCT from_account) AS distinct_senders, sum(amount) AS total_received
  FROM valid WHERE to_account IS NOT NULL AND to_account NOT IN (SELECT account_id FROM listed) GROUP BY 1
)
SELECT CAST(row_number() OVER (ORDER BY total_received DESC, distinct_senders DESC, account_id) AS INTEGER) AS rank,
  account_id, distinct_senders, total_received
FROM r ORDER BY total_received DESC, distinct_senders DESC, account_id LIMIT 20
"""


def victims_of_listed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unlisted accounts that sent money to listed accounts."""
    t = tables(spark, data_dir)
    return reports.victims_of_listed(valid_transfers(t.transfers), t.watchlist)


VICTIMS_OF_LISTED_SQL = f"""
WITH {VALID_SQL}
SELECT from_account AS account_id, count(DISTINCT to_account) AS n_listed_receivers, count(*) AS n_transfers,
  sum(amount) AS total_sent
FROM valid
WHERE to_account IN (SELECT account_id FROM listed) AND from_account NOT IN (SELECT account_id FROM listed)
GROUP BY 1
"""


def watchlist_counterparty_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per account, transfers and amounts exchanged with listed accounts."""
    t = tables(spark, data_dir)
    return reports.watchlist_counterparty_exposure(valid_transfers(t.transfers), t.watchlist)


WATCHLIST_COUNTERPARTY_EXPOSURE_SQL = f"""
WITH {VALID_SQL}
SELECT account_id,
  count(*) FILTER (WHERE direction = -1) AS n_to_listed,
  coalesce(sum(amount) FILTER (WHERE direction = -1), 0) AS amt_to_listed,
  count(*) FILTER (WHERE direction = 1) AS n_from_listed,
  coalesce(sum(amount) FILTER (WHERE direction = 1), 0) AS amt_from_listed
FROM ev WHERE counterparty IN (SELECT account_id FROM listed)
GROUP BY 1
"""


def volume_by_day_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily payment count and amount, split by whether the receiver is listed."""
    t = tables(spark, data_dir)
    return reports.volume_by_day_class(valid_transfers(t.transfers), t.watchlist)


VOLUME_BY_DAY_CLASS_SQL = f"""
WITH {VALID_SQL}
SELECT CAST(txn_ts AS DATE) AS day, to_account IN (SELECT account_id FROM listed) AS receiver_listed,
  count(*) AS txn_count, sum(amount) AS total_amount
FROM valid WHERE to_account IS NOT NULL GROUP BY 1, 2
"""


def dataset_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Headline counts: accounts, listed accounts and rate, payments, fan-in of listed vs other receivers."""
    t = tables(spark, data_dir)
    return reports.dataset_overview(t.accounts, valid_transfers(t.transfers), t.watchlist)


DATASET_OVERVIEW_SQL = f"""
WITH {VALID_SQL},
rec AS (
  SELECT to_account AS account_id, count(DISTINCT from_account) AS s FROM valid
  WHERE to_account IS NOT NULL GROUP BY 1
)
SELECT (SELECT count(*) FROM accounts) AS n_accounts,
  (SELECT count(*) FROM accounts WHERE account_id IN (SELECT account_id FROM listed)) AS n_listed,
  (SELECT count(*) FROM accounts WHERE account_id IN (SELECT account_id FROM listed))
    / (SELECT count(*) FROM accounts) AS listed_rate,
  (SELECT count(*) FROM valid) AS n_transfers,
  (SELECT avg(s) FROM rec WHERE account_id IN (SELECT account_id FROM listed))
    / (SELECT avg(s) FROM rec WHERE account_id NOT IN (SELECT account_id FROM listed)) AS fanin_ratio
"""


def listed_age_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average account age and pass-through ratio of listed versus other accounts."""
    t = tables(spark, data_dir)
    two_hop = passthrough.two_hop_ratio(valid_transfers(t.transfers))
    return reports.listed_age_comparison(t.accounts, t.watchlist, two_hop)


LISTED_AGE_COMPARISON_SQL = f"""
WITH {VALID_SQL},
ins AS (SELECT account_id, txn_ts, amount FROM ev WHERE direction = 1),
outs AS (SELECT account_id, txn_ts, amount FROM ev WHERE direction = -1),
tot AS (SELECT account_id, sum(amount) AS total_in FROM ins GROUP BY account_id),
pass AS (
  SELECT i.account_id, sum(o.amount) AS p FROM ins i JOIN outs o ON i.account_id = o.account_id
   AND o.txn_ts >= i.txn_ts AND o.txn_ts <= i.txn_ts + INTERVAL 24 HOUR GROUP BY 1
),
th AS (
  SELECT account_id, least(round(coalesce(p, 0) / greatest(total_in, 1), 4), 1.0) AS r
  FROM tot LEFT JOIN pass USING (account_id)
)
SELECT a.account_id IN (SELECT account_id FROM listed) AS listed, count(*) AS n_accounts,
  avg(CASE WHEN regexp_full_match(account_open_date, '\\d{{4}}-\\d{{2}}-\\d{{2}}')
      THEN date_diff('day', try_strptime(account_open_date, '%Y-%m-%d')::DATE, DATE '2025-12-15') END) AS avg_age_days,
  avg(th.r) AS avg_two_hop_ratio
FROM accounts a LEFT JOIN th USING (account_id)
GROUP BY 1
"""


def late_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delivered rows per arrival day, how many arrived more than three days late, and the largest delay."""
    return reports.late_arrivals(tables(spark, data_dir).transfers)


LATE_ARRIVALS_SQL = """
SELECT CAST(ingested_at AS DATE) AS arrival_day, count(*) AS n_rows,
  count(*) FILTER (WHERE epoch_us(ingested_at) - epoch_us(txn_ts) > 72 * 3600000000) AS n_late,
  max((epoch_us(ingested_at) - epoch_us(txn_ts)) / 3600000000.0) AS max_delay_hours
FROM transfers GROUP BY 1
"""


def transaction_edges(spark: SparkSession, data_dir: str, out_path: str | None = None) -> DataFrame:
    """One directed edge per sender/receiver pair, written as the edge table, which it replaces."""
    t = tables(spark, data_dir)
    edges = reports.transaction_edges(valid_transfers(t.transfers, ["from_account", "to_account", "amount",
                                                                    "txn_ts", "channel"]))
    path = out_path or output_path(spark, "transaction_edges")
    return publish(edges, path)


TRANSACTION_EDGES_SQL = f"""
WITH {VALID_SQL}
SELECT from_account, to_account, round(sum(amount), 2) AS total_amount_thb, count(*) AS txn_count,
  min(txn_ts) AS first_txn, max(txn_ts) AS last_txn,
  coalesce(list_sort(list_distinct(list(lower(trim(channel))) FILTER (WHERE channel IS NOT NULL))), []) AS channels
FROM valid WHERE to_account IS NOT NULL GROUP BY 1, 2
"""


def hashed_watchlist_probe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transfers to listed accounts, matched on SHA-256 hashes of the ids only."""
    t = tables(spark, data_dir)
    return reports.hashed_watchlist_probe(valid_transfers(t.transfers), t.watchlist)


HASHED_WATCHLIST_PROBE_SQL = f"""
WITH {VALID_SQL}
SELECT txn_id, sha256(CAST(to_account AS VARCHAR)) AS to_account_hash, amount
FROM valid WHERE sha256(CAST(to_account AS VARCHAR)) IN (SELECT sha256(CAST(account_id AS VARCHAR)) FROM watchlist)
"""


def watchlist_actions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current action class per listed account from its most severe listing."""
    t = tables(spark, data_dir)
    return reports.watchlist_actions(t.watchlist, t.watch_categories)


WATCHLIST_ACTIONS_SQL = """
WITH w AS (
  SELECT account_id, lower(trim(category)) AS category, reason,
    coalesce(CASE WHEN regexp_full_match(flagged_date, '\\d{4}-\\d{2}-\\d{2}') THEN try_strptime(flagged_date, '%Y-%m-%d') END,
             CASE WHEN regexp_full_match(flagged_date, '\\d{2}/\\d{2}/\\d{4}') THEN try_strptime(flagged_date, '%d/%m/%Y') END
    )::DATE AS d
  FROM watchlist
),
j AS (
  SELECT w.*, c.action, c.severity,
    row_number() OVER (PARTITION BY w.account_id ORDER BY c.severity DESC NULLS LAST, d DESC NULLS LAST,
      reason ASC NULLS LAST, w.category ASC NULLS LAST) AS rn,
    count(*) OVER (PARTITION BY w.account_id) AS n_listings
  FROM w LEFT JOIN (SELECT lower(trim(category)) AS category, action, severity FROM watch_categories) c
    ON w.category = c.category
)
SELECT account_id, category, action, severity, reason, n_listings FROM j WHERE rn = 1
"""


def asof_risk_score(spark: SparkSession, data_dir: str, as_of: str = "2025-12-15 00:00:00") -> DataFrame:
    """Each account's latest valid risk score per score type at ``as_of``."""
    return reports.asof_risk_score(tables(spark, data_dir).risk_scores, as_of)


ASOF_RISK_SCORE_SQL = """
WITH v AS (
  SELECT *, row_number() OVER (PARTITION BY account_id, score_type ORDER BY calculated_at DESC, score_id DESC) AS rn
  FROM risk_scores
  WHERE calculated_at <= TIMESTAMPTZ '2025-12-15 00:00:00+00'
    AND (expires_at IS NULL OR expires_at > TIMESTAMPTZ '2025-12-15 00:00:00+00') AND score IS NOT NULL
)
SELECT account_id, score_type, score_id, score,
  CASE WHEN json_valid(input_params) THEN json_extract_string(input_params, '$.risk_profile') END AS risk_profile,
  calculated_at, expires_at
FROM v WHERE rn = 1
"""


def feedback_labels(spark: SparkSession, data_dir: str, as_of: str | None = None,
                    out_path: str | None = None) -> DataFrame:
    """Label set from the latest analyst verdicts and the watchlist, written as the label table, which it replaces."""
    t = tables(spark, data_dir)
    labels = reports.feedback_labels(t.verdicts, t.watchlist, as_of)
    path = out_path or output_path(spark, "feedback_labels")
    return publish(labels, path)


FEEDBACK_LABELS_SQL = """
WITH v AS (
  SELECT account_id, lower(trim(verdict)) AS last_verdict, decided_at,
    row_number() OVER (PARTITION BY account_id ORDER BY decided_at DESC, case_id DESC) AS rn
  FROM verdicts
),
l AS (SELECT DISTINCT account_id FROM watchlist WHERE account_id IS NOT NULL),
ids AS (SELECT account_id FROM v WHERE rn = 1 UNION SELECT account_id FROM l)
SELECT ids.account_id, v.last_verdict, v.decided_at, l.account_id IS NOT NULL AS listed,
  CASE WHEN v.last_verdict = 'confirmed_mule' THEN true WHEN v.last_verdict = 'not_mule' THEN false
       ELSE l.account_id IS NOT NULL END AS label
FROM ids LEFT JOIN (SELECT * FROM v WHERE rn = 1) v USING (account_id) LEFT JOIN l USING (account_id)
"""
