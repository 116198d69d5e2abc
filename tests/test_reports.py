import os

import pytest

from moneyflow.plans import reports
from tests.oracle import check_query

CASES = [
    ("channel_summary", reports.channel_summary, reports.CHANNEL_SUMMARY_SQL, ["channel"]),
    ("top_receivers", reports.top_receivers, reports.TOP_RECEIVERS_SQL, ["rank"]),
    ("suspect_candidates", reports.suspect_candidates, reports.SUSPECT_CANDIDATES_SQL, ["rank"]),
    ("victims_of_listed", reports.victims_of_listed, reports.VICTIMS_OF_LISTED_SQL, ["account_id"]),
    ("watchlist_counterparty_exposure", reports.watchlist_counterparty_exposure,
     reports.WATCHLIST_COUNTERPARTY_EXPOSURE_SQL, ["account_id"]),
    ("volume_by_day_class", reports.volume_by_day_class, reports.VOLUME_BY_DAY_CLASS_SQL, ["day", "receiver_listed"]),
    ("dataset_overview", reports.dataset_overview, reports.DATASET_OVERVIEW_SQL, []),
    ("listed_age_comparison", reports.listed_age_comparison, reports.LISTED_AGE_COMPARISON_SQL, ["listed"]),
    ("late_arrivals", reports.late_arrivals, reports.LATE_ARRIVALS_SQL, ["arrival_day"]),
    ("transaction_edges", reports.transaction_edges, reports.TRANSACTION_EDGES_SQL, ["from_account", "to_account"]),
    ("hashed_watchlist_probe", reports.hashed_watchlist_probe, reports.HASHED_WATCHLIST_PROBE_SQL, ["txn_id"]),
    ("watchlist_actions", reports.watchlist_actions, reports.WATCHLIST_ACTIONS_SQL, ["account_id"]),
    ("asof_risk_score", reports.asof_risk_score, reports.ASOF_RISK_SCORE_SQL, ["account_id", "score_type"]),
    ("feedback_labels", reports.feedback_labels, reports.FEEDBACK_LABELS_SQL, ["account_id"]),
]


@pytest.mark.parametrize("name,job,sql,key", CASES, ids=[c[0] for c in CASES])
def test_report_jobs_match_sql(spark, sf_small, odd_dir, name, job, sql, key):
    for data_dir in (sf_small, odd_dir):
        check_query(job(spark, data_dir), sql, data_dir, key)


def test_hashed_probe_equals_raw_match(spark, sf_small):
    from pyspark.sql import functions as F

    from moneyflow.operators.transfers import valid_transfers
    from moneyflow.sources.tables import Tables

    t = Tables(spark, sf_small)
    hashed = reports.hashed_watchlist_probe(spark, sf_small).select("txn_id")
    raw = (valid_transfers(t.transfers)
           .join(t.watchlist.select(F.col("account_id").alias("to_account")).distinct(), "to_account", "left_semi")
           .select("txn_id"))
    assert hashed.exceptAll(raw).count() == 0 and raw.exceptAll(hashed).count() == 0


def test_edge_table_is_replaced(spark, sf_tiny, tmp_path):
    out = os.path.join(str(tmp_path), "edges")
    first = reports.transaction_edges(spark, sf_tiny, out_path=out).count()
    second = reports.transaction_edges(spark, sf_tiny, out_path=out).count()
    assert first == second > 0
