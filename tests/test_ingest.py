import pytest
from pyspark.sql import functions as F

from moneyflow.plans import ingest


def test_ingest_is_idempotent_and_quarantines(spark, odd_dir, tmp_path):
    out = str(tmp_path)
    first = ingest.ingest_transfers(spark, odd_dir, out).orderBy("txn_id").collect()
    second = ingest.ingest_transfers(spark, odd_dir, out).orderBy("txn_id").collect()
    assert first == second
    q = spark.read.parquet(f"{out}/transfers_quarantine")
    assert q.where(F.col("reason").isNull()).count() == 0
    assert q.where(F.col("amount") > 0).count() == 0
    assert q.count() > 0


def test_master_merge_applied_twice_changes_nothing(spark, odd_dir, tmp_path):
    from moneyflow.operators import ingest as ops
    from moneyflow.sources.tables import Tables

    t = Tables(spark, odd_dir)
    latest = ops.latest_changes(ops.normalised_changes(t.account_updates))
    once = ops.apply_changes(t.accounts, latest)
    twice = ops.apply_changes(once, latest)
    assert once.exceptAll(twice).count() == 0 and twice.exceptAll(once).count() == 0


def test_master_merge_small_feed(spark):
    # made-up snapshot and change feed for the test
    snap = spark.createDataFrame(
        [(1, "a", 30, "x", 100.0, "p", "2020-01-01", "savings", "low"),
         (2, "b", 40, "y", 200.0, "q", "2020-01-02", "current", "high")],
        "account_id long, customer_name string, age long, occupation string, monthly_income double, "
        "province string, account_open_date string, account_type string, kyc_risk_level string")
    feed = spark.createDataFrame(
        [(1, 5, " update ", 150.0, None, "z", "savings", "medium"),
         (1, 3, "D", None, None, None, None, None),
         (2, 7, "d", None, None, None, None, None),
         (2, 7, "d", None, None, None, None, None),
         (3, 1, "I", 50.0, "r", "w", "e_wallet", "low")],
        "account_id long, seq long, op string, monthly_income double, province string, occupation string, "
        "account_type string, kyc_risk_level string")
    from moneyflow.operators import ingest as ops

    out = {r.account_id: r for r in ops.apply_changes(snap, ops.latest_changes(ops.normalised_changes(feed))).collect()}
    assert set(out) == {1, 3}
    assert out[1].monthly_income == 150.0 and out[1].province is None and out[1].customer_name == "a"
    assert out[3].customer_name is None and out[3].account_type == "e_wallet"
