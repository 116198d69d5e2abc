import datetime
import math

import pytest
from moneyflow.operators.sequence import interarrival_stats, retained_balance


def _joins(df):
    return df._jdf.queryExecution().optimizedPlan().toString().count("Join")


def _few_payments(spark):
    # made-up payments: two in one slot, one to itself, a withdrawal, and one a day later
    start = datetime.datetime(2025, 5, 15, 12, 1)
    rows = [(1, 1, 2, 10.0, 0), (2, 2, 1, 30.0, 60), (3, 1, 1, 5.0, 60), (4, 1, None, 25.0, 600), (5, 2, 1, 1.0, 86400)]
    return spark.createDataFrame([(i, a, b, x, start + datetime.timedelta(seconds=s)) for i, a, b, x, s in rows],
                                 "txn_id long, from_account long, to_account long, amount double, txn_ts timestamp")


def test_gaps_need_no_join(spark):
    gaps = interarrival_stats(_few_payments(spark))
    assert _joins(gaps) == 0
    one = gaps.where("account_id = 1").first()
    assert (one["n_gaps"], one["min_gap_hours"]) == (4, 0.0)
    assert one["mean_gap_hours"] == pytest.approx(6.0)


def test_balances_need_no_join(spark):
    balances = retained_balance(_few_payments(spark))
    assert _joins(balances) == 0
    one = balances.where("account_id = 1").first()
    assert (one["total_in"], one["net_flow"], one["peak_balance"]) == pytest.approx((36.0, -4.0, 20.0))
