"""Kinds of mules, the model with an assumed share of mules, and windows that read recent payments only; all rows are made up."""

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from moneyflow.operators.ml import prior
from moneyflow.operators.transfers import recent_transfers

DAY0 = dt.datetime(2025, 9, 1, 12)


def payments(spark, rows):
    rows = [(i, a, b, float(amount), DAY0 + dt.timedelta(days=day), DAY0 + dt.timedelta(days=day)) for i, (a, b, amount, day) in enumerate(rows)]
    return spark.createDataFrame(rows, "txn_id long, from_account long, to_account long, amount double, txn_ts timestamp, ingested_at timestamp")


def risk(rows, weights, share):
    x, known = np.stack(rows.x), rows.s.to_numpy() == 1
    f = x @ weights
    p1, p0, u0 = np.logaddexp(0, -f[known]).mean(), np.logaddexp(0, f[known]).mean(), np.logaddexp(0, f[~known]).mean()
    return share * p1 + max(0.0, u0 - share * p0)


@pytest.mark.parametrize("apart", [1.0, 4.0])  # so far apart, the second term would fall below 0
def test_assumed_share_of_mules(spark, apart):
    rng = np.random.default_rng(8)
    mule = np.arange(4000) % 40 == 0
    rows = [(i, bool(m), int(m and i % 80 == 0), float(np.expm1(2 + abs(rng.normal()) + apart * m))) for i, m in enumerate(mule)]
    data = prior.scaled_logs(df := spark.createDataFrame(rows, "account_id long, is_mule boolean, s int, amount double"), ["amount"], df)
    share = 50 / 3950
    weights = prior.fit(data, share)
    local = data.toPandas()
    lowest = risk(local, weights, share)
    assert all(risk(local, weights + rng.normal(size=len(weights)) * size, share) > lowest - 1e-3 * share for size in (0.01, 0.1, 1.0) for _ in range(50))
    scored = prior.probability(data, weights, "p").toPandas()
    others = scored[scored.s == 0]
    assert share / 3 < others.p.mean() < 3 * share and others[others.is_mule].p.mean() > 2 * others[~others.is_mule].p.mean()
    assert prior.fit(data.where("s = 0"), share) is None
    assert prior.probability(data, None, "p").agg(F.max("p")).first()[0] == 0.0


def test_only_recent_payments_are_compared(spark, tmp_path):
    sent = payments(spark, [(1, 2, 10, 0), (1, 2, 20, 50), (1, 3, 30, 55)])
    late_copy = sent.where("txn_id = 0").withColumn("txn_ts", F.lit(DAY0 + dt.timedelta(days=54))).withColumn("ingested_at", F.col("txn_ts"))
    sent.unionByName(late_copy).write.parquet(str(tmp_path / "transfers"))
    found = recent_transfers(spark.read.parquet(str(tmp_path / "transfers")), days=3)
    assert {(r.txn_id, r.txn_ts) for r in found.collect()} == {(0, DAY0), (2, DAY0 + dt.timedelta(days=55))}  # the copy that came first counts
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "GreaterThan(txn_ts" in plan
