"""Neighbourhood features, bagging and cross-calibration against values worked out by hand or by brute force."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from moneyflow.operators import flows
from moneyflow.operators.ml import bagging, calibration


def test_neighbourhood_features(spark):
    accounts = spark.createDataFrame([(i,) for i in (1, 2, 3, 4)], "account_id long")
    payments = [(1, 2, 100.0), (1, 2, 50.0), (3, 2, 10.0), (9, 2, 999.0), (2, 4, 30.0), (4, 4, 5.0), (2, None, 7.0)]
    valid = spark.createDataFrame([(i, *p) for i, p in enumerate(payments)], "txn_id long, from_account long, to_account long, amount double").withColumn("txn_ts", F.current_timestamp())
    rows = {r.account_id: r for r in flows.neighbourhood_features(accounts, valid).collect()}
    assert len(rows) == 4 and len(rows[1]) == 31
    assert rows[2].hop1_out_amt_sum == pytest.approx((150 + 10) / 2)  # account 9 isn't a customer, and two payments count once
    assert rows[4].hop1_in_amt_sum == pytest.approx(1159) and rows[4].hop2_out_amt_sum == pytest.approx(80)
    assert rows[1].hop1_in_count == rows[2].hop2_in_count == 0


def test_no_model_scores_what_it_learned_from(spark):
    rng = np.random.default_rng(6)
    rows = [(i, i < 40, float(rng.normal() + 3 * (i < 80)), float(rng.normal())) for i in range(600)]
    data = spark.createDataFrame(rows, "account_id long, s boolean, x double, y double")
    a, b = (bagging.bagged_scores(spark, data.repartition(n), ["x", "y"], "s", n_models=4).orderBy("account_id").toPandas() for n in (2, 5))
    assert np.allclose(a.p_mule, b.p_mule, equal_nan=True) and len(a) == 560
    assert (4 - a.n_models).sum() == 4 * 40 and a.p_mule.dropna().between(0, 1).all() and a.p_mule.isna().equals(a.n_models == 0)
    assert a[a.account_id < 80].p_mule.mean() > 0.7 > 0.3 > a[a.account_id >= 80].p_mule.mean()
    drawn = bagging.draws(data.where("NOT s"), 40, 4, 42).select(F.explode("drawn").alias("model")).groupBy("model").count().collect()
    assert {r["count"] for r in drawn} == {40} and len(drawn) == 4
    few = bagging.bagged_scores(spark, data.where("account_id < 60"), ["x", "y"], "s", n_models=2).toPandas()
    assert (few.n_models == 0).all() and few.p_mule.isna().all()
    assert bagging.bagged_scores(spark, data.where("NOT s"), ["x", "y"], "s", n_models=2).where("p_mule IS NOT NULL").count() == 0


def test_each_group_is_calibrated_by_the_other(spark):
    rows = [("t", 1, 1.0, False, "A"), ("t", 2, 2.0, True, "A"), ("t", 3, 3.0, False, "A"), ("t", 4, 4.0, True, "A"),
            ("t", 5, 0.0, True, "B"), ("t", 6, 2.5, True, "B"), ("t", 7, 3.5, False, "B"), ("u", 8, 1.0, True, "A")]
    scores = spark.createDataFrame(rows, "tier string, account_id long, score double, outcome boolean, group string")
    found, functions = calibration.cross_calibrated(spark, scores, ["t", "u"])
    p = {r.account_id: r.p for r in found.collect()}
    assert (p[5], p[6], p[7], p[8]) == (0.0, 0.5, 0.75, None)
    assert p[1] == p[4] == pytest.approx(2 / 3)
    assert functions.where("tier = 't' AND group = 'A'").count() == 4
    assert calibration.histogram(scores).agg(F.sum("n_accounts")).first()[0] == len(rows)
