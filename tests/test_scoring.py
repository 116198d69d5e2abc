"""Scoring tiers: their outputs are not fixed numbers, so the tests check the laws they must obey."""

import os

import numpy as np
import pytest
from pyspark.sql import functions as F
from moneyflow.operators.ml import features as mlf
from moneyflow.plans import scoring


def test_reconstruction_job(spark, sf_small):
    out = scoring.reconstruction_error(spark, sf_small).toPandas()
    assert out.account_id.is_unique and (out.recon_error >= 0).all()


def test_reason_codes(spark, sf_small):
    pdf = scoring.reason_codes(spark, sf_small).toPandas()
    assert pdf.account_id.is_unique
    assert (pdf.reason_1 != pdf.reason_2).all() and (pdf.reason_2 != pdf.reason_3).all()
    assert (pdf.reason_1_weight >= pdf.reason_2_weight).all()


def test_calibration_is_monotone(spark, sf_small):
    pdf = scoring.calibrate_scores(spark, sf_small).toPandas()
    assert pdf.p_mule.between(0, 1).all()
    for _, g in pdf.groupby("tier"):
        g = g.sort_values("raw_score")
        assert (np.diff(g.p_mule.to_numpy()) >= -1e-12).all()


@pytest.mark.parametrize("job", ["sequence_classifier", "graph_feature_classifier"])
def test_classifiers_score_held_out_only(spark, sf_tiny, job):
    out = getattr(scoring, job)(spark, sf_tiny)
    train_ids = spark.read.parquet(f"{sf_tiny}/accounts.parquet").where(mlf.is_train()).select("account_id")
    assert out.join(train_ids, "account_id", "left_semi").count() == 0
    assert out.where((F.col("p_mule") < 0) | (F.col("p_mule") > 1)).count() == 0
