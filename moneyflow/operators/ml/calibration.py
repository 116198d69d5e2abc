"""Scores as probabilities: isotonic functions learned on one group of accounts and applied to the other."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moneyflow.operators.ml import models

GROUPS = ("A", "B")


def cross_calibrated(spark: SparkSession, scores: DataFrame, tiers: list[str]) -> tuple[DataFrame, DataFrame]:
    """Calibrate every row of ``scores`` (tier, account_id, score, outcome, group A or B) by the other group's outcomes.

    Each tier and group has the never-falling function of the score that comes closest to its outcomes by least squares:
    linear between neighbouring scores, constant outside. Returns ``scores`` with ``p``, null if the other group has no
    scores of the tier, and the functions (tier, group, score, p). They have a row only where their slope changes.
    """
    found, functions = [], []
    for tier in tiers:
        own = scores.where(F.col("tier") == tier)
        for group, other in zip(GROUPS, reversed(GROUPS)):
            learned, asked = own.where(F.col("group") == other), own.where(F.col("group") == group)
            if learned.isEmpty():
                found.append(asked.withColumn("p", F.lit(None).cast("double")))
                continue
            model = models.isotonic_calibration(learned, "score", "outcome")
            found.append(model.transform(models.assemble(asked, ["score"])).select(*asked.columns, F.col("calibrated").alias("p")))
            functions += [(tier, other, float(score), float(p)) for score, p in zip(model.boundaries, model.predictions)]
    return reduce(DataFrame.unionByName, found), spark.createDataFrame(functions, "tier string, group string, score double, p double")


def histogram(scores: DataFrame, bins: int = 20) -> DataFrame:
    """(tier, outcome, bin, n_accounts) over ``bins`` equally wide ranges between each tier's lowest and highest score."""
    ends = scores.groupBy("tier").agg(F.min("score").alias("low"), F.max("score").alias("high"))
    share = F.coalesce(F.try_divide(F.col("score") - F.col("low"), F.col("high") - F.col("low")), F.lit(0.0))
    return scores.join(F.broadcast(ends), "tier").groupBy("tier", "outcome", F.least(F.floor(share * bins) + 1, F.lit(bins)).cast("int").alias("bin")).agg(
        F.count(F.lit(1)).alias("n_accounts"))
