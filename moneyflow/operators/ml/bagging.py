"""Learning from known positives and unlabelled rows: many models, each on its own draw of the unlabelled ones."""

from __future__ import annotations

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moneyflow.operators.graph.build import cut_lineage
from moneyflow.operators.graph.communities import running_totals
from moneyflow.operators.ml import models


def draws(unlabelled: DataFrame, size: int, n_models: int, seed: int) -> DataFrame:
    """(account_id, drawn): the models whose draw holds the account. Each draws ``size`` accounts, or all if there are fewer.

    A model's draw is the accounts with the smallest hashes of id, model and seed. All models' hashes are ranked in one
    distributed sort; each model has as many ranks as there are accounts.
    """
    n = unlabelled.count()
    each = unlabelled.select("account_id", F.explode(F.sequence(F.lit(0), F.lit(n_models - 1))).alias("model"), F.lit(1).cast("long").alias("rank"))
    hashed = each.withColumn("hash", F.xxhash64("account_id", "model", F.lit(seed)))
    ranked = running_totals(hashed, [F.col("model"), F.col("hash"), F.col("account_id")], ["rank"])
    return ranked.where(F.col("rank") - F.col("model") * n <= size).groupBy("account_id").agg(F.collect_set("model").alias("drawn"))


def bagged_scores(spark: SparkSession, rows: DataFrame, features: list[str], known: str, n_models: int = 15, seed: int = 42) -> DataFrame:
    """Score the rows (account_id, ``features``) where ``known`` is false by the mean of ``n_models`` forests.

    Each learns to tell all known positives from as many of the other rows, drawn at random. ``n_models`` in the result is
    how many models didn't draw the row; only these score it (``p_mule``, null if there are none or nothing is known).
    """
    positives, others = rows.where(F.col(known)), rows.where(~F.col(known))
    size = positives.count()
    drawn = others.join(draws(others, size, n_models, seed), "account_id", "left")
    drawn = models.assemble(cut_lineage(spark, drawn.withColumn("drawn", F.coalesce("drawn", F.array().cast("array<int>")))), features)
    scored = drawn.withColumn("total", F.lit(0.0))
    if size:
        labelled = models.assemble(positives, features).select("account_id", "features", F.lit(1.0).alias("y"))
        for i in range(n_models):
            bag = labelled.unionByName(drawn.where(F.array_contains("drawn", i)).select("account_id", "features", F.lit(0.0).alias("y")))
            bag = bag.repartition(1).sortWithinPartitions("account_id")  # forests draw rows by their place: twice the known positives
            model = RandomForestClassifier(featuresCol="features", labelCol="y", numTrees=30, maxDepth=5, seed=seed + i).fit(bag)
            p = F.when(F.array_contains("drawn", i), 0.0).otherwise(vector_to_array("probability")[1])
            scored = model.transform(scored).withColumn("total", F.col("total") + p).drop("rawPrediction", "probability", "prediction")
    free = F.lit(n_models) - F.size("drawn")
    mean = F.when((free > 0) & F.lit(size > 0), F.col("total") / free)
    return scored.withColumn("n_models", free).withColumn("p_mule", mean).drop("features", "drawn", "total")
