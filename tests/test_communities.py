import numpy as np
from moneyflow.operators.graph.build import keep_by
from moneyflow.operators.ingest import canonical_transfers


def test_kept_edges_are_not_moved_by_a_join_on_two_columns(spark):
    # made-up rows
    kept = keep_by(spark.range(100).selectExpr("id % 7 AS at", "id AS i"), "at", "i")
    asked = spark.range(50).selectExpr("id % 7 AS at", "id AS i", "id AS walk")
    joined = kept.join(asked.hint("merge"), ["at", "i"])
    plan = joined._jdf.queryExecution().executedPlan().toString()
    assert "InMemoryRelation" in plan and "Exchange" not in plan.split("InMemoryRelation")[0]
    assert joined.count() == 50
    kept.unpersist()
