"""Scoring tiers beyond the rules: isolation forest, PCA reconstruction error, boosted trees with and
without the positive-unlabelled correction, graph-feature and sequence classifiers, calibration, reason
codes and the investigator queue.

Feature tables are materialised once (``cut_lineage``) before models iterate over them, so an iterative fit
never re-runs the feature joins. Train and test accounts come from a stable hash of the id, the same on every
run and independent of partitioning.
"""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moneyflow.operators import flows, sequence
from moneyflow.operators import rules as rule_ops
from moneyflow.operators.flows import FEATURE_COLUMNS
from moneyflow.operators.graph.build import cut_lineage
from moneyflow.operators.ml import features as mlf
from moneyflow.operators.ml import archetypes, bagging, iforest, models, prior as known_share
from moneyflow.operators.transfers import max_valid_ts, recent_transfers, valid_transfers
from moneyflow.plans import flows as flow_jobs
from moneyflow.plans import graph as graph_jobs
from moneyflow.plans.common import tables
from moneyflow.plans.rules import benchmark_row, upsert_benchmark
from moneyflow.session import output_path
from moneyflow.sources.sinks import publish, write_overwrite

GRAPH_FEATURES = ["pagerank", "in_degree", "out_degree", "two_hop_reach", "community_size"]


def _flow_features(spark: SparkSession, data_dir: str) -> DataFrame:
    t = tables(spark, data_dir)
    return cut_lineage(spark, mlf.labelled_flow_features(t.accounts, valid_transfers(t.transfers), t.watchlist))


def _write_scores(spark: SparkSession, df: DataFrame, name: str, out_dir: str | None) -> DataFrame:
    path = output_path(spark, name, out_dir)
    return publish(df, path)


def isolation_forest_scores(spark: SparkSession, data_dir: str, out_dir: str | None = None, n_trees: int = 200,
                            sample_size: int = 256, height_limit: int = 8, seed: int = 42) -> DataFrame:
    """Anomaly score per account from an isolation forest over the ten flow features; is_anomaly marks the
    top ``contamination`` share (the listed share of accounts). Writes the tier's score table and upserts
    its benchmark row."""
    started = time.time()
    feats = _flow_features(spark, data_dir)
    scored = iforest.isolation_forest(spark, feats, FEATURE_COLUMNS, n_trees, sample_size, height_limit, seed)
    # the contamination is one number (the listed share); the quantile level must be a constant
    contamination = feats.agg(F.avg(F.col("is_mule").cast("double"))).first()[0] or 0.0
    q = scored.agg(F.percentile_approx("anomaly_score", max(0.0, min(1.0, 1.0 - contamination)), 100000).alias("_q"))
    result = (scored.crossJoin(F.broadcast(q))
              .select("account_id", "is_mule", "anomaly_score", (F.col("anomaly_score") >= F.col("_q")).alias("is_anomaly")))
    table = _write_scores(spark, result, "scores_isolation_forest", out_dir)
    upsert_benchmark(spark, benchmark_row(table, "anomaly_score", "is_mule", "isolation_forest", 2,
                                          time.time() - started), out_dir)
    return table


def reconstruction_error(spark: SparkSession, data_dir: str, k: int = 4) -> DataFrame:
    """Error of reconstructing each account's standardised flow features from ``k`` principal components,
    with its first two component scores."""
    feats = _flow_features(spark, data_dir)
    return models.reconstruction_error(feats, FEATURE_COLUMNS, k).select(
        "account_id", "is_mule", "recon_error", "pc1", "pc2")


def supervised_mule_scores(spark: SparkSession, data_dir: str, out_dir: str | None = None, max_iter: int = 300,
                           max_depth: int = 5) -> DataFrame:
    """Boosted trees on the flow features, trained on 70 % of accounts and scored on the other 30 %.
    Writes the score table and the feature importances by name."""
    feats = _flow_features(spark, data_dir)
    model = models.gbt_fit(feats.where(mlf.is_train()), FEATURE_COLUMNS, "is_mule", max_iter, max_depth)
    write_overwrite(models.feature_importances(spark, model, FEATURE_COLUMNS),
                    output_path(spark, "feature_importance_supervised", out_dir))
    test = models.positive_probability(model, feats.where(~mlf.is_train()), FEATURE_COLUMNS, "p_mule")
    return _write_scores(spark, test.select("account_id", "is_mule", "p_mule"), "scores_supervised", out_dir)


def pu_corrected_scores(spark: SparkSession, data_dir: str, max_iter: int = 300, max_depth: int = 5) -> DataFrame:
    """Positive-unlabelled scores: half of the listed accounts (by an independent stable hash) stay labelled
    (s = 1), a classifier learns s on the training split, and test probabilities are divided by c, the mean
    probability of held-out labelled positives."""
    feats = _flow_features(spark, data_dir).withColumn(
        "s", (F.col("is_mule") & (mlf.stable_bucket(salt=7) < 50)).cast("int"))
    train = feats.where(mlf.is_train()).withColumn("s_label", F.col("s") == 1)
    model = models.gbt_fit(train, FEATURE_COLUMNS, "s_label", max_iter, max_depth)
    test = models.positive_probability(model, feats.where(~mlf.is_train()), FEATURE_COLUMNS, "p")
    return models.pu_correct(test).select("account_id", "is_mule", "s", "p", "p_pu_corrected")


def graph_feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """PageRank, payment in/out degree, two-hop reach and community size per account, with is_mule."""
    t = tables(spark, data_dir)
    pr = graph_jobs.pagerank(spark, data_dir).select("account_id", "pagerank")
    deg = flow_jobs.degrees(spark, data_dir).select("account_id", "in_degree", "out_degree")
    reach = graph_jobs.two_hop_reach(spark, data_dir)
    comm = graph_jobs.label_propagation(spark, data_dir).select("account_id", "community_size")
    base = (t.accounts.select("account_id").join(pr, "account_id", "left").join(deg, "account_id", "left")
            .join(reach, "account_id", "left").join(comm, "account_id", "left"))
    casts = [F.coalesce(F.col(c).cast("double"), F.lit(0.0)).alias(c) for c in GRAPH_FEATURES]
    return cut_lineage(spark, mlf.with_label(base.select("account_id", *casts), t.watchlist))


def graph_feature_classifier(spark: SparkSession, data_dir: str, max_iter: int = 300, max_depth: int = 4) -> DataFrame:
    """Boosted trees of watchlist labels on graph features; probabilities for the held-out 30 %."""
    feats = graph_feature_table(spark, data_dir)
    model = models.gbt_fit(feats.where(mlf.is_train()), GRAPH_FEATURES, "is_mule", max_iter, max_depth)
    test = models.positive_probability(model, feats.where(~mlf.is_train()), GRAPH_FEATURES, "p_mule")
    return test.select("account_id", "is_mule", *GRAPH_FEATURES, "p_mule")


def neighbourhood_classifier(spark: SparkSession, data_dir: str, out_dir: str | None = None, max_iter: int = 60, max_depth: int = 4) -> DataFrame:
    """Boosted trees of watchlist labels on an account's own flow features and those of accounts one and two payments
    upstream; probabilities for the held-out 30 %. Writes the features and the score table."""
    t = tables(spark, data_dir)
    features = flows.neighbourhood_features(t.accounts, cut_lineage(spark, valid_transfers(t.transfers)))
    feats = mlf.with_label(_write_scores(spark, features, "neighbourhood_features", out_dir), t.watchlist)
    columns = [c for c in features.columns if c != "account_id"]
    model = models.gbt_fit(feats.where(mlf.is_train()), columns, "is_mule", max_iter, max_depth)
    test = models.positive_probability(model, feats.where(~mlf.is_train()), columns, "p_mule")
    return _write_scores(spark, test.select("account_id", "is_mule", "p_mule"), "scores_neighbourhood", out_dir)


def pu_bagging_scores(spark: SparkSession, data_dir: str, n_models: int = 15, seed: int = 42) -> DataFrame:
    """Mules that no list names yet: the mean of many models, each trained on the known half of the listed accounts and as
    many others drawn at random. An account is scored only by models that didn't draw it."""
    feats = cut_lineage(spark, _flow_features(spark, data_dir).withColumn("s", F.col("is_mule") & (mlf.stable_bucket(salt=7) < 50)))
    return bagging.bagged_scores(spark, feats, FEATURE_COLUMNS, "s", n_models, seed).select("account_id", "is_mule", "n_models", "p_mule")


def pu_prior_scores(spark: SparkSession, data_dir: str, prior: float = 0.003) -> DataFrame:
    """Probabilities of held-out accounts when half of the listed ones are known and a share ``prior`` of all others is
    assumed to be mules, as a regulator's figures allow. 0 for all if no training account is known."""
    feats = _flow_features(spark, data_dir).withColumn("s", (F.col("is_mule") & (mlf.stable_bucket(salt=7) < 50)).cast("int"))
    rows = cut_lineage(spark, known_share.scaled_logs(feats, FEATURE_COLUMNS, feats.where(mlf.is_train())))
    weights = known_share.fit(rows.where(mlf.is_train()), prior)
    return known_share.probability(rows.where(~mlf.is_train()), weights, "p_mule").select("account_id", "is_mule", "s", "p_mule")


def mule_archetypes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accounts whose behaviour fits a kind of mule (complicit, recruited or exploited), with the evidence, so that each goes
    to the detector that suits it."""
    t = tables(spark, data_dir)
    found = archetypes.evidence(t.accounts, cut_lineage(spark, valid_transfers(t.transfers)), t.logins)
    return found.where(F.size("kinds") > 0).select(
        "account_id", F.col("kinds")[0].alias("archetype"), "kinds", "opened", "first_spike", "passes_since", "woke_at", "new_devices_at")


def archetype_models(spark: SparkSession, data_dir: str, n_trees: int = 60, max_depth: int = 6) -> DataFrame:
    """One model for each kind of mule, trained on the listed accounts that fit the kind; held-out accounts get all models'
    probabilities and keep the highest. A kind without a listed training account has no model (null)."""
    t = tables(spark, data_dir)
    valid = cut_lineage(spark, valid_transfers(t.transfers))
    kinds = archetypes.evidence(t.accounts, valid, t.logins)
    rows = mlf.labelled_flow_features(t.accounts, valid, t.watchlist).join(kinds, "account_id")
    rows = cut_lineage(spark, rows.withColumn("age_days", F.coalesce("age_days", F.lit(-1)).cast("double")))
    return archetypes.highest_of_models(rows, [*FEATURE_COLUMNS, "age_days"], mlf.is_train(), n_trees, max_depth)


def sequence_classifier(spark: SparkSession, data_dir: str, n: int = 20, hidden: int = 32,
                        max_iter: int = 100) -> DataFrame:
    """A perceptron over each account's last ``n`` payment events (direction, log amount, gap), trained on the
    training split; probabilities for held-out accounts with events."""
    t = tables(spark, data_dir)
    events = sequence.last_n_events(valid_transfers(t.transfers), n)
    tensor = models.sequence_tensor(events, n)
    cols = [c for c in tensor.columns if c != "account_id"]
    data = cut_lineage(spark, mlf.with_label(tensor.na.fill(0.0, subset=cols), t.watchlist))
    scaler, model = models.mlp_fit(data.where(mlf.is_train()), cols, "is_mule", hidden, max_iter)
    test = models.mlp_score(scaler, model, data.where(~mlf.is_train()), cols, "p_mule")
    return test.select("account_id", "is_mule", "p_mule")


def _tier_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per account: rule score (with which rules fired), anomaly score and reconstruction error."""
    t = tables(spark, data_dir)
    rules = rule_ops.rules_tier(t.accounts, recent_transfers(t.transfers, 7), t.watchlist, max_valid_ts(t.transfers))
    names = [r.name for r in rule_ops.DEFAULT_RULES]
    fired = F.filter(F.array(*[F.when(F.col(n) == 1, F.lit(n)) for n in names]), lambda x: x.isNotNull())
    feats = _flow_features(spark, data_dir)
    anom = iforest.isolation_forest(spark, feats, FEATURE_COLUMNS).select("account_id", "anomaly_score")
    recon = models.reconstruction_error(feats, FEATURE_COLUMNS).select("account_id", "recon_error")
    return cut_lineage(spark, rules.select("account_id", "is_mule", "rule_score", fired.alias("rules_fired"))
                       .join(anom, "account_id", "left").join(recon, "account_id", "left"))


def calibrate_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each tier's raw score mapped to a probability of being a mule by isotonic regression. It is fitted on half of the
    held-out accounts; there is one row per tier and account of the other half."""
    tiers = _tier_scores(spark, data_dir).where(~mlf.is_train())
    learns = mlf.stable_bucket(buckets=2, salt=11) == 0
    out = None
    for tier, col in [("rules", "rule_score"), ("isolation_forest", "anomaly_score"),
                      ("reconstruction", "recon_error")]:
        data = tiers.select("account_id", "is_mule", F.col(col).cast("double").alias("raw_score"))
        model = models.isotonic_calibration(data.where(learns), "raw_score", "is_mule")
        cal = model.transform(models.assemble(data.where(~learns), ["raw_score"])).select(
            F.lit(tier).alias("tier"), "account_id", "is_mule", "raw_score",
            F.col("calibrated").alias("p_mule"))
        out = cal if out is None else out.unionByName(cal)
    return out


def reason_codes(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    """The three features that most set each account apart from the population in the direction that
    separates mules from others, with their z-scores."""
    return models.reason_codes(_flow_features(spark, data_dir), FEATURE_COLUMNS, "is_mule", k)


def investigator_queue(spark: SparkSession, data_dir: str, pct: float = 0.95) -> DataFrame:
    """Alert queue: accounts with any rule firing, plus accounts whose anomaly score exceeds the ``pct``
    quantile of held-out accounts' scores; every tier's score and why the account is queued."""
    tiers = _tier_scores(spark, data_dir)
    q = tiers.where(~mlf.is_train()).agg(F.percentile_approx("anomaly_score", pct, 100000).alias("_q"))
    j = tiers.crossJoin(F.broadcast(q))
    by_rule = F.col("rule_score") >= 1
    by_score = F.col("anomaly_score") > F.col("_q")
    reason = (F.when(by_rule & by_score, F.lit("rules_and_anomaly")).when(by_rule, F.lit("rules"))
              .otherwise(F.lit("anomaly")))
    return (j.where(by_rule | by_score)
            .select("account_id", "is_mule", "rule_score", "rules_fired", "anomaly_score", "recon_error",
                    reason.alias("queue_reason")))
