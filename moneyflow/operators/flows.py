"""Per-account flow features: lifetime and rolling in/out volumes, counterparties and ratios.

Distinct counterparty counts are computed in two aggregation stages: first per (account, direction,
counterparty), then per account. The first stage is keyed by the pair, so an account with millions of senders
is spread over many tasks; the second stage has map-side partial aggregation. No stage sends one account's
raw rows to one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moneyflow.operators.transfers import account_events

FEATURE_COLUMNS = ["in_count", "in_amt_sum", "in_amt_mean", "in_distinct_src", "out_count", "out_amt_sum",
                   "out_amt_mean", "out_distinct_dst", "passthrough_ratio", "fanin_ratio"]


def _safe_mean(total: str, count: str) -> F.Column:
    return F.when(F.col(count) > 0, F.col(total) / F.col(count)).otherwise(F.lit(0.0))


def flow_aggregates(valid: DataFrame) -> DataFrame:
    """Per account with events: in/out counts, sums and distinct counterparties (withdrawals are outflow
    without a counterparty)."""
    return aggregates_of_events(account_events(valid))


def aggregates_of_events(events: DataFrame) -> DataFrame:
    """``flow_aggregates`` of accounts whose events are at hand."""
    pairs = (events.groupBy("account_id", "direction", "counterparty")
             .agg(F.count(F.lit(1)).alias("n"), F.sum("amount").alias("amt")))
    is_in = F.col("direction") == 1
    is_out = F.col("direction") == -1
    return pairs.groupBy("account_id").agg(
        F.coalesce(F.sum(F.when(is_in, F.col("n"))), F.lit(0)).alias("in_count"),
        F.coalesce(F.sum(F.when(is_in, F.col("amt"))), F.lit(0.0)).alias("in_amt_sum"),
        F.count(F.when(is_in, F.col("counterparty"))).alias("in_distinct_src"),
        F.coalesce(F.sum(F.when(is_out, F.col("n"))), F.lit(0)).alias("out_count"),
        F.coalesce(F.sum(F.when(is_out, F.col("amt"))), F.lit(0.0)).alias("out_amt_sum"),
        F.count(F.when(is_out, F.col("counterparty"))).alias("out_distinct_dst"),
    )


def account_features(accounts: DataFrame, valid: DataFrame) -> DataFrame:
    """The ten lifetime features for every account of ``accounts`` (zeros without activity)."""
    agg = flow_aggregates(valid)
    base = accounts.select("account_id").join(agg, "account_id", "left").na.fill(
        0, subset=["in_count", "in_amt_sum", "in_distinct_src", "out_count", "out_amt_sum", "out_distinct_dst"])
    return base.select(
        "account_id",
        F.col("in_count").cast("long").alias("in_count"),
        F.col("in_amt_sum").cast("double").alias("in_amt_sum"),
        _safe_mean("in_amt_sum", "in_count").alias("in_amt_mean"),
        F.col("in_distinct_src").cast("long").alias("in_distinct_src"),
        F.col("out_count").cast("long").alias("out_count"),
        F.col("out_amt_sum").cast("double").alias("out_amt_sum"),
        _safe_mean("out_amt_sum", "out_count").alias("out_amt_mean"),
        F.col("out_distinct_dst").cast("long").alias("out_distinct_dst"),
        (F.col("out_amt_sum") / F.greatest(F.col("in_amt_sum"), F.lit(1.0))).alias("passthrough_ratio"),
        (F.col("in_distinct_src") / F.greatest(F.col("in_count").cast("double"), F.lit(1.0))).alias("fanin_ratio"),
    )


def flow_totals(valid: DataFrame) -> DataFrame:
    """Inflow/outflow totals (2 dp) and distinct senders/receivers per account with activity."""
    return totals_of_events(account_events(valid))


def totals_of_events(events: DataFrame) -> DataFrame:
    """``flow_totals`` of accounts whose events are at hand."""
    return aggregates_of_events(events).select(
        "account_id",
        F.round("in_amt_sum", 2).alias("total_inflow_thb"),
        F.col("in_distinct_src").cast("long").alias("unique_senders"),
        F.round("out_amt_sum", 2).alias("total_outflow_thb"),
        F.col("out_distinct_dst").cast("long").alias("unique_receivers"),
    )


def degrees(accounts: DataFrame, valid: DataFrame) -> DataFrame:
    """In/out degree counting every payment (multigraph); withdrawals add no out-degree."""
    ev = account_events(valid)
    agg = ev.groupBy("account_id").agg(
        F.count(F.when(F.col("direction") == 1, F.lit(1))).alias("in_degree"),
        F.count(F.when((F.col("direction") == -1) & F.col("counterparty").isNotNull(), F.lit(1))).alias("out_degree"),
    )
    ids = accounts.select("account_id").unionByName(ev.select("account_id")).distinct()
    return ids.join(agg, "account_id", "left").na.fill(0, subset=["in_degree", "out_degree"])


def rolling_flows(accounts: DataFrame, valid: DataFrame, anchor: DataFrame, windows=(1, 7, 30)) -> DataFrame:
    """In/out counts and sums over several trailing windows ``txn_ts > anchor - w days``, in one pass.

    Only rows of the widest window are read past the filter; each window is a conditional aggregate.
    """
    widest = max(windows)
    ev = (account_events(valid).crossJoin(F.broadcast(anchor))
          .where(F.col("txn_ts") > F.col("anchor_ts") - F.make_dt_interval(F.lit(widest))))
    aggs = []
    for w in windows:
        inside = F.col("txn_ts") > F.col("anchor_ts") - F.make_dt_interval(F.lit(w))
        is_in = inside & (F.col("direction") == 1)
        is_out = inside & (F.col("direction") == -1)
        aggs += [
            F.count(F.when(is_in, F.lit(1))).alias(f"in_count_{w}d"),
            F.coalesce(F.sum(F.when(is_in, F.col("amount"))), F.lit(0.0)).alias(f"in_amt_{w}d"),
            F.count(F.when(is_out, F.lit(1))).alias(f"out_count_{w}d"),
            F.coalesce(F.sum(F.when(is_out, F.col("amount"))), F.lit(0.0)).alias(f"out_amt_{w}d"),
        ]
    agg = ev.groupBy("account_id").agg(*aggs)
    names = [f.name for f in agg.schema.fields if f.name != "account_id"]
    return accounts.select("account_id").join(agg, "account_id", "left").na.fill(0, subset=names)


def counterparty_entropy(valid: DataFrame) -> DataFrame:
    """Shannon entropy (base 2) of the transfer-count share per counterparty, per account and direction."""
    pairs = (account_events(valid).where(F.col("counterparty").isNotNull())
             .groupBy("account_id", "direction", "counterparty").agg(F.count(F.lit(1)).alias("n")))
    # sum(-p log2 p) with p = n/N equals log2 N - sum(n log2 n)/N, so one aggregation pass suffices.
    agg = pairs.groupBy("account_id", "direction").agg(
        F.sum("n").alias("n_transfers"),
        F.count(F.lit(1)).alias("n_counterparties"),
        F.sum(F.col("n") * F.log2(F.col("n").cast("double"))).alias("nlogn"),
    )
    entropy = F.log2(F.col("n_transfers").cast("double")) - F.col("nlogn") / F.col("n_transfers")
    return agg.select(
        "account_id",
        F.when(F.col("direction") == 1, F.lit("in")).otherwise(F.lit("out")).alias("direction"),
        F.col("n_transfers").cast("long").alias("n_transfers"),
        F.col("n_counterparties").cast("long").alias("n_counterparties"),
        F.when(F.col("n_counterparties") <= 1, F.lit(0.0)).otherwise(F.greatest(entropy, F.lit(0.0))).alias("entropy"),
    )


def sender_features(valid: DataFrame) -> DataFrame:
    """The lifetime features of every account with events (not only those in the master)."""
    agg = flow_aggregates(valid)
    return agg.select(
        "account_id", "in_amt_sum", "out_amt_sum",
        (F.col("out_amt_sum") / F.greatest(F.col("in_amt_sum"), F.lit(1.0))).alias("passthrough_ratio"),
        (F.col("in_distinct_src") / F.greatest(F.col("in_count").cast("double"), F.lit(1.0))).alias("fanin_ratio"))


def neighbour_means(valid: DataFrame) -> DataFrame:
    """Mean features of each account's distinct senders (self excluded): the first hop of a
    neighbourhood-aggregation model.

    The distinct (sender, receiver) pairs are joined to the senders' feature rows on the sender key and then
    averaged per receiver with partial aggregation, so a receiver with millions of senders never sits in one
    task as raw rows.
    """
    pairs = (valid.where(F.col("to_account").isNotNull() & (F.col("to_account") != F.col("from_account")))
             .select(F.col("to_account").alias("account_id"), F.col("from_account").alias("sender")).distinct())
    feats = sender_features(valid).select(F.col("account_id").alias("sender"),
                                          *[F.col(c).alias(f"nb_{c}") for c in
                                            ["in_amt_sum", "out_amt_sum", "passthrough_ratio", "fanin_ratio"]])
    return (pairs.join(feats, "sender").groupBy("account_id")
            .agg(F.count(F.lit(1)).alias("n_senders"),
                 *[F.avg(f"nb_{c}").alias(f"nb_{c}") for c in
                   ["in_amt_sum", "out_amt_sum", "passthrough_ratio", "fanin_ratio"]]))


def neighbourhood_features(accounts: DataFrame, valid: DataFrame) -> DataFrame:
    """Three times the ten lifetime features for every account: its own, the mean over its distinct senders (``hop1_*``),
    and the mean of those senders' own ``hop1_*`` (``hop2_*``).

    Only senders in ``accounts`` count, the account itself doesn't; without senders a hop's values are 0. Repeated
    payments of a sender don't add to its weight.
    """
    own = account_features(accounts, valid)
    ids = accounts.select("account_id")
    senders = valid.where(F.col("to_account").isNotNull() & (F.col("to_account") != F.col("from_account"))).select(
        F.col("to_account").alias("account_id"), F.col("from_account").alias("sender")).distinct()
    senders = senders.join(ids, "account_id", "left_semi").join(ids.toDF("sender"), "sender", "left_semi")

    def mean_of_senders(values: DataFrame, columns: list[str], names: list[str]) -> DataFrame:
        means = senders.join(values.withColumnRenamed("account_id", "sender"), "sender").groupBy("account_id").agg(
            *(F.avg(c).alias(n) for c, n in zip(columns, names)))
        return ids.join(means, "account_id", "left").na.fill(0.0, names)

    first, second = ([f"hop{hop}_{c}" for c in FEATURE_COLUMNS] for hop in (1, 2))
    one = mean_of_senders(own, FEATURE_COLUMNS, first)
    return own.join(one, "account_id").join(mean_of_senders(one, first, second), "account_id")


def point_in_time_flows(verdicts: DataFrame, valid_first_arrival: DataFrame, days: int = 30) -> DataFrame:
    """Per verdict case, the account's in/out counts and sums over the ``days`` before the decision, counting
    only payments that had arrived by then (earliest ``ingested_at`` <= ``decided_at``).

    The events are joined to the cases on account_id (AQE splits a hot account's side); the time bounds are
    join conditions, so no case sees a payment that was not yet knowable.
    """
    ev = (account_events(valid_first_arrival, extra=("ingested_at",))
          .select("account_id", "direction", "amount", "txn_ts", "ingested_at"))
    cases = verdicts.select("case_id", "account_id", "decided_at",
                            F.lower(F.trim(F.col("verdict"))).alias("verdict"))
    known = (cases.alias("c").join(
        ev.alias("e"),
        (F.col("c.account_id") == F.col("e.account_id"))
        & (F.col("e.txn_ts") > F.col("c.decided_at") - F.expr(f"INTERVAL {days} DAYS"))
        & (F.col("e.txn_ts") <= F.col("c.decided_at"))
        & (F.col("e.ingested_at") <= F.col("c.decided_at")))
        .groupBy("c.case_id")
        .agg(F.count(F.when(F.col("e.direction") == 1, F.lit(1))).alias("in_count_30d"),
             F.sum(F.when(F.col("e.direction") == 1, F.col("e.amount"))).alias("in_amt_30d"),
             F.count(F.when(F.col("e.direction") == -1, F.lit(1))).alias("out_count_30d"),
             F.sum(F.when(F.col("e.direction") == -1, F.col("e.amount"))).alias("out_amt_30d")))
    return (cases.join(known, "case_id", "left")
            .select("case_id", "account_id", "decided_at", "verdict",
                    F.coalesce("in_count_30d", F.lit(0)).cast("long").alias("in_count_30d"),
                    F.coalesce("in_amt_30d", F.lit(0.0)).alias("in_amt_30d"),
                    F.coalesce("out_count_30d", F.lit(0)).cast("long").alias("out_count_30d"),
                    F.coalesce("out_amt_30d", F.lit(0.0)).alias("out_amt_30d")))
