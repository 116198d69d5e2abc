"""Summary reports over payments and the watchlist: channel mix, top receivers, listed exposure, overview KPIs.

Top-k reports use ``orderBy(...).limit(k)``, which Spark runs as a per-partition top-k followed by a merge of
k rows per partition, and rank the k rows afterwards. Watchlist membership is a semi/anti or left join against
the distinct listed ids; adaptive execution turns it into a broadcast once it has measured that side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from moneyflow.functions import normalise as nz
from moneyflow.functions import time as tm
from moneyflow.operators.transfers import account_events, listed_ids


def ranked_top(df: DataFrame, k: int, order: list) -> DataFrame:
    """The k first rows of ``df`` by ``order`` with a 1-based ``rank`` column (order is fully tie-broken)."""
    top = df.orderBy(*order).limit(k)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))


def channel_summary(valid: DataFrame) -> DataFrame:
    return (valid.groupBy(nz.channel("channel").alias("channel"))
            .agg(F.count(F.lit(1)).alias("txn_count"), F.sum("amount").alias("total_amount"),
                 F.avg("amount").alias("avg_amount")))


def receiver_totals(valid: DataFrame) -> DataFrame:
    """Per receiving account: number of transfers, amount received and distinct senders."""
    pairs = (valid.where(F.col("to_account").isNotNull())
             .groupBy("to_account", "from_account").agg(F.count(F.lit(1)).alias("n"), F.sum("amount").alias("amt")))
    return pairs.groupBy(F.col("to_account").alias("account_id")).agg(
        F.sum("n").alias("txn_count"), F.sum("amt").alias("total_received"),
        F.count(F.lit(1)).alias("distinct_senders"))


def top_receivers(valid: DataFrame, k: int = 15) -> DataFrame:
    top = ranked_top(receiver_totals(valid), k, [F.desc("total_received"), F.asc("account_id")])
    return top.select("rank", "account_id", "txn_count", "total_received", "distinct_senders")


def suspect_candidates(valid: DataFrame, watchlist: DataFrame, k: int = 20) -> DataFrame:
    """Unlisted receivers with the largest amounts received (ties: more senders, then smaller id)."""
    rec = receiver_totals(valid).join(listed_ids(watchlist), "account_id", "left_anti")
    top = ranked_top(rec, k, [F.desc("total_received"), F.desc("distinct_senders"), F.asc("account_id")])
    return top.select("rank", "account_id", "distinct_senders", "total_received")


def victims_of_listed(valid: DataFrame, watchlist: DataFrame) -> DataFrame:
    """Unlisted senders that paid listed accounts: distinct listed receivers, transfers and amount."""
    listed = listed_ids(watchlist)
    to_listed = valid.join(listed.withColumnRenamed("account_id", "to_account"), "to_account", "left_semi")
    senders = to_listed.join(listed.withColumnRenamed("account_id", "from_account"), "from_account", "left_anti")
    pairs = senders.groupBy("from_account", "to_account").agg(F.count(F.lit(1)).alias("n"), F.sum("amount").alias("amt"))
    return pairs.groupBy(F.col("from_account").alias("account_id")).agg(
        F.count(F.lit(1)).alias("n_listed_receivers"), F.sum("n").alias("n_transfers"), F.sum("amt").alias("total_sent"))


def watchlist_counterparty_exposure(valid: DataFrame, watchlist: DataFrame) -> DataFrame:
    """Per account: transfers and amounts sent to / received from listed accounts."""
    listed = listed_ids(watchlist).withColumnRenamed("account_id", "counterparty")
    ev = account_events(valid).join(listed, "counterparty", "left_semi")
    to_l = F.col("direction") == -1
    return ev.groupBy("account_id").agg(
        F.count(F.when(to_l, F.lit(1))).alias("n_to_listed"),
        F.coalesce(F.sum(F.when(to_l, F.col("amount"))), F.lit(0.0)).alias("amt_to_listed"),
        F.count(F.when(~to_l, F.lit(1))).alias("n_from_listed"),
        F.coalesce(F.sum(F.when(~to_l, F.col("amount"))), F.lit(0.0)).alias("amt_from_listed"),
    )


def volume_by_day_class(valid: DataFrame, watchlist: DataFrame) -> DataFrame:
    listed = listed_ids(watchlist).select(F.col("account_id").alias("to_account"), F.lit(True).alias("receiver_listed"))
    rows = valid.where(F.col("to_account").isNotNull()).join(listed, "to_account", "left")
    return (rows.groupBy(F.to_date("txn_ts").alias("day"),
                         F.coalesce(F.col("receiver_listed"), F.lit(False)).alias("receiver_listed"))
            .agg(F.count(F.lit(1)).alias("txn_count"), F.sum("amount").alias("total_amount")))


def dataset_overview(accounts: DataFrame, valid: DataFrame, watchlist: DataFrame) -> DataFrame:
    """One row of headline counts; every part is a one-row aggregate, combined without the driver."""
    listed = listed_ids(watchlist)
    acc = accounts.select("account_id").join(listed.withColumn("is_listed", F.lit(True)), "account_id", "left")
    a = acc.agg(F.count(F.lit(1)).alias("n_accounts"), F.count("is_listed").alias("n_listed"))
    n = valid.agg(F.count(F.lit(1)).alias("n_transfers"))
    rec = (receiver_totals(valid).join(listed.withColumn("is_listed", F.lit(True)), "account_id", "left")
           .agg(F.avg(F.when(F.col("is_listed").isNotNull(), F.col("distinct_senders"))).alias("m_listed"),
                F.avg(F.when(F.col("is_listed").isNull(), F.col("distinct_senders"))).alias("m_other")))
    return (a.crossJoin(n).crossJoin(rec).select(
        F.col("n_accounts").cast("long"), F.col("n_listed").cast("long"),
        F.try_divide(F.col("n_listed").cast("double"), F.col("n_accounts")).alias("listed_rate"),
        F.col("n_transfers").cast("long"),
        F.try_divide(F.col("m_listed"), F.col("m_other")).alias("fanin_ratio")))


def listed_age_comparison(accounts: DataFrame, watchlist: DataFrame, two_hop: DataFrame,
                          anchor_date: str = "2025-12-15") -> DataFrame:
    listed = listed_ids(watchlist).withColumn("listed", F.lit(True))
    age = F.datediff(F.to_date(F.lit(anchor_date)), nz.iso_date("account_open_date"))
    rows = (accounts.select("account_id", age.alias("age_days"))
            .join(listed, "account_id", "left")
            .join(two_hop.select("account_id", "two_hop_ratio"), "account_id", "left"))
    return (rows.groupBy(F.coalesce(F.col("listed"), F.lit(False)).alias("listed"))
            .agg(F.count(F.lit(1)).alias("n_accounts"), F.avg("age_days").alias("avg_age_days"),
                 F.avg("two_hop_ratio").alias("avg_two_hop_ratio")))


def late_arrivals(transfers: DataFrame, late_hours: int = 72) -> DataFrame:
    """Per arrival day, delivered rows (copies included), rows later than ``late_hours`` and the largest delay."""
    delay = tm.hours_between("ingested_at", "txn_ts")
    return (transfers.groupBy(F.to_date("ingested_at").alias("arrival_day"))
            .agg(F.count(F.lit(1)).alias("n_rows"),
                 F.count(F.when(delay > late_hours, F.lit(1))).alias("n_late"),
                 F.max(delay).alias("max_delay_hours")))


def transaction_edges(valid: DataFrame) -> DataFrame:
    """One directed edge per (sender, receiver): total (2 dp), count, first/last time, sorted channel set.

    The channel set per pair is bounded by the number of distinct channel values, so ``collect_set`` is safe.
    """
    return (valid.where(F.col("to_account").isNotNull())
            .groupBy("from_account", "to_account")
            .agg(F.round(F.sum("amount"), 2).alias("total_amount_thb"),
                 F.count(F.lit(1)).alias("txn_count"),
                 F.min("txn_ts").alias("first_txn"), F.max("txn_ts").alias("last_txn"),
                 F.array_sort(F.collect_set(nz.channel("channel"))).alias("channels")))


def hashed_watchlist_probe(valid: DataFrame, watchlist: DataFrame) -> DataFrame:
    """Valid transfers whose receiver's SHA-256 hash is on a list shared only as hashes."""
    shared = watchlist.select(nz.id_hash("account_id").alias("to_account_hash")).distinct()
    hashed = valid.where(F.col("to_account").isNotNull()).select(
        "txn_id", nz.id_hash("to_account").alias("to_account_hash"), "amount")
    return hashed.join(shared, "to_account_hash", "left_semi").select("txn_id", "to_account_hash", "amount")


def watchlist_actions(watchlist: DataFrame, categories: DataFrame) -> DataFrame:
    """Per listed account, the most severe listing (unknown severity lowest; then latest date, reason)."""
    # watch_categories is a fixed lookup table that does not grow with the data, so broadcasting it is safe
    cats = F.broadcast(categories.select(nz.trimmed_lower("category").alias("category_n"), "action", "severity"))
    rows = (watchlist.select("account_id", nz.trimmed_lower("category").alias("category_n"), "reason",
                             nz.flexible_date("flagged_date").alias("flag_d"))
            .join(cats, "category_n", "left"))
    w = Window.partitionBy("account_id").orderBy(
        F.desc_nulls_last("severity"), F.desc_nulls_last("flag_d"), F.asc_nulls_last("reason"),
        F.asc_nulls_last("category_n"))
    return (rows.withColumn("rn", F.row_number().over(w))
            .withColumn("n_listings", F.count(F.lit(1)).over(Window.partitionBy("account_id")))
            .where(F.col("rn") == 1)
            .select("account_id", F.col("category_n").alias("category"), "action", "severity", "reason",
                    F.col("n_listings").cast("long")))


def asof_risk_score(risk_scores: DataFrame, as_of: str = "2025-12-15 00:00:00") -> DataFrame:
    """Latest valid score per (account, score type) at ``as_of`` (ties: larger score_id)."""
    t = F.to_timestamp(F.lit(as_of))
    valid = risk_scores.where((F.col("calculated_at") <= t)
                              & (F.col("expires_at").isNull() | (F.col("expires_at") > t))
                              & F.col("score").isNotNull())
    best = valid.groupBy("account_id", "score_type").agg(
        F.max(F.struct("calculated_at", "score_id", "score", "input_params", "expires_at")).alias("b"))
    parsed = F.try_parse_json(F.col("b.input_params"))
    return best.select(
        "account_id", "score_type", F.col("b.score_id").alias("score_id"), F.col("b.score").alias("score"),
        F.try_variant_get(parsed, "$.risk_profile", "string").alias("risk_profile"),
        F.col("b.calculated_at").alias("calculated_at"), F.col("b.expires_at").alias("expires_at"))


def feedback_labels(verdicts: DataFrame, watchlist: DataFrame, as_of: str | None = None) -> DataFrame:
    """Next label set: latest analyst verdict per account (ties: larger case_id), else the watchlist."""
    v = verdicts
    if as_of is not None:
        v = v.where(F.col("decided_at") <= F.to_timestamp(F.lit(as_of)))
    last = (v.groupBy("account_id")
            .agg(F.max(F.struct("decided_at", "case_id", nz.trimmed_lower("verdict").alias("verdict"))).alias("b"))
            .select("account_id", F.col("b.verdict").alias("last_verdict"), F.col("b.decided_at").alias("decided_at")))
    listed = listed_ids(watchlist).withColumn("listed", F.lit(True))
    rows = last.join(listed, "account_id", "full_outer")
    lst = F.coalesce(F.col("listed"), F.lit(False))
    label = (F.when(F.col("last_verdict") == "confirmed_mule", F.lit(True))
             .when(F.col("last_verdict") == "not_mule", F.lit(False)).otherwise(lst))
    return rows.select("account_id", "last_verdict", "decided_at", lst.alias("listed"), label.alias("label"))
