"""Per-account event-sequence operators: gaps, running balance, dormancy, spikes, recent events, decayed memory.

Ordering one account's whole history in a single window partition breaks down when one account carries a large
share of all payments. The helpers here split every account's history into five-minute slots: windows run per
account and slot, and what one slot needs from earlier ones (the previous event, a running total, a decayed state)
is carried by a table with one row for each account and active slot. Its size is bounded by time, not by the number
of events.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from moneyflow.functions import time as tm
from moneyflow.operators.transfers import account_events

TAU_MICROS = tm.MICROS_PER_DAY
# Slots are grouped into eras of 256 days, over which exp(days) stays within a double's range.
SLOTS_PER_ERA = 256 * tm.MICROS_PER_DAY // tm.MICROS_PER_SLOT


def distinct_events(valid: DataFrame) -> DataFrame:
    """One event per (account, payment): a self-transfer is a single event of its account."""
    received_from_itself = (F.col("direction") == 1) & F.col("counterparty").eqNullSafe(F.col("account_id"))
    return account_events(valid).where(~received_from_itself).select("account_id", "txn_id", "txn_ts")


def with_previous(df: DataFrame, key: str, order: list[str], payload: list[str], bucket: str = "slot") -> DataFrame:
    """Add ``prev_<c>`` for each payload column: the value on the previous row of the same ``key`` in
    ``order`` (ascending, non-null order columns).

    Rows are windowed per (key, bucket); the first row of a bucket takes the last row of the key's previous
    non-empty bucket from a per-(key, bucket) summary.
    """
    w = Window.partitionBy(key, bucket).orderBy(*order)
    fields = list(dict.fromkeys(order + payload))
    out = df.withColumn("_rn", F.row_number().over(w))
    for c in payload:
        out = out.withColumn(f"prev_{c}", F.lag(c).over(w))
    last = (df.groupBy(key, bucket).agg(F.max(F.struct(*fields)).alias("_last"))
            .withColumn("_carry", F.lag("_last").over(Window.partitionBy(key).orderBy(bucket)))
            .select(key, bucket, "_carry"))
    out = out.join(last, [key, bucket], "left")
    for c in payload:
        out = out.withColumn(f"prev_{c}", F.when(F.col("_rn") == 1, F.col(f"_carry.{c}")).otherwise(F.col(f"prev_{c}")))
    return out.drop("_rn", "_carry")


def over_earlier(df: DataFrame, key: str, values: dict[str, str], how=F.sum) -> DataFrame:
    """Add, for each ``column: out`` of ``values``, ``out`` = ``how`` (``F.sum`` or ``F.max``) of the column over the rows of
    the same ``key`` with a strictly smaller ``t_us``; null if there is no value."""
    w = Window.partitionBy(key, "slot")
    within = w.orderBy("t_us").rangeBetween(Window.unboundedPreceding, -1)
    before = Window.partitionBy(key).orderBy("slot").rowsBetween(Window.unboundedPreceding, -1)
    df = df.withColumn("slot", tm.slot("t_us"))
    local = df.withColumns({f"_{out}": how(c).over(within) for c, out in values.items()})
    slots = (df.groupBy(key, "slot").agg(*(how(c).alias(c) for c in values))
             .select(key, "slot", *(how(c).over(before).alias(f"_before_{out}") for c, out in values.items())))

    def both(a: F.Column, b: F.Column) -> F.Column:
        return F.coalesce(a + b, a, b) if how is F.sum else F.greatest(a, b)

    joined = local.join(slots, [key, "slot"])
    return joined.select(*df.drop("slot").columns, *(both(F.col(f"_{out}"), F.col(f"_before_{out}")).alias(out) for out in values.values()))


def interarrival_stats(valid: DataFrame) -> DataFrame:
    """Gaps (hours) between consecutive events of each account: count, mean, sample std, minimum.

    Gaps within a slot are collected with it; the one to the slot before is added where the account's slots are in order.
    """
    ev = distinct_events(valid).select("account_id", tm.micros("txn_ts").alias("t_us")).withColumn("slot", tm.slot("t_us"))
    gap = F.col("t_us") - F.lag("t_us").over(Window.partitionBy("account_id", "slot").orderBy("t_us"))
    slots = ev.withColumn("gap", gap).groupBy("account_id", "slot").agg(
        F.collect_list("gap").alias("inside"), F.min("t_us").alias("first_us"), F.max("t_us").alias("last_us"))
    before = F.col("first_us") - F.lag("last_us").over(Window.partitionBy("account_id").orderBy("slot"))
    gaps = slots.withColumn("before", before).select("account_id", F.explode(F.array_append("inside", F.col("before"))).alias("gap"))
    gaps = gaps.where(F.col("gap").isNotNull()).withColumn("gap", F.col("gap") / F.lit(float(tm.MICROS_PER_HOUR)))
    return gaps.groupBy("account_id").agg(
        F.count(F.lit(1)).alias("n_gaps"), F.avg("gap").alias("mean_gap_hours"),
        F.stddev_samp("gap").alias("std_gap_hours"), F.min("gap").alias("min_gap_hours"))


def retained_balance(valid: DataFrame) -> DataFrame:
    """Running balance proxy from signed flows: total in, net flow, peak running balance (>= 0), retained share.

    Each slot gives its total and its highest running balance, counted from the slot's start. An account's peak follows
    from these, so the payments are put in order only once.
    """
    itself = F.col("counterparty").eqNullSafe(F.col("account_id"))
    ev = account_events(valid).where(~itself | (F.col("direction") == 1)).select(
        "account_id", "txn_id", F.when(itself, F.lit(0.0)).otherwise(F.col("amount") * F.col("direction")).alias("flow"),
        F.when(F.col("direction") == 1, F.col("amount")).otherwise(0.0).alias("inflow"), tm.micros("txn_ts").alias("t_us"))
    ev = ev.withColumn("slot", tm.slot("t_us"))
    so_far = Window.partitionBy("account_id", "slot").orderBy("t_us", "txn_id").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    slots = ev.withColumn("balance", F.sum("flow").over(so_far)).groupBy("account_id", "slot").agg(
        F.sum("inflow").alias("inflow"), F.sum("flow").alias("flow"), F.max("balance").alias("highest"))
    earlier = Window.partitionBy("account_id").orderBy("slot").rowsBetween(Window.unboundedPreceding, -1)
    peak = F.coalesce(F.sum("flow").over(earlier), F.lit(0.0)) + F.col("highest")
    agg = slots.withColumn("peak", peak).groupBy("account_id").agg(
        F.sum("inflow").alias("total_in"), F.sum("flow").alias("net_flow"), F.max("peak").alias("peak"))
    return agg.select(
        "account_id", "total_in", "net_flow", F.greatest(F.col("peak"), F.lit(0.0)).alias("peak_balance"),
        (F.greatest(F.col("net_flow"), F.lit(0.0)) / F.greatest(F.col("total_in"), F.lit(1.0))).alias("retained_share"))


def dormant_activation(valid: DataFrame, gap_days: int = 60, burst: int = 5, within_days: int = 7) -> DataFrame:
    """Events that follow more than ``gap_days`` of silence and start at least ``burst`` events within
    ``within_days`` (the waking event included).

    Wake candidates are few. Each is copied to the slots that its window touches. The events of the window's last slot
    are compared one by one, those of the others are counted from the slots' totals.
    """
    ev = (distinct_events(valid).select("account_id", "txn_id", "txn_ts", tm.micros("txn_ts").alias("t_us"))
          .withColumn("slot", tm.slot("t_us")))
    prev = with_previous(ev, "account_id", ["t_us", "txn_id"], ["t_us"])
    gap_us = F.col("t_us") - F.col("prev_t_us")
    wake = (prev.where(F.col("prev_t_us").isNotNull() & (gap_us > F.lit(gap_days * tm.MICROS_PER_DAY)))
            .select("account_id", "txn_id", F.col("txn_ts").alias("wake_ts"), F.col("t_us").alias("w_us"), "slot",
                    (F.col("t_us") + within_days * tm.MICROS_PER_DAY).alias("end_us"),
                    (gap_us / F.lit(float(tm.MICROS_PER_DAY))).alias("gap_days")))
    key = ["account_id", "txn_id", "wake_ts", "gap_days"]
    last = tm.slot("end_us")
    # nothing precedes the waking event in its slot, so that slot counts as a whole
    counts = ev.groupBy("account_id", "slot").agg(F.count(F.lit(1)).alias("n"))
    whole = (wake.withColumn("slot", F.explode(F.sequence(F.col("slot"), last - 1)))
             .join(counts, ["account_id", "slot"]).select(*key, "n"))
    rest = (wake.withColumn("slot", last).join(ev.select("account_id", "slot", "t_us"), ["account_id", "slot"])
            .where(F.col("t_us") <= F.col("end_us")).select(*key, F.lit(1).alias("n")))
    hits = whole.unionByName(rest).groupBy(*key).agg(F.sum("n").alias("burst_events"))
    return hits.where(F.col("burst_events") >= burst).select("account_id", "wake_ts", "gap_days", "burst_events")


def velocity_spike(valid: DataFrame, k: float = 5.0, min_days: int = 5) -> DataFrame:
    """Account-days whose volume exceeds ``k`` x the mean of the account's earlier active days (at least
    ``min_days`` of them). The window runs over the per-(account, day) table."""
    days = (account_events(valid).groupBy("account_id", F.to_date("txn_ts").alias("day"))
            .agg(F.sum("amount").alias("day_volume")).where(F.col("day_volume") > 0))
    w = Window.partitionBy("account_id").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    days = (days.withColumn("prior_days", F.count(F.lit(1)).over(w))
            .withColumn("prior_mean", F.avg("day_volume").over(w)))
    return (days.where((F.col("prior_days") >= min_days) & (F.col("day_volume") > k * F.col("prior_mean")))
            .select("account_id", "day", "day_volume", "prior_mean", F.col("prior_days").cast("long")))


def structuring(valid: DataFrame, threshold: float = 50000.0, n: int = 3, days: int = 7, low: float = 0.9) -> DataFrame:
    """Accounts sending at least ``n`` near-threshold transfers (low*T <= amount < T) within ``days``."""
    near = (valid.where((F.col("amount") >= low * threshold) & (F.col("amount") < threshold))
            .select(F.col("from_account").alias("account_id"), "txn_ts", tm.micros("txn_ts").alias("t_us")))
    w = (Window.partitionBy("account_id").orderBy("t_us")
         .rangeBetween(-(days * tm.MICROS_PER_DAY - 1), Window.currentRow))
    counted = near.withColumn("cnt", F.count(F.lit(1)).over(w))
    return (counted.groupBy("account_id")
            .agg(F.max("cnt").alias("max_in_window"), F.min(F.when(F.col("cnt") >= n, F.col("txn_ts"))).alias("first_hit_ts"))
            .where(F.col("max_in_window") >= n))


def last_n_events(valid: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` most recent events of each account (ties: larger txn_id, then larger direction).

    ``row_number() <= n`` lets Spark apply a per-partition group limit before the shuffle, so even the busiest
    account sends at most ``n`` rows per map task.
    """
    ev = account_events(valid).select("account_id", "txn_id", F.col("direction").cast("int").alias("direction"),
                                      "amount", "txn_ts")
    w = Window.partitionBy("account_id").orderBy(F.desc("txn_ts"), F.desc("txn_id"), F.desc("direction"))
    return (ev.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= n)
            .select("account_id", "rank", "txn_id", "direction", "amount", "txn_ts"))


def temporal_memory(valid: DataFrame) -> DataFrame:
    """Exponentially decayed inflow/outflow memory after each event of each account (time constant one day).

    Events: sent = 'out', received = 'in' (a self-transfer is both, 'in' first), ordered by txn_ts, txn_id. At
    each event both states decay by exp(-dt / 1 day), then the event's side adds ln(1 + amount). In closed form
    S(t_k) = sum over earlier-or-equal events j of ln(1 + a_j) * exp(-(t_k - t_j) / day). Within a slot this is a
    running sum with times counted from the slot's start. What earlier slots carry into it is a running sum over the
    slots' totals, with times counted from the start of an era; each total also enters the next era. Anything older
    has decayed to less than exp(-256) and is left out.
    """
    ev = account_events(valid).select(
        "account_id", "txn_id", "txn_ts",
        F.when(F.col("direction") == 1, F.lit("in")).otherwise(F.lit("out")).alias("direction"),
        F.when(F.col("direction") == 1, F.lit(0)).otherwise(F.lit(1)).alias("side_order"),
        F.log1p("amount").alias("lv"), tm.micros("txn_ts").alias("t_us")).withColumn("slot", tm.slot("t_us"))
    ev = ev.withColumn("off", (F.col("t_us") - F.col("slot") * F.lit(tm.MICROS_PER_SLOT)) / F.lit(float(TAU_MICROS)))
    g = F.col("lv") * F.exp("off")
    ev = (ev.withColumn("g_in", F.when(F.col("direction") == "in", g).otherwise(0.0))
          .withColumn("g_out", F.when(F.col("direction") == "out", g).otherwise(0.0)))
    order = ["t_us", "txn_id", "side_order"]
    w = Window.partitionBy("account_id", "slot").orderBy(*order)
    running = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    local = (ev.withColumn("a_in", F.sum("g_in").over(running)).withColumn("a_out", F.sum("g_out").over(running))
             .withColumn("prev_us", F.lag("t_us").over(w)))

    era = F.floor(F.col("slot") / SLOTS_PER_ERA)
    slot_days = tm.MICROS_PER_SLOT / TAU_MICROS
    totals = (ev.groupBy("account_id", "slot")
              .agg(F.sum("g_in").alias("e_in"), F.sum("g_out").alias("e_out"), F.max("t_us").alias("last_us"))
              .withColumn("last_before", F.lag("last_us").over(Window.partitionBy("account_id").orderBy("slot")))
              .withColumn("era", F.explode(F.array(era, era + 1)))
              .withColumn("age", (F.col("slot") - F.col("era") * SLOTS_PER_ERA) * slot_days))
    before = (Window.partitionBy("account_id", "era").orderBy("slot").rowsBetween(Window.unboundedPreceding, -1))

    def carried(total: str) -> F.Column:
        return F.coalesce(F.sum(F.col(total) * F.exp("age")).over(before), F.lit(0.0)) * F.exp(-F.col("age"))

    earlier = (totals.withColumn("c_in", carried("e_in")).withColumn("c_out", carried("e_out"))
               .where(F.col("era") == era).select("account_id", "slot", "last_before", "c_in", "c_out"))
    res = local.join(earlier, ["account_id", "slot"])
    fade = F.exp(-F.col("off"))
    prev_us = F.coalesce("prev_us", "last_before")
    return res.select(
        "txn_id", "account_id", "direction",
        F.coalesce((F.col("t_us") - prev_us) / F.lit(float(tm.MICROS_PER_HOUR)), F.lit(0.0)).alias("gap_hours"),
        (fade * (F.col("c_in") + F.col("a_in"))).alias("s_in"),
        (fade * (F.col("c_out") + F.col("a_out"))).alias("s_out"),
        "txn_ts", "t_us")
