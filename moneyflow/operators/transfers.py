"""Canonical payment rows and per-account event views.

A payment may be delivered more than once; copies differ at most in ``ingested_at``. A *valid* transfer is one
row per ``txn_id`` with a non-null positive amount. A null ``to_account`` is a cash withdrawal: an outflow of
the sender with no receiver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

FLOW_COLUMNS = ("from_account", "to_account", "amount", "txn_ts")


def valid_amount() -> F.Column:
    return F.col("amount").isNotNull() & (F.col("amount") > 0)


# Columns that decide which copy of a payment is kept, in order: first arrival, then the payment's content.
COPY_ORDER = ("ingested_at", "from_account", "to_account", "amount", "txn_ts")


def valid_transfers(transfers: DataFrame, columns: tuple[str, ...] | list[str] = FLOW_COLUMNS,
                    first_arrival: bool = False) -> DataFrame:
    """One row per ``txn_id`` with a valid (non-null, positive) amount, keeping ``columns``.

    Copies of a payment normally differ only in ``ingested_at``. When they differ in content, the copy that
    arrived first wins, ties broken by the content columns, so the pick never depends on file or partition
    order. It is a single ``min(struct)`` aggregate keyed by ``txn_id``, with map-side partial aggregation;
    only the needed columns leave the Parquet scan. ``first_arrival`` keeps ``ingested_at`` too.
    """
    wanted = [c for c in dict.fromkeys(columns) if c not in ("txn_id", "ingested_at")]
    order = list(COPY_ORDER) + [c for c in wanted if c not in COPY_ORDER]
    best = (transfers.where(valid_amount())
            .groupBy("txn_id").agg(F.min(F.struct(*order)).alias("c")))
    keep = wanted + (["ingested_at"] if first_arrival else [])
    return best.select("txn_id", *[F.col(f"c.{c}").alias(c) for c in keep])


def recent_transfers(transfers: DataFrame, days: int, columns: tuple[str, ...] | list[str] = FLOW_COLUMNS) -> DataFrame:
    """The valid transfers that a trailing window of ``days`` before the latest one may need; callers apply the window.

    Only payments with a copy inside it are de-duplicated. The window's start reaches the Parquet scan as a filter. All
    copies of these payments are compared, as the one that counts may lie outside.
    """
    valid = transfers.where(valid_amount())
    start = valid.agg(F.max("txn_ts") - F.make_dt_interval(F.lit(days))).scalar()
    inside = valid.where(F.col("txn_ts") > start).select("txn_id")
    return valid_transfers(transfers.join(inside, "txn_id", "left_semi"), columns)


def account_events(valid: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """Each transfer as an event of its sender (direction -1) and, when present, of its receiver (+1).

    Columns: account_id, direction, counterparty (null for withdrawals), txn_id, amount, txn_ts, *extra.
    A self-transfer yields two events. One ``explode`` over a two-element array reads the input once.
    """
    sides = F.explode(F.array(
        F.struct(F.col("from_account").alias("account_id"), F.lit(-1).alias("direction"),
                 F.col("to_account").alias("counterparty")),
        F.struct(F.col("to_account").alias("account_id"), F.lit(1).alias("direction"),
                 F.col("from_account").alias("counterparty")),
    )).alias("e")
    return (valid.select(sides, "txn_id", "amount", "txn_ts", *extra)
            .select("e.account_id", "e.direction", "e.counterparty", "txn_id", "amount", "txn_ts", *extra)
            .where(F.col("account_id").isNotNull()))


def max_valid_ts(transfers: DataFrame) -> DataFrame:
    """One-row DataFrame ``anchor_ts`` = latest valid ``txn_ts``.

    The maximum is the same with or without copies, so it is taken on the raw rows (no de-duplication pass)
    and joined back as a broadcast one-row table instead of being collected to the driver.
    """
    return transfers.where(valid_amount()).agg(F.max("txn_ts").alias("anchor_ts"))


def with_anchor(df: DataFrame, anchor: DataFrame) -> DataFrame:
    return df.crossJoin(F.broadcast(anchor))


def listed_ids(watchlist: DataFrame) -> DataFrame:
    """Distinct listed account ids (an account may be listed several times)."""
    return watchlist.select("account_id").where(F.col("account_id").isNotNull()).distinct()
