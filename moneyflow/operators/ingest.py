"""Canonical tables from raw deliveries: clean transfers with a quarantine, and the account master after its
change feed.

Both are keyed reductions (``groupBy`` on the table's key with a ``min``/``max`` of a struct), so they
shuffle once on the key, keep map-side partial aggregation, and never depend on file or partition order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moneyflow.functions import normalise as nz
from moneyflow.operators.transfers import valid_amount

CANONICAL_TRANSFER_COLUMNS = ["txn_id", "from_account", "to_account", "amount", "txn_ts", "channel", "memo",
                              "ingested_at"]
MASTER_COLUMNS = ["account_id", "customer_name", "age", "occupation", "monthly_income", "province",
                  "account_open_date", "account_type", "kyc_risk_level"]
# Attributes that an insert or update row of the change feed carries as a full new image.
CHANGED_COLUMNS = ["monthly_income", "province", "occupation", "account_type", "kyc_risk_level"]
# Written forms of the change operation and the operation they mean.
OP_SPELLINGS = {"I": "I", "INSERT": "I", "U": "U", "UPDATE": "U", "D": "D", "DELETE": "D"}


def round_half_away(c: F.Column | str, scale: int = 2) -> F.Column:
    """Round to ``scale`` decimals, halves away from zero, on the decimal text of the value."""
    col = F.col(c) if isinstance(c, str) else c
    return F.round(col, scale)


def quarantine_reason() -> F.Column:
    """Why a delivered transfer row cannot enter the canonical table; null when it can."""
    return (F.when(F.col("amount").isNull(), F.lit("null_amount"))
            .when(F.col("amount") <= 0, F.lit("non_positive_amount")))


def clean_rows(rows: DataFrame) -> DataFrame:
    """Valid delivered rows with amount rounded and channel trimmed and lower-cased (one row per copy)."""
    return rows.where(valid_amount()).select(
        "txn_id", "from_account", "to_account", round_half_away("amount").alias("amount"), "txn_ts",
        nz.channel("channel").alias("channel"), "memo", "ingested_at")


def first_copies(clean: DataFrame) -> DataFrame:
    """One row per txn_id: the copy that arrived first (ties broken by content, so the pick is order-free)."""
    order = ["ingested_at", "from_account", "to_account", "amount", "txn_ts", "channel", "memo"]
    return (clean.groupBy("txn_id").agg(F.min(F.struct(*order)).alias("c"))
            .select("txn_id", *[F.col(f"c.{c}").alias(c) for c in order])
            .select(*CANONICAL_TRANSFER_COLUMNS))


def canonical_transfers(transfers: DataFrame) -> DataFrame:
    return first_copies(clean_rows(transfers))


def quarantined_transfers(transfers: DataFrame) -> DataFrame:
    """Delivered rows that fail validation, as delivered, with their reason."""
    return transfers.withColumn("reason", quarantine_reason()).where(F.col("reason").isNotNull())


def normalised_changes(updates: DataFrame) -> DataFrame:
    """Change rows with ``op`` mapped to I/U/D (trimmed, any case); rows with an unknown op are dropped.

    Exact copies share their ``seq``, so the later ``max`` per account counts them once without a distinct.
    """
    op_map = F.create_map(*[F.lit(x) for kv in OP_SPELLINGS.items() for x in kv])
    return (updates.withColumn("op", op_map[F.upper(F.trim(F.col("op")))])
            .where(F.col("op").isNotNull()))


def latest_changes(changes: DataFrame) -> DataFrame:
    """Per account the change with the largest seq: account_id, seq, op and the changed attributes."""
    return (changes.groupBy("account_id")
            .agg(F.max(F.struct("seq", "op", *CHANGED_COLUMNS)).alias("c"))
            .select("account_id", *[F.col(f"c.{c}").alias(c) for c in ["seq", "op", *CHANGED_COLUMNS]]))


def apply_changes(snapshot: DataFrame, latest: DataFrame) -> DataFrame:
    """Master after the latest change per account: D removes it, I/U replace the changed attributes
    (nulls included), the rest comes from the snapshot (null for accounts new to it)."""
    snap = snapshot.select(*MASTER_COLUMNS)
    ch = latest.select("account_id", "op", *[F.col(c).alias(f"new_{c}") for c in CHANGED_COLUMNS])
    joined = snap.join(ch, "account_id", "full_outer").where(F.coalesce(F.col("op"), F.lit("")) != "D")
    changed = F.col("op").isin("I", "U")
    cols = {c: (F.when(changed, F.col(f"new_{c}")).otherwise(F.col(c)) if c in CHANGED_COLUMNS else F.col(c))
            for c in MASTER_COLUMNS}
    return joined.select(*[cols[c].alias(c) for c in MASTER_COLUMNS])
