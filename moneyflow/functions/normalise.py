"""Column expressions that clean the messy raw values before they are matched or grouped.

All are plain Spark expressions, so they stay inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted written forms of a date in the raw tables.
ISO_DATE = "yyyy-MM-dd"
DAY_FIRST_DATE = "dd/MM/yyyy"

IPV4_PATTERN = r"^[0-9]{1,3}\.[0-9]{1,3}\.[0-9]{1,3}\.[0-9]{1,3}$"


def _empty_to_null(c: Column) -> Column:
    return F.when(c != "", c)


def channel(c: Column | str = "channel") -> Column:
    """Channel trimmed and lower-cased (` PromptPay ` -> `promptpay`); null stays null."""
    return F.lower(F.trim(F.col(c) if isinstance(c, str) else c))


def device(c: Column | str = "device_fingerprint") -> Column:
    """Device fingerprint lower-cased; empty values become null so they never match."""
    return _empty_to_null(F.lower(F.col(c) if isinstance(c, str) else c))


def phone(c: Column | str = "phone_number") -> Column:
    """Phone reduced to digits, a leading country code 66 replaced by 0.

    `08…`, `+668…`, `+66 8 …` and `08-…` all give the same value. Numbers made only of zeros (a placeholder)
    and empty values become null.
    """
    col = F.col(c) if isinstance(c, str) else c
    digits = F.regexp_replace(F.regexp_replace(col, r"[^0-9]", ""), r"^66", "0")
    return F.when((digits != "") & ~digits.rlike(r"^0+$"), digits)


def email(c: Column | str = "email") -> Column:
    """E-mail trimmed and lower-cased; empty values become null."""
    return _empty_to_null(F.lower(F.trim(F.col(c) if isinstance(c, str) else c)))


def ipv4_prefix(c: Column | str = "ip_address") -> Column:
    """First three octets of a dotted IPv4 address (its /24 network); null for anything else."""
    col = F.col(c) if isinstance(c, str) else c
    return F.when(col.rlike(IPV4_PATTERN), F.substring_index(col, ".", 3))


def iso_date(c: Column | str) -> Column:
    """Date written `yyyy-MM-dd`; any other form gives null."""
    col = F.col(c) if isinstance(c, str) else c
    return F.when(col.rlike(r"^\d{4}-\d{2}-\d{2}$"), F.try_to_date(col, ISO_DATE))


def flexible_date(c: Column | str) -> Column:
    """Date written `yyyy-MM-dd` or `dd/MM/yyyy`; anything else gives null."""
    col = F.col(c) if isinstance(c, str) else c
    return F.coalesce(
        iso_date(col),
        F.when(col.rlike(r"^\d{2}/\d{2}/\d{4}$"), F.try_to_date(col, DAY_FIRST_DATE)),
    )


def trimmed_lower(c: Column | str) -> Column:
    return F.lower(F.trim(F.col(c) if isinstance(c, str) else c))


def id_hash(c: Column | str) -> Column:
    """Hex SHA-256 of the decimal text of an id, for sharing lists without raw ids."""
    col = F.col(c) if isinstance(c, str) else c
    return F.sha2(col.cast("string"), 256)
