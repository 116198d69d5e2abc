"""Shared-attribute links: pairs of accounts that use the same device, phone number or e-mail address.

A value held by k accounts yields k(k-1)/2 pairs; that is the answer, so pairs are produced by an equi-join on
the normalised value. Values held by a single account are removed first (a cheap aggregate plus semi join),
so the join only sees values that actually produce pairs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moneyflow.functions import normalise as nz


def distinct_logins(logins: DataFrame) -> DataFrame:
    """Logins with re-delivered copies (same login_id) removed."""
    return logins.dropDuplicates(["login_id"])


def account_devices(logins: DataFrame) -> DataFrame:
    """Distinct (account_id, value) for lower-cased, non-null device fingerprints."""
    return (logins.select("account_id", nz.device("device_fingerprint").alias("value"))
            .where(F.col("value").isNotNull()).distinct())


def account_phones(contacts: DataFrame) -> DataFrame:
    return (contacts.select("account_id", nz.phone("phone_number").alias("value"))
            .where(F.col("value").isNotNull()).distinct())


def account_emails(contacts: DataFrame) -> DataFrame:
    return (contacts.select("account_id", nz.email("email").alias("value"))
            .where(F.col("value").isNotNull()).distinct())


def attribute_pairs(holders: DataFrame, link_type: str) -> DataFrame:
    """(account_a < account_b, link_type, shared_value) for every value held by two or more accounts."""
    shared = holders.groupBy("value").agg(F.count(F.lit(1)).alias("k")).where(F.col("k") >= 2).select("value")
    h = holders.join(shared, "value", "left_semi")
    a = h.select(F.col("account_id").alias("account_a"), "value")
    b = h.select(F.col("account_id").alias("account_b"), "value")
    return (a.join(b, "value").where(F.col("account_a") < F.col("account_b"))
            .select("account_a", "account_b", F.lit(link_type).alias("link_type"), F.col("value").alias("shared_value")))


def shared_attribute_edges(logins: DataFrame, contacts: DataFrame) -> DataFrame:
    return (attribute_pairs(account_devices(logins), "same_device")
            .unionByName(attribute_pairs(account_phones(contacts), "same_phone"))
            .unionByName(attribute_pairs(account_emails(contacts), "same_email")))


def multi_account_devices(logins: DataFrame) -> DataFrame:
    """Devices used by more than one account, with distinct accounts and logins."""
    lg = distinct_logins(logins).select("login_id", "account_id", nz.device("device_fingerprint").alias("device_fingerprint"))
    return (lg.where(F.col("device_fingerprint").isNotNull())
            .groupBy("device_fingerprint")
            .agg(F.count_distinct("account_id").alias("n_accounts"), F.count(F.lit(1)).alias("n_logins"))
            .where(F.col("n_accounts") > 1))


def shared_phones(contacts: DataFrame) -> DataFrame:
    """Normalised phone numbers held by more than one account, with the sorted holder ids."""
    return (account_phones(contacts).groupBy(F.col("value").alias("phone_number"))
            .agg(F.count(F.lit(1)).alias("n_accounts"), F.array_sort(F.collect_list("account_id")).alias("accounts"))
            .where(F.col("n_accounts") > 1))


def attribute_star_edges(holders: DataFrame) -> DataFrame:
    """(src, dst) linking every holder of a shared value to the value's smallest holder.

    Connectivity equals that of all pairs, with k - 1 edges per value instead of k(k-1)/2, so jobs that only
    need clusters never build the quadratic pair list.
    """
    centre = holders.groupBy("value").agg(F.min("account_id").alias("dst"), F.count(F.lit(1)).alias("k"))
    return (holders.join(centre.where(F.col("k") >= 2), "value")
            .where(F.col("account_id") != F.col("dst"))
            .select(F.col("account_id").alias("src"), "dst").distinct())
