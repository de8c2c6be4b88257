"""Segmentation: value tiers of accounts and what each tier looks like."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions.calendar import month
from ledgerlens.functions.rounding import exact_ratio, money, percentage
from ledgerlens.functions.rules import DEFAULT_TIERS, ValueTiers
from ledgerlens.operators.accounts import account_groups, with_account_measures
from ledgerlens.operators.common import null_safe_join, with_grand_total


def account_segments(tx: DataFrame, tiers: ValueTiers = DEFAULT_TIERS) -> DataFrame:
    """Every account (the NULL account too) with its rounded total and tier."""
    g = tx.groupBy("account_id").agg(F.sum("amount").alias("total"))
    return g.select(
        "account_id",
        money(F.col("total")).alias("total_spend"),
        tiers.label(F.col("total")).alias("customer_segment"),
    )


def segment_distribution(tx: DataFrame, tiers: ValueTiers = DEFAULT_TIERS) -> DataFrame:
    """Accounts per tier and each tier's share of all account groups."""
    seg = tx.groupBy("account_id").agg(F.sum("amount").alias("total")).select(
        tiers.label(F.col("total")).alias("customer_segment"))
    counts = seg.groupBy("customer_segment").agg(F.count(F.lit(1)).alias("customer_count"))
    withtotal = with_grand_total(counts, "customer_count", "all_groups")
    return withtotal.select(
        "customer_segment", "customer_count",
        percentage(F.col("customer_count"), F.col("all_groups")).alias("percentage"),
    )


def occupation_profile(tx: DataFrame) -> DataFrame:
    """Per occupation label: mean amount, row-weighted mean balance, customers."""
    g = tx.groupBy("occupation").agg(
        F.sum("amount").alias("s_amt"), F.count("amount").alias("n_amt"),
        F.sum("account_balance").alias("s_bal"), F.count("account_balance").alias("n_bal"),
        F.count_distinct("account_id").alias("customers"),
    )
    return g.select(
        "occupation",
        exact_ratio(F.col("s_amt"), F.col("n_amt"), num_scale=2).alias("avg_transaction"),
        exact_ratio(F.col("s_bal"), F.col("n_bal"), num_scale=2).alias("avg_balance"),
        "customers",
    )


def segment_by_occupation(tx: DataFrame, tiers: ValueTiers = DEFAULT_TIERS) -> DataFrame:
    """Customers per (occupation, tier), the tier taken from the account's
    spending under that occupation only."""
    g = tx.groupBy("account_id", "occupation").agg(F.sum("amount").alias("total"))
    return (g.select("account_id", "occupation",
                     tiers.label(F.col("total")).alias("customer_segment"))
            .groupBy("occupation", "customer_segment")
            .agg(F.count("account_id").alias("customer_count")))


def _tier_means(measures: DataFrame) -> list:
    """Unweighted means over account groups of rounded spend, balance, rows."""
    c = F.col
    return [
        exact_ratio(F.sum("spend_dec"), F.count("spend_dec"), num_scale=2).alias("avg_spend"),
        exact_ratio(F.sum("avg_balance_dec"), F.count("avg_balance_dec"),
                    num_scale=2).alias("avg_balance"),
        exact_ratio(F.sum("transaction_count"), F.count("transaction_count")).alias("avg_transactions"),
    ]


def segment_profile(tx: DataFrame, tiers: ValueTiers = DEFAULT_TIERS) -> DataFrame:
    """Per tier: account groups and the mean of their rounded spend, rounded
    balance and row count."""
    m = with_account_measures(account_groups(tx), tiers)
    return m.groupBy("customer_segment").agg(
        F.count(F.lit(1)).alias("customer_count"), *_tier_means(m))


def _rows_with_tier(tx: DataFrame, tiers: ValueTiers) -> DataFrame:
    """Canonical rows tagged with their account's tier over the whole table."""
    acct = tx.groupBy("account_id").agg(F.sum("amount").alias("acct_total")).select(
        "account_id", tiers.label(F.col("acct_total")).alias("customer_segment"))
    return null_safe_join(tx, acct, ["account_id"])


def monthly_segment_volume(tx: DataFrame, tiers: ValueTiers = DEFAULT_TIERS) -> DataFrame:
    """Per (month, tier): rows, rounded volume and active accounts."""
    rows = _rows_with_tier(tx, tiers)
    return (rows.groupBy(month(F.col("transaction_ts")).alias("month"), "customer_segment")
            .agg(F.count(F.lit(1)).alias("transactions"),
                 money(F.sum("amount")).alias("total_volume"),
                 F.count_distinct("account_id").alias("active_accounts")))


def segment_channel_mix(tx: DataFrame, tiers: ValueTiers = DEFAULT_TIERS) -> DataFrame:
    """How each tier's rows split across channels."""
    rows = _rows_with_tier(tx, tiers)
    g = rows.groupBy("customer_segment", "channel").agg(
        F.count(F.lit(1)).alias("transactions"),
        F.sum("amount").alias("s"), F.count("amount").alias("n"))
    tier_rows = g.groupBy("customer_segment").agg(F.sum("transactions").alias("tier_rows"))
    j = g.join(tier_rows, "customer_segment")
    return j.select(
        "customer_segment", "channel", "transactions",
        percentage(F.col("transactions"), F.col("tier_rows")).alias("pct_of_segment"),
        exact_ratio(F.col("s"), F.col("n"), num_scale=2).alias("avg_amount"),
    )
