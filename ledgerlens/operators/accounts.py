"""The account profile: one aggregate per account shared by many reports.

Every per-account figure (counts, exact sums, maxima, first and last activity)
comes out of a single ``groupBy(account_id)``, which Spark runs as a partial
aggregate before the shuffle. A very busy account therefore costs one small
partial row per input partition, never a whole task of raw rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions.rounding import exact_ratio, exact_ratio_decimal
from ledgerlens.functions.rules import DEFAULT_TIERS, ValueTiers


def account_groups(tx: DataFrame, keys: tuple[str, ...] = ("account_id",)) -> DataFrame:
    """Raw per-group aggregates over canonical rows; NULL keys form groups.

    Columns: the keys, transaction_count, total_spend (exact sum, decimal),
    amount_count, balance_sum, balance_count, max_balance, max_amount,
    first_transaction, last_transaction, max_login_attempts. Spark prunes
    whichever of these a caller does not use.
    """
    return tx.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("transaction_count"),
        F.sum("amount").alias("total_spend"),
        F.count("amount").alias("amount_count"),
        F.sum("account_balance").alias("balance_sum"),
        F.count("account_balance").alias("balance_count"),
        F.max("account_balance").alias("max_balance"),
        F.max("amount").alias("max_amount"),
        F.min("transaction_ts").alias("first_transaction"),
        F.max("transaction_ts").alias("last_transaction"),
        F.max("login_attempts").alias("max_login_attempts"),
    )


def with_account_measures(groups: DataFrame, tiers: ValueTiers = DEFAULT_TIERS,
                          spend_multiple: int = 3) -> DataFrame:
    """Add exact rounded measures and the value tier to ``account_groups``.

    Decimal columns (``*_dec``) keep the exact rounded values for further
    arithmetic; doubles are for display.
    """
    c = F.col
    return groups.select(
        "*",
        exact_ratio_decimal(c("total_spend"), c("amount_count"), num_scale=2).alias("avg_spend_dec"),
        exact_ratio_decimal(c("total_spend") * F.lit(spend_multiple), c("amount_count"),
                            num_scale=2).alias("threshold_dec"),
        exact_ratio_decimal(c("balance_sum"), c("balance_count"), num_scale=2).alias("avg_balance_dec"),
        F.round(c("total_spend"), 2).alias("spend_dec"),
        tiers.label(c("total_spend")).alias("customer_segment"),
    )


def account_profile(tx: DataFrame, tiers: ValueTiers = DEFAULT_TIERS,
                    spend_multiple: int = 3) -> DataFrame:
    """The shared per-account profile over rows with a non-NULL account.

    transaction_count, total_spend (exact), avg_spend and high_spend_threshold
    (rounded mean and rounded multiple of the unrounded mean), avg_balance,
    max_balance, first/last transaction, value tier, max login attempts.
    """
    groups = account_groups(tx.where(F.col("account_id").isNotNull()))
    m = with_account_measures(groups, tiers, spend_multiple)
    return m.select(
        "account_id",
        "transaction_count",
        F.col("total_spend").cast("decimal(28,2)").alias("total_spend"),
        F.col("avg_spend_dec").cast("double").alias("avg_spend"),
        F.col("threshold_dec").cast("double").alias("high_spend_threshold"),
        F.col("avg_balance_dec").cast("double").alias("avg_balance"),
        F.col("max_balance").cast("double").alias("max_balance"),
        "first_transaction",
        "last_transaction",
        "customer_segment",
        F.col("max_login_attempts").cast("int").alias("max_login_attempts"),
    )
