"""Exploration: what is in the ledger, and is it sound."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions.calendar import month
from ledgerlens.functions.rounding import exact_ratio, money, percentage
from ledgerlens.operators.accounts import account_groups
from ledgerlens.operators.common import with_grand_total
from ledgerlens.schema import CANONICAL_COLUMNS


def transaction_count(raw: DataFrame) -> DataFrame:
    """Number of delivered rows; one row even on empty input."""
    return raw.agg(F.count(F.lit(1)).alias("total_transactions"))


def column_profile(tx: DataFrame) -> DataFrame:
    """Position, name, type and NULL count of every canonical column.

    One aggregate pass counts the NULLs of all columns at once; the result is
    unpivoted into one row per column (always all of them).
    """
    counts = tx.agg(*[F.count_if(F.col(name).isNull()).alias(name)
                      for name, _ in CANONICAL_COLUMNS])
    entries = [
        F.struct(F.lit(i).cast("int").alias("cid"), F.lit(name).alias("name"),
                 F.lit(type_name).alias("type"), F.col(name).cast("long").alias("null_count"))
        for i, (name, type_name) in enumerate(CANONICAL_COLUMNS)
    ]
    return counts.select(F.inline(F.array(*entries)))


def duplicate_transactions(raw: DataFrame) -> DataFrame:
    """Transaction ids (exactly as stored) delivered in more than one row."""
    return (raw.groupBy("transaction_id").agg(F.count(F.lit(1)).alias("occurrences"))
            .where(F.col("occurrences") > 1))


def date_range(tx: DataFrame) -> DataFrame:
    """First and last transaction time; NULLs when no row has one."""
    return tx.agg(F.min("transaction_ts").alias("earliest_transaction"),
                  F.max("transaction_ts").alias("latest_transaction"))


def _breakdown(tx: DataFrame, key: str, count_name: str = "count",
               pct_name: str = "percentage") -> DataFrame:
    counts = tx.groupBy(key).agg(F.count(F.lit(1)).alias(count_name))
    j = with_grand_total(counts, count_name, "__all")
    return j.select(key, count_name, percentage(F.col(count_name), F.col("__all")).alias(pct_name))


def type_breakdown(tx: DataFrame) -> DataFrame:
    """Rows per transaction type with their share of all rows."""
    return _breakdown(tx, "transaction_type")


def channel_breakdown(tx: DataFrame) -> DataFrame:
    """Rows per channel with their share of all rows, largest first."""
    return _breakdown(tx, "channel").orderBy(F.col("count").desc(), F.col("channel").asc())


def login_attempt_distribution(tx: DataFrame) -> DataFrame:
    """Rows per number of login attempts with their share of all rows."""
    return _breakdown(tx, "login_attempts", "transactions", "percentage")


def occupation_distribution(tx: DataFrame) -> DataFrame:
    """Rows and distinct accounts per occupation label."""
    return (tx.groupBy("occupation")
            .agg(F.count(F.lit(1)).alias("transaction_count"),
                 F.count_distinct("account_id").alias("unique_customers"))
            .orderBy(F.col("unique_customers").desc(), F.col("occupation").asc()))


def amount_summary(tx: DataFrame) -> DataFrame:
    """Smallest, largest, mean and total amount; one row, always."""
    a = tx.agg(F.min("amount").alias("mn"), F.max("amount").alias("mx"),
               F.sum("amount").alias("s"), F.count("amount").alias("n"))
    return a.select(money(F.col("mn")).alias("min_amount"),
                    money(F.col("mx")).alias("max_amount"),
                    exact_ratio(F.col("s"), F.col("n"), num_scale=2).alias("avg_amount"),
                    money(F.col("s")).alias("total_volume"))


def top_accounts(tx: DataFrame, limit: int | None = 10) -> DataFrame:
    """Accounts with the highest rounded total value (NULL account included)."""
    g = account_groups(tx)
    out = g.select(
        "account_id", "transaction_count",
        money(F.col("total_spend")).alias("total_spend"),
        exact_ratio(F.col("total_spend"), F.col("amount_count"), num_scale=2).alias("avg_transaction"),
        money(F.col("max_balance")).alias("max_balance"),
    ).orderBy(F.col("total_spend").desc_nulls_last(), F.col("account_id").asc_nulls_first())
    return out.limit(limit) if limit is not None else out


def dataset_overview(tx: DataFrame) -> DataFrame:
    """One-line scope: rows, distinct ids, accounts, months and active days."""
    ts = F.col("transaction_ts")
    return tx.agg(
        F.count(F.lit(1)).alias("transactions"),
        F.count_distinct("transaction_id").alias("distinct_transactions"),
        F.count_distinct("account_id").alias("accounts"),
        F.count_distinct(month(ts)).alias("months"),
        F.count_distinct(F.to_date(ts)).alias("active_days"),
    )


def merchant_summary(tx: DataFrame) -> DataFrame:
    """Per merchant: rows, rounded value, customers and share of all value."""
    g = tx.groupBy("merchant_id").agg(
        F.count(F.lit(1)).alias("transactions"),
        F.sum("amount").alias("s"),
        F.count_distinct("account_id").alias("customers"),
    )
    j = with_grand_total(g, "s", "__total")
    return j.select(
        "merchant_id", "transactions", money(F.col("s")).alias("total_volume"), "customers",
        exact_ratio(F.col("s") * F.lit(100), F.col("__total"), scale=4, num_scale=2,
                    den_scale=2).alias("volume_share_pct"),
    )
