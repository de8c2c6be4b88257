"""Whether recorded balances follow the credits and debits around them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.functions.calendar import MICROS_PER_HOUR, epoch_micros


def balance_pairs(tx: DataFrame) -> DataFrame:
    """Each transaction with the one directly before it in its account, where both can be checked.

    Takes one row per transaction id. Both rows need a balance, a type and an
    amount above 0. A balance may have been taken after its own transaction or
    before it, so each pair is judged both ways: a credit must not lower the
    balance, nor a debit raise it.

    Pairs within an hour come from a window per account and hour, the others
    from each hour's first and last row, so no task holds a whole busy account.
    """
    c = F.col
    rows = tx.where(c("account_id").isNotNull() & c("transaction_ts").isNotNull()).select(
        "account_id", F.floor(epoch_micros(c("transaction_ts")) / MICROS_PER_HOUR).alias("hour"),
        F.struct("transaction_ts", "transaction_id", "account_balance", "transaction_type", "amount").alias("now"))
    in_hour = Window.partitionBy("account_id", "hour").orderBy("now")
    within = rows.select("account_id", F.lag("now").over(in_hour).alias("before"), "now")
    ends = rows.groupBy("account_id", "hour").agg(F.min("now").alias("now"), F.max("now").alias("last"))
    hours = Window.partitionBy("account_id").orderBy("hour")
    across = ends.select("account_id", F.lag("last").over(hours).alias("before"), "now")

    def usable(row: str) -> Column:
        return (c(f"{row}.account_balance").isNotNull() & c(f"{row}.transaction_type").isNotNull()
                & (c(f"{row}.amount") > 0))

    def contradicted_by(row: str) -> Column:
        fell = c("now.account_balance") < c("before.account_balance")
        rose = c("now.account_balance") > c("before.account_balance")
        return F.when(c(f"{row}.transaction_type") == "Credit", fell).otherwise(rose)

    return within.unionByName(across).where(c("before").isNotNull() & usable("before") & usable("now")).select(
        "account_id", c("before.transaction_id").alias("previous_id"), c("now.transaction_id").alias("transaction_id"),
        c("before.account_balance").alias("previous_balance"), c("now.account_balance").alias("balance"),
        contradicted_by("now").alias("conflicts_if_after"), contradicted_by("before").alias("conflicts_if_before"))


def conflicting_pairs(pairs: DataFrame) -> DataFrame:
    """Pairs that contradict a reading of the balance, with ``contradicts``: 'after', 'before' or both."""
    readings = F.array(F.when(F.col("conflicts_if_after"), "after"), F.when(F.col("conflicts_if_before"), "before"))
    return (pairs.withColumn("contradicts", F.array_compact(readings)).where(F.size("contradicts") > 0)
            .drop("conflicts_if_after", "conflicts_if_before"))


def balance_consistency(pairs: DataFrame) -> DataFrame:
    """Per account: pairs checked, and how many contradict each reading.

    If neither count is near 0, the account's balances can't be trusted.
    """
    return pairs.groupBy("account_id").agg(
        F.count(F.lit(1)).alias("checked_pairs"),
        F.count_if("conflicts_if_after").alias("conflicts_if_after"),
        F.count_if("conflicts_if_before").alias("conflicts_if_before"))
