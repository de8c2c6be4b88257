"""Lasting changes in what an account spends."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.functions.calendar import MICROS_PER_HOUR, epoch_micros, from_epoch_micros, time_bucket
from ledgerlens.functions.rounding import exact_ratio
from ledgerlens.operators.common import join_per_key
from ledgerlens.session import ensure_checkpoint_dir


def strongest_splits(rows: DataFrame, min_side: int) -> DataFrame:
    """The split of each stretch of transactions whose two sides differ most in the ranks of their amounts.

    ``rows`` holds stretch, transaction_id, us and amount. A split is named by the
    first transaction after it. ``strength`` is how many standard deviations the
    rank sum before it lies from what chance would give.

    Ranks come from counts per amount. Running sums come from totals per hour and
    from windows within an hour, so a busy account isn't sorted in one task.
    """
    c = F.col
    every = Window.partitionBy("stretch")
    below = every.orderBy("amount").rowsBetween(Window.unboundedPreceding, -1)
    ranks = (rows.groupBy("stretch", "amount").agg(F.count("*").alias("equal"))
             .select(F.struct("stretch", "amount").alias("value"), F.sum("equal").over(every).alias("size"),
                     F.sum(c("amount") * c("equal")).over(every).alias("total"),
                     (2 * F.coalesce(F.sum("equal").over(below), F.lit(0)) + c("equal") + 1).alias("twice_rank"))
             .where(c("size") >= 2 * min_side))
    # twice the rank less twice the mean rank: sums to zero over a stretch
    ranked = (join_per_key(rows.withColumn("value", F.struct("stretch", "amount")), ranks, "value")
              .withColumn("lead", (c("twice_rank") - c("size") - 1).cast("decimal(20,0)"))
              .withColumn("hour", time_bucket(c("us"), MICROS_PER_HOUR)))
    sums = {"k": F.count("*"), "lean": F.sum("lead"), "spent": F.sum("amount")}
    earlier_hours = every.orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    hours = ranked.groupBy("stretch", "hour").agg(*[total.alias(name) for name, total in sums.items()]).select(
        F.struct("stretch", "hour").alias("slot"), *[F.coalesce(F.sum(name).over(earlier_hours), F.lit(0)).alias(f"hours_{name}") for name in sums])
    earlier = Window.partitionBy("stretch", "hour").orderBy("us", "transaction_id").rowsBetween(Window.unboundedPreceding, -1)
    before = join_per_key(ranked.withColumn("slot", F.struct("stretch", "hour")), hours, "slot").select(
        "stretch", "transaction_id", "us", "size", "total",
        *[(c(f"hours_{name}") + F.coalesce(total.over(earlier), F.lit(0))).alias(name) for name, total in sums.items()])
    lean, spread = F.abs(c("lean").cast("double")), c("k").cast("double") * (c("size") - c("k"))
    best = (before.where((c("k") >= min_side) & (c("size") - c("k") >= min_side))
            .groupBy("stretch").agg(F.max_by(F.struct("transaction_id", "us", "size", "total", "k", "lean", "spent"),
                                             F.struct(lean * lean / spread, -c("k"))).alias("best")).select("stretch", "best.*"))
    return best.select(
        "stretch", c("transaction_id").alias("shift_id"), c("us").alias("shift_us"),
        (lean / 2 / F.sqrt(spread * (c("size") + 1) / 12)).alias("strength"),
        exact_ratio(c("spent"), c("k"), num_scale=2).alias("mean_before"),
        exact_ratio(c("total") - c("spent"), c("size") - c("k"), num_scale=2).alias("mean_after"))


def spending_level_shifts(rows: DataFrame, min_side: int = 5, threshold: float = 4) -> DataFrame:
    """When an account's amounts moved to another level, and stayed there.

    ``rows`` holds one row per transaction. Each account's transactions, in time
    order, are split where the ranks of the amounts differ most, if by at least
    ``threshold`` standard deviations. The two sides, of ``min_side`` transactions or
    more, are then searched alike. Ranks make a single huge amount count no more
    than any other large one.

    All accounts are searched together, one level of splits at a time; each level
    only reads stretches that the last one has split.
    """
    ensure_checkpoint_dir(rows.sparkSession)
    left = (rows.where("account_id is not null and transaction_ts is not null and amount is not null")
            .select(F.struct("account_id", F.lit("").alias("since")).alias("stretch"), "transaction_id",
                    epoch_micros(F.col("transaction_ts")).alias("us"), "amount").checkpoint())
    levels = []
    while not levels or not levels[-1].isEmpty():
        if levels:
            after = F.struct("us", "transaction_id") >= F.struct("shift_us", "shift_id")
            since = F.when(after, F.col("shift_id")).otherwise(F.col("stretch.since"))
            left = join_per_key(left, levels[-1].select("stretch", "shift_id", "shift_us"), "stretch").select(
                F.struct("stretch.account_id", since.alias("since")).alias("stretch"), "transaction_id", "us", "amount").checkpoint()
        levels.append(strongest_splits(left, min_side).where(F.col("strength") >= threshold).checkpoint())
    return reduce(DataFrame.union, levels).select(
        "stretch.account_id", "shift_id", from_epoch_micros(F.col("shift_us")).alias("shifted_at"), "strength", "mean_before", "mean_after")
