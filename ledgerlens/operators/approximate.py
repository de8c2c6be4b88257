"""Approximate reports: mergeable sketches for figures that would otherwise
need a shuffle of every distinct value.

Each sketch is built per partition, merged in the shuffle and read once per
group, so memory per group is fixed by the sketch size, not the data size.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions.calendar import month

# HLL sketch size (log2 of buckets); 2^14 buckets give about 0.8% relative
# standard error, and the sketch is exact while it still lists its entries.
HLL_LG_K = 14


def approx_monthly_accounts(tx: DataFrame, lg_k: int = HLL_LG_K) -> DataFrame:
    """Per month: exact rows and an HLL estimate of distinct accounts."""
    rows = tx.where(F.col("account_id").isNotNull())
    g = rows.groupBy(month(F.col("transaction_ts")).alias("month")).agg(
        F.count(F.lit(1)).alias("transactions"),
        F.hll_sketch_agg("account_id", lg_k).alias("sketch"))
    return g.select("month", "transactions",
                    F.hll_sketch_estimate("sketch").cast("double").alias("approx_accounts"))


def approx_amount_quantiles(tx: DataFrame, accuracy: int = 1000) -> DataFrame:
    """Per channel: exact row count and approximate 50th, 90th and 99th
    percentile amounts. Each quantile is an actual amount whose rank is
    within ``1/accuracy`` of the row count of the exact rank."""
    rows = tx.where(F.col("amount").isNotNull())
    g = rows.groupBy("channel").agg(
        F.count(F.lit(1)).alias("transactions"),
        F.percentile_approx("amount", [0.5, 0.9, 0.99], accuracy).alias("q"))
    return g.select("channel", "transactions",
                    *[F.col("q")[i].cast("decimal(18,2)").alias(name)
                      for i, name in enumerate(["p50", "p90", "p99"])])


def approx_heavy_merchants(tx: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Merchants carrying at least ``min_share`` of rows, from one pass with a
    frequent-items sketch.

    The sketch tracks enough items that its count error stays below 0.03 x
    ``min_share`` of all rows, and keeps every item whose share could reach
    0.9 x ``min_share``; a merchant is reported when its estimated share is
    at least 0.95 x ``min_share``. So every merchant at or above the share is
    returned, none below 0.9 x the share is, and each estimate is within a
    small fraction of a percentage point.
    """
    rows = tx.where(F.col("merchant_id").isNotNull())
    k = int(math.ceil(1.0 / (0.9 * min_share))) + 1
    tracked = max(10_000, int(math.ceil(3.5 / (0.03 * min_share))))
    g = rows.agg(F.count(F.lit(1)).alias("n"),
                 F.expr(f"approx_top_k(merchant_id, {k}, {tracked})").alias("top"))
    items = g.select("n", F.explode("top").alias("t"))
    est = items.select(F.col("t.item").alias("merchant_id"),
                       (F.col("t.count") / F.col("n")).alias("share"))
    return (est.where(F.col("share") >= F.lit(0.95 * min_share))
            .select("merchant_id", (F.col("share") * 100).alias("est_share_pct")))
