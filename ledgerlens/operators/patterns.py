"""Activity patterns over time and channel.

Monthly reports group by a 'yyyy-MM' text month; windows used on top of
monthly aggregates are partitioned by channel or over at most one row per
month, so they never see raw rows.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.functions.calendar import WEEKDAY_NAMES, month, name_of_weekday
from ledgerlens.functions.rounding import exact_ratio, money, percentage
from ledgerlens.operators.accounts import account_groups
from ledgerlens.operators.common import literal_rows

DEFAULT_CUTOFF = "2024-01-01 00:00:00"


def _before(tx: DataFrame, before: str | None) -> DataFrame:
    ts = F.col("transaction_ts")
    if before is None:
        return tx.where(ts.isNotNull())
    return tx.where(ts < F.lit(before).cast("timestamp_ntz"))


def monthly_trend(tx: DataFrame, before: str | None = None) -> DataFrame:
    """Rows, volume and mean amount per month; no cutoff unless given."""
    if before is not None:
        tx = _before(tx, before)
    g = tx.groupBy(month(F.col("transaction_ts")).alias("month")).agg(
        F.count(F.lit(1)).alias("transaction_count"),
        F.sum("amount").alias("s"), F.count("amount").alias("n"))
    return g.select("month", "transaction_count", money(F.col("s")).alias("total_volume"),
                    exact_ratio(F.col("s"), F.col("n"), num_scale=2).alias("avg_transaction")
                    ).orderBy(F.col("month").asc_nulls_first())


def weekday_distribution(tx: DataFrame) -> DataFrame:
    """Rows and mean amount per weekday (Sunday first); idle days absent."""
    ts = F.col("transaction_ts")
    g = tx.groupBy(F.dayofweek(ts).alias("dow")).agg(
        F.count(F.lit(1)).alias("transaction_count"),
        F.sum("amount").alias("s"), F.count("amount").alias("n"))
    return g.orderBy(F.col("dow").asc_nulls_first()).select(
        name_of_weekday(F.col("dow")).alias("day_of_week"), "transaction_count",
        exact_ratio(F.col("s"), F.col("n"), num_scale=2).alias("avg_transaction"))


def monthly_channel_volume(tx: DataFrame, before: str | None = DEFAULT_CUTOFF) -> DataFrame:
    """Rows and volume per (month, channel) strictly before the cutoff."""
    g = _before(tx, before).groupBy(month(F.col("transaction_ts")).alias("month"), "channel").agg(
        F.count(F.lit(1)).alias("transaction_count"), F.sum("amount").alias("s"))
    return g.select("month", "channel", "transaction_count",
                    money(F.col("s")).alias("total_volume"))


def channel_type_stats(tx: DataFrame) -> DataFrame:
    """Count, mean, smallest and largest amount per (channel, type)."""
    g = tx.groupBy("channel", "transaction_type").agg(
        F.count(F.lit(1)).alias("count"), F.sum("amount").alias("s"),
        F.count("amount").alias("n"), F.min("amount").alias("mn"), F.max("amount").alias("mx"))
    return g.select("channel", "transaction_type", "count",
                    exact_ratio(F.col("s"), F.col("n"), num_scale=2).alias("avg_amount"),
                    money(F.col("mn")).alias("min_amount"), money(F.col("mx")).alias("max_amount"))


def active_accounts(tx: DataFrame, min_transactions: int = 8, limit: int | None = 15) -> DataFrame:
    """Accounts with at least ``min_transactions`` rows, busiest first."""
    g = account_groups(tx).where(F.col("transaction_count") >= min_transactions)
    out = g.select("account_id", "transaction_count", "first_transaction", "last_transaction",
                   exact_ratio(F.col("total_spend"), F.col("amount_count"),
                               num_scale=2).alias("avg_transaction")
                   ).orderBy(F.col("transaction_count").desc(), F.col("account_id").asc_nulls_first())
    return out.limit(limit) if limit is not None else out


def weekday_coverage(tx: DataFrame) -> DataFrame:
    """All seven weekdays with row counts and shares; idle days show 0."""
    counts = (tx.where(F.col("transaction_ts").isNotNull())
              .groupBy(F.dayofweek("transaction_ts").alias("weekday_no"))
              .agg(F.count(F.lit(1)).alias("n")))
    days = literal_rows(tx.sparkSession, [(i + 1, n) for i, n in enumerate(WEEKDAY_NAMES)],
                        "weekday_no int, day_of_week string")
    j = F.broadcast(days).join(counts, "weekday_no", "left").select(
        "weekday_no", "day_of_week", F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("transactions"))
    w = Window.partitionBy()  # exactly seven rows
    return j.select("*", percentage(F.col("transactions"),
                                    F.sum("transactions").over(w)).alias("pct_of_dated"))


def month_completeness(tx: DataFrame, min_coverage: float = 0.5) -> DataFrame:
    """Per month: active days against calendar days, and whether the month is
    complete enough (share of active days at least ``min_coverage``)."""
    ts = F.col("transaction_ts")
    g = tx.where(ts.isNotNull()).groupBy(month(ts).alias("month")).agg(
        F.count(F.lit(1)).alias("transactions"),
        F.count_distinct(F.to_date(ts)).alias("active_days"),
        F.dayofmonth(F.last_day(F.min(ts))).alias("calendar_days"))
    threshold = F.lit(Decimal(str(min_coverage))) * F.col("calendar_days")
    return g.select("month", "transactions", "active_days",
                    F.col("calendar_days").cast("int").alias("calendar_days"),
                    exact_ratio(F.col("active_days"), F.col("calendar_days"), scale=4).alias("coverage"),
                    (F.col("active_days") >= threshold).alias("complete"))


def gap_from_others(value: Column, partition: list[str], value_scale: int = 0) -> Column:
    """``100 * (value - mean of the other rows' values) / that mean``, rounded
    to 2 decimals, over a window ``partition``. NULL when there is no other
    non-NULL value or their mean is zero."""
    w = Window.partitionBy(*partition)
    total = F.sum(value).over(w)
    others = F.count(value).over(w) - 1
    rest = total - value
    num = (value * others - rest) * F.lit(100)
    return F.when(others > 0, exact_ratio(num, rest, scale=2, num_scale=value_scale,
                                          den_scale=value_scale))


def _ranked_months(g: DataFrame, partition: list[str]) -> list[Column]:
    w = Window.partitionBy(*partition)
    return [
        F.rank().over(w.orderBy(F.col("transactions").desc())).cast("int").alias("count_rank"),
        F.rank().over(w.orderBy(F.col("s").desc_nulls_last())).cast("int").alias("volume_rank"),
    ]


def monthly_outliers(tx: DataFrame, before: str | None = DEFAULT_CUTOFF) -> DataFrame:
    """Months before the cutoff ranked by rows, volume and mean amount, with
    each month's % gap from the mean of the other months."""
    g = _before(tx, before).groupBy(month(F.col("transaction_ts")).alias("month")).agg(
        F.count(F.lit(1)).alias("transactions"), F.sum("amount").alias("s"),
        F.count("amount").alias("n"))
    g = g.withColumn("mean", F.try_divide(F.col("s"), F.col("n")))
    w = Window.partitionBy()  # one row per month
    return g.select(
        "month", "transactions", money(F.col("s")).alias("total_volume"),
        exact_ratio(F.col("s"), F.col("n"), num_scale=2).alias("avg_transaction"),
        *_ranked_months(g, []),
        F.rank().over(w.orderBy(F.col("mean").desc_nulls_last())).cast("int").alias("avg_rank"),
        gap_from_others(F.col("transactions"), []).alias("count_gap_pct"),
        gap_from_others(F.col("s"), [], value_scale=2).alias("volume_gap_pct"),
    )


def monthly_channel_share(tx: DataFrame, before: str | None = DEFAULT_CUTOFF) -> DataFrame:
    """Each channel's share of its month's rows."""
    v = monthly_channel_volume(tx, before)
    w = Window.partitionBy("month")  # at most one row per channel
    return v.select("month", "channel", "transaction_count",
                    percentage(F.col("transaction_count"),
                               F.sum("transaction_count").over(w)).alias("share_pct"))


def monthly_channel_outliers(tx: DataFrame, before: str | None = DEFAULT_CUTOFF) -> DataFrame:
    """Within each channel, months ranked by rows and volume, with gaps from
    the channel's other months."""
    g = _before(tx, before).groupBy("channel", month(F.col("transaction_ts")).alias("month")).agg(
        F.count(F.lit(1)).alias("transactions"), F.sum("amount").alias("s"))
    return g.select(
        "channel", "month", "transactions", money(F.col("s")).alias("total_volume"),
        *_ranked_months(g, ["channel"]),
        gap_from_others(F.col("transactions"), ["channel"]).alias("count_gap_pct"),
        gap_from_others(F.col("s"), ["channel"], value_scale=2).alias("volume_gap_pct"),
    )


def daily_volume(tx: DataFrame) -> DataFrame:
    """Per calendar day: rows, rounded volume, active accounts, debit share."""
    ts = F.col("transaction_ts")
    g = tx.where(ts.isNotNull()).groupBy(F.to_date(ts).alias("day")).agg(
        F.count(F.lit(1)).alias("transactions"), F.sum("amount").alias("s"),
        F.count_distinct("account_id").alias("accounts"),
        F.count_if(F.col("transaction_type") == "Debit").alias("debits"))
    return g.select("day", "transactions", money(F.col("s")).alias("total_volume"), "accounts",
                    percentage(F.col("debits"), F.col("transactions")).alias("debit_share_pct"))


def _median(values: Column) -> Column:
    """Median of an array of numbers; the mean of the middle two if their number is even."""
    ranked, size = F.array_sort(values), F.size(values)
    return (F.get(ranked, F.floor((size - 1) / 2)) + F.get(ranked, F.floor(size / 2))) / 2


def daily_volume_anomalies(tx: DataFrame, before: str = DEFAULT_CUTOFF, threshold: float = 3) -> DataFrame:
    """Days with far more or fewer transactions than the same weekday in the weeks around them.

    Each channel, and all together ('All'), is held against its own counts up to four
    weeks before and after. Their median is expected. The spread that a score is
    measured in comes from their distances to it, and is at least what chance gives.
    Idle days count as zero. Windows see one row per channel and date.
    """
    c = F.col
    counts = _before(tx, before).groupBy("channel", F.to_date("transaction_ts").alias("day")).agg(F.count("*").alias("n"))
    counts = counts.select("day", "n", F.explode(F.array(F.struct("channel"), F.struct(F.lit("All").alias("channel")))).alias("series"))
    counts = counts.groupBy("series", "day").agg(F.sum("n").alias("n"))
    everywhere = Window.partitionBy()
    series = (counts.withColumn("first", F.min("day").over(everywhere)).withColumn("last", F.max("day").over(everywhere))
              .groupBy("series", "first", "last").agg(F.map_from_entries(F.collect_list(F.struct("day", "n"))).alias("found")))
    days = series.select("series", "found", F.explode(F.sequence("first", "last")).alias("day")).select(
        "series", "day", F.coalesce(F.try_element_at("found", c("day")), F.lit(0)).alias("transactions"))
    in_time = Window.partitionBy("series").orderBy("day")
    near = F.array_compact(F.array(*[F.lag("transactions", 7 * weeks).over(in_time) for weeks in (-4, -3, -2, -1, 1, 2, 3, 4)]))
    expected = days.withColumn("near", near).where(F.size("near") > 0).withColumn("expected", _median(c("near")))
    distances = F.transform("near", lambda count: F.abs(count - c("expected")))
    spread = F.greatest(F.lit(1.0), F.sqrt("expected"), 1.4826 * _median(distances))
    return (expected.withColumn("score", (c("transactions") - c("expected")) / spread).where(F.abs("score") > threshold)
            .select("day", "series.channel", "transactions", "expected", "score"))


def annualised_projection(tx: DataFrame, before: str = DEFAULT_CUTOFF, exclude: tuple[str, ...] = ("2023-04",)) -> DataFrame:
    """A year's transactions and volume per channel, and for all ('All'), carried on from the months before the cutoff.

    Months in ``exclude``, whose figures nobody could explain, are left out; the last
    column shows the volume with them.
    """
    c = F.col
    months = (_before(tx, before).groupBy("channel", month(c("transaction_ts")).alias("month"))
              .agg(F.count("*").alias("n"), F.sum("amount").alias("volume"))
              .withColumn("used", ~c("month").isin(list(exclude))))
    everywhere = Window.partitionBy()  # over one row per channel and month

    def number(taken: Column) -> Column:
        return F.size(F.collect_set(F.when(taken, c("month"))).over(everywhere))

    months = months.withColumn("months_used", number(c("used"))).withColumn("all_months", number(F.lit(True)))
    series = F.explode(F.array(F.struct("channel"), F.struct(F.lit("All").alias("channel")))).alias("series")
    totals = months.select("*", series).groupBy("series", "months_used", "all_months").agg(
        F.sum(F.when(c("used"), c("n"))).alias("n"), F.sum(F.when(c("used"), c("volume"))).alias("volume"), F.sum("volume").alias("all_volume"))
    return totals.where("n > 0").select(
        "series.channel", "months_used", exact_ratio(12 * c("n"), c("months_used")).alias("projected_transactions"),
        exact_ratio(12 * c("volume"), c("months_used"), num_scale=2).alias("projected_volume"),
        exact_ratio(12 * c("all_volume"), c("all_months"), num_scale=2).alias("volume_with_excluded"))
