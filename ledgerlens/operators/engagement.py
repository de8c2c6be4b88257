"""Who stays active, who could be won for more, and what moves the volume."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.functions.calendar import month
from ledgerlens.functions.rounding import exact_ratio, percentage
from ledgerlens.functions.rules import DEFAULT_RULES, DEFAULT_TIERS, HIGH_VALUE, LOW_VALUE, RiskRules, ValueTiers
from ledgerlens.operators.accounts import account_groups, with_account_measures
from ledgerlens.operators.risk import scored_rows

BEFORE = "2024-01-01 00:00:00"


def _month_number(text: str) -> F.Column:
    return F.substring(text, 1, 4).cast("int") * 12 + F.substring(text, 6, 2).cast("int")


def account_retention(tx: DataFrame, before: str = BEFORE) -> DataFrame:
    """Follow accounts from their first active month: how many are active later on.

    One row per first month (``cohort``) and months since then with any activity,
    over rows before the cutoff.
    """
    c = F.col
    active = (tx.where(c("account_id").isNotNull() & (c("transaction_ts") < F.lit(before).cast("timestamp_ntz")))
              .groupBy("account_id", month(c("transaction_ts")).alias("month")).agg(F.sum("amount").alias("volume")))
    first = active.groupBy("account_id").agg(F.min("month").alias("cohort"))
    sizes = first.groupBy("cohort").agg(F.count(F.lit(1)).alias("cohort_accounts"))
    later = (active.join(first, "account_id")
             .groupBy("cohort", (_month_number("month") - _month_number("cohort")).alias("months_since"))
             .agg(F.count(F.lit(1)).alias("active_accounts"), F.sum("volume").cast("decimal(28,2)").alias("total_volume")))
    return later.join(sizes, "cohort").select(
        "cohort", "months_since", "cohort_accounts", "active_accounts",
        percentage(c("active_accounts"), c("cohort_accounts")).alias("retention_pct"), "total_volume")


def engagement_candidates(tx: DataFrame, tiers: ValueTiers = DEFAULT_TIERS) -> DataFrame:
    """Low-value accounts with balances like high-value ones but far fewer transactions.

    Their mean balance reaches the median of high-value accounts, and they make
    less than half as many transactions as the median high-value account.
    """
    c = F.col
    accounts = with_account_measures(account_groups(tx.where(c("account_id").isNotNull())), tiers)
    # twice the median is exact: the sum of the middle two values
    high = accounts.where(c("customer_segment") == HIGH_VALUE)

    def twice_median(value: str) -> DataFrame:
        counts = high.where(c(value).isNotNull()).groupBy(c(value).alias("value")).agg(F.count(F.lit(1)).alias("n"))
        running = F.sum("n").over(Window.orderBy("value"))
        total = F.sum("n").over(Window.partitionBy())
        middle = counts.select("value", running.alias("upto"), "n", total.alias("total"))
        covers = lambda place: (c("upto") >= place) & (c("upto") - c("n") < place)
        return middle.agg((F.max(F.when(covers(F.floor((c("total") + 1) / 2)), c("value")))
                           + F.max(F.when(covers(F.floor(c("total") / 2) + 1), c("value")))).alias(f"twice_{value}"))

    low = accounts.where((c("customer_segment") == LOW_VALUE) & c("avg_balance_dec").isNotNull())
    return (low.join(F.broadcast(twice_median("avg_balance_dec"))).join(F.broadcast(twice_median("transaction_count")))
            .where((2 * c("avg_balance_dec") >= c("twice_avg_balance_dec"))
                   & (4 * c("transaction_count") < c("twice_transaction_count")))
            .select("account_id", "transaction_count", c("total_spend").cast("decimal(28,2)").alias("total_spend"),
                    c("avg_balance_dec").cast("double").alias("avg_balance"), "last_transaction",
                    (c("twice_transaction_count") / 2 - c("transaction_count")).cast("double").alias("transaction_gap")))


def monthly_change_drivers(tx: DataFrame, before: str = BEFORE) -> DataFrame:
    """Split each month's change in volume into its causes.

    More or fewer accounts, transactions per account, and value per transaction;
    unrounded, the three add up to the change from the month before. Idle weekdays
    show months with missing days.
    """
    c = F.col
    rows = tx.where(c("transaction_ts") < F.lit(before).cast("timestamp_ntz")).withColumn("month", month(c("transaction_ts")))
    # one row per account and month, so that a busy account is summed before it moves
    months = (rows.where(c("amount").isNotNull()).groupBy("month", "account_id")
              .agg(F.count(F.lit(1)).alias("n"), F.sum("amount").alias("v"))
              .groupBy("month").agg(F.count(F.lit(1)).alias("a"), F.sum("n").alias("n"), F.sum("v").cast("decimal(28,2)").alias("v")))
    first_day = F.to_date(F.concat("month", F.lit("-01")))
    weekdays = F.size(F.filter(F.sequence(first_day, F.last_day(first_day)), lambda day: F.weekday(day) < 5))
    active = (rows.where(F.weekday("transaction_ts") < 5).groupBy("month", F.to_date("transaction_ts").alias("day")).count()
              .groupBy("month").agg(F.count(F.lit(1)).alias("days")))
    last = months.select((_month_number("month") + 1).alias("number"), c("a").alias("a0"), c("n").alias("n0"), c("v").alias("v0"))

    def whole(value: F.Column) -> F.Column:
        return value.cast("decimal(38,0)")

    cents, cents0 = whole(c("v") * 100), whole(c("v0") * 100)
    effects = {
        "accounts_effect": (whole(c("a") - c("a0")) * cents0, c("a0")),
        "frequency_effect": (whole(whole(c("n") * c("a0") - c("a") * c("n0")) * cents0), whole(c("a0") * c("n0"))),
        "value_effect": (whole(cents * c("n0")) - whole(c("n") * cents0), c("n0")),
    }
    return (months.withColumn("number", _month_number("month")).join(last, "number", "left").join(active, "month", "left")
            .select("month", c("a").alias("accounts"), c("n").alias("transactions"), c("v").alias("volume"),
                    *[(exact_ratio(whole(top), whole(bottom), scale=0) / 100).alias(name) for name, (top, bottom) in effects.items()],
                    (weekdays - F.coalesce("days", F.lit(0))).cast("int").alias("idle_weekdays")))


def risk_rate_by_tier(tx: DataFrame, rules: RiskRules = DEFAULT_RULES, tiers: ValueTiers = DEFAULT_TIERS) -> DataFrame:
    """Flagged transactions per 100 transactions in each value tier.

    Unlike the share of flagged customers, this doesn't rise merely because
    high-value accounts make more transactions.
    """
    c = F.col
    # one row per account first: its rows may be many, its tier is one
    accounts = scored_rows(tx, rules, tiers).groupBy("customer_segment", "account_id").agg(
        F.count(F.lit(1)).alias("rows"), F.count_if(c("total_risk_flags") >= 1).alias("flagged"),
        F.count_if(c("flag_login") == 1).alias("login"), F.count_if(c("flag_high_spend") == 1).alias("high_spend"))
    totals = accounts.groupBy("customer_segment").agg(
        F.count(F.lit(1)).alias("accounts"), F.sum("rows").alias("transactions"), F.sum("flagged").alias("flagged"),
        F.sum("login").alias("login"), F.sum("high_spend").alias("high_spend"))
    return totals.select(
        "customer_segment", "accounts", "transactions", "flagged",
        exact_ratio(c("transactions"), c("accounts")).alias("transactions_per_account"),
        *[percentage(c(name), c("transactions")).alias(f"{name}_per_100") for name in ("flagged", "login", "high_spend")])


def annual_spend_tiers(tx: DataFrame, register: DataFrame, tiers: ValueTiers = DEFAULT_TIERS) -> DataFrame:
    """Value tiers from spend per year of account age.

    An account is observed from its opening (or the ledger's start, if later) to
    the ledger's end, but never from later than its first transaction. So one
    opened recently isn't undervalued.
    """
    c = F.col
    span = F.broadcast(tx.agg(F.to_date(F.min("transaction_ts")).alias("start"), F.to_date(F.max("transaction_ts")).alias("end")))
    accounts = account_groups(tx.where(c("account_id").isNotNull())).join(register.select("account_id", "opened_at"), "account_id", "left")
    opened = F.greatest("start", F.coalesce("opened_at", "start"))
    since = F.least(opened, F.coalesce(F.to_date("first_transaction"), c("end")))
    days = F.datediff("end", since) + 1
    yearly = c("total_spend").cast("decimal(28,2)") * 365
    label = (F.when(yearly >= tiers.high * c("observed_days"), F.lit(HIGH_VALUE))
             .when(yearly >= tiers.medium * c("observed_days"), tiers.label(F.lit(tiers.medium))).otherwise(F.lit(LOW_VALUE)))
    return accounts.join(span).withColumn("observed_days", days.cast("int")).select(
        "account_id", "opened_at", "observed_days",
        exact_ratio(yearly, c("observed_days"), num_scale=2).alias("annual_spend"),
        label.alias("annual_segment"), tiers.label(c("total_spend")).alias("customer_segment"))


def account_survival(tx: DataFrame, before: str = BEFORE, idle: int = 90, tiers: ValueTiers = DEFAULT_TIERS) -> DataFrame:
    """Per value tier: the share of accounts still active so many days after their first transaction.

    An account is lost if its last transaction lies more than ``idle`` days before the
    latest of all, over rows before the cutoff. The lifetime of the others is only known
    to be at least what it is so far, so they count as at risk up to then, and never
    as lost. One row per tier and lifetime at which an account was lost.
    """
    c = F.col
    day = F.when(c("transaction_ts") < F.lit(before).cast("timestamp_ntz"), F.to_date("transaction_ts"))
    spans = (tx.where(c("account_id").isNotNull()).groupBy("account_id")
             .agg(tiers.label(F.sum("amount")).alias("customer_segment"), F.min(day).alias("first_day"), F.max(day).alias("last_day"))
             .where(c("first_day").isNotNull())
             .groupBy("customer_segment", F.date_diff("last_day", "first_day").alias("days"), "last_day").agg(F.count("*").alias("accounts")))
    latest = spans.agg(F.max("last_day")).scalar()
    lives = (spans.withColumn("is_lost", F.date_diff(latest, "last_day") > idle).groupBy("customer_segment", "days")
             .agg(F.sum("accounts").alias("accounts"), F.sum(F.when(c("is_lost"), c("accounts")).otherwise(0)).alias("lost")))
    tier = Window.partitionBy("customer_segment")
    lives = lives.withColumn("at_risk", F.sum("accounts").over(tier.orderBy(F.desc("days")))).where("lost > 0")
    return lives.select("customer_segment", "days", "at_risk", "lost",
                        F.product(1 - c("lost") / c("at_risk")).over(tier.orderBy("days")).alias("survival"))
