"""Risk reports: score each transaction against two signals and roll up.

Signals (see :class:`RiskRules`): repeated login attempts, and an amount
strictly above a multiple of the account's mean amount, the mean taken over
all the account's rows (the scored row and later rows included).

The per-account mean is a partial aggregate joined back to the rows on
``account_id``. Adaptive execution splits the rows of a very busy account
across tasks at that join, and lets Spark broadcast the account side only
when its measured size allows it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.functions.calendar import month
from ledgerlens.functions.rounding import (
    exact_ratio, exact_ratio_decimal, percentage,
)
from ledgerlens.functions.rules import DEFAULT_RULES, DEFAULT_TIERS, RiskRules, ValueTiers
from ledgerlens.operators.accounts import account_groups, with_account_measures
from ledgerlens.operators.common import join_per_key, literal_rows, null_safe_join

SCORED_COLUMNS = [
    "transaction_id", "account_id", "amount", "avg_spend", "threshold", "deviation",
    "channel", "transaction_ts", "login_attempts", "flag_login", "flag_high_spend",
    "total_risk_flags",
]

RISK_SCORE_COLUMNS = [c for c in SCORED_COLUMNS if c != "threshold"]


def scored_rows(tx: DataFrame, rules: RiskRules = DEFAULT_RULES,
                tiers: ValueTiers = DEFAULT_TIERS) -> DataFrame:
    """Canonical rows with a non-NULL account, each with its account's
    rounded mean and threshold, both flags and their sum.

    Keeps exact decimals (``avg_spend_dec``, ``threshold_dec``) and the
    account's tier for the reports built on top.
    """
    rows = tx.where(F.col("account_id").isNotNull())
    stats = with_account_measures(account_groups(rows), tiers, rules.spend_multiple).select(
        "account_id", "avg_spend_dec", "threshold_dec", "customer_segment")
    j = join_per_key(rows, stats, "account_id")
    flag_login = rules.login_flag(F.col("login_attempts"))
    flag_spend = rules.spend_flag(F.col("amount"), F.col("threshold_dec"))
    return j.select(
        "*",
        flag_login.alias("flag_login"),
        flag_spend.alias("flag_high_spend"),
        (flag_login + flag_spend).alias("total_risk_flags"),
        F.round(F.col("amount") - F.col("avg_spend_dec"), 2).alias("deviation_dec"),
    )


def _public_scored(scored: DataFrame, columns: list[str]) -> DataFrame:
    exprs = {
        "avg_spend": F.col("avg_spend_dec").cast("double").alias("avg_spend"),
        "threshold": F.col("threshold_dec").cast("double").alias("threshold"),
        "deviation": F.col("deviation_dec").cast("double").alias("deviation"),
    }
    return scored.select(*[exprs.get(c, F.col(c)) for c in columns])


def scored_transactions(tx: DataFrame, rules: RiskRules = DEFAULT_RULES) -> DataFrame:
    """Every row with a non-NULL account, scored against both signals."""
    return _public_scored(scored_rows(tx, rules), SCORED_COLUMNS)


def risk_scores(tx: DataFrame, rules: RiskRules = DEFAULT_RULES, min_score: int = 1,
                limit: int | None = 20) -> DataFrame:
    """Highest-risk rows: score descending, deviation descending (NULL last),
    transaction_id ascending. ``limit=None`` returns every qualifying row."""
    s = scored_rows(tx, rules).where(F.col("total_risk_flags") >= min_score)
    ordered = s.orderBy(F.col("total_risk_flags").desc(),
                        F.col("deviation_dec").desc_nulls_last(),
                        F.col("transaction_id").asc())
    if limit is not None:
        ordered = ordered.limit(limit)
    return _public_scored(ordered, RISK_SCORE_COLUMNS)


def spend_deviation(tx: DataFrame, limit: int | None = 20) -> DataFrame:
    """Rows furthest above their account's mean, with their rank in the account.

    deviation = round(amount - unrounded mean, 2); spend_rank = 1 + rows of
    the account with a strictly larger amount (NULL amounts rank last,
    together). The NULL account is a partition of its own.

    The rank is computed only for the rows that are returned: the (at most
    ``limit``) candidates are broadcast and every row of their accounts is
    counted against them, so a huge account never lands in one task. With
    ``limit=None`` the rank comes from a window over per-(account, amount)
    counts, which is bounded by distinct amounts rather than rows.
    """
    groups = account_groups(tx).select("account_id", "total_spend", "amount_count")
    rows = null_safe_join(tx, groups, ["account_id"])
    c = F.col
    dev = rows.select(
        "transaction_id", "account_id", "amount", "transaction_ts",
        exact_ratio(c("total_spend"), c("amount_count"), num_scale=2).alias("customer_avg"),
        exact_ratio(c("amount") * c("amount_count") - c("total_spend"), c("amount_count"),
                    num_scale=2).alias("deviation"),
    )
    if limit is not None:
        top = (dev.orderBy(c("deviation").desc_nulls_last(), c("transaction_id").asc()).limit(limit)
               .withColumn("cid", F.monotonically_increasing_id()))
        cand = F.broadcast(top.select(*[c(x).alias(f"k_{x}") for x in top.columns]))
        # every candidate meets at least its own row: amounts >= its own
        # (or, for a NULL amount, all rows of the account)
        same_account = c("account_id").eqNullSafe(c("k_account_id"))
        reach = (c("amount") >= c("k_amount")) | c("k_amount").isNull()
        larger = F.when(c("k_amount").isNull(), c("amount").isNotNull()).otherwise(c("amount") > c("k_amount"))
        ranked = (tx.select("account_id", "amount").join(cand, same_account & reach, "inner")
                  .groupBy(*[f"k_{x}" for x in top.columns])
                  .agg(F.count_if(larger).alias("larger")))
        out = ranked.select(*[c(f"k_{x}").alias(x) for x in top.columns],
                            (c("larger") + 1).cast("int").alias("spend_rank"))
        out = out.orderBy(c("deviation").desc_nulls_last(), c("transaction_id").asc())
    else:
        per_amount = tx.groupBy("account_id", "amount").agg(F.count(F.lit(1)).alias("n"))
        w = (Window.partitionBy("account_id").orderBy(c("amount").desc_nulls_last())
             .rowsBetween(Window.unboundedPreceding, -1))
        ranks = per_amount.select(
            "account_id", "amount",
            (F.coalesce(F.sum("n").over(w), F.lit(0)) + 1).cast("int").alias("spend_rank"))
        out = null_safe_join(dev, ranks, ["account_id", "amount"], "left")
    return out.select("transaction_id", "account_id", "amount", "transaction_ts",
                      "customer_avg", "deviation", "spend_rank")


def risk_by_segment(tx: DataFrame, tiers: ValueTiers = DEFAULT_TIERS,
                    rules: RiskRules = DEFAULT_RULES) -> DataFrame:
    """Per value tier: customers, mean spend / balance / activity of account
    groups, and how many accounts raised any risk signal.

    One scan and no join: the threshold is constant within an account, so
    "some row fires" is ``max(login_attempts) >= min`` or
    ``max(amount) > threshold``, both already in the account aggregate.
    """
    m = with_account_measures(account_groups(tx), tiers, rules.spend_multiple)
    c = F.col
    flagged = (c("account_id").isNotNull()
               & ((rules.login_flag(c("max_login_attempts")) == 1)
                  | (rules.spend_flag(c("max_amount"), c("threshold_dec")) == 1)))
    m = m.withColumn("flagged", flagged)
    g = m.groupBy(c("customer_segment").alias("segment")).agg(
        F.count("account_id").alias("customers"),
        exact_ratio(F.sum("spend_dec"), F.count("spend_dec"), num_scale=2).alias("avg_total_spend"),
        exact_ratio(F.sum("avg_balance_dec"), F.count("avg_balance_dec"), num_scale=2).alias("avg_balance"),
        exact_ratio(F.sum("transaction_count"), F.count("transaction_count")).alias("avg_transactions"),
        F.count_if(c("flagged")).alias("customers_with_flags"),
    )
    return g.select("segment", "customers", "avg_total_spend", "avg_balance", "avg_transactions",
                    "customers_with_flags",
                    percentage(c("customers_with_flags"), c("customers")).alias("pct_flagged"))


def risk_signal_counts(tx: DataFrame, rules: RiskRules = DEFAULT_RULES) -> DataFrame:
    """Rows and distinct accounts raised by each signal and by both."""
    s = scored_rows(tx, rules)
    c = F.col
    signals = F.filter(F.array(
        F.when(c("flag_login") == 1, F.lit("login_attempts")),
        F.when(c("flag_high_spend") == 1, F.lit("high_spend")),
        F.when(c("total_risk_flags") == 2, F.lit("both")),
    ), lambda x: x.isNotNull())
    counts = (s.where(c("total_risk_flags") >= 1)
              .select("account_id", F.explode(signals).alias("signal"))
              .groupBy("signal")
              .agg(F.count(F.lit(1)).alias("transactions"),
                   F.count_distinct("account_id").alias("accounts")))
    names = literal_rows(tx.sparkSession, [("login_attempts",), ("high_spend",), ("both",)],
                         "signal string")
    return (F.broadcast(names).join(counts, "signal", "left")
            .select("signal",
                    F.coalesce(c("transactions"), F.lit(0)).cast("long").alias("transactions"),
                    F.coalesce(c("accounts"), F.lit(0)).cast("long").alias("accounts")))


def risk_score_distribution(tx: DataFrame, rules: RiskRules = DEFAULT_RULES) -> DataFrame:
    """Rows at each risk score 0, 1 and 2, with their share of scored rows."""
    s = scored_rows(tx, rules)
    counts = s.groupBy("total_risk_flags").agg(F.count(F.lit(1)).alias("n"))
    scores = literal_rows(tx.sparkSession, [(0,), (1,), (2,)], "total_risk_flags int")
    j = F.broadcast(scores).join(counts, "total_risk_flags", "left").select(
        "total_risk_flags", F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("transactions"))
    w = Window.partitionBy()  # exactly three rows
    return j.select("total_risk_flags", "transactions",
                    percentage(F.col("transactions"), F.sum("transactions").over(w)).alias("percentage"))


def priority_cases(tx: DataFrame, rules: RiskRules = DEFAULT_RULES) -> DataFrame:
    """Every row raising both signals, with amount / rounded account mean."""
    s = scored_rows(tx, rules).where(F.col("total_risk_flags") == 2)
    c = F.col
    out = s.select(
        "transaction_id", "account_id", "amount",
        c("avg_spend_dec").cast("double").alias("avg_spend"),
        exact_ratio(c("amount"), c("avg_spend_dec"), num_scale=2, den_scale=2).alias("spend_multiple"),
        "channel", "transaction_ts", "login_attempts",
    )
    return out.orderBy(c("login_attempts").desc(), c("spend_multiple").desc(),
                       c("transaction_id").asc())


def flagged_accounts(tx: DataFrame, rules: RiskRules = DEFAULT_RULES,
                     tiers: ValueTiers = DEFAULT_TIERS) -> DataFrame:
    """Case list: accounts with any flagged row, signal counts, top score, tier."""
    s = scored_rows(tx, rules, tiers).where(F.col("total_risk_flags") >= 1)
    return s.groupBy("account_id").agg(
        F.count(F.lit(1)).alias("flagged_transactions"),
        F.sum("flag_login").cast("long").alias("login_flags"),
        F.sum("flag_high_spend").cast("long").alias("high_spend_flags"),
        F.max("total_risk_flags").cast("int").alias("max_score"),
        F.first("customer_segment").alias("customer_segment"),
    )


def channel_risk_rates(tx: DataFrame, rules: RiskRules = DEFAULT_RULES) -> DataFrame:
    """Signal rates per channel."""
    s = scored_rows(tx, rules)
    g = s.groupBy("channel").agg(
        F.count(F.lit(1)).alias("transactions"),
        F.sum("flag_login").cast("long").alias("login_flags"),
        F.sum("flag_high_spend").cast("long").alias("high_spend_flags"),
        F.count_if(F.col("total_risk_flags") >= 1).alias("flagged"),
    )
    return g.select("*", percentage(F.col("flagged"), F.col("transactions")).alias("pct_flagged"))


def risk_by_month(tx: DataFrame, rules: RiskRules = DEFAULT_RULES) -> DataFrame:
    """Monthly flagged rows, both-signal rows and flagged accounts."""
    s = scored_rows(tx, rules)
    c = F.col
    g = s.groupBy(month(c("transaction_ts")).alias("month")).agg(
        F.count(F.lit(1)).alias("transactions"),
        F.count_if(c("total_risk_flags") >= 1).alias("flagged"),
        F.count_if(c("total_risk_flags") == 2).alias("both_flags"),
        F.count_distinct(F.when(c("total_risk_flags") >= 1, c("account_id"))).alias("flagged_accounts"),
    )
    return g.select("*", percentage(c("flagged"), c("transactions")).alias("pct_flagged"))


def account_tier_transitions(tx: DataFrame, tiers: ValueTiers = DEFAULT_TIERS,
                             rules: RiskRules = DEFAULT_RULES) -> DataFrame:
    """Month-over-month movement of accounts between value tiers, with risk.

    An account's tier at the end of a month in which it was active comes
    from its running total value up to that month (the bounds of
    account_segments, over rows with a transaction time). from_tier is the
    tier at the end of its previous active month, NULL in its first one.
    Per (month, from_tier, to_tier): accounts, accounts that raised a risk
    signal in that month (as in the risk reports) and their share, so fast
    climbers can be compared with accounts that stay put.

    Rows are aggregated per (account, month) before any window, so the
    running total sees at most one row per month of an account, however
    many transactions it holds.
    """
    c = F.col
    s = scored_rows(tx, rules, tiers).where(c("transaction_ts").isNotNull())
    per = s.groupBy("account_id", month(c("transaction_ts")).alias("month")).agg(
        F.sum("amount").alias("spend"),
        F.max((c("total_risk_flags") >= 1).cast("int")).alias("flagged"))
    w = Window.partitionBy("account_id").orderBy("month")
    running = F.sum("spend").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    tiered = per.select("account_id", "month", "flagged", tiers.label(running).alias("to_tier"))
    moves = tiered.select("month", "flagged", "to_tier",
                          F.lag("to_tier").over(w).alias("from_tier"))
    g = moves.groupBy("month", "from_tier", "to_tier").agg(
        F.count(F.lit(1)).alias("accounts"),
        F.sum("flagged").cast("long").alias("flagged_accounts"))
    return g.select("month", "from_tier", "to_tier", "accounts", "flagged_accounts",
                    percentage(c("flagged_accounts"), c("accounts")).alias("pct_flagged"))


def stddev_spend_flags(tx: DataFrame, k: float = 2.0) -> DataFrame:
    """Rows more than ``k`` sample standard deviations above their account's
    mean amount (accounts with at least two amounts and a positive spread)."""
    rows = tx.where(F.col("account_id").isNotNull() & F.col("amount").isNotNull())
    stats = rows.groupBy("account_id").agg(
        F.count(F.lit(1)).alias("n"), F.sum("amount").alias("s"),
        F.stddev_samp(F.col("amount").cast("double")).alias("sd"))
    c = F.col
    j = join_per_key(rows, stats.where((c("n") >= 2) & (c("sd") > 0)), "account_id")
    mean = c("s").cast("double") / c("n")
    flagged = j.where(c("amount").cast("double") > mean + F.lit(float(k)) * c("sd"))
    return flagged.select(
        "transaction_id", "account_id", "amount",
        exact_ratio(c("s"), c("n"), num_scale=2).alias("account_mean"),
        F.round(c("sd"), 2).alias("account_stddev"),
        F.round((c("amount").cast("double") - mean) / c("sd"), 4).alias("z_score"),
    )


RISK_CHANGE_COLUMNS = [
    "transaction_id", "account_id", "change", "score_before", "score_after",
    "flag_login_before", "flag_login_after", "flag_high_spend_before", "flag_high_spend_after",
]


def risk_changes(before: DataFrame, after: DataFrame, rules: RiskRules = DEFAULT_RULES) -> DataFrame:
    """Transactions whose risk signals differ between two versions of a ledger.

    Meant for a deduplicated ledger and the same ledger after corrections:
    a corrected amount moves its account's mean, so rows the feed never
    touched can gain or lose the high-spend signal too. Both versions are
    scored in full (one account aggregate each) and matched on
    transaction_id with a full outer join, shuffled on an id that is unique
    on each side. Each version must hold one row per transaction id.

    change is ``deleted`` (flagged before, gone after), ``added`` (flagged
    and new after), ``raised`` / ``lowered`` (score up or down) or
    ``swapped`` (same score, different signals). Rows unflagged in both
    versions are left out.
    """
    c = F.col

    def side(df: DataFrame, suffix: str) -> DataFrame:
        return scored_rows(df, rules).select(
            "transaction_id",
            c("account_id").alias(f"account_{suffix}"),
            c("total_risk_flags").alias(f"score_{suffix}"),
            c("flag_login").alias(f"flag_login_{suffix}"),
            c("flag_high_spend").alias(f"flag_high_spend_{suffix}"))

    j = side(before, "before").join(side(after, "after"), "transaction_id", "full_outer")
    change = (F.when(c("score_after").isNull(), F.lit("deleted"))
              .when(c("score_before").isNull(), F.lit("added"))
              .when(c("score_after") > c("score_before"), F.lit("raised"))
              .when(c("score_after") < c("score_before"), F.lit("lowered"))
              .when((c("flag_login_after") != c("flag_login_before"))
                    | (c("flag_high_spend_after") != c("flag_high_spend_before")), F.lit("swapped")))
    flagged = (F.coalesce(c("score_before"), F.lit(0)) + F.coalesce(c("score_after"), F.lit(0))) > 0
    return (j.where(flagged)
            .select("transaction_id",
                    F.coalesce(c("account_after"), c("account_before")).alias("account_id"),
                    change.alias("change"), "score_before", "score_after",
                    "flag_login_before", "flag_login_after",
                    "flag_high_spend_before", "flag_high_spend_after")
            .where(c("change").isNotNull()))
