"""Risk across accounts: shared places before a first signal, and customers with several accounts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions.rounding import exact_ratio, percentage
from ledgerlens.functions.rules import DEFAULT_RULES, DEFAULT_TIERS, RiskRules, ValueTiers
from ledgerlens.operators.accounts import account_groups, with_account_measures
from ledgerlens.operators.common import join_per_key
from ledgerlens.operators.risk import scored_rows


def common_purchase_points(tx: DataFrame, window_days: int = 30, rules: RiskRules = DEFAULT_RULES) -> DataFrame:
    """Merchants that accounts used shortly before their first risk signal.

    An account is exposed at a merchant it visited in the ``window_days`` before
    its first flagged transaction. ``lift`` compares the exposed share of the
    merchant's customers with that of all accounts; well above 1, card or login
    data may have been stolen there.
    """
    c = F.col
    alerts = (scored_rows(tx, rules).where((c("total_risk_flags") >= 1) & c("transaction_ts").isNotNull())
              .groupBy("account_id").agg(F.min("transaction_ts").alias("alert")))
    visits = tx.select("account_id", "merchant_id", "transaction_ts").dropna()
    before_alert = ((c("transaction_ts") < c("alert"))
                    & (c("transaction_ts") >= c("alert") - F.make_dt_interval(F.lit(window_days))))
    met = (join_per_key(visits, alerts, "account_id", "left").groupBy("merchant_id", "account_id")
           .agg(F.max(F.coalesce(before_alert, F.lit(False))).alias("exposed")))
    merchants = met.groupBy("merchant_id").agg(
        F.count(F.lit(1)).alias("customers"), F.count_if("exposed").alias("exposed_accounts")).where("exposed_accounts > 0")
    everyone = met.groupBy("account_id").agg(F.max("exposed").alias("exposed")).agg(
        F.count(F.lit(1)).alias("all_accounts"), F.count_if("exposed").alias("all_exposed"))  # a single row
    whole = "decimal(19,0)"
    return (merchants.withColumn("one", F.lit(1)).join(F.broadcast(everyone.withColumn("one", F.lit(1))), "one")
            .select("merchant_id", "customers", "exposed_accounts",
                    percentage(c("exposed_accounts"), c("customers")).alias("exposed_pct"),
                    exact_ratio(c("exposed_accounts").cast(whole) * c("all_accounts").cast(whole),
                                c("customers").cast(whole) * c("all_exposed").cast(whole), scale=4).alias("lift")))


def customer_portfolios(tx: DataFrame, register: DataFrame, tiers: ValueTiers = DEFAULT_TIERS,
                        rules: RiskRules = DEFAULT_RULES) -> DataFrame:
    """Every registered customer's accounts taken together.

    ``undervalued`` customers reach a higher value tier with all their accounts
    than with any single one. Accounts without a customer, or missing from
    ``register``, count for nobody.
    """
    c = F.col
    measured = with_account_measures(account_groups(tx.where(c("account_id").isNotNull())), tiers, rules.spend_multiple)
    # An account has a flagged row if its largest values raise a signal.
    signals = rules.login_flag(c("max_login_attempts")) + rules.spend_flag(c("max_amount"), c("threshold_dec"))
    per_account = measured.select("account_id", "transaction_count", "total_spend", (signals > 0).alias("flagged"))
    owned = (register.where(c("customer_id").isNotNull()).select("customer_id", "account_id")
             .join(per_account, "account_id", "left"))
    totals = owned.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("accounts"), F.count("transaction_count").alias("active_accounts"),
        F.coalesce(F.sum("transaction_count"), F.lit(0)).alias("transactions"),
        F.sum("total_spend").cast("decimal(28,2)").alias("total_spend"),
        F.max("total_spend").alias("top_spend"), F.count_if("flagged").alias("flagged_accounts"))
    labelled = totals.withColumn("customer_segment", tiers.label(c("total_spend"))).withColumn(
        "top_account_segment", F.when(c("active_accounts") > 0, tiers.label(c("top_spend"))))
    higher = (c("customer_segment") != c("top_account_segment")) & (c("total_spend") > c("top_spend"))
    return labelled.select(
        "customer_id", "accounts", "active_accounts", "transactions", "total_spend", "customer_segment",
        "top_account_segment", F.coalesce(higher, F.lit(False)).alias("undervalued"), "flagged_accounts")
