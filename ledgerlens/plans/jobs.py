"""Runnable jobs over a folder of ledger tables.

Every function takes a session and the folder holding
``bank_transactions.parquet`` (and, for some jobs, ``landing_lines.parquet``
and ``txn_corrections.parquet``) and returns the report as a DataFrame.
Jobs whose purpose is to maintain a stored table write it under the
session's storage folder (see :mod:`ledgerlens.session`) and return the
stored rows.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.functions.calendar import month
from ledgerlens.operators import (
    accounts, agreement, approximate, balances, behaviour, charges, corrections, engagement, exploration, exposure, history, learning, patterns,
    proximity, quality, restatements, risk, segmentation, shifts,
)
from ledgerlens.plans import incremental
from ledgerlens.session import ensure_checkpoint_dir, table_path
from ledgerlens.sources import landing
from ledgerlens.sources.ledger import (
    load_transactions as _load, read_corrections, read_landing_lines, read_raw_transactions,
)
from ledgerlens.sources.merged_table import merge_table, read_merged
from ledgerlens.sources.sinks import store_table
from ledgerlens.streaming import burst_alerts, ledger_stream

LEDGER = "bank_transactions.parquet"
LANDING = "landing_lines.parquet"
CORRECTIONS = "txn_corrections.parquet"
REGISTER = "accounts.parquet"


def _raw(spark: SparkSession, folder: str) -> DataFrame:
    return read_raw_transactions(spark, f"{folder}/{LEDGER}")


def _tx(spark: SparkSession, folder: str) -> DataFrame:
    return _load(spark, f"{folder}/{LEDGER}")


def _dedup(spark: SparkSession, folder: str, *columns: str) -> DataFrame:
    """One current version per transaction, with all columns unless some are named."""
    return quality.deduplicate_transactions(_tx(spark, folder), columns=columns or quality.VERSION_ORDER)


def _lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_landing_lines(spark, f"{folder}/{LANDING}")


def _corrections(spark: SparkSession, folder: str) -> DataFrame:
    return read_corrections(spark, f"{folder}/{CORRECTIONS}")


# ---- stored tables -------------------------------------------------------

def load_transactions(spark: SparkSession, folder: str) -> DataFrame:
    """Normalise the raw ledger and store the canonical transactions table."""
    return store_table(_tx(spark, folder), table_path(spark, "transactions", folder))


def account_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Build and store the shared per-account profile."""
    return store_table(accounts.account_profile(_tx(spark, folder)),
                       table_path(spark, "account_profile", folder))


def deduplicate_transactions(spark: SparkSession, folder: str) -> DataFrame:
    """Store one current version per transaction id."""
    return store_table(_dedup(spark, folder), table_path(spark, "deduplicated_transactions", folder))


def scored_transactions(spark: SparkSession, folder: str) -> DataFrame:
    """Score every transaction and store the scored table."""
    return store_table(risk.scored_transactions(_tx(spark, folder)),
                       table_path(spark, "scored_transactions", folder))


def validate_transactions(spark: SparkSession, folder: str) -> DataFrame:
    """Split the ledger into a quarantine of rule breakers (with their rule
    codes) and a clean table; return the quarantined rows."""
    flagged = quality.issue_codes(_tx(spark, folder))
    store_table(flagged.where(F.size("issues") == 0).drop("issues"),
                table_path(spark, "clean_transactions", folder))
    q = store_table(flagged.where(F.size("issues") > 0),
                    table_path(spark, "transaction_quarantine", folder))
    return q.select("transaction_id", "received_at", "issues")


def ingest_landing_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Parse landed export lines: store accepted rows as canonical
    transactions and rejected lines in a quarantine table."""
    ensure_checkpoint_dir(spark)
    classified = landing.classify_lines(_lines(spark, folder)).checkpoint(eager=True)
    store_table(landing.landing_quarantine(classified), table_path(spark, "landing_quarantine", folder))
    return store_table(landing.ingest_landing_lines(classified),
                       table_path(spark, "landed_transactions", folder))


def _merged_by_month(rows: DataFrame, path: str) -> DataFrame:
    merge_table(rows, path, "transaction_id", month(F.col("transaction_ts")))
    return read_merged(rows, path, "transaction_id")


def apply_corrections(spark: SparkSession, folder: str) -> DataFrame:
    """Merge the corrections feed into the stored ledger: update and delete its
    transactions. Only months with a change are written; the same feed again
    changes nothing."""
    merged = corrections.apply_corrections(_dedup(spark, folder), _corrections(spark, folder))
    return _merged_by_month(merged, table_path(spark, "corrected_transactions", folder))


def consolidated_ledger(spark: SparkSession, folder: str) -> DataFrame:
    """Store one current ledger from delivered records, landed exports and
    corrections, and the landed lines that could not be read."""
    ensure_checkpoint_dir(spark)
    classified = landing.classify_lines(_lines(spark, folder)).checkpoint(eager=True)
    store_table(landing.landing_quarantine(classified), table_path(spark, "consolidation_quarantine", folder))
    merged = restatements.consolidated_ledger(
        _dedup(spark, folder), landing.ingest_landing_lines(classified), _corrections(spark, folder))
    return _merged_by_month(merged, table_path(spark, "consolidated_transactions", folder))


def balance_consistency(spark: SparkSession, folder: str) -> DataFrame:
    """Store the pairs of transactions whose balances contradict them; count them per account."""
    ensure_checkpoint_dir(spark)
    pairs = balances.balance_pairs(_dedup(spark, folder)).checkpoint(eager=True)
    store_table(balances.conflicting_pairs(pairs), table_path(spark, "balance_conflicts", folder))
    return balances.balance_consistency(pairs)


def incremental_transaction_load(spark: SparkSession, folder: str) -> DataFrame:
    """Load what has landed since the last run into a stored table."""
    table_dir = table_path(spark, "incremental_transactions", folder)
    incremental.run_incremental_load(spark, _raw(spark, folder), table_dir)
    return incremental.read_loaded_table(spark, table_dir)


def stream_transactions_to_table(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the raw ledger into the stored deduplicated table."""
    d = table_path(spark, "ledger_stream", folder)
    ledger_stream.run_ledger_stream(spark, folder, d, file_glob=LEDGER)
    return ledger_stream.streamed_table(spark, d)


def live_account_segments(spark: SparkSession, folder: str) -> DataFrame:
    """Running account totals and tiers, kept from the ledger stream."""
    d = table_path(spark, "live_account_totals", folder)
    ledger_stream.stream_account_totals(spark, folder, d, file_glob=LEDGER)
    return ledger_stream.live_account_segments(spark, d)


def streaming_daily_channel_volume(spark: SparkSession, folder: str) -> DataFrame:
    """Running daily per-channel volumes, kept from the ledger stream."""
    d = table_path(spark, "live_daily_volume", folder)
    ledger_stream.stream_daily_volume(spark, folder, d, file_glob=LEDGER)
    return ledger_stream.daily_channel_volume(spark, d)


def streaming_burst_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """One alert per burst of an account's transactions, kept from the ledger stream."""
    d = table_path(spark, "burst_alerts", folder)
    burst_alerts.run_burst_alert_stream(spark, folder, d, file_glob=LEDGER)
    return burst_alerts.burst_alerts(spark, d)


def streaming_risk_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Store the account profile, then score the ledger stream against it."""
    account_profile(spark, folder)
    d = table_path(spark, "risk_alerts", folder)
    ledger_stream.run_risk_alert_stream(
        spark, folder, table_path(spark, "account_profile", folder), d, file_glob=LEDGER)
    return ledger_stream.stored_alerts(spark, d)


# ---- reports -------------------------------------------------------------

def transaction_count(spark: SparkSession, folder: str) -> DataFrame:
    return exploration.transaction_count(_raw(spark, folder))

def column_profile(spark: SparkSession, folder: str) -> DataFrame:
    return exploration.column_profile(_tx(spark, folder))

def duplicate_transactions(spark: SparkSession, folder: str) -> DataFrame:
    return exploration.duplicate_transactions(_raw(spark, folder))

def date_range(spark: SparkSession, folder: str) -> DataFrame:
    return exploration.date_range(_tx(spark, folder))

def type_breakdown(spark: SparkSession, folder: str) -> DataFrame:
    return exploration.type_breakdown(_tx(spark, folder))

def channel_breakdown(spark: SparkSession, folder: str) -> DataFrame:
    return exploration.channel_breakdown(_tx(spark, folder))

def occupation_distribution(spark: SparkSession, folder: str) -> DataFrame:
    return exploration.occupation_distribution(_tx(spark, folder))

def amount_summary(spark: SparkSession, folder: str) -> DataFrame:
    return exploration.amount_summary(_tx(spark, folder))

def top_accounts(spark: SparkSession, folder: str) -> DataFrame:
    return exploration.top_accounts(_tx(spark, folder))

def dataset_overview(spark: SparkSession, folder: str) -> DataFrame:
    return exploration.dataset_overview(_tx(spark, folder))

def login_attempt_distribution(spark: SparkSession, folder: str) -> DataFrame:
    return exploration.login_attempt_distribution(_tx(spark, folder))

def merchant_summary(spark: SparkSession, folder: str) -> DataFrame:
    return exploration.merchant_summary(_tx(spark, folder))


def account_segments(spark: SparkSession, folder: str) -> DataFrame:
    return segmentation.account_segments(_tx(spark, folder))

def segment_distribution(spark: SparkSession, folder: str) -> DataFrame:
    return segmentation.segment_distribution(_tx(spark, folder))

def occupation_profile(spark: SparkSession, folder: str) -> DataFrame:
    return segmentation.occupation_profile(_tx(spark, folder))

def segment_by_occupation(spark: SparkSession, folder: str) -> DataFrame:
    return segmentation.segment_by_occupation(_tx(spark, folder))

def segment_profile(spark: SparkSession, folder: str) -> DataFrame:
    return segmentation.segment_profile(_tx(spark, folder))

def monthly_segment_volume(spark: SparkSession, folder: str) -> DataFrame:
    return segmentation.monthly_segment_volume(_tx(spark, folder))

def segment_channel_mix(spark: SparkSession, folder: str) -> DataFrame:
    return segmentation.segment_channel_mix(_tx(spark, folder))


def monthly_trend(spark: SparkSession, folder: str) -> DataFrame:
    return patterns.monthly_trend(_tx(spark, folder))

def weekday_distribution(spark: SparkSession, folder: str) -> DataFrame:
    return patterns.weekday_distribution(_tx(spark, folder))

def monthly_channel_volume(spark: SparkSession, folder: str) -> DataFrame:
    return patterns.monthly_channel_volume(_tx(spark, folder))

def channel_type_stats(spark: SparkSession, folder: str) -> DataFrame:
    return patterns.channel_type_stats(_tx(spark, folder))

def active_accounts(spark: SparkSession, folder: str) -> DataFrame:
    return patterns.active_accounts(_tx(spark, folder))

def weekday_coverage(spark: SparkSession, folder: str) -> DataFrame:
    return patterns.weekday_coverage(_tx(spark, folder))

def month_completeness(spark: SparkSession, folder: str) -> DataFrame:
    return patterns.month_completeness(_tx(spark, folder))

def monthly_outliers(spark: SparkSession, folder: str) -> DataFrame:
    return patterns.monthly_outliers(_tx(spark, folder))

def monthly_channel_share(spark: SparkSession, folder: str) -> DataFrame:
    return patterns.monthly_channel_share(_tx(spark, folder))

def monthly_channel_outliers(spark: SparkSession, folder: str) -> DataFrame:
    return patterns.monthly_channel_outliers(_tx(spark, folder))

def daily_volume(spark: SparkSession, folder: str) -> DataFrame:
    return patterns.daily_volume(_tx(spark, folder))


def spend_deviation(spark: SparkSession, folder: str) -> DataFrame:
    return risk.spend_deviation(_tx(spark, folder))

def risk_scores(spark: SparkSession, folder: str) -> DataFrame:
    return risk.risk_scores(_tx(spark, folder))

def risk_by_segment(spark: SparkSession, folder: str) -> DataFrame:
    return risk.risk_by_segment(_tx(spark, folder))

def risk_signal_counts(spark: SparkSession, folder: str) -> DataFrame:
    return risk.risk_signal_counts(_tx(spark, folder))

def risk_score_distribution(spark: SparkSession, folder: str) -> DataFrame:
    return risk.risk_score_distribution(_tx(spark, folder))

def priority_cases(spark: SparkSession, folder: str) -> DataFrame:
    return risk.priority_cases(_tx(spark, folder))

def flagged_accounts(spark: SparkSession, folder: str) -> DataFrame:
    return risk.flagged_accounts(_tx(spark, folder))

def channel_risk_rates(spark: SparkSession, folder: str) -> DataFrame:
    return risk.channel_risk_rates(_tx(spark, folder))

def risk_by_month(spark: SparkSession, folder: str) -> DataFrame:
    return risk.risk_by_month(_tx(spark, folder))

def stddev_spend_flags(spark: SparkSession, folder: str) -> DataFrame:
    return risk.stddev_spend_flags(_tx(spark, folder))

def corrected_risk_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Risk signals that the corrections feed changes: the deduplicated ledger
    scored before and after the feed is merged into it."""
    dedup = _dedup(spark, folder)
    return risk.risk_changes(dedup, corrections.apply_corrections(dedup, _corrections(spark, folder)))

def account_tier_transitions(spark: SparkSession, folder: str) -> DataFrame:
    return risk.account_tier_transitions(_tx(spark, folder))


def conflicting_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    return quality.conflicting_duplicates(_tx(spark, folder))

def validation_summary(spark: SparkSession, folder: str) -> DataFrame:
    return quality.validation_summary(_tx(spark, folder))

def late_arrivals(spark: SparkSession, folder: str) -> DataFrame:
    return quality.late_arrivals(_tx(spark, folder))

def arrival_delay_distribution(spark: SparkSession, folder: str) -> DataFrame:
    return quality.arrival_delay_distribution(_tx(spark, folder))

def occupation_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    return quality.occupation_conflicts(_tx(spark, folder))

def occupation_labels(spark: SparkSession, folder: str) -> DataFrame:
    return quality.occupation_labels(_tx(spark, folder))


def orphan_corrections(spark: SparkSession, folder: str) -> DataFrame:
    return corrections.orphan_corrections(_corrections(spark, folder), _raw(spark, folder))

def correction_summary(spark: SparkSession, folder: str) -> DataFrame:
    return corrections.correction_summary(_corrections(spark, folder), _raw(spark, folder))


def landing_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    return landing.landing_quarantine(_lines(spark, folder))

def landing_file_summary(spark: SparkSession, folder: str) -> DataFrame:
    return landing.landing_file_summary(_lines(spark, folder))


def account_sessions(spark: SparkSession, folder: str) -> DataFrame:
    return behaviour.account_sessions(_dedup(spark, folder, "account_id", "transaction_ts", "amount", "channel"))

def account_velocity(spark: SparkSession, folder: str) -> DataFrame:
    return behaviour.account_velocity(_dedup(spark, folder, "account_id", "transaction_ts", "amount"))

def trailing_spend_flags(spark: SparkSession, folder: str) -> DataFrame:
    return behaviour.trailing_spend_flags(_dedup(spark, folder, "account_id", "transaction_ts", "amount"))

def shared_devices(spark: SparkSession, folder: str) -> DataFrame:
    return behaviour.shared_devices(_tx(spark, folder))

def device_change_signals(spark: SparkSession, folder: str) -> DataFrame:
    return behaviour.device_change_signals(_dedup(spark, folder))

def account_link_groups(spark: SparkSession, folder: str) -> DataFrame:
    return behaviour.account_link_groups(_tx(spark, folder))


def approx_monthly_accounts(spark: SparkSession, folder: str) -> DataFrame:
    return approximate.approx_monthly_accounts(_tx(spark, folder))

def approx_amount_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    return approximate.approx_amount_quantiles(_tx(spark, folder))

def approx_heavy_merchants(spark: SparkSession, folder: str) -> DataFrame:
    return approximate.approx_heavy_merchants(_tx(spark, folder))


def account_clusters(spark: SparkSession, folder: str) -> DataFrame:
    return learning.account_clusters(_tx(spark, folder))

def spend_anomaly_model(spark: SparkSession, folder: str) -> DataFrame:
    return learning.spend_anomaly_model(_tx(spark, folder))

def monthly_volume_forecast(spark: SparkSession, folder: str) -> DataFrame:
    return learning.monthly_volume_forecast(_tx(spark, folder))

def account_retention(spark: SparkSession, folder: str) -> DataFrame:
    return engagement.account_retention(_tx(spark, folder))

def engagement_candidates(spark: SparkSession, folder: str) -> DataFrame:
    return engagement.engagement_candidates(_tx(spark, folder))

def monthly_change_drivers(spark: SparkSession, folder: str) -> DataFrame:
    return engagement.monthly_change_drivers(_tx(spark, folder))

def risk_rate_by_tier(spark: SparkSession, folder: str) -> DataFrame:
    return engagement.risk_rate_by_tier(_tx(spark, folder))

def annual_spend_tiers(spark: SparkSession, folder: str) -> DataFrame:
    return engagement.annual_spend_tiers(_tx(spark, folder), spark.read.parquet(f"{folder}/{REGISTER}"))


def common_purchase_points(spark: SparkSession, folder: str) -> DataFrame:
    return exposure.common_purchase_points(_tx(spark, folder))

def customer_portfolios(spark: SparkSession, folder: str) -> DataFrame:
    return exposure.customer_portfolios(_tx(spark, folder), spark.read.parquet(f"{folder}/{REGISTER}"))

def month_close_restatements(spark: SparkSession, folder: str) -> DataFrame:
    return restatements.month_close_restatements(_tx(spark, folder), _corrections(spark, folder))


def ledger_history(spark: SparkSession, folder: str) -> DataFrame:
    """Store every version of every transaction with the period it was valid."""
    return store_table(history.ledger_history(_tx(spark, folder), _corrections(spark, folder)), table_path(spark, "ledger_history", folder))

def account_risk_proximity(spark: SparkSession, folder: str) -> DataFrame:
    return proximity.account_risk_proximity(_tx(spark, folder))

def risk_rule_agreement(spark: SparkSession, folder: str) -> DataFrame:
    return agreement.risk_rule_agreement(_tx(spark, folder))

def risk_rule_effectiveness(spark: SparkSession, folder: str) -> DataFrame:
    return agreement.risk_rule_effectiveness(_tx(spark, folder), _corrections(spark, folder))

def probable_double_charges(spark: SparkSession, folder: str) -> DataFrame:
    return charges.probable_double_charges(corrections.apply_corrections(_dedup(spark, folder), _corrections(spark, folder)))

def card_testing_cases(spark: SparkSession, folder: str) -> DataFrame:
    return charges.card_testing_cases(_tx(spark, folder))

def spending_level_shifts(spark: SparkSession, folder: str) -> DataFrame:
    return shifts.spending_level_shifts(_dedup(spark, folder, "account_id", "transaction_ts", "amount"))

def account_survival(spark: SparkSession, folder: str) -> DataFrame:
    return engagement.account_survival(_tx(spark, folder))

def daily_volume_anomalies(spark: SparkSession, folder: str) -> DataFrame:
    return patterns.daily_volume_anomalies(_tx(spark, folder))

def annualised_projection(spark: SparkSession, folder: str) -> DataFrame:
    return patterns.annualised_projection(_tx(spark, folder))


# ---- publishing ----------------------------------------------------------

# The analyses that ``publish_reports`` stores, each over canonical rows.
PUBLISHED_REPORTS = {
    "transaction_count": exploration.transaction_count,
    "column_profile": exploration.column_profile,
    "duplicate_transactions": exploration.duplicate_transactions,
    "date_range": exploration.date_range,
    "type_breakdown": exploration.type_breakdown,
    "channel_breakdown": exploration.channel_breakdown,
    "occupation_distribution": exploration.occupation_distribution,
    "amount_summary": exploration.amount_summary,
    "top_accounts": exploration.top_accounts,
    "account_segments": segmentation.account_segments,
    "segment_distribution": segmentation.segment_distribution,
    "occupation_profile": segmentation.occupation_profile,
    "segment_by_occupation": segmentation.segment_by_occupation,
    "occupation_conflicts": quality.occupation_conflicts,
    "segment_profile": segmentation.segment_profile,
    "monthly_trend": patterns.monthly_trend,
    "weekday_distribution": patterns.weekday_distribution,
    "monthly_channel_volume": patterns.monthly_channel_volume,
    "channel_type_stats": patterns.channel_type_stats,
    "active_accounts": patterns.active_accounts,
    "spend_deviation": risk.spend_deviation,
    "risk_scores": risk.risk_scores,
    "risk_by_segment": risk.risk_by_segment,
}


def published_report(spark: SparkSession, name: str) -> DataFrame:
    """A published report, by its name. It is a plain Parquet table."""
    return spark.read.parquet(table_path(spark, f"reports/{name}"))


def publish_reports(spark: SparkSession, folder: str, parallel: int = 4) -> DataFrame:
    """Run the standard reports and store each as a table named after it.

    The raw ledger is read once. All reports are worked out before the first one is
    stored, so a report that fails leaves every table as it was. ``parallel`` of
    them run at a time, so that small ones share the cluster. Returns a manifest
    of report names and row counts.
    """
    ensure_checkpoint_dir(spark)
    canonical = _tx(spark, folder).checkpoint()
    with ThreadPoolExecutor(max_workers=max(1, parallel)) as pool:
        results = dict(pool.map(lambda report: (report[0], report[1](canonical).checkpoint()), PUBLISHED_REPORTS.items()))
        manifest = list(pool.map(lambda name: (name, store_table(results[name], table_path(spark, f"reports/{name}")).count()), results))
    return spark.createDataFrame(manifest, "report_name string, row_count bigint")
