"""Physical-plan properties that matter at scale."""

from __future__ import annotations

import re

import pytest

from ledgerlens.operators import  exploration, history, quality, risk
from ledgerlens.plans import jobs
from ledgerlens.sources.ledger import load_transactions, read_corrections
from tests.conftest import data_root


@pytest.fixture(scope="module")
def tx(spark):
    # plans are inspected, so no earlier test's cached copy may stand in for the scan
    spark.catalog.clearCache()
    return load_transactions(spark, f"{data_root()}/sf0.01/bank_transactions.parquet")


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_risk_by_segment_is_one_scan_without_join(tx):
    p = plan(risk.risk_by_segment(tx))
    assert p.count("FileScan") == 1 or p.count("Scan parquet") == 1
    assert "Join" not in p


def test_top_k_has_no_global_sort(tx):
    p = plan(risk.risk_scores(tx))
    assert "TakeOrderedAndProject" in p


def test_scan_reads_only_needed_columns(tx):
    df = exploration.amount_summary(tx)
    df.collect()
    p = plan(df)
    read_schema = p[p.index("ReadSchema"):].split("\n")[0] if "ReadSchema" in p else ""
    assert "transaction_amount" in read_schema
    assert "ip_address" not in read_schema and "transaction_date" not in read_schema


def test_sessions_keep_little_in_memory(spark):
    # the ledger's descriptive columns are not carried along, and sessions come from running totals, not from a table of them
    p = plan(jobs.account_sessions(spark, f"{data_root()}/sf0.01"))
    assert "device_id" not in p and "account_balance" not in p
    assert p.index("Window [") < p.index("HashAggregate")


def test_history_drops_repeats_by_plain_columns(spark, tx):
    # a nested record as the key makes each entry of the table in memory larger
    p = plan(history.ledger_history(tx, read_corrections(spark, f"{data_root()}/sf0.01/txn_corrections.parquet")))
    assert any("ip_address#" in keys for keys in re.findall(r" HashAggregate\(keys=\[(.*?)\]", p))


def test_tier_window_sees_monthly_aggregates(tx):
    # the running-total window must sit on per-(account, month) sums, never on raw rows
    p = plan(risk.account_tier_transitions(tx))
    below_window = p[p.index("Window ["):]
    assert below_window.index("HashAggregate") < below_window.index("Scan")


def test_compared_versions_are_short_keys(tx):
    # whole rows as keys would fill the memory of every task that reads the ledger
    aggregates = [line for line in plan(quality.conflicting_duplicates(tx)).split("\n") if "Aggregate(" in line]
    assert aggregates and not any("ip_address" in line for line in aggregates)
