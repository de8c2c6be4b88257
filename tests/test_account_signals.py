"""New-device signals, tier transitions and correction-driven risk changes,
each against a plain Python computation over the same rows."""

from __future__ import annotations

from collections import defaultdict
from decimal import ROUND_HALF_UP, Decimal

import pytest
from pyspark.sql import functions as F

from ledgerlens.operators import corrections, quality, risk
from ledgerlens.sources.ledger import load_transactions, read_corrections
from tests.conftest import data_root

CENT = Decimal("0.01")


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request):
    return f"{data_root()}/{request.param}"


@pytest.fixture(scope="module")
def tx(spark, folder):
    return load_transactions(spark, f"{folder}/bank_transactions.parquet").cache()


def _records(df):
    return [r.asDict() for r in df.collect()]


def _thresholds(rows):
    """Account -> threshold: three times the mean amount, rounded half up to cents."""
    sums, counts = defaultdict(Decimal), defaultdict(int)
    for r in rows:
        if r["account_id"] is not None and r["amount"] is not None:
            sums[r["account_id"]] += r["amount"]
            counts[r["account_id"]] += 1
    return {a: (sums[a] * 3 / counts[a]).quantize(CENT, rounding=ROUND_HALF_UP) for a in counts}


def _flags(rows):
    """transaction_id -> (account, login flag, high-spend flag); ids must be unique."""
    limits = _thresholds(rows)
    out = {}
    for r in rows:
        if r["account_id"] is None:
            continue
        login = int(r["login_attempts"] is not None and r["login_attempts"] >= 3)
        limit = limits.get(r["account_id"])
        spend = int(r["amount"] is not None and limit is not None and r["amount"] > limit)
        out[r["transaction_id"]] = (r["account_id"], login, spend)
    return out


def test_tier_transitions_match_brute_force(tx):
    rows = _records(tx)
    flags = defaultdict(int)
    limits = _thresholds(rows)
    spend = defaultdict(lambda: None)
    for r in rows:
        if r["account_id"] is None or r["transaction_ts"] is None:
            continue
        key = (r["account_id"], r["transaction_ts"].strftime("%Y-%m"))
        login = r["login_attempts"] is not None and r["login_attempts"] >= 3
        limit = limits.get(r["account_id"])
        high = r["amount"] is not None and limit is not None and r["amount"] > limit
        flags[key] = max(flags[key], int(login or high))
        if r["amount"] is not None:
            spend[key] = (spend[key] or Decimal(0)) + r["amount"]
        else:
            spend[key] = spend[key]

    def tier(total):
        if total is not None and total >= 3000:
            return "High Value"
        if total is not None and total >= 1500:
            return "Medium Value"
        return "Low Value"

    months = defaultdict(list)
    for (a, m) in spend:
        months[a].append(m)
    cells = defaultdict(lambda: [0, 0])
    for a, ms in months.items():
        running, previous = None, None
        for m in sorted(ms):
            if spend[(a, m)] is not None:
                running = (running or Decimal(0)) + spend[(a, m)]
            now = tier(running)
            cell = cells[(m, previous, now)]
            cell[0] += 1
            cell[1] += flags[(a, m)]
            previous = now
    want = {k: (n, f, float((Decimal(100 * f) / n).quantize(CENT, rounding=ROUND_HALF_UP)))
            for k, (n, f) in cells.items()}
    got = {(r.month, r.from_tier, r.to_tier): (r.accounts, r.flagged_accounts, r.pct_flagged)
           for r in risk.account_tier_transitions(tx).collect()}
    assert got == want


def test_every_account_enters_once(tx):
    transitions = risk.account_tier_transitions(tx)
    entered = sum(r.accounts for r in transitions.where(F.col("from_tier").isNull()).collect())
    accounts = tx.where(F.col("account_id").isNotNull() & F.col("transaction_ts").isNotNull()) \
        .select("account_id").distinct().count()
    assert entered == accounts


def test_risk_changes_match_brute_force(spark, tx, folder):
    dedup = quality.deduplicate_transactions(tx).cache()
    corrected = corrections.apply_corrections(dedup, read_corrections(spark, f"{folder}/txn_corrections.parquet")).cache()
    before, after = _flags(_records(dedup)), _flags(_records(corrected))
    want = set()
    for t in set(before) | set(after):
        b, a = before.get(t), after.get(t)
        sb = None if b is None else b[1] + b[2]
        sa = None if a is None else a[1] + a[2]
        if (sb or 0) + (sa or 0) == 0:
            continue
        if a is None:
            change = "deleted"
        elif b is None:
            change = "added"
        elif sa > sb:
            change = "raised"
        elif sa < sb:
            change = "lowered"
        elif a[1:] != b[1:]:
            change = "swapped"
        else:
            continue
        want.add((t, (a or b)[0], change, sb, sa))
    got = {(r.transaction_id, r.account_id, r.change, r.score_before, r.score_after)
           for r in risk.risk_changes(dedup, corrected).collect()}
    assert got == want
    assert got, "the corrections feed changes some risk signals"


def test_risk_changes_small_case(spark):
    # made-up ledger versions: t4 loses its high-spend signal, t5 trades its login
    # signal for a high-spend one, t6 is deleted and t7 only exists afterwards
    schema = "transaction_id string, account_id string, amount int, login_attempts int"

    def ledger(rows):
        return spark.createDataFrame(rows, schema).selectExpr(
            "transaction_id", "account_id", "cast(amount as decimal(18,2)) as amount", "login_attempts",
            "cast(null as decimal(18,2)) as account_balance",
            "cast('2023-01-01 00:00:00' as timestamp_ntz) as transaction_ts")

    common = [("t1", "A", 10, 1), ("t2", "A", 10, 1), ("t3", "A", 10, 1),
              ("b1", "B", 1, 1), ("b2", "B", 1, 1), ("b3", "B", 1, 1)]
    before = ledger(common + [("t4", "A", 100, 1), ("t5", "B", 5, 5), ("t6", "A", 10, 4)])
    after = ledger(common + [("t4", "A", 30, 1), ("t5", "B", 20, 1), ("t7", "C", 1, 3)])
    got = {(r.transaction_id, r.change, r.score_before, r.score_after)
           for r in risk.risk_changes(before, after).collect()}
    assert got == {("t4", "lowered", 1, 0), ("t5", "swapped", 1, 1),
                   ("t6", "deleted", 1, None), ("t7", "added", None, 1)}
