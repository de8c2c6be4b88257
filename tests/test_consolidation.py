"""The ledger built from all feeds, and month-close figures, on small made-up feeds."""

from __future__ import annotations

from datetime import datetime
from decimal import Decimal

from ledgerlens.operators import corrections, quality, restatements
from ledgerlens.plans import jobs
from ledgerlens.schema import CANONICAL_NAMES
from tests.conftest import data_root, rows_of

FIELDS = ("transaction_id string, account_id string, amount decimal(18,2), transaction_ts timestamp_ntz, "
          "transaction_type string, channel string, login_attempts int, account_balance decimal(18,2), "
          "occupation string, merchant_id string, device_id string, ip_address string")
CORRECTIONS = ("correction_id string, transaction_id string, op string, changed_at timestamp_ntz, "
               "transaction_amount double, transaction_type string, channel string, customer_occupation string")


def row(number, amount, day, *more):
    return (number, "A", Decimal(amount), datetime(*day), "Debit", "ATM", 1, None, None, None, None, None, *more)


def delivered(spark, *rows):
    """Rows of (id, amount, day, day received)."""
    return spark.createDataFrame([row(*r[:3], datetime(*r[3])) for r in rows], FIELDS + ", received_at timestamp_ntz")


def corrected(spark, *rows):
    """Rows of (id of correction, id, operation, day, new amount)."""
    return spark.createDataFrame([(a, b, op, datetime(*day), new, None, None, None) for a, b, op, day, new in rows], CORRECTIONS)


def test_landed_lines_fill_gaps_and_are_corrected(spark):
    ledger = delivered(spark, ("T1", 10, (2023, 1, 1), (2023, 1, 1)))
    landed = spark.createDataFrame(
        [row("T1", 99, (2023, 1, 1), "b.csv", 2), row("T2", 20, (2023, 1, 2), "a.csv", 9), row("T2", 21, (2023, 1, 2), "b.csv", 3),
         row("T3", 30, (2023, 1, 3), "b.csv", 4), row("T4", 40, (2023, 1, 4), "b.csv", 5)],
        FIELDS + ", file_name string, line_no long")
    changes = corrected(spark, ("C1", "T3", "delete", (2023, 2, 1), None), ("C2", "T4", "update", (2023, 2, 1), 41.0),
                        ("C3", "T9", "update", (2023, 2, 1), 1.0))
    found = restatements.consolidated_ledger(ledger, landed, changes)
    assert {(r.transaction_id, int(r.amount), r.source, r.corrections_applied) for r in found.collect()} == {
        ("T1", 10, "ledger", 0), ("T2", 21, "landing", 0), ("T4", 41, "landing", 1)}


def test_delivered_part_equals_the_corrected_ledger(spark):
    folder = f"{data_root()}/sf0.01"
    whole = jobs.consolidated_ledger(spark, folder)
    plain = corrections.apply_corrections(jobs.deduplicate_transactions(spark, folder),
                                          spark.read.parquet(f"{folder}/txn_corrections.parquet"))
    assert whole.columns == [*CANONICAL_NAMES, "source", "corrections_applied", "last_changed_at"]
    ledger = whole.where("source = 'ledger'").drop("source")
    assert rows_of([tuple(r) for r in ledger.collect()]) == rows_of([tuple(r) for r in plain.collect()])
    assert whole.count() == whole.select("transaction_id").distinct().count() > ledger.count()


def test_month_close_counts_only_what_had_arrived(spark):
    ledger = delivered(
        spark,
        ("T1", 10, (2023, 1, 5), (2023, 1, 5)), ("T1", 12, (2023, 1, 5), (2023, 2, 1)),  # new amount at the moment of closing
        ("T2", 20, (2023, 1, 6), (2023, 1, 6)), ("T2", 20, (2023, 2, 6), (2023, 2, 7)),  # moved to February
        ("T3", 30, (2023, 1, 7), (2023, 3, 1)),  # late
        ("T4", 40, (2023, 1, 8), (2023, 1, 8)))  # deleted later
    changes = corrected(spark, ("C1", "T4", "delete", (2023, 2, 3), None))
    found = {r.month: tuple(int(x) for x in r[1:]) for r in restatements.month_close_restatements(ledger, changes).collect()}
    assert found == {"2023-01": (3, 2, 70, 42, 1, 2, 1), "2023-02": (1, 1, 20, 20, 0, 0, 0)}


def test_empty_feeds_give_empty_results(spark):
    ledger, changes = delivered(spark), corrected(spark)
    assert restatements.month_close_restatements(ledger, changes).isEmpty()
    assert quality.deduplicate_transactions(ledger).isEmpty()
