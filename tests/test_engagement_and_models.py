"""Engagement reports, forecasts and anomaly scores on small made-up ledgers."""

from datetime import date

from pyspark.sql import functions as F

from ledgerlens.operators import engagement
from ledgerlens.sources.landing import classify_lines

SCHEMA = ("transaction_id string, account_id string, amount decimal(18,2), transaction_ts timestamp_ntz, "
          "transaction_type string, channel string, login_attempts int, account_balance decimal(18,2)")


def ledger(spark, rows):
    """Rows of (account, amount, date text[, channel[, balance]])."""
    made = [(f"T{n}", row[0], row[1], row[2], "Debit", row[3] if len(row) > 3 else "ATM", 1, row[4] if len(row) > 4 else 10)
            for n, row in enumerate(rows)]
    columns = SCHEMA.replace("decimal(18,2)", "double").replace("timestamp_ntz", "string").replace("account_balance double", "account_balance int")
    frame = spark.createDataFrame([(a, b, None if c is None else float(c), *rest) for a, b, c, *rest in made], columns)
    kinds = dict(part.rsplit(" ", 1) for part in SCHEMA.split(", "))
    return frame.select(*[F.col(name).cast(kind).alias(name) for name, kind in kinds.items()])


def test_retention_and_change_drivers(spark):
    tx = ledger(spark, [("A", 10, "2023-01-05"), ("A", 20, "2023-02-05"), ("B", 30, "2023-01-07"), ("C", 40, "2023-02-01")])
    kept = {(r.cohort, r.months_since): (r.active_accounts, r.retention_pct) for r in engagement.account_retention(tx).collect()}
    assert kept == {("2023-01", 0): (2, 100.0), ("2023-01", 1): (1, 50.0), ("2023-02", 0): (1, 100.0)}
    drivers = {r.month: r for r in engagement.monthly_change_drivers(tx).collect()}
    assert drivers["2023-01"].value_effect is None and drivers["2023-01"].idle_weekdays == 21
    assert (drivers["2023-02"].accounts_effect, drivers["2023-02"].frequency_effect, drivers["2023-02"].value_effect) == (0, 0, 20)


def test_engagement_candidates_and_rates(spark):
    rows = [("H", 1000, "2023-01-05", "ATM", 900)] * 5 + [("L", 10, "2023-01-05", "ATM", 900)] * 2 + [("M", 10, "2023-01-05", "ATM", 5)]
    found = engagement.engagement_candidates(ledger(spark, rows)).collect()
    assert [(r.account_id, r.transaction_gap) for r in found] == [("L", 3.0)]
    rates = {r.customer_segment: (r.accounts, r.transactions, r.flagged_per_100) for r in engagement.risk_rate_by_tier(ledger(spark, rows)).collect()}
    assert rates == {"High Value": (1, 5, 0.0), "Low Value": (2, 3, 0.0)}


def test_annual_tiers_allow_for_age(spark):
    tx = ledger(spark, [("A", 1, "2023-01-01"), ("N", 1000, "2023-12-01"), ("A", 1, "2023-12-31")])
    register = spark.createDataFrame([("N", date(2023, 11, 22))], "account_id string, opened_at date")
    found = {r.account_id: (r.observed_days, r.annual_segment, r.customer_segment) for r in engagement.annual_spend_tiers(tx, register).collect()}
    assert found == {"A": (365, "Low Value", "Low Value"), "N": (40, "High Value", "Low Value")}


def test_odd_landing_lines(spark):
    """Deliberately damaged lines: a huge field, empty first fields, doubled line ends."""
    def fields(first: str, count: int) -> str:
        return ",".join([first] + ["1"] * (count - 1))
    lines = [fields("x" * 1_000_000, 12), fields("", 12), fields("", 13), "\r\r", '"a,""b"' + ",1" * 11, '""' * 100_000]
    frame = spark.createDataFrame([("f", n + 2, line) for n, line in enumerate(lines)], "file_name string, line_no long, line string")
    found = [(r.status, r.reason) for r in classify_lines(frame).orderBy("line_no").select("status", "reason").collect()]
    assert found == [("accepted", None), ("rejected", "missing_id"), ("rejected", "field_count"), ("rejected", "field_count"),
                     ("accepted", None), ("rejected", "field_count")]
