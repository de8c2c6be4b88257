"""Hand-made canonical rows pinning down thresholds, rounding, ties and NULLs."""

from __future__ import annotations

from datetime import datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from ledgerlens.functions.labels import parse_transaction_time
from ledgerlens.operators import exploration, patterns, quality, risk, segmentation
from ledgerlens.schema import CANONICAL_TRANSACTIONS


def _ts(text):
    return datetime.fromisoformat(text) if text else None


def _row(tid, acc, amt, ts, typ, ch, login, bal, occ):
    return (tid, acc, Decimal(amt) if amt else None, _ts(ts), typ, ch, login,
            Decimal(bal) if bal else None, occ, None, None, None, datetime(2024, 2, 1))


# Made-up ledger rows for the test, one edge case or boundary each.
EDGE_ROWS = [
    _row("T01", "A", "1000.00", "2023-01-01 09:00:00", "Debit", "ATM", 1, "100.00", "Doctor"),
    _row("T02", "A", "2000.00", "2023-01-02 09:00:00", "Credit", "Branch", 1, "300.00", "Student"),
    _row("T03", "B", "1500.00", "2023-02-06 09:00:00", "Debit", "Online", 3, "500.00", "Engineer"),
    _row("T04", "C", "1499.99", "2023-12-31 23:59:59", "Debit", "ATM", 2, "900.00", "Retired"),
    _row("T05", "D", "10.00", "2023-03-06 09:00:00", "Debit", "ATM", 1, "100.00", "Doctor"),
    _row("T06", "D", "10.00", "2023-03-07 09:00:00", "Debit", "ATM", 1, "100.00", "Doctor"),
    _row("T07", "D", "10.00", "2023-03-08 09:00:00", "Debit", "ATM", 1, "100.00", "Doctor"),
    _row("T08", "D", "100.00", "2023-03-09 09:00:00", "Debit", "Online", 5, "100.00", "Doctor"),
    _row("T09", "E", "10.00", "2023-04-03 09:00:00", "Debit", "Branch", 1, "200.00", "Student"),
    _row("T10", "E", "10.00", "2023-04-04 09:00:00", "Debit", "Branch", 1, "200.00", "Student"),
    _row("T11", "E", "10.00", "2023-04-05 09:00:00", "Debit", "Branch", 1, "200.00", "Student"),
    _row("T12", "E", "90.00", "2023-04-06 09:00:00", "Debit", "Branch", 1, "200.00", "Student"),
    _row("T13", "F", "10.00", "2023-05-01 09:00:00", "Debit", "Online", 1, "300.00", "Retired"),
    _row("T14", "F", "10.01", "2023-05-02 09:00:00", "Credit", "Online", 3, "300.00", "Retired"),
    _row("T15", "G", None, None, None, None, None, None, None),
    _row("T16", None, "50.00", "2024-01-01 00:00:00", "Debit", "ATM", 4, "400.00", "Engineer"),
    _row("T17", "H", "20.00", "2023-06-05 09:00:00", "Debit", "ATM", 1, "500.00", "Engineer"),
    _row("T17", "H", "20.00", "2023-06-05 09:00:00", "Debit", "ATM", 1, "500.00", "Engineer"),
    _row("T18", "H", "5.00", "2023-06-06 09:00:00", "Debit", "ATM", 1, "500.00", "Engineer"),
]


@pytest.fixture(scope="module")
def edge(spark):
    return spark.createDataFrame(EDGE_ROWS, CANONICAL_TRANSACTIONS)


def test_duplicates_are_reported(edge):
    rows = exploration.duplicate_transactions(edge).collect()
    assert [(r.transaction_id, r.occurrences) for r in rows] == [("T17", 2)]


def test_amount_summary_divides_by_non_null_amounts(edge):
    r = exploration.amount_summary(edge).first()
    assert (r.min_amount, r.max_amount, r.avg_amount, r.total_volume) == (5.0, 2000.0, 353.61, 6365.0)


def test_tier_bounds_are_inclusive(edge):
    tiers = {r.account_id: r.customer_segment for r in segmentation.account_segments(edge).collect()}
    assert tiers["A"] == "High Value" and tiers["B"] == "Medium Value"
    assert tiers["C"] == "Low Value" and tiers["G"] == "Low Value"


def test_segment_distribution_counts_null_account_group(edge):
    got = {r.customer_segment: (r.customer_count, r.percentage)
           for r in segmentation.segment_distribution(edge).collect()}
    assert got == {"Low Value": (7, 77.78), "Medium Value": (1, 11.11), "High Value": (1, 11.11)}


def test_segment_by_occupation_uses_per_label_totals(edge):
    got = {(r.occupation, r.customer_segment): r.customer_count
           for r in segmentation.segment_by_occupation(edge).collect()}
    assert got[("Doctor", "Low Value")] >= 1 and got[("Student", "Medium Value")] >= 1
    assert not any(seg == "High Value" for (_, seg) in got)


def test_occupation_conflicts_counts_distinct_labels(edge):
    rows = quality.occupation_conflicts(edge).collect()
    assert [(r.account_id, r.occupation_count) for r in rows] == [("A", 2)]


def test_segment_profile_is_mean_of_account_means(edge):
    low = [r for r in segmentation.segment_profile(edge).collect() if r.customer_segment == "Low Value"][0]
    assert (low.customer_count, low.avg_spend, low.avg_balance, low.avg_transactions) == (7, 310.83, 400.0, 2.29)


def test_monthly_trend_has_no_cutoff(edge):
    months = [r.month for r in patterns.monthly_trend(edge).collect()]
    assert len(months) == 9 and "2024-01" in months and None in months


def test_weekday_distribution_lists_only_active_days(edge):
    days = [r.day_of_week for r in patterns.weekday_distribution(edge).collect()]
    assert days == [None, "Sunday", "Monday", "Tuesday", "Wednesday", "Thursday"]


def test_monthly_channel_volume_cutoff_is_strict(edge):
    total = sum(r.transaction_count for r in patterns.monthly_channel_volume(edge).collect())
    assert total == 17


def test_spend_deviation_rank_and_unrounded_mean(edge):
    rows = risk.spend_deviation(edge, limit=None).collect()
    by_id = {}
    for r in rows:
        by_id.setdefault(r.transaction_id, []).append(r)
    assert sorted(r.spend_rank for r in rows if r.account_id == "H") == [1, 1, 3]
    assert by_id["T13"][0].deviation == -0.01 and by_id["T14"][0].deviation == 0.01
    assert "T16" in by_id


def test_spend_deviation_top_rows_match_full_ranking(edge):
    full = {(r.transaction_id, r.spend_rank) for r in risk.spend_deviation(edge, limit=None).collect()}
    top = risk.spend_deviation(edge, limit=5).collect()
    assert len(top) == 5 and all((r.transaction_id, r.spend_rank) in full for r in top)


def test_risk_scores_order_and_strict_threshold(edge):
    rows = risk.risk_scores(edge).collect()
    assert [(r.transaction_id, r.total_risk_flags, r.deviation) for r in rows] == [
        ("T08", 2, 67.5), ("T03", 1, 0.0), ("T14", 1, 0.0)]


def test_risk_by_segment_ignores_null_account_in_counts(edge):
    got = {r.segment: (r.customers_with_flags, r.customers, r.pct_flagged)
           for r in risk.risk_by_segment(edge).collect()}
    assert got["High Value"][:2] == (0, 1)
    assert got["Medium Value"][:2] == (1, 1)
    assert got["Low Value"] == (2, 6, 33.33)


def test_risk_by_segment_null_account_alone(spark):
    only = spark.createDataFrame([r for r in EDGE_ROWS if r[0] == "T16"], CANONICAL_TRANSACTIONS)
    r = risk.risk_by_segment(only).collect()
    assert len(r) == 1
    assert (r[0].segment, r[0].customers, r[0].avg_total_spend, r[0].pct_flagged) == ("Low Value", 0, 50.0, None)


def test_empty_input(spark):
    empty = spark.createDataFrame([], CANONICAL_TRANSACTIONS)
    assert exploration.transaction_count(empty).first()[0] == 0
    assert tuple(exploration.date_range(empty).first()) == (None, None)
    assert tuple(exploration.amount_summary(empty).first()) == (None, None, None, None)
    assert exploration.column_profile(empty).count() == 13
    assert patterns.weekday_coverage(empty).count() == 7
    assert quality.validation_summary(empty).count() == 7
    assert risk.risk_score_distribution(empty).count() == 3
    assert risk.risk_by_segment(empty).count() == 0


def test_results_survive_repartitioning(edge):
    a = sorted(map(tuple, risk.risk_by_segment(edge).collect()))
    b = sorted(map(tuple, risk.risk_by_segment(edge.repartition(7)).collect()))
    assert a == b


@pytest.mark.parametrize("text, want", [
    ("2023-01-01", datetime(2023, 1, 1)),
    (" 2023-01-01 10:11:12 ", datetime(2023, 1, 1, 10, 11, 12)),
    ("2023-01-01T10:11:12", datetime(2023, 1, 1, 10, 11, 12)),
    ("2023-01-01\n", None),
    ("2023-01-01 10:11:12\n", None),
    ("2023-02-30", None),
    ("2023-01-01 24:00:00", None),
    ("12023-01-01", None),
    ("2023-1-01", None),
    ("2023-01-01 10:11", None),
    ("2023-01-01 10:11:12.5", None),
    ("2023/01/01", None),
    ("", None),
    (None, None),
])
def test_transaction_time_layouts(spark, text, want):
    df = spark.createDataFrame([(text,)], "s string")
    assert df.select(parse_transaction_time(F.col("s")).alias("ts")).first().ts == want


def test_conflicting_versions_differ_in_any_column_but_arrival(spark):
    # Made-up rows: the same value in another column, times a microsecond apart, and a mere resend.
    plain = ("A", Decimal("1.00"), datetime(2024, 1, 1), "Debit", "ATM", 1, None, None, None)
    moment = (*plain[:2], datetime(2024, 1, 1, 0, 0, 0, 1), *plain[3:])
    early, late = datetime(2024, 2, 1), datetime(2024, 2, 2)
    rows = [("moved", *plain, "x", None, early), ("moved", *plain, None, "x", early),
            ("moment", *plain, "x", "y", early), ("moment", *moment, "x", "y", early), ("moment", *moment, "x", "y", late),
            ("resent", *plain, "x", "y", early), ("resent", *plain, "x", "y", late)]
    found = quality.conflicting_duplicates(spark.createDataFrame(rows, CANONICAL_TRANSACTIONS)).collect()
    assert {tuple(r) for r in found} == {("moved", 2, 2, Decimal("0.00")), ("moment", 3, 2, Decimal("0.00"))}
