"""Double charges, card tests, spending levels, bursts in the stream, survival, daily volume and rule quality, each against a plain computation."""

from __future__ import annotations

import random
import shutil
import statistics
import tempfile
import time
from collections import Counter, defaultdict
from datetime import datetime, timedelta
from decimal import ROUND_HALF_UP, Decimal
from math import sqrt

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from ledgerlens.operators import  charges, engagement, patterns, quality, shifts
from ledgerlens.schema import CANONICAL_TRANSACTIONS
from ledgerlens.sources.ledger import load_transactions
from tests.conftest import data_root, rows_of

START = datetime(2023, 5, 1)


def ledger(spark, rows: list[dict]):
    """Canonical rows with the given values, and ordinary ones elsewhere. All are made up for the tests."""
    usual = dict.fromkeys(CANONICAL_TRANSACTIONS.names) | {"transaction_type": "Debit", "channel": "ATM", "received_at": START}
    return spark.createDataFrame([tuple((usual | {"transaction_id": f"T{n:05}"} | row).values()) for n, row in enumerate(rows)], CANONICAL_TRANSACTIONS)


def cents(value) -> Decimal:
    return Decimal(value).quantize(Decimal("0.01"), ROUND_HALF_UP)


@pytest.fixture(scope="module")
def crowded(spark):
    """Charges close together in time and amount, a third of them of one account."""
    choose = random.Random(5)
    rows = [{"account_id": choose.choice(["busy", "busy", "a", "b", "c", None]), "merchant_id": choose.choice(["m1", "m2", "m3", None]),
             "amount": choose.choice([None, Decimal("-5.00"), Decimal("0.01"), Decimal("100.00"), Decimal("99.00"), Decimal("98.99"), Decimal("101.01"),
                                      cents(choose.uniform(90, 110)), cents(choose.uniform(1, 9)), cents(choose.uniform(400, 900))]),
             "transaction_type": choose.choice(["Debit", "Debit", "Debit", "Credit", None]),
             "transaction_ts": choose.choice([None, START, *[START + timedelta(seconds=choose.randrange(0, 90_000, 60))] * 9])} for _ in range(3000)]
    return ledger(spark, rows).cache()


def timed(tx) -> list:
    return sorted((r for r in tx.collect() if r.transaction_type == "Debit" and (r.amount or 0) > 0 and r.account_id and r.transaction_ts
                   and r.transaction_ts.time() != datetime.min.time()), key=lambda r: (r.transaction_ts, r.transaction_id))


@pytest.mark.parametrize("minutes, share", [(10, "0.01"), (3, "0"), (45, "0.1")])
def test_double_charges_equal_all_pairs(crowded, minutes, share):
    before, expected = defaultdict(list), []
    for r in timed(crowded):
        if r.merchant_id:
            earlier = before[r.account_id, r.merchant_id]
            near = [o for o in earlier if r.transaction_ts - o.transaction_ts <= timedelta(minutes=minutes)
                    and abs(r.amount - o.amount) <= Decimal(share) * max(r.amount, o.amount)]
            if near:
                o = near[-1]
                expected.append((r.transaction_id, r.account_id, r.merchant_id, r.transaction_ts, r.amount, o.transaction_id, o.amount,
                                 int((r.transaction_ts - o.transaction_ts).total_seconds())))
            earlier.append(r)
    found = charges.probable_double_charges(crowded, minutes, share)
    assert len(expected) > 5 and rows_of([tuple(r) for r in found.collect()]) == rows_of(expected)
    assert charges.probable_double_charges(crowded.limit(0)).isEmpty()


def test_card_tests_equal_a_scan(crowded):
    amounts = defaultdict(list)
    for r in crowded.where("account_id is not null and amount is not null").collect():
        amounts[r.account_id].append(r.amount)
    mean = {account: cents(sum(own) / len(own)) for account, own in amounts.items()}
    limit = {account: cents(3 * sum(own) / len(own)) for account, own in amounts.items()}
    rows, expected = timed(crowded), []
    for r in rows:
        if r.amount > limit[r.account_id]:
            tests = [o for o in rows if o.account_id == r.account_id and o.amount * 10 <= mean[o.account_id]
                     and r.transaction_ts - timedelta(hours=1) <= o.transaction_ts < r.transaction_ts]
            if tests:
                expected.append((r.transaction_id, r.account_id, r.transaction_ts, r.amount, len(tests), tests[0].transaction_ts,
                                 len({o.merchant_id for o in tests} - {None})))
    assert len(expected) > 50 and rows_of([tuple(r) for r in charges.card_testing_cases(crowded).collect()]) == rows_of(expected)


def plain_shifts(rows: list, min_side: int = 5, threshold: float = 4) -> list[tuple]:
    n, best = len(rows), (0, 0)
    ordered = sorted(r.amount for r in rows)
    rank = {amount: ordered.index(amount) + (ordered.count(amount) + 1) / 2 for amount in set(ordered)}
    for k in range(min_side, n - min_side + 1):
        strength = abs(sum(rank[r.amount] for r in rows[:k]) - k * (n + 1) / 2) / sqrt(k * (n - k) * (n + 1) / 12)
        if strength > best[0] + 1e-12:
            best = strength, k
    strength, k = best
    if strength < threshold:
        return []
    means = [float(cents(sum(r.amount for r in side) / len(side))) for side in (rows[:k], rows[k:])]
    return [(rows[k].account_id, rows[k].transaction_id, rows[k].transaction_ts, strength, *means), *plain_shifts(rows[:k]), *plain_shifts(rows[k:])]


def test_level_shifts_are_found_and_steady_accounts_left_alone(spark):
    """Made-up accounts: steady ones, and ones that move to other levels once, twice or three times."""
    choose, rows = random.Random(8), []
    for account, levels in {"steady": [50], "up": [50, 200], "there and back": [50, 200, 50], "steps": [10, 40, 160, 640], "short": [9]}.items():
        for number, level in enumerate(levels):
            for n in range(4 if account == "short" else 60):
                moment = START + timedelta(days=60 * number + n, minutes=30 * choose.randrange(3))
                rows.append({"account_id": account, "amount": cents(choose.choice([level, level * choose.uniform(0.5, 1.5)])), "transaction_ts": moment})
    rows += [{"account_id": "up", "amount": None, "transaction_ts": START}, {"account_id": None, "amount": Decimal(1), "transaction_ts": START}]
    tx, own = ledger(spark, rows), defaultdict(list)
    for r in tx.where("account_id is not null and amount is not null").orderBy("transaction_ts", "transaction_id").collect():
        own[r.account_id].append(r)
    found = shifts.spending_level_shifts(tx).collect()
    assert rows_of([tuple(r) for r in found]) == rows_of([shift for account in own.values() for shift in plain_shifts(account)])
    assert Counter(r.account_id for r in found) == {"up": 1, "there and back": 2, "steps": 3}
    assert shifts.spending_level_shifts(tx.limit(0)).isEmpty()


def test_survival_allows_for_accounts_still_active(spark):
    """Made-up lives in days from START; the last transaction of all is on day 200."""
    lives = {"a": (0, 10), "b": (5, 15), "c": (0, 30), "d": (190, 200), "e": (150, 170), "f": (0, 109), "g": (0, 110)}
    rows = [{"account_id": account, "amount": Decimal(1), "transaction_ts": START + timedelta(days=day)} for account, days in lives.items() for day in days]
    rows += [{"account_id": "a", "amount": Decimal(1), "transaction_ts": datetime(2024, 1, 1)}, {"account_id": "h", "amount": Decimal(1)}]
    found = engagement.account_survival(ledger(spark, rows)).orderBy("days").collect()
    assert [tuple(r)[:4] for r in found] == [("Low Value", 10, 7, 2), ("Low Value", 30, 3, 1), ("Low Value", 109, 2, 1)]
    assert [r.survival for r in found] == pytest.approx([5 / 7, 5 / 7 * 2 / 3, 5 / 7 * 2 / 3 / 2])


def test_daily_anomalies_equal_a_plain_computation(spark):
    """A made-up year with busy Fridays, an outage and a rush, beside the ledger's own rows."""
    rows = [{"account_id": "a", "channel": channel, "transaction_ts": START + timedelta(days=day, minutes=n)}
            for day in range(120) for channel, usual in (("ATM", 20), ("Online", 6), (None, 1))
            for n in range(0 if (day, channel) == (50, "ATM") else 90 if day == 80 else usual * (3 if day % 7 == 4 else 1))]
    for tx, planted in ((ledger(spark, rows), True), (load_transactions(spark, f"{data_root()}/sf0.01/bank_transactions.parquet"), False)):
        counts = Counter()
        for r in tx.where("transaction_ts < '2024-01-01'").select("channel", F.to_date("transaction_ts")).collect():
            counts.update([(r[0], r[1]), ("All", r[1])])
        first, last = min(day for _, day in counts), max(day for _, day in counts)
        expected = []
        for channel in {channel for channel, _ in counts}:
            for day in (first + timedelta(days=n) for n in range((last - first).days + 1)):
                near = [counts[channel, other] for weeks in (-4, -3, -2, -1, 1, 2, 3, 4) if first <= (other := day + timedelta(weeks=weeks)) <= last]
                middle = statistics.median(near)
                score = (counts[channel, day] - middle) / max(1, sqrt(middle), 1.4826 * statistics.median(abs(n - middle) for n in near))
                if abs(score) > 3:
                    expected.append((day, channel, counts[channel, day], middle, score))
        found = patterns.daily_volume_anomalies(tx).collect()
        assert rows_of([tuple(r) for r in found]) == rows_of(expected)
        if planted:
            days = {(r.channel, (r.day - START.date()).days) for r in found}
            assert days == {("ATM", 50), ("All", 50), ("ATM", 80), ("Online", 80), (None, 80), ("All", 80)}


def test_projection_leaves_months_out(spark):
    rows = [{"channel": channel, "amount": amount, "transaction_ts": datetime(2023, month, 3)}
            for month, channel, amount in [(1, "ATM", Decimal("10.01")), (2, "ATM", None), (2, None, Decimal(5)), (4, "ATM", Decimal(99)), (4, "Online", Decimal(1))]]
    tx = ledger(spark, [*rows, {"channel": "ATM", "amount": Decimal(7), "transaction_ts": datetime(2024, 1, 1)}])
    found = {r.channel: tuple(r)[1:] for r in patterns.annualised_projection(tx).collect()}
    assert found == {"ATM": (2, 12.0, 60.06, 436.04), None: (2, 6.0, 30.0, 20.0), "All": (2, 18.0, 90.06, 460.04)}
    assert all(r.projected_volume == r.volume_with_excluded and r.months_used == 3 for r in patterns.annualised_projection(tx, exclude=()).collect())


def busy_ledger(spark, rows: int, seconds: int, merchants: int):
    """Charges of one made-up account, evenly spread over a period, all of different amounts."""
    n = F.col("id")
    values = {"transaction_id": F.format_string("T%08d", n), "account_id": F.lit("busy"), "merchant_id": F.concat(F.lit("m"), n % merchants),
              "amount": (n % 997 + 1).cast("decimal(18,2)"), "transaction_type": F.lit("Debit"),
              "transaction_ts": F.timestamp_micros(F.lit(1_680_000_001_000_000) + n * (seconds * 1_000_000 // rows)).cast("timestamp_ntz")}
    return spark.range(rows).select(*[values.get(f.name, F.lit(None)).cast(f.dataType).alias(f.name) for f in CANONICAL_TRANSACTIONS])


def seconds_taken(result) -> float:
    began = time.monotonic()
    result.write.format("noop").mode("overwrite").save()
    return time.monotonic() - began


def test_many_small_groups_of_charges_take_little_time(spark):
    assert seconds_taken(charges.probable_double_charges(busy_ledger(spark, 150_000, 3_000_000, 3))) < 30
