"""Ledger history, proximity to flagged accounts, and agreement of the risk rules."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgerlens.operators import history, proximity, quality, risk
from ledgerlens.operators.corrections import apply_corrections
from ledgerlens.sources.ledger import load_transactions, read_corrections
from tests.conftest import data_root, rows_of


@pytest.fixture(scope="module")
def tx(spark):
    return load_transactions(spark, f"{data_root()}/sf0.001/bank_transactions.parquet").cache()


def test_history_equals_the_ledger_at_any_time(spark, tx):
    feed = read_corrections(spark, f"{data_root()}/sf0.001/txn_corrections.parquet")
    versions = history.ledger_history(tx, feed).cache()
    assert versions.groupBy("transaction_id").count().where("count > 1").count() > 0
    assert versions.where("valid_to <= valid_from").isEmpty()
    columns = ["transaction_id", *history.SHOWN]
    moments = [r[0] for r in feed.select("changed_at").distinct().orderBy("changed_at").collect()]
    for moment in (moments[0], moments[len(moments) // 2], "2023-05-01 00:00:00", "2030-01-01 00:00:00"):
        at = F.lit(str(moment)).cast("timestamp_ntz")
        then = apply_corrections(quality.deduplicate_transactions(tx.where(F.col("received_at") <= at)), feed.where(F.col("changed_at") <= at))
        found = history.ledger_as_of(versions, str(moment)).select(columns)
        assert rows_of([tuple(r) for r in found.collect()]) == rows_of([tuple(r) for r in then.select(columns).collect()])
    assert history.ledger_history(tx.limit(0), feed).isEmpty()


def test_proximity_matches_a_dense_solution(spark):
    """Made-up accounts: a long chain, a terminal that many share, private devices, and some without any link."""
    choose = random.Random(3)
    uses = {(f"a{n}", "device_id", f"chain{n + k}") for n in range(12) for k in (0, 1)}
    uses |= {(f"b{n}", "ip_address", "terminal") for n in range(60)} | {(f"b{n}", "device_id", f"own{n}") for n in range(60)}
    uses |= {(f"c{choose.randrange(40)}", "device_id", f"d{choose.randrange(25)}") for _ in range(60)}
    names = sorted({use[0] for use in uses} | {"alone", "flagged alone"})
    flagged = np.array([name in ("a0", "b7", "c3", "c9", "flagged alone") for name in names], float)
    members, spread = {}, np.zeros((len(names), len(names)))
    for name, *link in uses:
        members.setdefault(tuple(link), []).append(names.index(name))
    for own in members.values():
        for a in own:
            spread[a, own] += 1 / len(own)
    degree = spread.sum(axis=1)
    spread[degree > 0] /= degree[degree > 0, None]
    spread[degree == 0, degree == 0] = 1
    exact = np.linalg.solve(np.eye(len(names)) - 0.5 * spread, 0.5 * flagged)
    exact[degree == 0] = flagged[degree == 0]
    found = proximity.spread_proximity(spark.createDataFrame(sorted(uses), "account_id string, kind string, value string"),
                                       spark.createDataFrame(list(zip(names, flagged.astype(int).tolist())), "account_id string, flagged int"))
    scores = {r.account_id: r.proximity for r in found.collect()}
    assert [scores[name] for name in names] == pytest.approx(exact, rel=1e-3, abs=0)


def test_proximity_takes_few_steps(spark, monkeypatch):
    """Made-up accounts in a ring of shared devices, one of them flagged."""
    count = 12
    links = spark.createDataFrame([(f"A{(n + at) % count}", "device_id", f"D{n}") for n in range(count) for at in (0, 1)],
                                  "account_id string, kind string, value string")
    flags = spark.createDataFrame([(f"A{n}", int(n == 0)) for n in range(count)], "account_id string, flagged int")
    steps, group = [], type(links).groupBy
    monkeypatch.setattr(type(links), "groupBy", lambda rows, *keys: (steps.append(keys), group(rows, *keys))[1])
    scores = {r.account_id: r.proximity for r in proximity.spread_proximity(links, flags).collect()}
    for n in range(count):
        near = (scores[f"A{(n - 1) % count}"] + 2 * scores[f"A{n}"] + scores[f"A{(n + 1) % count}"]) / 4
        assert abs(scores[f"A{n}"] - (0.5 * (n == 0) + 0.5 * near)) <= 2e-3 * scores[f"A{n}"]
    assert steps.count(("link",)) <= 12
