"""Account links, approximate reports and the learned models."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from ledgerlens.operators import approximate, quality
from ledgerlens.sources.ledger import load_transactions
from tests.conftest import data_root


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tx(spark, request):
    return load_transactions(spark, f"{data_root()}/{request.param}/bank_transactions.parquet").cache()


def _union_find_groups(pdf, max_accounts=50):
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    rows = pdf[pdf.account_id.notna()]
    for kind in ["device_id", "ip_address"]:
        sub = rows[rows[kind].notna()][["account_id", kind]].drop_duplicates()
        for _, g in sub.groupby(kind):
            accts = sorted(g.account_id)
            if 2 <= len(accts) <= max_accounts:
                for a in accts[1:]:
                    ra, rb = find(accts[0]), find(a)
                    if ra != rb:
                        parent[max(ra, rb)] = min(ra, rb)
    comps = {}
    for a in list(parent):
        comps.setdefault(find(a), []).append(a)
    return {a: (min(m), len(m)) for m in comps.values() if len(m) >= 2 for a in m}


def test_monthly_accounts_within_error(tx):
    exact = {r.month: r.n for r in tx.where(F.col("account_id").isNotNull()).groupBy(
        F.date_format("transaction_ts", "yyyy-MM").alias("month")).agg(
        F.count_distinct("account_id").alias("n")).collect()}
    for r in approximate.approx_monthly_accounts(tx).collect():
        n = exact[r.month]
        if n < 100:
            assert r.approx_accounts == n
        else:
            assert abs(r.approx_accounts - n) <= 0.05 * n


def test_quantiles_are_actual_amounts_near_their_rank(tx):
    got = approximate.approx_amount_quantiles(tx).collect()
    pdf = tx.where(F.col("amount").isNotNull()).select("channel", "amount").toPandas()
    for r in got:
        values = sorted(pdf[pdf.channel.isna()].amount if r.channel is None
                        else pdf[pdf.channel == r.channel].amount)
        assert r.transactions == len(values)
        for q, v in [(0.5, r.p50), (0.9, r.p90), (0.99, r.p99)]:
            target = math.ceil(q * len(values))
            positions = [i + 1 for i, x in enumerate(values) if x == v]
            assert positions, (r.channel, q, v)
            assert min(abs(p - target) for p in positions) <= 0.01 * len(values) + 1


def test_heavy_merchants_guarantee(tx):
    rows = tx.where(F.col("merchant_id").isNotNull())
    total = rows.count()
    share = {r.merchant_id: r.n / total
             for r in rows.groupBy("merchant_id").agg(F.count(F.lit(1)).alias("n")).collect()}
    got = {r.merchant_id: r.est_share_pct for r in approximate.approx_heavy_merchants(tx).collect()}
    for m, s in share.items():
        if s >= 0.01:
            assert m in got
        if s < 0.009:
            assert m not in got
    for m, est in got.items():
        assert abs(est - 100 * share[m]) <= 0.1


def test_versions_of_some_columns_are_those_of_all(tx):
    columns = ["transaction_id", "account_id", "amount", "channel"]
    some = quality.deduplicate_transactions(tx, columns=columns[1:])
    every = quality.deduplicate_transactions(tx).select(columns)
    assert some.columns == columns
    assert some.exceptAll(every).isEmpty() and every.exceptAll(some).isEmpty()
