"""Stored-table jobs: incremental loads, streams, merges and publishing."""

from __future__ import annotations

import os
import shutil
import tempfile
import time

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from ledgerlens.operators import corrections, quality, risk
from ledgerlens.plans import incremental, jobs
from ledgerlens.schema import CANONICAL_NAMES
from ledgerlens.sources.ledger import load_transactions, read_corrections, read_raw_transactions
from ledgerlens.sources.merged_table import merge_table, read_merged
from tests.conftest import data_root, rows_of

SCALE = "sf0.01"


def _ledger(spark):
    return f"{data_root()}/{SCALE}/bank_transactions.parquet"


def _same(a, b):
    ra, rb = rows_of([tuple(r) for r in a.collect()]), rows_of([tuple(r) for r in b.collect()])
    assert ra == rb


@pytest.fixture(scope="module")
def expected_dedup(spark):
    return quality.deduplicate_transactions(load_transactions(spark, _ledger(spark))).cache()


@pytest.fixture(scope="module")
def split_ledger():
    """The ledger cut into five files in arrival order (a copy in /tmp)."""
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    table = pq.read_table(f"{data_root()}/{SCALE}/bank_transactions.parquet").sort_by("received_at")
    n = table.num_rows
    cuts = [0, n // 7, n // 3, n // 2, (4 * n) // 5, n]
    parts = []
    for i in range(5):
        path = f"{folder}/part-{i}.parquet"
        pq.write_table(table.slice(cuts[i], cuts[i + 1] - cuts[i]), path)
        parts.append(path)
    return parts


def test_incremental_runs_and_restart(spark, expected_dedup):
    raw = read_raw_transactions(spark, _ledger(spark))
    table_dir = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/t"
    bounds = raw.agg(F.min("received_at"), F.max("received_at")).first()
    step = (bounds[1] - bounds[0]) / 3
    incremental.run_incremental_load(spark, raw, table_dir, until=bounds[0] + step)
    first_mark = incremental.committed_mark(spark, table_dir)
    before = incremental.read_loaded_table(spark, table_dir).count()
    # a run stopped before it stored its mark: nobody reads its rows, and the next run overwrites them
    load_transactions(spark, _ledger(spark)).limit(500).write.parquet(f"{table_dir}/rows/load=2")
    assert incremental.read_loaded_table(spark, table_dir).count() == before
    assert incremental.committed_mark(spark, table_dir) == first_mark
    incremental.run_incremental_load(spark, raw, table_dir, until=bounds[0] + 2 * step)
    incremental.run_incremental_load(spark, raw, table_dir)
    assert incremental.run_incremental_load(spark, raw, table_dir) >= 0
    _same(incremental.read_loaded_table(spark, table_dir), expected_dedup)


def test_risk_alerts_equal_flagged_scored_rows(spark):
    folder = f"{data_root()}/{SCALE}"
    alerts = jobs.streaming_risk_alerts(spark, folder)
    want = risk.risk_scores(load_transactions(spark, _ledger(spark)), limit=None)
    _same(alerts, want)
    # running again writes nothing twice
    _same(jobs.streaming_risk_alerts(spark, folder), want)


def test_apply_corrections_is_idempotent(spark, expected_dedup):
    feed = read_corrections(spark, f"{data_root()}/{SCALE}/txn_corrections.parquet")
    once = corrections.apply_corrections(expected_dedup, feed).cache()
    twice = corrections.apply_corrections(once.select(*CANONICAL_NAMES), feed)
    _same(once.select(*CANONICAL_NAMES), twice.select(*CANONICAL_NAMES))
    deleted = (corrections.normalize_corrections(feed).where(F.col("op_kind") == "delete")
               .join(expected_dedup, "transaction_id", "left_semi").select("transaction_id").distinct().count())
    assert once.count() == expected_dedup.count() - deleted


def test_merging_rewrites_only_what_changed(spark):
    path = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/t"

    def merged(*rows):
        table = spark.createDataFrame(list(rows), "id string, month string, amount int")
        changed = merge_table(table, path, "id", F.col("month"))
        assert sorted(tuple(r) for r in read_merged(table, path, "id").collect()) == sorted(rows, key=str)
        return changed

    first = [("a", "2023-01", 1), ("b", "2023-02", 2), ("c", None, 3)]
    assert merged(*first) == ["2023-01", "2023-02", "none"] and merged(*first) == []
    assert merged(first[0], ("b", "2023-02", 5), first[2]) == ["2023-02"]
    assert merged(first[0], first[2]) == ["2023-02"] and merged(first[0], first[2]) == []  # all rows of a month deleted
    assert merged(*first) == ["2023-02"]


def test_corrections_feed_rewrites_no_month_twice(spark, monkeypatch):
    changed, folder = [], f"{data_root()}/sf0.001"
    monkeypatch.setattr(jobs, "merge_table", lambda *args: changed.append(merge_table(*args)))
    first = rows_of([tuple(r) for r in jobs.apply_corrections(spark, folder).collect()])
    assert rows_of([tuple(r) for r in jobs.apply_corrections(spark, folder).collect()]) == first and changed[-1] == []


def test_publish_reports_manifest(spark):
    folder = f"{data_root()}/{SCALE}"
    manifest = {r.report_name: r.row_count for r in jobs.publish_reports(spark, folder).collect()}
    assert len(manifest) == 23
    assert manifest["transaction_count"] == 1 and manifest["risk_scores"] == 20
    assert manifest["segment_distribution"] == jobs.segment_distribution(spark, folder).count()


def test_validation_splits_ledger(spark):
    folder = f"{data_root()}/{SCALE}"
    bad = jobs.validate_transactions(spark, folder).count()
    from ledgerlens.session import table_path
    clean = spark.read.parquet(table_path(spark, "clean_transactions", folder)).count()
    assert bad + clean == read_raw_transactions(spark, _ledger(spark)).count()


def test_deduplication_is_idempotent(spark, expected_dedup):
    again = quality.deduplicate_transactions(expected_dedup)
    _same(again, expected_dedup)
    assert expected_dedup.select("transaction_id").distinct().count() == expected_dedup.count()


def test_incremental_load_ignores_session_time_zone(spark, expected_dedup):
    raw = read_raw_transactions(spark, _ledger(spark))
    table_dir = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/tz"
    previous = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
        bounds = raw.agg(F.min("received_at"), F.max("received_at")).first()
        incremental.run_incremental_load(spark, raw, table_dir, until=bounds[0] + (bounds[1] - bounds[0]) / 2)
        incremental.run_incremental_load(spark, raw, table_dir)
        _same(incremental.read_loaded_table(spark, table_dir), expected_dedup)
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)


def test_failed_report_leaves_published_tables(spark, monkeypatch):
    folder = f"{data_root()}/sf0.001"
    jobs.publish_reports(spark, folder)
    before = rows_of([tuple(r) for r in jobs.published_report(spark, "top_accounts").collect()])

    broken = lambda tx: tx.select(F.raise_error(F.lit("report failed on purpose")).alias("total_spend"))
    monkeypatch.setitem(jobs.PUBLISHED_REPORTS, "top_accounts", broken)
    with pytest.raises(Exception):
        jobs.publish_reports(spark, folder)
    after = rows_of([tuple(r) for r in jobs.published_report(spark, "top_accounts").collect()])
    assert after == before


@pytest.fixture(scope="module")
def ledger_in_parts(spark, split_ledger):
    """A data folder whose ledger is a folder of several files."""
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    spark.read.parquet(*split_ledger).repartition(3).write.parquet(f"{folder}/{jobs.LEDGER}")
    return folder


@pytest.mark.parametrize("name", ["live_account_segments", "stream_transactions_to_table", "streaming_burst_alerts", "streaming_daily_channel_volume", "streaming_risk_alerts"])
def test_streams_read_a_ledger_in_parts(spark, ledger_in_parts, name):
    _same(getattr(jobs, name)(spark, ledger_in_parts), getattr(jobs, name)(spark, f"{data_root()}/{SCALE}"))
