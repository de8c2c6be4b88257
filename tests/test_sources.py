"""Reading the ledger from several formats, normalising it, and storing reports."""

from __future__ import annotations

import tempfile
from datetime import datetime
from decimal import Decimal

import pytest

from ledgerlens.operators import exploration, risk
from ledgerlens.schema import CANONICAL_NAMES, EXPORT_HEADER, RAW_TRANSACTIONS
from ledgerlens.sources.ledger import normalize_transactions, read_transactions
from ledgerlens.sources.sinks import read_table, write_reports
from tests.conftest import data_root, rows_of


def test_csv_export_round_trip(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    # made-up export lines for the test, including bad values
    lines = [
        EXPORT_HEADER,
        "TX1, AC1 ,12.345,2023-01-02 08:00:00, debit ,atm,1,100.005,Doctor,M1,D1,10.0.0.1",
        'TX2,AC1,"1,234.50",2023-02-30,Credit,Online,x,5,teacher,,,',
        "TX3,,7,2023-03-01T10:00:00,Credit,Branch,3,1.5,Student,M2,D2,10.0.0.2",
    ]
    with open(f"{folder}/export.csv", "w") as fh:
        fh.write("\n".join(lines) + "\n")
    tx = normalize_transactions(read_transactions(spark, f"{folder}/export.csv", "csv"))
    got = {r.transaction_id: r for r in tx.collect()}
    assert got["TX1"].account_id == "AC1" and got["TX1"].amount == Decimal("12.35")
    assert got["TX1"].transaction_type == "Debit" and got["TX1"].channel == "ATM"
    assert got["TX1"].account_balance == Decimal("100.01")
    assert got["TX2"].amount is None and got["TX2"].transaction_ts is None
    assert got["TX2"].login_attempts is None and got["TX2"].occupation is None
    assert got["TX3"].account_id is None and got["TX3"].transaction_ts == datetime(2023, 3, 1, 10)


def test_parquet_round_trip_of_canonical_rows(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    tx = normalize_transactions(read_transactions(spark, f"{data_root()}/sf0.001/bank_transactions.parquet"))
    tx.write.parquet(f"{folder}/canonical")
    back = read_table(spark, f"{folder}/canonical")
    assert back.columns == CANONICAL_NAMES
    assert rows_of([tuple(r) for r in back.collect()]) == rows_of([tuple(r) for r in tx.collect()])


def test_renamed_columns_and_missing_required(spark):
    raw = read_transactions(spark, f"{data_root()}/sf0.001/bank_transactions.parquet")
    renamed = raw.withColumnRenamed("transaction_amount", "amt").drop("ip_address")
    tx = normalize_transactions(renamed, columns={"transaction_amount": "amt"})
    assert tx.columns == CANONICAL_NAMES and tx.where("ip_address IS NOT NULL").count() == 0
    with pytest.raises(ValueError, match="transaction_amount"):
        normalize_transactions(raw.drop("transaction_amount"))


def test_write_reports_in_two_formats(spark):
    tx = normalize_transactions(read_transactions(spark, f"{data_root()}/sf0.001/bank_transactions.parquet"))
    results = {"risk_by_segment": risk.risk_by_segment(tx), "type_breakdown": exploration.type_breakdown(tx)}
    for fmt in ["parquet", "csv"]:
        folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
        where = write_reports(results, folder, fmt)
        for name, path in where.items():
            reader = spark.read.option("header", True).option("inferSchema", True) if fmt == "csv" else spark.read
            assert reader.format(fmt).load(path).count() == results[name].count()


def test_raw_schema_is_explicit(spark):
    raw = read_transactions(spark, f"{data_root()}/sf0.001/bank_transactions.parquet")
    assert raw.schema == RAW_TRANSACTIONS
