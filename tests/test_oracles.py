"""Every report with a DuckDB statement gives exactly the statement's rows."""

from __future__ import annotations

import os

import duckdb
import pytest

from ledgerlens.operators import (
    balances_sql, behaviour_sql, corrections_sql, exploration_sql, exposure_sql, patterns_sql, quality_sql,
    restatements_sql, risk_sql, segmentation_sql,
)
from ledgerlens.plans import jobs
from tests.conftest import data_root, rows_of

TABLES = ["bank_transactions", "landing_lines", "txn_corrections", "accounts"]
STATEMENTS = (balances_sql, behaviour_sql, corrections_sql, exploration_sql, exposure_sql, patterns_sql, quality_sql,
              restatements_sql, risk_sql, segmentation_sql)

# Each statement is named for the report whose rows it gives.
ORACLE_SQL = {name.removesuffix("_SQL").lower(): sql for module in STATEMENTS
              for name, sql in vars(module).items() if name.endswith("_SQL")}


def duck_rows(folder: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(ORACLE_SQL))
def test_report_matches_statement(spark, name, scale):
    root = data_root()
    folder = f"{root}/{scale}"
    if not os.path.isdir(folder):
        pytest.skip(f"no {scale} folder")
    df = getattr(jobs, name)(spark, folder)
    got_cols = df.columns
    got = rows_of([tuple(r) for r in df.collect()])
    want_cols, want = duck_rows(folder, ORACLE_SQL[name])
    assert got_cols == want_cols
    want = rows_of(want)
    assert len(got) == len(want)
    mismatches = [(g, w) for g, w in zip(got, want) if g != w]
    assert not mismatches, mismatches[:5]
