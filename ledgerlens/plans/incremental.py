"""Incremental batch load of the raw ledger into a stored, deduplicated table.

Each run reads the rows whose ``received_at`` is at or after the high-water
mark of the last committed run and stores them as they are, in a partition of
its own; reading the table keeps one version per transaction id, the one
deduplication chooses. So rows at exactly the mark, which the next run reads
again, are neither lost nor counted twice, and a run costs as much as its new
rows. A run is committed by storing its mark. If it stops before that, nobody
reads its rows, and the next run overwrites them.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.operators.quality import deduplicate_transactions
from ledgerlens.schema import CANONICAL_NAMES
from ledgerlens.sources.ledger import normalize_transactions
from ledgerlens.sources.merged_table import read_if_stored

MARKS = "load int, mark timestamp_ntz"


def _ntz(value: datetime) -> F.Column:
    """A zone-less timestamp literal from a naive datetime, independent of
    both the Python process and the session time zone."""
    return F.lit(value.isoformat(sep=" ")).cast("timestamp_ntz")


def _last_run(spark: SparkSession, table_dir: str) -> tuple[int, datetime | None]:
    """Number and mark of the last committed run; 0 and None before the first."""
    marks = read_if_stored(spark, f"{table_dir}/marks", MARKS)
    if marks is None:
        return 0, None
    last = marks.agg(F.max("load").alias("load"), F.max("mark").alias("mark")).first()
    return last["load"] or 0, last["mark"]


def committed_mark(spark: SparkSession, table_dir: str) -> datetime | None:
    """The high-water mark of the last committed run, or None."""
    return _last_run(spark, table_dir)[1]


def run_incremental_load(spark: SparkSession, raw: DataFrame, table_dir: str, until: datetime | None = None) -> int:
    """One run: add raw rows received at or after the committed mark (and
    before ``until`` when given). Returns the number of rows read."""
    load, mark = _last_run(spark, table_dir)
    if mark is not None:
        raw = raw.where(F.col("received_at") >= _ntz(mark))
    if until is not None:
        raw = raw.where(F.col("received_at") < _ntz(until))
    own = f"{table_dir}/rows/load={load + 1}"
    normalize_transactions(raw).select(*CANONICAL_NAMES).write.mode("overwrite").parquet(own)
    rows = spark.read.parquet(own)
    reached = rows.agg(F.lit(load + 1).alias("load"), F.coalesce(F.max("received_at"), _ntz(mark) if mark else F.lit(None)).alias("mark"))
    reached.write.mode("overwrite").parquet(f"{table_dir}/marks/run={load + 1}")
    return rows.count()


def read_loaded_table(spark: SparkSession, table_dir: str) -> DataFrame:
    """The loaded ledger, one row per transaction id."""
    committed = spark.read.parquet(f"{table_dir}/rows").where(F.col("load") <= _last_run(spark, table_dir)[0])
    return deduplicate_transactions(committed).select(*CANONICAL_NAMES)
