"""Helpers that several corpus operators share."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from ledgerlens.session import ensure_checkpoint_dir

# A word is a run of anything but the six ASCII white-space characters.
WORD = r"[^\x20\x09-\x0D]+"

# A table of up to this many narrow rows may be broadcast (a few MB).
BROADCAST_ROWS = 50_000

# Whether Spark deletes shuffled data as soon as the query that needed it is through.
FREE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

# Names of helper columns; unlikely in any input, and dropped before a result.
ROW, PAYLOAD = "__row__", "__payload__"


def pin(rows: DataFrame) -> DataFrame:
    """Compute once and keep in the shared checkpoint folder.

    Later steps read the stored rows, so values that depend on how rows were
    dealt out (partition numbers, say) stay the same if an executor is lost.
    What was shuffled to compute them is not needed any more, and its disk space
    is freed at once instead of at some later garbage collection.
    """
    spark = rows.sparkSession
    ensure_checkpoint_dir(spark)
    before = spark.conf.get(FREE_SHUFFLES)
    spark.conf.set(FREE_SHUFFLES, "true")
    try:
        return rows.select("*").checkpoint()
    finally:
        spark.conf.set(FREE_SHUFFLES, before)


def broadcast_if_small(rows: DataFrame) -> DataFrame:
    """Mark a stored table for broadcasting if it has at most BROADCAST_ROWS rows.

    A larger one is returned as it is, and joined by shuffling both sides.
    """
    return F.broadcast(rows) if rows.count() <= BROADCAST_ROWS else rows


def row_key() -> Column:
    """Key of a document row: its doc_id and a hash of id, source and text.

    Never NULL. Rows that agree in all three share a key, and are treated alike.
    """
    return F.struct(F.coalesce(F.col("doc_id").cast("long"), F.lit(-1)).alias("id"),
                    F.xxhash64("doc_id", "source", "text").alias("content"))


def in_order(rows: DataFrame, *order: str) -> DataFrame:
    """Sort rows over the whole cluster and number them.

    Adds ``run`` (the sorted partition a row is in; runs follow each other in
    the order) and ``at`` (its place in the run, from 0). The input should be
    stored and narrow: finding the range boundaries reads it a second time.
    """
    placed = rows.repartitionByRange(*order).sortWithinPartitions(*order)
    index_bits = 33  # monotonically_increasing_id: partition number above, row number below
    return pin(placed.select(
        "*", F.spark_partition_id().alias("run"),
        F.monotonically_increasing_id().bitwiseAND(F.lit((1 << index_bits) - 1)).alias("at")))
