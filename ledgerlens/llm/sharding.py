"""Contiguous shards of nearly equal size, from global prefix sums."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from ledgerlens.llm.common import broadcast_if_small, in_order, pin

ROW_OVERHEAD = 8  # bytes that a stored row takes besides its text


def assign_shards(documents: DataFrame, shards: int = 24) -> DataFrame:
    """Cut the documents, in doc_id order, into ``shards`` runs of nearly equal bytes.

    Every sorted partition sums its sizes, a prefix sum over these totals gives
    each partition its first byte, and a document belongs to the shard in which
    its middle byte falls. So a shard misses its equal part by at most one
    document, whatever the sizes.

    Returns one row per document row: ``doc_id``, ``size`` (UTF-8 bytes of the
    text, none if NULL, and ``ROW_OVERHEAD``), ``text_crc32``, ``shard`` and
    ``slot``, the document's place in its shard; both count from 0. A NULL
    doc_id sorts first; ties are ordered by checksum and size. With fewer
    documents than shards some shards stay empty.
    """
    text = F.coalesce("text", F.lit(""))
    sized = pin(documents.select("doc_id", (F.octet_length(text) + ROW_OVERHEAD).cast("long").alias("size"),
                                 F.crc32(text.cast("binary")).alias("text_crc32")))
    placed = in_order(sized, "doc_id", "text_crc32", "size")
    earlier = Window.orderBy("run").rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    totals = placed.groupBy("run").agg(F.sum("size").alias("bytes"), F.count("*").alias("rows"))
    starts = pin(totals.select(
        "run", F.coalesce(F.sum("bytes").over(earlier), F.lit(0)).alias("bytes_before"),
        F.coalesce(F.sum("rows").over(earlier), F.lit(0)).alias("rows_before"),
        F.sum("bytes").over(everything).alias("all_bytes")))
    within = Window.partitionBy("run").orderBy("at").rowsBetween(Window.unboundedPreceding, 0)
    middle = 2 * (F.col("bytes_before") + F.col("bytes_to_here")) - F.col("size")
    cut = pin(placed.withColumn("bytes_to_here", F.sum("size").over(within))
              .join(broadcast_if_small(starts), "run")
              .select("doc_id", "size", "text_crc32", (F.col("rows_before") + F.col("at")).alias("place"),
                      (middle * shards).alias("middle"), (2 * F.col("all_bytes")).alias("whole"))
              .selectExpr("doc_id", "size", "text_crc32", "place", "cast(middle div whole as int) as shard"))
    firsts = pin(cut.groupBy("shard").agg(F.min("place").alias("first")))
    return cut.join(broadcast_if_small(firsts), "shard").select(
        "doc_id", "size", "text_crc32", "shard", (F.col("place") - F.col("first")).alias("slot"))
