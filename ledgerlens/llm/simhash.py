"""SimHash near-duplicate detection with multi-index hashing.

A document's 64-bit fingerprint keeps, per bit, the majority over its word
shingles. Documents whose fingerprints differ in few bits are near duplicates,
and so are documents linked through others.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window, functions as F

from ledgerlens.llm.common import ROW, broadcast_if_small, pin, row_key
from ledgerlens.llm.components import bucket_components

HASH_SEED = 42
BITS = 64
SEGMENTS = 2
SEGMENT_BITS = BITS // SEGMENTS
COUNTED_AT_ONCE = 1 << 16  # shingle hashes spread into bits at a time


def fingerprint(text: bytes, width: int) -> int:
    """Majority bits of the XXH64 hashes of all shingles of ``width`` words.

    Repeated shingles count each time. A text with fewer words is one shingle;
    one without words has fingerprint 0.
    """
    words = text.lower().split()  # on bytes: ASCII letters and white space only
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(word) + 1 for word in words]) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    span = min(width, len(words))
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[a:b], HASH_SEED) for a, b in
                       zip(starts[:len(words) - span + 1].tolist(), ends[span - 1:].tolist())], dtype=">u8")
    ones = np.zeros(BITS, dtype=np.int64)
    for at in range(0, len(hashes), COUNTED_AT_ONCE):
        part = hashes[at:at + COUNTED_AT_ONCE]
        ones += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > len(hashes)).tobytes(), "big", signed=True)


def fingerprint_column(text: Column, width: int) -> Column:
    """Fingerprint of a text column as a signed long; NULL counts as empty."""

    @F.arrow_udf("long")
    def fingerprints(texts: pa.Array) -> pa.Array:
        return pa.array([fingerprint(value.as_buffer().to_pybytes() if value.is_valid else b"", width)
                         for value in texts.cast(pa.large_binary())], pa.int64())

    return fingerprints(text)


def within_bits(pairs: DataFrame, distance: int) -> DataFrame:
    """Keep pairs (a, b) of fingerprints that differ in at most ``distance`` bits."""
    return pairs.where(F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= distance)


def segment(item: Column, number: int) -> Column:
    """The ``number``-th 32-bit half of a fingerprint."""
    return F.shiftrightunsigned(item, number * SEGMENT_BITS).bitwiseAND(F.lit((1 << SEGMENT_BITS) - 1))


def ball(radius: int) -> list[int]:
    """All 32-bit masks with at most ``radius`` bits set."""
    masks = {0}
    for _ in range(radius):
        masks |= {mask | 1 << bit for mask in masks for bit in range(SEGMENT_BITS)}
    return sorted(masks)


def similar_fingerprints(prints: DataFrame, distance: int) -> DataFrame:
    """Group distinct fingerprints (``item``: long) linked within ``distance`` bits.

    If two fingerprints differ in at most ``distance`` bits, one of their two
    halves differs in at most half of that. So each half is a table keyed by its
    value, and every fingerprint looks up all values within that smaller
    distance of its own halves. Matches are confirmed on all 64 bits.
    """
    masks = ball(distance // SEGMENTS)

    def keyed(value: Column, number: int) -> Column:
        return value.bitwiseOR(F.lit(number << SEGMENT_BITS))

    entries = prints.select("item", F.explode(F.array(
        *[keyed(segment(F.col("item"), n), n) for n in range(SEGMENTS)])).alias("bucket"))
    probes = entries.select("item", F.explode(F.transform(
        F.lit(masks).cast("array<bigint>"), lambda mask: F.col("bucket").bitwiseXOR(mask))).alias("bucket"))
    return bucket_components(probes.select("bucket", "item"), entries.select("bucket", "item"),
                             lambda pairs: within_bits(pairs, distance))


def near_duplicates(documents: DataFrame, width: int = 3, distance: int = 2) -> DataFrame:
    """Fingerprint every document and name its group of near duplicates.

    Returns one row per document row: ``doc_id``, ``fingerprint`` (16 hex
    digits) and ``component_id``, the smallest doc_id of the group. NULL and
    empty texts have fingerprint 0 and are linked like any other. A NULL doc_id
    is never chosen as a group's name, unless all of the group's are NULL.
    Repeated rows appear as often as given.
    """
    prints = pin(documents.select(F.col("doc_id").cast("long").alias("doc_id"),
                                  fingerprint_column(F.col("text"), width).alias("item")))
    return _grouped(prints, distance).select(
        "doc_id", F.lower(F.lpad(F.hex("item"), 16, "0")).alias("fingerprint"), "component_id")


def _grouped(prints: DataFrame, distance: int) -> DataFrame:
    """Add ``component_id``, the smallest doc_id that a row's fingerprint leads to."""
    firsts = pin(prints.groupBy("item").agg(F.min("doc_id").alias("first")))
    roots = similar_fingerprints(firsts.select("item"), distance)
    rooted = pin(firsts.join(roots, "item", "left").select("item", "first", F.coalesce("root", "item").alias("root")))
    names = rooted.groupBy("root").agg(F.min("first").alias("component_id"))
    return prints.join(broadcast_if_small(pin(rooted.join(names, "root").select("item", "component_id"))), "item")


def drop_near_duplicates(documents: DataFrame, width: int = 3, distance: int = 2) -> DataFrame:
    """Keep one document of each group of near duplicates: the smallest doc_id.

    All columns stay as they are. Among rows that share that doc_id the one with
    the smallest content hash stays, once. Without any doc_id in a group, the
    content hash alone decides.
    """
    prints = pin(documents.select(row_key().alias(ROW), F.col("doc_id").cast("long").alias("doc_id"),
                                  fingerprint_column(F.col("text"), width).alias("item")))
    firsts = pin(prints.groupBy("item").agg(F.min(F.struct(F.col("doc_id").isNull(), ROW)).alias("first")))
    roots = similar_fingerprints(firsts.select("item"), distance)
    kept = pin(firsts.join(roots, "item", "left").groupBy(F.coalesce("root", "item").alias("root"))
               .agg(F.min("first").alias("first")).select(F.col(f"first.{ROW}").alias(ROW)))
    chosen = documents.withColumn(ROW, row_key()).join(broadcast_if_small(kept), ROW)
    repeated = prints.join(broadcast_if_small(kept), ROW).groupBy(ROW).count().where("count > 1")
    if repeated.isEmpty():
        return chosen.select(*documents.columns)
    once = Window.partitionBy(ROW).orderBy(ROW)
    number = "__number__"
    return chosen.withColumn(number, F.row_number().over(once)).where(F.col(number) == 1).select(*documents.columns)
