"""Near-duplicate detection by counting equal MinHash values.

A text's signature holds, for each of many hash functions, the smallest hash of
its word shingles. Two texts agree at a place as often as their sets overlap, so
near copies agree at many places.

Texts are posted under each place and value. A value that no other text has can't
count, and a text without enough shared values has no partner: most texts go here.
Of the rest, the rarest values are enough to find every pair that could reach the
needed count; values shared by many are skipped. Signatures are then compared in
full, and so are the sets of those that pass, first with the best-known text of
each value, then among those still apart.
"""

from __future__ import annotations

from functools import cache
from math import comb

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, functions as F

from ledgerlens.llm.common import ROW, broadcast_if_small, pin, row_key
from ledgerlens.llm.components import connected_components, named_groups
from ledgerlens.llm.hashing import WordHashes, gram_hashes, mixed

PLACES = 40  # values in a signature
MISSED = 1e-6  # odds of overlooking a pair that is only just similar enough
HASHED_AT_ONCE = 1 << 12  # shingles
WORDS_KEPT = 1 << 20  # hashes of words kept by a task
SKETCH_LONGS = 4  # a set's sketch has 64 bits in each

_MULTIPLIERS = mixed(np.arange(1, PLACES + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)) | np.uint64(1)


@cache
def least_matches(similarity: float) -> int:
    """Places at which all but ``MISSED`` of the pairs of this similarity agree."""
    missed, needed = 0.0, 0
    while True:
        missed += comb(PLACES, needed) * similarity ** needed * (1 - similarity) ** (PLACES - needed)
        if missed > MISSED:
            return max(needed, 1)
        needed += 1


def shingle_set(text: bytes, width: int, words: WordHashes) -> np.ndarray:
    """Sorted hashes of the different shingles of a text; with fewer words than ``width``, they are one."""
    found = text.lower().split()  # on bytes: ASCII letters and white space only
    if not found:
        return np.empty(0, np.uint64)
    if len(words) > WORDS_KEPT:
        words.clear()
    hashes = np.fromiter(map(words.__getitem__, found), np.uint64, len(found))
    return np.unique(gram_hashes(hashes, min(width, len(found))))


def signature(shingles: np.ndarray) -> np.ndarray:
    """A key for each place and its smallest hash."""
    smallest = np.full(PLACES, np.iinfo(np.uint64).max)
    for at in range(0, len(shingles), HASHED_AT_ONCE):
        smallest = np.minimum(smallest, np.multiply.outer(_MULTIPLIERS, shingles[at:at + HASHED_AT_ONCE]).min(axis=1))
    return mixed(smallest ^ _MULTIPLIERS)


def bytes_of(value: pa.Scalar) -> bytes:
    return value.as_buffer().to_pybytes() if value.is_valid else b""


def outline(text: Column, width: int) -> Column:
    """Struct of ``n_shingles``, ``item`` (a hash of the set; NULL if empty) and ``signature``."""

    @F.arrow_udf("struct<n_shingles long, item long, signature array<long>>")
    def outlines(texts: pa.Array) -> pa.Array:
        words, sizes, items, signatures = WordHashes(), [], [], []
        for value in texts.cast(pa.large_binary()):
            shingles = shingle_set(bytes_of(value), width, words)
            sizes.append(len(shingles))
            items.append(xxhash.xxh3_64_intdigest(shingles.tobytes()))
            signatures.append(signature(shingles))
        empty = np.array(sizes, np.int64) == 0
        places = pa.array(np.concatenate([np.empty(0, np.uint64), *signatures]).view(np.int64))
        return pa.StructArray.from_arrays(
            [pa.array(sizes, pa.int64()), pa.array(np.array(items, np.uint64).view(np.int64), mask=empty),
             pa.ListArray.from_arrays(pa.array(np.arange(len(sizes) + 1) * PLACES, pa.int32()), places)],
            names=["n_shingles", "item", "signature"])

    return outlines(text)


def shingles_of(text: Column, width: int) -> Column:
    """A text's set of shingles, as an array of hashes."""

    @F.arrow_udf("array<long>")
    def sets(texts: pa.Array) -> pa.Array:
        words = WordHashes()
        found = [shingle_set(bytes_of(value), width, words).view(np.int64) for value in texts.cast(pa.large_binary())]
        return pa.ListArray.from_arrays(pa.array(np.cumsum([0, *map(len, found)]), pa.int32()), pa.array(np.concatenate([np.empty(0, np.int64), *found])))

    return sets(text)


def rare_postings(signatures: DataFrame, matches: int) -> DataFrame:
    """Enough values (``bucket``) of each signature (``item``) for partners with ``matches`` equal ones to meet.

    Two texts that agree at ``matches`` places have at most as many others that
    are rarer, in one order of rarity for all. So they meet below that limit.
    ``known`` grows with the number of texts that share an item's values.
    """
    postings = signatures.select("item", F.explode("signature").alias("bucket"))
    shared = postings.groupBy("bucket").agg(F.count("*").alias("texts")).where("texts > 1")
    ranked = (postings.join(shared, "bucket").groupBy("item")
              .agg(F.sum("texts").alias("known"), F.sort_array(F.collect_list(F.struct("texts", "bucket"))).alias("values"))
              .where(F.size("values") >= matches))
    rarest = F.slice("values", F.lit(1), F.size("values") - (matches - 1))
    return ranked.select("item", "known", F.explode(rarest).alias("value")).select("value.bucket", "item", "known")


def central_pairs(postings: DataFrame) -> DataFrame:
    """Each item with the best-known one of each of its buckets; of near copies, that is their common original."""
    heads = pin(postings.groupBy("bucket").agg(F.max(F.struct("known", "item"))["item"].alias("head"), F.count("*").alias("items")).where("items > 1"))
    return (postings.join(broadcast_if_small(heads.drop("items")), "bucket").where("item <> head")
            .select(F.least("item", "head").alias("a"), F.greatest("item", "head").alias("b")).distinct())


def sketch(shingle: Column) -> Column:
    """Aggregate hashes to bits that tell whether the hashes that fall on each are odd in number."""
    bit = F.call_function("shiftleft", F.lit(1).cast("long"), F.pmod(F.shiftright(shingle, 8), F.lit(64)).cast("int"))
    return F.array(*[F.bit_xor(F.when(F.pmod(shingle, F.lit(SKETCH_LONGS)) == n, bit).otherwise(0)) for n in range(SKETCH_LONGS)])


def differing_bits(left: Column, right: Column) -> Column:
    """Never more than the number of hashes that only one of two sketched sets has."""
    return sum(F.bit_count(left[n].bitwiseXOR(right[n])) for n in range(SKETCH_LONGS))


def remaining_pairs(postings: DataFrame, roots: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Pairs that share a bucket but no group yet, and may still have ``percent`` of their shingles in common.

    Many copies of one original may differ too much from each other. They share
    most values, so their full sets decide which of them meet: similar sets share
    one of their rarest shingles, the sooner the more alike they have to be. A
    sketch of each set then rules out most pairs that differ in too much else.
    """
    rooted = pin(postings.join(roots, "item", "left").select("bucket", "item", F.coalesce("root", "item").alias("root")))
    apart = rooted.groupBy("bucket").agg(F.min("root").alias("low"), F.max("root").alias("high")).where("low < high").select("bucket")
    rest = pin(rooted.join(broadcast_if_small(pin(apart)), "bucket").select("item", "root").distinct())
    shingles = pin(rest.join(sets, "item").select("item", "root", F.size("shingles").alias("size"), F.explode("shingles").alias("shingle")))
    shared = shingles.groupBy("shingle").agg(F.count("*").alias("texts")).where("texts > 1")
    ranked = (shingles.join(shared, "shingle").groupBy("item", "root", "size")
              .agg(F.sort_array(F.collect_list(F.struct("texts", "shingle"))).alias("values"), sketch(F.col("shingle")).alias("sketch")))
    # ``left``: shingles from this one on, by rarity; those that no other text has come before.
    posted = pin(ranked.select("item", "root", "size", "sketch", F.posexplode("values").alias("at", "value"), F.size("values").alias("count"))
                 .select("item", "root", "size", "value.shingle", (F.col("count") - F.col("at")).alias("left"),
                         (F.col("size") - F.col("count")).alias("own"), "sketch")
                 .where(100 * F.col("left") >= percent * F.col("size")))
    sizes = F.col("size") + F.col("other_size")
    # Shingles that only one of the two has: those of no other text, and at least one for each bit that differs.
    different = F.col("own") + F.col("other_own") + differing_bits(F.col("sketch"), F.col("other_sketch"))
    return (posted.join(posted.toDF("other", "other_root", "other_size", "shingle", "other_left", "other_own", "other_sketch"), "shingle")
            .where((F.col("root") != F.col("other_root")) & (F.struct("size", "item") < F.struct("other_size", "other"))
                   & (100 * F.col("size") >= percent * F.col("other_size"))
                   & ((100 + percent) * F.least("left", "other_left") >= percent * sizes)
                   & ((100 + percent) * different <= (100 - percent) * sizes))
            .select(F.col("item").alias("a"), F.col("other").alias("b")).distinct())


def near_duplicates(documents: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """Name each document's group of near duplicates.

    Two documents are linked if their sets of ``width``-word shingles have at least
    ``percent`` of all their shingles in common. Case of ASCII letters and repeats
    don't count; a text with fewer words is one shingle.

    Returns one row per document row: ``doc_id``, ``n_shingles`` (size of its set),
    ``component_id`` (smallest doc_id it is linked to, itself included, also
    through others) and ``kept`` (whether that is its own). NULL, empty and blank
    texts have no shingles and no links. A NULL doc_id names a group only if the
    group has no other. Repeated rows appear as often as given.
    """
    matches = least_matches(percent / 100)
    outlined = pin(documents.select(row_key().alias(ROW), "doc_id", outline(F.col("text"), width).alias("outline")).select(ROW, "doc_id", "outline.*"))
    signatures = pin(outlined.where("item is not null").select("item", "signature").dropDuplicates(["item"]))
    postings = pin(rare_postings(signatures, matches))
    wanted = postings.select("item").distinct()
    compared = pin(signatures.join(wanted, "item"))
    places = outlined.join(wanted, "item").groupBy("item").agg(F.min(ROW).alias(ROW))
    sets = pin(documents.select(row_key().alias(ROW), "text").join(places, ROW).select("item", shingles_of(F.col("text"), width).alias("shingles")))

    def confirmed(pairs: DataFrame) -> DataFrame:
        close = pin(pairs.join(compared.toDF("a", "left"), "a").join(compared.toDF("b", "right"), "b")
                    .where(F.size(F.array_intersect("left", "right")) >= matches).select(*pairs.columns))
        common = F.size(F.array_intersect("left", "right"))
        return (close.join(sets.toDF("a", "left"), "a").join(sets.toDF("b", "right"), "b")
                .where((100 + percent) * common >= percent * (F.size("left") + F.size("right"))).select(*pairs.columns))

    links = pin(confirmed(central_pairs(postings)))
    others = confirmed(remaining_pairs(postings, connected_components(links), sets, percent))
    groups = named_groups(outlined.select("doc_id", "n_shingles", "item"), connected_components(links.union(others)))
    return groups.select("doc_id", "n_shingles", "component_id", F.col("doc_id").eqNullSafe(F.col("component_id")).alias("kept"))
