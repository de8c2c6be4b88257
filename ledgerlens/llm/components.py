"""Groups of items that are linked directly or through others."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from ledgerlens.llm.common import BROADCAST_ROWS, broadcast_if_small, pin


def small_components(links: DataFrame) -> DataFrame:
    """Join up links (a, b) that fit one task: every item (``old``) and the smallest of its group (``new``)."""

    def join_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        above: dict[int, int] = {}

        def top(item: int) -> int:
            while above.setdefault(item, item) != item:
                above[item] = above[above[item]]
                item = above[item]
            return item

        for batch in batches:
            for a, b in zip(batch["a"].to_pylist(), batch["b"].to_pylist()):
                low, high = sorted((top(a), top(b)))
                above[high] = low
        yield pa.RecordBatch.from_arrays(
            [pa.array(list(above), pa.int64()), pa.array([top(item) for item in above], pa.int64())], names=["old", "new"])

    return links.coalesce(1).mapInArrow(join_up, "old long, new long")


def connected_components(links: DataFrame) -> DataFrame:
    """Give every item of ``links`` (a, b: long) the group it belongs to.

    Returns ``item`` and ``root``, one row per linked item; ``root`` is one of
    the group's items. Each round merges every item into the neighbour with the
    smallest random priority and keeps only links between merged items, so a
    star takes one round and a long chain shrinks by a constant factor. Rows are
    combined before each shuffle; nothing is gathered per group. Once at most
    BROADCAST_ROWS links are left, one task joins them up.
    """
    links = pin(links.where("a <> b").select("a", "b").distinct())
    roots = links.select(F.explode(F.array("a", "b")).alias("item")).distinct().withColumn("root", F.col("item"))
    turn = 0
    while links.count() > BROADCAST_ROWS:
        turn += 1

        def priority(name: str):
            return F.struct(F.xxhash64(name, F.lit(turn)).alias("p"), F.col(name).alias("item"))

        both = links.union(links.select("b", "a"))
        heads = pin(both.groupBy("a").agg(F.min(priority("b")).alias("near"))
                    .select(F.col("a").alias("old"), F.least("near", priority("a"))["item"].alias("new")))
        roots = follow(roots, heads)
        links = pin(links.join(heads.toDF("a", "c"), "a").join(heads.toDF("b", "d"), "b").where("c <> d")
                    .select(F.least("c", "d").alias("a"), F.greatest("c", "d").alias("b")).distinct())
    return pin(follow(roots, F.broadcast(pin(small_components(links)))))


def follow(roots: DataFrame, heads: DataFrame) -> DataFrame:
    """Replace every root that ``heads`` (old, new) has merged into another item."""
    return (roots.join(heads, F.col("root") == F.col("old"), "left")
            .select("item", F.coalesce("new", "root").alias("root")))


def bucket_components(probes: DataFrame, entries: DataFrame,
                      confirm: Callable[[DataFrame], DataFrame], outlines: DataFrame | None = None,
                      possible: Callable[[Column, Column], Column] | None = None) -> DataFrame:
    """Components of the links between items that meet in a bucket.

    ``probes`` and ``entries`` hold (bucket, item: long). A probe and an entry
    of one bucket are linked if ``confirm``, which filters rows by
    their pair (a, b), keeps them. Returns what ``connected_components`` does.

    Comparing everything in a bucket would square the size of a group of near
    copies. So each bucket first compares its probes with one entry, which
    already joins up most of such a group; then only items that are still in
    different groups are compared. That loses no link between groups.

    Where many items of a bucket are not linked, ``outlines`` (item, outline) and
    ``possible``, a cheap test of two outlines, keep their pairs from becoming rows.
    """
    itself = probes is entries
    heads = entries.groupBy("bucket").agg(F.min("item").alias("first"), F.max("item").alias("last"))
    if itself:  # a bucket with one item links nothing
        heads = heads.where("first < last")
    else:
        heads = pin(heads)
    roots = connected_components(confirm(
        probes.join(heads if itself else broadcast_if_small(heads), "bucket").where("item <> first")
        .select(F.least("item", "first").alias("a"), F.greatest("item", "first").alias("b")).distinct()))
    found = broadcast_if_small(roots)

    def rooted(rows: DataFrame) -> DataFrame:
        return rows.join(found, "item", "left").select("bucket", "item", F.coalesce("root", "item").alias("root"))

    if itself:  # each pair meets twice, once in either order
        left = right = all_rows = rooted(probes)
        unjoined = "root < other_root"
    else:
        shared = broadcast_if_small(heads.where("first < last").select("bucket"))
        left, right = pin(rooted(probes.join(shared, "bucket"))), pin(rooted(entries.join(shared, "bucket")))
        all_rows, unjoined = left.union(right), "root <> other_root"
    mixed = (all_rows.groupBy("bucket")
             .agg(F.min("root").alias("low"), F.max("root").alias("high")).where("low < high").select("bucket"))

    def outlined(rows: DataFrame) -> DataFrame:
        rows = rows.join(mixed, "bucket")
        return pin(rows if outlines is None else rows.join(outlines, "item").select("bucket", "item", "root", "outline"))

    left = outlined(left)
    right = left if itself else outlined(right)
    right = right.withColumnsRenamed({"item": "other", "root": "other_root", "outline": "other_outline"})
    unjoined = F.expr(unjoined)
    if outlines is not None:
        unjoined &= possible(F.col("outline"), F.col("other_outline"))
    pairs = (left.join(right, "bucket").where(unjoined)
             .select(F.col("item").alias("a"), F.col("other").alias("b"), "root", "other_root").distinct())
    merged = connected_components(confirm(pairs).select(F.col("root").alias("a"), F.col("other_root").alias("b")))
    alone = merged.join(roots, "item", "left_anti")  # linked only now
    return pin(follow(roots, merged.toDF("old", "new")).union(alone))


def named_groups(rows: DataFrame, roots: DataFrame) -> DataFrame:
    """Add ``component_id`` to stored rows (doc_id, item, ...): the smallest doc_id of the item's group.

    ``roots`` (item, root) names the groups of items that have links. Rows without
    an item are groups of their own.
    """
    firsts = rows.where("item is not null").groupBy("item").agg(F.min("doc_id").alias("first"), F.count("*").alias("rows"))
    rooted = pin(firsts.join(broadcast_if_small(roots), "item", "left").withColumn("root", F.coalesce("root", "item")))
    names = rooted.groupBy("root").agg(F.min("first").alias("component_id"), F.sum("rows").alias("rows")).where("rows > 1")
    named = pin(rooted.drop("rows").join(names, "root").select("item", "component_id"))
    alone = F.struct(F.col("doc_id").alias("component_id"))
    found = rows.join(broadcast_if_small(named).withColumn("group", F.struct("component_id")).drop("component_id"), "item", "left")
    return found.withColumn("component_id", F.coalesce("group", alone)["component_id"]).drop("group")
