"""Mixing sources to target weights by systematic sampling."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window, functions as F

from ledgerlens.llm.common import PAYLOAD, ROW, WORD, broadcast_if_small, in_order, pin, row_key

# Expected copies are counted in units of 2^-30, so that sums of them are exact.
UNIT_BITS = 30


def source_targets(sources: DataFrame, weights: Sequence[float] = (3, 1, 2), budget: float = 1.5,
                   ceiling: float = 2.0) -> DataFrame:
    """Words that each source (``source``, ``source_size``) is to give.

    Sources in code-point order, NULL last, take the weights in turn and share
    ``budget`` times all words by them. None gives more than ``ceiling`` times
    its own words; what it can't give goes to the others by weight. Adds
    ``target``. One row per source passes through a single task.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]),
                          ((F.row_number().over(by_name) - 1) % len(weights) + 1).cast("int"))
    # Fill up the sources that reach their ceiling first. The level (words per
    # unit of weight) rises until the first one stays below its ceiling.
    by_ceiling = Window.orderBy(F.col("most") / F.col("weight"), F.col("source").asc_nulls_last())
    before, onward = by_ceiling.rowsBetween(Window.unboundedPreceding, -1), by_ceiling.rowsBetween(0, Window.unboundedFollowing)
    everything = Window.partitionBy()
    return (sources.select("source", "source_size", weight.alias("weight"), (ceiling * F.col("source_size")).alias("most"))
            .withColumn("level", (budget * F.sum("source_size").over(everything) - F.coalesce(F.sum("most").over(before), F.lit(0.0)))
                        / F.sum("weight").over(onward))
            .select("source", "source_size",
                    F.least("most", F.max("level").over(everything) * F.col("weight")).alias("target")))


def draw_copies(documents: DataFrame, weights: Sequence[float] = (3, 1, 2), budget: float = 1.5,
                ceiling: float = 2.0, seed: int = 0) -> DataFrame:
    """Decide how often the mix takes each document.

    Within a source every document is expected equally often: its target divided
    by its words. Adding these expected copies up along the source, from one
    random offset, a document is taken once for every whole number that the sum
    passes. Documents are summed in order of size, so that long and short ones
    are taken evenly and a source misses its target by about one long document.

    Returns one row per document row: its key, ``doc_id``, ``size`` (words; NULL
    text: 0), ``source_size``, ``target`` and ``copies``. A NULL source is a
    source. The same rows and seed give the same copies.
    """
    sized = pin(documents.select(row_key().alias(ROW), "doc_id", "source",
                                 F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size")))
    placed = in_order(sized, "source", "size", ROW)
    totals = pin(placed.groupBy("source", "run").agg(
        F.count("*").alias("rows"), F.min("at").alias("first"), F.sum("size").alias("words")))
    targets = source_targets(totals.groupBy("source").agg(F.sum("words").alias("source_size")), weights, budget, ceiling)
    earlier = Window.partitionBy("source").orderBy("run").rowsBetween(Window.unboundedPreceding, -1)
    runs = totals.select("source", "run", "first", F.coalesce(F.sum("rows").over(earlier), F.lit(0)).alias("rows_before"))
    unit = 1 << UNIT_BITS
    targets = targets.withColumnRenamed("source", "from_source")
    plan = pin(runs.join(targets, F.col("source").eqNullSafe(F.col("from_source"))).select(
        "from_source", F.col("run").alias("in_run"), "first", "rows_before", "source_size", "target",
        F.when(F.col("source_size") > 0, F.round(F.col("target") / F.col("source_size") * unit)).otherwise(0)
        .cast("long").alias("rate"),
        F.pmod(F.xxhash64("source", F.lit(seed)), F.lit(unit)).alias("offset")))
    # Every 2^30 documents add a whole number of copies. Left out, it changes no difference, and the sum stays small.
    place = (F.col("rows_before") + F.col("at") - F.col("first")).bitwiseAND(F.lit(unit - 1))
    passed = F.col("offset") + F.col("rate") * place
    return (placed.join(broadcast_if_small(plan), (F.col("run") == F.col("in_run"))
                        & F.col("source").eqNullSafe(F.col("from_source")))
            .select(ROW, "doc_id", "size", "source_size", "target",
                    (F.shiftright(passed + F.col("rate"), UNIT_BITS) - F.shiftright(passed, UNIT_BITS)).alias("copies")))


def mix(documents: DataFrame, **options) -> DataFrame:
    """The mixed corpus: every document as often as ``draw_copies`` takes it.

    Columns stay as they are. Rows that agree in doc_id, source and text are one
    document, which is taken as often as was drawn for all of them.
    """
    drawn = draw_copies(documents, **options).groupBy(ROW).agg(F.sum("copies").cast("int").alias("__copies__"), F.count("*").alias("__rows__"))
    taken = pin(drawn.where("__copies__ > 0"))
    chosen = documents.withColumn(ROW, row_key()).join(broadcast_if_small(taken), ROW)
    copies = F.explode(F.sequence(F.lit(1), "__copies__"))
    mixed = chosen.where("__rows__ = 1").withColumn("__copy__", copies).select(*documents.columns)
    if taken.where("__rows__ > 1").isEmpty():
        return mixed
    repeated = chosen.where("__rows__ > 1").groupBy(ROW, "__copies__").agg(F.first(F.struct(*documents.columns)).alias(PAYLOAD))
    return mixed.union(repeated.withColumn("__copy__", copies).select(f"{PAYLOAD}.*"))
