"""The corrections feed: restatements merged into the deduplicated ledger."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions.labels import (
    CHANNELS, OCCUPATIONS, TRANSACTION_TYPES, canonical_label, cents,
)
from ledgerlens.schema import CANONICAL_NAMES

CORRECTED_FIELDS = ["amount", "transaction_type", "channel", "occupation"]


def normalize_corrections(raw: DataFrame) -> DataFrame:
    """One row per correction id, with the operation and new values
    normalised like ledger rows (amount in cents, canonical labels)."""
    c = F.col
    op = F.lower(F.trim(c("op")))
    return raw.dropDuplicates(["correction_id"]).select(
        "correction_id", "transaction_id",
        op.alias("op"),
        F.when(op.isin("update", "delete"), op).otherwise(F.lit("other")).alias("op_kind"),
        "changed_at",
        cents(c("transaction_amount")).alias("amount"),
        canonical_label(c("transaction_type"), TRANSACTION_TYPES).alias("transaction_type"),
        canonical_label(c("channel"), CHANNELS).alias("channel"),
        canonical_label(c("customer_occupation"), OCCUPATIONS).alias("occupation"),
    )


def apply_corrections(base: DataFrame, corrections_raw: DataFrame, keys: tuple[str, ...] = (),
                      before: Column | None = None) -> DataFrame:
    """Merge corrections into ``base`` (one row per transaction id and ``keys``).

    A transaction with any applicable delete is removed. Otherwise each
    corrected field takes the value of the latest update that sets it
    (ordered by changed_at, then correction_id) and keeps its base value when
    none does. All corrections of a transaction are folded in one aggregate;
    applying the same feed twice gives the same rows.

    ``keys`` are further columns of ``base``, never NULL, to tell several rows of
    an id apart and to keep in the result. ``before``, a time that may depend on
    them, leaves out corrections made at that time or later.
    """
    same = ["transaction_id", *keys]
    c = F.col
    corr = normalize_corrections(corrections_raw).where(c("op_kind") != "other")
    corr = corr.join(base.select(*same), "transaction_id")
    if before is not None:
        corr = corr.where(c("changed_at") < before)
    is_update = c("op_kind") == "update"
    order = F.struct(c("changed_at"), c("correction_id"))
    folded = corr.groupBy(*same).agg(
        F.max((c("op_kind") == "delete").cast("int")).alias("deleted"),
        F.count_if(is_update).alias("corrections_applied"),
        F.max(F.when(is_update, c("changed_at"))).alias("last_changed_at"),
        *[F.max_by(c(f), F.when(is_update & c(f).isNotNull(), order)).alias(f"new_{f}")
          for f in CORRECTED_FIELDS],
    )
    j = base.join(folded, same, "left").where(
        c("deleted").isNull() | (c("deleted") == 0))
    out = []
    for name in CANONICAL_NAMES:
        out.append(F.coalesce(c(f"new_{name}"), c(name)).alias(name)
                   if name in CORRECTED_FIELDS else c(name))
    return j.select(*out, *keys,
                    F.coalesce(c("corrections_applied"), F.lit(0)).cast("long").alias("corrections_applied"),
                    "last_changed_at")


def orphan_corrections(corrections_raw: DataFrame, raw_tx: DataFrame) -> DataFrame:
    """Corrections whose transaction id matches no delivered transaction."""
    corr = corrections_raw.dropDuplicates(["correction_id"])
    known = raw_tx.select("transaction_id")
    return corr.join(known, "transaction_id", "left_anti").select(
        "correction_id", "transaction_id", F.lower(F.trim("op")).alias("op"), "changed_at")


def correction_summary(corrections_raw: DataFrame, raw_tx: DataFrame) -> DataFrame:
    """Per operation kind: corrections, transactions touched, orphans and
    updates that change nothing."""
    c = F.col
    corr = normalize_corrections(corrections_raw)
    known = raw_tx.select("transaction_id").distinct().withColumn("known", F.lit(True))
    j = corr.join(known, "transaction_id", "left")
    all_null = None
    for f in CORRECTED_FIELDS:
        all_null = c(f).isNull() if all_null is None else all_null & c(f).isNull()
    empty = (c("op_kind") == "update") & all_null
    return j.groupBy("op_kind").agg(
        F.count_distinct("correction_id").alias("corrections"),
        F.count_distinct("transaction_id").alias("transactions"),
        F.count_if(c("known").isNull()).alias("orphaned"),
        F.count_if(empty).alias("empty_updates"),
    )
