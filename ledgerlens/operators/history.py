"""The ledger as of any past moment."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.operators.corrections import CORRECTED_FIELDS, normalize_corrections
from ledgerlens.operators.quality import VERSION_ORDER

# What a version shows: everything but the time its record arrived.
SHOWN = ["account_id", "amount", "transaction_ts", "transaction_type", "channel", "login_attempts", "account_balance",
         "occupation", "merchant_id", "device_id", "ip_address"]


def ledger_history(tx: DataFrame, corrections_raw: DataFrame) -> DataFrame:
    """Every version of every transaction, with the period in which it was valid.

    A version is valid from ``valid_from`` until just before ``valid_to`` (NULL: still).
    The rows valid at some time are the corrected ledger, had only the records and
    corrections up to that time existed. A record or correction that changes
    nothing starts no version; a deleted transaction has none from then on.

    Only arrivals and corrections can change a transaction. So its state is worked
    out at each of these moments, from running maxima over the moments before, and
    moments that changed nothing are left out. Repeated records are dropped first.
    """
    c = F.col
    records = tx.select("transaction_id", *VERSION_ORDER).distinct().select(
        "transaction_id", c("received_at").alias("at"), F.struct(*VERSION_ORDER).alias("record"))
    changes = normalize_corrections(corrections_raw).where("op_kind <> 'other'").select(
        "transaction_id", c("changed_at").alias("at"), (c("op_kind") == "delete").alias("deletes"), *[
            F.when((c("op_kind") == "update") & c(name).isNotNull(), F.struct("changed_at", "correction_id", name)).alias(f"new_{name}")
            for name in CORRECTED_FIELDS])
    so_far = Window.partitionBy("transaction_id").orderBy("at").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    states = records.unionByName(changes, allowMissingColumns=True).select(
        "transaction_id", "at", F.max("record").over(so_far).alias("record"), F.max("deletes").over(so_far).alias("deleted"),
        *[F.max(f"new_{name}").over(so_far).alias(f"new_{name}") for name in CORRECTED_FIELDS])
    shown = F.struct(*[
        (F.coalesce(c(f"new_{name}.{name}"), c(f"record.{name}")) if name in CORRECTED_FIELDS else c(f"record.{name}")).alias(name)
        for name in SHOWN])
    present = c("record").isNotNull() & ~F.coalesce("deleted", F.lit(False))
    in_order = Window.partitionBy("transaction_id").orderBy("at")
    # All events of one moment see the same state, so only the first can differ from the one before.
    turns = (states.select("transaction_id", "at", F.when(present, shown).alias("shown"))
             .withColumn("before", F.lag("shown").over(in_order)).where(~c("shown").eqNullSafe(c("before")))
             .withColumn("until", F.lead("at").over(in_order)))
    return turns.where("shown is not null").select("transaction_id", "shown.*", c("at").alias("valid_from"), c("until").alias("valid_to"))


def ledger_as_of(history: DataFrame, moment: str) -> DataFrame:
    """The transactions of a stored history as they stood at a moment (timestamp text)."""
    at = F.lit(moment).cast("timestamp_ntz")
    return history.where((F.col("valid_from") <= at) & (F.col("valid_to").isNull() | (F.col("valid_to") > at))).drop("valid_from", "valid_to")
