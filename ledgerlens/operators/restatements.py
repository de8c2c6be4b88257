"""One current ledger from all feeds, and how far closed months have moved since."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions.calendar import month
from ledgerlens.operators.corrections import apply_corrections
from ledgerlens.operators.quality import deduplicate_transactions
from ledgerlens.schema import CANONICAL_NAMES


def consolidated_ledger(ledger: DataFrame, landed: DataFrame, corrections_raw: DataFrame) -> DataFrame:
    """Delivered records, plus landed ones that were never delivered, with corrections applied.

    ``ledger`` has one row per transaction id. Of several landed lines for an id,
    the last line of the last file counts. ``source`` is 'ledger' or 'landing'.
    """
    fields = [name for name in CANONICAL_NAMES if name not in ("transaction_id", "received_at")]
    newest = F.max_by(F.struct(*fields), F.struct("file_name", "line_no")).alias("newest")
    undelivered = (landed.groupBy("transaction_id").agg(newest)
                   .join(ledger.select("transaction_id"), "transaction_id", "left_anti")
                   .select("transaction_id", "newest.*", F.lit(None).cast("timestamp_ntz").alias("received_at"),
                           F.lit("landing").alias("source")))
    base = ledger.withColumn("source", F.lit("ledger")).unionByName(undelivered)
    return apply_corrections(base, corrections_raw, keys=("source",))


def month_close_restatements(tx: DataFrame, corrections_raw: DataFrame) -> DataFrame:
    """Per month: its figures when it closed, its figures now, and what made the difference.

    A month closes when the next one begins; only what had arrived by then counts
    for its first figures. Each transaction is looked at only for the months that
    its own versions fall in, not for every month of the ledger.
    """
    c = F.col
    close = F.add_months(F.concat("month", F.lit("-01")).cast("date"), 1).cast("timestamp_ntz")
    months = tx.where(c("transaction_ts").isNotNull()).select("transaction_id", month(c("transaction_ts")).alias("month"))
    arrived = tx.join(months.distinct(), "transaction_id").where(c("received_at") < close)
    current_then = deduplicate_transactions(arrived, ("month",)).where(month(c("transaction_ts")) == c("month"))
    then = apply_corrections(current_then, corrections_raw, keys=("month",), before=close).select(
        "transaction_id", "month", c("amount").alias("amount_then"), F.lit(1).alias("was"))
    now = apply_corrections(deduplicate_transactions(tx), corrections_raw).where(c("transaction_ts").isNotNull()).select(
        "transaction_id", month(c("transaction_ts")).alias("month"), "amount", F.lit(1).alias("is"))
    return then.join(now, ["transaction_id", "month"], "full").groupBy("month").agg(
        F.count("was").alias("transactions_at_close"), F.count("is").alias("transactions_now"),
        F.sum("amount_then").cast("decimal(28,2)").alias("volume_at_close"),
        F.sum("amount").cast("decimal(28,2)").alias("volume_now"),
        F.count_if(c("was").isNull()).alias("added"), F.count_if(c("is").isNull()).alias("removed"),
        F.count_if(c("was").isNotNull() & c("is").isNotNull() & ~c("amount_then").eqNullSafe(c("amount")))
        .alias("amount_changed"))
