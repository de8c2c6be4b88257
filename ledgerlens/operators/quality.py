"""Data quality: repeated deliveries, rule violations, late records, and the
unreliable occupation attribute."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions.calendar import MICROS_PER_DAY, MICROS_PER_HOUR, month
from ledgerlens.functions.rounding import exact_ratio, percentage
from ledgerlens.schema import CANONICAL_NAMES

# Columns that rank versions of one transaction, most significant first:
# the latest delivery wins, and remaining ties go to the greatest content.
VERSION_ORDER = ["received_at", "account_id", "amount", "transaction_ts", "transaction_type",
                 "channel", "login_attempts", "account_balance", "occupation", "merchant_id",
                 "device_id", "ip_address"]

# Validation rule codes, in the (alphabetical) order they are listed.
ISSUE_CODES = ["bad_amount", "bad_channel", "bad_date", "bad_login", "bad_type",
               "missing_account", "missing_balance"]


def deduplicate_transactions(tx: DataFrame, extra_keys: tuple[str, ...] = (),
                             columns: Collection[str] = VERSION_ORDER) -> DataFrame:
    """One current version per transaction id.

    ``max`` of a struct ordered by :data:`VERSION_ORDER` (NULL lowest) is an
    ordinary aggregate, so repeats collapse in the partial aggregation before
    the shuffle and a much-repeated id never piles up in one task. Running it
    on its own output returns the same rows.

    ``extra_keys`` are columns functionally dependent on the id (such as a
    storage bucket) to keep in the output; grouping by them lets a caller
    that has already partitioned by them avoid another shuffle.

    ``columns`` are those wanted besides the id. Only the ranking columns up to
    the last of these are compared and kept in memory. Their values are the same,
    since the greatest version also begins with the greatest values.
    """
    ranked = VERSION_ORDER[:1 + max(VERSION_ORDER.index(name) for name in columns)]
    best = F.max(F.struct(*[F.col(c) for c in ranked])).alias("v")
    wanted = [name for name in CANONICAL_NAMES if name == "transaction_id" or name in columns]
    return (tx.groupBy(*extra_keys, "transaction_id").agg(best)
            .select(*extra_keys, "transaction_id", *[F.col(f"v.{c}").alias(c) for c in ranked])
            .select(*wanted, *extra_keys))


def conflicting_duplicates(tx: DataFrame) -> DataFrame:
    """Ids whose repeated rows differ in content (not just arrival time).

    Versions are told apart by a SHA-256 digest of all their columns, so the
    aggregate holds a short key for every row instead of the whole row.
    """
    content = F.to_json(F.struct(*[c for c in CANONICAL_NAMES if c not in ("transaction_id", "received_at")]),
                        {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"})
    rows = tx.select("transaction_id", "amount", F.unhex(F.sha2(content, 256)).alias("version"))
    g = rows.groupBy("transaction_id").agg(
        F.count(F.lit(1)).alias("occurrences"),
        F.count_distinct("version").alias("versions"),
        F.max("amount").alias("mx"), F.min("amount").alias("mn"))
    return g.where(F.col("versions") >= 2).select(
        "transaction_id", "occurrences", "versions",
        F.coalesce(F.col("mx") - F.col("mn"), F.lit(0)).cast("decimal(18,2)").alias("amount_spread"))


def issue_codes(tx: DataFrame) -> DataFrame:
    """Canonical rows with an ``issues`` array naming every rule they break."""
    c = F.col
    checks = {
        "bad_amount": c("amount").isNull() | (c("amount") <= 0),
        "bad_channel": c("channel").isNull(),
        "bad_date": c("transaction_ts").isNull(),
        "bad_login": c("login_attempts").isNull() | (c("login_attempts") < 1),
        "bad_type": c("transaction_type").isNull(),
        "missing_account": c("account_id").isNull(),
        "missing_balance": c("account_balance").isNull(),
    }
    codes = F.array(*[F.when(checks[code], F.lit(code)) for code in ISSUE_CODES])
    return tx.withColumn("issues", F.filter(codes, lambda x: x.isNotNull()))


def validate_transactions(tx: DataFrame) -> DataFrame:
    """Rows breaking at least one rule, with the sorted list of rule codes."""
    return (issue_codes(tx).where(F.size("issues") > 0)
            .select("transaction_id", "received_at", "issues"))


def validation_summary(tx: DataFrame) -> DataFrame:
    """Rows failing each rule (all seven listed) and their share of all rows."""
    flagged = issue_codes(tx)
    counts = flagged.agg(
        F.count(F.lit(1)).alias("__all"),
        *[F.count_if(F.array_contains("issues", code)).alias(code) for code in ISSUE_CODES])
    entries = [F.struct(F.lit(code).alias("issue"), F.col(code).cast("long").alias("failing_rows"))
               for code in ISSUE_CODES]
    return counts.select("__all", F.inline(F.array(*entries))).select(
        "issue", "failing_rows", percentage(F.col("failing_rows"), F.col("__all")).alias("pct_rows"))


def _delay_micros() -> F.Column:
    return F.timestamp_diff("MICROSECOND", F.col("transaction_ts"), F.col("received_at"))


def late_arrivals(tx: DataFrame, max_delay_hours: float = 24) -> DataFrame:
    """Rows that landed more than ``max_delay_hours`` after they happened."""
    delay = _delay_micros()
    limit = int(round(max_delay_hours * MICROS_PER_HOUR))
    return (tx.where(F.col("transaction_ts").isNotNull() & (delay > F.lit(limit)))
            .select("transaction_id", "account_id", "transaction_ts", "received_at",
                    exact_ratio(delay, F.lit(MICROS_PER_HOUR), scale=2).alias("delay_hours")))


def arrival_delay_distribution(tx: DataFrame) -> DataFrame:
    """Rows per (transaction month, delay band) and their share of the month."""
    d = _delay_micros()
    band = (F.when(F.col("transaction_ts").isNull(), "unknown")
            .when(d < 0, "negative")
            .when(d < MICROS_PER_HOUR, "<1h")
            .when(d < MICROS_PER_DAY, "1h-1d")
            .when(d < 7 * MICROS_PER_DAY, "1d-7d")
            .when(d < 30 * MICROS_PER_DAY, "7d-30d")
            .otherwise(">=30d"))
    g = tx.groupBy(month(F.col("transaction_ts")).alias("month"), band.alias("band")).agg(
        F.count(F.lit(1)).alias("rows"))
    per_month = g.groupBy("month").agg(F.sum("rows").alias("month_rows"))
    j = g.join(per_month, g["month"].eqNullSafe(per_month["month"])).drop(per_month["month"])
    return j.select("month", "band", "rows",
                    percentage(F.col("rows"), F.col("month_rows")).alias("pct_of_month"))


def _occupations_per_account(tx: DataFrame) -> DataFrame:
    return (tx.where(F.col("account_id").isNotNull())
            .groupBy("account_id")
            .agg(F.count_distinct("occupation").alias("occupation_count"),
                 F.collect_set("occupation").alias("labels"),
                 F.count("occupation").alias("label_rows"))
            .where(F.col("occupation_count") > 1))


def occupation_conflicts(tx: DataFrame) -> DataFrame:
    """Accounts recorded with more than one distinct occupation label."""
    return (tx.where(F.col("account_id").isNotNull())
            .groupBy("account_id").agg(F.count_distinct("occupation").alias("occupation_count"))
            .where(F.col("occupation_count") > 1))


def occupation_labels(tx: DataFrame) -> DataFrame:
    """For each conflicting account, its sorted labels and labelled rows.

    Labels are canonical (at most four values), so the collected set is
    bounded whatever the account's size.
    """
    g = _occupations_per_account(tx)
    return g.select("account_id", F.array_join(F.array_sort("labels"), ",").alias("labels"),
                    "label_rows")
