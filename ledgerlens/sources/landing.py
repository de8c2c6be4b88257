"""Landed CSV export lines: parse, accept or quarantine, and summarise.

Each physical line is one row; parsing is a projection of built-in string
functions (a quote-aware field regex), so it runs inside whole-stage codegen
and scales with the number of lines. Every line gets exactly one status:
skipped (empty or a header), accepted, or rejected with a reason.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions.labels import (
    CHANNELS, OCCUPATIONS, TRANSACTION_TYPES, canonical_label, cents,
    parse_transaction_time, trimmed_or_null,
)
from ledgerlens.schema import EXPORT_HEADER

# One field: plain characters, quoted runs ("..." with "" inside counting as
# two runs), or a quote left open to the end of the line. A field starts at
# a comma; the line gets one in front, so that an empty first field counts too.
# Possessive runs (++) keep the matcher from recursing once per character.
FIELD_PATTERN = r',((?:[^,"]++|"[^"]*+"|"[^"]*+\z)*+)'

PLAIN_NUMBER = r"^-?[0-9]+(\.[0-9]+)?\z"
PLAIN_DIGITS = r"^[0-9]+\z"

SKIPPED, ACCEPTED, REJECTED = "skipped", "accepted", "rejected"


def field(i: int) -> Column:
    """The i-th (0-based) parsed field, NULL when the line has fewer."""
    return F.try_element_at(F.col("fields"), F.lit(i + 1))


def _clean_field(raw: Column) -> Column:
    quoted = raw.startswith('"')
    closed = quoted & (F.length(raw) >= 2) & raw.endswith('"')
    body = F.when(quoted, F.substring(raw, 2, 2 ** 31 - 1)).otherwise(raw)
    stripped = F.when(closed, F.regexp_replace(body, r'"\z', "")).otherwise(body)
    value = F.when(quoted, F.regexp_replace(stripped, '""', '"')).otherwise(raw)
    return F.when(value != F.lit(""), value)


def classify_lines(lines: DataFrame) -> DataFrame:
    """Every landed line with its cleaned text, fields, status and reason."""
    c = F.col
    text = F.regexp_replace(c("line"), r"\r\z", "")
    text = F.when(c("line_no") == 1, F.regexp_replace(text, "^\ufeff", "")).otherwise(text)
    fields = F.transform(F.regexp_extract_all(F.concat(F.lit(","), c("clean")), F.lit(FIELD_PATTERN), 1), _clean_field)
    # The split is produced by a generator (one output row per line): filters
    # on the status below cannot be pushed beneath it, so the quote-aware
    # split runs once per line instead of once per use.
    df = lines.withColumn("clean", text).select(
        "*", F.inline(F.array(F.struct(fields.alias("fields")))))
    n = F.size("fields")
    skipped = (c("clean") == F.lit("")) | (c("clean") == F.lit(EXPORT_HEADER))

    def bad_number(col: Column, pattern: str) -> Column:
        t = F.trim(F.coalesce(col, F.lit("")))
        return (t != F.lit("")) & ~t.rlike(pattern)

    missing_id = F.trim(F.coalesce(field(0), F.lit(""))) == F.lit("")
    reason = (F.when(n != 12, F.lit("field_count"))
              .when(missing_id, F.lit("missing_id"))
              .when(bad_number(field(2), PLAIN_NUMBER)
                    | bad_number(field(6), PLAIN_DIGITS)
                    | bad_number(field(7), PLAIN_NUMBER), F.lit("bad_number")))
    status = F.when(skipped, F.lit(SKIPPED)).when(reason.isNull(), F.lit(ACCEPTED)).otherwise(F.lit(REJECTED))
    return df.withColumn("status", status).withColumn(
        "reason", F.when(status == F.lit(REJECTED), reason))


def _to_canonical(df: DataFrame) -> DataFrame:
    c = F.col

    return df.select(
        "file_name", "line_no",
        field(0).alias("transaction_id"),
        trimmed_or_null(field(1)).alias("account_id"),
        cents(F.trim(field(2)).try_cast("double")).alias("amount"),
        parse_transaction_time(field(3)).alias("transaction_ts"),
        canonical_label(field(4), TRANSACTION_TYPES).alias("transaction_type"),
        canonical_label(field(5), CHANNELS).alias("channel"),
        F.trim(field(6)).try_cast("int").alias("login_attempts"),
        cents(F.trim(field(7)).try_cast("double")).alias("account_balance"),
        canonical_label(field(8), OCCUPATIONS).alias("occupation"),
        trimmed_or_null(field(9)).alias("merchant_id"),
        trimmed_or_null(field(10)).alias("device_id"),
        trimmed_or_null(field(11)).alias("ip_address"),
    )


def _classified(lines: DataFrame) -> DataFrame:
    return lines if "status" in lines.columns else classify_lines(lines)


def ingest_landing_lines(lines: DataFrame) -> DataFrame:
    """Accepted lines parsed into canonical transactions, keeping their origin.

    Takes raw landed lines, or lines already passed through
    :func:`classify_lines`."""
    return _to_canonical(_classified(lines).where(F.col("status") == ACCEPTED))


def landing_quarantine(lines: DataFrame) -> DataFrame:
    """Lines that are neither skipped nor accepted, with the first failed check."""
    return (_classified(lines).where(F.col("status") == REJECTED)
            .select("file_name", "line_no", "line", "reason"))


def landing_file_summary(lines: DataFrame) -> DataFrame:
    """Per file: lines skipped, accepted and rejected, distinct ids and
    repeated accepted lines."""
    c = F.col
    df = classify_lines(lines)
    accepted = c("status") == ACCEPTED
    return df.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("total_lines"),
        F.count_if(c("status") == SKIPPED).alias("skipped_lines"),
        F.count_if(accepted).alias("accepted_lines"),
        F.count_if(c("status") == REJECTED).alias("rejected_lines"),
        F.count_distinct(F.when(accepted, field(0))).alias("distinct_transactions"),
        (F.count_if(accepted) - F.count_distinct(F.when(accepted, c("clean")))).alias("duplicate_lines"),
    )
