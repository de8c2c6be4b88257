"""The ledger source: read raw transactions and normalise them.

``normalize_transactions`` turns raw ledger rows into canonical rows, the typed
table every report works on. It is one projection, so Spark fuses it into the
scan stage and prunes every column a report does not use.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlens.functions.labels import (
    CHANNELS, OCCUPATIONS, TRANSACTION_TYPES, canonical_label, cents,
    parse_transaction_time, trimmed_or_null,
)
from ledgerlens.schema import (
    CANONICAL_NAMES, EXPORT_HEADER_FIELDS, LANDING_LINES, RAW_CORRECTIONS, RAW_TRANSACTIONS,
)

# Raw ledger column fed by each field of a CSV export, in header order.
EXPORT_TO_RAW = dict(zip(EXPORT_HEADER_FIELDS, [f.name for f in RAW_TRANSACTIONS.fields][:12]))


def read_raw_transactions(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Read the raw ledger with its declared schema (no inference)."""
    reader = spark.read.schema(RAW_TRANSACTIONS)
    if fmt == "csv":
        reader = reader.option("header", True)
    return reader.format(fmt).load(path)


def read_transactions(spark: SparkSession, source: str, fmt: str = "parquet") -> DataFrame:
    """Raw ledger rows from a parquet folder or file, a CSV export, or a
    catalog table (``fmt="table"``).

    CSV exports carry the source headers (``TransactionID`` ... ``IP
    Address``); their fields are read as text by position, typed like the
    raw ledger (text that is not a number becomes NULL) and given a NULL
    ``received_at``.
    """
    if fmt == "table":
        return spark.table(source)
    if fmt != "csv":
        return read_raw_transactions(spark, source, fmt)
    text_schema = T.StructType([T.StructField(h, T.StringType()) for h in EXPORT_HEADER_FIELDS])
    exported = spark.read.schema(text_schema).option("header", True).option("mode", "PERMISSIVE").csv(source)
    raw_types = {f.name: f.dataType for f in RAW_TRANSACTIONS.fields}
    cols = []
    for header, name in EXPORT_TO_RAW.items():
        col = F.col(f"`{header}`")
        if raw_types[name] != T.StringType():
            col = F.trim(col).try_cast(raw_types[name])
        cols.append(col.alias(name))
    return exported.select(*cols, F.lit(None).cast("timestamp_ntz").alias("received_at"))


def read_corrections(spark: SparkSession, path: str) -> DataFrame:
    """Read the corrections feed with its declared schema."""
    return spark.read.schema(RAW_CORRECTIONS).parquet(path)


def read_landing_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read landed CSV export lines with their declared schema."""
    return spark.read.schema(LANDING_LINES).parquet(path)


REQUIRED_RAW = ["transaction_id", "account_id", "transaction_amount", "transaction_date",
                "transaction_type", "channel", "login_attempts", "account_balance",
                "customer_occupation"]
OPTIONAL_RAW = ["merchant_id", "device_id", "ip_address", "received_at"]


def normalize_transactions(raw: DataFrame, columns: dict[str, str] | None = None) -> DataFrame:
    """Canonical rows from raw ledger rows; one output row per input row.

    * ids (account, merchant, device, address): blanks trimmed, empty -> NULL
    * amount, account_balance: rounded to cents from the shortest decimal form
    * transaction_ts: one of three ISO layouts, zone-less, else NULL
    * type, channel, occupation: case-insensitive match to the canonical
      spelling, anything else NULL
    * transaction_id, login_attempts, received_at: as given

    ``columns`` maps raw column names to the names of ``raw`` when they
    differ. A missing required column is an error; missing optional ones
    (merchant, device, address, arrival time) become NULL.
    """
    raw = _with_raw_names(raw, columns or {})
    c = F.col
    return raw.select(
        c("transaction_id"),
        trimmed_or_null(c("account_id")).alias("account_id"),
        cents(c("transaction_amount")).alias("amount"),
        parse_transaction_time(c("transaction_date")).alias("transaction_ts"),
        canonical_label(c("transaction_type"), TRANSACTION_TYPES).alias("transaction_type"),
        canonical_label(c("channel"), CHANNELS).alias("channel"),
        c("login_attempts").cast("int").alias("login_attempts"),
        cents(c("account_balance")).alias("account_balance"),
        canonical_label(c("customer_occupation"), OCCUPATIONS).alias("occupation"),
        trimmed_or_null(c("merchant_id")).alias("merchant_id"),
        trimmed_or_null(c("device_id")).alias("device_id"),
        trimmed_or_null(c("ip_address")).alias("ip_address"),
        c("received_at").cast("timestamp_ntz").alias("received_at"),
    )


def _with_raw_names(raw: DataFrame, columns: dict[str, str]) -> DataFrame:
    present = set(raw.columns)
    missing = [n for n in REQUIRED_RAW if columns.get(n, n) not in present]
    if missing:
        raise ValueError(f"ledger input lacks required columns: {', '.join(missing)}")
    types = {f.name: f.dataType for f in RAW_TRANSACTIONS.fields}
    out = []
    for name in REQUIRED_RAW + OPTIONAL_RAW:
        source = columns.get(name, name)
        out.append((F.col(f"`{source}`") if source in present else F.lit(None).cast(types[name]))
                   .alias(name))
    return raw.select(*out)


def load_transactions(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Read the raw ledger at ``path`` and return canonical rows."""
    return normalize_transactions(read_raw_transactions(spark, path, fmt))


def canonical_columns(df: DataFrame) -> DataFrame:
    """Select the canonical columns, in order."""
    return df.select(*CANONICAL_NAMES)
