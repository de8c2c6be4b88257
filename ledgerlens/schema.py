"""Schemas of the raw ledger inputs and of the canonical transaction table."""

from __future__ import annotations

from pyspark.sql import types as T

# The raw ledger as delivered: text dates, float money, labels as typed.
RAW_TRANSACTIONS = T.StructType([
    T.StructField("transaction_id", T.StringType()),
    T.StructField("account_id", T.StringType()),
    T.StructField("transaction_amount", T.DoubleType()),
    T.StructField("transaction_date", T.StringType()),
    T.StructField("transaction_type", T.StringType()),
    T.StructField("channel", T.StringType()),
    T.StructField("login_attempts", T.IntegerType()),
    T.StructField("account_balance", T.DoubleType()),
    T.StructField("customer_occupation", T.StringType()),
    T.StructField("merchant_id", T.StringType()),
    T.StructField("device_id", T.StringType()),
    T.StructField("ip_address", T.StringType()),
    T.StructField("received_at", T.TimestampNTZType()),
])

# The corrections feed: later restatements of ledger transactions.
RAW_CORRECTIONS = T.StructType([
    T.StructField("correction_id", T.LongType()),
    T.StructField("transaction_id", T.StringType()),
    T.StructField("op", T.StringType()),
    T.StructField("changed_at", T.TimestampNTZType()),
    T.StructField("transaction_amount", T.DoubleType()),
    T.StructField("transaction_type", T.StringType()),
    T.StructField("channel", T.StringType()),
    T.StructField("customer_occupation", T.StringType()),
    T.StructField("reason", T.StringType()),
])

# Raw lines of landed CSV export files.
LANDING_LINES = T.StructType([
    T.StructField("file_name", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("line", T.StringType()),
])

# Canonical transaction columns, in order, with their SQL type names.
CANONICAL_COLUMNS: list[tuple[str, str]] = [
    ("transaction_id", "string"),
    ("account_id", "string"),
    ("amount", "decimal(18,2)"),
    ("transaction_ts", "timestamp_ntz"),
    ("transaction_type", "string"),
    ("channel", "string"),
    ("login_attempts", "int"),
    ("account_balance", "decimal(18,2)"),
    ("occupation", "string"),
    ("merchant_id", "string"),
    ("device_id", "string"),
    ("ip_address", "string"),
    ("received_at", "timestamp_ntz"),
]

CANONICAL_NAMES = [name for name, _ in CANONICAL_COLUMNS]

CANONICAL_TRANSACTIONS = T.StructType([
    T.StructField("transaction_id", T.StringType()),
    T.StructField("account_id", T.StringType()),
    T.StructField("amount", T.DecimalType(18, 2)),
    T.StructField("transaction_ts", T.TimestampNTZType()),
    T.StructField("transaction_type", T.StringType()),
    T.StructField("channel", T.StringType()),
    T.StructField("login_attempts", T.IntegerType()),
    T.StructField("account_balance", T.DecimalType(18, 2)),
    T.StructField("occupation", T.StringType()),
    T.StructField("merchant_id", T.StringType()),
    T.StructField("device_id", T.StringType()),
    T.StructField("ip_address", T.StringType()),
    T.StructField("received_at", T.TimestampNTZType()),
])

# The 12 fields of a CSV export line, in header order, mapped to the
# canonical column each one feeds.
EXPORT_HEADER_FIELDS = [
    "TransactionID", "AccountID", "TransactionAmount", "TransactionDate",
    "TransactionType", "Channel", "LoginAttempts", "AccountBalance",
    "CustomerOccupation", "MerchantID", "DeviceID", "IP Address",
]
EXPORT_HEADER = ",".join(EXPORT_HEADER_FIELDS)
