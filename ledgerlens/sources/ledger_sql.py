"""DuckDB statement of the ledger normalisation (the canonical rows)."""

CANONICAL_TRANSACTIONS_SQL = """
SELECT
    transaction_id,
    nullif(trim(account_id), '') AS account_id,
    CAST(round(TRY_CAST(CAST(transaction_amount AS VARCHAR) AS DECIMAL(38, 10)), 2) AS DECIMAL(18, 2)) AS amount,
    CASE WHEN regexp_full_match(trim(transaction_date),
                                '[0-9]{4}-[0-9]{2}-[0-9]{2}([ T][0-9]{2}:[0-9]{2}:[0-9]{2})?')
         THEN TRY_CAST(replace(trim(transaction_date), 'T', ' ') AS TIMESTAMP) END AS transaction_ts,
    CASE lower(trim(transaction_type)) WHEN 'credit' THEN 'Credit' WHEN 'debit' THEN 'Debit' END
        AS transaction_type,
    CASE lower(trim(channel)) WHEN 'atm' THEN 'ATM' WHEN 'branch' THEN 'Branch'
        WHEN 'online' THEN 'Online' END AS channel,
    login_attempts,
    CAST(round(TRY_CAST(CAST(account_balance AS VARCHAR) AS DECIMAL(38, 10)), 2) AS DECIMAL(18, 2))
        AS account_balance,
    CASE lower(trim(customer_occupation)) WHEN 'doctor' THEN 'Doctor' WHEN 'engineer' THEN 'Engineer'
        WHEN 'retired' THEN 'Retired' WHEN 'student' THEN 'Student' END AS occupation,
    nullif(trim(merchant_id), '') AS merchant_id,
    nullif(trim(device_id), '') AS device_id,
    nullif(trim(ip_address), '') AS ip_address,
    received_at
FROM bank_transactions
"""


def with_canonical(body: str) -> str:
    """Prefix a statement with the ``canonical`` CTE (and ``dedup`` if used)."""
    return f"WITH canonical AS ({CANONICAL_TRANSACTIONS_SQL}) {body}"
