"""DuckDB statements of the corrections reports (see ``corrections.py``)."""

from ledgerlens.operators.quality_sql import DEDUP
from ledgerlens.sources.ledger_sql import with_canonical

CORRECTIONS = """
corr AS (
    SELECT DISTINCT correction_id, transaction_id, lower(trim(op)) AS op,
           CASE WHEN lower(trim(op)) IN ('update', 'delete') THEN lower(trim(op)) ELSE 'other' END AS op_kind,
           changed_at,
           CAST(round(TRY_CAST(CAST(transaction_amount AS VARCHAR) AS DECIMAL(38, 10)), 2) AS DECIMAL(18, 2))
               AS amount,
           CASE lower(trim(transaction_type)) WHEN 'credit' THEN 'Credit' WHEN 'debit' THEN 'Debit' END
               AS transaction_type,
           CASE lower(trim(channel)) WHEN 'atm' THEN 'ATM' WHEN 'branch' THEN 'Branch'
               WHEN 'online' THEN 'Online' END AS channel,
           CASE lower(trim(customer_occupation)) WHEN 'doctor' THEN 'Doctor' WHEN 'engineer' THEN 'Engineer'
               WHEN 'retired' THEN 'Retired' WHEN 'student' THEN 'Student' END AS occupation
    FROM txn_corrections)
"""

ORPHAN_CORRECTIONS_SQL = """
SELECT DISTINCT correction_id, transaction_id, lower(trim(op)) AS op, changed_at FROM txn_corrections c
WHERE NOT EXISTS (SELECT 1 FROM bank_transactions b WHERE b.transaction_id = c.transaction_id)
"""

CORRECTION_SUMMARY_SQL = with_canonical(f""", {CORRECTIONS}
SELECT op_kind, count(DISTINCT correction_id) AS corrections, count(DISTINCT transaction_id) AS transactions,
       count_if(NOT EXISTS (SELECT 1 FROM bank_transactions b WHERE b.transaction_id = corr.transaction_id))
           AS orphaned,
       count_if(op_kind = 'update' AND amount IS NULL AND transaction_type IS NULL AND channel IS NULL
                AND occupation IS NULL) AS empty_updates
FROM corr GROUP BY op_kind
""")


def _latest(field: str) -> str:
    return f"""(SELECT u.{field} FROM applicable u WHERE u.transaction_id = d.transaction_id
             AND u.op_kind = 'update' AND u.{field} IS NOT NULL
             ORDER BY u.changed_at DESC, u.correction_id DESC LIMIT 1)"""


# The corrected ledger as a CTE named ``corrected`` (needs DEDUP and CORRECTIONS).
CORRECTED = f"""
applicable AS (SELECT * FROM corr WHERE op_kind IN ('update', 'delete')
               AND transaction_id IN (SELECT transaction_id FROM dedup)),
corrected AS (
SELECT d.transaction_id, d.account_id, coalesce({_latest("amount")}, d.amount) AS amount, d.transaction_ts,
       coalesce({_latest("transaction_type")}, d.transaction_type) AS transaction_type,
       coalesce({_latest("channel")}, d.channel) AS channel, d.login_attempts, d.account_balance,
       coalesce({_latest("occupation")}, d.occupation) AS occupation,
       d.merchant_id, d.device_id, d.ip_address, d.received_at,
       (SELECT count(*) FROM applicable u WHERE u.transaction_id = d.transaction_id AND u.op_kind = 'update')
           AS corrections_applied,
       (SELECT max(changed_at) FROM applicable u WHERE u.transaction_id = d.transaction_id
            AND u.op_kind = 'update') AS last_changed_at
FROM dedup d
WHERE NOT EXISTS (SELECT 1 FROM applicable u WHERE u.transaction_id = d.transaction_id AND u.op_kind = 'delete'))
"""

APPLY_CORRECTIONS_SQL = with_canonical(f""", {DEDUP}, {CORRECTIONS}, {CORRECTED}
SELECT * FROM corrected
""")
