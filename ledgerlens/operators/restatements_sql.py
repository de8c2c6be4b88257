"""DuckDB statement of the month-close report (see ``restatements.py``)."""

from ledgerlens.operators.corrections_sql import CORRECTIONS
from ledgerlens.operators.quality_sql import NEWEST_FIRST
from ledgerlens.sources.ledger_sql import with_canonical

# The whole ledger is rebuilt as of every month's close, and once as of now.
MONTH_CLOSE_RESTATEMENTS_SQL = with_canonical(f""", {CORRECTIONS},
closes AS (
    SELECT DISTINCT strftime(transaction_ts, '%Y-%m') AS state, date_trunc('month', transaction_ts) + INTERVAL 1 MONTH AS upto
    FROM canonical WHERE transaction_ts IS NOT NULL
    UNION ALL SELECT 'now', TIMESTAMP '9999-01-01'),
versions AS (
    SELECT state, canonical.*, row_number() OVER (PARTITION BY state, transaction_id ORDER BY {NEWEST_FIRST}) AS rn
    FROM canonical JOIN closes ON received_at < upto),
changes AS (
    SELECT state, transaction_id, count_if(op_kind = 'delete') AS deletes,
           last(amount ORDER BY changed_at, correction_id) FILTER (WHERE op_kind = 'update' AND amount IS NOT NULL) AS amount
    FROM corr JOIN closes ON changed_at < upto GROUP BY ALL),
states AS (
    SELECT v.state, v.transaction_id, strftime(v.transaction_ts, '%Y-%m') AS month, coalesce(c.amount, v.amount) AS amount
    FROM versions v LEFT JOIN changes c ON c.state = v.state AND c.transaction_id = v.transaction_id
    WHERE rn = 1 AND v.transaction_ts IS NOT NULL AND coalesce(deletes, 0) = 0),
a AS (SELECT * FROM states WHERE state = month),
b AS (SELECT * FROM states WHERE state = 'now')
SELECT coalesce(a.month, b.month) AS month, count(a.state) AS transactions_at_close, count(b.state) AS transactions_now,
       sum(a.amount) AS volume_at_close, sum(b.amount) AS volume_now,
       count_if(a.state IS NULL) AS added, count_if(b.state IS NULL) AS removed,
       count_if(a.state IS NOT NULL AND b.state IS NOT NULL AND a.amount IS DISTINCT FROM b.amount) AS amount_changed
FROM a FULL JOIN b ON a.transaction_id = b.transaction_id AND a.month = b.month GROUP BY 1
""")
