"""DuckDB statements of the exploration reports (see ``exploration.py``)."""

from ledgerlens.sources.ledger_sql import with_canonical
from ledgerlens.sql_text import money, money_mean, pct

TRANSACTION_COUNT_SQL = "SELECT count(*) AS total_transactions FROM bank_transactions"

DUPLICATE_TRANSACTIONS_SQL = """
SELECT transaction_id, count(*) AS occurrences FROM bank_transactions
GROUP BY transaction_id HAVING count(*) > 1
"""

DATE_RANGE_SQL = with_canonical("""
SELECT min(transaction_ts) AS earliest_transaction, max(transaction_ts) AS latest_transaction
FROM canonical
""")

TYPE_BREAKDOWN_SQL = with_canonical(f"""
SELECT transaction_type, count(*) AS count,
       {pct("count(*)", "(SELECT count(*) FROM canonical)")} AS percentage
FROM canonical GROUP BY transaction_type
""")

CHANNEL_BREAKDOWN_SQL = with_canonical(f"""
SELECT channel, count(*) AS count,
       {pct("count(*)", "(SELECT count(*) FROM canonical)")} AS percentage
FROM canonical GROUP BY channel
""")

LOGIN_ATTEMPT_DISTRIBUTION_SQL = with_canonical(f"""
SELECT login_attempts, count(*) AS transactions,
       {pct("count(*)", "(SELECT count(*) FROM canonical)")} AS percentage
FROM canonical GROUP BY login_attempts
""")

OCCUPATION_DISTRIBUTION_SQL = with_canonical("""
SELECT occupation, count(*) AS transaction_count, count(DISTINCT account_id) AS unique_customers
FROM canonical GROUP BY occupation
""")

AMOUNT_SUMMARY_SQL = with_canonical(f"""
SELECT {money("min(amount)")} AS min_amount, {money("max(amount)")} AS max_amount,
       {money_mean("sum(amount)", "count(amount)")} AS avg_amount,
       {money("sum(amount)")} AS total_volume
FROM canonical
""")

TOP_ACCOUNTS_SQL = with_canonical(f"""
SELECT account_id, count(*) AS transaction_count, {money("sum(amount)")} AS total_spend,
       {money_mean("sum(amount)", "count(amount)")} AS avg_transaction,
       {money("max(account_balance)")} AS max_balance
FROM canonical GROUP BY account_id
ORDER BY total_spend DESC NULLS LAST, account_id ASC NULLS FIRST
LIMIT 10
""")

DATASET_OVERVIEW_SQL = with_canonical("""
SELECT count(*) AS transactions, count(DISTINCT transaction_id) AS distinct_transactions,
       count(DISTINCT account_id) AS accounts,
       count(DISTINCT strftime(transaction_ts, '%Y-%m')) AS months,
       count(DISTINCT CAST(transaction_ts AS DATE)) AS active_days
FROM canonical
""")

MERCHANT_SUMMARY_SQL = with_canonical(f"""
SELECT merchant_id, count(*) AS transactions, {money("sum(amount)")} AS total_volume,
       count(DISTINCT account_id) AS customers,
       CASE WHEN (SELECT sum(amount) FROM canonical) = 0 THEN NULL ELSE
       {pct("sum(amount) * 100", "(SELECT sum(amount) FROM canonical) * 100", 4)} END
           AS volume_share_pct
FROM canonical GROUP BY merchant_id
""")
