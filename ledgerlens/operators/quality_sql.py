"""DuckDB statements of the data-quality reports (see ``quality.py``)."""

from ledgerlens.sources.ledger_sql import with_canonical
from ledgerlens.sql_text import pct, round_ratio

COLUMNS = ("transaction_id, account_id, amount, transaction_ts, transaction_type, channel, "
           "login_attempts, account_balance, occupation, merchant_id, device_id, ip_address, received_at")

# Latest delivery first, then the greatest content, NULL lowest.
NEWEST_FIRST = """
        received_at DESC NULLS LAST, account_id DESC NULLS LAST, amount DESC NULLS LAST,
        transaction_ts DESC NULLS LAST, transaction_type DESC NULLS LAST, channel DESC NULLS LAST,
        login_attempts DESC NULLS LAST, account_balance DESC NULLS LAST, occupation DESC NULLS LAST,
        merchant_id DESC NULLS LAST, device_id DESC NULLS LAST, ip_address DESC NULLS LAST"""

DEDUP = f"""
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY transaction_id ORDER BY {NEWEST_FIRST}) AS rn
    FROM canonical),
dedup AS (SELECT {COLUMNS} FROM ranked WHERE rn = 1)
"""

DEDUPLICATE_TRANSACTIONS_SQL = with_canonical(f""", {DEDUP} SELECT * FROM dedup""")

CONFLICTING_DUPLICATES_SQL = with_canonical("""
SELECT transaction_id, count(*) AS occurrences,
       count(DISTINCT (account_id, amount, transaction_ts, transaction_type, channel, login_attempts,
                       account_balance, occupation, merchant_id, device_id, ip_address)) AS versions,
       CAST(coalesce(max(amount) - min(amount), 0) AS DECIMAL(18, 2)) AS amount_spread
FROM canonical GROUP BY transaction_id
HAVING count(DISTINCT (account_id, amount, transaction_ts, transaction_type, channel, login_attempts,
                       account_balance, occupation, merchant_id, device_id, ip_address)) >= 2
""")

ISSUES = """
issues AS (
    SELECT transaction_id, received_at, list_filter([
        CASE WHEN amount IS NULL OR amount <= 0 THEN 'bad_amount' END,
        CASE WHEN channel IS NULL THEN 'bad_channel' END,
        CASE WHEN transaction_ts IS NULL THEN 'bad_date' END,
        CASE WHEN login_attempts IS NULL OR login_attempts < 1 THEN 'bad_login' END,
        CASE WHEN transaction_type IS NULL THEN 'bad_type' END,
        CASE WHEN account_id IS NULL THEN 'missing_account' END,
        CASE WHEN account_balance IS NULL THEN 'missing_balance' END], lambda x: x IS NOT NULL) AS issues
    FROM canonical)
"""

VALIDATE_TRANSACTIONS_SQL = with_canonical(f""", {ISSUES}
SELECT transaction_id, received_at, issues FROM issues WHERE len(issues) > 0
""")

VALIDATION_SUMMARY_SQL = with_canonical(f""", {ISSUES},
codes AS (SELECT * FROM (VALUES ('bad_amount'), ('bad_channel'), ('bad_date'), ('bad_login'),
                                ('bad_type'), ('missing_account'), ('missing_balance')) t(issue)),
hits AS (SELECT unnest(issues) AS issue FROM issues),
c AS (SELECT codes.issue, count(hits.issue) AS failing_rows FROM codes LEFT JOIN hits USING (issue)
      GROUP BY codes.issue)
SELECT issue, failing_rows, {pct("failing_rows", "(SELECT count(*) FROM canonical)")} AS pct_rows FROM c
""")

LATE_ARRIVALS_SQL = with_canonical(f"""
SELECT transaction_id, account_id, transaction_ts, received_at,
       {round_ratio("date_diff('microsecond', transaction_ts, received_at)", "3600000000")} AS delay_hours
FROM canonical
WHERE transaction_ts IS NOT NULL AND date_diff('microsecond', transaction_ts, received_at) > 86400000000
""")

ARRIVAL_DELAY_DISTRIBUTION_SQL = with_canonical(f""",
d AS (SELECT strftime(transaction_ts, '%Y-%m') AS month,
             date_diff('microsecond', transaction_ts, received_at) AS us FROM canonical),
b AS (SELECT month, CASE WHEN month IS NULL THEN 'unknown' WHEN us < 0 THEN 'negative'
                         WHEN us < 3600000000 THEN '<1h' WHEN us < 86400000000 THEN '1h-1d'
                         WHEN us < 7 * 86400000000 THEN '1d-7d' WHEN us < 30 * 86400000000 THEN '7d-30d'
                         ELSE '>=30d' END AS band FROM d)
SELECT month, band, count(*) AS rows,
       {pct("count(*)", "sum(count(*)) OVER (PARTITION BY month)")} AS pct_of_month
FROM b GROUP BY 1, 2
""")

OCCUPATION_CONFLICTS_SQL = with_canonical("""
SELECT account_id, count(DISTINCT occupation) AS occupation_count FROM canonical
WHERE account_id IS NOT NULL GROUP BY account_id HAVING count(DISTINCT occupation) > 1
""")

OCCUPATION_LABELS_SQL = with_canonical("""
SELECT account_id,
       array_to_string(list_sort(list_distinct(list(occupation) FILTER (WHERE occupation IS NOT NULL))), ',')
           AS labels,
       count(occupation) AS label_rows
FROM canonical WHERE account_id IS NOT NULL GROUP BY account_id HAVING count(DISTINCT occupation) > 1
""")

SHARED_DEVICES_SQL = with_canonical("""
SELECT device_id, count(DISTINCT account_id) AS accounts, count(*) AS transactions,
       min(transaction_ts) AS first_seen, max(transaction_ts) AS last_seen
FROM canonical WHERE device_id IS NOT NULL AND account_id IS NOT NULL
GROUP BY device_id HAVING count(DISTINCT account_id) >= 2
""")
