"""DuckDB statements of the activity-pattern reports (see ``patterns.py``)."""

from ledgerlens.sources.ledger_sql import with_canonical
from ledgerlens.sql_text import money, money_mean, pct, round_ratio

MONTH = "strftime(transaction_ts, '%Y-%m')"
WEEKDAY = ("CASE dayofweek(transaction_ts) WHEN 0 THEN 'Sunday' WHEN 1 THEN 'Monday' "
           "WHEN 2 THEN 'Tuesday' WHEN 3 THEN 'Wednesday' WHEN 4 THEN 'Thursday' "
           "WHEN 5 THEN 'Friday' WHEN 6 THEN 'Saturday' END")
BEFORE = "transaction_ts < TIMESTAMP '2024-01-01 00:00:00'"

MONTHLY_TREND_SQL = with_canonical(f"""
SELECT {MONTH} AS month, count(*) AS transaction_count, {money("sum(amount)")} AS total_volume,
       {money_mean("sum(amount)", "count(amount)")} AS avg_transaction
FROM canonical GROUP BY 1
""")

WEEKDAY_DISTRIBUTION_SQL = with_canonical(f"""
SELECT {WEEKDAY} AS day_of_week, count(*) AS transaction_count,
       {money_mean("sum(amount)", "count(amount)")} AS avg_transaction
FROM canonical GROUP BY 1
""")

MONTHLY_CHANNEL_VOLUME_SQL = with_canonical(f"""
SELECT {MONTH} AS month, channel, count(*) AS transaction_count, {money("sum(amount)")} AS total_volume
FROM canonical WHERE {BEFORE} GROUP BY 1, 2
""")

CHANNEL_TYPE_STATS_SQL = with_canonical(f"""
SELECT channel, transaction_type, count(*) AS count,
       {money_mean("sum(amount)", "count(amount)")} AS avg_amount,
       {money("min(amount)")} AS min_amount, {money("max(amount)")} AS max_amount
FROM canonical GROUP BY 1, 2
""")

ACTIVE_ACCOUNTS_SQL = with_canonical(f"""
SELECT account_id, count(*) AS transaction_count, min(transaction_ts) AS first_transaction,
       max(transaction_ts) AS last_transaction,
       {money_mean("sum(amount)", "count(amount)")} AS avg_transaction
FROM canonical GROUP BY account_id HAVING count(*) >= 8
ORDER BY transaction_count DESC, account_id ASC NULLS FIRST LIMIT 15
""")

WEEKDAY_COVERAGE_SQL = with_canonical(f""",
days AS (SELECT * FROM (VALUES (1, 'Sunday'), (2, 'Monday'), (3, 'Tuesday'), (4, 'Wednesday'),
                               (5, 'Thursday'), (6, 'Friday'), (7, 'Saturday')) t(weekday_no, day_of_week)),
counts AS (SELECT dayofweek(transaction_ts) + 1 AS weekday_no, count(*) AS n
           FROM canonical WHERE transaction_ts IS NOT NULL GROUP BY 1)
SELECT d.weekday_no, d.day_of_week, coalesce(c.n, 0) AS transactions,
       {pct("coalesce(c.n, 0)", "(SELECT count(*) FROM canonical WHERE transaction_ts IS NOT NULL)")}
           AS pct_of_dated
FROM days d LEFT JOIN counts c USING (weekday_no)
""")

MONTH_COMPLETENESS_SQL = with_canonical(f"""
SELECT {MONTH} AS month, count(*) AS transactions,
       count(DISTINCT CAST(transaction_ts AS DATE)) AS active_days,
       CAST(day(last_day(min(transaction_ts))) AS INTEGER) AS calendar_days,
       {round_ratio("count(DISTINCT CAST(transaction_ts AS DATE))",
                    "day(last_day(min(transaction_ts)))", 4)} AS coverage,
       count(DISTINCT CAST(transaction_ts AS DATE)) * 2 >= day(last_day(min(transaction_ts))) AS complete
FROM canonical WHERE transaction_ts IS NOT NULL GROUP BY 1
""")

MONTHLY_CHANNEL_SHARE_SQL = with_canonical(f"""
SELECT {MONTH} AS month, channel, count(*) AS transaction_count,
       {pct("count(*)", "sum(count(*)) OVER (PARTITION BY " + MONTH + ")")} AS share_pct
FROM canonical WHERE {BEFORE} GROUP BY 1, 2
""")


def _gap(value: str, part: str, cents: bool) -> str:
    """% gap of a value from the mean of the other rows of its partition."""
    total = f"sum({value}) OVER (PARTITION BY {part})"
    others = f"(count({value}) OVER (PARTITION BY {part}) - 1)"
    scale = 100 if cents else 1
    num = f"(({value}) * {others} - ({total} - ({value}))) * 100 * {scale}"
    den = f"({total} - ({value})) * {scale}"
    return f"CASE WHEN {others} > 0 THEN {round_ratio(num, den)} END"


MONTHLY_OUTLIERS_SQL = with_canonical(f""",
m AS (SELECT {MONTH} AS month, count(*) AS transactions, sum(amount) AS s, count(amount) AS n,
             CAST(sum(amount) AS DOUBLE) / count(amount) AS mean
      FROM canonical WHERE {BEFORE} GROUP BY 1)
SELECT month, transactions, {money("s")} AS total_volume,
       {money_mean("s", "n")} AS avg_transaction,
       CAST(rank() OVER (ORDER BY transactions DESC) AS INTEGER) AS count_rank,
       CAST(rank() OVER (ORDER BY s DESC NULLS LAST) AS INTEGER) AS volume_rank,
       CAST(rank() OVER (ORDER BY mean DESC NULLS LAST) AS INTEGER) AS avg_rank,
       {_gap("transactions", "1", False)} AS count_gap_pct,
       {_gap("s", "1", True)} AS volume_gap_pct
FROM m
""")

MONTHLY_CHANNEL_OUTLIERS_SQL = with_canonical(f""",
m AS (SELECT channel, {MONTH} AS month, count(*) AS transactions, sum(amount) AS s
      FROM canonical WHERE {BEFORE} GROUP BY 1, 2)
SELECT channel, month, transactions, {money("s")} AS total_volume,
       CAST(rank() OVER (PARTITION BY channel ORDER BY transactions DESC) AS INTEGER) AS count_rank,
       CAST(rank() OVER (PARTITION BY channel ORDER BY s DESC NULLS LAST) AS INTEGER) AS volume_rank,
       {_gap("transactions", "channel", False)} AS count_gap_pct,
       {_gap("s", "channel", True)} AS volume_gap_pct
FROM m
""")

DAILY_VOLUME_SQL = with_canonical(f"""
SELECT CAST(transaction_ts AS DATE) AS day, count(*) AS transactions, {money("sum(amount)")} AS total_volume,
       count(DISTINCT account_id) AS accounts,
       {pct("count_if(transaction_type = 'Debit')", "count(*)")} AS debit_share_pct
FROM canonical WHERE transaction_ts IS NOT NULL GROUP BY 1
""")
