"""DuckDB statements of the segmentation reports (see ``segmentation.py``)."""

from ledgerlens.sources.ledger_sql import with_canonical
from ledgerlens.sql_text import money, money_mean, money_mean_cents, pct, ratio_units, round_ratio

TIER = """CASE WHEN {t} >= 3000 THEN 'High Value' WHEN {t} >= 1500 THEN 'Medium Value'
          ELSE 'Low Value' END"""

ACCOUNT_GROUPS = f"""
groups AS (
    SELECT account_id, count(*) AS n, sum(amount) AS total, count(amount) AS na,
           sum(account_balance) AS sb, count(account_balance) AS nb,
           max(login_attempts) AS max_login, max(amount) AS max_amount
    FROM canonical GROUP BY account_id),
measures AS (
    SELECT *, CAST(round(total, 2) * 100 AS HUGEINT) AS spend_cents,
           {money_mean_cents("sb", "nb")} AS balance_cents,
           {ratio_units("total * 300", "na * 100")} AS threshold_cents,
           {TIER.format(t="total")} AS segment
    FROM groups)
"""

ACCOUNT_SEGMENTS_SQL = with_canonical(f"""
SELECT account_id, {money("sum(amount)")} AS total_spend, {TIER.format(t="sum(amount)")} AS customer_segment
FROM canonical GROUP BY account_id
""")

SEGMENT_DISTRIBUTION_SQL = with_canonical(f""",
{ACCOUNT_GROUPS}
SELECT segment AS customer_segment, count(*) AS customer_count,
       {pct("count(*)", "(SELECT count(*) FROM measures)")} AS percentage
FROM measures GROUP BY segment
""")

OCCUPATION_PROFILE_SQL = with_canonical(f"""
SELECT occupation, {money_mean("sum(amount)", "count(amount)")} AS avg_transaction,
       {money_mean("sum(account_balance)", "count(account_balance)")} AS avg_balance,
       count(DISTINCT account_id) AS customers
FROM canonical GROUP BY occupation
""")

SEGMENT_BY_OCCUPATION_SQL = with_canonical(f"""
SELECT occupation, segment AS customer_segment, count(account_id) AS customer_count FROM (
    SELECT account_id, occupation, {TIER.format(t="sum(amount)")} AS segment
    FROM canonical GROUP BY account_id, occupation)
GROUP BY occupation, segment
""")

TIER_MEANS = f"""
       {round_ratio("sum(spend_cents)", "count(spend_cents) * 100")} AS avg_spend,
       {round_ratio("sum(balance_cents)", "count(balance_cents) * 100")} AS avg_balance,
       {round_ratio("sum(n)", "count(n)")} AS avg_transactions"""

SEGMENT_PROFILE_SQL = with_canonical(f""",
{ACCOUNT_GROUPS}
SELECT segment AS customer_segment, count(*) AS customer_count, {TIER_MEANS}
FROM measures GROUP BY segment
""")

ROWS_WITH_TIER = f"""
tiers AS (SELECT account_id, {TIER.format(t="sum(amount)")} AS customer_segment
          FROM canonical GROUP BY account_id),
tagged AS (SELECT c.*, t.customer_segment FROM canonical c
           JOIN tiers t ON c.account_id IS NOT DISTINCT FROM t.account_id)
"""

MONTHLY_SEGMENT_VOLUME_SQL = with_canonical(f""",
{ROWS_WITH_TIER}
SELECT strftime(transaction_ts, '%Y-%m') AS month, customer_segment, count(*) AS transactions,
       {money("sum(amount)")} AS total_volume, count(DISTINCT account_id) AS active_accounts
FROM tagged GROUP BY 1, 2
""")

SEGMENT_CHANNEL_MIX_SQL = with_canonical(f""",
{ROWS_WITH_TIER}
SELECT customer_segment, channel, count(*) AS transactions,
       {pct("count(*)", "sum(count(*)) OVER (PARTITION BY customer_segment)")} AS pct_of_segment,
       {money_mean("sum(amount)", "count(amount)")} AS avg_amount
FROM tagged GROUP BY 1, 2
""")
