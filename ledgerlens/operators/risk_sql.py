"""DuckDB statements of the risk reports (see ``risk.py``)."""

from ledgerlens.operators.corrections_sql import CORRECTED, CORRECTIONS
from ledgerlens.operators.quality_sql import DEDUP
from ledgerlens.operators.segmentation_sql import ACCOUNT_GROUPS, TIER, TIER_MEANS
from ledgerlens.sources.ledger_sql import with_canonical
from ledgerlens.sql_text import money_mean_cents, pct, ratio_units, round_ratio

SCORED = f"""
stats AS (SELECT account_id, {money_mean_cents("sum(amount)", "count(amount)")} AS avg_cents,
                 {ratio_units("sum(amount) * 300", "count(amount) * 100")} AS threshold_cents,
                 sum(amount) AS total
          FROM canonical WHERE account_id IS NOT NULL GROUP BY account_id),
scored AS (
    SELECT c.transaction_id, c.account_id, c.amount,
           CAST(s.avg_cents AS DOUBLE) / 100 AS avg_spend,
           CAST(s.threshold_cents AS DOUBLE) / 100 AS threshold,
           CAST(c.amount * 100 - s.avg_cents AS DOUBLE) / 100 AS deviation,
           c.channel, c.transaction_ts, c.login_attempts,
           CASE WHEN c.login_attempts >= 3 THEN 1 ELSE 0 END AS flag_login,
           CASE WHEN c.amount * 100 > s.threshold_cents THEN 1 ELSE 0 END AS flag_high_spend,
           s.avg_cents, s.total
    FROM canonical c JOIN stats s ON c.account_id = s.account_id),
scored2 AS (SELECT *, flag_login + flag_high_spend AS total_risk_flags FROM scored)
"""

SCORED_TRANSACTIONS_SQL = with_canonical(f""", {SCORED}
SELECT transaction_id, account_id, amount, avg_spend, threshold, deviation, channel, transaction_ts,
       login_attempts, flag_login, flag_high_spend, total_risk_flags FROM scored2
""")

RISK_SCORES_SQL = with_canonical(f""", {SCORED}
SELECT transaction_id, account_id, amount, avg_spend, deviation, channel, transaction_ts,
       login_attempts, flag_login, flag_high_spend, total_risk_flags FROM scored2
WHERE total_risk_flags >= 1
ORDER BY total_risk_flags DESC, deviation DESC NULLS LAST, transaction_id ASC LIMIT 20
""")

SPEND_DEVIATION_SQL = with_canonical(f""",
w AS (SELECT *, sum(amount) OVER (PARTITION BY account_id) AS s,
             count(amount) OVER (PARTITION BY account_id) AS n,
             rank() OVER (PARTITION BY account_id ORDER BY amount DESC NULLS LAST) AS spend_rank
      FROM canonical)
SELECT transaction_id, account_id, amount, transaction_ts,
       {round_ratio("s * 100", "n * 100")} AS customer_avg,
       {round_ratio("(amount * n - s) * 100", "n * 100")} AS deviation,
       CAST(spend_rank AS INTEGER) AS spend_rank
FROM w ORDER BY deviation DESC NULLS LAST, transaction_id ASC LIMIT 20
""")

RISK_BY_SEGMENT_SQL = with_canonical(f""",
{ACCOUNT_GROUPS},
flagged AS (SELECT *, account_id IS NOT NULL AND
                   (coalesce(max_login >= 3, false) OR coalesce(max_amount * 100 > threshold_cents, false))
                   AS has_flag FROM measures)
SELECT segment, count(account_id) AS customers,
       {TIER_MEANS.replace("avg_spend", "avg_total_spend")},
       count_if(has_flag) AS customers_with_flags,
       {pct("count_if(has_flag)", "count(account_id)")} AS pct_flagged
FROM flagged GROUP BY segment
""")

RISK_SIGNAL_COUNTS_SQL = with_canonical(f""", {SCORED},
sig AS (SELECT 'login_attempts' AS signal, account_id FROM scored2 WHERE flag_login = 1
        UNION ALL SELECT 'high_spend', account_id FROM scored2 WHERE flag_high_spend = 1
        UNION ALL SELECT 'both', account_id FROM scored2 WHERE total_risk_flags = 2),
names AS (SELECT * FROM (VALUES ('login_attempts'), ('high_spend'), ('both')) t(signal))
SELECT n.signal, count(s.account_id) AS transactions, count(DISTINCT s.account_id) AS accounts
FROM names n LEFT JOIN sig s USING (signal) GROUP BY n.signal
""")

RISK_SCORE_DISTRIBUTION_SQL = with_canonical(f""", {SCORED},
scores AS (SELECT * FROM (VALUES (0), (1), (2)) t(total_risk_flags)),
c AS (SELECT s.total_risk_flags, count(x.transaction_id) AS transactions
      FROM scores s LEFT JOIN scored2 x USING (total_risk_flags) GROUP BY 1)
SELECT total_risk_flags, transactions, {pct("transactions", "(SELECT count(*) FROM scored2)")} AS percentage
FROM c
""")

PRIORITY_CASES_SQL = with_canonical(f""", {SCORED}
SELECT transaction_id, account_id, amount, avg_spend,
       {round_ratio("amount * 100", "avg_cents")} AS spend_multiple,
       channel, transaction_ts, login_attempts
FROM scored2 WHERE total_risk_flags = 2
""")

FLAGGED_ACCOUNTS_SQL = with_canonical(f""", {SCORED}
SELECT account_id, count(*) AS flagged_transactions, sum(flag_login) AS login_flags,
       sum(flag_high_spend) AS high_spend_flags, CAST(max(total_risk_flags) AS INTEGER) AS max_score,
       CASE WHEN any_value(total) >= 3000 THEN 'High Value' WHEN any_value(total) >= 1500 THEN 'Medium Value'
            ELSE 'Low Value' END AS customer_segment
FROM scored2 WHERE total_risk_flags >= 1 GROUP BY account_id
""")

CHANNEL_RISK_RATES_SQL = with_canonical(f""", {SCORED}
SELECT channel, count(*) AS transactions, sum(flag_login) AS login_flags,
       sum(flag_high_spend) AS high_spend_flags, count_if(total_risk_flags >= 1) AS flagged,
       {pct("count_if(total_risk_flags >= 1)", "count(*)")} AS pct_flagged
FROM scored2 GROUP BY channel
""")

RISK_BY_MONTH_SQL = with_canonical(f""", {SCORED}
SELECT strftime(transaction_ts, '%Y-%m') AS month, count(*) AS transactions,
       count_if(total_risk_flags >= 1) AS flagged, count_if(total_risk_flags = 2) AS both_flags,
       count(DISTINCT CASE WHEN total_risk_flags >= 1 THEN account_id END) AS flagged_accounts,
       {pct("count_if(total_risk_flags >= 1)", "count(*)")} AS pct_flagged
FROM scored2 GROUP BY 1
""")

ACCOUNT_PROFILE_SQL = with_canonical(f"""
SELECT account_id, count(*) AS transaction_count, CAST(sum(amount) AS DECIMAL(28, 2)) AS total_spend,
       {round_ratio("sum(amount) * 100", "count(amount) * 100")} AS avg_spend,
       {round_ratio("sum(amount) * 300", "count(amount) * 100")} AS high_spend_threshold,
       {round_ratio("sum(account_balance) * 100", "count(account_balance) * 100")} AS avg_balance,
       CAST(max(account_balance) AS DOUBLE) AS max_balance,
       min(transaction_ts) AS first_transaction, max(transaction_ts) AS last_transaction,
       CASE WHEN sum(amount) >= 3000 THEN 'High Value' WHEN sum(amount) >= 1500 THEN 'Medium Value'
            ELSE 'Low Value' END AS customer_segment,
       max(login_attempts) AS max_login_attempts
FROM canonical WHERE account_id IS NOT NULL GROUP BY account_id
""")

ACCOUNT_TIER_TRANSITIONS_SQL = with_canonical(f""", {SCORED},
per AS (SELECT account_id, strftime(transaction_ts, '%Y-%m') AS month, sum(amount) AS spend,
               max(CASE WHEN total_risk_flags >= 1 THEN 1 ELSE 0 END) AS flagged
        FROM scored2 WHERE transaction_ts IS NOT NULL GROUP BY 1, 2),
run AS (SELECT *, sum(spend) OVER (PARTITION BY account_id ORDER BY month
                                   ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS running
        FROM per),
tiered AS (SELECT *, {TIER.format(t="running")} AS to_tier FROM run),
moves AS (SELECT *, lag(to_tier) OVER (PARTITION BY account_id ORDER BY month) AS from_tier
          FROM tiered)
SELECT month, from_tier, to_tier, count(*) AS accounts, CAST(sum(flagged) AS BIGINT) AS flagged_accounts,
       {pct("sum(flagged)", "count(*)")} AS pct_flagged
FROM moves GROUP BY 1, 2, 3
""")


def _signals(source: str, name: str) -> str:
    """CTE ``name``: per row of ``source`` with an account, both risk flags."""
    return f"""
{name}_stats AS (SELECT account_id, {ratio_units("sum(amount) * 300", "count(amount) * 100")} AS threshold_cents
                 FROM {source} WHERE account_id IS NOT NULL GROUP BY account_id),
{name} AS (SELECT r.transaction_id, r.account_id,
                  CASE WHEN r.login_attempts >= 3 THEN 1 ELSE 0 END AS flag_login,
                  CASE WHEN r.amount * 100 > s.threshold_cents THEN 1 ELSE 0 END AS flag_high_spend
           FROM {source} r JOIN {name}_stats s ON r.account_id = s.account_id)"""


CORRECTED_RISK_CHANGES_SQL = with_canonical(f""", {DEDUP}, {CORRECTIONS}, {CORRECTED},
{_signals("dedup", "before_sig")}, {_signals("corrected", "after_sig")},
j AS (SELECT coalesce(a.transaction_id, b.transaction_id) AS transaction_id,
             coalesce(a.account_id, b.account_id) AS account_id,
             b.flag_login + b.flag_high_spend AS score_before, a.flag_login + a.flag_high_spend AS score_after,
             b.flag_login AS flag_login_before, a.flag_login AS flag_login_after,
             b.flag_high_spend AS flag_high_spend_before, a.flag_high_spend AS flag_high_spend_after
      FROM before_sig b FULL OUTER JOIN after_sig a ON a.transaction_id = b.transaction_id),
c AS (SELECT *, CASE WHEN score_after IS NULL THEN 'deleted'
                     WHEN score_before IS NULL THEN 'added'
                     WHEN score_after > score_before THEN 'raised'
                     WHEN score_after < score_before THEN 'lowered'
                     WHEN flag_login_after <> flag_login_before
                          OR flag_high_spend_after <> flag_high_spend_before THEN 'swapped' END AS change
      FROM j WHERE coalesce(score_before, 0) + coalesce(score_after, 0) > 0)
SELECT transaction_id, account_id, change, score_before, score_after, flag_login_before, flag_login_after,
       flag_high_spend_before, flag_high_spend_after
FROM c WHERE change IS NOT NULL
""")
