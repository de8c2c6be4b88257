"""DuckDB statements of the reports across accounts (see ``exposure.py``)."""

from ledgerlens.operators.risk_sql import SCORED
from ledgerlens.operators.segmentation_sql import TIER
from ledgerlens.sources.ledger_sql import with_canonical
from ledgerlens.sql_text import pct, round_ratio

COMMON_PURCHASE_POINTS_SQL = with_canonical(f""", {SCORED},
alerts AS (SELECT account_id, min(transaction_ts) AS alert FROM scored2 WHERE total_risk_flags >= 1 GROUP BY 1),
visits AS (
    SELECT v.account_id, v.merchant_id,
           coalesce(v.transaction_ts < alert AND v.transaction_ts >= alert - INTERVAL 30 DAY, false) AS exposed
    FROM canonical v LEFT JOIN alerts USING (account_id)
    WHERE v.account_id IS NOT NULL AND v.merchant_id IS NOT NULL AND v.transaction_ts IS NOT NULL),
everyone AS (SELECT count(DISTINCT account_id) AS n, count(DISTINCT account_id) FILTER (WHERE exposed) AS e FROM visits),
merchants AS (
    SELECT merchant_id, count(DISTINCT account_id) AS customers,
           count(DISTINCT account_id) FILTER (WHERE exposed) AS exposed_accounts
    FROM visits GROUP BY 1)
SELECT merchant_id, customers, exposed_accounts, {pct("exposed_accounts", "customers")} AS exposed_pct,
       {round_ratio("exposed_accounts * n", "customers * e", 4)} AS lift
FROM merchants, everyone WHERE exposed_accounts > 0
""")

TIER_NUMBER = "CASE {t} WHEN 'High Value' THEN 3 WHEN 'Medium Value' THEN 2 WHEN 'Low Value' THEN 1 END"

CUSTOMER_PORTFOLIOS_SQL = with_canonical(f""", {SCORED},
per_account AS (SELECT account_id, count(*) AS n, sum(amount) AS total, {TIER.format(t="sum(amount)")} AS segment
                FROM canonical WHERE account_id IS NOT NULL GROUP BY 1),
owned AS (
    SELECT r.customer_id, p.*, {TIER_NUMBER.format(t="segment")} AS tier,
           r.account_id IN (SELECT account_id FROM scored2 WHERE total_risk_flags >= 1) AS flagged
    FROM accounts r LEFT JOIN per_account p ON p.account_id = r.account_id WHERE r.customer_id IS NOT NULL),
portfolios AS (
    SELECT customer_id, count(*) AS accounts, count(account_id) AS active_accounts,
           CAST(coalesce(sum(n), 0) AS BIGINT) AS transactions, sum(total) AS total_spend,
           {TIER.format(t="sum(total)")} AS customer_segment, arg_max(segment, tier) AS top_account_segment,
           count_if(flagged) AS flagged_accounts
    FROM owned GROUP BY 1)
SELECT customer_id, accounts, active_accounts, transactions, total_spend, customer_segment, top_account_segment,
       coalesce({TIER_NUMBER.format(t="customer_segment")} > {TIER_NUMBER.format(t="top_account_segment")}, false)
           AS undervalued, flagged_accounts
FROM portfolios
""")
