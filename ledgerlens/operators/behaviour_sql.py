"""DuckDB statements of the account-behaviour reports (see ``behaviour.py``).

These use plain per-account windows, the direct statement of each rule.
"""

from ledgerlens.operators.quality_sql import DEDUP
from ledgerlens.sources.ledger_sql import with_canonical
from ledgerlens.sql_text import ratio_units, round_ratio

ACCOUNT_SESSIONS_SQL = with_canonical(f""", {DEDUP},
t AS (SELECT *, date_diff('microsecond', lag(transaction_ts) OVER w, transaction_ts) AS gap
      FROM dedup WHERE account_id IS NOT NULL AND transaction_ts IS NOT NULL
      WINDOW w AS (PARTITION BY account_id ORDER BY transaction_ts, transaction_id)),
s AS (SELECT *, sum(CASE WHEN gap IS NULL OR gap > 1800000000 THEN 1 ELSE 0 END)
                    OVER (PARTITION BY account_id ORDER BY transaction_ts, transaction_id
                          ROWS UNBOUNDED PRECEDING) AS sid FROM t)
SELECT account_id, min(transaction_ts) AS session_start, max(transaction_ts) AS session_end,
       count(*) AS transactions, CAST(sum(amount) AS DECIMAL(28, 2)) AS total_amount,
       count(DISTINCT channel) AS channels
FROM s GROUP BY account_id, sid
""")

ACCOUNT_VELOCITY_SQL = with_canonical(f""", {DEDUP},
t AS (SELECT *, count(*) OVER w AS window_count, sum(amount) OVER w AS window_amount
      FROM dedup WHERE account_id IS NOT NULL AND transaction_ts IS NOT NULL
      WINDOW w AS (PARTITION BY account_id ORDER BY transaction_ts
                   RANGE BETWEEN INTERVAL '86399999999 microseconds' PRECEDING AND CURRENT ROW))
SELECT transaction_id, account_id, transaction_ts, window_count,
       CAST(window_amount AS DECIMAL(28, 2)) AS window_amount
FROM t WHERE window_count >= 5
""")

TRAILING_SPEND_FLAGS_SQL = with_canonical(f""", {DEDUP},
t AS (SELECT *, count(*) OVER w AS prior_count, sum(amount) OVER w AS prior_sum
      FROM dedup WHERE account_id IS NOT NULL AND transaction_ts IS NOT NULL AND amount IS NOT NULL
      WINDOW w AS (PARTITION BY account_id ORDER BY transaction_ts, transaction_id
                   ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING))
SELECT transaction_id, account_id, transaction_ts, amount, prior_count,
       {round_ratio("prior_sum * 100", "prior_count * 100")} AS prior_mean
FROM t WHERE prior_count >= 3 AND amount * prior_count > 3 * prior_sum
""")

DEVICE_CHANGE_SIGNALS_SQL = with_canonical(f""", {DEDUP},
rows AS (SELECT * FROM dedup WHERE account_id IS NOT NULL),
stats AS (SELECT account_id, min(transaction_ts) AS account_first,
                 {ratio_units("sum(amount) * 300", "count(amount) * 100")} AS threshold_cents
          FROM rows GROUP BY account_id),
t AS (SELECT r.*, s.account_first, s.threshold_cents,
             min(transaction_ts) OVER (PARTITION BY r.account_id, r.device_id) AS device_first,
             min(transaction_ts) OVER (PARTITION BY r.account_id, r.ip_address) AS address_first
      FROM rows r JOIN stats s USING (account_id) WHERE r.transaction_ts IS NOT NULL),
f AS (SELECT *, coalesce(device_id IS NOT NULL AND device_first = transaction_ts, false) AS new_device,
             coalesce(ip_address IS NOT NULL AND address_first = transaction_ts, false) AS new_address
      FROM t WHERE amount * 100 > threshold_cents AND transaction_ts > account_first)
SELECT transaction_id, account_id, transaction_ts, amount, CAST(threshold_cents AS DOUBLE) / 100 AS threshold,
       device_id, ip_address, new_device, new_address
FROM f WHERE new_device OR new_address
""")
