"""DuckDB statement of the balance report (see ``balances.py``)."""

from ledgerlens.operators.quality_sql import DEDUP
from ledgerlens.sources.ledger_sql import with_canonical


def _conflict(kind: str) -> str:
    return f"count_if(CASE {kind} WHEN 'Credit' THEN account_balance < balance0 ELSE account_balance > balance0 END)"


BALANCE_CONSISTENCY_SQL = with_canonical(f""", {DEDUP},
pairs AS (
    SELECT *, lag(account_balance) OVER w AS balance0, lag(transaction_type) OVER w AS type0, lag(amount) OVER w AS amount0
    FROM dedup WHERE account_id IS NOT NULL AND transaction_ts IS NOT NULL
    WINDOW w AS (PARTITION BY account_id ORDER BY transaction_ts, transaction_id))
SELECT account_id, count(*) AS checked_pairs, {_conflict("transaction_type")} AS conflicts_if_after,
       {_conflict("type0")} AS conflicts_if_before
FROM pairs
WHERE account_balance IS NOT NULL AND balance0 IS NOT NULL AND transaction_type IS NOT NULL AND type0 IS NOT NULL
      AND amount > 0 AND amount0 > 0
GROUP BY account_id
""")
