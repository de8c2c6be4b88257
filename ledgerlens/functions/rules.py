"""Business rules: account value tiers and transaction risk signals."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

HIGH_VALUE = "High Value"
MEDIUM_VALUE = "Medium Value"
LOW_VALUE = "Low Value"


@dataclass(frozen=True)
class ValueTiers:
    """Tier thresholds on an account's unrounded total transaction value.

    Bounds are inclusive; a NULL total falls into the lowest tier.
    """

    high: float = 3000
    medium: float = 1500

    def label(self, total: Column) -> Column:
        return (F.when(total >= F.lit(self.high), F.lit(HIGH_VALUE))
                .when(total >= F.lit(self.medium), F.lit(MEDIUM_VALUE))
                .otherwise(F.lit(LOW_VALUE)))


@dataclass(frozen=True)
class RiskRules:
    """The two risk signals of a transaction.

    * login: ``login_attempts >= min_login_attempts``
    * high spend: amount strictly above ``spend_multiple`` times the account's
      mean amount, the threshold rounded to cents.
    A NULL input never raises a signal.
    """

    min_login_attempts: int = 3
    spend_multiple: int = 3

    def login_flag(self, login_attempts: Column) -> Column:
        return F.when(login_attempts >= F.lit(self.min_login_attempts), 1).otherwise(0)

    def spend_flag(self, amount: Column, threshold: Column) -> Column:
        return F.when(amount > threshold, 1).otherwise(0)


DEFAULT_TIERS = ValueTiers()
DEFAULT_RULES = RiskRules()
