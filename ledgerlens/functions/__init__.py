"""Shared column expressions used by every report."""

from ledgerlens.functions.rounding import (
    exact_mean, exact_ratio, money, percentage, round_decimal,
)
from ledgerlens.functions.rules import RiskRules, ValueTiers
