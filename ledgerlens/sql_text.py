"""Helpers for writing DuckDB SQL that states what a report returns.

The SQL constants beside each operator module (``*_sql.py``) are an
independent statement of each report, used by the tests. These helpers spell
out the exact rounding rule in SQL: the ratio of two integers rounded halves
away from zero using integer division only.
"""

from __future__ import annotations


def ratio_units(num: str, den: str, scale: int = 2) -> str:
    """SQL integer (HUGEINT) for round(num / den, scale) * 10^scale.

    ``num`` and ``den`` must be integer-valued SQL expressions; NULL when
    ``den`` is 0 or either is NULL.
    """
    n = f"(CAST({num} AS HUGEINT) * {10 ** scale})"
    d = f"CAST({den} AS HUGEINT)"
    return (f"(CASE WHEN {d} = 0 THEN NULL ELSE "
            f"(CASE WHEN ({n} < 0) <> ({d} < 0) THEN -1 ELSE 1 END) * "
            f"((2 * abs({n}) + abs({d})) // (2 * abs({d}))) END)")


def round_ratio(num: str, den: str, scale: int = 2) -> str:
    """round(num / den, scale) as DOUBLE, halves away from zero."""
    return f"(CAST({ratio_units(num, den, scale)} AS DOUBLE) / {float(10 ** scale)})"


def money_mean(total: str, count: str, scale: int = 2) -> str:
    """Mean of a 2-decimal sum over a count, exactly rounded, as DOUBLE."""
    return round_ratio(f"({total}) * 100", f"({count}) * 100", scale)


def money_mean_cents(total: str, count: str) -> str:
    """Mean of a 2-decimal sum over a count, in whole cents (HUGEINT)."""
    return ratio_units(f"({total}) * 100", f"({count}) * 100", 2)


def pct(part: str, whole: str, scale: int = 2) -> str:
    """100 * part / whole for counts, exactly rounded, as DOUBLE."""
    return round_ratio(f"({part}) * 100", whole, scale)


def money(value: str) -> str:
    """A decimal rounded to cents, as DOUBLE."""
    return f"CAST(round({value}, 2) AS DOUBLE)"
