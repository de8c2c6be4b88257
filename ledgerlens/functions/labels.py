"""Normalisation of text fields: ids, labels and dates."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Canonical spellings of the three labelled fields.
TRANSACTION_TYPES = ["Credit", "Debit"]
CHANNELS = ["ATM", "Branch", "Online"]
OCCUPATIONS = ["Doctor", "Engineer", "Retired", "Student"]

# Accepted date text: a date, or a date and time separated by a blank or 'T'.
# \A and \z anchor the whole text; '$' would also accept a trailing line break.
DATE_PATTERN = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}([ T][0-9]{2}:[0-9]{2}:[0-9]{2})?\z"


def trimmed_or_null(col: Column) -> Column:
    """Trim surrounding blanks; an empty result becomes NULL."""
    trimmed = F.trim(col)
    return F.when(trimmed != F.lit(""), trimmed)


def canonical_label(col: Column, spellings: list[str]) -> Column:
    """Match trimmed text case-insensitively against ``spellings``.

    Returns the canonical spelling, or NULL for anything else.
    """
    key = F.lower(F.trim(col))
    expr = None
    for spelling in spellings:
        cond = key == F.lit(spelling.lower())
        expr = F.when(cond, F.lit(spelling)) if expr is None else expr.when(cond, F.lit(spelling))
    return expr


def parse_transaction_time(col: Column) -> Column:
    """Parse trimmed date text into a zone-less timestamp.

    Accepts YYYY-MM-DD, YYYY-MM-DD HH:MM:SS and YYYY-MM-DDTHH:MM:SS (a date
    alone is midnight). Any other text, or an impossible calendar date or
    time, gives NULL.
    """
    text = F.trim(col)
    return F.when(text.rlike(DATE_PATTERN), text.try_cast("timestamp_ntz"))


def cents(col: Column) -> Column:
    """A float amount rounded to cents, halves away from zero, from the
    value's shortest decimal form. Values that do not fit become NULL."""
    return col.try_cast("decimal(18,2)")
