"""Exact rounding of ratios, checked against Python fractions."""

from __future__ import annotations

from decimal import Decimal
from fractions import Fraction

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from ledgerlens.functions.rounding import exact_ratio


def _expected(num: Fraction, den: int, scale: int) -> float:
    q = abs(num / den) * 10 ** scale
    units = q.numerator // q.denominator
    if (q - units) * 2 >= 1:
        units += 1
    sign = -1 if num / den < 0 else 1
    return float(Decimal(sign * units) / Decimal(10 ** scale))


@settings(max_examples=25, deadline=None)
@given(st.lists(st.tuples(st.integers(-10**12, 10**12), st.integers(1, 10**9)), min_size=1, max_size=30))
def test_exact_ratio_matches_fractions(spark, pairs):
    df = spark.createDataFrame([(Decimal(n) / 100, d) for n, d in pairs], "n decimal(28,2), d long")
    got = [r[0] for r in df.select(exact_ratio(F.col("n"), F.col("d"), num_scale=2)).collect()]
    want = [_expected(Fraction(n, 100), d, 2) for n, d in pairs]
    assert got == want


def test_half_cent_rounds_away_from_zero(spark):
    df = spark.createDataFrame([(Decimal("0.01"), 2), (Decimal("-0.01"), 2), (Decimal("1.00"), 200)],
                               "n decimal(18,2), d long")
    got = [r[0] for r in df.select(exact_ratio(F.col("n"), F.col("d"), num_scale=2)).collect()]
    assert got == [0.01, -0.01, 0.01]


def test_zero_denominator_is_null(spark):
    df = spark.createDataFrame([(5, 0)], "n long, d long")
    assert df.select(exact_ratio(F.col("n"), F.col("d"))).first()[0] is None
