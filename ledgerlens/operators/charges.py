"""Charges that deserve a second look: purchases charged twice, and stolen cards being tried out.

Both questions relate a charge to others shortly before it. Charges are grouped
by account and time bucket, each with a copy in the next bucket, so that a
charge finds all it may relate to in its own group, and a busy account is spread
over many groups.
"""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction
from math import log

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.functions.calendar import MICROS_PER_DAY, epoch_micros, from_epoch_micros, time_bucket
from ledgerlens.functions.rules import DEFAULT_RULES, RiskRules
from ledgerlens.operators.accounts import account_groups, with_account_measures
from ledgerlens.operators.common import join_per_key
from ledgerlens.operators.quality import deduplicate_transactions


def timed_charges(rows: DataFrame) -> DataFrame:
    """Debits above zero with their time in microseconds (``us``).

    Rows at midnight sharp are left out: they were delivered with a date only.
    """
    debits = rows.where("transaction_type = 'Debit' and amount > 0 and account_id is not null and transaction_ts is not null")
    return debits.withColumn("us", epoch_micros(F.col("transaction_ts"))).where(F.pmod("us", F.lit(MICROS_PER_DAY)) != 0)


def probable_double_charges(rows: DataFrame, window_minutes: float = 10, max_difference: str = "0.01") -> DataFrame:
    """Charges that repeat an earlier one of the same account and merchant.

    ``rows`` holds one row per transaction, with corrections merged in, so that a
    reversed charge is gone. A charge repeats an earlier one (by time, then id) if
    it comes at most ``window_minutes`` later and the amounts differ by at most the
    share ``max_difference`` (below 1) of the larger. Each is returned once, with
    the last charge that it repeats.

    Groups also hold similar amounts only: bands are at least as wide as the
    allowed difference, and each charge has copies in the bands beside its own.
    Most charges are alone in all their groups and go no further. The others are
    compared many groups at a time, in order of group and time.
    """
    width, share = round(window_minutes * 60_000_000), Fraction(max_difference)
    band_width = max(-log(1 - share), 1e-9) * 1.001

    def repeats(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        recent = None  # charges that those of the next batch may repeat
        for batch in batches:
            if not batch.num_rows:
                continue
            rows = pa.Table.from_batches([batch])
            searching = np.flatnonzero(rows["own"].to_numpy())
            if recent is not None:
                rows, searching = pa.concat_tables([recent, rows]), searching + recent.num_rows
            us, cents, place = [rows[name].to_numpy() for name in ("us", "cents", "place")]
            original, back = np.full(len(us), -1), 0
            while len(searching):  # compare every charge with the one this many places before it
                back += 1
                searching = searching[(searching >= back) & (place[searching] > back)]
                searching = searching[us[searching] - us[searching - back] <= width]
                one, other = cents[searching], cents[searching - back]
                near = np.abs(one - other) <= np.maximum(one, other) * share.numerator // share.denominator
                original[searching[near]] = searching[near] - back
                searching = searching[~near]
            found = np.flatnonzero(original >= 0)
            later, first = rows.take(found), rows.take(original[found])
            yield from pa.table({name: later[name] for name in ("transaction_id", "account_id", "merchant_id", "us", "cents")} | {
                f"original_{name}": first[column] for name, column in (("id", "transaction_id"), ("cents", "cents"), ("us", "us"))}).to_batches()
            group = max(0, len(us) - place[-1])
            recent = rows.slice(group + np.searchsorted(us[group:], us[-1] - width))

    charges = timed_charges(rows).where("merchant_id is not null").select(
        "transaction_id", "account_id", "merchant_id", "us", (F.col("amount") * 100).cast("long").alias("cents"))
    part, band = time_bucket(F.col("us"), width), F.floor(F.log("cents") / band_width)

    def together(copies: DataFrame, *keys: str) -> DataFrame:
        return copies.withColumn("charges", F.count("*").over(Window.partitionBy(*keys))).where("charges > 1").drop("charges")

    near_in_time = together(charges.select("*", F.posexplode(F.array(part, part + 1)).alias("later", "part")), "account_id", "merchant_id", "part")
    keys = ["account_id", "merchant_id", "part", "band"]
    near = together(near_in_time.select("*", F.posexplode(F.array(band, band - 1, band + 1)).alias("beside", "band")), *keys)
    order = ["us", F.asc_nulls_last("transaction_id")]
    found = (near.withColumn("own", F.expr("later = 0 and beside = 0")).withColumn("place", F.row_number().over(Window.partitionBy(*keys).orderBy(*order)))
             .sortWithinPartitions(*keys, *order).mapInArrow(
                 repeats, "transaction_id string, account_id string, merchant_id string, us long, cents long, "
                          "original_id string, original_cents long, original_us long"))

    def money(cents: str):
        return (F.col(cents).cast("decimal(20,0)") / 100).cast("decimal(18,2)")

    return found.select(
        "transaction_id", "account_id", "merchant_id", from_epoch_micros(F.col("us")).alias("transaction_ts"), money("cents").alias("amount"),
        "original_id", money("original_cents").alias("original_amount"), F.expr("(us - original_us) div 1000000").alias("seconds_apart"))


def card_testing_cases(tx: DataFrame, window_minutes: float = 60, small_share: int = 10, rules: RiskRules = DEFAULT_RULES) -> DataFrame:
    """Large charges that follow very small ones of the same account within ``window_minutes``.

    A charge is large above the account's high-spend threshold, and small up to its
    mean divided by ``small_share``. Returns the number of small charges before each
    large one, the first of them and their distinct merchants.

    Merchants are counted without pairing charges: a small charge stands for its
    merchant until the merchant's next one, or until the window has passed. So the
    merchants in the window are the charges begun less those ended.
    """
    width = round(window_minutes * 60_000_000)
    measures = with_account_measures(account_groups(tx.where("account_id is not null")), spend_multiple=rules.spend_multiple)
    charges = join_per_key(timed_charges(deduplicate_transactions(tx)), measures.select("account_id", "avg_spend_dec", "threshold_dec"), "account_id")
    part = time_bucket(F.col("us"), width)
    small = (charges.where(F.col("amount") * small_share <= F.col("avg_spend_dec")).groupBy("account_id", "merchant_id", "us")
             .agg(F.count("*").alias("tests")).withColumn("part", F.explode(F.array(part, part + 1))))
    following = F.lead("us").over(Window.partitionBy("account_id", "merchant_id", "part").orderBy("us"))
    small = small.select("account_id", "part", "us", "tests", F.col("merchant_id").isNotNull().cast("int").alias("known"),
                         F.least(following, F.col("us") + width).alias("until"))
    begun = F.struct("us", "tests", F.col("us").alias("test_us"), F.col("known").alias("merchants"))
    ended = F.struct(F.col("until").alias("us"), F.lit(0).cast("long").alias("tests"), F.lit(None).cast("long").alias("test_us"),
                     (-F.col("known")).alias("merchants"))
    events = small.select("account_id", "part", F.explode(F.array(begun, ended)).alias("event")).select("account_id", "part", "event.*")
    large = charges.where(F.col("amount") > F.col("threshold_dec")).select(
        "account_id", part.alias("part"), "us", F.struct("transaction_id", "transaction_ts", "amount").alias("charge"))
    in_time = Window.partitionBy("account_id", "part").orderBy("us")
    recent, so_far = in_time.rangeBetween(-width, -1), in_time.rangeBetween(Window.unboundedPreceding, -1)
    seen = large.unionByName(events, allowMissingColumns=True).select(
        "account_id", "charge", F.sum("tests").over(recent).alias("test_charges"), F.min("test_us").over(recent).alias("first_test"),
        F.sum("merchants").over(so_far).alias("test_merchants"))
    return seen.where("charge is not null and test_charges > 0").select(
        "charge.transaction_id", "account_id", "charge.transaction_ts", "charge.amount", "test_charges",
        from_epoch_micros(F.col("first_test")).alias("first_test"), "test_merchants")
