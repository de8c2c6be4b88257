"""How close accounts are to flagged ones, through devices and addresses they share."""

from __future__ import annotations

from math import cos, pi

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions.rules import DEFAULT_RULES, RiskRules
from ledgerlens.operators.risk import scored_rows
from ledgerlens.session import ensure_checkpoint_dir

ACCURACY = 1e-3  # greatest error, as a share of an account's value
FREE_STEPS = 3  # before each plain one


def account_links(tx: DataFrame) -> DataFrame:
    """Distinct (account_id, kind, value) of the devices and addresses that accounts use."""
    links = F.explode(F.array(*[F.struct(F.lit(name).alias("kind"), F.col(name).alias("value")) for name in ("device_id", "ip_address")]))
    return tx.where("account_id is not null").select("account_id", links.alias("link")).where("link.value is not null").select("account_id", "link.*").distinct()


def spread_proximity(links: DataFrame, accounts: DataFrame, damping: float = 0.5) -> DataFrame:
    """Solve proximity = (1 - damping) * flagged + damping * M for all accounts (account_id, flagged).

    M is the mean, over an account's links, of the mean proximity of all accounts
    with that link. Returns ``account_id``, ``links``, ``flagged`` and ``proximity``.

    Links of one account only say what it is itself, so they are solved for
    directly, and most accounts are done. The rest is repeated until the largest
    possible error is within ``ACCURACY`` of the smallest value above 0. One plain
    step multiplies the error by ``damping`` or less, so what it changes bounds
    the error. The steps before it go further or less far (Chebyshev's choice for
    this equation), which together shrinks the error much faster.
    """
    ensure_checkpoint_dir(links.sparkSession)
    links = links.checkpoint()
    sizes = links.groupBy("kind", "value").agg(F.count("*").alias("size")).withColumn("link", F.monotonically_increasing_id()).checkpoint()
    sized = links.join(sizes, ["kind", "value"]).checkpoint()
    counted = sized.groupBy("account_id").agg(F.count("*").alias("links"), F.count_if(F.col("size") == 1).alias("own"))
    base = (accounts.join(counted, "account_id", "left").fillna(0, ["links", "own"])
            .withColumn("scale", 1 - damping * F.when(F.col("links") > 0, F.col("own") / F.col("links")).otherwise(1)).checkpoint())
    shared = sized.where("size > 1").select("account_id", "link").checkpoint()

    start = (1 - damping) * F.col("flagged") / F.col("scale")
    now = (base.join(shared.select("account_id").distinct(), "account_id")
           .select("account_id", start.alias("start"), (damping / F.col("links") / F.col("scale")).alias("weight"), start.alias("proximity")).checkpoint())
    lengths = [1 / (1 - damping / 2 * (1 + cos(pi * (n + 0.5) / FREE_STEPS))) for n in range(FREE_STEPS)]

    def plain_step(now: DataFrame) -> DataFrame:
        means = shared.join(now, "account_id").groupBy("link").agg(F.avg("proximity").alias("mean"))
        drawn = shared.join(means, "link").groupBy("account_id").agg(F.sum("mean").alias("drawn"))
        return now.join(drawn, "account_id").select(
            "account_id", "start", "weight", F.col("proximity").alias("old"), (F.col("start") + F.col("weight") * F.col("drawn")).alias("proximity"))

    while True:
        for length in lengths:
            further = F.col("old") + length * (F.col("proximity") - F.col("old"))
            now = plain_step(now).select("account_id", "start", "weight", F.greatest("start", further).alias("proximity")).checkpoint()
        now = plain_step(now).checkpoint()
        new, old = F.col("proximity"), F.col("old")
        last = now.agg(F.max(F.abs(new - old)).alias("change"), F.min(F.when(new > 0, new)).alias("least"),
                       F.count_if((new > 0) & (old == 0)).alias("reached")).first()
        # Accounts reached only now may have others behind them that are still at 0.
        if not last["reached"] and (last["change"] or 0) * damping / (1 - damping) <= ACCURACY * (last["least"] or 1):
            break
    return (base.join(now.select("account_id", "proximity"), "account_id", "left")
            .select("account_id", F.col("links").cast("long").alias("links"), "flagged", F.coalesce("proximity", F.col("flagged").cast("double")).alias("proximity")))


def account_risk_proximity(tx: DataFrame, rules: RiskRules = DEFAULT_RULES, damping: float = 0.5) -> DataFrame:
    """Score every account by its ties to accounts with a risk signal.

    ``flagged`` tells whether any row of the account raises a signal; ``proximity``
    (0 to 1) also counts those it shares devices or addresses with, directly or
    through others. How often or by how many a link is used doesn't matter.
    """
    flagged = scored_rows(tx, rules).groupBy("account_id").agg(F.max((F.col("total_risk_flags") >= 1).cast("int")).alias("flagged"))
    return spread_proximity(account_links(tx), flagged, damping)
