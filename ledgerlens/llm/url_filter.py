"""Allow and block rules for URLs, matched by hashed host and path expressions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from ledgerlens.llm.common import broadcast_if_small, pin

PREFIX_DIGITS = 8  # hex digits of a digest that the join compares


def host_of(url: Column) -> Column:
    """What follows the first ``://``, up to ``/``, ``?``, ``#`` or the end; A-Z in lower case."""
    return F.translate(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1),
                       "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def path_of(url: Column) -> Column:
    """What follows the host, up to ``?``, ``#`` or the end."""
    return F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def filter_urls(pages: DataFrame, rules: DataFrame, default: str = "allow") -> DataFrame:
    """Judge every page's URL by the longest rule that fits it.

    ``rules`` holds ``host``, ``path`` and ``action`` (allow or block). A rule
    fits its host and all subdomains, where the URL's path starts with the
    rule's. Each distinct address is expanded into the host suffixes and path
    prefixes that a rule could state. These are joined with the rules on the
    first digits of their SHA-256 digests, and whole digests confirm a match.

    Returns ``page_id``, ``host``, ``path``, ``rule`` (host and path of the
    deciding rule, else NULL) and ``verdict``, one row per page row. A URL that
    is NULL or has no ``://`` has an empty host and path, and gets ``default``.
    Of contradicting rules for one address, block wins. Rules without a host
    fit nothing.
    """
    rules = pin(rules.where("host <> ''").select("host", F.coalesce("path", F.lit("")).alias("path"), "action"))
    # A rule's host has so many labels and its path so many characters; other
    # suffixes and prefixes can't match. Both sets are as small as the longest rule.
    shapes = rules.select(F.collect_set(F.size(F.split("host", r"\."))).alias("labels"),
                          F.collect_set(F.length("path")).alias("lengths")).first()

    url = F.coalesce("url", F.lit(""))
    parts = pages.select("page_id", host_of(url).alias("host"), path_of(url).alias("path"))
    address = parts.where("host <> ''").select("host", "path").distinct()
    suffixes = F.array(*[F.when(F.size(F.split("host", r"\.")) >= n, F.substring_index("host", ".", -n))
                         for n in sorted(shapes["labels"])]).cast("array<string>")
    prefixes = F.array(*[F.when(F.length("path") >= n, F.substring("path", 1, n))
                         for n in sorted(shapes["lengths"])]).cast("array<string>")
    expressions = (address.withColumn("suffix", F.explode(F.array_compact(suffixes)))
                   .withColumn("prefix", F.explode(F.array_compact(prefixes)))
                   .select("host", "path", F.sha2(F.concat("suffix", "prefix"), 256).alias("digest")))

    stated = pin(rules.select(
        F.concat("host", "path").alias("rule"), "action", F.length("host").alias("host_length"))
        .select("*", F.sha2("rule", 256).alias("rule_digest")))
    short = lambda name: F.substring(name, 1, PREFIX_DIGITS)
    matches = (expressions.withColumn("short", short("digest"))
               .join(broadcast_if_small(stated.withColumn("short", short("rule_digest"))), "short")
               .where("digest = rule_digest"))
    best = F.max(F.struct(F.length("rule").alias("length"), "host_length", F.col("action"), F.col("rule"))).alias("best")
    # As a struct, the key isn't the one that the aggregate is dealt out by, so Spark can split a busy address.
    decided = matches.groupBy("host", "path").agg(best).select(F.struct("host", "path").alias("address"), "best")
    return parts.withColumn("address", F.struct("host", "path")).join(decided, "address", "left").select(
        "page_id", "host", "path", F.col("best.rule").alias("rule"),
        F.coalesce("best.action", F.lit(default)).alias("verdict"))
