"""Small relational building blocks shared by the reports."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def with_grand_total(grouped: DataFrame, column: str, alias: str) -> DataFrame:
    """Attach the sum of ``column`` over all rows of ``grouped`` to every row.

    The total is a single-row global aggregate (its size is fixed), broadcast
    and equi-joined on a constant key, so this works for any number of groups
    (unlike an unpartitioned window, which would pull every group into one
    task).
    """
    total = grouped.agg(F.sum(column).alias(alias)).withColumn("__one", F.lit(1))
    return (grouped.withColumn("__one", F.lit(1))
            .join(F.broadcast(total), "__one", "left").drop("__one"))


def null_safe_join(left: DataFrame, right: DataFrame, keys: list[str],
                   how: str = "inner") -> DataFrame:
    """Equi-join on ``keys`` where NULL matches NULL; keeps one key column."""
    r = right.select(*[F.col(k).alias(f"__r_{k}") for k in keys],
                     *[c for c in right.columns if c not in keys])
    cond = None
    for k in keys:
        part = left[k].eqNullSafe(r[f"__r_{k}"])
        cond = part if cond is None else cond & part
    return left.join(r, cond, how).drop(*[f"__r_{k}" for k in keys])


def join_per_key(rows: DataFrame, per_key: DataFrame, key: str, how: str = "inner") -> DataFrame:
    """Attach to every row the one row that an aggregate has for its key.

    An aggregate by ``key`` already lies where a join on ``key`` needs it, and
    then Spark can't split the rows of a very busy key. Joining on a struct of
    the key shuffles the small aggregate once more, and lets it.
    """
    matched = per_key.withColumn("__match", F.struct(key)).drop(key)
    return rows.withColumn("__match", F.struct(key)).join(matched, "__match", how).drop("__match")


def literal_rows(spark, rows: list[tuple], schema: str) -> DataFrame:
    """A tiny fixed DataFrame, e.g. the list of categories a report must show."""
    return spark.createDataFrame(rows, schema)
