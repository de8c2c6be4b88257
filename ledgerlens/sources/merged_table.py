"""Stored tables that take in changes by rewriting only the partitions they touch."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.session import ensure_checkpoint_dir

PART = "part"


def read_if_stored(spark: SparkSession, path: str, schema=None) -> DataFrame | None:
    """The Parquet table at ``path``, or None if nothing was ever stored there."""
    try:
        reader = spark.read.schema(schema) if schema is not None else spark.read
        return reader.parquet(path)
    except AnalysisException as missing:
        if missing.getCondition() == "PATH_NOT_FOUND":
            return None
        raise


def read_merged(rows_like: DataFrame, path: str, key: str) -> DataFrame:
    """A table kept by ``merge_table``, with the columns of ``rows_like``."""
    stored = rows_like.sparkSession.read.schema(rows_like.withColumn(PART, F.lit("")).schema).parquet(path)
    return stored.where(F.col(key).isNotNull()).drop(PART)


def merge_table(rows: DataFrame, path: str, key: str, part: Column) -> list[str]:
    """Make ``rows`` the contents of the table at ``path``; returns the partitions that were rewritten.

    New, changed and deleted rows are told by a digest of each partition (``part``,
    text), so the same rows again rewrite nothing. Spark replaces single partitions
    in one commit; if it stops on the way, running again completes the change.
    ``key`` is never NULL in ``rows``: a partition that loses all its rows keeps
    one with a NULL key, which readers leave out.
    """
    spark = rows.sparkSession
    ensure_checkpoint_dir(spark)
    wanted = rows.withColumn(PART, F.coalesce(part, F.lit("none"))).checkpoint()

    def digests(table: DataFrame) -> DataFrame:
        content = F.xxhash64(*[F.col(name) for name in rows.columns]).cast("decimal(38,0)")
        present = F.col(key).isNotNull()
        return table.groupBy(PART).agg(F.count_if(present).alias("rows"), F.sum(F.when(present, content)).alias("digest"))

    stored = read_if_stored(spark, path, wanted.schema)
    if stored is None:
        stored = wanted.limit(0)
    new, old = digests(wanted).alias("new"), digests(stored).alias("old")
    same = F.col("new.rows").eqNullSafe(F.col("old.rows")) & F.col("new.digest").eqNullSafe(F.col("old.digest"))
    emptied = F.col(f"new.{PART}").isNull() & (F.col("old.rows") == 0)
    changed = (new.join(old, F.col(f"new.{PART}") == F.col(f"old.{PART}"), "full_outer").where(~same & ~emptied)
               .select(F.coalesce(f"new.{PART}", f"old.{PART}").alias(PART)).checkpoint())
    names = sorted(row[PART] for row in changed.collect())  # one name per partition
    if names:
        empty = changed.join(wanted.select(PART).distinct(), PART, "left_anti")
        update = wanted.join(F.broadcast(changed), PART, "left_semi").unionByName(empty, allowMissingColumns=True)
        (update.hint("rebalance", PART).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy(PART).parquet(path))
    return names
