"""Writing results as stored tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def write_table(df: DataFrame, path: str, fmt: str = "parquet",
                partition_by: list[str] | None = None) -> None:
    """Write ``df`` at ``path``, replacing what was there."""
    writer = df.write.mode("overwrite").format(fmt)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)


def read_table(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    return spark.read.format(fmt).load(path)


def store_table(df: DataFrame, path: str, fmt: str = "parquet") -> DataFrame:
    """Write ``df`` at ``path`` and return the stored table."""
    write_table(df, path, fmt)
    return read_table(df.sparkSession, path, fmt)


def write_reports(results: dict[str, DataFrame], path: str, fmt: str = "parquet") -> dict[str, str]:
    """Store each named result as a table ``<path>/<name>``; returns the
    locations. CSV output gets a header line."""
    locations = {}
    for name, df in results.items():
        target = f"{path.rstrip('/')}/{name}"
        writer = df.write.mode("overwrite").format(fmt)
        if fmt == "csv":
            writer = writer.option("header", True)
        writer.save(target)
        locations[name] = target
    return locations
