"""Spark session and storage-location helpers.

Jobs that store tables or checkpoints never invent a machine-local folder:
they read the locations from the session configuration so that a cluster can
point them at shared storage.

* ``spark.ledgerlens.storage.dir``  where stored tables are written; defaults to
  ``spark.sql.warehouse.dir``.
* ``spark.checkpoint.dir``    where ``DataFrame.checkpoint`` writes; when the
  session has none, a ``_checkpoints`` folder under the storage dir is used.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import SparkSession

STORAGE_DIR_KEY = "spark.ledgerlens.storage.dir"

# Settings every ledgerlens session wants: adaptive execution with skew-join
# splitting (one account may hold a large share of all rows), UTC as the
# session zone so that no timestamp depends on the machine, and no web UI.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


def build_session(app_name: str = "ledgerlens", master: str | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the ledgerlens defaults applied."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def storage_dir(spark: SparkSession) -> str:
    """Root folder for stored tables, taken from the session configuration."""
    configured = spark.conf.get(STORAGE_DIR_KEY, None)
    if configured:
        return configured.rstrip("/")
    return spark.conf.get("spark.sql.warehouse.dir").rstrip("/")


def table_path(spark: SparkSession, name: str, *scope: str) -> str:
    """Location of a named stored table.

    ``scope`` (for example the source folder a job reads) is hashed into the
    path so that jobs over different inputs never share state.
    """
    if scope:
        digest = hashlib.sha1("|".join(scope).encode()).hexdigest()[:12]
        return f"{storage_dir(spark)}/{name}/{digest}"
    return f"{storage_dir(spark)}/{name}"


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the reliable checkpoint folder, setting one only if none is set."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    target = configured or f"{storage_dir(spark)}/_checkpoints"
    sc.setCheckpointDir(target)
    return sc.getCheckpointDir() or target
