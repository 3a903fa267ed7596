"""Session settings and the shared storage location of stored marts.

Stored marts and snapshots live under one shared folder that every executor
can reach. It is taken from the session: ``yieldlens.store.dir`` if set, else a
folder under ``spark.checkpoint.dir``, else a folder under the session's
warehouse directory. Local sessions (tests, benchmarks) set
``spark.checkpoint.dir`` themselves when it is unset.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

STORE_CONF = "yieldlens.store.dir"
CHECKPOINT_CONF = "spark.checkpoint.dir"

# Settings a report job relies on: exact decimal arithmetic with ANSI checks,
# runtime re-planning, skew splitting, UTC dates, and checkpoints that go with
# the tables that used them.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}


def local_session(cores: int = 8, shuffle_partitions: int = 8, checkpoint_dir: str | None = None,
                  app_name: str = "yieldlens") -> SparkSession:
    """A local session for tests and benchmarks, with the UI off."""
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.driver.memory", "8g")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
    )
    for k, v in RECOMMENDED_CONF.items():
        builder = builder.config(k, v)
    if checkpoint_dir:
        builder = builder.config(CHECKPOINT_CONF, checkpoint_dir)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    if checkpoint_dir:
        spark.sparkContext.setCheckpointDir(checkpoint_dir)
    return spark


def _conf(spark: SparkSession, key: str) -> str | None:
    value = spark.conf.get(key, None)
    if value:
        return value
    value = spark.sparkContext.getConf().get(key, None)
    return value or None


def storage_root(spark: SparkSession) -> str:
    """Shared folder for stored marts, from the session's settings."""
    store = _conf(spark, STORE_CONF)
    if store:
        return store
    ckpt = _conf(spark, CHECKPOINT_CONF)
    if ckpt:
        return os.path.join(ckpt, "yieldlens-store")
    warehouse = _conf(spark, "spark.sql.warehouse.dir")
    if warehouse:
        return os.path.join(warehouse, "yieldlens-store")
    raise RuntimeError(
        f"no shared folder configured: set {STORE_CONF} or {CHECKPOINT_CONF} to a location all executors can reach"
    )


def store_path(spark: SparkSession, *parts: str) -> str:
    return os.path.join(storage_root(spark), *parts)


def checkpoint_dir(spark: SparkSession) -> str:
    """The session's reliable checkpoint folder.

    It is ``spark.checkpoint.dir`` when the cluster names one. When it does
    not, a folder under the shared store is set as the checkpoint folder.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    folder = _conf(spark, CHECKPOINT_CONF) or os.path.join(storage_root(spark), "checkpoints")
    sc.setCheckpointDir(folder)
    return folder


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once into the shared checkpoint folder and cut its lineage.

    For an intermediate that several branches of one plan read (an aggregate
    far smaller than its inputs), so the inputs are scanned once and a lost
    executor recomputes nothing upstream of the checkpoint.
    """
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)
