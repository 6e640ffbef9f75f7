"""Spark session settings and the storage locations the jobs write to."""

from __future__ import annotations

import hashlib

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

# Optional setting naming the folder under which jobs store curated tables,
# exported reports and streaming tables. Falls back to the SQL warehouse.
OUTPUT_DIR_CONF = "spark.touchline.output.dir"


def build_session(
    master: str | None = None,
    app_name: str = "touchline",
    shuffle_partitions: int | None = None,
    extra: dict[str, str] | None = None,
) -> SparkSession:
    """Create or get a session tuned for the jobs.

    Adaptive query execution re-plans joins and coalesces or splits shuffle
    partitions at run time, including skewed ones; the web UI stays off.
    Streaming state (the dedup keys and running totals) lives in RocksDB on
    the executors' local disks instead of the JVM heap, and each micro-batch
    checkpoints only its changes, so state can grow past executor memory and
    is rebuilt from the checkpoint folder when an executor is lost.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.execution.arrow.pyspark.enabled": "true",
        "spark.ui.enabled": "false",
        "spark.sql.streaming.stateStore.providerClass":
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
        "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    }
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def output_root(spark: SparkSession) -> str:
    """Folder for stored tables: the configured output dir, else the warehouse."""
    root = spark.conf.get(OUTPUT_DIR_CONF, None)
    if not root:
        root = spark.conf.get("spark.sql.warehouse.dir")
    return root.rstrip("/")


def folder_tag(root: str) -> str:
    """Short name for an input folder, which keeps outputs of different inputs apart."""
    return hashlib.md5(root.encode()).hexdigest()[:10]


def report_folder(spark: SparkSession, root: str) -> str:
    """Where the reports on the tables in ``root`` are exported."""
    return f"{output_root(spark)}/reports/{folder_tag(root)}"


def checkpoint_root(spark: SparkSession) -> str:
    """Folder for streaming checkpoints.

    Uses Spark's own default streaming checkpoint location when set, then the
    cluster's checkpoint folder, then a folder under the output root.
    """
    root = spark.conf.get("spark.sql.streaming.checkpointLocation", None)
    if root:
        return root.rstrip("/")
    ckpt = spark.conf.get("spark.checkpoint.dir", None)
    if ckpt:
        return ckpt.rstrip("/") + "/streaming"
    return output_root(spark) + "/_checkpoints"


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` so later stages do not recompute its lineage.

    With a checkpoint folder configured (``spark.checkpoint.dir``) the rows
    are written there, which survives the loss of executors; otherwise they
    are persisted in memory and on local disk.
    """
    spark = df.sparkSession
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        ckpt = spark.conf.get("spark.checkpoint.dir", None)
        if ckpt:
            sc.setCheckpointDir(ckpt)
    if sc.getCheckpointDir() is not None:
        return df.checkpoint(eager=True)
    return df.persist(StorageLevel.MEMORY_AND_DISK)
