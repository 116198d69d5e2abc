"""Spark session helpers: defaults that matter for these jobs, and the checkpoint folder."""

from __future__ import annotations

import os
import zlib

from pyspark.sql import SparkSession

# Settings every job relies on: UTC day boundaries, adaptive execution with skew splitting.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, app_name: str = "moneyflow",
                  extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the defaults above; ``extra`` overrides them."""
    builder = SparkSession.builder.master(master).appName(app_name)
    conf = dict(DEFAULT_CONF)
    conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    if master.startswith("local"):
        # in local mode the driver JVM runs every task, so it needs the executors' share of memory
        conf["spark.driver.memory"] = "12g"
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder the cluster names in ``spark.checkpoint.dir``.

    Iterative graph jobs cut lineage there. When the setting is unset in local mode (a laptop or a test
    session) a fresh folder under the system temporary directory is chosen and registered once; on a
    cluster the setting is required.
    """
    conf_dir = spark.conf.get("spark.checkpoint.dir", None)
    if conf_dir:
        current = spark.sparkContext.getCheckpointDir()
        if not current:
            spark.sparkContext.setCheckpointDir(conf_dir)
        return conf_dir
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current
    if not spark.sparkContext.master.startswith("local"):
        raise ValueError("set spark.checkpoint.dir to a folder shared by the cluster")
    import tempfile

    local = tempfile.mkdtemp(prefix="moneyflow-ckpt-")
    spark.conf.set("spark.checkpoint.dir", local)
    spark.sparkContext.setCheckpointDir(local)
    return local


def output_path(spark: SparkSession, name: str, out_dir: str | None = None) -> str:
    """Where a job writes its table: ``out_dir/name`` when given, else ``<spark.sql.warehouse.dir>/moneyflow/name``."""
    base = out_dir or os.path.join(spark.conf.get("spark.sql.warehouse.dir").replace("file:", ""), "moneyflow")
    return os.path.join(base, name)


def history_path(spark: SparkSession, name: str, data_dir: str, out_dir: str | None = None) -> str:
    """Where a job keeps earlier results that later runs read: as ``output_path``, but apart for each data folder."""
    return output_path(spark, f"{name}-{zlib.crc32(data_dir.rstrip('/').encode()):08x}", out_dir)
