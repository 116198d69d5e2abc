"""Where the operators of this package read their tables and keep intermediate ones."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from moneyflow.session import checkpoint_dir


BATCH_ROWS = "spark.sql.execution.arrow.maxRecordsPerBatch"
BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"


def small_batches(spark: SparkSession) -> None:
    """Texts are long: hand them to Python 2000 at a time, not 10,000, and about 16 MB at most, not 64, unless the session
    has sizes of its own."""
    if spark.conf.get(BATCH_ROWS) == "10000":
        spark.conf.set(BATCH_ROWS, "2000")
    if spark.conf.get(BATCH_BYTES) == "67108864b":
        spark.conf.set(BATCH_BYTES, "16m")


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    small_batches(spark)
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def scratch(spark: SparkSession, name: str) -> str:
    """A new folder name in the checkpoint folder that driver and executors share."""
    return f"{checkpoint_dir(spark).rstrip('/')}/{name}-{uuid.uuid4().hex}"


def materialise(spark: SparkSession, df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once as a compressed shared table and return the table: cuts lineage, survives lost executors.

    The folder stays below ``spark.checkpoint.dir``, whose retention the cluster sets.
    """
    small_batches(spark)
    path = scratch(spark, name)
    df.write.option("compression", "zstd").parquet(path)
    return spark.read.schema(df.schema).parquet(path)
