"""Table sinks: replace a table, replace only some keys' rows of it (upsert by key), or keep a version for each date."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moneyflow.operators.graph.build import cut_lineage

def write_overwrite(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Replace the Parquet table at ``path`` with ``df`` (schema changes allowed)."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def publish(df: DataFrame, path: str) -> DataFrame:
    """Replace the Parquet table at ``path`` with ``df`` and return its rows from a copy of their own, so that they can still
    be read when another run replaces the table."""
    own = cut_lineage(df.sparkSession, df)
    write_overwrite(own, path)
    return own


def upsert_by_key(spark: SparkSession, new_rows: DataFrame, path: str, key: list[str]) -> DataFrame:
    """Replace the rows of ``new_rows``' keys in the table at ``path`` and keep all other rows.

    The table is partitioned by ``key``, and only the partitions that ``new_rows`` names are replaced, after all
    of them are written: other keys' rows are never touched, and a write that fails changes nothing. Meant for
    tables with few keys, such as one row for each detector. Returns the table as written.
    """
    (new_rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*key).parquet(path))
    return spark.read.schema(new_rows.schema).parquet(path).select(new_rows.columns)


class DatedTable:
    """A table with a version for each date, ``<path>/date=<yyyy-MM-dd>``. Stored versions are read, never computed again;
    a version without rows leaves no trace. ``schema`` names the columns without ``date``."""

    def __init__(self, spark: SparkSession, path: str, schema: str):
        self.spark, self.path, self.schema = spark, path, f"{schema}, date date"

    def dates(self) -> list[str]:
        """All stored dates, the earliest first."""
        try:
            rows = self.spark.read.schema(self.schema).parquet(self.path).select(F.date_format("date", "yyyy-MM-dd")).distinct().collect()
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return []
        return sorted(row[0] for row in rows)

    def read(self, *dates: str) -> DataFrame:
        """The rows of these dates, with the column ``date``."""
        return self.spark.read.schema(self.schema).parquet(self.path).where(F.date_format("date", "yyyy-MM-dd").isin(*dates))

    def write(self, df: DataFrame) -> None:
        """Store ``df``, whose column ``date`` says which versions it holds; other dates stay as they are."""
        df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("date").parquet(self.path)
