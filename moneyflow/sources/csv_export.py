"""Import of CSV exports from other systems: declared types, quoted text as it is, broken lines set aside with a reason."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from moneyflow.operators.graph.build import cut_lineage
from moneyflow.session import output_path
from moneyflow.sources.sinks import write_overwrite

LINE = "_line"
#: Quotes within text are doubled. An empty field is null and "" an empty text, so null needs a sign that no export holds.
OPTIONS = {"quote": '"', "escape": '"', "nullValue": "\u0000", "emptyValue": "", "timestampFormat": "yyyy-MM-dd HH:mm:ss[.SSSSSS]X",
           "mode": "PERMISSIVE", "columnNameOfCorruptRecord": LINE}


def read_export(spark: SparkSession, path: str, schema: T.StructType) -> tuple[DataFrame, DataFrame]:
    """The rows of a CSV export with a header, and its broken lines (line, reason).

    A line is broken if it has too few or too many fields, or one that isn't of its declared type. Text may hold quotes,
    commas and line breaks; each file is read by one task.
    """
    declared = T.StructType([*schema.fields, T.StructField(LINE, T.StringType())])
    read = cut_lineage(spark, spark.read.schema(declared).options(header=True, multiLine=True, **OPTIONS).csv(path))
    as_text = T.StructType([*(T.StructField(f.name, T.StringType()) for f in schema), T.StructField(LINE, T.StringType())])
    line = F.regexp_replace(LINE, r"\r?\n$", "")
    broken = read.where(F.col(LINE).isNotNull()).select(line.alias("line"), F.struct(*schema.names).alias("typed"))
    broken = broken.withColumn("fields", F.from_csv("line", as_text.simpleString()[len("struct<"):-1].replace(":", " "), OPTIONS))
    wrong = F.array_compact(F.array(*(
        F.when(F.col("fields")[f.name].isNotNull() & F.col("typed")[f.name].isNull(), F.lit(f"{f.name} is no {f.dataType.simpleString()}")) for f in schema)))
    reason = F.when(F.col("fields")[LINE].isNotNull(), F.lit("wrong number of fields")).otherwise(F.array_join(wrong, ", "))
    return read.where(F.col(LINE).isNull()).drop(LINE), broken.select("line", reason.alias("reason"))


def import_export(spark: SparkSession, path: str, schema: T.StructType, name: str, out_dir: str | None = None) -> DataFrame:
    """Import an export as table ``name``, which it replaces; broken lines go to ``<name>_quarantine``."""
    rows, broken = read_export(spark, path, schema)
    target = output_path(spark, name, out_dir)
    write_overwrite(rows, target)
    write_overwrite(broken, output_path(spark, f"{name}_quarantine", out_dir))
    return spark.read.schema(schema).parquet(target)
