"""Files the jobs read and write: JSON lines and CSV reports."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StringType, StructField, StructType


def read_jsonl(spark: SparkSession, path: str, schema: StructType, keep_rejects: bool = False) -> DataFrame:
    """JSON lines with a declared schema. Blank lines are skipped; malformed lines are
    dropped, or kept in ``_corrupt_record`` when ``keep_rejects`` is set."""
    if keep_rejects:
        with_rejects = StructType(schema.fields + [StructField("_corrupt_record", StringType())])
        reader = (spark.read.schema(with_rejects).option("mode", "PERMISSIVE")
                  .option("columnNameOfCorruptRecord", "_corrupt_record"))
    else:
        reader = spark.read.schema(schema).option("mode", "DROPMALFORMED")
    return reader.json(path)


def write_jsonl(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    """UTF-8 JSON lines with explicit nulls; overwrite or append."""
    df.write.mode(mode).option("ignoreNullFields", "false").json(path)


def report_path(folder: str, name: str, suffix: str = "") -> str:
    return os.path.join(folder, f"{name}{suffix}")


def write_report(df: DataFrame, folder: str, name: str, suffix: str = "", order=None) -> str:
    """One CSV file with a header for an aggregate report.

    Reports are aggregates (bounded by categories x years or a top-n), so
    one output partition is safe; the sort runs within that partition only.
    """
    path = report_path(folder, name, suffix)
    # A shuffle to one partition leaves the aggregation before it spread over all tasks.
    out = df.repartition(1)
    if order:
        out = out.sortWithinPartitions(*order)
    # Helper columns (leading underscore) may order the rows but are not written.
    out = out.drop(*[c for c in out.columns if c.startswith("_")])
    out.write.mode("overwrite").option("header", "true").option("escape", '"').csv(path)
    return path


def read_report(spark: SparkSession, folder: str, name: str, suffix: str = "", schema=None) -> DataFrame:
    # Quoted values may hold line breaks, and backslashes stand for themselves.
    reader = spark.read.option("header", "true").option("multiLine", "true").option("escape", '"')
    reader = reader.schema(schema) if schema is not None else reader.option("inferSchema", "true")
    return reader.csv(report_path(folder, name, suffix))
