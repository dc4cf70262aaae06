"""Reading the input tables: one Parquet file (or folder) per table in a tables folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelstats.session import full_path


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def table_version(spark: SparkSession, tables_dir: str, name: str) -> tuple:
    """Changes whenever the table's files do: where they are, and a digest of their names, sizes and times."""
    path = table_path(full_path(tables_dir), name)
    # One row per file; contents are not read.
    files = spark.read.format("binaryFile").load(path).select(F.xxhash64("path", "length", "modificationTime").alias("file"))
    return (path, files.agg(F.sum(F.col("file").cast("decimal(38,0)"))).first()[0])


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """The named table; columns are pruned and filters pushed into the scan by Catalyst."""
    return spark.read.parquet(table_path(tables_dir, name))
