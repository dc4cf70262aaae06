"""Writing result tables and finding them again by name.

Every write goes to a folder of its own and is then named in the table's list of versions, so a reader sees a new version only
once it is complete, and keeps the files of the one it has.  Nothing is ever changed or removed: old versions may go, by the
store's own rules, once no reader can be using them.
"""

from __future__ import annotations

import time
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelstats.session import output_path


def new_version() -> str:
    """A name that sorts after all earlier ones; two made at the same moment differ."""
    return f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"


def write_table(df: DataFrame, name: str, out_dir: str | None = None, partition_by: list[str] | None = None) -> DataFrame:
    """Replaces the table ``name`` by ``df`` and returns what was stored, rather than a plan to compute again."""
    spark = df.sparkSession
    version = new_version()
    path = output_path(spark, f"{name}/run-{version}", out_dir)
    df.write.partitionBy(*(partition_by or [])).parquet(path)
    listed = spark.range(1, numPartitions=1).select(F.lit(version).alias("value"))
    listed.write.mode("append").text(output_path(spark, f"{name}/_versions/list", out_dir))
    # The schema is given, as an empty table may have no file to tell it.
    return spark.read.schema(df.schema).parquet(path).select(*df.columns)


def latest_version(spark: SparkSession, name: str, out_dir: str | None = None) -> str | None:
    """The latest complete version of the table ``name``, or none if it was never written."""
    try:
        return spark.read.text(output_path(spark, f"{name}/_versions/list", out_dir)).agg(F.max("value")).first()[0]
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def read_written(spark: SparkSession, name: str, out_dir: str | None = None) -> DataFrame:
    """The table ``name`` as last written by any session with the same output folder."""
    version = latest_version(spark, name, out_dir)
    if version is None:
        raise FileNotFoundError(f"no table {name!r} under {output_path(spark, '', out_dir)}")
    return spark.read.parquet(output_path(spark, f"{name}/run-{version}", out_dir))
