"""Reading delimited files with Spark's CSV reader."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_csv_inferred(spark: SparkSession, path: str, sep: str = ",") -> DataFrame:
    """CSV files with a header line each; column types are inferred from the data.

    Inference needs an extra pass over the files, and one malformed value turns a
    column into text, so typed ingestion (``ratings_csv_ingest``) is the production path;
    this reader is for exploring a new feed.
    """
    return (
        spark.read.option("header", True)
        .option("inferSchema", True)
        .option("sep", sep)
        .option("recursiveFileLookup", False)
        .csv(path)
    )
