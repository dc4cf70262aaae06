"""One published ratings table, kept up to date from upload files.

Each delivery of files is parsed and stored once, beside the earlier ones.  Which delivery counts for each file is a small table of its
own, and publishing a new version of that table is all it takes to replace a file's rows: readers see all of a delivery or nothing
of it, and one that is reading keeps the version it began with.  Deliveries are made one after the other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelstats.session import output_path
from reelstats.sources import read_written, write_table
from reelstats.sources.lines import BAD, GOOD, HEADER, parse_rating_lines
from reelstats.sources.sinks import latest_version, new_version

ROWS = "line_id long, file_name string, line_no long, line string, movie_id long, rating double, user_id long, status string, delivery string"


def _stored(spark: SparkSession, name: str, out_dir: str | None, status: str) -> DataFrame:
    """The rows with ``status`` of each file's delivery that counts; parts of other deliveries are not read."""
    files = read_written(spark, f"{name}_files", out_dir)
    rows = spark.read.schema(ROWS).parquet(output_path(spark, f"{name}_deliveries", out_dir)).where(F.col("status") == status)
    return rows.join(files, ["delivery", "file_name"])


def deliver_rating_files(spark: SparkSession, lines: DataFrame, name: str = "ratings", out_dir: str | None = None) -> None:
    """Loads whole files, given as ``lines`` (line_id, file_name, line_no, line), into the ratings table ``name``.

    A file's rows, good and bad, replace those it had before; other files' rows stay.  Delivering a file again changes nothing.
    """
    delivery = new_version()
    parsed = parse_rating_lines(lines).where(F.col("status") != HEADER)
    parsed = parsed.withColumns({"line": F.when(F.col("status") == BAD, F.col("line")), "delivery": F.lit(delivery)})
    parsed.write.partitionBy("delivery", "status").mode("append").parquet(output_path(spark, f"{name}_deliveries", out_dir))
    files = lines.select("file_name").distinct().withColumn("delivery", F.lit(delivery))
    if latest_version(spark, f"{name}_files", out_dir):
        earlier = read_written(spark, f"{name}_files", out_dir)
        files = earlier.join(files, "file_name", "left_anti").select("file_name", "delivery").union(files)
    write_table(files, f"{name}_files", out_dir)


def read_ratings(spark: SparkSession, name: str = "ratings", out_dir: str | None = None) -> DataFrame:
    """The published ratings table as of now: ``line_id, file_name, line_no, movie_id, rating, user_id``."""
    return _stored(spark, name, out_dir, GOOD).select("line_id", "file_name", "line_no", "movie_id", "rating", "user_id")


def read_bad_lines(spark: SparkSession, name: str = "ratings", out_dir: str | None = None) -> DataFrame:
    """Lines of the published files that are not ratings: ``line_id, file_name, line_no, line``."""
    return _stored(spark, name, out_dir, BAD).select("line_id", "file_name", "line_no", "line")
