"""A ratings table that grows with a stream of CSV lines and is right after every batch.

A line equal to its file's line 1 is a header, even if line 1 comes in a later batch than the line.  Each batch is stored as a part of
its own, without the headers known by then.  When a header comes late, the few parts that hold lines of its file are looked up, and
those with such a line are written anew without it.  The list of parts that count is published last, so readers see a batch and
its corrections together or not at all.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from reelstats.functions.parsing import strip_one_cr
from reelstats.session import output_path
from reelstats.sources.lines import BAD, GOOD, LINE_COLUMNS, file_headers, rating_fields
from reelstats.sources.sinks import latest_version, new_version, read_written, write_table
from reelstats.streaming.sinks import stream_checkpoint_path

ROWS = ("line_id bigint, file_name string, line_no bigint, clean string, line string, movie_id bigint, rating double, user_id bigint, "
        "part string, status string")


def _folder(spark: SparkSession, name: str, what: str, out_dir: str | None) -> str:
    return output_path(spark, f"streams/{name}/{what}", out_dir)


def _parts(spark: SparkSession, name: str, out_dir: str | None) -> DataFrame:
    """``part, batch_id`` of all parts that count, with the last batch that each holds."""
    if latest_version(spark, f"streams/{name}/parts", out_dir) is None:
        return spark.createDataFrame([], "part string, batch_id bigint")
    return read_written(spark, f"streams/{name}/parts", out_dir)


def stored_lines(spark: SparkSession, name: str, status: str, out_dir: str | None = None) -> DataFrame:
    """The good or bad lines received so far; files of the other kind and of replaced parts are not read."""
    parts = _parts(spark, name, out_dir).select("part")
    if parts.isEmpty():
        return spark.createDataFrame([], ROWS)
    return spark.read.schema(ROWS).parquet(_folder(spark, name, "lines", out_dir)).where(F.col("status") == status).join(parts, "part")


def start_ingest(lines: DataFrame, name: str, out_dir: str | None = None, checkpoint_dir: str | None = None,
                 available_now: bool = True) -> StreamingQuery:
    """Parses each batch of ``lines`` (line_id, file_name, line_no, line) and adds it to the table ``name``."""
    spark = lines.sparkSession
    rows_path, files_path, headers_path = (_folder(spark, name, what, out_dir) for what in ("lines", "files", "headers"))
    movie, rating, user = rating_fields("clean")

    def add(batch: DataFrame, batch_id: int) -> None:
        parts = _parts(spark, name, out_dir)
        if not parts.where(F.col("batch_id") >= batch_id).isEmpty():
            return  # The stream stopped between publishing this batch and noting its progress.
        part = new_version()
        batch = batch.select(*LINE_COLUMNS, strip_one_cr("line").alias("clean")).persist()
        file_headers(batch).write.mode("append").parquet(headers_path)
        headers = spark.read.schema("file_name string, clean string").parquet(headers_path).distinct()
        parsed = batch.select("*", movie.alias("movie_id"), rating.alias("rating"), user.alias("user_id"), F.lit(part).alias("part"))
        parsed = parsed.withColumn("status", F.when(F.col("movie_id").isNull(), BAD).otherwise(GOOD))

        def store(rows: DataFrame) -> None:
            rows.join(headers, ["file_name", "clean"], "left_anti").write.partitionBy("part", "status").mode("append").parquet(rows_path)

        store(parsed)
        wrong = []
        if not parts.isEmpty():
            # Parts with other lines of the files whose line 1 is in this batch; mostly there are none.
            new = file_headers(batch)
            earlier = spark.read.schema("file_name string, part string").parquet(files_path).join(parts, "part")
            near = [r.part for r in earlier.join(new, "file_name", "left_semi").select("part").distinct().collect()]
            if near:
                held = spark.read.schema(ROWS).parquet(rows_path).where(F.col("part").isin(near))
                wrong = [r.part for r in held.join(new, ["file_name", "clean"], "left_semi").select("part").distinct().collect()]
            if wrong:
                store(held.where(F.col("part").isin(wrong)).withColumn("part", F.lit(part)))
                earlier.where(F.col("part").isin(wrong)).select("file_name", F.lit(part).alias("part")).write.mode("append").parquet(files_path)
        batch.select("file_name", F.lit(part).alias("part")).distinct().write.mode("append").parquet(files_path)
        added = spark.createDataFrame([(part, batch_id)], "part string, batch_id bigint")
        write_table(parts.where(~F.col("part").isin(wrong)).union(added).coalesce(1), f"streams/{name}/parts", out_dir)
        batch.unpersist()

    writer = (
        lines.writeStream.foreachBatch(add)
        .option("checkpointLocation", stream_checkpoint_path(spark, name, out_dir, checkpoint_dir))
        .queryName(name)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()
