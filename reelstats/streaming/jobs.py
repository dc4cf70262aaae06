"""Streaming jobs.  Each runs its stream until the input present now is consumed, then
returns the current result table; rerunning resumes from the checkpoint.

``out_dir`` and ``checkpoint_dir`` default to the session's output root and checkpoint
folder; ``max_files_per_trigger`` splits a backlog of files over several micro-batches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelstats.functions.text import normalized_words
from reelstats.operators.ratings import RATING_COLUMNS
from reelstats.sources.lines import (
    BAD,
    GOOD,
    LINE_COLUMNS,
    integer_value,
    salary_fields,
)
from reelstats.streaming import sinks as K
from reelstats.streaming.rating_lines import start_ingest, stored_lines


def streaming_parity_counts(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                            checkpoint_dir: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Running even and odd counts of valid integer lines; both rows always present."""
    name = K.stream_name("parity_counts", tables_dir)
    lines = K.table_stream(spark, tables_dir, "number_lines", max_files_per_trigger)
    v = integer_value("line")
    parity = F.when(v % 2 == 0, F.lit("even")).otherwise(F.lit("odd"))
    counts = lines.where(v.isNotNull()).groupBy(parity.alias("parity")).agg(F.count(F.lit(1)).alias("n"))
    K.run(K.start_changelog(counts, name, ["parity"], out_dir, checkpoint_dir))
    cur = K.current(spark, name, ["parity"], ["n"], "parity string, n bigint", out_dir)
    labels = spark.createDataFrame([("even",), ("odd",)], "parity string")
    return labels.join(cur, "parity", "left").select("parity", F.coalesce("n", F.lit(0)).alias("n"))


def streaming_word_counts(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                          checkpoint_dir: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Running normalised word counts of the corpus."""
    name = K.stream_name("word_counts", tables_dir)
    lines = K.table_stream(spark, tables_dir, "corpus_lines", max_files_per_trigger)
    counts = lines.select(F.explode(normalized_words("line")).alias("word")).groupBy("word").agg(
        F.count(F.lit(1)).alias("n")
    )
    K.run(K.start_changelog(counts, name, ["word"], out_dir, checkpoint_dir))
    return K.current(spark, name, ["word"], ["n"], "word string, n bigint", out_dir)


def streaming_department_totals(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                                checkpoint_dir: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Running line count and salary total per department; invalid lines go to a quarantine."""
    name = K.stream_name("department_totals", tables_dir)
    lines = K.table_stream(spark, tables_dir, "payroll_lines", max_files_per_trigger)
    dept, salary = salary_fields("line")
    parsed = lines.select(*LINE_COLUMNS, dept.alias("department"), salary.alias("salary"))
    bad = parsed.where(F.col("salary").isNull()).select("line_id", "file_name", "line_no", "line")
    totals = parsed.where(F.col("salary").isNotNull()).groupBy("department").agg(
        F.count(F.lit(1)).alias("n"), F.try_sum("salary").alias("total")
    )
    q_bad = K.start_append(bad, name + "-quarantine", out_dir, checkpoint_dir)
    K.run(K.start_changelog(totals, name, ["department"], out_dir, checkpoint_dir))
    K.run(q_bad)
    return K.current(spark, name, ["department"], ["n", "total"], "department string, n bigint, total bigint", out_dir)


def _dedup_ratings(spark: SparkSession, tables_dir: str, max_files_per_trigger: int | None) -> DataFrame:
    """Valid ratings with exact repeats dropped across batches, whatever order the files arrive in.

    No row is ever too late, so the state holds every distinct row; run long streams with
    Spark's RocksDB state store, which keeps it on disk.
    """
    rows = K.table_stream(spark, tables_dir, "movie_ratings", max_files_per_trigger).select(*RATING_COLUMNS)
    return rows.where(F.col("rating").isNotNull()).dropDuplicates(RATING_COLUMNS)


def streaming_item_rating_stats(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                                checkpoint_dir: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Running mean rating and rating count of every movie."""
    name = K.stream_name("item_rating_stats", tables_dir)
    stats = _dedup_ratings(spark, tables_dir, max_files_per_trigger).groupBy("movie_id").agg(
        F.sum("rating").alias("total"), F.count(F.lit(1)).alias("n_ratings")
    )
    K.run(K.start_changelog(stats, name, ["movie_id"], out_dir, checkpoint_dir))
    cur = K.current(spark, name, ["movie_id"], ["total", "n_ratings"], "movie_id bigint, total double, n_ratings bigint", out_dir)
    return cur.select("movie_id", (F.col("total") / F.col("n_ratings")).alias("avg_rating"), "n_ratings")


def streaming_daily_rating_counts(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                                  checkpoint_dir: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Rating count, mean and late-arrival count per calendar day of ``rated_at``.

    A late row (ingested more than 24 hours after it was rated) still updates its own day:
    the daily state is keyed by day, not windowed by arrival, and there are only a few
    thousand days, so it stays small.
    """
    name = K.stream_name("daily_rating_counts", tables_dir)
    rows = _dedup_ratings(spark, tables_dir, max_files_per_trigger).where(F.col("rated_at").isNotNull())
    late = F.col("ingested_at") > F.col("rated_at") + F.expr("INTERVAL 24 HOURS")
    daily = rows.groupBy(F.to_date("rated_at").alias("day")).agg(
        F.count(F.lit(1)).alias("n_ratings"), F.sum("rating").alias("total"), F.count_if(late).alias("n_late")
    )
    K.run(K.start_changelog(daily, name, ["day"], out_dir, checkpoint_dir))
    cur = K.current(spark, name, ["day"], ["n_ratings", "total", "n_late"],
                    "day date, n_ratings bigint, total double, n_late bigint", out_dir)
    return cur.select("day", "n_ratings", (F.col("total") / F.col("n_ratings")).alias("avg_rating"), "n_late")


def streaming_latest_ratings_upsert(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                                    checkpoint_dir: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Current rating of every (user, movie) pair: a table into which each batch is merged.

    The row with the latest ``rated_at`` (null is earliest) counts, then the latest ``ingested_at``, then the higher rating.
    That does not depend on arrival order: a late row never replaces a newer rating and a redelivered row changes nothing.
    """
    name = K.stream_name("latest_ratings", tables_dir)
    rows = K.table_stream(spark, tables_dir, "movie_ratings", max_files_per_trigger).where(F.col("rating").isNotNull())
    K.run(K.start_merge(rows, name, ["user_id", "movie_id"], ["rated_at", "ingested_at", "rating"], out_dir, checkpoint_dir))
    schema = "user_id bigint, movie_id bigint, rating double, rated_at timestamp_ntz, ingested_at timestamp_ntz"
    return K.merged_table(spark, name, schema, out_dir)


def ratings_stream_ingest(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                          checkpoint_dir: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Ingest rating CSV lines as they arrive into the typed ratings table.

    Good and bad lines are stored apart with each batch.  A line equal to its file's line 1 is a header; one stored before line 1
    arrived is taken out again by the batch that brings it.
    """
    name = K.stream_name("ratings_ingest", tables_dir)
    lines = K.table_stream(spark, tables_dir, "rating_lines", max_files_per_trigger)
    K.run(start_ingest(lines, name, out_dir, checkpoint_dir))
    return stored_lines(spark, name, GOOD, out_dir).select("line_id", "file_name", "line_no", "movie_id", "rating", "user_id")


def ratings_stream_quarantine(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Bad lines of the rating stream so far, with file name, line number and text."""
    name = K.stream_name("ratings_ingest", tables_dir)
    return stored_lines(spark, name, BAD, out_dir).select("line_id", "file_name", "line_no", "line")
