"""Streaming jobs: the final result equals the batch result, and a stop and restart neither
loses nor double-counts rows, whatever the batching."""

from __future__ import annotations

import os
import tempfile

import pytest

from reelstats.plans import corpus, feeds, rating_stats
from reelstats.streaming import jobs as J
from tests.oracle import assert_same, duckdb_result

DAILY_SQL = rating_stats.DAILY_RATING_COUNTS_SQL


@pytest.fixture()
def out(tmp_path):
    return str(tmp_path / "out")


def test_parity_equals_batch(spark, sf001, out):
    assert_same(J.streaming_parity_counts(spark, sf001, out_dir=out), duckdb_result(sf001, feeds.INTEGER_PARITY_SQL))


def test_word_counts_equal_batch(spark, sf001, out):
    assert_same(J.streaming_word_counts(spark, sf001, out_dir=out), duckdb_result(sf001, corpus.CLEAN_WORD_COUNTS_SQL))


def test_department_totals_equal_batch(spark, odd_dir, out):
    assert_same(J.streaming_department_totals(spark, odd_dir, out_dir=out), duckdb_result(odd_dir, feeds.DEPARTMENT_TOTALS_SQL))


def test_item_stats_equal_batch(spark, odd_dir, out):
    assert_same(J.streaming_item_rating_stats(spark, odd_dir, out_dir=out),
                duckdb_result(odd_dir, rating_stats.ITEM_RATING_STATS_SQL))


def test_daily_counts(spark, odd_dir, out):
    assert_same(J.streaming_daily_rating_counts(spark, odd_dir, out_dir=out), duckdb_result(odd_dir, DAILY_SQL))


def test_latest_upsert_equals_batch(spark, odd_dir, out):
    assert_same(J.streaming_latest_ratings_upsert(spark, odd_dir, out_dir=out),
                duckdb_result(odd_dir, rating_stats.CURRENT_RATINGS_SQL))


def test_stream_ingest_equals_batch(spark, odd_dir, out):
    assert_same(J.ratings_stream_ingest(spark, odd_dir, out_dir=out), duckdb_result(odd_dir, feeds.RATINGS_CSV_INGEST_SQL))


def _split_table(spark, src_dir: str, table: str, parts: int, order: str) -> str:
    """A tables folder whose ``table`` is a folder of ``parts`` files, in ``order``."""
    dst = tempfile.mkdtemp(prefix="reelstats-parts-")
    df = spark.read.parquet(os.path.join(src_dir, f"{table}.parquet"))
    df.repartitionByRange(parts, order).write.parquet(os.path.join(dst, f"{table}.parquet"))
    return dst


def test_restart_over_many_batches(spark, odd_dir, tmp_path):
    # The lines arrive as eight files; a first run consumes two, a rerun the rest.
    src = _split_table(spark, odd_dir, "payroll_lines", 8, "line_id")
    out = str(tmp_path / "out")
    first = J.streaming_department_totals(spark, src, out_dir=out, max_files_per_trigger=1)
    again = J.streaming_department_totals(spark, src, out_dir=out, max_files_per_trigger=3)
    expected = duckdb_result(odd_dir, feeds.DEPARTMENT_TOTALS_SQL)
    assert_same(first, expected)
    assert_same(again, expected)


def test_snapshots_keep_the_totals(spark, odd_dir, tmp_path, monkeypatch):
    monkeypatch.setattr(J.K, "BATCHES_PER_SNAPSHOT", 2)
    src = _split_table(spark, odd_dir, "payroll_lines", 5, "line_id")
    got = J.streaming_department_totals(spark, src, out_dir=str(tmp_path / "out"), max_files_per_trigger=1)
    assert_same(got, duckdb_result(odd_dir, feeds.DEPARTMENT_TOTALS_SQL))
    listed = spark.read.parquet(str(tmp_path / "out" / "streams" / "*" / "changelog-snapshots"))
    assert sorted(r.batch_id for r in listed.collect()) == [1, 3]


def test_current_ratings_are_merged_with_each_batch(spark, odd_dir, tmp_path):
    out, expected = str(tmp_path / "out"), duckdb_result(odd_dir, rating_stats.CURRENT_RATINGS_SQL)
    src = _split_table(spark, odd_dir, "movie_ratings", 5, "ingested_at")
    assert_same(J.streaming_latest_ratings_upsert(spark, src, out_dir=out, max_files_per_trigger=1), expected)
    # All files are delivered again: the stream reads them and the table stays as it is.
    spark.read.parquet(os.path.join(odd_dir, "movie_ratings.parquet")).write.mode("append").parquet(os.path.join(src, "movie_ratings.parquet"))
    assert_same(J.streaming_latest_ratings_upsert(spark, src, out_dir=out), expected)


def test_a_batch_writes_only_the_slices_it_has_rows_for(spark, tmp_path):
    # Made-up scores; the second file has a newer row for one key and an older one for the same key.
    src, out, schema = str(tmp_path / "in"), str(tmp_path / "out"), "k long, at int, v string"
    spark.createDataFrame([(k, 5, "old") for k in range(40)], schema).coalesce(1).write.parquet(src)

    def merge() -> dict[int, str]:
        J.K.run(J.K.start_merge(spark.readStream.schema(schema).parquet(src), "scores", ["k"], ["at", "v"], out, slices=8))
        return J.K.merged_slices(spark, "scores", out)

    before = merge()
    spark.createDataFrame([(3, 9, "new"), (3, 1, "late")], schema).coalesce(1).write.mode("append").parquet(src)
    after = merge()
    assert len(after) == 8 and sum(after[i] != before[i] for i in after) == 1
    table = {r.k: r.v for r in J.K.merged_table(spark, "scores", schema, out).collect()}
    assert table == {k: "new" if k == 3 else "old" for k in range(40)}


def test_late_header_still_dropped(spark, tmp_path):
    # Made-up upload lines: the file's line 1 (its header) arrives in the last file.
    src = str(tmp_path / "tables")
    rows = [(1, "a.csv", 2, "1,3,7"), (2, "a.csv", 3, "movieId,rating,userId"), (3, "a.csv", 1, "movieId,rating,userId")]
    df = spark.createDataFrame(rows, "line_id long, file_name string, line_no long, line string")
    df.repartition(3, "line_id").sortWithinPartitions("line_id").write.parquet(os.path.join(src, "rating_lines.parquet"))
    out = str(tmp_path / "out")
    good = J.ratings_stream_ingest(spark, src, out_dir=out, max_files_per_trigger=1).collect()
    assert [(r.line_id, r.movie_id, r.rating, r.user_id) for r in good] == [(1, 1, 3.0, 7)]
    assert J.ratings_stream_quarantine(spark, src, out_dir=out).count() == 0


def test_late_header_that_looks_like_a_rating(spark, tmp_path):
    # Made-up lines: "1,3,7" is line 1 of a.csv, but arrives after two parts with lines equal to it; b.csv keeps its own.
    src, out = str(tmp_path / "tables"), str(tmp_path / "out")
    table, schema = os.path.join(src, "rating_lines.parquet"), "line_id long, file_name string, line_no long, line string"
    batches = [
        [(1, "a.csv", 2, "1,3,7\r"), (2, "b.csv", 2, "1,3,7"), (3, "a.csv", 3, "2,4,7")],
        [(4, "a.csv", 4, "1,3,7"), (5, "a.csv", 5, "junk"), (6, None, 6, "5,5,5")],
        [(7, "a.csv", 1, "1,3,7"), (8, "a.csv", 6, "3,5,8"), (9, "a.csv", 7, "1,3,7")],
    ]
    after = [{1, 2, 3}, {1, 2, 3, 4, 6}, {2, 3, 6, 8}]
    for rows, ids in zip(batches, after):
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(table)
        good = J.ratings_stream_ingest(spark, src, out_dir=out).collect()
        assert sorted(r.line_id for r in good) == sorted(ids)
    assert [(r.line_id, r.line) for r in J.ratings_stream_quarantine(spark, src, out_dir=out).collect()] == [(5, "junk")]


def test_stream_ingest_over_many_batches(spark, odd_dir, tmp_path):
    src = _split_table(spark, odd_dir, "rating_lines", 4, "line_no")
    got = J.ratings_stream_ingest(spark, src, out_dir=str(tmp_path / "out"), max_files_per_trigger=1)
    assert_same(got, duckdb_result(odd_dir, feeds.RATINGS_CSV_INGEST_SQL))


def test_word_and_parity_counts_any_order_and_batching(spark, odd_dir, tmp_path):
    from pyspark.sql import functions as F

    # Lines arrive newest first, spread over six files consumed one or two per micro-batch.
    words_src = tempfile.mkdtemp(prefix="reelstats-parts-")
    spark.read.parquet(os.path.join(odd_dir, "corpus_lines.parquet")).orderBy(F.desc("line_id")) \
        .repartitionByRange(6, F.desc("line_id")).write.parquet(os.path.join(words_src, "corpus_lines.parquet"))
    out = str(tmp_path / "out")
    J.streaming_word_counts(spark, words_src, out_dir=out, max_files_per_trigger=1)
    again = J.streaming_word_counts(spark, words_src, out_dir=out, max_files_per_trigger=2)
    assert_same(again, duckdb_result(odd_dir, corpus.CLEAN_WORD_COUNTS_SQL))
    nums_src = _split_table(spark, odd_dir, "number_lines", 5, "line_no")
    got = J.streaming_parity_counts(spark, nums_src, out_dir=str(tmp_path / "out2"), max_files_per_trigger=2)
    assert_same(got, duckdb_result(odd_dir, feeds.INTEGER_PARITY_SQL))


def test_ratings_in_any_file_order(spark, odd_dir, tmp_path):
    from pyspark.sql import functions as F

    # Newest files first, one per micro-batch: nothing may count as too late.
    src = str(tmp_path / "tables")
    ratings = spark.read.parquet(os.path.join(odd_dir, "movie_ratings.parquet"))
    ratings.repartitionByRange(4, F.desc("ingested_at")).write.parquet(os.path.join(src, "movie_ratings.parquet"))
    stats = J.streaming_item_rating_stats(spark, src, out_dir=str(tmp_path / "a"), max_files_per_trigger=1)
    assert_same(stats, duckdb_result(odd_dir, rating_stats.ITEM_RATING_STATS_SQL))
    days = J.streaming_daily_rating_counts(spark, src, out_dir=str(tmp_path / "b"), max_files_per_trigger=1)
    assert_same(days, duckdb_result(odd_dir, DAILY_SQL))


def test_exact_repeat_in_a_later_batch_counts_once(spark, tmp_path):
    import datetime as dt

    # Made-up ratings: the second file repeats one row of the first exactly and adds a new one.
    t = dt.datetime
    first = [(1, 4.0, 7, t(2020, 1, 1, 10), t(2020, 1, 1, 11)), (1, 2.0, 8, t(2020, 1, 1, 12), t(2020, 1, 1, 12))]
    second = [first[0], (1, 3.0, 9, t(2020, 1, 1, 9), t(2020, 1, 3, 12))]
    schema = "movie_id long, rating double, user_id long, rated_at timestamp_ntz, ingested_at timestamp_ntz"
    src = str(tmp_path / "tables")
    table = os.path.join(src, "movie_ratings.parquet")
    spark.createDataFrame(first, schema).coalesce(1).write.parquet(table)
    out = str(tmp_path / "out")
    J.streaming_item_rating_stats(spark, src, out_dir=out)
    J.streaming_daily_rating_counts(spark, src, out_dir=out)
    spark.createDataFrame(second, schema).coalesce(1).write.mode("append").parquet(table)
    stats = J.streaming_item_rating_stats(spark, src, out_dir=out).collect()
    assert [(r.movie_id, r.n_ratings, r.avg_rating) for r in stats] == [(1, 3, 3.0)]
    daily = J.streaming_daily_rating_counts(spark, src, out_dir=out).collect()
    assert [(str(r.day), r.n_ratings, r.n_late) for r in daily] == [("2020-01-01", 3, 1)]
