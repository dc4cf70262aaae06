"""Written tables are replaced as a whole, found by name, and kept up to date file by file."""

from __future__ import annotations

import os
import subprocess
import sys

import pytest
from pyspark.sql import functions as F

from reelstats.plans import feeds, ratings_store
from reelstats.sources import read_written, write_table

REPO = os.path.abspath(os.path.join(os.path.dirname(__file__), ".."))


def test_a_rerun_replaces_the_table_for_new_readers(spark, sf0001, tmp_path):
    out = str(tmp_path)
    first = feeds.ratings_csv_ingest(spark, sf0001, out)
    n = first.count()
    feeds.ratings_csv_ingest(spark, sf0001, out)
    later = read_written(spark.newSession(), "ratings_csv_ingest", out).where("status = 'good'")
    assert later.count() == n == first.count() > 0
    with pytest.raises(FileNotFoundError):
        read_written(spark, "never_written", out)


def test_a_reader_keeps_its_version_and_unfinished_ones_are_not_seen(spark, tmp_path):
    out = str(tmp_path)
    write_table(spark.range(3), "t", out)
    reader = read_written(spark, "t", out)
    write_table(spark.range(5), "t", out)
    # A run that broke off has files but was never named as a version.
    spark.range(9).write.parquet(f"{out}/t/run-99999999999999999999-broken")
    assert reader.count() == 3 and read_written(spark, "t", out).count() == 5
    assert write_table(spark.range(0).withColumn("part", F.lit("x")), "t", out, ["part"]).count() == 0


def lines(spark, files: dict[str, list[str]]):
    rows = [(hash((f, i, t)), f, i + 1, t) for f, texts in files.items() for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "line_id long, file_name string, line_no long, line string")


def test_a_file_delivered_again_replaces_its_rows(spark, tmp_path):
    # Made-up upload files.
    out, head = str(tmp_path), "movieId,rating,userId"

    def state():
        good = ratings_store.read_ratings(spark, out_dir=out).select("file_name", "movie_id", "rating")
        return sorted(map(tuple, good.collect())), sorted(r.line for r in ratings_store.read_bad_lines(spark, out_dir=out).collect())

    a, b = [head, "1,2,3", "bad a", "1,2,3"], [head, "5,4.5,3\r"]
    ratings_store.deliver_rating_files(spark, lines(spark, {"a": a[:3], "b": b}), out_dir=out)
    assert state() == ([("a", 1, 2.0), ("b", 5, 4.5)], ["bad a"])
    reader = ratings_store.read_ratings(spark, out_dir=out)
    ratings_store.deliver_rating_files(spark, lines(spark, {"a": a, "c": [head, "oops"]}), out_dir=out)
    whole = ([("a", 1, 2.0), ("a", 1, 2.0), ("b", 5, 4.5)], ["bad a", "oops"])
    assert state() == whole and reader.count() == 2
    ratings_store.deliver_rating_files(spark, lines(spark, {"a": a}), out_dir=out)
    assert state() == whole
    # A file that now holds nothing but its header loses its rows.
    ratings_store.deliver_rating_files(spark, lines(spark, {"a": [head]}), out_dir=out)
    assert state() == ([("b", 5, 4.5)], ["oops"])


def test_text_files_report(spark, tmp_path):
    # Made-up files with odd line ends, in folders as a user would have them.
    for folder, text in {"n": b"1\r\n 2 \r+3\nx\n\n", "s": b"Ops 10\nOps 20\r\nHR 7 x\nHR\n", "c": b"The the, cat\nA cat\x1csat\n"}.items():
        (tmp_path / folder).mkdir()
        (tmp_path / folder / "file.txt").write_bytes(text)
    out = str(tmp_path / "out")
    report = feeds.text_files_report(spark, *(str(tmp_path / f) for f in "nsc"), k=2, out_dir=out)
    rows = {(r.report, r["name"]): tuple(r)[2:] for r in report.collect()}
    assert rows == {
        ("integers", "even"): (1, None, None, None, None), ("integers", "odd"): (2, None, None, None, None),
        ("salaries", "HR"): (1, 7, 7.0, 7, None), ("salaries", "Ops"): (2, 30, 15.0, 10, pytest.approx(7.0710678)),
        ("top_words", "cat"): (2, None, None, None, None), ("top_words", "the"): (2, None, None, None, None),
        ("bottom_words", "a"): (1, None, None, None, None), ("bottom_words", "sat"): (1, None, None, None, None),
    }
    bad = read_written(spark, "salary_file_quarantine", out).collect()
    assert [(r.file_name, r.line) for r in bad] == [("file.txt", "HR")]


@pytest.mark.parametrize("job", ["audience_segments"])
def test_jobs_run_first_in_a_session_without_a_checkpoint_folder(sf0001, tmp_path, job):
    code = f"""
from pyspark.sql import SparkSession
conf = {{"spark.master": "local[4]", "spark.ui.enabled": "false", "spark.sql.shuffle.partitions": "4", "spark.sql.warehouse.dir": {str(tmp_path)!r}}}
SparkSession.builder.config(map=conf).getOrCreate()
from reelstats.__main__ import main
main([{job!r}, {sf0001!r}])
"""
    done = subprocess.run([sys.executable, "-c", code], cwd=REPO, capture_output=True, text=True, timeout=600)
    assert done.returncode == 0, done.stderr[-2000:]
    assert "|" in done.stdout
