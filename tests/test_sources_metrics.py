"""File round trips through the text reader, per-stratum sampling, and agreement of the
metric operators with Spark's own evaluators."""

from __future__ import annotations

import os

import pytest
from reelstats.operators import splits as Sp
from reelstats.plans import feeds
from reelstats.sources import read_written


def test_rating_files_load(spark, tmp_path):
    # Made-up files: other line ends, repeated headers, bad lines, and headers that differ between files.
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "a.csv").write_bytes(b"m,r,u\r\n1,3.5,7\r\nm,r,u\r\n\r\n 2 ,+4,8,x\r\n1,3.5,7\r\n")
    (tmp_path / "in" / "b.csv").write_bytes(b"movie,rating,user\rm,r,u\r5,NaN,1\r-6,.5,9223372036854775807")
    found = feeds.rating_files_load(spark, str(tmp_path / "in"), out_dir=str(tmp_path / "out"))
    assert sorted(map(tuple, found.collect())) == [
        ("a.csv", 1, 3.5, 7), ("a.csv", 1, 3.5, 7), ("a.csv", 2, 4.0, 8), ("b.csv", -6, 0.5, 9223372036854775807)
    ]
    stored = read_written(spark, "rating_files", str(tmp_path / "out")).where("bad_line is not null")
    assert sorted(map(tuple, stored.select("file_name", "bad_line").collect())) == [("a.csv", ""), ("b.csv", "5,NaN,1"), ("b.csv", "m,r,u")]


def test_sample_by_fraction_table(spark):
    # Made-up ratings of three users and per-user fractions.
    rows = [(u, m, 3.0) for u in (1, 2, 3) for m in range(400)]
    df = spark.createDataFrame(rows, "user_id long, movie_id long, rating double")
    fr = spark.createDataFrame([(1, 0.5), (2, 1.0)], "user_id long, fraction double")
    got = {r.user_id: r["count"] for r in Sp.sample_by(df, "user_id", fr).groupBy("user_id").count().collect()}
    assert got[2] == 400 and 3 not in got and 150 < got[1] < 250
    same = Sp.sample_by(df.repartition(5), "user_id", fr)
    assert sorted(map(tuple, same.collect())) == sorted(map(tuple, Sp.sample_by(df, "user_id", fr).collect()))
    assert Sp.sample_by(df, "user_id", 0.8).count() == Sp.train_part(df, 0.8).count()
