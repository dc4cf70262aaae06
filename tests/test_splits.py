"""Split and baseline jobs against their SQL statements, plus split laws."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from reelstats.operators import splits as Sp
from reelstats.plans import splits as P
from tests.oracle import assert_same, duckdb_result

CASES = [
    (P.ratings_stratified_split, P.RATINGS_STRATIFIED_SPLIT_SQL),
    (P.split_sizes, P.SPLIT_SIZES_SQL),
    (P.ratings_holdout_set, P.RATINGS_HOLDOUT_SET_SQL),
    (P.exact_stratified_split, P.EXACT_STRATIFIED_SPLIT_SQL),
    (P.split_user_coverage, P.SPLIT_USER_COVERAGE_SQL),
    (P.item_mean_baseline_metrics, P.ITEM_MEAN_BASELINE_METRICS_SQL),
    (P.per_user_baseline_error, P.PER_USER_BASELINE_ERROR_SQL),
    (P.scorable_list_metrics, P.SCORABLE_LIST_METRICS_SQL),
    (P.baseline_ranking_metrics, P.BASELINE_RANKING_METRICS_SQL),
    (P.cv_fold_assignment, P.CV_FOLD_ASSIGNMENT_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd_dir"])
def test_matches_sql(spark, request, which, job, sql):
    tables = request.getfixturevalue(which)
    assert_same(job(spark, tables), duckdb_result(tables, sql))


def test_known_hash(spark):
    from reelstats.functions.hashing import split_hash
    assert spark.range(1).select(split_hash(F.lit(11), F.lit(21), 1)).first()[0] == 136358854


def test_split_laws_and_partitioning(spark, sf0001):
    tri = P.triples(spark, sf0001)
    a = Sp.split_flags(tri, {"80": 0.8, "70": 0.7})
    b = Sp.split_flags(tri.repartition(7), {"80": 0.8, "70": 0.7})
    assert sorted(map(tuple, a.collect())) == sorted(map(tuple, b.collect()))
    assert a.where(F.col("in_train_70") & ~F.col("in_train_80")).count() == 0


def test_exact_split_small_buckets(spark):
    # Made-up triples: one heavy user and several small ones; 1 bucket bit forces ranks to span buckets.
    rows = [(1, m, 3.0) for m in range(200)] + [(2, 1, 4.0), (3, 1, 1.0), (3, 2, 2.0)]
    df = spark.createDataFrame(rows, "user_id long, movie_id long, rating double")
    out = Sp.exact_split(df, bucket_bits=1)
    per_user = {r.user_id: (r.n, r.t) for r in out.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("n"), F.count_if("in_train").alias("t")).collect()}
    assert per_user == {1: (200, 160), 2: (1, 1), 3: (2, 2)}
    assert sorted(map(tuple, out.collect())) == sorted(map(tuple, Sp.exact_split(df, bucket_bits=16).collect()))


def test_fold_laws(spark, sf001):
    folds = P.cv_fold_assignment(spark, sf001)
    n = folds.count()
    assert n >= 10_000
    shares = [r["count"] / n for r in folds.groupBy("fold").count().collect()]
    assert len(shares) == 5 and all(0.18 <= s <= 0.22 for s in shares)
    assert folds.groupBy("user_id", "movie_id").agg(F.countDistinct("fold").alias("k")).where("k > 1").count() == 0
    again = P.cv_fold_assignment(spark, sf001).repartition(3)
    assert folds.exceptAll(again).count() == 0


def test_added_ratings_are_seen(spark, sf0001, tmp_path):
    from reelstats.plans.splits import hashed_triples

    path = str(tmp_path / "movie_ratings.parquet")
    spark.read.parquet(f"{sf0001}/movie_ratings.parquet").write.parquet(path)
    before = hashed_triples(spark, str(tmp_path)).count()
    # A made-up rating that no one has given.
    new = spark.sql("select 5L movie_id, 4.0D rating, 987654321L user_id, null rated_at, null ingested_at")
    new.select("movie_id", "rating", "user_id").write.mode("append").parquet(path)
    assert hashed_triples(spark, str(tmp_path)).count() == before + 1
