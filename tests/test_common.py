"""Planning helpers: dense ids, per-key top-k plans."""

from __future__ import annotations

from pyspark.sql import functions as F

from reelstats.operators.common import dense_index, ranked, top_k
from reelstats.operators.factorization import build_codec, decode, encode


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_dense_index_is_dense_and_unique(spark):
    ids = spark.range(0, 5000, 7, numPartitions=9).select((F.col("id") * 1_000_003).alias("k"))
    idx = dense_index(ids.union(ids), "k").toPandas()
    assert len(idx) == len(set(idx.k)) == 715
    assert sorted(idx.idx) == list(range(715))


def test_wide_id_codec_round_trip(spark):
    df = spark.createDataFrame([(5,), (2**31,), (2**40,), (-3,), (5,)], "user_id long")
    codec = build_codec(df.distinct(), "user_id")
    enc = encode(df, "user_id", codec, "_u")
    assert enc.where("_u < 0").count() == 3
    back = decode(enc.select("_u"), "_u", codec, "user_id")
    assert sorted(r.user_id for r in back.collect()) == sorted(r.user_id for r in df.collect())


def test_ranked_uses_partial_group_limit(spark):
    df = spark.range(1000).select((F.col("id") % 3).alias("g"), F.col("id").alias("v"))
    out = ranked(df, ["g"], [F.desc("v")], 2)
    assert "WindowGroupLimit" in out._jdf.queryExecution().sparkPlan().toString()
    assert sorted((r.g, r.pos, r.v) for r in out.collect()) == [
        (0, 1, 999), (0, 2, 996), (1, 1, 997), (1, 2, 994), (2, 1, 998), (2, 2, 995)]
    assert [r.v for r in top_k(df, [F.asc("v")], 3).orderBy("pos").collect()] == [0, 1, 2]


PY_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")


def test_batch_jobs_run_without_python(spark, sf0001):
    from reelstats.plans import corpus, feeds, rating_stats, splits

    lazy = [
        rating_stats.item_rating_stats, rating_stats.user_rating_counts, rating_stats.rating_distribution,
        rating_stats.user_rating_bias, rating_stats.user_influence, rating_stats.user_activity_distribution,
        rating_stats.item_popularity_distribution, rating_stats.user_top_ratings, rating_stats.repeated_rating_pairs,
        rating_stats.user_genre_affinity, rating_stats.rating_time_profile,
        feeds.parity_counts_by_file, feeds.salary_group_stats_exact, feeds.salary_box_stats, feeds.salary_outliers,
        feeds.salary_histogram, feeds.salary_deciles_approx, feeds.raw_line_validation_report,
        corpus.raw_word_counts, corpus.clean_word_counts, corpus.normalized_term_counts, corpus.word_counts_by_work,
        corpus.top_words_by_work, corpus.corpus_vocabulary_size_approx, corpus.top_words_approx,
        splits.split_sizes, splits.exact_stratified_split, splits.cv_fold_assignment,
        splits.item_mean_baseline_metrics, splits.per_user_baseline_error, splits.baseline_ranking_metrics,
    ]
    for job in lazy:
        df = job(spark, sf0001)
        df.write.format("noop").mode("overwrite").save()
        plan = df._jdf.queryExecution().executedPlan().toString()
        assert not any(node in plan for node in PY_NODES), job.__name__
