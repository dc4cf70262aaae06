"""Recommendations for users who joined after training, and the judging of whole lists."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from reelstats.operators import factorization as Fz
from reelstats.plans import model, recommendations
from reelstats.sources import read_written


def test_folded_in_users_solve_their_equations(spark):
    pick = np.random.default_rng(3)
    movies = pick.normal(size=(30, 4)).astype(np.float32)
    ratings = [(u, int(m), float(pick.integers(1, 6))) for u in range(5) for m in pick.choice(40, 3 + 4 * u, replace=False)]
    found = Fz.fold_in_users(
        spark.createDataFrame(ratings, "user_id long, movie_id long, rating double"),
        spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(movies)], "movie_id long, features array<float>"), 0.1,
    ).collect()
    for r in found:
        known = [(m, x) for u, m, x in ratings if u == r.user_id and m < 30]
        m, x = movies[[m for m, _ in known]].astype(float), np.array([x for _, x in known])
        assert r.n == len(known) and np.allclose(r.features, np.linalg.solve(m.T @ m + 0.1 * r.n * np.eye(4), m.T @ x))


def test_new_users_get_unrated_movies_from_the_saved_model(spark, sf0001, tmp_path):
    out = str(tmp_path)
    lists = recommendations.new_user_recommendations(spark, sf0001, out_dir=out).toPandas()
    rated = spark.read.parquet(f"{sf0001}/movie_ratings.parquet").where("rating is not null and rated_at is not null").toPandas()
    first = rated.groupby("user_id").rated_at.min().dt.year
    assert len(lists) and (first[lists.user_id] == rated.rated_at.dt.year.max()).all()
    assert not set(zip(lists.user_id, lists.movie_id)) & set(zip(rated.user_id, rated.movie_id))
    assert lists.groupby("user_id").score.apply(lambda s: s.is_monotonic_decreasing).all()
    stored = read_written(spark, "earlier_years_factors", out)
    again = recommendations.new_user_recommendations(spark, sf0001, out_dir=out).toPandas()
    assert sorted(stored.inputFiles()) == sorted(read_written(spark, "earlier_years_factors", out).inputFiles())
    assert sorted(map(tuple, again.values)) == sorted(map(tuple, lists.values))
