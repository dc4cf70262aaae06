"""Recommendation lists, evaluation reports and audience segments, checked by brute force and by their laws."""

from __future__ import annotations

import numpy as np
import pytest
from reelstats.plans import recommendations, segments
from reelstats.plans import model as Mo


def _factors(spark, tables_dir):
    model = Mo.fitted(spark, tables_dir).model
    sides = (model.user_factors().toPandas(), model.movie_factors().toPandas())
    return [dict(zip(t.iloc[:, 1 - list(t.columns).index("features")], map(lambda v: np.array(v, float), t.features))) for t in sides]


def test_every_audience_is_exact(spark, sf0001):
    users, movies = _factors(spark, sf0001)
    ids = np.array(sorted(users))
    vectors = np.stack([users[i] for i in ids])
    got = Mo.top_users_per_item(spark, sf0001).toPandas()
    for movie, rows in got.groupby("movie_id"):
        scores = sum(vectors[:, f] * x for f, x in enumerate(movies[movie])).astype(np.float32)
        assert rows.sort_values("pos").user_id.tolist() == ids[np.lexsort((ids, -scores))][:10].tolist()
    assert set(got.movie_id) == set(movies)


def test_report_on_named_users(spark, sf0001):
    got = recommendations.selected_user_report(spark, sf0001, users=[11, 11, 21, -5]).toPandas()
    assert set(got.user_id) == {11, 21} and not got.duplicated(["user_id", "pos"]).any()
    rated = spark.read.parquet(f"{sf0001}/movie_ratings.parquet").where("user_id = 11 and rating is not null").toPandas()
    best = rated.groupby("movie_id").rating.max().reset_index().sort_values(["rating", "movie_id"], ascending=[False, True])
    assert got[got.user_id == 11].sort_values("pos").rated_movie_id.tolist() == best.movie_id.tolist()[:5]


def test_every_request_is_answered_with_new_movies(spark, sf0001):
    got = recommendations.recommendation_delivery_job(spark, sf0001).toPandas()
    ratings = spark.read.parquet(f"{sf0001}/movie_ratings.parquet").toPandas()
    requests = spark.read.parquet(f"{sf0001}/rec_requests.parquet").toPandas()
    users, movies = _factors(spark, sf0001)
    means = ratings[ratings.rating.notna()].drop_duplicates().groupby("movie_id").rating.mean()
    lists = {r: g.sort_values("pos").movie_id.tolist() for r, g in got.groupby("request_id")}
    for r in requests.itertuples():
        seen = set(ratings[ratings.user_id == r.user_id].movie_id)
        if r.user_id in users:
            scores = {m: np.float32(sum(a * b for a, b in zip(users[r.user_id], v))) for m, v in movies.items()}
        else:
            scores = means.to_dict()
        n = 5 if np.isnan(r.top_n) else int(r.top_n)
        assert lists.get(r.request_id, []) == sorted(scores.keys() - seen, key=lambda m: (-scores[m], m))[: max(n, 0)]
    assert set(got.source) == {"model", "top_rated"}


def test_similar_movies_are_the_nearest_by_angle(spark, sf0001):
    _, movies = _factors(spark, sf0001)
    ids = np.array(sorted(movies))
    unit = np.stack([movies[i] / max(np.linalg.norm(movies[i]), 1e-30) for i in ids])
    got = recommendations.similar_movies(spark, sf0001).toPandas()
    assert (got.movie_id != got.similar_movie_id).all() and not got.duplicated(["movie_id", "similar_movie_id"]).any()
    for movie, rows in got.groupby("movie_id"):
        cosines = np.delete(unit @ unit[ids == movie][0], np.flatnonzero(ids == movie))
        assert np.allclose(rows.sort_values("pos").similarity, np.sort(cosines)[::-1][:10], atol=1e-5)


def test_segments_are_nearest_to_their_own_centre(spark, sf001):
    got = segments.audience_segments(spark, sf001).toPandas()
    assert set(got.segment) == {0, 1, 2, 3}
    points = np.stack([np.log(got.n_ratings), got.avg_rating], axis=1)
    points = (points - points.mean(0)) / points.std(0)
    centres = np.stack([points[got.segment == s].mean(0) for s in range(4)])
    nearest = ((points[:, None] - centres) ** 2).sum(2).argmin(1)
    assert (nearest != got.segment).mean() <= 0.01
    assert got.groupby(["n_ratings", "avg_rating"]).segment.nunique().max() == 1
