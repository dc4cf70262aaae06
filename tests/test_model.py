"""ALS jobs checked by invariants: factor dot products, brute-force top-k, exclusions,
wide ids, repeatability, a planted low-rank matrix and the tuning minimum."""

from __future__ import annotations

import time

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from reelstats.operators import factorization as Fz
from reelstats.plans import model as Mo


@pytest.fixture(scope="module")
def factors(spark, sf0001):
    ft = Mo.als_factor_table(spark, sf0001).toPandas()
    users = {i: g.sort_values("factor").value.to_numpy(np.float64) for i, g in ft[ft.side == "user"].groupby("id")}
    movies = {i: g.sort_values("factor").value.to_numpy(np.float64) for i, g in ft[ft.side == "movie"].groupby("id")}
    return users, movies


def test_factor_table_shape(factors):
    users, movies = factors
    assert users and movies
    assert all(len(v) == 10 for v in users.values()) and all(len(v) == 10 for v in movies.values())


def test_wide_user_ids_kept(spark, sf0001, factors):
    users, _ = factors
    f = Mo.fitted(spark, sf0001)
    wide = [r.user_id for r in f.train.select("user_id").distinct().where(F.col("user_id") >= 2**31).collect()]
    assert all(u in users for u in wide)
    assert set(users) == {r.user_id for r in f.train.select("user_id").distinct().collect()}


def test_predictions_are_dot_products(spark, sf0001, factors):
    users, movies = factors
    pred = Mo.als_test_predictions(spark, sf0001).toPandas()
    f = Mo.fitted(spark, sf0001)
    test = f.test.toPandas()
    scorable = test[test.user_id.isin(users.keys()) & test.movie_id.isin(movies.keys())]
    assert len(pred) == len(scorable)
    dots = [users[u] @ movies[m] for u, m in zip(pred.user_id, pred.movie_id)]
    assert np.allclose(pred.prediction, dots, atol=1e-4)


def _brute_top(users, movies, who, n, exclude=None):
    ids = np.array(sorted(movies))
    mat = np.stack([movies[i] for i in ids])
    out = {}
    for u in who:
        s = (mat @ users[u]).astype(np.float32)
        order = sorted(range(len(ids)), key=lambda j: (-s[j], ids[j]))
        keep = [ids[j] for j in order if exclude is None or ids[j] not in exclude.get(u, set())]
        out[u] = keep[:n]
    return out


def test_all_user_recommendations_match_brute_force(spark, sf0001, factors):
    users, movies = factors
    recs = Mo.all_user_recommendations(spark, sf0001).toPandas()
    assert set(recs.user_id) == set(users)
    got = {u: g.sort_values("pos").movie_id.tolist() for u, g in recs.groupby("user_id")}
    want = _brute_top(users, movies, list(users), 10)
    assert got == want
    assert (recs.groupby("user_id").score.apply(lambda s: s.is_monotonic_decreasing)).all()


def test_chosen_and_unseen_recommendations(spark, sf0001, factors):
    users, movies = factors
    lengths = Mo.requested_lengths(spark, sf0001).toPandas()
    n = dict(zip(lengths.user_id, lengths.n))
    chosen = Mo.chosen_user_recommendations(spark, sf0001).toPandas()
    assert set(chosen.user_id) == {u for u in n if u in users}
    for u, g in chosen.groupby("user_id"):
        assert g.pos.tolist() == list(range(1, min(n[u], len(movies)) + 1))
    rated = spark.read.parquet(f"{sf0001}/movie_ratings.parquet").select("user_id", "movie_id").toPandas()
    excl = {u: set(g.movie_id) for u, g in rated.groupby("user_id")}
    unseen = Mo.unseen_item_recommendations(spark, sf0001).toPandas()
    want = _brute_top(users, movies, [u for u in n if u in users], max(n.values()), excl)
    for u, g in unseen.groupby("user_id"):
        assert not (set(g.movie_id) & excl.get(u, set()))
        assert g.sort_values("pos").movie_id.tolist() == want[u][: n[u]]


def test_audiences_per_movie(spark, sf0001, factors):
    users, movies = factors
    aud = Mo.top_users_per_item(spark, sf0001).toPandas()
    assert set(aud.movie_id) == set(movies)
    m = next(iter(movies))
    ids = np.array(sorted(users))
    s = (np.stack([users[i] for i in ids]) @ movies[m]).astype(np.float32)
    want = [ids[j] for j in sorted(range(len(ids)), key=lambda j: (-s[j], ids[j]))][:10]
    assert aud[aud.movie_id == m].sort_values("pos").user_id.tolist() == want


def _planted(spark, n_users=40, n_movies=60, rank=2, seed=7, wide=False):
    # Made-up ratings from a seeded rank-2 matrix, half of the pairs observed.
    rng = np.random.default_rng(seed)
    u, m = rng.normal(size=(n_users, rank)), rng.normal(size=(n_movies, rank))
    full = 3 + u @ m.T
    rows = [(int(i + (2**40 if wide else 0)), int(j), float(full[i, j]))
            for i in range(n_users) for j in range(n_movies) if rng.random() < 0.5]
    return spark.createDataFrame(pd.DataFrame(rows, columns=["user_id", "movie_id", "rating"]))


def test_planted_matrix_beats_mean_and_repeats(spark):
    from reelstats.operators import splits as Sp
    tri = _planted(spark, wide=True)
    train, test = Sp.train_part(tri, 0.8), Sp.test_part(tri, 0.8)
    enc = Fz.encode_ratings(train)
    # The planted matrix is rank 2 plus a constant offset, so rank 3 in all.
    setting = Fz.AlsSetting(3, 0.01, 15)
    m1, m2 = Fz.fit(enc, setting), Fz.fit(enc, setting)
    p1 = Fz.predict(m1, enc, test).toPandas()
    mean = train.agg(F.avg("rating")).first()[0]
    rmse = np.sqrt(((p1.rating - p1.prediction) ** 2).mean())
    base = np.sqrt(((p1.rating - mean) ** 2).mean())
    assert rmse < 0.5 * base
    f1 = Fz.factor_table(m1).orderBy("side", "id", "factor").toPandas()
    f2 = Fz.factor_table(m2).orderBy("side", "id", "factor").toPandas()
    assert (f1.id >= 2**40).any()
    assert np.allclose(f1.value, f2.value)


def test_iteration_objective_decreases(spark, sf0001):
    obj = Mo.als_iteration_objective(spark, sf0001, iterations=4).orderBy("iteration").toPandas()
    assert obj.iteration.tolist() == [1, 2, 3, 4]
    assert (np.diff(obj.objective) <= 1e-6 * obj.objective.iloc[0]).all()


def test_split_evaluation_counts(spark, sf0001):
    ev = {r.split: r for r in Mo.split_evaluation_job(spark, sf0001).collect()}
    for name, f in (("80/20", 0.8), ("70/30", 0.7)):
        fit = Mo.fitted(spark, sf0001, f)
        assert ev[name].n_train == fit.train.count() and ev[name].n_test == fit.test.count()
        assert 0 < ev[name].n_scored <= ev[name].n_test
        assert ev[name].rmse ** 2 == pytest.approx(ev[name].mse)


def test_users_can_be_named_directly(spark, sf0001):
    known = [r.user_id for r in Mo.fitted(spark, sf0001).train.select("user_id").distinct().orderBy("user_id").limit(2).collect()]
    for job in (Mo.chosen_user_recommendations, Mo.unseen_item_recommendations):
        found = job(spark, sf0001, users=[*known, -1], n=3).groupBy("user_id").count().collect()
        assert {tuple(r) for r in found} == {(u, 3) for u in known}


def _shuffles_on_disk(spark) -> set[str]:
    files = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().getAllFiles()
    names = [files.apply(i).getName() for i in range(files.size())]
    return {n.split("_")[1] for n in names if n.startswith("shuffle_")}


def test_training_leaves_few_shuffles_on_disk(spark):
    rows = [(u, m, float(1 + (u * m) % 5)) for u in range(40) for m in range(u % 3, 30, 3)]
    data = spark.createDataFrame(rows, "_u int, _m int, rating double").checkpoint()
    before = _shuffles_on_disk(spark)
    model = Fz.als_estimator(Fz.AlsSetting(3, 0.1, 10), blocks=2).fit(data)
    until = time.time() + 20
    # Files go in the background; each of the 10 iterations writes two shuffles.
    while len(_shuffles_on_disk(spark) - before) > 10 and time.time() < until:
        time.sleep(0.5)
    assert len(_shuffles_on_disk(spark) - before) <= 10
    assert model.userFactors.count() == 40


def test_objective_fits_the_full_length_once(spark, sf0001, monkeypatch):
    Mo.fitted(spark, sf0001, 0.8, Fz.AlsSetting(max_iter=3))
    lengths, estimator = [], Fz.als_estimator
    monkeypatch.setattr(Fz, "als_estimator", lambda s, *a, **b: lengths.append(s.max_iter) or estimator(s, *a, **b))
    found = Mo.als_iteration_objective(spark, sf0001, 3, Fz.AlsSetting(max_iter=3)).orderBy("iteration").collect()
    assert lengths == [1, 2] and [r.iteration for r in found] == [1, 2, 3]
    assert found[0].objective > found[1].objective > found[2].objective
