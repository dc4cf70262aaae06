"""Alternating-least-squares matrix factorisation on Spark ML, with wide-id support.

Spark's ALS needs 32-bit integer ids.  Ids in [0, 2**31) are used as they are; any other
id (above 2**31, or negative) is mapped to a negative code -1 - i through a dense index of
those ids only, so the join that remaps ids touches only the few rows that need it.
Factors, predictions and recommendations are decoded back to the original ids.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.ml.recommendation import ALS, ALSModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelstats.operators.common import dense_index, ranked
from reelstats.operators.products import best_products

INT_LIMIT = 2**31


def _narrow(c: Column) -> Column:
    return (c >= 0) & (c < INT_LIMIT)


def build_codec(ids: DataFrame, col: str) -> DataFrame:
    """``id, code`` for the ids that do not fit ALS's id range (usually very few)."""
    wide = ids.select(F.col(col).alias("id")).where(~_narrow(F.col("id")))
    idx = dense_index(wide, "id")
    return idx.select("id", (F.lit(-1) - F.col("idx")).cast("int").alias("code"))


def encode(df: DataFrame, col: str, codec: DataFrame, out: str) -> DataFrame:
    narrow = df.where(_narrow(F.col(col))).withColumn(out, F.col(col).cast("int"))
    wide = df.where(~_narrow(F.col(col))).join(
        codec.withColumnRenamed("id", col).withColumnRenamed("code", out), col
    )
    return narrow.unionByName(wide)


def decode(df: DataFrame, code: str, codec: DataFrame, out: str) -> DataFrame:
    narrow = df.where(F.col(code) >= 0).withColumn(out, F.col(code).cast("bigint"))
    wide = df.where(F.col(code) < 0).join(
        codec.withColumnRenamed("code", code).withColumnRenamed("id", out), code
    )
    return narrow.unionByName(wide).drop(code)


@dataclass
class RatingsModel:
    """A fitted ALS model with the id codecs needed to map codes back to ids."""

    model: ALSModel
    users: DataFrame
    movies: DataFrame

    def user_factors(self) -> DataFrame:
        return decode(self.model.userFactors.withColumnRenamed("id", "_u"), "_u", self.users, "user_id")

    def movie_factors(self) -> DataFrame:
        return decode(self.model.itemFactors.withColumnRenamed("id", "_m"), "_m", self.movies, "movie_id")


@dataclass(frozen=True)
class AlsSetting:
    rank: int = 10
    reg_param: float = 0.1
    max_iter: int = 10


def als_estimator(setting: AlsSetting, seed: int = 1, blocks: int = 10, user_col: str = "_u",
                  item_col: str = "_m") -> ALS:
    """Explicit-feedback ALS with a fixed seed and block counts (both change the result).

    Factors are checkpointed in every iteration, as Spark then removes the shuffle files of the one before.
    """
    return ALS(
        rank=setting.rank,
        regParam=setting.reg_param,
        maxIter=setting.max_iter,
        userCol=user_col,
        itemCol=item_col,
        ratingCol="rating",
        coldStartStrategy="drop",
        seed=seed,
        numUserBlocks=blocks,
        numItemBlocks=blocks,
        checkpointInterval=1,
    )


@dataclass
class EncodedRatings:
    """Triples with ALS codes ``_u`` and ``_m`` plus the codecs that produced them."""

    data: DataFrame
    users: DataFrame
    movies: DataFrame

    def encode(self, df: DataFrame) -> DataFrame:
        return self.encode_movies(self.encode_users(df))

    def encode_users(self, df: DataFrame) -> DataFrame:
        return encode(df, "user_id", self.users, "_u")

    def encode_movies(self, df: DataFrame) -> DataFrame:
        return encode(df, "movie_id", self.movies, "_m")


def encode_ratings(triples: DataFrame) -> EncodedRatings:
    """Codecs over every user and movie of ``triples``, and the encoded triples."""
    users = build_codec(triples.select("user_id").distinct(), "user_id")
    movies = build_codec(triples.select("movie_id").distinct(), "movie_id")
    enc = EncodedRatings(triples, users, movies)
    enc.data = enc.encode(triples)
    return enc


def fit(train: EncodedRatings, setting: AlsSetting = AlsSetting(), seed: int = 1, blocks: int = 10) -> RatingsModel:
    model = als_estimator(setting, seed, blocks).fit(train.data)
    return RatingsModel(model, train.users, train.movies)


def predict(model: RatingsModel, enc: EncodedRatings, pairs: DataFrame) -> DataFrame:
    """``pairs`` plus ``prediction`` (float, the factor dot product); unseen users or movies drop out."""
    scored = model.model.transform(enc.encode(pairs))
    return scored.drop("_u", "_m")


def factor_table(model: RatingsModel) -> DataFrame:
    """Long form of the factors: ``side, id, factor, value``."""

    def long(df: DataFrame, side: str, id_col: str) -> DataFrame:
        return df.select(
            F.lit(side).alias("side"),
            F.col(id_col).alias("id"),
            F.posexplode("features").alias("factor", "value"),
        ).select("side", "id", F.col("factor").cast("int"), F.col("value").cast("float"))

    return long(model.user_factors(), "user", "user_id").unionByName(long(model.movie_factors(), "movie", "movie_id"))


def _best_first(near: DataFrame, key: str, other: str, k: int | None) -> DataFrame:
    """``key, pos, other, score`` in descending order of score, ties by the smaller id."""
    lists = ranked(near, ["query"], [F.desc("score"), F.asc("candidate")], k)
    return lists.select(F.col("query").alias(key), "pos", F.col("candidate").alias(other), "score")


def recommend_all_users(model: RatingsModel, k: int = 10) -> DataFrame:
    """Top-``k`` movies for every training user: ``user_id, pos, movie_id, score``."""
    users = model.user_factors().select(F.col("user_id").alias("query"), F.lit(k).alias("n"), "features")
    movies = model.movie_factors().select(F.col("movie_id").alias("candidate"), "features")
    return _best_first(best_products(users, movies), "user_id", "movie_id", k)


def recommend_all_movies(model: RatingsModel, k: int = 10) -> DataFrame:
    """Top-``k`` users for every training movie: ``movie_id, pos, user_id, score``."""
    movies = model.movie_factors().select(F.col("movie_id").alias("query"), F.lit(k).alias("n"), "features")
    users = model.user_factors().select(F.col("user_id").alias("candidate"), "features")
    return _best_first(best_products(movies, users), "movie_id", "user_id", k)


def recommend_for_users(model: RatingsModel, wanted: DataFrame, exclude: DataFrame | None = None) -> DataFrame:
    """Top-n movies for chosen users, n given per user; see ``best_lists`` for ``exclude``.

    ``wanted`` has ``user_id, n``, one row for each user; users unknown to the model get no list.
    """
    users = model.user_factors().join(wanted.where("n > 0").select("user_id", "n"), "user_id")
    return best_lists(users, model.movie_factors(), exclude)


def best_lists(users: DataFrame, movies: DataFrame, exclude: DataFrame | None = None, kind: str = "float") -> DataFrame:
    """``user_id, pos, movie_id, score``: the ``n`` best of ``movies`` (movie_id, features) for each of ``users`` (user_id, n, features).

    With ``exclude`` (``user_id, movie_id`` pairs to leave out), each user's list is fetched
    ``n + r`` long, where r is the number of the user's excluded movies among ``movies``, so
    at least n candidates remain after the anti join.
    """
    wanted = users.select("user_id", "n")
    users = users.withColumnRenamed("user_id", "query")
    movies = movies.select(F.col("movie_id").alias("candidate"), "features")
    if exclude is None:
        near = best_products(users, movies, kind)
    else:
        left_out = exclude.select(F.col("user_id").alias("query"), F.col("movie_id").alias("candidate")).distinct()
        extra = left_out.join(movies, "candidate", "left_semi").groupBy("query").agg(F.count("*").alias("_r"))
        longer = users.join(extra, "query", "left").withColumn("n", F.col("n") + F.coalesce("_r", F.lit(0)))
        near = best_products(longer, movies, kind).join(left_out, ["query", "candidate"], "left_anti")
    return _best_first(near, "user_id", "movie_id", None).join(wanted, "user_id").where("pos <= n").drop("n")


def fold_in_users(ratings: DataFrame, movies: DataFrame, reg_param: float) -> DataFrame:
    """``user_id, n, features`` of users whom no model was trained on, from their ``ratings`` (user_id, movie_id, rating).

    The ``movies`` (movie_id, features) stay as trained.  A user's features are what one more half-step of training would give:
    they minimise the squared errors plus ``reg_param`` times ``n``, the number of ratings of known movies, times their squared length.
    Spark adds up each user's equations, which are as many as there are features, and numpy solves them.
    """
    head = movies.select(F.size("features")).first()
    rank = head[0] if head else 0
    f = [F.col("features")[i].cast("double") for i in range(rank)]
    sums = [F.sum(f[i] * f[j]) for i in range(rank) for j in range(rank)] + [F.sum(f[i] * F.col("rating")) for i in range(rank)]
    known = ratings.join(movies, "movie_id").groupBy("user_id").agg(F.count("*").alias("n"), F.array(*sums).alias("sums"))

    def solve(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for users in batches:
            sums = np.stack(users.sums) if len(users) else np.zeros((0, rank * (rank + 1)))
            left = sums[:, : rank * rank].reshape(-1, rank, rank) + reg_param * users.n.to_numpy()[:, None, None] * np.eye(rank)
            found = np.linalg.solve(left, sums[:, rank * rank :, None])[:, :, 0]
            yield pd.DataFrame({"user_id": users.user_id, "n": users.n, "features": list(found)})

    return known.mapInPandas(solve, "user_id long, n long, features array<double>")
