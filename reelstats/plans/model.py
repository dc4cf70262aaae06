"""Jobs around the ratings model: ALS fitted on the 80% (or 70%) training triples.

The model is explicit-feedback ALS with rank 10, regularisation 0.1 and 10 iterations by
default, a fixed seed and fixed block counts, so a rerun gives the same factors.  Within
one Spark application the fitted model is reused by every job that asks for the same
data, split and setting.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelstats.operators import factorization as Fz
from reelstats.operators import metrics as M
from reelstats.operators import splits as Sp
from reelstats.plans.splits import hashed_triples
from reelstats.sources import read_table, table_version, write_table
from reelstats.sources.text_files import keys_to_table


@dataclass
class Fitted:
    train: DataFrame
    test: DataFrame
    enc: Fz.EncodedRatings
    model: Fz.RatingsModel


# Fitted models by (application, tables folder, split, setting, seed, blocks), and the encoded
# training triples that they share.  A changed table has another key, so its models are fitted anew.
_FITTED: dict[tuple, Fitted] = {}
_ENCODED: dict[tuple, Fz.EncodedRatings] = {}


def forget_models() -> None:
    """Drop the memoised models (their cached factors are released when collected)."""
    _FITTED.clear()
    _ENCODED.clear()


def encoded_training(spark: SparkSession, tables_dir: str, fraction: float = 0.8, seed: int = 1) -> Fz.EncodedRatings:
    """The encoded training triples of a split, stored once per application for all models trained on them."""
    key = (spark.sparkContext.applicationId, table_version(spark, tables_dir, "movie_ratings"), fraction, seed)
    if key not in _ENCODED:
        enc = Fz.encode_ratings(Sp.train_of(hashed_triples(spark, tables_dir, seed), fraction))
        enc.data = enc.data.checkpoint()
        _ENCODED[key] = enc
    return _ENCODED[key]


def fitted(spark: SparkSession, tables_dir: str, fraction: float = 0.8, setting: Fz.AlsSetting = Fz.AlsSetting(),
           seed: int = 1, blocks: int = 10) -> Fitted:
    """ALS fitted on the training triples of a split (memoised per application)."""
    key = (spark.sparkContext.applicationId, table_version(spark, tables_dir, "movie_ratings"), fraction, setting, seed, blocks)
    if key not in _FITTED:
        tri = hashed_triples(spark, tables_dir, seed)
        train, test = Sp.train_of(tri, fraction), Sp.test_of(tri, fraction)
        enc = encoded_training(spark, tables_dir, fraction, seed)
        _FITTED[key] = Fitted(train, test, enc, Fz.fit(enc, setting, seed, blocks))
    return _FITTED[key]


def als_factor_table(spark: SparkSession, tables_dir: str, out_dir: str | None = None, blocks: int = 10) -> DataFrame:
    """Latent factors of every training user and movie, written as the saved model table."""
    f = fitted(spark, tables_dir, blocks=blocks)
    return write_table(Fz.factor_table(f.model), "als_factor_table", out_dir)


def als_test_predictions(spark: SparkSession, tables_dir: str, out_dir: str | None = None, blocks: int = 10) -> DataFrame:
    """Predicted ratings of the 20% holdout; triples with an unseen user or movie give no row."""
    f = fitted(spark, tables_dir, blocks=blocks)
    pred = Fz.predict(f.model, f.enc, f.test).select(
        "user_id", "movie_id", "rating", F.col("prediction").cast("float")
    )
    return write_table(pred, "als_test_predictions", out_dir)


def split_evaluation_job(spark: SparkSession, tables_dir: str, k: int = 10, out_dir: str | None = None, blocks: int = 10) -> DataFrame:
    """One model per split; RMSE, MAE, MSE and the scorable-list precision, recall and F1 at k."""
    parts = []
    for name, frac in Sp.SPLITS.items():
        f = fitted(spark, tables_dir, frac, blocks=blocks)
        scored = Fz.predict(f.model, f.enc, f.test)
        err = M.regression_metrics(scored).withColumnRenamed("n", "n_scored")
        rank = M.coverage_ranking_metrics(f.test, f.train, k)
        # Sizes and ranking metrics are one-row aggregates, attached as scalar subqueries.
        r = rank.select(F.struct("precision", "recall", "f1")).scalar()
        parts.append(err.select(
            F.lit(name).alias("split"),
            f.train.select(F.count(F.lit(1))).scalar().alias("n_train"),
            f.test.select(F.count(F.lit(1))).scalar().alias("n_test"),
            "n_scored", "rmse", "mae", "mse",
            r.getField("precision").alias("precision"),
            r.getField("recall").alias("recall"),
            r.getField("f1").alias("f1"),
        ))
    return write_table(parts[0].unionByName(parts[1]), "split_evaluation", out_dir)


def all_user_recommendations(spark: SparkSession, tables_dir: str, k: int = 10, out_dir: str | None = None, blocks: int = 10) -> DataFrame:
    """Top-``k`` movies for every training user, written for serving."""
    f = fitted(spark, tables_dir, blocks=blocks)
    return write_table(Fz.recommend_all_users(f.model, k), "all_user_recommendations", out_dir)


def top_users_per_item(spark: SparkSession, tables_dir: str, k: int = 10, out_dir: str | None = None, blocks: int = 10) -> DataFrame:
    """The ``k`` users predicted to like each training movie most: promotion audiences."""
    f = fitted(spark, tables_dir, blocks=blocks)
    return write_table(Fz.recommend_all_movies(f.model, k), "top_users_per_item", out_dir)


def requested_lengths(spark: SparkSession, tables_dir: str, default_n: int = 5, users: list[int] | None = None) -> DataFrame:
    """``user_id, n``: each requesting user's longest asked list, ``default_n`` when none given.

    With ``users``, these are asked for instead of those in the requests table, ``default_n`` movies each.
    """
    if users is not None:
        return keys_to_table(spark, users).withColumn("n", F.lit(default_n))
    req = read_table(spark, tables_dir, "rec_requests").where(F.col("user_id").isNotNull())
    return req.groupBy("user_id").agg(F.coalesce(F.max("top_n"), F.lit(default_n)).alias("n"))


def chosen_user_recommendations(spark: SparkSession, tables_dir: str, out_dir: str | None = None, blocks: int = 10,
                                users: list[int] | None = None, n: int = 5) -> DataFrame:
    """Top-n movies for each requesting user present in training; rated movies may appear."""
    f = fitted(spark, tables_dir, blocks=blocks)
    recs = Fz.recommend_for_users(f.model, requested_lengths(spark, tables_dir, n, users))
    return write_table(recs, "chosen_user_recommendations", out_dir)


def unseen_item_recommendations(spark: SparkSession, tables_dir: str, out_dir: str | None = None, blocks: int = 10,
                                users: list[int] | None = None, n: int = 5) -> DataFrame:
    """Top-n movies for each requesting user, leaving out every movie the user has any row for."""
    f = fitted(spark, tables_dir, blocks=blocks)
    wanted = requested_lengths(spark, tables_dir, n, users)
    rated = (
        read_table(spark, tables_dir, "movie_ratings")
        .select("user_id", "movie_id")
        .join(wanted.select("user_id"), "user_id", "left_semi")
    )
    recs = Fz.recommend_for_users(f.model, wanted, exclude=rated)
    return write_table(recs, "unseen_item_recommendations", out_dir)


def als_scored_ranking_metrics(spark: SparkSession, tables_dir: str, k: int = 10, threshold: float = 4.0, blocks: int = 10) -> DataFrame:
    """Precision, recall and F1 at ``k`` of test movies ranked by the model's predicted score."""
    parts = []
    for name, frac in Sp.SPLITS.items():
        f = fitted(spark, tables_dir, frac, blocks=blocks)
        pairs = f.test.select("user_id", "movie_id").distinct()
        scores = Fz.predict(f.model, f.enc, pairs).select("user_id", "movie_id", F.col("prediction").alias("score"))
        m = M.scored_ranking_metrics(f.test, scores, k, threshold)
        parts.append(m.select(F.lit(name).alias("split"), "n_users", "precision", "recall", "f1"))
    return parts[0].unionByName(parts[1])


def als_iteration_objective(spark: SparkSession, tables_dir: str, iterations: int = 10,
                            setting: Fz.AlsSetting = Fz.AlsSetting(), blocks: int = 10) -> DataFrame:
    """Training objective after each ALS iteration, to show convergence.

    A fit with ``max_iter = i`` from the same seed is the state after i iterations of the
    longer run; the one with all of ``setting``'s iterations is the shared model.  The objective is the one ALS minimises: squared error on the training
    triples plus reg_param times each factor vector's squared norm weighted by its number
    of ratings.
    """
    base = fitted(spark, tables_dir, 0.8, setting, blocks=blocks)
    train = base.enc.data
    n_u = train.groupBy("_u").agg(F.count(F.lit(1)).alias("n"))
    n_m = train.groupBy("_m").agg(F.count(F.lit(1)).alias("n"))
    rows = []
    for i in range(1, iterations + 1):
        s = Fz.AlsSetting(setting.rank, setting.reg_param, i)
        model = base.model.model if s == setting else Fz.als_estimator(s, blocks=blocks).fit(train)
        sq = F.aggregate("features", F.lit(0.0), lambda acc, x: acc + x * x)
        pred = model.transform(train)
        err = pred.agg(F.sum((F.col("rating") - F.col("prediction")) ** 2).alias("sse"), F.count(F.lit(1)).alias("n"))
        reg_u = model.userFactors.join(n_u.withColumnRenamed("_u", "id"), "id").agg(F.sum(sq * F.col("n")))
        reg_m = model.itemFactors.join(n_m.withColumnRenamed("_m", "id"), "id").agg(F.sum(sq * F.col("n")))
        row = err.select(
            F.lit(i).alias("iteration"),
            "sse",
            F.sqrt(F.col("sse") / F.col("n")).alias("train_rmse"),
            (F.lit(s.reg_param) * (reg_u.scalar() + reg_m.scalar())).alias("penalty"),
        ).withColumn("objective", F.col("sse") + F.col("penalty"))
        rows.append(row.checkpoint())
    out = rows[0]
    for r in rows[1:]:
        out = out.unionByName(r)
    return out
