"""Jobs that answer people: request lists, reports on chosen users and 'more like this' lists.

All use the model of ``reelstats.plans.model``, fitted on the 80% training triples.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelstats.operators import factorization as Fz
from reelstats.operators.common import ranked, top_k
from reelstats.operators.products import best_products
from reelstats.operators.ratings import item_rating_stats, valid_ratings
from reelstats.plans.model import fitted
from reelstats.session import checkpoint_root
from reelstats.sources import read_table, read_written, table_version, write_table
from reelstats.sources.sinks import latest_version
from reelstats.sources.text_files import keys_to_table


def selected_user_report(spark: SparkSession, tables_dir: str, users: Iterable[int] = (11, 21), k: int = 5,
                         out_dir: str | None = None, blocks: int = 10) -> DataFrame:
    """The model's ``k`` best movies for each named user beside the ``k`` that the user rated highest.

    A user unknown to the model has only rated movies; one without ratings has no row.
    """
    wanted = keys_to_table(spark, list(users))
    f = fitted(spark, tables_dir, blocks=blocks)
    advised = Fz.recommend_for_users(f.model, wanted.withColumn("n", F.lit(k))).select(
        "user_id", "pos", F.col("movie_id").alias("rec_movie_id"), F.col("score").alias("rec_score")
    )
    rated = (
        read_table(spark, tables_dir, "movie_ratings").where(F.col("rating").isNotNull())
        .join(wanted, "user_id", "left_semi")
        .groupBy("user_id", "movie_id").agg(F.max("rating").alias("rating"))
    )
    loved = ranked(rated, ["user_id"], [F.desc("rating"), F.asc("movie_id")], k).select(
        "user_id", "pos", F.col("movie_id").alias("rated_movie_id"), "rating"
    )
    return write_table(advised.join(loved, ["user_id", "pos"], "full"), "selected_user_report", out_dir)


def best_unseen(ranking: DataFrame, wanted: DataFrame, seen: DataFrame) -> DataFrame:
    """``user_id, pos, movie_id, score``: the ``n`` first movies of ``ranking`` (movie_id, score) new to each user of ``wanted`` (user_id, n).

    A user who has seen r movies finds n new ones among the n + r best, so each list is that much of
    one common ranking, minus the seen.  A null user has seen nothing.
    """
    n_seen = seen.groupBy("user_id").agg(F.count("*").alias("_r"))
    lists = wanted.join(n_seen, "user_id", "left").withColumn("_fetch", F.col("n") + F.coalesce("_r", F.lit(0))).checkpoint()
    longest = lists.agg(F.max("_fetch")).first()[0] or 0
    best = top_k(ranking, [F.desc("score"), F.asc("movie_id")], int(longest), "_place")
    places = lists.where("_fetch > 0").select("user_id", "n", F.explode(F.expr("sequence(1, int(_fetch))")).alias("_place"))
    new = places.join(best, "_place").join(seen, ["user_id", "movie_id"], "left_anti")
    return ranked(new, ["user_id"], ["_place"], None).where("pos <= n").select("user_id", "pos", "movie_id", "score")


def recommendation_delivery_job(spark: SparkSession, tables_dir: str, default_n: int = 5, out_dir: str | None = None,
                                blocks: int = 10) -> DataFrame:
    """Answers every request with movies that are new to its user.

    Users known to the model get its best movies, all others the best-rated ones.  Lists are made once for
    each user, as long as the longest request, and then cut to each request's length.
    """
    f = fitted(spark, tables_dir, blocks=blocks)
    requests = read_table(spark, tables_dir, "rec_requests").select(
        "request_id", "user_id", F.coalesce("top_n", F.lit(default_n)).alias("n")
    )
    ratings = read_table(spark, tables_dir, "movie_ratings")
    known = f.train.select("user_id").distinct().withColumn("known", F.lit(True))
    wanted = requests.groupBy("user_id").agg(F.max("n").alias("n")).where("n > 0").join(known, "user_id", "left").checkpoint()
    seen = ratings.select("user_id", "movie_id").join(wanted, "user_id", "left_semi").distinct().checkpoint()
    from_model = Fz.recommend_for_users(f.model, wanted.where("known").select("user_id", "n"), exclude=seen)
    others = wanted.where("known is null").select("user_id", "n")
    best_rated = item_rating_stats(valid_ratings(ratings)).select("movie_id", F.col("avg_rating").alias("score"))
    lists = from_model.withColumns({"score": F.col("score").cast("double"), "source": F.lit("model")}).unionByName(
        best_unseen(best_rated, others, seen).withColumn("source", F.lit("top_rated"))
    )
    titles = read_table(spark, tables_dir, "movies").groupBy("movie_id").agg(F.min("title").alias("title"))
    answers = requests.alias("r").join(lists.alias("l"), F.expr("r.user_id <=> l.user_id and l.pos <= r.n"))
    out = answers.select("request_id", "pos", "r.user_id", "source", "movie_id", "score").join(titles, "movie_id", "left")
    return write_table(
        out.select("request_id", "pos", "user_id", "source", "movie_id", "title", "score"), "recommendation_delivery", out_dir
    )


def similar_movies(spark: SparkSession, tables_dir: str, k: int = 10, out_dir: str | None = None, blocks: int = 10) -> DataFrame:
    """The ``k`` movies whose taste factors point most nearly the same way, for every training movie.

    The similarity is the cosine of both factor vectors, and 0 where either is all zeros.
    """
    norm = F.sqrt(F.aggregate("features", F.lit(0.0), lambda total, x: total + x.cast("double") * x))
    unit = F.transform("features", lambda x: F.when(F.col("norm") > 0, x / F.col("norm")).otherwise(F.lit(0.0)))
    movies = fitted(spark, tables_dir, blocks=blocks).model.movie_factors().withColumn("norm", norm)
    movies = movies.select("movie_id", unit.alias("features")).checkpoint()
    # One more than asked for, as a movie is most like itself.
    near = best_products(
        movies.select(F.col("movie_id").alias("query"), F.lit(k + 1).alias("n"), "features"),
        movies.select(F.col("movie_id").alias("candidate"), "features"),
    ).where("query != candidate")
    lists = ranked(near, ["query"], [F.desc("score"), F.asc("candidate")], k)
    out = lists.select(F.col("query").alias("movie_id"), "pos", F.col("candidate").alias("similar_movie_id"),
                       F.col("score").cast("double").alias("similarity"))
    return write_table(out, "similar_movies", out_dir)


def new_user_recommendations(spark: SparkSession, tables_dir: str, k: int = 5, out_dir: str | None = None, blocks: int = 10) -> DataFrame:
    """The ``k`` best unrated movies for users whose first rating is of the latest year, from a model of all years before.

    Nothing is trained for them: the saved movie factors stay, and each user's own follow from the user's ratings.  The model is kept
    as the table ``earlier_years_factors`` and trained again only once the ratings have changed.
    """
    checkpoint_root(spark)
    ratings = read_table(spark, tables_dir, "movie_ratings").where("rating is not null and rated_at is not null")
    ratings = ratings.select("user_id", "movie_id", "rating", F.year("rated_at").alias("year"))
    last = ratings.agg(F.max("year")).first()[0]
    setting = Fz.AlsSetting()
    trained_on = str((table_version(spark, tables_dir, "movie_ratings"), setting, blocks))
    name = "earlier_years_factors"
    saved = read_written(spark, name, out_dir) if latest_version(spark, name, out_dir) else None
    if saved is None or saved.where(F.col("trained_on") == trained_on).isEmpty():
        earlier = ratings.where(F.col("year") < F.lit(last)).drop("year").distinct()
        if earlier.isEmpty():
            return spark.createDataFrame([], "user_id long, pos int, movie_id long, score double, n_known long")
        enc = Fz.encode_ratings(earlier.checkpoint())
        factors = Fz.fit(enc, setting, blocks=blocks).movie_factors().select("movie_id", "features")
        saved = write_table(factors.withColumn("trained_on", F.lit(trained_on)), name, out_dir)
    movies = saved.select("movie_id", "features")
    joined = ratings.groupBy("user_id").agg(F.min("year").alias("first")).where(F.col("first") == last)
    theirs = ratings.join(joined, "user_id", "left_semi").select("user_id", "movie_id", "rating").distinct().checkpoint()
    users = Fz.fold_in_users(theirs, movies, setting.reg_param).checkpoint()
    lists = Fz.best_lists(users.select("user_id", F.lit(k).alias("n"), "features"), movies, theirs, "double")
    known = users.select("user_id", F.col("n").alias("n_known"))
    return lists.join(known, "user_id").select("user_id", "pos", "movie_id", "score", "n_known")
