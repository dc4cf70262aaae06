"""Exploration of the ratings store: per-movie and per-user statistics and reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelstats.operators import ratings as R
from reelstats.operators.common import ranked, top_k
from reelstats.session import checkpoint_root
from reelstats.sources import read_table, write_table

VALID_RATINGS_SQL = """(SELECT DISTINCT movie_id, rating, user_id, rated_at, ingested_at
   FROM movie_ratings WHERE rating IS NOT NULL)"""


def _valid(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.valid_ratings(read_table(spark, tables_dir, "movie_ratings"))


def item_rating_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean rating and number of valid ratings of every rated movie (the per-movie chart data)."""
    return R.item_rating_stats(_valid(spark, tables_dir))


ITEM_RATING_STATS_SQL = f"""
SELECT movie_id, avg(rating) AS avg_rating, count(*) AS n_ratings
FROM {VALID_RATINGS_SQL} v GROUP BY movie_id"""


def user_rating_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number of valid ratings of every user (the per-user activity chart data)."""
    return R.user_rating_counts(_valid(spark, tables_dir))


USER_RATING_COUNTS_SQL = f"""
SELECT user_id, count(*) AS n_ratings FROM {VALID_RATINGS_SQL} v GROUP BY user_id"""


def rating_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often each rating value occurs and its share of all valid ratings."""
    return R.rating_distribution(_valid(spark, tables_dir))


RATING_DISTRIBUTION_SQL = f"""
SELECT rating, count(*) AS n, count(*) / sum(count(*)) OVER () AS share
FROM {VALID_RATINGS_SQL} v GROUP BY rating"""


def user_rating_bias(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every user's rating count, mean rating and mean minus the overall mean."""
    return R.user_rating_bias(_valid(spark, tables_dir))


USER_RATING_BIAS_SQL = f"""
SELECT user_id, count(*) AS n_ratings, avg(rating) AS avg_rating,
       avg(rating) - (SELECT avg(rating) FROM {VALID_RATINGS_SQL} a) AS bias
FROM {VALID_RATINGS_SQL} v GROUP BY user_id"""


def user_influence(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` most active users with their share of all ratings and rating tendency."""
    valid = _valid(spark, tables_dir)
    total = valid.select(F.count(F.lit(1))).scalar()
    overall = valid.select(F.avg("rating")).scalar()
    stats = R.user_rating_stats(valid)
    top = top_k(stats, [F.desc("n_ratings"), F.asc("user_id")], k)
    return top.select(
        "pos",
        "user_id",
        "n_ratings",
        (F.col("n_ratings") / total).alias("share"),
        "avg_rating",
        (F.col("avg_rating") - overall).alias("bias"),
    )


USER_INFLUENCE_SQL = f"""
WITH v AS {VALID_RATINGS_SQL},
s AS (SELECT user_id, count(*) AS n_ratings, avg(rating) AS avg_rating FROM v GROUP BY user_id)
SELECT CAST(row_number() OVER (ORDER BY n_ratings DESC, user_id) AS INTEGER) AS pos, user_id, n_ratings,
       n_ratings / (SELECT count(*) FROM v) AS share, avg_rating,
       avg_rating - (SELECT avg(rating) FROM v) AS bias
FROM s ORDER BY n_ratings DESC, user_id LIMIT 10"""


def insight_report(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` movies with the highest mean rating and the ``k`` most active users, as one table.

    Movies need no minimum number of ratings; ties go to the smaller id.
    """
    valid = _valid(spark, tables_dir)
    movies = top_k(R.item_rating_stats(valid), [F.desc("avg_rating"), F.asc("movie_id")], k).select(
        F.lit("top_movies").alias("list"), "pos", F.col("movie_id").alias("id"), "avg_rating", "n_ratings"
    )
    users = top_k(R.user_rating_counts(valid), [F.desc("n_ratings"), F.asc("user_id")], k).select(
        F.lit("top_users").alias("list"),
        "pos",
        F.col("user_id").alias("id"),
        F.lit(None).cast("double").alias("avg_rating"),
        "n_ratings",
    )
    return movies.unionByName(users)


def ratings_insight_report(spark: SparkSession, tables_dir: str, k: int = 10, out_dir: str | None = None) -> DataFrame:
    """The insight report (best-rated movies and most active users), written as a table."""
    return write_table(insight_report(spark, tables_dir, k), "ratings_insight_report", out_dir)


RATINGS_INSIGHT_REPORT_SQL = f"""
WITH v AS {VALID_RATINGS_SQL},
m AS (SELECT movie_id, avg(rating) AS avg_rating, count(*) AS n_ratings FROM v GROUP BY movie_id),
u AS (SELECT user_id, count(*) AS n_ratings FROM v GROUP BY user_id)
SELECT * FROM (
  SELECT 'top_movies' AS list, CAST(row_number() OVER (ORDER BY avg_rating DESC, movie_id) AS INTEGER) AS pos,
         movie_id AS id, avg_rating, n_ratings FROM m ORDER BY avg_rating DESC, movie_id LIMIT 10)
UNION ALL
SELECT * FROM (
  SELECT 'top_users', CAST(row_number() OVER (ORDER BY n_ratings DESC, user_id) AS INTEGER),
         user_id, CAST(NULL AS DOUBLE), n_ratings FROM u ORDER BY n_ratings DESC, user_id LIMIT 10)"""


def user_activity_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many users gave each number ``k`` of valid ratings."""
    return R.count_distribution(R.user_rating_counts(_valid(spark, tables_dir)), "n_ratings", "n_users")


USER_ACTIVITY_DISTRIBUTION_SQL = f"""
SELECT k, count(*) AS n_users FROM (SELECT user_id, count(*) AS k FROM {VALID_RATINGS_SQL} v GROUP BY user_id) GROUP BY k"""


def item_popularity_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many movies received each number ``k`` of valid ratings."""
    return R.count_distribution(R.item_rating_stats(_valid(spark, tables_dir)), "n_ratings", "n_movies")


ITEM_POPULARITY_DISTRIBUTION_SQL = f"""
SELECT k, count(*) AS n_movies FROM (SELECT movie_id, count(*) AS k FROM {VALID_RATINGS_SQL} v GROUP BY movie_id) GROUP BY k"""


def ratings_sparsity_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row describing the rating matrix: sizes, density, catalogue coverage and dirty rows.

    Every figure is a scalar subquery over a pre-aggregated side; distinct counts are
    ``distinct`` followed by ``count`` (a hash shuffle of keys, no per-row expansion).
    """
    raw = read_table(spark, tables_dir, "movie_ratings").select(*R.RATING_COLUMNS)
    checkpoint_root(spark)
    # One deduplication of all rows, stored; the valid ratings are its rows with a rating.
    rows = raw.distinct().checkpoint()
    valid = rows.where(F.col("rating").isNotNull())
    catalogue = read_table(spark, tables_dir, "movies").select("movie_id").distinct()
    rated = valid.select("movie_id").distinct()

    def count(df: DataFrame):
        return df.select(F.count(F.lit(1))).scalar()

    raw_counts = raw.select(F.struct(F.count(F.lit(1)).alias("n"), F.count_if(F.col("rating").isNull()).alias("nulls"))).scalar()
    n_rows = raw_counts.getField("n")
    n_pairs = count(valid.select("user_id", "movie_id").distinct())
    n_users = count(valid.select("user_id").distinct())
    n_movies = count(rated)
    return spark.range(1).select(
        n_rows.alias("n_rows"),
        (n_rows - count(rows)).alias("n_repeat_rows"),
        raw_counts.getField("nulls").alias("n_null_rating"),
        count(valid).alias("n_ratings"),
        n_pairs.alias("n_pairs"),
        n_users.alias("n_users"),
        n_movies.alias("n_movies"),
        (n_pairs.cast("double") / (n_users.cast("double") * n_movies.cast("double"))).alias("density"),
        count(catalogue).alias("n_catalogue"),
        count(catalogue.join(rated, "movie_id", "left_anti")).alias("n_unrated_catalogue"),
        count(rated.join(catalogue, "movie_id", "left_anti")).alias("n_unknown_movies"),
    )


RATINGS_SPARSITY_SUMMARY_SQL = f"""
WITH v AS {VALID_RATINGS_SQL},
c AS (SELECT DISTINCT movie_id FROM movies),
r AS (SELECT DISTINCT movie_id FROM v),
s AS (SELECT (SELECT count(*) FROM movie_ratings) AS n_rows,
             (SELECT count(*) FROM (SELECT DISTINCT * FROM movie_ratings)) AS n_distinct,
             (SELECT count(*) FROM movie_ratings WHERE rating IS NULL) AS n_null_rating,
             (SELECT count(*) FROM v) AS n_ratings,
             (SELECT count(*) FROM (SELECT DISTINCT user_id, movie_id FROM v)) AS n_pairs,
             (SELECT count(DISTINCT user_id) FROM v) AS n_users,
             (SELECT count(*) FROM r) AS n_movies,
             (SELECT count(*) FROM c) AS n_catalogue,
             (SELECT count(*) FROM c WHERE movie_id NOT IN (SELECT movie_id FROM r)) AS n_unrated_catalogue,
             (SELECT count(*) FROM r WHERE movie_id NOT IN (SELECT movie_id FROM c)) AS n_unknown_movies)
SELECT n_rows, n_rows - n_distinct AS n_repeat_rows, n_null_rating, n_ratings, n_pairs, n_users, n_movies,
       n_pairs / (n_users * n_movies) AS density, n_catalogue, n_unrated_catalogue, n_unknown_movies FROM s"""


def user_top_ratings(spark: SparkSession, tables_dir: str, k: int = 5) -> DataFrame:
    """The ``k`` movies each requested user rated highest, with titles.

    Each movie counts once with the user's highest rating of it; ties go to the smaller
    movie id.  The requested users are a key list matched with a semi join, broadcast only
    when their measured number is small.
    """
    ratings = read_table(spark, tables_dir, "movie_ratings").where(F.col("rating").isNotNull())
    users = read_table(spark, tables_dir, "rec_requests").select("user_id").distinct()
    mine = ratings.join(users, "user_id", "left_semi")
    best = mine.groupBy("user_id", "movie_id").agg(F.max("rating").alias("rating"))
    top = ranked(best, ["user_id"], [F.desc("rating"), F.asc("movie_id")], k)
    titles = read_table(spark, tables_dir, "movies").groupBy("movie_id").agg(F.min("title").alias("title"))
    return top.join(titles, "movie_id", "left").select("user_id", "pos", "movie_id", "rating", "title")


USER_TOP_RATINGS_SQL = """
WITH b AS (SELECT user_id, movie_id, max(rating) AS rating FROM movie_ratings
           WHERE rating IS NOT NULL AND user_id IN (SELECT user_id FROM rec_requests) GROUP BY ALL),
t AS (SELECT *, CAST(row_number() OVER (PARTITION BY user_id ORDER BY rating DESC, movie_id) AS INTEGER) AS pos FROM b)
SELECT t.user_id, t.pos, t.movie_id, t.rating, m.title FROM t
LEFT JOIN (SELECT movie_id, min(title) AS title FROM movies GROUP BY movie_id) m USING (movie_id) WHERE pos <= 5"""


def repeated_rating_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """User-movie pairs with at least two valid ratings, and how their ratings and times differ."""
    return R.repeated_pairs(_valid(spark, tables_dir))


REPEATED_RATING_PAIRS_SQL = f"""
SELECT user_id, movie_id, count(*) AS n_ratings, min(rating) AS min_rating, max(rating) AS max_rating,
       min(rated_at) AS first_rated_at, max(rated_at) AS last_rated_at
FROM {VALID_RATINGS_SQL} v GROUP BY user_id, movie_id HAVING count(*) >= 2"""


def ratings_latest_per_pair(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """The current rating of every user-movie pair, written as the current-ratings table.

    The latest ``rated_at`` wins (a null time is the earliest), then the latest
    ``ingested_at``, then the higher rating.  Redelivered rows change nothing, so a rerun
    over the same rows writes the same table.
    """
    return write_table(R.latest_per_pair(read_table(spark, tables_dir, "movie_ratings")), "ratings_latest_per_pair", out_dir)


RATINGS_LATEST_PER_PAIR_SQL = f"""
SELECT user_id, movie_id,
       arg_max(rating, (coalesce(rated_at, TIMESTAMP '0001-01-01'), ingested_at, rating)) AS rating,
       arg_max(rated_at, (coalesce(rated_at, TIMESTAMP '0001-01-01'), ingested_at, rating)) AS rated_at,
       arg_max(ingested_at, (coalesce(rated_at, TIMESTAMP '0001-01-01'), ingested_at, rating)) AS ingested_at,
       count(*) AS n_versions
FROM {VALID_RATINGS_SQL} v GROUP BY user_id, movie_id"""

CURRENT_RATINGS_SQL = f"""
SELECT user_id, movie_id, rating, rated_at, ingested_at FROM ({RATINGS_LATEST_PER_PAIR_SQL})"""

DAILY_RATING_COUNTS_SQL = f"""
SELECT CAST(rated_at AS DATE) AS day, count(*) AS n_ratings, avg(rating) AS avg_rating,
       count(*) FILTER (WHERE ingested_at > rated_at + INTERVAL 24 HOURS) AS n_late
FROM {VALID_RATINGS_SQL} v WHERE rated_at IS NOT NULL GROUP BY 1"""


def user_genre_affinity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each user's number of valid ratings and mean rating per genre, against their overall mean.

    Genres come from the catalogue (a movie counts for each of its genres; movies without
    genres or absent from the catalogue add nothing).  The catalogue is a fixed-size table,
    broadcast only when measured small.
    """
    valid = _valid(spark, tables_dir)
    genres = (
        read_table(spark, tables_dir, "movies")
        .select("movie_id", F.explode("genres").alias("genre"))
        .where(F.col("genre").isNotNull())
        .distinct()
    )
    user_mean = valid.groupBy("user_id").agg(F.avg("rating").alias("user_avg"))
    per_genre = valid.join(genres, "movie_id").groupBy("user_id", "genre").agg(
        F.count(F.lit(1)).alias("n_ratings"), F.avg("rating").alias("avg_rating")
    )
    return per_genre.join(user_mean, "user_id").select(
        "user_id", "genre", "n_ratings", "avg_rating", (F.col("avg_rating") - F.col("user_avg")).alias("lift")
    )


USER_GENRE_AFFINITY_SQL = f"""
WITH v AS {VALID_RATINGS_SQL},
g AS (SELECT DISTINCT movie_id, genre FROM (SELECT movie_id, unnest(genres) AS genre FROM movies) WHERE genre IS NOT NULL),
u AS (SELECT user_id, avg(rating) AS user_avg FROM v GROUP BY user_id)
SELECT v.user_id, g.genre, count(*) AS n_ratings, avg(v.rating) AS avg_rating, avg(v.rating) - any_value(u.user_avg) AS lift
FROM v JOIN g USING (movie_id) JOIN u USING (user_id) GROUP BY v.user_id, g.genre"""


def rating_time_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid ratings per calendar month of ``rated_at``: count, mean and late arrivals.

    A rating is late when it was ingested more than 24 hours after it was rated; rows
    without a rating time are left out.
    """
    valid = _valid(spark, tables_dir).where(F.col("rated_at").isNotNull())
    late = F.col("ingested_at") > F.col("rated_at") + F.expr("INTERVAL 24 HOURS")
    return valid.groupBy(F.trunc(F.to_date("rated_at"), "month").alias("month")).agg(
        F.count(F.lit(1)).alias("n_ratings"), F.avg("rating").alias("avg_rating"), F.count_if(late).alias("n_late")
    )


RATING_TIME_PROFILE_SQL = f"""
SELECT CAST(date_trunc('month', rated_at) AS DATE) AS month, count(*) AS n_ratings, avg(rating) AS avg_rating,
       count(*) FILTER (WHERE ingested_at > rated_at + INTERVAL 24 HOURS) AS n_late
FROM {VALID_RATINGS_SQL} v WHERE rated_at IS NOT NULL GROUP BY 1"""
