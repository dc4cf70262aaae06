"""Descriptive statistics of the ratings store.

Two views of ``movie_ratings`` recur:

* valid ratings: rows with a non-null rating, rows equal in all five columns counted once
  (a re-rating of the same pair counts again);
* rating triples: distinct ``(user_id, movie_id, rating)`` of rows with a non-null rating,
  the input of the splits and the recommender.

Both deduplicate with a hash shuffle over all key columns, which a hot movie or user cannot
skew; the per-movie and per-user aggregates that follow are partial-then-final, so a movie
holding a tenth of all rows is pre-aggregated in every map task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

RATING_COLUMNS = ["movie_id", "rating", "user_id", "rated_at", "ingested_at"]


def valid_ratings(ratings: DataFrame) -> DataFrame:
    return ratings.select(*RATING_COLUMNS).where(F.col("rating").isNotNull()).distinct()


def rating_triples(ratings: DataFrame) -> DataFrame:
    return ratings.where(F.col("rating").isNotNull()).select("user_id", "movie_id", "rating").distinct()


def item_rating_stats(valid: DataFrame) -> DataFrame:
    return valid.groupBy("movie_id").agg(
        F.avg("rating").alias("avg_rating"), F.count("rating").alias("n_ratings")
    )


def user_rating_stats(valid: DataFrame) -> DataFrame:
    return valid.groupBy("user_id").agg(
        F.count("rating").alias("n_ratings"), F.avg("rating").alias("avg_rating")
    )


def user_rating_counts(valid: DataFrame) -> DataFrame:
    return valid.groupBy("user_id").agg(F.count("rating").alias("n_ratings"))


def rating_distribution(valid: DataFrame) -> DataFrame:
    counts = valid.groupBy("rating").agg(F.count(F.lit(1)).alias("n"))
    total = valid.select(F.count(F.lit(1))).scalar()
    return counts.select("rating", "n", (F.col("n") / total).alias("share"))


def user_rating_bias(valid: DataFrame) -> DataFrame:
    overall = valid.select(F.avg("rating")).scalar()
    stats = user_rating_stats(valid)
    return stats.select("user_id", "n_ratings", "avg_rating", (F.col("avg_rating") - overall).alias("bias"))


def count_distribution(per_key: DataFrame, count_col: str, out_col: str) -> DataFrame:
    """How many keys have each count value ``k``."""
    return per_key.groupBy(F.col(count_col).alias("k")).agg(F.count(F.lit(1)).alias(out_col))


def repeated_pairs(valid: DataFrame) -> DataFrame:
    return (
        valid.groupBy("user_id", "movie_id")
        .agg(
            F.count(F.lit(1)).alias("n_ratings"),
            F.min("rating").alias("min_rating"),
            F.max("rating").alias("max_rating"),
            F.min("rated_at").alias("first_rated_at"),
            F.max("rated_at").alias("last_rated_at"),
        )
        .where(F.col("n_ratings") >= 2)
    )


def latest_per_pair(ratings: DataFrame) -> DataFrame:
    """The current row of every (user, movie) pair and its number of distinct versions.

    The current row has the latest ``rated_at`` (null earliest), then the latest
    ``ingested_at``, then the higher rating: the maximum of a struct in that field order,
    since Spark orders a null struct field below any value.  ``max`` is partially
    aggregated, so a pair rated very often is not gathered in one place before reduction.
    """
    valid = valid_ratings(ratings)
    best = F.max(F.struct("rated_at", "ingested_at", "rating"))
    return (
        valid.groupBy("user_id", "movie_id")
        .agg(best.alias("cur"), F.count(F.lit(1)).alias("n_versions"))
        .select(
            "user_id",
            "movie_id",
            F.col("cur.rating").alias("rating"),
            F.col("cur.rated_at").alias("rated_at"),
            F.col("cur.ingested_at").alias("ingested_at"),
            "n_versions",
        )
    )
