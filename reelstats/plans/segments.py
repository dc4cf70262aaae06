"""Audience segments: users grouped by how much they rate and how high."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelstats.operators.ratings import user_rating_stats, valid_ratings
from reelstats.session import checkpoint_root
from reelstats.sources import read_table, write_table


def audience_segments(spark: SparkSession, tables_dir: str, k: int = 4, out_dir: str | None = None) -> DataFrame:
    """Every user's segment, from k-means over the logarithm of the user's rating count and the mean rating.

    Both are scaled to mean 0 and standard deviation 1.  Users with the same figures are one weighted point, so
    they share a segment and the clustering works on few rows.  Each segment's size and mean figures are
    written as the table ``audience_profile``.
    """
    checkpoint_root(spark)
    users = user_rating_stats(valid_ratings(read_table(spark, tables_dir, "movie_ratings"))).checkpoint()
    traits = {"activity": F.log("n_ratings"), "level": F.col("avg_rating")}
    scale = users.agg(*(f(v).alias(f"{name}_{f.__name__}") for name, v in traits.items() for f in (F.avg, F.stddev_pop))).first()

    def scaled(name: str) -> F.Column:
        spread = scale[f"{name}_stddev_pop"]
        return (traits[name] - scale[f"{name}_avg"]) / spread if spread else F.lit(0.0)

    points = users.groupBy("n_ratings", "avg_rating").agg(F.count("*").cast("double").alias("n_users"))
    if points.isEmpty():
        return write_table(users.withColumn("segment", F.lit(0)), "audience_segments", out_dir)
    points = points.withColumn("features", array_to_vector(F.array(scaled("activity"), scaled("level")))).checkpoint()
    most = min(k, points.select("features").distinct().limit(k).count())
    # A start can leave a segment empty; another one is tried then, and after the last an empty segment is accepted.
    for seed in range(1, 21):
        model = KMeans(k=k, seed=seed, maxIter=200, tol=1e-6, weightCol="n_users", predictionCol="segment").fit(points)
        placed = model.transform(points).select("n_ratings", "avg_rating", "n_users", "segment").checkpoint()
        if placed.select("segment").distinct().count() == most:
            break
    profile = placed.groupBy("segment").agg(
        F.sum("n_users").cast("long").alias("n_users"),
        (F.sum(F.col("n_ratings") * F.col("n_users")) / F.sum("n_users")).alias("avg_n_ratings"),
        (F.sum(F.col("avg_rating") * F.col("n_users")) / F.sum("n_users")).alias("avg_rating"),
    )
    write_table(profile, "audience_profile", out_dir)
    out = users.join(placed.drop("n_users"), ["n_ratings", "avg_rating"])
    return write_table(out.select("user_id", "n_ratings", "avg_rating", "segment"), "audience_segments", out_dir)
