"""Reproducible train/test splits and cross-validation folds of rating triples.

All assignments are functions of a row's key hash (see ``reelstats.functions.hashing``),
so they are identical on every run, cluster size and partitioning, and survive task
retries and lost executors without coordination.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelstats.functions.hashing import HASH_SPACE, fold_of, in_training, split_hash

SPLITS = {"80/20": 0.8, "70/30": 0.7}


def with_hash(triples: DataFrame, seed: int = 1) -> DataFrame:
    return triples.withColumn("h", split_hash("user_id", "movie_id", seed))


def hashed(triples: DataFrame, seed: int = 1) -> DataFrame:
    """Triples with their split hash ``h``, stored once with a reliable checkpoint.

    Every split of a job is then a filter over the stored rows, instead of a new scan,
    deduplication and hashing of the ratings for each training or test use.
    """
    from reelstats.session import checkpoint_root

    checkpoint_root(triples.sparkSession)
    return with_hash(triples, seed).checkpoint()


def train_of(hashed_triples: DataFrame, fraction: float) -> DataFrame:
    return hashed_triples.where(in_training(F.col("h"), fraction)).drop("h")


def test_of(hashed_triples: DataFrame, fraction: float) -> DataFrame:
    return hashed_triples.where(~in_training(F.col("h"), fraction)).drop("h")


def train_part(triples: DataFrame, fraction: float, seed: int = 1) -> DataFrame:
    return triples.where(in_training(split_hash("user_id", "movie_id", seed), fraction))


def test_part(triples: DataFrame, fraction: float, seed: int = 1) -> DataFrame:
    """All triples minus the training triples.

    Training is a filter on a key hash, so the set difference is the negated filter: the
    same rows as ``EXCEPT DISTINCT`` over distinct triples, without an anti-join shuffle.
    """
    return triples.where(~in_training(split_hash("user_id", "movie_id", seed), fraction))


def sample_by(df: DataFrame, by: str, fractions: DataFrame | float, seed: int = 1) -> DataFrame:
    """Rows kept with a per-stratum probability, by key hash rather than a random draw.

    ``fractions`` is a single fraction or a ``(<by>, fraction)`` table; strata missing from
    the table get 0.  The table has one row per stratum and is broadcast only when measured
    small.  A row is kept when its split hash is below fraction * 2**32, so the sample is
    the same on every run and partitioning.
    """
    h = split_hash("user_id", "movie_id", seed)
    if not isinstance(fractions, DataFrame):
        return df.where(in_training(h, float(fractions)))
    f = fractions.select(by, F.col("fraction").cast("double").alias("_f"))
    return df.join(f, by, "left").where(h < F.coalesce(F.col("_f"), F.lit(0.0)) * HASH_SPACE).drop("_f")


def split_flags(triples: DataFrame, fractions: dict[str, float], seed: int = 1) -> DataFrame:
    """Adds one boolean ``in_train_<name>`` column per named fraction."""
    h = split_hash("user_id", "movie_id", seed)
    out = triples.withColumn("_h", h)
    for name, f in fractions.items():
        out = out.withColumn(f"in_train_{name}", F.col("_h") < F.lit(f * HASH_SPACE))
    return out.drop("_h")


def exact_split(triples: DataFrame, num: int = 4, den: int = 5, seed: int = 1, bucket_bits: int = 16) -> DataFrame:
    """Puts exactly ceil(num*n/den) of each user's n triples into training.

    Triples are ordered per user by (hash, movie_id, rating).  Instead of one window over
    each user (a heavy user would land in a single task), the rank is split in two:

    * the hash's top ``bucket_bits`` bits form a bucket that respects the order; the
      per-(user, bucket) counts give each bucket's offset with a window over at most
      2**bucket_bits rows per user;
    * the rank inside a (user, bucket) group comes from a window over that group only.

    A user holding a third of all rows is thereby spread over up to 2**bucket_bits tasks.
    """
    from reelstats.session import checkpoint_root

    checkpoint_root(triples.sparkSession)
    h = split_hash("user_id", "movie_id", seed)
    # Stored once: the rows feed both the bucket counts and the ranking join.
    rows = triples.withColumn("_h", h).withColumn("_b", F.shiftright("_h", 32 - bucket_bits)).checkpoint()
    counts = rows.groupBy("user_id", "_b").agg(F.count(F.lit(1)).alias("_c"))
    before = Window.partitionBy("user_id").orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(
        "user_id",
        "_b",
        F.coalesce(F.sum("_c").over(before), F.lit(0)).alias("_off"),
        F.sum("_c").over(Window.partitionBy("user_id")).alias("_n"),
    )
    local = F.row_number().over(Window.partitionBy("user_id", "_b").orderBy("_h", "movie_id", "rating"))
    ranked = rows.join(offsets, ["user_id", "_b"]).withColumn("_r", F.col("_off") + local)
    quota = F.floor((F.col("_n") * num + (den - 1)) / den)
    return ranked.withColumn("in_train", F.col("_r") <= quota).drop("_h", "_b", "_off", "_n", "_r")


def with_folds(triples: DataFrame, folds: int = 5, seed: int = 1) -> DataFrame:
    return triples.withColumn("fold", fold_of("user_id", "movie_id", folds, seed))
