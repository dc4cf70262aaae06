"""Train/test splits of the rating triples and the model-free baselines measured on them.

Rating triples are the distinct (user_id, movie_id, rating) of rows with a rating.  A
triple trains at fraction f when its split hash h (first 8 hex digits of the MD5 of
``1:user_id:movie_id``) is below f * 2**32.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelstats.functions.hashing import in_training
from reelstats.operators import metrics as M
from reelstats.operators import splits as Sp
from reelstats.operators.ratings import rating_triples
from reelstats.sources import read_table, table_version, write_table

TRIPLES_SQL = "(SELECT DISTINCT user_id, movie_id, rating FROM movie_ratings WHERE rating IS NOT NULL)"
HASHED_SQL = f"(SELECT *, ('0x' || substr(md5('1:' || user_id || ':' || movie_id), 1, 8))::BIGINT AS h FROM {TRIPLES_SQL})"
_SPLITS_SQL = "(VALUES ('80/20', 0.8), ('70/30', 0.7)) s(split, f)"


def triples(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rating_triples(read_table(spark, tables_dir, "movie_ratings"))


# Stored hashed triples by (application, tables folder, seed).  A changed
# table has another key, so its triples are made anew.
_HASHED: dict[tuple, DataFrame] = {}


def hashed_triples(spark: SparkSession, tables_dir: str, seed: int = 1) -> DataFrame:
    """Rating triples with their split hash, stored once per application and tables folder."""
    key = (spark.sparkContext.applicationId, table_version(spark, tables_dir, "movie_ratings"), seed)
    if key not in _HASHED:
        _HASHED[key] = Sp.hashed(triples(spark, tables_dir), seed)
    return _HASHED[key]


def forget_triples() -> None:
    _HASHED.clear()


def ratings_stratified_split(spark: SparkSession, tables_dir: str, seed: int = 1, out_dir: str | None = None) -> DataFrame:
    """Train/test flags of every triple for the 80/20 and 70/30 splits; written as a table."""
    tri = hashed_triples(spark, tables_dir, seed)
    flags = tri.select("user_id", "movie_id", "rating", in_training(F.col("h"), 0.8).alias("in_train_80"),
                       in_training(F.col("h"), 0.7).alias("in_train_70"))
    return write_table(flags, "ratings_stratified_split", out_dir)


RATINGS_STRATIFIED_SPLIT_SQL = f"""
SELECT user_id, movie_id, rating, h < 0.8 * 4294967296 AS in_train_80, h < 0.7 * 4294967296 AS in_train_70 FROM {HASHED_SQL}"""


def split_sizes(spark: SparkSession, tables_dir: str, seed: int = 1) -> DataFrame:
    """Training and test counts of both splits, from one pass over the triples."""
    h = F.col("h")
    one = hashed_triples(spark, tables_dir, seed).agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(in_training(h, 0.8)).alias("t80"),
        F.count_if(in_training(h, 0.7)).alias("t70"),
    )
    rows = one.select(F.expr("stack(2, '80/20', CAST(0.8 AS DOUBLE), t80, '70/30', CAST(0.7 AS DOUBLE), t70) AS (split, fraction, n_train)"), "n")
    return rows.select("split", "fraction", "n_train", (F.col("n") - F.col("n_train")).alias("n_test"))


SPLIT_SIZES_SQL = f"""
SELECT split, CAST(f AS DOUBLE) AS fraction, count(*) FILTER (WHERE h < f * 4294967296) AS n_train,
       count(*) FILTER (WHERE h >= f * 4294967296) AS n_test FROM {HASHED_SQL}, {_SPLITS_SQL} GROUP BY split, f"""


def ratings_holdout_set(spark: SparkSession, tables_dir: str, fraction: float = 0.8, seed: int = 1,
                        out_dir: str | None = None) -> DataFrame:
    """The test set: all triples minus the training triples; written as a table."""
    return write_table(Sp.test_of(hashed_triples(spark, tables_dir, seed), fraction), "ratings_holdout_set", out_dir)


RATINGS_HOLDOUT_SET_SQL = f"""
SELECT * FROM {TRIPLES_SQL} EXCEPT
SELECT user_id, movie_id, rating FROM {HASHED_SQL} WHERE h < 0.8 * 4294967296"""


def exact_stratified_split(spark: SparkSession, tables_dir: str, seed: int = 1) -> DataFrame:
    """Exactly ceil(4n/5) of each user's n triples train, taken in split-hash order."""
    return Sp.exact_split(triples(spark, tables_dir), 4, 5, seed).select("user_id", "movie_id", "rating", "in_train")


EXACT_STRATIFIED_SPLIT_SQL = f"""
SELECT user_id, movie_id, rating,
       row_number() OVER (PARTITION BY user_id ORDER BY h, movie_id, rating)
         <= (4 * count(*) OVER (PARTITION BY user_id) + 4) // 5 AS in_train
FROM {HASHED_SQL}"""


def split_user_coverage(spark: SparkSession, tables_dir: str, seed: int = 1) -> DataFrame:
    """Per split: users, and the test users, movies and triples that have no training data."""
    tri = hashed_triples(spark, tables_dir, seed)
    flags = tri.select("user_id", "movie_id", in_training(F.col("h"), 0.8).alias("in_train_80"),
                       in_training(F.col("h"), 0.7).alias("in_train_70"))
    parts = []
    for name, col in (("80/20", "in_train_80"), ("70/30", "in_train_70")):
        tr = F.col(col)
        users = flags.groupBy("user_id").agg(F.max(tr).alias("u_tr"), F.max(~tr).alias("u_te"))
        movies = flags.groupBy("movie_id").agg(F.max(tr).alias("m_tr"))
        test = flags.where(~tr)
        # Test triples are counted per user first (with the movie flag from a size-checked
        # broadcast), so the user lookup joins one row per user on each side.
        per_user_test = test.join(movies, "movie_id").groupBy("user_id").agg(
            F.count(F.lit(1)).alias("_n"), F.count_if(~F.col("m_tr")).alias("_cold_movie")
        )
        cold = per_user_test.join(users.select("user_id", "u_tr"), "user_id").agg(
            F.sum(F.when(F.col("u_tr"), F.col("_cold_movie")).otherwise(F.col("_n"))).alias("n_test_cold")
        )
        unseen_movies = test.select("movie_id").distinct().join(movies.where(~F.col("m_tr")), "movie_id", "left_semi")
        u = users.agg(
            F.count(F.lit(1)).alias("n_users"),
            F.count_if("u_tr").alias("n_users_train"),
            F.count_if("u_te").alias("n_users_test"),
            F.count_if(F.col("u_te") & ~F.col("u_tr")).alias("n_test_users_unseen"),
        )
        parts.append(
            u.select(
                F.lit(name).alias("split"), "*",
                unseen_movies.select(F.count(F.lit(1))).scalar().alias("n_test_movies_unseen"),
                cold.scalar().alias("n_test_cold"),
            )
        )
    return parts[0].unionByName(parts[1])


SPLIT_USER_COVERAGE_SQL = f"""
WITH t AS (SELECT split, user_id, movie_id, h < f * 4294967296 AS tr FROM {HASHED_SQL}, {_SPLITS_SQL}),
u AS (SELECT split, user_id, bool_or(tr) AS u_tr, bool_or(NOT tr) AS u_te FROM t GROUP BY ALL),
m AS (SELECT split, movie_id, bool_or(tr) AS m_tr FROM t GROUP BY ALL)
SELECT split,
  (SELECT count(*) FROM u WHERE u.split = s.split) AS n_users,
  (SELECT count(*) FROM u WHERE u.split = s.split AND u_tr) AS n_users_train,
  (SELECT count(*) FROM u WHERE u.split = s.split AND u_te) AS n_users_test,
  (SELECT count(*) FROM u WHERE u.split = s.split AND u_te AND NOT u_tr) AS n_test_users_unseen,
  (SELECT count(DISTINCT t.movie_id) FROM t JOIN m USING (split, movie_id) WHERE t.split = s.split AND NOT t.tr AND NOT m_tr) AS n_test_movies_unseen,
  (SELECT count(*) FROM t JOIN m USING (split, movie_id) JOIN u USING (split, user_id)
     WHERE t.split = s.split AND NOT t.tr AND (NOT m_tr OR NOT u_tr)) AS n_test_cold
FROM {_SPLITS_SQL}"""


def cv_fold_assignment(spark: SparkSession, tables_dir: str, folds: int = 5, seed: int = 1) -> DataFrame:
    """Each 80% training triple with its cross-validation fold 0..folds-1."""
    train = Sp.train_of(hashed_triples(spark, tables_dir, seed), 0.8)
    return Sp.with_folds(train, folds, seed).select("user_id", "movie_id", "rating", "fold")


CV_FOLD_ASSIGNMENT_SQL = f"""
SELECT user_id, movie_id, rating,
       CAST(('0x' || substr(md5('fold:1:' || user_id || ':' || movie_id), 1, 8))::BIGINT % 5 AS INTEGER) AS fold
FROM {HASHED_SQL} WHERE h < 0.8 * 4294967296"""


# ------------------------------------------------------------------ model-free baselines
def item_mean_baseline_metrics(spark: SparkSession, tables_dir: str, seed: int = 1) -> DataFrame:
    """RMSE, MAE and MSE of the per-movie mean predictor on both holdouts."""
    tri = hashed_triples(spark, tables_dir, seed)
    parts = []
    for name, f in Sp.SPLITS.items():
        scored = M.item_mean_scores(Sp.train_of(tri, f), Sp.test_of(tri, f))
        parts.append(M.regression_metrics(scored).select(F.lit(name).alias("split"), "*"))
    return parts[0].unionByName(parts[1])


_SPLIT_VALUES = "(VALUES ('80/20', 0.8), ('70/30', 0.7))"
_BASELINE_SCORED_SQL = f"""(SELECT s.split, t.user_id, t.movie_id, t.rating, mm.p AS prediction
  FROM {HASHED_SQL} t CROSS JOIN {_SPLIT_VALUES} s(split, f)
  JOIN (SELECT s2.split, t2.movie_id, avg(t2.rating) AS p FROM {HASHED_SQL} t2 CROSS JOIN {_SPLIT_VALUES} s2(split, f)
        WHERE t2.h < s2.f * 4294967296 GROUP BY ALL) mm ON mm.split = s.split AND mm.movie_id = t.movie_id
  WHERE t.h >= s.f * 4294967296)"""

ITEM_MEAN_BASELINE_METRICS_SQL = f"""
SELECT split, count(*) AS n, sqrt(avg((rating - prediction) ^ 2)) AS rmse, avg(abs(rating - prediction)) AS mae,
       avg((rating - prediction) ^ 2) AS mse FROM {_BASELINE_SCORED_SQL} GROUP BY split"""


def per_user_baseline_error(spark: SparkSession, tables_dir: str, seed: int = 1) -> DataFrame:
    """Per-user RMSE and MAE of the per-movie mean predictor on the 80/20 holdout."""
    tri = hashed_triples(spark, tables_dir, seed)
    scored = M.item_mean_scores(Sp.train_of(tri, 0.8), Sp.test_of(tri, 0.8))
    return M.regression_metrics(scored, by=["user_id"]).select("user_id", "n", "rmse", "mae")


PER_USER_BASELINE_ERROR_SQL = f"""
SELECT user_id, count(*) AS n, sqrt(avg((rating - prediction) ^ 2)) AS rmse, avg(abs(rating - prediction)) AS mae
FROM {_BASELINE_SCORED_SQL} WHERE split = '80/20' GROUP BY user_id"""


def scorable_list_metrics(spark: SparkSession, tables_dir: str, k: int = 10, seed: int = 1) -> DataFrame:
    """Precision, recall and F1 at ``k`` of each user's scorable test movies, per split."""
    tri = hashed_triples(spark, tables_dir, seed)
    parts = []
    for name, f in Sp.SPLITS.items():
        m = M.coverage_ranking_metrics(Sp.test_of(tri, f), Sp.train_of(tri, f), k)
        parts.append(m.select(F.lit(name).alias("split"), "n_users", "precision", "recall", "f1"))
    return parts[0].unionByName(parts[1])


SCORABLE_LIST_METRICS_SQL = f"""
WITH t AS (SELECT s.split, user_id, movie_id, h < f * 4294967296 AS tr FROM {HASHED_SQL}, {_SPLITS_SQL}),
pu AS (SELECT split, user_id, count(DISTINCT movie_id) AS t,
        count(DISTINCT movie_id) FILTER (WHERE movie_id IN (SELECT movie_id FROM t t2 WHERE t2.split = t.split AND t2.tr)
                                         AND user_id IN (SELECT user_id FROM t t3 WHERE t3.split = t.split AND t3.tr)) AS m
       FROM t WHERE NOT tr GROUP BY ALL),
a AS (SELECT split, count(*) AS n_users, avg(least(m, 10) / 10) AS precision, avg(least(m, 10) / t) AS recall
      FROM pu WHERE m > 0 GROUP BY split)
SELECT split, n_users, precision, recall,
       CASE WHEN precision + recall = 0 THEN 0.0 ELSE 2 * precision * recall / (precision + recall) END AS f1 FROM a"""


def baseline_ranking_metrics(spark: SparkSession, tables_dir: str, k: int = 10, threshold: float = 4.0,
                             seed: int = 1) -> DataFrame:
    """Precision, recall and F1 at ``k`` with test movies ranked by their mean training rating."""
    tri = hashed_triples(spark, tables_dir, seed)
    train, test = Sp.train_of(tri, 0.8), Sp.test_of(tri, 0.8)
    means = train.groupBy("movie_id").agg(F.avg("rating").alias("score"))
    scores = test.select("user_id", "movie_id").distinct().join(means, "movie_id")
    return M.scored_ranking_metrics(test, scores, k, threshold).select("n_users", "precision", "recall", "f1")


BASELINE_RANKING_METRICS_SQL = f"""
WITH te AS (SELECT user_id, movie_id, rating FROM {HASHED_SQL} WHERE h >= 0.8 * 4294967296),
mm AS (SELECT movie_id, avg(rating) AS score FROM {HASHED_SQL} WHERE h < 0.8 * 4294967296 GROUP BY movie_id),
rel AS (SELECT user_id, movie_id, bool_or(rating >= 4) AS rel FROM te GROUP BY ALL),
nrel AS (SELECT user_id, count(*) FILTER (WHERE rel) AS n_rel FROM rel GROUP BY user_id),
c AS (SELECT rel.*, score, row_number() OVER (PARTITION BY user_id ORDER BY score DESC, movie_id) AS pos
      FROM rel JOIN mm USING (movie_id)),
h AS (SELECT user_id, count(*) FILTER (WHERE rel AND pos <= 10) AS hits FROM c GROUP BY user_id),
a AS (SELECT count(*) AS n_users, avg(hits / 10) AS precision,
             avg(CASE WHEN n_rel = 0 THEN 0.0 ELSE hits / n_rel END) AS recall FROM h JOIN nrel USING (user_id))
SELECT n_users, precision, recall,
       CASE WHEN precision + recall = 0 THEN 0.0 ELSE 2 * precision * recall / (precision + recall) END AS f1 FROM a"""
