"""Ratings exploration jobs against their SQL statements, plus edge cases on small rows."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from reelstats.operators import ratings as R
from reelstats.plans import rating_stats as P
from tests.oracle import assert_same, duckdb_result

CASES = [
    (P.item_rating_stats, P.ITEM_RATING_STATS_SQL),
    (P.user_rating_counts, P.USER_RATING_COUNTS_SQL),
    (P.rating_distribution, P.RATING_DISTRIBUTION_SQL),
    (P.user_rating_bias, P.USER_RATING_BIAS_SQL),
    (P.user_influence, P.USER_INFLUENCE_SQL),
    (P.ratings_insight_report, P.RATINGS_INSIGHT_REPORT_SQL),
    (P.user_activity_distribution, P.USER_ACTIVITY_DISTRIBUTION_SQL),
    (P.item_popularity_distribution, P.ITEM_POPULARITY_DISTRIBUTION_SQL),
    (P.ratings_sparsity_summary, P.RATINGS_SPARSITY_SUMMARY_SQL),
    (P.user_top_ratings, P.USER_TOP_RATINGS_SQL),
    (P.repeated_rating_pairs, P.REPEATED_RATING_PAIRS_SQL),
    (P.ratings_latest_per_pair, P.RATINGS_LATEST_PER_PAIR_SQL),
    (P.user_genre_affinity, P.USER_GENRE_AFFINITY_SQL),
    (P.rating_time_profile, P.RATING_TIME_PROFILE_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd_dir"])
def test_matches_sql(spark, request, which, job, sql):
    tables = request.getfixturevalue(which)
    assert_same(job(spark, tables), duckdb_result(tables, sql))


def _ratings(spark, rows):
    return spark.createDataFrame(
        rows, "movie_id long, rating double, user_id long, rated_at timestamp_ntz, ingested_at timestamp_ntz"
    )


def test_latest_per_pair_rules(spark):
    # Made-up ratings of one user covering the tie-break rules.
    t = dt.datetime
    rows = [
        (1, 3.0, 7, t(2020, 1, 1), t(2020, 1, 2)),
        (1, 5.0, 7, None, t(2021, 1, 1)),  # a null time is older than any time
        (1, 3.0, 7, t(2020, 1, 1), t(2020, 1, 2)),  # exact repeat counts once
        (2, 2.0, 7, t(2020, 1, 1), t(2020, 1, 2)),
        (2, 4.0, 7, t(2020, 1, 1), t(2020, 1, 2)),  # same times: higher rating wins
        (3, None, 7, t(2020, 1, 1), t(2020, 1, 2)),  # null rating ignored
    ]
    out = {(r.user_id, r.movie_id): r for r in R.latest_per_pair(_ratings(spark, rows)).collect()}
    assert set(out) == {(7, 1), (7, 2)}
    assert out[(7, 1)].rating == 3.0 and out[(7, 1)].n_versions == 2
    assert out[(7, 2)].rating == 4.0 and out[(7, 2)].n_versions == 2
    again = R.latest_per_pair(_ratings(spark, rows + rows)).collect()
    assert sorted(map(tuple, again)) == sorted(map(tuple, out.values()))


def test_distribution_share_sums_to_one(spark, sf0001):
    total = P.rating_distribution(spark, sf0001).agg(F.sum("share")).first()[0]
    assert abs(total - 1.0) < 1e-12
