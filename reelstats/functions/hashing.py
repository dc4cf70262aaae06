"""Seeded, partitioning-independent hashes used to split ratings.

A rating triple's split hash is the first 8 hex digits of the lower-case hex MD5 of the
UTF-8 text ``seed:user_id:movie_id`` read as an unsigned 32-bit number.  It depends only
on the row's key, so a split is the same on any cluster, partitioning or rerun, the
70% training set lies inside the 80% one, and the test set needs no anti join: it is the
negated filter.  The same formula is easy to reproduce in other engines (``1:11:21`` gives
136358854).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

HASH_SPACE = 2**32


def _md5_prefix(*parts: Column) -> Column:
    text = F.concat_ws(":", *parts)
    return F.conv(F.substring(F.md5(text), 1, 8), 16, 10).cast("bigint")


def split_hash(user_id: Column | str, movie_id: Column | str, seed: int = 1) -> Column:
    """Unsigned 32-bit split hash of ``seed:user_id:movie_id``."""
    u = F.col(user_id) if isinstance(user_id, str) else user_id
    m = F.col(movie_id) if isinstance(movie_id, str) else movie_id
    return _md5_prefix(F.lit(str(seed)), u.cast("string"), m.cast("string"))


def in_training(h: Column, fraction: float) -> Column:
    """True when a split hash falls in the training share ``fraction`` of the hash space."""
    return h < F.lit(float(fraction) * HASH_SPACE)


def fold_of(user_id: Column | str, movie_id: Column | str, folds: int = 5, seed: int = 1) -> Column:
    """Cross-validation fold 0..folds-1 from a hash salted differently from the split.

    Triples of the same user and movie always share a fold; the fold does not depend on
    the rating value or on partitioning.
    """
    u = F.col(user_id) if isinstance(user_id, str) else user_id
    m = F.col(movie_id) if isinstance(movie_id, str) else movie_id
    h = _md5_prefix(F.lit("fold"), F.lit(str(seed)), u.cast("string"), m.cast("string"))
    return F.pmod(h, F.lit(folds)).cast("int")
