"""Approximate nearest neighbours with balanced posting lists.

A sample of the vectors is halved again and again, which gives centroids of regions with equally
many vectors.  Every vector is posted to its nearest centroid, and one near a boundary also to the
other centroids about as close.  A query searches only the lists whose centroids are not much
farther than the nearest.  Neighbours scatter over more lists as a table grows, so the number of lists
searched grows with the square root of their number.

Near centroids are found by walking a graph that links each centroid with those around it, held in memory by every
worker.  A walk measures the distance to a small part of many centroids, so lists stay short as tables grow.

Distances are Euclidean, computed in double precision from the original vectors.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelstats.session import checkpoint_root

#: A list with more vectors is divided into blocks that are searched apart.
BLOCK_VECTORS = 20_000
#: So many vectors at a time walk the graph of centroids.
SLICE_VECTORS = 250
#: Each centroid is linked with so many of its nearest, and with all that have it among theirs.
LINKS = 16
#: A walk keeps the nearest centroids it has met, at least so many, and goes on from so many of them at a time.
LEAST_KEPT = 48
STEPS = 8


def nearest_centroids(centroids: np.ndarray, vectors: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``width`` nearest centroids of each vector and their distances, nearest first."""
    squares = (centroids**2).sum(1) - 2 * (vectors @ centroids.T) + (vectors**2).sum(1)[:, None]
    far = np.sqrt(np.maximum(squares, 0))
    if width >= len(centroids):
        near = np.argsort(far, axis=1, kind="stable")
        return near, np.take_along_axis(far, near, 1)
    near = np.sort(np.argpartition(far, width - 1, axis=1)[:, :width], axis=1)
    far = np.take_along_axis(far, near, 1)
    order = np.argsort(far, axis=1, kind="stable")
    return np.take_along_axis(near, order, 1), np.take_along_axis(far, order, 1)


class CentroidGraph(NamedTuple):
    """Centroids and their links: those of centroid ``i`` lead to ``ends[bounds[i]:bounds[i + 1]]``."""

    centroids: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    def walk(self, vectors: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
        """About the ``width`` nearest centroids of each vector and their distances, nearest first.

        All vectors start from the same few centroids, spread over all regions, and go on from the nearest ones met until
        the links of all that are kept have been followed.  With as many as there are centroids, all are found.
        """
        n = len(self.centroids)
        width = min(width, n)
        kept = min(n, max(LEAST_KEPT, width + width // 2))
        start = np.arange(0, n, math.isqrt(n))
        seen = np.zeros((len(vectors), n), bool)
        seen[:, start] = True
        near, far = nearest_centroids(self.centroids[start], vectors, len(start))
        near, followed = start[near], np.zeros(near.shape, bool)
        while True:
            open_ = ~followed & np.isfinite(far)
            row, place = np.nonzero(open_ & (np.cumsum(open_, axis=1) <= STEPS))
            if not len(row):
                return near[:, :width], far[:, :width]
            followed[row, place] = True
            at = near[row, place]
            links = self.bounds[at + 1] - self.bounds[at]
            link = np.arange(links.sum()) + np.repeat(self.bounds[at] - np.cumsum(links) + links, links)
            met = np.unique(np.repeat(row, links) * n + self.ends[link])
            row, met = np.divmod(met[~seen.ravel()[met]], n)
            seen[row, met] = True
            count = np.bincount(row, minlength=len(vectors))
            place = np.arange(len(row)) - np.repeat(np.cumsum(count) - count, count)
            more, distance = np.zeros((len(vectors), count.max()), int), np.full((len(vectors), count.max()), np.inf)
            more[row, place] = met
            distance[row, place] = np.sqrt(((self.centroids[met] - vectors[row]) ** 2).sum(axis=1))
            far, near = np.hstack([far, distance]), np.hstack([near, more])
            followed = np.hstack([followed, np.zeros(more.shape, bool)])
            order = np.argsort(far, axis=1, kind="stable")[:, :kept]
            near, far, followed = (np.take_along_axis(x, order, 1) for x in (near, far, followed))


def link_centroids(centroids: np.ndarray) -> CentroidGraph:
    """Links near centroids both ways, and each with the next in order, so that every one can be reached."""
    n = len(centroids)
    one, other = [np.arange(n - 1)], [np.arange(1, n)]
    for at in range(0, n, SLICE_VECTORS):
        near, _ = nearest_centroids(centroids, centroids[at : at + SLICE_VECTORS], min(n, LINKS + 1))
        one.append(np.repeat(np.arange(at, at + len(near)), near.shape[1]))
        other.append(near.ravel())
    one, other = np.concatenate(one), np.concatenate(other)
    begins, ends = np.divmod(np.unique(np.concatenate([one * n + other, other * n + one])), n)
    begins, ends = begins[begins != ends], ends[begins != ends]
    return CentroidGraph(centroids, ends, np.searchsorted(begins, np.arange(n + 1)))


def balanced_centroids(sample: np.ndarray, size: int) -> np.ndarray:
    """Means of the sample's parts, halved along their widest direction until each has at most ``size`` vectors."""
    parts, means = [sample], []
    while parts:
        part = parts.pop()
        if len(part) <= size or (part == part[0]).all():
            means.append(part.mean(axis=0))
            continue
        spread = part - part.mean(axis=0)
        axis = spread[np.argmax((spread**2).sum(1))]
        for _ in range(5):
            axis = spread.T @ (spread @ axis)
            axis /= np.linalg.norm(axis) or 1.0
        order = np.argsort(spread @ axis, kind="stable")
        parts += [part[order[len(part) // 2 :]], part[order[: len(part) // 2]]]
    return np.array(means)


def usable_vectors(vectors: DataFrame, size: int | None = None) -> DataFrame:
    """``vec_id, v array<double>`` without null or zero vectors, odd components, and lengths other than ``size`` (default: the commonest)."""
    v = F.col("embedding").cast("array<double>")
    sound = vectors.select("vec_id", v.alias("v")).where(
        F.forall("v", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists("v", lambda x: x != 0)
    )
    if size is not None:
        return sound.where(F.size("v") == size)
    sizes = sound.groupBy(F.size("v").alias("n")).count().orderBy(F.desc("count"), "n").limit(1).collect()
    return sound.where(F.size("v") == (sizes[0].n if sizes else 0))


def nearest_vectors(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 10,
    sample_vectors: int = 20_000,
    list_vectors: int = 400,
    max_lists: int = 16_384,
    copies: int = 4,
    boundary: float = 1.10,
    probes: int = 32,
    reach: float = 1.25,
    spread: float = 4.0,
) -> DataFrame:
    """The ``k`` nearest of ``vectors`` to each of ``queries``: ``query_id, rank, vec_id, score``.

    Both have ``vec_id`` and ``embedding``; a query is not its own neighbour.  ``score`` is the distance, ties go to
    the smaller ``vec_id``.  Unusable vectors (see ``usable_vectors``) take no part.

    Centroids come from about ``sample_vectors`` vectors chosen by hash, or eight for each list if that is more.  There are
    at most ``max_lists`` lists, of about ``list_vectors`` each up to there.  A vector is posted to up to ``copies`` lists within ``boundary`` times the distance of its nearest
    centroid.  A query searches lists within ``reach`` times that distance: up to ``probes``, or ``spread`` times the square
    root of the number of lists if that is more.  It goes on to farther ones while those hold fewer than ``k`` others.
    """
    spark = vectors.sparkSession
    checkpoint_root(spark)
    sound = usable_vectors(vectors)
    total = sound.count()
    lists = min(max_lists, max(1, total // list_vectors))
    share = min(1.0, max(sample_vectors, 8 * lists) / max(total, 1))
    part = F.pmod(F.xxhash64("vec_id"), F.lit(1_000_000_000)) < 1_000_000_000 * share
    sample = sound.where(part).toPandas().sort_values("vec_id") if total else None
    if sample is None or sample.empty:
        sample = sound.limit(1).toPandas()
    if sample.empty:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    sampled = np.stack(sample.v)
    centroids = balanced_centroids(sampled, -(-len(sampled) // lists))
    shared = spark.sparkContext.broadcast(link_centroids(centroids))
    probes = max(probes, math.ceil(spread * math.sqrt(len(centroids))))

    def slices(batches: Iterator[pd.DataFrame]) -> Iterator[tuple[pd.DataFrame, np.ndarray]]:
        for batch in batches:
            for at in range(0, len(batch), SLICE_VECTORS):
                rows = batch.iloc[at : at + SLICE_VECTORS]
                yield rows, np.stack(rows.v)

    def post(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows, v in slices(batches):
            ids, far = shared.value.walk(v, copies)
            row, place = np.nonzero(far <= far[:, :1] * boundary)
            yield pd.DataFrame({"vec_id": rows.vec_id.to_numpy()[row], "v": rows.v.to_numpy()[row], "list": ids[row, place], "place": place})

    posted = sound.mapInPandas(post, "vec_id long, v array<double>, list int, place int").checkpoint()
    sizes = posted.groupBy("list").agg(F.count("*").alias("n"), F.sum((F.col("place") == 0).cast("long")).alias("own"))
    sizes = sizes.withColumn("blocks", F.ceil(F.col("n") / BLOCK_VECTORS).cast("int")).checkpoint()
    own, parts = np.zeros(len(centroids), int), np.zeros(len(centroids), int)
    for r in sizes.collect():
        own[r.list], parts[r.list] = r.own, r.blocks

    def probe(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows, v in slices(batches):
            ids, far = shared.value.walk(v, probes)
            if own[ids].sum(axis=1).min() <= k:
                ids, far = shared.value.walk(v, len(own))
            # Enough of the nearest lists that their own vectors, which no other list counts, are over k.
            held = np.cumsum(own[ids], axis=1) - own[ids]
            row, place = np.nonzero((held <= k) | ((far <= far[:, :1] * reach) & (np.arange(ids.shape[1]) < probes)))
            searched = ids[row, place]
            times = parts[searched]
            block = np.arange(times.sum()) - np.repeat(np.cumsum(times) - times, times)
            row, searched = np.repeat(row, times), np.repeat(searched, times)
            yield pd.DataFrame({"list": searched, "block": block, "query_id": rows.vec_id.to_numpy()[row], "v": rows.v.to_numpy()[row]})

    probed = usable_vectors(queries, sampled.shape[1]).mapInPandas(probe, "list int, block int, query_id long, v array<double>")
    blocks = posted.join(sizes.select("list", "blocks"), "list").select(
        "list", F.pmod(F.xxhash64("vec_id"), F.col("blocks")).cast("int").alias("block"), "vec_id", "v"
    )

    def search(queries: pd.DataFrame, held: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(queries) and len(held):
            ids, rows = held.vec_id.to_numpy(), np.stack(held.v)
            for query, v in zip(queries.query_id, queries.v, strict=True):
                far = np.sqrt(((rows - v) ** 2).sum(axis=1))
                far[ids == query] = np.inf
                cut = np.partition(far, min(k, len(far)) - 1)[min(k, len(far)) - 1]
                near = np.flatnonzero((far <= cut) & np.isfinite(far))
                near = near[np.lexsort((ids[near], far[near]))][:k]
                found.append((np.full(len(near), query), ids[near], far[near]))
        columns = [np.concatenate(c) for c in zip(*found, strict=True)] or [[], [], []]
        return pd.DataFrame(dict(zip(("query_id", "vec_id", "score"), columns, strict=True)))

    pairs = probed.groupBy("list", "block").cogroup(blocks.groupBy("list", "block")).applyInPandas(
        search, "query_id long, vec_id long, score double"
    )
    order = Window.partitionBy("query_id").orderBy("score", "vec_id")
    return (
        pairs.groupBy("query_id", "vec_id").agg(F.min("score").alias("score"))
        .withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
        .select("query_id", "rank", "vec_id", "score")
    )
