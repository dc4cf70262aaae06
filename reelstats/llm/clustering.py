"""Exact k-means clusters, most distances of which are never computed.

Vectors are turned to their principal axes.  Stored are the few leading coordinates and the length of what is left, from which
follows a lower bound of the distance to any centroid: the leading parts' distance plus the squared difference of the two remaining
lengths.  Only centroids whose bound does not exceed the distance of a likely one are compared, in whole numbers.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelstats.llm.integer_vectors import group_means, least_of_rows, matrices, whole_vectors
from reelstats.session import scratch_path

#: Rounding in double precision moves a bound by far less than this part of the squared lengths.
SLACK = 1e-9


def leading_axes(sample: np.ndarray, axes: int) -> np.ndarray:
    """The directions in which the vectors of ``sample`` differ most, as columns."""
    spread = sample - sample.mean(axis=0)
    return np.linalg.eigh(spread.T @ spread)[1][:, ::-1][:, :axes]


def rotated(x: np.ndarray, axes: np.ndarray) -> np.ndarray:
    """Coordinates of each row along ``axes``, then the length of what they leave out."""
    lead = x @ axes
    return np.column_stack([lead, np.linalg.norm(x - lead @ axes.T, axis=1)])


def nearest_centroids(x: np.ndarray, turned: np.ndarray, centroids: np.ndarray, axes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest centroid to each row of ``x``, the first of several, and its squared distance; ``turned`` is ``rotated(x, axes)``."""
    others = rotated(centroids.astype(float), axes)
    # The last column holds lengths, so the same formula serves for both terms of the bound.
    bound = sum((turned[:, None, i] - others[None, :, i]) ** 2 for i in range(turned.shape[1]))
    likely = ((x - centroids[bound.argmin(axis=1)]) ** 2).sum(axis=1)
    slack = SLACK * (1 + (turned**2).sum(axis=1)[:, None] + (others**2).sum(axis=1))
    row, number = np.nonzero(bound <= likely[:, None] + slack)
    return least_of_rows(row, number, ((x[row] - centroids[number]) ** 2).sum(axis=1))


def cluster_vectors(
    vectors: DataFrame,
    clusters: int = 40,
    rounds: int = 5,
    components: int = 64,
    scale: int = 256,
    seed: int = 2,
    axes: int = 12,
    sample_vectors: int = 5000,
) -> DataFrame:
    """``vec_id, cluster, distance, cluster_inertia, inertia, centroid_sha256`` of each row of ``vectors`` (vec_id, embedding).

    Vectors are whole numbers (see ``whole_vectors``, which also says which are left out).  Centroids start as the vectors whose
    ids have the smallest hashes with ``seed`` (equal ids by components, null ones last) and take on their members' means for ``rounds``
    rounds; one without members stays.  The ``axes`` come from about ``sample_vectors`` vectors chosen by hash; they change
    the time taken but never the result.
    """
    spark = vectors.sparkSession
    rows = whole_vectors(vectors, scale, ["vec_id"], components)
    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")).cast("binary"), 256)
    first = rows.orderBy(order.asc_nulls_last(), "x").limit(clusters).collect()
    centroids = np.array([r.x for r in first], np.int64)
    if not first:
        return spark.createDataFrame(
            [], "vec_id long, cluster int, distance long, cluster_inertia long, inertia long, centroid_sha256 string"
        )
    part = min(1.0, sample_vectors / rows.count()) * 1_000_000
    sample = rows.where(F.pmod(F.xxhash64("vec_id"), F.lit(1_000_000)) < part).limit(2 * sample_vectors).collect()
    basis = leading_axes(np.array([r.x for r in sample or first], float), axes)

    def turn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, x in matrices(batches):
            found = rotated(x.astype(float), basis)
            made = pa.ListArray.from_arrays(np.arange(0, found.size + 1, found.shape[1], dtype=np.int32), found.ravel())
            yield pa.RecordBatch.from_arrays([*batch.columns, made], [*batch.schema.names, "turned"])

    path = scratch_path(spark, "rotated-vectors")
    vec_id = f"vec_id {rows.schema['vec_id'].dataType.simpleString()}"
    rows.mapInArrow(turn, f"{vec_id}, x array<long>, turned array<double>").write.parquet(path)
    stored = spark.read.parquet(path)

    def nearest(batch: pa.RecordBatch, x: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        turned = batch.column("turned").flatten().to_numpy().reshape(len(x), -1)
        return nearest_centroids(x, turned, centroids, basis)

    for _ in range(rounds):
        def members(batch: pa.RecordBatch, x: np.ndarray, centroids: np.ndarray = centroids) -> Iterator[tuple[np.ndarray, np.ndarray]]:
            yield x, nearest(batch, x, centroids)[0]

        centroids = group_means(stored, members, centroids)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, x in matrices(batches):
            number, distance = nearest(batch, x, centroids)
            made = [pa.array(number.astype(np.int32)), pa.array(distance)]
            yield pa.RecordBatch.from_arrays([batch.column("vec_id"), *made], ["vec_id", "cluster", "distance"])

    found = stored.mapInArrow(assign, f"{vec_id}, cluster int, distance long").checkpoint()
    inertia = dict(map(tuple, found.groupBy("cluster").agg(F.sum("distance")).collect()))
    digests = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids.tolist()]
    facts = [(c, inertia[c], sum(inertia.values()), digests[c]) for c in sorted(inertia)]
    facts = spark.createDataFrame(facts, "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return found.join(F.broadcast(facts), "cluster").select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")
