"""Vector codes and clusters equal those of a plain search that measures every distance."""

from __future__ import annotations

import hashlib
from collections import defaultdict

import numpy as np
import pytest

from reelstats.llm import clustering, integer_vectors, vector_codes


def digest(numbers) -> str:
    return hashlib.sha256(",".join(map(str, np.ravel(numbers).tolist())).encode()).hexdigest()


def plain_nearest(x, centroids):
    far = ((x[:, None] - centroids[None]) ** 2).sum(2)
    return far.argmin(1), far.min(1)


def plain_means(x, group, centroids):
    return np.array([x[group == i].sum(0) // (group == i).sum() if (group == i).any() else c for i, c in enumerate(centroids)])


@pytest.fixture(scope="module")
def rows(spark):
    """Made-up vectors near a few centres, many of them equal, and rows that no operator can use."""
    pick = np.random.default_rng(3)
    x = np.round(pick.normal(size=(700, 64)) * 0.1 + pick.integers(-2, 3, (700, 1)), 1)
    good = [(i * 3, v.tolist(), i % 5 or None) for i, v in enumerate(np.concatenate([x, x[:40]]))]
    odd = [(1, None, 1), (2, [None] * 64, 1), (4, [float("nan")] * 64, 1), (5, [float("inf")] * 64, None), (7, [1.0] * 63, 2), (8, [], 2)]
    df = spark.createDataFrame([*good, *odd], "vec_id long, embedding array<double>, label int").repartition(3)
    return good, df


def test_codes_match_a_plain_search(rows):
    good, df = rows
    x = np.floor(np.array([v for _, v, _ in good]) * 1024).astype(np.int64).reshape(len(good), 4, 16).transpose(1, 0, 2)
    books = x[:, :50]
    for _ in range(4):
        books = np.array([plain_means(p, plain_nearest(p, b)[0], b) for p, b in zip(x, books)])
    codes, errors = zip(*(plain_nearest(p, b) for p, b in zip(x, books)))
    of_label = defaultdict(int)
    for (_, _, label), error in zip(good, sum(errors).tolist()):
        of_label[label] += error
    want = [
        (i, "".join(f"{c:02x}" for c in code), error, of_label[label], digest(books))
        for (i, _, label), code, error in zip(good, np.transpose(codes).tolist(), sum(errors).tolist())
    ]
    assert sorted(map(tuple, vector_codes.encode_vectors(df, entries=50).collect())) == want


def test_clusters_match_a_plain_search(rows):
    good, df = rows
    x = np.floor(np.array([v for _, v, _ in good]) * 256).astype(np.int64)
    order = sorted(range(len(good)), key=lambda n: hashlib.sha256(f"2:{good[n][0]}".encode()).hexdigest())
    centroids = x[order[:40]]
    for _ in range(5):
        centroids = plain_means(x, plain_nearest(x, centroids)[0], centroids)
    cluster, far = plain_nearest(x, centroids)
    want = [
        (i, c, d, int(far[cluster == c].sum()), int(far.sum()), digest(centroids[c]))
        for (i, _, _), c, d in zip(good, cluster.tolist(), far.tolist())
    ]
    assert sorted(map(tuple, clustering.cluster_vectors(df).collect())) == want


def test_tables_with_few_or_no_usable_vectors(rows):
    _, df = rows
    for make in (vector_codes.encode_vectors, clustering.cluster_vectors):
        assert make(df.limit(0)).count() == 0
        assert make(df.where("vec_id in (1, 2, 4)")).count() == 0
        assert make(df.where("vec_id in (0, 3)")).count() == 2


def test_transform_keeps_distances_and_orders_by_sign_changes():
    x = np.random.default_rng(5).integers(-1000, 1000, (20, 13))
    turned = vector_codes.spectra(x)
    assert turned.shape == (20, 16)
    assert (((turned[:, None] - turned) ** 2).sum(2) == 16 * ((x[:, None] - x) ** 2).sum(2)).all()
    signs = vector_codes.spectra(np.eye(16, dtype=np.int64))
    assert (signs[1:] != signs[:-1]).sum(0).tolist() == list(range(16))


def test_largest_vectors_stay_exact():
    top = integer_vectors.LARGEST
    x = np.array([[top] * 64, [-top] * 64, [top - 1] * 64])
    axes = clustering.leading_axes(x.astype(float), 2)
    found, far = clustering.nearest_centroids(x, clustering.rotated(x.astype(float), axes), x[[0, 2]], axes)
    assert found.tolist() == [0, 1, 1] and far.tolist() == [0, 64 * (2 * top - 1) ** 2, 0]
