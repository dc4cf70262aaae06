"""Vectors compressed to one byte for each of a few parts: the nearest entry of that part's codebook.

Parts and entries go through a Walsh-Hadamard transform, which keeps squared distances but for a factor.  Their coefficients
are compared from the slowest sign changes to the fastest, a band at a time, and an entry is dropped as soon as what it has
gathered exceeds the distance of one already measured.  All of it is whole numbers, so the codes are exact.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelstats.llm.integer_vectors import group_means, least_of_rows, matrices, whole_vectors
from reelstats.session import checkpoint_root

BAND = 4


def _butterflies(x: np.ndarray) -> np.ndarray:
    size, step = x.shape[1], 1
    while step < size:
        a, b = np.moveaxis(x.reshape(len(x), -1, 2, step), 2, 0)
        x, step = np.stack([a + b, a - b], axis=2).reshape(len(x), size), 2 * step
    return x


@lru_cache(maxsize=4)
def sequency_order(size: int) -> np.ndarray:
    """The transform's coefficients by how often their sign pattern changes."""
    signs = _butterflies(np.eye(size, dtype=np.int64))
    return np.argsort((signs[1:] != signs[:-1]).sum(axis=0), kind="stable")


def spectra(x: np.ndarray) -> np.ndarray:
    """The Walsh-Hadamard transform of each row, padded with zeros to a power of two, in sequency order."""
    size = 1 << (x.shape[1] - 1).bit_length()
    return _butterflies(np.pad(x, ((0, 0), (0, size - x.shape[1]))))[:, sequency_order(size)]


def nearest_entries(parts: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest of ``entries`` to each of ``parts``, the first of several, and its squared distance; both are spectra."""
    gathered = sum((parts[:, None, i] - entries[None, :, i]) ** 2 for i in range(min(BAND, parts.shape[1])))
    bound = ((parts - entries[gathered.argmin(axis=1)]) ** 2).sum(axis=1)
    part, entry = np.nonzero(gathered <= bound[:, None])
    far = gathered[part, entry]
    for at in range(BAND, parts.shape[1], BAND):
        far = far + ((parts[part, at : at + BAND] - entries[entry, at : at + BAND]) ** 2).sum(axis=1)
        left = far <= bound[part]
        part, entry, far = part[left], entry[left], far[left]
    found, far = least_of_rows(part, entry, far)
    return found, far // parts.shape[1]


def encode_vectors(vectors: DataFrame, parts: int = 4, entries: int = 256, rounds: int = 4, scale: int = 1024) -> DataFrame:
    """``vec_id, code, error, label_error, codebooks_sha256`` of each row of ``vectors`` (vec_id, embedding, label).

    Vectors are whole numbers (see ``whole_vectors``, which also says which are left out), cut into equal parts; the last is
    filled up with zeros if need be.  Each codebook starts as the parts of the vectors with the smallest ids (equal ids by
    components, null ones last) and takes on its members' means for ``rounds`` rounds.  ``code`` has two hex digits for each part,
    ``error`` is the squared distance to the entries, and ``label_error`` its sum over the label, null being one.
    """
    spark = vectors.sparkSession
    checkpoint_root(spark)
    rows = whole_vectors(vectors, scale, ["vec_id", "label"])
    first = np.array([r.x for r in rows.orderBy(F.asc_nulls_last("vec_id"), "x").limit(entries).collect()], np.int64)
    if not len(first):
        return spark.createDataFrame([], "vec_id long, code string, error long, label_error long, codebooks_sha256 string")
    size = -(-first.shape[1] // parts)

    def cut(x: np.ndarray) -> np.ndarray:
        return np.pad(x, ((0, 0), (0, parts * size - x.shape[1]))).reshape(len(x), parts, size)

    books = cut(first).transpose(1, 0, 2)

    def assigned(x: np.ndarray, books: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        for pieces, book in zip(cut(x).transpose(1, 0, 2), books, strict=True):
            yield pieces, *nearest_entries(spectra(pieces), spectra(book))

    for _ in range(rounds):
        def members(batch: pa.RecordBatch, x: np.ndarray, books: np.ndarray = books) -> Iterator[tuple[np.ndarray, np.ndarray]]:
            for i, (pieces, entry, _) in enumerate(assigned(x, books)):
                yield pieces, entry + i * books.shape[1]

        books = group_means(rows, members, books.reshape(-1, size)).reshape(books.shape)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, x in matrices(batches):
            _, codes, errors = zip(*assigned(x, books), strict=True)
            digits = ["".join(f"{c:02x}" for c in code) for code in np.stack(codes, axis=1).tolist()]
            made = [pa.array(digits, pa.string()), pa.array(sum(errors))]
            yield pa.RecordBatch.from_arrays([batch.column("vec_id"), batch.column("label"), *made], ["vec_id", "label", "code", "error"])

    schema = f"vec_id {rows.schema['vec_id'].dataType.simpleString()}, label {rows.schema['label'].dataType.simpleString()}, code string, error long"
    coded = rows.mapInArrow(encode, schema).checkpoint()
    of_label = coded.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error"))
    digest = hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
    return coded.join(of_label, F.col("label").eqNullSafe(F.col("of"))).select(
        "vec_id", "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256")
    )
