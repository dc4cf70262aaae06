"""Vectors as whole numbers, whose distances and means are exact on any machine and in any order."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Components beyond this could take squared distances out of 64 bits.
LARGEST = 1 << 26
SLICE_ROWS = 1000


def whole_vectors(vectors: DataFrame, scale: int, keep: list[str], components: int | None = None) -> DataFrame:
    """``keep`` and ``x array<long>``: ``floor(scale * component)`` of each ``embedding``, in double precision.

    Left out are rows without a vector, with a component that is null, not finite or over ``LARGEST`` once scaled, and
    with any number of components but ``components`` (default: the commonest; the smaller of two as common).
    """
    v = F.col("embedding").cast("array<double>")
    sound = vectors.select(*keep, v.alias("v")).where(F.forall("v", lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c * scale) <= LARGEST)))
    if components is None:
        sizes = sound.where("size(v) > 0").groupBy(F.size("v").alias("n")).count().orderBy(F.desc("count"), "n").limit(1).collect()
        components = sizes[0].n if sizes else 0
    return sound.where(F.size("v") == components).select(*keep, F.transform("v", lambda c: F.floor(c * scale)).alias("x"))


def matrices(batches: Iterator[pa.RecordBatch], column: str = "x") -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Slices of a few rows, each with a list column of theirs as a matrix."""
    for batch in batches:
        for at in range(0, batch.num_rows, SLICE_ROWS):
            rows = batch.slice(at, SLICE_ROWS)
            yield rows, rows.column(column).flatten().to_numpy(zero_copy_only=False).reshape(rows.num_rows, -1)


def least_of_rows(row: np.ndarray, column: np.ndarray, value: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each row the column with the least value, the first of several, and that value; entries are in order of both."""
    starts = np.flatnonzero(np.append(True, row[1:] != row[:-1])) if len(row) else np.zeros(0, int)
    least = np.minimum.reduceat(value, starts) if len(row) else value
    at = np.flatnonzero(value == np.repeat(least, np.diff(np.append(starts, len(row)))))
    first = at[np.unique(row[at], return_index=True)[1]]
    return column[first], least


def group_means(rows: DataFrame, members: Callable[[pa.RecordBatch, np.ndarray], Iterator[tuple[np.ndarray, np.ndarray]]],
                means: np.ndarray) -> np.ndarray:
    """``means`` with each that has members replaced by the floor of their mean.

    ``members`` takes rows and their matrix, and yields vectors with the number of the group that each is in.  A task sums up
    what it reads and Spark adds the sums, so the driver gets one row per group.
    """
    groups, size = means.shape

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, count = np.zeros((groups, size), np.int64), np.zeros(groups, np.int64)
        for batch, x in matrices(batches):
            for vectors, group in members(batch, x):
                np.add.at(total, group, vectors)
                count += np.bincount(group, minlength=groups)
        used = np.flatnonzero(count)
        sums = pa.ListArray.from_arrays(np.arange(0, len(used) * size + 1, size, dtype=np.int32), total[used].ravel())
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(count[used]), sums], ["group", "n", "sums"])

    parts = rows.mapInArrow(add_up, "group long, n long, sums array<long>")
    sums = parts.groupBy("group").agg(F.sum("n").alias("n"), *(F.sum(F.col("sums")[i]).alias(f"s{i}") for i in range(size))).collect()
    means = means.copy()
    for group, n, *total in sums:
        means[group] = np.array(total, np.int64) // n
    return means
