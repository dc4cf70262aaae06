"""Running numpy code over a text column, one bounded slice of rows at a time."""

from __future__ import annotations

import ctypes
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import types as T

SLICE_BYTES = 1 << 20

#: The table or model that a worker keeps between tasks.
_KEPT: dict[tuple, object] = {}


def kept_between_tasks(key: tuple, build: Callable[[], object]) -> object:
    """What ``build`` makes, kept until another operator's task or a different ``key`` comes; workers live on, so only one is."""
    if key not in _KEPT:
        _KEPT.clear()
        _KEPT[key] = build()
    return _KEPT[key]


def tidy_worker(operator: str) -> None:
    """Gives back memory that no task needs: other operators' tables, and what the allocators hold free."""
    if any(key[0] != operator for key in _KEPT):
        _KEPT.clear()
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)
    if trim:
        trim(0)


def text_slices(batch: pa.RecordBatch, text_column: str, max_bytes: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Consecutive slices whose texts hold at most ``max_bytes`` in all; a longer text is alone in its slice."""
    sizes = pc.fill_null(pc.binary_length(batch.column(text_column)), 0).to_numpy(zero_copy_only=False)
    ends = np.cumsum(sizes, dtype=np.int64)
    start = 0
    while start < batch.num_rows:
        before = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, before + max_bytes, "right")))
        yield batch.slice(start, stop - start)
        start = stop


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts in one array, and where each text starts (one more entry ends the last).

    A null text is an empty one.
    """
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    if data is None or bounds[-1] == bounds[0]:
        return np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    return np.frombuffer(data, np.uint8)[bounds[0] : bounds[-1]], bounds - bounds[0]


def append_columns(
    df: DataFrame,
    text_column: str,
    fields: list[T.StructField],
    compute: Callable[[pa.Array], list],
    keep: list[str] | None = None,
) -> DataFrame:
    """``df`` with the columns that ``compute`` derives from a slice of texts.

    ``keep`` names the input columns to return (default: all).  An input column with the name
    of a new one is replaced.  Rows are neither dropped nor added nor shuffled.
    """
    new = {f.name for f in fields}
    kept = [c for c in (df.columns if keep is None else keep) if c not in new]
    types = [pa_type(f.dataType) for f in fields]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tidy_worker(compute.__module__)
        for batch in batches:
            for part in text_slices(batch, text_column):
                made = [pa.array(v, t) if not isinstance(v, pa.Array) else v.cast(t)
                        for v, t in zip(compute(part.column(text_column)), types, strict=True)]
                yield pa.RecordBatch.from_arrays([part.column(c) for c in kept] + made, kept + [f.name for f in fields])
        tidy_worker(compute.__module__)

    needed = list(dict.fromkeys([*kept, text_column]))
    schema = T.StructType([df.schema[c] for c in kept] + fields)
    return df.select(*needed).mapInArrow(run, schema)


def pa_type(kind: T.DataType) -> pa.DataType:
    from pyspark.sql.pandas.types import to_arrow_type

    return to_arrow_type(kind)
