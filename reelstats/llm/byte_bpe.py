"""Byte-level BPE encoding of text columns and decoding back to bytes.

Texts are encoded with tiktoken and a local rank file.  A long text is cut where the split
pattern has a boundary whatever surrounds it, so its ids equal those of the whole text while
memory and time stay in proportion to its length.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reelstats.llm.texts import append_columns
from reelstats.llm.tokenizer import encode, load_encoding

TOKEN_IDS = T.StructField("token_ids", T.ArrayType(T.IntegerType(), False))


def encode_texts(
    df: DataFrame, rank_file: str, text_column: str = "text", keep: list[str] | None = None, end_id: int | None = None
) -> DataFrame:
    """Adds ``token_ids array<int>``: the ids of each whole text, then ``end_id`` if given.

    A null or empty text has no ids of its own.  ``keep`` names the columns to return besides
    (default: all); an input column called ``token_ids`` is replaced.
    """
    ending = [] if end_id is None else [end_id]

    def compute(texts: pa.Array) -> list:
        encoding = load_encoding(rank_file)
        ids = [encode(encoding, t or "") + ending for t in texts.to_pylist()]
        offsets = np.zeros(len(ids) + 1, np.int32)
        np.cumsum([len(i) for i in ids], out=offsets[1:])
        flat = np.fromiter(chain.from_iterable(ids), np.int32, offsets[-1])
        return [pa.ListArray.from_arrays(pa.array(offsets), pa.array(flat))]

    return append_columns(df, text_column, [TOKEN_IDS], compute, keep)


def decode_ids(df: DataFrame, rank_file: str, ids_column: str = "token_ids") -> DataFrame:
    """Adds ``decoded binary``: the raw bytes that the ids stand for (null ids: none).

    Bytes, not text, since any cut between ids may fall inside a character.  An input column
    called ``decoded`` is replaced.
    """
    kept = [c for c in df.columns if c != "decoded"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = load_encoding(rank_file)
        for batch in batches:
            decoded = pa.array([encoding.decode_bytes(i.values.tolist() if i.is_valid else []) for i in batch.column(ids_column)],
                               pa.binary())
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in kept), decoded], [*kept, "decoded"])

    schema = T.StructType([*(df.schema[c] for c in kept), T.StructField("decoded", T.BinaryType())])
    return df.mapInArrow(run, schema)


def encoding_digests(docs: DataFrame, rank_file: str) -> DataFrame:
    """One row per document: how many ids its text has, and SHA-256 digests of the ids and of their decoding.

    The ids are hashed as decimal numbers joined by single spaces.  Equal digests across two
    runs or tokenizer files show that a corpus is encoded alike.
    """
    decoded = decode_ids(encode_texts(docs, rank_file, keep=["doc_id"]), rank_file)
    return decoded.select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), " ").cast("binary"), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
