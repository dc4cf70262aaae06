"""Packing of tokenised documents into training sequences with a controlled mixture of sources.

Each source is a queue of tokens.  A window is a run of sequences, and every window takes from
each queue its target share of tokens.  Deficit round-robin does this by granting each source
a quantum per window and carrying over what it could not spend.  Since documents may be cut
anywhere, only a fraction of a token is ever carried, and the tokens that a source has given up
to any window have a closed form: the whole part of its grants so far.  So every document finds
its windows by itself, and deficits carry across windows and partitions without a sequential pass.

When a source with a target runs dry, the others fill its share in their proportions.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelstats.llm.byte_bpe import encode_texts
from reelstats.session import scratch_path

SEQUENCE_TOKENS = 1024
WINDOW_SEQUENCES = 1024
#: Rows of a source are numbered in so many parts, so that one source may hold most rows.
QUEUE_PARTS = 4096


class Mixture:
    """How fast each group of sources drains: sources with a target share, and all others together.

    ``amount`` is the number of tokens taken from all queues; ``time`` runs in proportion to the
    tokens granted to a group of weight 1.
    """

    def __init__(self, totals: dict[str | None, int], shares: dict[str | None, float]):
        self.totals, self.shares = totals, shares
        ends = sorted({totals[g] / shares[g] for g in totals})
        self.steps, amount, time = [], 0.0, 0.0
        for end in ends:
            rate = sum(shares[g] for g in totals if totals[g] / shares[g] > time)
            self.steps.append((amount, time, rate))
            amount, time = amount + rate * (end - time), end

    def time(self, amount: Column) -> Column:
        found = F.lit(0.0)
        for at, time, rate in self.steps:
            found = F.when(amount >= at, time + (amount - at) / rate).otherwise(found)
        return found

    def drained(self, group: Column, amount: Column) -> Column:
        """The part of a group's tokens that is gone once ``amount`` tokens are taken from all queues."""
        return F.least(F.lit(1.0), self.time(amount) * self._of(group, lambda g: self.shares[g] / self.totals[g]))

    def amount(self, group: Column, part: Column) -> Column:
        """Tokens taken from all queues when ``part`` of a group's tokens is gone."""
        time = part * self._of(group, lambda g: self.totals[g] / self.shares[g])
        return reduce(Column.__add__, [F.least(time * self.shares[g], F.lit(float(self.totals[g]))) for g in self.totals])

    def _of(self, group: Column, value) -> Column:
        return reduce(lambda found, g: F.when(group.eqNullSafe(F.lit(g)), value(g)).otherwise(found), self.totals, F.lit(1.0))


def queue_positions(lengths: DataFrame) -> DataFrame:
    """``lengths`` (row, source, n) with ``at``, the tokens before each row in its source's queue."""
    parts = lengths.withColumn("part", F.pmod(F.xxhash64("row"), F.lit(QUEUE_PARTS)))
    before = Window.partitionBy("source").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = parts.groupBy("source", "part").agg(F.sum("n").alias("part_n"))
    starts = starts.select("source", "part", F.coalesce(F.sum("part_n").over(before), F.lit(0)).alias("part_at"))
    inside = Window.partitionBy("source", "part").orderBy("row").rowsBetween(Window.unboundedPreceding, -1)
    placed = parts.withColumn("inside", F.coalesce(F.sum("n").over(inside), F.lit(0)))
    return (
        placed.join(starts.withColumnRenamed("source", "s"), F.col("source").eqNullSafe(F.col("s")) & (placed.part == starts.part))
        .select("row", "source", "n", (F.col("inside") + F.col("part_at")).alias("at"))
    )


def plan_pieces(
    lengths: DataFrame,
    shares: dict[str, float] | None = None,
    sequence_tokens: int = SEQUENCE_TOKENS,
    window_sequences: int = WINDOW_SEQUENCES,
) -> DataFrame:
    """Where each token of each row goes: ``row, start, length, sequence_id, offset``.

    ``lengths`` has ``row`` (unique), ``source`` and ``n`` (tokens, at least 1).  ``shares`` gives
    named sources their part of every window, below 1 in all; the other sources divide the rest in
    proportion to their tokens.  Each window's last sequence may be short; all others are full.
    """
    spark = lengths.sparkSession
    size = float(sequence_tokens * window_sequences)
    shares = dict(shares or {})
    named = F.col("source").isin(*shares) if shares else F.lit(False)
    group = F.when(named, F.col("source"))
    queues = lengths.groupBy("source").agg(F.sum("n").alias("source_n"))
    totals = {g: int(n) for g, n in queues.groupBy(group.alias("g")).agg(F.sum("source_n")).collect()}
    if not totals:
        return spark.createDataFrame([], "row long, start long, length long, sequence_id long, offset long")
    mixture = Mixture(totals, {g: shares.get(g, max(1e-9, 1 - sum(shares.values()))) for g in totals})
    last_window = int(sum(totals.values()) // size)

    def given(window: Column) -> Column:
        """Tokens that the row's source has given before a window begins."""
        part = mixture.drained(F.col("group"), window * size)
        return F.when(window > last_window, F.col("source_n")).otherwise(F.floor(part * F.col("source_n")))

    def near(token: Column) -> Column:
        return F.floor(mixture.amount(F.col("group"), token / F.col("source_n")) / size)

    sizes = queues.withColumnRenamed("source", "s")
    rows = queue_positions(lengths).join(sizes, F.col("source").eqNullSafe(F.col("s"))).withColumn("group", group)
    # Rounding may move a cut by a token, so the windows on either side are tried too.
    first, last = F.greatest(F.lit(0), near(F.col("at")) - 1), F.least(F.lit(last_window), near(F.col("at") + F.col("n")) + 1)
    cut = rows.withColumn("window", F.explode(F.sequence(first, last))).withColumns(
        {"from": F.greatest("at", given(F.col("window"))), "to": F.least(F.col("at") + F.col("n"), given(F.col("window") + 1))}
    )
    turn = Window.partitionBy("window").orderBy(F.col("to") / F.col("source_n"), "source", "from")
    placed = cut.where(F.col("to") > F.col("from")).withColumn(
        "place", F.sum(F.col("to") - F.col("from")).over(turn.rowsBetween(Window.unboundedPreceding, 0)) - (F.col("to") - F.col("from"))
    )
    length = F.col("to") - F.col("from")
    number = F.explode(F.sequence(F.floor(F.col("place") / sequence_tokens), F.floor((F.col("place") + length - 1) / sequence_tokens)))
    begin = F.greatest("place", F.col("number") * sequence_tokens)
    end = F.least(F.col("place") + length, (F.col("number") + 1) * sequence_tokens)
    return placed.withColumn("number", number).select(
        "row",
        (F.col("from") - F.col("at") + begin - F.col("place")).alias("start"),
        (end - begin).alias("length"),
        (F.shiftleft(F.col("window").cast("long"), 24) + F.col("number")).alias("sequence_id"),
        (begin - F.col("number") * sequence_tokens).alias("offset"),
    )


def pack_documents(docs: DataFrame, rank_file: str, shares: dict[str, float] | None = None) -> DataFrame:
    """Every piece of every document with its place: ``doc_id, start, length, ids_crc32, doc_tokens, sequence_id, offset``.

    A document is its text's ids, then id 0.  A null or empty text is that one id, a null source
    is a source, and repeated rows are packed as often as they stand there.  ``ids_crc32``
    is the checksum of the piece's ids as little-endian 32-bit numbers.
    """
    spark = docs.sparkSession
    path = scratch_path(spark, "token-ids")
    encode_texts(docs, rank_file, keep=["doc_id", "source"], end_id=0).withColumn("row", F.monotonically_increasing_id()).write.parquet(path)
    stored = spark.read.parquet(path)
    pieces = plan_pieces(stored.select("row", "source", F.size("token_ids").cast("long").alias("n")), shares)
    by_row = pieces.groupBy("row").agg(F.collect_list(F.struct("start", "length", "sequence_id", "offset")).alias("pieces"))
    return stored.select("row", "doc_id", "token_ids").join(by_row, "row").mapInArrow(
        _with_checksums,
        "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long",
    )


def _with_checksums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ids, pieces = batch.column("token_ids"), batch.column("pieces")
        sizes = np.diff(pieces.offsets.to_numpy())
        flat = {f.name: c.to_numpy() for f, c in zip(pieces.type.value_type, pieces.flatten().flatten(), strict=True)}
        offsets = ids.offsets.to_numpy()
        values = ids.values.to_numpy().astype("<u4", copy=False)
        first = np.repeat(offsets[:-1], sizes) + flat["start"]
        sums = [zlib.crc32(values[a:b]) for a, b in zip(first, first + flat["length"], strict=True)]
        yield pa.RecordBatch.from_pydict(
            {
                "doc_id": np.repeat(batch.column("doc_id").to_numpy(zero_copy_only=False), sizes),
                "start": flat["start"],
                "length": flat["length"],
                "ids_crc32": np.array(sums, np.int64),
                "doc_tokens": np.repeat(np.diff(offsets), sizes).astype(np.int64),
                "sequence_id": flat["sequence_id"],
                "offset": flat["offset"],
            }
        )
