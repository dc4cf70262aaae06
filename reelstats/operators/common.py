"""Small planning helpers shared by the operators."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelstats.session import checkpoint_root


def ranked(df: DataFrame, partition_by: list[str], order_by: list, k: int | None, pos: str = "pos") -> DataFrame:
    """Adds a 1-based ``pos`` per partition in the given order, keeping the first ``k``.

    With ``row_number() <= k`` Spark inserts a partial group limit before the shuffle, so
    each map task sends at most ``k`` rows per key: hot keys do not pile up in one task.
    """
    w = Window.partitionBy(*partition_by).orderBy(*order_by)
    out = df.withColumn(pos, F.row_number().over(w))
    if k is not None:
        out = out.where(F.col(pos) <= k)
    return out


def top_k(df: DataFrame, order_by: list, k: int, pos: str = "pos") -> DataFrame:
    """The first ``k`` rows of ``df`` in order, numbered from 1.

    ``orderBy().limit()`` runs as a per-partition top-k followed by a merge of at most
    ``k`` rows per partition; the numbering then runs over those ``k`` rows only.
    """
    head = df.orderBy(*order_by).limit(k)
    return head.withColumn(pos, F.row_number().over(Window.orderBy(*order_by)))


def dense_index(df: DataFrame, col: str, index_col: str = "idx") -> DataFrame:
    """Distinct values of ``col`` numbered 0..n-1 without a single-partition sort.

    Each partition numbers its own rows from ``monotonically_increasing_id`` (partition
    index in the upper bits, row number in the lower 33); the per-partition counts (one row
    per partition, so bounded) give each partition an offset.  The numbering is made
    stable with a reliable checkpoint, since a recomputation could order rows differently.
    """
    checkpoint_root(df.sparkSession)
    ids = df.select(col).where(F.col(col).isNotNull()).distinct()
    ids = ids.select(col, F.monotonically_increasing_id().alias("_m")).checkpoint()
    parts = ids.select(F.shiftright("_m", 33).alias("_p"), F.col("_m").bitwiseAND((1 << 33) - 1).alias("_r"), col)
    counts = parts.groupBy("_p").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        "_p",
        F.coalesce(
            F.sum("_n").over(Window.orderBy("_p").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
        ).alias("_off"),
    )
    return parts.join(F.broadcast(offsets), "_p").select(col, (F.col("_off") + F.col("_r")).alias(index_col))
