"""Token totals by source, language and tokenizer version, kept up to date by signed changes.

Totals are sums, so nothing is ever recounted: a new text adds its tokens, a deleted one takes
them away, and a revised one does both.  Each batch of changes is summed to one row per group
and appended to a ledger.  A batch that is committed again, say after a lost acknowledgement,
leaves the totals as they are.
"""

from __future__ import annotations

import time
import uuid

import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reelstats.llm.texts import append_columns
from reelstats.llm.tokenizer import encode, load_encoding
from reelstats.session import checkpoint_root

GROUP = ["source", "lang", "tokenizer"]


def count_tokens(df: DataFrame, rank_file: str, text_column: str = "text", keep: list[str] | None = None) -> DataFrame:
    """Adds ``n_tokens long``, the number of ids of each whole text (null or empty: 0).

    An input column called ``n_tokens`` is replaced.
    """

    def compute(texts: pa.Array) -> list:
        encoding = load_encoding(rank_file)
        return [[len(encode(encoding, t or "")) for t in texts.to_pylist()]]

    return append_columns(df, text_column, [T.StructField("n_tokens", T.LongType())], compute, keep)


def inserts(counts: DataFrame) -> DataFrame:
    """Changes that add every row of ``counts`` (source, lang, tokenizer, n_tokens)."""
    return counts.select(*GROUP, F.lit(1).alias("sign"), F.col("n_tokens").cast("long").alias("n_tokens"))


def deletes(counts: DataFrame) -> DataFrame:
    """Changes that take away every row of ``counts``, which holds the counts as they were added."""
    return inserts(counts).withColumn("sign", F.lit(-1))


def revisions(before: DataFrame, after: DataFrame) -> DataFrame:
    """Changes that replace the rows of ``before`` by those of ``after``; any column may differ."""
    return deletes(before).unionByName(inserts(after))


def commit_batch(changes: DataFrame, ledger: str, batch_id: str) -> None:
    """Appends the summed ``changes`` of a batch to the ``ledger`` folder.

    The first complete attempt of a batch that changes anything counts, whatever later attempts hold.  A group whose
    changes cancel out adds nothing.  Null sources and languages are groups of their own, and
    null counts add no tokens.
    """
    checkpoint_root(changes.sparkSession)
    sums = (
        changes.groupBy(*GROUP)
        .agg(F.sum("sign").alias("documents"), F.coalesce(F.sum(F.col("sign") * F.col("n_tokens")), F.lit(0)).alias("tokens"))
        .where("documents != 0 or tokens != 0")
        .checkpoint()
    )
    # Attempts sort by time, and the random part keeps two of the same moment apart.
    name = f"{time.time_ns():020d}-{uuid.uuid4().hex}"
    attempt = sums.withColumns({"batch_id": F.lit(batch_id), "attempt": F.lit(name), "attempt_rows": F.lit(sums.count())})
    attempt.write.mode("append").parquet(ledger)


def totals(spark: SparkSession, ledger: str) -> DataFrame:
    """Documents and tokens of each group after all committed batches; a group without documents is left out."""
    try:
        rows = spark.read.parquet(ledger)
    except AnalysisException as error:
        if error.getCondition() not in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            raise
        return spark.createDataFrame([], "source string, lang string, tokenizer string, documents long, tokens long")
    complete = rows.groupBy("batch_id", "attempt", "attempt_rows").count().where("count = attempt_rows")
    counted = complete.groupBy("batch_id").agg(F.min("attempt").alias("attempt"))
    return (
        rows.join(counted, ["batch_id", "attempt"], "left_semi")
        .groupBy(*GROUP)
        .agg(F.sum("documents").alias("documents"), F.sum("tokens").alias("tokens"))
        .where("documents != 0")
    )


def load_documents(docs: DataFrame, ledger: str, rank_file: str, tokenizer: str) -> DataFrame:
    """Totals of a document table: provisional at once, exact when its texts are encoded.

    The first batch adds every document with a guess of a token for each four bytes, so that
    capacity can be planned early.  The second revises each guess to the exact count.
    """
    named = docs.withColumns({"tokenizer": F.lit(tokenizer), "guess": F.ceil(F.coalesce(F.octet_length("text"), F.lit(0)) / 4)})
    commit_batch(inserts(named.withColumn("n_tokens", F.col("guess"))), ledger, "arrival")
    checkpoint_root(docs.sparkSession)
    exact = count_tokens(named, rank_file, keep=[*GROUP, "guess"]).checkpoint()
    commit_batch(revisions(exact.withColumn("n_tokens", F.col("guess")), exact), ledger, "exact counts")
    return totals(docs.sparkSession, ledger)
