"""From raw documents to packed training sequences, in stages that each write their result.

Every stage takes ``(spark, docs, tables_dir)``; all but the last return the columns of ``docs``.
A stage reads what the one before it wrote, so a failed run can resume from there.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelstats.llm import language, near_duplicates, packing, quality
from reelstats.llm.jobs import GOOD_QUALITY
from reelstats.llm.tokenizer import rank_path
from reelstats.session import scratch_path
from reelstats.sources.tables import read_table


def _aside(docs: DataFrame) -> DataFrame:
    """``docs`` as text and one column of all else, so that no name can clash with those a stage adds."""
    return docs.select("text", F.struct(*(c for c in docs.columns if c != "text")).alias("row"))


def _restored(rows: DataFrame, docs: DataFrame) -> DataFrame:
    return rows.select(*("text" if c == "text" else F.col(f"row.{c}").alias(c) for c in docs.columns))


def identify_language(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keeps the documents in a language that others are labelled with; text without letters or of random ones goes."""
    known = language.learn_languages(docs)
    found = language.predict_languages(_aside(docs), known, keep=["text", "row"])
    return _restored(found.where(language.fits_language()), docs)


def keep_good(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keeps the documents that the quality model, learned from the ``labels`` table, does not find poor."""
    model = quality.fit_quality_model(docs, read_table(spark, tables_dir, "labels"))
    return _restored(quality.score_quality(_aside(docs), model, keep=["text", "row"]).where(F.col("score") >= GOOD_QUALITY), docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keeps one row of each group of near duplicates: the one with the smallest id, if any has one.

    Ids may repeat or be null, so groups are found by a key of each row, stored as it must not change between reads.
    """
    path = scratch_path(spark, "keyed-documents")
    _aside(docs).withColumn("key", F.monotonically_increasing_id()).write.parquet(path)
    keyed = spark.read.parquet(path)
    classes = near_duplicates.duplicate_classes(keyed.select(F.col("key").alias("doc_id"), "text"))
    classes = classes.select(F.col("doc_id").alias("key"), "class_id").checkpoint()
    ids = keyed.select("key", F.col("row.doc_id").alias("doc_id"))
    first = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "key"))
    kept = classes.join(ids, "key").groupBy("class_id").agg(first.alias("first")).select("first.key")
    return _restored(keyed.join(classes.join(kept, "key", "left_anti").select("key"), "key", "left_anti"), docs)


def pack(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The place of every piece of every document in the training sequences."""
    return packing.pack_documents(docs, rank_path())


STAGES = [
    ("language", identify_language),
    ("quality", keep_good),
    ("near duplicates", drop_near_duplicates),
    ("packing", pack),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Takes the ``documents`` table through all stages and returns what the last one wrote."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        path = scratch_path(spark, name.replace(" ", "-"))
        # Small row groups, as each task holds one in memory.
        stage(spark, docs, tables_dir).write.option("parquet.block.size", 16 << 20).parquet(path)
        docs = spark.read.parquet(path)
    return docs
