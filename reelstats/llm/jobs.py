"""The operators of this package applied to a folder of tables, each as ``(spark, tables_dir) -> DataFrame``."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelstats.llm import (
    byte_bpe,
    clustering,
    language,
    near_duplicates,
    packing,
    quality,
    repetition,
    shared_passages,
    token_totals,
    vector_codes,
    vector_search,
    web_archive,
)
from reelstats.llm.tokenizer import RANK_FILE, rank_path
from reelstats.session import scratch_path
from reelstats.sources.tables import read_table

#: Documents that score less count as poor.
GOOD_QUALITY = 0.3


def document_encodings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token counts and digests of every document's encoding and decoding."""
    return byte_bpe.encoding_digests(read_table(spark, tables_dir, "documents"), rank_path())


def document_token_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents and tokens by source, language and tokenizer, from a fresh ledger."""
    docs = read_table(spark, tables_dir, "documents")
    return token_totals.load_documents(docs, scratch_path(spark, "token-totals"), rank_path(), RANK_FILE)


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents packed into sequences of 1024 tokens, sources mixed alike in every window."""
    return packing.pack_documents(read_table(spark, tables_dir, "documents"), rank_path())


def held_out(remainder: int, parts: int) -> Column:
    """Marks a fixed part of the documents, which a model must not learn from."""
    return F.crc32(F.col("doc_id").cast("string")) % parts == remainder


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, learned from three quarters of them."""
    docs = read_table(spark, tables_dir, "documents")
    learned = language.learn_languages(docs.where(~held_out(2, 4)))
    found = language.predict_languages(docs, learned, keep=["doc_id"])
    return found.select("doc_id", held_out(2, 4).alias("held_out"), "lang_pred", "score", "bits")


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A quality score for every document, learned from the labels of four fifths of them."""
    docs, labels = (read_table(spark, tables_dir, t) for t in ("documents", "labels"))
    model = quality.fit_quality_model(docs, labels.where(~held_out(0, 5)))
    scored = quality.score_quality(docs, model, keep=["doc_id"])
    good = (F.col("score") >= GOOD_QUALITY).cast("int").alias("predicted")
    return scored.select("doc_id", held_out(0, 5).alias("held_out"), "score", good)


def document_repetition(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Repetition counts of every document, and whether it passes the rules."""
    docs = read_table(spark, tables_dir, "documents")
    return repetition.repetition_verdict(repetition.repetition_counts(docs, keep=["doc_id"]))


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every page written to a web archive and read back."""
    return web_archive.archive_round_trip(read_table(spark, tables_dir, "pages"))


def nearest_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten nearest embeddings to each one whose id is divisible by 100."""
    vectors = read_table(spark, tables_dir, "embeddings")
    return vector_search.nearest_vectors(vectors, vectors.where(F.col("vec_id") % 100 == 0))


def duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The group of near duplicates that each document belongs to."""
    return near_duplicates.duplicate_classes(read_table(spark, tables_dir, "documents"))


def embedding_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every embedding compressed to four bytes, with the squared error of its code."""
    return vector_codes.encode_vectors(read_table(spark, tables_dir, "embeddings"))


def embedding_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The cluster of every embedding of 64 components, among 40."""
    return clustering.cluster_vectors(read_table(spark, tables_dir, "embeddings"))


def documents_without_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of every document stand earlier in the corpus, and a digest of what is left."""
    left = shared_passages.remove_repeated_passages(read_table(spark, tables_dir, "documents"))
    return left.select("doc_id", "n_words", "n_removed", F.sha2(F.col("kept").cast("binary"), 256).alias("kept_sha256"))
