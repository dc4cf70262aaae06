"""Word and term counting over a DataFrame of text lines.

Lines are exploded into tokens inside the JVM and counted with a partial-then-final
aggregate, so the hottest word ('the') is pre-summed in every map task and the shuffle
carries at most one row per distinct word per task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelstats.functions.text import normalized_words, raw_tokens
from reelstats.operators.common import ranked, top_k


def tokens(lines: DataFrame, words: Column, keep: list[str] | None = None) -> DataFrame:
    """One row per token with its 1-based position in the line, plus the ``keep`` columns."""
    keep = keep or []
    return lines.select(*keep, F.posexplode(words).alias("_p", "word")).select(
        *keep, (F.col("_p") + 1).cast("int").alias("pos"), "word"
    )


def normalized_tokens(lines: DataFrame, text: str = "line", keep: list[str] | None = None) -> DataFrame:
    return tokens(lines, normalized_words(text), keep)


def word_counts(tok: DataFrame, by: list[str] | None = None) -> DataFrame:
    by = by or []
    return tok.groupBy(*by, "word").agg(F.count(F.lit(1)).alias("n"))


def raw_word_counts(lines: DataFrame, text: str = "line") -> DataFrame:
    return word_counts(lines.select(F.explode(raw_tokens(text)).alias("word")))


def clean_word_counts(lines: DataFrame, text: str = "line") -> DataFrame:
    return word_counts(lines.select(F.explode(normalized_words(text)).alias("word")))


def term_table(spark, terms: list[str]) -> DataFrame:
    return spark.createDataFrame([(t,) for t in dict.fromkeys(terms)], "term string")


def raw_term_counts(lines: DataFrame, terms: DataFrame, text: str = "line") -> DataFrame:
    """Occurrences of each listed term as an exact raw token; absent terms give no row.

    The term list is a small table matched with a semi join before counting, so only
    matching tokens reach the shuffle.
    """
    toks = lines.select(F.explode(raw_tokens(text)).alias("term"))
    hits = toks.join(terms.select("term").distinct(), "term", "left_semi")
    return hits.groupBy("term").agg(F.count(F.lit(1)).alias("n"))


def normalized_term_counts(lines: DataFrame, terms: DataFrame, text: str = "line") -> DataFrame:
    """Occurrences of each term, with terms and text normalised alike.

    A term that normalises to nothing or to several words cannot match a single token and
    gives no row; spellings that normalise to the same word give one row.
    """
    norm = terms.select(normalized_words("term").alias("_w")).where(F.size("_w") == 1)
    wanted = norm.select(F.col("_w")[0].alias("term")).distinct()
    toks = lines.select(F.explode(normalized_words(text)).alias("term"))
    hits = toks.join(wanted, "term", "left_semi")
    return hits.groupBy("term").agg(F.count(F.lit(1)).alias("n"))


def top_and_bottom(counts: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` most and ``k`` least frequent words, ties by ascending word."""
    top = top_k(counts, [F.desc("n"), F.asc("word")], k).select(F.lit("top").alias("list"), "pos", "word", "n")
    bottom = top_k(counts, [F.asc("n"), F.asc("word")], k).select(F.lit("bottom").alias("list"), "pos", "word", "n")
    return top.unionByName(bottom)


def top_words_per_group(counts: DataFrame, by: str, k: int = 10) -> DataFrame:
    return ranked(counts, [by], [F.desc("n"), F.asc("word")], k)
