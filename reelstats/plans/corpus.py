"""Word frequency jobs over the text corpus (``corpus_lines`` and ``corpus_works``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelstats.operators import words as Wd
from reelstats.operators.common import ranked, top_k
from reelstats.session import checkpoint_root
from reelstats.sources import read_table, write_table

# Default search terms of the term-count jobs, in their listed order.
DEFAULT_TERMS = ["Shakespeare", "What", "The", "Lord", "Library", "GUTENBERG", "WILLIAM", "COLLEGE", "WORLD"]

# Normalised words of a line in DuckDB.  Java lower-cases a word-final capital sigma to the
# final form and DuckDB does not, so that one case is rewritten first.
NORMALIZED_WORDS_SQL = r"""list_filter(regexp_split_to_array(lower(regexp_replace(
    regexp_replace(line, '[^\p{L}\p{N}_\t-\r\x{1C}-\x{1F}\x{85}\p{Z}]', '', 'g'),
    '(\p{L})Σ([^\p{L}]|$)', '\1ς\2', 'g')), '[\t-\r\x{1C}-\x{1F}\x{85}\p{Z}]+'), lambda w: w <> '')"""
CLEAN_TOKENS_SQL = f"(SELECT line_id, work_id, unnest({NORMALIZED_WORDS_SQL}) AS word FROM corpus_lines)"


def _lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "corpus_lines")


def corpus_tokens(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """The normalised token stream, one row per word occurrence with its position in the line."""
    toks = Wd.normalized_tokens(_lines(spark, tables_dir), keep=["line_id", "work_id"])
    return write_table(toks.select("line_id", "work_id", "pos", "word"), "corpus_tokens", out_dir)


CORPUS_TOKENS_SQL = f"""
SELECT line_id, work_id, CAST(generate_subscripts(w, 1) AS INTEGER) AS pos, unnest(w) AS word
FROM (SELECT line_id, work_id, {NORMALIZED_WORDS_SQL} AS w FROM corpus_lines)"""


def raw_word_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count of every raw space-separated token, empty token included."""
    return Wd.raw_word_counts(_lines(spark, tables_dir))


RAW_WORD_COUNTS_SQL = "SELECT word, count(*) AS n FROM (SELECT unnest(string_split(line, ' ')) AS word FROM corpus_lines) GROUP BY word"


def clean_word_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count of every normalised word over the whole corpus."""
    return Wd.clean_word_counts(_lines(spark, tables_dir))


CLEAN_WORD_COUNTS_SQL = f"SELECT word, count(*) AS n FROM {CLEAN_TOKENS_SQL} GROUP BY word"


def corpus_term_count_job(spark: SparkSession, tables_dir: str, terms: list[str] | None = None,
                          out_dir: str | None = None) -> DataFrame:
    """Occurrences of listed terms as exact raw tokens (case and punctuation kept); written."""
    t = Wd.term_table(spark, DEFAULT_TERMS if terms is None else terms)
    return write_table(Wd.raw_term_counts(_lines(spark, tables_dir), t), "corpus_term_counts", out_dir)


_TERMS_VALUES = ", ".join(f"('{t}')" for t in DEFAULT_TERMS)
CORPUS_TERM_COUNT_SQL = f"""
SELECT word AS term, count(*) AS n FROM (SELECT unnest(string_split(line, ' ')) AS word FROM corpus_lines)
WHERE word IN (SELECT t FROM (VALUES {_TERMS_VALUES}) v(t)) GROUP BY word"""


def normalized_term_counts(spark: SparkSession, tables_dir: str, terms: list[str] | None = None) -> DataFrame:
    """Occurrences of listed terms ignoring case and punctuation."""
    t = Wd.term_table(spark, DEFAULT_TERMS if terms is None else terms)
    return Wd.normalized_term_counts(_lines(spark, tables_dir), t)


NORMALIZED_TERM_COUNTS_SQL = f"""
SELECT word AS term, count(*) AS n FROM {CLEAN_TOKENS_SQL}
WHERE word IN (SELECT lower(t) FROM (VALUES {_TERMS_VALUES}) v(t)) GROUP BY word"""


def corpus_word_frequency_job(spark: SparkSession, tables_dir: str, k: int = 10, out_dir: str | None = None) -> DataFrame:
    """The ``k`` most and ``k`` least frequent normalised words; both lists written as one table."""
    counts = Wd.clean_word_counts(_lines(spark, tables_dir)).cache()
    try:
        return write_table(Wd.top_and_bottom(counts, k), "corpus_word_frequency", out_dir)
    finally:
        counts.unpersist()


CORPUS_WORD_FREQUENCY_SQL = f"""
WITH c AS (SELECT word, count(*) AS n FROM {CLEAN_TOKENS_SQL} GROUP BY word)
SELECT * FROM (SELECT 'top' AS list, CAST(row_number() OVER (ORDER BY n DESC, word) AS INTEGER) AS pos, word, n
               FROM c ORDER BY n DESC, word LIMIT 10)
UNION ALL
SELECT * FROM (SELECT 'bottom', CAST(row_number() OVER (ORDER BY n, word) AS INTEGER), word, n FROM c ORDER BY n, word LIMIT 10)"""


def word_counts_by_work(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Normalised word counts of each work."""
    toks = _lines(spark, tables_dir).select("work_id", F.explode(Wd.normalized_words("line")).alias("word"))
    return Wd.word_counts(toks, ["work_id"])


WORD_COUNTS_BY_WORK_SQL = f"SELECT work_id, word, count(*) AS n FROM {CLEAN_TOKENS_SQL} GROUP BY work_id, word"


def top_words_by_work(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` most frequent normalised words of each work, with the work's title."""
    counts = word_counts_by_work(spark, tables_dir)
    top = Wd.top_words_per_group(counts, "work_id", k)
    titles = read_table(spark, tables_dir, "corpus_works").groupBy("work_id").agg(F.min("title").alias("title"))
    return top.join(titles, "work_id", "left").select("work_id", "pos", "word", "n", "title")


TOP_WORDS_BY_WORK_SQL = f"""
WITH c AS (SELECT work_id, word, count(*) AS n FROM {CLEAN_TOKENS_SQL} GROUP BY work_id, word),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY work_id ORDER BY n DESC, word) AS INTEGER) AS pos FROM c)
SELECT r.work_id, pos, word, n, t.title FROM r
LEFT JOIN (SELECT work_id, min(title) AS title FROM corpus_works GROUP BY work_id) t USING (work_id) WHERE pos <= 10"""


def work_keywords(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` words that set each work apart: frequent in it, yet in few other works of its language.

    Works of unknown language are compared with each other.  A word scores its count in the work times
    the logarithm of how many works there are for each one that has it.
    """
    checkpoint_root(spark)
    works = read_table(spark, tables_dir, "corpus_works").groupBy("work_id").agg(
        F.min("title").alias("title"), F.min("language").alias("language")
    )
    counts = word_counts_by_work(spark, tables_dir).join(works, "work_id", "left").checkpoint()
    spread = counts.groupBy("language", "word").agg(F.count("*").alias("n_works"))
    sizes = counts.select("language", "work_id").distinct().groupBy("language").agg(F.count("*").alias("works"))
    scored = (
        counts.alias("c")
        .join(spread.alias("s"), F.expr("c.language <=> s.language and c.word = s.word"))
        .join(sizes.alias("g"), F.expr("c.language <=> g.language"))
        .select("work_id", "c.word", "n", "n_works", F.round(F.col("n") * F.ln(F.col("works") / F.col("n_works")), 6).alias("score"), "title")
        .where("score > 0")
    )
    return ranked(scored, ["work_id"], [F.desc("score"), F.asc("word")], k).select(
        "work_id", "pos", "word", "n", "n_works", "score", "title"
    )


WORK_KEYWORDS_SQL = f"""
WITH c AS (SELECT work_id, word, count(*) AS n FROM {CLEAN_TOKENS_SQL} GROUP BY work_id, word),
k AS (SELECT work_id, min(title) AS title, min(language) AS language FROM corpus_works GROUP BY work_id),
t AS (SELECT c.*, title, language FROM c LEFT JOIN k USING (work_id)),
g AS (SELECT language, count(*) AS works FROM (SELECT DISTINCT language, work_id FROM t) GROUP BY language),
s AS (SELECT t.*, count(*) OVER (PARTITION BY t.language, word) AS n_works, works
      FROM t JOIN g ON t.language IS NOT DISTINCT FROM g.language),
r AS (SELECT work_id, word, n, n_works, round(n * ln(works / n_works), 6) AS score, title FROM s)
SELECT work_id, CAST(row_number() OVER (PARTITION BY work_id ORDER BY score DESC, word) AS INTEGER) AS pos, word, n, n_works, score, title
FROM r WHERE score > 0 QUALIFY pos <= 10"""


def corpus_phrases(spark: SparkSession, tables_dir: str, k: int = 10, out_dir: str | None = None) -> DataFrame:
    """The ``k`` two-word phrases of each language that stand together far more often than their words would by chance.

    A phrase that occurs n times scores n times the logarithm of how many times that is what its words' own counts, as first and as second
    word, suggest.  Works of unknown language form one group.
    """
    checkpoint_root(spark)
    works = read_table(spark, tables_dir, "corpus_works").groupBy("work_id").agg(F.min("language").alias("language"))
    pairs = F.explode(F.expr("transform(sequence(2, size(words)), i -> struct(words[i - 2] AS word1, words[i - 1] AS word2))"))
    lines = _lines(spark, tables_dir).select("work_id", Wd.normalized_words("line").alias("words")).where("size(words) > 1")
    # Summed up per work first, so that the languages are looked up for few rows.
    per_work = lines.select("work_id", pairs.alias("p")).groupBy("work_id", "p.word1", "p.word2").agg(F.count("*").alias("n"))
    phrases = per_work.join(works, "work_id", "left").groupBy("language", "word1", "word2").agg(F.sum("n").alias("n")).checkpoint()
    scored = phrases.alias("p")
    for name, by in (("n1", ["language", "word1"]), ("n2", ["language", "word2"]), ("total", ["language"])):
        same = " and ".join(f"p.{c} <=> {name}.{c}" for c in by)
        scored = scored.join(phrases.groupBy(*by).agg(F.sum("n").alias(name)).alias(name), F.expr(same))
    n = F.col("p.n")
    score = F.round(n * F.ln(n * F.col("total.total") / (F.col("n1.n1").cast("double") * F.col("n2.n2"))), 6)
    scored = scored.select("p.language", "p.word1", "p.word2", "p.n", score.alias("score")).where("score > 0")
    best = ranked(scored, ["language"], [F.desc("score"), F.asc("word1"), F.asc("word2")], k)
    return write_table(best.select("language", "pos", "word1", "word2", "n", "score"), "corpus_phrases", out_dir)


CORPUS_PHRASES_SQL = f"""
WITH k AS (SELECT work_id, min(language) AS language FROM corpus_works GROUP BY work_id),
w AS (SELECT language, {NORMALIZED_WORDS_SQL} AS w FROM corpus_lines LEFT JOIN k USING (work_id)),
p AS (SELECT language, unnest(w[:-2]) AS word1, unnest(w[2:]) AS word2 FROM w WHERE len(w) > 1),
c AS (SELECT language, word1, word2, count(*) AS n FROM p GROUP BY ALL),
s AS (SELECT *, round(n * ln(n * sum(n) OVER (PARTITION BY language) / (sum(n) OVER (PARTITION BY language, word1)
      * sum(n) OVER (PARTITION BY language, word2))), 6) AS score FROM c)
SELECT language, CAST(row_number() OVER (PARTITION BY language ORDER BY score DESC, word1, word2) AS INTEGER) AS pos, word1, word2, n, score
FROM s WHERE score > 0 QUALIFY pos <= 10"""


def corpus_vocabulary_size_approx(spark: SparkSession, tables_dir: str, rsd: float = 0.01) -> DataFrame:
    """Exact token count and a HyperLogLog++ estimate of the number of distinct words.

    The sketch has a fixed size per task, so no shuffle of words is needed; ``rsd`` is the
    relative standard deviation of the estimate.
    """
    toks = _lines(spark, tables_dir).select(F.explode(Wd.normalized_words("line")).alias("word"))
    return toks.agg(
        F.count(F.lit(1)).alias("n_tokens"), F.approx_count_distinct("word", rsd).alias("n_distinct")
    )


def top_words_approx(spark: SparkSession, tables_dir: str, k: int = 100) -> DataFrame:
    """The ``k`` most frequent normalised words with their counts.

    Counts come from a partial-then-final aggregate, so they are exact (zero count error);
    a heavy word is summed inside each map task, and the final top-k keeps only ``k`` rows
    per partition before the merge.
    """
    counts = Wd.clean_word_counts(_lines(spark, tables_dir))
    return top_k(counts, [F.desc("n"), F.asc("word")], k).select("pos", "word", F.col("n").alias("n_est"))


TOP_WORDS_APPROX_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY n DESC, word) AS INTEGER) AS pos, word, n AS n_est
FROM (SELECT word, count(*) AS n FROM {CLEAN_TOKENS_SQL} GROUP BY word) ORDER BY n DESC, word LIMIT 100"""
