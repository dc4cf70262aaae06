"""Corpus jobs against their SQL statements, plus tokeniser cases on hand-made lines."""

from __future__ import annotations

import pytest

from reelstats.operators import words as Wd
from reelstats.plans import corpus as P
from tests.oracle import assert_same, duckdb_result

CASES = [
    (P.corpus_tokens, P.CORPUS_TOKENS_SQL),
    (P.raw_word_counts, P.RAW_WORD_COUNTS_SQL),
    (P.clean_word_counts, P.CLEAN_WORD_COUNTS_SQL),
    (P.corpus_term_count_job, P.CORPUS_TERM_COUNT_SQL),
    (P.normalized_term_counts, P.NORMALIZED_TERM_COUNTS_SQL),
    (P.corpus_word_frequency_job, P.CORPUS_WORD_FREQUENCY_SQL),
    (P.word_counts_by_work, P.WORD_COUNTS_BY_WORK_SQL),
    (P.top_words_by_work, P.TOP_WORDS_BY_WORK_SQL),
    (P.work_keywords, P.WORK_KEYWORDS_SQL),
    (P.corpus_phrases, P.CORPUS_PHRASES_SQL),
    (P.top_words_approx, P.TOP_WORDS_APPROX_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd_dir"])
def test_matches_sql(spark, request, which, job, sql):
    tables = request.getfixturevalue(which)
    assert_same(job(spark, tables), duckdb_result(tables, sql))


def _lines(spark, texts):
    return spark.createDataFrame([(i + 1, 1, i + 1, t) for i, t in enumerate(texts)],
                                 "line_id long, work_id long, line_no long, line string")


def test_normalisation_cases(spark):
    # Made-up text lines with punctuation, accents, Greek and unusual white space.
    texts = ["Lord, don't  well-known\tsnake_case", "Größe ÉTÉ ΟΔΟΣ", "", "  ", "x y\u0085z"]
    got = [(r.line_id, r.pos, r.word) for r in Wd.normalized_tokens(_lines(spark, texts), keep=["line_id"]).collect()]
    assert got == [(1, 1, "lord"), (1, 2, "dont"), (1, 3, "wellknown"), (1, 4, "snake_case"),
                   (2, 1, "größe"), (2, 2, "été"), (2, 3, "οδος"),
                   (5, 1, "x"), (5, 2, "y"), (5, 3, "z")]


def test_raw_tokens_keep_empties(spark):
    # Made-up text lines with doubled, leading and trailing spaces.
    texts = ["The  the, The", " a ", ""]
    got = {r.word: r.n for r in Wd.raw_word_counts(_lines(spark, texts)).collect()}
    assert got == {"The": 2, "": 4, "the,": 1, "a": 1}
    assert sum(got.values()) == len(texts) + sum(t.count(" ") for t in texts)


def test_term_lists(spark):
    # Made-up lines and term list.
    lines = _lines(spark, ["The the THE, Lord's", "What?"])
    terms = Wd.term_table(spark, ["The", "the", "Lord's", "two words", "!!", "What"])
    raw = {r.term: r.n for r in Wd.raw_term_counts(lines, terms).collect()}
    assert raw == {"The": 1, "the": 1, "Lord's": 1}
    norm = {r.term: r.n for r in Wd.normalized_term_counts(lines, terms).collect()}
    assert norm == {"the": 3, "lords": 1, "what": 1}


def test_vocabulary_estimate_within_5_percent(spark, sf001):
    row = P.corpus_vocabulary_size_approx(spark, sf001).first()
    exact = duckdb_result(sf001, f"SELECT count(*) AS t, count(DISTINCT word) AS d FROM {P.CLEAN_TOKENS_SQL}")
    assert row.n_tokens == exact.t[0]
    assert abs(row.n_distinct - exact.d[0]) <= 0.05 * exact.d[0]


def test_top_words_approx_bounds(spark, sf001):
    got = P.top_words_approx(spark, sf001).collect()
    exact = duckdb_result(sf001, f"SELECT word, count(*) AS n FROM {P.CLEAN_TOKENS_SQL} GROUP BY word ORDER BY n DESC, word")
    true = dict(zip(exact.word, exact.n))
    total = int(exact.n.sum())
    c100 = int(exact.n.iloc[99])
    assert len(got) <= 100 and [r.pos for r in got] == list(range(1, len(got) + 1))
    assert all(abs(r.n_est - true[r.word]) <= total / 1000 for r in got)
    names = {r.word for r in got}
    assert all(w in names for w, n in true.items() if n > c100 + total / 500)
