"""Quality rules on repetition: how much of a text lies inside repeated word n-grams and lines.

Words, lines and n-grams are compared by rolling 64-bit hashes, computed with numpy for many
texts at once.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reelstats.llm.hashing import find_words, of_text, repeated, span_hashes, windows
from reelstats.llm.texts import append_columns, text_bytes

#: The largest share of a text's characters that may lie in repeated n-grams, by words in the n-gram.
NGRAM_LIMITS = {5: 0.15, 6: 0.14, 7: 0.13, 8: 0.12, 9: 0.11, 10: 0.10}
#: The same for lines that repeat an earlier line.
LINE_LIMIT = 0.20

SYMBOLS = np.isin(np.arange(256), list(b"#*$%&|<>"))
NEW_LINE = np.arange(256) == 0x0A

COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "dup_line_chars"]
FIELDS = [T.StructField(c, T.LongType()) for c in COUNTS] + [T.StructField("dup_ngram_chars", T.ArrayType(T.LongType()))]


def in_repeats(words: np.ndarray, owner: np.ndarray, n: int) -> np.ndarray:
    """For each word: is it inside a window of ``n`` words that its text holds twice or more."""
    first, keys = windows(words, owner, n)
    twice, _ = repeated(of_text(keys, owner[first]))
    edges = np.zeros(len(words) + 1, np.int32)
    edges[first[twice]] += 1
    edges[first[twice] + n] -= 1
    return np.cumsum(edges)[:-1] > 0


def count_repetition(texts: pa.Array) -> list:
    """The columns of ``FIELDS`` for a slice of texts."""
    data, bounds = text_bytes(texts)

    def total(owner: np.ndarray, amounts: np.ndarray | None = None) -> np.ndarray:
        return np.bincount(owner, amounts, minlength=len(texts)).astype(np.int64)

    starts, ends, owner = find_words(data, bounds)
    code_points = np.zeros(len(data) + 1, np.int64)
    np.cumsum((data & 0xC0) != 0x80, out=code_points[1:])
    chars = code_points[ends] - code_points[starts]
    words = span_hashes(data, starts, ends)

    symbols = np.flatnonzero(SYMBOLS[data])
    line_start, line_end, line_owner = find_words(data, bounds, NEW_LINE)
    first_word, next_word = np.searchsorted(starts, line_start), np.searchsorted(starts, line_end)
    worded = next_word > first_word
    _, earlier = repeated(of_text(span_hashes(data, line_start, line_end), line_owner)[worded])
    again = np.flatnonzero(worded)[earlier > 0]
    before = np.concatenate([[0], np.cumsum(chars)])
    line_chars = before[next_word[again]] - before[first_word[again]]

    covered = {n: in_repeats(words, owner, n) for n in (3, *NGRAM_LIMITS)}
    inside = np.stack([total(owner[c], chars[c]) for n, c in covered.items() if n in NGRAM_LIMITS], axis=1)
    return [
        total(owner),
        total(owner, chars),
        total(np.searchsorted(bounds, symbols, "right") - 1),
        total(line_owner[again]),
        total(owner[covered[3]]),
        total(line_owner[again], line_chars),
        pa.ListArray.from_arrays(np.arange(0, inside.size + 1, len(NGRAM_LIMITS), dtype=np.int32), inside.ravel()),
    ]


def repetition_counts(docs: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Adds what ``repetition_verdict`` needs to each row of ``docs`` (doc_id, text, ...).

    Words are runs without ASCII white space.  ``dup_line_chars`` counts the characters in
    lines equal to an earlier line, ``dup_ngram_chars`` those in repeated n-grams, one entry for each
    length in ``NGRAM_LIMITS``.  A null or empty text has zero everywhere.  Input columns with these
    names are replaced.
    """
    return append_columns(docs, "text", FIELDS, count_repetition, keep)


def repetition_verdict(counts: DataFrame) -> DataFrame:
    """Adds ``base_failed`` and ``kept``.

    The base rule rejects texts under 50 words and those with over half of their words in repeated
    windows of three.  Other texts are kept unless repeated lines or n-grams hold too many characters.
    """
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    share = F.col("word_chars")
    ok = F.col("dup_line_chars") <= LINE_LIMIT * share
    for i, limit in enumerate(NGRAM_LIMITS.values()):
        ok &= F.col("dup_ngram_chars")[i] <= limit * share
    return counts.withColumns({"base_failed": failed, "kept": ~failed & ok})
