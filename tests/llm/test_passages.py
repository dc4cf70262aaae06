"""Removal of repeated passages equals a plain search over all windows."""

from __future__ import annotations

import re

import numpy as np

from reelstats.llm import shared_passages
from reelstats.llm.passage_index import PassageIndex


def plain_removal(rows):
    """Each (doc_id, text), in order, without the words of windows that started earlier."""
    seen, left = set(), {}
    for doc_id, text in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        gone = [False] * len(words)
        for at in range(len(words) - 19):
            window = tuple(words[at : at + 20])
            if window in seen:
                gone[at : at + 20] = [True] * 20
            seen.add(window)
        left[doc_id] = (len(words), sum(gone), " ".join(w for w, g in zip(words, gone) if not g))
    return left


def test_removal_matches_a_plain_search(spark, monkeypatch):
    monkeypatch.setattr(shared_passages, "SHARD_RUNS", 2000)
    monkeypatch.setattr(shared_passages, "SHARD_BYTES", 40_000)
    # Made-up texts: a line that most hold, near copies of a few, words in a loop, odd spaces, and texts too short for a window.
    pick = np.random.default_rng(7)
    line = " ".join(f"common{i}" for i in range(26))
    base = [[f"w{x}" for x in pick.integers(0, 5000, 90)] for _ in range(40)]
    rows = [(0, None), (1, ""), (2, " \t\n"), (3, "one two three"), (4, "la " * 500), (5, "a b\tc  " * 60 + "ä ö"), (6, "la " * 30)]
    for i in range(10, 900):
        words = list(base[i % 40])
        words[int(pick.integers(90))] = f"new{i}"
        rows.append((i, " ".join(words[: int(pick.integers(5, 90))]) + ("\n" + line if i % 3 else "") + f" end{i % 50}"))
    docs = spark.createDataFrame([(i, t, "x", 1) for i, t in rows], "doc_id long, text string, kept string, start int").repartition(5)
    found = {r.doc_id: tuple(r)[1:] for r in shared_passages.remove_repeated_passages(docs).collect()}
    assert found == plain_removal(rows)


def test_rows_without_an_id_and_rows_that_stand_twice(spark):
    text = " ".join(f"w{i}" for i in range(30))
    rows = [(None, text + " more"), (5, text), (5, text), (-1, "of its own " + text)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = sorted(map(tuple, shared_passages.remove_repeated_passages(docs).collect()), key=str)
    assert found == [(-1, 33, 30, "of its own"), (5, 30, 30, ""), (5, 30, 30, ""), (None, 31, 0, text + " more")]
    alone = shared_passages.remove_repeated_passages(docs.where("doc_id = 5")).collect()
    assert [tuple(r) for r in alone] == [(5, 30, 0, text)] * 2
    assert shared_passages.remove_repeated_passages(docs.limit(0)).count() == 0


def test_index_of_few_symbols():
    pick = np.random.default_rng(1)
    texts = [pick.integers(1, 3, n) for n in sorted(pick.integers(17, 60, 200), reverse=True)]
    symbols, lengths = np.concatenate([np.append(t, 0) for t in texts]), np.array([len(t) for t in texts])
    ends = np.cumsum(lengths + 1) - 1
    found, seen = PassageIndex(symbols, 17).repeated(symbols, ends, lengths), set()
    for end, n in zip(ends, lengths):
        for at in range(end - n, end - 16):
            window = tuple(symbols[at : at + 17])
            assert found[at] == (window in seen)
            seen.add(window)
