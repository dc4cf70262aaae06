"""Stages of the corpus pipeline on small made-up documents."""

from __future__ import annotations

import numpy as np

import corpus_pipeline


def test_one_row_stays_of_each_group_of_near_duplicates(spark):
    # Made-up documents: a row that repeats, copies without an id, and a near copy of one of these.
    words = [f"w{i}" for i in range(100)]
    one, two, near, other = " ".join(words), " ".join(words[::-1]), " ".join([*words[::-1], "more"]), "a text of its own"
    rows = [(7, one, "a"), (7, one, "a"), (None, two, "b"), (None, two, "c"), (9, near, "d"), (8, two, "e"), (None, other, "f"), (None, other, "f")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    left = corpus_pipeline.drop_near_duplicates(spark, docs, "")
    assert left.columns == docs.columns
    assert sorted(map(tuple, left.collect()), key=str) == [(7, one, "a"), (8, two, "e"), (None, other, "f")]


def test_language_stage_keeps_known_languages_and_rejects_the_rest(spark):
    # Made-up documents: two small languages, short texts, letters at random, foreign script and nothing to read.
    pick = np.random.default_rng(5)
    words = [[f"{a}{b}" for a in "bdgl" for b in ("ara", "olo", "imu")], [f"{a}{b}" for a in "kptz" for b in ("erk", "isch", "unt")]]
    rows = [(i, " ".join(pick.choice(words[i % 2], 200)), "xy"[i % 2]) for i in range(80)]
    junk = ["".join(pick.choice(list("qwertyuiopasdfghjklzxcvbnm"), 900)), "漢字仮名交じり文" * 60, "!!! 123", "", None]
    rows += [(100, "bara dolo", None), (101, "zisch", "y")] + [(200 + i, t, None) for i, t in enumerate(junk)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    left = corpus_pipeline.identify_language(spark, docs, "")
    assert left.columns == docs.columns
    assert sorted(r.doc_id for r in left.collect()) == [*range(80), 100, 101]
