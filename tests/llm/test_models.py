"""Language, quality, near duplicates and vector search, by held-out accuracy and brute force."""

from __future__ import annotations

import os
import re
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from reelstats.llm import jobs, language, near_duplicates, quality, vector_search


@pytest.fixture(scope="module")
def tables(data_root):
    return os.path.join(data_root, "odd")


def test_held_out_languages(spark, tables):
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    seen = jobs.document_languages(spark, tables).join(docs, "doc_id")
    assert seen.count() == docs.count()
    judged = seen.where(r"held_out and lang is not null and text rlike '\\p{L}'")
    assert judged.where("lang = lang_pred").count() >= 0.97 * judged.count()
    assert {r.lang_pred for r in seen.where(r"text is null or not text rlike '\\p{L}'").collect()} <= {"und"}


def test_longest_matches(spark):
    codes, tables = language.phrase_tables((("x", "abcab abd"),))
    data = codes[np.frombuffer(b"abcabzabd", np.uint8)]
    # "abcab", then "z" with what follows it from the start: "abd".
    assert language.count_phrases(data, np.array([0]), np.array([9]), tables[0][1]).tolist() == [2]


def test_texts_that_all_open_alike_are_told_apart(spark):
    # Made-up documents: one long notice heads every text of both languages.
    notice = "please read these terms of use before you go on " * 8
    words = {"x": "ba bo bi bu lara moro", "y": "kek tek zzer wok plik stro"}
    pick = np.random.default_rng(1)
    rows = [(i, "xy"[i % 2], notice + " ".join(pick.choice(words["xy"[i % 2]].split(), 400))) for i in range(60)]
    docs = spark.createDataFrame(rows, "doc_id long, lang string, text string")
    known = language.learn_languages(docs.where("doc_id < 40"))
    assert docs.where("doc_id >= 40").count() == language.predict_languages(docs, known).where("doc_id >= 40 and lang = lang_pred").count()


def test_bits_equal_a_plain_parse(spark):
    references = (("a", "the cat sat on the mat and the dog ate"), ("b", "der hund und die katze assen auf der matte"))
    texts = ["the dog sat", "die matte der katze", "Der  HUND!! ate", "cat hund cat", "zzz"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")

    def cost(text: str, reference: str) -> float:
        text, held = (re.sub("[^a-z]+", "\0", t.lower()) for t in (text, reference))
        phrases, match = 1, ""
        for letter in text:
            if match + letter in held:
                match += letter
            else:  # A letter that the reference lacks begins the next phrase, unmatched.
                phrases, match = phrases + 1, letter if letter in held else ""
        return phrases * np.log2(len(held)) / len(text)

    for r in language.predict_languages(docs, references).collect():
        costs = [cost(r.text, t) for _, t in references]
        assert np.isclose(r.bits, min(costs)) and r.lang_pred == "ab"[int(np.argmin(costs))]


def test_languages_without_references(spark):
    docs = spark.createDataFrame([(1, "abc", 5), (2, None, 5)], "doc_id long, text string, score int")
    assert [r.lang_pred for r in language.predict_languages(docs, ()).collect()] == ["und", "und"]


def test_held_out_quality(spark, tables):
    labels = spark.read.parquet(f"{tables}/labels.parquet").where("quality is not null")
    judged = jobs.document_quality(spark, tables).join(labels, "doc_id").where("held_out").toPandas()
    assert (judged.predicted == judged.quality).mean() >= 0.9
    assert judged.score.between(0, 1).all()


def test_additive_model_learns_an_interaction():
    rows = np.random.default_rng(1).random((4000, 3))
    labels = ((rows[:, 0] > 0.5) ^ (rows[:, 1] > 0.5)).astype(float)
    model = quality.fit_additive_model(rows, labels, pairs=1)
    assert list(model.pairs) == [(0, 1)] and ((model.score(rows) > 0.5) == labels).mean() > 0.95
    assert quality.fit_additive_model(np.zeros((0, 3)), np.zeros(0)).score(np.zeros((2, 3))).tolist() == [0.5, 0.5]


def test_near_duplicates_match_brute_force(spark, tables):
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    found = {r.doc_id: r.class_id for r in near_duplicates.duplicate_classes(docs).collect()}
    texts = {r.doc_id: r.text for r in docs.collect()}
    assert found.keys() == texts.keys()
    sets, where = {}, defaultdict(list)
    for doc_id, text in texts.items():
        words = re.findall(r"[a-z0-9\x80-\U0010ffff]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets[doc_id] = {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()
        for shingle in sets[doc_id]:
            where[shingle].append(doc_id)
    for doc_id, own in sets.items():
        for other in {o for s in own for o in where[s]}:
            if len(own & sets[other]) >= 0.8 * len(own | sets[other]):
                assert found[doc_id] == found[other]
    assert all(found[d] == d for d, t in texts.items() if t is None)


def test_copies_with_changed_words_are_found_and_others_are_not(spark):
    # Made-up texts: each has a copy in which every tenth word or so differs, and one that shares only a third of it.
    pick = np.random.default_rng(8)
    texts = []
    for _ in range(150):
        words = [f"w{x}" for x in pick.integers(0, 10**6, 150)]
        changed = [w if x > 0.08 else "new" + w for w, x in zip(words, pick.random(150))]
        texts += [words, changed, words[:50] + [f"v{x}" for x in pick.integers(0, 10**6, 100)]]
    docs = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id long, text string")
    found = dict(map(tuple, near_duplicates.duplicate_classes(docs).collect()))
    assert sum(found[i + 1] == i for i in range(0, len(texts), 3)) >= 0.95 * 150
    assert all(found[i + 2] == i + 2 for i in range(0, len(texts), 3))


def test_short_near_duplicates_match_brute_force(spark):
    # Made-up texts of 8 to 25 words, each with a copy that has a word more at one end.
    pick = np.random.default_rng(4)
    texts = []
    for i in range(1800):
        words = [f"w{x}" for x in pick.integers(0, 10**6, 8 + i % 18)]
        texts += [words, [*words, "more"] if i % 2 else ["more", *words]]
    docs = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id long, text string")
    found = dict(map(tuple, near_duplicates.duplicate_classes(docs).collect()))
    for i in range(0, len(texts), 2):
        assert found[i] == found[i + 1] == i


def test_odd_texts_and_large_groups(spark):
    # Made-up texts: two nulls, equal texts without words, short ones, and variants of one text.
    base = [f"w{i}" for i in range(200)]
    texts = [None, None, "", "", "!!", "!!", "one two", "One, two.", "one three"]
    texts += [" ".join([*base[:i], "new", *base[i + 1 :]]) for i in range(150)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = dict(map(tuple, near_duplicates.duplicate_classes(docs).collect()))
    assert [found[i] for i in range(9)] == [0, 1, 2, 2, 4, 4, 6, 6, 8]
    assert {found[i] for i in range(9, len(texts))} == {9}
    assert near_duplicates.duplicate_classes(docs.limit(0)).count() == 0


def test_nearest_vectors(spark):
    rng = np.random.default_rng(1)
    rows = [(i, [float(x) for x in v]) for i, v in enumerate(rng.normal(size=(3000, 8)) + rng.integers(0, 5, (3000, 1)) * 2)]
    rows += [(3000 + i, rows[0][1]) for i in range(50)] + [(4000, None), (4001, [0.0] * 8), (4002, [float("nan")] * 8), (4003, [1.0])]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = vector_search.nearest_vectors(vectors, vectors.where("vec_id % 100 = 0"), list_vectors=50).toPandas()
    ids, all_ = np.arange(3050), np.array([v for _, v in rows[:3050]])
    hits = 0
    for query, own in found.sort_values("rank").groupby("query_id"):
        far = np.sqrt(((all_ - all_[query]) ** 2).sum(1))
        far[query] = np.inf
        best = np.lexsort((ids, far))[:10]
        hits += len(set(best) & set(own.vec_id))
        assert np.allclose(own.score, far[own.vec_id], atol=1e-12) and len(own) == 10
    assert found.query_id.nunique() == 31 and hits >= 0.9 * 310
    assert found[found.query_id == 0].sort_values("rank").vec_id.tolist() == list(range(3000, 3010))
    # Queries may mostly have another length than the vectors; those take no part.
    other = spark.createDataFrame([(-1, [1.0, 2.0]), (-2, [3.0, 4.0]), (0, rows[0][1])], "vec_id long, embedding array<double>")
    assert {r.query_id for r in vector_search.nearest_vectors(vectors, other, list_vectors=50).collect()} == {0}
    few = vectors.where("vec_id < 3")
    assert vector_search.nearest_vectors(few, few).count() == 6 and vector_search.nearest_vectors(few.limit(0), few).count() == 0


def test_walk_finds_the_nearest_centroids():
    pick = np.random.default_rng(4)
    centroids = vector_search.balanced_centroids(pick.normal(size=(8000, 24)), 4)
    graph = vector_search.link_centroids(centroids)
    queries = pick.normal(size=(300, 24))
    for width, least in ((4, 0.99), (150, 0.99), (len(centroids), 1.0)):
        found, far = graph.walk(queries, width)
        nearest, exact = vector_search.nearest_centroids(centroids, queries, width)
        assert np.mean([len(set(a) & set(b)) / width for a, b in zip(found, nearest)]) >= least
        assert (np.diff(far) >= 0).all() and np.allclose(far[:, 0], exact[:, 0])
    alone = vector_search.link_centroids(centroids[:1])
    assert alone.walk(queries, 4)[0].tolist() == [[0]] * 300


def test_neighbours_are_found_among_hundreds_of_lists(spark):
    v = np.random.default_rng(2).normal(size=(20_000, 64))
    v /= np.linalg.norm(v, axis=1, keepdims=True)
    vectors = spark.createDataFrame([(i, x.tolist()) for i, x in enumerate(v)], "vec_id long, embedding array<double>")
    found = vector_search.nearest_vectors(vectors, vectors.where("vec_id % 200 = 0"), list_vectors=40).toPandas()
    hits = 0
    for query, own in found.groupby("query_id"):
        hits += len(set(np.argsort(-(v @ v[query]))[1:11]) & set(own.vec_id))
    assert found.query_id.nunique() == 100 and hits >= 0.9 * 1000


def test_early_filter_keeps_every_wanted_text(spark):
    texts = spark.range(-5000, 5000).selectExpr("id as doc_id", "'x' as text")
    wanted = spark.range(-300, 300).selectExpr("id * 7 as doc_id")
    left = {r.doc_id for r in near_duplicates.possibly_among(texts, wanted).collect()}
    assert left >= {7 * i for i in range(-300, 300)} and len(left) < 620
    assert near_duplicates.possibly_among(texts, wanted.limit(0)).count() == 0


def test_signatures_tell_what_share_of_words_is_common(spark):
    # Made-up words: one line over and over, then other text, so that the common shingles say little about the rest.
    line = "the same line stands here again and again "
    own = [" ".join(f"w{n}x{i}" for i in range(400)) for n in range(2)]
    texts = [line * 200 + own[0], line * 200 + own[1], line * 80 + own[0], line * 80 + own[1]]
    packed = np.array(near_duplicates.signatures(pa.array([*texts, "", None]))[0].to_pylist(), np.int64).view(np.uint8)
    unlike = lambda a, b: np.unpackbits(packed[a] ^ packed[b]).sum()
    sizes = spark.createDataFrame([(1996, 1996), (1036, 1036), (800, 1000)], "a int, b int")
    alike, different, shorter = (r[0] for r in sizes.select(near_duplicates.most_unlike(F.col("a"), F.col("b"))).collect())
    assert unlike(0, 1) <= alike and unlike(2, 3) > different == alike > shorter > 2048 * 0.1
    assert not packed[4:].any()
