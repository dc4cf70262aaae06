"""Tokenising, counting, packing and repetition, against plain Python on small and odd texts."""

from __future__ import annotations

import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest

from reelstats.llm import byte_bpe, packing, repetition, token_totals, tokenizer

# Made-up texts: null, empty, white space only, repeated lines, other scripts, and one long enough to be cut.
TEXTS = [
    None, "", " \n\t ", "one", "It's  fine,\n\nisn't it? " * 3, "same line here\n" * 8, "été 漢字 \U0001f600 " * 40,
    "a b c d e f g h " * 9, "word " * 30_000, "x" * 60_000, " " * 12_000 + "end",
]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, None if i % 4 == 0 else f"s{i % 3}", "en", 7) for i, t in enumerate(TEXTS)]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, lang string, n_tokens int").repartition(3)


@pytest.fixture(scope="module")
def encoding():
    return tokenizer.load_encoding(tokenizer.rank_path())


def test_parts_encode_like_the_whole(encoding, monkeypatch):
    monkeypatch.setattr(tokenizer, "PART_CHARS", 5)
    pick = random.Random(1)
    pieces = ["a", "Z", "é", " ", "  ", "\n", "\t", "'s", "'", "22", "!", "漢", "\x1c", "don't", " \n ", " "]
    for _ in range(3000):
        text = "".join(pick.choice(pieces) for _ in range(pick.randint(0, 50)))
        assert tokenizer.encode(encoding, text) == encoding.encode_ordinary(text)


def test_ids_equal_those_of_the_tokenizers_library(spark, docs, encoding):
    from tokenizers import Tokenizer

    other = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    other.encode_special_tokens = True
    found = {r.doc_id: r for r in byte_bpe.decode_ids(byte_bpe.encode_texts(docs, tokenizer.rank_path()), tokenizer.rank_path()).collect()}
    for i, text in enumerate(TEXTS):
        assert found[i].token_ids == other.encode(text or "", add_special_tokens=False).ids
        assert bytes(found[i].decoded) == (text or "").encode()


def test_token_totals_follow_changes(spark, docs, tmp_path):
    ledger = str(tmp_path / "ledger")
    assert token_totals.totals(spark, ledger).count() == 0
    rows = lambda *r: spark.createDataFrame(r, "source string, lang string, tokenizer string, n_tokens long")
    token_totals.commit_batch(token_totals.inserts(rows(("a", "en", "v1", 5), ("a", "en", "v1", 7), (None, None, "v1", 2))), ledger, "1")
    change = token_totals.revisions(rows(("a", "en", "v1", 5)), rows(("a", "en", "v2", 6)))
    for _ in range(2):
        token_totals.commit_batch(change, ledger, "2")
    token_totals.commit_batch(token_totals.deletes(rows((None, None, "v1", 2))), ledger, "3")
    assert sorted(map(tuple, token_totals.totals(spark, ledger).collect())) == [("a", "en", "v1", 1, 7), ("a", "en", "v2", 1, 6)]


def test_loaded_totals_are_exact(docs, encoding, tmp_path):
    found = token_totals.load_documents(docs, str(tmp_path / "ledger"), tokenizer.rank_path(), "v1").collect()
    want = {}
    for i, text in enumerate(TEXTS):
        source = None if i % 4 == 0 else f"s{i % 3}"
        documents, tokens = want.get(source, (0, 0))
        want[source] = documents + 1, tokens + len(encoding.encode_ordinary(text or ""))
    assert {r.source: (r.documents, r.tokens) for r in found} == want and {(r.lang, r.tokenizer) for r in found} == {("en", "v1")}


@pytest.mark.parametrize("shares", [None, {"s1": 0.5}])
def test_packing_places_every_token_once(docs, encoding, shares):
    pieces = packing.pack_documents(docs, tokenizer.rank_path(), shares).toPandas()
    for doc_id, own in pieces.sort_values("start").groupby("doc_id"):
        ids = np.array(tokenizer.encode(encoding, TEXTS[doc_id] or "") + [0], "<u4")
        assert own.start.tolist() == [0, *np.cumsum(own.length)[:-1]] and own.length.sum() == len(ids)
        assert own.ids_crc32.tolist() == [zlib.crc32(ids[a : a + n].tobytes()) for a, n in zip(own.start, own.length)]
    for _, own in pieces.sort_values("offset").groupby("sequence_id"):
        assert own.offset.tolist() == [0, *np.cumsum(own.length)[:-1]] and own.length.sum() <= 1024
    assert set(pieces.doc_id) == set(range(len(TEXTS)))


def test_windows_hold_the_target_mixture(spark):
    lengths = spark.range(3000).selectExpr("id as row", "if(id % 3 = 0, 'a', 'b') as source", "50 + id % 100 as n")
    pieces = packing.plan_pieces(lengths, {"a": 0.2}, sequence_tokens=64, window_sequences=64).join(lengths, "row").toPandas()
    window = pieces.groupby(pieces.sequence_id // 2**24)
    part = pieces[pieces.source == "a"].groupby(pieces.sequence_id // 2**24).length.sum() / window.length.sum()
    assert (abs(part.iloc[:40] - 0.2) < 0.001).all()


def plain_counts(text: str) -> tuple:
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    threes = Counter(zip(words, words[1:], words[2:]))
    inside = {i + k for i, t in enumerate(zip(words, words[1:], words[2:])) if threes[t] > 1 for k in range(3)}
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(inside)


def test_repetition_counts(docs):
    rows = repetition.repetition_verdict(repetition.repetition_counts(docs, keep=["doc_id"])).collect()
    assert len(rows) == len(TEXTS)
    for r in rows:
        n = plain_counts(TEXTS[r.doc_id] or "")
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == n
        assert r.base_failed == (n[0] < 50 or 100 * n[4] > 50 * n[0]) and not (r.base_failed and r.kept)
