"""Language identification by cross-parsing entropy.

A suffix automaton of labelled text per language finds the longest match of what is left of a
text, phrase after phrase.  The fewer phrases a text needs, the closer it is to the language.
Phrases times the logarithm of the reference's length, over the text's length, estimates the
bits that a character costs in that language, so references of unequal length compare fairly.

Each automaton is laid out as one table of next states that also marks where a phrase ends, and
numpy moves thousands of text segments through it in step.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reelstats.llm.texts import append_columns, kept_between_tasks, text_bytes
from reelstats.operators.common import ranked

UNKNOWN = "und"
#: Bits for each byte beyond which a text fits none of the languages: text in a learned one takes 2 to 3, letters at random 4.5 or more.
MOST_BITS = 3.8
#: Bits that any text may take besides, as a short one ends amid a phrase.
SPARE_BITS = 32
#: Parsing starts anew after so many bytes, which costs each language one phrase at most.
SEGMENT_BYTES = 1024

FIELDS = [T.StructField("lang_pred", T.StringType()), T.StructField("score", T.DoubleType()), T.StructField("bits", T.DoubleType())]


def learn_languages(docs: DataFrame, documents: int = 200, excerpt: int = 150) -> tuple[tuple[str, str], ...]:
    """Reference text for each value of ``lang``, from at most ``documents`` of its texts.

    The texts are chosen by a hash of ``doc_id`` and give ``excerpt`` characters each, from a place that another hash chooses anywhere
    in them, so no notice at their head stands for the language.  The driver and the workers hold at most ``documents * excerpt``
    characters per language.  Rows without a language, or whose text has no letter, are left out.
    """
    usable = docs.where(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}"))
    place = F.pmod(F.xxhash64("doc_id", "lang"), F.greatest(F.length("text") - excerpt + 1, F.lit(1))).cast("int") + 1
    parts = usable.select("lang", "doc_id", F.substring("text", place, F.lit(excerpt)).alias("part"))
    chosen = ranked(parts, ["lang"], [F.xxhash64("doc_id"), F.col("doc_id")], documents)
    texts = chosen.groupBy("lang").agg(F.array_join(F.sort_array(F.collect_set("part")), " ").alias("text"))
    return tuple(sorted((r.lang, r.text) for r in texts.collect()))


def suffix_automaton(codes: bytes) -> list[dict[int, int]]:
    """The next states of each state; state 0 is the start, and every substring of ``codes`` leads somewhere."""
    moves: list[dict[int, int]] = [{}]
    length, link, last = [0], [-1], 0
    for code in codes:
        new = len(moves)
        moves.append({})
        length.append(length[last] + 1)
        link.append(0)
        at = last
        while at >= 0 and code not in moves[at]:
            moves[at][code] = new
            at = link[at]
        if at >= 0:
            target = moves[at][code]
            if length[target] > length[at] + 1:
                copy = len(moves)
                moves.append(moves[target].copy())
                length.append(length[at] + 1)
                link.append(link[target])
                while at >= 0 and moves[at].get(code) == target:
                    moves[at][code] = copy
                    at = link[at]
                link[target] = copy
                target = copy
            link[new] = target
        last = new
    return moves


def letters(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Lower-case bytes of the texts with each run of other characters than letters as one zero."""
    data, bounds = text_bytes(pc.utf8_lower(texts))
    data = np.where((data >= 0x80) | ((data >= 0x61) & (data <= 0x7A)), data, 0).astype(np.uint8)
    kept = np.ones(len(data) + 1, bool)
    kept[1:-1] = (data[1:] != 0) | (data[:-1] != 0)
    return data[kept[:-1]], np.concatenate([[0], np.cumsum(kept[:-1])])[bounds]


def phrase_tables(references: tuple[tuple[str, str], ...]) -> tuple[np.ndarray, list[tuple[str, np.ndarray, float]]]:
    """Codes of bytes, and for each language its name, table and bits per phrase.

    Entry ``state * width + code`` holds twice the next row's start, plus one if a phrase ended.
    """
    texts = [letters(pa.array([text]))[0] for _, text in references]
    used = np.unique(np.concatenate([[0], *texts]))
    width = len(used) + 1
    codes = np.full(256, len(used), np.int32)
    codes[used] = np.arange(len(used))
    tables = []
    for (name, _), text in zip(references, texts, strict=True):
        moves = suffix_automaton(codes[text].astype(np.uint8).tobytes())
        restart = np.ones(width, np.int32)
        for code, state in moves[0].items():
            restart[code] = 2 * state * width + 1
        table = np.tile(restart, (len(moves), 1))
        rows = np.repeat(np.arange(len(moves)), [len(m) for m in moves])
        table[rows, [c for m in moves for c in m]] = [2 * width * s for m in moves for s in m.values()]
        tables.append((name, table.ravel(), float(np.log2(max(2, len(text))))))
    return codes, tables


def count_phrases(codes: np.ndarray, starts: np.ndarray, lengths: np.ndarray, table: np.ndarray) -> np.ndarray:
    """Phrases of each segment, longest segments first, so that those still running come first at every step."""
    phrases = np.ones(len(starts), np.int32)
    state = np.zeros(len(starts), np.int32)
    running = np.searchsorted(-lengths, -np.arange(1, lengths[0] + 1), "right") if len(lengths) else []
    for step, n in enumerate(running):
        now = state[:n]
        now >>= 1
        now += codes[starts[:n] + step]
        now[:] = table.take(now, mode="clip")
        phrases[:n] += now & 1
    return phrases


def predict_languages(docs: DataFrame, references: tuple[tuple[str, str], ...], keep: list[str] | None = None) -> DataFrame:
    """Adds ``lang_pred``, ``score`` and ``bits`` to each row, from its whole text.

    ``bits`` is what a byte of the text costs in the chosen language, and ``score`` how much
    less that is than in the next best (0: a tie, which the smaller name wins; 1: no other language).
    A text that is null or has no letter, and any text if no language was learned, is ``und`` with
    score 0 and null bits.  Input columns with these names are replaced.
    """

    def compute(texts: pa.Array) -> list:
        codes, tables = kept_between_tasks((__name__, references), lambda: phrase_tables(references)) if references else (None, [])
        named = pc.fill_null(pc.match_substring_regex(texts, r"\p{L}"), False).to_numpy(zero_copy_only=False)
        if not tables or not named.any():
            return [[UNKNOWN] * len(texts), np.zeros(len(texts)), pa.nulls(len(texts), pa.float64())]
        data, bounds = letters(texts)
        data = codes[data]
        sizes = np.diff(bounds)
        parts = -(-sizes // SEGMENT_BYTES)
        owner = np.repeat(np.arange(len(texts)), parts)
        begin = (np.arange(len(owner)) - np.repeat(np.cumsum(parts) - parts, parts)) * SEGMENT_BYTES
        length = np.minimum(SEGMENT_BYTES, sizes[owner] - begin)
        order = np.argsort(-length, kind="stable")
        starts, length, owner = (begin + bounds[owner])[order], length[order], owner[order]
        cost = np.stack([
            np.bincount(owner, count_phrases(data, starts, length, table), len(texts)) * bits / np.maximum(sizes, 1)
            for _, table, bits in tables
        ])
        best = cost.argmin(axis=0)
        ranks = np.sort(cost, axis=0)
        score = 1 - ranks[0] / np.maximum(ranks[1], 1e-12) if len(tables) > 1 else np.ones(len(texts))
        names = [name for name, _, _ in tables]
        return [
            [names[b] if n else UNKNOWN for b, n in zip(best, named, strict=True)],
            np.where(named, score, 0.0),
            pa.array(ranks[0], mask=~named),
        ]

    return append_columns(docs, "text", FIELDS, compute, keep)


def fits_language() -> Column:
    """Whether the text of a row of ``predict_languages`` is in one of the learned languages, rather than merely closest to it."""
    return F.col("bits").isNotNull() & ((F.col("bits") - MOST_BITS) * F.octet_length("text") <= SPARE_BITS)
