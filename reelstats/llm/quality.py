"""A quality classifier whose every part can be read: a generalised additive model with pairwise interactions.

Each feature has a lookup table over its bins, as have a few pairs of features.  The tables are
learned by boosting: shallow trees on one feature (or pair) at a time, in turn, each adding a small
step.  A text's score is the sum of its table entries, passed through the logistic function.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reelstats.llm.hashing import find_words, of_text, repeated, span_hashes
from reelstats.llm.repetition import count_repetition
from reelstats.llm.texts import append_columns, text_bytes

FEATURES = [
    "log_words", "word_length", "upper_share", "digit_share", "symbol_share", "punctuation_share",
    "non_ascii_share", "repeat_share", "duplicate_line_share", "distinct_word_share", "stutter_share",
]

BYTES = np.arange(256)
UPPER = (BYTES >= 0x41) & (BYTES <= 0x5A)
DIGIT = (BYTES >= 0x30) & (BYTES <= 0x39)
LETTER = UPPER | ((BYTES >= 0x61) & (BYTES <= 0x7A)) | (BYTES >= 0x80)
PUNCTUATION = (BYTES > 0x20) & (BYTES < 0x7F) & ~LETTER & ~DIGIT


def text_features(texts: pa.Array) -> np.ndarray:
    """A row of ``FEATURES`` for each text; all are finite, also for null and empty texts."""
    data, bounds = text_bytes(texts)
    n_words, word_chars, n_symbols, _, n_repeats, line_chars, _ = count_repetition(texts)
    starts, ends, owner = find_words(data, bounds)
    words = of_text(span_hashes(data, starts, ends), owner)
    _, earlier = repeated(words)
    stutter = np.flatnonzero(words[1:] == words[:-1])

    def share(marked: np.ndarray) -> np.ndarray:
        return (np.diff(np.concatenate([[0], np.cumsum(marked)])[bounds])) / np.maximum(np.diff(bounds), 1)

    some_words, some_chars = np.maximum(n_words, 1), np.maximum(word_chars, 1)
    return np.stack([
        np.log1p(n_words), word_chars / some_words, share(UPPER[data]), share(DIGIT[data]), n_symbols / some_chars,
        share(PUNCTUATION[data]), share(data >= 0x80), n_repeats / some_words, line_chars / some_chars,
        np.bincount(owner[earlier == 0], minlength=len(texts)) / some_words,
        np.bincount(owner[stutter], minlength=len(texts)) / some_words,
    ], axis=1)


@dataclass(frozen=True)
class QualityModel:
    """Bin edges and one table for each feature; tables over the coarse bins of some pairs; the sum's start."""

    start: float
    edges: list[np.ndarray]
    tables: list[np.ndarray]
    coarse_edges: list[np.ndarray]
    pairs: dict[tuple[int, int], np.ndarray]

    def score(self, features: np.ndarray) -> np.ndarray:
        total = np.full(len(features), self.start)
        for column, edges, table in zip(features.T, self.edges, self.tables, strict=True):
            total += table[np.searchsorted(edges, column, "right")]
        coarse = [np.searchsorted(e, c, "right") for e, c in zip(self.coarse_edges, features.T, strict=True)]
        for (a, b), table in self.pairs.items():
            total += table[coarse[a], coarse[b]]
        return 1 / (1 + np.exp(-total))


def _split(gain: np.ndarray, weight: np.ndarray, ridge: float) -> tuple[float, int]:
    """How much the best cut of ordered bins improves the fit, and where it is."""
    g, w = np.cumsum(gain), np.cumsum(weight)
    parts = g[:-1] ** 2 / (w[:-1] + ridge) + (g[-1] - g[:-1]) ** 2 / (w[-1] - w[:-1] + ridge)
    if not len(parts):
        return 0.0, 0
    at = int(parts.argmax())
    return float(parts[at] - g[-1] ** 2 / (w[-1] + ridge)), at + 1


def _tree(gain: np.ndarray, weight: np.ndarray, ridge: float) -> np.ndarray:
    """The step for each bin of a tree with up to three leaves."""
    _, cut = _split(gain, weight, ridge)
    left, right = _split(gain[:cut], weight[:cut], ridge), _split(gain[cut:], weight[cut:], ridge)
    cuts = sorted({0, cut, left[1] if left[0] >= right[0] else cut + right[1], len(gain)})
    out = np.zeros(len(gain))
    for a, b in zip(cuts, cuts[1:]):
        out[a:b] = gain[a:b].sum() / (weight[a:b].sum() + ridge)
    return out


def _quarters(gain: np.ndarray, weight: np.ndarray, ridge: float) -> tuple[float, np.ndarray]:
    """The best division of a pair's bins into four quarters: its worth, and the step for each bin."""
    g, w = (np.pad(x.cumsum(0).cumsum(1), ((1, 0), (1, 0))) for x in (gain, weight))

    def four(x: np.ndarray) -> np.ndarray:
        low, top, side, all_ = x[1:-1, 1:-1], x[1:-1, -1:], x[-1:, 1:-1], x[-1, -1]
        return np.stack([low, top - low, side - low, all_ - top - side + low])

    steps = four(g) / (four(w) + ridge)
    worth = (steps * four(g)).sum(0)
    if not worth.size:
        return 0.0, np.zeros_like(gain)
    i, j = np.unravel_index(worth.argmax(), worth.shape)
    a, b, c, d = steps[:, i, j]
    out = np.empty_like(gain)
    out[: i + 1, : j + 1], out[: i + 1, j + 1 :], out[i + 1 :, : j + 1], out[i + 1 :, j + 1 :] = a, b, c, d
    return float(worth[i, j]), out


def fit_additive_model(
    features: np.ndarray, labels: np.ndarray, rounds: int = 150, rate: float = 0.1, bins: int = 32, pairs: int = 5, ridge: float = 5.0
) -> QualityModel:
    """Boosts the tables on rows of features and 0/1 labels; without rows every score is one half."""
    n = len(labels)
    start = float(np.log((labels.sum() + 0.5) / (n - labels.sum() + 0.5)))

    def cut(count: int) -> tuple[list[np.ndarray], list[np.ndarray]]:
        at = np.linspace(0, 1, count + 1)[1:-1]
        edges = [np.unique(np.quantile(c, at)) if n else np.zeros(0) for c in features.T]
        return edges, [np.searchsorted(e, c, "right") for e, c in zip(edges, features.T, strict=True)]

    edges, placed = cut(bins)
    coarse_edges, coarse = cut(8)
    tables = [np.zeros(len(e) + 1) for e in edges]
    model = QualityModel(start, edges, tables, coarse_edges, {})
    total = np.full(n, start)

    def slopes() -> tuple[np.ndarray, np.ndarray]:
        p = 1 / (1 + np.exp(-total))
        return labels - p, p * (1 - p)

    for _ in range(rounds if n else 0):
        for table, place in zip(tables, placed, strict=True):
            gain, weight = (np.bincount(place, x, len(table)) for x in slopes())
            step = rate * _tree(gain, weight, ridge)
            table += step
            total += step[place]

    def of_pair(a: int, b: int, left: np.ndarray, weight: np.ndarray) -> tuple[float, np.ndarray]:
        shape = len(coarse_edges[a]) + 1, len(coarse_edges[b]) + 1
        cell = coarse[a] * shape[1] + coarse[b]
        return _quarters(*(np.bincount(cell, x, shape[0] * shape[1]).reshape(shape) for x in (left, weight)), ridge)

    left = slopes()
    worth = {p: of_pair(*p, *left)[0] for p in combinations(range(features.shape[1]), 2)} if n else {}
    for pair in sorted(worth, key=worth.get, reverse=True)[:pairs]:
        model.pairs[pair] = np.zeros((len(coarse_edges[pair[0]]) + 1, len(coarse_edges[pair[1]]) + 1))
    for _ in range(rounds // 3):
        for (a, b), table in model.pairs.items():
            step = rate * of_pair(a, b, *slopes())[1]
            table += step
            total += step[coarse[a], coarse[b]]
    return model


def fit_quality_model(docs: DataFrame, labels: DataFrame, sample_rows: int = 20_000) -> QualityModel:
    """Learns from at most about ``sample_rows`` labelled documents, chosen by a hash of ``doc_id``.

    ``labels`` has ``doc_id`` and ``quality`` (1: good; rows with a null are left out).
    """
    known = labels.where("quality is not null").select(F.col("doc_id").alias("labelled"), "quality")
    part = min(1.0, sample_rows / max(1, known.count()))
    chosen = known.where(F.pmod(F.xxhash64("labelled"), F.lit(1_000_000)) < part * 1_000_000)
    texts = docs.select("doc_id", "text").join(F.broadcast(chosen), F.col("doc_id") == F.col("labelled"))

    def compute(part: pa.Array) -> list:
        found = text_features(part)
        return [pa.ListArray.from_arrays(np.arange(0, found.size + 1, len(FEATURES), dtype=np.int32), found.ravel())]

    field = T.StructField("features", T.ArrayType(T.DoubleType()))
    rows = append_columns(texts, "text", [field], compute, ["doc_id", "quality"]).collect()
    rows.sort(key=lambda r: r.doc_id)
    features = np.array([r.features for r in rows], float).reshape(-1, len(FEATURES))
    return fit_additive_model(features, np.array([r.quality for r in rows], float))


def score_quality(docs: DataFrame, model: QualityModel, keep: list[str] | None = None) -> DataFrame:
    """Adds ``score`` (0 to 1, higher: likelier good) to each row, from its whole text.

    Null and empty texts get a score too.  An input column called ``score`` is replaced.
    """
    return append_columns(docs, "text", [T.StructField("score", T.DoubleType())], lambda t: [model.score(text_features(t))], keep)
