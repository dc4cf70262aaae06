"""Near-duplicate texts by order MinHash.

A text is its shingles of five words, each labelled with how often it occurred before.  A sketch takes the few
shingles that some hash function ranks lowest and keeps them in text order, so texts share a sketch when they
hold the same passages in the same order.  Very short texts would often miss each other so; theirs are single shingles,
just as many of the lowest as two near duplicates cannot all differ in.  Texts that share a sketch are aligned word by word, and are
near duplicates if 0.8 of the longer one's words line up.  One changed word spoils five shingles, so sketches are made to meet at
far fewer common shingles than that.

Groups of copies never become all pairs.  Exact copies are one text from the start.  The texts that share a sketch
are compared with the most typical of them, which settles most.  The others are compared with the rest of their
sketch through signatures of some bits, and only pairs whose signatures agree well enough are aligned.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reelstats.llm.hashing import BASE, BYTE_CODES, find_words, mixed, of_text, repeated, span_hashes, windows
from reelstats.llm.texts import append_columns, text_bytes, text_slices, tidy_worker
from reelstats.session import checkpoint_root, scratch_path

SHINGLE_WORDS = 5
SIMILARITY = 0.8
#: With these, two texts with 0.6 of all their shingles in common share a sketch with a chance of 0.999, with 0.45 one of 0.95, with 0.1 one of 0.03.
SKETCHES = 32
SKETCH_SHINGLES = 3
#: Near duplicates that share ``SHORT_COMMON`` of their shingles always meet if one of them has at most so many.
SHORT_SHINGLES = 16
SHORT_COMMON = 0.45

#: A signature has a bit for the lowest word of each of so many hash functions, equal words being told apart by their number.
SIGNATURE_BITS = 2048
#: Signatures of near duplicates differ by chance; so many standard deviations more than expected are allowed.
DEVIATIONS = 3.0

#: The table of bits by which most documents without a match are left out early has at most 2**(FILTER_BITS - 6) rows.
FILTER_BITS = 24

BYTES = np.arange(256)
UPPER = (BYTES >= 0x41) & (BYTES <= 0x5A)
#: Words are runs of letters, digits and all characters beyond ASCII; case does not matter.
BREAKS = (BYTES < 0x80) & ~UPPER & ~((BYTES >= 0x61) & (BYTES <= 0x7A)) & ~((BYTES >= 0x30) & (BYTES <= 0x39))
FOLDED = BYTE_CODES[np.where(UPPER, BYTES + 0x20, BYTES)]

SKETCH_FIELDS = [
    T.StructField("key", T.ArrayType(T.LongType())),
    T.StructField("shingles", T.LongType()),
    T.StructField("sketches", T.ArrayType(T.LongType())),
]


def _sums(values: np.ndarray, owner: np.ndarray, n: int) -> np.ndarray:
    """Sum of the 64-bit values of each owner; owners are in order."""
    total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(values, dtype=np.uint64)])
    ends = np.searchsorted(owner, np.arange(n + 1))
    return total[ends[1:]] - total[ends[:-1]]


def _place(owner: np.ndarray) -> np.ndarray:
    """How many entries of the same owner stand before each."""
    return np.arange(len(owner)) - np.searchsorted(owner, owner)


def _labelled(hashes: np.ndarray, owner: np.ndarray) -> np.ndarray:
    """Hashes that also tell how many equal ones stand before each in its text."""
    _, earlier = repeated(of_text(hashes, owner))
    return mixed(hashes + earlier.astype(np.uint64) * np.uint64(BASE))


def _words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words, in order, and their owners."""
    data, bounds = text_bytes(texts)
    starts, ends, owner = find_words(data, bounds, BREAKS)
    return span_hashes(data, starts, ends, FOLDED), owner


def labelled_shingles(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Labelled shingles of all texts, in order, with their owners; and the words with theirs.

    A text of fewer than five words is one shingle.
    """
    words, word_owner = _words(texts)
    first, shingles = windows(words, word_owner, SHINGLE_WORDS)
    owner = word_owner[first]
    counts = np.bincount(word_owner, minlength=len(texts))
    short = np.flatnonzero((counts > 0) & (counts < SHINGLE_WORDS))
    whole = _sums(mixed(words + _place(word_owner).astype(np.uint64)), word_owner, len(texts))[short]
    order = np.argsort(np.concatenate([owner, short]), kind="stable")
    owner, shingles = np.concatenate([owner, short])[order], np.concatenate([shingles, whole])[order]
    return _labelled(shingles, owner), owner, words, word_owner


def sketch_texts(texts: pa.Array) -> list:
    """The columns of ``SKETCH_FIELDS``: a key that equal texts share, the number of shingles, and the sketches."""
    n = len(texts)
    shingles, owner, words, word_owner = labelled_shingles(texts)
    counts = np.bincount(owner, minlength=n)
    # Only shingles that rank low enough to be among a text's lowest are sorted.
    share = np.minimum(1.0, 5 * SKETCH_SHINGLES / np.maximum(counts, 1))
    limit = np.where(share < 1, share * 2.0**64, 0).astype(np.uint64) - np.uint64(1)
    limit = limit[owner]
    sketches = np.empty((n, SKETCHES), np.uint64)
    for s, factor in enumerate(mixed(np.arange(1, SKETCHES + 1, dtype=np.uint64)) | np.uint64(1)):
        ranks = shingles * factor
        low = np.flatnonzero(ranks <= limit)
        low = low[np.lexsort((ranks[low], owner[low]))]
        low = np.sort(low[_place(owner[low]) < SKETCH_SHINGLES])
        ordered = mixed(shingles[low] + _place(owner[low]).astype(np.uint64) * factor)
        sketches[:, s] = mixed(_sums(ordered, owner[low], n) ^ factor)

    # Of n shingles a near duplicate lacks at most n * (1 - SHORT_COMMON), so both have one of their lowest in common.
    short = (counts > 0) & (counts * SHORT_COMMON <= SHORT_SHINGLES)
    lowest = np.flatnonzero(short[owner])
    lowest = lowest[np.lexsort((shingles[lowest], owner[lowest]))]
    lowest = lowest[_place(owner[lowest]) <= counts[owner[lowest]] * (1 - SHORT_COMMON) + 1e-9]
    long = np.flatnonzero(counts > SHORT_SHINGLES)
    sketch_owner = np.concatenate([owner[lowest], np.repeat(long, SKETCHES)])
    values = np.concatenate([mixed(shingles[lowest]), sketches[long].ravel()])[np.argsort(sketch_owner, kind="stable")]
    ends = np.cumsum(np.bincount(sketch_owner, minlength=n))

    place = _place(word_owner).astype(np.uint64)
    keys = np.stack([_sums(mixed(words + place * np.uint64(f)), word_owner, n) for f in (BASE, BASE ^ 0xFFFF0)], axis=1)
    data, bounds = text_bytes(texts)
    wordless = np.flatnonzero(counts == 0)
    keys[wordless, 0], keys[wordless, 1] = span_hashes(data, bounds[wordless], bounds[wordless + 1]), 0

    def lists(values: np.ndarray, ends: np.ndarray, absent: np.ndarray) -> pa.Array:
        offsets = pa.array(np.append(0, ends).astype(np.int32), mask=np.append(absent, False))
        return pa.ListArray.from_arrays(offsets, values.view(np.int64))

    absent = texts.is_null().to_numpy(zero_copy_only=False)
    return [lists(keys.ravel(), 2 * np.arange(1, n + 1), absent), counts, lists(values, ends, counts == 0)]


def signatures(texts: pa.Array) -> list:
    """A signature for each text, as a list of 64-bit numbers; texts without words have none."""
    words, owner = _words(texts)
    words = _labelled(words, owner)
    present, first = np.unique(owner, return_index=True)
    factors = mixed(np.arange(1, SIGNATURE_BITS + 1, dtype=np.uint64) + np.uint64(SKETCHES)) | np.uint64(1)
    packed = np.zeros((len(texts), SIGNATURE_BITS // 64), np.int64)
    for i, some in enumerate(factors.reshape(-1, 64) if len(present) else []):
        bits = np.stack([np.minimum.reduceat(words * factor, first) & np.uint64(1 << 20) for factor in some], axis=1)
        packed[present, i] = np.packbits(bits != 0, axis=1).view(np.int64)[:, 0]
    return [pa.ListArray.from_arrays(np.arange(0, packed.size + 1, packed.shape[1], dtype=np.int32), packed.ravel())]


def most_unlike(shingles: Column, other_shingles: Column) -> Column:
    """How many bits may differ between the signatures of two near duplicates with so many shingles.

    Common words make up at least ``SIMILARITY`` of the longer text.  The shorter the other one is, the larger is their share of
    all words in both, and half of the rest is the chance that a bit differs.
    """
    words = [size(shingles, other_shingles) + F.lit(SHINGLE_WORDS - 1) for size in (F.least, F.greatest)]
    ratio = words[0] / words[1]
    differs = (1 - SIMILARITY / (1 - SIMILARITY + ratio)) / 2
    return SIGNATURE_BITS * differs + DEVIATIONS * F.sqrt(SIGNATURE_BITS * differs * (1 - differs))


def _chain(places: np.ndarray) -> list[int]:
    """Which entries make up the longest rising run that can be picked from ``places`` in order."""
    tails: list[int] = []
    ends: list[int] = []
    before = []
    for i, p in enumerate(places.tolist()):
        at = bisect_left(tails, p)
        before.append(ends[at - 1] if at else -1)
        tails[at : at + 1], ends[at : at + 1] = [p], [i]
    run, i = [], ends[-1] if ends else -1
    while i >= 0:
        run.append(i)
        i = before[i]
    return run[::-1]


def alignment(left: pa.Array, right: pa.Array) -> np.ndarray:
    """Similarity of each pair of texts: the words that line up, over those of the longer text.

    Shingles that both texts hold in the same order are the fixed points, at places that two texts of the required similarity can have in
    common, which is a band around the diagonal.  Every word is then compared with the one that lies as far from the fixed point
    before it, or after it, in the other text; the texts' ends are fixed points too.
    """
    n = len(left)
    a, owner_a, words_a, from_a = labelled_shingles(left)
    b, owner_b, words_b, from_b = labelled_shingles(right)
    size_a, size_b = np.bincount(from_a, minlength=n), np.bincount(from_b, minlength=n)
    longer = np.maximum(size_a, size_b)
    _, at_a, at_b = np.intersect1d(of_text(a, owner_a), of_text(b, owner_b), return_indices=True)
    order = np.argsort(at_a)
    at_a, at_b = at_a[order], at_b[order]
    owner, i, j = owner_a[at_a], _place(owner_a)[at_a], _place(owner_b)[at_b]
    near = np.abs(i - j) <= (1 - SIMILARITY) * longer[owner] + 1e-9
    owner, i, j = owner[near], i[near], j[near]
    fixed = np.ones(len(owner), bool)
    for pair in np.unique(owner[1:][(owner[1:] == owner[:-1]) & (j[1:] < j[:-1])]):
        span = slice(*np.searchsorted(owner, [pair, pair + 1]))
        fixed[span] = False
        fixed[span.start + np.array(_chain(j[span]))] = True
    start_a, start_b = (np.cumsum(s) - s for s in (size_a, size_b))
    pairs = np.arange(n)
    # Where fixed points stand in all left texts, and how far ahead the right ones are there.
    at = np.concatenate([start_a, (start_a[owner] + i)[fixed], start_a + size_a])
    ahead = np.concatenate([np.zeros(n, int), (j - i)[fixed], size_b - size_a])
    order = np.lexsort((np.repeat([0, 1, 2], [n, fixed.sum(), n]), at, np.concatenate([pairs, owner[fixed], pairs])))
    at, ahead = at[order], ahead[order]
    word = np.arange(len(words_a))
    last = np.searchsorted(at, word, "right") - 1
    same = np.zeros(len(words_a), bool)
    for point in (last, last + 1):
        there = word - start_a[from_a] + ahead[point]
        inside = (there >= 0) & (there < size_b[from_a])
        there = np.where(inside, there + start_b[from_a], 0)
        same |= inside & (words_b[there] == words_a if len(words_b) else False)
    return np.minimum(np.bincount(from_a[same], minlength=n), size_b) / np.maximum(longer, 1)


def linked(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """Those of the distinct ``pairs`` (a, b) whose texts (doc_id, text) are near duplicates."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tidy_worker(__name__)
        for batch in batches:
            for part in text_slices(batch, "left"):
                similar = alignment(part.column("left"), part.column("right")) >= SIMILARITY
                yield part.select(["a", "b"]).filter(pa.array(similar))
        tidy_worker(__name__)

    left = texts.select(F.col("doc_id").alias("a"), F.col("text").alias("left"))
    right = texts.select(F.col("doc_id").alias("b"), F.col("text").alias("right"))
    return pairs.join(left, "a").join(right, "b").select("a", "b", "left", "right").mapInArrow(compare, "a long, b long")


def components(links: DataFrame) -> DataFrame:
    """``doc_id, class_id`` of all that ``links`` (a, b) connect; the class is its smallest member.

    Every round hangs each document's larger neighbours, then itself and its smaller ones, on the smallest
    of them, until only stars are left.
    """
    edges = links.select(F.greatest("a", "b").alias("x"), F.least("a", "b").alias("y")).where("x != y").distinct().checkpoint()
    state = None
    while True:
        both = edges.union(edges.select("y", "x"))
        least = both.groupBy("x").agg(F.least(F.min("y"), F.col("x")).alias("m"))
        larger = both.join(least, "x").where("y > x").select(F.col("y").alias("x"), F.col("m").alias("y")).distinct()
        least = larger.groupBy("x").agg(F.min("y").alias("m"))
        smaller = larger.join(least, "x").where("y != m").select(F.col("y").alias("x"), F.col("m").alias("y"))
        edges = smaller.union(least.select("x", F.col("m").alias("y"))).distinct().checkpoint()
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("x", "y").cast("decimal(38,0)"))).first()
        if now == state:
            return edges.select(F.col("x").alias("doc_id"), F.col("y").alias("class_id"))
        state = now


def possibly_among(texts: DataFrame, ids: DataFrame) -> DataFrame:
    """The rows of ``texts`` (doc_id, text) that may be among ``ids`` (doc_id): all that are, and some others.

    Each id sets one of ``2**FILTER_BITS`` bits.  That table never grows beyond its fixed size, so it is
    broadcast, and texts that no one needs are not shuffled.  With far more ids than bits, all rows pass.
    """
    place = f"shiftrightunsigned(xxhash64(doc_id), {64 - FILTER_BITS})"
    word, bit = F.expr(f"{place} div 64").alias("word"), f"cast({place} % 64 AS int)"
    bits = ids.groupBy(word).agg(F.expr(f"bit_or(shiftleft(1L, {bit}))").alias("bits"))
    return texts.select("*", word).join(F.broadcast(bits), "word").where(F.expr(f"getbit(bits, {bit}) = 1")).drop("word", "bits")


def duplicate_classes(docs: DataFrame) -> DataFrame:
    """``doc_id, class_id``: each document of ``docs`` (doc_id, text) with the smallest id of its group of near duplicates.

    Texts with the same words in the same order are copies, as are equal texts without words.  A null text is
    a group of its own.  Groups join up all that near duplicates connect.  ``doc_id`` is unique.
    """
    spark = docs.sparkSession
    checkpoint_root(spark)
    paths = {name: scratch_path(spark, name) for name in ("sketches", "members", "texts")}

    def stored(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(paths[name])
        return spark.read.parquet(paths[name])

    sketched = stored(append_columns(docs, "text", SKETCH_FIELDS, sketch_texts, ["doc_id"]), "sketches")
    copies = sketched.where("key is not null").groupBy("key")
    distinct = copies.agg(F.min(F.struct("doc_id", "shingles", "sketches")).alias("r")).select("r.*")
    buckets = distinct.where("sketches is not null").select("doc_id", "shingles", F.explode("sketches").alias("bucket"))
    sizes = buckets.groupBy("bucket").agg(F.count("*").alias("n")).where("n > 1")
    members = stored(buckets.join(sizes, "bucket"), "members")
    matched = members.select("doc_id").distinct()
    # An inner join, as Spark would move a semi join below the early filter.
    texts = possibly_among(docs.select("doc_id", "text"), matched).join(matched, "doc_id")
    texts = stored(append_columns(texts, "text", [T.StructField("signature", T.ArrayType(T.LongType()))], signatures), "texts")

    # The document that shares the most sketches with others is the most typical of each bucket.
    weight = members.groupBy("doc_id").agg(F.sum("n").alias("weight"))
    shared = members.groupBy("doc_id").agg(F.sort_array(F.collect_set("bucket")).alias("buckets"))
    heads = (
        members.join(weight, "doc_id").groupBy("bucket")
        .agg(F.max(F.struct("weight", (-F.col("doc_id")).alias("id"), "shingles")).alias("h"))
        .select("bucket", (-F.col("h.id")).alias("head"), F.col("h.shingles").alias("head_shingles"))
    )
    headed = members.join(heads, "bucket")

    def pairs(candidates: DataFrame, a: str, b: str, size_a: str, size_b: str) -> DataFrame:
        close = F.least(size_a, size_b) >= SIMILARITY * F.greatest(size_a, size_b)
        return candidates.where(close & (F.col(a) != F.col(b))).select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).distinct()

    tried = pairs(headed, "doc_id", "head", "shingles", "head_shingles").checkpoint()
    links = linked(tried, texts).checkpoint()
    classes = components(links)

    def in_class(df: DataFrame, column: str, name: str) -> DataFrame:
        found = classes.select(F.col("doc_id").alias(column), F.col("class_id").alias("_class"))
        return df.join(found, column, "left").withColumn(name, F.coalesce("_class", column)).drop("_class")

    # Whoever is not in the class of a bucket's head is compared with all others there that are in another class.  Two texts meet once,
    # in the first bucket that both are in.
    settled = in_class(in_class(headed.where("n > 2 and doc_id != head"), "doc_id", "class_id"), "head", "head_class")
    settled = settled.join(texts.select("doc_id", "signature"), "doc_id").join(shared, "doc_id")
    carried = ("doc_id", "class_id", "shingles", "signature", "buckets")
    others = settled.where("class_id != head_class").select("bucket", *(F.col(c).alias(f"other_{c}") for c in carried))
    unlike = reduce(Column.__add__, [F.bit_count(F.col("signature")[i].bitwiseXOR(F.col("other_signature")[i])) for i in range(SIGNATURE_BITS // 64)])
    once = (F.col("class_id") == F.col("head_class")) | (F.col("doc_id") < F.col("other_doc_id"))
    first = F.array_min(F.array_intersect("buckets", "other_buckets")) == F.col("s.bucket")
    close = F.least("shingles", "other_shingles") >= SIMILARITY * F.greatest("shingles", "other_shingles")
    met = settled.alias("s").join(
        others.alias("o"),
        (F.col("s.bucket") == F.col("o.bucket")) & (F.col("class_id") != F.col("other_class_id")) & once & close
        & (unlike <= most_unlike(F.col("shingles"), F.col("other_shingles"))) & first,
    )
    again = pairs(met, "doc_id", "other_doc_id", "shingles", "other_shingles").join(tried, ["a", "b"], "left_anti").checkpoint()
    classes = components(links.union(linked(again, texts)))

    originals = copies.agg(F.min("doc_id").alias("original"))
    named = sketched.select("doc_id", "key").join(originals, "key", "left").select("doc_id", F.coalesce("original", "doc_id").alias("original"))
    found = classes.select(F.col("doc_id").alias("original"), "class_id")
    return named.join(found, "original", "left").select("doc_id", F.coalesce("class_id", "original").alias("class_id"))
