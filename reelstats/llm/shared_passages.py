"""Removal of passages that stand earlier in the corpus, whatever surrounds them.

Each window of words has an anchor: the few words inside it that rank lowest.  Equal windows have equal anchors, so runs of windows
are dealt out by anchor, and each shard of anchors answers for its windows alone.  First only places and hashes travel.  A run equal to
an earlier one is gone as a whole, and one without repeats of its own whose anchor occurs nowhere else stays.  What is left is indexed word by word (see
``passage_index``), each different run once, and the runs are searched in that index.

A line that stands in a third of all documents does not fill one shard.  Anchors found often in a sample are avoided wherever a window
offers another, so only windows inside that line share one, and a task sends on equal runs once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reelstats.llm.hashing import find_words, mixed, span_hashes, windows
from reelstats.llm.passage_index import PassageIndex
from reelstats.llm.texts import append_columns, text_bytes, text_slices
from reelstats.session import checkpoint_root, scratch_path

WINDOW_WORDS = 20
ANCHOR_WORDS = 6
#: Longer runs with one anchor are cut, so that a search takes few steps.
RUN_WINDOWS = 64
#: Runs of a shard of places, and bytes of a shard of texts.
SHARD_RUNS = 500_000
SHARD_BYTES = 2_000_000

PLACE = ["doc", "text_key", "start"]
RUN_SCHEMA = "anchor long, content long, doc long, text_key long, start int, n int, loops boolean"


def anchored_runs(texts: pa.Array, common: np.ndarray) -> tuple[np.ndarray, ...]:
    """Runs of windows with one anchor: text, first word, number of windows, anchor, a hash of all their words, and
    whether some words recur so soon that the run may hold a window twice.

    ``common`` holds anchors to avoid, in ascending order.
    """
    data, bounds = text_bytes(texts)
    starts, ends, owner = find_words(data, bounds)
    words = span_hashes(data, starts, ends)
    first, hashes = windows(words, owner, WINDOW_WORDS)
    at, seeds = windows(words, owner, ANCHOR_WORDS)
    seeds >>= np.uint64(1)
    if len(common) and len(seeds):
        near = np.minimum(np.searchsorted(common, seeds), len(common) - 1)
        seeds |= (common[near] == seeds).astype(np.uint64) << np.uint64(63)
    ranks = np.zeros(len(words), np.uint64)
    ranks[at] = seeds
    soon = np.zeros(len(words) + 1, np.int64)
    for step in range(1, WINDOW_WORDS - ANCHOR_WORDS + 1):
        soon[step + 1 :] |= (ranks[step:] == ranks[:-step]) & (ranks[step:] != 0)
    soon = np.cumsum(soon)
    # The least of 15 neighbours, from the least of 8.
    for step in (1, 2, 4, WINDOW_WORDS - ANCHOR_WORDS - 7):
        ranks = np.minimum(ranks[:-step], ranks[step:])
    anchor = ranks[first]
    new = np.ones(len(first), bool)
    new[1:] = (anchor[1:] != anchor[:-1]) | (first[1:] != first[:-1] + 1)
    begin = np.flatnonzero(new)
    inside = np.arange(len(first)) - np.repeat(begin, np.diff(np.append(begin, len(first))))
    begin = np.flatnonzero(inside % RUN_WINDOWS == 0)
    sums = np.append(np.uint64(0), np.cumsum(mixed(hashes), dtype=np.uint64))
    end = np.append(begin[1:], len(first))
    word = first[begin]
    start = word - np.searchsorted(owner, owner[word])
    loops = soon[word + end - begin + WINDOW_WORDS - ANCHOR_WORDS] > soon[word]
    return owner[word], start, end - begin, anchor[begin] & np.uint64((1 << 63) - 1), mixed(sums[end] - sums[begin]), loops


class Sent:
    """Remembers where a task saw runs before, in a table of fixed size that forgets the older of two that clash."""

    SLOTS = 1 << 17

    def __init__(self):
        self.content, self.places = np.zeros(self.SLOTS, np.uint64), np.zeros((3, self.SLOTS), np.int64)

    def copies(self, content: np.ndarray, places: np.ndarray) -> np.ndarray:
        """Marks runs that equal one seen before whose place is earlier."""
        order = np.lexsort((*places[::-1], content))
        content, places = content[order], places[:, order]
        again = np.append(False, content[1:] == content[:-1])
        begin = np.flatnonzero(~again)
        head = begin[np.cumsum(~again) - 1]
        slot = (content % np.uint64(self.SLOTS)).astype(int)
        known = self.content[slot] == content
        later = (again & _after(places, places[:, head])) | (known & _after(places, self.places[:, slot]))
        fresh = begin[~later[begin]]
        self.content[slot[fresh]], self.places[:, slot[fresh]] = content[fresh], places[:, fresh]
        found = np.empty(len(order), bool)
        found[order] = later
        return found


def _after(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return (a[0] > b[0]) | (a[0] == b[0]) & ((a[1] > b[1]) | (a[1] == b[1]) & (a[2] > b[2]))


def _record(**columns: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_pydict({k: v.view(np.int64) if v.dtype == np.uint64 else v for k, v in columns.items()})


def _whole_shard(batches: Iterator[pa.RecordBatch]) -> pa.Table | None:
    held = list(batches)
    return pa.Table.from_batches(held).combine_chunks() if held else None


def find_runs(docs: DataFrame, common: np.ndarray) -> DataFrame:
    """The runs of all ``docs`` (doc, text_key, text).  A null ``content`` marks one that equals an earlier run."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sent = Sent()
        for batch in batches:
            for part in text_slices(batch, "text"):
                owner, start, n, anchor, content, loops = anchored_runs(part.column("text"), common)
                doc, key = (part.column(c).to_numpy()[owner] for c in ("doc", "text_key"))
                copy = sent.copies(content, np.stack([doc, key, start]))
                # What is settled needs no shard and is spread evenly.
                made = _record(anchor=np.where(copy, mixed(content + start.astype(np.uint64) + key.view(np.uint64)), anchor),
                               doc=doc, text_key=key, start=start.astype(np.int32), n=n.astype(np.int32), loops=loops)
                yield made.add_column(1, "content", pa.array(content.view(np.int64), mask=copy))

    return docs.mapInArrow(run, RUN_SCHEMA)


def settle_runs(runs: DataFrame, shards: int) -> DataFrame:
    """Of the runs that equal others, all but the first lose their ``content``; those that cannot hold a repeat are left out."""

    def settle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard = _whole_shard(batches)
        if shard is None:
            return
        open_ = shard["content"].is_valid().to_numpy()
        names = ["anchor", "content", *PLACE, "n", "loops"]
        columns = [(c.fill_null(0) if c.null_count else c).to_numpy() for c in shard.select(names).columns]
        anchor, content, doc, key, start, _, loops = (c[open_] for c in columns)
        order = np.lexsort((start, key, doc, content, anchor))
        anchor, content, place = anchor[order], content[order], np.stack([doc, key, start])[:, order]
        other = np.append(True, anchor[1:] != anchor[:-1])
        same = np.append(False, ~other[1:] & (content[1:] == content[:-1]))
        # A row that stands twice in the table has each run twice at the same place.
        twice = same & np.append(False, (place[:, 1:] == place[:, :-1]).all(axis=0))
        sizes = np.add.reduceat(~twice, np.flatnonzero(other), dtype=int) if len(other) else np.zeros(0, int)
        kept = ~twice & (loops[order] | np.repeat(sizes > 1, np.diff(np.append(np.flatnonzero(other), len(other)))))
        rows = np.append(np.flatnonzero(~open_), np.flatnonzero(open_)[order[kept]])
        copy = np.append(np.ones((~open_).sum(), bool), same[kept])
        made = _record(**{name: c[rows] for name, c in zip(names, columns, strict=True)})
        yield made.set_column(1, "content", pa.array(made.column("content").to_numpy(), mask=copy))

    return runs.repartition(shards, "anchor").mapInArrow(settle, RUN_SCHEMA)


def _run_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The text of each of a document's ``runs``."""
    for batch in batches:
        for part in text_slices(batch, "text"):
            data, bounds = text_bytes(part.column("text"))
            starts, ends, owner = find_words(data, bounds)
            runs = part.column("runs")
            sizes = np.diff(runs.offsets.to_numpy())
            row = np.repeat(np.arange(len(sizes)), sizes)
            start, n, anchor = (c.to_numpy() for c in runs.flatten().flatten())
            word = np.searchsorted(owner, row) + start
            blob = data.tobytes()
            texts = [blob[a:b] for a, b in zip(starts[word].tolist(), ends[word + n + WINDOW_WORDS - 2].tolist(), strict=True)]
            doc, key = (part.column(c).to_numpy()[row] for c in ("doc", "text_key"))
            yield _record(anchor=anchor, doc=doc, text_key=key, start=start).append_column("words", pa.array(texts, pa.binary()))


def _search_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Windows of a shard's runs that also start earlier, as runs of their own."""
    shard = _whole_shard(batches)
    if shard is None:
        return
    places = np.stack([shard[c].to_numpy() for c in PLACE])
    order = np.lexsort(places[::-1])
    order = order[np.append(True, (places[:, order[1:]] != places[:, order[:-1]]).any(axis=0))]
    data, bounds = text_bytes(shard["words"].take(pa.array(order)).combine_chunks().cast(pa.large_binary()).view(pa.large_string()))
    starts, ends, owner = find_words(data, bounds)
    symbols = np.unique(span_hashes(data, starts, ends), return_inverse=True)[1] + 1
    lengths = np.bincount(owner)
    stops = np.cumsum(lengths + 1) - 1
    text = np.zeros(stops[-1] + 1, np.int64)
    text[np.arange(len(owner)) + owner] = symbols
    longest = np.argsort(-lengths, kind="stable")
    found = PassageIndex(text, WINDOW_WORDS).repeated(text, stops[longest], lengths[longest])
    begin = np.flatnonzero(found & ~np.append(False, found[:-1]))
    end = np.flatnonzero(found & ~np.append(found[1:], False)) + 1
    run = np.searchsorted(stops, begin)
    doc, key, start = places[:, order[run]]
    yield _record(doc=doc, text_key=key, start=(start + begin - (stops - lengths)[run]).astype(np.int32), n=(end - begin).astype(np.int32))


def _without(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Texts without the words that the windows of their ``gone`` cover."""
    for batch in batches:
        for part in text_slices(batch, "text"):
            data, bounds = text_bytes(part.column("text"))
            starts, ends, owner = find_words(data, bounds)
            gone = part.column("gone")
            sizes = np.diff(gone.offsets.to_numpy())
            start, n = (c.to_numpy() for c in gone.flatten().flatten())
            word = np.searchsorted(owner, np.repeat(np.arange(len(sizes)), sizes)) + start
            change = np.zeros(len(owner) + 1, np.int64)
            np.add.at(change, word, 1)
            np.add.at(change, word + n + WINDOW_WORDS - 1, -1)
            kept = np.cumsum(change[:-1]) == 0
            starts, ends, left = starts[kept], ends[kept], owner[kept]
            # Words go on with one space, for which the byte after each is taken, but for a text's last.
            more = np.append(left[1:] == left[:-1], False)[: len(left)]
            change = np.zeros(len(data) + 2, np.int8)
            change[starts] += 1
            np.subtract.at(change, ends + more, 1)
            data = data.copy()
            data[ends[more]] = 0x20
            inside = np.cumsum(change[: len(data)], dtype=np.int8).astype(bool)
            offsets = np.append(0, np.cumsum(inside))[bounds]
            texts = pa.Array.from_buffers(pa.large_string(), len(sizes), [None, *(pa.py_buffer(x) for x in (offsets, data[inside]))])
            total = np.bincount(owner, minlength=len(sizes))
            removed = total - np.bincount(left, minlength=len(sizes))
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(total), pa.array(removed), texts.cast(pa.string())],
                                             ["doc_id", "n_words", "n_removed", "kept"])


def common_anchors(docs: DataFrame, documents: float, sample: int = 10_000, share: float = 0.002, most: int = 10_000) -> np.ndarray:
    """Up to ``most`` anchors that stand in at least ``share`` of about ``sample`` documents chosen by hash.

    They only decide how evenly work is spread, never what is found.
    """
    part = min(1.0, sample / max(1.0, documents))

    def anchors(texts: pa.Array) -> list:
        owner, _, _, anchor, *_ = anchored_runs(texts, np.zeros(0, np.uint64))
        owner, anchor = np.unique(np.stack([owner.astype(np.uint64), anchor]), axis=1)
        ends = np.cumsum(np.bincount(owner.astype(int), minlength=len(texts)))
        return [pa.ListArray.from_arrays(np.append(0, ends).astype(np.int32), anchor.view(np.int64))]

    chosen = docs.where(F.pmod("text_key", F.lit(1_000_000)) < part * 1_000_000)
    found = append_columns(chosen, "text", [T.StructField("anchors", T.ArrayType(T.LongType()))], anchors, [])
    counts = found.select(F.explode("anchors").alias("anchor")).groupBy("anchor").count()
    often = counts.where(F.col("count") > max(5, share * part * documents)).orderBy(F.desc("count"), "anchor").limit(most)
    return np.sort(np.array([r.anchor for r in often.collect()], np.int64)).view(np.uint64)


def remove_repeated_passages(docs: DataFrame) -> DataFrame:
    """``doc_id, n_words, n_removed, kept``: each text without the words of every window that also starts earlier.

    Words are runs of other characters than ASCII white space, windows have 20 of them, and ``kept`` joins the rest by single
    spaces.  Earlier is in a smaller ``doc_id`` (null being the smallest; equal ones go by a hash of the text), or further up in
    the same text.  All windows are judged on the texts as given.  Rows that agree in ``doc_id`` and text count as one
    document and get the same result.  A null text has no words.
    """
    spark = docs.sparkSession
    checkpoint_root(spark)
    keyed = docs.select(
        "doc_id", F.coalesce(F.col("doc_id").cast("long"), F.lit(-(1 << 63))).alias("doc"), F.xxhash64("text").alias("text_key"), "text"
    )
    size = docs.agg(F.count("*").alias("documents"), F.coalesce(F.sum(F.octet_length("text")), F.lit(0)).alias("bytes")).first()
    common = common_anchors(keyed, size.documents)

    runs = find_runs(keyed.select("doc", "text_key", "text"), common)
    path = scratch_path(spark, "passage-runs")
    # About one run in forty bytes of text.
    settle_runs(runs, 1 + size.bytes // (40 * SHARD_RUNS)).write.parquet(path)
    settled = spark.read.parquet(path)

    of_text = settled.where("content is not null").groupBy("doc", "text_key")
    wanted = of_text.agg(F.collect_list(F.struct("start", "n", "anchor")).alias("runs"), F.sum("n").alias("windows"))
    texts = keyed.join(wanted.select("doc", "text_key", "runs"), ["doc", "text_key"]).select("doc", "text_key", "text", "runs")
    texts = texts.mapInArrow(_run_texts, "anchor long, doc long, text_key long, start int, words binary")
    held = settled.where("content is not null").agg(F.coalesce(F.sum(6 * (F.col("n") + WINDOW_WORDS)), F.lit(0))).first()[0]
    found = texts.repartition(1 + held // SHARD_BYTES, "anchor").mapInArrow(_search_shard, "doc long, text_key long, start int, n int")

    gone = settled.where("content is null").select(*PLACE, "n").unionByName(found)
    gone = gone.groupBy("doc", "text_key").agg(F.collect_list(F.struct("start", "n")).alias("gone"))
    none = F.array().cast("array<struct<start:int,n:int>>")
    judged = keyed.join(gone, ["doc", "text_key"], "left").select("doc_id", "text", F.coalesce("gone", none).alias("gone"))
    doc_id = docs.schema["doc_id"].dataType.simpleString()
    return judged.mapInArrow(_without, f"doc_id {doc_id}, n_words long, n_removed long, kept string")
