"""Removal of passages that repeat across documents, found with FM-indexes.

Any window of words holds one least ten-word gram under a hash, its anchor, so equal windows have equal
anchors and meet in one shard. Neighbouring windows with one anchor form a stretch; equal stretches
are kept once, with their first document. Where an anchor has different stretches, a shard indexes
them: the grams, taken at every tenth word, are the symbols of an FM-index with a wavelet matrix, and
backward search over it gives each streamed window the range of its occurrences, and from it the first
document that holds it.

A passage that very many documents set in words of their own brings one anchor more different stretches
than a shard should hold. Those anchors are left to Spark: their windows are grouped by hash, so that the
first document of each is found in as many tasks as there are windows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linetally.llm.storage import saved
from linetally.llm.text import arrow_bytes

#: Symbols in a window; a gram is this part of it.
DEPTH = 5
#: Words that a shard indexes at a time; the stretches of one anchor stay together.
SHARD_WORDS = 1 << 21
#: Different stretches of one anchor that a shard takes; anchors with more are compared window by window.
MOST_STRETCHES = 256
#: A window with more than this part of all rows is common: there are fewer than 1,000 of those.
COMMON_SHARE = 1 / 1000
_M = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))


def hash_words(split: list[list[bytes]]) -> np.ndarray:
    """A 64-bit hash of every word, in order."""
    from xxhash import xxh64_intdigest

    known = {w: xxh64_intdigest(w) for w in set().union(*split)}
    return np.fromiter((known[w] for words in split for w in words), np.uint64, sum(map(len, split)))


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def gram_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """A hash of the `size` words from each place; places too near the end have none."""
    n = max(0, len(words) - size + 1)
    total = np.zeros(n, np.uint64)
    for k in range(size):
        total = total * _M + words[k:k + n]
    return _mixed(total)


def stretches(words: np.ndarray, sizes: np.ndarray, window: int) -> tuple[np.ndarray, ...]:
    """Runs of windows with one anchor: document, first word in it, windows, anchor, and content hash."""
    grams = gram_hashes(words, window // DEPTH)
    span, least, have = window - window // DEPTH + 1, grams, 1
    while have < span:
        step = min(have, span - have)
        least = np.minimum(least[:-step], least[step:]) if len(least) > step else least[:0]
        have += step
    ends = np.cumsum(sizes)
    owner = np.repeat(np.arange(len(sizes)), sizes)
    at = np.arange(len(least))
    at = at[at + window <= ends[owner[:len(least)]]]
    if not len(at):
        return tuple(np.zeros(0, k) for k in (np.int64, np.int64, np.int64, np.uint64, np.uint64))
    new = np.append(True, (np.diff(at) > 1) | (least[at[1:]] != least[at[:-1]]) | (owner[at[1:]] != owner[at[:-1]]))
    first = at[new]
    count = np.diff(np.append(np.flatnonzero(new), len(at)))
    sums = np.append(np.uint64(0), np.cumsum(words * np.cumprod(np.full(len(words), _M))))
    back = np.cumprod(np.full(len(words), _INVERSE))
    content = _mixed((sums[first + count + window - 1] - sums[first]) * back[first]) + count.astype(np.uint64)
    return owner[first], first - (ends - sizes)[owner[first]], count, least[first], content


class FmIndex:
    """Backward search for patterns of up to eight symbols; symbol 0 separates strings."""

    def __init__(self, text: np.ndarray) -> None:
        n, order = len(text), text
        for shift in (1, 2, 4):
            after = np.append(order[shift:], np.zeros(min(shift, n), order.dtype))
            order = np.unique(order * (n + 1) + after, return_inverse=True)[1]
        self.suffixes = np.argsort(order, kind="stable")
        column = text[self.suffixes - 1]
        self.starts = np.searchsorted(np.sort(text), np.arange(int(text.max()) + 2))
        self.levels: list[tuple[int, np.ndarray, int]] = []
        for bit in range(int(text.max()).bit_length() - 1, -1, -1):
            ones = column >> bit & 1
            before = np.append(0, np.cumsum(ones))
            self.levels.append((bit, before, n - int(before[-1])))
            column = np.concatenate([column[ones == 0], column[ones == 1]])
        self.first = self._place(np.arange(int(text.max()) + 1), np.zeros(int(text.max()) + 1, np.int64))

    def _place(self, symbol: np.ndarray, at: np.ndarray) -> np.ndarray:
        for bit, before, zeros in self.levels:
            ones = before[at]
            at = np.where(symbol >> bit & 1, zeros + ones, at - ones)
        return at

    def ranges(self, patterns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The suffixes, in sorted order, that start with each pattern (one per row)."""
        last = patterns[:, -1]
        low, high = self.starts[last], self.starts[last + 1]
        for symbol in patterns[:, -2::-1].T:
            low, high = (self.starts[symbol] + self._place(symbol, x) - self.first[symbol] for x in (low, high))
        return low, high


def first_holders(contents: list[np.ndarray], documents: np.ndarray, window: int) -> list[np.ndarray]:
    """For every window of each word sequence, the smallest document that holds it."""
    size = window // DEPTH
    grams = [gram_hashes(c, size) for c in contents]
    lengths = np.array([len(g) for g in grams])
    _, symbols = np.unique(np.concatenate(grams), return_inverse=True)
    symbols = symbols + 1
    owner = np.repeat(np.arange(len(grams)), lengths)
    start = np.cumsum(lengths) - lengths
    place = np.arange(len(symbols)) - start[owner]
    order = np.lexsort((place, place % size, owner))
    string = owner[order] * size + place[order] % size
    gaps = np.append(0, np.cumsum(np.diff(string) != 0))
    text = np.zeros(len(symbols) + int(gaps[-1]) + 1, np.int64)
    text[np.arange(len(symbols)) + gaps] = symbols[order]
    holder = np.full(len(text) + 1, np.iinfo(np.int64).max)
    holder[np.arange(len(symbols)) + gaps] = documents[owner[order]]
    index = FmIndex(text)
    holder = np.append(holder[index.suffixes], holder[-1])
    windows = np.flatnonzero(place + (DEPTH - 1) * size < lengths[owner])
    low, high = index.ranges(symbols[windows[:, None] + np.arange(DEPTH) * size])
    lows, one, same = np.unique(low, return_index=True, return_inverse=True)
    least = np.minimum.reduceat(holder, np.stack([lows, high[one]], axis=1).ravel())[::2]
    return np.split(least[same], np.cumsum(np.bincount(owner[windows], minlength=len(grams)))[:-1])


def shared_windows(stretches: DataFrame, window: int) -> DataFrame:
    """(anchor, content, found): the windows of each stretch that an earlier document holds too.

    `stretches` has anchor, content, id and words (64-bit hashes of the words).
    """
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            grams = [gram_hashes(np.frombuffer(w, np.uint64), window) for w in batch.column(3).to_pylist()]
            rows = pa.array(np.repeat(np.arange(len(grams)), [len(g) for g in grams]))
            if len(rows):
                yield pa.record_batch([*(batch.column(i).take(rows) for i in range(3)), pa.array(np.concatenate([np.arange(len(g)) for g in grams]).astype(np.int32)),
                                       pa.array(np.concatenate(grams).view(np.int64))], ["anchor", "content", "id", "place", "words"])

    windows = saved(stretches.select("anchor", "content", "id", "words").mapInArrow(
        cut, "anchor long, content long, id long, place int, words long"), "windows")
    first = saved(windows.groupBy("words").agg(F.min("id").alias("first"), F.max("id").alias("last"), F.count("*").alias("n")).where("first < last"), "first-holders")
    common = F.broadcast(first.where(F.col("n") > windows.count() * COMMON_SHARE).select("words", "first"))
    others = windows.join(common, "words", "left_anti").join(first.select("words", "first"), "words")
    later = windows.join(common, "words").unionByName(others).where("id > first")
    return later.groupBy("anchor", "content").agg(F.collect_list(F.array("place", F.col("place") + 1)).alias("found"))


def repeated_runs(docs: DataFrame, window: int) -> DataFrame:
    """(id, text_hash, runs): per document the word ranges that an earlier document holds too.

    `docs` has id, text_hash and text (binary).
    """
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = 0
            for texts in arrow_bytes(batch.column(2)):
                split = [t.split() for t in texts]
                owner, start, count, anchor, content = stretches(hash_words(split), np.array([len(x) for x in split]), window)
                rows = pa.array(owner + at)
                yield pa.record_batch([
                    batch.column(0).take(rows), batch.column(1).take(rows), pa.array(start.astype(np.int32)), pa.array(count.astype(np.int32)),
                    pa.array(anchor.view(np.int64)), pa.array(content.view(np.int64))], ["id", "text_hash", "start", "windows", "anchor", "content"])
                at += len(texts)

    cuts = saved(docs.select("id", "text_hash", "text").mapInArrow(
        cut, "id long, text_hash long, start int, windows int, anchor long, content long"), "stretches")
    kinds = saved(cuts.groupBy("anchor", "content").agg(
        F.min(F.struct("id", "text_hash", "start", "windows")).alias("at"), F.count("*").alias("n")), "contents")
    mixed = kinds.groupBy("anchor").agg(F.count("*").alias("kinds")).where("kinds > 1").select(
        "anchor", (F.col("kinds") > MOST_STRETCHES).alias("crowded"))
    wanted = kinds.join(mixed, "anchor").select("at.*", "anchor", "content", "crowded").groupBy("id", "text_hash").agg(
        F.collect_set(F.struct("start", "windows", "anchor", "content", "crowded")).alias("wanted"))

    def fetch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for doc, text, asked in zip(*(batch.column(i) for i in range(3)), strict=True):
                words = hash_words([text.as_py().split()])
                rows = [(x["anchor"], x["content"], doc.as_py(), x["crowded"], words[x["start"]:x["start"] + x["windows"] + window - 1].tobytes()) for x in asked.as_py()]
                yield pa.record_batch([pa.array(c) for c in zip(*rows, strict=True)], ["anchor", "content", "id", "crowded", "words"])

    asked = saved(docs.join(wanted, ["id", "text_hash"]).select("id", "text", "wanted").mapInArrow(
        fetch, "anchor long, content long, id long, crowded boolean, words binary"), "asked")
    shards = asked.where("not crowded").select("anchor", "content", "id", "words").repartition("anchor").sortWithinPartitions("anchor")

    def match(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple[int, int, int, np.ndarray]] = []
        size = 0

        def search() -> Iterator[pa.RecordBatch]:
            found = first_holders([h[3] for h in held], np.array([h[2] for h in held]), window)
            rows = [(anchor, content, _runs(np.flatnonzero(own < doc))) for (anchor, content, doc, _), own in zip(held, found, strict=True)]
            rows = [r for r in rows if r[2]]
            if rows:
                yield pa.record_batch([pa.array(c, k) for c, k in zip(zip(*rows, strict=True), (pa.int64(), pa.int64(), pa.list_(pa.list_(pa.int32()))), strict=True)], ["anchor", "content", "found"])

        for batch in batches:
            for row in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if size > SHARD_WORDS and row[0] != held[-1][0]:
                    yield from search()
                    held, size = [], 0
                held.append((*row[:3], np.frombuffer(row[3], np.uint64)))
                size += len(held[-1][3])
        if held:
            yield from search()

    matched = shards.mapInArrow(match, "anchor long, content long, found array<array<int>>").unionByName(shared_windows(asked.where("crowded"), window))
    told = kinds.join(matched, ["anchor", "content"], "left").where("n > 1 or found is not null").select(
        "anchor", "content", F.col("at.id").alias("first"), "found")
    whole = F.array(F.array(F.lit(0), F.col("windows")))
    runs = cuts.join(told, ["anchor", "content"]).withColumn("found", F.when(F.col("id") > F.col("first"), whole).otherwise(F.col("found")))
    return runs.where("found is not null").select("id", "text_hash", F.explode(F.transform(
        "found", lambda r: F.array(F.col("start") + r[0], F.col("start") + r[1] + window - 1))).alias("run")).groupBy("id", "text_hash").agg(F.collect_set("run").alias("runs"))


def _runs(places: np.ndarray) -> list[list[int]]:
    """Places as ranges [first, last + 1]."""
    breaks = np.flatnonzero(np.diff(places) > 1)
    return [[int(a), int(b) + 1] for a, b in zip(places[np.append(0, breaks + 1)], places[np.append(breaks, -1)], strict=True)] if len(places) else []


def without_repeats(docs: DataFrame, window: int = 50, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """(id, n_words, n_removed, kept): every text without the words that earlier documents share.

    A word goes if some window of `window` words around it (a multiple of five) also stands in a
    document with a smaller id, judged on the texts as given. `kept` has the other words, joined by
    one space, as UTF-8. A null text has no words; a document with a null id comes after all others;
    rows with equal ids do not count against each other, and a repeated row comes back each time.
    Windows are compared by 64-bit hashes.
    """
    last = F.lit(2**63 - 1)
    texts = docs.select(F.coalesce(F.col(id_column).cast("long"), last).alias("id"), F.coalesce(F.col(text_column).cast("binary"), F.lit(b"")).alias("text")).withColumn(
        "text_hash", F.xxhash64("text"))
    runs = saved(repeated_runs(texts, window), "runs")

    def clean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for doc, text, removed in zip(*(batch.column(i) for i in range(3)), strict=True):
                words = text.as_py().split()
                gone = np.zeros(len(words), bool)
                for a, b in removed.as_py() or ():
                    gone[a:b] = True
                kept = b" ".join([w for w, g in zip(words, gone.tolist(), strict=True) if not g]) if gone.any() else b" ".join(words)
                rows.append((doc.as_py(), len(words), int(gone.sum()), kept))
            if rows:
                yield pa.record_batch([pa.array(c, k) for c, k in zip(zip(*rows, strict=True), (pa.int64(), pa.int64(), pa.int64(), pa.binary()), strict=True)], ["id", "n_words", "n_removed", "kept"])

    joined = texts.join(runs, ["id", "text_hash"], "left").select("id", "text", "runs")
    return joined.mapInArrow(clean, "id long, n_words long, n_removed long, kept binary").select(
        F.nullif("id", last).alias(id_column), "n_words", "n_removed", "kept")
