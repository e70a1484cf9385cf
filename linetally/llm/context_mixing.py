"""Scoring text with a language model that mixes the predictions of many contexts, bit by bit.

A text is read word by word. A common word is written in the bits of a Huffman code, any other one as a
mark and then in its letters; the text's end is a common word without letters. Each bit is predicted
from the bits before it in its word alone, after the previous word, and after the previous two words.
The predictions are mixed in the logistic domain, with weights chosen by how much the longer contexts
have seen, and a last table corrects the mix by what happened at similar predictions. Weights and
corrections are learned while reading, from predictions made before the bit is known.

The letters of other words are spelled in bytes and an end mark, each in the bits of a Huffman code, and
predicted in the same way from contexts of growing length within the word. So learning and scoring spell
each distinct word once. A mix adds these words' own frequencies. Counts lie in hashed tables of fixed
size. The probabilities of all texts add up to one at most.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linetally.llm.storage import saved
from linetally.llm.text import arrow_bytes

END = 256
#: Context lengths in bytes; the last stands for the whole word so far.
ORDERS = (1, 2, 3, 5, 99)
TABLE_BITS = 19
GATES, STEPS = 25, 24
#: Most words that every task holds; rarer ones are joined. Counts that a task holds before it joins them
#: and passes them on.
COMMON_WORDS, HELD_WORDS = 1 << 16, 1_000_000
#: Words that are spelled at a time, to learn and to score.
BATCH_WORDS, SCORED_WORDS = 1 << 15, 1 << 12
#: Groups of eight slots for what followed one or two words, a power of two; slots that are merged at a time;
#: words read between two updates; and tasks per core that learn, since each passes on a whole table.
NEIGHBOUR_GROUPS, MERGED_SLOTS, READ_WORDS, LEARNERS = 1 << 19, 1 << 12, 1 << 13, 2
_MIX = np.uint64(0x9E3779B97F4A7C15)


def huffman(weights: np.ndarray) -> list[str]:
    """The bits of each symbol."""
    codes = [""] * len(weights)
    heap = [(w, i, [i]) for i, w in enumerate(weights.tolist())]
    heapq.heapify(heap)
    while len(heap) > 1:
        (a, _, zeros), (b, tie, ones) = heapq.heappop(heap), heapq.heappop(heap)
        for bit, symbols in (("0", zeros), ("1", ones)):
            for s in symbols:
                codes[s] = bit + codes[s]
        heapq.heappush(heap, (a + b, tie, zeros + ones))
    return codes


class Bits(NamedTuple):
    """The bits of some words: their word, value, and table slot under each context."""

    word: np.ndarray
    value: np.ndarray
    slots: np.ndarray


def spell(words: list[bytes], codes: list[str]) -> Bits:
    """All bits of some words with their contexts."""
    sizes = np.fromiter(map(len, words), np.int64, len(words)) + 1
    ends = np.cumsum(sizes)
    symbols = np.full(int(ends[-1]), END)
    inside = np.ones(len(symbols), bool)
    inside[ends - 1] = False
    symbols[inside] = np.frombuffer(b"".join(words), np.uint8)
    owner = np.repeat(np.arange(len(words)), sizes)
    place = np.arange(len(symbols)) - np.repeat(ends - sizes, sizes)
    contexts, so_far = [], np.zeros(len(symbols), np.uint64)
    for back in range(1, ORDERS[-2] + 1):
        before = np.zeros(len(symbols), np.uint64)
        before[back:] = symbols[:-back] + 1
        so_far = (so_far + np.where(place >= back, before, 0).astype(np.uint64)) * _MIX
        so_far ^= so_far >> np.uint64(29)
        if back in ORDERS:
            contexts.append(so_far.copy())
    powers = np.cumprod(np.full(int(sizes.max()), _MIX | np.uint64(1)))
    sums = np.cumsum((symbols.astype(np.uint64) + np.uint64(1)) * powers[place])
    before = np.append(np.zeros(1, np.uint64), sums[:-1])
    contexts.append((before - np.repeat(before[ends - sizes], sizes)) * _MIX + place.astype(np.uint64))
    lengths = np.array([len(c) for c in codes])
    longest = int(lengths.max())
    table = np.zeros((len(codes), longest), np.int64)
    for s, code in enumerate(codes):
        table[s, :len(code)] = [int(b) for b in code]
    nodes = np.ones_like(table)
    for k in range(1, longest):
        nodes[:, k] = (nodes[:, k - 1] * 2 + table[:, k - 1]) % (1 << 40)
    used = lengths[symbols]
    at = np.repeat(np.arange(len(symbols)), used)
    depth = np.arange(len(at)) - np.repeat(np.cumsum(used) - used, used)
    symbol = symbols[at]
    node = nodes[symbol, depth].astype(np.uint64)
    slots = np.empty((len(ORDERS), len(at)), np.int64)
    for i, context in enumerate(contexts):
        mixed = (context[at] + node * np.uint64(0xD6E8FEB86659FD93)) * _MIX
        mixed = (mixed ^ (mixed >> np.uint64(32))) * _MIX
        slots[i] = (mixed >> np.uint64(64 - TABLE_BITS)).astype(np.int64) + (i << TABLE_BITS)
    return Bits(owner[at], table[symbol, depth], slots)


def _squash(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -20, 20)))


class Model(NamedTuple):
    """Counts of zeros and ones by slot, mixing weights by gate, and corrections by gate and step."""

    codes: list[str]
    zeros: np.ndarray
    ones: np.ndarray
    weights: np.ndarray
    refined: np.ndarray | None = None

    def inputs(self, bits: Bits, own: int) -> tuple[np.ndarray, np.ndarray]:
        """Each context's stretched prediction, and the gate; `own` occurrences of the word are left out."""
        value = own * bits.value.astype(np.float32)
        x = np.empty((len(ORDERS) + 1, len(bits.value)), np.float32)
        x[:-1], trust = judged(np.maximum(self.zeros[bits.slots] - (own - value), 0), np.maximum(self.ones[bits.slots] - value, 0))
        x[-1] = 0.3
        return x, (trust[-1] * np.uint8(5) + trust[-2]).astype(np.int64)

    def mixed(self, bits: Bits, own: int = 0) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        x, gate = self.inputs(bits, own)
        return mix_inputs(self.weights.T, x, gate), gate, x

    def chance(self, bits: Bits) -> np.ndarray:
        """The probability of each bit's value."""
        total, gate, _ = self.mixed(bits)
        one = _squash(total)
        if self.refined is not None:
            one = (one + self.refined[gate, _step(total)]) / 2
        one = np.clip(one, 1e-7, 1 - 1e-7)
        return np.where(bits.value == 1, one, 1 - one)

    def log10(self, words: list[bytes], often: np.ndarray, single: float) -> np.ndarray:
        """Each word's log10 probability, given its share of all tokens and that of words seen once."""
        out = []
        for k in range(0, len(words), SCORED_WORDS):
            part = words[k:k + SCORED_WORDS]
            bits = spell(part, self.codes)
            out.append(np.bincount(bits.word, np.log10(self.chance(bits)), minlength=len(part)))
        spelled = np.concatenate(out) if out else np.zeros(0)
        return np.log10((1 - single) * often + single * 10.0 ** np.maximum(spelled, -290)) + np.minimum(spelled + 290, 0) * (often == 0)


def _step(total: np.ndarray) -> np.ndarray:
    return np.clip((total + 12) * STEPS / 24, 0, STEPS - 1).astype(np.int64)


def plain_text(values: list[bytes]) -> pa.Array:
    """The values as strings, whatever their bytes."""
    return pc.cast(pa.array(values, pa.binary()), options=pc.CastOptions(target_type=pa.string(), allow_invalid_utf8=True))


def lower_words(texts: list[bytes]) -> tuple[pa.Array, np.ndarray]:
    """The lower-cased words of all texts, and how many each text has."""
    split = pc.ascii_split_whitespace(pc.ascii_lower(plain_text(texts)))
    words, owner = split.flatten(), pc.list_parent_indices(split)
    # White space at a text's edges leaves empty words.
    some = pc.greater(pc.binary_length(words), 0)
    return words.filter(some), np.bincount(owner.filter(some).to_numpy(), minlength=len(texts))


def word_numbers(words: pa.Array, known: pa.Array) -> np.ndarray:
    """Each word's place among the known ones; their number for all others."""
    return pc.index_in(words, value_set=known).fill_null(len(known)).to_numpy().astype(np.int64)


def count_words(docs: DataFrame, learns: Column, text_column: str = "text") -> DataFrame:
    """(word, n): every distinct lower-cased word and the end mark (an empty word), with its count in the
    documents to learn from; words of other documents have 0."""
    def joined(parts: list[pa.Table]) -> Iterator[pa.RecordBatch]:
        found = pa.concat_tables(parts).group_by("word", use_threads=False).aggregate([("n", "sum")])
        yield from found.select(["word", "n_sum"]).rename_columns(["word", "n"]).cast(schema).to_batches()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts: list[pa.Table] = []
        for batch in batches:
            flags, at = batch.column(0).to_numpy(zero_copy_only=False).astype(bool), 0
            for texts in arrow_bytes(batch.column(1)):
                own = flags[at:at + len(texts)]
                at += len(texts)
                words, sizes = lower_words(texts)
                coded = words.dictionary_encode()
                number, found = coded.indices.to_numpy(), coded.dictionary.cast(pa.binary())
                n = np.bincount(number, np.repeat(own, sizes), minlength=len(found)).astype(np.int64)
                # In the order of the text: the first end comes after the first text's words.
                first = int(number[:sizes[0]].max(initial=-1)) + 1
                parts.append(pa.table([pa.concat_arrays([found[:first], pa.array([b""]), found[first:]]), np.insert(n, first, own.sum())], schema=schema))
                if sum(map(len, parts)) > HELD_WORDS:
                    yield from joined(parts)
                    parts = []
        if parts:
            yield from joined(parts)

    schema = pa.schema([("word", pa.binary()), ("n", pa.int64())])
    return docs.select(learns, F.col(text_column).cast("binary")).mapInArrow(run, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n"))


def common_words(vocabulary: DataFrame) -> tuple[int, list[tuple[bytes, int]]]:
    """The least count that at most `COMMON_WORDS` words reach, and those words with their counts."""
    first = vocabulary.where("n > 0").orderBy(F.desc("n")).limit(COMMON_WORDS + 1).collect()
    # Of words that share a count, either all are common or none is.
    least = first[-1].n + 1 if len(first) > COMMON_WORDS else 1
    return least, [(bytes(r.word), r.n) for r in first if r.n >= least]


class WordCodes(NamedTuple):
    """The code of numbered words, the last of which stands for all others: where a word's bits and its groups of
    three bits start and how many they are; each bit's value, stretched prediction, and its turn: the bits of its group
    before it and its own; and each group's size and the node of the tree from which it goes on. What is counted for a group lies together."""

    start: np.ndarray
    length: np.ndarray
    value: np.ndarray
    alone: np.ndarray
    turn: np.ndarray
    first: np.ndarray
    groups: np.ndarray
    size: np.ndarray
    node: np.ndarray


def word_codes(counts: np.ndarray) -> WordCodes:
    codes = huffman(counts)
    length = np.array([len(c) for c in codes])
    numbers: dict[str, int] = {}
    node = np.array([numbers.setdefault(c[:k], len(numbers)) for c in codes for k in range(len(c))], np.int64)
    value = np.frombuffer("".join(codes).encode(), np.uint8) - ord("0")
    zeros, ones = (np.bincount(node, np.repeat(counts, length) * (value == v)) for v in (0, 1))
    alone = np.log(np.maximum(ones, 0.5) / np.maximum(zeros, 0.5)).astype(np.float32)
    start, at, groups = np.cumsum(length) - length, np.arange(len(node)), (length + 2) // 3
    back = (at - np.repeat(start, length)) % 3
    last, before = value[at - (back > 0)].astype(np.int64), value[at - 2 * (back > 1)].astype(np.int64)
    since = np.choose(back, [1, 2 + last, 4 + 2 * before + last])
    heads = np.flatnonzero(back == 0)
    return WordCodes(start, length, value, alone[node], (since * 2 + value).astype(np.uint8), np.cumsum(groups) - groups, groups, np.diff(heads, append=len(node)), node[heads].astype(np.uint64))


class WordBits(NamedTuple):
    """The bits of running words: their word, group, value, node's prediction and turn. For the
    contexts of one and of two previous words, each group has its first slot and a check that tells contexts in
    one slot apart."""

    word: np.ndarray
    group: np.ndarray
    value: np.ndarray
    alone: np.ndarray
    turn: np.ndarray
    slots: np.ndarray
    checks: np.ndarray


def places(start: np.ndarray, length: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For ranges that lie one after another: each element's range, and its place where the ranges start as given."""
    owner = np.repeat(np.arange(len(length)), length)
    return owner, np.arange(len(owner)) + np.repeat(start - np.cumsum(length) + length, length)


def word_bits(codes: WordCodes, index: np.ndarray, contexts: list[np.ndarray], slots: int) -> WordBits:
    word, place = places(codes.start[index], codes.length[index])
    owner, at = places(codes.first[index], codes.groups[index])
    keys = np.stack([c[owner] for c in contexts])
    keys += codes.node[at]
    keys *= _MIX
    checks, turn = (keys >> np.uint64(56)).astype(np.uint8), codes.turn[place]
    first = (keys >> np.uint64(20)).view(np.int64) & (slots - 8)
    return WordBits(word, np.repeat(np.arange(len(at)), codes.size[at]), turn & 1, codes.alone[place], turn, first, checks)


def word_contexts(index: np.ndarray, end: int) -> list[np.ndarray]:
    """Hashes of the word before each word and of the two before it. Every text ends with the end mark, so
    that stands before the next one, and nothing before it counts."""
    one = np.append(end, index)[:len(index)]
    two = np.where(one == end, end, np.append([end, end], index)[:len(index)])
    keys = [(one + 1).astype(np.uint64) * _MIX, ((one + 1 << 32) + two + 1).astype(np.uint64) * np.uint64(0xD6E8FEB86659FD93)]
    return [(k ^ (k >> np.uint64(31))) * _MIX for k in keys]


class Neighbours(NamedTuple):
    """What is known of running words: their code, mixing weights by input and gate, corrections by gate and
    step, and the table of contexts. A slot holds a check (8 bits), the trust (8) and the stretched prediction
    in steps of 1/2048 (16)."""

    codes: WordCodes
    weights: np.ndarray
    refined: np.ndarray
    table: np.ndarray

    def inputs(self, bits: WordBits) -> tuple[list[np.ndarray], np.ndarray]:
        """Each context's stretched prediction, and the gate."""
        x, gate = [bits.alone], 0
        since = bits.turn >> 1
        for k, (slot, check) in enumerate(zip(bits.slots, bits.checks, strict=True)):
            cell = self.table[slot[bits.group] | since]
            cell *= (cell >> 24) == check[bits.group]
            x.append(cell.astype(np.uint16).view(np.int16) * np.float32(1 / 2048))
            gate = gate + (cell >> 16 & 7) * 5**k
        return x, gate.astype(np.int64)

    def log10(self, index: np.ndarray, end: int) -> np.ndarray:
        """The log10 probability of each of some running words after those before it."""
        out, contexts = np.zeros(len(index)), word_contexts(index, end)
        for k in range(0, len(index), READ_WORDS):
            part = slice(k, k + READ_WORDS)
            bits = word_bits(self.codes, index[part], [c[part] for c in contexts], len(self.table))
            x, gate = self.inputs(bits)
            total = mix_inputs(self.weights, x, gate)
            one = np.clip((_squash(total) + self.refined[gate * STEPS + _step(total)]) / 2, 1e-6, 1 - 1e-6)
            out[part] = np.bincount(bits.word, np.log(np.where(bits.value, one, 1 - one)), minlength=len(index[part]))
        return out / np.log(10)


def mix_inputs(weights: np.ndarray, x: list[np.ndarray] | np.ndarray, gate: np.ndarray) -> np.ndarray:
    return sum(w[gate] * xi for w, xi in zip(weights, x, strict=True))


class Reader:
    """Learns from running words: predicts each bit, then corrects the weights and counts the bit.

    A slot belongs to one context, until others have met it more often than that one was seen; from 255 times
    on it stays.
    """

    def __init__(self, codes: WordCodes, slots: int) -> None:
        self.codes = codes
        #: Zeros in the lower half, ones in the upper one.
        self.counts, self.missed, self.checks = np.full(slots, 0, np.int64), np.full(slots, 0, np.uint8), np.full(slots, 0, np.uint8)
        self.weights = np.full((3, GATES), 0.4, np.float32)
        self.weights[0, 0] = 1
        self.seen, self.cells = np.zeros(GATES), np.zeros((2, GATES * STEPS))

    def read(self, index: np.ndarray, end: int) -> None:
        contexts = word_contexts(index, end)
        # A short text is also read in several parts, so that weights are learned from it.
        edges = np.linspace(0, len(index), len(index) // READ_WORDS + 17).astype(int)
        for a, b in zip(edges, edges[1:], strict=False):
            bits = word_bits(self.codes, index[a:b], [c[a:b] for c in contexts], len(self.counts))
            held = self.weigh(bits)
            added = np.array([1, 1 << 32])[bits.value]
            for (slot, seen), check in zip(held, bits.checks, strict=True):
                self.count(slot, check[bits.group], seen, added)

    def weigh(self, bits: WordBits) -> list[tuple[np.ndarray, np.ndarray]]:
        """Correct weights and table; returns every bit's slots and how many bits their contexts have seen."""
        x, gate, held, since = [bits.alone], 0, [], bits.turn >> 1
        for k, (first, check) in enumerate(zip(bits.slots, bits.checks, strict=True)):
            slot = first[bits.group] | since
            zeros, ones = self.counts[slot].view(np.uint32).reshape(-1, 2).T.astype(np.float32)
            held.append((slot, zeros + ones))
            own = self.checks[slot] == check[bits.group]
            prediction, trust = judged(zeros * own, ones * own)
            x.append(prediction)
            gate = gate + trust * np.uint8(5**k)
        gate = gate.astype(np.int64)
        total = mix_inputs(self.weights, x, gate)
        cell = gate * STEPS + _step(total)
        now = np.bincount(cell * 2 + bits.value, minlength=2 * GATES * STEPS).reshape(-1, 2)
        self.cells += [now[:, 1], now.sum(axis=1)]
        mass = now.reshape(GATES, -1).sum(axis=1)
        error = bits.value - _squash(total)
        for w, xi in zip(self.weights, x, strict=True):
            w += 0.3 * np.bincount(gate, error * xi, minlength=GATES) / np.maximum(mass, 64)
        self.seen += mass
        return held

    def count(self, slot: np.ndarray, check: np.ndarray, seen: np.ndarray, added: np.ndarray) -> None:
        other = np.flatnonzero(self.checks[slot] != check)
        met = slot[other]
        missed = self.missed[met] + np.uint8(1)
        free = missed > seen[other]
        self.missed[met] = missed * ~free
        taken = met[free]
        self.checks[taken], self.counts[taken] = check[other[free]], 0
        np.add.at(self.counts, slot, added * (self.checks[slot] == check))


def judged(zeros: np.ndarray, ones: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The stretched prediction from a context's zeros and ones, and how far it is trusted: 4 from 15 bits on."""
    few, seen = np.float32(0.05), zeros + ones
    return np.log((ones + few) / (zeros + few)), sum((seen >= n).view(np.uint8) for n in (1, 3, 7, 15))


def merge_slots(rows: pa.Table) -> pa.Table:
    """One part of the table from all tasks' counts: the context that a task saw most often keeps its slot. The part
    before the first has sums of weights and corrections."""
    if rows["part"][0].as_py() < 0:
        # In a fixed order, so that the sums are equal in each run.
        sums = np.sum([np.frombuffer(x) for x in sorted(rows["counts"].to_pylist())], axis=0)
        return pa.table({"part": rows["part"][:1], "cells": pa.array([sums.tobytes()], pa.binary())})
    counts = np.stack([np.frombuffer(x, np.int64) for x in rows["counts"].to_pylist()])
    checks = np.stack([np.frombuffer(x, np.uint8) for x in rows["checks"].to_pylist()])
    zeros, ones = counts & 0xFFFFFFFF, counts >> 32
    # Of equally frequent contexts the one with the greatest check stays, whatever the order of the rows.
    check = np.take_along_axis(checks, ((zeros + ones) * 256 + checks).argmax(axis=0)[None], 0)[0]
    same = checks == check
    prediction, trust = judged(*((n * same).sum(axis=0).astype(np.float32) for n in (zeros, ones)))
    level = np.clip(np.round(prediction * 2048), -32767, 32767).astype(np.int16).view(np.uint16)
    cells = check.astype(np.uint32) << 24 | trust.astype(np.uint32) << 16 | level
    return pa.table({"part": rows["part"][:1], "cells": pa.array([cells.astype(np.uint32).tobytes()], pa.binary())})


def learn_neighbours(docs: DataFrame, taught: Column, text_column: str, words: list[tuple[bytes, int]], others: int = 0) -> Neighbours:
    """Learn from the running text of the documents to learn from what follows one and two words.

    `words` are the common ones with their counts; `others` is how many tokens are none of them. Every
    task reads its texts in their order; its counts, weights and corrections are then joined.
    """
    context, slots = docs.sparkSession.sparkContext, 8 * NEIGHBOUR_GROUPS
    codes = word_codes(np.array([*(n for _, n in words), max(1, others)], float))
    shared = context.broadcast((plain_text([w for w, _ in words]), codes))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, codes = shared.value
        reader, end = Reader(codes, slots), int(word_numbers(pa.array([""]), known)[0])
        for batch in batches:
            for texts in arrow_bytes(batch.column(0)):
                found, sizes = lower_words(texts)
                reader.read(np.insert(word_numbers(found, known), np.cumsum(sizes), end), end)
        if not reader.seen.any():
            return
        for k in range(0, slots, MERGED_SLOTS):
            part = slice(k, k + MERGED_SLOTS)
            if reader.counts[part].any():
                yield pa.record_batch([pa.array([k]), pa.array([reader.counts[part].tobytes()]), pa.array([reader.checks[part].tobytes()])], names)
        learned = np.concatenate([reader.seen, (reader.weights * reader.seen).ravel(), reader.cells.ravel()])
        yield pa.record_batch([pa.array([-1]), pa.array([learned.tobytes()]), pa.array([b""])], names)

    names = ["part", "counts", "checks"]
    texts = docs.where(taught).select(F.col(text_column).cast("binary")).coalesce(LEARNERS * context.defaultParallelism)
    found = texts.mapInArrow(read, "part long, counts binary, checks binary").groupBy("part").applyInArrow(merge_slots, "part long, cells binary")
    table, sums = np.zeros(slots, np.uint32), np.zeros(GATES * (4 + 2 * STEPS))
    for part, cells in found.collect():
        if part < 0:
            sums = np.frombuffer(cells)
        else:
            table[part:part + MERGED_SLOTS] = np.frombuffer(cells, np.uint32)
    seen, weights = sums[:GATES], sums[GATES:4 * GATES].reshape(3, GATES)
    start = Reader(codes, 1).weights
    hits, n = sums[4 * GATES:].reshape(2, GATES * STEPS)
    middle = np.tile(_squash((np.arange(STEPS) + 0.5) * 24 / STEPS - 12), GATES)
    return Neighbours(codes, np.where(seen > 0, weights / np.maximum(seen, 1), start).astype(np.float32), ((hits + 8 * middle) / (n + 8)).astype(np.float32), table)


def learn(vocabulary: DataFrame, common: list[tuple[bytes, int]]) -> Model:
    """Learn from all counted words: context counts, then weights and corrections together.

    Every pass runs in tasks over the whole vocabulary; what they return is bounded by the tables.
    """
    letters = np.ones(END + 1)
    for word, n in common:
        np.add.at(letters, np.frombuffer(word, np.uint8), n)
        letters[END] += n
    codes = huffman(letters)
    trained = vocabulary.where("n > 0").select("word")

    def batches_of(batches: Iterator[pa.RecordBatch]) -> Iterator[Bits]:
        for batch in batches:
            for k in range(0, batch.num_rows, BATCH_WORDS):
                yield spell(batch.column(0).slice(k, BATCH_WORDS).to_pylist(), codes)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tables = np.zeros((2, len(ORDERS) << TABLE_BITS))
        for bits in batches_of(batches):
            for value in (0, 1):
                tables[value] += np.bincount(bits.slots[:, bits.value == value].ravel(), minlength=tables.shape[1])
        slot = np.flatnonzero(tables.any(axis=0))
        yield pa.record_batch([pa.array(slot.astype(np.int32)), *(pa.array(t[slot]) for t in tables)], ["slot", "zeros", "ones"])

    found = trained.mapInArrow(count, "slot int, zeros double, ones double").groupBy("slot").agg(
        F.sum("zeros").cast("float").alias("zeros"), F.sum("ones").cast("float").alias("ones")).toArrow()
    zeros, ones = np.zeros((2, len(ORDERS) << TABLE_BITS), np.float32)
    slot = found["slot"].to_numpy()
    zeros[slot], ones[slot] = found["zeros"].to_numpy(), found["ones"].to_numpy()
    start = np.full((GATES, len(ORDERS) + 1), 0.35, np.float32)
    shared = trained.sparkSession.sparkContext.broadcast(Model(codes, zeros, ones, start))

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model, seen, cells = shared.value, np.zeros(GATES), np.zeros((2, GATES * STEPS))
        model = model._replace(weights=start.astype(float))
        for bits in batches_of(batches):
            for cut in np.array_split(np.arange(len(bits.value)), max(1, len(bits.value) // 8192)):
                part = Bits(bits.word[cut], bits.value[cut], bits.slots[:, cut])
                total, gate, x = model.mixed(part, own=1)
                mass = np.bincount(gate, minlength=GATES)
                error = part.value - _squash(total)
                slope = np.stack([np.bincount(gate, error * xi, minlength=GATES) for xi in x], axis=1)
                model.weights[:] += 0.3 * slope / np.maximum(mass, 1)[:, None]
                seen += mass
                cell = gate * STEPS + _step(total)
                cells += [np.bincount(cell, part.value, minlength=GATES * STEPS), np.bincount(cell, minlength=GATES * STEPS)]
        sums = np.concatenate([seen[:, None], model.weights * seen[:, None], *cells.reshape(2, GATES, STEPS)], axis=1)
        yield pa.record_batch([pa.array(np.arange(GATES)), pa.array(sums.tolist())], ["gate", "sums"])

    width = 1 + start.shape[1]
    middle = _squash((np.arange(STEPS) + 0.5) * 24 / STEPS - 12)
    weights, refined = start.copy(), np.tile(middle, (GATES, 1))
    columns = [F.sum(F.col("sums")[i]).alias(f"s{i}") for i in range(width + 2 * STEPS)]
    for gate, seen, *own in trained.mapInArrow(weigh, "gate long, sums array<double>").groupBy("gate").agg(*columns).collect():
        if seen:
            weights[gate] = np.array(own[:width - 1]) / seen
            hits, n = np.array(own[width - 1:]).reshape(2, STEPS)
            refined[gate] = (hits + 8 * middle) / (n + 8)
    return Model(codes, zeros, ones, weights, refined)


def score_texts(docs: DataFrame, learns: Column, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Score every text under the model learned from the documents that `learns` selects.

    Returns, per row: the id, `held_out`, `n_tokens` (lower-cased words and one end), `n_known` of
    them seen in training, `train_tokens`, `base_score` (log10 probability by add-one word counts),
    `score` (by the mixed model, in the order of the text) and `bits_per_byte` of the words with one byte between them. A null
    text is empty and has an end only. Repeated rows are scored one by one; where `learns` is null
    the document is learned from. Words are told apart by 64-bit hashes when counts are joined.
    """
    taught = F.coalesce(learns, F.lit(True))
    vocabulary = saved(count_words(docs, taught, text_column), "vocabulary")
    tokens, known, once = vocabulary.where("n > 0").agg(
        F.coalesce(F.sum("n"), F.lit(0)), F.count("*"), F.count(F.when(F.col("n") == 1, 1))).first()
    _, common = common_words(vocabulary)
    model = learn(vocabulary, common)
    # Words seen once are spelled, as new ones are.
    common = [(w, n) for w, n in common if n > 1]
    others = tokens - sum(n for _, n in common)
    single = (once + 1) / (others + 1)
    context = docs.sparkSession.sparkContext
    shared = context.broadcast(model)
    most = np.log10(tokens + known + 1)
    held = sorted(common)
    counts = np.array([n for _, n in held], float)
    table = context.broadcast((
        plain_text([w for w, _ in held]), np.log10(counts + 1) - most, learn_neighbours(docs, taught, text_column, held, others)))

    def rate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from xxhash import xxh64_intdigest

        for batch in batches:
            words, n = batch.column(0).to_pylist(), batch.column(1).to_numpy()
            keys = np.array([xxh64_intdigest(w) for w in words], np.uint64).view(np.int64)
            yield pa.record_batch([pa.array(keys), pa.array((n > 0).astype(np.int64)), pa.array(np.log10(n + 1.0) - most), pa.array(shared.value.log10(words, n / max(1, others), single))], ["key", "known", "base", "model"])

    least = min((n for _, n in common), default=1)
    rare = vocabulary.where(F.col("n") < least) if common else vocabulary
    rated = rare.mapInArrow(rate, "key long, known long, base double, model double")

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from xxhash import xxh64_intdigest

        frequent, base, neighbours = table.value
        base, rare = np.append(base, 0.0), len(frequent)
        end = int(word_numbers(pa.array([""]), frequent)[0])
        for batch in batches:
            rows, at = batch.column(0).to_numpy(), 0
            for texts in arrow_bytes(batch.column(1)):
                own = rows[at:at + len(texts)]
                at += len(texts)
                words, sizes = lower_words(texts)
                index, ends = word_numbers(words, frequent), np.cumsum(sizes)
                keys = np.zeros(len(index), np.uint64)
                keys[index == rare] = [xxh64_intdigest(w) for w in words.filter(pa.array(index == rare)).cast(pa.binary()).to_pylist()]
                letters = np.bincount(np.repeat(np.arange(len(texts)), sizes), pc.binary_length(words).to_numpy(), minlength=len(texts))
                index, keys = np.insert(index, ends, end), np.insert(keys, ends, xxh64_intdigest(b""))
                owner, other = np.repeat(np.arange(len(texts)), sizes + 1), np.flatnonzero(index == rare)
                keys = keys[other].view(np.int64)
                # Here a rare word gets the chance that some rare word follows; its own among them is joined later.
                chance = neighbours.log10(index, end)
                size = len(texts)
                whole = [np.bincount(x, w, minlength=size) for x, w in (
                    (owner, None), (owner[index < rare], None), (owner, base[index]), (owner, chance))]
                length = np.maximum(letters.astype(np.int64) + sizes - 1, 0)
                no, none = np.zeros(len(other), np.int64), pa.nulls(len(other))
                place = slice(at - size, at)
                yield pa.record_batch([
                    pa.array(np.append(own, own[owner[other]])), *(pa.concat_arrays([batch.column(i)[place], none.cast(batch.column(i).type)]) for i in (2, 3)),
                    pa.array(np.append(own, keys)), pa.array(np.arange(size + len(other)) >= size),
                    *(pa.array(np.append(x, no)) for x in (whole[0], whole[1], length)), *(pa.array(np.append(x, no.astype(float))) for x in whole[2:])],
                    [c.split()[0] for c in PARTS.split(", ")])

    parts = docs.select(
        F.monotonically_increasing_id().alias("row"), F.col(text_column).cast("binary").alias("text"), F.col(id_column).cast("long").alias("id"),
        (~taught).alias("held_out")).mapInArrow(sums, PARTS)
    met = parts.join(rated, (parts["key"] == rated["key"]) & parts["rare"], "left")
    added = {c: F.sum(F.coalesce(c, F.lit(0))) for c in ("n_tokens", "n_known", "n_bytes", "base_score", "score", "known", "base", "model")}
    total = met.groupBy("row").agg(F.max("id").alias(id_column), F.max("held_out").alias("held_out"), *[x.alias(f"_{c}") for c, x in added.items()])
    score = F.col("_score") + F.col("_model")
    return total.select(
        id_column, "held_out", F.col("_n_tokens").alias("n_tokens"), (F.col("_n_known") + F.col("_known")).alias("n_known"),
        F.lit(int(tokens)).cast("long").alias("train_tokens"), (F.col("_base_score") + F.col("_base")).alias("base_score"), score.alias("score"),
        (-score / F.log10(F.lit(2.0)) / F.greatest("_n_bytes", F.lit(1))).alias("bits_per_byte"))


PARTS = (
    "row long, id long, held_out boolean, key long, rare boolean, n_tokens long, n_known long, n_bytes long, "
    "base_score double, score double"
)
