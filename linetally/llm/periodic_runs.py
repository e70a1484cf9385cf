"""Stretches of a text that repeat the same words over and over.

A run is a stretch of words with a smallest period that fits in at least twice and that no neighbouring
word extends. Every run holds a Lyndon root: under one of two opposite orders of the words, the longest
Lyndon word at some place is exactly one period of the run. Grouping suffixes as the first phase of a
suffix sorter does gives the longest Lyndon word at every place; each is then extended to both sides as
far as words one period apart agree.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import compress

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from linetally.llm.text import arrow_bytes

RUN = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])
REPETITION = "runs array<struct<start: long, length: long, period: long>>, collapsed string"


def lyndon_lengths(letters: list[int]) -> list[int]:
    """The length of the longest Lyndon word that starts at each place; letters are positive.

    A 0 parts texts: no word crosses it, and it has length 0 itself.

    Suffixes start in one group per letter. Groups are taken from the greatest down. Each member of a
    group extends the nearest earlier suffix of a smaller group: that suffix's Lyndon word grows by one
    group length for each member that points to it, and it moves to a new group just above its old one.
    A group's length is final when its turn comes.
    """
    found = [0] * len(letters)
    starts: dict[int, list[int]] = {}
    for place, letter in enumerate(letters, 1):
        if letter:
            starts.setdefault(letter, []).append(place)
    members = [starts[letter] for letter in sorted(starts)]
    group = [-1, *letters, -1]
    for number, places in enumerate(members):
        for place in places:
            group[place] = number
    parts = [-1, *(0 if letter else -1 for letter in letters)]
    size = [1] * len(members)
    below, above = list(range(-1, len(members) - 1)), [*range(1, len(members)), -1]
    left, right = list(range(-1, len(letters) + 1)), list(range(1, len(letters) + 3))
    now = len(members) - 1

    def moved(place: int, old: int, longer: int) -> int:
        """A new group just above the old one."""
        new, top = len(members), above[old]
        members.append([place])
        size.append(longer)
        below.append(old)
        above.append(top)
        above[old] = below[top] = new
        group[place] = new
        return new

    while now >= 0:
        length, pointed = size[now], []
        for place in members[now]:
            if group[place] != now:
                continue
            found[place - 1] = length
            before, after = left[place], right[place]
            right[before], left[after] = after, before
            if parts[before] < 0:
                continue
            if pointed and pointed[-1][0] == before:
                pointed[-1][1] += 1
            else:
                pointed.append([before, 1])
        if len(pointed) == 1:
            before, times = pointed[0]
            moved(before, group[before], size[group[before]] + times * length)
        elif pointed:
            # More members make a greater word, so those groups go in first and end up higher.
            pointed.sort(key=lambda x: -x[1])
            made: dict[tuple[int, int], int] = {}
            for before, times in pointed:
                old = group[before]
                new = made.get((times, old))
                if new is None:
                    made[times, old] = moved(before, old, size[old] + times * length)
                else:
                    members[new].append(before)
                    group[before] = new
        now = below[now]
    return found


class Agreement:
    """How far two places of a sequence agree, to the right or to the left, for many pairs at once.

    Equal stretches of 1, 2, 4, ... letters get equal numbers, as long as any repeat.
    """

    def __init__(self, letters: np.ndarray):
        self.size, self.names = len(letters), [letters]
        while len(last := self.names[-1]) > (step := 1 << (len(self.names) - 1)):
            pairs = last[:-step].astype(np.int64) * (int(last.max()) + 1) + last[step:]
            names, values = pd.factorize(pairs)
            if len(values) == len(names):
                break
            self.names.append(names.astype(np.int32))

    def _reach(self, first: np.ndarray, second: np.ndarray, back: bool) -> np.ndarray:
        total = np.zeros(len(first), np.int64)
        # Only the widest stretch can agree more than once in a row.
        for level in [len(self.names) - 1, *range(len(self.names) - 1, -1, -1)]:
            names, step = self.names[level], 1 << level
            a, b = (first - total - step + 1, second - total - step + 1) if back else (first + total, second + total)
            inside = (np.minimum(a, b) >= 0) & (np.maximum(a, b) < len(names))
            equal = inside.copy()
            equal[inside] = names[a[inside]] == names[b[inside]]
            total += equal * step
        return total

    def right(self, first: np.ndarray, second: np.ndarray) -> np.ndarray:
        return self._reach(first, second, back=False)

    def left(self, first: np.ndarray, second: np.ndarray) -> np.ndarray:
        """Places at and before the pair."""
        return self._reach(first, second, back=True)


def find_runs(letters: np.ndarray, least: int) -> np.ndarray:
    """(start, length, period) of all runs of at least `least` letters, by start, then period.

    Letters are positive; a 0 parts texts.
    """
    parts = letters == 0
    apart = np.where(parts, letters.max(initial=0) + np.cumsum(parts), letters)
    agreement, top, found = Agreement(apart), int(letters.max(initial=0)) + 1, []
    for ordered in (letters, np.where(parts, 0, top - letters)):
        period = np.array(lyndon_lengths(ordered.tolist()), np.int64)
        start = np.flatnonzero(period)
        period = period[start]
        before = agreement.left(start - 1, start + period - 1)
        length = before + period + agreement.right(start, start + period)
        keep = length >= np.maximum(least, 2 * period)
        found.append(np.column_stack([start - before, length, period])[keep])
    runs = np.unique(np.concatenate(found), axis=0)
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def _repeated(words: np.ndarray, text: np.ndarray, size: int) -> np.ndarray:
    """Places covered by windows of `size` words that their text holds more than once."""
    inside = np.flatnonzero(text[:-size + 1 or None] == text[size - 1:]) if len(words) >= size else np.zeros(0, np.int64)
    code = text[inside] * np.int64(0x9E3779B97F4A7C1)
    for k in range(size):
        code = code * np.int64(1_000_003) + words[inside + k]
    again = inside[pd.Series(code).duplicated(keep=False).to_numpy()]
    change = np.bincount(again, minlength=len(words) + 1) - np.bincount(again + size, minlength=len(words) + 1)
    return np.flatnonzero(np.cumsum(change[:-1]))


def runs_of_texts(texts: list[list[bytes]], least: int = 12) -> tuple[np.ndarray, np.ndarray]:
    """The runs of texts given as words: each run's text, and its (start, length, period).

    A run of n words repeats a window of half its least length at every place, so only stretches of
    such windows are looked at. They are told by hashes, which can only add stretches, never lose one.
    """
    sizes = np.fromiter(map(len, texts), np.int64, len(texts))
    words = [w for text in texts for w in text]
    hashes = np.fromiter(map(hash, words), np.int64, len(words))
    part, places, window = np.repeat(np.arange(len(texts)), sizes), np.arange(len(words)), -(-least // 2)
    while True:
        kept = _repeated(hashes[places], part, window)
        if len(kept) == len(places):
            break
        new = np.ones(len(kept), bool)
        new[1:] = (np.diff(kept) > 1) | (np.diff(part[kept]) != 0)
        places, part = places[kept], np.cumsum(new)
    if not len(places):
        return np.zeros(0, np.int64), np.zeros((0, 3), np.int64)
    letters = pd.factorize(np.array([words[i] for i in places.tolist()], object))[0] + 1
    gaps = np.flatnonzero(np.diff(part)) + 1
    runs = find_runs(np.insert(letters, gaps, 0), least)
    whole = np.insert(places, gaps, -1)[runs[:, 0]]
    ends = np.cumsum(sizes)
    text = np.searchsorted(ends, whole, side="right")
    return text, np.column_stack([whole - (ends - sizes)[text], runs[:, 1:]])


def repetition(text: Column, least: int = 12) -> Column:
    """Struct of a text's runs (`start`, `length` and `period` in words, by start, then period) and the
    text without their repeats: its words joined by single spaces, those of a run after its first period
    left out.

    Runs have at least `least` words and two periods. A null or empty text has no runs and no words.
    """

    def of_texts(raw: list[bytes]) -> pa.StructArray:
        texts = [t.split() for t in raw]
        number, runs = runs_of_texts(texts, least)
        bounds = np.searchsorted(number, np.arange(len(texts) + 1))
        collapsed = []
        for words, first, last in zip(texts, bounds[:-1].tolist(), bounds[1:].tolist(), strict=True):
            if first < last:
                keep = np.ones(len(words), bool)
                for start, length, period in runs[first:last].tolist():
                    keep[start + period:start + length] = False
                words = compress(words, keep.tolist())
            collapsed.append(b" ".join(words))
        listed = pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.StructArray.from_arrays([pa.array(c) for c in runs.T], fields=list(RUN)))
        return pa.StructArray.from_arrays([listed, pa.array(collapsed, pa.binary()).cast(pa.string())], ["runs", "collapsed"])

    def run(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays([of_texts(chunk) for chunk in arrow_bytes(texts)] or [of_texts([])])

    run.__annotations__ = {"texts": pa.Array, "return": pa.Array}
    return F.arrow_udf(run, REPETITION)(text.cast("binary"))
