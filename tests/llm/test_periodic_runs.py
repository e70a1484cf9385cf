"""Runs against plain versions that try every period and compare every suffix."""

import random

import numpy as np
import pytest

from linetally.llm.periodic_runs import find_runs, lyndon_lengths, repetition, runs_of_texts


def plain_lyndon(letters):
    """The longest Lyndon word at a place ends where the next smaller suffix starts."""
    n = len(letters)
    return [next((j for j in range(i + 1, n) if letters[j:] < letters[i:]), n) - i for i in range(n)]


def plain_runs(letters, least):
    found, n = [], len(letters)
    for period in range(1, n // 2 + 1):
        same = [i + period < n and letters[i] == letters[i + period] for i in range(n)]
        i = 0
        while i < n:
            start = i
            while same[i]:
                i += 1
            length = i - start + period
            part = letters[start:start + length]
            if i > start and length >= max(least, 2 * period) and not any(part[q:] == part[:-q] for q in range(1, period)):
                found.append((start, length, period))
            i += 1
    return sorted(found, key=lambda r: (r[0], r[2]))


@pytest.mark.parametrize("seed", range(4))
def test_lyndon_words_and_runs_equal_the_plain_versions(seed):
    draw = random.Random(seed)
    for _ in range(300):
        letters = [draw.randint(1, seed + 1) for _ in range(draw.randint(0, 30))]
        assert lyndon_lengths(letters) == plain_lyndon(letters)
        assert [tuple(r) for r in find_runs(np.array(letters, np.int64), 2).tolist()] == plain_runs(letters, 2)


def test_runs_of_many_texts(spark):
    draw = random.Random(7)
    texts = [[bytes([97 + draw.randrange(kinds)]) for _ in range(draw.randint(0, 80))] for kinds in (1, 2, 2, 3, 3, 9) * 20]
    number, runs = runs_of_texts(texts)
    assert [(i, *r) for i, r in zip(number.tolist(), runs.tolist())] == [(i, *r) for i, t in enumerate(texts) for r in plain_runs(t, 12)]


def test_text_without_its_repeats(spark):
    many = "a b c " * 50_000
    rows = [(1, "x " + "one two three\n" * 5 + "end"), (2, None), (3, " \t "), (4, "no repeats here"), (5, many), (5, many), (None, "é " * 12)]
    docs = spark.createDataFrame([(i, t, "made up") for i, t in rows], "doc_id long, text string, runs string")
    found = [(r.doc_id, [tuple(x) for x in r.x.runs], r.x.collapsed) for r in docs.select("doc_id", repetition(docs["text"]).alias("x")).collect()]
    assert found == [
        (1, [(1, 15, 3)], "x one two three end"), (2, [], ""), (3, [], ""), (4, [], "no repeats here"),
        (5, [(0, 150_000, 3)], "a b c"), (5, [(0, 150_000, 3)], "a b c"), (None, [(0, 12, 1)], "é")]
    assert docs.limit(0).select(repetition(docs["text"])).count() == 0
