"""A fold that depends on all earlier rows, over groups within and across tasks."""

import random

import pytest

from linetally.operators.folds import fold_sorted_groups


class Chain:
    """Gives a row at every third row of its group, and one at the end: a checksum of all rows so far."""

    def __init__(self, key):
        self.key, self.seen, self.code = key, 0, 7

    def add(self, at, text):
        self.seen, self.code = self.seen + 1, (self.code * 31 + (at or 0) + len(text or "")) % 1_000_003
        return [(*self.key, self.seen, self.code)] if self.seen % 3 == 0 else []

    def end(self):
        return [(*self.key, -self.seen, self.code)]


SCHEMA = "name string, seen long, code long"


@pytest.mark.parametrize("ranges", [1, 3, 13])
def test_fold_equals_one_pass_over_each_group(spark, ranges):
    draw = random.Random(5)
    # One group holds most rows, so it spans many ranges; others end or start within them.
    rows = [(draw.choice(["a", "hot", "hot", "hot", "hot", "z", None, f"k{i % 9}"]), i % 40 if i % 50 else None, "x" * (i % 5)) for i in range(600)]
    expected = []
    for name in {r[0] for r in rows}:
        chain = Chain((name,))
        for at, text in sorted((r[1:] for r in rows if r[0] == name), key=lambda r: (r[0] is not None, r)):
            expected += chain.add(at, text)
        expected += chain.end()
    table = spark.createDataFrame(rows, "name string, at long, text string").repartition(4)
    found = fold_sorted_groups(table.select("text", "name", "at"), ["name"], ["at", "text"], Chain, SCHEMA, ranges)
    assert sorted(map(tuple, found.collect()), key=str) == sorted(expected, key=str)


def test_no_rows(spark):
    assert fold_sorted_groups(spark.createDataFrame([], "name string, at long, text string"), ["name"], ["at", "text"], Chain, SCHEMA).count() == 0
