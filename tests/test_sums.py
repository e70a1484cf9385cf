"""Tables of sums that grow by additions, and traffic totals under corrected deliveries."""

import pytest
from pyspark.sql import functions as F

from linetally.plans.corrections import FileTotals
from linetally.sinks.sums import SummedTable
from tests.conftest import line_table


def _counts(spark, words):
    return spark.createDataFrame([(w, 1) for w in words], "word string, cnt long")


def test_additions_rewrite_only_the_ranges_they_touch(spark, scratch):
    table = SummedTable(spark, f"{scratch}/words", "word", ["cnt"], "word string, cnt long", ranges=4)
    first = [f"w{i:02d}" for i in range(40)] * 2 + [None, ""]
    assert table.current().count() == 0
    table.add(_counts(spark, first), "monday")
    before = table.pieces()
    assert len(before) == 4
    # Words of the last range only.
    table.add(_counts(spark, ["w38", "w39", "w39", "zz"]), "tuesday")
    assert table.add(_counts(spark, ["w00"]), "tuesday") is False
    assert [p for p in table.pieces() if p not in before] == [p for p in table.pieces() if p.range == 3 and p not in before]
    expected = {w: first.count(w) for w in first} | {"w38": 3, "w39": 4, "zz": 1}
    assert {r.word: r.cnt for r in table.current().collect()} == expected
    assert table.merge(least=2) == [3]
    after = table.pieces()
    assert [p for p in after if p.range < 3] == [p for p in before if p.range < 3]
    assert [p.merged for p in after if p.range == 3] == [True]
    assert {r.word: r.cnt for r in table.current().collect()} == expected


def test_an_addition_that_dies_changes_nothing(spark, scratch):
    table = SummedTable(spark, f"{scratch}/words", "word", ["cnt"], "word string, cnt long", ranges=2)
    table.add(_counts(spark, []), "empty")
    table.add(_counts(spark, ["a", "b"]), "first")
    dying = _counts(spark, ["a", "c"]).withColumn("cnt", F.when(F.col("word") == "a", 1).otherwise(F.raise_error(F.lit("lost")).cast("long")))
    with pytest.raises(Exception, match="lost"):
        table.add(dying, "second")
    assert {tuple(r) for r in table.current().collect()} == {("a", 1), ("b", 1)}
    assert table.add(_counts(spark, ["a", "c"]), "second")
    assert {tuple(r) for r in table.current().collect()} == {("a", 2), ("b", 1), ("c", 1)}


def _log(spark, *rows):
    return line_table(spark, [(f, i, f"1\t{phone}\t{up}\t{down}\tok") for i, (f, phone, up, down) in enumerate(rows)])


def _files(spark, *names):
    return spark.createDataFrame([(n,) for n in names], "src_file string")


def test_a_corrected_file_replaces_its_share(spark, scratch):
    totals = FileTotals(spark, scratch, ranges=2)

    def now():
        return {r.phone: (r.up_flow, r.down_flow, r.sum_flow) for r in totals.current().collect()}

    totals.deliver(_log(spark, ("a", "136", 1, 2), ("a", "137", 5, 5), ("b", "136", 10, 20), ("b", "138", 0, 0)), _files(spark, "a", "b"), "1")
    assert now() == {"136": (11, 22, 33), "137": (5, 5, 10), "138": (0, 0, 0)}
    corrected = _log(spark, ("a", "136", 3, 3), ("a", "139", 7, 0))
    for name in ("2", "3", "3"):
        totals.deliver(corrected, _files(spark, "a"), name)
        assert now() == {"136": (13, 23, 36), "138": (0, 0, 0), "139": (7, 0, 7)}
    totals.deliver(corrected.limit(0), _files(spark, "a", "new"), "4")
    assert now() == {"136": (10, 20, 30), "138": (0, 0, 0)}
    totals.deliver(_log(spark, ("a", "136", 1, 1)), _files(spark, "a"), "5")
    assert now() == {"136": (11, 21, 32), "138": (0, 0, 0)}
