import pytest
from pyspark.sql import functions as F

from linetally.functions import hash_shard, province_id, split_fields, strict_float, strict_int, strict_long, text_hash


@pytest.mark.parametrize("line,tokens", [
    ("a  b", ["a", "", "b"]),
    (" a", ["", "a"]),
    ("a b  ", ["a", "b"]),
    ("", [""]),
    ("   ", []),
    ("a\tb", ["a\tb"]),
    ("A a a,", ["A", "a", "a,"]),
    ("a　 ", ["a　"]),
])
def test_split_on_space(spark, line, tokens):
    df = spark.createDataFrame([(line,)], "line string")
    assert df.select(split_fields("line", " ").alias("t")).first().t == tokens


def test_split_on_tab_drops_trailing_fields(spark):
    df = spark.createDataFrame([("6\t15000000005\t7\t8\t9\t",)], "line string")
    assert df.select(split_fields("line", "\t").alias("t")).first().t == ["6", "15000000005", "7", "8", "9"]


@pytest.mark.parametrize("text,value", [
    ("12", 12), ("+12", 12), ("-7", -7), ("007", 7), (" 12", None), ("12 ", None), ("1.5", None),
    ("x", None), ("-", None), ("NaN", None), ("１２", None), ("", None),
    ("9223372036854775807", 9223372036854775807), ("9223372036854775808", None), ("12\r", None),
])
def test_strict_long(spark, text, value):
    df = spark.createDataFrame([(text,)], "s string")
    assert df.select(strict_long("s").alias("v")).first().v == value


def test_strict_int_range(spark):
    df = spark.createDataFrame([("2147483647",), ("2147483648",), ("3.0",)], "s string")
    assert [r.v for r in df.select(strict_int("s").alias("v")).collect()] == [2147483647, None, None]


def test_strict_float(spark):
    df = spark.createDataFrame([("2",), ("1e3",), ("19.999999",), ("n/a",), ("",), ("12,5",), (".5",)],
                               "s string")
    got = [r.v for r in df.select(strict_float("s").alias("v")).collect()]
    assert got[:2] == [2.0, 1000.0]
    assert got[2] == pytest.approx(20.0, abs=1e-5)
    assert got[3:6] == [None, None, None]
    assert got[6] == 0.5


def test_text_hash_and_shards(spark):
    words = ["", "hello", "13480253104", "小米5"]
    df = spark.createDataFrame([(w,) for w in words], "w string")
    rows = df.select(text_hash("w").alias("h"), hash_shard("w", 5).alias("s")).collect()
    assert [r.h & 0x7FFFFFFF for r in rows] == [1, 127791473, 1287780430, 1154501743]
    assert [r.s for r in rows] == [1, 3, 0, 3]


def test_text_hash_matches_python(spark):
    words = ["abc", "café", "café", "\U0001F600", "x" * 300, "ÅÄÖ", "a\tb"]

    def ref(word):
        h = 1
        for b in word.encode("utf-8"):
            h = (31 * h + (b - 256 if b > 127 else b)) % (1 << 32)
        return h - (1 << 32) if h >= 1 << 31 else h

    df = spark.createDataFrame([(w,) for w in words], "w string")
    assert [r.h for r in df.select(text_hash("w").alias("h")).collect()] == [ref(w) for w in words]


def test_province_rule(spark):
    phones = ["13600000001", "13700000002", "13800000003", "13900000004", "15000000005",
              " 13900000004", "8613900000004", "135"]
    df = spark.createDataFrame([(p,) for p in phones], "phone string")
    assert [r.p for r in df.select(province_id("phone").alias("p")).collect()] == [0, 1, 2, 3, 4, 4, 4, 4]
    assert df.select(F.col("phone")).count() == len(phones)


def test_shuffle_partitions_for_sizes():
    from linetally.session import shuffle_partitions_for
    assert shuffle_partitions_for(0) == 8
    assert shuffle_partitions_for(10 << 30) == 40
    assert shuffle_partitions_for(100 << 40) == 409_600
