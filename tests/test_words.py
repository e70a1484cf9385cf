from collections import Counter

from pyspark.sql import functions as F

from linetally.operators import words
from linetally.plans.extensions import java_style_tokens
from tests.conftest import line_table

# Made-up text with the awkward cases: repeated, leading and trailing spaces,
# tabs, empty lines and lines of spaces only.
TEXT = ["hello world", "hello  angelababy", " banana banana ", "", "   ", "a\tb a,", "Hello hello"]


def _expected_counts(lines):
    return Counter(t for line in lines for t in java_style_tokens(line))


def test_word_count_matches_python(spark):
    lines = line_table(spark, [("f", i, x) for i, x in enumerate(TEXT)])
    got = {r.word: r.cnt for r in words.count_words(lines).collect()}
    assert got == dict(_expected_counts(TEXT))


def test_counts_add_up_and_merge_equals_count(spark, data_dir):
    lines = spark.read.parquet(f"{data_dir}/sf0.01/text_files.parquet")
    counts = words.count_words(lines)
    tokens = lines.select(F.size(words.tokens_of("line")).alias("n")).agg(F.sum("n")).first()[0]
    assert counts.agg(F.sum("cnt")).first()[0] == tokens
    merged = words.merge_word_counts(words.word_count_by_file(lines).select("word", "cnt"))
    assert merged.exceptAll(counts).count() == 0 and counts.exceptAll(merged).count() == 0
    repartitioned = words.count_words(lines.repartition(13))
    assert repartitioned.exceptAll(counts).count() == 0


def test_word_count_has_partial_aggregate(spark):
    lines = line_table(spark, [("f", i, x) for i, x in enumerate(TEXT)])
    plan = words.count_words(lines)._jdf.queryExecution().executedPlan().toString()
    assert "partial_count" in plan and "Python" not in plan


def test_text_file_stats(spark):
    rows = [("a", 1, "x y x"), ("a", 2, ""), ("a", 3, "  "), ("b", 1, "é")]
    stats = {r.src_file: r for r in words.text_file_stats(line_table(spark, rows)).collect()}
    a, b = stats["a"], stats["b"]
    assert (a.lines, a.empty_lines, a.tokens, a.distinct_words, a.bytes) == (3, 1, 4, 3, 7)
    assert (b.lines, b.tokens, b.distinct_words, b.bytes) == (1, 1, 1, 2)
