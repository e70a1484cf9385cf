"""Tokenizing text lines and counting words.

Tokens come from splitting a line on the single character U+0020: leading
and inner empty tokens are the empty word, trailing empty tokens are dropped,
an empty line is one empty word and a line of spaces only has no tokens.
Case, punctuation, tabs and every other character stay in the token.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linetally.functions import split_fields, utf8_length

WORD_SEPARATOR = " "


def tokens_of(line_col="line"):
    """The token array of a line column."""
    return split_fields(line_col, WORD_SEPARATOR)


def tokenize(lines: DataFrame, line_col: str = "line", keep: tuple[str, ...] = (),
             with_position: bool = False) -> DataFrame:
    """One row per token: the ``keep`` columns, optional ``token_no`` and ``word``."""
    cols = [F.col(c) for c in keep]
    if with_position:
        return lines.select(*cols, F.posexplode(tokens_of(line_col)).alias("token_no", "word"))
    return lines.select(*cols, F.explode(tokens_of(line_col)).alias("word"))


def word_count(tokens: DataFrame, word_col: str = "word") -> DataFrame:
    """``word``, ``cnt``: occurrences per distinct word.

    Spark counts partially inside each task before the shuffle, so a very
    frequent word sends one row per task, not one per occurrence.
    """
    return tokens.groupBy(F.col(word_col).alias("word")).agg(F.count(F.lit(1)).alias("cnt"))


def count_words(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Word counts straight from lines."""
    return word_count(tokenize(lines, line_col))


def merge_word_counts(partials: DataFrame) -> DataFrame:
    """Merge partial ``(word, cnt)`` tables by adding the counts of equal words."""
    return partials.groupBy("word").agg(F.sum("cnt").cast("bigint").alias("cnt"))


def word_count_by_file(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """``src_file``, ``word``, ``cnt``: occurrences of each word within each file."""
    return (tokenize(lines, line_col, keep=("src_file",))
            .groupBy("src_file", "word").agg(F.count(F.lit(1)).alias("cnt")))


def word_file_frequency(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """``word``, ``files``, ``cnt``: files holding the word and its occurrences.

    Counts per (word, file) first, so the second aggregate sees at most one
    row per file and word.
    """
    return (word_count_by_file(lines, line_col)
            .groupBy("word")
            .agg(F.count(F.lit(1)).alias("files"), F.sum("cnt").cast("bigint").alias("cnt")))


def text_file_stats(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Per file: lines, empty lines, tokens, distinct words and UTF-8 bytes.

    One pass over the text: each line explodes into its tokens plus one null
    element that carries the line's own figures.  The first aggregate, per
    (file, token), counts the tokens and sums the line figures under the
    null key; the second, per file, counts the distinct tokens and picks up
    those sums.  Both aggregates combine inside each task before shuffling.
    """
    line = F.col(line_col)
    split_once = lines.select("src_file", tokens_of(line_col).alias("_t"),
                              utf8_length(line).alias("_bytes"), (line == "").cast("int").alias("_empty"))
    per_line = split_once.select(
        "src_file",
        F.explode(F.concat("_t", F.array(F.lit(None).cast("string")))).alias("word"),
        F.size("_t").alias("_tokens"), "_bytes", "_empty")
    marker = F.col("word").isNull()
    per_word = per_line.groupBy("src_file", "word").agg(
        F.count(F.lit(1)).alias("_rows"),
        F.sum(F.when(marker, F.col("_tokens"))).alias("_tokens"),
        F.sum(F.when(marker, F.col("_bytes"))).alias("_bytes"),
        F.sum(F.when(marker, F.col("_empty"))).alias("_empty"))
    return per_word.groupBy("src_file").agg(
        F.sum(F.when(marker, F.col("_rows"))).cast("bigint").alias("lines"),
        F.sum("_empty").cast("bigint").alias("empty_lines"),
        F.sum("_tokens").cast("bigint").alias("tokens"),
        F.count("word").alias("distinct_words"),
        F.sum("_bytes").cast("bigint").alias("bytes"))
