"""Running byte offsets of lines within their files."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from linetally.functions import utf8_length

DEFAULT_BLOCK_LINES = 1 << 16


def line_byte_offsets(lines: DataFrame, line_col: str = "line",
                      block_lines: int = DEFAULT_BLOCK_LINES) -> DataFrame:
    """Add ``offset``: where each line starts in its file.

    A file is its lines in ``line_no`` order, each as UTF-8 followed by one
    LF byte.  The prefix sum runs in two levels so no window ever holds more
    than ``block_lines`` rows, even for a file with a large share of all
    lines: line numbers are cut into blocks, each block's byte total is
    summed per file (a small table), and a line's offset is its block's start
    plus the bytes before it within the block.
    """
    sized = (lines
             .withColumn("_block", F.floor(F.col("line_no") / F.lit(block_lines)).cast("bigint"))
             .withColumn("_bytes", utf8_length(line_col) + F.lit(1)))
    block_totals = sized.groupBy("src_file", "_block").agg(F.sum("_bytes").alias("_block_bytes"))
    before_block = Window.partitionBy("src_file").orderBy("_block").rowsBetween(
        Window.unboundedPreceding, -1)
    block_starts = block_totals.select(
        "src_file", "_block",
        F.coalesce(F.sum("_block_bytes").over(before_block), F.lit(0)).alias("_block_start"))
    within = Window.partitionBy("src_file", "_block").orderBy("line_no").rowsBetween(
        Window.unboundedPreceding, -1)
    local = sized.withColumn("_local", F.coalesce(F.sum("_bytes").over(within), F.lit(0)))
    return (local.join(block_starts, ["src_file", "_block"])
            .withColumn("offset", (F.col("_block_start") + F.col("_local")).cast("bigint"))
            .drop("_block", "_bytes", "_local", "_block_start"))
