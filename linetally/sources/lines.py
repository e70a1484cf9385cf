"""Line-oriented inputs.

A *line table* has one row per line of a source file: ``src_file`` (the
file's path), ``line_no`` (1-based) and ``line`` (without its line break),
plus optional extra columns such as ``arrived``.  ``(src_file, line_no)``
identifies a row and gives file order.  Raw text files can be turned into the
same shape with :func:`scan_text_offsets`; :func:`scan_text_lines` reads them
without line numbers, which is all a word count needs.
"""

from __future__ import annotations

import contextlib

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

LINE_COLUMNS = ("src_file", "line_no", "line")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` stored under ``folder``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def read_line_table(spark: SparkSession, path: str) -> DataFrame:
    """Read a Parquet line table (``src_file``, ``line_no``, ``line``, ...)."""
    return spark.read.parquet(path)


def scan_text_lines(spark: SparkSession, path: str, valid_utf8: bool = True) -> DataFrame:
    """One row per line of the text files under ``path``: ``src_file``, ``line``.

    Lines split on LF, CR or CRLF; empty lines are kept.  Files whose name
    starts with ``_`` or ``.`` are skipped, as Hadoop-style readers do.  With
    ``valid_utf8`` (the default) byte sequences that are not UTF-8 become
    U+FFFD, so every later string function sees valid text.
    """
    value = F.make_valid_utf8("value") if valid_utf8 else F.col("value")
    return (spark.read.text(path)
            .select(F.col("_metadata.file_path").alias("src_file"), value.alias("line")))


@contextlib.contextmanager
def small_file_packing(spark: SparkSession, max_bytes: int = 4 << 20, open_cost: int = 4 << 10):
    """Pack many small files into few read tasks while the block runs.

    ``max_bytes`` caps the input of one task; ``open_cost`` is what opening a
    file is charged, so a low value lets many small files share a task.  Tasks
    are filled up to ``max_bytes`` even where cores stay idle.  File scans are
    split when a job is planned, so the action must run inside the block.
    """
    keys = {"spark.sql.files.maxPartitionBytes": str(max_bytes),
            "spark.sql.files.openCostInBytes": str(open_cost),
            "spark.sql.files.minPartitionNum": "1"}
    before = {k: spark.conf.get(k, None) for k in keys}
    for k, v in keys.items():
        spark.conf.set(k, v)
    try:
        yield
    finally:
        for k, v in before.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)


def scan_small_files(spark: SparkSession, path: str) -> DataFrame:
    """The text lines under ``path``; run the action inside :func:`small_file_packing`."""
    return scan_text_lines(spark, path)


def base_name(path_col="src_file") -> Column:
    """The part of a path after its last ``/``."""
    c = F.col(path_col) if isinstance(path_col, str) else path_col
    return F.substring_index(c, "/", -1)


def scan_by_filename(lines: DataFrame, prefix: str = "order", flag_col: str = "is_match",
                     path_col: str = "src_file") -> DataFrame:
    """Tag each line by whether its file's base name starts with ``prefix``.

    The test is case-sensitive.  Filtering on the tag prunes whole files when
    the path comes from the scan's file metadata.
    """
    return lines.withColumn(flag_col, base_name(path_col).startswith(prefix))


def lines_before_first_empty(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Keep, in each file, only the lines before that file's first empty line.

    The cut is found per file with a small aggregate (one row per file),
    joined back on ``src_file``; the lines themselves are not sorted.
    """
    cuts = (lines.where(F.col(line_col) == "")
            .groupBy("src_file").agg(F.min("line_no").alias("_cut")))
    return (lines.join(cuts, "src_file", "left")
            .where(F.col("_cut").isNull() | (F.col("line_no") < F.col("_cut")))
            .drop("_cut"))
