"""Folders of raw text files, read in splits with each line's place in its file."""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def _path_below(root: str, uri: str) -> Column:
    """The file's path below ``root``, decoded from the URI that Spark reports."""
    root_path = re.sub(r"^[A-Za-z][A-Za-z0-9+.-]*:(//[^/]*)?", "", root).rstrip("/") + "/"
    # A plus sign is itself in a URI path, not a space.
    path = F.url_decode(F.replace(F.col(uri), F.lit("+"), F.lit("%2B")))
    return F.substring(path, F.locate(root_path, path) + F.lit(len(root_path)), F.length(path))


def _is_input(path: str) -> Column:
    """False for files that, or whose folders, start with ``_`` or ``.``: leftovers of other jobs."""
    return ~F.col(path).rlike(r"(^|/)[_.]")


def folder_of(path: str) -> Column:
    """The part of a path before its last ``/``, or '' where it has none."""
    return F.regexp_extract(path, r"(?s)^(.*)/", 1)


def list_raw_files(spark: SparkSession, root: str) -> DataFrame:
    """``src_file`` of every input file below ``root``, empty files included.

    Scans skip empty files, so the names come from the listing that Spark's driver
    makes to plan a scan; no content is read.
    """
    found = spark.read.option("recursiveFileLookup", True).text(root).inputFiles()
    names = spark.createDataFrame([(name,) for name in found], "uri string")
    return names.select(_path_below(root, "uri").alias("src_file")).where(_is_input("src_file"))


def scan_raw_lines(spark: SparkSession, root: str, names: str = "*") -> DataFrame:
    """The lines of all files below ``root`` whose name fits the pattern ``names``.

    LF, CR and CRLF each end a line, text after the last break is a line too, and
    a byte-order mark at a file's start is dropped.  Large files are read in
    splits: ``block`` is where a line's split starts and ``place`` rises by one
    from line to line within it, so (``src_file``, ``block``, ``place``) is file
    order.  ``place`` holds for one run of the scan: write the rows before
    reading it twice.  A file with no LF at all is one split.
    """
    text = (spark.read.option("recursiveFileLookup", True).option("pathGlobFilter", names)
            .option("lineSep", "\n").text(root))
    rows = text.select(_path_below(root, "_metadata.file_path").alias("src_file"), F.col("_metadata.file_block_start").alias("block"),
                       F.make_valid_utf8("value").alias("value")).where(_is_input("src_file"))
    # What follows a closing CR is the LF of the same break, or the end of the file.
    lines = F.split(F.regexp_replace("value", r"\r\z", ""), "\r")
    return (rows.select("src_file", "block", F.explode(lines).alias("line"))
            .withColumn("place", F.monotonically_increasing_id()))


def with_line_numbers(written: DataFrame, wanted: Column) -> DataFrame:
    """Those rows of a written scan that are ``wanted``, with their 1-based ``line_no``.

    ``written`` must hold every line of its files.  Lines are counted per split, so
    no text is sorted or moved but that of the wanted rows.
    """
    splits = written.groupBy("src_file", "block").agg(
        F.min("place").alias("_first"), F.count(F.lit(1)).alias("_lines"))
    earlier = Window.partitionBy("src_file").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    starts = splits.select("src_file", "block", "_first", F.coalesce(F.sum("_lines").over(earlier), F.lit(0)).alias("_before"))
    return (written.where(wanted).join(starts, ["src_file", "block"])
            .withColumn("line_no", F.col("_before") + F.col("place") - F.col("_first") + 1)
            .drop("_before", "_first", "block", "place"))
