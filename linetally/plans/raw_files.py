"""Jobs that run from folder to folder over trees of raw text files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from linetally.functions import utf8_length
from linetally.operators import traffic
from linetally.plans.traffic import TOTALS_COLUMNS
from linetally.sinks import check_output_path, tsv_line, write_by_bucket
from linetally.sources.paths import read_if_written
from linetally.sources.raw import folder_of, list_raw_files, scan_raw_lines, with_line_numbers


def _refuse_existing(spark: SparkSession, path: str) -> None:
    if read_if_written(spark, path, file_format="text") is not None:
        raise FileExistsError(f"output {path!r} exists")


def line_table_of_files(spark: SparkSession, in_path: str, table_path: str, names: str = "*") -> DataFrame:
    """The raw files below ``in_path`` as a line table, from which every job over such tables can start.

    ``names`` is a pattern for file names.  The scan is written to ``table_path``,
    so that lines keep their numbers however often they are read.
    """
    scan_raw_lines(spark, in_path, names).write.parquet(table_path)
    return with_line_numbers(spark.read.parquet(table_path), F.lit(True))


def run_folder_traffic_job(spark: SparkSession, in_path: str, out_path: str, work_path: str) -> DataFrame:
    """Traffic totals per input folder and phone from the ``.log`` files below ``in_path``.

    ``out_path`` gets one output per input folder, lines ascending by phone.
    ``work_path`` gets the parsed lines, the totals as a table, and the invalid
    lines with file, line number and reason under ``quarantine``.  Every log is
    read and parsed once.  Fails if ``out_path`` exists.
    """
    check_output_path(out_path, (in_path,))
    _refuse_existing(spark, out_path)
    parsed = traffic.parse_flow_lines(scan_raw_lines(spark, in_path, "*.log"))
    bad = F.col("reason").isNotNull()
    (parsed.select("src_file", "block", "place", "phone", "up_flow", "down_flow", "reason", F.when(bad, F.col("line")).alias("line"))
     .write.parquet(f"{work_path}/parsed"))
    rows = spark.read.parquet(f"{work_path}/parsed")
    flows = rows.where(~bad).withColumn("folder", folder_of("src_file"))
    traffic.flow_totals(flows, ("folder", "phone")).write.parquet(f"{work_path}/totals")
    totals = spark.read.parquet(f"{work_path}/totals")
    write_by_bucket(totals, "folder", ["phone"], tsv_line(*TOTALS_COLUMNS), out_path)
    (with_line_numbers(rows, bad).select("src_file", "line_no", "line", "reason")
     .write.parquet(f"{work_path}/quarantine"))
    return totals


def run_file_compaction_job(spark: SparkSession, in_path: str, archive_path: str, index_path: str) -> DataFrame:
    """Merge the files of each folder into one archive of LF-ended lines, with an index of the files.

    An archive is written by several tasks, its parts in order.  The index has a
    row per file, empty ones included: its lines and bytes in the archive and how
    many of either come before it.
    """
    check_output_path(archive_path, (in_path,))
    lines = scan_raw_lines(spark, in_path)
    write_by_bucket(lines.withColumn("folder", folder_of("src_file")), "folder", ["src_file", "block", "place"],
                    F.col("line"), archive_path)
    sizes = lines.groupBy("src_file").agg(F.count(F.lit(1)).alias("lines"), F.sum(utf8_length("line") + 1).alias("bytes"))
    files = list_raw_files(spark, in_path).join(sizes, "src_file", "left").select(
        folder_of("src_file").alias("folder"), "src_file",
        F.coalesce("lines", F.lit(0)).cast("bigint").alias("lines"), F.coalesce("bytes", F.lit(0)).cast("bigint").alias("bytes"))
    earlier = Window.partitionBy("folder").orderBy("src_file").rowsBetween(Window.unboundedPreceding, -1)
    (files.withColumn("first_line", F.coalesce(F.sum("lines").over(earlier), F.lit(0)))
     .withColumn("offset", F.coalesce(F.sum("bytes").over(earlier), F.lit(0)))
     .write.parquet(index_path))
    return spark.read.parquet(index_path)
