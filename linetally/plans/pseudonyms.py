"""A traffic log that can be shared: phones, devices and addresses give way to codes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linetally.functions import keyed_code
from linetally.operators import traffic
from linetally.plans.sql_fragments import FLOWS
from linetally.session import new_work_dir
from linetally.sinks import check_output_path, write_lines
from linetally.sources import read_table

#: Seven fields at least, trailing empty ones not counted: in shorter lines a measure could be a personal field.
SEVEN_FIELDS = r"^(?:[^\t]*\t){6}\t*[^\t]"
PREFIX = 3


def without_personal_data(line: Column, key: str) -> Column:
    """A log line whose phone, device and client address are replaced by codes under ``key``.

    The phone keeps its first three characters, from which its province follows. Equal values get equal
    codes, so totals per phone keep their values.
    """
    f = F.split(line, "\t", -1)
    phone = F.concat(F.substring(f[1], 1, PREFIX), F.lit("-"), keyed_code(f[1], key))
    return F.concat_ws("\t", f[0], phone, keyed_code(f[2], key), keyed_code(f[3], key), F.slice(f, 5, F.size(f)))


def run_traffic_log_pseudonyms_job(log_lines: DataFrame, out_path: str, quarantine_path: str, key: str,
                                   input_paths: tuple[str, ...] = ()) -> DataFrame:
    """Write the log without personal data: as text for sharing, and as a line table for the traffic jobs.

    ``out_path`` gets the folders ``text``, in gzip files, and ``lines``. Codes are long, but their digits
    pack into half the space. Lines that are too short or lack a measure still
    show personal data, so they go to ``quarantine_path``, which must lie apart from what is shared.
    Returns the line table.
    """
    check_output_path(out_path, (*input_paths, quarantine_path))
    whole = F.col("line").rlike(SEVEN_FIELDS)
    parsed = traffic.parse_flow_lines(log_lines.where(whole)).where(F.col("reason").isNull())
    kept = parsed.select("src_file", "line_no", without_personal_data(F.col("line"), key).alias("line"))
    kept.write.option("compression", "zstd").parquet(f"{out_path}/lines")
    written = log_lines.sparkSession.read.schema(kept.schema).parquet(f"{out_path}/lines")
    write_lines(written, "line", f"{out_path}/text", compression="gzip")
    short = log_lines.where(~F.coalesce(whole, F.lit(False))).select(
        "src_file", "line_no", "line", F.lit(traffic.TOO_FEW_FIELDS).alias("reason"))
    short.unionByName(traffic.flow_quarantine(log_lines.where(whole))).write.parquet(quarantine_path)
    return written


def traffic_log_pseudonyms_job(spark: SparkSession, folder: str, key: str = "secret") -> DataFrame:
    """The traffic log without personal data. Pass a key of your own before sharing the result."""
    work = new_work_dir(spark, "traffic-log-pseudonyms")
    return run_traffic_log_pseudonyms_job(
        read_table(spark, folder, "traffic_log"), f"{work}/shared", f"{work}/quarantine", key, (folder,))


# Expected result as SQL, under the key 'secret' ----------------------------------------

def _code(field: str) -> str:
    inner, outer = (bytes(b ^ pad for b in b"secret".ljust(64, b"\0")).hex() for pad in (0x36, 0x5C))
    return f"sha256(unhex('{outer}') || unhex(sha256(unhex('{inner}') || encode({field}))))"


PSEUDONYMS_SQL = f"""WITH {FLOWS}, parts AS (
  SELECT src_file, line_no, string_split(line, chr(9)) AS p FROM flows WHERE n >= 7)
SELECT src_file, line_no, array_to_string(
  [p[1], substr(p[2], 1, 3) || '-' || {_code('p[2]')}, {_code('p[3]')}, {_code('p[4]')}] || p[5:], chr(9)) AS line
FROM parts"""
