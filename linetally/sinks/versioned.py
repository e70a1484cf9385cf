"""A keyed table kept as numbered versions plus a log of applied inputs.

Version ``N`` of the data lives in ``<path>/data/version=N``; the names of
the input files folded into it are appended to ``<path>/applied`` with the
same version number, and that entry is written last.  The current version is
the highest one in the log, so a run that dies halfway leaves the previous
version current.  Nothing is ever overwritten or deleted: a new version
takes the next number not used by any data folder, committed or not.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linetally.sources.paths import read_if_written

APPLIED_SCHEMA = "src_file string, version bigint"


class VersionedTable:
    def __init__(self, spark: SparkSession, path: str, schema: str):
        self.spark = spark
        self.path = path.rstrip("/")
        self.schema = schema

    def _applied_log(self) -> DataFrame | None:
        return read_if_written(self.spark, f"{self.path}/applied", APPLIED_SCHEMA)

    def current_version(self) -> int | None:
        log = self._applied_log()
        if log is None:
            return None
        return log.agg(F.max("version")).first()[0]

    def current(self) -> DataFrame:
        version = self.current_version()
        if version is None:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(f"{self.path}/data/version={version}")

    def applied_files(self) -> DataFrame:
        log = self._applied_log()
        if log is None:
            return self.spark.createDataFrame([], APPLIED_SCHEMA)
        return log

    def _highest_data_version(self) -> int | None:
        data = read_if_written(self.spark, f"{self.path}/data")
        if data is None:
            return None
        return data.select("version").agg(F.max("version")).first()[0]

    def next_version(self) -> int:
        used = [v for v in (self.current_version(), self._highest_data_version()) if v is not None]
        return max(used) + 1 if used else 0

    def commit(self, data: DataFrame, applied_files: DataFrame, version: int | None = None) -> int:
        """Write ``data`` as a new version and log ``applied_files`` with it."""
        version = self.next_version() if version is None else version
        data.write.mode("errorifexists").parquet(f"{self.path}/data/version={version}")
        (applied_files.select("src_file").distinct()
         .withColumn("version", F.lit(version).cast("bigint"))
         .unionByName(self.spark.createDataFrame([("", version)], APPLIED_SCHEMA))
         .write.mode("append").parquet(f"{self.path}/applied"))
        return version
