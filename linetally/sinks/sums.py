"""A table of sums per key that grows by additions, kept as key ranges.

An addition writes only its own rows, cut by key range; readers add them to what the ranges hold. From time
to time, ranges with many additions are merged: each is rewritten alone, the others stay as they are.
"""

from __future__ import annotations

import uuid
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from linetally.functions import checked_sum
from linetally.sources.paths import read_if_written

LOG_SCHEMA = "version bigint, folder string, range int, merged boolean, name string"


class Piece(NamedTuple):
    """A folder with rows of one key range."""

    range: int
    folder: str
    merged: bool


class SummedTable:
    """Sums of the ``sums`` columns for each value of the ``key`` column, below the folder ``path``.

    A key whose sums are all zero is not in the table. Key ranges are drawn from the first addition that
    has rows, in a pass of its own, ``ranges`` at most. A change counts once its
    entry in the log is written, which comes last: a run that dies changes nothing. Nothing is overwritten
    or deleted. One job at a time may change the table.
    """

    def __init__(self, spark: SparkSession, path: str, key: str, sums: list[str], schema: str, ranges: int = 16):
        self.spark, self.path, self.key, self.sums, self.schema, self.ranges = spark, path.rstrip("/"), key, sums, schema, ranges

    def _log(self) -> DataFrame:
        log = read_if_written(self.spark, f"{self.path}/log", LOG_SCHEMA)
        return self.spark.createDataFrame([], LOG_SCHEMA) if log is None else log

    def pieces(self) -> list[Piece]:
        """The folders that make up the table: each range's latest merge and the additions after it."""
        merged = F.max(F.when(F.col("merged"), F.col("version"))).over(Window.partitionBy("range"))
        used = self._log().where("range IS NOT NULL").withColumn("base", merged).where("base IS NULL OR version >= base")
        return [Piece(r.range, r.folder, r.merged) for r in used.orderBy("range", "version").collect()]

    def added(self) -> list[str]:
        """The names of all additions so far, in order."""
        return [r.name for r in self._log().where("name IS NOT NULL").groupBy("name").agg(F.min("version").alias("at")).orderBy("at").collect()]

    def _read(self, pieces: list[Piece]) -> DataFrame:
        if not pieces:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(*[f"{self.path}/data/{p.folder}/range={p.range}" for p in pieces])

    def _summed(self, rows: DataFrame) -> DataFrame:
        return rows.groupBy(self.key).agg(*[checked_sum(c).alias(c) for c in self.sums]).where(" OR ".join(f"`{c}` <> 0" for c in self.sums))

    def current(self) -> DataFrame:
        """Every key with its sums."""
        return self._summed(self._read(self.pieces()))

    def _with_range(self, rows: DataFrame) -> DataFrame:
        bounds = read_if_written(self.spark, f"{self.path}/bounds")
        if bounds is None:
            spread = rows.repartitionByRange(self.ranges, self.key).groupBy(F.spark_partition_id()).agg(F.min(self.key).alias("low"))
            found = spread.where("low IS NOT NULL").select("low").collect()
            if not found:
                return rows.withColumn("range", F.lit(0))
            bounds = self.spark.createDataFrame(found, rows.select(F.col(self.key).alias("low")).schema).coalesce(1)
            bounds.write.parquet(f"{self.path}/bounds")
        lows = F.array(*[F.lit(r.low) for r in bounds.orderBy("low").collect()])
        return rows.withColumn("range", F.greatest(F.size(F.filter(lows, lambda low: low <= F.col(self.key))) - 1, F.lit(0)))

    def _commit(self, rows: DataFrame, merged: bool, name: str | None) -> int:
        version = (self._log().agg(F.max("version")).first()[0] or 0) + 1
        folder = f"{version}-{uuid.uuid4().hex[:12]}"
        data = f"{self.path}/data/{folder}"
        rows.repartition("range").write.partitionBy("range").parquet(data)
        # An addition without rows has no folders, but its name must be known.
        written = self.spark.read.schema(f"{self.schema}, range int").parquet(data).select("range").distinct().collect()
        entries = [(version, folder, r.range, merged, name) for r in written] or [(version, folder, None, merged, name)]
        self.spark.createDataFrame(entries, LOG_SCHEMA).coalesce(1).write.mode("append").parquet(f"{self.path}/log")
        return version

    def add(self, rows: DataFrame, name: str | None = None) -> bool:
        """Add the rows' values to the sums; nothing happens if an addition of that ``name`` was made before."""
        if name is not None and name in self.added():
            return False
        self._commit(self._with_range(self._summed(rows)), merged=False, name=name)
        return True

    def merge(self, least: int = 8) -> list[int]:
        """Rewrite the ranges that have ``least`` additions or more since their last merge; returns their numbers."""
        pieces = self.pieces()
        counts = {r: sum(p.range == r and not p.merged for p in pieces) for r in {p.range for p in pieces}}
        due = sorted(r for r, count in counts.items() if count >= least)
        if due:
            rows = self._summed(self._read([p for p in pieces if p.range in set(due)]))
            self._commit(self._with_range(rows), merged=True, name=None)
        return due
